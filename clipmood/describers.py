"""Describers: functions that generate a summary and an object description for a video."""

from collections.abc import Callable

import numpy as np

Describer = Callable[[bytes | str], tuple[str, str]]

STUB_DESCRIBER = "clipmood.describers:load_stand_in"

# A raw clip is this signature followed by frames of greyscale bytes.
CLIP_SIGNATURE = b"CLIP"
FRAME_BYTES = 64


def _decode_frames(content: bytes) -> np.ndarray:
    n_frames, remainder = divmod(len(content) - len(CLIP_SIGNATURE), FRAME_BYTES)
    if not content.startswith(CLIP_SIGNATURE) or n_frames < 1 or remainder:
        raise ValueError("not a clip of whole frames")
    return np.frombuffer(content, np.uint8, offset=len(CLIP_SIGNATURE)).reshape(
        n_frames, -1
    )


def describe_raw_clip(content: bytes) -> tuple[str, str]:
    """Describe a raw clip's frame count and brightness, as a stub for a video-to-text model."""
    frames = _decode_frames(content)
    brightness = "bright" if frames.mean() >= 128 else "dark"
    return f"In the video, {len(frames)} frames pass", f"The video is {brightness}"


def describe_frame_moods(content: bytes) -> tuple[str, str]:
    """Map each frame's brightness to a mood word, producing a stub summary that can be scored."""
    brightness_bins = np.digitize(_decode_frames(content).mean(axis=1), (85, 128))
    moods = np.take(("gloomy", "plain", "cheerful"), brightness_bins)
    return " ".join(["In the video,", *moods]), "The video shows small grey frames"


def load_wordy_stand_in() -> Describer:
    return describe_frame_moods


def load_stand_in() -> Describer:
    """Return the stub describer through the same loader interface as a real model."""
    return describe_raw_clip
