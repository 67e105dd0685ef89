"""Row-by-row Python reference implementation of the main steps over the synthetic tables."""

import hashlib
import itertools
import re

import numpy as np

from clipmood.plans.videos import FILLER_WORDS
from clipmood.sources.schemas import COUNTERS
from tests.made_up import ROWS

EMBEDDINGS = {row["word"]: np.float64(row["embedding"]) for row in ROWS["word_vectors"]}
NETWORKS = {row["model_name"]: row for row in ROWS["saved_networks"]}

_STOP_WORDS = {row["word"] for row in ROWS["stop_words"]}
_LEMMAS = {row["word"]: row["lemma"] for row in ROWS["lemmas"]}


def tokens(text: str | None) -> list[str]:
    words = (word.lower() for word in re.findall("[A-Za-z']+", text or ""))
    lemmas = (_LEMMAS.get(word, word) for word in words if word not in _STOP_WORDS)
    return [lemma for lemma in lemmas if lemma not in ("cq", "rg", "bb")]


def clean(text: str | None, boilerplate: str = "") -> str | None:
    lemmas = tokens((text or "").replace(boilerplate, ""))
    return " ".join(lemmas) if len(lemmas) >= 3 else None


def vector(cleaned: str) -> np.ndarray:
    return np.mean(
        [EMBEDDINGS.get(token, np.zeros(100)) for token in cleaned.split()], axis=0
    )


def l2_normalize(values: np.ndarray) -> np.ndarray:
    return values / np.linalg.norm(values)


def probabilities(cleaned: str, model_name: str = "mlp_layers100_200_3") -> np.ndarray:
    weights = iter(NETWORKS[model_name]["weights"])
    activations = vector(cleaned)
    for n_in, n_out in itertools.pairwise(NETWORKS[model_name]["layers"]):
        weight_matrix = np.fromiter(weights, float, n_in * n_out).reshape(n_in, n_out)
        logits = activations @ weight_matrix + np.fromiter(weights, float, n_out)
        activations = 1 / (1 + np.exp(-logits))
    return np.exp(logits) / np.exp(logits).sum()


def sentiment(cleaned: str) -> str:
    return ("positive", "negative", "normal")[probabilities(cleaned).argmax()]


def text_hash(cleaned: str) -> int:
    return int(hashlib.md5(cleaned.encode()).hexdigest()[:8], 16)


def pairs(source: str) -> list[tuple[str | None, int | None]]:
    if source != "reviews":
        return [tuple(row.values()) for row in ROWS[source]]
    category_by_stars = {0.0: -1, 1.0: -1, 2.0: -1, 3.0: 0}
    return [
        (row["text"], category_by_stars.get(row["stars"], 1)) for row in ROWS[source]
    ]


def corpus(sources=("short_posts", "forum_comments", "reviews")) -> list[dict]:
    return [
        {
            "clean_text": text,
            "category": category,
            "clean": cleaned,
            "truth": (1, -1, 0).index(category),
            "is_test": text_hash(cleaned) % 10 >= 7,
        }
        for text, category in dict.fromkeys(itertools.chain(*map(pairs, sources)))
        if category in (1, -1, 0) and (cleaned := clean(text))
    ]


def videos() -> list[dict]:
    valid_rows = []
    for row in ROWS["described_videos"]:
        summary = clean(row["summary"], "In the video,")
        object_text = clean(row["object_text"], "The video")
        if summary and object_text and all(row[name] is not None for name in COUNTERS):
            object_words = set(object_text.split()) - set(FILLER_WORDS)
            derived = {
                "clean": summary,
                "object_clean": object_text,
                "object_words": object_words,
            }
            valid_rows.append(row | derived | {"sentiment": sentiment(summary)})
    return valid_rows
