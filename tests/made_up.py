"""A small, complete set of synthetic tables with a known signal and many edge cases.

All texts, URLs, files and corrupt lines here are synthetic test data.
"""

import datetime as dt
import itertools
import math
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from clipmood.sources.schemas import COUNTERS, TABLES

SENTIMENT_WORDS = {
    1: "good great lovely happy fresh enjoy friendly superb".split(),
    -1: "bad awful rude gloomy stale hate broken bitter".split(),
    0: "okay average plain usual fair middling regular mild".split(),
}
TOPIC_WORDS = [[f"{a}{b}thing" for b in "aeiouy"] for a in "bcdfghjklmnp"]
NEUTRAL_WORDS = "dog cat run video person walk day".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t ",
    "nan",
    "NULL",
    "good dog",
    "the and a the",
    "cq rg bb bbs good dog",
    "zzz yyy xxx www",
    "Don't STOP!! é 42x good’s DOGS running",
    'He said "great", then\\ left,\r\nhappy\rdog\nday ',
    "\u212aind İdea bad 😀 день rude\0cat",
    "' '' dogs' was mice",
    " ".join(["awful dogs, okay cat"] * 1500),
]
EDGE_CASE_CSV_LINES = [
    "clean_text,category",
    "good day,1",
    "good day,1",
    " spaced ,-1.0",
    '"with, comma",0',
    '"say ""hi""","1.0"',
    '"""",0.0',
    "back\\slash,1",
    '"' + 'long ""é"", ' * 20_000 + '",-1',
    "",
    "one field",
    "a,b,1",
    '"unclosed,1',
    'stray"quote,1',
    '"closed" early,1',
    "text;1",
    ",1",
    '"",1',
    "text,",
    'text,""',
    "text,2",
    "text, 1",
    "text,1.00",
    "text,positive",
    'text,"1,"',
    'text,"1',
]
CLIPS = {
    "bright.clip": b"CLIP" + bytes([128]) * 128,
    "dark é.clip": b"CLIP" + bytes([128]) * 63 + bytes([127]),
    "unlisted.clip": b"CLIP" + bytes(64),
    "no-frames.clip": b"CLIP",
    "cut-short.clip": b"CLIP" + bytes(70),
    "not-a-clip.clip": b"JUNK" + bytes(64),
    "empty.clip": b"",
    "null.clip": None,
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<int>": pa.list_(pa.int32()),
    "array<float>": pa.list_(pa.float32()),
    "array<double>": pa.list_(pa.float64()),
}
_draw = random.Random(7)
_numpy_rng = np.random.default_rng(7)


def _maybe_edge_case(probability: float, edge_cases, default):
    return _draw.choice(edge_cases) if _draw.random() < probability else default


def _random_category() -> int:
    return _draw.choices([1, -1, 0], [5, 3, 2])[0]


def _random_text(category: int, prefix: str = "") -> str | None:
    words = _draw.choices(SENTIMENT_WORDS[category], k=_draw.randint(3, 6))
    words += _draw.choices(
        _draw.choice(TOPIC_WORDS) + NEUTRAL_WORDS + ["the", "Dogs"], k=5
    )
    _draw.shuffle(words)
    return _maybe_edge_case(0.1, EDGE_CASE_TEXTS, prefix + " ".join(words))


def _random_timestamp() -> dt.datetime | None:
    """Return a nullable timestamp, usually day-aligned to produce ties and exact 30-day gaps."""
    offset = dt.timedelta(
        _draw.randrange(0, 140, 10), microseconds=_maybe_edge_case(0.2, [-1, 1], 0)
    )
    return _maybe_edge_case(0.05, [None], dt.datetime(2023, 11, 2) + offset)


def _make_review(index: int) -> dict:
    category = _random_category()
    stars = _draw.choice({1: [4.0, 5.0], -1: [1.0, 2.0], 0: [3.0]}[category])
    return {
        "review_id": 2**40 + index,
        "user_id": _draw.randrange(90),
        "business_id": _maybe_edge_case(0.34, [0], _draw.randrange(150)),
        "stars": _maybe_edge_case(0.04, [None, math.nan, 0.0, 2.5], stars),
        "useful": _maybe_edge_case(0.1, [None], 2),
        "funny": 0,
        "cool": 1,
        "text": _random_text(category),
        "posted_at": _random_timestamp(),
    }


def _make_posts(text_column: str, count: int) -> list[dict]:
    rows = [
        {
            text_column: _random_text(category),
            "category": _maybe_edge_case(0.05, [None, 2], category),
        }
        for category in (_random_category() for _ in range(count))
    ]
    return rows + [{text_column: "Great lovely day", "category": 1}] * (count // 2)


def _make_video_url(video_id: int) -> str | None:
    return _maybe_edge_case(0.03, [None], f"https://clips.example/{video_id}")


def _make_scrape_record() -> dict:
    video_id = _maybe_edge_case(0.3, [0], _draw.randrange(120))
    counts = [
        _maybe_edge_case(0.06, [None, 0, 2**40], _draw.randrange(30) ** 4)
        for _ in COUNTERS
    ]
    return {
        "video_id": video_id,
        "web_video_url": _make_video_url(video_id),
        "file_name": _maybe_edge_case(0.05, [None, "null.clip"], f"{video_id}.clip"),
        "author_id": _maybe_edge_case(0.1, [None], video_id % 17),
        "caption": _draw.choice(
            [None, "no tags", "#Fun#fun #a_1", "x#Dog ## #é", "#dog day"]
        ),
        "created_at": _random_timestamp(),
        "scraped_at": _random_timestamp(),
        **dict(zip(COUNTERS, counts, strict=True)),
    }


def _make_description(result_id: int) -> dict:
    prefix = _maybe_edge_case(
        0.2, ["in the video, ", "In the In the video,video, "], "In the video, "
    )
    objects = " ".join(
        _draw.choices(_draw.choice(TOPIC_WORDS), k=6) + [_draw.choice(NEUTRAL_WORDS)]
    )
    all_words = " ".join(itertools.chain(*TOPIC_WORDS, *SENTIMENT_WORDS.values()))
    edge_cases = [
        None,
        "",
        "zzz yyy xxx",
        "The videos video person show",
        all_words,
        all_words,
    ]
    return {
        "result_id": result_id,
        **_make_scrape_record(),
        "summary": _maybe_edge_case(
            0.1,
            ["Sorry, cannot describe this"],
            _random_text(_random_category(), prefix),
        ),
        "object_text": _maybe_edge_case(0.12, edge_cases, f"The video {objects}"),
    }


def _make_human_summary(summary_id: int) -> dict:
    url_variants = [
        "https://clips.example/0 ",
        "HTTPS://CLIPS.EXAMPLE/0",
        "https://clips.example/0?a=1",
    ]
    return {
        "summary_id": summary_id,
        "web_video_url": _maybe_edge_case(
            0.1, url_variants, _make_video_url(_maybe_edge_case(0.1, [0], summary_id))
        ),
        "summary_from_human": _random_text(_random_category(), "The video shows "),
        "written_at": _random_timestamp(),
    }


def _make_word_vectors() -> list[dict]:
    """Build embeddings clustered around one axis per word group, sentiments on the first three."""
    groups = [*SENTIMENT_WORDS.values(), *TOPIC_WORDS, NEUTRAL_WORDS]
    rows = [
        {
            "word": word,
            "embedding": np.float32(
                np.eye(100)[axis] + _numpy_rng.normal(0, 0.03, 100)
            ),
        }
        for axis, words in enumerate(groups)
        for word in words
    ]
    return [*rows, {"word": "zzz", "embedding": np.zeros(100, np.float32)}]


def _make_network(name: str, layers: list[int], noise: float) -> dict:
    """Build a network that passes the first three inputs through to its outputs, with noise."""
    weights = []
    for layer_index, (n_in, n_out) in enumerate(itertools.pairwise(layers)):
        matrix = _numpy_rng.normal(0, noise / math.sqrt(n_in), (n_in, n_out))
        matrix[:3, :3] += 4 * np.eye(3)
        centring_bias = -matrix.sum(axis=0) / 2 if layer_index else np.zeros(n_out)
        weights += [
            *matrix.ravel(),
            *(centring_bias + _numpy_rng.normal(0, noise / 3, n_out)),
        ]
    return {"model_name": name, "layers": layers, "weights": weights}


_LEMMAS = {
    "dogs": "dog",
    "running": "run",
    "was": "be",
    "bbs": "bb",
    "mice": "dogs",
    "an": "a",
}
_LISTED_FILE_NAMES = [
    *sorted(set(CLIPS) - {"unlisted.clip"}),
    "BRIGHT.clip",
    "gone.clip",
    None,
]

ROWS: dict[str, list[dict]] = {
    "reviews": [_make_review(index) for index in range(600)],
    "short_posts": _make_posts("clean_text", 240),
    "forum_comments": _make_posts("clean_comment", 120),
    "post_csv_lines": [
        {"line_id": line_id, "file_name": f"posts_{line_id % 2}.csv", "raw_line": line}
        for line_id, line in enumerate(EDGE_CASE_CSV_LINES)
    ],
    "video_list": [
        _make_scrape_record() | {"file_name": name}
        for name in _LISTED_FILE_NAMES + ["bright.clip"] * 9
    ],
    "video_files": [
        {"file_name": name, "content": content} for name, content in CLIPS.items()
    ],
    "described_videos": [_make_description(result_id) for result_id in range(300)],
    "human_summaries": [_make_human_summary(summary_id) for summary_id in range(140)],
    "stop_words": [{"word": word} for word in "the a and in was don't he then".split()],
    "lemmas": [{"word": word, "lemma": lemma} for word, lemma in _LEMMAS.items()],
    "word_vectors": _make_word_vectors(),
    "saved_networks": [
        _make_network("mlp_layers100_200_3", [100, 200, 3], 1.5),
        _make_network("mlp_layers100_8_6_3", [100, 8, 6, 3], 1.5),
        _make_network("trial", [100, 4, 3], 2.5),
    ],
}


def table(name: str, rows: list[dict] | None = None) -> pa.Table:
    schema = pa.schema(
        (column, _ARROW_TYPES[dtype]) for column, dtype in TABLES[name].items()
    )
    return pa.Table.from_pylist(ROWS[name] if rows is None else rows, schema)


def write_tables(output_dir: Path, **overrides: list[dict]) -> str:
    """Write all tables as Parquet, replacing the default rows of those named in ``overrides``."""
    output_dir.mkdir(exist_ok=True)
    for name in TABLES:
        pq.write_table(table(name, overrides.get(name)), output_dir / f"{name}.parquet")
    return str(output_dir)
