"""Small corpora full of odd rows. All texts are made up for the tests."""

import random
import re

from pyspark.sql import DataFrame, SparkSession

Rows = list[tuple[int | None, str | None]]

_SYLLABLES = ("ka", "lo", "mi", "ne", "su", "ta", "vé", "zö", "ri", "語", "Bo", "de")


def generate_text(
    seed: int, n_words: int, syllables: tuple[str, ...] = _SYLLABLES
) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(words)


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(40)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles_of(text: str | None) -> set[bytes]:
    words = (text or "").encode().lower().split()
    return {
        b" ".join(words[n : n + 5])
        for n in range(max(len(words) - 4, min(len(words), 1)))
    }


def edge_case_rows() -> Rows:
    """Return rows covering deduplication edge cases.

    Includes exact and near duplicates, shared passages, repetitive, long and empty texts, and null
    and duplicate IDs.
    """
    base = generate_text(1, 160)
    passage = generate_text(2, 70)
    long_text = generate_text(3, 30_000)
    texts = [base, base, base.replace(" ", " \n\t"), base.upper(), f"  {base}\r\n"]
    texts += [replace_random_words(base, seed, seed % 9) for seed in range(90)]
    texts += [
        f"{generate_text(100 + n, n % 40)} {passage} {generate_text(300 + n, n % 7)}"
        for n in range(90)
    ]
    texts += [" ".join(passage.split()[:n]) for n in (49, 50, 51)]
    texts += [
        long_text,
        replace_random_words(long_text, 5, 60),
        long_text[50_000:52_000],
        "x" * 700,
        "x" * 300,
        "ab " * 200,
    ]
    texts += [
        "ab " * 60,
        "\0" * 250,
        f"{generate_text(4, 80)} " * 3,
        "one two",
        "ONE  two",
        "a b",
    ]
    texts += [
        None,
        None,
        "",
        "",
        " \n ",
        *(generate_text(500 + n, 10 * n) for n in range(20)),
    ]
    ids = random.Random(7).sample(range(-20, 1000), len(texts))
    dup_text = generate_text(5, 90)
    null_id_text = generate_text(6, 90)
    id_edge_cases = [
        (2000, dup_text),
        (2000, dup_text),
        (2000, base),
        (2**62, dup_text),
        (None, base),
    ]
    return [
        *zip(ids, texts),
        *id_edge_cases,
        (None, null_id_text),
        (None, null_id_text),
        (None, None),
    ]


def create_corpus_df(spark: SparkSession, rows: Rows) -> DataFrame:
    """Create a DataFrame with a ``row`` index and extra columns that mimic internal names."""
    indexed_rows = [
        (n, doc_id, text, "mine", "mine", "mine")
        for n, (doc_id, text) in enumerate(rows)
    ]
    extra_fields = "text_hash string, _work0 string, `odd.name` string"
    return spark.createDataFrame(
        indexed_rows, f"row int, doc_id long, text string, {extra_fields}"
    )


def collect_in_order(result_df: DataFrame) -> list:
    """Collect rows in input order, asserting the extra ``create_corpus_df`` columns are intact."""
    rows = sorted(result_df.collect(), key=lambda row: row.row)
    assert all(
        row[name] == "mine"
        for row in rows
        for name in ("text_hash", "_work0", "odd.name")
    )
    return rows
