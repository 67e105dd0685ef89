import pytest
from pyspark.sql.functions import col, lit

from clipmood.llm import fingerprints
from tests.llm.corpora import (
    create_corpus_df,
    collect_in_order,
    edge_case_rows,
    generate_text,
    shingles_of,
)


def test_estimates_are_within_tolerance_and_exact_for_small_sets(spark):
    words = generate_text(1, 6000).split()
    ranges = [((0, 4000), (1000, 5000)), ((0, 2000), (0, 6000)), ((0, 50), (20, 70))]
    pairs = [
        tuple(" ".join(words[start:end]) for start, end in pair) for pair in ranges
    ]
    texts = spark.createDataFrame(
        [*pairs, (None, ""), ("", "word")], "a string, b string"
    )
    a, b = col("a"), col("b")
    sketches_df = texts.select(
        *(fingerprints.sketch(name).alias(name) for name in "ab")
    )
    metrics = fingerprints.estimate_jaccard(a, b), fingerprints.estimate_containment(
        a, b
    )
    estimates_df = sketches_df.select(*metrics, fingerprints.estimate_distinct_count(a))
    *actual, both_empty, one_empty = estimates_df.collect()

    for pair, (jaccard, containment, count) in zip(pairs, actual, strict=True):
        set_a, set_b = map(shingles_of, pair)
        tolerance = 0.12 if len(set_a) > fingerprints.DEFAULT_K else 1e-12
        assert jaccard == pytest.approx(
            len(set_a & set_b) / len(set_a | set_b), abs=tolerance
        )
        assert containment == pytest.approx(
            len(set_a & set_b) / len(set_a), abs=tolerance
        )
        assert count == pytest.approx(len(set_a), rel=2 * tolerance)
    assert (tuple(both_empty), tuple(one_empty)) == ((1, 1, 0), (0, 1, 0))


def test_merged_chunk_sketches_match_full_text_sketch(spark):
    words = generate_text(2, 3000).split()
    chunks = [
        ("parts", " ".join(words[start : start + 104])) for start in range(0, 3000, 100)
    ]
    rows = [*chunks, *chunks[:3], ("whole", " ".join(words)), (None, None)]
    texts = spark.createDataFrame(rows, "name string, text string")
    sketches_df = fingerprints.with_fingerprints(texts)
    merged = dict(fingerprints.merge_sketches_by_key(sketches_df, "name").collect())
    assert (
        merged["parts"] == merged["whole"]
        and len(merged["whole"]) == fingerprints.DEFAULT_K
    )
    assert merged[None] == []


def test_equal_shingles_produce_equal_sketches_for_edge_cases(spark):
    rows = edge_case_rows()
    docs = create_corpus_df(spark, rows).withColumn("sketch", lit("replaced"))
    sketch_by_shingles = {}
    for (_, text), row in zip(
        rows, collect_in_order(fingerprints.with_fingerprints(docs)), strict=True
    ):
        shingles = frozenset(shingles_of(text))
        assert len(row.sketch) == min(len(shingles), fingerprints.DEFAULT_K)
        assert sketch_by_shingles.setdefault(shingles, row.sketch) == sorted(row.sketch)
    assert fingerprints.with_fingerprints(create_corpus_df(spark, [])).collect() == []
