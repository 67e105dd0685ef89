"""Tests that skewed keys are spread across partitions and task retries do not affect results."""

from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import arrow_udf, count, expr, spark_partition_id

from clipmood.llm.jaccard_join import link_similar
from clipmood.llm.rows import salted_join_totals
from clipmood.llm.substring_dedup import remove_repeated_passages
from clipmood.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpora import create_corpus_df, collect_in_order, generate_text


def test_salted_join_spreads_skewed_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 40)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    skewed_df = session.range(30_000).withColumn("key", expr("if(id % 3 = 0, -1, id)"))
    totals_df = skewed_df.groupBy("key").agg(count("*").alias("n_rows"))

    joined_df = salted_join_totals(skewed_df, totals_df, "key", 30_000).select(
        "n_rows", spark_partition_id()
    )
    rows_by_total, rows_by_partition = map(Counter, zip(*joined_df.collect()))
    assert rows_by_total == {10_000: 10_000, 1: 20_000}
    assert max(rows_by_partition.values()) < 3 * 30_000 / 40


@pytest.mark.parametrize(
    ("operator", "figure", "expected"),
    [
        (remove_repeated_passages, "n_removed", [0, 80, 0]),
        (remove_repeated_bytes, "text", ["", "", generate_text(2, 80)]),
        (link_similar, "component_id", [0, 0, 2]),
    ],
    ids=["passages", "bytes", "links"],
)
def test_input_task_retries_do_not_affect_results(spark, operator, figure, expected):
    @arrow_udf("string")
    def fail_first_attempt(texts):
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("a failure made up for the test")
        return texts

    docs = create_corpus_df(
        spark, list(enumerate(generate_text(seed, 80) for seed in (1, 1, 2)))
    ).coalesce(2)
    actual = collect_in_order(
        operator(docs.withColumn("text", fail_first_attempt("text")))
    )
    assert [row[figure] for row in actual] == expected
