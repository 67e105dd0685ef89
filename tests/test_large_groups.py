"""Test that operators return exact results and distribute work under data skew."""

import itertools
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, spark_partition_id

from clipmood.operators import joins, running
from clipmood.operators.rank_sum import rank_sum_test


@pytest.fixture(scope="module")
def amounts() -> pd.DataFrame:
    """Return a large group (many ties, wide range), a constant group and a single-row group."""
    rng = np.random.default_rng(3)
    values = [
        *rng.integers(-20, 400, 3000) ** 4 * rng.choice([-1, 0, 1], 3000),
        *[5] * 9,
        7,
    ]
    groups = ["large"] * 3000 + ["constant"] * 9 + ["single"]
    return pd.DataFrame(
        {"name": groups, "amount": values, "inside": np.arange(3010) % 3 == 0}
    )


@pytest.fixture
def slicing(spark):
    """Return a session that uses many shuffle partitions even for small inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "40")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture
def splitting(spark):
    """Return a session with a hot-key threshold of 50 rows."""
    session = spark.newSession()
    session.conf.set(joins.HOT_KEY_ROWS_SETTING, "50")
    return session


def test_running_totals_accumulate_across_partitions(slicing, amounts):
    indexed_pdf = amounts.reset_index(names="place")
    df = slicing.createDataFrame(indexed_pdf)
    totals_df = running.with_running_totals(df, ["name"], ["place"], ["amount"])
    actual = totals_df.sort("place").toPandas()
    by_group = indexed_pdf.groupby("name").amount
    assert actual.running_amount.tolist() == by_group.cumsum().tolist()
    assert actual.total_amount.tolist() == by_group.transform("sum").tolist()


def test_descriptive_statistics_match_pandas(slicing, amounts):
    df = slicing.createDataFrame(amounts).select("name", "amount")
    with_nulls_df = df.union(slicing.sql("VALUES ('large', NULL), ('nothing', NULL)"))
    stats_df = running.describe(with_nulls_df, ["name"], "amount")
    actual = {row.name: row[1:] for row in stats_df.collect()}
    assert actual.pop("nothing") == (1, 0, *[None] * 7)
    assert actual["large"][0] == 3001
    for name, expected in amounts.groupby("name").amount.describe().iterrows():
        assert np.float64(actual[name][1:]) == pytest.approx(
            expected.values, nan_ok=True
        )


def test_rank_sum_matches_pairwise_comparison(spark, amounts):
    result_df = rank_sum_test(
        spark.createDataFrame(amounts), ["name"], col("amount"), col("inside")
    )
    actual = {row.name: row[1:] for row in result_df.collect()}

    large = amounts[amounts.name == "large"]
    signs = np.sign(
        large.amount[large.inside].values[:, None] - large.amount[~large.inside].values
    )
    tie_correction = sum(t**3 - t for t in Counter(large.amount).values())
    stddev = np.sqrt(signs.size / 12 * (3001 - tie_correction / (3000 * 2999)))
    assert actual == {
        "large": pytest.approx(
            (1000, 2000, (signs.mean() + 1) / 2, signs.sum() / 2 / stddev)
        ),
        "constant": (3, 6, 0.5, None),
        "single": (1, 0, None, None),
    }


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("n_tasks", [1, 8])
def test_salted_join_returns_each_pair_once(splitting, how, n_tasks):
    splitting.conf.set("spark.sql.shuffle.partitions", n_tasks)
    sizes = {
        "left": (300, 2),
        "right": (2, 300),
        None: (20, 20),
        "alone": (200, 0),
        "few": (1, 1),
    }
    left = [(key, n // 2) for key, (size, _) in sizes.items() for n in range(size)]
    right = [(key, n // 2) for key, (_, size) in sizes.items() for n in range(size)]
    expected = [
        (k1, a, b) for (k1, a), (k2, b) in itertools.product(left, right) if k1 == k2
    ]
    if how == "left":
        expected += [(key, a, None) for key, a in left if key == "alone"]

    dfs = (
        splitting.createDataFrame(left, "key string, a int"),
        splitting.createDataFrame(right, "key string, b int"),
    )
    assert Counter(
        map(tuple, joins.salted_join(*dfs, "key", how).collect())
    ) == Counter(expected)


def test_salted_left_join_distributes_right_side_hot_key(splitting):
    left_df = splitting.range(3).selectExpr("'hot' AS key", "id AS a")
    right_df = splitting.range(4000).selectExpr("'hot' AS key", "id AS b")
    joined_df = joins.salted_join(left_df, right_df, "key", "left")
    partition_sizes = Counter(
        row[0] for row in joined_df.select(spark_partition_id()).collect()
    )
    assert partition_sizes.total() == 12_000
    assert max(partition_sizes.values()) < 3000


def test_salted_join_distributes_duplicate_rows(splitting):
    left_df = splitting.range(0, 4000, numPartitions=20).selectExpr("'hot' AS key")
    joined_df = joins.salted_join(
        left_df, splitting.sql("SELECT 'hot' AS key, 1 AS b"), "key"
    )
    partition_sizes = Counter(
        row[0] for row in joined_df.select(spark_partition_id()).collect()
    )
    assert partition_sizes.total() == 4000
    assert max(partition_sizes.values()) < 2000
