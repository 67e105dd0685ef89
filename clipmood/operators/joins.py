"""Join helpers for cases that Spark plans poorly: skewed keys, wide rows and few groups."""

import pyarrow as pa
from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

HOT_KEY_ROWS_SETTING = "spark.clipmood.hotKeyRows"
HOT_KEY_ROWS = 1000
MAX_BROADCAST_KEYS = 4_000_000
# More shards per shuffle partition would add replication without improving task balance.
_SHARDS_PER_PARTITION = 8


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join. Needed for vector tables, as Spark sizes an array as one element."""
    return df.hint("merge")


def prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter ``df`` with a null-safe semi join on all columns of the materialized ``keys``.

    Only hashes are compared, so false positives are possible. Up to ``MAX_BROADCAST_KEYS`` hashes
    are broadcast, so a small batch never triggers a shuffle of a large table.
    """
    key_hash = xxhash64(*keys.columns)
    distinct_hashes = keys.select(key_hash.alias("_wanted")).distinct()
    if keys.count() <= MAX_BROADCAST_KEYS:
        distinct_hashes = broadcast(distinct_hashes)
    return df.join(distinct_hashes, key_hash == col("_wanted"), "semi")


def cogroup_by_partition_id(
    left: DataFrame, left_id: str, right: DataFrame, right_id: str, n_partitions: int
) -> PandasCogroupedOps:
    """Cogroup on zero-based group ID columns, with one partition per group.

    With a few large groups, hash partitioning would put several in one task and leave others idle.
    """
    left_groups = left.repartitionById(n_partitions, left_id).groupBy(left_id)
    return left_groups.cogroup(
        right.repartitionById(n_partitions, right_id).groupBy(right_id)
    )


def salted_join(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run a null-safe inner or left join on one column, salting skewed keys.

    Adaptive execution detects skew by input bytes and cannot split the right side of a left join,
    so skew is measured here by output rows per key. The larger side of a hot key is salted across
    shards, and the smaller side is replicated to each. Only keys above the target shard size are
    salted. There cannot be more such keys than shards, which bounds the broadcast.
    """
    # Wrap the join key in a struct for null-safe equality.
    left = left.withColumn("_key", struct(key))
    right = right.withColumn("_key", struct(key)).drop(key)
    hot_key_table = _find_hot_keys(left, right)
    if hot_key_table.num_rows == 0:
        return left.join(right, "_key", how).drop("_key")

    hot_keys = broadcast(left.sparkSession.createDataFrame(hot_key_table))
    left = _salt_keys(left, hot_keys, "left")
    right = (
        _salt_keys(right, hot_keys, "right")
        .drop("_is_copy")
        .withColumn("_is_met", lit(True))
    )
    joined = left.join(hint_shuffle_join(right), "_key", how)
    # A replicated left row always matches in some shard, so drop its unmatched replicas.
    return joined.where("_is_met OR NOT _is_copy").drop("_key", "_is_copy", "_is_met")


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _find_hot_keys(left: DataFrame, right: DataFrame) -> pa.Table:
    """Return each hot key with its shard count and the side to replicate."""
    min_shard_rows = int(
        left.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(HOT_KEY_ROWS))
    )
    all_keys = left.selectExpr("_key", "true AS is_left").union(
        right.selectExpr("_key", "false")
    )
    counts = all_keys.groupBy("_key").agg(
        greatest(count_if("is_left"), lit(1)).alias("n_left"),
        greatest(count_if(~col("is_left")), lit(1)).alias("n_right"),
    )
    n_joined = col("n_left").cast("double") * col("n_right")
    n_shards = _SHARDS_PER_PARTITION * _get_shuffle_partitions(left)
    target_rows = greatest(
        counts.agg(F.sum(n_joined)).scalar() / n_shards, lit(min_shard_rows)
    )
    hot_keys = counts.withColumn("shares", n_joined / target_rows).where("shares > 1")
    key_shards = least(ceil("shares"), greatest("n_left", "n_right"))
    side = when(col("n_left") < col("n_right"), "left").otherwise("right")
    return hot_keys.select(
        "_key", key_shards.alias("_shards"), side.alias("_copied")
    ).toArrow()


def _salt_keys(df: DataFrame, hot_keys: DataFrame, side: str) -> DataFrame:
    """Salt ``_key`` with a shard number and flag replicated rows in ``_is_copy``."""
    is_replicated = col("_copied").eqNullSafe(side)
    # The salt ignores row order, so retries are stable. The partition ID spreads duplicate rows.
    row_hash = xxhash64(spark_partition_id(), *[f"`{name}`" for name in df.columns])
    salts = (
        when(col("_shards").isNull(), array(lit(0)))
        .when(is_replicated, sequence(lit(0), col("_shards") - 1))
        .otherwise(array(pmod("_lot", "_shards")))
    )
    salted = (
        df.withColumn("_lot", row_hash)
        .join(hot_keys, "_key", "left")
        .withColumn("_shard", explode(salts))
        .withColumns({"_key": struct("_key", "_shard"), "_is_copy": is_replicated})
        .drop("_lot", "_shard", "_shards", "_copied")
    )
    # A fixed partition count stops AQE from coalescing shards with small input but large output.
    return salted.repartition(_get_shuffle_partitions(df), "_key")
