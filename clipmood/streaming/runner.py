"""Start streaming queries that keep their checkpoints and results under one output folder."""

import contextlib
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clipmood.sources.versioned import VersionedTable

# Keep unbounded state on disk in RocksDB, and upload only each batch's changelog.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class Run(NamedTuple):
    """Runs a streaming query with a given trigger and a folder for its tables and checkpoint.

    Without an ``interval`` such as '1 minute', the query processes all available data and stops.
    ``partitions`` is fixed at the first start; it defaults to the session's shuffle partitions.
    Restarting with the same ``output`` resumes from the checkpoint.
    """

    output: str
    interval: str | None = None
    partitions: int | None = None

    def start(
        self,
        stream_df: DataFrame,
        on_batch: Callable[[DataFrame, int], object],
        settings: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Pass each micro-batch and its ID to ``on_batch``, which must be idempotent per ID."""
        trigger_options = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        settings = dict(settings or {})
        if self.partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.partitions)
        writer = stream_df.writeStream.foreachBatch(on_batch).trigger(**trigger_options)
        # A query copies the session config when it starts, so a temporary override is enough.
        with _override_conf(stream_df.sparkSession, settings):
            return writer.start(checkpointLocation=f"{self.output}/progress")


@contextlib.contextmanager
def _override_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def make_batch_writer(
    table: VersionedTable, transform: Callable[[DataFrame], DataFrame] = lambda df: df
) -> Callable[[DataFrame, int], None]:
    """Return a ``foreachBatch`` function that writes a stateful stream's output exactly once."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_version(batch_id):
            # Already committed, but the batch must be recomputed to update the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.add(transform(batch_df), batch_id)

    return write_batch


class IncrementalAggregation(NamedTuple):
    """An aggregation whose measures (e.g. sum, min, max) can be reapplied to partial results."""

    schema: str
    keys: Sequence[str]
    measures: Mapping[str, Callable[[str], Column]]

    def table(self, spark: SparkSession, output: str) -> VersionedTable:
        """Return a table that stores partial aggregates per batch and merges them on read."""

        def merge_partials(df: DataFrame) -> DataFrame:
            return self.aggregate(df, F.max("version").alias("version"))

        return VersionedTable(spark, f"{output}/totals", self.schema, merge_partials)

    def aggregate(self, df: DataFrame, *extra_measures: Column) -> DataFrame:
        measures = [
            measure(name).alias(name) for name, measure in self.measures.items()
        ]
        return df.groupBy(*self.keys).agg(*measures, *extra_measures)

    def keep_current(
        self,
        stream_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        run: Run,
    ) -> StreamingQuery:
        """Apply ``transform`` to each batch, aggregate it and write only the affected keys.

        The query is stateless and has no watermark. Late rows are always counted, and the lookup
        tables can be any size and can grow or shrink between restarts.
        """
        table = self.table(stream_df.sparkSession, run.output)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            table.add(self.aggregate(transform(batch_df)), batch_id)

        return run.start(stream_df, write_batch)
