"""Missing-value profiling: counts nulls, and NaN in floating-point columns."""

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import arrays_zip, count, count_if, expr, inline, lit
from pyspark.sql.types import DoubleType, FloatType

from clipmood.sources import files

log = logging.getLogger(__name__)


def _build_missing_conditions(df: DataFrame) -> list[str]:
    float_types = (FloatType, DoubleType)
    return [
        f"`{field.name}` IS NULL"
        + (
            f" OR isnan(`{field.name}`)"
            if isinstance(field.dataType, float_types)
            else ""
        )
        for field in df.schema
    ]


def _count_missing(df: DataFrame) -> Column:
    counts = ", ".join(
        f"count_if({condition})" for condition in _build_missing_conditions(df)
    )
    return expr(f"array({counts})").alias("n_missing")


def profile_nulls(df: DataFrame) -> DataFrame:
    """Return one row per column: ``n_rows``, ``n_missing`` and ``n_complete`` (complete rows)."""
    has_missing = expr(" OR ".join(_build_missing_conditions(df)))
    totals = df.agg(
        count("*").alias("n_rows"),
        count_if(~has_missing).alias("n_complete"),
        _count_missing(df),
    )
    per_column = inline(arrays_zip(lit(df.columns), "n_missing"))
    profile = totals.select(
        "n_rows", "n_complete", per_column.alias("column_name", "n_missing")
    )
    return profile.select("column_name", "n_rows", "n_missing", "n_complete")


class NullReport:
    """Row counts and missing/non-missing value counts for each stage of a job."""

    def __init__(self):
        self._stages: dict[str, tuple[list[str], Callable[[], Mapping]]] = {}

    def watch(self, stage: str, df: DataFrame) -> DataFrame:
        """Attach an observation that collects counts on the first action, with no extra scan."""
        observation = Observation()
        self._stages[stage] = (df.columns, lambda: observation.get)
        return df.observe(
            observation, count(lit(1)).alias("n_rows"), _count_missing(df)
        )

    def scan(self, stage: str, df: DataFrame) -> None:
        """Compute counts eagerly, for DataFrames that no action in the job reads in full."""
        counts = df.agg(count("*").alias("n_rows"), _count_missing(df)).first()
        self._stages[stage] = (df.columns, counts.asDict)

    def finish(self) -> dict[str, dict]:
        """Log and return each stage's counts. All observed DataFrames must have been read."""
        report = {}
        for stage, (columns, get_counts) in self._stages.items():
            counts = get_counts()
            missing = dict(zip(columns, counts["n_missing"], strict=True))
            present = {name: counts["n_rows"] - n for name, n in missing.items()}
            report[stage] = {
                "n_rows": counts["n_rows"],
                "n_missing": missing,
                "n_present": present,
            }
            log.info("%s: %d rows, missing values %s", stage, counts["n_rows"], missing)
        return report

    def save(self, spark: SparkSession, output_dir: str) -> None:
        """Finish the report and write it to a file that Spark skips when reading the directory."""
        files.write_json(spark, f"{output_dir}/_null_counts.json", self.finish())
