"""Jobs that ingest raw CSV into typed Parquet tables."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    btrim,
    col,
    count,
    left,
    length,
    lit,
    replace,
    substr,
    substring_index,
    when,
)

from clipmood.operators.profile import NullReport
from clipmood.sources import files
from clipmood.sources.csv import infer_csv
from clipmood.sources.tables import write_table
from clipmood.threads import run_concurrently

log = logging.getLogger(__name__)

POST_HEADER = "clean_text,category"

# Spark's CSV parser would silently repair stray quotes, so lines are validated with regexes.
# Possessive quantifiers never backtrack, so a line of any length is matched in linear time.
_NON_EMPTY_FIELD = r'(?:"(?:[^"]++|"")++"|[^",]++)'
_FIELD = rf'(?:{_NON_EMPTY_FIELD}|""|)'
_CATEGORY_FIELD = r'("?)(?:-1|0|1)(?:\.0)?\1'


class IngestedPosts(NamedTuple):
    valid: DataFrame
    quarantine: DataFrame
    counts: DataFrame


def ingest_csv(spark: SparkSession, csv_path: str, output: str) -> DataFrame:
    """Convert a CSV export to ``table.parquet`` and report its inferred schema and null counts."""
    null_report = NullReport()
    df = write_table(
        null_report.watch("table", infer_csv(spark, csv_path)),
        f"{output}/table.parquet",
    )
    log.info("schema found: %s", df.schema.simpleString())
    report = {"schema": dict(df.dtypes), **null_report.finish()["table"]}
    files.write_json(spark, f"{output}/report.json", report)
    return df


def ingest_post_lines(lines: DataFrame, output: str) -> IngestedPosts:
    """Write the valid posts, the quarantined lines, and line counts by file and status.

    Each ``raw_line`` except the header must contain a text and a category. Invalid lines are
    quarantined with the first ``reason`` that applies: 'malformed' (not exactly two well-formed
    fields), 'missing' (an empty field) or 'bad_category'.
    """
    records = lines.filter(col("raw_line") != POST_HEADER)
    is_valid = _matches_fields(_NON_EMPTY_FIELD, _CATEGORY_FIELD)
    reason = (
        when(~_matches_fields(_FIELD, _FIELD), "malformed")
        .when(~_matches_fields(_NON_EMPTY_FIELD, _NON_EMPTY_FIELD), "missing")
        .otherwise("bad_category")
    )
    invalid = records.filter(~is_valid).withColumn("reason", reason)
    valid, quarantine = run_concurrently(
        lines.sparkSession,
        lambda: write_table(
            _parse_posts(records.filter(is_valid)), f"{output}/posts.parquet"
        ),
        lambda: write_table(invalid, f"{output}/quarantine.parquet"),
    )
    statuses = valid.select("file_name", lit("ok").alias("status")).union(
        quarantine.select("file_name", "reason")
    )
    counts = statuses.groupBy("file_name", "status").agg(count("*").alias("n_lines"))
    return IngestedPosts(
        valid, quarantine, write_table(counts, f"{output}/counts.parquet")
    )


def _matches_fields(text_pattern: str, category_pattern: str) -> Column:
    return col("raw_line").rlike(rf"\A{text_pattern},{category_pattern}\z")


def _parse_posts(valid_lines: DataFrame) -> DataFrame:
    # A valid category contains no comma, so the last comma is the field delimiter.
    category = substring_index("raw_line", ",", -1)
    text = left("raw_line", length("raw_line") - length(category) - 1)
    unquoted = replace(substr(text, lit(2), length(text) - 2), lit('""'), lit('"'))
    fields = {
        "clean_text": when(col("raw_line").startswith('"'), unquoted).otherwise(text),
        "category": btrim(category, lit('"')).cast("double").cast("int"),
    }
    return valid_lines.withColumns(fields).drop("raw_line")
