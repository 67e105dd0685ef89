"""Job that builds the final report of a video study from its input CSV files."""

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, desc, lit

from clipmood.operators.cleaning import TextCleaner
from clipmood.operators.network import DEFAULT_NETWORK
from clipmood.operators.reshape import explode_rows
from clipmood.operators.scoring import Scorer
from clipmood.plans import engagement, objects, summaries, videos
from clipmood.sources.csv import CsvValidationResult, validate_csv, write_csv
from clipmood.sources.schemas import COUNTERS, TABLES
from clipmood.sources.scratch import new_scratch_path, store
from clipmood.sources.tables import repartition_if_needed, write_table
from clipmood.threads import run_concurrently


def write_study_report(
    spark: SparkSession,
    described_csv: str,
    summaries_csv: str,
    cleaner: TextCleaner,
    scorer: Scorer,
    output: str,
    model_name: str = DEFAULT_NETWORK,
    strict: bool = False,
) -> DataFrame:
    """Write each report section as CSV, plus a combined ``section, item, measure, value`` table.

    Malformed records are written to ``quarantine`` with a reason and excluded from the analysis.
    With ``strict``, any malformed record raises ``ValueError`` before any output is written.
    """
    paths = {"described_videos": described_csv, "human_summaries": summaries_csv}

    def validate_input(table: str) -> tuple[CsvValidationResult, tuple[str, int, int]]:
        result = validate_csv(
            spark, paths[table], TABLES[table], new_scratch_path(spark, "checked")
        )
        return result, (table, result.accepted.count(), result.quarantined.count())

    validated, counts = zip(
        *run_concurrently(
            spark, *[functools.partial(validate_input, name) for name in paths]
        )
    )
    for result, (table, _, n_invalid) in zip(validated, counts, strict=True):
        if strict and n_invalid:
            reason = result.quarantined.first().reason
            raise ValueError(
                f"{paths[table]} has {n_invalid} unreadable records, such as: {reason}"
            )
    for result, table in zip(validated, paths, strict=True):
        result.quarantined.write.parquet(f"{output}/quarantine/{table}.parquet")

    # The report does not use row IDs and exports may omit them, so fill in placeholders.
    described = repartition_if_needed(validated[0].accepted).withColumn(
        "result_id", lit(0)
    )
    human_summaries = validated[1].accepted.withColumn("summary_id", lit(0))
    scored = videos.score_videos(described, cleaner, scorer, model_name)
    scored = store(scored.select("object_words", "prediction", *COUNTERS))
    pairs = summaries.with_similarity(
        summaries.join_summaries(human_summaries, described, cleaner), scorer.vectors
    )
    input_counts = spark.createDataFrame(
        counts, "table string, n_accepted long, n_quarantined long"
    )
    word_counts = objects.count_rows_by_word(scored).sort(desc("n_rows"), "word")
    sections = {
        "input": (input_counts, ["table"]),
        "object_word_counts": (word_counts, ["word"]),
        "video_sentiment_counts": (
            videos.compute_sentiment_shares(scored),
            ["sentiment"],
        ),
        "engagement_by_sentiment": (
            engagement.compute_stats_by_sentiment(scored),
            ["sentiment", "counter"],
        ),
        "summary_similarity_stats": (summaries.compute_similarity_stats(pairs), []),
    }
    write = functools.partial(_write_section, output)
    write_tasks = [
        functools.partial(write, name, *section) for name, section in sections.items()
    ]
    report = functools.reduce(DataFrame.union, run_concurrently(spark, *write_tasks))
    return write_table(report, f"{output}/report.parquet")


def _write_section(
    output: str, name: str, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Write a section as CSV and return it unpivoted to one row per item and measure."""
    measures = table.drop("prediction", *keys).columns
    return write_csv(table, f"{output}/{name}").select(
        lit(name).alias("section"),
        (concat_ws(":", *keys) if keys else lit("all")).alias("item"),
        explode_rows({"measure": c, "value": col(c).cast("double")} for c in measures),
    )
