"""Jobs that write evaluation reports and record which network to use for scoring."""

from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clipmood.operators.cleaning import TextCleaner
from clipmood.operators.network import Network
from clipmood.operators.scoring import score_features
from clipmood.plans.corpus import with_train_test_split
from clipmood.plans.evaluation import build_classification_report, ranking, tally
from clipmood.sources import files
from clipmood.sources.schemas import VECTOR_DATASET, to_ddl
from clipmood.sources.scratch import checkpoint
from clipmood.sources.tables import resolve_data_path, read_table


def write_reports(
    scored: DataFrame, networks: Sequence[Network], output: str
) -> DataFrame:
    """Write a ``<model name>.json`` report per network from test rows scored by every network."""
    reports = checkpoint(build_classification_report(tally(scored, networks)))
    for report in reports.collect():
        path = f"{output}/{quote(report.model_name, safe='')}.json"
        files.write_json(scored.sparkSession, path, report.asDict())
    return reports


def evaluate_dataset(
    spark: SparkSession,
    dataset_path: str,
    networks: Sequence[Network],
    output: str,
    cleaner: TextCleaner | None = None,
) -> DataFrame:
    """Write reports for the test split of a stored table with ``features`` and ``category``.

    The ``side`` column identifies the test rows. If it is absent, the split used in training is
    recomputed from ``clean``, or from ``clean_text`` given the cleaner used in training. Raises
    ``ValueError`` if a required column is missing and cannot be derived.
    """
    df = _read_dataset(spark, dataset_path)
    if not {"side", "clean"} & {*df.columns} and "clean_text" in df.columns and cleaner:
        df = cleaner.clean(df, clean="clean_text")
    if "side" not in df.columns and "clean" in df.columns:
        df = with_train_test_split(df.dropna(subset=["clean"]))
    if missing_columns := sorted({"category", "features", "side"} - {*df.columns}):
        raise ValueError(
            f"the table at {dataset_path} lacks {', '.join(missing_columns)}"
        )
    test_df = df.filter(col("side") == "test").select("category", "features")
    return write_reports(score_features(test_df, networks), networks, output)


def _read_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Read the dataset with its stored columns, falling back to the declared schema.

    The fallback is needed because an empty table partitioned by ``side`` has no data files.
    """
    fallback = spark.read.schema(to_ddl(VECTOR_DATASET)).parquet(
        resolve_data_path(spark, path)
    )
    return (
        read_table(spark, path, VECTOR_DATASET) if fallback.inputFiles() else fallback
    )


def record_best_network(
    scored: DataFrame, networks: Sequence[Network], output: str
) -> DataFrame:
    """Write the network ranking to ``comparison.json`` and the best to ``best_network.json``."""
    ranked = checkpoint(ranking(tally(scored, networks)))
    comparison = sorted(
        (row.asDict() for row in ranked.collect()), key=lambda row: row["place"]
    )
    files.write_json(scored.sparkSession, f"{output}/comparison.json", comparison)
    files.write_json(scored.sparkSession, f"{output}/best_network.json", comparison[0])
    return ranked


def read_best_network_name(spark: SparkSession, folder: str) -> str:
    """Return the model name that ``record_best_network`` wrote to the folder."""
    best = spark.read.json(
        f"{folder}/best_network.json", "model_name string", multiLine=True
    )
    return best.first().model_name
