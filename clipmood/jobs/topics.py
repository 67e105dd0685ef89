"""Job that clusters videos into topics."""

from pyspark.sql import DataFrame

from clipmood.operators.cleaning import TextCleaner
from clipmood.operators.scoring import Scorer
from clipmood.plans.objects import cluster_topics
from clipmood.plans.videos import score_videos
from clipmood.sources.tables import write_table
from clipmood.threads import run_concurrently


def write_topics(
    described: DataFrame,
    cleaner: TextCleaner,
    scorer: Scorer,
    output: str,
    n_topics: int = 20,
) -> DataFrame:
    """Write each description's cluster assignment and sentiment, plus the cluster means."""
    scored = score_videos(described, cleaner, scorer)
    cluster_input = scored.select("result_id", "object_clean", "sentiment")
    assignments, clusters = cluster_topics(cluster_input, scorer.vectors, n_topics)
    assignments = assignments.select(
        "result_id", "cluster_id", "squared_distance", "sentiment"
    )
    saved_assignments, _ = run_concurrently(
        described.sparkSession,
        lambda: write_table(assignments, f"{output}/members.parquet"),
        lambda: write_table(clusters, f"{output}/cluster_means.parquet"),
    )
    return saved_assignments
