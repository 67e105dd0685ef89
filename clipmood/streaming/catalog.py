"""Registry of streaming jobs by name. Each reads from the folders given by ``Inputs``."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from clipmood.inputs import Inputs
from clipmood.plans.corpus import SOURCES, union_sources
from clipmood.sources.schemas import TABLES
from clipmood.sources.tables import read_stream
from clipmood.streaming import texts, videos
from clipmood.streaming.runner import Run

# Maps each job name to the function that reads its output.
RESULT_READERS = {
    "corpus": texts.grown_corpus,
    "review-accuracy": texts.review_accuracy,
    "summary-similarity": texts.similarities,
    "scores": videos.outcomes,
    "daily-sentiment": videos.daily_sentiment,
    "current-totals": videos.current_totals,
    "object-words": videos.object_words,
}


def start_stream(
    name: str, inputs: Inputs, run: Run, files_per_batch: int | None = None
) -> StreamingQuery:
    def stream_table(table: str) -> DataFrame:
        return read_stream(
            inputs.spark, inputs.path(table), TABLES[table], files_per_batch
        )

    def start_scoring_job(
        job: Callable[..., StreamingQuery], table: str
    ) -> StreamingQuery:
        return job(stream_table(table), *inputs.cleaner_and_scorer(), run)

    match name:
        case "corpus":
            return texts.start_corpus_stream(
                union_sources(*map(stream_table, SOURCES)), inputs.cleaner(), run
            )
        case "review-accuracy":
            return start_scoring_job(texts.track_review_accuracy, "reviews")
        case "summary-similarity":
            streams = stream_table("human_summaries"), stream_table("described_videos")
            return texts.start_similarity_stream(
                *streams, *inputs.cleaner_and_vectors(), run
            )
        case "scores":
            return start_scoring_job(videos.score_arrivals, "described_videos")
        case "daily-sentiment":
            return start_scoring_job(videos.track_daily_sentiment, "described_videos")
        case "current-totals":
            return start_scoring_job(videos.track_current_totals, "described_videos")
        case "object-words":
            return videos.start_object_word_stream(
                stream_table("described_videos"), inputs.cleaner(), run
            )
    raise ValueError(f"unknown stream {name!r}; there are {', '.join(RESULT_READERS)}")
