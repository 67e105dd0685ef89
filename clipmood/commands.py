"""Subcommands of ``python -m clipmood``.

Each command takes the run's ``Inputs`` first. Its remaining parameters become CLI arguments,
its docstring becomes the help text, and any DataFrame it returns is previewed.
"""

import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from clipmood.describers import STUB_DESCRIBER
from clipmood.functions.labels import is_rated
from clipmood.inputs import Inputs
from clipmood.jobs import corpus as corpus_jobs
from clipmood.jobs import (
    end_to_end,
    ingest,
    promote,
    refine,
    score,
    study,
    topics,
    validate,
)
from clipmood.jobs import train as training
from clipmood.jobs.describe import DescriptionStore
from clipmood.jobs.evaluate import (
    read_best_network_name,
    evaluate_dataset,
    record_best_network,
)
from clipmood.operators.describing import Describing
from clipmood.operators.network import DEFAULT_NETWORK
from clipmood.operators.profile import profile_nulls
from clipmood.plans import corpus, engagement, videos
from clipmood.queries import catalog
from clipmood.sources import schemas
from clipmood.sources.csv import validate_csv, write_csv
from clipmood.sources.models import regular
from clipmood.sources.scratch import new_scratch_path
from clipmood.sources.tables import (
    read_file_stream,
    read_lines,
    read_table,
    repartition_if_needed,
    write_table,
)
from clipmood.sources.versioned import VersionedTable
from clipmood.streaming.catalog import RESULT_READERS, start_stream
from clipmood.streaming.runner import Run
from clipmood.streaming.videos import start_description_stream, descriptions
from clipmood.training.networks import MAX_PASSES
from clipmood.training.word_vectors import SkipGram

COMMANDS: dict[str, Callable[..., DataFrame | None]] = {}


def _command(
    function: Callable[..., DataFrame | None],
) -> Callable[..., DataFrame | None]:
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@_command
def run_all(inputs: Inputs, *, output: str) -> DataFrame:
    """Build the corpus, train, evaluate, and score the described videos with the best network.

    Rerunning with the same --output resumes after the last completed stage.
    """
    return end_to_end.run(inputs, output)


@_command
def describe(
    inputs: Inputs,
    *,
    output: str,
    video_folder: str | None = None,
    describer: str = STUB_DESCRIBER,
    max_concurrent: int | None = None,
    cpus_per_task: int = 1,
    by_path: bool = False,
    store: str | None = None,
    retry: bool = False,
    files_per_wave: int | None = None,
    max_waves: int | None = None,
    problems: str | None = None,
) -> DataFrame:
    """Describe the videos in --video-list and write the list with its descriptions as CSV.

    Videos are read from --video-folder if given, otherwise from --video-files. --describer is the
    model loader, as module:function; with --by-path the model receives paths instead of bytes. With
    --store, results are persisted there after each batch and files already in it are skipped;
    --retry reprocesses failed and missing files. --problems is a directory for listing those files.
    """
    list_df = inputs.table("video_list")
    video_source = video_folder or inputs.table("video_files")
    config = Describing(
        pkgutil.resolve_name(describer), max_concurrent, cpus_per_task, by_path
    )
    result_store = DescriptionStore(
        inputs.spark, store or new_scratch_path(inputs.spark, "descriptions")
    )
    result_store.describe_new(
        list_df, video_source, config, files_per_wave, max_waves, retry
    )
    if problems:
        result_store.write_problems(problems)
    return result_store.write_list(list_df, output)


@_command
def score_video_files(
    inputs: Inputs,
    *,
    store: str,
    output: str,
    video_folder: str | None = None,
    describer: str = STUB_DESCRIBER,
    max_concurrent: int | None = None,
    cpus_per_task: int = 1,
    model: str = DEFAULT_NETWORK,
    retry: bool = False,
) -> DataFrame:
    """Describe the videos in --video-list as describe does, then clean and score the results."""
    list_df = inputs.table("video_list")
    video_source = video_folder or inputs.table("video_files")
    config = Describing(pkgutil.resolve_name(describer), max_concurrent, cpus_per_task)
    models = inputs.cleaner_and_scorer(model)
    return score.score_video_files(
        list_df, video_source, config, *models, store, output, model, retry
    )


@_command
def describe_downloads(
    inputs: Inputs,
    *,
    video_folder: str,
    output: str,
    describer: str = STUB_DESCRIBER,
    max_concurrent: int | None = None,
    cpus_per_task: int = 1,
    interval: str | None = None,
    files_per_batch: int = 10_000,
) -> DataFrame:
    """Describe each file that arrives in --video-folder once, even across restarts."""
    stream_df = read_file_stream(inputs.spark, video_folder, files_per_batch)
    config = Describing(pkgutil.resolve_name(describer), max_concurrent, cpus_per_task)
    start_description_stream(
        stream_df, config, Run(output, interval)
    ).awaitTermination()
    return descriptions(inputs.spark, output)


@_command
def ingest_csv(inputs: Inputs, *, source: str, output: str) -> DataFrame:
    """Convert a multi-line CSV export to a Parquet table, inferring the schema."""
    return ingest.ingest_csv(inputs.spark, source, output)


@_command
def check_table(inputs: Inputs, table: str, *, output: str) -> DataFrame:
    """Validate a table's CSV files against its schema and count malformed records per file.

    Valid records are written to TABLE.parquet under --output, malformed ones to quarantine.parquet.
    """
    scratch_path = new_scratch_path(inputs.spark, "checked")
    result = validate_csv(
        inputs.spark, inputs.path(table), schemas.TABLES[table], scratch_path
    )
    write_table(result.accepted, f"{output}/{table}.parquet")
    return (
        write_table(result.quarantined, f"{output}/quarantine.parquet")
        .groupBy("file")
        .count()
    )


@_command
def ingest_posts(
    inputs: Inputs, *, output: str, source: str | None = None
) -> DataFrame:
    """Ingest labelled posts and quarantine invalid lines.

    Lines are read from the CSV files at --source if given, otherwise from --post-csv-lines.
    """
    lines_df = (
        read_lines(inputs.spark, source) if source else inputs.table("post_csv_lines")
    )
    return ingest.ingest_post_lines(lines_df, output).counts


@_command
def build_corpus(inputs: Inputs, *, output: str, rated_only: bool = False) -> DataFrame:
    """Merge --short-posts, --forum-comments and --reviews into one cleaned corpus, as CSV.

    Unrated reviews are labelled positive unless --rated-only excludes them.
    """
    posts_df, comments_df, reviews_df = map(inputs.table, corpus.SOURCES)
    if rated_only:
        reviews_df = reviews_df.filter(is_rated("stars"))
    combined_df = corpus.union_sources(posts_df, comments_df, reviews_df)
    return corpus_jobs.write_corpus(combined_df, inputs.cleaner(), output)


@_command
def merge_corpus(inputs: Inputs, table: str, *, batch_number: int, output: str) -> None:
    """Insert new text-label pairs from short_posts, forum_comments or reviews into --output."""
    pairs_df = corpus.to_text_label_pairs(table, inputs.table(table))
    corpus_jobs.IncrementalCorpus(inputs.spark, output).merge(
        pairs_df, inputs.cleaner(), batch_number
    )


@_command
def build_vectors(inputs: Inputs, *, output: str) -> DataFrame:
    """Write the corpus as text vectors and labels, unless --output already has a complete table."""
    cleaner, vectors = inputs.cleaner_and_vectors()
    return corpus_jobs.write_vector_dataset(inputs.corpus(cleaner), vectors, output)


@_command
def export_vectors(inputs: Inputs, *, source: str, output: str) -> DataFrame:
    """Export a table of text vectors and labels as CSV, and show its summary statistics."""
    return corpus_jobs.export_vectors(read_table(inputs.spark, source), output)


@_command
def train(
    inputs: Inputs,
    *,
    output: str,
    source: str | None = None,
    min_count: int = 1,
    shrinkage: int = 0,
    max_passes: int = MAX_PASSES,
    spark_ml: bool = False,
) -> DataFrame:
    """Train and save word vectors and three networks, and show their test accuracy.

    --source is a cleaned corpus with the columns clean and category; if omitted, the corpus is
    built from the input tables. --shrinkage is the word frequency at which a vector is halved;
    vectors of rarer words shrink more. --spark-ml trains with Spark ML's estimators.
    """
    return training.train_models(
        _load_clean_corpus(inputs, source),
        output,
        SkipGram(min_count=min_count, shrinkage=shrinkage),
        max_passes=max_passes,
        learners=training.SPARK_ML if spark_ml else training.SHARDED,
    )


@_command
def import_models(
    inputs: Inputs, *, word2vec: str, classifiers: str, indexer: str, output: str
) -> None:
    """Import saved Spark ML models; --classifiers is a glob pattern such as 'old/mlp*'."""
    training.import_spark_ml_models(
        inputs.spark, word2vec, classifiers, indexer, output
    )


@_command
def continue_training(
    inputs: Inputs,
    *,
    output: str,
    source: str | None = None,
    model: str = DEFAULT_NETWORK,
) -> DataFrame:
    """Continue training a saved network on the cleaned corpus, resuming from --output."""
    corpus_df = _load_clean_corpus(inputs, source)
    scorer = inputs.scorer(model)
    return refine.continue_training(
        corpus_df, scorer.vectors, *scorer.networks, output
    ).sort("round_no")


@_command
def retrain(
    inputs: Inputs,
    *,
    output: str,
    source: str | None = None,
    model: str = DEFAULT_NETWORK,
) -> DataFrame:
    """Train and save a new network, then score the videos with the most accurate saved network.

    --model is the current network, used as the baseline for sentiment changes. Pass --output to
    score-videos as --best-of.
    """
    splits = corpus.materialize_split(_load_clean_corpus(inputs, source))
    networks_dir = inputs.path("saved_networks")
    cleaned_df = inputs.clean_videos()
    vectors = inputs.word_vectors()
    return promote.retrain_and_promote(
        *splits, cleaned_df, vectors, networks_dir, output, incumbent=model
    )


@_command
def evaluate(inputs: Inputs, *, source: str, output: str) -> DataFrame:
    """Evaluate each saved network on the test split of a vector table and write JSON reports."""
    cleaner = inputs.cleaner() if inputs.has("stop_words") else None
    return evaluate_dataset(
        inputs.spark, source, inputs.networks(regular), output, cleaner
    )


@_command
def compare(inputs: Inputs, *, output: str, source: str | None = None) -> DataFrame:
    """Rank all saved networks on the cleaned corpus and record the best for score-videos."""
    scorer = inputs.scorer(None)
    scored_df = scorer.score_with_each(_load_clean_corpus(inputs, source))
    return record_best_network(scored_df, scorer.networks, output)


@_command
def clean_videos(inputs: Inputs, *, output: str = "clean_videos") -> DataFrame:
    """Clean the text columns of --described-videos and write the complete rows as CSV."""
    return score.write_clean_videos(
        inputs.texts("described_videos"), inputs.cleaner(), output
    )


@_command
def score_videos(
    inputs: Inputs,
    *,
    model: str = DEFAULT_NETWORK,
    source: str = "clean_videos",
    output: str = "video_scores",
    best_of: str | None = None,
) -> DataFrame:
    """Predict the sentiment of each cleaned video and write the predictions as CSV.

    --best-of overrides --model with the network recorded in the output of the compare command.
    """
    model = read_best_network_name(inputs.spark, best_of) if best_of else model
    cleaned_df = repartition_if_needed(
        read_table(inputs.spark, source, schemas.CLEAN_VIDEOS)
    )
    return score.score_clean_videos(cleaned_df, inputs.scorer(model), output, model)


@_command
def score_texts(
    inputs: Inputs,
    *,
    source: str,
    text_column: str,
    output: str,
    model: str = DEFAULT_NETWORK,
) -> DataFrame:
    """Clean and score one raw text column of any table, and write the scores as Parquet."""
    df = repartition_if_needed(read_table(inputs.spark, source))
    return score.score_texts(
        df, text_column, *inputs.cleaner_and_scorer(model), model, output
    )


@_command
def upsert_scores(inputs: Inputs, *, output: str) -> None:
    """Score a batch of --described-videos and upsert it into the score table at --output."""
    score.LatestScoreStore(inputs.spark, output).upsert(inputs.scored_videos())


@_command
def report(
    inputs: Inputs, *, output: str, source: str = "video_scores/predictions"
) -> DataFrame:
    """Write sentiment counts and engagement statistics for saved predictions as CSV."""
    predictions_df = read_table(inputs.spark, source, schemas.VIDEO_PREDICTIONS)
    write_csv(
        engagement.compute_stats_by_sentiment(predictions_df), f"{output}/engagement"
    )
    return write_csv(
        videos.compute_sentiment_shares(predictions_df), f"{output}/sentiments"
    )


@_command
def study_report(
    inputs: Inputs, *, output: str, model: str = DEFAULT_NETWORK, strict: bool = False
) -> DataFrame:
    """Report word, sentiment, engagement and similarity statistics from two CSV exports.

    The exports are --described-videos and --human-summaries. Malformed records are quarantined, or
    fail the job with --strict.
    """
    export_paths = inputs.path("described_videos"), inputs.path("human_summaries")
    models = inputs.cleaner_and_scorer(model)
    return study.write_study_report(
        inputs.spark, *export_paths, *models, output, model, strict
    )


@_command
def draw_videos(
    inputs: Inputs, *, output: str, size: int = 100, seed: int = 777
) -> DataFrame:
    """Sample videos without --human-summaries by sentiment and write an annotation sheet."""
    latest_df = videos.current_rows(inputs.scored_videos())
    human_df = inputs.table("human_summaries")
    return validate.write_annotation_sheet(
        latest_df, human_df, inputs.cleaner(), output, size, seed
    )


@_command
def find_topics(inputs: Inputs, *, output: str, count: int = 20) -> DataFrame:
    """Cluster --described-videos by content, and write the cluster assignments and centroids."""
    described_df = inputs.texts("described_videos")
    return topics.write_topics(
        described_df, *inputs.cleaner_and_scorer(), output, count
    )


@_command
def check_summaries(inputs: Inputs, *, output: str) -> DataFrame:
    """Write the similarity between --human-summaries and generated summaries of the same video."""
    summary_dfs = inputs.texts("human_summaries"), inputs.texts("described_videos")
    return validate.write_similarities(
        *summary_dfs, *inputs.cleaner_and_vectors(), output
    )


@_command
def stream(
    inputs: Inputs,
    name: str,
    *,
    output: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Run a streaming job over files arriving in its input table directories.

    The jobs are corpus, review-accuracy, summary-similarity, scores, daily-sentiment,
    current-totals and object-words. Without an --interval such as '1 minute', the job processes all
    available files and stops. Restarting with the same --output resumes from its checkpoint.
    """
    start_stream(
        name, inputs, Run(output, interval), files_per_batch
    ).awaitTermination()
    return RESULT_READERS[name](inputs.spark, output)


@_command
def compact(inputs: Inputs, *, source: str) -> None:
    """Compact a versioned table; safe to run while its writer is active."""
    VersionedTable(inputs.spark, source).compact()


@_command
def query(inputs: Inputs, name: str, *, output: str | None = None) -> DataFrame:
    """Run a predefined query over the tables and models; --output saves the result as Parquet."""
    queries = catalog()
    if name not in queries:
        raise ValueError(
            f"unknown query {name!r}; there are {', '.join(sorted(queries))}"
        )
    result_df = queries[name](inputs.spark, inputs)
    return write_table(result_df, output) if output else result_df


@_command
def inspect(inputs: Inputs, *, source: str) -> DataFrame:
    """Show the schema, null counts and first rows of a Parquet or CSV table."""
    df = read_table(inputs.spark, source)
    df.printSchema()
    profile_nulls(df).show(len(df.columns))
    return df


def _load_clean_corpus(inputs: Inputs, source: str | None) -> DataFrame:
    return (
        read_table(inputs.spark, source, schemas.CLEAN_CORPUS)
        if source
        else inputs.corpus()
    )
