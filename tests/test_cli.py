"""End-to-end tests that chain CLI commands as a user would, starting from CSV files."""

import json
from collections import Counter
from pathlib import Path

import pandas as pd
import pyarrow.csv
import pyarrow.parquet
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import StringIndexer, Word2Vec
from pyspark.sql.functions import col, split

from clipmood.cli import main
from clipmood.commands import COMMANDS
from clipmood.inputs import Inputs
from clipmood.jobs.corpus import IncrementalCorpus
from clipmood.jobs.score import LatestScoreStore
from clipmood.queries import catalog
from tests import by_hand, made_up

pytestmark = pytest.mark.usefixtures("spark")


def _run_cli(command: str, *args: str, **options) -> None:
    flags = [
        f"--{name.replace('_', '-')}" + ("" if value is True else f"={value}")
        for name, value in options.items()
    ]
    main([command, *args, *flags])


def _write_csv_tables(output_dir: Path, *table_names: str) -> dict[str, Path]:
    paths = {name: output_dir / f"{name}.csv" for name in table_names}
    for name, path in paths.items():
        pyarrow.csv.write_csv(made_up.table(name), path)
    return paths


def _read_csv_output(output_dir: Path) -> pd.DataFrame:
    return pd.concat(map(pd.read_csv, output_dir.glob("*.csv")))


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert "--tables" in capsys.readouterr().out


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs/queries.md").read_text()
    assert [name for name in catalog() if f"| `{name}` |" not in query_docs] == []


def test_pipeline_from_labelled_csv_to_video_report(made_up_dir, tmp_path):
    sources = _write_csv_tables(tmp_path, "short_posts", "forum_comments", "reviews")
    corpus_dir = tmp_path / "corpus"
    models_dir = tmp_path / "models"
    _run_cli("build-corpus", tables=made_up_dir, **sources, output=corpus_dir)
    assert list(_read_csv_output(corpus_dir / "corpus")) == [
        "clean_text",
        "category",
        "clean",
    ]
    expected = Counter((row["clean"], row["category"]) for row in by_hand.corpus())
    assert (
        Counter(_read_csv_output(corpus_dir / "clean_corpus").itertuples(index=False))
        == expected
    )

    _run_cli("train", source=corpus_dir / "clean_corpus", output=models_dir)
    dataset_path = models_dir / "vector_dataset.parquet"
    _run_cli(
        "evaluate", models=models_dir, source=dataset_path, output=tmp_path / "reports"
    )
    for name, accuracy in json.loads(
        (models_dir / "accuracies.json").read_text()
    ).items():
        report = json.loads((tmp_path / f"reports/{name}.json").read_text())
        assert report["hamming_loss"] == pytest.approx(1 - accuracy)

    ranking_dir = tmp_path / "ranking"
    videos_dir = tmp_path / "videos"
    scores_dir = tmp_path / "scores"
    _run_cli(
        "compare",
        models=models_dir,
        source=corpus_dir / "clean_corpus",
        output=ranking_dir,
    )
    _run_cli(
        "clean-videos",
        tables=made_up_dir,
        **_write_csv_tables(tmp_path, "described_videos"),
        output=videos_dir,
    )
    _run_cli(
        "score-videos",
        models=models_dir,
        best_of=ranking_dir,
        source=videos_dir,
        output=scores_dir,
    )
    predictions = _read_csv_output(scores_dir / "predictions")
    assert len(predictions) == len(by_hand.videos())
    assert {
        *_read_csv_output(videos_dir),
        "tokens",
        "features",
        "p_normal",
        "prediction",
    } <= set(predictions)
    null_counts = json.loads((scores_dir / "_null_counts.json").read_text())
    assert (
        null_counts["after_vectors"]["n_present"]["features"]
        == null_counts["before_vectors"]["n_rows"]
    )

    _run_cli("report", source=scores_dir / "predictions", output=tmp_path / "report")
    counts = (
        _read_csv_output(tmp_path / "report/sentiments").set_index("sentiment").n_rows
    )
    assert counts.to_dict() == Counter(predictions.sentiment)
    statistics = _read_csv_output(tmp_path / "report/engagement").set_index(
        ["sentiment", "counter"]
    )
    play_counts = predictions.play_count[predictions.sentiment == "negative"]
    assert statistics.p50["negative", "play_count"] == play_counts.median()


def test_rated_only_excludes_unrated_reviews(tmp_path):
    empty_posts_path = tmp_path / "posts.csv"
    reviews_path = tmp_path / "reviews.csv"
    empty_posts_path.write_text("clean_text,clean_comment,category\n")
    reviews_path.write_text("text,stars\nred hot soup,1\ncold wet day,\n")
    post_sources = dict.fromkeys(["short_posts", "forum_comments"], empty_posts_path)
    _run_cli(
        "build-corpus",
        **post_sources,
        reviews=reviews_path,
        rated_only=True,
        output=tmp_path,
    )
    assert _read_csv_output(tmp_path / "clean_corpus").values.tolist() == [
        ["red hot soup", -1]
    ]


def test_imported_models_match_spark_ml_probabilities(spark, inputs, cleaner, tmp_path):
    # Negating the categories makes the indexer's label order negative, positive, normal.
    negated_label = (0.0 - col("category")).cast("string")
    corpus_df = inputs.corpus(cleaner).withColumns(
        {"words": split("clean", " "), "class": negated_label}
    )
    stages = [
        Word2Vec(
            vectorSize=8, minCount=5, inputCol="words", outputCol="features", seed=1
        ),
        StringIndexer(inputCol="class", outputCol="label"),
        MultilayerPerceptronClassifier(layers=[8, 4, 3], maxIter=5, seed=1),
    ]
    pipeline_model = Pipeline(stages=stages).fit(corpus_df)
    paths = {name: tmp_path / name for name in ("word2vec", "indexer", "classifiers")}
    for stage, path in zip(pipeline_model.stages, paths.values(), strict=True):
        stage.save(str(path))

    _run_cli("import-models", **paths, output=tmp_path / "models")
    scorer = Inputs(spark, str(tmp_path / "models")).scorer(None)
    for row in scorer.score(
        pipeline_model.transform(corpus_df), "mlp_layers8_4_3"
    ).collect():
        assert row.probabilities == pytest.approx(row.probability.toArray()[[1, 0, 2]])


@pytest.mark.parametrize(
    ("options", "complaint"),
    [
        ({"text_column": "body"}, "no column"),
        ({"text_column": "text", "model": "x"}, "unknown"),
    ],
)
def test_scoring_rejects_invalid_options_before_writing(
    made_up_dir, tmp_path, options, complaint
):
    source = f"{made_up_dir}/reviews.parquet"
    with pytest.raises(ValueError, match=complaint):
        _run_cli(
            "score-texts",
            tables=made_up_dir,
            source=source,
            output=tmp_path / "out",
            **options,
        )
    assert not (tmp_path / "out").exists()


def test_check_summaries_reports_null_counts_for_csv_inputs(made_up_dir, tmp_path):
    sources = _write_csv_tables(tmp_path, "human_summaries", "described_videos")
    _run_cli("check-summaries", tables=made_up_dir, **sources, output=tmp_path / "out")
    descriptions_per_url = Counter(
        row["web_video_url"] for row in made_up.ROWS["described_videos"]
    )
    match_counts = [
        descriptions_per_url[row["web_video_url"]]
        for row in made_up.ROWS["human_summaries"]
    ]
    null_counts = json.loads((tmp_path / "out/_null_counts.json").read_text())
    assert null_counts["human_summaries"]["n_rows"] == len(match_counts)
    assert null_counts["pairs"]["n_present"]["result_id"] == sum(match_counts)
    assert null_counts["pairs"]["n_missing"]["result_id"] == match_counts.count(0)


def test_describe_csv_video_list_with_and_without_store(made_up_dir, tmp_path):
    options = {
        "tables": made_up_dir,
        **_write_csv_tables(tmp_path, "video_list"),
        "max_concurrent": 2,
    }
    _run_cli("describe", **options, output=tmp_path / "all")
    assert Counter(_read_csv_output(tmp_path / "all").status) == {
        "ok": 11,
        "failed": 5,
        "missing": 3,
    }
    store_options = {
        "store": tmp_path / "store",
        "describer": "clipmood.describers:load_wordy_stand_in",
    }
    _run_cli(
        "describe",
        **options,
        **store_options,
        output=tmp_path / "list",
        problems=tmp_path / "problems",
    )
    assert set(_read_csv_output(tmp_path / "problems/missing").file_name) == {
        "BRIGHT.clip",
        "gone.clip",
    }
    assert Counter(_read_csv_output(tmp_path / "list").status) == {
        "ok": 11,
        "failed": 5,
        "missing": 3,
    }
    _run_cli(
        "clean-videos", described_videos=tmp_path / "list", output=tmp_path / "clean"
    )


def test_query_accepts_table_paths_and_defaults_to_english_stop_words(tmp_path):
    videos_path = tmp_path / "videos.csv"
    header = "summary,object,playCount,commentCount,diggCount,shareCount"
    videos_path.write_text(f"{header}\none two three,the red hat and the dog,1,1,1,1\n")
    options = {
        "tables": tmp_path,
        "described_videos": videos_path,
        "output": tmp_path / "out",
    }
    _run_cli("query", "object_word_counts", **options)
    assert sorted(pd.read_parquet(tmp_path / "out").word) == ["dog", "hat", "red"]


def test_vectors_are_stored_and_exported(made_up_dir, tmp_path):
    _run_cli("build-vectors", tables=made_up_dir, output=tmp_path / "vectors")
    _run_cli("export-vectors", source=tmp_path / "vectors", output=tmp_path / "export")
    stored = pd.read_parquet(next(tmp_path.glob("vectors/attempt-*"))).features
    exported = _read_csv_output(tmp_path / "export").features
    assert sorted(map(json.loads, exported)) == sorted(map(list, stored))


def test_batches_are_merged_into_stored_tables(spark, made_up_dir, tmp_path):
    corpus_dir = str(tmp_path / "corpus")
    scores_dir = str(tmp_path / "scores")
    _run_cli(
        "merge-corpus", "reviews", tables=made_up_dir, batch_number=1, output=corpus_dir
    )
    assert IncrementalCorpus(spark, corpus_dir).read().count() == len(
        by_hand.corpus(["reviews"])
    )
    _run_cli("upsert-scores", tables=made_up_dir, output=scores_dir)
    n_videos = len({video["video_id"] for video in by_hand.videos()})
    assert LatestScoreStore(spark, scores_dir).read().count() == n_videos


def test_runs_query_and_stream_by_name(made_up_dir, tmp_path, capsys):
    _run_cli(
        "query",
        "video_sentiment_counts",
        tables=made_up_dir,
        output=tmp_path / "counts",
    )
    counts = pd.read_parquet(tmp_path / "counts").set_index("sentiment").n_rows
    assert counts.to_dict() == Counter(video["sentiment"] for video in by_hand.videos())
    _run_cli("inspect", source=tmp_path / "counts")
    assert "n_missing" in capsys.readouterr().out

    landing_dir = tmp_path / "landing"
    pyarrow.parquet.write_to_dataset(made_up.table("described_videos"), landing_dir)
    _run_cli(
        "stream",
        "scores",
        tables=made_up_dir,
        described_videos=landing_dir,
        output=tmp_path / "live",
    )
    assert "scored" in capsys.readouterr().out
