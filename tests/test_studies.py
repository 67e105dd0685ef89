"""Test video study estimators and final-stage jobs against plain-Python reference results."""

import datetime as dt
import json
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from clipmood.describers import describe_frame_moods
from clipmood.functions.labels import SENTIMENTS
from clipmood.inputs import Inputs
from clipmood.jobs import promote
from clipmood.jobs.evaluate import read_best_network_name
from clipmood.jobs.score import score_video_files
from clipmood.jobs.study import write_study_report
from clipmood.operators.describing import Describing
from clipmood.plans import inference
from clipmood.plans.corpus import materialize_split
from clipmood.queries import summaries, videos
from clipmood.sources.csv import write_csv
from clipmood.sources.models import regular
from clipmood.sources.schemas import COUNTERS
from tests import by_hand
from tests.made_up import ROWS

CONFUSION_MATRIX = [80, 10, 10, 10, 35, 5, 10, 4, 6]


@pytest.mark.parametrize(
    ("confusion", "counts", "expected"),
    [
        pytest.param(
            CONFUSION_MATRIX, (47, 33, 20), [0.2, 0.3, 0.5], id="a planted mix"
        ),
        pytest.param(CONFUSION_MATRIX, (5, 0, 0), [1, 0, 0], id="beyond a corner"),
        pytest.param(
            CONFUSION_MATRIX, (1, 1, 0), [5 / 12, 7 / 12, 0], id="beyond an edge"
        ),
        pytest.param([5, 1, 0, 1, 5, 0, 2, 2, 0], (1, 1, 1), [None] * 3, id="singular"),
        pytest.param(CONFUSION_MATRIX, (0, 0, 0), [None] * 3, id="nothing scored"),
    ],
)
def test_corrected_shares(spark, confusion, counts, expected):
    confusion_df = spark.createDataFrame([(confusion,)], "confusion array<bigint>")
    scored_df = spark.createDataFrame(
        zip(np.repeat(SENTIMENTS, counts).tolist()), "sentiment string"
    )
    rows = inference.estimate_corrected_shares(confusion_df, scored_df).collect()
    assert [row[:2] for row in rows] == list(zip(SENTIMENTS, counts))
    assert [row.corrected_share for row in rows] == pytest.approx(expected)


def test_author_fixed_effects_match_dummy_variable_regression(spark):
    rng = np.random.default_rng(0)
    start = dt.datetime(2024, 1, 1)
    authors = np.append(rng.integers(0, 6, 59), 6)
    labels = rng.integers(0, 3, 60)
    hours = rng.integers(0, 900, 60)
    counts = rng.integers(0, 10**4, (60, 4))
    columns = [values.tolist() for values in (authors, labels, hours, counts)]
    rows = [
        (
            author,
            SENTIMENTS[label],
            start,
            start + dt.timedelta(hours=age),
            *engagement_counts,
        )
        for author, label, age, engagement_counts in zip(*columns)
    ]
    rows += [
        (None, *rows[0][1:]),
        (*rows[0][:3], None, 1, 1, 1, 1),
        (*rows[0][:4], 1, -1, 1, 1),
    ]
    time_ddl = "created_at timestamp_ntz, scraped_at timestamp_ntz"
    counter_ddl = ", ".join(f"{name} long" for name in COUNTERS)
    df = spark.createDataFrame(
        rows, f"author_id long, sentiment string, {time_ddl}, {counter_ddl}"
    )

    design = np.column_stack(
        [labels == 1, labels == 2, np.log1p(hours / 24), np.eye(7)[authors]]
    )
    coefficients, residuals, *_ = np.linalg.lstsq(design, np.log1p(counts))
    std_errors = np.sqrt(
        np.outer(residuals / 50, np.linalg.inv(design.T @ design).diagonal()[:3])
    )
    result = inference.fit_author_fixed_effects(df).toPandas()
    assert set(zip(result.n_videos, result.n_authors)) == {(60, 7)}
    assert result.coefficient.values == pytest.approx(coefficients[:3].T.ravel())
    assert result.std_error.values == pytest.approx(std_errors.ravel())
    collinear_fit_df = inference.fit_author_fixed_effects(
        df.where("sentiment != 'positive'")
    )
    assert {row[-2:] for row in collinear_fit_df.collect()} == {(None, None)}


def test_explanations_match_leave_one_word_out_scores(either_inputs):
    expected = []
    for video in by_hand.videos():
        words, label = video["clean"].split(), SENTIMENTS.index(video["sentiment"])
        ablated = {
            word: " ".join(w for w in words if w != word) or "nothing"
            for word in set(words)
        }
        probs = {
            word: by_hand.probabilities(text)[label] for word, text in ablated.items()
        }
        top_words = sorted(probs, key=lambda word: (round(probs[word], 9), word))[:3]
        baseline = video["sentiment"], by_hand.probabilities(video["clean"])[label]
        expected += [
            (
                video["result_id"],
                rank,
                word,
                *baseline,
                probs[word],
                by_hand.sentiment(ablated[word]),
            )
            for rank, word in enumerate(top_words, 1)
        ]
    result = videos.explain_video_sentiment(
        either_inputs.spark, either_inputs
    ).collect()
    assert sorted(map(tuple, result)) == [
        pytest.approx(row) for row in sorted(expected)
    ]


def test_most_accurate_network_is_promoted_under_its_saved_name(
    inputs, cleaner, tmp_path
):
    spark = inputs.spark
    scorer = inputs.scorer(regular)
    folder = str(tmp_path / "networks")
    train_df, test_df = materialize_split(inputs.corpus(cleaner))
    promote.register_networks(scorer, test_df, folder)
    args = (
        train_df,
        test_df,
        inputs.clean_videos(cleaner),
        scorer.vectors,
        folder,
        str(tmp_path),
    )
    rows = {row.origin: row for row in promote.retrain_and_promote(*args).collect()}

    def predict_label(row: dict, network_name: str) -> int:
        return by_hand.probabilities(row["clean"], network_name).argmax()

    assert set(rows) == {"new", *(network.name for network in scorer.networks)}
    test_rows = [row for row in by_hand.corpus() if row["is_test"]]
    for name in set(rows) - {"new"}:
        correct = [predict_label(row, name) == row["truth"] for row in test_rows]
        changed = [
            SENTIMENTS[predict_label(row, name)] != row["sentiment"]
            for row in by_hand.videos()
        ]
        assert rows[name].saved_name == f"{name}_ac_{np.mean(correct)}"
        assert rows[name].n_changed == sum(changed)

    [promoted] = [row for row in rows.values() if row.promoted]
    accuracies = json.loads((tmp_path / "accuracies.json").read_text())
    assert accuracies == {row.saved_name: row.accuracy for row in rows.values()}
    assert promoted.accuracy == max(accuracies.values()) and rows["new"].accuracy > 0.85
    assert read_best_network_name(spark, str(tmp_path)) == promoted.saved_name
    assert Inputs(spark, saved_networks=folder).networks(promoted.saved_name)
    counts_df = (
        spark.read.parquet(f"{tmp_path}/predictions.parquet")
        .groupBy("model_name")
        .count()
    )
    assert counts_df.collect() == [(promoted.saved_name, len(by_hand.videos()))]


def test_retry_scores_previously_missing_video_files(spark, cleaner, scorer, tmp_path):
    clip = b"CLIP" + bytes([84] * 64 + [85] * 64 + [0] * 64 + [128] * 64)
    files_df = spark.createDataFrame(
        [("a", clip), ("b", b"junk")], "file_name string, content binary"
    )
    rows = [("a", 1), ("a", None), ("b", 1), (None, 1)]
    metadata_df = spark.createDataFrame(rows, "file_name string, n long")
    metadata_df = metadata_df.withColumns(dict.fromkeys(COUNTERS, col("n")))
    common_args = (
        Describing.using(describe_frame_moods),
        cleaner,
        scorer,
        f"{tmp_path}/store",
    )

    initial_df = score_video_files(
        metadata_df, files_df.limit(0), *common_args, f"{tmp_path}/first"
    )
    assert {row.status for row in initial_df.collect()} == {"missing"}
    retry_df = score_video_files(
        metadata_df, files_df, *common_args, f"{tmp_path}/second", retry=True
    )
    words = "gloomy plain gloomy cheerful"
    assert Counter(
        map(tuple, retry_df.select("status", "summary", "sentiment").collect())
    ) == {
        ("ok", f"In the video, {words}", by_hand.sentiment(words)): 1,
        ("ok", f"In the video, {words}", None): 1,
        ("failed", None, None): 1,
        ("missing", None, None): 1,
    }


def test_report_quarantines_malformed_records_or_fails_when_strict(
    inputs, cleaner, scorer, tmp_path
):
    spark = inputs.spark
    csv_paths = (f"{tmp_path}/videos", f"{tmp_path}/summaries")
    play_count_str = col("play_count").cast("string")
    described_df = inputs.table("described_videos").withColumn(
        "play_count", play_count_str
    )
    # Inject a synthetic play count that cannot be parsed as an integer.
    malformed_df = described_df.limit(2).withColumn("play_count", lit("12M"))
    write_csv(described_df.union(malformed_df), csv_paths[0])
    write_csv(inputs.table("human_summaries"), csv_paths[1])
    with pytest.raises(ValueError, match="2 unreadable records"):
        write_study_report(
            spark, *csv_paths, cleaner, scorer, f"{tmp_path}/report", strict=True
        )
    assert not (tmp_path / "report").exists()

    report_df = write_study_report(
        spark, *csv_paths, cleaner, scorer, f"{tmp_path}/report"
    )
    metrics = {row[:3]: row.value for row in report_df.collect()}
    expected = {
        ("input", "described_videos", "n_accepted"): len(ROWS["described_videos"]),
        ("input", "described_videos", "n_quarantined"): 2,
        ("input", "human_summaries", "n_quarantined"): 0,
    }
    word_counts = Counter(
        word for video in by_hand.videos() for word in video["object_words"]
    )
    expected |= {
        ("object_word_counts", word, "n_rows"): n for word, n in word_counts.items()
    }
    plays = [
        video["play_count"]
        for video in by_hand.videos()
        if video["sentiment"] == "negative"
    ]
    expected["video_sentiment_counts", "negative", "n_rows"] = len(plays)
    expected["engagement_by_sentiment", "negative:play_count", "p50"] = np.median(plays)
    statistics = summaries.summary_similarity_stats(spark, inputs).first().asDict()
    expected |= {
        ("summary_similarity_stats", "all", name): n for name, n in statistics.items()
    }
    assert {key: metrics[key] for key in expected} == pytest.approx(expected)
    quarantine_df = spark.read.parquet(
        f"{tmp_path}/report/quarantine/described_videos.parquet"
    )
    assert all(
        "12M" in row.record and "play_count" in row.reason
        for row in quarantine_df.collect()
    )
