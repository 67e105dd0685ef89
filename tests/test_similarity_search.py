"""Test nearest-neighbour search and clustering against brute-force results."""

import functools
from collections import Counter

import numpy as np
import pytest

from clipmood.functions.arrays import unit_rows
from clipmood.inputs import Inputs
from clipmood.operators import neighbours
from clipmood.operators.cells import fit_fine_cells
from clipmood.operators.clustering import k_means
from clipmood.plans.objects import build_topic_profiles
from clipmood.plans.summaries import union_summaries
from clipmood.queries import objects, summaries
from tests import by_hand
from tests.made_up import ROWS, TOPIC_WORDS


def _generate_clustered_vectors(count: int, seed: int) -> np.ndarray:
    """Generate unit vectors around 30 centres, with about a third in the first cluster."""
    rng = np.random.default_rng(seed)
    centres = np.random.default_rng(0).normal(size=(30, 16))
    points = centres[rng.integers(-14, 30, count).clip(0)] + rng.normal(
        0, 0.6, (count, 16)
    )
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def _search(
    spark,
    queries: np.ndarray,
    candidates: np.ndarray,
    search_fn=neighbours.exactly_nearest,
):
    def create_df(id_col: str, points: np.ndarray):
        rows = list(enumerate(points.tolist()))
        return spark.createDataFrame(rows, f"{id_col} int, vector array<double>")

    input_dfs = create_df("query", queries), create_df("candidate", candidates)
    return search_fn(*input_dfs, count=5).sort("query", "place").toPandas()


@pytest.fixture
def small_tiles(monkeypatch):
    monkeypatch.setattr(neighbours, "QUERIES_PER_TILE", 64)
    monkeypatch.setattr(neighbours, "CANDIDATES_PER_TILE", 128)


def test_exact_search_matches_brute_force_across_tiles(spark, small_tiles):
    queries = _generate_clustered_vectors(150, 1)
    candidates = _generate_clustered_vectors(500, 2)
    result = _search(spark, queries, candidates)
    assert (
        result.candidate.tolist()
        == np.argsort(-queries @ candidates.T)[:, :5].ravel().tolist()
    )


def test_search_breaks_ties_by_lowest_id_and_returns_all_when_fewer_than_k(spark):
    assert _search(spark, np.eye(2)[:1], np.eye(2)[[1, 0, 0]]).candidate.tolist() == [
        1,
        2,
        0,
    ]


def test_indexed_search_meets_recall_target(spark, small_tiles):
    queries = _generate_clustered_vectors(1000, 1)
    candidates = _generate_clustered_vectors(3000, 2)
    result = _search(spark, queries, candidates, neighbours.nearest)
    cosines = queries @ candidates.T
    assert len(result.drop_duplicates(["query", "candidate"])) == 5000
    assert result.similarity.values == pytest.approx(
        cosines[result["query"], result.candidate]
    )
    fifth_best = np.sort(cosines)[result["query"], -5]
    assert np.mean(result.similarity >= fifth_best - 1e-9) >= 0.93


def test_indexed_search_matches_brute_force_when_cells_span_tiles(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "QUERIES_PER_INDEXED_TILE", 100)
    monkeypatch.setattr(neighbours, "CANDIDATES_PER_INDEXED_TILE", 200)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "32")
    queries = _generate_clustered_vectors(150, 1)
    candidates = _generate_clustered_vectors(500, 2)
    search_all_cells = functools.partial(neighbours.nearest, margin=100)
    result = _search(session, queries, candidates, search_all_cells)
    assert (
        result.candidate.tolist()
        == np.argsort(-queries @ candidates.T)[:, :5].ravel().tolist()
    )


def test_queries_are_not_shuffled_per_probed_fine_cell(spark, shuffled):
    # On unclustered data, a query probes most of the 64 fine cells within the 8 coarse cells.
    points = unit_rows(np.random.default_rng(0).normal(size=(12_000, 64)))
    queries, candidates = points[:4000], points[4000:]
    assert len(_search(spark, queries, candidates, neighbours.nearest)) == 5 * len(
        queries
    )
    assert shuffled() < 1.5 * (8 * queries.nbytes + candidates.nbytes)


def test_probe_calibration_widens_narrow_margin_within_coarse_cell():
    rng = np.random.default_rng(0)
    queries, vectors = (unit_rows(rng.normal(size=(n, 64))) for n in (1000, 10_000))
    cells, members = fit_fine_cells(vectors, rng.integers(0, 2**62, (10_000, 2)), 128)
    fifth_best = np.sort(queries @ vectors.T)[:, [-5]]

    def compute_recall(probes: np.ndarray) -> float:
        _, top_similarities = neighbours._find_top_k_in_cells(
            queries, probes, vectors, members, 5
        )
        return np.mean(top_similarities >= fifth_best - 1e-9)

    assert compute_recall(cells.visits(queries, 0.05, 5)) < 0.9
    assert (
        compute_recall(
            neighbours._calibrate_cell_probes(queries, vectors, cells, members, 0.05, 5)
        )
        > 0.96
    )


def test_indexed_search_handles_fewer_distinct_points_than_cells(spark):
    distinct_points = _generate_clustered_vectors(3, 1)
    result = _search(
        spark, distinct_points, distinct_points.repeat(700, axis=0), neighbours.nearest
    )
    assert result.similarity.tolist() == pytest.approx([1] * 15)


def test_nearest_words(spark, made_up_dir):
    embeddings = {
        word: by_hand.l2_normalize(v)
        for word, v in by_hand.EMBEDDINGS.items()
        if v.any()
    }
    object_words = set().union(*(video["object_words"] for video in by_hand.videos()))
    expected = []
    for word in sorted(object_words & set(embeddings)):
        ranked = sorted(
            (-embeddings[word] @ v, other)
            for other, v in embeddings.items()
            if other != word
        )
        expected += [
            (word, rank, other, pytest.approx(-neg_similarity))
            for rank, (neg_similarity, other) in enumerate(ranked[:10], 1)
        ]
    assert sorted(objects.nearest_words(spark, made_up_dir).collect()) == expected


def test_summary_retrieval(spark, made_up_dir):
    def embed_summaries(
        table: str, id_col: str, text_col: str, boilerplate: str
    ) -> dict:
        cleaned = [
            (row, by_hand.clean(row[text_col], boilerplate)) for row in ROWS[table]
        ]
        return {
            row[id_col]: (
                row["web_video_url"],
                by_hand.l2_normalize(by_hand.vector(text)),
            )
            for row, text in cleaned
            if text and by_hand.vector(text).any()
        }

    queries = embed_summaries(
        "human_summaries", "summary_id", "summary_from_human", "The video shows"
    )
    candidates = embed_summaries(
        "described_videos", "result_id", "summary", "In the video,"
    )
    rows = summaries.summary_retrieval(spark, made_up_dir).collect()
    assert (
        len(rows)
        == len({(row.summary_id, row.result_id) for row in rows})
        == 5 * len(queries)
    )
    n_hits = 0
    for row in rows:
        (query_url, query), (candidate_url, candidate) = (
            queries[row.summary_id],
            candidates[row.result_id],
        )
        similarities = sorted(
            (query @ vector for _, vector in candidates.values()), reverse=True
        )
        assert row.similarity == pytest.approx(query @ candidate)
        assert row.same_video == (query_url == candidate_url)
        n_hits += row.similarity >= similarities[4] - 1e-6
    assert n_hits >= 0.9 * len(rows)


def test_summary_retrieval_meets_recall_target_on_sample_tables(spark, data_root):
    inputs = Inputs(spark, str(data_root / "sf0.01"))
    cleaner, vectors = inputs.cleaner_and_vectors()
    summaries_df = union_summaries(
        inputs.table("human_summaries"), inputs.table("described_videos")
    )
    cleaned_df = cleaner.clean(summaries_df, text="text").dropna(subset=["text"])
    embeddings = vectors.embed_directions(cleaned_df, vector="text").toPandas()
    queries = embeddings[embeddings.is_human]
    candidates = embeddings[~embeddings.is_human]
    fifth_best = np.sort(np.stack(queries.vector) @ np.stack(candidates.vector).T)[
        :, -5
    ]

    result = summaries.summary_retrieval(spark, inputs).toPandas()
    assert len(result) == 5 * sum(map(any, queries.vector))
    thresholds = result.summary_id.map(
        dict(zip(queries.row_id, fifth_best, strict=True))
    )
    assert np.mean(result.similarity >= thresholds - 1e-6) >= 0.95


def test_video_topic_clusters(spark, made_up_dir):
    videos = [
        video
        for video in by_hand.videos()
        if by_hand.vector(video["object_clean"]).any()
    ]
    points = np.stack(
        [
            by_hand.l2_normalize(by_hand.vector(video["object_clean"]))
            for video in videos
        ]
    )
    result = (
        objects.video_topic_clusters(spark, made_up_dir).sort("result_id").toPandas()
    )
    assert result.result_id.tolist() == [video["result_id"] for video in videos]
    assert result.sentiment.tolist() == [video["sentiment"] for video in videos]

    cluster_ids, labels = np.unique(result.cluster_id, return_inverse=True)
    centroids = np.stack(
        [points[labels == i].mean(axis=0) for i in range(len(cluster_ids))]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert set(cluster_ids) <= set(range(20))
    assert result.squared_distance.values == pytest.approx(
        distances[range(len(labels)), labels]
    )
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.95
    assert (
        result.squared_distance.sum()
        < 0.3 * ((points - points.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize("points", [[], [[1.0, 0.0]], [[1.0, 0.0]] * 3])
def test_k_means_handles_fewer_points_than_clusters(spark, points):
    df = spark.createDataFrame([(point,) for point in points], "point array<double>")
    assignments_df, clusters_df = k_means(df, "point", 20)
    assert assignments_df.collect() == [(0, 0.0)] * len(points)
    assert clusters_df.count() == min(len(points), 1)


def test_topic_profiles_count_sentiments_and_rank_words(spark):
    rows = [(0, "positive", ["b", "c"]), (0, "normal", ["a", "c"]), (1, "negative", [])]
    df = spark.createDataFrame(
        rows, "cluster_id int, sentiment string, object_words array<string>"
    )
    expected = [(0, 2, 1, 0, 1, ["c", "a"]), (1, 1, 0, 1, 0, None)]
    assert sorted(build_topic_profiles(df, n_words=2).collect()) == expected


def test_topic_sentiment_recovers_synthetic_topics(spark, made_up_dir):
    videos = [
        video
        for video in by_hand.videos()
        if by_hand.vector(video["object_clean"]).any()
    ]
    topics = objects.topic_sentiment(spark, made_up_dir).collect()
    for sentiment, count in Counter(video["sentiment"] for video in videos).items():
        assert sum(topic[f"n_{sentiment}"] for topic in topics) == count
    top_words = {topic.top_words[0] for topic in topics if topic.top_words}
    assert all(top_words & set(words) for words in TOPIC_WORDS)
