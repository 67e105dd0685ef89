import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import expr, lit, spark_partition_id

from clipmood.llm import jaccard_join
from clipmood.llm.components import connected_components
from clipmood.llm.jaccard_join import drop_near_duplicates, link_similar
from clipmood.sources.workspace import Workspace
from tests.llm.corpora import (
    Rows,
    create_corpus_df,
    collect_in_order,
    edge_case_rows,
    generate_text,
    shingles_of,
)


def brute_force_jaccard_join(rows: Rows, percent: int) -> list[tuple]:
    shingles = [shingles_of(text) for _, text in rows]
    components = [{n} for n in range(len(rows))]
    n_links = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= percent * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            n_links[a] += 1
            n_links[b] += 1
            for member in (merged := components[a] | components[b]):
                components[member] = merged
    member_ids = [
        {rows[member][0] for member in members} - {None} for members in components
    ]
    return list(
        zip(map(len, shingles), (min(ids, default=None) for ids in member_ids), n_links)
    )


@pytest.mark.parametrize(
    ("percent", "group_shingles"), [(75, 1 << 17), (75, 2048), (40, 4096)]
)
def test_link_similar_matches_brute_force(spark, percent, group_shingles):
    words = generate_text(9, 500).split()
    chain = [(5000 - n, " ".join(words[10 * n : 10 * n + 100])) for n in range(40)]
    rows = edge_case_rows() + chain
    docs = create_corpus_df(spark, rows).withColumns(
        {"digest": lit(1), "n_links": lit("replaced")}
    )
    output_rows = collect_in_order(
        link_similar(docs, percent / 100, group_shingles=group_shingles)
    )
    actual = [(row.n_shingles, row.component_id, row.n_links) for row in output_rows]
    assert actual == brute_force_jaccard_join(rows, percent)


def generate_near_duplicates(seed: int, n_copies: int, most_edits: int) -> list[str]:
    """Generate copies of one synthetic text, each with 1 to ``most_edits`` words replaced."""
    rng, copies = random.Random(seed), []
    for copy_index in range(n_copies):
        words = generate_text(seed, 150).split()
        for position in rng.sample(range(len(words)), rng.randint(1, most_edits)):
            words[position] = f"edit{copy_index}"
        copies.append(" ".join(words))
    return copies


@pytest.mark.parametrize("percent", [60, 75, 100])
def test_clusters_with_partial_overlaps_match_brute_force(spark, percent):
    cluster = generate_near_duplicates(1, 200, most_edits=6)
    longer = [
        f"{text} {generate_text(2, 30)}"
        for text in generate_near_duplicates(1, 80, most_edits=1)
    ]
    much_longer = [
        f"{text} {generate_text(3, 70)}"
        for text in generate_near_duplicates(1, 60, most_edits=1)
    ]
    excerpt = " ".join(generate_text(1, 150).split()[:40])
    texts = [
        *cluster,
        *cluster[:20],
        *longer,
        *much_longer,
        excerpt,
        *generate_near_duplicates(4, 50, most_edits=2),
    ]
    rows = [(None if n % 17 == 0 else 1000 - n, text) for n, text in enumerate(texts)]
    output_rows = collect_in_order(
        link_similar(create_corpus_df(spark, rows), percent / 100, group_shingles=2048)
    )
    actual = [(row.n_shingles, row.component_id, row.n_links) for row in output_rows]
    assert actual == brute_force_jaccard_join(rows, percent)


@pytest.fixture
def tiles_by_task(monkeypatch) -> Counter:
    original_tiles = jaccard_join._tiles
    counts = Counter()

    def tiles_spy(*args):
        tiles_df = original_tiles(*args)
        counts.update(
            partition_id
            for (partition_id,) in tiles_df.select(spark_partition_id()).collect()
        )
        return tiles_df

    monkeypatch.setattr(jaccard_join, "_tiles", tiles_spy)
    return counts


def test_loose_cluster_tiles_are_distributed_across_tasks(spark, tiles_by_task):
    docs = create_corpus_df(
        spark, list(enumerate(generate_near_duplicates(1, 300, most_edits=7)))
    )
    link_similar(docs, group_shingles=2048)
    assert max(tiles_by_task.values()) < tiles_by_task.total() / 4


def test_tight_cluster_is_linked_without_generating_tiles(spark, tiles_by_task):
    docs = create_corpus_df(
        spark, list(enumerate(generate_near_duplicates(1, 3000, most_edits=2)))
    )
    actual = (
        link_similar(docs, group_shingles=8192)
        .select("component_id", "n_links")
        .collect()
    )
    assert list(map(tuple, actual)) == [(0, 2999)] * 3000
    assert not tiles_by_task


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (1, "a b c d e f g h"),
        (2, "A B C D E F G"),
        (3, "a b c d e f"),
        (4, "É"),
        (5, "é"),
    ]
    actual = collect_in_order(link_similar(create_corpus_df(spark, rows)))
    assert [row.component_id for row in actual] == [1, 1, 3, 4, 5]


def test_keeps_one_document_per_component(spark):
    base = generate_text(1, 100)
    unrelated = generate_text(2, 100)
    rows = [
        (3, base),
        (2, f"{base} more"),
        (2, f"{base} more"),
        (None, base),
        (7, unrelated),
    ]
    docs = create_corpus_df(
        spark, [*rows, (8, None), (9, None), (None, "alone"), (None, "alone")]
    )
    deduplicated_df = drop_near_duplicates(
        docs.withColumn("component_id", expr("map('mine', 1)"))
    )
    assert deduplicated_df.columns == [*docs.columns, "component_id"]
    assert [row.row for row in collect_in_order(deduplicated_df)] == [1, 4, 5, 6, 7]


def test_empty_input_returns_no_rows(spark):
    assert link_similar(create_corpus_df(spark, [])).collect() == []


def test_connected_components_of_permuted_chain_and_star_graphs(spark):
    chain = random.Random(3).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1000, 1300)),
        (5000, 5000),
    ]
    edges_df = spark.createDataFrame(edges, "a long, b long")
    roots = dict(connected_components(edges_df, Workspace(spark, "test")).collect())
    assert roots == dict.fromkeys(chain, 0) | dict.fromkeys(
        [*range(1000, 1300), 2000], 1000
    )
