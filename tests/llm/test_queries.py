"""Tests for the built-in corpus queries on the sample tables."""

import html
import re
import zlib
from hashlib import sha256

import duckdb
import numpy as np
import pandas as pd
import pytest

from clipmood.llm import queries
from tests.comparing import assert_same_table
from tests.llm.corpora import edge_case_rows
from tests.llm.test_jaccard_join import brute_force_jaccard_join
from tests.llm.test_suffix_dedup import brute_force_removal_masks


@pytest.fixture(scope="module")
def samples(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def docs(samples) -> pd.DataFrame:
    return pd.read_parquet(f"{samples}/documents.parquet").sort_values("doc_id")


def assert_passages_match_sql(spark, data_dir: str, file_pattern: str) -> None:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM read_parquet('{data_dir}/{file_pattern}')"
        )
        expected = connection.sql(queries.REPEATED_PASSAGES_SQL).to_arrow_table()
    assert_same_table(queries.repeated_passages(spark, data_dir).toArrow(), expected)


def test_repeated_passages_match_reference_sql(spark, samples):
    assert_passages_match_sql(spark, samples, "documents.parquet")


def test_repeated_passages_match_reference_sql_on_edge_cases(spark, tmp_path):
    texts = [text for _, text in edge_case_rows()] + ["\va\f\x1cb\xa0 c\r"]
    docs_df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert_passages_match_sql(spark, str(tmp_path), "documents.parquet/*.parquet")


def test_repeated_bytes(spark, samples, docs):
    texts = [text.encode() for text in docs.text]
    actual = sorted(queries.repeated_bytes(spark, samples).collect())
    for text, mask, row in zip(
        texts, brute_force_removal_masks(texts, 200), actual, strict=True
    ):
        n_spans = np.count_nonzero(np.diff(mask, prepend=False) & mask)
        retained_hash = sha256(np.frombuffer(text, np.uint8)[~mask]).hexdigest()
        assert row[1:] == (len(text), mask.sum(), n_spans, retained_hash)


def test_similar_documents(spark, samples, docs):
    actual = sorted(queries.similar_documents(spark, samples).collect())
    expected = brute_force_jaccard_join(list(zip(docs.doc_id, docs.text)), 75)
    assert [row[1:] for row in actual] == expected


def test_page_texts_match_article_blocks(spark, samples):
    pages = pd.read_parquet(f"{samples}/pages.parquet").set_index("page_id").html
    actual = queries.page_texts(spark, samples).collect()
    assert len(actual) == len(pages)
    for row in actual:
        article = re.search("<article>(.*)</article>", pages[row.page_id], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        assert row.text == "\n\n".join(filter(None, blocks))


def test_benchmark_leaks_detects_injected_items(spark, samples, docs):
    items = pd.read_parquet(f"{samples}/benchmark.parquet")
    expected = {
        (doc.doc_id, item.item_id)
        for item in items.itertuples()
        for doc in docs[docs.text.str.contains(item.text, regex=False)].itertuples()
    }
    actual = queries.benchmark_leaks(spark, samples).collect()
    assert expected and expected <= {row[:2] for row in actual if row.distance == 0}
    assert len(actual) <= 1.2 * len(expected)


def test_document_licences_match_injected_notices(spark, samples, docs):
    markers = {
        "apache": "Apache License",
        "cc-by-nc": "CC BY-NC",
        "gpl": "General Public License",
        "mit": "MIT License",
        "proprietary": "All rights reserved",
    }
    expected = [
        [family for family, marker in markers.items() if marker in text]
        for text in docs.text
    ]
    actual = queries.document_licences(spark, samples).sort("doc_id").collect()
    assert [row.families for row in actual] == expected


def test_toxicity_is_accurate_on_holdout_without_label_leakage(
    spark, samples, docs, tmp_path
):
    labels = pd.read_parquet(f"{samples}/labels.parquet")
    scores = queries.toxicity_scores(spark, samples).sort("doc_id").toPandas()
    assert scores.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in docs.doc_id
    ]
    holdout = scores[scores.held_out].merge(labels)
    assert np.mean(holdout.predicted == holdout.toxic) >= 0.97

    flipped = labels.toxic.where(~labels.doc_id.isin(holdout.doc_id), 1 - labels.toxic)
    labels.assign(toxic=flipped).to_parquet(tmp_path / "labels.parquet")
    docs.assign(lang=None, source=None).to_parquet(tmp_path / "documents.parquet")
    assert (
        queries.toxicity_scores(spark, str(tmp_path))
        .sort("doc_id")
        .toPandas()
        .equals(scores)
    )


def test_mixing_rates_meet_domain_targets(spark, samples, docs):
    rates = queries.mixing_rates(spark, samples).toPandas().merge(docs)
    domain_tokens = (rates.rate * rates.n_tokens).to_numpy() @ np.stack(rates.posterior)
    shares = dict(
        zip(sorted(queries.DOMAIN_TARGETS), domain_tokens / rates.n_tokens.sum())
    )
    assert shares == pytest.approx(queries.DOMAIN_TARGETS, abs=0.002)
    high_quality = rates[rates.domain != queries.LOW_QUALITY]
    assert np.mean(high_quality.domain == high_quality.lang) > 0.98
