import numpy as np
import pytest
from pyspark.sql.functions import lit

from clipmood.llm.domains import NO_DOMAIN, fit_domain_model
from clipmood.llm.mixing import fit_mixture
from tests.llm.corpora import create_corpus_df, collect_in_order, generate_text

# Syllables for three synthetic languages.
SYLLABLES = {"a": ("ka", "lo", "mi"), "b": ("zu", "pe", "ri"), "c": ("on", "et", "al")}
DOMAINS = ["a"] * 600 + ["b"] * 250 + ["c"] * 150


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        (n, generate_text(n, 20 + n % 90, SYLLABLES[domain]))
        for n, domain in enumerate(DOMAINS)
    ]
    mixed_text = (
        generate_text(1, 60, SYLLABLES["a"])
        + " "
        + generate_text(2, 60, SYLLABLES["b"])
    )
    edge_cases = [
        (None, mixed_text),
        (None, mixed_text),
        (2000, None),
        (2001, ""),
        (2002, rows[0][1] * 200),
    ]
    return create_corpus_df(spark, rows + edge_cases).withColumn(
        "rate", lit("replaced")
    )


@pytest.fixture(scope="module")
def model(spark, docs):
    labels = [*list(enumerate(DOMAINS))[::3], (None, "a"), (1, None)]
    return fit_domain_model(
        docs, spark.createDataFrame(labels, "doc_id long, domain string"), 200
    )


def test_expected_and_sampled_token_counts_match_targets(docs, model):
    mixture = fit_mixture(
        docs, model, {"a": 2, "b": 4, "c": 4, "absent": 9}, n_tokens=50_000
    )
    rows = collect_in_order(mixture.with_rates(docs))
    assert [row.domain for row in rows[: len(DOMAINS)]] == DOMAINS

    domain_tokens = np.array([np.multiply(row.posterior, row.n_tokens) for row in rows])
    rates, copies = (
        np.array([row[name] for row in rows]) for name in ("rate", "n_copies")
    )
    assert rates @ domain_tokens == pytest.approx([10_000, 20_000, 20_000], abs=50)
    assert rates @ domain_tokens == pytest.approx(list(mixture.expected.values()))
    assert copies @ domain_tokens == pytest.approx([10_000, 20_000, 20_000], abs=3000)
    assert rates.min() >= 0 and np.abs(copies - rates).max() < 1

    mixed_row, duplicate_row, null_row, empty_row, _ = rows[len(DOMAINS) :]
    assert (
        rows[0].rate < mixed_row.rate < rows[700].rate
        and mixed_row.n_copies == duplicate_row.n_copies
    )
    assert null_row.rate == empty_row.rate == 0
    sampled = mixture.sample(docs).select("row", "copy").collect()
    assert sorted(sampled) == [
        (row.row, copy) for row in rows for copy in range(row.n_copies)
    ]


def test_infeasible_target_is_approximated_within_rate_bounds(docs, model):
    mixture = fit_mixture(docs, model, {"a": 0, "c": 1}, max_rate=2)
    rows = collect_in_order(mixture.with_rates(docs))
    assert rows[0].rate < 0.05 and rows[900].rate == 2
    assert rows[700].rate == pytest.approx(1, abs=0.1)
    assert mixture.expected["c"] < mixture.wanted["c"]


def test_handles_empty_input(spark, docs, model):
    empty_df = create_corpus_df(spark, [])
    assert fit_mixture(empty_df, model, {"a": 1}).sample(empty_df).collect() == []
    untrained_model = fit_domain_model(
        docs, spark.createDataFrame([], "doc_id long, domain string")
    )
    row = fit_mixture(docs, untrained_model, {"a": 1}).with_rates(docs).first()
    assert (row.domain, row.rate) == (NO_DOMAIN, 1)
