import pytest
from pyspark.sql.functions import lit

from clipmood.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import (
    Rows,
    create_corpus_df,
    collect_in_order,
    edge_case_rows,
    split_words,
)


def brute_force_removed_positions(rows: Rows, window: int) -> list[set[int]]:
    def enumerate_ngrams(doc_id, text):
        words = split_words(text) if doc_id is not None else []
        return enumerate(
            tuple(words[n : n + window]) for n in range(len(words) - window + 1)
        )

    min_doc_ids = {}
    for doc_id, text in rows:
        for _, ngram in enumerate_ngrams(doc_id, text):
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    return [
        {
            n + i
            for n, ngram in enumerate_ngrams(doc_id, text)
            if min_doc_ids[ngram] < doc_id
            for i in range(window)
        }
        for doc_id, text in rows
    ]


@pytest.mark.parametrize("window", [50, 7, 2])
def test_removal_matches_brute_force(spark, window):
    rows = edge_case_rows()
    docs = create_corpus_df(spark, rows).withColumn("n_words", lit("replaced"))
    actual = collect_in_order(remove_repeated_passages(docs, window))
    expected = brute_force_removed_positions(rows, window)
    for (_, text), removed, row in zip(rows, expected, actual, strict=True):
        words = split_words(text)
        assert (row.n_words, row.n_removed) == (len(words), len(removed))
        assert {n for span in row.spans for n in range(*span)} == removed
        assert split_words(row.text) == [
            word for n, word in enumerate(words) if n not in removed
        ]
        assert removed or row.text == text


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, "b c d"), (2, " a\n\nb  c\td e\tf\n"), (3, "z\nb c d\n")]
    actual = collect_in_order(
        remove_repeated_passages(create_corpus_df(spark, rows), 3)
    )
    assert [row.text for row in actual] == ["b c d", " a\n\ne\tf\n", "z"]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_corpus_df(spark, [])).collect() == []
