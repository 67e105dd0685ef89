import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from clipmood.llm import prefix_free
from clipmood.llm.arrays import PADDING, expand_ranges, substrings, to_padded_bytes
from clipmood.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpora import (
    replace_random_words,
    create_corpus_df,
    collect_in_order,
    edge_case_rows,
    generate_text,
)


def brute_force_removal_masks(texts: list[bytes], length: int) -> list[np.ndarray]:
    def iter_ngrams(text):
        return (text[n : n + length] for n in range(len(text) - length + 1))

    counts = Counter(ngram for text in texts for ngram in iter_ngrams(text))
    masks = [np.zeros(len(text), bool) for text in texts]
    for text, mask in zip(texts, masks):
        for n, ngram in enumerate(iter_ngrams(text)):
            if counts[ngram] > 1:
                mask[n : n + length] = True
    return masks


@pytest.mark.parametrize(
    ("length", "shard_blocks"), [(200, 4096), (200, 32), (21, 512)]
)
def test_removal_matches_brute_force(spark, length, shard_blocks):
    rows = edge_case_rows()
    texts = [(text or "").encode() for _, text in rows]
    docs = create_corpus_df(spark, rows).withColumn("spans", lit("replaced"))
    deduped_df = remove_repeated_bytes(
        docs, length, whole_characters=False, shard_blocks=shard_blocks
    )
    masks = brute_force_removal_masks(texts, length)
    for text, mask, row in zip(texts, masks, collect_in_order(deduped_df), strict=True):
        boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
        assert [
            boundary for span in row.spans for boundary in span
        ] == boundaries.tolist()
        assert (row.n_bytes, row.n_removed) == (len(text), mask.sum())
        assert (row.text or b"") == np.frombuffer(text, np.uint8)[~mask].tobytes()


def test_removal_expands_to_utf8_character_boundaries(spark):
    # The characters on either side of the repeated substring share one of their two UTF-8 bytes.
    rows = [(1, "1ä-the same-é1"), (2, "2Ĥ-the same-è2"), (3, None), (4, "")]
    actual = collect_in_order(remove_repeated_bytes(create_corpus_df(spark, rows), 10))
    assert [row.text for row in actual] == ["11", "22", None, ""]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(create_corpus_df(spark, [])).collect() == []


def test_suffix_ranks_match_sorted_order():
    rng = random.Random(1)
    strings = [bytes(rng.choices(b"\0a\xff", k=rng.randint(1, 90))) for _ in range(60)]
    strings += [b"a" * 150, b"a" * 149, strings[0]]
    suffixes = [string[n:] for string in strings for n in range(len(string))]
    expected_ranks = {
        suffix: rank for rank, suffix in enumerate(sorted(set(suffixes)), 1)
    }
    data, offsets = to_padded_bytes(pa.array(strings))
    ranks = prefix_free.suffix_ranks(data[:-PADDING], offsets)
    assert ranks.tolist() == [expected_ranks[suffix] for suffix in suffixes]


def test_prefix_free_parsing_yields_sorted_suffixes():
    depth, base_text = 1200, generate_text(1, 900)
    data, offsets = to_padded_bytes(
        pa.array([replace_random_words(base_text, seed, 3) for seed in range(5)])
    )
    blocks = prefix_free.parse_into_blocks(data, offsets, depth)
    covered, _ = expand_ranges(blocks.starts, blocks.ends - blocks.starts)
    assert (
        covered.tolist()
        == expand_ranges(offsets[:-1], np.diff(offsets) - depth + 1)[0].tolist()
    )

    data, offsets = to_padded_bytes(
        substrings(data, blocks.starts, blocks.ends + depth - 1)
    )
    triggers = offsets[:-1] + blocks.triggers - blocks.starts
    order = prefix_free.sort_suffixes(data, offsets, triggers, depth)
    prefixes = substrings(data, order.positions, order.positions + depth).to_pylist()
    assert prefixes == sorted(prefixes)
    assert order.differs.tolist() == [
        a != b for a, b in zip(prefixes, [None, *prefixes])
    ]
