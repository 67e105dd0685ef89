import random
import re

import pytest
from pyspark.sql.functions import lit

from clipmood.llm.decontamination import find_best_match, drop_contaminated, find_leaks
from tests.llm.corpora import (
    replace_random_words,
    create_corpus_df,
    collect_in_order,
    generate_text,
)


def reference_fuzzy_match(pattern: list, text: list) -> tuple[int, int]:
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (token != pattern_token),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row), row.index(min(row))


def test_bit_parallel_edit_distance_matches_dynamic_programming():
    rng = random.Random(1)
    for _ in range(300):
        pattern = rng.choices("abc", k=rng.randint(1, 90))
        text = rng.choices("abcd", k=rng.randint(0, 120))
        assert find_best_match(pattern, text) == reference_fuzzy_match(pattern, text)


@pytest.mark.parametrize("block_bytes", [1 << 20, 500])
def test_find_leaks_matches_brute_force(spark, block_bytes):
    items = [(n, generate_text(n, size)) for n, size in enumerate((5, 12, 30, 100))]
    items += [items[1], (None, "la " * 10), (8, None), (9, ""), (10, "ka lo")]
    texts = [None, "", "la " * 300, f"{generate_text(50, 4000)} {items[2][1]}"]
    for n, (_, item) in enumerate(items[:4]):
        words = item.split()
        variants = [
            replace_random_words(item, n, n_edits) for n_edits in range(0, 30, 2)
        ]
        texts += [
            f"{generate_text(60, 20)} {passage} {generate_text(61, 9)}"
            for passage in variants
        ]
        texts += [item.upper().replace(" ", ",\n"), f"“{item}”", " ".join(words[1:])]
        texts += [
            " ".join(words[: len(words) // 2]),
            " ".join(words[len(words) // 2 :]),
        ]
        texts += [" ".join([*words[:3], "extra", *words[3:]])]

    def find_expected_leaks(text):
        for item_id, item in set(items):
            pattern, words = (
                re.findall(r"\w+", (value or "").lower()) for value in (item, text)
            )
            distance, end = reference_fuzzy_match(pattern, words)
            if len(pattern) >= 5 and distance <= len(pattern) // 5:
                yield item_id, distance, len(pattern), end

    docs = create_corpus_df(
        spark, [(n % 5 or None, text) for n, text in enumerate(texts)]
    )
    benchmark_df = spark.createDataFrame(items, "item_id long, text string")
    result_df = find_leaks(
        docs.withColumn("leaks", lit("replaced")), benchmark_df, block_bytes=block_bytes
    )
    for text, row in zip(texts, collect_in_order(result_df), strict=True):
        assert sorted(map(tuple, row.leaks), key=str) == sorted(
            find_expected_leaks(text), key=str
        )


def test_drops_only_contaminated_documents_and_handles_empty_input(spark):
    item = generate_text(1, 20)
    benchmark_df = spark.createDataFrame([(1, item)], "item_id long, text string")
    docs = create_corpus_df(
        spark, [(1, item), (2, generate_text(2, 20)), (3, None)]
    ).withColumn("leaks", lit(1))
    clean_df = drop_contaminated(docs, benchmark_df)
    assert clean_df.columns == docs.columns
    assert [row.doc_id for row in collect_in_order(clean_df)] == [2, 3]
    assert drop_contaminated(docs, benchmark_df.limit(0)).count() == 3
    assert find_leaks(create_corpus_df(spark, []), benchmark_df).collect() == []
