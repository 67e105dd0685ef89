"""Pipeline tests on a corpus with injected cases. All texts, including insults, are synthetic."""

import pandas as pd
import pytest

import corpus_pipeline
from tests.llm.corpora import replace_random_words, generate_text

GERMAN_SYLLABLES = ("zu", "pe", "ri", "sch", "ung", "keit")
PASSAGE = generate_text(900, 60)
ITEM = generate_text(901, 15)
CLEAN_DOCS = {
    n: generate_text(n, 150, GERMAN_SYLLABLES) if n % 2 else generate_text(n, 150)
    for n in range(200)
}
INJECTED_DOCS = {
    300: f"{generate_text(300, 80)} you stupid idiot",
    301: f"worthless moron {generate_text(301, 80)}",
    302: f"{generate_text(302, 80)} pathetic loser",
    310: CLEAN_DOCS[0],
    311: replace_random_words(CLEAN_DOCS[2], 1, 2),
    320: f"{generate_text(320, 90)}\n{PASSAGE}",
    321: f"{PASSAGE}\n{generate_text(321, 90)}",
    322: PASSAGE,
    330: f"{generate_text(330, 70)} {replace_random_words(ITEM, 1, 1)}",
    340: None,
    341: "",
}
SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, score string"
)


@pytest.fixture
def folder(spark, tmp_path) -> str:
    rows = [
        (n, text, ("en", "de")[n % 2], None, text and len(text) or None, "mine")
        for n, text in (CLEAN_DOCS | INJECTED_DOCS).items()
    ]
    rows += [rows[4], (None, generate_text(400, 99), *[None] * 4)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    labelled_ids = [*range(100), 300, 301]
    labels = {
        "doc_id": labelled_ids,
        "quality": 1,
        "toxic": [int(n >= 300) for n in labelled_ids],
    }
    pd.DataFrame(labels).to_parquet(tmp_path / "labels.parquet")
    pd.DataFrame({"item_id": [1], "text": [ITEM]}).to_parquet(
        tmp_path / "benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_drops_only_expected_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    dropped_ids_by_stage = [{300, 301, 302}, {310, 311}, {322}, {330}]
    for (name, stage), expected_dropped_ids in zip(
        corpus_pipeline.STAGES, dropped_ids_by_stage
    ):
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        previous_docs, docs = docs, spark.read.parquet(f"{folder}/{name}")
        assert docs.schema == previous_docs.schema
        ids_before, ids_after = (
            {row.doc_id for row in df.collect()} for df in (previous_docs, docs)
        )
        assert ids_before - ids_after == expected_dropped_ids

    output_rows = docs.collect()
    texts = {row.doc_id: row.text for row in output_rows}
    assert len(texts) == len(output_rows) and CLEAN_DOCS.items() <= texts.items()
    assert (texts[320].strip(), texts[321].strip()) == (
        generate_text(320, 90),
        generate_text(321, 90),
    )
    assert all(
        row.n_chars == len(row.text) for row in output_rows if row.text is not None
    )

    tokens_by_domain = (
        corpus_pipeline.mixed(spark, docs, folder)
        .toPandas()
        .groupby("domain")
        .n_tokens.sum()
    )
    assert tokens_by_domain["en"] / tokens_by_domain.sum() == pytest.approx(
        0.5 / 0.67, abs=0.06
    )


def test_empty_corpus_returns_no_rows(spark, folder, tmp_path_factory):
    empty_dir = tmp_path_factory.mktemp("empty")
    for name in ("documents", "labels", "benchmark"):
        df = spark.read.parquet(f"{folder}/{name}.parquet")
        df.limit(0).write.parquet(f"{empty_dir}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(empty_dir)).collect() == []
