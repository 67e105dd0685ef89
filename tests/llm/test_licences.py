"""The notices here are made up for the tests, and worded unlike the training paragraphs."""

import re

import pytest
from pyspark.sql.functions import lit

from clipmood.llm.licences import fit_licence_model
from tests.llm.corpora import create_corpus_df, collect_in_order, generate_text

CASES = {
    "Our code comes with the Apache License, Version 2.0; see the file.": "apache",
    "This little tool is MIT licence software.": "mit",
    "Permission is hereby granted, free of charge, to any\nperson obtaining a copy of this\n"
    "software and associated documentation files, to deal in it.": "mit",
    "Shared by us: GNU General Public License, version 3 or later.": "gpl",
    "See the GNU Lesser General Public License for more details.": "lgpl",
    "The server is covered by the GNU Affero General Public License.": "agpl",
    "Photo: CC BY-NC 4.0": "cc-by-nc",
    "Map data, CC BY-SA 4.0, by its makers.": "cc-by-sa",
    "Reuse is fine (CC BY 4.0).": "cc-by",
    "// SPDX-License-Identifier: BSD-3-Clause": "bsd",
    "© 2024 Example Ltd. ALL RIGHTS RESERVED.": "proprietary",
    "He needs a license to fish, and the general told the public so.": "unknown",
    "The table is reserved for all of us.": "unknown",
    "Licensed under the Imaginary Widget Licence.": "unknown",
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_licence_model(spark)


def test_classifies_held_out_notices_by_licence_family(spark, model):
    texts = [
        f"{generate_text(n, 80)}.\n{notice}\n\n{generate_text(99, 30)}"
        for n, notice in enumerate(CASES)
    ]
    actual = collect_in_order(
        model.scan(create_corpus_df(spark, list(enumerate(texts))))
    )
    assert [row.licence for row in actual] == list(CASES.values())
    assert all(row.probability > 0.5 for row in actual if row.licence != "unknown")


def test_handles_edge_cases_and_empty_input(spark, model):
    dual_notice = "Released under the MIT License.\nAll rights reserved."
    long_text = f"{generate_text(1, 50_000)} and the Mozilla Public License applies"
    rows = [
        (1, None),
        (1, ""),
        (None, dual_notice),
        (None, dual_notice),
        (1, long_text),
        (2, "Affero"),
    ]
    actual = collect_in_order(
        model.scan(create_corpus_df(spark, rows).withColumn("licence", lit("replaced")))
    )
    expected_families = [
        [],
        [],
        ["mit", "proprietary"],
        ["mit", "proprietary"],
        ["mpl"],
        [],
    ]
    assert [row.families for row in actual] == expected_families
    assert (actual[0].licence, actual[0].probability, actual[0].n_unconfirmed) == (
        "unknown",
        None,
        0,
    )
    assert model.scan(create_corpus_df(spark, [])).collect() == []


def test_scan_plan_has_no_python_operators(spark, model):
    docs = spark.range(5).selectExpr("id AS doc_id", "string(id) AS text")
    plan = model.scan(docs)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas|RDD", plan)
