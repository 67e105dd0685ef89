import csv
import datetime as dt
import itertools
import json
import math
from collections import Counter

import pytest
from pyspark.errors import PySparkException

from clipmood.inputs import Inputs
from clipmood.jobs.ingest import ingest_csv, ingest_post_lines
from clipmood.sources.csv import validate_csv, write_csv
from clipmood.sources.tables import read_lines
from tests.comparing import assert_same_table

# Synthetic text that exercises CSV edge cases.
CSV_FRAGMENTS = [*'",\n\r\\ \t#\0\ufeff\u2028é😀', '""', "\r\n", "nan", "NULL"]
TEXTS = [
    "".join(parts)
    for size in (1, 2, 3)
    for parts in itertools.product(CSV_FRAGMENTS, repeat=size)
]


def test_text_round_trips_through_spark_and_python_csv_readers(spark, tmp_path):
    rows = [(text, str(index), text) for index, text in enumerate(TEXTS)]
    df = spark.createDataFrame(rows, "first string, id string, last string")
    assert Counter(
        map(tuple, write_csv(df, str(tmp_path / "out")).collect())
    ) == Counter(rows)
    stdlib_rows = []
    for path in tmp_path.glob("out/*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            stdlib_rows += [tuple(row.values()) for row in csv.DictReader(file)]
    assert Counter(stdlib_rows) == Counter(rows)


def test_arrays_round_trip_losslessly(spark, tmp_path):
    rows = [(1, [0.1 + 0.2, -5e-324, 1e300], ["it's", 'a "b"']), (2, None, [])]
    df = spark.createDataFrame(
        rows, "id int, vector array<double>, words array<string>"
    )
    assert sorted(write_csv(df, str(tmp_path / "out")).collect()) == rows


def test_single_vector_file_is_read_as_multiple_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    rows = [([n / 7, -n / 3], ["a\r\nb"], n) for n in range(1000)]
    df = session.createDataFrame(
        rows, "features array<double>, words array<string>, label int"
    )
    stored_df = write_csv(df.coalesce(1), str(tmp_path / "out"))
    assert sorted(stored_df.collect()) == rows
    assert stored_df.rdd.getNumPartitions() >= 5


def test_ingest_preserves_exported_types_regardless_of_time_zone(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    dst_gap_time = dt.datetime(2023, 3, 12, 2, 30, 0, 123456)
    rows = [(n, 1, 5.0, "7", dst_gap_time) for n in range(500)]
    rows += [
        (2**62, None, math.nan, "nan", None),
        (-1, 2, None, ' "a",\r\n', dst_gap_time),
    ]
    schema = "id bigint, votes int, stars double, text string, at timestamp_ntz"
    source_df = session.createDataFrame(rows, schema)
    write_csv(source_df, str(tmp_path / "export"))

    loaded_df = ingest_csv(session, str(tmp_path / "export"), str(tmp_path / "loaded"))
    assert_same_table(loaded_df.toArrow(), source_df.toArrow())
    report = json.loads((tmp_path / "loaded/report.json").read_text())
    assert (report["schema"], report["n_rows"]) == (dict(source_df.dtypes), 502)


def test_large_text_partition_is_split_into_files_for_parallel_reads(spark, tmp_path):
    source_df = spark.range(120_000, numPartitions=1).selectExpr(
        "int(id)", "'a\\n' || id AS text"
    )
    write_csv(source_df, str(tmp_path / "export"))
    assert len(list(tmp_path.glob("export/*.csv"))) == 3
    loaded_df = ingest_csv(spark, str(tmp_path / "export"), str(tmp_path / "loaded"))
    assert loaded_df.sort("id").toArrow().to_pydict() == source_df.toArrow().to_pydict()


def test_scraper_export_columns_are_mapped_by_header(spark, tmp_path):
    path = tmp_path / "videos.csv"
    path.write_text('object,playCount,authorMeta.name\n"a ""b""\nc",12.0,x\nd,,y\n')
    df = Inputs(spark, described_videos=str(path)).table("described_videos")
    assert df.columns == ["object_text", "play_count", "authorMeta.name", "result_id"]
    assert df.collect() == [('a "b"\nc', 12, "x", 0), ("d", None, "y", 1)]


def test_unparseable_values_raise_or_are_quarantined(spark, tmp_path):
    # Synthetic, deliberately malformed records.
    path = tmp_path / "reviews.csv"
    path.write_text('text,stars\n"a\nb",2\nc,\nd,"1,0"\ne,1 star\n')
    with pytest.raises(PySparkException, match="stars '1,0' is unreadable as double"):
        Inputs(spark, reviews=str(path)).table("reviews").collect()

    path.write_text(path.read_text() + "f\ng,1,extra\n")
    column_types = {"text": "string", "stars": "double"}
    valid_df, quarantined_df = validate_csv(
        spark, str(path), column_types, str(tmp_path / "checked")
    )
    assert sorted(valid_df.collect()) == [("a\nb", 2.0), ("c", None)]
    assert {row.record.strip(): row.reason for row in quarantined_df.collect()} == {
        'd,"1,0"': "stars '1,0' is unreadable as double",
        "e,1 star": "stars '1 star' is unreadable as double",
        "f": "a wrong number of fields",
        "g,1,extra": "a wrong number of fields",
    }


def test_invalid_input_lines_are_quarantined_with_reason(spark, tmp_path):
    # Synthetic, deliberately malformed lines.
    (tmp_path / "a.csv").write_text(
        'clean_text,category\n"x, y",-1.0\n"open,1\n\n,0\nz,good\n'
    )
    result = ingest_post_lines(
        read_lines(spark, str(tmp_path / "a.csv")), str(tmp_path / "out")
    )
    assert result.valid.collect() == [("a.csv", "x, y", -1)]
    assert {row.raw_line: row.reason for row in result.quarantine.collect()} == {
        '"open,1': "malformed",
        "": "malformed",
        ",0": "missing",
        "z,good": "bad_category",
    }
    counts = {row.status: row.n_lines for row in result.counts.collect()}
    assert counts == {"ok": 1, "malformed": 2, "missing": 1, "bad_category": 1}
