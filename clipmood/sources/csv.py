"""Read and write CSV files with headers, double-quote escaping and multiline quoted fields."""

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    from_json,
    isnotnull,
    isnull,
    lit,
    raise_error,
    regexp_replace,
    struct,
    to_csv,
    to_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from clipmood.sources.schemas import Columns

_DIALECT = {
    "header": True,
    "escape": '"',
    # The default is the NUL character, which would then be dropped from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_READ_OPTIONS = {**_DIALECT, "multiLine": True, "enforceSchema": False}
_WRITE_OPTIONS = {
    **_DIALECT,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    # A multiline file is read by a single task, so cap the file size as the table grows.
    "maxRecordsPerFile": 50_000,
}

# Scraper export headers that don't match our column names after snake_case conversion.
_HEADER_ALIASES = {"object": "object_text"}


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Write CSV files to a new folder and return a DataFrame that reads them back.

    Arrays are serialized as JSON. The round trip is lossless, except that empty strings become
    null. Without string columns, the files are splittable on read, regardless of their size.
    """
    array_types = {
        f.name: f.dataType for f in df.schema if isinstance(f.dataType, ArrayType)
    }
    serialized_df = df.withColumns({name: to_json(name) for name in array_types})
    serialized_df.write.options(**_WRITE_OPTIONS).csv(path)
    # Spark cannot split multiline files. Arrays don't need multiLine, as JSON escapes newlines.
    has_strings = any(isinstance(field.dataType, StringType) for field in df.schema)
    reader = df.sparkSession.read.options(**_READ_OPTIONS)
    stored_df = reader.csv(path, schema=serialized_df.schema, multiLine=has_strings)
    return stored_df.withColumns(
        {name: from_json(name, data_type) for name, data_type in array_types.items()}
    )


class CsvValidationResult(NamedTuple):
    """Valid typed rows, and quarantined rows with ``record``, ``file`` and ``reason`` columns."""

    accepted: DataFrame
    quarantined: DataFrame


def read_csv(spark: SparkSession, path: str, columns: Columns) -> DataFrame:
    """Read CSV files, casting declared columns to their types and leaving the rest as strings.

    Columns are matched by header name, in any order and in snake_case or camelCase. Empty fields
    become null. A value that cannot be cast fails the job when it is evaluated; use
    ``validate_csv`` to quarantine such records instead.
    """
    raw_df = spark.read.options(**_READ_OPTIONS).csv(path, mode="FAILFAST")
    raw_df = raw_df.toDF(
        *[_resolve_column_name(header, columns) for header in raw_df.columns]
    )

    def parse_or_raise(name: str) -> Column:
        parse_error = _get_parse_error(name, columns[name])
        raise_expr = raise_error(concat(lit(f"{path}: "), parse_error))
        return when(parse_error.isNotNull(), raise_expr).otherwise(
            _parse_column(col(name), columns[name])
        )

    return raw_df.withColumns(
        {name: parse_or_raise(name) for name in raw_df.columns if name in columns}
    )


def validate_csv(
    spark: SparkSession, path: str, columns: Columns, output: str
) -> CsvValidationResult:
    """Parse like ``read_csv`` in one pass and write the records to Parquet, partitioned by status.

    Records with the wrong number of fields or a value that cannot be cast are quarantined.
    """
    header_schema = spark.read.options(**_READ_OPTIONS).csv(path).schema
    names = [_resolve_column_name(name, columns) for name in header_schema.names]
    declared_names = [name for name in names if name in columns]
    reader = spark.read.options(**_READ_OPTIONS, columnNameOfCorruptRecord="_broken")
    raw_df = reader.csv(path, schema=header_schema.add("_broken", "string"))
    raw_df = raw_df.select("*", "_metadata.file_name").toDF(*names, "_broken", "_file")

    field_count_error = when(isnotnull("_broken"), "a wrong number of fields")
    reason = coalesce(
        field_count_error,
        *[_get_parse_error(name, columns[name]) for name in declared_names],
    )
    raw_record = to_csv(
        struct(*[f"`{name}`" for name in names]), _DIALECT | {"header": False}
    )
    validated_df = raw_df.withColumn("_reason", reason).withColumns(
        {
            "_record": when(isnotnull("_reason"), coalesce("_broken", raw_record)),
            "record_status": when(isnull("_reason"), "accepted").otherwise(
                "quarantined"
            ),
            **{
                name: _parse_column(col(name), columns[name]) for name in declared_names
            },
        }
    )
    validated_df.write.parquet(output, partitionBy="record_status")
    stored_df = spark.read.schema(validated_df.schema).parquet(output)
    accepted_df, quarantined_df = (
        stored_df.filter(f"record_status {op} 'accepted'") for op in ("=", "!=")
    )
    return CsvValidationResult(
        accepted_df.select([f"`{name}`" for name in names]),
        quarantined_df.select("_record", "_file", "_reason").toDF(
            "record", "file", "reason"
        ),
    )


def infer_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files, inferring the schema from all rows. Timestamps are read as TIMESTAMP_NTZ."""
    reader = spark.read.options(**_READ_OPTIONS)
    fields = [
        (
            StructField(field.name, TimestampNTZType())
            if field.dataType == TimestampType()
            else field
        )
        for field in reader.csv(path, inferSchema=True).schema
    ]
    return reader.csv(path, schema=StructType(fields), mode="FAILFAST")


def _resolve_column_name(header: str, columns: Columns) -> str:
    name = (
        _HEADER_ALIASES.get(header)
        or re.sub("(?<=[a-z])(?=[A-Z])", "_", header).lower()
    )
    return name if name in columns else header


def _get_parse_error(name: str, data_type: str) -> Column:
    """Return an error message where the column cannot be parsed as ``data_type``, else null."""
    is_invalid = isnotnull(name) & _parse_column(col(name), data_type).isNull()
    return when(
        is_invalid, format_string(f"{name} '%s' is unreadable as {data_type}", name)
    )


def _parse_column(column: Column, data_type: str) -> Column:
    if data_type.startswith("array"):
        return from_json(column, data_type)
    if data_type in ("int", "bigint"):
        # Tools without nullable integers write 1 as 1.0.
        column = regexp_replace(column, r"\.0+$", "")
    return column.try_cast(data_type)
