"""CSV in the marketplace exports' dialect and in the report export format.

Input dialect: UTF-8 with an optional byte-order mark, one header line, comma
separators, fields quoted with ``"`` and inner quotes doubled, line breaks
allowed inside quoted fields, and a set of text tokens that mean "missing".
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BOM = "﻿"

# Text read as missing, in addition to an empty field.
NULL_TOKENS = ["NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "#N/A"]

_READ_OPTIONS = {
    "header": "true", "multiLine": "true", "quote": '"', "escape": '"', "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "mode": "FAILFAST",
    "inferSchema": "false",
}


def _quoted(c: Column) -> Column:
    return F.when(c.isNull(), F.lit("")).otherwise(
        F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"')))


def format_csv_lines(df: DataFrame) -> DataFrame:
    """One text column ``value`` per row: text fields quoted with inner quotes doubled,
    other values as plain text, null as an unquoted empty field."""
    fields = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            fields.append(_quoted(c))
        else:
            fields.append(F.coalesce(c.cast("string"), F.lit("")))
    return df.select(F.concat_ws(",", *fields).alias("value"))


def write_dialect_csv(df: DataFrame, path: str) -> None:
    """Writes ``df`` as CSV in the input dialect.

    It is written in parallel as one complete file per task, each with the
    byte-order mark and the header line first, so any part can be read on its own
    and the folder reads back as the same rows.
    """
    header = BOM + ",".join(_quoted_name(n) for n in df.columns)

    def with_header(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = True
        for pdf in batches:
            if first:
                yield pd.DataFrame({"value": [header]})
                first = False
            yield pdf

    lines = format_csv_lines(df).mapInPandas(with_header, "value string")
    lines.write.mode("overwrite").option("lineSep", "\n").text(path)


def _quoted_name(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def read_dialect_csv(spark: SparkSession, path: str, types: dict[str, T.DataType] | None = None,
                     null_tokens: list[str] = NULL_TOKENS) -> DataFrame:
    """Reads CSV in the input dialect: the mark is stripped from the first header name,
    quoted fields keep line breaks, commas, quotes, spaces and Unicode, and empty
    fields and the null tokens become null.  Columns listed in ``types`` are cast."""
    raw = spark.read.options(**_READ_OPTIONS).csv(path)
    cols = []
    for name in raw.columns:
        clean = name[1:] if name.startswith(BOM) else name
        c = F.col(f"`{name}`")
        c = F.when(~(c.isin(null_tokens) | (c == F.lit(""))), c)
        if types and clean in types:
            c = c.cast(types[clean])
        cols.append(c.alias(clean))
    return raw.select(cols)


def export_value(f: T.StructField) -> Column:
    """A report value as export text: True/False booleans, plain decimals without exponent."""
    c = F.col(f"`{f.name}`")
    if isinstance(f.dataType, T.BooleanType):
        return F.when(c, F.lit("True")).when(~c, F.lit("False"))
    if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
        text = c.cast("string")
        plain = F.regexp_replace(F.regexp_replace(c.cast("decimal(38,12)").cast("string"),
                                                  r"0+$", ""), r"\.$", ".0")
        return F.when(F.isnan(c), F.lit("nan")).when(text.contains("E"), plain).otherwise(text)
    if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(c)
    return c.cast("string")


def write_report_csv(df: DataFrame, path: str) -> None:
    """Writes a small report as one CSV file: byte-order mark once at the start, one header
    line, quoting only where needed, null as an empty field; replaces earlier output."""
    out = df.select([export_value(f).alias((BOM if i == 0 else "") + f.name)
                     for i, f in enumerate(df.schema.fields)])
    # Reports have at most a few hundred rows, so one file (one task) is the export format.
    (out.coalesce(1).write.mode("overwrite")
     .options(header="true", quote='"', escape='"', nullValue="", emptyValue='""',
              ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false", lineSep="\n")
     .csv(path))


def report_file_summary(spark: SparkSession, path: str) -> DataFrame:
    """Reads a written report back: header (first line without mark and line end),
    data_lines (CSV records after the header) and has_bom."""
    # The text readers drop a leading byte-order mark, so look at the raw bytes.
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(path)
             .where(F.col("length") > 0))
    text = F.decode(F.col("content"), "UTF-8")
    first = F.regexp_replace(F.substring_index(text, "\n", 1), "\r$", "")
    head = files.select(
        F.regexp_replace(first, "^" + BOM, "").alias("header"),
        (F.hex(F.substring(F.col("content"), 1, 3)) == F.lit("EFBBBF")).alias("has_bom")).limit(1)
    records = spark.read.options(**_READ_OPTIONS).csv(path).agg(
        F.count(F.lit(1)).alias("data_lines"))
    return head.crossJoin(records)
