"""Zone lookup CSV I/O: a strict reader for loads and a line parser for hand-edited files."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.schema import ZONE_COLUMNS, ZONE_ID, to_ddl

BAD_LINE_STATUSES = ("malformed", "bad_id", "repeated")

# A field is either fully quoted with inner quotes doubled, or contains no commas or quotes.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^",]*+)'
_LINE_PATTERN = r"\A" + ",".join([_FIELD_PATTERN] * len(ZONE_COLUMNS)) + r"\z"
_ID_PATTERN = r"\A[0-9]{1,18}\z"


def read_zones(spark: SparkSession, path: str | os.PathLike) -> DataFrame:
    """Read zone lookup columns by header name. A malformed line or ID fails the consuming job.

    An unquoted empty field is read as null, and a quoted one as an empty string.
    """
    reader = spark.read.options(
        header=True, mode="FAILFAST", multiLine=True, escape='"', nullValue="\0"
    )
    header = reader.csv(os.fspath(path)).columns
    types = {
        name: "bigint" if name.lower() == ZONE_ID.lower() else "string"
        for name in header
    }
    return reader.csv(os.fspath(path), schema=to_ddl(types)).select(*ZONE_COLUMNS)


def write_zones(zones_df: DataFrame, path: str | os.PathLike) -> None:
    """Write a new zone lookup CSV that round-trips through `read_zones`."""
    zones_df.select(*ZONE_COLUMNS).write.csv(
        os.fspath(path),
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_zone_lines(spark: SparkSession, path: str | os.PathLike) -> DataFrame:
    """Read a hand-edited file, small enough to load whole, as `(line_no, line_text)` rows."""
    lines = F.split(F.regexp_replace("value", r"\A\uFEFF|\r?\n\z", ""), r"\r?\n")
    numbered_df = spark.read.text(os.fspath(path), wholetext=True).select(
        F.posexplode(lines)
    )
    return numbered_df.selectExpr("pos + 1L AS line_no", "col AS line_text")


def parse_zone_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each `(line_no, line_text)` of a hand-edited lookup into a status and typed fields.

    The status is the first match among `blank`, `malformed`, `header`, `bad_id`, `repeated` (ID
    seen on an earlier line) and `loaded`. Only the last two have fields; empty fields are null.
    Spark's CSV parser silently repairs stray quotes, so a strict regex is used instead.
    """
    text = F.col("line_text")
    fields = {
        name: _extract_field(text, index)
        for index, name in enumerate(ZONE_COLUMNS, start=1)
    }
    skip_reason = (
        F.when(text.isNull() | (F.trim(text) == ""), "blank")
        .when(~text.rlike(_LINE_PATTERN), "malformed")
        .when(fields[ZONE_ID] == ZONE_ID, "header")
        .when(~fields[ZONE_ID].rlike(_ID_PATTERN), "bad_id")
    )
    is_valid = F.col("fault").isNull()
    typed_df = lines_df.withColumn("fault", skip_reason).withColumns(
        {
            name: F.when(is_valid & (fields[name] != ""), fields[name].try_cast(dtype))
            for name, dtype in ZONE_COLUMNS.items()
        }
    )
    first_lines_df = typed_df.groupBy(ZONE_ID).agg(F.min("line_no").alias("first_line"))
    load_status = F.when(F.col("line_no") == F.col("first_line"), "loaded").otherwise(
        "repeated"
    )
    return typed_df.join(first_lines_df, ZONE_ID, "left").select(
        "line_no",
        F.coalesce("fault", load_status).alias("status"),
        *ZONE_COLUMNS,
        "line_text"
    )


def _extract_field(line: Column, group_index: int) -> Column:
    raw = F.regexp_extract(line, _LINE_PATTERN, group_index)
    unquoted = F.replace(
        raw.substr(F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(raw.startswith('"'), unquoted).otherwise(raw)
