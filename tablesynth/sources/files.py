"""Line, delimited and CSV sources and sinks.

Readers take a fixed schema and never infer one. Writers replace their target folder
and write one part file per task; a target that holds any file the input is read
from is refused before anything is written, since overwriting it would delete the
input mid-job.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from tablesynth.functions.text import csv_field, shortest_decimal
from tablesynth.operators.records import Split, parse_delimited, render_records
from tablesynth.sources.storage import written

LINE_SCHEMA = "value STRING"
CUSTOMERS_DDL = "ID BIGINT, Name STRING, Age INT, CountryCode INT, Salary DECIMAL(10,2)"
PURCHASES_DDL = ("TransID BIGINT, CustID BIGINT, TransTotal DECIMAL(6,2), TransNumItems INT, "
                 "TransDesc STRING")


class TargetIsInputError(ValueError):
    """The output folder holds a file the job reads from."""


def _full_location(spark: SparkSession, path: str) -> tuple[str, str, str]:
    """Scheme, host and plain path of a folder, which may be named without scheme or host."""
    named = spark._jvm.org.apache.hadoop.fs.Path(path)
    full = named.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(named).toUri()
    return full.getScheme(), full.getAuthority() or "", full.getPath().rstrip("/")


def refuse_input_target(target: str, *inputs: DataFrame) -> None:
    """Raise before writing when ``target`` is, or holds, a file any input reads."""
    scheme, host, folder = _full_location(inputs[0].sparkSession, target)
    for df in inputs:
        for f in df.inputFiles():  # full locations, with blanks and other signs escaped
            file = urlsplit(f)
            same_store = (file.scheme, file.netloc) == (scheme, host)
            if same_store and f"{unquote(file.path)}/".startswith(f"{folder}/"):
                raise TargetIsInputError(f"refusing to write {target}: it holds input file {f}")


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """One row per text line, blank lines included; LF, CRLF and CR all end a line."""
    return spark.read.schema(LINE_SCHEMA).text(path)


def number_lines(lines: DataFrame, value: str | Column = "value") -> DataFrame:
    """line_no and value: text lines numbered from 1, file by file in name order.

    ``lines`` must be a direct scan of files; ``value`` may be any expression over a row. Files are read in splits, each by one task from
    its start to its end, so a line's place in its split needs no shuffle. Only the splits
    are put in order, one row each. The scan is written once, so that the splits counted
    are those that are numbered, also when a lost task is run again.
    """
    split = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    placed = written(lines.select(split.alias("split"), F.monotonically_increasing_id().alias("at"), (F.col(value) if isinstance(value, str) else value).alias("value")), "placed_lines")
    counts = placed.groupBy("split").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("split").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = counts.select("split", (before - F.col("first") + 1).alias("shift"))
    return placed.join(starts, "split").select((F.col("at") + F.col("shift")).alias("line_no"), "value")


def read_delimited(spark: SparkSession, path: str | list[str], schema: str | StructType) -> Split:
    """Headerless, unquoted comma files in columns of any schema; other lines quarantined (see ``parse_delimited``)."""
    return parse_delimited(read_lines(spark, path), schema)


def read_table(spark: SparkSession, path: str, schema: str | StructType | None = None,
               fmt: str = "parquet") -> DataFrame:
    """A table from files of the given format, with a fixed schema when one is given."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def read_csv(spark: SparkSession, path: str | list[str], schema: str | StructType,
             multi_line: bool = False, line_end: str | None = None) -> DataFrame:
    """CSV with a header line per file (dropped unchecked) and RFC 4180 quoting.

    Records are single lines by default, so large files split into many tasks; quoted
    commas and doubled quotes need nothing more. Turn ``multi_line`` on for exports
    whose quoted fields hold line breaks: each file is then read whole by one task. Name
    the ``line_end`` of its records too, else a CRLF inside a field is read as LF.
    White space is kept; an empty unquoted field is null. A record that does not fit
    the schema fails the read.
    """
    return spark.read.csv(path, schema=schema, header=True, lineSep=line_end, quote='"', escape='"',
                          multiLine=multi_line, mode="FAILFAST", ignoreLeadingWhiteSpace=False,
                          ignoreTrailingWhiteSpace=False, enforceSchema=True)


def in_order(df: DataFrame, order_by: Sequence[str | Column]) -> DataFrame:
    """The rows as a sink writes them: sorted over all its files in name order, if an order is given."""
    return df.orderBy(*order_by) if order_by else df


def write_lines(df: DataFrame, path: str, value: str = "value", order_by: Sequence[str | Column] = ()) -> None:
    """Each value as it is, plus LF, in UTF-8 text files; the folder is replaced."""
    refuse_input_target(path, df)
    in_order(df, order_by).select(F.col(value).alias("value")).write.mode("overwrite").option("lineSep", "\n").text(path)


def read_written_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of files written by ``write_lines``, split at LF only (CR is kept)."""
    return spark.read.schema(LINE_SCHEMA).option("lineSep", "\n").text(path)


def write_delimited(df: DataFrame, path: str, columns: list[str] | None = None,
                    decimals: tuple[str, ...] = (), order_by: Sequence[str | Column] = ()) -> None:
    """Headerless, unquoted comma lines with LF ends; ``decimals`` get two decimals."""
    refuse_input_target(path, df)
    write_lines(render_records(in_order(df, order_by), columns, decimals), path)


def csv_columns(df: DataFrame, shortest: tuple[str, ...] = ()) -> list[Column]:
    """Columns as the CSV writer should print them: ``shortest`` decimals as 12.0, 12.05."""
    return [shortest_decimal(F.col(c)).alias(c) if c in shortest else F.col(c) for c in df.columns]


def csv_ready(df: DataFrame, shortest: tuple[str, ...] = ()) -> DataFrame:
    return df.select(*csv_columns(df, shortest))


def write_csv(df: DataFrame, path: str, shortest: tuple[str, ...] = (), order_by: Sequence[str | Column] = ()) -> None:
    """CSV in Python's default dialect: header in every file, CRLF, minimal quoting.

    A field is quoted only when it holds a comma, quote, CR or LF, with quotes doubled.
    Nulls and empty strings are empty fields; white space is kept unquoted. Decimal
    columns named in ``shortest`` drop trailing fractional zeros but keep one decimal.
    An empty table gives a file with the header alone. The folder is replaced. With
    ``order_by``, records are sorted by it, then by their text, over all files in name order.

    Records are written as text, since the CSV sink turns a line break inside a field into
    the one between records. A task's first row brings the header of its file.
    """
    refuse_input_target(path, df)
    header = csv_record([F.lit(c) for c in df.columns])
    record = csv_record([F.col(f"`{c}`") for c in df.columns])
    first = F.monotonically_increasing_id() % (1 << 33) == 0
    ready = csv_ready(df, shortest)
    if order_by:  # sorted by the columns' own values, not by their text
        ready = df.select(F.struct(*order_by).alias("_order"), F.struct(*csv_columns(df, shortest)).alias("_row")).select("_order", "_row.*").orderBy("_order", record)
    lines = ready.select(F.when(first, F.concat(header, F.lit("\r\n"), record)).otherwise(record).alias("value"))
    sink = {"lineSep": "\r\n", "maxRecordsPerFile": "0"}
    lines.write.mode("overwrite").options(**sink).text(path)
    if read_lines(df.sparkSession, path).isEmpty():
        df.sparkSession.range(1).select(header.alias("value")).write.mode("overwrite").options(**sink).text(path)


def csv_record(fields: list[Column]) -> Column:
    """Fields as one CSV record; a lone empty field is quoted, as a blank line is no record."""
    record = F.concat_ws(",", *map(csv_field, fields))
    return F.when(record == "", F.lit('""')).otherwise(record) if len(fields) == 1 else record


def read_csv_records(spark: SparkSession, path: str, header: str) -> DataFrame:
    """The data records of CSV files written by ``write_csv``, one row each, as text without the final CRLF."""
    names = header.split(",")
    rows = read_csv(spark, path, ", ".join(f"`{c}` STRING" for c in names), multi_line=True, line_end="\r\n")
    return rows.select(csv_record([F.col(f"`{c}`") for c in names]).alias("value"))
