"""Keyed lines, typed people records and rendered text records.

A *line table* has one opaque text line per row. Its key is the text before the first
comma of the line stripped of white space, read as a base-10 integer. A line empty after
stripping is *blank*; a non-blank line without such a key is *bad*.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, DoubleType, FloatType, IntegralType, StringType, StructType

from tablesynth.functions.text import (
    INTEGER_PATTERN,
    POSITION_PATTERN,
    first_field,
    fixed2,
    parse_int32,
    parse_int64,
    strip_ws,
)

GOOD, BLANK, BAD = "good", "blank", "bad"

PEOPLE_COLUMNS = ("id", "x", "y", "age", "gender")
PEOPLE_DDL = "id BIGINT, x DECIMAL(7,2), y DECIMAL(7,2), age INT, gender STRING"


class Split(NamedTuple):
    """A job's rows that passed, and the rows sent to quarantine with a reason."""

    good: DataFrame
    quarantine: DataFrame


def classify_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Adds ``line`` (stripped), ``key`` (BIGINT or null) and ``kind`` (good/blank/bad)."""
    line = strip_ws(F.col(value))
    stripped = materialize(lines, [line.alias("line")], [F.col(c) for c in lines.columns])
    key = parse_int64(first_field(F.col("line")))
    kind = (F.when(F.col("line") == "", F.lit(BLANK))
            .when(key.isNull(), F.lit(BAD))
            .otherwise(F.lit(GOOD)))
    return stripped.select("*", key.alias("key"), kind.alias("kind"))


def quarantine_rows(df: DataFrame, source: str, reason: Column | str, value: str = "value",
                    extra: tuple[str, ...] = ()) -> DataFrame:
    """A quarantine frame: source, reason, the original text and any context columns."""
    r = F.lit(reason) if isinstance(reason, str) else reason
    return df.select(F.lit(source).alias("source"), r.alias("reason"),
                     F.col(value).alias("value"), *extra)


def key_lines(lines: DataFrame, value: str = "value", source: str = "lines",
              keep: tuple[str, ...] = ()) -> Split:
    """Good lines as (key, line), whatever the number of fields; bad lines quarantined.

    Blank lines give nothing. ``keep`` names input columns carried along with the key.
    """
    return split_keyed(classify_lines(lines, value), value, source, keep)


def split_keyed(classified: DataFrame, value: str = "value", source: str = "lines",
                keep: tuple[str, ...] = ()) -> Split:
    """``key_lines`` over lines already passed through ``classify_lines``."""
    good = classified.where(F.col("kind") == GOOD).select("key", "line", *keep)
    bad = quarantine_rows(classified.where(F.col("kind") == BAD), source, "bad key", value, keep)
    return Split(good, bad)


def good_keys(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Just the keys (and kept columns) of the good lines."""
    c = classify_lines(lines, value)
    return c.where(F.col("kind") == GOOD).select("key", *keep)


def _position(field: Column) -> Column:
    return F.when(field == "", F.lit(None).cast("decimal(7,2)")).otherwise(
        field.try_cast("decimal(7,2)"))


def materialize(df: DataFrame, columns: list[Column], keep: list[str | Column]) -> DataFrame:
    """``keep`` plus ``columns``, each computed once per row.

    The columns pass through a one-element ``inline`` generator. Filters on them
    then stay above it instead of being rewritten in terms of the expressions that
    define them, which would repeat costly parsing once per reference.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*columns))))


def parse_people_fields(lines: DataFrame, value: str = "value",
                        keep: tuple[str, ...] = ()) -> DataFrame:
    """The people fields of each line, with ``_blank`` and ``_ok`` (well formed) flags.

    A stripped, non-blank line is well formed when it has exactly five comma fields,
    the id follows the key rule, x and y are empty or decimals with up to five integer
    digits and two decimals, and age is empty or a 32-bit integer. Empty fields are
    null; gender is kept as it is. Domains are not checked.
    """
    base = [value, *keep]
    line = strip_ws(F.col(value))
    split = materialize(lines, [line.alias("_line"), F.split(line, ",", -1).alias("_f")], base)
    f = F.col("_f")
    idf, xf, yf, agef, gf = (F.get(f, F.lit(i)) for i in range(5))
    well_formed = (
        (F.size(f) == 5)
        & parse_int64(idf).isNotNull()
        & ((xf == "") | xf.rlike(POSITION_PATTERN))
        & ((yf == "") | yf.rlike(POSITION_PATTERN))
        & ((agef == "") | parse_int32(agef).isNotNull())
    )
    raw = materialize(split, [
        (F.col("_line") == "").alias("_blank"),
        F.coalesce(well_formed, F.lit(False)).alias("_ok"),
        parse_int64(idf).alias("_id"),
        _position(xf).alias("_x"),
        _position(yf).alias("_y"),
        F.when(agef != "", parse_int32(agef)).alias("_age"),
        F.when(gf != "", gf).alias("_gender"),
    ], base)
    ok = F.col("_ok")
    return raw.select(
        F.col(value), "_blank", "_ok",
        F.when(ok, F.col("_id")).alias("id"),
        F.when(ok, F.col("_x")).alias("x"),
        F.when(ok, F.col("_y")).alias("y"),
        F.when(ok, F.col("_age")).alias("age"),
        F.when(ok, F.col("_gender")).alias("gender"),
        *keep,
    )


def parse_people(lines: DataFrame, value: str = "value", source: str = "people_lines") -> Split:
    """Typed people rows from ``id,x,y,age,gender`` lines; other non-blank lines quarantined."""
    parsed = parse_people_fields(lines, value)
    good = parsed.where(~F.col("_blank") & F.col("_ok")).select(*PEOPLE_COLUMNS)
    bad = quarantine_rows(parsed.where(~F.col("_blank") & ~F.col("_ok")), source, "malformed", value)
    return Split(good, bad)


def parse_field(field: Column, kind: DataType) -> Column:
    """A field's text as a value of the type, or null when it does not fit.

    Numbers have an optional sign and ASCII digits, decimals no more places than their scale.
    """
    if isinstance(kind, StringType):
        return field
    value = field.try_cast(kind)
    if isinstance(kind, IntegralType):
        return F.when(field.rlike(INTEGER_PATTERN), value)
    if isinstance(kind, DecimalType):
        places = rf"(\.[0-9]{{1,{kind.scale}}})?" if kind.scale else ""
        return F.when(field.rlike(rf"^[+-]?[0-9]+{places}\z"), value)
    return value


def parse_delimited(lines: DataFrame, schema: str | StructType, value: str = "value", source: str = "lines") -> Split:
    """Typed rows from unquoted comma lines, with any schema of plain types.

    A line must have as many fields as the schema, each empty, which is null, or fitting
    its type. Text is kept as it is. Empty lines give nothing; others go to quarantine.
    """
    columns = (StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields
    split = materialize(lines.where(F.col(value) != ""), [F.split(value, ",", -1).alias("fields")], [value])
    texts = [F.get("fields", F.lit(i)) for i in range(len(columns))]
    # Names of their own, as the schema may have the names of the columns used here.
    values = [F.when(text != "", parse_field(text, c.dataType)).alias(f"_{i}") for i, (text, c) in enumerate(zip(texts, columns))]
    parsed = materialize(split, values, [value, "fields"])
    fits = F.size("fields") == len(columns)
    for i, text in enumerate(texts):
        fits &= (text == "") | F.col(f"_{i}").isNotNull()
    good = parsed.where(fits).select(*[F.col(f"_{i}").alias(c.name) for i, c in enumerate(columns)])
    return Split(good, quarantine_rows(parsed.where(~F.coalesce(fits, F.lit(False))), source, "does not fit the schema", value))


def render_records(df: DataFrame, columns: list[str] | None = None, decimals: tuple[str, ...] = (),
                   name: str = "value") -> DataFrame:
    """Comma-joined text lines, no quoting; a null becomes an empty field.

    Columns named in ``decimals`` are printed with exactly two decimals.
    """
    cols = columns or df.columns
    fields = []
    for c in cols:
        is_float = isinstance(df.schema[c].dataType, (DoubleType, FloatType))
        v = fixed2(F.col(c), is_float) if c in decimals else F.col(c).cast("string")
        fields.append(F.coalesce(v, F.lit("")))
    return df.select(F.concat_ws(",", *fields).alias(name))


def append_field(df: DataFrame, line: str, field: Column | str, name: str = "value") -> DataFrame:
    """An opaque line with one more comma field appended."""
    fcol = F.col(field) if isinstance(field, str) else field
    return df.select(F.concat(F.col(line), F.lit(","), fcol).alias(name))
