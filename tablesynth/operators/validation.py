"""Cleaning loads: domain checks, merging of identical records, key conflicts.

Each ``clean_*`` function splits its input into a clean table, unique on its key,
and a quarantine with a reason per rejected row. Identical valid rows are one record.
A key with two or more *different* valid records is a conflict and all of them are
quarantined. A key has a conflict exactly when the least and the greatest of its records
differ. Both are found by one aggregate that works partially before its shuffle, so the
copies of a hot key cost one small row per task, not its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesynth.operators.membership import flag_membership
from tablesynth.operators.records import (
    GOOD,
    PEOPLE_COLUMNS,
    Split,
    classify_lines,
    parse_people_fields,
    quarantine_rows,
)
from tablesynth.functions.text import strip_ws

LETTERS_ONLY = r"^[a-zA-Z]*\z"
CONFLICT = "conflicting records for key"


def _first_reason(checks: list[tuple[Column, str]]) -> Column:
    """The reason of the first failing check, or null when all pass."""
    expr = None
    for failed, reason in reversed(checks):
        expr = F.when(failed, F.lit(reason)).otherwise(expr if expr is not None else F.lit(None))
    return expr


def _not_null(cols: list[str]) -> Column:
    cond = None
    for c in cols:
        cond = F.col(c).isNull() if cond is None else (cond | F.col(c).isNull())
    return cond


def merge_by_key(valid: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Each key once: its least record, __least, and whether all its records are the same, __same.

    The rows are shuffled by key once, as their least and greatest record per task.
    """
    record = F.struct(*columns)
    ends = valid.groupBy(key).agg(F.min(record).alias("__least"), F.max(record).alias("__greatest"))
    return ends.select(key, "__least", (F.col("__least") == F.col("__greatest")).alias("__same"))


def merge_records(valid: DataFrame, key: str, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """(records, conflicting keys) from valid rows: one record per key without conflict."""
    merged = merge_by_key(valid, key, columns)
    return merged.where("__same").select("__least.*"), merged.where("not __same").select(key)


def unusable(checked: DataFrame, conflicts: DataFrame, key: str, columns: list[str], extra: tuple[str, ...] = ()) -> DataFrame:
    """Checked rows that are invalid or whose key has a conflict, with their reason."""
    conflicted = (checked.where(F.col("reason").isNull()).join(conflicts, key, "left_semi")
                  .select(*columns, *extra, F.lit(CONFLICT).alias("reason")))
    return checked.where(F.col("reason").isNotNull()).select(*columns, *extra, "reason").unionByName(conflicted)


def split_with_conflicts(checked: DataFrame, key: str, columns: list[str],
                         extra: tuple[str, ...] = ()) -> Split:
    """Checked rows (``reason`` null when valid) split into clean records, unique on
    ``key``, and a quarantine of invalid and conflicting rows with their reason."""
    clean, conflicts = merge_records(checked.where(F.col("reason").isNull()), key, columns)
    return Split(clean, unusable(checked, conflicts, key, columns, extra))


CUSTOMER_COLUMNS = ["ID", "Name", "Age", "CountryCode", "Salary"]
PURCHASE_COLUMNS = ["TransID", "CustID", "TransTotal", "TransNumItems", "TransDesc"]


def check_customers(customers: DataFrame) -> DataFrame:
    """Customers rows with ``reason``: null when valid, else the first rule broken."""
    cols = CUSTOMER_COLUMNS
    reason = _first_reason([
        (_not_null(cols), "null field"),
        (~F.col("Name").rlike(LETTERS_ONLY) | (F.length("Name") < 10) | (F.length("Name") > 20),
         "Name not 10 to 20 ASCII letters"),
        (~F.col("Age").between(18, 100), "Age out of range"),
        (~F.col("CountryCode").between(1, 500), "CountryCode out of range"),
        (~F.col("Salary").between(F.lit(100).cast("decimal(10,2)"), F.lit(10000000).cast("decimal(10,2)")),
         "Salary out of range"),
    ])
    return customers.select(*cols).withColumn("reason", reason)


def clean_customers(customers: DataFrame) -> Split:
    """Clean customers: no nulls, Name 10..20 ASCII letters, Age 18..100,
    CountryCode 1..500, Salary 100.00..10000000.00; unique ID."""
    return split_with_conflicts(check_customers(customers), "ID", CUSTOMER_COLUMNS)


def check_purchases(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Purchases rows with ``reason``: null when valid (known CustID included)."""
    cols = PURCHASE_COLUMNS
    known = flag_membership(purchases.select(*cols), customers, on="CustID", name="__known",
                            member_key="ID", yes="y", no="n")
    reason = _first_reason([
        (_not_null(cols), "null field"),
        (F.col("__known") != "y", "unknown customer"),
        (~F.col("TransTotal").between(F.lit(10).cast("decimal(6,2)"), F.lit(2000).cast("decimal(6,2)")),
         "TransTotal out of range"),
        (~F.col("TransNumItems").between(1, 15), "TransNumItems out of range"),
        (~F.col("TransDesc").rlike(LETTERS_ONLY) | (F.length("TransDesc") < 20)
         | (F.length("TransDesc") > 50), "TransDesc not 20 to 50 ASCII letters"),
    ])
    return known.withColumn("reason", reason).drop("__known")


def clean_purchases(purchases: DataFrame, customers: DataFrame) -> Split:
    """Clean purchases: no nulls, a known CustID, TransTotal 10.00..2000.00,
    TransNumItems 1..15, TransDesc 20..50 ASCII letters; unique TransID."""
    return split_with_conflicts(check_purchases(purchases, customers), "TransID", PURCHASE_COLUMNS)


def check_people(lines: DataFrame, value: str = "value") -> DataFrame:
    """Non-blank people lines typed, with ``reason`` null when valid; gender normalised."""
    parsed = parse_people_fields(lines, value)
    g = F.lower(strip_ws(F.col("gender")))
    gender = F.when(g == "male", F.lit("Male")).when(g == "female", F.lit("Female"))
    lo, hi = F.lit(1).cast("decimal(7,2)"), F.lit(10000).cast("decimal(7,2)")
    reason = _first_reason([
        (~F.col("_ok"), "malformed"),
        (_not_null(list(PEOPLE_COLUMNS)), "null field"),
        (~F.col("x").between(lo, hi) | ~F.col("y").between(lo, hi), "position out of range"),
        (~F.col("age").between(13, 70), "age out of range"),
        (gender.isNull(), "gender not male or female"),
    ])
    return (parsed.where(~F.col("_blank"))
            .withColumn("reason", reason)
            .withColumn("gender", F.coalesce(gender, F.col("gender")))
            .select(value, *PEOPLE_COLUMNS, "reason"))


def clean_people(lines: DataFrame, value: str = "value", source: str = "people_lines") -> Split:
    """Clean typed people from lines: every field set, x and y 1.00..10000.00, age 13..70,
    gender male or female in any case and with any surrounding white space (written
    Male or Female); unique id.

    The quarantine holds the original line text with a reason: malformed, null
    field, out of domain, or conflicting. Blank lines are dropped.
    """
    return split_people(check_people(lines, value), value, source)


def split_people(checked: DataFrame, value: str = "value", source: str = "people_lines") -> Split:
    """``clean_people`` over lines already passed through ``check_people``."""
    split = split_with_conflicts(checked, "id", list(PEOPLE_COLUMNS), extra=(value,))
    quarantine = split.quarantine.select(F.lit(source).alias("source"), "reason",
                                         F.col(value).alias("value"))
    return Split(split.good, quarantine)


def infected_reports(lines: DataFrame, value: str = "value", time: str = "reported_at",
                     source: str = "infected_lines") -> Split:
    """Reports by (id, reported_at) with the number of good lines merged into each.

    Lines with equal key and time are one report whatever their spelling or payload.
    Bad lines go to quarantine with their text and time; blank lines are dropped.
    """
    return split_reports(classify_lines(lines.select(value, time), value), value, time, source)


def split_reports(c: DataFrame, value: str = "value", time: str = "reported_at",
                  source: str = "infected_lines") -> Split:
    """``infected_reports`` over report lines already passed through ``classify_lines``."""
    good = (c.where(F.col("kind") == GOOD).groupBy(F.col("key").alias("id"), F.col(time).alias("reported_at"))
            .agg(F.count(F.lit(1)).alias("copies")))
    bad = quarantine_rows(c.where(F.col("kind") == "bad"), source, "bad key", value,
                          (time,))
    return Split(good, bad)
