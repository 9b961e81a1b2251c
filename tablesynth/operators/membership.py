"""Key sets, distinct counts and membership (mark) joins.

The right side of every membership test is reduced to its distinct non-null keys
first. The distinct runs as a partial aggregate before the shuffle, so a key repeated
in a third of the rows collapses on the map side, and the join that follows sees
each key once. No side is forced to broadcast: adaptive execution switches to a
broadcast join only when the deduplicated side turns out small at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_K = "__member_key"
_HIT = "__member_hit"


def distinct_keys(df: DataFrame, key: str | Column, name: str | None = None) -> DataFrame:
    """The set of non-null keys of a table, one row each."""
    col = F.col(key) if isinstance(key, str) else key
    alias = name or (key if isinstance(key, str) else "key")
    return df.select(col.alias(alias)).where(F.col(alias).isNotNull()).distinct()


def count_distinct_keys(df: DataFrame, key: str | Column, name: str = "n") -> DataFrame:
    """One row: the exact number of distinct non-null keys (0 for an empty table)."""
    col = F.col(key) if isinstance(key, str) else key
    return df.agg(F.count_distinct(col).cast("bigint").alias(name))


def _member_set(members: DataFrame, member_key: str | Column) -> DataFrame:
    col = F.col(member_key) if isinstance(member_key, str) else member_key
    return members.select(col.alias(_K)).where(F.col(_K).isNotNull()).distinct()


def flag_membership(df: DataFrame, members: DataFrame, on: str, name: str = "infected",
                    member_key: str | Column | None = None, yes: str = "yes",
                    no: str = "no") -> DataFrame:
    """Every row of ``df`` once, with ``name`` = yes when its key is among the members' keys.

    A hash mark join: repeated member keys act once, member keys with no row are
    ignored, and a null key on the left is ``no``. The column order of ``df`` is kept.
    """
    keys = _member_set(members, member_key if member_key is not None else on).withColumn(
        _HIT, F.lit(True))
    joined = df.join(keys, F.col(on) == F.col(_K), "left")
    flag = F.when(F.col(_HIT), F.lit(yes)).otherwise(F.lit(no))
    return joined.select(*[F.col(c) for c in df.columns], flag.alias(name))


def with_members(df: DataFrame, members: DataFrame, on: str,
                 member_key: str | Column | None = None) -> DataFrame:
    """The rows of ``df`` whose key is among the members' keys (left semi join)."""
    keys = _member_set(members, member_key if member_key is not None else on)
    return df.join(keys, F.col(on) == F.col(_K), "left_semi")


def without_members(df: DataFrame, members: DataFrame, on: str,
                    member_key: str | Column | None = None) -> DataFrame:
    """The rows of ``df`` whose key is null or matches no member key (left anti join)."""
    keys = _member_set(members, member_key if member_key is not None else on)
    return df.join(keys, F.col(on) == F.col(_K), "left_anti")
