"""Random foreign keys: tie each child row to a uniformly drawn parent row.

A parent key on two rows is drawn twice as often, as when a row is picked from the
parent file. Only the key column of the parent is indexed; rows that share a key are
one index range, so repeated or hot parent keys never gather in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesynth.functions.draws import keyed_hash, new_seed
from tablesynth.operators.membership import flag_membership
from tablesynth.operators.sampling import build_row_index, lookup_rows
from tablesynth.sources.storage import written


class NoParentsError(ValueError):
    """Children need a parent key but the parent table has no rows."""


def _draw_position(seed: int, tag: str, child_key: str | Column, total: int) -> Column:
    key = F.col(child_key) if isinstance(child_key, str) else child_key
    return F.pmod(keyed_hash(seed, tag, key), F.lit(total))


def assign_foreign_key(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str,
                       name: str, seed: int | None = None, tag: str | None = None,
                       buckets: int | None = None) -> DataFrame:
    """Sets ``name`` on every child row to the key of a parent row drawn uniformly.

    Draws are keyed on ``child_key``: rows with equal child keys get equal parents.
    The column keeps its position when it already exists, else it is appended.
    Children with no parents raise ``NoParentsError``; no children give no rows.
    """
    seed = new_seed() if seed is None else seed
    tag = tag or name
    index = build_row_index(parent.select(parent_key), [parent_key], seed, buckets=buckets)
    if index.total == 0:
        if child.isEmpty():
            return _place(child, name, F.lit(None).cast(parent.schema[parent_key].dataType))
        raise NoParentsError(f"cannot assign {name}: the parent table has no rows")
    pos = _draw_position(seed, tag, child_key, index.total)
    drawn = lookup_rows(child, pos, index)
    return _place(drawn, name, F.col("__drawn_" + parent_key), keep=child.columns)


def _place(df: DataFrame, name: str, value: Column, keep: list[str] | None = None) -> DataFrame:
    cols = keep or df.columns
    if name in cols:
        return df.select(*[value.alias(c) if c == name else F.col(c) for c in cols])
    return df.select(*[F.col(c) for c in cols], value.alias(name))


def reassign_orphans(child: DataFrame, parent: DataFrame, child_key: str, fk: str, parent_key: str,
                     seed: int | None = None, tag: str | None = None,
                     buckets: int | None = None) -> DataFrame:
    """Gives every orphan child (``fk`` null or matching no parent key) a drawn parent key.

    Other children keep ``fk`` exactly. Only the orphans are sent to the draw's join; they are
    told apart by one join of the keys. Orphans with no parents raise ``NoParentsError``.
    """
    seed = new_seed() if seed is None else seed
    flagged = written(flag_membership(child, parent, on=fk, name="__orphan", member_key=parent_key, yes="n", no="y"), "flagged")
    orphans = flagged.where(F.col("__orphan") == "y").drop("__orphan")
    kept = flagged.where(F.col("__orphan") == "n").drop("__orphan")
    if orphans.isEmpty():
        return kept
    given = assign_foreign_key(orphans, parent, child_key, parent_key, fk, seed, tag, buckets)
    return kept.union(given.withColumn(fk, F.col(fk).cast(child.schema[fk].dataType)))
