"""Dense row numbers in any order, and joins with sides that are broadcast only if they are small."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablesynth.sources.storage import written

#: Sides of a join with up to this many rows are broadcast.
SMALL_ROWS = 100_000


def broadcast_if_small(side: DataFrame, most: int = SMALL_ROWS) -> DataFrame:
    """The side of a join, written once: marked for broadcast if it has few rows, else left to a shuffle."""
    side = written(side, "side")
    return F.broadcast(side) if side.limit(most + 1).count() <= most else side


def _in_ranges(rows: DataFrame, order: list[str | Column]) -> DataFrame:
    """The rows sorted and cut into ranges, _part, with their place _at in their range; written once."""
    placed = written(rows.withColumn("_copy", F.monotonically_increasing_id()), "rows")
    ranges = placed.repartitionByRange(*order, "_copy").sortWithinPartitions(*order, "_copy").drop("_copy")
    place = F.monotonically_increasing_id()
    return written(ranges.withColumn("_place", place), "ranges").select("*", F.shiftright("_place", 33).alias("_part"), F.col("_place").bitwiseAND((1 << 33) - 1).alias("_at")).drop("_place")


def _before(column: str | Column, *window: str) -> Column:
    """The sum over the rows before this one, 0 for the first."""
    by = Window.partitionBy(*window[:-1]) if window[:-1] else Window
    return F.coalesce(F.sum(column).over(by.orderBy(window[-1]).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def number_rows(rows: DataFrame, order: list[str | Column], name: str = "number") -> DataFrame:
    """The rows with a number each, from 0 without gaps, by rising ``order``; nulls come first.

    Rows are dealt by ranges of the order, sorted in each range and numbered there; only
    the ranges' sizes, one row each, meet in one task. Rows equal in the order are told
    apart by their place in the input, so many equal rows spread over many ranges. Rows
    are written twice: leave out columns that are not needed.
    """
    ranged = _in_ranges(rows, order)
    starts = ranged.groupBy("_part").agg(F.count("*").alias("_n")).select("_part", _before("_n", "_part").alias("_start"))
    return ranged.join(broadcast_if_small(starts), "_part").withColumn(name, F.col("_start") + F.col("_at")).drop("_part", "_start", "_at")


def running_totals(rows: DataFrame, order: list[str | Column], amount: str, name: str = "before", number: str = "number") -> DataFrame:
    """``number_rows``, and the sum of ``amount`` over all rows before each."""
    ranged = _in_ranges(rows, order)
    sizes = ranged.groupBy("_part").agg(F.count("*").alias("_n"), F.sum(amount).alias("_sum"))
    starts = sizes.select("_part", _before("_n", "_part").alias("_start"), _before("_sum", "_part").alias("_above"))
    added = ranged.withColumn("_within", _before(amount, "_part", "_at")).join(broadcast_if_small(starts), "_part")
    return (added.withColumn(number, F.col("_start") + F.col("_at")).withColumn(name, F.col("_above") + F.col("_within"))
            .drop("_part", "_start", "_at", "_above", "_within"))
