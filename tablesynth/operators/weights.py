"""Draw rows with a chance in proportion to a weight, and spread keys evenly at random."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesynth.functions.draws import TWO_POW_52, keyed_hash, length_prefixed, new_seed
from tablesynth.operators.columns import id_range
from tablesynth.operators.foreign_keys import NoParentsError
from tablesynth.operators.numbering import number_rows, running_totals

_WHOLE = "decimal(22,0)"


def draw_by_weight(df: DataFrame, n: int, weight: Column, seed: int | None = None, tag: str = "weighted") -> DataFrame:
    """n draws of a whole row with replacement, as draw_id and the row; the chance is weight / sum of weights.

    ``weight`` is a whole number; rows with none, or none above 0, are never drawn. Without such
    rows, or with n <= 0, there are no draws.

    The rows' weights are laid end to end on a line, in an order that is random but depends on
    the rows and the seed alone. A draw is a point of the line. The line is cut into as many
    blocks as there are rows; rows are known in each block that they touch, two on average, so
    that a point is compared with few of them.
    """
    seed = new_seed() if seed is None else seed
    weighed = df.withColumn("_weight", weight.cast(_WHOLE)).where("_weight > 0").withColumn("_order", keyed_hash(seed, "bucket", length_prefixed(*df.columns)))
    laid = running_totals(weighed, ["_order", *df.columns], "_weight", "_first", "_number").drop("_order", "_number")
    rows, total = laid.agg(F.count("*"), F.sum("_weight")).first()
    width = F.lit(int(total or 0) // max(rows, 1) + 1).cast(_WHOLE)
    block = lambda at: F.call_function("div", at, width)
    start, end = F.col("_first").cast(_WHOLE), (F.col("_first") + F.col("_weight")).cast(_WHOLE)
    pieces = laid.select("*", start.alias("_from"), end.alias("_to"), F.explode(F.sequence(block(start), block(end - 1))).alias("_block"))
    # A 52-bit draw as a share of the line, in whole numbers throughout.
    draw = keyed_hash(seed, tag, F.col("draw_id")).cast("decimal(16,0)") * F.lit(int(total or 0)).cast(_WHOLE)
    point = F.call_function("div", draw, F.lit(TWO_POW_52).cast("decimal(16,0)")).cast(_WHOLE)
    draws = id_range(df.sparkSession, n if rows else 0, "draw_id").withColumn("_at", point)
    hit = (F.col("_block") == block(F.col("_at"))) & (F.col("_at") >= F.col("_from")) & (F.col("_at") < F.col("_to"))
    return draws.join(pieces, hit).select("draw_id", *df.columns)


def spread_evenly(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str, name: str, seed: int | None = None) -> DataFrame:
    """The child rows with ``name`` set to a random parent key, each used once before any is used twice.

    Rows of one child key get one parent key. Both tables' distinct keys are put in a random
    order; the i-th child key takes the i-th parent key, starting over when they run out. Which
    keys are used once more is thus random too. Children without parents raise ``NoParentsError``.
    """
    seed = new_seed() if seed is None else seed

    def shuffled(df: DataFrame, key: str, to: str) -> DataFrame:
        keys = df.select(F.col(key).alias(to)).where(F.col(to).isNotNull()).distinct()
        return number_rows(keys.withColumn("_order", keyed_hash(seed, f"spread.{to}", F.col(to))), ["_order", to], "_turn").drop("_order")

    parents = shuffled(parent, parent_key, "_parent")
    n = parents.count()
    if not n and not child.isEmpty():
        raise NoParentsError(f"cannot assign {name}: the parent table has no keys")
    given = shuffled(child, child_key, "_child").withColumn("_turn", F.col("_turn") % max(n, 1)).join(parents, "_turn")
    columns = [F.col("_parent").alias(c) if c == name else F.col(c) for c in child.columns]
    return child.join(given, F.col(child_key) == F.col("_child"), "left").select(*columns, *([] if name in child.columns else [F.col("_parent").alias(name)]))
