"""Approximate distinct counts with mergeable HyperLogLog sketches.

A sketch of lgConfigK = 17 has a relative standard error of about 0.3%, so an
estimate lands within 2% of the exact count with a wide margin; small sets are kept
exactly. Sketches of separate pieces of the input merge into the sketch of the whole,
so estimates can be built per file, per day or per stream batch and combined later
without touching the rows again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LG_CONFIG_K = 17


def distinct_sketch(df: DataFrame, col: str | Column, lg_k: int = LG_CONFIG_K,
                    name: str = "sketch") -> DataFrame:
    """One row: the HLL sketch (BINARY) of the non-null values of ``col``."""
    c = F.col(col) if isinstance(col, str) else col
    return df.agg(F.hll_sketch_agg(c, lg_k).alias(name))


def combine_sketches(sketches: DataFrame, sketch: str = "sketch",
                     name: str = "estimate") -> DataFrame:
    """One row: the distinct-count estimate of the union of many sketches (0 for none)."""
    est = F.hll_sketch_estimate(F.hll_union_agg(F.col(sketch), True))
    return sketches.agg(F.coalesce(est, F.lit(0)).cast("double").alias(name))


def approx_distinct(df: DataFrame, col: str | Column, lg_k: int = LG_CONFIG_K,
                    name: str = "estimate") -> DataFrame:
    """One row: estimated number of distinct non-null values of ``col`` (0 when none)."""
    c = F.col(col) if isinstance(col, str) else col
    est = F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k))
    return df.agg(F.coalesce(est, F.lit(0)).cast("double").alias(name))
