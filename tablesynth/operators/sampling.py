"""Bernoulli sampling and uniform draws of whole rows.

Sampling keeps a row when its keyed draw is below p, so the kept set is the same on
every run and partitioning, and rows sharing a key are kept or dropped together.
Tables without a unique key are keyed on their position in the files they were read
from (file name and row index), which is also independent of how the scan is split.

Uniform draws with replacement need a dense index 0..N-1 over the rows. A global
``row_number()`` would send every row through one task, so the index is built from
the *distinct* rows and their multiplicities instead: a partial aggregate collapses
repeated rows on the map side, the distinct rows are ordered by a hash of their content,
cut into ranges of that hash and numbered per range, and each range, or bucket, is offset by the running total of the buckets
before it (only the bucket totals, one row per bucket, reach the driver). A group of
identical rows occupies one contiguous range of the index. Groups of fewer than
``HEAVY_ROWS`` rows are expanded to one index entry per row; larger groups are found
through fixed-size index blocks, so a group holding a third of the table costs a
handful of block rows rather than a third of the table in one task.
"""

from __future__ import annotations

import math
from bisect import bisect
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablesynth.functions.draws import TWO_POW_52, keyed_hash, keyed_uniform, length_prefixed, new_seed
from tablesynth.operators.columns import id_range
from tablesynth.sources.storage import shared_folder

# Groups of identical rows at least this large are looked up by index block.
HEAVY_ROWS = 4096
# Distinct rows per numbering bucket (one window partition each).
ROWS_PER_BUCKET = 1 << 20
# Up to so many rows may be sorted, or drawn, by way of the driver.
FEW_ROWS = 10_000
# Ranges of the rows' hash whose sizes tell where a drawn position is.
HASH_RANGES = 1 << 16

FILE_COL = "__file"
ROW_COL = "__row"


def with_file_position(df: DataFrame) -> DataFrame:
    """Adds the row's file and its 0-based row index within that file.

    The file is its name after the folders of its partition, if any (``day=1/part-0``), as
    names may repeat from one partition to the next. ``df`` must be a direct Parquet scan (the position comes from the scan's hidden
    ``_metadata`` column). The pair is a stable unique key for a table without one.
    """
    return df.select("*", F.regexp_extract("_metadata.file_path", r"((?:[^/=]+=[^/]*/)*[^/]+)\z", 1).alias(FILE_COL),
                     F.col("_metadata.row_index").alias(ROW_COL))


def bernoulli_sample(df: DataFrame, p: float, key: str | Column | list, seed: int | None = None,
                     tag: str = "sample", method: str = "md5") -> DataFrame:
    """Keeps each key independently when its draw is strictly below p; rows unchanged.

    p <= 0 keeps nothing and p >= 1 keeps everything. A null key is never kept.
    """
    seed = new_seed() if seed is None else seed
    keys = key if isinstance(key, list) else [key]
    if p <= 0:
        return df.where(F.lit(False))
    if p >= 1:
        return df
    return df.where(keyed_uniform(seed, tag, *keys, method=method) < F.lit(float(p)))


def sampled_flag(p: float, key: list, seed: int, tag: str = "sample", method: str = "md5") -> Column:
    """True when the key's draw is strictly below p (the predicate of bernoulli_sample)."""
    if p <= 0:
        return F.lit(False)
    if p >= 1:
        return F.lit(True)
    return F.coalesce(keyed_uniform(seed, tag, *key, method=method) < F.lit(float(p)), F.lit(False))


def exact_sample(rows: DataFrame, k: int, seed: int | None = None, tag: str = "exact", few: int = FEW_ROWS) -> DataFrame:
    """Exactly k rows (all if there are fewer), each set of k being equally likely; rows unchanged.

    ``rows`` must be a direct Parquet scan. Every row has a draw, keyed on its position in its
    file, and the k least draws win. The k-th is found without a sort: counts of draws by range
    show the range that holds it, which is cut again until few rows are left in it. Each pass
    reads positions only, no columns.
    """
    seed = new_seed() if seed is None else seed
    placed = with_file_position(rows)
    draws = placed.select(F.struct(keyed_hash(seed, tag, F.col(FILE_COL), F.col(ROW_COL)).alias("h"), FILE_COL, ROW_COL).alias("draw"))
    low, bits, left, inside = 0, 52, k, None
    while k > 0 and bits and (inside is None or inside > few):
        within = draws.where(F.col("draw.h").between(low, low + (1 << bits) - 1))
        bits -= 13
        slot = F.shiftright(F.col("draw.h") - low, bits)
        counts = sorted(within.groupBy(slot.alias("slot")).count().collect())  # 8192 ranges at most
        for number, inside in counts:
            if left <= inside:
                low += number << bits
                break
            left -= inside
        else:
            return rows  # fewer than k rows
    if k <= 0:
        return rows.where(F.lit(False))
    last = draws.where(F.col("draw.h").between(low, low + (1 << bits) - 1)).orderBy("draw").limit(left).agg(F.max("draw")).first()[0]
    h, limit = keyed_hash(seed, tag, F.col(FILE_COL), F.col(ROW_COL)), F.struct(F.lit(last.h), F.lit(last[FILE_COL]), F.lit(last[ROW_COL]).cast("long"))
    return placed.where(F.struct(h, FILE_COL, ROW_COL) <= limit).drop(FILE_COL, ROW_COL)


class RowIndex(NamedTuple):
    """A dense index over a table's rows, ready for uniform lookups."""

    light: DataFrame        # __idx plus the row's columns, one entry per row
    heavy: DataFrame | None  # __blk, __start, __m plus the columns, for large groups
    total: int              # number of rows indexed (N)
    block: int              # index block size used for heavy groups
    columns: list[str]


def build_row_index(df: DataFrame, columns: list[str], seed: int, tag: str = "bucket",
                    buckets: int | None = None, heavy_rows: int = HEAVY_ROWS) -> RowIndex:
    """Number the rows of ``df`` (projected to ``columns``) densely from 0.

    Identical rows are interchangeable, so only their count matters; distinct rows
    are ordered by (hash, columns). Buckets are ranges of the hash, so the numbering is
    the same for the same rows and seed, whatever the partitioning and the number of
    buckets. There is one per ``ROWS_PER_BUCKET`` distinct rows unless ``buckets`` is given.
    """
    spark = df.sparkSession
    rows = df.select(*columns).groupBy(*columns).agg(F.count(F.lit(1)).alias("__m"))
    # Reliable checkpoint in the session's checkpoint folder: later steps read the
    # distinct rows several times, and a lost executor must not force a rescan.
    shared_folder(spark)
    rows = rows.checkpoint(eager=True)
    stats = rows.agg(F.count(F.lit(1)).alias("d"), F.coalesce(F.sum("__m"), F.lit(0)).alias("n"),
                     F.count_if(F.col("__m") >= heavy_rows).alias("heavy")).first()
    distinct, total, heavy_n = int(stats["d"]), int(stats["n"]), int(stats["heavy"])
    nb = buckets or max(1, math.ceil(distinct / ROWS_PER_BUCKET))
    width = math.ceil(TWO_POW_52 / nb)
    rows = (rows.withColumn("__h", keyed_hash(seed, tag, length_prefixed(*columns)))
            .withColumn("__b", F.floor(F.col("__h") / F.lit(width)).cast("int")))
    # Bucket totals: one row per bucket, a proven small table.
    totals = {int(r["__b"]): int(r["s"]) for r in
              rows.groupBy("__b").agg(F.sum("__m").alias("s")).collect()}
    offsets, run = [], 0
    for b in range(nb):
        offsets.append((b, run))
        run += totals.get(b, 0)
    off_df = spark.createDataFrame(offsets, "__b INT, __off BIGINT")
    w = (Window.partitionBy("__b").orderBy("__h", *[F.col(c).asc_nulls_first() for c in columns])
         .rowsBetween(Window.unboundedPreceding, -1))
    ranked = (rows.withColumn("__local", F.coalesce(F.sum("__m").over(w), F.lit(0)))
              .join(F.broadcast(off_df), "__b")
              .withColumn("__start", F.col("__off") + F.col("__local")))
    light = (ranked.where(F.col("__m") < heavy_rows)
             .select("__start", F.explode(F.sequence(F.lit(0), F.col("__m") - 1)).alias("__i"), *columns)
             .select((F.col("__start") + F.col("__i")).alias("__idx"), *columns))
    heavy = None
    if heavy_n:
        blk = F.lit(heavy_rows)
        heavy = ranked.where(F.col("__m") >= heavy_rows).select(
            F.explode(F.sequence(F.floor(F.col("__start") / blk),
                                 F.floor((F.col("__start") + F.col("__m") - 1) / blk))).alias("__blk"),
            "__start", "__m", *columns)
    return RowIndex(light, heavy, total, heavy_rows, list(columns))


def lookup_rows(probes: DataFrame, position: Column, index: RowIndex,
                prefix: str = "__drawn_") -> DataFrame:
    """Adds ``prefix + column`` for the indexed row at ``position`` (null when it is null).

    Probes whose position is null get nulls; their join key is replaced by a spread
    negative value so they never match and never pile into one partition.
    """
    cols = index.columns
    salt = -F.lit(1) - F.pmod(F.xxhash64(*[F.col(c) for c in probes.columns]), F.lit(1 << 62))
    p = probes.withColumn("__pos", position)
    light = index.light.select(F.col("__idx"), F.lit(True).alias("__l_hit"),
                               *[F.col(c).alias("__l_" + c) for c in cols])
    out = p.join(light, F.coalesce(F.col("__pos"), salt) == F.col("__idx"), "left").drop("__idx")
    if index.heavy is not None:
        heavy = index.heavy.select("__blk", "__start", "__m", *[F.col(c).alias("__h_" + c) for c in cols])
        miss = F.col("__pos").isNotNull() & F.col("__l_hit").isNull()
        probe_blk = F.when(miss, F.floor(F.col("__pos") / F.lit(index.block))).otherwise(salt)
        cond = ((probe_blk == F.col("__blk")) & (F.col("__pos") >= F.col("__start"))
                & (F.col("__pos") < F.col("__start") + F.col("__m")))
        out = out.join(heavy, cond, "left").drop("__blk", "__start", "__m")
        for c in cols:
            out = out.withColumn(prefix + c, F.when(F.col("__l_hit"), F.col("__l_" + c))
                                 .otherwise(F.col("__h_" + c))).drop("__l_" + c, "__h_" + c)
    else:
        for c in cols:
            out = out.withColumnRenamed("__l_" + c, prefix + c)
    return out.drop("__pos", "__l_hit")


def rows_near(df: DataFrame, n: int, seed: int, tag: str) -> tuple[DataFrame, DataFrame]:
    """The rows that n draws can hit, and the draws with their positions among those rows.

    The index orders rows by a hash. Row counts by range of the hash tell in which range each
    drawn position falls, so the rows of all other ranges need not be numbered.
    """
    width = TWO_POW_52 // HASH_RANGES
    in_range = F.floor(keyed_hash(seed, "bucket", length_prefixed(*df.columns)) / F.lit(width)).cast("int")
    counts = dict(df.groupBy(in_range.alias("range")).count().collect())
    ranges = sorted(counts)
    ends = list(accumulate(counts[r] for r in ranges))
    drawn, hit = [], set()
    if ends:
        position = F.pmod(keyed_hash(seed, tag, F.col("draw_id")), F.lit(ends[-1]))
        drawn = [(*row, bisect(ends, row[1])) for row in id_range(df.sparkSession, n, "draw_id").select("draw_id", position).collect()]
        hit = {at for *_, at in drawn}
    # What a position loses: the rows before it that are in ranges without a draw.
    lost = list(accumulate((0 if at in hit else counts[r] for at, r in enumerate(ranges)), initial=0))
    draws = df.sparkSession.createDataFrame([(i, position - lost[at]) for i, position, at in drawn], "draw_id BIGINT, position BIGINT")
    return df.where(in_range.isin([ranges[at] for at in hit])), draws


def draw_rows(df: DataFrame, n: int, seed: int | None = None, tag: str = "draw",
              buckets: int | None = None) -> DataFrame:
    """n draws of a whole row, uniform over rows and with replacement, as draw_id + row.

    An empty table or n <= 0 gives no rows. Few draws shuffle only few rows of the table.
    """
    seed = new_seed() if seed is None else seed
    spark: SparkSession = df.sparkSession
    cols = df.columns
    if n <= FEW_ROWS:
        df, draws = rows_near(df, max(n, 0), seed, tag)
        index = build_row_index(df, cols, seed, buckets=buckets)
    else:
        index = build_row_index(df, cols, seed, buckets=buckets)
        position = F.pmod(keyed_hash(seed, tag, F.col("draw_id")), F.lit(max(index.total, 1)))
        draws = id_range(spark, n if index.total else 0, "draw_id").withColumn("position", position)
    out = lookup_rows(draws, F.col("position"), index)
    return out.select("draw_id", *[F.col("__drawn_" + c).alias(c) for c in cols])
