"""Deal rows into shards in a shuffled order that can be computed for every row by itself.

All rows have a number, from 0 without gaps. A Feistel network turns it into the row's place
in the shuffle: it cuts a number in two and changes each half in turn by a hash of the other,
which gives every number a place of its own. The network covers a rectangle of numbers that
is a little larger than the table. A row that lands in the surplus is sent on from there until
it is back among the table's places (cycle walking).
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesynth.operators.numbering import number_rows

#: Rounds of the network, an even number, so that both halves have their own size again at the end.
ROUNDS = 6


def permuted(number: Column, width: int, height: int, seed: int) -> Column:
    """The place of a number in a permutation of 0..width * height - 1."""
    rounds = F.array(*[F.struct(F.lit(f"{seed}:{i}").alias("key"), F.lit((width, height)[i % 2]).cast("long").alias("size")) for i in range(ROUNDS)])
    halves = F.struct((number % width).cast("long").alias("left"), F.call_function("div", number, F.lit(width)).alias("right"))

    def turn(state: Column, step: Column) -> Column:
        moved = (state.left + F.pmod(F.xxhash64(step.key, state.right), step.size)) % step.size
        return F.struct(state.right.alias("left"), moved.alias("right"))

    return F.aggregate(rounds, halves, turn, lambda s: s.right * width + s.left)


def longest_walk(spark: SparkSession, total: int, width: int, height: int, seed: int) -> int:
    """How often a row may be sent on before it is back below ``total``.

    Walks enter the surplus at places that no place of the surplus leads to. All are followed
    from there; the surplus has fewer places than the square root of ``total``.
    """
    surplus = spark.range(total, width * height).select(F.col("id").alias("at"))
    onward = permuted(F.col("at"), width, height, seed).alias("at")
    at, steps = surplus.join(surplus.select(onward), "at", "left_anti"), 0
    while not at.isEmpty():
        at, steps = at.select(onward).where(F.col("at") >= total), steps + 1
    return steps


def deal_into_shards(rows: DataFrame, order: list[str], shards: int = 16, seed: int = 42) -> DataFrame:
    """The rows with shard, from 0, and slot, their place in the shard, from 0 without gaps.

    Shards' row counts are at most one apart. Rows are numbered by the columns of ``order``,
    nulls first, and then shuffled, so the same rows and seed give the same result on any
    cluster. Name enough columns to tell rows apart: those equal in all of them may swap
    places. Repeated rows have a slot each. Columns named shard or slot are replaced. An empty
    table gives an empty result. Rows are written twice: leave out columns that are not needed.
    """
    numbered = number_rows(rows, order, "_place")
    total = numbered.count()
    width = isqrt(max(total - 1, 0)) + 1
    height = max(1, -(-total // width))
    place = F.col("_place")
    placed = numbered.withColumn("_place", permuted(place, width, height, seed))
    for _ in range(longest_walk(rows.sparkSession, total, width, height, seed)):
        placed = placed.withColumn("_place", F.when(place < total, place).otherwise(permuted(place, width, height, seed)))
    return placed.withColumn("shard", (place % shards).cast("int")).withColumn("slot", F.call_function("div", place, F.lit(shards))).drop("_place")


def documents_sharded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's size, the checksum of its text, and its place in one of 16 shards of equal row counts."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    dealt = deal_into_shards(docs, ["doc_id", "size", "text_crc32"])
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
