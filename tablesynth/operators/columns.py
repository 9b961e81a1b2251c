"""Row ids and generated columns.

Each ``with_*`` operator adds one column drawn from the row's key, so rows with equal
keys get equal values and the result does not depend on partitioning. The draw's tag
defaults to the column name: two columns with different names are independent.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesynth.functions.draws import keyed_hash, keyed_uniform, new_seed

# The 52 ASCII letters, lower case first.
ASCII_LETTERS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Rows per partition of a generated id range; keeps tasks of similar, bounded size.
ROWS_PER_PARTITION = 1 << 22

KeySpec = str | Column | Sequence[str | Column]


def _keys(key: KeySpec) -> list[str | Column]:
    if isinstance(key, (str, Column)):
        return [key]
    return list(key)


def id_range(spark: SparkSession, n: int, name: str = "id",
             rows_per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """Rows numbered 1..n in one BIGINT column; no rows when n <= 0."""
    n = max(int(n), 0)
    parts = max(spark.sparkContext.defaultParallelism, math.ceil(n / rows_per_partition), 1)
    return spark.range(1, n + 1, 1, parts).toDF(name)


def with_uniform_int(df: DataFrame, name: str, lo: int, hi: int, key: KeySpec,
                     seed: int | None = None, tag: str | None = None,
                     method: str = "md5") -> DataFrame:
    """Adds an integer uniform on lo..hi, both ends included."""
    if hi < lo:
        raise ValueError(f"empty integer range {lo}..{hi}")
    seed = new_seed() if seed is None else seed
    h = keyed_hash(seed, tag or name, *_keys(key), method=method)
    value = F.lit(lo) + F.pmod(h, F.lit(hi - lo + 1))
    kind = "int" if -(2**31) <= lo and hi < 2**31 else "bigint"
    return df.withColumn(name, value.cast(kind))


def decimal_precision(lo: float, hi: float) -> int:
    """Digits of DECIMAL(p, 2) needed to hold every value in [lo, hi]."""
    biggest = max(abs(math.floor(lo)), abs(math.ceil(hi)), 1)
    return len(str(biggest)) + 2


def uniform_cents(seed: int, tag: str, key: list[str | Column], lo: float, hi: float,
                  method: str = "md5") -> Column:
    """A uniform real on [lo, hi] rounded to 0.01, as DECIMAL(p, 2).

    Rounding a uniform real to the nearest cent gives each end half the weight of an
    inner value, as ``round(uniform(lo, hi), 2)`` does.
    """
    if hi < lo:
        raise ValueError(f"empty range [{lo}, {hi}]")
    lo_c = round(lo * 100)
    span = round(hi * 100) - lo_c
    u = keyed_uniform(seed, tag, *key, method=method)
    cents = F.lit(lo_c) + F.floor(u * F.lit(float(span)) + F.lit(0.5))
    p = decimal_precision(lo, hi)
    return (cents.cast("decimal(20,0)") / F.lit(100)).cast(f"decimal({p},2)")


def with_uniform_decimal(df: DataFrame, name: str, lo: float, hi: float, key: KeySpec,
                         seed: int | None = None, tag: str | None = None,
                         method: str = "md5") -> DataFrame:
    """Adds a uniform real on [lo, hi] rounded to two decimals."""
    seed = new_seed() if seed is None else seed
    return df.withColumn(name, uniform_cents(seed, tag or name, _keys(key), lo, hi, method))


def with_choice(df: DataFrame, name: str, values: Sequence[str], key: KeySpec,
                seed: int | None = None, tag: str | None = None,
                method: str = "md5") -> DataFrame:
    """Adds one of ``values``, each equally likely."""
    if not values:
        raise ValueError("with_choice needs at least one value")
    seed = new_seed() if seed is None else seed
    h = keyed_hash(seed, tag or name, *_keys(key), method=method)
    arr = F.array(*[F.lit(v) for v in values])
    return df.withColumn(name, F.element_at(arr, (F.lit(1) + F.pmod(h, F.lit(len(values)))).cast("int")))


# Letters taken at most from one 52-bit draw as base-52 digits. Six digits span 52^6 < 2^35,
# so each digit is uniform to within 52^6 / 2^52 (about 4e-6).
LETTERS_PER_DRAW = 6


def letters_per_draw(alphabet: str) -> int:
    """Letters that one draw gives: fewer from an alphabet so large that six would not be uniform."""
    return max(n for n in range(1, LETTERS_PER_DRAW + 1) if n == 1 or len(alphabet) ** n < 2**40)


def random_letters(seed: int, tag: str, key: list[str | Column], length: Column,
                   alphabet: str = ASCII_LETTERS, method: str = "md5") -> Column:
    """``length`` letters, each drawn independently and uniformly from ``alphabet``.

    A length of 0 or less gives the empty string. This form evaluates a lambda per block
    of letters; ``with_letters`` writes the same letters out for bounded lengths.
    """
    size, per_draw = len(alphabet), letters_per_draw(alphabet)

    def block(draw: Column) -> Column:
        digits = [F.pmod(F.floor(draw / F.lit(size**k)), F.lit(size)) for k in range(per_draw)]
        return F.concat(*[F.substring(F.lit(alphabet), (d + 1).cast("int"), F.lit(1)) for d in digits])

    numbers = F.sequence(F.lit(1), F.ceil(length / F.lit(per_draw)).cast("int"))
    draws = F.transform(numbers, lambda j: keyed_hash(seed, tag, *key, j, method=method))
    letters = F.array_join(F.transform(draws, block), "").substr(F.lit(1), length)
    return F.when(length >= 1, letters).otherwise(F.lit(""))


# Longest string built with unrolled expressions; longer bounds use the lambda form.
MAX_UNROLLED_LETTERS = 64


def _unrolled_letters(df: DataFrame, name: str, seed: int, tag: str, keys: list[str | Column],
                      length: Column, max_len: int, alphabet: str, method: str) -> DataFrame:
    size, per_draw = len(alphabet), letters_per_draw(alphabet)
    blocks = math.ceil(max_len / per_draw)
    hcols = [f"__{name}_draw{j + 1}" for j in range(blocks)]
    out = df
    for j, hc in enumerate(hcols):
        out = out.withColumn(hc, keyed_hash(seed, tag, *keys, F.lit(j + 1), method=method))
    letters = []
    for i in range(max_len):
        hc, k = hcols[i // per_draw], i % per_draw
        letters.append(F.expr(f"substr('{alphabet}', cast(pmod({hc} div {size ** k}, {size}) + 1 as int), 1)"))
    full = F.concat(*letters) if letters else F.lit("")
    value = F.when(length >= 1, full.substr(F.lit(1), length)).otherwise(F.lit(""))
    return out.withColumn(name, value).drop(*hcols)


def with_letters(df: DataFrame, name: str, min_len: int, max_len: int, key: KeySpec,
                 seed: int | None = None, tag: str | None = None,
                 alphabet: str = ASCII_LETTERS, method: str = "md5") -> DataFrame:
    """Adds a string of letters whose length is uniform on min_len..max_len.

    The length is drawn with tag ``<tag>.len``; equal bounds fix it. Each 52-bit
    draw (keyed on the row key and a block number 1, 2, ...) gives six letters as base-52
    digits, least significant first. For bounds up to ``MAX_UNROLLED_LETTERS`` the
    expression stays inside whole-stage code generation; the letters are the same beyond.
    """
    if max_len < min_len or min_len < 0:
        raise ValueError(f"bad length range {min_len}..{max_len}")
    seed = new_seed() if seed is None else seed
    t = tag or name
    keys = _keys(key)
    length = (F.lit(min_len) + F.pmod(keyed_hash(seed, t + ".len", *keys, method=method),
                                      F.lit(max_len - min_len + 1))).cast("int")
    if max_len <= MAX_UNROLLED_LETTERS:
        return _unrolled_letters(df, name, seed, t, keys, length, max_len, alphabet, method)
    return df.withColumn(name, random_letters(seed, t, keys, length, alphabet, method))
