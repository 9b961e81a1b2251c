"""Keyed random draws.

Every random value in the library is a pure function of (seed, tag, row key), in the
spirit of counter-based generators (Salmon et al., "Parallel Random Numbers: As Easy
as 1, 2, 3", SC 2011). A draw never depends on partitioning, task retries or the order
rows arrive in, so a plan can be recomputed after an executor loss, or read twice for
two outputs, and give the same values each time.

The message is ``seed:tag:key`` and the draw is the first 52 bits of its MD5 digest.
The same three steps are easy to state in SQL, so other engines can reproduce every
value exactly:

    h = cast(conv(substr(md5(concat_ws(':', seed, tag, key)), 1, 13), 16, 10) as bigint)
    u = h / 2^52

``xxhash64`` is offered for bulk generation where reproducibility outside Spark does not
matter; it is several times cheaper than MD5.
"""

from __future__ import annotations

import secrets
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^52: h lies in [0, 2^52), so h / 2^52 is a double in [0, 1) with every bit exact.
TWO_POW_52 = 4503599627370496

ColumnOrName = Column | str


def new_seed() -> int:
    """A fresh seed, drawn once on the driver when a caller gives none."""
    return secrets.randbelow(2**31)


def _as_col(c: ColumnOrName | int | float) -> Column:
    if isinstance(c, Column):
        return c
    if isinstance(c, str):
        return F.col(c)
    return F.lit(c)


def keyed_message(seed: int, tag: str, *key: ColumnOrName) -> Column:
    """The text ``seed:tag:k1[:k2...]`` a draw is taken from."""
    parts = [F.lit(str(seed)), F.lit(tag)] + [_as_col(k).cast("string") for k in key]
    return F.concat_ws(":", *parts)


def keyed_hash(seed: int, tag: str, *key: ColumnOrName, method: str = "md5") -> Column:
    """A 52-bit non-negative integer draw (BIGINT) keyed on the given columns.

    ``method="md5"`` (default) is reproducible in any SQL engine with md5;
    ``method="xxhash64"`` is faster and still independent of partitioning.
    A null key gives a null draw.
    """
    msg = keyed_message(seed, tag, *key)
    if method == "md5":
        h = F.conv(F.substring(F.md5(msg), 1, 13), 16, 10).cast("bigint")
    elif method == "xxhash64":
        h = F.shiftrightunsigned(F.xxhash64(msg), 12)
    else:
        raise ValueError(f"unknown draw method {method!r}; use 'md5' or 'xxhash64'")
    null_key = None
    for k in key:
        cond = _as_col(k).isNull()
        null_key = cond if null_key is None else (null_key | cond)
    return F.when(null_key, F.lit(None).cast("bigint")).otherwise(h) if null_key is not None else h


def keyed_uniform(seed: int, tag: str, *key: ColumnOrName, method: str = "md5") -> Column:
    """A uniform double in [0, 1) keyed on the given columns."""
    return keyed_hash(seed, tag, *key, method=method).cast("double") / F.lit(float(TWO_POW_52))


def length_prefixed(*parts: ColumnOrName) -> Column:
    """One string key from several columns, each as ``len#text``, so no separator collides."""
    cols = []
    for p in parts:
        s = F.coalesce(_as_col(p).cast("string"), F.lit("\u0000null"))
        cols.append(F.concat(F.length(s).cast("string"), F.lit("#"), s))
    return F.concat_ws("|", *cols)


def uniform_int(seed: int, tag: str, key: Sequence[ColumnOrName], lo: int, hi: int,
                method: str = "md5") -> Column:
    """An integer uniform on lo..hi, both ends included."""
    if hi < lo:
        raise ValueError(f"empty integer range {lo}..{hi}")
    span = hi - lo + 1
    return (F.lit(lo) + F.pmod(keyed_hash(seed, tag, *key, method=method), F.lit(span))).cast(
        "int" if -(2**31) <= lo and hi < 2**31 else "bigint")
