"""Whole texts as flat numpy arrays: word bounds, word hashes and word windows.

Arrow hands a task its texts as one byte buffer. The functions here find and hash all
words of such a buffer at once, in slices of a few megabytes, so that memory follows the
slice (or the one document that is longer) and not the batch. A hash is 64 bits wide.
"""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Bytes of text that are worked on at once.
SLICE_BYTES = 2_000_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

#: Bytes of words: everything but ASCII white space.
SPACED = np.ones(256, bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False
#: Bytes of words: digits, lower-case letters and everything beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, one to one."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_STEP = np.uint64(0x9E3779B97F4A7C55)


def powers(n: int) -> np.ndarray:
    """The first n powers of the hash's step, modulo 2**64."""
    return np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(max(n - 1, 0), _STEP)]))


@dataclass
class Words:
    """All words of a slice of texts, in order; doc_at[i]:doc_at[i + 1] are those of text i."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    doc_at: np.ndarray
    data: np.ndarray

    def word(self, i: int) -> str:
        return self.data[self.starts[i] : self.ends[i]].tobytes().decode("utf-8", "replace")

    def docs(self) -> np.ndarray:
        """For each word, the number of its text in the slice."""
        return np.repeat(np.arange(len(self.doc_at) - 1), np.diff(self.doc_at))


def find_words(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray, lower: bool = True) -> Words:
    """The words of texts that lie one after another in data; kind: which bytes make words."""
    data = _LOWER[data] if lower else data
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = kind[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[first] = inside[first]
    starts = np.flatnonzero(begins)
    ended = inside[:-1] & ~inside[1:]
    ended[offsets[1:][offsets[1:] > offsets[:-1]] - 1] = True
    ends = np.flatnonzero(ended & inside[:-1]) + 1
    doc_at = np.searchsorted(starts, offsets)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), starts, ends, doc_at, data)
    lengths = ends - starts
    at = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))[-len(data) :] if starts[0] == 0 else None
    if at is None:
        at = np.zeros(len(data), np.int64)
        at[starts[0] :] = np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    at[~inside[:-1]] = 0
    terms = _BYTE[data] * powers(int(lengths.max()))[at]
    terms[~inside[:-1]] = 0
    hashes = mix(np.add.reduceat(terms, starts) + lengths.astype(np.uint64))
    return Words(hashes, starts, ends, doc_at, data)


def windows(words: Words, size: int, whole_if_short: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words within a text, their first words, and where each text's runs begin.

    A text of fewer words, but not none, is one run if whole_if_short, else it has none.
    """
    n = np.diff(words.doc_at)
    runs = np.where(n >= size, n - size + 1, ((n > 0) & whole_if_short).astype(n.dtype))
    run_at = np.concatenate([[0], np.cumsum(runs)])
    first = np.arange(run_at[-1]) - np.repeat(run_at[:-1] - words.doc_at[:-1], runs)
    length = np.minimum(np.repeat(n, runs), size)
    total = np.zeros(len(first), np.uint64)
    padded = np.concatenate([words.hashes, np.zeros(size, np.uint64)])
    for k, power in enumerate(powers(size)):
        term = padded[first + k] * power
        total += term if k == 0 else np.where(length > k, term, np.uint64(0))
    return mix(total + length.astype(np.uint64)), first, run_at


def slices(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) of runs of rows of about SLICE_BYTES; a null is an empty text."""
    column = column.fill_null("") if column.null_count else column
    wide = pa.types.is_large_string(column.type)
    _, bounds, data = column.buffers()
    offsets = np.frombuffer(bounds, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


_sent: set[str] = set()


def send_package(spark: SparkSession) -> None:
    """Give the executors this package, once for each application, so that it need not be installed there."""
    sc = spark.sparkContext
    if sc.applicationId not in _sent:
        package = Path(__file__).resolve().parents[1]
        sc.addPyFile(shutil.make_archive(f"{tempfile.mkdtemp()}/{package.name}", "zip", package.parent, package.name))
        _sent.add(sc.applicationId)


def map_texts(df: DataFrame, text: str | Column, keep: dict[str, str | Column], make: Callable[..., dict], schema: str) -> DataFrame:
    """Call make(rows, data, offsets) on slices of the texts; its arrays become the result's columns.

    rows holds the columns named in keep, as an Arrow table over the same rows.
    """
    send_package(df.sparkSession)
    names, last = schema_names(schema), len(keep)
    picked = df.select(*[(F.col(c) if isinstance(c, str) else c).alias(k) for k, c in keep.items()], (F.col(text) if isinstance(text, str) else text).cast("string").alias("_text"))

    def run(batches):
        for batch in batches:
            texts = batch.column(last)
            for row, end, data, offsets in slices(texts):
                out = make(batch.slice(row, end - row), data, offsets)
                if out is not None:
                    yield pa.RecordBatch.from_arrays([as_arrow(out[k]) for k in names], names)

    return picked.mapInArrow(run, schema)


def as_arrow(values) -> pa.Array:
    return values if isinstance(values, pa.Array) else pa.array(values.view(np.int64) if isinstance(values, np.ndarray) and values.dtype == np.uint64 else values)


def schema_names(schema: str) -> list[str]:
    return StructType.fromDDL(schema).names


def lists(values: np.ndarray, at: np.ndarray) -> pa.Array:
    """One list for each text: values[at[i]:at[i + 1]]."""
    values = values.view(np.int64) if values.dtype == np.uint64 else values
    return pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(values))


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all runs start..start+length-1, one run after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)
