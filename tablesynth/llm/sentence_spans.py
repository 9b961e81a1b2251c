"""Remove passages that other documents, or earlier parts of the same one, already have.

From every sentence a run grows, forwards and backwards, until it has enough words, and is
hashed. So a repeated passage of whole sentences with that many words is covered by runs,
be it one long sentence or many short lines. A run that occurs more than once stays where its
document's id, and then its place, is least; its sentences are removed elsewhere. Only
hashes are shuffled to find repeats, with partial aggregation, so a passage in a third of
all documents gathers in no task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesynth.llm.texts import SPACED, Words, find_words, lists, map_texts, mix, powers, spread
from tablesynth.sources.storage import written

#: Words that a run has at least: shorter runs recur by chance. It has no more sentences than that.
RUN_WORDS = 15
#: Sentences of more words are split after commas, colons and semicolons, and after one in SPLIT_WORDS of all distinct words.
LONG_SENTENCE, SPLIT_WORDS = 30, 16


def find_sentences(data: np.ndarray, offsets: np.ndarray) -> tuple[Words, np.ndarray]:
    """Sentences, each hashed by its lower-cased words, and how many words each has.

    A sentence ends after a word that ends in a full stop, exclamation or question mark, and
    at a line break. The parts of a very long one count as sentences; where it is split depends
    on the words there only, so a passage is split alike wherever it stands.
    """
    words = find_words(data, offsets, SPACED)
    n = len(words.hashes)
    if not n:
        return words, np.zeros(0, np.int64)
    breaks = np.append(0, np.cumsum(data == 10))
    begins = np.zeros(n, bool)
    begins[words.doc_at[:-1][words.doc_at[:-1] < n]] = True
    begins[1:] |= np.isin(words.data[words.ends[:-1] - 1], [33, 46, 63]) | (breaks[words.starts[1:]] > breaks[words.ends[:-1]])
    sizes = np.diff(np.append(np.flatnonzero(begins), n))
    parts = np.isin(words.data[words.ends - 1], [44, 58, 59]) | (words.hashes % np.uint64(SPLIT_WORDS) == 0)
    begins[1:] |= (parts & np.repeat(sizes > LONG_SENTENCE, sizes))[:-1]
    first = np.flatnonzero(begins)
    sizes = np.diff(np.append(first, n))
    hashes = mix(np.add.reduceat(words.hashes * powers(int(sizes.max()))[np.arange(n) - np.repeat(first, sizes)], first))
    return Words(hashes, words.starts[first], words.ends[first + sizes - 1], np.searchsorted(first, words.doc_at), words.data), sizes


def grow_runs(sentences: Words, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash, first sentence and number of sentences of every run that grew to RUN_WORDS within its text."""
    n, doc = len(sizes), sentences.docs()
    words = np.append(0, np.cumsum(sizes))
    forwards = np.searchsorted(words, words[:-1] + RUN_WORDS)
    backwards = np.searchsorted(words, words[1:] - RUN_WORDS, "right") - 1
    ends_inside, starts_inside = forwards <= sentences.doc_at[doc + 1], backwards >= sentences.doc_at[doc]
    first = np.concatenate([np.arange(n)[ends_inside], backwards[starts_inside]])
    end = np.concatenate([forwards[ends_inside], np.arange(1, n + 1)[starts_inside]])
    first, length = np.divmod(np.unique(first * (RUN_WORDS + 1) + end - first), RUN_WORDS + 1)
    total = np.zeros(len(first), np.uint64)
    for k, power in enumerate(powers(RUN_WORDS)):
        longer = length > k
        total[longer] += sentences.hashes[first[longer] + k] * power
    return mix(total + length.astype(np.uint64)), first, length


def sentence_runs(docs: DataFrame, text: str, doc_id: str) -> DataFrame:
    """run, doc_id, place (the number of its first sentence) and length, in sentences, of every run."""

    def cut(rows, data, offsets):
        sentences, sizes = find_sentences(data, offsets)
        runs, first, length = grow_runs(sentences, sizes)
        doc = sentences.docs()[first]
        return {"run": runs, "doc_id": rows.column(0).take(pa.array(doc)), "place": first - sentences.doc_at[doc], "length": length.astype(np.int8)}

    return map_texts(docs, text, {"doc_id": doc_id}, cut, f"run long, doc_id {dict(docs.dtypes)[doc_id]}, place long, length byte")


def remove_repeated_spans(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Per document: doc_id, n_sentences, n_removed, removed (the sentences' numbers) and the text that is left.

    A text without repeats is returned as it is; elsewhere the sentences that stay keep the
    white space after them. A null text stays null. Ids should be unique: rows that share
    one lose the sentences that repeat in any of them.
    """
    runs = sentence_runs(docs, text, doc_id)
    repeated = written(runs.groupBy("run").agg(F.min(F.struct("doc_id", "place")).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "repeated")
    later = runs.join(repeated, "run").where(~F.struct("doc_id", "place").eqNullSafe(F.col("first")))
    places = later.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set(F.col("place") * (RUN_WORDS + 1) + F.col("length")).alias("places"))
    found = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).join(places, F.col("doc_id") == F.col("_id"), "left")

    def clean(rows, data, offsets):
        sentences, _ = find_sentences(data, offsets)
        counts, texts, removed = np.diff(sentences.doc_at), [], []
        for i, places in enumerate(rows.column(1).to_pylist()):
            first, end = sentences.doc_at[i], sentences.doc_at[i + 1]
            gone = np.zeros(end - first, bool)
            for place, length in (divmod(p, RUN_WORDS + 1) for p in places or []):
                gone[place : place + length] = True
            whole = data[offsets[i] : offsets[i + 1]]
            if gone.any():
                at = np.append(sentences.starts[first:end], offsets[i + 1]) - offsets[i]
                whole = whole[spread(at[:-1][~gone], np.diff(at)[~gone])]
            removed.append(np.flatnonzero(gone))
            texts.append(whole.tobytes().decode("utf-8", "replace") if rows.column(2)[i].as_py() else None)
        at = np.append(0, np.cumsum([len(r) for r in removed]))
        return {"doc_id": rows.column(0), "n_sentences": counts, "n_removed": np.diff(at), "removed": lists(np.concatenate(removed), at), "text": pa.array(texts, pa.string())}

    schema = f"doc_id {dict(docs.dtypes)[doc_id]}, n_sentences long, n_removed long, removed array<long>, text string"
    return map_texts(found, "text", {"doc_id": "doc_id", "places": "places", "has_text": F.col("text").isNotNull()}, clean, schema)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that another has first."""
    return remove_repeated_spans(spark.read.parquet(f"{tables_dir}/documents.parquet"))
