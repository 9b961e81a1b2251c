"""Find credentials in texts, by their form and by the entropy of their characters.

Three forms are searched for: assigned passwords and keys, access key ids, and long
hexadecimal strings. Beyond them, a window slides over every long run of key-like
characters; a run is reported from the first to the last window whose Shannon entropy is
above its character class's limit, unless the allow-list knows it for something harmless.
Everything is column expressions over one row, without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: An assignment to a name that holds a secret; group 2 is the value.
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
KINDS = ("assign", "access", "hex", "entropy")

#: Characters in a window.
WINDOW = 20
#: Runs of characters that keys are made of.
CANDIDATES = r"[A-Za-z0-9+/_=-]{20,}"
#: Character classes of runs, the first that fits, and the bits a character from which a window is
#: suspicious: hexadecimal, digits with letters of one case, with both cases, and with signs. A
#: window of a random key over the class's characters has more in 19 of 20 cases, or 9 of 10 for the last.
CLASSES = ((r"^[0-9A-Fa-f]+$", 2.9), (r"^([0-9a-z]+|[0-9A-Z]+)$", 3.5), (r"^[0-9A-Za-z]+$", 3.7), (r"", 3.8))
#: The codes of candidates' characters, of which counts are kept: from + to z.
FIRST_CODE, CODES = ord("+"), ord("z") - ord("+") + 1
#: Harmless runs: without digits (words, names, paths), numbers, dates and versions, UUIDs, placeholders.
ALLOWED = r"(?i)^[^0-9]*$|^[0-9+/_=-]*$|^[0-9a-f]{8}-([0-9a-f]{4}-){3}[0-9a-f]{12}$|example|sample|placeholder|changeme|x{6}|0123456789|abcdefgh"

SPAN = "struct<start:long,rank:int,end:long>"


def found_spans(text: Column, pattern: str, rank: int, keep: Callable[[Column], Column] | None = None, value_group: int = 0) -> Column:
    """Spans of a pattern's matches, in code points; keep: a condition on the text of value_group.

    The text between matches is as long as the pieces of a split, which gives the places.
    """
    pieces = F.split(text, pattern)
    matches = F.arrays_zip(pieces.alias("piece"), F.regexp_extract_all(text, F.lit(pattern), 0).alias("match"), F.regexp_extract_all(text, F.lit(pattern), value_group).alias("value"))
    none = F.array().cast(f"array<{SPAN}>")

    def step(a: Column, m: Column) -> Column:
        start = a["at"] + F.char_length(m["piece"])
        end = start + F.coalesce(F.char_length(m["match"]), F.lit(0))
        span = F.struct(start.cast("long").alias("start"), F.lit(rank).alias("rank"), end.cast("long").alias("end"))
        fits = m["match"].isNotNull() & (keep(m["value"]) if keep else F.lit(True))
        return F.struct(end.cast("long").alias("at"), F.when(fits, F.concat(a["spans"], F.array(span))).otherwise(a["spans"]).alias("spans"))

    spans = F.aggregate(matches, F.struct(F.lit(0).cast("long").alias("at"), none.alias("spans")), step, lambda a: a["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(none)


def entropy_range(run: Column) -> Column:
    """(first, last) window ends within a run at which its entropy is above the limit; last is 0 without any.

    Entropy is log2(WINDOW) - sum(n * log2(n)) / WINDOW over the counts n of the window's
    characters. The counts are kept from step to step. A step changes those of the character that
    enters and of the one that leaves, so only their terms change. Terms are whole numbers of
    2**-20 bits: the sum stays exact however long the run is.
    """
    terms = [round(n * math.log2(n) * 2**20) if n else 0 for n in range(WINDOW + 1)]
    gain = F.array(*[F.lit(b - a).cast("long") for a, b in zip(terms, terms[1:])])
    most = lambda bits: F.lit(int((math.log2(WINDOW) - bits) * WINDOW * 2**20)).cast("long")
    limit = reduce(lambda rest, known: F.when(run.rlike(known[0]), most(known[1])).otherwise(rest), reversed(CLASSES[:-1]), most(CLASSES[-1][1]))

    def over(codes: Column) -> Column:
        def step(a: Column, i: Column) -> Column:
            enters, leaves = F.get(codes, i), F.when(i >= WINDOW, F.get(codes, i - WINDOW)).otherwise(-1)
            lost = F.when(leaves >= 0, F.get(gain, F.get(a["counts"], leaves) - 1)).otherwise(F.lit(0).cast("long"))
            won = F.get(gain, F.get(a["counts"], enters) - (enters == leaves).cast("int"))
            total = a["sum"] + won - lost
            hot = (i >= WINDOW - 1) & (total <= a["limit"])
            return F.struct(
                F.transform(a["counts"], lambda n, code: n + (code == enters).cast("int") - (code == leaves).cast("int")).alias("counts"),
                total.alias("sum"), a["limit"].alias("limit"),
                F.when(hot & (a["last"] == 0), i + 1).otherwise(a["first"]).alias("first"),
                F.when(hot, i + 1).otherwise(a["last"]).alias("last"),
            )

        zero = F.struct(F.array_repeat(F.lit(0), CODES).alias("counts"), F.lit(0).cast("long").alias("sum"), limit.alias("limit"), F.lit(0).alias("first"), F.lit(0).alias("last"))
        return F.aggregate(F.sequence(F.lit(0), F.size(codes) - 1), zero, step, lambda a: F.struct(a["first"].alias("first"), a["last"].alias("last")))

    codes = F.transform(F.split(run, ""), lambda c: F.ascii(c) - FIRST_CODE)
    return F.transform(F.array(codes), over)[0]


def entropy_spans(text: Column) -> Column:
    """Spans of suspicious runs that the allow-list doesn't name."""
    none = F.array().cast(f"array<{SPAN}>")
    placed = found_spans(text, CANDIDATES, KINDS.index("entropy"), lambda value: ~value.rlike(ALLOWED))

    def narrowed(s: Column) -> Column:
        hot = entropy_range(F.substring(text, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))
        return F.transform(F.array(hot), lambda h: F.struct((s["start"] + h["first"] - WINDOW).alias("start"), s["rank"].alias("rank"), F.when(h["last"] > 0, s["start"] + h["last"]).alias("end")))[0]

    return F.when(text.rlike(CANDIDATES), F.filter(F.transform(placed, narrowed), lambda s: s["end"].isNotNull())).otherwise(none)


def find_secrets(docs: DataFrame, text: str = "text", name: str = "secrets") -> DataFrame:
    """All rows and columns, with secrets: spans (start, rank of the kind in KINDS, end), by start and kind.

    Places are code points from 0, the end exclusive. A null or empty text has none. Repeated
    rows are kept, an empty table gives an empty result, and a column of the result's name is
    replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    spans = [found_spans(body, ASSIGN, 0, lambda value: F.char_length(value) >= 6, 2), found_spans(body, ACCESS, 1), found_spans(body, HEX, 2), entropy_spans(body)]
    return docs.withColumn(name, F.array_sort(F.concat(*spans)))


def mask_secrets(docs: DataFrame, mask: str = "[secret]", text: str = "text") -> DataFrame:
    """All rows and columns, with every secret in the text replaced by the mask; a null text stays null."""

    def step(a: Column, s: Column) -> Column:
        between = F.substring(F.col(text), (a["upto"] + 1).cast("int"), (s["start"] - a["upto"]).cast("int"))
        return F.struct(F.when(s["start"] >= a["upto"], F.concat(a["text"], between, F.lit(mask))).otherwise(a["text"]).alias("text"), F.greatest(a["upto"], s["end"]).alias("upto"))

    def end(a: Column) -> Column:
        return F.concat(a["text"], F.substring(F.col(text), (a["upto"] + 1).cast("int"), F.char_length(text)))

    found = find_secrets(docs, text, "_secrets")
    masked = F.aggregate("_secrets", F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("upto")), step, end)
    return found.withColumn(text, F.when(F.size("_secrets") > 0, masked).otherwise(F.col(text))).select(docs.columns)


def documents_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds secrets, by kind, with a digest of those found by their form."""
    found = find_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet")).select("doc_id", "secrets")
    kinds = F.array(*map(F.lit, KINDS))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])), ",")
    count = lambda rank: F.size(F.filter("secrets", lambda s: s["rank"] == rank)).cast("long")
    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"), F.sha2(written(F.filter("secrets", lambda s: s["rank"] < 3)), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans"))
