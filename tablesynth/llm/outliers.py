"""Quality rules: documents whose text statistics are far from others of their language and source.

Each group of documents (a language and source) gets a centre and a covariance that
outliers cannot pull: the minimum covariance determinant, approached by concentration
steps that refit both to the three quarters of the documents nearest so far. Documents
beyond a Mahalanobis distance are rejected. All of it is column expressions, partial
aggregates and joins with one row per group; no document's words leave its row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesynth.operators.numbering import broadcast_if_small
from tablesynth.sources.storage import written

#: ASCII white space, as a pattern.
SPACE = r"[\x20\x09-\x0D]+"
#: Squared distances beyond this are outliers; of five normal statistics, one row in 10**11 is.
FAR = 60.0
#: The share of a group's documents that the estimates are fitted to.
NEAREST = 0.75
STEPS = 4
#: Sources with fewer documents in a language are pooled; a pool that is smaller still rejects nothing.
LEAST_DOCUMENTS = 50
#: The median squared distance of five normal statistics, to which distances are scaled.
MEDIAN_DISTANCE = 4.351

#: Words in windows of three words that a text has twice or more: find the windows' places in
#: the order of their hashes, then count each place and the two after it once.
REPEAT_WORDS = """aggregate(
    array_sort(transform(
        filter(windows, (w, k) -> w.h = get(windows, k - 1).h or w.h = get(windows, k + 1).h), w -> w.i)),
    named_struct('n', 0L, 'upto', 0L),
    (a, i) -> named_struct('n', a.n + i + 3 - greatest(i, a.upto), 'upto', i + 3L),
    a -> a.n)"""


def text_statistics(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id", "lang", "source")) -> DataFrame:
    """The columns in keep, and of each whole text: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words.

    A null or empty text has zeros.
    """
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    split = docs.select(
        *keep,
        F.array_remove(F.split(body, SPACE), "").alias("words"),
        F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        (F.size(F.split(body, r"[#*$%&|<>]")) - 1).cast("long").alias("n_symbols"),
    )
    windows = F.expr("""array_sort(if(size(words) < 3, array(), transform(sequence(0, size(words) - 3),
        i -> named_struct('h', xxhash64(get(words, i), get(words, i + 1), get(words, i + 2)), 'i', i))))""")
    counted = split.select(
        *keep,
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        windows.alias("windows"),
    )
    return counted.withColumn("n_repeat_words", F.expr(REPEAT_WORDS)).drop("windows")


def statistic_vector() -> list[Column]:
    """Five statistics on scales where ordinary documents lie in one round cloud."""
    words = F.greatest("n_words", F.lit(1))
    return [F.log(words), F.log1p(F.col("word_chars") / words), F.sqrt(F.col("n_symbols") / words), F.log1p("n_dup_lines"), F.sqrt(F.col("n_repeat_words") / words)]


#: Spread that any statistic has at least, so that one that hardly varies doesn't decide alone.
LEAST_SPREAD = (0.1, 0.05, 0.05, 0.3, 0.1)


def squared_distance(vector: list[Column], size: int) -> Column:
    """The squared Mahalanobis distance by the group's columns m0.. and its covariance's Cholesky factor l00, l10, .."""
    solved: list[Column] = []
    for i in range(size):
        rest = reduce(lambda a, k: a - F.col(f"l{i}{k}") * solved[k], range(i), vector[i] - F.col(f"m{i}"))
        solved.append(rest / F.col(f"l{i}{i}"))
    return reduce(lambda a, b: a + b, (z * z for z in solved))


def group_estimates(rows: DataFrame, size: int) -> DataFrame:
    """Per group: count, means, and the Cholesky factor of the covariance of x0, x1, .."""
    found = rows.groupBy("group").agg(F.count("*").alias("n"), *[F.avg(f"x{i}").alias(f"m{i}") for i in range(size)], *[F.covar_pop(f"x{i}", f"x{k}").alias(f"c{i}{k}") for i in range(size) for k in range(i + 1)])
    for i in range(size):
        for k in range(i + 1):
            rest = reduce(lambda a, j: a - F.col(f"l{i}{j}") * F.col(f"l{k}{j}"), range(k), F.col(f"c{i}{k}"))
            found = found.withColumn(f"l{i}{k}", F.sqrt(F.greatest(rest, F.lit(0.0)) + LEAST_SPREAD[i] ** 2) if i == k else rest / F.col(f"l{k}{k}"))
    return found.drop(*[f"c{i}{k}" for i in range(size) for k in range(i + 1)])


def robust_estimates(vectors: DataFrame, size: int) -> DataFrame:
    """Per group, the centre and Cholesky factor of its nearest documents, and the scale of its distances.

    Documents never move to their group's estimates: these are one row a group, sent to the documents while they are few.
    """
    vector = [F.col(f"x{i}") for i in range(size)]
    middle = broadcast_if_small(vectors.groupBy("group").agg(*[F.percentile_approx(f"x{i}", 0.5, 1000).alias(f"m{i}") for i in range(size)]))
    off = vectors.join(middle, "group").select("group", *[F.abs(F.col(f"x{i}") - F.col(f"m{i}")).alias(f"x{i}") for i in range(size)])
    spread = off.groupBy("group").agg(*[(1.4826 * F.percentile_approx(f"x{i}", 0.5, 1000) + LEAST_SPREAD[i]).alias(f"l{i}{i}") for i in range(size)])
    found = middle.join(spread, "group").select("*", *[F.lit(0.0).alias(f"l{i}{k}") for i in range(size) for k in range(i)])
    for _ in range(STEPS):
        measured = vectors.join(broadcast_if_small(found), "group").select("group", *vector, squared_distance(vector, size).alias("d"))
        within = broadcast_if_small(measured.groupBy("group").agg(F.percentile_approx("d", NEAREST, 1000).alias("within")))
        found = group_estimates(measured.join(within, "group").where("d <= within"), size)
    found = broadcast_if_small(found)
    scale = vectors.join(found, "group").groupBy("group").agg((F.percentile_approx(squared_distance(vector, size), 0.5, 1000) / MEDIAN_DISTANCE).alias("scale"))
    return found.join(scale, "group").withColumn("scale", F.greatest("scale", F.lit(1.0)))


def flag_outliers(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", lang: str = "lang", source: str = "source") -> DataFrame:
    """Per document: its statistics, base_failed, distance and kept.

    base_failed: fewer than 50 words, or more than half of them in repeated windows. Only
    other documents take part in the estimates. distance is null without an estimate: for
    documents that failed, and in groups below LEAST_DOCUMENTS; the latter are kept. Null
    languages and sources are groups of their own. Repeated rows count as often as they
    come; other columns are left out; an empty table gives an empty one.
    """
    named = docs.select(F.col(doc_id).alias("doc_id"), F.col(lang).cast("string").alias("lang"), F.col(source).cast("string").alias("source"), F.col(text).alias("text"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counted = written(text_statistics(named).withColumn("base_failed", failed), "statistics")
    passed = counted.where(~F.col("base_failed")).groupBy("lang", "source").agg(F.count("*").alias("n"))
    of_source = F.when(F.col("n") >= LEAST_DOCUMENTS, F.col("source"))
    groups = passed.select("lang", "source", F.to_json(F.struct("lang", of_source.alias("source"), (F.col("n") < LEAST_DOCUMENTS).alias("pooled"))).alias("group"))
    groups = broadcast_if_small(groups)
    same = lambda a, b: a["lang"].eqNullSafe(b["lang"]) & a["source"].eqNullSafe(b["source"])
    grouped = counted.join(groups, same(counted, groups), "left").select(counted["*"], "group")
    vector = statistic_vector()
    size = len(vector)
    points = grouped.select("*", *[x.cast("double").alias(f"x{i}") for i, x in enumerate(vector)])
    estimates = robust_estimates(points.where(~F.col("base_failed")).select("group", *[f"x{i}" for i in range(size)]), size)
    estimates = estimates.where(F.col("n") >= NEAREST * LEAST_DOCUMENTS).drop("n")
    distance = F.when(~F.col("base_failed"), squared_distance([F.col(f"x{i}") for i in range(size)], size) / F.col("scale"))
    judged = points.join(broadcast_if_small(estimates), "group", "left").withColumn("distance", distance)
    kept = ~F.col("base_failed") & F.coalesce(F.col("distance") <= FAR, F.lit(True))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept"), "distance")


def documents_judged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's statistics and whether they are ordinary for its language and source."""
    return flag_outliers(spark.read.parquet(f"{tables_dir}/documents.parquet"))
