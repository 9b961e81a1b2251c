"""Score texts with a class-based bigram model.

Words are put into classes by exchange: each word moves to the class where the corpus is most
probable. The most frequent words move one by one, until few do. Then all others that occur a
few times move at once, in a few passes over the corpus: Spark counts the classes before and
after each word, and the driver keeps only the table of classes. A word's probability is that
of its class after the class before it, times its share of the class. The rarest words form one
class. Word counts cover the whole corpus: those of frequent words go to the tasks, in a list of
bounded length; rarer words meet their counts in a join.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesynth.llm.texts import SPACED, Words, find_words, lists, map_texts, send_package, slices
from tablesynth.sources.storage import written

#: Words that move one by one, and the number of classes.
FIRST_WORDS, CLASSES = 1_000, 48
#: How often a word must occur to have a class, and passes in which all such words move.
LEAST_COUNT, MOVES = 3, 2
#: Words whose counts go to every task, at 12 bytes each.
LISTED_WORDS = 400_000
PASSES = 8
#: The hash that stands for a text's end, and what is added to each count.
END, ADDED = np.uint64(1), 0.5


def with_ends(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The words' hashes with an end after each text, and where each text's tokens begin."""
    return np.insert(words.hashes, words.doc_at[1:], END), words.doc_at + np.arange(len(words.doc_at))


def word_counts(docs: DataFrame, text: str) -> DataFrame:
    """word (its hash) and count, ends included."""

    def count(rows, data, offsets):
        words, counts = np.unique(with_ends(find_words(data, offsets, SPACED))[0], return_counts=True)
        return {"word": words, "count": counts}

    return map_texts(docs, text, {}, count, "word long, count long").groupBy("word").agg(F.sum("count").alias("count"))


def places(words: np.ndarray, known: np.ndarray, missing: int) -> np.ndarray:
    """Where each word stands in the sorted known ones."""
    at = np.minimum(np.searchsorted(known, words), len(known) - 1)
    return np.where(known[at] == words, at, missing)


def pair_counts(docs: DataFrame, text: str, words: np.ndarray) -> np.ndarray:
    """How often each of the given words, or any other (the last), follows each; a text begins after an end."""
    send_package(docs.sparkSession)
    size = len(words) + 1

    def count(batches):
        total = np.zeros(size * size, np.int64)
        for batch in batches:
            for _, _, data, offsets in slices(batch.column(0)):
                at = places(with_ends(find_words(data, offsets, SPACED))[0], words, size - 1)
                before = np.append(places(np.array([END]), words, size - 1), at[:-1])
                total += np.bincount(before * size + at, minlength=size * size)
        pairs = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(total[pairs])], ["pair", "count"])

    found = docs.select(F.col(text).cast("string")).mapInArrow(count, "pair long, count long").groupBy("pair").agg(F.sum("count").alias("count")).toArrow()
    out = np.zeros(size * size)
    out[found.column("pair").to_numpy()] = found.column("count").to_numpy()
    return out.reshape(size, size)


def exchange_classes(pairs: np.ndarray, fixed: int) -> np.ndarray:
    """A class for each word: the last `fixed` words keep classes of their own, the others move.

    The gain of a move is that of sum(n log n) over class pairs, less that over classes
    as first and as second of a pair.
    """
    value = lambda x: x * np.log(np.maximum(x, 1))
    n = len(pairs)
    of = np.append(np.arange(n - fixed) % CLASSES, CLASSES + np.arange(fixed))
    member = np.eye(CLASSES + fixed)[of]
    grid = member.T @ pairs @ member
    for _ in range(PASSES):
        moved = 0
        for w in np.argsort(-pairs.sum(1)[: n - fixed]):
            after, before, own = pairs[w] @ member, pairs[:, w] @ member, of[w]
            self_pairs = pairs[w, w]
            after[own] -= self_pairs
            before[own] -= self_pairs
            grid[own] -= after
            grid[:, own] -= before
            grid[own, own] -= self_pairs
            rows, columns = grid.sum(1), grid.sum(0)
            # With the word in class c, row c gains `after`, column c gains `before`.
            gain = (value(grid + after) - value(grid)).sum(1) + (value(grid + before[:, None]) - value(grid)).sum(0)
            both = np.diag(grid)
            gain += value(both + after + before + self_pairs) - value(both + after) - value(both + before) + value(both)
            gain -= value(rows + after.sum() + self_pairs) - value(rows) + value(columns + before.sum() + self_pairs) - value(columns)
            best = int(np.argmax(gain[:CLASSES]))
            best = best if gain[best] > gain[own] + 1e-6 else own
            grid[best] += after
            grid[:, best] += before
            grid[best, best] += self_pairs
            member[w, own], member[w, best], of[w] = 0, 1, best
            moved += best != own
        if moved < n // 200:
            break
    return of


def class_steps(grid: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """log10 of each class's share after each class, and of its smoothed count; kinds: distinct words by class."""
    sizes = grid.sum(0) + ADDED * kinds
    return np.log10((grid + ADDED) / (grid.sum(1, keepdims=True) + ADDED * len(grid))), np.log10(np.maximum(sizes, ADDED))


def move_words(docs: DataFrame, text: str, listed: np.ndarray, classes: np.ndarray, free: np.ndarray, steps: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The classes after each free word has moved to where the classes before and after it make it most probable."""
    n, shards = len(steps), 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # A neighbour's worth for each class that the word could have: first of those before it, then of those after.
    worth = np.vstack([steps[:, :CLASSES] - sizes[:CLASSES], steps[:CLASSES].T])
    shared = docs.sparkSession.sparkContext.broadcast((listed, classes, free))

    def count(rows, data, offsets):
        listed, classes, free = shared.value
        place = places(with_ends(find_words(data, offsets, SPACED))[0], listed, -1)
        kind = np.append(classes, n - 1)[place]
        moves = np.append(free, False)[place]
        before, after = np.append(CLASSES, kind[:-1]), np.append(kind[1:], CLASSES)
        keys, counts = np.unique(np.concatenate([(place * 2 * n + before)[moves], (place * 2 * n + n + after)[moves]]), return_counts=True)
        return {"word": keys // (2 * n), "neighbour": keys % (2 * n), "count": counts}

    def choose(table: pa.Table) -> pa.Table:
        words, at = np.unique(table.column("word").to_numpy(), return_inverse=True)
        sums = np.zeros((len(words), 2 * n))
        np.add.at(sums, (at, table.column("neighbour").to_numpy()), table.column("count").to_numpy())
        return pa.table({"word": words, "class": np.argmax(sums @ worth, axis=1)})

    found = map_texts(docs, text, {}, count, "word long, neighbour long, count long").groupBy("word", "neighbour").agg(F.sum("count").alias("count"))
    moved = found.groupBy(F.col("word") % shards).applyInArrow(choose, "word long, class long").toArrow()
    classes = classes.copy()
    classes[moved.column("word").to_numpy()] = moved.column("class").to_numpy()
    return classes


def class_pairs(docs: DataFrame, text: str, listed: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """How often each class follows each; a text begins after an end."""
    n, shared = CLASSES + 2, docs.sparkSession.sparkContext.broadcast((listed, classes))

    def count(rows, data, offsets):
        listed, classes = shared.value
        kind = np.append(classes, n - 1)[places(with_ends(find_words(data, offsets, SPACED))[0], listed, -1)]
        total = np.bincount(np.append(CLASSES, kind[:-1]) * n + kind, minlength=n * n)
        return {"pair": np.flatnonzero(total), "count": total[total > 0]}

    found = map_texts(docs, text, {}, count, "pair long, count long").groupBy("pair").agg(F.sum("count").alias("count")).toArrow()
    out = np.zeros(n * n)
    out[found.column("pair").to_numpy()] = found.column("count").to_numpy()
    return out.reshape(n, n)


@dataclass
class ClassModel:
    listed: np.ndarray  # sorted hashes of the listed words
    counts: np.ndarray  # and their counts
    classes: np.ndarray  # and their classes
    steps: np.ndarray  # log10 of each class's share after each class
    sizes: np.ndarray  # log10 of each class's smoothed count
    tokens: int
    distinct: int


def fit(docs: DataFrame, text: str) -> tuple[ClassModel, DataFrame]:
    """The model of a corpus, and the table of all its word counts."""
    counted = written(word_counts(docs, text), "words")
    tokens, distinct = (int(x or 0) for x in counted.agg(F.sum("count"), F.count("*")).first())
    top = counted.orderBy(F.desc("count"), "word").limit(LISTED_WORDS).toArrow()
    words, counts = top.column("word").to_numpy().view(np.uint64), top.column("count").to_numpy()
    classed = np.sort(np.append(words[:FIRST_WORDS][words[:FIRST_WORDS] != END], END))
    pairs = pair_counts(docs, text, classed)
    # The end and all other words have classes of their own, so they stand last.
    order = np.append(np.flatnonzero(classed != END), [places(np.array([END]), classed, 0)[0], len(classed)])
    of = exchange_classes(pairs[np.ix_(order, order)], 2)
    word_class = np.zeros(len(classed) + 1, np.int64)
    word_class[order] = of
    member = np.eye(CLASSES + 2)[word_class]
    grid = member.T @ pairs @ member
    by_word = np.argsort(words)
    listed, counts = words[by_word], counts[by_word]
    classes = word_class[places(listed, classed, len(classed))]
    free = (classes == CLASSES + 1) & (counts >= LEAST_COUNT)

    def table() -> tuple[np.ndarray, np.ndarray]:
        kinds = np.bincount(classes, minlength=CLASSES + 2).astype(float)
        kinds[-2:] = 1, distinct - kinds[:-1].sum() + 1  # one more for words that the corpus lacks
        return class_steps(grid, kinds)

    for _ in range(MOVES if free.any() else 0):
        classes = move_words(docs, text, listed, classes, free, *table())
        grid = class_pairs(docs, text, listed, classes)
    return ClassModel(listed, counts, classes, *table(), tokens, distinct), counted


def score_texts(docs: DataFrame, learn: Column, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Per document: doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score.

    The model learns from the documents for which `learn` holds; the others are held out.
    Scores are log10 probabilities of the whole text and its end: base_score by smoothed
    word counts alone, score by the class model. Words are lower-cased in A-Z and split at
    ASCII white space; a null or empty text is only its end. Repeated rows are scored alike.
    """
    model, counted = fit(docs.where(learn), text)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(rows, data, offsets):
        m = shared.value
        tokens, at = with_ends(find_words(data, offsets, SPACED))
        place = places(tokens, m.listed, -1) if len(m.listed) else np.full(len(tokens), -1)
        kind = np.where(place >= 0, np.append(m.classes, 0)[place], CLASSES + 1)
        kind[at[1:] - 1] = CLASSES
        before = np.append(CLASSES, kind[:-1])
        own = np.where(place >= 0, np.log10(np.append(m.counts, 0)[place] + ADDED), 0.0)
        model_sums = np.append(0, np.cumsum(m.steps[before, kind] - m.sizes[kind]))[at]
        sums, known = np.append(0, np.cumsum(own))[at], np.append(0, np.cumsum(place >= 0))[at]
        rare = np.append(0, np.cumsum(place < 0))[at]
        return {"doc_id": rows.column(0), "held_out": rows.column(1), "n_tokens": np.diff(at), "listed": np.diff(known), "counts": np.diff(sums), "classes": np.diff(model_sums), "rare": lists(tokens[place < 0], rare)}

    schema = f"doc_id {dict(docs.dtypes)[doc_id]}, held_out boolean, n_tokens long, listed long, counts double, classes double, rare array<long>"
    scored = map_texts(docs, text, {"doc_id": doc_id, "held_out": ~learn}, score, schema)
    scored = written(scored.withColumn("row", F.monotonically_increasing_id()), "scores")
    rare = scored.select("row", F.explode("rare").alias("word")).join(counted, "word", "left")
    found = rare.groupBy("row").agg(F.sum(F.log10(F.coalesce("count", F.lit(0)) + ADDED)).alias("rare_counts"), F.count("count").alias("rare_known"))
    counts = F.col("counts") + F.coalesce("rare_counts", F.lit(0.0))
    base = counts - F.col("n_tokens") * F.log10(F.lit(model.tokens + ADDED * (model.distinct + 1)))
    n_known = F.col("listed") + F.coalesce("rare_known", F.lit(0))
    return scored.drop("rare").join(found, "row", "left").select("doc_id", "held_out", "n_tokens", n_known.alias("n_known"), F.lit(model.tokens).cast("long").alias("train_tokens"), base.alias("base_score"), (counts + F.col("classes")).alias("score"))


def documents_scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log probability; a fifth of the documents, by a hash of the id, is held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 5 != 1)
