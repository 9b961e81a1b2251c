"""Link documents whose sets of word shingles have a Jaccard similarity of 0.8 or more.

Two linked sets share nearly all elements, so they share one near the start of any common
order. Each set's elements are ordered with rare ones first, and a prefix is indexed: rare
elements by themselves, frequent ones in combinations of two that stand next to each other
in the set's order. A passage that many texts quote so brings none of them together. The
prefix is extended until linked sets must share an entry:

    A set of n elements lacks at most a of them in a linked set, which adds b others, with
    2a + b <= 0.4n. A missing element spoils itself, or two combinations; an added one
    spoils one combination. So twice the rare elements plus the combinations in the prefix
    must come to more than 0.4n.

Sets with an entry in common are compared in full, but not all at once. Each is first compared
with the entry's first, the one of fewest rare elements: often the text that others were
copied from. Sets that this joins into one component need no more comparisons. What an
entry still leaves apart is compared afterwards, unless sizes rule a link out.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesynth.llm.texts import SPACED, find_words, lists, map_texts, mix, send_package, windows
from tablesynth.operators.components import connected_components
from tablesynth.operators.numbering import broadcast_if_small
from tablesynth.sources.storage import written

SHINGLE_WORDS = 5
#: 64-bit numbers in the parity bitmap of a set of up to 2048 elements; larger sets have more.
PARITY_LONGS = 32
#: Up to so many ids of texts to compare are sent to where the texts are, instead of all texts to the ids.
IDS_SENT = 1_000_000
#: Elements in at least this many texts are frequent.
FREQUENT = 64
#: A bound on the list of frequent elements that goes to every task, at four bytes each: in
#: larger collections, elements must be in more texts to be frequent.
MOST_FREQUENT = 2_000_000


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct shingles in rising order, where each text's begin, and a key of each set, 0 if empty."""
    shingles, _, at = windows(find_words(data, offsets, SPACED), SHINGLE_WORDS)
    sets = [np.unique(shingles[a:b]) for a, b in zip(at[:-1], at[1:])]
    at = np.append(0, np.cumsum([len(s) for s in sets]))
    flat = np.concatenate(sets) if sets else shingles
    sums = np.append(np.uint64(0), np.cumsum(mix(flat), dtype=np.uint64))[at]
    keys = mix(sums[1:] - sums[:-1] + np.diff(at).astype(np.uint64)) >> np.uint64(1)
    return flat, at, np.where(np.diff(at) > 0, np.maximum(keys, 1), 0)


def parity_bits(flat: np.ndarray, at: np.ndarray) -> pa.Array:
    """For each set, whether an odd number of its elements falls on each bit of a bitmap.

    Two sets' bitmaps differ in no more bits than the sets have elements of their own. A bitmap
    has as many bits as its set has elements or more, so that unlike sets differ in many.
    """
    sizes = np.diff(at)
    longs = PARITY_LONGS << np.ceil(np.log2(np.maximum(sizes / (64 * PARITY_LONGS), 1))).astype(np.int64)
    ends = np.cumsum(longs)
    place = (mix(flat) % np.repeat(64 * longs, sizes).astype(np.uint64)).astype(np.int64) + np.repeat(64 * (ends - longs), sizes)
    odd = np.bincount(place, minlength=64 * int(ends[-1]) if len(ends) else 0).astype(np.uint8) & 1
    return lists(np.packbits(odd).view(np.int64), np.append(0, ends))


def differing_bits(x: np.ndarray, y: np.ndarray) -> int:
    """In how many bits two bitmaps differ; the longer one is folded to the length of the other."""
    while len(x) != len(y):
        x, y = (x, y) if len(x) > len(y) else (y, x)
        x = x[: len(x) // 2] ^ x[len(x) // 2 :]
    return int(np.bitwise_count((x ^ y).view(np.uint64)).sum())


def short(shingles: np.ndarray) -> np.ndarray:
    """32 bits of each hash, by which frequencies are counted; a collision only makes an element more frequent."""
    return (shingles >> np.uint64(32)).astype(np.uint32)


def packed(ordered: np.ndarray) -> bytes:
    """Rising 32-bit numbers as gaps, all low halves before all high ones, which are mostly zero and compress well."""
    return np.diff(ordered, prepend=np.uint32(0)).astype("<u4").view("<u2").reshape(-1, 2).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(data, "<u2").reshape(2, -1).T).view("<u4").ravel(), dtype=np.uint32)


def frequent_elements(docs: DataFrame, text: str, least: int) -> np.ndarray:
    """The short hashes of elements that are in `least` texts or more, from counts over all of them."""
    shards = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def deal(rows, data, offsets):
        ordered = np.sort(short(shingle_sets(data, offsets)[0]))
        at = np.searchsorted(ordered, np.arange(shards + 1) * (2.0**32 / shards))
        return {"shard": np.arange(shards), "elements": [packed(ordered[a:b]) for a, b in zip(at[:-1], at[1:])]}

    def count(table: pa.Table) -> pa.Table:
        found = np.concatenate([unpacked(x) for x in table.column("elements").to_pylist()])
        elements, counts = np.unique(found, return_counts=True)
        return pa.table({"elements": [elements[counts >= least].tobytes()]})

    dealt = map_texts(docs, text, {}, deal, "shard long, elements binary")
    found = dealt.groupBy("shard").applyInArrow(count, "elements binary").collect()
    return np.sort(np.frombuffer(b"".join(r.elements for r in found), np.uint32))


def set_entries(elements: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, int]:
    """What a set is indexed by, even numbers for elements and odd ones for combinations, and how many elements are rare."""
    at = np.searchsorted(frequent, short(elements))
    often = np.append(frequent, 0)[at] == short(elements) if len(frequent) else np.zeros(len(elements), bool)
    rare, common = elements[~often], elements[often]
    wanted = 4 * len(elements) // 10 + 1
    pairs = max(0, wanted - 2 * len(rare))
    single, pair = rare[: (wanted + 1) // 2], mix(common[:-1] * np.uint64(3) + common[1:])[:pairs]
    return np.concatenate([single & ~np.uint64(1), pair | np.uint64(1)]), len(rare)


def index_entries(docs: DataFrame, text: str, frequent: np.ndarray) -> DataFrame:
    """entry, node (the set's key) and order: by rare elements first, then by size, in one number."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def index(rows, data, offsets):
        flat, at, keys = shingle_sets(data, offsets)
        _, first = np.unique(keys, return_index=True)
        first = first[np.diff(at)[first] > 3]  # smaller sets link with equal ones only
        found = [set_entries(flat[at[i] : at[i + 1]], shared.value) for i in first]
        sizes = [len(e) for e, _ in found]
        order = np.array([rare << 32 | int(at[i + 1] - at[i]) for i, (_, rare) in zip(first, found)], np.int64)
        entries = np.concatenate([e for e, _ in found]) if found else np.zeros(0, np.uint64)
        return {"entry": entries, "node": np.repeat(keys[first], sizes), "order": np.repeat(order, sizes)}

    return map_texts(docs, text, {}, index, "entry long, node long, order long")


def size_of(order: Column) -> Column:
    return order.bitwiseAND(0xFFFFFFFF)


def rare_of(order: Column) -> Column:
    return F.shiftright(order, 32)


def shared_entries(entries: DataFrame) -> DataFrame:
    """Entries of two sets or more: each set with its rank in the entry, and the entry's first set."""
    by = Window.partitionBy("entry").orderBy("order", "node")
    first = entries.select("*", F.lag("node").over(by).alias("last"), F.lead("node").over(by).alias("next"))
    # Equal sets from different places stand together; one of them stays.
    once = first.where("(last is not null or next is not null) and (last is null or last <> node)").drop("last", "next")
    head = F.first(F.struct("node", "order")).over(by)
    return once.select("*", F.row_number().over(by).alias("rank"), head.alias("head"))


def could_link(entry: Column, a: Column, b: Column) -> Column:
    """Whether sets of these orders that meet in an entry can reach the similarity by their sizes.

    A set that has combinations among its entries has all its rare elements there too. So
    a pair that meets in combinations only shares no more than its frequent elements; if it
    shares a rare one too, that one's entry has the pair as well.
    """
    most = F.when(entry.bitwiseAND(1) == 0, F.least(size_of(a), size_of(b))).otherwise(F.least(size_of(a) - rare_of(a), size_of(b) - rare_of(b)))
    return 5 * most >= 4 * (size_of(a) + size_of(b) - most)


def set_pairs(a: Column, b: Column) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def where_pairs(both: DataFrame, holds: Callable[[pa.Scalar, pa.Scalar], bool]) -> DataFrame:
    """a and b of the pairs for which a condition on of_a and of_b holds."""
    def judge(batches):
        for batch in batches:
            yield batch.select([0, 1]).filter(pa.array([holds(x, y) for x, y in zip(batch.column(2), batch.column(3))], pa.bool_()))

    send_package(both.sparkSession)
    return both.select("a", "b", "of_a", "of_b").mapInArrow(judge, "a long, b long")


def compare(pairs: DataFrame, members: DataFrame, docs: DataFrame, text: str, doc_id: str) -> DataFrame:
    """The pairs a, b of set keys whose sets are similar enough, by their whole texts.

    Linked sets have at most a ninth of their sizes' sum as elements of their own; pairs
    whose bitmaps differ in more bits go first.
    """
    wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    sketches = members.join(wanted, "node").groupBy("node").agg(F.min("doc_id").alias("_id"), F.first("n_shingles").alias("n"), F.first("bits").alias("bits"))
    sides = [sketches.select(F.col("node").alias(c), F.struct("n", "bits").alias(f"of_{c}")) for c in "ab"]

    def could_be_near(x: pa.StructScalar, y: pa.StructScalar) -> bool:
        return 9 * differing_bits(x["bits"].values.to_numpy(), y["bits"].values.to_numpy()) <= x["n"].as_py() + y["n"].as_py()

    pairs = written(where_pairs(pairs.join(sides[0], "a").join(sides[1], "b"), could_be_near), "near")
    one = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct().join(sketches, "node").select("node", "_id")
    texts = docs.select(F.col(doc_id).alias("_id"), text).join(broadcast_if_small(one, IDS_SENT), "_id")

    def cut(rows, data, offsets):
        flat, at, keys = shingle_sets(data, offsets)
        return {"node": keys, "wanted": rows.column(0), "elements": lists(flat, at)}

    cuts = map_texts(texts, text, {"wanted": "node"}, cut, "node long, wanted long, elements array<long>")
    sets = written(cuts.where("node = wanted").select("node", "elements").dropDuplicates(["node"]), "sets")
    sides = [sets.select(F.col("node").alias(c), F.col("elements").alias(f"of_{c}")) for c in "ab"]

    def near(x: pa.ListScalar, y: pa.ListScalar) -> bool:
        shared = len(np.intersect1d(x.values.to_numpy(), y.values.to_numpy(), assume_unique=True))
        return 100 * shared >= 80 * (len(x) + len(y) - shared)

    return written(where_pairs(pairs.join(sides[0], "a").join(sides[1], "b"), near), "links")


def remaining_pairs(entries: DataFrame, roots: DataFrame, compared: DataFrame) -> DataFrame:
    """Pairs in an entry that are in different components, not compared yet, and could link."""
    large = entries.where(F.col("rank") == 3).select("entry")
    rows = entries.join(large, "entry").join(roots, "node", "left").select("entry", "node", "order", F.coalesce("root", "node").alias("root"))
    main = rows.groupBy("entry", "root").agg(F.count("*").alias("n")).groupBy("entry").agg(F.max_by("root", F.struct("n", "root")).alias("main"), F.count("*").alias("roots")).where("roots > 1")
    apart = written(rows.join(main.drop("roots"), "entry"), "apart")
    x, y = apart.where("root <> main").alias("x"), apart.alias("y")
    fits = could_link(F.col("x.entry"), F.col("x.order"), F.col("y.order"))
    pairs = x.join(y, (F.col("x.entry") == F.col("y.entry")) & (F.col("x.root") != F.col("y.root")) & fits)
    return pairs.select(*set_pairs(F.col("x.node"), F.col("y.node"))).distinct().join(compared, ["a", "b"], "left_anti")


def link_similar(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Per document: doc_id, n_shingles (its set's size) and component_id.

    Words are lower-cased in A-Z and split at ASCII white space; a text of fewer than five
    words has them as its one shingle. component_id is the least doc_id that the document
    reaches by links, itself included. Null, empty and wordless texts have no shingles and
    no links. Documents with equal sets are linked and compared with others only once.
    Ids should be unique; rows that share one are told apart by their sets. The result names
    components, not links: pairs that others have joined already are not compared, so neither
    all links nor a document's number of links can be had from it.
    """

    def measure(rows, data, offsets):
        flat, at, keys = shingle_sets(data, offsets)
        return {"doc_id": rows.column(0), "node": keys, "n_shingles": np.diff(at), "bits": parity_bits(flat, at)}

    members = written(map_texts(docs, text, {"doc_id": doc_id}, measure, f"doc_id {dict(docs.dtypes)[doc_id]}, node long, n_shingles long, bits array<long>"), "members")
    total = members.agg(F.sum("n_shingles")).first()[0] or 0
    frequent = frequent_elements(docs, text, max(FREQUENT, -(-total // MOST_FREQUENT)))
    entries = written(shared_entries(index_entries(docs, text, frequent)), "entries")
    near = entries.where((F.col("head.node") != F.col("node")) & could_link(F.col("entry"), F.col("order"), F.col("head.order")))
    pairs = written(near.select(*set_pairs(F.col("node"), F.col("head.node"))).distinct(), "pairs")
    links = compare(pairs, members, docs, text, doc_id)
    rest = written(remaining_pairs(entries.drop("head"), connected_components(links), pairs), "pairs")
    if not rest.isEmpty():
        links = links.union(compare(rest, members, docs, text, doc_id))
    roots = connected_components(links)
    nodes = members.where("node <> 0").groupBy("node").agg(F.min("doc_id").alias("least")).join(roots, "node", "left").select("node", "least", F.coalesce("root", "node").alias("root"))
    least = nodes.groupBy("root").agg(F.min("least").alias("component_id"))
    named = nodes.join(least, "root").select("node", "component_id")
    return members.join(named, "node", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def documents_linked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's set size and the component of near copies that it belongs to."""
    return link_similar(spark.read.parquet(f"{tables_dir}/documents.parquet"))
