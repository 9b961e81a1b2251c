"""Merge conversations that begin alike into one tree of turns, with totals for every part of it.

Conversations are sorted by their turns and dealt into shards, each a range of that order.
A node of the tree is a sequence of first turns, and all conversations that begin with it
stand together, so most nodes lie within one shard. Totals over what follows a node are then
passed up the tree by time-forward processing: a shard's nodes are sorted with the deepest
first, and each sends its totals to its parent through a priority queue, from which the
parent takes them when its turn comes. The queue writes messages to a file when they are many.
The few nodes at the ends of shards, which others may share, are joined and processed in the
same way afterwards.
"""

from __future__ import annotations

import heapq
import pickle
import tempfile
from collections.abc import Iterator
from hashlib import blake2b, sha256
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesynth.llm.texts import send_package
from tablesynth.operators.numbering import broadcast_if_small
from tablesynth.sources.storage import written

#: Bytes of a turn's digest.
TURN = 16
#: Messages that a queue keeps in memory.
QUEUED = 100_000
ROWS_AT_ONCE = 10_000

NODES = ("id binary, parent binary, depth long, conv_id long, n_convs long, chars long, n_children long, n_leaves long, "
         "saved_tokens long, ends string, edge boolean, parent_conv_id long")
_NODES = pa.schema([("id", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("conv_id", pa.int64()), ("n_convs", pa.int64()),
                    ("chars", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()),
                    ("ends", pa.string()), ("edge", pa.bool_()), ("parent_conv_id", pa.int64())])
NO_ENDS = sha256(b"").hexdigest()


def gather_turns(rows: DataFrame) -> DataFrame:
    """conv_id and turns, an array of role and text, from one row per turn.

    Turns are in the order of ``turn``, nulls first, then of role and text. A null role or text
    is an empty one; rows without conv_id are left out.
    """
    text = lambda c: F.coalesce(c, F.lit("")).alias(c)
    turns = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", text("role"), text("text")))).alias("turns"))
    return turns.select("conv_id", F.transform("turns", lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))).alias("turns"))


class SpillingQueue:
    """A priority queue that writes its messages to a temporary file, in order, when they are more than ``most``."""

    def __init__(self, most: int = QUEUED):
        self.most, self.sent, self.heap = most, 0, []

    def send(self, to: tuple, message: tuple) -> None:
        self.sent += 1  # tells messages to one receiver apart, as they have no order themselves
        heapq.heappush(self.heap, (to, self.sent, message, None))
        if len(self.heap) > self.most:
            self.spill()

    def spill(self) -> None:
        file = tempfile.TemporaryFile()
        for *item, run in sorted(self.heap):
            if run is None:
                pickle.dump(item, file)
        file.seek(0)
        self.heap = [item for item in self.heap if item[3] is not None]
        heapq.heapify(self.heap)
        self.load(file)

    def load(self, run: BinaryIO) -> None:
        """The first message that is left in a file."""
        try:
            heapq.heappush(self.heap, (*pickle.load(run), run))
        except EOFError:
            run.close()

    def take(self, to: tuple) -> Iterator[tuple]:
        """The messages to the first of all receivers that are left."""
        while self.heap and self.heap[0][0] == to:
            _, _, message, run = heapq.heappop(self.heap)
            if run is not None:
                self.load(run)
            yield message


def in_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    kept = []
    for row in rows:
        kept.append(row)
        if len(kept) == ROWS_AT_ONCE:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*kept), schema)], schema=schema)
            kept = []
    if kept:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*kept), schema)], schema=schema)


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def nodes_of_shard(conversations: Iterator[tuple]) -> Iterator[tuple]:
    """The tree's nodes over conversations (path, conv_id, chars) that are sorted by path.

    Nodes of the first or the last conversation may go on in other shards: they are edges, and
    have their conversations' ids as text instead of its digest.
    """
    open_nodes, last = [], None  # from the root: id, least conv_id, conversations, characters, ids that end here, edge

    def close(edge: bool) -> tuple:
        id_, least, n, chars, ends, first = open_nodes.pop()
        text = ",".join(map(str, ends))
        if open_nodes:
            above = open_nodes[-1]
            above[1], above[2] = min(above[1], least), above[2] + n
        ends = text if edge or first else sha256(text.encode()).hexdigest() if text else NO_ENDS
        return id_, open_nodes[-1][0] if open_nodes else None, len(open_nodes), least, n, chars, 0, 0, 0, ends, edge or first, None

    for path, conv_id, chars in conversations:
        shared = 0
        if last is not None:
            while TURN * shared < min(len(path), len(last)) and path[TURN * shared : TURN * (shared + 1)] == last[TURN * shared : TURN * (shared + 1)]:
                shared += 1
            while len(open_nodes) > shared + 1:
                yield close(False)
        else:
            open_nodes.append([b"", conv_id, 0, 0, [], True])
        for depth in range(len(open_nodes) - 1, len(path) // TURN):
            id_ = blake2b(open_nodes[-1][0] + path[TURN * depth : TURN * (depth + 1)], digest_size=TURN).digest()
            open_nodes.append([id_, conv_id, 0, chars[depth], [], last is None])
        node = open_nodes[-1]
        node[1], node[2] = min(node[1], conv_id), node[2] + 1
        node[4].append(conv_id)
        last = path
    while open_nodes:
        yield close(True)


def pass_up(nodes: Iterator[tuple], most: int = QUEUED) -> Iterator[tuple]:
    """Nodes with the totals of what is below them; given with the deepest first, then by id.

    A node is returned by its parent, which knows its own least conv_id. An edge's totals are
    those of its children that are no edges; it sends nothing, and its children do not learn
    its conv_id.
    """
    queue = SpillingQueue(most)
    for id_, parent, depth, conv_id, n_convs, chars, n_children, n_leaves, saved, ends, edge, _ in nodes:
        for child in queue.take((-depth, id_)):
            n_children, n_leaves, saved = n_children + 1, n_leaves + child[7], saved + child[8]
            yield *child[:11], None if edge else conv_id
        if not edge:
            n_leaves, saved = n_leaves or 1, saved + (n_convs - 1) * chars
        node = (id_, parent, depth, conv_id, n_convs, chars, n_children, n_leaves, saved, ends, edge, None)
        if edge or parent is None:
            yield node
        else:
            queue.send((1 - depth, parent), node)


def digest_pieces(pieces: Iterator[tuple]) -> Iterator[tuple]:
    """id and the SHA-256 of its texts, joined by commas; texts of one id follow each other."""
    last, digest = None, None
    for id_, text in pieces:
        if id_ == last:
            digest.update(b",")
        else:
            if last is not None:
                yield last, digest.hexdigest()
            last, digest = id_, sha256()
        digest.update(text.encode())
    if last is not None:
        yield last, digest.hexdigest()


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one included.

    ``conversations`` has a conv_id, not null and not repeated, and turns, an array of role and
    text; other columns are ignored. A node's members are the conversations that begin with it.

    - conv_id is the least member, depth the number of turns, parent_conv_id the parent's conv_id
    - n_convs counts members, n_children the nodes one turn longer
    - n_leaves counts the nodes below, or the node itself, that have no children
    - saved_tokens is what storing the node and all below once saves, in characters of text
    - ends_sha256 is the digest of the ids of members that end here, in order, joined by commas

    A null or empty array has no turns and ends at the root; a null role or text is an empty
    one. Without conversations there are no nodes.
    """
    send_package(conversations.sparkSession)
    text = lambda c: F.coalesce(c, F.lit(""))
    turn_digest = lambda t: F.md5(F.concat(F.char_length(text(t.role)).cast("string"), F.lit(":"), text(t.role), text(t.text)))
    turns = F.coalesce("turns", F.slice("turns", 1, 0), F.array().cast(conversations.schema["turns"].dataType))
    paths = written(conversations.select(F.unhex(F.array_join(F.transform(turns, turn_digest), "")).alias("path"), F.col("conv_id").cast("long").alias("conv_id"),
                                         F.transform(turns, lambda t: F.char_length(text(t.text)).cast("long")).alias("chars")), "paths")

    def by_level(nodes: DataFrame) -> DataFrame:
        return nodes.sortWithinPartitions(F.desc("depth"), "id").mapInArrow(lambda b: in_batches(pass_up(rows_of(b)), _NODES), NODES)

    shards = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    nodes = written(by_level(shards.mapInArrow(lambda b: in_batches(nodes_of_shard(rows_of(b)), _NODES), NODES)), "nodes")

    edges = nodes.where("edge")
    pieces = edges.where("ends <> ''").select("id", "ends", F.substring_index("ends", ",", 1).cast("long").alias("first")).repartition("id").sortWithinPartitions("id", "first")
    ends = pieces.select("id", "ends").mapInArrow(lambda b: in_batches(digest_pieces(rows_of(b)), pa.schema([("id", pa.binary()), ("ends", pa.string())])), "id binary, ends string")
    joined = edges.groupBy("id").agg(F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"),
                                     F.first("chars").alias("chars"), *[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")]).join(ends, "id", "left")
    roots = joined.select("id", "parent", "depth", "conv_id", "n_convs", "chars", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends", F.lit(NO_ENDS)).alias("ends"),
                          F.lit(False).alias("edge"), F.lit(None).cast("long").alias("parent_conv_id"))
    tops = written(by_level(roots.repartition(1)), "tops")

    above = broadcast_if_small(tops.select(F.col("id").alias("parent"), F.col("conv_id").alias("above")))
    below = nodes.where("not edge").join(above, "parent", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    result = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.col("ends").alias("ends_sha256")]
    return below.select(*result).union(tops.select(*result))
