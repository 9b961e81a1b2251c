"""A Merkle manifest of a table: one root digest for all rows, and for each row a proof that it belongs to it.

Each group of rows (a language, say) has a binary tree over its rows' digests; another tree
over the groups' tops gives the root. A node is the digest of its one or two children.

A proof lists what stands beside a row's path up to the root. Rows are proven a block at a
time, and neighbours share most of their paths. So a block first works out which nodes it
lacks: those beside its rows' paths that neither its rows nor other lacking nodes lead to
(an octopus multiproof). It fetches these few once, derives the nodes that its rows share,
and then writes each row's proof from what it has.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from tablesynth.llm.texts import send_package
from tablesynth.operators.numbering import broadcast_if_small, number_rows
from tablesynth.sources.storage import written

#: A block has up to 2 ** BLOCK_LEVELS neighbouring nodes of one tree.
BLOCK_LEVELS = 10
#: The number of the tree over the groups' tops.
TOP = -1
NODE = "tree int, level int, at long, height int, digest string"
_NODE = pa.schema([("tree", pa.int32()), ("level", pa.int32()), ("at", pa.int64()), ("height", pa.int32()), ("digest", pa.string())])
_ASKED = pa.schema([("_tree", pa.int32()), ("_block", pa.int64()), ("tree", pa.int32()), ("level", pa.int32()), ("at", pa.int64())])
PROOF = "array<struct<before: string, after: string>>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 in hexadecimal of a row's values, each with its length in UTF-8 bytes before it; a null is ``-``."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a row's digest and its proof lead to."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step.before, digest, step.after), 256))


def arrow_rows(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.table([pa.array(c, f.type) for c, f in zip(columns, schema)], schema)


def digest_of(*children: str) -> str:
    return sha256("".join(children).encode()).hexdigest()


def tree_height(width: int) -> int:
    """Levels above the leaves of a tree with so many leaves."""
    return max(width - 1, 0).bit_length()


def lacking(known: np.ndarray, width: int) -> Iterator[tuple[int, int]]:
    """(level, place) of the nodes that are needed to reach the top from these leaves and cannot be derived."""
    for level in range(tree_height(width)):
        beside = known ^ 1
        yield from ((level, int(at)) for at in np.setdiff1d(beside[beside < width], known))
        known, width = np.unique(known >> 1), (width + 1) // 2


def levels_up(known: dict[int, str], width: int, fetched: dict[tuple[int, int], str]) -> list[dict[int, str]]:
    """For each level, the nodes by place that follow from the known leaves and the fetched nodes; the last is the top."""
    levels = []
    for level in range(tree_height(width) + 1):
        if level:
            known = {at: digest_of(known[2 * at], known.get(2 * at + 1, "")) for at in {at >> 1 for at in known}}
        known |= {at: digest for (of, at), digest in fetched.items() if of == level}
        levels.append(known)
    return levels


def steps_up(levels: list[dict[int, str]], at: int) -> Iterator[tuple[str, str]]:
    """What stands before and after a leaf's path, from its own level to the one below the top."""
    for nodes in levels[:-1]:
        yield ("", nodes.get(at + 1, "")) if at % 2 == 0 else (nodes[at - 1], "")
        at >>= 1


def climb(table: pa.Table, levels: int, whole: bool) -> pa.Table:
    """The nodes of so many levels above a block of neighbours, or only the highest of them."""
    table = table.sort_by("at")
    tree, level, at, height = (table.column(c)[0].as_py() for c in ("tree", "level", "at", "height"))
    digests, found = table.column("digest").to_pylist(), []
    for _ in range(min(levels, height - level)):
        digests = [digest_of(*digests[i : i + 2]) for i in range(0, len(digests), 2)]
        level, at = level + 1, at >> 1
        found = (found if whole else []) + [(tree, level, at + i, height, d) for i, d in enumerate(digests)]
    if not height:
        found = [(tree, 0, 0, 0, digests[0])]
    return arrow_rows(found, _NODE)


def nodes_above(nodes: DataFrame, level: int, highest: int, at_once: int) -> DataFrame:
    """Trees' nodes of one level and all above it, built a block of neighbours at a time."""
    found = [nodes]
    while level < highest:
        lower = nodes.where((F.col("level") == level) & (F.col("height") > level))
        nodes = written(lower.groupBy("tree", F.shiftright("at", at_once)).applyInArrow(lambda t: climb(t, at_once, True), NODE), "nodes")
        found.append(nodes)
        level += at_once
    return reduce(DataFrame.union, found)


def prove_rows(rows: DataFrame, digest: str, group: str, order: str, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """The rows with ``subroot``, their group's top, ``root``, and ``proof``, what ``folded`` needs to reach the root.

    Within a group, rows are leaves by rising ``order``, nulls first, then by ``digest``, which
    must not be null. Groups follow each other in their order; null is a group, the first.
    Repeated rows are leaves of their own. An empty table gives an empty result. Names that begin
    with an underscore are taken; the three new columns replace any of the same name. Rows are
    written twice: leave out columns that are not needed.
    """
    send_package(rows.sparkSession)
    numbered = number_rows(rows.drop("subroot", "root", "proof"), [group, order, digest], "_number")
    widths = numbered.groupBy(F.col(group).alias("_group")).agg(F.min("_number").alias("_first"), F.count("*").alias("_width"))
    groups = broadcast_if_small(widths.withColumn("_tree", F.row_number().over(Window.orderBy("_group")) - 1))
    n_groups, widest = groups.agg(F.count("*"), F.coalesce(F.max("_width"), F.lit(0))).first()
    leaves = (numbered.join(groups, F.col(group).eqNullSafe(F.col("_group")))
              .withColumn("_at", F.col("_number") - F.col("_first")).withColumn("_block", F.shiftright("_at", block_levels)).drop("_group", "_first", "_number"))

    height = F.when(F.col("_width") > 1, F.length(F.bin(F.col("_width") - 1))).otherwise(0)
    blocks = leaves.select(F.col("_tree").alias("tree"), F.lit(0).alias("level"), F.col("_at").alias("at"), height.alias("height"), F.col(digest).alias("digest"))
    tops = written(blocks.groupBy("tree", F.shiftright("at", block_levels)).applyInArrow(lambda t: climb(t, block_levels, False), NODE), "nodes")
    nodes = nodes_above(tops, block_levels, tree_height(widest), block_levels)
    subroots = nodes.where("level = height").select(F.lit(TOP).alias("tree"), F.lit(0).alias("level"), F.col("tree").cast("long").alias("at"), F.lit(tree_height(n_groups)).alias("height"), "digest")
    nodes = nodes.union(nodes_above(written(subroots, "nodes"), 0, tree_height(n_groups), block_levels))

    def ask(batches):
        for batch in batches:
            asked = []
            for tree, block, width in zip(*(c.to_pylist() for c in batch.columns)):
                own = np.arange(block << block_levels, min(width, block + 1 << block_levels))
                asked += [(tree, block, tree, *node) for node in lacking(own, width)]
                asked += [(tree, block, TOP, *node) for node in lacking(np.array([tree]), n_groups)]
            if asked:
                yield from arrow_rows(asked, _ASKED).to_batches()

    each = groups.select("_tree", F.explode(F.sequence(F.lit(0).cast("long"), F.shiftright(F.col("_width") - 1, block_levels))).alias("_block"), "_width")
    asked = each.mapInArrow(ask, "_tree int, _block long, tree int, level int, at long")
    fetched = asked.join(nodes.drop("height"), ["tree", "level", "at"])

    def prove(own: pa.Table, fetched: pa.Table) -> pa.Table:
        own = own.sort_by("_at")
        tree, width, places = own.column("_tree")[0].as_py(), own.column("_width")[0].as_py(), own.column("_at").to_pylist()
        given: dict[int, dict] = {tree: {}, TOP: {}}
        for of, level, at, node in zip(*(fetched.column(c).to_pylist() for c in ("tree", "level", "at", "digest"))):
            given[of][level, at] = node
        levels = levels_up(dict(zip(places, own.column(digest).to_pylist())), width, given[tree])
        subroot = levels[-1][0]
        upper = levels_up({tree: subroot}, n_groups, given[TOP])
        above = list(steps_up(upper, tree))
        steps = [step for at in places for step in (*steps_up(levels, at), *above)]
        before, after = zip(*steps) if steps else ((), ())
        size = len(levels) - 1 + len(above)
        proof = pa.ListArray.from_arrays(pa.array(np.arange(len(places) + 1) * size, pa.int32()), pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], ["before", "after"]))
        return own.drop(["_tree", "_width", "_at", "_block"]).append_column("subroot", pa.array([subroot] * len(places))).append_column("root", pa.array([upper[-1][0]] * len(places))).append_column("proof", proof)

    kept = leaves.drop("_tree", "_width", "_at", "_block").schema
    schema = StructType(kept.fields + StructType.fromDDL(f"subroot string, root string, proof {PROOF}").fields)
    return leaves.groupBy("_tree", "_block").cogroup(fetched.groupBy("_tree", "_block")).applyInArrow(prove, schema)
