"""Shards, manifests and merged conversations against plain computations on small rows."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tablesynth.llm import conversation_trie, merkle_manifest, shuffled_shards


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


@pytest.mark.parametrize("n", [0, 1, 2, 3, 7, 50, 1000])
def test_every_slot_of_every_shard_is_taken_once(spark, n):
    """Rows repeat, some are null, and one column has the name of a result."""
    rows = spark.range(n).select(F.when(F.col("id") % 5 > 0, F.floor(F.col("id") / 3)).alias("key"), F.lit("x").alias("shard"))
    taken = defaultdict(list)
    for row in shuffled_shards.deal_into_shards(rows, ["key"], 4).collect():
        taken[row.shard].append(row.slot)
    assert [sorted(taken[i]) for i in range(4)] == [list(range((n + 3 - i) // 4)) for i in range(4)]


def test_shards_depend_on_rows_and_seed_only(spark):
    rows = spark.range(500)
    deal = lambda df, seed: sorted(map(tuple, shuffled_shards.deal_into_shards(df, ["id"], 8, seed).collect()))
    assert deal(rows.repartition(7), 1) == deal(rows.coalesce(1), 1) != deal(rows, 2)


def plain_tree(leaves):
    """A tree's top, and what stands before and after each leaf's path."""
    paths, places = [[] for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        for path, at in zip(paths, places):
            path.append((leaves[at - 1], "") if at % 2 else ("", leaves[at + 1] if at + 1 < len(leaves) else ""))
        leaves, places = [digest(*leaves[i : i + 2]) for i in range(0, len(leaves), 2)], [at >> 1 for at in places]
    return leaves[0], paths


@pytest.mark.parametrize("levels", [1, 2, merkle_manifest.BLOCK_LEVELS])
def test_proofs_equal_those_of_plain_trees(spark, levels):
    """Groups of 1 to 21 rows, one of them without a name; ids repeat, and a column has the name of a result."""
    rows = [(i // 2 if i % 7 else None, lang, digest(str(i)), "x") for lang, n in ((None, 5), ("de", 1), ("en", 21), ("é", 8), ("z", 2)) for i in range(n)]
    groups = defaultdict(list)
    for key, lang, leaf, _ in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, r[2])):
        groups[lang].append(leaf)
    trees = {lang: plain_tree(leaves) for lang, leaves in groups.items()}
    root, above = plain_tree([top for top, _ in trees.values()])
    expected = sorted((leaf, top, root, path + up) for (lang, (top, paths)), up in zip(trees.items(), above) for leaf, path in zip(groups[lang], paths))
    proven = merkle_manifest.prove_rows(spark.createDataFrame(rows, "key int, lang string, leaf string, root string"), "leaf", "lang", "key", levels)
    found = proven.withColumn("folded", merkle_manifest.folded(F.col("leaf"), F.col("proof"))).collect()
    assert sorted((r.leaf, r.subroot, r.root, [tuple(s) for s in r.proof]) for r in found) == expected
    assert {r.folded for r in found} == {root}


def test_row_digests_tell_nulls_empty_texts_and_shifted_values_apart(spark):
    rows = spark.createDataFrame([(None, "é"), ("", "é"), ("é", ""), ("1:a", "b"), ("1", "ab")], "a string, b string")
    found = [r[0] for r in rows.select(merkle_manifest.row_digest(F.col("a"), F.col("b"))).collect()]
    assert found == [digest(t) for t in ("-2:é", "0:2:é", "2:é0:", "3:1:a1:b", "1:12:ab")]


def plain_trie(conversations):
    members, below = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    totals, found = {}, []
    for node in sorted(members, key=len, reverse=True):
        if node:
            below[node[:-1]].append(node)
        n, under = len(members[node]), [totals[b] for b in below[node]]
        totals[node] = sum(u[0] for u in under) or 1, sum(u[1] for u in under) + (n - 1) * (len(node[-1][1]) if node else 0)
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        found.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, n, len(below[node]), *totals[node], digest(ends)))
    return sorted(found, key=str)


@pytest.mark.parametrize("partitions", [1, 7])
def test_merged_conversations_equal_a_plain_tree(spark, partitions):
    """Made-up turns: copies of one conversation, a common first turn, an empty text, and a conversation without turns."""
    turns = {i: tuple(("user" if k % 2 else "", "ab" * (i * i * k % 3)) for k in range(i % 6)) for i in range(9, 90)}
    turns |= {i: (("user", "hi"), ("bot", "é")) for i in range(100, 140)}
    rows = spark.createDataFrame([(i, [(r or None, t or None) for r, t in ts] or None, "x") for i, ts in turns.items()], "conv_id long, turns array<struct<role: string, text: string>>, depth string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", partitions == 1)
    try:
        assert sorted(map(tuple, conversation_trie.conversation_trie(rows).collect()), key=str) == plain_trie(turns)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_turns_are_gathered_in_order(spark):
    rows = spark.createDataFrame([(1, 2, "b", "y"), (1, None, None, None), (1, 1, "a", "x"), (None, 1, "a", "x")], "conv_id long, turn long, role string, text string")
    assert [(r.conv_id, [tuple(t) for t in r.turns]) for r in conversation_trie.gather_turns(rows).collect()] == [(1, [("", ""), ("a", "x"), ("b", "y")])]


def test_a_full_queue_keeps_its_order(spark):
    queue, sent = conversation_trie.SpillingQueue(most=5), [(k * 7 % 31, k) for k in range(200)]
    for to, message in sent:
        queue.send((to,), (message,))
    assert [[m for (m,) in queue.take((to,))] for to in range(31)] == [[k for t, k in sent if t == to] for to in range(31)]


@pytest.mark.parametrize("operator", [
    lambda s: shuffled_shards.deal_into_shards(s.createDataFrame([], "id long"), ["id"]),
    lambda s: merkle_manifest.prove_rows(s.createDataFrame([], "id long, lang string, leaf string"), "leaf", "lang", "id"),
    lambda s: conversation_trie.conversation_trie(s.createDataFrame([], "conv_id long, turns array<struct<role: string, text: string>>")),
])
def test_empty_tables(spark, operator):
    assert operator(spark).count() == 0
