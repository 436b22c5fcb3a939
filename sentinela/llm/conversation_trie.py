"""A trie of conversations: which ones open alike, and what sharing that saves.

Every distinct opening (the first d turns, role and text) is a node.  A node is
known by a digest of its turns, chained from turn to turn.

Conversations are dealt to shards with their whole path from the root, so that
each shard can add up its part of the trie alone: its digests get slots from a
minimal perfect hash, counts lie in flat arrays by slot, and each depth is
added to the slots of its parents, deepest first.  A node counts only in the
shard of its smallest member.  What shards find for the same node is summed; a
node that most conversations share is one row a shard, however common it is.

Defined cases: NULL roles and texts are empty; turns are ordered by turn, NULL
first, ties by role and then by digest of the text; repeated rows are turns of
their own; rows without a conversation id take no part; other columns are
ignored; without conversations there is no node.  One task reads the turns of a
conversation as a stream, and its path has to fit in that shard's memory, at
about 200 bytes a turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentinela.llm.support import saved

#: Average number of turns in a shard.
SHARD_TURNS = 20_000
#: Consecutive conversation ids that are joined to one text before they are hashed.
_ID_BLOCK = 4096
_ROOT = bytes(16)


class PerfectHash:
    """Slots 0 to n-1 for n distinct keys (rows of two 64-bit numbers).

    Each level hashes the keys left over into twice as many cells.  Keys alone
    in their cell stay there and their slot is the cell's rank; others go on."""

    def __init__(self, keys: np.ndarray):
        self.levels, taken = [], 0
        while len(keys):
            cell = self._cells(keys, len(self.levels), 2 * len(keys))
            alone = np.bincount(cell, minlength=2 * len(keys)) == 1
            self.levels.append(np.where(alone, taken + np.cumsum(alone) - 1, -1))
            taken += int(alone.sum())
            keys = keys[~alone[cell]]

    @staticmethod
    def _cells(keys: np.ndarray, level: int, cells: int) -> np.ndarray:
        mixed = (keys[:, 0] ^ np.uint64(level)) * np.uint64(0x9E3779B97F4A7C15) ^ keys[:, 1]
        mixed = (mixed ^ mixed >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
        return ((mixed ^ mixed >> np.uint64(29)) % np.uint64(cells)).astype(np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Any number for a key that the table was not made from: compare keys."""
        found, pending = np.full(len(keys), -1), np.arange(len(keys))
        for level, ranks in enumerate(self.levels):
            rank = ranks[self._cells(keys[pending], level, len(ranks))]
            found[pending[rank >= 0]] = rank[rank >= 0]
            pending = pending[rank < 0]
        return found


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chain the digests of turns that come sorted by conversation."""
    names = ["conv_id", "depth", "node", "parent", "words", "last"]
    current, rows = None, []
    for batch in batches:
        for conv_id, said, words in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "said", "words"))):
            if conv_id != current:
                if rows:
                    rows[-1][5] = True
                current = conv_id
                rows.append([conv_id, 0, _ROOT, _ROOT, 0, False])
            if said is not None:
                _, depth, parent, *_ = rows[-1]
                node = hashlib.blake2b(parent + said, digest_size=16).digest()
                rows.append([conv_id, depth + 1, node, parent, words, False])
        if len(rows) > 1:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows[:-1])], names)
            rows = rows[-1:]
    if rows:
        rows[-1][5] = True
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], names)


def _keys(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, 2)


def _add_up(shard: pa.Table) -> pa.Table:
    """This shard's part of its nodes' sums; what describes a node itself comes
    only from the shard that holds its smallest member."""
    keys, parents = _keys(shard.column("node")), _keys(shard.column("parent"))
    table = PerfectHash(keys)
    slot = table.slots(keys)
    inverse = np.argsort(slot)

    def by_slot(name):
        return shard.column(name).to_numpy()[inverse]

    stored, parent = keys[inverse], table.slots(parents[inverse])
    if not np.array_equal(stored[parent], parents[inverse]):
        raise ValueError("a conversation's path is incomplete")
    depth, conv_id, members = by_slot("depth"), by_slot("conv_id"), by_slot("n_convs")
    own = by_slot("local_conv_id") == conv_id
    children = np.bincount(parent[own & (depth > 0)], minlength=len(keys))
    leaves = (own & (by_slot("ending") == members)).astype(np.int64)
    spared = np.where(own, (members - 1) * by_slot("words"), 0)
    order = np.argsort(-depth, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1)[:-1]:
        np.add.at(leaves, parent[level], leaves[level])
        np.add.at(spared, parent[level], spared[level])
    only = lambda values, mask: pa.array(values, mask=~mask)
    sums = {"node": shard.column("node").combine_chunks().take(pa.array(inverse)),
            "conv_id": only(conv_id, own), "depth": only(depth, own),
            "parent_conv_id": only(conv_id[parent], own & (depth > 0)), "n_convs": only(members, own),
            "n_children": pa.array(children), "n_leaves": pa.array(leaves), "saved_tokens": pa.array(spared)}
    return pa.table(sums).filter(pa.array(own | (children > 0) | (leaves > 0) | (spared > 0)))


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each node from its ids, which come sorted, as a stream."""
    current, digest = None, None
    for batch in batches:
        done = []
        for node, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
            if node == current:
                digest.update(b",")
            else:
                if digest:
                    done.append((current, digest.hexdigest()))
                current, digest = node, hashlib.sha256()
            digest.update(ids.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*done)], ["node", "ends_sha256"])
    if digest:
        yield pa.RecordBatch.from_pydict({"node": [current], "ends_sha256": [digest.hexdigest()]})


def _paths_table(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    said = F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text).cast("binary")
    rows = turns.select("conv_id", "turn", role.alias("role"), F.unhex(F.sha2(said, 256)).alias("said"),
                        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    ordered = rows.where("conv_id IS NOT NULL").repartition("conv_id").sortWithinPartitions(
        "conv_id", F.asc_nulls_first("turn"), F.asc_nulls_first("role"), F.asc_nulls_first("said"))
    return ordered.select("conv_id", "said", "words").mapInArrow(
        _paths, "conv_id long, depth long, node binary, parent binary, words long, last boolean")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node: its smallest member's id ``conv_id`` and its ``depth``,
    which together name it; ``parent_conv_id``; ``n_convs`` that open with it,
    ``n_children``, ``n_leaves`` below it, the words that sharing spares in its
    subtree (``saved_tokens``), and the SHA-256 of the ids that end in it.

    ``turns`` has conv_id, turn, role and text.  ``conversations`` (conv_id) adds
    conversations that may have no turn."""
    paths = saved(_paths_table(turns, conversations))
    shards = max(1, -(-paths.count() // SHARD_TURNS))
    local = paths.groupBy(F.pmod(F.xxhash64("conv_id"), F.lit(shards)).alias("shard"),
                          "node", "parent", "depth", "words").agg(
        F.min("conv_id").alias("local_conv_id"), F.count("*").alias("members"), F.count_if("last").alias("ends"))
    node = Window.partitionBy("node")
    known = local.select(
        "shard", "node", "parent", "depth", "words", "local_conv_id", F.min("local_conv_id").over(node).alias("conv_id"),
        F.sum("members").over(node).alias("n_convs"), F.sum("ends").over(node).alias("ending"))
    sums = known.groupBy("shard").applyInArrow(
        _add_up, "node binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
                 "n_leaves long, saved_tokens long")
    block = F.floor(F.col("conv_id") / _ID_BLOCK).alias("block")
    ids = paths.where("last").groupBy("node", block).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    ends = ids.repartition("node").sortWithinPartitions("node", "block").select("node", "ids").mapInArrow(
        _hash_ids, "node binary, ends_sha256 string")
    described = ["conv_id", "depth", "parent_conv_id", "n_convs"]
    added = ["n_children", "n_leaves", "saved_tokens"]
    return sums.unionByName(ends, allowMissingColumns=True).groupBy("node").agg(
        *[F.max(name).alias(name) for name in described], *[F.sum(name).alias(name) for name in added],
        F.coalesce(F.max("ends_sha256"), F.sha2(F.lit(b""), 256)).alias("ends_sha256")).drop("node")
