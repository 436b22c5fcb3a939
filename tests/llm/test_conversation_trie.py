"""The conversation trie against one built in memory."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from sentinela.llm import conversation_trie
from sentinela.llm.conversation_trie import PerfectHash


def trie_in_memory(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children = defaultdict(set), defaultdict(int)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].add(conv_id)
    leaves, spared = defaultdict(int), defaultdict(int)
    for opening in sorted(members, key=len, reverse=True):
        leaves[opening] = leaves[opening] or 1
        if opening:
            spared[opening] += (len(members[opening]) - 1) * len(opening[-1][1].split())
            children[opening[:-1]] += 1
            leaves[opening[:-1]] += leaves[opening]
            spared[opening[:-1]] += spared[opening]
    ends = lambda opening: ",".join(str(c) for c in sorted(members[opening]) if len(conversations[c]) == len(opening))
    return {(min(ids), len(opening), min(members[opening[:-1]]) if opening else None, len(ids), children[opening],
             leaves[opening], spared[opening], hashlib.sha256(ends(opening).encode()).hexdigest())
            for opening, ids in members.items()}


def test_perfect_hash():
    keys = np.random.default_rng(1).integers(0, 1 << 63, (5000, 2)).astype(np.uint64)
    assert sorted(PerfectHash(keys).slots(keys)) == list(range(5000))


# Made-up turns; shards of a few turns split every common opening.
@pytest.mark.parametrize("shard_turns", [40, 100_000])
def test_equals_a_trie_in_memory(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(conversation_trie, "SHARD_TURNS", shard_turns)
    draw = random.Random(7)
    said = ["", "yes", "yes ", "tell me more", "a b\tc\nd " * 300, "né<|im_end|>"]
    conversations = {conv_id: [(draw.choice(["user", "assistant", ""]), draw.choice(said))
                               for _ in range(draw.choice([0, 1, 2, 3, 9]))] for conv_id in range(-20, 150)}
    conversations |= {conv_id: [("user", "hello there"), ("assistant", "hi")] for conv_id in range(9000, 9200)}
    conversations[500] = [("user", f"line {n}") for n in range(2000)]
    rows = [(conv_id, None if at == 0 else at, role or None, text or None, "x")
            for conv_id, turns in conversations.items() for at, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    # A row without a conversation takes no part; nor does an extra column.
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", "x")],
                                  "conv_id long, turn long, role string, text string, node string")
    ids = spark.createDataFrame([(conv_id,) for conv_id in conversations], "conv_id long")
    found = conversation_trie.conversation_trie(turns, ids).collect()
    assert {tuple(row) for row in found} == trie_in_memory(conversations) and len(found) == len(set(found))


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_trie.conversation_trie(turns).count() == 0
