"""Periodic runs against a direct search over all periods."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import Row

from sentinela.llm.repetitions import SHORTEST_RUN, find_repetitions, lyndon_lengths, repetition_digests


def all_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """(start, length, period) by comparing words at every distance."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        first = 0
        while first + period < len(words):
            end = first
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - first + period
            if length >= max(SHORTEST_RUN, 2 * period):
                found.setdefault((first, length), period)
            first = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_lyndon_lengths():
    # b a n a n a: "b", "an", "n", "an", "n", "a" with a < b < n.
    assert lyndon_lengths([2, 1, 3, 1, 3, 1]).tolist() == [1, 2, 1, 2, 1, 1]
    assert lyndon_lengths([1, 2, 0, 1, 2]).tolist() == [2, 1, 0, 2, 1]
    assert lyndon_lengths([]).tolist() == []


def made_up_texts() -> list[str | None]:
    draw = random.Random(3)
    texts = [None, "", " \n\t ", "one", "go " * 11, "go " * 12, "go\x0bgo\n" * 40, "é " * 30 + "e " * 30]
    for _ in range(150):
        words = [f"w{draw.randrange(draw.choice([1, 2, 3, 60]))}" for _ in range(draw.randrange(70))]
        if words and draw.random() < 0.6:
            first, period = draw.randrange(len(words)), draw.randrange(1, 20)
            words = [words[at if at < first else first + (at - first) % period % (len(words) - first)]
                     for at in range(len(words))]
        texts.append(draw.choice([" ", "  ", "\n"]).join(words))
    long = [f"w{n}" for n in np.random.default_rng(5).integers(0, 5000, 30000)]
    return [*texts, " ".join(long + long[:400] * 5 + long)]


def test_runs_equal_a_direct_search(spark):
    texts = made_up_texts()
    # An extra column whose name the operator itself uses.
    docs = spark.createDataFrame([(n, text, "x") for n, text in enumerate(texts)],
                                 "doc_id long, text string, runs string")
    rows = {row.doc_id: row for row in find_repetitions(docs).collect()}
    assert len(rows) == len(texts)
    for doc_id, text in enumerate(texts[:-1]):
        words = [w.decode() for w in (text or "").encode().split()]
        expected = all_runs(words)
        assert [tuple(run) for run in rows[doc_id].runs] == expected
        dropped = {at for start, length, period in expected for at in range(start + period, start + length)}
        assert rows[doc_id].collapsed == " ".join(w for at, w in enumerate(words) if at not in dropped)
    assert (30000, 2400, 400) in [tuple(run) for run in rows[len(texts) - 1].runs]


def test_digests_of_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b " * 8), (1, None), (1, None)], "doc_id long, text string")
    rows = repetition_digests(docs).select("doc_id", "n_runs", "start", "length", "period", "exponent_milli").collect()
    none = Row(doc_id=1, n_runs=0, start=None, length=None, period=None, exponent_milli=None)
    assert sorted(rows, key=lambda row: row.n_runs) == [none, none, Row(
        doc_id=None, n_runs=1, start=0, length=16, period=2, exponent_milli=8000)]
    assert repetition_digests(docs.limit(0)).count() == 0
