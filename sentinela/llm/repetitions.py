"""Periodic runs of words inside texts, and texts without the repeats.

A run is a stretch in which words ``period`` apart are identical, that is at
least twice that period long and that no neighbouring word extends.  Every run
holds a Lyndon word of its period's length, longest at its place under one of
two opposite orders of the words.  Those lengths fall out of the first phase of
Baier's suffix sorter, which groups suffixes by exactly these words.  Each is
then extended to both sides by longest common extensions.

Only stretches covered by six-word windows that a text holds twice go through
this: a run of twelve words or more consists of such windows entirely.

Defined cases: NULL and blank texts have no words and no runs; rows are kept as
they come, repeated ones too; columns other than the id and the text are
ignored.  A text has to fit in a row, at about 200 bytes of memory a word.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentinela.llm.support import flat_words, text_slices

#: Shortest run reported, in words.
SHORTEST_RUN = 12
_WINDOW = SHORTEST_RUN // 2


def lyndon_lengths(ranks: list[int]) -> np.ndarray:
    """Length of the longest Lyndon word at each place, by grouping suffixes.

    Rank 0 ends a text: no word reaches over it and it gets length 0.  Groups
    are ranges of ``order``.  From the highest down, each group's word is
    appended to the words of the nearest lower suffixes before its members;
    these then form a group of their own right above their old one."""
    order = np.argsort(np.asarray(ranks, np.int64), kind="stable").tolist()
    size = len(ranks)
    place, group, stop, before = [0] * size, [0] * size, [0] * (size + 1), [-1] * size
    length = [1 if rank else 0 for rank in ranks]
    start, last = 0, None
    for at, suffix in enumerate(order):
        if ranks[suffix] != last:
            start, last = at, ranks[suffix]
        place[suffix], group[suffix] = at, start
        stop[start] = at + 1
    high, ends = size, ranks.count(0)
    while high > ends:
        low = group[order[high - 1]]
        members = sorted(order[low:high])
        grown = length[members[0]]
        high = low
        targets = []
        for suffix in members:
            other = suffix - 1
            while other >= 0 and group[other] >= low:
                other = before[other]
            before[suffix] = other
            if other >= 0 and length[other]:
                targets.append(other)
        if len(targets) == 1:
            moves = {(group[targets[0]], 1): targets}
        else:
            moves = {}
            for suffix, times in Counter(targets).items():
                moves.setdefault((group[suffix], times), []).append(suffix)
        for old, times in sorted(moves, reverse=True):
            moved = moves[old, times]
            end = stop[old]
            new = end - len(moved)
            if new > old:
                for at, suffix in enumerate(moved, new):
                    from_, other = place[suffix], order[at]
                    order[from_], order[at] = other, suffix
                    place[other], place[suffix] = from_, at
                stop[old] = new
                stop[new] = end
            for suffix in moved:
                group[suffix] = new
                length[suffix] += times * grown
    return np.array(length, np.int64)


def _window_names(codes: np.ndarray) -> list[np.ndarray]:
    """For windows of 1, 2, 4, ... words, equal numbers where windows are equal.

    Ends when no longer window occurs twice."""
    names = [np.unique(codes, return_inverse=True)[1].astype(np.int32)]
    while True:
        width, last = 1 << (len(names) - 1), names[-1].astype(np.int64)
        if 2 * width > len(codes):
            return names
        pairs = last[:len(codes) - 2 * width + 1] << 32 | last[width:len(codes) - width + 1]
        values, inverse = np.unique(pairs, return_inverse=True)
        if len(values) == len(pairs):
            return names
        names.append(inverse.astype(np.int32))


def _common(names: list[np.ndarray], left: np.ndarray, right: np.ndarray, step: int) -> np.ndarray:
    """How many words agree from ``left`` and ``right`` on (``step`` 1), or before them (-1)."""
    agreed = np.zeros(len(left), np.int64)
    for level in [*range(len(names)), *reversed(range(len(names)))]:
        width = 1 << level
        shift = agreed if step == 1 else -agreed - width
        a, b = left + shift, right + shift
        inside = np.flatnonzero((a >= 0) & (b < len(names[level])))
        same = inside[names[level][a[inside]] == names[level][b[inside]]]
        agreed[same] += width
    return agreed


def runs_of(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rows (start, length, period) of all runs of at least ``SHORTEST_RUN`` words.

    ``codes`` holds texts one after another, each closed by an entry that
    ``ends`` marks; the other entries are equal for equal words."""
    ranks = np.where(ends, 0, np.unique(codes, return_inverse=True)[1] + 1)
    distinct = np.where(ends, ranks.max(initial=0) + 1 + np.arange(len(codes)), ranks)
    names = _window_names(distinct)
    found = []
    for ordered in (ranks, np.where(ends, 0, ranks.max(initial=0) + 1 - ranks)):
        period = lyndon_lengths(ordered.tolist())
        start = np.flatnonzero(period)
        period = period[start]
        after = _common(names, start, start + period, 1)
        back = _common(names, start, start + period, -1)
        length = period + after + back
        keep = (length >= 2 * period) & (length >= SHORTEST_RUN)
        found.append(np.stack([start - back, length, period], axis=1)[keep])
    return np.unique(np.concatenate(found), axis=0)


def _suspects(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Marks words in windows that their text holds at least twice.

    Windows are compared by hash: equal ones always meet, and a chance match
    only marks words without need."""
    marked = np.zeros(len(codes) + 1, np.int64)
    count = len(codes) - _WINDOW + 1
    if count > 0:
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        value = text[:count].astype(np.uint64)
        for shift in range(_WINDOW):
            value = (value ^ codes[shift:count + shift].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            value ^= value >> np.uint64(29)
        whole = np.flatnonzero(text[:count] == text[_WINDOW - 1:])
        order = whole[np.argsort(value[whole])]
        same = value[order[1:]] == value[order[:-1]]
        twice = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
        np.add.at(marked, twice, 1)
        np.add.at(marked, twice + _WINDOW, -1)
    return np.cumsum(marked[:-1]) > 0


def text_runs(words: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Rows (first word among all words, length, period) of the runs of many texts."""
    codes = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    marked = _suspects(codes, offsets)
    places = np.flatnonzero(marked)
    if not len(places):
        return np.empty((0, 3), np.int64)
    text = np.searchsorted(offsets, places, side="right")
    last = np.append((np.diff(places) > 1) | (np.diff(text) > 0), True)
    at = np.arange(len(places)) + np.concatenate([[0], np.cumsum(last)[:-1]])
    joined = np.zeros(len(places) + int(last.sum()), np.int64)
    ends = np.ones(len(joined), bool)
    origin = np.zeros(len(joined), np.int64)
    joined[at], ends[at], origin[at] = codes[places], False, places
    runs = runs_of(joined, ends)
    runs[:, 0] = origin[runs[:, 0]]
    return runs


def find_repetitions(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row its id, the ``runs`` of its text (start, length, period; by start,
    then period) and ``collapsed``: the words, joined by single spaces, without
    those that any run holds after its first period."""
    schema = (f"doc_id {docs.schema[doc_id].dataType.simpleString()}, "
              "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            words, offsets = flat_words(part.column("text"), lower=False)
            runs = text_runs(words, offsets)
            owner = np.searchsorted(offsets, runs[:, 0], side="right") - 1
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, runs[:, 0] + runs[:, 2], 1)
            np.add.at(change, runs[:, 0] + runs[:, 1], -1)
            kept = np.cumsum(change[:-1]) == 0
            before = np.concatenate([[0], np.cumsum(kept)])
            lists = pa.LargeListArray.from_arrays(pa.array(before[offsets]), words.filter(pa.array(kept)))
            fields = [pa.array(column) for column in (runs[:, 0] - offsets[owner], runs[:, 1], runs[:, 2])]
            spans = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(owner, np.arange(part.num_rows + 1)).astype(np.int32)),
                pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), spans, pc.binary_join(lists, pa.scalar(" ", pa.large_string())).cast(pa.string())],
                ["doc_id", "runs", "collapsed"])

    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(search, schema)


def repetition_digests(docs: DataFrame) -> DataFrame:
    """Number of runs of each text, its longest run, and fingerprints of all
    runs and of the collapsed text."""
    line = lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))
    # Longest first, then the earliest start and the shortest period.
    longest = F.array_min(F.transform("runs", lambda run: F.struct(
        (-run["length"]).alias("shortness"), run["start"].alias("start"), run["period"].alias("period"))))
    return find_repetitions(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start",
        (-F.col("longest.shortness")).alias("length"), "longest.period",
        F.floor(-1000 * F.col("longest.shortness") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
