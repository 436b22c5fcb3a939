"""Documents that contain benchmark items, word for word or paraphrased.

Latent semantic retrieval: a randomised SVD of the items' TF-IDF vectors gives
a small space in which every passage of every document is compared with every
item by cosine.  Passages close enough are checked word by word: an item has
leaked if most of its words stand there in order (longest common subsequence),
or, for a paraphrase, fewer of them but all of its answer, the closing words.

Items are handled in blocks, so a benchmark of any size is searched with the
same memory.  NULL or empty texts and items match nothing; repeated rows are
reported once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela.llm.support import flat_words, table, text_slices

BLOCK_ITEMS = 500
DIMENSIONS = 256
STEP = 16  # passages begin at every 16th word
PASSAGE_WORDS = (32, 64)
MIN_COSINE = 0.4
MIN_COMMON, MIN_PARAPHRASE = 0.75, 0.55
ANSWER_WORDS = 6


def common_subsequence(item: list[str], passage: list[str]) -> int:
    """Length of the longest common subsequence, one bit for each item word."""
    places: dict[str, int] = {}
    for place, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << place
    full = row = (1 << len(item)) - 1
    for word in passage:
        hits = row & places.get(word, 0)
        row = (row + hits | row - hits) & full
    return len(item) - row.bit_count()


def document_frequencies(docs: DataFrame, vocabulary: pa.Array) -> tuple[int, np.ndarray]:
    """How many documents there are, and how many hold each word."""
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, held = 0, np.zeros(len(vocabulary), np.int64)
        for batch in text_slices(batches):
            words, offsets = flat_words(batch.column("text"))
            at = pc.fill_null(pc.index_in(words, vocabulary), -1).to_numpy().astype(np.int64)
            owner = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
            seen = np.zeros((batch.num_rows, len(vocabulary)), bool) if batch.num_rows * len(vocabulary) < 2e7 else None
            if seen is None:
                pairs = np.unique(owner[at >= 0] * len(vocabulary) + at[at >= 0])
                held += np.bincount(pairs % len(vocabulary), minlength=len(vocabulary))
            else:
                seen[owner[at >= 0], at[at >= 0]] = True
                held += seen.sum(axis=0)
            total += batch.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(range(-1, len(held)), pa.int32()), pa.array([total, *held])],
                                         ["word", "n"])

    sums = docs.select("text").mapInArrow(rows, "word int, n long").groupBy("word").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(len(vocabulary) + 1, np.int64)
    counts[sums["word"] + 1] = sums["n"]
    return int(counts[0]), counts[1:]


def latent_space(items: DataFrame, vocabulary: pa.Array, weight: np.ndarray, size: int) -> np.ndarray:
    """Leading right singular vectors of the items' TF-IDF matrix.

    Subspace iteration: executors multiply their items' rows with the current
    vectors and back; only sums of the size of the vocabulary return."""
    basis = np.linalg.qr(np.random.default_rng(7).normal(size=(len(vocabulary), size)))[0]

    def products(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(basis.shape)
        for batch in batches:
            for words in item_words(batch.column("text")):
                at = pc.index_in(pa.array(words, pa.large_string()), vocabulary).to_numpy()
                np.add.at(total, at, np.outer(weight[at], weight[at] @ basis[at]))
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()),
                                          pa.array([row.tobytes() for row in total.astype("<f4")], pa.binary())],
                                         ["word", "row"])

    for _ in range(3):
        # Rows come as bytes: as arrays, each number would be an object here and in the JVM.
        parts = items.select("text").coalesce(2).mapInArrow(products, "word int, row binary").collect()
        total = np.zeros(basis.shape)
        for word, row in parts:
            total[word] += np.frombuffer(row, "<f4")
        basis = np.linalg.qr(total)[0]
    return basis


def item_words(texts: pa.Array) -> list[list[str]]:
    words, offsets = flat_words(texts)
    words = words.to_pylist()
    return [words[start:end] for start, end in zip(offsets[:-1], offsets[1:])]


def _search(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Leaks of one block of items."""
    known = items.filter("text IS NOT NULL").toPandas()  # at most BLOCK_ITEMS rows
    wanted = item_words(pa.array(known["text"], pa.string()))
    ids = known["item_id"].to_numpy()[[bool(words) for words in wanted]]
    wanted = [words for words in wanted if words]
    found = "doc_id long, item_id long, cosine double, common double, first_word long"
    if not wanted:
        return docs.sparkSession.createDataFrame([], found)
    vocabulary = pa.array(sorted({word for words in wanted for word in words}), pa.large_string())
    total, held = document_frequencies(docs, vocabulary)
    weight = np.log((total + 1) / (held + 1)) + 0.01
    basis = latent_space(items.filter("text IS NOT NULL"), vocabulary, weight,
                         min(DIMENSIONS, len(vocabulary), len(wanted)))
    places = (basis * weight[:, None]).astype(np.float32)
    at = [pc.index_in(pa.array(words, pa.large_string()), vocabulary).to_numpy() for words in wanted]
    targets = np.stack([places[row].sum(axis=0) for row in at])
    targets /= np.linalg.norm(targets, axis=1, keepdims=True) + 1e-9
    # All other words are taken to tell as much as the median item word.
    places = np.vstack([places, np.zeros((1, places.shape[1]), np.float32)])
    inside, outside = np.append(weight**2, 0), np.append(np.zeros(len(weight)), np.median(weight)**2)

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, max_bytes=400_000):
            words, offsets = flat_words(batch.column("text"))
            sizes = np.diff(offsets)
            steps = -(-sizes // STEP)
            if not steps.sum():
                continue
            owner = np.repeat(np.arange(len(sizes)), steps)
            first = offsets[owner] + STEP * (np.arange(len(owner)) - np.repeat(np.cumsum(steps) - steps, steps))
            at = pc.fill_null(pc.index_in(words, vocabulary), -1).to_numpy().astype(np.int64)
            known_mass, other_mass = (np.concatenate([[0], np.cumsum(mass[at])]) for mass in (inside, outside))
            best: dict[tuple[int, int], tuple[float, int]] = {}
            for length in PASSAGE_WORDS:
                last = np.minimum(first + length, offsets[owner + 1])
                known_part, other_part = (mass[last] - mass[first] for mass in (known_mass, other_mass))
                # Item words are all that a cosine can come from.
                able = np.flatnonzero((known_part > 0) & (known_part >= MIN_COSINE**2 * (known_part + other_part)))
                for some in np.array_split(able, len(able) // 5_000 + 1):
                    if not len(some):
                        continue
                    sizes_ = last[some] - first[some]
                    begins = np.cumsum(sizes_) - sizes_
                    spots = np.arange(sizes_.sum()) + np.repeat(first[some] - begins, sizes_)
                    cosine = np.add.reduceat(places[at[spots]], begins, axis=0) @ targets.T
                    cosine /= np.sqrt(known_part[some] + other_part[some])[:, None]
                    for row, item in zip(*np.nonzero(cosine >= MIN_COSINE)):
                        key = int(some[row]), int(item)
                        best[key] = max(best.get(key, (0.0, 0)), (float(cosine[row, item]), length))
            texts: dict[int, list[str]] = {}
            leaks: dict[tuple[int, int], tuple[float, float, int]] = {}
            for (place, item), (cosine, length) in best.items():
                doc, wanted_words = int(owner[place]), wanted[item]
                if doc not in texts:
                    texts[doc] = words[offsets[doc]:offsets[doc + 1]].to_pylist()
                start, size = int(first[place] - offsets[doc]), len(wanted_words)
                near = texts[doc][max(0, start - size // 2):start + length + size // 2]
                there = set(near)
                if sum(word in there for word in wanted_words) < MIN_PARAPHRASE * size:
                    continue
                share = common_subsequence(wanted_words, near) / size
                answer = wanted_words[-ANSWER_WORDS:]
                if share >= MIN_COMMON or share >= MIN_PARAPHRASE and any(
                        near[k:k + len(answer)] == answer for k in range(len(near) - len(answer) + 1)):
                    leaks[doc, item] = max(leaks.get((doc, item), (0.0, 0.0, 0)), (share, cosine, start))
            doc_ids = batch.column("doc_id").to_pylist()
            yield pa.RecordBatch.from_arrays([
                pa.array([doc_ids[doc] for doc, _ in leaks], pa.int64()),
                pa.array([int(ids[item]) for _, item in leaks], pa.int64()),
                pa.array([cosine for _, cosine, _ in leaks.values()], pa.float64()),
                pa.array([share for share, _, _ in leaks.values()], pa.float64()),
                pa.array([first for _, _, first in leaks.values()], pa.int64())],
                ["doc_id", "item_id", "cosine", "common", "first_word"])

    return docs.mapInArrow(rows, found)


def leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row for each document and item found in it: doc_id, item_id, cosine,
    share of the item's words found in order, and about where (first_word)."""
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    items = items.select(F.col("item_id").cast("long"), "text").distinct()
    blocks = -(-items.count() // (BLOCK_ITEMS // 2)) or 1  # half full, as hashing is uneven
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = [_search(docs, items.filter(block == number)) for number in range(blocks)]
    rows = found[0]
    for more in found[1:]:
        rows = rows.union(more)
    return rows.groupBy("doc_id", "item_id").agg(
        F.max("cosine").alias("cosine"), F.max("common").alias("common"), F.min("first_word").alias("first_word"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents in which no item was found, with all their columns.

    A document without an id is known by a hash of its text."""
    key = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))
    found = leaks(docs.select(key.alias("doc_id"), "text"), items).select(F.col("doc_id").alias("leaking")).distinct()
    return docs.join(found, key == F.col("leaking"), "left_anti")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
