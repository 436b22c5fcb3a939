"""Language-model scores from a hashed maximum-entropy model.

A word's probability is that of its class given the words before it, times
that of the word within its class.  The class is reached by decisions that halve
the classes again and again, each a maximum-entropy model over hashed features:
the previous word, the one before it (skip) and both together, each by whole
words and, as a back-off for rare ones, by the words' endings.
Within a class words keep their relative frequency in all training texts, with
one place for unseen words, as in the unigram base score.

Word counts cover every training text and are joined to the scored words:
those of the most frequent words inside the tasks, all others by a shuffle.
Classes and feature weights are fitted on all of them too: every task goes over
its texts in small gradient steps for one half of the decisions, and the tasks'
weights are averaged.  So weights are shipped once, however many texts there are.

NULL and empty texts consist of the closing token alone.  Without training
texts every word is unseen.  Repeated rows are scored one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela.llm.near_duplicates import word_hashes
from sentinela.llm.support import flat_words, in_fold, saved, table, text_slices

FREQUENT_WORDS = 65_536
CLASSES, UNITS, PAIRS = 64, 4096, 8192
DECISIONS = 6  # each halves the classes
HALF = CLASSES // 2  # decisions whose weights a task holds, to need half the memory
#: Tokens in a gradient step, which also keeps working arrays small, and the first step's length.
STEP, RATE = 2048, 0.15
#: Bits that tell words of one unit apart, and bits of a whole-word feature's weight row.
WORD_BITS, ROW_BITS = 14, 15
CODES = UNITS << WORD_BITS
ENDING_ROWS = 2 * UNITS + PAIRS
SUM_BLOCKS = 128  # parts in which the tasks' weights are averaged, each a small row
#: Text that a task takes apart at a time: codes and contexts of its words need many times its size.
SLICE_BYTES = 500_000
#: The closing token; no word is empty.
END = ""


@dataclass
class ClassModel:
    class_of: np.ndarray  # of each unit
    weights: np.ndarray  # of each feature and decision
    bias: np.ndarray  # of each decision


def word_units(words: pa.Array) -> np.ndarray:
    """Hash each word by its last three bytes, which tell its kind and language."""
    if not len(words):
        return np.empty(0, np.int64)
    _, offsets, data = words.buffers()
    offsets = np.frombuffer(offsets, np.int64)[words.offset:words.offset + len(words) + 1]
    data = np.frombuffer(data or b"\0", np.uint8)
    sizes, code = np.diff(offsets), np.zeros(len(words), np.uint32)
    for back in (1, 2, 3):
        letters = data[np.clip(offsets[1:] - back, 0, len(data) - 1)]
        code = code * np.uint32(257) + np.where(sizes >= back, letters + 1, 0).astype(np.uint32)
    return (code * np.uint32(0x9E3779B1) >> np.uint32(20)).astype(np.int64)


def word_codes(words: pa.Array) -> np.ndarray:
    """Each word's unit and, in the lower bits, a hash of all its letters."""
    coded = words.dictionary_encode()
    kinds = word_units(coded.dictionary) << WORD_BITS
    kinds |= (word_hashes(coded.dictionary) >> np.uint64(64 - WORD_BITS)).astype(np.int64)
    return kinds[coded.indices.to_numpy()]


END_CODE = int(word_units(pa.array([END, "a"], pa.large_string()))[0]) << WORD_BITS


def _sequence(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words, the texts' word offsets, and codes of each token (closing ones too) and the two before it."""
    words, offsets = flat_words(texts)
    codes = np.insert(word_codes(words), offsets[1:], END_CODE)
    previous = np.concatenate([[END_CODE], codes[:-1]])
    skipped = np.concatenate([[END_CODE], previous[:-1]])
    skipped[previous == END_CODE] = END_CODE
    return words, offsets, codes, previous, skipped


def context_features(previous: np.ndarray, skipped: np.ndarray) -> np.ndarray:
    """The weight rows that are active after two words, given by their codes."""
    whole = [(code.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - ROW_BITS)).astype(np.int64)
             for code in (previous, skipped, previous * CODES + skipped)]
    previous, skipped = previous >> WORD_BITS, skipped >> WORD_BITS
    endings = previous, UNITS + skipped, 2 * UNITS + (previous * 31 + skipped * 17) % PAIRS
    return np.stack([*endings, *[ENDING_ROWS + (place << ROW_BITS) + row for place, row in enumerate(whole)]])


def count_words(docs: DataFrame) -> DataFrame:
    """Columns word and n over all texts, the closing token included."""
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, max_bytes=2_000_000):
            counts = flat_words(batch.column("text"))[0].value_counts()
            yield pa.RecordBatch.from_arrays([
                pa.concat_arrays([counts.field(0), pa.array([END], pa.large_string())]).cast(pa.string()),
                pa.concat_arrays([counts.field(1), pa.array([batch.num_rows], pa.int64())])], ["word", "n"])

    return docs.select("text").mapInArrow(rows, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _unit_counts(counts: DataFrame) -> np.ndarray:
    """How often each unit occurs, from the counts of words."""
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = word_units(batch.column("word").cast(pa.large_string()))
            yield pa.RecordBatch.from_arrays([pa.array(units), batch.column("n")], ["unit", "n"])

    found = counts.mapInArrow(rows, "unit long, n long").groupBy("unit").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(UNITS)
    total[found["unit"].to_numpy(int)] = found["n"].to_numpy(float)
    return total


def _one_part_per_core(texts: DataFrame) -> DataFrame:
    return texts.select("text").coalesce(texts.sparkSession.sparkContext.defaultParallelism)


def _word_classes(texts: DataFrame, total: np.ndarray) -> np.ndarray:
    """Group units that follow the same units: all of them are halved again and
    again where they differ most, so that classes with close numbers are alike."""
    directions = np.random.default_rng(7).normal(size=(UNITS, 32)) / np.sqrt(np.maximum(total, 1))[:, None]

    def projected(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        points = np.zeros((UNITS, 32))
        for batch in text_slices(batches, max_bytes=2 * SLICE_BYTES):
            _, _, codes, previous, _ = _sequence(batch.column("text"))
            pairs, n = np.unique((codes >> WORD_BITS) * UNITS + (previous >> WORD_BITS), return_counts=True)
            for k, direction in enumerate(directions.T):
                points[:, k] += np.bincount(pairs // UNITS, n * direction[pairs % UNITS], UNITS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(UNITS)), pa.array(list(points))], ["unit", "point"])

    parts = _one_part_per_core(texts).mapInArrow(projected, "unit long, point array<double>")
    sums = parts.groupBy("unit").agg(*[F.sum(F.col("point")[k]) for k in range(32)]).toPandas().to_numpy(float)
    points = np.zeros((UNITS, 32))
    points[sums[:, 0].astype(int)] = sums[:, 1:]
    points /= np.linalg.norm(points, axis=1, keepdims=True) + 1e-9
    class_of = np.zeros(UNITS, np.int64)
    for _ in range(DECISIONS):
        upper = np.zeros(UNITS, np.int64)
        for half in range(class_of.max() + 1):
            members = np.flatnonzero(class_of == half)
            if not len(members):
                continue
            spread = (points[members] - np.average(points[members], axis=0, weights=total[members] + 1e-9))
            main = np.linalg.eigh(spread.T @ (spread * total[members, None]))[1][:, -1]
            order = members[np.argsort(spread @ main, kind="stable")]
            reached = np.cumsum(total[order]) - total[order] / 2
            upper[order[reached > total[order].sum() / 2]] = 1
        class_of = 2 * class_of + upper
    return class_of


def _decisions(classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The decisions that lead to each class, and whether its upper half is taken."""
    level = np.arange(DECISIONS)[:, None]
    return (1 << level) + (classes >> DECISIONS - level), classes >> DECISIONS - 1 - level & 1


def _active(features: np.ndarray, decisions: np.ndarray, width: int = CLASSES) -> np.ndarray:
    """Places of the weights that each decision adds up, with ``width`` decisions a feature."""
    return features[:, None] * width + decisions


def class_log_probabilities(model: ClassModel, previous: np.ndarray, skipped: np.ndarray,
                            classes: np.ndarray) -> np.ndarray:
    """Log-probability of each token's class after the two tokens before it."""
    found = np.empty(len(classes))
    for start in range(0, len(classes), STEP):
        step = slice(start, start + STEP)
        decisions, upper = _decisions(classes[step])
        places = _active(context_features(previous[step], skipped[step]), decisions)
        odds = model.weights.reshape(-1)[places].sum(axis=0, dtype=np.float32) + model.bias[decisions]
        found[step] = -np.logaddexp(0, np.where(upper, -odds, odds)).sum(axis=0)
    return found


def fit(training: DataFrame, counts: DataFrame | None = None) -> ClassModel:
    """Learn classes and weights from the column text; ``counts`` are its words, if counted before."""
    total = _unit_counts(count_words(training) if counts is None else counts)
    class_of = _word_classes(training, total)
    decisions, upper = _decisions(class_of)
    taken, passed = (np.bincount(decisions.ravel(), (total * side).ravel(), CLASSES) + 0.5 for side in (upper, 1 - upper))
    bias = np.log(taken / passed).astype(np.float32)
    rows = ENDING_ROWS + (3 << ROW_BITS)

    def learner(levels: slice) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        """For one half of the decisions, as no decision depends on another's weights."""
        first = 0 if levels.start is None else SUM_BLOCKS // 2

        def learned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Gradient steps over the task's texts, shorter for weights that moved much before."""
            weights, moved = np.zeros((2, rows * HALF), np.float32)
            for batch in text_slices(batches, max_bytes=SLICE_BYTES):
                _, _, codes, previous, skipped = _sequence(batch.column("text"))
                classes = class_of[codes >> WORD_BITS]
                for start in range(0, len(codes), STEP):
                    step = slice(start, start + STEP)
                    decisions, upper = (part[levels] for part in _decisions(classes[step]))
                    places = _active(context_features(previous[step], skipped[step]), decisions % HALF, HALF)
                    odds = weights[places].sum(axis=0) + bias[decisions]
                    missed = (upper - 1 / (1 + np.exp(-odds))).astype(np.float32)
                    missed, places = np.broadcast_to(missed, places.shape).ravel(), places.ravel()
                    np.add.at(moved, places, missed * missed)
                    np.add.at(weights, places, RATE * missed / np.sqrt(moved[places] + 1e-6))
            blocks = zip(np.array_split(weights, SUM_BLOCKS // 2), np.array_split(moved, SUM_BLOCKS // 2))
            for block, part in enumerate(blocks, first):
                part = np.stack([part[0], np.sqrt(part[1])], axis=1).astype(np.float16)
                yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([part.tobytes()])], ["block", "part"])

        return learned

    def averaged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The tasks' mean of each weight; those that learned more about it count more."""
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, part in zip(batch.column("block").to_pylist(), batch.column("part")):
                weights, moved = np.frombuffer(part.as_buffer(), np.float16).reshape(-1, 2).T.astype(np.float32)
                sums[block] = sums.get(block, 0) + np.stack([weights * moved ** 2, moved ** 2])
        means = [(part[0] / np.maximum(part[1], 1e-9)).astype(np.float16).tobytes() for part in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(means, pa.binary())], ["block", "part"])

    schema = "block int, part binary"
    texts = _one_part_per_core(training)
    # The last level has as many decisions as all before it.
    upper_levels, last_level = (texts.mapInArrow(learner(levels), schema) for levels in (
        slice(None, DECISIONS - 1), slice(DECISIONS - 1, None)))
    parts = upper_levels.union(last_level).repartition(SUM_BLOCKS // 8, "block").mapInArrow(averaged, schema)
    found = {row["block"]: row["part"] for row in parts.collect()}
    weights = np.frombuffer(b"".join(found[block] for block in sorted(found)), np.float16)
    halves = (weights if found else np.zeros(rows * CLASSES, np.float16)).reshape(2, rows, HALF)
    return ClassModel(class_of, np.concatenate(halves, axis=1), bias)


def score(docs: DataFrame, counts: DataFrame, model: ClassModel) -> DataFrame:
    """Columns doc_id, n_tokens, n_known, train_tokens, base_score and score."""
    def classes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = model.class_of[word_units(batch.column("word").cast(pa.large_string()))]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), batch.column("n")], ["class", "n"])

    sizes = counts.mapInArrow(classes, "class int, n long").groupBy("class").agg(
        F.sum("n").alias("n"), F.count("*").alias("words")).toPandas()
    room = np.full(CLASSES, 0.5)  # N + 0.5 (V + 1) of each class
    room[sizes["class"]] += sizes["n"] + 0.5 * sizes["words"]
    train_tokens, vocabulary = int(sizes["n"].sum()), int(sizes["words"].sum())

    frequent = counts.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toPandas()
    known = pa.array(frequent["word"], pa.large_string())
    weight = np.append(np.log10(frequent["n"].to_numpy(dtype=float) + 0.5), 0.0)
    end_weight = np.log10(frequent.loc[frequent["word"] == END, "n"].sum() + 0.5)
    end_known = int((frequent["word"] == END).any())

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 36
        for batch in text_slices(batches, max_bytes=SLICE_BYTES):
            words, offsets, codes, previous, skipped = _sequence(batch.column("text"))
            at = pc.fill_null(pc.index_in(words, known), len(known)).to_numpy()
            rare = at == len(known)
            before = lambda values: np.concatenate([[0], np.cumsum(values)])
            per_text = lambda values: np.diff(before(values)[offsets])
            found = model.class_of[codes >> WORD_BITS]
            chance = class_log_probabilities(model, previous, skipped, found) / np.log(10)
            model_part = np.diff(before(chance - np.log10(room)[found])[offsets + np.arange(len(offsets))])
            rare_words = pa.ListArray.from_arrays(
                pa.array(before(rare)[offsets], pa.int32()), words.filter(pa.array(rare)).cast(pa.string()))
            yield pa.RecordBatch.from_arrays([
                pa.array(np.arange(row, row + batch.num_rows)), batch.column("doc_id"), pa.array(np.diff(offsets) + 1),
                pa.array(per_text(~rare).astype(np.int64) + end_known), pa.array(per_text(weight[at]) + end_weight),
                pa.array(model_part), rare_words],
                ["row", "doc_id", "n_tokens", "n_known", "counted", "modelled", "rare"])
            row += batch.num_rows

    scored = saved(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        rows, "row long, doc_id long, n_tokens long, n_known long, counted double, modelled double, rare array<string>"))
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts, "word", "left").groupBy("row").agg(
        F.count("n").alias("known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("more"))
    counted = F.col("counted") + F.coalesce("more", F.lit(0.0))
    base_room = float(np.log10(train_tokens + 0.5 * (vocabulary + 1)))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (counted - F.col("n_tokens") * base_room).alias("base_score"), (counted + F.col("modelled")).alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document; one in five is held out from training."""
    docs, held_out = table(spark, data_dir, "documents").select("doc_id", "text"), in_fold("doc_id", 5, 1)
    training = docs.filter(~held_out)
    counts = saved(count_words(training))
    rows = score(docs, counts, fit(training, counts))
    return rows.select("doc_id", held_out.alias("held_out"), *rows.columns[1:])
