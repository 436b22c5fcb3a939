"""Near-duplicate documents by SuperMinHash.

Documents are linked when the sets of their 5-word shingles have a Jaccard
similarity of at least 0.75; a group is all that links connect.

SuperMinHash (Ertl, 2017) gives every shingle a permutation of the registers
and keeps, per register, the smallest rank plus fraction.  Ranks of one shingle
differ between registers, which lowers the variance, and a document is done as
soon as its largest register is below the next rank.  Bands of the signature
only propose pairs; each link is confirmed on the full shingle sets.

Large groups of copies are never paired out: equal sets count once, each bucket
is compared with one central member, and only documents that this leaves in
different groups are compared with each other, if a sketch of their sets shows
that they can be similar enough at all.

Defined cases: a text without words has an empty set, is linked with nothing
and stays; one of fewer than five words has its whole sequence as one shingle;
rows that share a doc_id are one document; rows without one stay on their own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela.llm.support import flat_words, saved, table, text_slices

SHINGLE_WORDS = 5
REGISTERS, BAND_ROWS = 128, 4  # misses a pair at the threshold once in 200,000
SKETCH_LONGS = 16
#: Links need 100 * intersection >= 75 * union.
NUMERATOR, DENOMINATOR = 3, 4

_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F],
                np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each non-empty word: its bytes as digits of a number."""
    if not len(words):
        return np.empty(0, np.uint64)
    _, offsets, data = words.buffers()
    offsets = np.frombuffer(offsets, np.int64)[words.offset:words.offset + len(words) + 1]
    letters = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]].astype(np.uint64) + np.uint64(1)
    starts, sizes = offsets[:-1] - offsets[0], np.diff(offsets)
    powers = np.cumprod(np.full(int(sizes.max()), _ODD[0]))
    return mix(np.add.reduceat(letters * powers[np.arange(len(letters)) - np.repeat(starts, sizes)], starts))


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words, offsets = flat_words(texts)
    hashes = np.concatenate([word_hashes(words), np.zeros(SHINGLE_WORDS, np.uint64)])
    windows = mix(sum(hashes[k:len(hashes) - SHINGLE_WORDS + k] * _ODD[k] for k in range(SHINGLE_WORDS)))
    sets = []
    for start, end in zip(offsets[:-1], offsets[1:]):
        if end - start >= SHINGLE_WORDS:
            sets.append(np.unique(windows[start:end - SHINGLE_WORDS + 1]))
        else:
            whole = np.sum(hashes[start:end] * _ODD[:end - start], dtype=np.uint64) + np.uint64(end - start)
            sets.append(mix(np.array([whole] if end > start else [], np.uint64)))
    return sets


def signatures(sets: list[np.ndarray], registers: int = REGISTERS) -> np.ndarray:
    """SuperMinHash signatures (``registers`` is a power of two).

    All documents advance together, rank by rank, and each shingle shuffles its
    registers only as far as its document needs them."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shingles = np.concatenate([*sets, np.empty(0, np.uint64)])
    found = np.full((len(sets), registers), np.inf)
    steps = np.arange(registers, dtype=np.uint64) * _ODD[1]
    order = np.tile(np.arange(registers, dtype=np.min_scalar_type(registers - 1)), (len(shingles), 1))
    rows = np.arange(len(shingles))
    for rank in range(registers):
        draw = mix(shingles + steps[rank])
        other = rank + (mix(draw + _ODD[3]) % np.uint64(registers - rank)).astype(np.int64)
        register = order[rows, other]
        order[rows, other] = order[rows, rank]
        np.minimum.at(found, (owner, register.astype(np.int64)), rank + (draw >> np.uint64(11)) * 2.0**-53)
        open_ = found.max(axis=1) > rank + 1
        left = open_[owner]
        owner, shingles, rows = owner[left], shingles[left], rows[left]
        if not len(owner):
            break
    return found


def fingerprints(docs: DataFrame) -> DataFrame:
    """Columns doc_id, n_shingles, set_id (equal for equal sets) and bands."""
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.cumprod(np.full(BAND_ROWS, _ODD[2]))
        for batch in text_slices(batches, max_bytes=1_000_000):
            sets = shingle_sets(batch.column("text"))
            found = signatures(sets).view(np.uint64).reshape(len(sets), -1, BAND_ROWS)
            keys = mix((mix(found) * weights).sum(axis=2, dtype=np.uint64) + np.arange(found.shape[1], dtype=np.uint64))
            set_ids = [int(mix(s).sum(dtype=np.uint64).astype(np.int64)) for s in sets]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(set_ids, pa.int64()),
                pa.array(list(keys.view(np.int64)), pa.list_(pa.int64()))], ["doc_id", "n_shingles", "set_id", "bands"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        rows, "doc_id long, n_shingles long, set_id long, bands array<long>")


def full_sets(docs: DataFrame) -> DataFrame:
    """Columns doc, shingles and sketch.

    The sketch has the parity of each of many hash buckets.  Where two sketches
    differ, so do the sets: a lower bound of the shingles that only one has."""
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, max_bytes=1_000_000):
            sets = shingle_sets(batch.column("text"))
            odd = [np.bincount((s % np.uint64(64 * SKETCH_LONGS)).astype(np.int64), minlength=64 * SKETCH_LONGS) & 1
                   for s in sets]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc"), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())),
                pa.array([np.packbits(bits).view(np.int64) for bits in odd], pa.list_(pa.int64()))],
                ["doc", "shingles", "sketch"])

    return docs.mapInArrow(rows, "doc long, shingles array<long>, sketch array<long>")


def connected(links: DataFrame) -> DataFrame:
    """Columns doc and root, the smallest id that a chain of links (a, b) reaches.

    Alternates the large-star and small-star steps of Kiveris et al. (2014):
    every step only takes minima over a document's neighbours."""
    edges = saved(links.select("a", "b").filter("a <> b").distinct())
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(least))
        edges = saved(small.distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("doc"), F.col("b").alias("root"))
        before = state


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    side = lambda name: sets.select(F.col("doc").alias(name), F.col("shingles").alias(f"of_{name}"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - shared
    return pairs.join(side("a"), "a").join(side("b"), "b") \
        .filter(DENOMINATOR * shared >= NUMERATOR * union).select("a", "b")


def _may_link(size: Column, sketch: Column, other_size: Column, other_sketch: Column) -> Column:
    """False only if the sketches rule a link out."""
    differ = sum((F.bit_count(F.get(sketch, F.lit(i)).bitwiseXOR(F.get(other_sketch, F.lit(i))))
                  for i in range(SKETCH_LONGS)), F.lit(0))
    return (DENOMINATOR + NUMERATOR) * differ <= (DENOMINATOR - NUMERATOR) * (size + other_size)


def groups(docs: DataFrame) -> DataFrame:
    """Columns doc_id, n_shingles and component_id, one row per document row."""
    prints = saved(fingerprints(docs))
    known = prints.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    equal = known.groupBy("set_id", "n_shingles").agg(F.min("doc_id").alias("doc"), F.first("bands").alias("bands"))
    buckets = equal.select("doc", F.explode("bands").alias("band"))
    crowded = buckets.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1")
    buckets = saved(buckets.join(crowded, "band"))
    # The document that shares its buckets with most others is the most central.
    shares = saved(buckets.groupBy("doc").agg(F.sum("n").alias("shared")))

    texts = docs.select(F.col("doc_id").cast("long").alias("doc"), "text").join(shares, "doc", "left_semi")
    sets = saved(full_sets(texts).distinct())
    centre = buckets.join(shares, "doc").groupBy("band").agg(F.max_by("doc", F.struct("shared", "doc")).alias("a"))
    pairs = buckets.join(centre, "band").filter("a <> doc").select("a", F.col("doc").alias("b")).distinct()
    links = saved(_linked(pairs, sets))

    placed = buckets.join(connected(links), "doc", "left").select(
        "band", "doc", F.coalesce("root", "doc").alias("root"))
    main = placed.join(centre, "band").filter("a = doc").select("band", F.col("root").alias("main"))
    placed = saved(placed.join(main, "band"))
    apart = placed.filter("root <> main")
    known_sets = sets.select("doc", F.size("shingles").alias("size"), "sketch")
    placed = placed.join(apart.select("band").distinct(), "band").join(known_sets, "doc")
    apart = apart.join(known_sets, "doc").select(
        "band", *[F.col(name).alias(f"{name}_b") for name in ("doc", "root", "size", "sketch")])
    crossing = placed.join(apart, "band").filter(
        (F.col("root") != F.col("root_b")) & ((F.col("root") == F.col("main")) | (F.col("doc") < F.col("doc_b")))
        & _may_link(F.col("size"), F.col("sketch"), F.col("size_b"), F.col("sketch_b")))
    more = _linked(crossing.select(F.col("doc").alias("a"), F.col("doc_b").alias("b")).distinct(), sets)

    same_set = known.join(equal.select("set_id", "n_shingles", "doc"), ["set_id", "n_shingles"]) \
        .select(F.col("doc_id").alias("a"), F.col("doc").alias("b"))
    roots = connected(links.union(more).union(same_set))
    return prints.join(roots.withColumnRenamed("doc", "doc_id"), "doc_id", "left") \
        .select("doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without further members of their groups: the smallest id
    stays, with all its columns and rows."""
    extra = groups(docs).filter("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(extra, "doc_id", "left_anti")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = groups(table(spark, data_dir, "documents"))
    return rows.withColumn("kept", F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)))
