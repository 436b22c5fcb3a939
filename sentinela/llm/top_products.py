"""The k vectors with the largest inner product with each query, exactly.

Vectors are sorted by length and cut into buckets, so that a bucket holds
vectors of about one length.  Queries come in blocks.  A block first meets the
bucket of the longest vectors; what it finds there is a floor that later results
have to reach.  Block and bucket are then joined only if the bucket's longest
vector can reach the lowest floor.

Within a bucket, floor / (length of the query x greatest length) is the cosine a
vector needs.  If it is high, few vectors lie close enough to the query in its
largest coordinates, and only those are multiplied.  If it is low, coordinates
tell little, and the bucket is cut at the length that the query needs.

Defined cases: vectors that are NULL or hold NULL or non-finite components, and
those without an id, take no part; of rows that share an id, the smallest vector
counts; shorter vectors count as filled up with zeros; a product beyond 64 bits
counts as the nearest 64-bit number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentinela.llm.support import saved, table

#: Most rows and most numbers in a bucket of vectors and in a block of queries.
BUCKET_ROWS, BUCKET_VALUES = 4096, 1 << 18
BLOCK_ROWS, BLOCK_VALUES = 1024, 1 << 16
#: From this cosine on, coordinates are looked at instead of lengths.
_HIGH_COSINE = 0.8
_COORDINATES = 3
_SLACK = 1e-9
_PACK = "ids binary, type string, width long, vectors binary, longest double"
_LOWEST = np.iinfo(np.int64).min


def fixed_point(vector: str, scale: int) -> Column:
    """Components as floor(scale * x); NULL if any is NULL or not finite."""
    value = lambda x: x.cast("double")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(value(x)) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(value(x) * scale)))


def _matrix(lists: pa.Array) -> np.ndarray:
    sizes = lists.value_lengths().to_numpy()
    out = np.zeros((len(lists), int(sizes.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def _packed(rows: int, values: int):
    """Packs runs of consecutive vectors into one row each."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            width = max(1, int(batch.column("vector").value_lengths().to_numpy().max(initial=0)))
            step = min(rows, max(1, values // width))
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                vectors = _matrix(part.column("vector"))
                # The smallest signed type that holds all components.
                kind = np.min_scalar_type(min(vectors.min(initial=-1), -1 - vectors.max(initial=0)))
                yield pa.RecordBatch.from_pydict({
                    "ids": [part.column("vec_id").to_numpy().tobytes()], "type": [kind.str],
                    "width": [vectors.shape[1]], "vectors": [vectors.astype(kind).tobytes()],
                    "longest": [float(_lengths(vectors).max())]})
    return pack


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(vectors.astype(np.float64)).sum(axis=1))


def _unpacked(row: dict, prefix: str) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(row[f"{prefix}ids"], np.int64)
    flat = np.frombuffer(row[f"{prefix}vectors"], row[f"{prefix}type"])
    return ids, flat.astype(np.int64).reshape(len(ids), row[f"{prefix}width"])


def _products(left: np.ndarray, right: np.ndarray, bound: float) -> np.ndarray:
    """Exact inner products: no sum on the way exceeds ``bound``, which decides
    what numbers can hold them."""
    for kind, exact in ((np.float32, 1 << 24), (np.float64, 1 << 53)):
        if bound < exact:
            return (left.astype(kind) @ right.astype(kind).T).astype(np.int64)
    whole = left.astype(object) @ right.astype(object).T
    return np.clip(whole, _LOWEST + 1, np.iinfo(np.int64).max).astype(np.int64)


class Block:
    """A block of queries with the best k vectors found for each so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, floors: np.ndarray):
        self.ids, self.vectors, self.k, self.floors = ids, vectors, k, floors.copy()
        self.lengths = _lengths(vectors)
        unit = vectors / np.maximum(self.lengths, 1)[:, None]
        self.focus = np.argsort(-np.abs(unit), axis=1)[:, :_COORDINATES]
        self.focused = np.take_along_axis(unit, self.focus, axis=1)
        self.best = np.empty((3, 0), np.int64)  # query's row, score, vector's id

    def needed_lengths(self) -> np.ndarray:
        """The length below which no vector reaches a query's floor."""
        reach = np.divide(self.floors, self.lengths, out=np.full(len(self.ids), -np.inf), where=self.lengths > 0)
        return reach * (1 - _SLACK)

    def search(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        width = min(vectors.shape[1], self.vectors.shape[1])
        lengths = _lengths(vectors)
        order = np.argsort(-lengths, kind="stable")
        ids, vectors, lengths = ids[order], vectors[order], lengths[order]
        needed = self.needed_lengths()
        cosine = needed / max(lengths[0], 1e-300)
        bound = max(self.lengths.max(), 1) * max(lengths[0], 1)
        for row in np.flatnonzero((cosine >= _HIGH_COSINE) & (cosine <= 1)):
            near = self._close_in_coordinates(row, vectors, lengths, cosine[row])
            self._offer(np.array([row]), ids[near], _products(
                self.vectors[row:row + 1, :width], vectors[near, :width], bound))
        rows = np.flatnonzero(cosine < _HIGH_COSINE)
        if len(rows):
            long = np.searchsorted(-lengths, -needed[rows].min(), side="right")
            self._offer(rows, ids[:long], _products(self.vectors[rows, :width], vectors[:long, :width], bound))

    def _close_in_coordinates(self, row: int, vectors: np.ndarray, lengths: np.ndarray, cosine: float) -> np.ndarray:
        """Vectors within the cosine's angle of the query, judged by the angles
        of both with the query's largest coordinates."""
        here = self.focus[row][self.focus[row] < vectors.shape[1]]
        angle = np.arccos(np.clip(self.focused[row][:len(here)], -1, 1)) if len(here) == _COORDINATES else None
        if angle is None:
            return np.arange(len(vectors))
        spread = np.arccos(cosine) + 1e-6
        low, high = np.cos(np.minimum(angle + spread, np.pi)), np.cos(np.maximum(angle - spread, 0))
        share = vectors[:, here] / np.maximum(lengths, 1)[:, None]
        return np.flatnonzero(((share >= low - _SLACK) & (share <= high + _SLACK)).all(axis=1))

    def _offer(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Keep what reaches the floors.  Where more than k vectors do, only the
        best k and, at equal scores, the smallest ids."""
        reaching = (scores >= self.floors[rows, None]) & (ids != self.ids[rows, None])
        at, column = np.nonzero(reaching)
        crowded = np.flatnonzero(reaching.sum(axis=1) > self.k)
        if len(crowded):
            # Ids first, then a stable sort by score, leaves ties in order of ids.
            by_id = np.argsort(ids, kind="stable")
            ranked = np.where(reaching[crowded], scores[crowded], _LOWEST)[:, by_id]
            worst = np.partition(ranked, -self.k, axis=1)[:, -self.k, None]
            above = ranked > worst
            ties = ranked == worst
            kept = above | ties & (np.cumsum(ties, axis=1) <= self.k - above.sum(axis=1, keepdims=True))
            more, place = np.nonzero(kept)
            calm = ~np.isin(at, crowded)
            at = np.concatenate([at[calm], crowded[more]])
            column = np.concatenate([column[calm], by_id[place]])
        if not len(at):
            return
        found = np.concatenate([self.best, [rows[at], scores[at, column], ids[column]]], axis=1)
        found = found[:, np.lexsort((found[2], -found[1], found[0]))]
        starts = np.searchsorted(found[0], np.arange(len(self.ids) + 1))
        rank = np.arange(found.shape[1]) - starts[found[0]]
        self.best = found[:, rank < self.k]
        full = found[:, rank == self.k - 1]
        self.floors[full[0]] = np.maximum(self.floors[full[0]], full[1])


def _block(row: dict, k: int) -> Block:
    ids, vectors = _unpacked(row, "q_")
    floors = np.frombuffer(row["q_floors"], np.int64) if "q_floors" in row else np.full(len(ids), _LOWEST)
    return Block(ids, vectors, k, floors)


def _find_floors(k: int):
    """Each query's kth score among the longest vectors, and with it the length
    that a bucket needs to matter to any query of the block."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = _block(row, k)
                block.search(*_unpacked(row, ""))
                kept = {name: [value] for name, value in row.items() if name.startswith("q_")}
                yield pa.RecordBatch.from_pydict(kept | {
                    "q_floors": [block.floors.tobytes()], "q_needed": [float(block.needed_lengths().min())]})
    return find


def _search(k: int):
    """Meets block after block with all buckets of the partition."""
    def results(block: Block) -> pa.RecordBatch:
        row, score, vec_id = block.best
        return pa.RecordBatch.from_arrays([pa.array(block.ids[row]), pa.array(vec_id), pa.array(score)],
                                          ["query_id", "vec_id", "score"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = block = None
        for batch in batches:
            for row in batch.to_pylist():
                if row["q_ids"] != key:
                    if block:
                        yield results(block)
                    key, block = row["q_ids"], _block(row, k)
                block.search(*_unpacked(row, ""))
        if block:
            yield results(block)
    return search


def top_products(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """For every row of ``vectors`` (vec_id, vector: array of long) that
    ``is_query`` marks, the k other rows with the largest inner products: columns
    query_id, rank (from 1), vec_id and score; equal scores by vec_id."""
    whole = saved(vectors.where("vec_id IS NOT NULL AND vector IS NOT NULL")
                  .groupBy("vec_id").agg(F.min("vector").alias("vector")))
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    by_length = whole.withColumn("squares", squares).repartitionByRange(F.desc("squares"), "vec_id")
    buckets = saved(by_length.sortWithinPartitions(F.desc("squares"), "vec_id").select("vec_id", "vector")
                    .mapInArrow(_packed(BUCKET_ROWS, BUCKET_VALUES), _PACK))
    queries = whole.where(is_query).mapInArrow(_packed(BLOCK_ROWS, BLOCK_VALUES), _PACK)
    blocks = queries.select(*[F.col(name).alias(f"q_{name}") for name in ("ids", "type", "width", "vectors")])
    # One bucket, of the longest vectors: its size is bounded.
    longest = buckets.orderBy(F.desc("longest"), "ids").limit(1)
    ready = saved(blocks.crossJoin(F.broadcast(longest)).mapInArrow(
        _find_floors(k), "q_ids binary, q_type string, q_width long, q_vectors binary, q_floors binary, q_needed double"))
    pairs = ready.join(buckets.hint("shuffle_replicate_nl"), F.col("longest") >= F.col("q_needed"))
    found = pairs.mapInArrow(_search(k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 embeddings most similar to every 20th one, in fixed-point numbers,
    which give the same scores on every machine."""
    vectors = table(spark, data_dir, "embeddings").select("vec_id", fixed_point("embedding", 64).alias("vector"))
    return top_products(vectors, F.col("vec_id") % 20 == 0, 20)
