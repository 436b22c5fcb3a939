"""Language identification for documents that may mix languages.

Each language has a likelihood of byte trigrams.  A document is a mixture:
expectation-maximisation estimates its proportions from the likelihoods of its
words, and the set of languages is the one whose likelihood, less a penalty
for each language, is best.  The prediction is the largest share of that set.

The trigram model is fitted on at most ``MAX_TRAINING_DOCUMENTS`` labelled
documents, of which each language has an equal share if it has that many.  Texts that are NULL or have no letter are ``und`` with score 0, as
is every text when no labelled document exists.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela.llm.support import in_fold, table, text_slices

MAX_TRAINING_DOCUMENTS = 20_000
BUCKETS = 1 << 16
ITERATIONS = 8
UNKNOWN = "und"


def _chosen(share: float) -> Column:
    """True for a share (below 1) of the rows, by a hash of the id."""
    return F.xxhash64("doc_id") < F.lit(int(share * 2**64) - 2**63)


def bounded_sample(rows: DataFrame, limit: int) -> DataFrame:
    """About ``limit`` rows at most, chosen by a hash of the id."""
    share = limit / max(1, rows.count())
    return rows if share >= 1 else rows.filter(_chosen(share))


def sample_of_each(rows: DataFrame, kind: str, limit: int) -> DataFrame:
    """About ``limit`` rows at most; no value of ``kind`` gets more than an equal part, and rare ones stay whole."""
    sizes = {row[kind]: row["count"] for row in rows.groupBy(kind).count().collect()}
    shares = {value: limit / len(sizes) / size for value, size in sizes.items()}
    dropped = [(F.col(kind) == value) & ~_chosen(share) for value, share in shares.items() if share < 1]
    return rows.filter(~reduce(or_, dropped)) if dropped else rows


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trigram buckets of all texts in a row, where each word begins, and the text each word is in."""
    # Trimming copies; lower-casing a slice needs that.
    texts = pc.utf8_lower(pc.ascii_trim_whitespace(pc.fill_null(texts.cast(pa.large_string()), "")))
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    letters = np.frombuffer("".join(f" {text}" for text in texts.to_pylist()).encode() + b"  ", np.uint8)
    codes = letters.astype(np.uint32)
    codes = (codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]) * np.uint32(0x9E3779B1) >> np.uint32(16)
    space = (letters == 32) | ((letters >= 9) & (letters <= 13))
    words = np.flatnonzero(space[:-2] & ~space[1:-1])
    begins = np.concatenate([[0], np.cumsum(sizes + 1)])
    return codes, words, np.searchsorted(begins, words, "right") - 1


def trigram_counts(labelled: DataFrame) -> DataFrame:
    """Columns lang, bucket and n over all texts."""
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}
        for batch in text_slices(batches):
            for lang in pc.unique(batch.column("lang")).to_pylist():
                texts = batch.filter(pc.equal(batch.column("lang"), lang)).column("text")
                found[lang] = found.get(lang, 0) + np.bincount(_trigrams(texts)[0], minlength=BUCKETS)
        for lang, counts in found.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used, pa.int32()),
                                              pa.array(counts[used], pa.int64())], ["lang", "bucket", "n"])

    counted = labelled.select("lang", "text").mapInArrow(rows, "lang string, bucket int, n long")
    return counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


def fit(labelled: DataFrame, limit: int = MAX_TRAINING_DOCUMENTS) -> tuple[list[str], np.ndarray]:
    """Languages and the log-likelihood of each trigram bucket in each of them."""
    labelled = sample_of_each(labelled.filter("lang IS NOT NULL AND text IS NOT NULL"), "lang", limit)
    counts = trigram_counts(labelled).toPandas()  # at most BUCKETS rows for each language
    languages = sorted(counts["lang"].unique())
    seen = np.full((BUCKETS, len(languages)), 0.5)
    seen[counts["bucket"], np.searchsorted(languages, counts["lang"])] += counts["n"]
    return languages, np.log(seen / seen.sum(axis=0)).astype(np.float32)


def mixtures(texts: pa.Array, likelihood: np.ndarray) -> np.ndarray:
    """Each text's language proportions; languages outside its set have 0."""
    codes, words, owner = _trigrams(texts)
    shares = np.zeros((len(texts), likelihood.shape[1]))
    if not len(words):
        return shares
    fit_ = np.add.reduceat(likelihood[codes], words, axis=0)
    # Overlapping trigrams tell the same thing twice, so half their evidence counts.
    fit_ = np.exp(0.5 * (fit_ - fit_.max(axis=1, keepdims=True))) + 1e-6
    docs, starts = np.unique(owner, return_index=True)
    counts = np.diff(np.append(starts, len(owner)))
    mean = lambda values: np.add.reduceat(values, starts, axis=0) / counts.reshape(-1, *[1] * (values.ndim - 1))
    found = np.full((len(docs), fit_.shape[1]), 1 / fit_.shape[1])

    def maximised(found: np.ndarray) -> np.ndarray:
        for _ in range(ITERATIONS):
            weights = fit_ * np.repeat(found, counts, axis=0)
            found = mean(weights / np.maximum(weights.sum(axis=1, keepdims=True), 1e-30))
        return found

    found = maximised(found)
    order = np.argsort(-found, axis=1, kind="stable")
    rank = np.argsort(order, axis=1)
    best, chosen = np.full(len(docs), -np.inf), found
    for size in range(1, fit_.shape[1] + 1):
        kept = np.where(rank < size, found, 0)
        kept /= kept.sum(axis=1, keepdims=True)
        score = mean(np.log((fit_ * np.repeat(kept, counts, axis=0)).sum(axis=1) + 1e-30)) * counts \
            - size * np.log(counts + 1)
        chosen = np.where((score > best)[:, None], kept, chosen)
        best = np.maximum(best, score)
    shares[docs] = maximised(chosen)
    return shares


def predict(texts: pa.Array, languages: list[str], likelihood: np.ndarray) -> tuple[list[str], np.ndarray]:
    """Main language of each text and its share."""
    names, share = [UNKNOWN] * len(texts), np.zeros(len(texts))
    if languages:
        found = mixtures(texts, likelihood)
        letters = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
        share = np.where(letters, np.minimum(found.max(axis=1), 1), 0)
        names = [languages[best] if s > 0 else UNKNOWN for best, s in zip(found.argmax(axis=1), share)]
    return names, share


def identify(docs: DataFrame, languages: list[str], likelihood: np.ndarray) -> DataFrame:
    """Columns doc_id, lang and share."""
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, max_bytes=1_000_000):
            names, share = predict(batch.column("text"), languages, likelihood)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(share)], ["doc_id", "lang", "share"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        rows, "doc_id long, lang string, share double")


def keep_known_languages(docs: DataFrame, min_share: float = 0.5) -> DataFrame:
    """The documents of which one language makes up at least ``min_share``, with all columns.

    Without any labelled document no language is known, and all documents stay."""
    model = fit(docs.select("doc_id", "text", "lang"))
    if not model[0]:
        return docs

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, max_bytes=1_000_000):
            yield batch.filter(pa.array(predict(batch.column("text"), *model)[1] >= min_share))

    return docs.mapInArrow(rows, docs.schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; one in three is held out from training."""
    docs, held_out = table(spark, data_dir, "documents"), in_fold("doc_id", 3, 1)
    model = fit(docs.filter(~held_out).select("doc_id", "text", "lang"))
    return identify(docs, *model).select(
        "doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"), F.col("share").alias("score"))
