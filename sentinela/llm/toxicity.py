"""Toxicity scores from gradient-boosted trees over dense text features.

The features are densities of abusive words, their closeness to words that
address the reader, capitals, punctuation and spellings that hide letters.
The lexicon is learned: words and word beginnings that labelled toxic texts
use far more than others.  Each half of the training texts gets features from
the lexicon of the other half, so that the trees learn how far to trust it.
Isotonic regression on texts the trees have not seen turns margins into
probabilities.

Fitted on at most ``MAX_TRAINING_DOCUMENTS`` labelled texts.  NULL and empty
texts have all features 0; if the labels lack one of the classes, every score
is the share of toxic labels, or 0 without labels.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela.llm.languages import bounded_sample
from sentinela.llm.support import flat_words, in_fold, saved, table, text_slices
from sentinela.llm.trees import fit_trees, margins

MAX_TRAINING_DOCUMENTS = 20_000
MAX_LEXICON = 5_000
TOXIC_AT = 0.3
#: Words that address the reader, in the languages of the corpus.
SECOND_PERSON = {"you", "your", "yours", "yourself", "ur", "u", "du", "dich", "dir", "dein", "deine", "ihr", "euch",
                 "tu", "te", "toi", "ton", "ta", "tes", "vous", "votre", "vos", "tú", "ti", "tus", "usted", "ustedes"}
#: Signs that stand in for letters.
_DISGUISE = str.maketrans("013457@$!", "oieastasi")
_EDGES = re.compile(r"^[\W_]+|[\W_]+$")
_BEGINNINGS = (4, 5, 6)
N_FEATURES = 10


def _plain(word: str) -> tuple[str, bool]:
    """A word without its punctuation and disguise, and whether it had one."""
    core = _EDGES.sub("", word.lower())
    if core.isalpha():
        return core, False
    plain = re.sub(r"[\W\d_]+", "", _EDGES.sub("", word.lower().translate(_DISGUISE)))
    return plain, bool(core) and bool(plain) and not core.isdigit()


def _keys(plain: str) -> list[str]:
    return [plain, *[f"{plain[:n]}*" for n in _BEGINNINGS if len(plain) > n]]


def learn_lexicon(labelled: DataFrame) -> dict[str, float]:
    """Key -> log-odds of standing in a toxic text, for the most telling keys."""
    def keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in text_slices(batches):
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                counts.update((key, toxic) for key in {k for w in set((text or "").split()) for k in _keys(_plain(w)[0])})
        yield pa.RecordBatch.from_pydict(
            {"key": [k for k, _ in counts], "toxic": [t for _, t in counts], "n": list(counts.values())},
            pa.schema([("key", pa.string()), ("toxic", pa.int32()), ("n", pa.int64())]))

    sizes = {row["toxic"]: row["count"] for row in labelled.groupBy("toxic").count().collect()}
    number = lambda label: F.sum(F.when(F.col("toxic") == label, F.col("n")).otherwise(0))
    found = labelled.select("text", F.col("toxic").cast("int")).mapInArrow(keys, "key string, toxic int, n long")
    odds = F.log((F.col("bad") + 0.1) / (sizes.get(1, 0) + 1) / ((F.col("good") + 0.1) / (sizes.get(0, 0) + 1)))
    telling = (found.groupBy("key").agg(number(1).alias("bad"), number(0).alias("good"))
               .filter("bad >= 2 AND length(key) > 2").withColumn("odds", odds).filter(F.col("odds") > math.log(8))
               .orderBy((F.col("bad") * F.col("odds")).desc(), "key").limit(MAX_LEXICON))
    return {row["key"]: row["odds"] for row in telling.collect()}


def text_features(texts: pa.Array, lexicon: dict[str, float]) -> np.ndarray:
    """One row of N_FEATURES numbers for each text."""
    words, offsets = flat_words(texts, lower=False)
    features = np.zeros((len(offsets) - 1, N_FEATURES))
    if not len(words):
        return features
    coded = words.dictionary_encode()
    kinds = np.zeros((len(coded.dictionary), 6))
    for row, word in enumerate(coded.dictionary.to_pylist()):
        plain, hidden = _plain(word)
        weight = max(lexicon.get(key, 0.0) for key in _keys(plain))
        kinds[row] = (weight > 0, weight, hidden, len(word) > 1 and word.isupper(), "!" in word, plain in SECOND_PERSON)
    each = kinds[coded.indices.to_numpy()]
    near = np.convolve(each[:, 5], np.ones(7), "same") > 0
    each = np.column_stack([each, each[:, 0] * near, each[:, 0] * each[:, 2]])
    filled = np.flatnonzero(np.diff(offsets))
    sums = np.add.reduceat(each, offsets[filled], axis=0)
    counts = np.diff(offsets)[filled, None]
    features[filled] = np.column_stack([
        sums[:, :1], sums[:, :2] / counts, sums[:, 2:6] / counts, sums[:, 6:], np.log1p(counts)])
    return features


def _with_features(rows: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    def measured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = text_features(batch.column("text"), lexicon)
            yield pa.RecordBatch.from_arrays([batch.column("part"), batch.column("label"), pa.array(list(found))],
                                             ["part", "label", "values"])

    return rows.select("part", F.col("toxic").cast("double").alias("label"), "text").mapInArrow(
        measured, "part int, label double, values array<double>")


def fit(labelled: DataFrame, limit: int = MAX_TRAINING_DOCUMENTS):
    """A function from texts to scores, learned from doc_id, text and toxic (0 or 1)."""
    labelled = saved(bounded_sample(labelled.filter("toxic IS NOT NULL"), limit)
                     .withColumn("part", F.pmod(F.hash(F.col("doc_id"), F.lit("part")), F.lit(6))).coalesce(8))
    share = labelled.agg(F.avg("toxic")).first()[0] or 0.0
    if share in (0.0, 1.0):
        return lambda texts: np.full(len(texts), share)
    halves = [labelled.filter(F.col("part") % 2 == half) for half in (0, 1)]
    rows = saved(_with_features(halves[0], learn_lexicon(halves[1])).union(
        _with_features(halves[1], learn_lexicon(halves[0]))))
    # Parts 0 and 1 calibrate, the others train.
    trees = fit_trees(rows.filter("part > 1").select("label", array_to_vector("values").alias("features")).coalesce(2))
    seen = rows.filter("part < 2").toPandas()  # a third of the bounded sample
    margin = margins(trees, np.array(seen["values"].to_list()).reshape(-1, N_FEATURES))
    curve = IsotonicRegression().fit(labelled.sparkSession.createDataFrame(
        pd.DataFrame({"label": seen["label"], "features": margin})).coalesce(1))
    at, probability = curve.boundaries.toArray(), curve.predictions.toArray()
    lexicon = learn_lexicon(labelled)

    def scored(texts: pa.Array) -> np.ndarray:
        return np.clip(np.interp(margins(trees, text_features(texts, lexicon)), at, probability), 0, 1)

    return scored


def score(docs: DataFrame, model) -> DataFrame:
    """Columns doc_id and score."""
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(model(batch.column("text")), pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, "doc_id long, score double")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; one in four is held out from training."""
    docs, held_out = table(spark, data_dir, "documents").select("doc_id", "text"), in_fold("doc_id", 4, 2)
    labels = table(spark, data_dir, "labels").filter(~held_out).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return score(docs, fit(docs.join(labels, "doc_id"))).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_AT).cast("int").alias("predicted"))
