"""Quality classifier: random Fourier features, ridge regression, isotonic calibration.

Statistics of each text (length, character classes, repetition) pass through
random Fourier features, which approximate a Gaussian kernel.  Each task adds
up its rows' part of the normal equations, so only matrices of a fixed size
meet.  Raw scores of the labelled rows are binned, and the share of good rows
per bin, made monotone, turns a raw score into a probability.

NULL scores like empty text.  Labels without a quality are left out, and
several labels of one id are averaged.  Without any labelled row to learn
from, every score is 0.5.  Repeated rows get equal scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumline.llm.common import stored
from plumline.llm.words import BLANK, shingle_hashes, slices, word_hashes

FEATURES, KERNEL_WIDTH, RIDGE, SEED = 256, 4.0, 1.0, 20
BINS = 1000
# Bytes counted by class: lower case, upper case, digits, stops, marks, lines, beyond ASCII.
CLASSES = [bytes(range(97, 123)), bytes(range(65, 91)), b"0123456789", b".,;:'\"()-", b"!?",
           b"#*$%&|<>@^_~+=/\\{}[]", b"\n", bytes(range(128, 256))]
N_STATISTICS = len(CLASSES) + 5


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of N_STATISTICS numbers for each text."""
    words, n = word_hashes(texts)
    shingles, n_shingles = shingle_hashes(words, n, 3)
    raw = [(t or "").encode() for t in texts.to_pylist()]
    counts = np.array([np.bincount(np.frombuffer(t, np.uint8), minlength=256) for t in raw])
    size = np.maximum(counts.sum(1), 1)
    shares = [counts[:, list(c)].sum(1) / size for c in CLASSES]

    def distinct(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        own = np.split(values, np.cumsum(sizes)[:-1])
        return np.array([len(np.unique(v)) for v in own]) / np.maximum(sizes, 1)

    ink = size - counts[:, np.flatnonzero(BLANK)].sum(1)
    return np.column_stack([*shares, np.log1p(n), np.log1p(size), ink / np.maximum(n, 1) / 10,
                            distinct(words, n), distinct(shingles, n_shingles)])


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, texts in slices(batch.column("text")):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(start, len(texts)),
                 pa.array(list(statistics(texts)), pa.list_(pa.float64()))],
                ["doc_id", "statistics"])


class KernelMap:
    """Standardises statistics and maps them to random Fourier features."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray):
        rng = np.random.default_rng(SEED)
        self.mean, self.spread = mean, np.where(spread > 1e-9, spread, 1.0)
        self.weights = rng.normal(size=(len(mean), FEATURES)) / KERNEL_WIDTH
        self.shift = rng.uniform(0, 2 * np.pi, FEATURES)

    def __call__(self, rows: pd.Series) -> np.ndarray:
        x = np.clip((np.stack(rows) - self.mean) / self.spread, -8, 8)
        waves = np.sqrt(2 / FEATURES) * np.cos(x @ self.weights + self.shift)
        return np.column_stack([waves, np.ones(len(x))])


def fit_ridge(labelled: DataFrame, kernel: KernelMap) -> np.ndarray:
    """Ridge weights from normal equations that each task sums over its rows."""
    width = FEATURES + 1

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width + 1))
        for rows in batches:
            if len(rows):
                z = kernel(rows["statistics"])
                total += z.T @ np.column_stack([z, rows["label"]])
        yield pd.DataFrame({"row": range(width), "sums": list(total)})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"row": rows["row"][:1], "sums": [np.sum(rows["sums"], axis=0)]})

    schema = "row int, sums array<double>"
    sums = labelled.mapInPandas(partial, schema).groupBy("row").applyInPandas(add, schema)
    total = np.stack(sums.toPandas().sort_values("row")["sums"])
    return np.linalg.solve(total[:, :-1] + RIDGE * np.eye(width), total[:, -1])


def monotone(good: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Shares good / n per bin, with neighbours pooled until none falls."""
    pools: list[list[float]] = []
    for g, k in zip(good, n):
        pools.append([g, k, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return np.concatenate([np.full(int(width), g / k) for g, k, width in pools])


def scored(documents: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """Score every document, learning from labels of documents that are not held out.

    ``score`` is the probability of label 1.
    """
    rows = stored(documents.select("doc_id", "text").mapInArrow(
        _statistics, documents.select("doc_id").withColumn("statistics", F.lit(None).cast(
            "array<double>")).schema), "text-statistics").withColumn("held_out", held_out)
    moments = rows.agg(*[f(F.col("statistics")[k]) for k in range(N_STATISTICS)
                         for f in (F.avg, F.stddev_pop)]).head()
    known = labels.where("quality is not null").groupBy("doc_id").agg(
        F.avg("quality").alias("label"))
    labelled = stored(rows.where(~F.col("held_out")).join(known, "doc_id").select(
        "statistics", "label"), "labelled-statistics")
    if labelled.isEmpty():
        return rows.select("doc_id", "held_out", F.lit(0.5).alias("score"))
    kernel = KernelMap(*np.array(moments, float).reshape(-1, 2).T)
    weights = fit_ridge(labelled, kernel)

    def raw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            value = kernel(part["statistics"]) @ weights if len(part) else []
            yield part.drop(columns="statistics").assign(raw=value)

    bins = labelled.mapInPandas(raw, "label double, raw double").groupBy(
        F.floor(F.least(F.greatest("raw", F.lit(-0.5)), F.lit(1.5)) * BINS).alias("bin")).agg(
        F.sum("label").alias("good"), F.count(F.lit(1)).alias("n")).toPandas().sort_values("bin")
    at = (bins["bin"].to_numpy(float) + 0.5) / BINS
    share = monotone(bins["good"].to_numpy(float), bins["n"].to_numpy(float))

    def calibrated(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in raw(batches):
            yield part.assign(score=np.interp(part["raw"].astype(float), at, share)).drop(
                columns="raw")

    out = rows.select("doc_id", "held_out", F.lit(0.0).alias("score")).schema
    return rows.select("doc_id", "held_out", "statistics").mapInPandas(calibrated, out)
