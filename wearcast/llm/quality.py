"""Quality scores: a kernel classifier over document statistics, calibrated to probabilities.

Random Fourier features approximate a Gaussian kernel (Rahimi and Recht 2007), so a ridge
regression on them acts like a kernel machine.  Its normal equations are sums over rows:
each partition adds up its own, and Spark adds the partitions.  Isotonic regression then
turns raw scores into shares of good documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearcast.llm.words import blocks, shingle_hashes, word_hashes

STATISTICS = ["log_bytes", "log_words", "word_length", "capitals", "digits", "commas_and_stops", "other_marks",
              "lines_per_word", "repeated_neighbours", "distinct_words", "distinct_triples"]
FEATURES = 256
# Width of the kernel in standard deviations of the statistics, and the ridge penalty for each row.
WIDTH, PENALTY = 3.0, 1e-4
# Raw scores are calibrated in this many equal steps between -0.5 and 1.5.
STEPS = 2000
SEED = 11


def _distinct(hashes: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Number of distinct hashes of each text."""
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.concatenate(([True], (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])))[:len(hashes)]
    return np.bincount(owner[new], minlength=n)


def statistics(texts: list[str]) -> np.ndarray:
    """A row of STATISTICS for each text; an empty text has zeros."""
    n = len(texts)
    encoded = [t.encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b"".join(encoded), np.uint8)
    sizes = np.array([len(e) for e in encoded])
    of_byte = np.repeat(np.arange(n), sizes)
    count = lambda wanted: np.bincount(of_byte[wanted], minlength=n)
    letters_or_space = ((data | 32) >= 97) & ((data | 32) <= 122) | (data >= 128) | (data <= 32)
    digits, stops = (data >= 48) & (data <= 57), np.isin(data, np.frombuffer(b".,;:?'\"-()", np.uint8))
    words, owner = word_hashes(texts)
    n_words = np.bincount(owner, minlength=n)
    again = np.flatnonzero((words[1:] == words[:-1]) & (owner[1:] == owner[:-1]))
    triples, of_triple = shingle_hashes(words, owner, 3)
    safe_words, safe_bytes = np.maximum(n_words, 1), np.maximum(sizes, 1)
    return np.stack([
        np.log1p(sizes), np.log1p(n_words), sizes / safe_words,
        count((data >= 65) & (data <= 90)) / safe_bytes, count(digits) / safe_bytes, count(stops) / safe_words,
        count(~letters_or_space & ~digits & ~stops) / safe_words, count(data == 10) / safe_words,
        np.bincount(owner[again], minlength=n) / safe_words, _distinct(words, owner, n) / safe_words,
        _distinct(triples, of_triple, n) / np.maximum(np.bincount(of_triple, minlength=n), 1)], 1)


def with_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, stats array<double>) of each whole text; a null text counts as empty."""
    @F.pandas_udf("array<double>")
    def stats(texts: pd.Series) -> pd.Series:
        return pd.Series([row for _, block in blocks(texts.tolist()) for row in statistics(block)], dtype=object)

    return docs.select("doc_id", stats("text").alias("stats"))


@dataclass(frozen=True)
class QualityModel:
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    shares: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        """Random Fourier features of standardised statistics, and a constant."""
        random = np.random.default_rng(SEED)
        directions = random.normal(0, 1 / WIDTH, (stats.shape[1], FEATURES))
        angles = np.clip((stats - self.centre) / self.scale, -10, 10) @ directions + random.uniform(0, 2 * np.pi, FEATURES)
        return np.hstack([np.sqrt(2 / FEATURES) * np.cos(angles), np.ones((len(stats), 1))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(stats), self.steps, self.shares)


def _isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence closest to ``values`` (pool adjacent violators)."""
    pools: list[list[float]] = []
    for value, weight in zip(values, weights, strict=True):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            value, weight, n = pools.pop()
            last = pools[-1]
            last[0] = (last[0] * last[1] + value * weight) / (last[1] + weight)
            last[1] += weight
            last[2] += n
    return np.repeat([p[0] for p in pools], [int(p[2]) for p in pools])


def fit(rows: DataFrame) -> QualityModel:
    """Fit on rows (stats, quality); quality is 1 for good documents and 0 for bad ones.

    Rows with a null quality are ignored.  Without any row every score is 0.5.
    """
    rows = rows.where("quality in (0, 1)").select("stats", F.col("quality").cast("double").alias("quality"))
    size = len(STATISTICS)
    values = [F.get("stats", i) for i in range(size)]
    summary = rows.agg(F.count("*"), *[F.avg(v) for v in values], *[F.stddev_pop(v) for v in values]).first()
    if not summary[0]:
        return QualityModel(np.zeros(size), np.ones(size), np.zeros(FEATURES + 1), np.zeros(1), np.full(1, 0.5))
    centre, scale = np.array(summary[1:size + 1]), np.array(summary[size + 1:])
    blank = QualityModel(centre, np.where(scale > 0, scale, 1), np.zeros(0), np.zeros(0), np.zeros(0))
    upper = np.triu_indices(FEATURES + 2)

    def sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((FEATURES + 2, FEATURES + 2))
        for frame in frames:
            z = np.hstack([blank.features(np.stack(frame["stats"])), frame[["quality"]].to_numpy()]) if len(frame) else total[:0]
            total += z.T @ z
        yield pd.DataFrame({"cell": np.arange(len(upper[0])), "value": total[upper]})

    cells = rows.mapInPandas(sums, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
    normal = np.zeros((FEATURES + 2, FEATURES + 2))
    normal[upper[0][cells["cell"]], upper[1][cells["cell"]]] = cells["value"]
    normal += np.triu(normal, 1).T
    penalty = PENALTY * summary[0] * np.eye(FEATURES + 1)
    penalty[-1, -1] = 0
    weights = np.linalg.solve(normal[:-1, :-1] + penalty, normal[:-1, -1])
    model = QualityModel(blank.centre, blank.scale, weights, np.zeros(0), np.zeros(0))

    @F.pandas_udf("int")
    def step(stats: pd.Series) -> pd.Series:
        return pd.Series(np.clip((model.raw(np.stack(stats)) + 0.5) / 2 * STEPS, 0, STEPS - 1).astype(int))

    seen = rows.groupBy(step("stats").alias("step")).agg(F.avg("quality").alias("share"), F.count("*").alias("n")
                                                         ).orderBy("step").toPandas()
    shares = _isotonic(seen["share"].to_numpy(), seen["n"].to_numpy())
    return QualityModel(model.centre, model.scale, weights, (seen["step"].to_numpy() + 0.5) / STEPS * 2 - 0.5, shares)


def score(rows: DataFrame, model: QualityModel) -> DataFrame:
    """``rows`` (with stats) and score double, the estimated chance that a document is good."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def chance(stats: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(np.stack(stats)) if len(stats) else [], dtype=float)

    return rows.withColumn("score", chance("stats"))
