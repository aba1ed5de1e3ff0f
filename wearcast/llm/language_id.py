"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training sums n-gram counts per language over all labelled texts, so its result has at most
languages x BUCKETS numbers, whatever the size of the corpus.  That matrix of log
probabilities is broadcast, and each batch of texts is scored with a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearcast.llm.words import blocks

ORDERS = (2, 3)
BUCKETS = 1 << 15
# Added to every count, so that an n-gram unseen in a language does not rule it out.
SMOOTHING = 0.5
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    log_prior: np.ndarray
    log_likelihood: np.ndarray


@cache
def _letters() -> np.ndarray:
    """Every code point as itself if it is a letter, else as a space."""
    points = np.arange(0x110000, dtype=np.uint32)
    letter = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)
    return np.where(letter, points, np.uint32(32))


def _grams(texts: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
    """(buckets of the n-grams that start at each character, one array per order; first character of each text).

    An n-gram without a letter, or one that would run into the next text, has bucket BUCKETS.
    """
    padded = [f" {t.lower()}  " for t in texts]
    raw = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), np.uint32)
    points = _letters()[raw]
    ends = np.cumsum([len(p) for p in padded])
    closed = np.concatenate((points, np.full(max(ORDERS), 32, np.uint32)))
    found = []
    for n in ORDERS:
        total, letters = np.zeros(len(points), np.uint32), np.zeros(len(points), bool)
        for j in range(n):
            part = closed[j:j + len(points)]
            total = (total + part) * np.uint32(0x9E3779B1)
            letters |= part != 32
        total = (total ^ (total >> np.uint32(15))) % np.uint32(BUCKETS)
        letters[ends - 1] = False
        found.append(np.where(letters, total, np.uint32(BUCKETS)))
    return found, np.concatenate(([0], ends[:-1]))


def _count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """N-gram and text counts of one partition, per language."""
    counts: dict[str, np.ndarray] = {}
    for frame in frames:
        for language, group in frame.groupby("lang"):
            total = counts.setdefault(language, np.zeros(BUCKETS + 1, np.int64))
            for _, block in blocks(group["text"].tolist()):
                for grams in _grams(block)[0]:
                    total += np.bincount(grams, minlength=BUCKETS + 1)
    for language, total in counts.items():
        seen = np.flatnonzero(total[:BUCKETS])
        yield pd.DataFrame({"lang": language, "bucket": seen, "n": total[seen]})


def fit(labelled: DataFrame) -> LanguageModel:
    """Fit on every row (text, lang) whose text and lang are not null."""
    rows = labelled.select("text", "lang").dropna()
    counts = (rows.mapInPandas(_count, "lang string, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    texts = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(texts)
    table = np.full((len(languages), BUCKETS + 1), SMOOTHING)
    table[[languages.index(x) for x in counts["lang"]], counts["bucket"]] += counts["n"]
    table /= table[:, :BUCKETS].sum(1, keepdims=True)
    table[:, BUCKETS] = 1
    prior = np.array([texts[x] for x in languages], float)
    return LanguageModel(languages, np.log(prior / prior.sum()) if languages else prior, np.log(table))


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with lang_pred string and score double, the posterior of that language.

    A null text, or one without a letter, gives 'und' with score 0; so does every text if
    the model has seen no language.  Existing columns of those names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop("lang_pred", "score")

    @F.pandas_udf("lang_pred string, score double")
    def classify(texts: pd.Series) -> pd.DataFrame:
        model = shared.value
        names = np.array([*model.languages, UNDETERMINED], object)
        labels, scores = [], []
        for _, block in blocks(texts.tolist()):
            orders, starts = _grams(block)
            lettered = np.add.reduceat(orders[0] != BUCKETS, starts) > 0
            if not model.languages:
                lettered[:] = False
            logs = np.stack([model.log_prior[i] + sum(np.add.reduceat(row[g], starts) for g in orders)
                             for i, row in enumerate(model.log_likelihood)] or [np.zeros(len(block))], 1)
            best = logs.argmax(1)
            share = 1 / np.exp(logs - logs.max(1, keepdims=True)).sum(1)
            labels.append(names[np.where(lettered, best, -1)])
            scores.append(np.where(lettered, share, 0.0))
        return pd.DataFrame({"lang_pred": np.concatenate(labels), "score": np.concatenate(scores)})

    return kept.withColumn("_guess", classify("text")).select(*kept.columns, "_guess.lang_pred", "_guess.score")
