"""Document quality by regularised quadratic discriminant analysis.

A document is a point of transformed statistics: length, letter case, symbols,
digits, repetition and word shape. Each class is a Gaussian whose covariance is
shrunk towards the pooled one and towards a sphere. A score is the posterior
from the difference of Mahalanobis log-densities, computed with the Cholesky
factors cached in the model.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import read_table
from .toxicity import held_out, labelled_sample

UPPER, DIGITS, STOPS = (np.frombuffer(s, np.uint8) for s in (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,"))
LETTERS = np.array([b for b in range(256) if chr(b).isalpha() or b >= 128])
SYMBOLS = np.array([b for b in range(33, 127) if not chr(b).isalnum() and b not in STOPS])

# Statistics further than this many deviations from the mean count as this far.
REACH = 4.0


def statistics(text: str | None) -> list[float]:
    """The transformed statistics of a whole text; null and empty texts have those of no words."""
    data = np.bincount(np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8), minlength=256)
    words = (text or "").split()
    # The added units keep the shares of very short texts near those of longer ones.
    chars, count, letters = data.sum() + 20, len(words) + 5, data[LETTERS].sum() + 20
    lines = (text or "").split("\n")
    return [
        np.log1p(len(words)),
        np.sqrt(data[UPPER].sum() / letters),
        np.sqrt(data[SYMBOLS].sum() / chars),
        np.sqrt(data[DIGITS].sum() / chars),
        np.sqrt((data[STOPS].sum() + 1) / count),
        np.sqrt(sum(map(eq, words, words[1:])) / count),
        np.log(len(set(words)) + 5) / np.log(count),
        np.log(letters / count),
        np.sqrt(sum(len(w) == 1 for w in words) / count),
        np.sqrt(1 - len(set(lines)) / len(lines)),
    ]


def fit_discriminant(x: np.ndarray, y: np.ndarray, shrink: float = 0.1, ridge: float = 0.02) -> dict:
    """Means, scales, class priors and inverse Cholesky factors for labels 0 and 1.

    A class without rows takes the mean and covariance of all rows, so it can
    neither win nor fail; without any row every score is one half.
    """
    if not len(x):
        x, y = np.zeros((1, len(statistics("")))), np.zeros(0)
    centre, scale = x.mean(axis=0), x.std(axis=0) + 1e-3
    z = np.clip((x - centre) / scale, -REACH, REACH)
    groups = [z[y == k] if (y == k).any() else z for k in (0, 1)] if len(y) else [z, z]
    pooled = sum((g - g.mean(axis=0)).T @ (g - g.mean(axis=0)) for g in groups) / sum(map(len, groups))
    model = {"centre": centre, "scale": scale, "classes": []}
    for k, g in enumerate(groups):
        own = (g - g.mean(axis=0)).T @ (g - g.mean(axis=0)) / len(g)
        mixed = (1 - shrink) * own + shrink * pooled
        factor = np.linalg.cholesky(mixed + ridge * (1 + np.trace(mixed) / len(mixed)) * np.eye(len(mixed)))
        prior = ((y == k).sum() + 1) / (len(y) + 2)
        model["classes"].append((g.mean(axis=0), np.linalg.inv(factor), np.log(prior) - np.log(np.diag(factor)).sum()))
    return model


def posterior(model: dict, x: np.ndarray) -> np.ndarray:
    """Probability of label 1 for rows of statistics."""
    z = np.clip((x - model["centre"]) / model["scale"], -REACH, REACH)
    low, high = (constant - 0.5 * (((z - mean) @ inverse.T)**2).sum(axis=1) for mean, inverse, constant in model["classes"])
    return 1 / (1 + np.exp(-np.clip(high - low, -30, 30)))


def fit_quality(texts: list[str], good: np.ndarray) -> dict:
    """A discriminant learnt from labelled texts."""
    return fit_discriminant(np.array([statistics(t) for t in texts]), good)


def score_quality(docs: DataFrame, model: dict, text_column: str = "text") -> Column:
    """A column with the quality (0 to 1, higher is better) of whole texts; null counts as empty."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(posterior(model, np.array([statistics(t) for t in texts])) if len(texts) else [], dtype=float)

    return score(docs[text_column])


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is held out for measuring."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(~held_out(5, 0))
    model = fit_quality(*labelled_sample(docs, labels, "quality", 8000))
    scored = docs.select("doc_id", F.coalesce(held_out(5, 0), F.lit(False)).alias("held_out"),
                         score_quality(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
