"""Toxicity scores by weak supervision.

Many weak voters look at a text: a short lexicon of insults, and word stems
and words that a bounded sample of labelled documents points to, each at
several counts per text. A generative label model estimates how often each
voter fires on toxic and on clean documents and how strongly voters repeat one
another, and turns their votes into posterior labels. A logistic classifier
trained on those posteriors then scores whole texts, one pass over the corpus.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import read_table

# Common English insults; they vote even if no labelled document has them.
INSULTS = ("clown", "disgusting", "dumb", "idiot", "imbecile", "jerk", "loser", "moron", "pathetic", "scum", "stupid",
           "trash", "ugly", "vermin", "worthless")
EDGES = ".,;:!?\"'()[]{}<>*&%$#|/\\-_=+~`…“”„«»¡¿"
STEM_LENGTHS = range(3, 9)
COUNTS = (1, 2, 4)
KNOWN_WORDS = 300_000


def word_signs(word: str) -> list[str]:
    """The stems of a word (its first letters) and the word itself, marked by a closing '$'."""
    word = word.strip(EDGES)
    return [word[:n] for n in STEM_LENGTHS if n <= len(word)] + [f"{word}$"] if word else []


def sign_counts(text: str | None, wanted: dict[str, int], known: dict[str, tuple[int, ...]]) -> dict[int, int]:
    """How many different words of the text carry each wanted sign."""
    counts: dict[int, int] = defaultdict(int)
    for word in set((text or "").lower().split()):
        found = known.get(word)
        if found is None:
            if len(known) > KNOWN_WORDS:
                known.clear()
            found = known[word] = tuple(wanted[s] for s in word_signs(word) if s in wanted)
        for sign in found:
            counts[sign] += 1
    return counts


def choose_signs(texts: list[str], toxic: np.ndarray, most: int = 200) -> list[str]:
    """The signs that best tell toxic from clean texts, by log-likelihood ratio, and the insults."""
    tallies = [Counter(), Counter()]
    seen: set[str] | None = None
    for side in (1, 0):  # clean texts only count signs that some toxic texts have
        for text in (t for t, y in zip(texts, toxic) if y == side):
            per_text = Counter(s for word in set((text or "").lower().split()) for s in word_signs(word)
                               if seen is None or s in seen)
            tallies[side].update((s, c) for s, n in per_text.items() for c in COUNTS if n >= c)
        if side:
            seen = {s for (s, c), n in tallies[1].items() if n >= 3}
    sizes = [max(1, int((toxic == side).sum())) for side in (0, 1)]
    best: dict[str, float] = {}
    for (sign, count), n in tallies[1].items():
        other = tallies[0][sign, count]
        rates = (other + 0.5) / (sizes[0] + 1), (n + 0.5) / (sizes[1] + 1)
        if n < 3 or rates[1] < 4 * rates[0]:
            continue
        pooled = (n + other + 1) / (sum(sizes) + 2)
        gain = sum(k * np.log(r / pooled) + (s - k) * np.log((1 - r) / (1 - pooled))
                   for k, s, r in ((other, sizes[0], rates[0]), (n, sizes[1], rates[1])))
        best[sign] = max(best.get(sign, 0.0), gain)
    return sorted({f"{w}$" for w in INSULTS} | set(sorted(best, key=best.get, reverse=True)[:most]))


def label_posteriors(votes: np.ndarray, labels: np.ndarray, rounds: int = 8) -> np.ndarray:
    """Posterior probability of label 1 per row from a generative model of the votes.

    Expectation maximisation over each voter's firing rates in both classes.
    Votes are weighted by the inverse of the correlation a voter has with all
    others within a class, so stems of one word count once. The given labels
    vote too, with an accuracy estimated like any other. A voter that does not
    fire abstains.
    """
    belief = np.where(labels == 1, 0.95, 0.05)
    for _ in range(rounds):
        share = np.clip(belief.mean(), 1e-4, 1 - 1e-4)
        on = (belief @ votes + 0.1) / (belief.sum() + 1)
        off = ((1 - belief) @ votes + 0.1) / ((1 - belief).sum() + 1)
        products = np.zeros((votes.shape[1], votes.shape[1]))
        for at in range(0, len(votes), 1000):  # in parts, as several copies of all votes fill the driver's memory
            part = belief[at:at + 1000]
            residual = votes[at:at + 1000] - np.outer(part, on) - np.outer(1 - part, off)
            products += residual.T @ residual
        spread = np.sqrt(products.diagonal()) + 1e-9
        alike = np.abs(products / np.outer(spread, spread))
        repeats = np.where(alike > 0.2, alike, 0).sum(axis=0)  # weaker ones are chance
        weight = 1 / np.maximum(1, repeats)
        right = np.clip((belief * labels + (1 - belief) * (1 - labels)).mean(), 0.6, 0.98)
        logit = (np.log(share / (1 - share)) + votes @ (weight * np.log(on / off))
                 + (2 * labels - 1) * np.log(right / (1 - right)))
        belief = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
    return belief


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.01, steps: int = 25) -> np.ndarray:
    """Weights (the last is the intercept) of a ridge logistic regression on soft labels, by Newton steps."""
    x = np.hstack([x, np.ones((len(x), 1))])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), x.T @ (y - p) - ridge * weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def fit_toxicity(texts: list[str], toxic: np.ndarray) -> tuple[list[str], np.ndarray]:
    """Signs and classifier weights learnt from labelled texts.

    Without any toxic label the insults alone decide.
    """
    signs = choose_signs(texts, toxic)
    index, known = {s: i for i, s in enumerate(signs)}, {}
    counts = np.zeros((len(texts), len(signs)))
    for row, text in enumerate(texts):
        for sign, n in sign_counts(text, index, known).items():
            counts[row, sign] = n
    if not toxic.any():
        return signs, np.array([6.0 if s.rstrip("$") in INSULTS and s.endswith("$") else 0.0 for s in signs] + [-4.0])
    votes = np.hstack([counts >= c for c in COUNTS]).astype(float)
    belief = label_posteriors(votes, toxic)
    return signs, fit_logistic(np.log1p(counts), belief)


def score_toxicity(docs: DataFrame, model: tuple[list[str], np.ndarray], text_column: str = "text") -> Column:
    """A column with the toxicity (0 to 1) of whole texts; null counts as empty."""
    signs, weights = model
    index = {s: i for i, s in enumerate(signs)}

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, tuple[int, ...]] = {}
        for texts in batches:
            logits = [weights[-1] + sum(weights[s] * np.log1p(n) for s, n in sign_counts(t, index, known).items())
                      for t in texts]
            yield pd.Series(1 / (1 + np.exp(-np.clip(np.array(logits, float), -30, 30))))

    return score(docs[text_column])


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, id_column: str = "doc_id",
                    text_column: str = "text") -> tuple[list[str], np.ndarray]:
    """Texts and labels of at most ``rows`` labelled documents, chosen by a hash of their id.

    Rows without a label or id are left out. The sample is what the driver
    holds to fit a classifier; everything else runs over all documents.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col(id_column).isNotNull())
              .groupBy(id_column).agg(F.max(label).alias("_label"))
              .orderBy(F.xxhash64(id_column), id_column).limit(rows))
    found = (docs.select(F.col(id_column), F.col(text_column).alias("_text")).join(F.broadcast(chosen), id_column)
             .select("_text", "_label").toPandas())
    return list(found["_text"]), found["_label"].to_numpy(dtype=float)


def filter_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, sample_rows: int = 8000) -> DataFrame:
    """The rows of ``docs`` whose toxicity is below ``threshold``, with their columns."""
    model = fit_toxicity(*labelled_sample(docs, labels, "toxic", sample_rows))
    return docs.where(score_toxicity(docs, model) < threshold)


def held_out(modulus: int, remainder: int, id_column: str = "doc_id") -> Column:
    """Whether the CRC-32 of a document's id, as text, leaves ``remainder``: such labels are never learnt from."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % modulus == remainder


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out for measuring."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(~held_out(3, 1))
    model = fit_toxicity(*labelled_sample(docs, labels, "toxic", 8000))
    scored = docs.select("doc_id", F.coalesce(held_out(3, 1), F.lit(False)).alias("held_out"),
                         score_toxicity(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
