"""Text quality learned from preferences between documents.

A Bradley-Terry model gives every document a latent score so that the better
one of two documents wins with probability ``sigmoid(score difference)``.  The
score is linear in a few measures of the text, so fitting it is a logistic
regression on feature differences of (preferred, other) pairs.  Pairs are drawn
from a bounded sample of labelled documents; the model is a handful of
weights, and scoring is one column expression over the whole table.

Pairs say nothing about where good ends, so the cut is a quantile: the share of
bad documents in the sample is the share of its scores below the cut.

Defined results: a null or empty text is scored like any other, by features
that are 0; labels that are null are ignored; without a document of each label
every score is 0.5; extra columns pass through.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corridorlab.functions.text import let
from corridorlab.llm.text import space_words

#: Labelled documents that the model is fitted on, and pairs drawn from them.
SAMPLE_DOCUMENTS = 20_000
SAMPLE_PAIRS = 200_000
#: Length of ``features``.
_MEASURES = 20
_RIDGE = 1e-2
_ROUNDS = 30


def features(text: Column) -> Column:
    """Measures of a text as an array of doubles."""
    text = F.coalesce(text, F.lit(""))
    chars = F.greatest(F.length(text), F.lit(1))
    share = lambda pattern: F.regexp_count(text, F.lit(pattern)) / chars

    def of_words(words: Column) -> Column:
        n = F.greatest(F.size(words), F.lit(1))
        return F.array(
            F.log1p(F.size(words)),
            F.length(F.array_join(words, "")) / n,
            F.size(F.array_distinct(words)) / n,
            F.size(F.filter(words, lambda w: F.length(w) <= 3)) / n,
        )

    lines = F.split(text, "\n")
    symbols = F.array(
        share(r"[#-&*+/<-@\[-`{-~]"), share("[!]"), share("[,.]"), share("[A-Z]"), share("[0-9]"), F.size(F.array_distinct(lines)) / F.size(lines)
    )
    plain = F.concat(let(space_words(text), of_words), symbols)
    return F.concat(plain, F.transform(plain, F.sqrt)).cast("array<double>")


@dataclass
class QualityModel:
    """Feature means and scales, weights, and the score that counts as 0.5."""

    means: list[float]
    scales: list[float]
    weights: list[float]
    cut: float

    def probability(self, measured: Column) -> Column:
        """Score between 0 and 1 of an array of features."""
        factors = [w / s for w, s in zip(self.weights, self.scales)]
        start = -self.cut - sum(f * m for f, m in zip(factors, self.means))
        terms = F.zip_with(measured, F.array(*map(F.lit, factors)), lambda x, f: x * f)
        total = F.aggregate(terms, F.lit(float(start)), lambda a, b: a + b)
        return 1 / (1 + F.exp(-total))


def fit_pairs(x: np.ndarray, good: np.ndarray, pairs: int = SAMPLE_PAIRS) -> QualityModel:
    """Fit on features ``x`` of documents that are preferred (``good``) or not."""
    width = x.shape[1]
    means, scales = x.mean(0) if len(x) else np.zeros(width), x.std(0) if len(x) else np.ones(width)
    scales = np.where(scales > 1e-9, scales, 1.0)
    z, weights = (x - means) / scales, np.zeros(width)
    if good.any() and not good.all():
        draw = np.random.default_rng(1)
        difference = z[draw.choice(np.flatnonzero(good), pairs)] - z[draw.choice(np.flatnonzero(~good), pairs)]
        for _ in range(_ROUNDS):  # Newton steps on the logistic loss
            lost = 1 / (1 + np.exp(np.clip(difference @ weights, -30, 30)))
            slope = difference.T @ lost / pairs - _RIDGE * weights
            curve = (difference * (lost * (1 - lost))[:, None]).T @ difference / pairs + _RIDGE * np.eye(width)
            step = np.linalg.solve(curve, slope)
            weights = weights + step
            if np.abs(step).max() < 1e-6:
                break
        cut = float(np.quantile(z @ weights, 1 - good.mean()))
    else:
        cut = 0.0
    return QualityModel(means.tolist(), scales.tolist(), weights.tolist(), cut)


def fit(documents: DataFrame, labels: DataFrame, most: int = SAMPLE_DOCUMENTS) -> QualityModel:
    """Fit on ``most`` labelled documents at most, chosen by a hash of their
    id.  ``labels`` holds ``doc_id`` and ``quality`` (1 good, 0 bad)."""
    chosen = (
        labels.where("doc_id is not null and quality is not null")
        .select("doc_id", "quality")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(most)
    )
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", features(F.col("text")).alias("x"))
    found = rows.toPandas()
    x = np.array(found["x"].tolist(), dtype=float).reshape(-1, _MEASURES)
    return fit_pairs(x, found["quality"].to_numpy() == 1)


def score(documents: DataFrame, model: QualityModel) -> DataFrame:
    """The documents with ``score`` (0 to 1) and ``predicted`` (1 from 0.5)."""
    rows = documents.withColumn("score", model.probability(features(F.col("text"))))
    return rows.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
