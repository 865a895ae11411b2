"""Score text quality from trusted examples and unlabelled text alone.

Positive-unlabelled learning: no negative labels are used.  The risk of
calling unlabelled text bad, less the part that its good texts cause, stands in for the risk on bad
texts.  It is kept from falling below zero, which would be overfitting.  The share of good texts
among the unlabelled ones is estimated first.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adrank.llm.common import bind, materialize, split_words

FEATURES = ("log_words", "word_length", "symbols", "signs", "capitals", "digits", "distinct_words",
            "repeated_pairs", "repeated_lines", "words_per_line")


def text_features(text: Column) -> Column:
    """What the shape of a text says about it, as an array of doubles; no word list is used."""
    text = F.coalesce(text, F.lit(""))
    count = lambda pattern: F.length(F.regexp_replace(text, pattern, ""))
    share = lambda part, whole: F.coalesce(F.try_divide(part.cast("double"), whole), F.lit(0.0))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def features(w: Column, x: Column) -> Column:
        n, chars = F.size(w), F.length(text)
        pairs = F.transform(w, lambda word, k: F.xxhash64(word, F.get(w, k + 1)))
        return F.array(
            F.log1p(n), share(F.length(F.array_join(w, "")), n), share(count(r"[^#*$%&|<>]+"), chars),
            share(count(r"[\p{L}\p{N}\s]+"), chars), share(count(r"[^\p{Lu}]+"), chars), share(count("[^0-9]+"), chars),
            share(F.size(F.array_distinct(w)), n), 1 - share(F.size(F.array_distinct(pairs)), n),
            1 - share(F.size(F.array_distinct(x)), F.size(x)), F.log1p(share(n, F.size(x))))

    return bind(split_words(text), lambda w: bind(lines, lambda x: features(w, x)))


@dataclass
class Model:
    """A logistic model over standardised features and hinges of them."""

    knots: np.ndarray
    weights: np.ndarray
    prior: float

    def expand(self, x: np.ndarray) -> np.ndarray:
        hinges = np.maximum(x[:, None, :] - self.knots[None], 0).reshape(len(x), -1)
        return np.hstack([np.ones((len(x), 1)), x, hinges])

    def score(self, features: Column) -> Column:
        """The score as a Spark expression, so scoring runs without Python."""
        bias, linear, hinged = np.split(self.weights, [1, 1 + self.knots.shape[1]])
        total = F.lit(float(bias[0]))
        for k, weight in enumerate(linear):
            total = total + features[k] * float(weight)
            for knot, slope in zip(self.knots[:, k], hinged.reshape(self.knots.shape)[:, k]):
                total = total + F.greatest(features[k] - float(knot), F.lit(0.0)) * float(slope)
        return 1 / (1 + F.exp(-total))


def _descend(risk_gradient, size: int, steps: int = 800, rate: float = 0.03) -> np.ndarray:
    """Adam over the full sample."""
    w, first, second = np.zeros(size), np.zeros(size), np.zeros(size)
    for step in range(1, steps + 1):
        g = risk_gradient(w)
        first, second = 0.9 * first + 0.1 * g, 0.999 * second + 0.001 * g * g
        w -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return w


def fit(positive: np.ndarray, unlabelled: np.ndarray) -> Model:
    """Minimise the non-negative unbiased risk of the logistic loss, with more decay for few examples."""
    decay = max(1e-4, 1 / len(positive))
    scale = unlabelled.std(0) + 1e-9
    knots = np.quantile(unlabelled, [0.05, 0.25, 0.5, 0.75, 0.95], axis=0)
    model = Model(knots, np.zeros(1 + 6 * positive.shape[1]), 1.0)
    spread = np.concatenate([[1.0], scale, np.tile(scale, len(knots))])
    centre = np.concatenate([[0.0], unlabelled.mean(0), np.zeros(knots.size)])
    p, u = ((model.expand(x) - centre) / spread for x in (positive, unlabelled))
    good = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    loss = lambda z: np.logaddexp(0, z)  # of calling a text with this value bad

    # The share of good texts: nowhere can the unlabelled texts be rarer than the good ones among them.
    apart = _descend(lambda w: p.T @ (good(p @ w) - 1) / len(p) + u.T @ good(u @ w) / len(u) + decay * w, p.shape[1], 400)
    # A standard error is added, since the least of several noisy ratios is too low.
    cuts = np.quantile(p @ apart, np.linspace(0, 0.6, 25))
    above = np.array([(p @ apart >= c).sum() for c in cuts])
    ratios = np.array([(u @ apart >= c).mean() for c in cuts]) / (above / len(p))
    prior = min(1.0, float((ratios * (1 + 1 / np.sqrt(above))).min()))

    def gradient(w: np.ndarray) -> np.ndarray:
        zp, zu = p @ w, u @ w
        bad = u.T @ good(zu) / len(u) - prior * (p.T @ good(zp)) / len(p)
        if loss(zu).mean() - prior * loss(zp).mean() < 0:
            return -bad + decay * w
        return prior * (p.T @ (good(zp) - 1)) / len(p) + bad + decay * w

    weights = _descend(gradient, p.shape[1]) / spread
    weights[0] -= weights @ centre
    return Model(knots, weights, prior)


def score_quality(docs: DataFrame, good_ids: DataFrame, max_sample: int = 10_000) -> DataFrame:
    """Score every document: a row per row of ``docs`` with doc_id and score (0 to 1).

    ``good_ids`` (doc_id) names trusted texts.  The model is fitted on at most
    ``max_sample`` of them and as many of all documents, chosen by a hash of
    the id; only features of the texts enter it.  Null and empty texts are scored as texts without
    words; without trusted texts every score is 0.5.  Other columns are ignored.
    """
    features = materialize(docs.select("doc_id", text_features(F.col("text")).alias("features")), "features")

    def sample(rows: DataFrame) -> np.ndarray:
        picked = rows.orderBy(F.xxhash64("doc_id", F.lit(7))).select("features").limit(max_sample).collect()
        return np.array([r.features for r in picked])

    good = sample(features.join(good_ids.select("doc_id").distinct(), "doc_id", "left_semi"))
    if not len(good):
        return features.select("doc_id", F.lit(0.5).alias("score"))
    return features.select("doc_id", fit(good, sample(features)).score(F.col("features")).alias("score"))
