"""Quality scores for texts, learned from trusted good texts and unlabelled ones.

Bad texts need no labels. The share of good texts among the unlabelled ones is estimated first; with it,
the loss on unlabelled texts, less that of the good ones among them, is the loss on bad texts. That
difference can't be below zero, and training steps back where it is.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Good and unlabelled texts that training reads at most, and features of a text.
GOOD, UNLABELLED, PAIRS, STEPS = 4000, 8000, 1024, 10
FEATURES = PAIRS + 2 * STEPS


def features(text: str | None) -> np.ndarray:
    """Square roots of the shares of hashed pairs of neighbouring bytes, then which tenth the shares of
    different words and of different lines fall in; zeros for no text."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    counts = np.zeros(PAIRS)
    for at in range(0, len(data), 1 << 20):
        part = data[at:at + (1 << 20) + 1].astype(np.uint32)
        counts += np.bincount(((part[:-1] * 40503 + part[1:] * 30011) >> 5) % PAIRS, minlength=PAIRS)
    varied = np.zeros(2 * STEPS)
    for at, parts in enumerate(((text or "").split(), (text or "").splitlines())):
        if parts:
            varied[at * STEPS + min(STEPS - 1, STEPS * len(set(parts)) // len(parts))] = 0.5
    return np.concatenate([np.sqrt(counts / max(1, counts.sum())), varied]).astype(np.float32)


@dataclass
class Scorer:
    weights: np.ndarray
    bias: float
    prior: float


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _fit(good: np.ndarray, other: np.ndarray, prior: float | None, steps: int = 600) -> tuple[np.ndarray, float]:
    """Logistic regression by Adam: of good against unlabelled texts if ``prior`` is None, else of good
    against bad ones by the non-negative risk."""
    x = np.concatenate([good, other]).astype(np.float64)
    x = np.c_[x, np.ones(len(x))]
    is_good = np.arange(len(x)) < len(good)
    w, slow, fast = np.zeros(x.shape[1]), 0.0, 0.0
    for step in range(1, steps + 1):
        z = x @ w
        up, down = _sigmoid(z) - 1, _sigmoid(z)  # slopes of the losses of "good" and of "bad"
        if prior is None:
            pull = np.where(is_good, up / len(good), down / len(other))
        else:
            loss = np.logaddexp(0, z)
            bad = loss[~is_good].mean() - prior * loss[is_good].mean()
            slope = np.where(is_good, -prior * down / len(good), down / len(other))
            pull = slope + np.where(is_good, prior * up / len(good), 0) if bad >= 0 else -slope
        g = x.T @ pull + 1e-5 * w
        slow, fast = 0.9 * slow + 0.1 * g, 0.999 * fast + 0.001 * g * g
        w -= 0.2 * (slow / (1 - 0.9 ** step)) / (np.sqrt(fast / (1 - 0.999 ** step)) + 1e-9)
    return w[:-1], float(w[-1])


def class_prior(good: np.ndarray, other: np.ndarray) -> float:
    """Share of good texts among the others: the least ratio of both groups' shares above any score.

    Where only good texts score, that ratio is the prior; anywhere else bad ones add to it. Scores come from
    a model of the other half, and at least a fifth of the good texts count, so chance plays a small part."""
    least = []
    for half in (0, 1):
        w, bias = _fit(good[half::2], other[half::2], None, 200)
        a, b = np.sort(good[1 - half::2] @ w + bias), np.sort(other[1 - half::2] @ w + bias)
        cuts = np.quantile(a, np.linspace(0, 0.8, 41))
        above = lambda s: 1 - np.searchsorted(s, cuts) / len(s)
        least.append((above(b) / above(a)).min())
    return float(np.clip(np.mean(least), 0.01, 0.99))


def learn(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> Scorer:
    """Train on documents: good ones are those with label 1; any, labelled or not, may be an unlabelled one.

    Both samples are the documents with the smallest hash of the id, chosen without reading texts. Without a
    good or an unlabelled text every score is the prior, then 0.5."""
    first = lambda df, n: df.select("id").distinct().orderBy(F.xxhash64("id"), "id").limit(n)  # each task passes on at most n
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    good = first(texts.select("id").join(labels.filter(F.col(label_col) == 1).select(F.col(id_col).alias("id")), "id", "left_semi"), GOOD)
    wanted = good.withColumn("good", F.lit(True)).union(first(texts.select("id"), UNLABELLED).withColumn("good", F.lit(False)))

    @F.pandas_udf("binary")
    def pairs(column: pd.Series) -> pd.Series:
        return pd.Series([features(t).tobytes() for t in column], dtype=object)
    rows = texts.join(wanted, "id").select("id", "good", pairs("text").alias("x")).collect()
    rows.sort(key=lambda r: (r.id, r.good))
    sides = [np.array([np.frombuffer(r.x, np.float32) for r in rows if r.good == side]).reshape(-1, FEATURES) for side in (True, False)]
    if min(map(len, sides)) < 4:
        return Scorer(np.zeros(FEATURES), 0.0, 0.5)
    prior = class_prior(*sides)
    return Scorer(*_fit(*sides, prior), prior)


def quality_of(scorer: Scorer, text: Column) -> Column:
    """Score from 0 to 1 of a text column, higher for likelier good; null counts as empty."""

    @F.pandas_udf("double")
    def score(column: pd.Series) -> pd.Series:
        return pd.Series([float(_sigmoid(features(t) @ scorer.weights + scorer.bias)) for t in column], dtype=float)
    return score(text)
