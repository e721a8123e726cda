"""Text quality classifier: naive Bayes log-count ratios under a linear support vector machine.

A document is the set of its hashed n-grams: words and pairs of words, and runs of up to three
word shapes (letter case, digits, symbols, and whether a word repeats the one before). Each
n-gram's indicator is scaled by the log of how much more often it occurs in one class than in
the other. A hinge-loss model is fitted on these by dual coordinate descent, and its margins are
mapped to probabilities on a part of the sample that the fit did not see.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HASH_BITS = 18
REMEMBERED_WORDS = 100_000
SHAPES = ((re.compile(r"[^\W\d_]+"), lambda m: "x" if m[0].islower() else "X" if m[0].isupper() else "Xx"),
          (re.compile(r"\d+"), lambda m: "9"), (re.compile(r"([^\w\s])\1+"), lambda m: m[1] * 2))
MIX = np.uint64(0x9E3779B97F4A7C15)


class _WordCodes(dict):
    """From a word to one number: its hash in the upper half, its shape's in the lower."""

    def __missing__(self, word: str) -> int:
        shape = word
        for pattern, sign in SHAPES:
            shape = pattern.sub(sign, shape)
        code = zlib.crc32(word.lower().encode()) << 32 | zlib.crc32(shape.encode())
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = code
        return code


def ngram_ids(text: str, codes: dict[str, int] | None = None) -> np.ndarray:
    """The distinct hashed n-grams of a whole text, sorted."""
    codes = _WordCodes() if codes is None else codes
    words = text.split()
    found = np.fromiter(map(codes.__getitem__, words), np.uint64, len(words))
    word, shape = found >> np.uint64(32), found & np.uint64(0xFFFFFFFF)
    shape[1:] += (word[1:] == word[:-1]).astype(np.uint64) << np.uint64(33)
    grams = [word * MIX, (word[:-1] * MIX + word[1:]) * MIX + np.uint64(1)]
    run = shape * MIX + np.uint64(2)
    grams.append(run)
    for n in (1, 2):
        run = (run[:-1] + shape[n:]) * MIX + np.uint64(n)
        grams.append(run)
    return np.unique(np.concatenate(grams) * MIX >> np.uint64(64 - HASH_BITS)).astype(np.int32)


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray  # hinge-loss weight times log-count ratio, for each hashed n-gram
    ratios: np.ndarray
    slope: float
    offset: float

    def score(self, ids: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-(self.slope * self._margin(ids) + self.offset))))

    def _margin(self, ids: np.ndarray) -> float:
        length = np.sqrt(np.square(self.ratios[ids]).sum())
        return float(self.weights[ids].sum() / length) if length else 0.0


def fit_quality(sample: DataFrame, cost: float = 1.0, passes: int = 12) -> QualityModel:
    """Fit on (label, text) rows; `sample` must be bounded, since its n-grams go to the driver.

    Without rows of both classes every text scores the share of label 1 (0.5 without any row).
    """
    def extract(batches):
        codes = _WordCodes()
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"], "ids": [ngram_ids(t, codes) for t in batch["text"]]})

    rows = sample.mapInPandas(extract, "label int, ids array<int>").toPandas()
    order = np.argsort([zlib.crc32(np.asarray(i).tobytes()) for i in rows["ids"]], kind="stable")
    ids = [np.asarray(rows["ids"].iloc[i], np.int64) for i in order]
    label = rows["label"].to_numpy()[order]
    ratios = np.zeros(1 << HASH_BITS)
    if len(set(label)) < 2:
        share = min(max(float(label.mean()) if len(label) else 0.5, 0.01), 0.99)
        return QualityModel(ratios, ratios, 0.0, float(np.log(share / (1 - share))))

    counts = [1 + np.bincount(np.concatenate([i for i, y in zip(ids, label) if y == c]), minlength=len(ratios))
              for c in (0, 1)]
    ratios = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    held = np.arange(len(ids)) % 5 == 0
    if len(set(label[held])) < 2:
        held[:] = True
    learned = np.flatnonzero(~held) if not held.all() else np.arange(len(ids))
    weights = ratios * _dual_coordinate_descent(ids, label * 2 - 1, ratios, learned, cost, passes)
    model = QualityModel(weights.astype(np.float32), ratios.astype(np.float32), 1.0, 0.0)
    margins = np.array([model._margin(ids[i]) for i in np.flatnonzero(held)])
    return QualityModel(model.weights, model.ratios, *logistic_line(margins, label[held]))


def _dual_coordinate_descent(ids, sign, ratios, learned, cost, passes) -> np.ndarray:
    """Weights of the linear hinge-loss model; each class has the same total cost."""
    values = {i: ratios[ids[i]] / max(np.sqrt(np.square(ratios[ids[i]]).sum()), 1e-9) for i in learned}
    share = {c: len(learned) / 2 / max(1, (sign[learned] == c).sum()) for c in (-1, 1)}
    weights, alpha = np.zeros(len(ratios)), np.zeros(len(ids))
    random = np.random.default_rng(0)
    for _ in range(passes):
        moved = 0.0
        for i in random.permutation(learned):
            gradient = sign[i] * (weights[ids[i]] @ values[i]) - 1
            new = min(max(alpha[i] - gradient, 0.0), cost * share[sign[i]])
            if new != alpha[i]:
                weights[ids[i]] += (new - alpha[i]) * sign[i] * values[i]
                moved = max(moved, abs(new - alpha[i]))
                alpha[i] = new
        if moved < 1e-3:
            break
    return weights


def logistic_line(x: np.ndarray, label: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of the logistic curve through x; targets are smoothed, so both stay finite."""
    n1, n0 = label.sum(), len(label) - label.sum()
    target = np.where(label == 1, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    weight = np.where(label == 1, 0.5 / max(n1, 1), 0.5 / max(n0, 1))
    theta, design = np.zeros(2), np.stack([x, np.ones(len(x))], 1)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(design @ theta, -30, 30)))
        gradient = design.T @ (weight * (p - target)) + 1e-6 * theta
        curve = (design * (weight * p * (1 - p))[:, None]).T @ design + 1e-6 * np.eye(2)
        step = np.linalg.solve(curve, gradient)
        theta = theta - step * min(1.0, 5 / max(np.abs(step).max(), 1e-9))
    return float(theta[0]), float(theta[1])


def quality_score(text: Column, model: QualityModel) -> Column:
    """Probability from 0 to 1 that a text has label 1; a null text counts as empty."""
    shared = SparkSession.active().sparkContext.broadcast(model)
    codes = _WordCodes()

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(ngram_ids(t or "", codes)) for t in texts], dtype="float64")

    return score(text)
