"""Toxic spans by a linear-chain conditional random field over the words of a text.

Labels mark whole documents, so the tokens that the field learns from are labelled first: a term
(a word, or its first four to six letters) that occurs far more often in toxic documents marks
its words as toxic there; every other word is clean. Copies and near copies of a text count as one
document, so neither can they make a term nor hide one. The field has two tags, weights for terms
and for tag pairs, and is fitted by gradient ascent on the likelihood of those tags.

A text's forward and backward messages give each word's probability of being toxic. The sum of
their squares places the document on a logistic curve fitted to the document labels, and runs of
probable words are the offending spans. Several texts are chained into one pass, parted by a transition that
forgets the tag before it, so the result is exact for every text whatever its length.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.quality_svm import logistic_line

STEMS = (4, 5, 6)
MAX_TERMS = 50_000
MIN_DOCUMENTS, MIN_RATIO = 5, 50.0
REMEMBERED_WORDS = 100_000
CHAINED_WORDS = 400_000
SKETCH_SIZE, COPY_WORDS, COPY_LIKENESS = 64, 3, 0.5
EDGES = re.compile(r"^\W+|\W+$")


def word_terms(word: str) -> list[str]:
    """The bare lower-cased word and its stems; none if it has no letter or digit."""
    bare = EDGES.sub("", word).lower()
    return [bare, *(bare[:n] + "*" for n in STEMS if len(bare) > n)] if bare else []


@dataclass(frozen=True)
class SpanModel:
    terms: dict[str, float]
    toxic: float  # weight of the toxic tag on any word
    pairs: np.ndarray  # weight of each (tag before, tag)
    slope: float = 1.0
    offset: float = 0.0

    def word_weight(self, word: str) -> float:
        return self.toxic + sum(self.terms.get(t, 0.0) for t in word_terms(word))

    def score(self, marginals: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-(self.slope * _evidence(marginals) + self.offset))))


def _evidence(marginals: np.ndarray) -> float:
    """Toxic words, on a log scale; squares keep the faint doubt on each word of a long text small."""
    return float(np.log(np.square(marginals).sum() + 0.1))


class _WordWeights(dict):
    def __init__(self, model: SpanModel):
        super().__init__()
        self.model = model

    def __missing__(self, word: str) -> float:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        weight = self[word] = self.model.word_weight(word)
        return weight


def _messages(steps: np.ndarray) -> np.ndarray:
    """v[t] = v[t-1] @ steps[t], scaled, from v[-1] = (1, 1): rows of a (2, 2) matrix product.

    The chain is cut into as many pieces as a piece is long; all pieces advance together.
    """
    n = len(steps)
    width = max(1, int(np.sqrt(n)))
    count = -(-n // width)
    padded = np.concatenate([steps, np.broadcast_to(np.eye(2), (count * width - n, 2, 2))])
    padded = padded.reshape(count, width, 2, 2)
    inside, run = np.empty_like(padded), np.broadcast_to(np.eye(2), (count, 2, 2))
    for k in range(width):
        step = padded[:, k]
        run = run[:, :, :1] * step[:, :1] + run[:, :, 1:] * step[:, 1:]
        run = run / run.max((1, 2), keepdims=True)
        inside[:, k] = run
    start, starts = np.ones(2), np.empty((count, 2))
    for k in range(count):
        starts[k] = start
        start = start @ inside[k, -1]
        start = start / start.sum()
    out = starts[:, None, :1] * inside[:, :, 0] + starts[:, None, 1:] * inside[:, :, 1]
    return out.reshape(-1, 2)[:n]


def chain_marginals(weights: np.ndarray, first: np.ndarray, pairs: np.ndarray,
                    with_pairs: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
    """Probability of the toxic tag for each word and, if asked for, of each tag pair ending there.

    `weights` are the words' weights for the toxic tag, `first` marks the first word of a text,
    where all earlier tags are forgotten (its pair has no weight).
    """
    pair = np.exp(np.where(first[:, None, None], 0.0, pairs))
    word = np.stack([np.ones(len(weights)), np.exp(np.clip(weights, -30, 30))], 1)
    steps = pair * word[:, None, :]
    forward = _messages(steps)
    backward = np.ones((len(weights), 2))
    backward[:-1] = _messages(steps[:0:-1].transpose(0, 2, 1))[::-1]
    both = forward * backward
    toxic = both[:, 1] / both.sum(1)
    if not with_pairs:
        return toxic, None
    before = np.concatenate([np.ones((1, 2)), forward[:-1]])
    joint = before[:, :, None] * steps * backward[:, None, :]
    return toxic, joint / joint.sum((1, 2), keepdims=True)


def toxic_words(texts: list[str], weights: dict[str, float], pairs: np.ndarray):
    """For each text the probability that each of its words (split at white space) is toxic."""
    chained, lengths = [], []
    for text in texts:
        words = text.split()
        chained.append(np.fromiter(map(weights.__getitem__, words), float, len(words)))
        lengths.append(len(words))
        if sum(lengths) >= CHAINED_WORDS:
            yield from _unchained(chained, lengths, pairs)
            chained, lengths = [], []
    yield from _unchained(chained, lengths, pairs)


def _unchained(chained: list[np.ndarray], lengths: list[int], pairs: np.ndarray) -> list[np.ndarray]:
    ends = np.cumsum(lengths, dtype=np.int64)
    if not len(ends) or not ends[-1]:
        return chained
    first = np.zeros(ends[-1], bool)
    first[np.concatenate(([0], ends[:-1]))[np.array(lengths) > 0]] = True
    return np.split(chain_marginals(np.concatenate(chained), first, pairs)[0], ends[:-1])


def spans(text: str, marginals: np.ndarray, least: float = 0.5) -> list[tuple[int, int]]:
    """Start and end of each run of words that are toxic with probability `least` or more."""
    found, open_run = [], False
    for word, p in zip(re.finditer(r"\S+", text), marginals):
        if p >= least:
            if open_run:
                found[-1] = (found[-1][0], word.end())
            else:
                found.append(word.span())
        open_run = p >= least
    return found


def fit_spans(sample: DataFrame, steps: int = 40, fit_per_class: int = 300) -> SpanModel:
    """Fit on (label, text) rows. `sample` must be bounded: it is read several times, and a short
    sketch of every text and the chains of fit_per_class documents of each class go to the driver. Of
    the terms, those in most toxic texts are weighed, MAX_TERMS at most.

    Without rows of both classes every text scores the share of label 1 (0.5 without any row).
    """
    sample = sample.select("label", "text", F.xxhash64("label", "text").alias("key"))
    sketches = _sketches(sample)
    clean, toxic = (int((sketches["label"] == value).sum()) for value in (0, 1))
    if not clean or not toxic:
        share = min(max((toxic + 0.5) / (clean + toxic + 1), 0.01), 0.99)
        return SpanModel({}, -10.0, np.zeros((2, 2)), 0.0, float(np.log(share / (1 - share))))

    copied = _copies(sketches)
    groups = sketches["key"].map(copied).fillna(sketches["key"])
    clean, toxic = (groups[sketches["label"] == value].nunique() for value in (0, 1))
    shared_copies = SparkSession.active().sparkContext.broadcast(copied)

    def count(batches):
        copied = shared_copies.value
        for batch in batches:
            for value in (0, 1):
                rows, found, once = batch[batch["label"] == value], Counter(), set()
                for key, text in zip(rows["key"], rows["text"]):
                    terms = {t for w in set(text.split()) for t in word_terms(w)}
                    if key in copied:
                        once.update((t, copied[key]) for t in terms)
                    else:
                        found.update(terms)
                yield pd.DataFrame([(t, value, None, n) for t, n in found.items()] + [(t, value, g, 1) for t, g in once],
                                   columns=["term", "toxic", "copies", "n"]).astype({"copies": "Int64"})

    documents = F.when(F.col("copies").isNull(), F.sum("n")).otherwise(1)
    counted = (sample.mapInPandas(count, "term string, toxic int, copies long, n long")
               .groupBy("term", "toxic", "copies").agg(documents.alias("n")).groupBy("term")
               .agg(F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("bad"),
                    F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("good")))
    ratio = (F.col("bad") + 0.5) / (toxic + 1) / ((F.col("good") + 0.5) / (clean + 1))
    often = (F.col("bad") >= min(MIN_DOCUMENTS, max(2, toxic // 20))) & (ratio >= min(MIN_RATIO, 0.7 * clean))
    rows = (counted.where(often).select("term", "bad", F.log(ratio).alias("weight"))
            .orderBy(F.desc("bad"), "term").limit(MAX_TERMS).collect())
    varied = _neighbours(sample.where(F.col("label") == 1), [r["term"] for r in rows])
    prior = {r["term"]: r["weight"] for r in rows if varied.get(r["term"], 0) >= r["bad"] / 4
             and varied[r["term"]] >= min(MIN_DOCUMENTS, toxic // 20)}

    shared = SparkSession.active().sparkContext.broadcast({t: k for k, t in enumerate(prior)})

    def chains(batches):
        known = shared.value
        for batch in batches:
            for value, text in zip(batch["label"], batch["text"]):
                words = text.split()
                hits = [(at, known[t]) for at, w in enumerate(words) for t in word_terms(w) if t in known]
                yield pd.DataFrame({"label": [value], "words": [len(words)], "at": [[h[0] for h in hits]],
                                    "term": [[h[1] for h in hits]]})

    first = sample.where(~F.col("key").isin([k for k, group in copied.items() if k != group])).drop("key").distinct()
    few = [first.where(F.col("label") == v).orderBy(F.xxhash64("text"), "text").limit(fit_per_class) for v in (0, 1)]
    rows = (few[0].union(few[1]).mapInPandas(chains, "label int, words int, at array<int>, term array<int>")
            .where("words > 0").toPandas())
    return _fit(rows, list(prior), np.array(list(prior.values())), steps)


def _sketches(sample: DataFrame) -> pd.DataFrame:
    """Label, key and min-hashes of the word sequences of every text."""
    factors = np.random.default_rng(0).integers(1, 1 << 63, SKETCH_SIZE, dtype=np.uint64) | np.uint64(1)

    def sketch(batches):
        for batch in batches:
            found = []
            for text in batch["text"]:
                words = pd.util.hash_array(np.array(text.lower().split() or [""], object))
                size = min(COPY_WORDS, len(words))
                runs = np.zeros(len(words) - size + 1, np.uint64)
                for k in range(size):
                    runs = (runs ^ words[k:k + len(runs)]) * np.uint64(0x9E3779B97F4A7C15)
                    runs ^= runs >> np.uint64(32)
                runs = np.unique(runs)
                found.append([int((runs * f).min() >> np.uint64(33)) for f in factors])
            yield batch[["label", "key"]].assign(sketch=found)

    return sample.mapInPandas(sketch, "label int, key long, sketch array<int>").toPandas()


def _copies(sketches: pd.DataFrame) -> dict[int, int]:
    """For the key of each text with copies or near copies of its label, the key that stands for them."""
    found: dict[int, int] = {}
    for _, rows in sketches.sort_values("key").groupby("label"):
        keys, left = rows["key"].to_numpy(), np.stack(rows["sketch"].to_numpy())
        while len(keys):
            alike = (left == left[0]).mean(1) >= COPY_LIKENESS
            if alike.sum() > 1:
                found.update(dict.fromkeys(keys[alike].tolist(), int(keys[0])))
            keys, left = keys[~alike], left[~alike]
    return found


def _neighbours(texts: DataFrame, terms: list[str]) -> dict[str, int]:
    """Between how many different pairs of words each term stands; few for words of copied texts."""
    shared = SparkSession.active().sparkContext.broadcast(frozenset(terms))

    def pairs(batches):
        for batch in batches:
            found = {(t, a + " " + b) for text in batch["text"]
                     for words in [["", *text.split(), ""]] for a, word, b in zip(words, words[1:], words[2:])
                     for t in word_terms(word) if t in shared.value}
            yield pd.DataFrame(list(found), columns=["term", "beside"])

    return {r["term"]: r["count"] for r in texts.mapInPandas(pairs, "term string, beside string")
            .distinct().groupBy("term").count().collect()}


def _fit(rows: pd.DataFrame, terms: list[str], prior: np.ndarray, steps: int) -> SpanModel:
    ends = np.cumsum(rows["words"].to_numpy(), dtype=np.int64)
    starts = ends - rows["words"].to_numpy()
    n, label = int(ends[-1]), rows["label"].to_numpy()
    at = np.concatenate([np.asarray(a, np.int64) + s for a, s in zip(rows["at"], starts)])
    term = np.concatenate([np.asarray(t, np.int64) for t in rows["term"]])
    first = np.zeros(n, bool)
    first[starts] = True
    tags = np.zeros(n, np.int64)
    tags[at] = 1
    tags[np.repeat(label == 0, rows["words"])] = 0
    seen_pairs = np.zeros((2, 2))
    np.add.at(seen_pairs, (tags[:-1][~first[1:]], tags[1:][~first[1:]]), 1)

    size = len(terms)
    start = np.concatenate([prior, [-8.0], np.zeros(4)])
    theta, moment, square = start.copy(), np.zeros(size + 5), np.zeros(size + 5)
    for step in range(1, steps + 1):
        weights = theta[size] + np.bincount(at, theta[term], n)
        toxic, joint = chain_marginals(weights, first, theta[size + 1:].reshape(2, 2), True)
        off = tags - toxic
        gradient = np.concatenate([np.bincount(term, off[at], size), [off.sum()],
                                   (seen_pairs - joint[~first].sum(0)).ravel()]) - 0.1 * (theta - start)
        moment = 0.9 * moment + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient ** 2
        theta += 0.2 * (moment / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    pairs = theta[size + 1:].reshape(2, 2)
    toxic = chain_marginals(theta[size] + np.bincount(at, theta[term], n), first, pairs)[0]
    evidence = np.array([_evidence(toxic[a:b]) for a, b in zip(starts, ends)])
    return SpanModel(dict(zip(terms, theta[:size].tolist())), float(theta[size]), pairs,
                     *logistic_line(evidence, label))


def toxicity(text: Column, model: SpanModel) -> Column:
    """Struct of score (0 to 1) and spans (character offsets of toxic passages) for every text.

    A null or empty text has no spans and the score of a text without toxic words.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)
    memo: list[_WordWeights] = []

    @F.pandas_udf("score double, spans array<struct<start:int,end:int>>")
    def tag(texts: pd.Series) -> pd.DataFrame:
        model = shared.value
        if not memo:
            memo.append(_WordWeights(model))
        texts = [t or "" for t in texts]
        found = [(model.score(m), [{"start": a, "end": b} for a, b in spans(t, m)] if m.max(initial=0) >= 0.5 else [])
                 for t, m in zip(texts, toxic_words(texts, memo[0], model.pairs))]
        return pd.DataFrame(found, columns=["score", "spans"])

    return tag(text)
