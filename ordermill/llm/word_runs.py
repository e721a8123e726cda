"""Finding stretches of a text whose words repeat with a fixed period, and collapsing them.

A run is a longest stretch in which words one period apart are equal, three periods long or more.
The search follows internal pattern matching. For every power of two b, the text is cut into blocks
of b words. In a run with a period from b to 2b - 1, some block comes again one period later, so the
occurrences of every block are looked up in the window from b to 2b words after it. A suffix array
has all occurrences of a block side by side; a wavelet tree over it gives the next one from any word
on. One or two occurrences are periods to try. Three or more are evenly spaced, because the block
repeats within itself; then the ends of those inner repeats tell the period. Each period tried is
extended to both sides by comparing blocks of falling size.

Only stretches in which every eight words come again in the same text can hold a run, and only these
are searched. Many texts are searched at once; words that stand for their ends keep them apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

FOUND = "runs array<struct<start: long, length: long, period: long>>, collapsed string"
#: Words that are searched at once; a longer text is searched alone.
WORDS_AT_ONCE = 300_000
#: Width of the word groups that must come again, and the least distance of blocks. A run of
#: SHORTEST words or more has such groups throughout and holds a whole block at its start.
GROUP, SHORTEST = 8, 19


class Suffixes:
    """A sequence of numbers, ready for comparing parts of it and finding where they come again.

    `levels[k]` ranks the parts of 2^k numbers from each place on. Levels are added until all parts
    differ, so no two places agree for longer than the last level.
    """

    def __init__(self, values: np.ndarray):
        self.size = len(values)
        rank = np.unique(values, return_inverse=True)[1]
        self.levels = [rank.astype(np.int32)]
        while rank.max(initial=-1) + 1 < self.size:
            width = 1 << len(self.levels) - 1
            following = np.zeros(self.size, np.int64)
            following[:-width] = rank[width:] + 1
            rank = np.unique(rank.astype(np.int64) * (self.size + 1) + following, return_inverse=True)[1]
            self.levels.append(rank.astype(np.int32))
        self.array = np.argsort(rank)
        self.zeros = []  # the wavelet tree: how many places before each have a 0 in the bit of that level
        places = self.array
        for bit in reversed(range(max(1, self.size.bit_length()))):
            one = (places >> bit & 1).astype(bool)
            self.zeros.append((bit, np.concatenate([[0], np.cumsum(~one)]).astype(np.int32)))
            places = np.concatenate([places[~one], places[one]])

    def count_before(self, low: np.ndarray, high: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How many of the suffixes low to high - 1 start before `place`."""
        found = np.zeros(len(low), np.int64)
        for bit, zeros in self.zeros:
            one, a, b = (place >> bit & 1).astype(bool), zeros[low], zeros[high]
            found += np.where(one, b - a, 0)
            low, high = np.where(one, zeros[-1] + low - a, a), np.where(one, zeros[-1] + high - b, b)
        return found

    def start_at(self, low: np.ndarray, high: np.ndarray, index: np.ndarray) -> np.ndarray:
        """The start with this index, from 0, among the sorted starts of suffixes low to high - 1."""
        start = np.zeros(len(low), np.int64)
        for bit, zeros in self.zeros:
            a, b = zeros[low], zeros[high]
            one = index >= b - a
            index = index - np.where(one, b - a, 0)
            start |= one.astype(np.int64) << bit
            low, high = np.where(one, zeros[-1] + low - a, a), np.where(one, zeros[-1] + high - b, b)
        return start

    def equal_after(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """How many numbers from x on equal those from y on, for places x < y."""
        same = np.zeros(len(x), np.int64)
        for k in reversed(range(len(self.levels))):
            inside = np.minimum(y + same, self.size - 1)
            same += (self.levels[k][x + same - (y + same - inside)] == self.levels[k][inside]) * (y + same < self.size) << k
        return same

    def equal_before(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """How many numbers before x equal those before y, for places x < y."""
        same = np.zeros(len(x), np.int64)
        for k in reversed(range(len(self.levels))):
            at = x - same - (1 << k)
            inside = np.maximum(at, 0)
            same += (self.levels[k][inside] == self.levels[k][inside + y - x]) * (at >= 0) << k
        return same


def runs_of(values: np.ndarray, min_words: int) -> np.ndarray:
    """Rows (start, length, period) of the runs in a sequence, in order of start and length."""
    text, found = Suffixes(values), [np.empty((0, 3), np.int64)]
    for k in range(len(text.levels)):
        block = 1 << k
        start = np.arange(0, text.size - 2 * block + 1, max(block, GROUP))
        rank = text.levels[k]
        first = np.concatenate([[0], np.cumsum(np.bincount(rank))])
        again = first[rank[start] + 1] - first[rank[start]] > 1
        start = start[again]
        low, high = first[rank[start]], first[rank[start] + 1]
        skipped = text.count_before(low, high, start + block)
        number = text.count_before(low, high, np.minimum(start + 2 * block, text.size)) - skipped
        start, low, high, skipped, number = (a[number > 0] for a in (start, low, high, skipped, number))
        one = text.start_at(low, high, skipped)
        tried = [(start, one - start)]
        many = number > 1
        start, one, number = start[many], one[many], number[many]
        two = text.start_at(low[many], high[many], skipped[many] + 1)
        tried.append((start[number == 2], (two - start)[number == 2]))
        many = number > 2
        start, one, inner = start[many], one[many], (two - one)[many]
        tried.append((start, one + text.equal_after(one, one + inner) - start - text.equal_after(start, start + inner)))
        tried.append((start, one - text.equal_before(one, one + inner) - start + text.equal_before(start, start + inner)))
        start, period = (np.concatenate(part) for part in zip(*tried))
        fits = (period >= block) & (period < 2 * block) & (start + period < text.size)
        start, period = start[fits], period[fits]
        before = text.equal_before(start, start + period)
        length = before + period + text.equal_after(start, start + period)
        long = length >= np.maximum(min_words, 3 * period)
        found.append(np.column_stack([start - before, length, period])[long])
    rows = np.unique(np.concatenate(found), axis=0)
    # a stretch is also found with multiples of its period; the smallest comes first
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:, :2] != rows[:-1, :2]).any(1)
    return rows[new]


def repeating_stretches(words: np.ndarray, text_of: np.ndarray, min_words: int) -> list[tuple[int, int]]:
    """Where groups of words that come again in the same text follow each other for so long that a
    run could lie there. Hashes may coincide, so a stretch can be given for nothing."""
    if len(words) < min_words:
        return []
    mixed = words.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    for width, factor in ((1, 0xBF58476D1CE4E5B9), (2, 0x94D049BB133111EB), (4, 0xD6E8FEB86659FD93)):
        mixed = mixed[:-width] * np.uint64(factor) + mixed[width:]
    whole = text_of[:len(mixed)] == text_of[GROUP - 1:]
    mixed = (mixed + text_of[:len(mixed)].astype(np.uint64)) * np.uint64(0xFF51AFD7ED558CCD)
    bits = len(words).bit_length() + 2
    bucket = (mixed >> np.uint64(64 - bits)).astype(np.int64)
    live = np.concatenate([[False], whole & (np.bincount(bucket, minlength=1 << bits)[bucket] > 1), [False]])
    # groups of two texts never follow each other: the last ones of a text are not whole
    edges = np.flatnonzero(live[1:] != live[:-1])
    return [(a, b + GROUP - 1) for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()) if b - a > min_words - GROUP]


def runs_in_texts(texts: list[np.ndarray], min_words: int) -> list[list[tuple[int, int, int]]]:
    """The runs (start, length, period) of every text, given as word numbers, in order of start and
    period."""
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    starts = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
    words = np.concatenate([np.empty(0, np.int64), *texts])
    text_of = np.repeat(np.arange(len(texts)), np.diff(starts))
    stretches = repeating_stretches(words, text_of, min_words)
    if not stretches:
        return found
    ends = words.max() + 1 + np.arange(len(stretches))
    joined = np.concatenate([part for (a, b), end in zip(stretches, ends) for part in (words[a:b], [end])])
    begins = np.cumsum([0, *[b - a + 1 for a, b in stretches]])
    runs = runs_of(joined, min_words)
    for (start, length, period), at in zip(runs.tolist(), (np.searchsorted(begins, runs[:, 0], "right") - 1).tolist()):
        place = stretches[at][0] + start - int(begins[at])
        text = int(text_of[place])
        found[text].append((place - int(starts[text]), length, period))
    return [sorted(runs, key=lambda run: (run[0], run[2])) for runs in found]


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The words joined by single spaces, without those that any run repeats."""
    if runs:
        dropped = np.zeros(len(words), bool)
        for start, length, period in runs:
            dropped[start + period:start + length] = True
        words = [words[i] for i in np.flatnonzero(~dropped)]
    return b" ".join(words).decode("utf-8")


class _Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def word_runs(text: Column, min_words: int = 24) -> Column:
    """Struct of runs and collapsed for every text.

    Words stand between ASCII white space. A run is a stretch of min_words or more, and of three
    periods or more, that no neighbouring word extends; its period is the smallest one. `collapsed`
    is the text without the words that some run has after its first period, joined by single spaces. A
    null, empty or blank text has no runs and collapses to an empty text.
    """
    if min_words < SHORTEST:
        raise ValueError(f"min_words must be {SHORTEST} or more")

    def search(texts: list[list[bytes]]) -> pd.DataFrame:
        numbers = _Numbers()
        coded = [np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)) for words in texts]
        runs = runs_in_texts(coded, min_words)
        return pd.DataFrame({"runs": runs, "collapsed": [collapse(w, r) for w, r in zip(texts, runs)]})

    @F.pandas_udf(FOUND)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            held, size = [], 0
            for text in batch:
                held.append((text or "").encode("utf-8").split())
                size += len(held[-1])
                if size > WORDS_AT_ONCE:
                    yield search(held)
                    held, size = [], 0
            if held:
                yield search(held)

    return find(text)
