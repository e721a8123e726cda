"""Near-duplicate documents by SimHash, through an inverted index of positional bytes.

Two 64-bit fingerprints that differ in at most b bits agree in at least 8 - b of their eight
bytes. The index therefore keeps one posting list for every choice of 8 - b byte positions
and their values: two fingerprints meet in a list exactly when the tally of positional bytes
they share reaches that guaranteed minimum. Pairs that meet are verified by their bit distance.

Equal fingerprints are merged first, so a group of exact copies costs one posting. All
fingerprints of one list differ in b bytes at most; a list cannot hold more than 256**b of them,
and each task walks its lists with a search that returns a spanning forest, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.columns import free_name
from ordermill.llm.components import smallest_reachable
from ordermill.operators.ranking import ensure_checkpoint_dir

HASH_SEED = 42


def text_fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The signed 64-bit SimHash of a text's word shingles, repeats included.

    A-Z are lower-cased, words end at ASCII white space. A text with fewer words than a shingle
    is one shingle; a text without words (null too) has fingerprint 0.
    """
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        hashes = [xxhash.xxh64_intdigest(joined, HASH_SEED)]
    else:
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        starts = np.concatenate(([0], ends[:-1]))[:len(words) - shingle_words + 1]
        hashes = [xxhash.xxh64_intdigest(joined[a:b], HASH_SEED)
                  for a, b in zip(starts.tolist(), (ends[shingle_words - 1:] - 1).tolist())]
    counts = np.zeros(64, np.int64)
    values = np.fromiter(hashes, np.uint64, len(hashes))
    for at in range(0, len(values), 255):  # sums of up to 255 bits fit a byte
        bits = np.unpackbits(values[at:at + 255].view(np.uint8), bitorder="little")
        counts += bits.reshape(-1, 64).sum(0, dtype=np.uint8)
    return int(np.packbits(counts * 2 > len(values), bitorder="little").view(np.int64)[0])


def fingerprint_column(text: Column, shingle_words: int = 3) -> Column:
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return fingerprints(text)


def linked_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (left, right) that connect every two ids whose fingerprints are within max_bits.

    `prints` has (fingerprint, id) with distinct fingerprints. The links join the same
    components as all close pairs do, but are at most one fewer per posting list than its ids.
    """
    postings = F.array(*[
        F.xxhash64(F.lit(k), F.col("fingerprint").bitwiseAND(F.lit(_byte_mask(kept))))
        for k, kept in enumerate(combinations(range(8), 8 - max_bits))])
    lists = (prints.select(F.explode(postings).alias("posting"), "fingerprint", "id")
             .repartition("posting").sortWithinPartitions("posting"))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for posting, prints_, ids in _whole_lists(batches):
            left, right = _forest(posting, prints_.view(np.uint64), ids, max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(left), pa.array(right)], ["left", "right"])

    return lists.mapInArrow(walk, "left long, right long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id, fingerprint (long) and component_id.

    component_id is the smallest id reachable over links of at most max_bits differing bits,
    the row's own included. Rows with equal ids are all kept; a null id never names a component,
    so a component of null ids only has a null component_id. Other columns are not carried.
    """
    prints = docs.select(F.col(id_col).alias("id"),
                         fingerprint_column(F.col(text_col), shingle_words).alias("fingerprint"))
    ensure_checkpoint_dir(docs.sparkSession)
    prints = prints.checkpoint()
    classes = prints.groupBy("fingerprint").agg(F.min("id").alias("id"))
    found = smallest_reachable(
        linked_fingerprints(classes.where(F.col("id").isNotNull()), max_bits), "left", "right")
    classes = classes.join(found, F.col("id") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id"))
    return prints.join(classes, "fingerprint").select(
        F.col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3,
                         text_col: str = "text") -> DataFrame:
    """The first row of docs in each component of near-duplicates; all columns stay.

    `docs` must give the same rows in the same partitions when it is read again, as stored
    tables do: rows are told apart by their place in the scan, so that of repeated rows and
    rows with equal or null ids exactly one stays as well.
    """
    place = free_name(docs, "place")
    placed = docs.withColumn(place, F.monotonically_increasing_id())
    found = near_duplicates(placed, shingle_words, max_bits, place, text_col)
    kept = found.where(F.col(place) == F.col("component_id")).select(place)
    return placed.join(kept, place, "left_semi").select(*[placed[c] for c in docs.columns])


def _byte_mask(positions: tuple[int, ...]) -> int:
    mask = sum(0xFF << 8 * p for p in positions)
    return mask - (1 << 64) if mask >> 63 else mask


def _whole_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """The sorted postings in pieces that never part a list; one list at most is held back."""
    held: list[list[np.ndarray]] = []
    for batch in batches:
        columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        if not len(columns[0]):
            continue
        last = int(np.searchsorted(columns[0], columns[0][-1]))
        if last == 0 and (not held or held[-1][0][0] == columns[0][0]):
            held.append(columns)
            continue
        held.append([c[:last] for c in columns])
        yield [np.concatenate(c) for c in zip(*held)]
        held = [[c[last:] for c in columns]]
    if held:
        yield [np.concatenate(c) for c in zip(*held)]


def _forest(posting: np.ndarray, prints: np.ndarray, ids: np.ndarray,
            max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that span the close fingerprints of each list."""
    edges = np.flatnonzero(np.diff(posting)) + 1
    starts, ends = np.concatenate(([0], edges)), np.concatenate((edges, [len(posting)]))
    two = starts[ends - starts == 2]
    two = two[np.bitwise_count(prints[two] ^ prints[two + 1]) <= max_bits]
    left, right = [ids[two]], [ids[two + 1]]
    for a, b in zip(starts[ends - starts > 2].tolist(), ends[ends - starts > 2].tolist()):
        x, y = _spanning_links(prints[a:b], max_bits)
        left.append(ids[a:b][x])
        right.append(ids[a:b][y])
    return np.concatenate(left), np.concatenate(right)


@lru_cache(maxsize=64)
def _bit_patterns(free: tuple[int, ...], max_bits: int) -> np.ndarray:
    return np.array([sum(c) for n in range(1, max_bits + 1) for c in combinations(free, n)],
                    np.uint64)


def _spanning_links(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Breadth-first search over one list; a step costs the rows not yet reached, or the number
    of bit patterns within reach if that is smaller."""
    order = np.argsort(prints)
    prints = prints[order]
    varying = np.bitwise_or.reduce(prints ^ prints[0])
    free = [1 << i for i in range(64) if int(varying) >> i & 1]
    flips = _bit_patterns(tuple(free), max_bits)
    todo = np.ones(len(prints), bool)
    left, right = [], []
    for root in range(len(prints)):
        if not todo[root]:
            continue
        todo[root] = False
        queue = [root]
        while queue:
            at = queue.pop()
            if len(prints) <= len(flips):
                near = np.flatnonzero(todo)
                near = near[np.bitwise_count(prints[near] ^ prints[at]) <= max_bits]
            else:
                near = np.minimum(np.searchsorted(prints, prints[at] ^ flips), len(prints) - 1)
                near = near[(prints[near] == prints[at] ^ flips) & todo[near]]
            todo[near] = False
            queue.extend(near.tolist())
            left.append(np.full(len(near), at))
            right.append(near)
    return order[np.concatenate(left)], order[np.concatenate(right)]
