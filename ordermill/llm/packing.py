"""Packing token sequences of limited length from documents, by best-two-fit.

Documents are tokenized and cut into pieces no longer than a sequence. A bin is filled greedily
with the longest piece that still fits. Its smallest piece is then exchanged for two unpacked
ones, if those fill the bin further.

Only the length of a piece matters to this choice, so the bins are planned on how many pieces
there are of each length. That table has as many rows as a sequence has tokens, whatever the size
of the corpus, and one planned bin stands for all bins filled alike. The pieces are then numbered
in order of length over all tasks, and a piece's number gives its place.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.byte_pairs import byte_alphabet
from ordermill.llm.columns import free_name
from ordermill.operators.ranking import number_rows
from ordermill.sinks.warehouse_store import scratch_root

PIECES = "array<struct<piece: int, start: long, length: long, ids: binary>>"
#: Texts, and characters of texts, whose ids a task holds before it hands them on.
TEXTS_AT_ONCE, CHARACTERS_AT_ONCE = 512, 4_000_000

#: How byte-level tokenizers split a text before they merge bytes. Only texts with two white-space
#: characters in a row need the second pattern, which is slower.
SPACE_RUN = re.compile(r"\s\s")
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"
SPACE_RUN_SPLIT_PATTERN = SPLIT_PATTERN.replace(r"|\s+", r"|\s+(?!\S)|\s+")


def merge_ranks(tokenizer_json: str) -> dict[bytes, int] | None:
    """The vocabulary as byte strings with merge ranks, if ranks alone give the tokenizer's ids.

    They do if merges are listed in the order of the ids they make, and every token is built from
    its own bytes by them: then two neighbours that form a token are always a listed merge. None is
    returned for all other files, and for those with another way to split or change a text.
    """
    from tokenizers import Tokenizer

    spec, alphabet = json.loads(tokenizer_json), byte_alphabet()
    model, split = spec["model"], spec["pre_tokenizer"] or {}
    plain = (spec["normalizer"] is None and model["type"] == "BPE" and split.get("type") == "ByteLevel"
             and split.get("use_regex", True) and not split["add_prefix_space"]
             and not any(model.get(option) for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")))
    if not plain:
        return None
    vocabulary, added = model["vocab"], {t["content"] for t in spec["added_tokens"]}
    made = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    tokens = {t: i for t, i in vocabulary.items() if t not in added}
    build = Tokenizer.from_str(tokenizer_json).model.tokenize
    if made != sorted(made) or any([part.id for part in build(t)] != [i] for t, i in tokens.items()):
        return None
    return {bytes(alphabet[c] for c in t): i for t, i in tokens.items()}


class TextEncoder:
    """From a text to its token ids as 32-bit integers, as the tokenizer gives them.

    With merge ranks a much faster library encodes all texts but those that hold an added token.
    """

    def __init__(self, tokenizer_json: str, ranks: dict[bytes, int] | None = None):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.added = [t["content"] for t in json.loads(tokenizer_json)["added_tokens"]]
        self.fast = ranks and [tiktoken.Encoding(pattern, pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
                               for pattern in (SPLIT_PATTERN, SPACE_RUN_SPLIT_PATTERN)]

    def encode(self, text: str) -> bytes:
        if self.fast and not any(token in text for token in self.added):
            return array("I", self.fast[bool(SPACE_RUN.search(text))].encode_ordinary(text)).tobytes()
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


def token_pieces(text: Column, tokenizer_json: str, capacity: int = 1024, end_id: int = 2) -> Column:
    """Every text's token ids and an end token, as an array of pieces of at most `capacity` ids.

    A piece has its number, its start in the text's ids, its length, and the ids as little-endian
    32-bit integers. Only texts with more ids are cut; all their pieces but the first are full. A
    null or empty text is one piece with the end token alone.
    """
    end, ranks = array("I", [end_id]).tobytes(), merge_ranks(tokenizer_json)

    def cut(ids: bytes) -> list[tuple]:
        size = len(ids) // 4
        starts = [0, *range((size - 1) % capacity + 1, size, capacity)]
        return [(n, a, b - a, ids[4 * a:4 * b]) for n, (a, b) in enumerate(zip(starts, [*starts[1:], size]))]

    @F.pandas_udf(PIECES)
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = TextEncoder(tokenizer_json, ranks)
        for texts in batches:
            held, size = [], 0
            for text in texts:
                held.append(cut((encoder.encode(text) if text else b"") + end))
                size += len(text or "")
                if len(held) >= TEXTS_AT_ONCE or size > CHARACTERS_AT_ONCE:
                    yield pd.Series(held)
                    held, size = [], 0
            if held:
                yield pd.Series(held)

    return encode(text)


def fill_bin(left: Counter, lengths: list[int], capacity: int) -> Counter:
    """The lengths that one bin takes from those left; `lengths` has them in rising order."""
    taken, gap = Counter(), capacity
    at = bisect_right(lengths, gap) - 1
    while at >= 0:
        length = lengths[at]
        fits = min(gap // length, left[length])
        taken[length] += fits
        gap -= fits * length
        at = min(at, bisect_right(lengths, gap)) - 1
    smallest = min(taken)
    if gap and taken.total() > 1:
        best, pair, room = smallest, None, gap + smallest
        low, high = 0, bisect_right(lengths, room) - 1
        while low <= high:  # the two pieces with the largest sum within the room
            x, y = lengths[low], lengths[high]
            if x + y > room or left[y] == taken[y]:
                high -= 1
            elif left[x] - taken[x] < (2 if x == y else 1):
                low += 1
            else:
                if x + y > best:
                    best, pair = x + y, (x, y)
                low += 1
        if pair:
            taken[smallest] -= 1
            taken.update(pair)
    return +taken


def plan_bins(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places for counts[length] pieces of every length: rows (length, first, each, bin, offset).

    The pieces of a length are numbered from 0. Those from `first` up to the next row's go to the
    bins from `bin` on, `each` of them to a bin, one behind the other from `offset`. Equal bins are
    planned once: every step uses up a length, or leaves fewer pieces of it than one bin holds.
    """
    left, used = Counter(counts), Counter()
    lengths, plan, first_bin = sorted(+left), [], 0
    while lengths:
        taken = fill_bin(left, lengths, capacity)
        bins, offset = min(left[length] // each for length, each in taken.items()), 0
        for length, each in taken.items():
            plan.append((length, used[length], each, first_bin, offset))
            offset += each * length
            used[length] += bins * each
            left[length] -= bins * each
            if not left[length]:
                lengths.remove(length)
        first_bin += bins
    return sorted(plan)


def pack(pieces: DataFrame, length_col: str, order: list[str], capacity: int = 1024) -> DataFrame:
    """Every row of `pieces` with struct `place`: its sequence_id and its offset there.

    Lengths are whole numbers from 1 to `capacity`; others raise an error. `order` names columns that
    tell rows of one length apart; equal rows are packed one by one. The rows of a sequence leave no
    gap between them. An empty table stays empty. The struct's name gets underscores in front if the
    table has such a column. `pieces` is read three times, so it should be stored.
    """
    counts = {r[0]: r[1] for r in pieces.groupBy(length_col).count().limit(capacity + 1).collect()}
    if any(length is None or not 1 <= length <= capacity for length in counts):
        raise ValueError(f"{length_col} has values outside 1 to {capacity}")
    before, total = {}, 0
    for length in sorted(counts):
        before[length], total = total, total + counts[length]
    plan = plan_bins(counts, capacity)
    first = np.array([before[length] + at for length, at, *_ in plan], np.int64)
    each, first_bin, offset = (np.array([row[i] for row in plan], np.int64) for i in (2, 3, 4))

    @F.pandas_udf("sequence_id long, offset long")
    def place(number: pd.Series, length: pd.Series) -> pd.DataFrame:
        row = np.searchsorted(first, number, "right") - 1
        within = number.to_numpy() - first[row]
        return pd.DataFrame({"sequence_id": first_bin[row] + within // each[row],
                             "offset": offset[row] + within % each[row] * length.to_numpy()})

    number, name = free_name(pieces, "number"), free_name(pieces, "place")
    numbered = number_rows(pieces, [F.col(length_col), *map(F.col, order)], number, start=0)
    return numbered.withColumn(name, place(number, length_col)).drop(number)


def pack_documents(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = 1024, end_id: int = 2, with_ids: bool = True) -> DataFrame:
    """Tokenize documents and pack them: id, piece, start, length, ids_crc32, sequence_id, offset, ids.

    Without `with_ids` the ids are not stored, only their checksum. Rows with a null or repeated id
    are packed like any other.
    """
    pieces = docs.select(F.col(id_col), F.explode(token_pieces(F.col(text_col), tokenizer_json, capacity, end_id))
                         .alias("cut"))
    pieces = pieces.select(id_col, "cut.piece", "cut.start", "cut.length", F.crc32("cut.ids").alias("ids_crc32"),
                           *([F.col("cut.ids").alias("ids")] if with_ids else []))
    path = scratch_root(docs.sparkSession, "pieces")
    pieces.write.parquet(path)
    stored = docs.sparkSession.read.schema(pieces.schema).parquet(path)
    packed = pack(stored, "length", [id_col, "piece"], capacity)
    return packed.select(*[c for c in stored.columns if c != "ids"], "place.sequence_id", "place.offset",
                         *(["ids"] if with_ids else []))


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences: sequence_id and its token ids as little-endian 32-bit integers."""
    parts = packed.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
    joined = F.aggregate("parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    return parts.select("sequence_id", joined.alias("ids"))
