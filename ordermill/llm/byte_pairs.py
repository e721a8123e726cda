"""Byte-level BPE encoding and decoding of whole texts, split at forced boundaries.

A merge can only join bytes that stand next to each other inside some vocabulary token. Where
two neighbouring bytes of a text never do, every encoding has a token boundary. The text is cut
at such places, each fragment is encoded on its own, and the ids are concatenated. Fragments are
short and repeat, so each task encodes a distinct fragment once while it remembers it.

The tokenizer also splits texts by a pattern before it merges. Cuts are only made where that
pattern gives the same pieces on both sides: after a character that is not white space, and not
before an apostrophe, which could start a contraction.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

REMEMBERED_FRAGMENTS, REMEMBERED_BYTES = 200_000, 64
#: Texts whose ids a task holds before it hands them on.
TEXTS_PER_PIECE = 256
ODD_SPACE = re.compile(r"[^\S\t-\r ]")


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class FragmentCodec:
    """Encodes and decodes with a tokenizer file of the tokenizers library."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        spec, alphabet = json.loads(tokenizer_json), byte_alphabet()
        added = [t["content"] for t in spec["added_tokens"]]
        tokens = [bytes(alphabet[c] for c in t) for t in spec["model"]["vocab"] if t not in added]
        self.cut = np.ones((256, 256), bool)
        for token in [*tokens, *(t.encode() for t in added)]:
            inner = np.frombuffer(token, np.uint8)
            self.cut[inner[:-1], inner[1:]] = False
        space = [*range(0x09, 0x0E), *range(0x1C, 0x21)]
        self.cut[space, :] = False
        self.cut[:, ord("'")] = False
        self.cut[:, 0x80:0xC0] = False  # never inside a character
        self.ids = _FragmentIds(self.tokenizer)

    def fragments(self, text: str) -> list[bytes]:
        data = text.encode("utf-8")
        codes = np.frombuffer(data, np.uint8)
        cuts = self.cut[codes[:-1], codes[1:]]
        if ODD_SPACE.search(text):  # white space of several bytes: cut after ASCII only
            cuts &= codes[:-1] < 0x80
        at = [0, *(np.flatnonzero(cuts) + 1).tolist(), len(data)]
        return [data[a:b] for a, b in zip(at, at[1:])]

    def encode_decode(self, text: str) -> tuple[str, int, str]:
        """The ids joined by commas, their number, and the text decoded from them."""
        if not text:
            return "", 0, ""
        parts = self.fragments(text)
        if len(self.ids) + len(self.ids.altered) > REMEMBERED_FRAGMENTS:
            self.ids.clear()
            self.ids.altered.clear()
        ids = ",".join(map(self.ids.__getitem__, parts))
        altered = self.ids.altered
        decoded = text if not altered else "".join([altered.get(p) or p.decode("utf-8") for p in parts])
        return ids, ids.count(",") + 1, decoded


class _FragmentIds(dict):
    """From a fragment to its ids, encoded when first asked for; long fragments, which seldom
    come again, are not remembered.

    Every fragment is decoded again as well; `altered` has those that come back as another text.
    """

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        self.altered: dict[bytes, str] = {}

    def __missing__(self, fragment: bytes) -> str:
        text = fragment.decode("utf-8")
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        decoded = self.tokenizer.decode(ids, skip_special_tokens=False)
        if decoded != text:
            self.altered[fragment] = decoded
        found = ",".join(map(str, ids))
        if len(fragment) <= REMEMBERED_BYTES:
            self[fragment] = found
        return found


def encode_decode(text: Column, tokenizer_json: str) -> Column:
    """Struct of ids (decimal, joined by commas), n_tokens and decoded for every text.

    `tokenizer_json` is the content of a byte-level BPE file of the tokenizers library. Special
    tokens are not added; their strings in a text are encoded as the tokenizer does. A null or
    empty text has no ids and decodes to an empty text.
    """
    @F.pandas_udf("ids string, n_tokens long, decoded string")
    def code(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        codec = FragmentCodec(tokenizer_json)
        for texts in batches:
            for at in range(0, len(texts), TEXTS_PER_PIECE):
                yield pd.DataFrame([codec.encode_decode(t or "") for t in texts.iloc[at:at + TEXTS_PER_PIECE]],
                                   columns=["ids", "n_tokens", "decoded"])

    return code(text)


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer file's content; by default byte_bpe_50k.json in the folder $TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        return f.read()
