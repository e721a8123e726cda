"""Quality rules whose thresholds follow the data of each language and source.

Some rules have fixed limits: a text with too few words, or with too many words inside repeated
passages, fails everywhere. The others compare shares of a text (symbols, repeated lines,
characters per word) with what is usual where it comes from. Mergeable quantile
sketches are built per language and source in one aggregation, and merged for each language and for
all documents. A share fails above the upper quartile plus a multiple of the spread between the
quartiles, with a least allowance for shares that are mostly zero. The fewer documents a group has, the
more its limit leans on that of its language, and a rare language's on that of all documents.

Where more than a quarter of a source is junk, its upper quartile is junk too. The limit is therefore
held to what is usual in the language and in all documents, measured from the median. Only a source
whose lower quartile is high as well, such as one of tables, may exceed that, by the same multiple.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.operators.ranking import ensure_checkpoint_dir, join_null_safe

WINDOW_WORDS = 5
MIN_WORDS, MAX_REPEATED_PERCENT = 10, 20
SPREAD = 5.0
#: With so many documents a group's own limit counts for half.
HALF_TRUSTED = 50
#: The least allowance above the upper quartile, for each adaptive share.
ALLOWANCE = {"symbol_share": 0.05, "dup_line_share": 0.5, "chars_per_word": 0.5}
SYMBOLS = re.compile(r"[#*$%&|<>]+")
SPACE = re.compile(r"[ \t-\r]+")
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_lines long, n_repeat_words long"


def _split(text: str) -> list[str]:
    return [w for w in SPACE.split(text) if w]


def repeated_words(words: list[str], window: int = WINDOW_WORDS) -> int:
    """Words covered by windows of that many words that occur twice or more in the text."""
    if len(words) <= window:
        return 0
    numbers: dict[str, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    keys = ids[:len(ids) - window + 1]
    for k in range(1, window):
        if (int(keys.max()) + 1) * len(numbers) >= 2 ** 62:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * len(numbers) + ids[k:len(ids) - window + 1 + k]
    _, which, count = np.unique(keys, return_inverse=True, return_counts=True)
    starts = (count[which] > 1).astype(np.int64)
    covered = np.convolve(starts, np.ones(window, np.int64))
    return int((covered > 0).sum())


def measure_text(text: str | None) -> tuple[int, int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines, lines with a word, repeated words."""
    text = text or ""
    words = _split(text)
    lines = [line for line in text.split("\n") if SPACE.sub("", line)] if "\n" in text else text[:1] and [text]
    return (len(words), sum(map(len, words)), sum(map(len, SYMBOLS.findall(text))),
            len(lines) - len(set(lines)), len(lines), repeated_words(words))


def measures(text: Column) -> Column:
    @F.pandas_udf(MEASURES)
    def measure(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure_text(t) for t in texts], columns=[m.split()[0] for m in MEASURES.split(", ")])

    return measure(text)


def apply_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", language_col: str = "lang",
                source_col: str = "source") -> DataFrame:
    """One row per input row: id, the measures, base_failed and kept.

    A null or empty text has no words and fails. Null languages and sources form groups of their
    own. Repeated rows are judged alike. Other columns are not carried.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    n, repeated = F.col("n_words"), F.col("n_repeat_words")
    share = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    measured = (docs.select(F.col(id_col).alias("id"), F.col(language_col).alias("language"),
                            F.col(source_col).alias("source"), measures(F.col(text_col)).alias("m"))
                .select("id", "language", "source", "m.*")
                .withColumns({"base_failed": (n < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n),
                              "symbol_share": F.col("n_symbols") / F.greatest("word_chars", F.lit(1)),
                              "dup_line_share": share("n_dup_lines", "n_lines"),
                              "chars_per_word": share("word_chars", "n_words")})
                .checkpoint())
    limits = _limits(measured.where(~F.col("base_failed")))
    judged = join_null_safe(measured, limits, ["language", "source"], "left")
    usual = ~F.greatest(*[F.coalesce(F.col(m) > F.col(f"{m}_limit"), F.lit(False)) for m in ALLOWANCE])
    return judged.select(F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", (~F.col("base_failed") & usual).alias("kept"))


def _limits(measured: DataFrame) -> DataFrame:
    """The limit of each share for every language and source."""
    groups = measured.groupBy("language", "source").agg(
        F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(m).alias(m) for m in ALLOWANCE])
    merged = lambda df: df.agg(F.sum("n").alias("n_wide"), *[F.kll_merge_agg_double(m).alias(f"{m}_wide") for m in ALLOWANCE])
    languages = merged(groups.groupBy("language"))
    everything = languages.agg(*[F.kll_merge_agg_double(f"{m}_wide").alias(f"{m}_all") for m in ALLOWANCE])
    table = join_null_safe(groups, languages, ["language"]).crossJoin(F.broadcast(everything))  # one row
    trust = lambda n: F.col(n) / (F.col(n) + HALF_TRUSTED)
    blend = lambda n, own, wider: trust(n) * own + (1 - trust(n)) * wider
    limits = []
    for m, least in ALLOWANCE.items():
        quartiles = lambda of: [F.kll_sketch_get_quantile_double(of, F.lit(q)) for q in (0.25, 0.5, 0.75)]
        above = lambda usual, spread: usual + F.greatest(SPREAD * spread, F.lit(least))
        group, wide, every = map(quartiles, (m, f"{m}_wide", f"{m}_all"))
        own, language, overall = [above(high, high - low) for low, _, high in (group, wide, every)]
        limit = blend("n", own, blend("n_wide", language, overall))
        language, overall = [above(middle, middle - low) for low, middle, _ in (wide, every)]
        usual = F.least(blend("n_wide", language, overall), overall)
        low = blend("n", group[0], blend("n_wide", wide[0], every[0]))
        limits.append(F.least(limit, F.greatest(usual, SPREAD * low + least)).alias(f"{m}_limit"))
    return table.select("language", "source", *limits)
