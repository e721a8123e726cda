"""A bounded sample of labelled texts for fitting a classifier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.operators.ranking import ensure_checkpoint_dir

SAMPLE_SEED = 7


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, per_class: int,
                    learn_from: Column | None = None, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """(label, text) of at most per_class documents labelled 1 and as many labelled 0.

    The choice follows a hash of the id, so it is the same on every run. `learn_from` is a
    condition on the labels table; rows with other labels or a null id are left out. Only the
    chosen ids, at most 2 * per_class, are sent to the tasks that scan the documents. The sample
    is stored in the checkpoint folder, since fitting reads it more than once.
    """
    usable = labels.where(F.col(id_col).isNotNull() & (learn_from if learn_from is not None else F.lit(True)))
    chosen = [usable.where(F.col(label_col) == value)
              .select(F.col(id_col).alias("chosen_id"), F.lit(value).alias("label"))
              .orderBy(F.xxhash64("chosen_id", F.lit(SAMPLE_SEED)), "chosen_id").limit(per_class)
              for value in (0, 1)]
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    ensure_checkpoint_dir(docs.sparkSession)
    return (texts.join(F.broadcast(chosen[0].union(chosen[1])), F.col("id") == F.col("chosen_id"))
            .select("label", "text").checkpoint())
