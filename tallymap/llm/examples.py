"""Bounded samples of labelled documents for training classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, crc32, lit

from tallymap.llm.frames import column, sanitize_text, uniform_hash
from tallymap.staging import stage

MAX_EXAMPLES = 100_000
FOLDS = 5


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return a predicate for a deterministic 20% of ids, held out for evaluation. It is false for null ids."""
    return coalesce(
        crc32(column(id_col).cast("string").cast("binary")) % FOLDS == 0, lit(False)
    )


def sample_labelled_examples(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_examples: int = MAX_EXAMPLES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the ``text`` and boolean ``label`` of at most ``max_examples`` labelled ids, sampled by id hash.

    The limit allows the labels to be broadcast, so no text is shuffled. Null ids and null labels are dropped.
    An id with conflicting labels is treated as positive.
    """
    valid_labels = labels.select(
        column(id_col).alias("id"), (column(label_col).cast("int") > 0).alias("label")
    ).dropna()
    by_id = valid_labels.groupBy("id").agg(F.max("label").alias("label"))
    id_hash = uniform_hash("id")
    # Pre-filter so that each task does not send ``max_examples`` rows to the single task that applies the limit.
    sampled = (
        by_id.filter(id_hash * by_id.count() < 2 * max_examples + 100)
        .orderBy(id_hash, "id")
        .limit(max_examples)
    )
    texts = docs.select(column(id_col).alias("id"), column(text_col).alias("text"))
    return texts.join(broadcast(stage(sampled)), "id").select(
        sanitize_text("text").alias("text"), "label"
    )
