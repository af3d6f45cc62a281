"""Data selection by cross-entropy difference (Moore and Lewis, 2010).

Two bigram models are fitted from exact counts: one on the target documents and one on the whole corpus (the
background). They use the same order, smoothing and vocabulary, and background counts are scaled to the target's size.
A document resembles the target if its per-token cross-entropy is lower under the target model than the background.

Both models use Dirichlet smoothing, with counts c over N tokens and V symbols::

    P(w | v) = (c(v, w) + s * P(w)) / (c(v) + s)        P(w) = (c(w) + 1) / (N + V)

The vocabulary and the bigram counts both grow with the corpus, so only their most frequent entries are broadcast.
Bigrams are therefore scored in one of three ways, all from exact counts:

- *Hot* bigrams are the most frequent. Their counts are broadcast, and they are scored map-side.
- *Cold* bigrams are the remaining pairs of frequent words (the head). They are exploded into rows and counted by Spark.
  Those rows are larger than the text, so they are processed in passes, with shuffle files released between passes.
- *Rare* bigrams have a word outside the head. They are joined with the remaining words (the tail) and then counted.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    inline,
    lit,
    monotonically_increasing_id,
    nullif,
    when,
)

from tallymap.llm.frames import MIN_LONG, chunk_slices, column, share, sanitize_text
from tallymap.llm.words import (
    NON_WHITESPACE,
    Words,
    byte_set,
    find_sorted,
    flatten_bytes,
    hash_strings,
    is_in,
    sum_runs,
)
from tallymap.staging import releasing_shuffles, stage

SMOOTHING = 200.0
# Minimum corpus frequency for a word to be in the vocabulary, regardless of corpus size.
MIN_COUNT = 2
MAX_BROADCAST_WORDS = 2**20
MAX_BROADCAST_BIGRAMS = 2**19
# Each pass rescans the texts, but only needs disk space for its share of the cold bigrams.
COLD_PASSES = 3
TOKENS_PER_COLD_TASK = 3_000_000

_BOUNDARY, _UNKNOWN = 0, 1
_SAMPLED_TOKENS_PER_HOT_BIGRAM = 16
# Losses are summed as fixed-point integers at this scale, so the result does not depend on summation order.
_UNITS_PER_BIT = 2**16
_MODELS = ("target", "background")
_WORD_COUNTS_SCHEMA = "word bigint, target bigint, background bigint"
_DOC_COUNTS_SCHEMA = (
    "id bigint, length bigint, in_target bigint, times bigint, word_times bigint"
)


@dataclass(frozen=True)
class _Vocabulary:
    """The head vocabulary: sorted word ``hashes``, their symbols plus the unknown symbol, and counts for both models.

    ``size`` is the total number of symbols, including the tail.
    """

    hashes: np.ndarray
    symbols: np.ndarray
    counts: np.ndarray
    tokens: tuple[int, int]
    size: int

    @property
    def width(self) -> int:
        """The number of symbols, excluding the tail."""
        return self.counts.shape[1]

    def pair(self, previous: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Encode each head bigram as a single integer key."""
        return previous * self.width + word


def cross_entropy_difference(
    docs: DataFrame,
    is_target: Column,
    smoothing: float = SMOOTHING,
    max_broadcast_bigrams: int = MAX_BROADCAST_BIGRAMS,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Score all documents against those for which ``is_target`` is true. To use an external target, union it in.

    Returns ``doc_id``, ``n_tokens``, ``target_entropy`` and ``background_entropy`` in bits per token, and their
    difference ``score``, where lower means closer to the target. Scoring is leave-one-out: a row's own counts are
    excluded from both models, so being in the target is no advantage.

    Tokens are lowercased words and runs of punctuation, plus an out-of-vocabulary token and a boundary token. A null
    or empty text consists of only the boundary token. Rows with the same id, including null, are aggregated into one
    output row. If the target is empty, both models are uniform and all scores are 0.

    ``max_broadcast_bigrams`` and ``max_broadcast_words`` affect the query plan but not the scores.
    """
    spark = docs.sparkSession
    corpus = docs.select(
        coalesce(column(id_col).cast("bigint"), lit(MIN_LONG)).alias("id"),
        sanitize_text(text_col).alias("text"),
        coalesce(is_target, lit(False)).cast("bigint").alias("target"),
    )
    with releasing_shuffles(spark):
        losses = _staged_losses(
            corpus, smoothing, max_broadcast_bigrams, max_broadcast_words
        )
    totals = _sum_losses_by_id(losses)
    target_entropy, background_entropy = (
        F.col(name) / _UNITS_PER_BIT / F.col("n") for name in _MODELS
    )
    return totals.select(
        nullif("id", lit(MIN_LONG)).alias("doc_id"),
        F.col("n").alias("n_tokens"),
        target_entropy.alias("target_entropy"),
        background_entropy.alias("background_entropy"),
        (target_entropy - background_entropy).alias("score"),
    )


def _staged_losses(
    corpus: DataFrame,
    smoothing: float,
    max_broadcast_bigrams: int,
    max_broadcast_words: int,
) -> DataFrame:
    """Return partial sums of each id's token count and its losses under both models, in a few rows per id."""
    spark = corpus.sparkSession
    vocabulary, tail = _fit_vocabulary(corpus, max_broadcast_words)
    vocabulary_bc = share(spark, vocabulary)
    head = broadcast(_head_table(spark, vocabulary_bc))
    hot_index = share(
        spark, _select_hot_bigrams(corpus, vocabulary_bc, max_broadcast_bigrams)
    )
    hot_counts = share(spark, _count_hot_bigrams(corpus, vocabulary_bc, hot_index))

    hot_scores = _map_chunks(
        corpus,
        lambda chunk: _score_hot_bigrams(
            chunk, vocabulary_bc.value, hot_index.value, hot_counts.value, smoothing
        ),
        "id bigint, n bigint, target bigint, background bigint, "
        f"rare array<struct<{_DOC_COUNTS_SCHEMA}, previous bigint, word bigint>>",
    )
    hot_scores = stage(hot_scores.withColumn("row", monotonically_increasing_id()))
    rare = _join_pair_counts(
        _join_tail(hot_scores.select("row", inline("rare")), head, tail, vocabulary),
        "previous",
        "word",
    )

    # A text emits a partial sum in every partition holding one of its bigrams, so use only as many as memory requires.
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        vocabulary.tokens[1] // (COLD_PASSES * TOKENS_PER_COLD_TASK) + 1,
    )

    def count_cold_bigrams(pass_idx: int) -> DataFrame:
        schema = f"{_DOC_COUNTS_SCHEMA}, pair bigint"
        cold = _map_chunks(
            corpus,
            lambda chunk: _extract_cold_bigrams(
                chunk, vocabulary_bc.value, hot_index.value, pass_idx
            ),
            schema,
        )
        with_counts = _with_pair_counts(cold.repartition(n_partitions, "pair"), "pair")
        return with_counts.join(head, F.col("pair") % vocabulary.width == F.col("word"))

    losses = hot_scores.select("id", "n", *_MODELS)
    for bigrams in (*map(count_cold_bigrams, range(COLD_PASSES)), rare):
        losses = losses.unionByName(
            stage(_sum_losses_by_id(_score_rows(bigrams, vocabulary, smoothing)))
        )
    return losses


def _sum_losses_by_id(losses: DataFrame) -> DataFrame:
    return losses.groupBy("id").agg(*_sum_columns("n", *_MODELS))


def _tokenize(texts: pa.Array) -> Words:
    is_punctuation = is_in(flatten_bytes(texts)[0], byte_set(string.punctuation))
    return Words(
        texts,
        NON_WHITESPACE,
        np.flatnonzero(is_punctuation[1:] != is_punctuation[:-1]) + 1,
    )


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in chunk_slices(batch["text"])
    )


def _map_chunks(df: DataFrame, func, schema: str) -> DataFrame:
    return df.mapInArrow(lambda batches: map(func, _iter_chunks(batches)), schema)


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _is_top_k(counts: DataFrame, k: int) -> Column:
    """Return a predicate that selects at most ``k`` rows with the highest background counts."""
    for count, n_rows in sorted(
        counts.groupBy("background").count().collect(), reverse=True
    ):
        k -= n_rows
        if k < 0:
            return F.col("background") > count
    return lit(True)


def _fit_vocabulary(
    corpus: DataFrame, max_broadcast_words: int
) -> tuple[_Vocabulary, DataFrame]:
    """Return the head vocabulary, and the tail as a DataFrame of counts keyed by word hash."""
    counts = _map_chunks(corpus, _count_words, _WORD_COUNTS_SCHEMA)
    counts = stage(counts.groupBy("word").agg(*_sum_columns(*_MODELS)))
    totals = (
        counts.groupBy(F.col("word").isNull()).agg(*_sum_columns(*_MODELS)).collect()
    )
    totals = {row[0]: np.array(row[1:]) for row in totals}
    word_totals, boundary_totals = (
        totals.get(is_boundary, np.zeros(2, np.int64)) for is_boundary in (False, True)
    )
    vocab_counts = counts.filter(
        F.col("word").isNotNull() & (F.col("background") >= MIN_COUNT)
    )
    vocab_size, *vocab_totals = (
        vocab_counts.agg(F.count("*"), *_sum_columns(*_MODELS)).fillna(0).first()
    )
    in_head = _is_top_k(vocab_counts, max_broadcast_words)
    hashes, *head_counts = (
        col.to_numpy()
        for col in vocab_counts.filter(in_head).toArrow().sort_by("word").columns
    )
    head_counts = np.stack(head_counts)
    # Frequent words get small symbols, which take fewer bytes in a compressed shuffle.
    by_frequency = np.argsort(-head_counts[1], kind="stable")
    head = _Vocabulary(
        hashes,
        np.append(np.argsort(by_frequency) + _UNKNOWN + 1, _UNKNOWN),
        np.column_stack(
            [boundary_totals, word_totals - vocab_totals, head_counts[:, by_frequency]]
        ),
        tuple((word_totals + boundary_totals).tolist()),
        vocab_size + 2,
    )
    return head, vocab_counts.filter(~in_head)


def _count_words(chunk: pa.RecordBatch) -> pa.RecordBatch:
    """Count a chunk's words by hash. The row with a null hash counts the boundary tokens."""
    words = _tokenize(chunk["text"])
    in_target = chunk["target"].to_numpy() > 0
    term_ids, terms = words.terms()
    target_counts = np.bincount(
        term_ids[in_target[words.text_no]], minlength=len(terms)
    )
    return pa.record_batch(
        {
            "word": pa.concat_arrays(
                [pa.array(hash_strings(terms)), pa.nulls(1, pa.int64())]
            ),
            "target": np.append(target_counts, in_target.sum()),
            "background": np.append(np.bincount(term_ids), len(chunk)),
        }
    )


def _head_table(spark: SparkSession, vocabulary: Broadcast) -> DataFrame:
    """Return the broadcast word counts as a DataFrame keyed by symbol."""

    def lookup_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            symbols = batch["id"].to_numpy()
            yield pa.record_batch(
                [symbols, *vocabulary.value.counts[:, symbols]],
                names=["word", *_MODELS],
            )

    return stage(
        spark.range(vocabulary.value.width).mapInArrow(
            lookup_counts, _WORD_COUNTS_SCHEMA
        )
    )


def _extract_head_bigrams(
    chunk: pa.RecordBatch, vocabulary: _Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Return the key of every head bigram occurrence, and a mask of those in target documents."""
    words = _tokenize(chunk["text"])
    term_ids, terms = words.terms()
    symbols = vocabulary.symbols[find_sorted(vocabulary.hashes, hash_strings(terms))]
    word = np.insert(symbols[term_ids], words.bounds[1:], _BOUNDARY)
    previous = np.roll(word, 1)
    in_target = np.repeat(chunk["target"].to_numpy() > 0, words.counts + 1)
    in_head = (previous != _UNKNOWN) & (word != _UNKNOWN)
    return vocabulary.pair(previous, word)[in_head], in_target[in_head]


def _select_hot_bigrams(
    corpus: DataFrame, vocabulary: Broadcast, max_bigrams: int
) -> pd.Index:
    """Select the most frequent bigrams in a sample. This only affects where a bigram is scored, not its counts."""

    def count_bigrams(chunk: pa.RecordBatch) -> pa.RecordBatch:
        pairs, pair_counts = np.unique(
            _extract_head_bigrams(chunk, vocabulary.value)[0], return_counts=True
        )
        return pa.record_batch({"pair": pairs, "background": pair_counts})

    fraction = min(
        _SAMPLED_TOKENS_PER_HOT_BIGRAM
        * max_bigrams
        / max(vocabulary.value.tokens[1], 1),
        1.0,
    )
    counts = _map_chunks(
        corpus.sample(fraction, seed=0), count_bigrams, "pair bigint, background bigint"
    )
    counts = stage(
        counts.groupBy("pair").agg(*_sum_columns("background")).filter("background > 1")
    )
    return pd.Index(
        counts.filter(_is_top_k(counts, max_bigrams))
        .select("pair")
        .toArrow()["pair"]
        .to_numpy()
    )


def _count_hot_bigrams(
    corpus: DataFrame, vocabulary: Broadcast, hot_index: Broadcast
) -> np.ndarray:
    """Compute the target and background counts of the hot bigrams over all documents."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, len(hot_index.value)), np.int64)
        for chunk in _iter_chunks(batches):
            pairs, in_target = _extract_head_bigrams(chunk, vocabulary.value)
            indices = hot_index.value.get_indexer(pairs)
            for model, in_model in enumerate((in_target, True)):
                counts[model] += np.bincount(
                    indices[in_model & (indices >= 0)], minlength=len(hot_index.value)
                )
        indices = np.flatnonzero(counts[1])
        yield pa.record_batch([indices, *counts[:, indices]], names=["place", *_MODELS])

    partial_counts = corpus.mapInArrow(
        count_partition, "place bigint, target bigint, background bigint"
    )
    indices, *sums = (
        col.to_numpy()
        for col in partial_counts.groupBy("place")
        .agg(*_sum_columns(*_MODELS))
        .toArrow()
        .columns
    )
    totals = np.zeros((2, len(hot_index.value)), np.int64)
    totals[:, indices] = sums
    return totals


def _compute_losses(
    backend,
    bigrams,
    word_counts,
    pair_counts,
    vocabulary: _Vocabulary,
    smoothing: float,
) -> Iterator:
    """Yield leave-one-out bigram losses for each model. ``backend`` is ``np`` for arrays or ``F`` for Spark columns."""
    for model, in_model in enumerate((bigrams["in_target"], 1)):
        scale = vocabulary.tokens[0] / max(vocabulary.tokens[1], 1) if model else 1
        token_count = scale * (vocabulary.tokens[model] - in_model * bigrams["length"])
        word_count = scale * (word_counts[model] - in_model * bigrams["word_times"])
        pair_count = scale * (pair_counts[model] - in_model * bigrams["times"])
        unigram_prob = (word_count + 1) / (token_count + vocabulary.size)
        # Every token is the context of exactly one other, so that token's denominator can be applied here instead.
        bits = backend.log2(
            (word_count + smoothing) / (pair_count + smoothing * unigram_prob)
        )
        yield backend.rint(bigrams["times"] * bits * _UNITS_PER_BIT)


def _distinct_bigrams(
    chunk: pa.RecordBatch, vocabulary: _Vocabulary, pass_idx: int | None = None
) -> tuple[dict, np.ndarray, np.ndarray]:
    """Return each text's distinct bigrams, their text indices, and a mask of those with both words in the head.

    The bigrams include the per-text counts for leave-one-out scoring. Outside the head, a word's symbol is its hash.
    If ``pass_idx`` is given, only bigrams whose last word is assigned to that pass are returned.
    """
    words = _tokenize(chunk["text"])
    term_ids, terms = words.terms()
    hashes, inverse = np.unique(hash_strings(terms), return_inverse=True)
    symbols = vocabulary.symbols[find_sorted(vocabulary.hashes, hashes)]
    in_head = np.append(symbols != _UNKNOWN, True)
    symbols = np.append(np.where(in_head[:-1], symbols, hashes), _BOUNDARY)
    base, lengths = len(symbols), words.counts + 1
    word = np.insert(inverse[term_ids], words.bounds[1:], base - 1)
    text_idx = np.repeat(np.arange(len(chunk)), lengths)
    # These keys sort by text and then word, so a text's bigrams that end in the same word are contiguous.
    packed_keys = (text_idx * base + word) * base + np.roll(word, 1)
    if pass_idx is not None:
        packed_keys = packed_keys[(symbols % COLD_PASSES == pass_idx)[word]]
    unique_keys, counts = np.unique(packed_keys, return_counts=True)
    text_word_keys, previous = np.divmod(unique_keys, base)
    text_idx, word = np.divmod(text_word_keys, base)
    group_ids = np.cumsum(np.diff(text_word_keys, prepend=text_word_keys[:1]) > 0)
    bigrams = {
        "id": chunk["id"].to_numpy()[text_idx],
        "length": lengths[text_idx],
        "in_target": chunk["target"].to_numpy()[text_idx],
        "times": counts,
        "word_times": np.bincount(group_ids, counts).astype(np.int64)[group_ids],
        "previous": symbols[previous],
        "word": symbols[word],
    }
    return bigrams, text_idx, in_head[previous] & in_head[word]


def _find_hot_indices(
    bigrams: dict, in_head: np.ndarray, vocabulary: _Vocabulary, hot_index: pd.Index
) -> np.ndarray:
    """Return each bigram's position in ``hot_index``, or -1 if it is not hot."""
    return hot_index.get_indexer(
        np.where(in_head, vocabulary.pair(bigrams["previous"], bigrams["word"]), -1)
    )


def _score_hot_bigrams(
    chunk: pa.RecordBatch,
    vocabulary: _Vocabulary,
    hot_index: pd.Index,
    hot_counts: np.ndarray,
    smoothing: float,
) -> pa.RecordBatch:
    """Return the count and total losses of each text's hot bigrams, along with a list of its rare bigrams."""
    bigrams, text_idx, in_head = _distinct_bigrams(chunk, vocabulary)
    indices = _find_hot_indices(bigrams, in_head, vocabulary, hot_index)
    hot_rows = np.flatnonzero(indices >= 0)
    text_range = np.arange(len(chunk) + 1)
    hot = {name: values[hot_rows] for name, values in bigrams.items()}
    word_counts = vocabulary.counts.take(hot["word"], axis=1)
    pair_counts = hot_counts.take(indices[hot_rows], axis=1)
    losses = _compute_losses(np, hot, word_counts, pair_counts, vocabulary, smoothing)
    bounds = np.searchsorted(text_idx[hot_rows], text_range)
    sums = [
        sum_runs(values.astype(np.int64), bounds) for values in (hot["times"], *losses)
    ]
    rare = pa.record_batch(bigrams).filter(~in_head).to_struct_array()
    rare = pa.ListArray.from_arrays(
        np.searchsorted(text_idx[~in_head], text_range), rare
    )
    return pa.record_batch(
        [chunk["id"], *sums, rare], names=["id", "n", *_MODELS, "rare"]
    )


def _extract_cold_bigrams(
    chunk: pa.RecordBatch, vocabulary: _Vocabulary, hot_index: pd.Index, pass_idx: int
) -> pa.RecordBatch:
    bigrams, _, in_head = _distinct_bigrams(chunk, vocabulary, pass_idx)
    is_cold = in_head & (_find_hot_indices(bigrams, in_head, vocabulary, hot_index) < 0)
    bigrams["pair"] = vocabulary.pair(bigrams.pop("previous"), bigrams.pop("word"))
    return pa.record_batch(bigrams).take(np.flatnonzero(is_cold))


def _join_tail(
    bigrams: DataFrame, head: DataFrame, tail: DataFrame, vocabulary: _Vocabulary
) -> DataFrame:
    """Map out-of-vocabulary words to the unknown symbol, and add the counts of each bigram's last word."""
    width = vocabulary.width
    is_unknown = F.col("background").isNull()

    # Head words bypass the tail joins, where they would cause data skew.
    in_head = F.col("previous").between(0, width - 1)
    joined = bigrams.filter(~in_head).join(
        tail.withColumnRenamed("word", "previous"), "previous", "left"
    )
    joined = joined.withColumn(
        "previous", when(is_unknown, _UNKNOWN).otherwise(F.col("previous"))
    )
    bigrams = bigrams.filter(in_head).unionByName(stage(joined.drop(*_MODELS)))

    in_head = F.col("word").between(0, width - 1)
    joined = bigrams.filter(~in_head).join(tail, "word", "left")
    defaults = zip(
        ("word", *_MODELS), (_UNKNOWN, *vocabulary.counts[:, _UNKNOWN].tolist())
    )
    joined = joined.withColumns(
        {
            name: when(is_unknown, value).otherwise(F.col(name))
            for name, value in defaults
        }
    )
    bigrams = bigrams.filter(in_head).join(head, "word").unionByName(joined)

    # A text's unknown words now share one symbol, so leave-one-out must subtract their combined count.
    is_unknown = F.col("word") == _UNKNOWN
    unknown_count = F.sum(when(is_unknown, F.col("times"))).over(
        Window.partitionBy("row")
    )
    bigrams = bigrams.withColumn(
        "word_times", when(is_unknown, unknown_count).otherwise(F.col("word_times"))
    )
    return bigrams.groupBy(bigrams.drop("times").columns).agg(*_sum_columns("times"))


def _with_pair_counts(bigrams: DataFrame, *key: str) -> DataFrame:
    """Add corpus-wide bigram counts using a window. This takes one shuffle and suits bigrams that few texts share."""
    return bigrams.withColumns(
        {
            name: total.over(Window.partitionBy(*key))
            for name, total in _pair_sums().items()
        }
    )


def _join_pair_counts(bigrams: DataFrame, *key: str) -> DataFrame:
    """Add corpus-wide bigram counts using a join, so Spark can split skewed keys such as unknown-word bigrams."""
    bigrams = stage(bigrams)
    counts = stage(
        bigrams.groupBy(*key).agg(
            *(total.alias(name) for name, total in _pair_sums().items())
        )
    )
    return bigrams.join(counts, list(key))


def _pair_sums() -> dict[str, Column]:
    return {
        "pair_target": F.sum(F.col("times") * F.col("in_target")),
        "pair_background": F.sum("times"),
    }


def _score_rows(
    bigrams: DataFrame, vocabulary: _Vocabulary, smoothing: float
) -> DataFrame:
    """Compute losses for bigram rows that already have their pair counts and last-word counts."""
    word_counts, pair_counts = (
        [F.col(prefix + name) for name in _MODELS] for prefix in ("", "pair_")
    )
    losses = _compute_losses(
        F, bigrams, word_counts, pair_counts, vocabulary, smoothing
    )
    losses = (loss.cast("bigint").alias(name) for name, loss in zip(_MODELS, losses))
    return bigrams.select("id", F.col("times").alias("n"), *losses)
