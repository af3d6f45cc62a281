"""Benchmark contamination detection using a prefix-filtered set join (Chaudhuri, Ganti and Kaushik, 2006).

Each window of a benchmark item is a set of shingles, sorted by ascending corpus frequency. A passage that meets the
containment threshold must contain one of the first few shingles (the prefix). Only prefix shingles are joined, which
keeps common phrases out of the join. Length and position filters then leave a few window-sized candidate passages
per match, which are verified against the actual words.

The corpus is scanned twice and never shuffled. The scans use bitmap filters of bounded size, so the benchmark can be
arbitrarily large: a saturated filter only passes more false positives to the join.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
)

from tallymap.llm.frames import (
    annotate,
    broadcast_if_small,
    chunk_slices,
    row_key,
    share,
    sanitize_text,
    drop_rows_by_key,
)
from tallymap.llm.words import (
    ALPHANUMERIC,
    Words,
    hash_ngrams,
    hash_strings,
    number_values,
    lengths_to_offsets,
)
from tallymap.staging import stage

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
FILTER_BITS_PER_SHINGLE = 2**12
MAX_FILTER_BITS = 2**28

_PROBE_TYPE = (
    "struct<shingle: bigint, position: int, context_start: int, context: array<string>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = 1.0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``n_words``, ``n_hit``, the sorted matching ``item_ids``, and ``spans``.

    ``benchmark`` has ``item_id`` and ``text``. A window is ``window_words`` consecutive words of an item, or the whole
    item if shorter. Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A passage
    of the window's size matches if it contains at least ``min_containment`` of the window's shingles; 1 requires an
    exact match. ``spans`` lists the matches as ``start`` and ``end`` word offsets, and ``n_hit`` counts their words.

    Null and empty texts in either table have no words and never match. Each row is evaluated independently, even if
    its id is null or duplicated. Item ids are deduplicated; an item with a null id can match but is not listed.
    """
    results = _compute_contamination(
        docs, benchmark, window_words, shingle_words, min_containment, id_col, text_col
    )
    return results.select(
        col("row_key.id").alias("doc_id"), "n_words", "n_hit", "item_ids", "spans"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = 1.0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows in which :func:`find_contamination` finds a match, leaving the rest unchanged."""
    results = _compute_contamination(
        docs, benchmark, window_words, shingle_words, min_containment, id_col, text_col
    )
    return drop_rows_by_key(
        docs,
        stage(results.filter("n_hit > 0").select("row_key").distinct()),
        id_col,
        text_col,
    )


@dataclass(frozen=True)
class _ShingleFilter:
    """A single-hash Bloom filter over a set of shingles, with their distinct ``sizes`` in words."""

    bits: np.ndarray
    sizes: list[int]

    @classmethod
    def of(cls, shingles: DataFrame) -> "_ShingleFilter":
        count, sizes = shingles.agg(F.count("*"), collect_set("size")).first()
        bits = np.zeros(
            min(
                1 << (count * FILTER_BITS_PER_SHINGLE | 63).bit_length(),
                MAX_FILTER_BITS,
            )
            // 64,
            np.int64,
        )
        block = shiftright("shingle", 6).bitwiseAND(len(bits) - 1)
        blocks, masks = (
            shingles.groupBy(block)
            .agg(expr("bit_or(shiftleft(1L, int(shingle & 63)))"))
            .toArrow()
            .columns
        )
        bits[blocks.to_numpy()] = masks.to_numpy()
        return cls(bits, sizes)

    def matches(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of each shingle that may be in the set, ordered by position."""
        word_hashes = _hash_words(words)
        candidates = [np.zeros((2, 0), np.int64)]
        for size in self.sizes:
            hashes = hash_ngrams(word_hashes, size)
            is_candidate = self.bits[hashes >> 6 & len(self.bits) - 1] >> (
                hashes & 63
            ) & words.followed_by(size - 1)
            starts = np.flatnonzero(is_candidate)
            candidates.append(np.stack([starts, hashes[starts]]))
        candidates = np.concatenate(candidates, axis=1)
        return tuple(candidates[:, np.argsort(candidates[0], kind="stable")])


def _compute_contamination(
    docs, benchmark, window_words, shingle_words, min_containment, id_col, text_col
) -> DataFrame:
    if not (0 < min_containment <= 1 and 0 < shingle_words <= window_words):
        raise ValueError(
            "Containment must be above 0 and at most 1, and a shingle must fit in a window."
        )
    texts = docs.select(
        row_key(id_col, text_col).alias("row_key"),
        sanitize_text(text_col).alias("text"),
    )
    item_windows = stage(_build_item_windows(benchmark, window_words, shingle_words))
    prefixes = stage(
        _select_prefix_shingles(
            item_windows.drop("item_id").distinct(), texts, min_containment
        )
    )

    prefix_filter = share(docs.sparkSession, _ShingleFilter.of(prefixes))
    schema = f"n_words bigint, probes array<{_PROBE_TYPE}>"
    scanned = annotate(
        texts,
        col("text"),
        lambda chunk: _build_probes(chunk, prefix_filter.value, window_words),
        schema,
    )
    scanned = stage(
        scanned.drop("text").withColumn("row", monotonically_increasing_id())
    )

    probes = scanned.select("row", "n_words", inline("probes"))
    matches = _verify_candidates(
        probes.join(broadcast_if_small(prefixes), "shingle"), min_containment
    )
    item_lookup = broadcast_if_small(item_windows.select("words", "item_id"))
    span = struct("start", (col("start") + F.size("words")).alias("end"))
    agg_exprs = [sort_array(collect_set(value)) for value in ("item_id", span)]
    row_matches = (
        matches.join(item_lookup, "words")
        .groupBy("row")
        .agg(*agg_exprs)
        .toDF("row", "item_ids", "spans")
    )
    results = scanned.join(row_matches, "row", "left")
    results = results.withColumns(
        {name: coalesce(name, array()) for name in ("item_ids", "spans")}
    )
    return results.withColumn("n_hit", _count_covered_words(col("spans")))


def _build_item_windows(
    benchmark: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    """Return each item's distinct sliding windows: their ``words`` and ``shingles`` of ``size`` words, in order."""

    def extract_windows(texts: pa.Array) -> dict:
        words = _tokenize(texts)
        tokens = words.strings.to_pylist()
        word_hashes = _hash_words(words)
        windows = []
        for start, stop in zip(words.bounds, words.bounds[1:]):
            length = min(stop - start, window_words)
            size = min(length, shingle_words)
            item_tokens, hashes = tokens[start:stop], hash_ngrams(
                word_hashes[start:stop], size
            )
            offsets = range(len(item_tokens) - length + 1 if item_tokens else 0)
            windows.append(
                [
                    (
                        item_tokens[i : i + length],
                        size,
                        hashes[i : i + length - size + 1],
                    )
                    for i in offsets
                ]
            )
        return {"windows": windows}

    schema = "windows array<struct<words: array<string>, size: int, shingles: array<bigint>>>"
    return (
        annotate(benchmark, sanitize_text("text"), extract_windows, schema)
        .select("item_id", inline("windows"))
        .distinct()
    )


def _select_prefix_shingles(
    windows: DataFrame, texts: DataFrame, min_containment: float
) -> DataFrame:
    """Select enough of each window's rarest shingles that any passage with the ``needed`` overlap must contain one."""
    shingles = stage(
        windows.select(
            "words", "size", posexplode("shingles").alias("offset", "shingle")
        )
    )
    shingle_filter = share(
        texts.sparkSession,
        _ShingleFilter.of(shingles.select("shingle", "size").distinct()),
    )

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in chunk_slices(batch["text"]):
                _, hashes = shingle_filter.value.matches(
                    _tokenize(batch["text"][row_slice])
                )
                yield pa.record_batch(
                    list(np.unique(hashes, return_counts=True)),
                    names=["shingle", "frequency"],
                )

    partial_counts = texts.select("text").mapInArrow(
        count_shingles, "shingle bigint, frequency bigint"
    )
    frequencies = stage(
        partial_counts.groupBy("shingle").agg(F.sum("frequency").alias("frequency"))
    )
    distinct_shingles = shingles.groupBy("words", "size", "shingle").agg(
        F.min("offset").alias("offset")
    )
    # A shingle missing from the corpus has a null frequency and sorts first. It still counts toward the prefix length.
    by_rarity = sort_array(
        collect_list(struct("frequency", "shingle", "offset"))
    ).alias("by_rarity")
    ranked = (
        distinct_shingles.join(frequencies, "shingle", "left")
        .groupBy("words", "size")
        .agg(by_rarity)
    )
    min_overlap = ceil(F.size("by_rarity") * min_containment - 1e-9).cast("int")
    prefix = F.slice("by_rarity", 1, F.size("by_rarity") - min_overlap + 1)
    return ranked.select(
        "words", "size", min_overlap.alias("needed"), inline(prefix)
    ).dropna(subset="frequency")


def _build_probes(
    texts: pa.Array, prefix_filter: _ShingleFilter, window_words: int
) -> dict:
    """Return each text's candidate prefix shingles, with enough context to cover any window that contains them."""
    words = _tokenize(texts)
    starts, hashes = prefix_filter.matches(words)
    text_start = words.bounds[words.text_no[starts]]
    text_stop = words.bounds[words.text_no[starts] + 1]
    low = np.maximum(starts - window_words + 1, text_start)
    high = np.minimum(starts + window_words, text_stop)
    offsets = lengths_to_offsets(high - low)
    context_words = words.strings.take(
        np.arange(offsets[-1]) + np.repeat(low - offsets[:-1], high - low)
    )
    context = pa.ListArray.from_arrays(
        offsets.astype(np.int32), context_words.cast(pa.string())
    )
    positions = [(index - text_start).astype(np.int32) for index in (starts, low)]
    probes = pa.StructArray.from_arrays(
        [hashes, *positions, context],
        ["shingle", "position", "context_start", "context"],
    )
    bounds = np.searchsorted(starts, words.bounds).astype(np.int32)
    return {"n_words": words.counts, "probes": pa.ListArray.from_arrays(bounds, probes)}


def _verify_candidates(candidates: DataFrame, min_containment: float) -> DataFrame:
    """Verify prefix join candidates, returning the ``row``, window ``words`` and passage ``start`` of each match."""
    length = F.size("words")
    position = col("position")
    passage = F.slice("context", col("start") - col("context_start") + 1, length)
    if min_containment == 1:
        starts = array(position - col("offset"))
        is_match = passage == col("words")
    else:
        starts = sequence(position + col("size") - length, position)
        is_match = F.size(
            array_intersect(_shingles(passage), _shingles(col("words")))
        ) >= col("needed")
    exploded = candidates.filter(col("n_words") >= length).withColumn(
        "start", explode(starts)
    )
    in_bounds = col("start").between(0, col("n_words") - length)
    return exploded.filter(when(in_bounds, is_match)).select("row", "words", "start")


def _shingles(words: Column) -> Column:
    size = col("size")
    return transform(
        sequence(lit(1), F.size(words) - size + 1),
        lambda start: F.slice(words, start, size),
    )


def _count_covered_words(spans: Column) -> Column:
    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        n_new_words = max_end - greatest(acc["reach"], span["start"])
        return struct(
            (acc["words"] + n_new_words).alias("words"), max_end.alias("reach")
        )

    initial = struct(lit(0).cast("bigint").alias("words"), lit(0).alias("reach"))
    return aggregate(spans, initial, merge_span)["words"]


def _tokenize(texts: pa.Array) -> Words:
    return Words(pc.ascii_lower(texts), ALPHANUMERIC)


def _hash_words(words: Words) -> np.ndarray:
    term_ids, terms = number_values(words.strings)
    return hash_strings(terms)[term_ids]
