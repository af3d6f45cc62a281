"""Toxic passage detection using maximal scoring segments.

Each word is scored by its log-odds in toxic versus clean text, under an informative Dirichlet prior (Monroe, Colaresi
and Quinn, 2008). Neutral words score slightly below zero. One linear scan finds all maximal segments of a text (Ruzzo
and Tompa, 1999), so a short toxic passage in a long document is not averaged away. Background segment scores follow an
extreme-value distribution (Karlin and Altschul, 1990), which is fitted to clean text and used to test significance.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from tallymap.llm.examples import FOLDS
from tallymap.llm.frames import (
    annotate,
    broadcast_if_small,
    chunk_slices,
    share,
    sanitize_text,
)
from tallymap.llm.logistic import probability, sigmoid
from tallymap.llm.words import (
    ALPHANUMERIC,
    Words,
    find_sorted,
    hash_ngrams,
    hash_strings,
    number_values,
    mix64,
)
from tallymap.staging import stage

SIGNIFICANCE = 0.01
# The Dirichlet prior adds this fraction of a term's pooled frequency to each class.
PRIOR_SHARE = 0.05
MAX_TERMS = 100_000
# A word scores at least as high as its prefix of this length, which covers inflections and compounds.
STEM_LETTERS = 5
# Prior log-odds that a term is associated with toxicity: about one in 2,000.
PRIOR_LOG_ODDS = -7.6
# Terms scoring below this threshold are treated as neutral.
MIN_TERM_SCORE = 2.0

_BANDS = 4


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted term hashes, their ``scores`` followed by the default score, and the background distribution parameters.

    A clean text of n words is expected to have ``rate * n * exp(-decay * s)`` segments that score s or more.
    """

    terms: np.ndarray
    scores: np.ndarray
    rate: float = 1.0
    decay: float = 1.0


def fit_toxicity(examples: DataFrame, max_terms: int = MAX_TERMS) -> ToxicityModel:
    """Fit a model to rows of ``text`` and boolean ``label``, keeping the ``max_terms`` highest-scoring terms.

    Near-duplicates count once, and rows with a null label are ignored. If either class is missing, nothing is flagged.
    The background distribution is calibrated on a held-out fifth of the clean examples, with scores fitted to the
    other folds.
    """
    deduped_df = _drop_near_duplicate_examples(
        examples.select(sanitize_text("text").alias("text"), "label").dropna(
            subset="label"
        )
    )
    split_df = deduped_df.withColumn(
        "calibrates", pmod(xxhash64("text"), lit(FOLDS)) == 0
    )
    counts = split_df.mapInArrow(
        _count_terms, "term bigint, calibrates boolean, clean bigint, toxic bigint"
    )
    counts = stage(counts.groupBy("term", "calibrates").agg(*_class_sums()))

    calibration_model = share(
        examples.sparkSession, _fit_scores(counts.filter("not calibrates"), max_terms)
    )
    holdout_df = split_df.filter("calibrates and not label")
    schema = "words bigint, segments bigint, scores double"
    background_df = annotate(
        holdout_df,
        col("text"),
        lambda texts: _background_segment_stats(texts, calibration_model.value),
        schema,
    )
    n_words, n_segments, score_sum = (
        total or 0
        for total in background_df.agg(
            *map(F.sum, ("words", "segments", "scores"))
        ).first()
    )
    # The theoretical decay rate for log-odds is 1. Bursty text may have a heavier tail, but never assume a lighter one.
    decay = min(round((n_segments + 1) / (score_sum + 1), 6), 1.0)
    return replace(
        _fit_scores(counts, max_terms),
        rate=(n_segments + 1) / (n_words + 1),
        decay=decay,
    )


def with_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    significance: float = SIGNIFICANCE,
    text_col: str = "text",
) -> DataFrame:
    """Add each row's significant ``passages`` and a ``score`` from 0 to 1, both computed from its text only.

    A passage has ``start`` and ``end`` in code points, ``log_odds`` and ``e_value``: the expected number of segments
    scoring at least as high in a clean text of the same length. It is significant if its e-value is at most
    ``significance``. The score pools the e-values of all segments, and is at least 0.5 if any passage is significant.
    A null or empty text scores 0.
    """
    shared_model = share(docs.sparkSession, model)
    schema = "score double, passages array<struct<start: bigint, end: bigint, log_odds: double, e_value: double>>"
    return annotate(
        docs,
        sanitize_text(text_col),
        lambda texts: _score_texts(texts, shared_model.value, significance),
        schema,
    )


def maximal_segments(
    sums_before: list[float], sums_after: list[float]
) -> list[tuple[int, int]]:
    """Find all maximal scoring segments in linear time, as the indices of their first and last positive scores.

    ``sums_before`` and ``sums_after`` are the cumulative sums of all scores just before and after each positive score.
    """
    # Each candidate points to the nearest earlier one with a lower starting sum, so no search visits a candidate twice.
    candidates: list[tuple[int, int, int]] = []
    for last in range(len(sums_before)):
        first = last
        while True:
            predecessor = len(candidates) - 1
            while (
                predecessor >= 0
                and sums_before[candidates[predecessor][0]] >= sums_before[first]
            ):
                predecessor = candidates[predecessor][2]
            if (
                predecessor < 0
                or sums_after[candidates[predecessor][1]] >= sums_after[last]
            ):
                break
            first = candidates[predecessor][0]
            del candidates[predecessor:]
        candidates.append((first, last, predecessor))
    return [(first, last) for first, last, _ in candidates]


def _hash_terms(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's term id, plus the whole-word and stem hashes indexed by term id."""
    term_ids, terms = words.terms()
    stem_ids, stems = number_values(pc.utf8_slice_codeunits(terms, 0, STEM_LETTERS))
    return term_ids, hash_strings(terms), mix64(hash_strings(stems))[stem_ids]


def _find_segments(
    words: Words, model: ToxicityModel
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first word index, last word index and score of every maximal segment."""
    term_ids, *hash_arrays = _hash_terms(words)
    scores = np.maximum(
        *(model.scores[find_sorted(model.terms, hashes)] for hashes in hash_arrays)
    )[term_ids]
    first, last, segment_scores = [], [], []
    for text_idx in np.unique(words.text_no[scores > 0]):
        start, stop = words.bounds[text_idx : text_idx + 2]
        positive_idx = np.flatnonzero(scores[start:stop] > 0)
        prefix_sums = np.append(0, np.cumsum(scores[start:stop]))
        sums_before = prefix_sums[positive_idx].tolist()
        sums_after = prefix_sums[positive_idx + 1].tolist()
        for low, high in maximal_segments(sums_before, sums_after):
            first.append(start + positive_idx[low])
            last.append(start + positive_idx[high])
            segment_scores.append(sums_after[high] - sums_before[low])
    return np.array(first, np.int64), np.array(last, np.int64), np.array(segment_scores)


def _score_texts(texts: pa.Array, model: ToxicityModel, significance: float) -> dict:
    words = Words(texts, ALPHANUMERIC)
    first, last, log_odds = _find_segments(words, model)
    text_indices = words.text_no[first]
    neg_log_e_values = model.decay * log_odds - np.log(
        model.rate * words.counts[text_indices]
    )
    pooled_scores = np.full(len(texts), -np.inf)
    np.logaddexp.at(pooled_scores, text_indices, neg_log_e_values)
    passages = [[] for _ in range(len(texts))]
    for text_idx, *passage, e_value in zip(
        text_indices,
        *words.character_spans(first, last),
        log_odds,
        np.exp(-neg_log_e_values),
    ):
        if e_value <= significance:
            passages[text_idx].append((*passage, e_value))
    return {
        "score": sigmoid(pooled_scores + np.log(significance)),
        "passages": passages,
    }


def _background_segment_stats(texts: pa.Array, model: ToxicityModel) -> dict:
    words = Words(texts, ALPHANUMERIC)
    first, _, scores = _find_segments(words, model)
    segment_counts, scores = (
        np.bincount(words.text_no[first], weights, len(texts))
        for weights in (None, scores)
    )
    return {"words": words.counts, "segments": segment_counts, "scores": scores}


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each term's document frequency. Raw counts would let one repetitive text make any word look toxic."""
    for chunk in (
        batch[rows] for batch in batches for rows in chunk_slices(batch["text"])
    ):
        words = Words(chunk["text"], ALPHANUMERIC)
        term_ids, *hash_arrays = _hash_terms(words)
        group_ids = 2 * np.asarray(chunk["calibrates"]) + np.asarray(chunk["label"])
        for hash_ids, terms in map(number_values, hash_arrays):
            term_text_pairs = pc.unique(
                hash_ids[term_ids] * len(chunk) + words.text_no
            ).to_numpy()
            term_idx, text_idx = np.divmod(term_text_pairs, len(chunk))
            clean, toxic = (
                np.bincount(
                    4 * term_idx + group_ids[text_idx], minlength=4 * len(terms)
                )
                .reshape(-1, 2)
                .T
            )
            nonzero = np.flatnonzero(clean + toxic)
            yield pa.record_batch(
                {
                    "term": terms.take(nonzero // 2),
                    "calibrates": nonzero % 2 == 1,
                    "clean": clean[nonzero],
                    "toxic": toxic[nonzero],
                }
            )


def _class_sums() -> list:
    return [F.sum(name).alias(name) for name in ("clean", "toxic")]


def _fit_scores(counts: DataFrame, max_terms: int) -> ToxicityModel:
    counts = counts.groupBy("term").agg(*_class_sums())
    n_terms, n_clean, n_toxic = counts.agg(count("*"), *_class_sums()).first()
    if not n_clean or not n_toxic:
        return ToxicityModel(np.zeros(0, np.int64), np.array([-1.0]))
    clean, toxic = col("clean"), col("toxic")
    pooled_rate = (clean + toxic) / (n_clean + n_toxic)
    clean_rate, toxic_rate = (
        rate + PRIOR_SHARE * pooled_rate for rate in (clean / n_clean, toxic / n_toxic)
    )
    # Use the log-likelihood ratio against equal class rates to shrink the log-odds of terms with weak evidence.
    llr = toxic * log(toxic / n_toxic / pooled_rate) + coalesce(
        clean * log(clean / n_clean / pooled_rate), lit(0)
    )
    score = (probability(llr + PRIOR_LOG_ODDS) * log(toxic_rate / clean_rate)).alias(
        "score"
    )
    candidate_terms = counts.select("term", "clean", "toxic", score).filter(
        col("score") >= MIN_TERM_SCORE
    )
    top_terms = (
        candidate_terms.orderBy(desc("score"), "term")
        .limit(max_terms)
        .toArrow()
        .sort_by("term")
    )
    terms, clean_counts, toxic_counts, scores = (
        values.to_numpy() for values in top_terms.columns
    )
    default_score = np.log(
        (1 + PRIOR_SHARE - toxic_counts.sum() / n_toxic)
        / (1 + PRIOR_SHARE - clean_counts.sum() / n_clean)
    )
    return ToxicityModel(terms, np.append(scores, default_score))


def _drop_near_duplicate_examples(examples: DataFrame) -> DataFrame:
    """Deduplicate examples that share a MinHash band, so the words of a heavily duplicated text do not look toxic."""
    banded_df = annotate(examples, col("text"), _minhash_bands, "bands array<bigint>")
    banded_df = stage(
        banded_df.withColumn(
            "row", struct(xxhash64("text"), monotonically_increasing_id())
        )
    )
    band_members = banded_df.select("row", "label", explode("bands").alias("band"))
    canonical_counts = stage(
        band_members.groupBy("label", "band")
        .agg(F.min("row").alias("row"))
        .groupBy("row")
        .count()
    )
    canonical_keys = broadcast_if_small(canonical_counts.filter(col("count") == _BANDS))
    return banded_df.join(canonical_keys, "row", "left_semi").select("text", "label")


def _minhash_bands(texts: pa.Array) -> dict:
    words = Words(texts, ALPHANUMERIC)
    term_ids, terms = words.terms()
    hashes = hash_strings(terms)[term_ids]
    shingles = np.where(words.followed_by(1), hash_ngrams(hashes, 2), hashes)
    signatures = np.zeros((2 * _BANDS, len(texts)), np.int64)
    for row in signatures:
        shingles = mix64(shingles)
        row[words.counts > 0] = np.minimum.reduceat(
            shingles, words.bounds[:-1][words.counts > 0]
        )
    return {"bands": (signatures[:_BANDS] ^ signatures[_BANDS:]).T.tolist()}
