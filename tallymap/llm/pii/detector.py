"""Train the PII detector and use it to detect and redact PII."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, exists, inline, length, lit, xxhash64

from tallymap.llm.frames import (
    annotate,
    column,
    share,
    sanitize_text,
    unique_column_name,
)
from tallymap.llm.logistic import fit_logistic, sigmoid
from tallymap.llm.pii.boosting import BoostedTrees, fit_trees
from tallymap.llm.pii.candidates import KINDS, generate_candidates, find_matching_texts
from tallymap.llm.pii.patterns import find_base_spans

MAX_CANDIDATES = 100_000
MIN_PRECISION = 0.98

_SPANS_SCHEMA = "spans array<struct<kind: string, start: bigint, end: bigint, base: boolean, probability: double>>"


@dataclass(frozen=True)
class Detector:
    """Boosted trees with Platt scaling (margin to calibrated log-odds) and a decision threshold per PII kind."""

    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: Mapping[str, float]

    def find(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the PII spans of each non-null text, sorted by start offset and then kind."""
        spans_by_text = [[] for _ in range(len(texts))]
        for text_idx in find_matching_texts(texts, "[0-9@]"):
            spans_by_text[text_idx] = [
                (*span, True, 1.0) for span in find_base_spans(texts[text_idx].as_py())
            ]
        candidates, features = generate_candidates(texts)
        probabilities = sigmoid(
            self.slope * self.trees.margin(features) + self.intercept
        )
        accepted_by_text = {}
        for (text_idx, span), probability in zip(candidates, probabilities.tolist()):
            if probability >= self.thresholds[span.kind]:
                accepted_by_text.setdefault(text_idx, []).append(
                    (*span, False, probability)
                )
        for text_idx, spans in accepted_by_text.items():
            spans_by_text[text_idx] = _add_spans(spans_by_text[text_idx], spans)
        return spans_by_text


def fit_detector(
    examples: DataFrame,
    min_precision: float = MIN_PRECISION,
    max_candidates: int = MAX_CANDIDATES,
) -> Detector:
    """Fit a detector on rows of ``text`` and ground-truth ``spans``, each with ``kind``, ``start`` and ``end``.

    Up to ``max_candidates`` candidates are sampled by hash. A candidate is positive if it covers a ground-truth span
    of the same kind. A quarter of the texts is held out from tree training to calibrate the margins and select the
    lowest threshold per kind that reaches ``min_precision``. A kind that never does uses only the strict patterns.
    """

    def extract_candidates(texts: pa.Array) -> dict:
        candidates_by_text = [[] for _ in range(len(texts))]
        for (text_idx, span), features in zip(*generate_candidates(texts)):
            candidates_by_text[text_idx].append((*span, features))
        return {"candidates": candidates_by_text}

    schema = "candidates array<struct<kind: string, start: bigint, end: bigint, features: array<float>>>"
    annotated = annotate(
        examples.select("text", "spans"),
        sanitize_text("text"),
        extract_candidates,
        schema,
    )
    candidates = annotated.select(
        xxhash64("text").alias("draw"), "spans", inline("candidates")
    )
    kind, start, end = map(col, ("kind", "start", "end"))
    is_match = exists(
        "spans",
        lambda span: (span["kind"] == kind)
        & (start <= span["start"])
        & (span["end"] <= end),
    )
    sampled = candidates.orderBy("draw", start, end, kind).limit(max_candidates)
    table = sampled.select(
        "draw", "kind", "features", coalesce(is_match, lit(False)).alias("right")
    ).toArrow()
    holdout_mask = table["draw"].to_numpy() % 4 == 0
    if holdout_mask.all():
        raise ValueError("The examples have too few candidates to learn from.")
    kinds, labels = table["kind"].to_numpy(), table["right"].to_numpy()
    features = (
        table["features"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )

    trees = fit_trees(features[~holdout_mask], labels[~holdout_mask])
    margins, kinds, labels = (
        trees.margin(features[holdout_mask]),
        kinds[holdout_mask],
        labels[holdout_mask],
    )
    (slope,), intercept = fit_logistic(margins[:, None], labels)
    calibrated = sigmoid(slope * margins + intercept)
    thresholds = {
        kind: _select_threshold(
            calibrated[kinds == kind], labels[kinds == kind], min_precision
        )
        for kind in KINDS
    }
    return Detector(trees, float(slope), intercept, thresholds)


def with_pii_spans(
    docs: DataFrame, detector: Detector, text_col: str = "text"
) -> DataFrame:
    """Add a ``spans`` column of detected PII, sorted by start offset and then kind.

    Spans depend only on the row's text; null and empty texts have none. Each span has a ``kind``, ``start`` and
    ``end`` offsets in code points, and a ``probability``. Strict pattern matches are flagged ``base`` and always
    included. Overlapping candidates are resolved by highest probability, then earliest start, and candidates that
    start or end inside a base span are dropped. An accepted secret takes precedence over its own substrings.
    """
    broadcast = share(docs.sparkSession, detector)
    return annotate(
        docs,
        sanitize_text(text_col),
        lambda texts: {"spans": broadcast.value.find(texts)},
        _SPANS_SCHEMA,
    )


def redact(
    docs: DataFrame,
    detector: Detector,
    text_col: str = "text",
    length_col: str = "n_chars",
) -> DataFrame:
    """Replace each PII span with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged into the first span's placeholder. No rows are dropped, and rows without spans,
    including null texts, are unchanged. If ``length_col`` exists, it is updated for the redacted rows.
    """
    broadcast = share(docs.sparkSession, detector)
    redacted_col = unique_column_name(docs, "redacted")

    def redact_batch(texts: pa.Array) -> dict:
        detected = broadcast.value.find(texts)
        return {
            redacted_col: [
                _redact_spans(texts[i].as_py(), spans) if spans else None
                for i, spans in enumerate(detected)
            ]
        }

    annotated = annotate(
        docs, sanitize_text(text_col), redact_batch, f"{redacted_col} string"
    )
    if length_col in docs.columns:
        annotated = annotated.withColumn(
            length_col, coalesce(length(redacted_col), column(length_col))
        )
    return annotated.withColumn(
        text_col, coalesce(redacted_col, column(text_col))
    ).drop(redacted_col)


def _select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    for threshold in np.unique(np.append(0.5, probabilities[probabilities > 0.5])):
        selected = labels[probabilities >= threshold]
        if len(selected) and selected.mean() >= min_precision:
            return float(threshold)
    return np.inf


def _add_spans(base_spans: list[tuple], candidates: list[tuple]) -> list[tuple]:
    base_mask, added_mask = np.zeros(
        (2, max(end for _, _, end, *_ in base_spans + candidates)), bool
    )
    for _, start, end, *_ in base_spans:
        base_mask[start:end] = True
    secret_probs = np.zeros(len(base_mask))
    for kind, start, end, _, probability in candidates:
        if kind == "secret":
            secret_probs[start:end] = np.maximum(secret_probs[start:end], probability)

    def priority_key(span: tuple) -> tuple:
        kind, start, end, _, probability = span
        return (
            (-secret_probs[start:end].max(), start, -end)
            if kind == "secret"
            else (-probability, start)
        )

    spans = list(base_spans)
    for span in sorted(candidates, key=priority_key):
        _, start, end, *_ = span
        if not (base_mask[start] or base_mask[end - 1] or added_mask[start:end].any()):
            added_mask[start:end] = True
            spans.append(span)
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def _redact_spans(text: str, spans: list[tuple]) -> str:
    parts, offset = [], 0
    for kind, start, end, *_ in spans:
        if start >= offset:
            parts += [text[offset:start], f"[{kind.upper()}]"]
        offset = max(offset, end)
    return "".join(parts) + text[offset:]
