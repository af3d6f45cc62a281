"""Document quality scoring with hierarchical empirical Bayes.

A classifier maps each text to a log-likelihood ratio (its evidence). The prior comes from the other documents under
the same path, shrunk toward the rest of the host, which is in turn shrunk toward the whole corpus. The shrinkage
strength at each level is estimated from its between-group variance.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    log1p,
    lower,
    regexp_extract,
    regexp_replace,
    sqrt,
    try_parse_url,
    when,
    xxhash64,
)

from tallymap.llm.examples import MAX_EXAMPLES
from tallymap.llm.frames import broadcast_if_small, column
from tallymap.llm.logistic import fit_logistic, log_odds, logit, probability
from tallymap.llm.signals import SIGNALS, ratio, with_signals
from tallymap.staging import stage

# Bounds on prior strength, in pseudo-documents: lowest when a level's groups differ completely, highest when identical.
MIN_STRENGTH, MAX_STRENGTH = 1.0, 1e6
# Clip priors away from 0 and 1 so that text evidence can still outweigh the site prior.
_PRIOR_MARGIN = 1e-3


def parse_site(url: Column) -> tuple[Column, Column]:
    """Return a URL's host without ``www.`` and its top-level directory. Both are null for a malformed URL."""
    host = regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")
    return host, regexp_extract(try_parse_url(url, lit("PATH")), r"^/([^/]*)/", 1)


@dataclass(frozen=True)
class TextClassifier:
    """Logistic regression on text signals, with the training set's prior log-odds removed from the intercept."""

    weights: tuple[float, ...]
    intercept: float

    def evidence(self) -> Column:
        """Return the log-likelihood ratio of good versus bad for the output of :func:`with_signals`."""
        return sum(
            (
                weight * feature
                for weight, feature in zip(self.weights, _feature_columns())
            ),
            lit(self.intercept),
        )


def fit_classifier(
    examples: DataFrame, max_examples: int = MAX_EXAMPLES
) -> TextClassifier:
    """Fit on up to ``max_examples`` rows of ``text`` and boolean ``label``, deduplicated by signals and label.

    Unless both classes are present, the classifier returns zero evidence for every text.
    """
    signals = (
        with_signals(examples.select("text", "label").dropna(subset="label"))
        .drop("text")
        .distinct()
    )
    sampled = signals.orderBy(xxhash64(*SIGNALS), "label").limit(max_examples)
    feature_cols = [
        feature.alias(f"feature_{i}") for i, feature in enumerate(_feature_columns())
    ]
    labels, *columns = (
        values.to_numpy()
        for values in sampled.select("label", *feature_cols).toArrow().columns
    )
    if labels.all() or not labels.any():
        return TextClassifier((0.0,) * len(columns), 0.0)
    features = np.column_stack(columns)
    mean = features.mean(axis=0)
    std = np.maximum(features.std(axis=0), 1e-2)
    weights, intercept = fit_logistic((features - mean) / std, labels)
    weights = weights / std
    return TextClassifier(
        tuple(weights.tolist()),
        float(intercept - weights @ mean - logit(labels.mean())),
    )


def score_quality(
    docs: DataFrame,
    classifier: TextClassifier,
    host: Column,
    path: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Compute a quality ``score`` for each input row from its text and site, and set ``kept`` if it is at least 0.5.

    The other output columns are ``doc_id``, ``host``, ``path``, the text's ``evidence``, and the expected rates of
    good documents for its host (``host_prior``) and path (``path_prior``). Both priors exclude the document itself.
    A null host falls back to the corpus rate; a null path is grouped like any other path. Null and empty texts are
    scored as having no words. Duplicate rows are counted separately, and ids are only passed through.
    """
    site_cols = [host.cast("string").alias("host"), path.cast("string").alias("path")]
    texts = docs.select(
        column(id_col).alias("doc_id"), *site_cols, column(text_col).alias("text")
    )
    scored = stage(
        with_signals(texts).select(
            "doc_id", "host", "path", classifier.evidence().alias("evidence")
        )
    )
    corpus_rate = _estimate_corpus_rate(scored)
    site_key = when(
        col("host").isNotNull(), xxhash64("host", col("path").isNull(), "path")
    )
    scored = scored.withColumns(
        {
            "site": site_key,
            "p": probability(col("evidence") + float(logit(corpus_rate))),
        }
    )

    aggregates = [
        count("*").alias("n"),
        F.sum("p").alias("good"),
        F.sum(col("p") ** 2).alias("squares"),
    ]
    path_stats = stage(
        scored.dropna(subset="site").groupBy("host", "site").agg(*aggregates)
    )
    host_stats = stage(path_stats.groupBy("host").agg(*_host_sums()))
    host_strength, path_strength = _estimate_prior_strengths(host_stats)

    other_path_totals = (col("host_good") - col("good"), col("host_n") - col("n"))
    host_prior = _smoothed_rate(
        *other_path_totals, lit(corpus_rate), host_strength
    ).alias("host_prior")
    site_stats = stage(
        path_stats.join(host_stats, "host").select("site", "n", "good", host_prior)
    )
    path_prior = _smoothed_rate(
        col("good") - col("p"), col("n") - 1, col("host_prior"), path_strength
    )
    prior = least(greatest("path_prior", lit(_PRIOR_MARGIN)), lit(1 - _PRIOR_MARGIN))
    return (
        scored.join(broadcast_if_small(site_stats), "site", "left")
        .select(
            "doc_id",
            "host",
            "path",
            "evidence",
            "host_prior",
            path_prior.alias("path_prior"),
        )
        .fillna(corpus_rate, ["host_prior", "path_prior"])
        .withColumn("score", probability(col("evidence") + log_odds(prior)))
        .withColumn("kept", col("score") >= 0.5)
    )


def _feature_columns() -> list[Column]:
    per_word = (
        "n_repeat_words",
        "n_letter_words",
        "n_plain_words",
        "n_upper_words",
        "n_function_words",
        "n_top_word",
    )
    features = [
        log1p("n_words"),
        log1p(ratio("word_chars")),
        log1p(ratio("n_words", "n_lines")),
        sqrt(log1p(ratio("n_symbols"))),
        ratio("n_dup_lines", "n_lines"),
        ratio("n_closed_lines", "n_lines"),
        *map(ratio, per_word),
    ]
    return [coalesce(feature, lit(0.0)) for feature in features]


def _smoothed_rate(
    good_count: Column, doc_count: Column, prior: Column, strength: float
) -> Column:
    return (good_count + strength * prior) / (doc_count + strength)


def _estimate_corpus_rate(scored: DataFrame) -> float:
    """Estimate the fraction of good documents by EM over an evidence histogram of at most 4,001 bins."""
    evidence_bin = F.round(least(greatest("evidence", lit(-20.0)), lit(20.0)), 2).alias(
        "level"
    )
    histogram = scored.groupBy(evidence_bin).count().toArrow().sort_by("level")
    ratios = np.exp(histogram["level"].to_numpy())
    doc_counts = histogram["count"].to_numpy()
    rate = 0.5
    for _ in range(200):
        rate = (doc_counts @ (rate * ratios / (rate * ratios + 1 - rate)) + 1) / (
            doc_counts.sum() + 2
        )
    return float(rate)


def _host_sums() -> list[Column]:
    n, good = col("n").cast("double"), col("good")
    sums = {
        "host_n": n,
        "host_good": good,
        "host_squares": col("squares"),
        "path_fit": good**2 / n,
        "n2": n**2,
    }
    return [
        count("*").alias("paths"),
        *[F.sum(value).alias(name) for name, value in sums.items()],
    ]


def _estimate_prior_strengths(host_stats: DataFrame) -> tuple[float, float]:
    """Estimate the host and path prior strengths, in pseudo-documents, using a nested ANOVA."""
    host_n = col("host_n")
    terms = [
        lit(1),
        "paths",
        host_n,
        "host_good",
        "host_squares",
        "path_fit",
        col("host_good") ** 2 / host_n,
    ]
    terms += ["n2", col("n2") / host_n, host_n**2]
    totals = host_stats.agg(*map(F.sum, terms)).first()
    (
        n_hosts,
        n_paths,
        n,
        good_count,
        total_ss,
        path_ss,
        host_ss,
        path_n2,
        path_n2_per_host,
        host_n2,
    ) = totals
    if not n or n == n_paths:
        return MAX_STRENGTH, MAX_STRENGTH
    within_path_var = max(total_ss - path_ss, 0) / (n - n_paths)
    between_path_var = between_host_var = 0.0
    if n_paths > n_hosts:
        between_path_var = max(
            path_ss - host_ss - (n_paths - n_hosts) * within_path_var, 0
        ) / (n - path_n2_per_host)
    if n_hosts > 1:
        expected_ss = (n_hosts - 1) * within_path_var + (
            path_n2_per_host - path_n2 / n
        ) * between_path_var
        between_host_var = max(host_ss - good_count**2 / n - expected_ss, 0) / (
            n - host_n2 / n
        )

    def strength(within_var: float, between_var: float) -> float:
        return (
            min(max(within_var / between_var, MIN_STRENGTH), MAX_STRENGTH)
            if between_var > 1e-12
            else MAX_STRENGTH
        )

    return strength(within_path_var + between_path_var, between_host_var), strength(
        within_path_var, between_path_var
    )
