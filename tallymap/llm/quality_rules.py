"""Quality filtering by weak supervision.

Each rule is a labelling function that votes good or bad, or abstains. No ground-truth labels are needed:
expectation-maximisation estimates the rules' accuracies from their agreement across the corpus (Dawid and Skene,
1979). Documents are classified by their posterior probability of being good, so one can fail a weak rule and be kept.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, struct, when

from tallymap.llm.frames import unique_column_name
from tallymap.llm.logistic import logit, probability, sigmoid
from tallymap.llm.signals import ratio, with_signals

GOOD, ABSTAIN, BAD = 1, 0, -1

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Fitting collects one row per distinct vote pattern, so at most 3 ** MAX_RULES rows regardless of corpus size.
MAX_RULES = 12

# Priors for the class balance and rule accuracies, and their weight in pseudo-documents. A rule rarely rejects
# a good document, but detects only one type of low-quality text.
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ON_GOOD = 0.97
_PRIOR_ON_BAD = 0.4
_PRIOR_WEIGHT = 20
_MAX_STEPS, _SETTLED = 500, 1e-9


def vote(is_good: Column, is_bad: Column) -> Column:
    """Build a rule that votes bad if ``is_bad``, else good if ``is_good``, and otherwise abstains (also on nulls)."""
    return when(is_bad, BAD).when(is_good, GOOD).otherwise(ABSTAIN)


def prose_rules() -> dict[str, Column]:
    """Return the default rules, defined on the columns added by :func:`with_signals`."""

    def higher_is_better(value: Column, good: float, bad: float) -> Column:
        return vote(value >= good, value < bad)

    def lower_is_better(value: Column, good: float, bad: float) -> Column:
        return vote(value <= good, value > bad)

    word_length = ratio("word_chars")
    return {
        "length": higher_is_better(col("n_words"), good=2 * MIN_WORDS, bad=MIN_WORDS),
        "word_length": vote(word_length.between(4, 7), ~word_length.between(3, 10)),
        "symbols": lower_is_better(ratio("n_symbols"), good=0.02, bad=0.1),
        "letter_words": higher_is_better(ratio("n_letter_words"), good=0.9, bad=0.8),
        "plain_words": higher_is_better(ratio("n_plain_words"), good=0.85, bad=0.7),
        "capitals": lower_is_better(ratio("n_upper_words"), good=0.1, bad=0.4),
        "function_words": higher_is_better(
            ratio("n_function_words"), good=0.1, bad=0.03
        ),
        "top_word": lower_is_better(ratio("n_top_word"), good=0.15, bad=0.25),
        "repeated_phrases": lower_is_better(ratio("n_repeat_words"), good=0.2, bad=0.5),
        "repeated_lines": lower_is_better(
            ratio("n_dup_lines", "n_lines"), good=0.1, bad=0.3
        ),
        "closed_lines": higher_is_better(
            ratio("n_closed_lines", "n_lines"), good=0.8, bad=0.2
        ),
    }


@dataclass(frozen=True)
class RuleModel:
    """The fraction of good documents and each rule's accuracy on good and bad documents, excluding abstentions."""

    good_share: float
    accuracy_on_good: Mapping[str, float]
    accuracy_on_bad: Mapping[str, float]

    def posterior(self, rules: Mapping[str, Column]) -> Column:
        """Return the probability that a document is good, given the rules' votes."""
        log_odds = lit(float(logit(self.good_share)))
        for name, rule in rules.items():
            good_weight, bad_weight = _vote_weights(
                self.accuracy_on_good[name], self.accuracy_on_bad[name]
            )
            log_odds += array(
                lit(float(bad_weight)), lit(0.0), lit(float(good_weight))
            )[rule - BAD]
        return probability(log_odds)


def fit_rules(signals: DataFrame, rules: Mapping[str, Column]) -> RuleModel:
    """Estimate the rules' accuracies from all rows, without labels. Empty input returns the priors."""
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(
            f"Give 1 to {MAX_RULES} rules; combine related conditions into one rule."
        )
    votes_df = signals.select(
        *[
            rule.cast("tinyint").alias(f"vote_{i}")
            for i, rule in enumerate(rules.values())
        ]
    )
    pattern_counts = votes_df.groupBy(*votes_df.columns).count().toArrow()
    pattern_counts = pattern_counts.sort_by(
        [(name, "ascending") for name in votes_df.columns]
    )
    votes = np.column_stack(
        [pattern_counts[name].to_numpy() for name in votes_df.columns]
    )
    good_share, sensitivity, specificity = _maximise_likelihood(
        votes, pattern_counts["count"].to_numpy()
    )
    return RuleModel(
        float(good_share),
        dict(zip(rules, sensitivity.tolist())),
        dict(zip(rules, specificity.tolist())),
    )


def with_quality_predictions(
    signals: DataFrame,
    rules: Mapping[str, Column] | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Fit the rule model on the output of :func:`with_signals` and add its predictions to each row.

    ``quality`` is the posterior probability of being good. ``base_failed`` flags texts that are too short or too
    repetitive regardless of the votes, including null and empty texts. Other rows are ``kept`` if their quality is at
    least ``min_probability``. Duplicate rows are counted separately and get the same prediction; ids are ignored.

    ``signals`` is read twice, so stage it if it is narrow.
    """
    rules = prose_rules() if rules is None else rules
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    scored = signals.withColumns(
        {
            "base_failed": base_failed,
            "quality": fit_rules(signals, rules).posterior(rules),
        }
    )
    return scored.withColumn(
        "kept", ~col("base_failed") & (col("quality") >= min_probability)
    )


def drop_low_quality(
    docs: DataFrame, min_probability: float = 0.5, text_col: str = "text"
) -> DataFrame:
    """Return the rows kept by the default rules, unchanged.

    Signals are computed twice to avoid shuffling or persisting the texts.
    """
    row_col = unique_column_name(docs, "original")
    packed = docs.select(struct("*").alias(row_col)).withColumn(
        "text", col(row_col)[text_col]
    )
    return (
        with_quality_predictions(with_signals(packed), min_probability=min_probability)
        .filter("kept")
        .select(f"{row_col}.*")
    )


def _vote_weights(sensitivity, specificity):
    """Return the log-odds weights of a good and a bad vote. Both are zero for a rule no better than chance."""
    return np.maximum(np.log(sensitivity / (1 - specificity)), 0), np.minimum(
        np.log((1 - sensitivity) / specificity), 0
    )


def _maximise_likelihood(
    votes: np.ndarray, doc_counts: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    def smoothed_rate(successes, trials, prior):
        return (successes + _PRIOR_WEIGHT * prior) / (trials + _PRIOR_WEIGHT)

    voted_good = votes == GOOD
    voted_bad = votes == BAD
    voted = votes != ABSTAIN
    good_share = _PRIOR_GOOD_SHARE
    posterior = np.zeros(len(votes))
    sensitivity = np.full(votes.shape[1], _PRIOR_ON_GOOD)
    specificity = np.full(votes.shape[1], _PRIOR_ON_BAD)
    for _ in range(_MAX_STEPS):
        good_weights, bad_weights = _vote_weights(sensitivity, specificity)
        previous = posterior
        posterior = sigmoid(
            logit(good_share) + voted_good @ good_weights + voted_bad @ bad_weights
        )
        if np.abs(posterior - previous).max(initial=0) < _SETTLED:
            break
        good_counts = doc_counts * posterior
        bad_counts = doc_counts * (1 - posterior)
        good_share = smoothed_rate(
            good_counts.sum(), doc_counts.sum(), _PRIOR_GOOD_SHARE
        )
        sensitivity = smoothed_rate(
            good_counts @ voted_good, good_counts @ voted, _PRIOR_ON_GOOD
        )
        specificity = smoothed_rate(
            bad_counts @ voted_bad, bad_counts @ voted, _PRIOR_ON_BAD
        )
    return good_share, sensitivity, specificity
