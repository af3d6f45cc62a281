"""Data quality checks. Each returns its results as a DataFrame; use :func:`assert_empty` to fail on violations."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    sort_array,
    when,
)

from tallymap.functions.text import all_matching_labels, first_matching_label
from tallymap.operators.reshape import union_by_name, sum_by

MAX_ERROR_EXAMPLES = 5


class DataQualityError(ValueError):
    """Raised when a strict data quality check fails."""


def assert_empty(violations: DataFrame, message: str) -> None:
    """Raise :class:`DataQualityError` with example rows if ``violations`` is not empty."""
    examples = violations.take(MAX_ERROR_EXAMPLES)
    if examples:
        raise DataQualityError(
            f"{message}, for example: {[row.asDict() for row in examples]}"
        )


def quarantine(
    df: DataFrame, rules: Mapping[str, Column]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into valid and rejected rows. A rejected row's ``reason`` is the first rule it matches."""
    labeled_df = df.withColumn("reason", first_matching_label(rules))
    return labeled_df.filter(col("reason").isNull()).drop("reason"), labeled_df.filter(
        col("reason").isNotNull()
    )


def summarize_rejections(rejected_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count rejected rows by group and reason."""
    return rejected_df.groupBy(*by, "reason").agg(count("*").alias("rejected"))


def find_duplicate_keys(
    df: DataFrame,
    by: Sequence[str],
    key: Column,
    spelling: Column,
    count_spellings: bool = False,
) -> DataFrame:
    """Return each group's duplicate non-null keys as ``key_value``, ``occurrences`` and sorted ``spellings``.

    ``occurrences`` counts rows, or distinct spellings if ``count_spellings`` is set.
    """
    keyed_df = df.select(
        *by,
        key.cast("string").alias("key_value"),
        spelling.cast("string").alias("spelling"),
    )
    keys = [*by, "key_value"]
    spelling_counts = keyed_df.groupBy(*keys, "spelling").count()
    occurrences = (count("*") if count_spellings else F.sum("count")).alias(
        "occurrences"
    )
    # collect_list is expensive, so run it only on the few duplicate keys. The join drops null keys.
    duplicates = (
        spelling_counts.groupBy(*keys).agg(occurrences).filter(col("occurrences") > 1)
    )
    spellings = sort_array(collect_list("spelling")).alias("spellings")
    return (
        spelling_counts.join(duplicates.select(*keys), keys)
        .groupBy(*keys)
        .agg(occurrences, spellings)
    )


def find_unmatched_rows(
    df: DataFrame, reference_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose join key is null or missing from ``reference_df``."""
    return df.join(reference_df, list(keys), "left_anti")


def reconcile_totals(
    before_df: DataFrame,
    after_df: DataFrame,
    by: Sequence[str],
    key_col: str,
    value_col: str,
    extra_sum_cols: Sequence[str] = (),
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Check per group that merging on ``key_col`` preserved the ``value_col`` sum and left one row per non-null key.

    Returns ``sum_before``, ``keys_before``, ``sum_after``, ``rows_after`` and ``passed``, plus the sums of
    ``extra_sum_cols`` from ``before_df``. If the merge also retains keys with no input rows, pass
    ``key_counts`` to supply ``keys_before``, grouped by a subset of ``by``.
    """
    has_key = col(key_col).isNotNull()
    combined_df = union_by_name(
        before_df.withColumns(
            {
                "sum_before": when(has_key, col(value_col)),
                "keys_before": has_key.cast("int"),
            }
        ),
        after_df.select(
            *by, key_col, col(value_col).alias("sum_after"), lit(1).alias("rows_after")
        ),
    )
    sum_cols = ["sum_before", "sum_after", "rows_after", *extra_sum_cols]
    if key_counts is None:
        key_totals = sum_by(
            combined_df, [*by, key_col], [*sum_cols, "keys_before"], keep_null_keys=True
        )
        report = sum_by(
            key_totals.withColumn("keys_before", least("keys_before", lit(1))),
            by,
            [*sum_cols, "keys_before"],
        )
    else:
        join_keys = [name for name in by if name in key_counts.columns]
        report = (
            sum_by(combined_df, by, sum_cols)
            .join(key_counts, join_keys, "left")
            .fillna(0, key_counts.drop(*join_keys).columns)
        )
    sums_match = col("sum_before") == col("sum_after")
    counts_match = col("keys_before") == col("rows_after")
    return report.withColumn("passed", sums_match & counts_match)


def evaluate_warning_rules(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Return one row per input row and matching rule, with the rule name in ``warning``."""
    return df.withColumn("warning", explode(all_matching_labels(rules)))
