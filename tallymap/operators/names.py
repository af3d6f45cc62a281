"""Name matching: exact matching after rule-based normalization, and fuzzy matching by edit distance."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    floor,
    inline,
    length,
    levenshtein,
    lit,
    sequence,
    struct,
    substr,
    substring,
    xxhash64,
)

from tallymap.functions.text import NameRule, apply_rules
from tallymap.operators.joins import enrich
from tallymap.session import get_parallelism

MAX_EDITS = 2

# Segments per name for fuzzy-match blocking. More segments produce more blocking keys, each more selective.
_NUM_SEGMENTS = 16


def load_rules(name_rules: DataFrame) -> list[NameRule]:
    """Collect all rules in order. They are maintained manually and do not grow with the data, so queries inline them."""
    return sorted(
        (NameRule(*row) for row in name_rules.select(*NameRule._fields).collect()),
        key=lambda rule: rule[0],
    )


def rewrite_names(df: DataFrame, column: str, rules: Sequence[NameRule]) -> DataFrame:
    """Add ``clean_name`` and ``rules_fired``. Aggregate first, so that the rules run once per distinct name."""
    # Using a generator evaluates the rules once per row, however many downstream filters and joins use the result.
    return df.select("*", inline(array(apply_rules(column, rules))))


def match_by_name(
    df: DataFrame,
    reference_df: DataFrame,
    by: Sequence[str],
    name_col: str,
    id_col: str,
    also: Sequence[str] = (),
) -> DataFrame:
    """Add the lowest ``id_col`` among the group's ``reference_df`` rows whose ``name_col`` equals ``clean_name``.

    The columns in ``also`` come from the same reference row and break ties, so duplicate names or IDs never
    cause join fan-out. All added columns are null for unmatched rows.
    """
    best_match = F.min(struct(id_col, *also)).alias("_lowest")
    lookup_df = reference_df.groupBy(*by, col(name_col).alias("clean_name")).agg(
        best_match
    )
    return enrich(
        df, lookup_df.select(*by, "clean_name", "_lowest.*"), [*by, "clean_name"]
    )


def find_fuzzy_matches(
    query_df: DataFrame, reference_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return each group's ``wanted`` and ``known`` string pairs at most two edits apart, with their ``distance``.

    Both inputs need the ``by`` columns, plus ``wanted`` in ``query_df`` and ``known`` in ``reference_df``.
    Two edits affect at most two segments, so each reference string is indexed by one blocking key per pair of
    omitted segments, and query strings probe that index. Strings are compared only if all remaining segments
    match, so sharing common words is not enough to form a candidate pair.
    """
    reference_df = reference_df.select(
        *by, "known", length("known").alias("size")
    ).distinct()
    candidate_lengths = sequence(
        length("wanted") - MAX_EDITS, length("wanted") + MAX_EDITS
    )
    query_df = (
        query_df.select(*by, "wanted")
        .distinct()
        .withColumn("size", explode(candidate_lengths))
    )
    join_keys = [*by, "size"]

    def explode_segment_pairs(df: DataFrame, other_df: DataFrame) -> DataFrame:
        filtered_df = df.join(
            other_df.select(*join_keys).distinct(), join_keys, "left_semi"
        )
        segment_pairs = expr(
            "array("
            + ", ".join(f"({a}, {b})" for a, b in combinations(range(_NUM_SEGMENTS), 2))
            + ")"
        )
        repartitioned_df = filtered_df.repartition(get_parallelism(df.sparkSession))
        return repartitioned_df.select(
            "*", inline(segment_pairs).alias("first", "second")
        )

    index_df = explode_segment_pairs(reference_df, query_df).select(
        *by, "known", _blocking_key("known", lit(0), lit(0))
    )
    shift = col("shift")
    length_delta = length("wanted") - col("size")
    probe_df = (
        explode_segment_pairs(query_df, reference_df)
        .withColumn("shift", explode(sequence(lit(-MAX_EDITS), lit(MAX_EDITS))))
        .filter(F.abs(shift) + F.abs(length_delta - shift) <= MAX_EDITS)
        .select(*by, "wanted", _blocking_key("wanted", shift, length_delta))
    )
    # Force a sort-merge join: Spark's size estimates ignore the roughly 100x explode, so it would broadcast one side.
    candidates = (
        probe_df.join(index_df.hint("merge"), [*by, "signature"])
        .select(*by, "wanted", "known")
        .distinct()
    )
    return candidates.withColumn("distance", levenshtein("wanted", "known")).filter(
        col("distance") <= MAX_EDITS
    )


def _blocking_key(text_col: str, shift: Column, length_delta: Column) -> Column:
    """Hash ``text_col`` without segments ``first`` and ``second``, using the boundaries for a length of ``size``.

    ``shift`` is the length change of the first omitted segment, and ``length_delta`` is the combined change of both.
    """

    def segment_start(segment: Column) -> Column:
        return floor(segment * col("size") / _NUM_SEGMENTS).cast("int")

    first, second = col("first"), col("second")
    prefix = substring(text_col, lit(1), segment_start(first))
    middle = substring(
        text_col,
        segment_start(first + 1) + shift + 1,
        segment_start(second) - segment_start(first + 1),
    )
    suffix = substr(col(text_col), segment_start(second + 1) + length_delta + 1)
    return xxhash64("size", first, second, prefix, middle, suffix).alias("signature")
