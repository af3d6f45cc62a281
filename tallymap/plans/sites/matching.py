"""Match reported votes and allocated equipment to known vote centers.

Reports have free-text site names and no usable address, so votes are joined on the cleaned name.
Equipment is joined on site id. Both are first aggregated to one row per site to avoid join fan-out.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_remove,
    call_function,
    col,
    count,
    explode,
    length,
    levenshtein,
    max_by,
    min_by,
    substr,
    substring_index,
    transform,
    try_sum,
)

from tallymap.election import (
    COUNTY_KEYS,
    DELIVERY_KEYS,
    EARLY_OPENING_DAY,
    ELEVEN_DAY,
    FIVE_DAY,
)
from tallymap.functions.numbers import total
from tallymap.functions.text import NameRule, classify, normalize_name
from tallymap.operators.joins import enrich, salted_join
from tallymap.operators.names import match_by_name, find_fuzzy_matches, rewrite_names
from tallymap.operators.quality import find_unmatched_rows
from tallymap.operators.reshape import union_by_name
from tallymap.staging import stage

# Separates the building from the room in a site name.
ROOM_SEPARATOR = " - "


def site_type() -> Column:
    """Classify a site as eleven-day or five-day by its opening hours. Null hours default to eleven-day."""
    return classify(
        "opening_hours", {EARLY_OPENING_DAY: ELEVEN_DAY}, FIVE_DAY, if_null=ELEVEN_DAY
    )


def _with_site_id(
    df: DataFrame, sites: DataFrame, rules: Sequence[NameRule]
) -> DataFrame:
    cleaned_df = rewrite_names(df, "site_name", rules)
    return match_by_name(
        cleaned_df, sites, COUNTY_KEYS, "site_name", "site_id", also=["address"]
    )


def match_votes_to_sites(
    site_votes: DataFrame,
    sites: DataFrame,
    rules: Sequence[NameRule],
    group_keys: Sequence[str] = DELIVERY_KEYS,
) -> DataFrame:
    """Sum votes by raw name and partial address, adding ``clean_name`` and the matched ``site_id`` and ``address``."""
    grouped_votes = site_votes.filter(col("site_name").isNotNull()).groupBy(
        *group_keys, "site_name", "partial_address"
    )
    vote_totals = grouped_votes.agg(
        total("votes").alias("votes"), count("*").alias("row_count")
    )
    return _with_site_id(vote_totals, sites, rules).drop("rules_fired")


def in_person(vote_totals: DataFrame) -> DataFrame:
    """Filter the output of :func:`match_votes_to_sites` to in-person votes, i.e. rows with a partial address."""
    return vote_totals.filter(col("partial_address").isNotNull())


def match_in_person_votes(
    site_votes: DataFrame,
    sites: DataFrame,
    rules: Sequence[NameRule],
    group_keys: Sequence[str] = DELIVERY_KEYS,
) -> DataFrame:
    """Run :func:`match_votes_to_sites` and keep only the :func:`in_person` votes."""
    return in_person(match_votes_to_sites(site_votes, sites, rules, group_keys))


def aggregate_site_equipment(allocations: DataFrame) -> DataFrame:
    """Deduplicate allocations and sum the equipment counts per site id.

    A count is null if all its inputs are null or the sum overflows, so one bad sheet cannot fail the job for all counties.
    """
    distinct_allocations = allocations.select(
        "site_id", *COUNTY_KEYS, "size_class", "devices", "pollbooks"
    ).distinct()
    return distinct_allocations.groupBy("site_id").agg(
        F.min("size_class").alias("size_class"),
        *[try_sum(name).alias(name) for name in ("devices", "pollbooks")],
    )


def votes_by_site(
    site_votes: DataFrame,
    sites: DataFrame,
    allocations: DataFrame,
    rules: Sequence[NameRule],
) -> DataFrame:
    """Return each site's votes and equipment for every delivery of its county. Votes are null if none were reported."""
    votes = (
        match_in_person_votes(site_votes, sites, rules)
        .groupBy("snapshot", "site_id")
        .agg(F.sum("votes").alias("votes"), count("*").alias("reported_forms"))
    )
    site_equipment = enrich(
        sites.select("site_id", *COUNTY_KEYS),
        aggregate_site_equipment(allocations),
        ["site_id"],
    )
    delivery_sites = salted_join(
        site_votes.select(*DELIVERY_KEYS).distinct(), site_equipment, COUNTY_KEYS
    )
    return (
        enrich(delivery_sites, votes, ["snapshot", "site_id"])
        .fillna({"reported_forms": 0})
        .select(
            "snapshot",
            "site_id",
            *COUNTY_KEYS,
            "votes",
            "reported_forms",
            "devices",
            "pollbooks",
        )
    )


def rewrite_reported_names(
    site_votes: DataFrame, sites: DataFrame, rules: Sequence[NameRule]
) -> DataFrame:
    """Apply the name rules to each county's distinct reported names, and flag those that match a known site."""
    reported_names = (
        site_votes.filter(col("site_name").isNotNull())
        .select(*COUNTY_KEYS, "site_name")
        .distinct()
    )
    return _with_site_id(reported_names, sites, rules).select(
        *COUNTY_KEYS,
        "site_name",
        "clean_name",
        "rules_fired",
        col("site_id").isNotNull().alias("matched"),
    )


def suggest_matches(
    site_votes: DataFrame, sites: DataFrame, rules: Sequence[NameRule]
) -> DataFrame:
    """For each unmatched name, suggest the closest site within an edit distance of two or in the same building.

    A site within two edits always outranks a more distant one, so only names without such a match are compared
    with the rooms in their building. The building's shortest and longest room names give an upper bound on the
    distance, which prunes candidates by length difference and lets the remaining comparisons exit early.
    """
    unmatched_names = stage(
        rewrite_reported_names(site_votes, sites, rules)
        .filter(~col("matched"))
        .select(*COUNTY_KEYS, "site_name", normalize_name("clean_name").alias("wanted"))
    )
    known_names = stage(
        sites.filter(col("site_name").isNotNull())
        .groupBy(*COUNTY_KEYS, normalize_name("site_name").alias("known"))
        .agg(F.min("site_id").alias("site_id"))
    )
    search_names = unmatched_names.select(*COUNTY_KEYS, "wanted").distinct()
    fuzzy_matches = stage(find_fuzzy_matches(search_names, known_names, COUNTY_KEYS))

    # A common prefix does not affect the edit distance, so only the room suffixes are compared.
    def split_site_name(df: DataFrame, name_col: str) -> DataFrame:
        building_df = df.withColumn(
            "building", substring_index(name_col, ROOM_SEPARATOR, 1)
        )
        return building_df.withColumn(
            f"{name_col}_room", substr(col(name_col), length("building") + 1)
        )

    building_keys = [*COUNTY_KEYS, "building"]
    known_rooms = split_site_name(known_names, "known")
    shortest_and_longest = [
        agg_fn("known_room", length("known_room")) for agg_fn in (min_by, max_by)
    ]
    distance_bound = array_min(
        transform("extremes", lambda room: levenshtein("wanted_room", room))
    )
    remaining_names = (
        split_site_name(
            find_unmatched_rows(search_names, fuzzy_matches, [*COUNTY_KEYS, "wanted"]),
            "wanted",
        )
        .join(
            known_rooms.groupBy(*building_keys).agg(
                array(*shortest_and_longest).alias("extremes")
            ),
            building_keys,
        )
        .select(*building_keys, "wanted", "wanted_room", distance_bound.alias("bound"))
    )
    # levenshtein returns -1 above the bound. Dropping those rows with explode avoids evaluating it again in a filter.
    bounded_distance = array_remove(
        array(call_function("levenshtein", "wanted_room", "known_room", "bound")), -1
    )
    room_matches = (
        salted_join(remaining_names, known_rooms, building_keys)
        .filter(F.abs(length("wanted_room") - length("known_room")) <= col("bound"))
        .withColumn("distance", explode(bounded_distance))
    )
    best_matches = (
        union_by_name(
            fuzzy_matches.join(known_names, [*COUNTY_KEYS, "known"]), room_matches
        )
        .groupBy(*COUNTY_KEYS, "wanted", "distance")
        .agg(F.min("site_id").alias("site_id"))
        .groupBy(*COUNTY_KEYS, "wanted")
        .agg(
            min_by("site_id", "distance").alias("site_id"),
            F.min("distance").alias("distance"),
        )
        .join(
            sites.select("site_id", col("site_name").alias("suggested_name")), "site_id"
        )
    )
    suggestions = enrich(unmatched_names, best_matches, [*COUNTY_KEYS, "wanted"])
    return suggestions.select(
        *COUNTY_KEYS, "site_name", "site_id", "suggested_name", "distance"
    )
