"""Vote center job entry points. Each reads the ``tables`` directory; any writes go to ``out`` or a new shared temp path."""

from pyspark.sql import DataFrame, SparkSession

from tallymap.functions.text import NameRule
from tallymap.operators.names import load_rules
from tallymap.plans.sites import daily, matching
from tallymap.sources.tables import read_table, read_tables
from tallymap.staging import new_temp_path, stage


def _read_name_rules(spark: SparkSession, tables: str) -> list[NameRule]:
    return load_rules(read_table(spark, tables, "name_rules"))


def _read_site_tables(spark: SparkSession, tables: str) -> list[DataFrame]:
    return read_tables(spark, tables, "site_votes", "sites", "allocations")


def rewrite_site_names(spark: SparkSession, tables: str) -> DataFrame:
    """Apply the name rules to each reported name, and flag whether the result matches a known site."""
    return matching.rewrite_reported_names(
        *read_tables(spark, tables, "site_votes", "sites"),
        _read_name_rules(spark, tables)
    )


def suggest_site_matches(spark: SparkSession, tables: str) -> DataFrame:
    """Suggest the most likely site for each reported name that is still unmatched after applying the name rules."""
    return matching.suggest_matches(
        *read_tables(spark, tables, "site_votes", "sites"),
        _read_name_rules(spark, tables)
    )


def site_vote_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Return votes and equipment per site and delivery, before sites are merged by address."""
    return matching.votes_by_site(
        *_read_site_tables(spark, tables), _read_name_rules(spark, tables)
    )


def site_equipment_load(spark: SparkSession, tables: str) -> DataFrame:
    """Return each site's peak day, ranked by votes per ballot marking device."""
    return daily.compute_equipment_load(
        *_read_site_tables(spark, tables), _read_name_rules(spark, tables)
    )


def site_day_restatements(spark: SparkSession, tables: str) -> DataFrame:
    """Return the historical daily counts that later deliveries added, corrected or removed."""
    return daily.find_restatements(read_table(spark, tables, "site_votes"))


def daily_votes_by_channel(spark: SparkSession, tables: str) -> DataFrame:
    """Return daily votes and running totals per channel from each county's latest snapshot."""
    return daily.votes_by_channel(read_table(spark, tables, "site_votes"))
