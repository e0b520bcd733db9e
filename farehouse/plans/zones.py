"""Ingest a new version of the zone lookup and apply it to existing data."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.amounts import from_hundredths, to_hundredths
from farehouse.operators.cleaning import collect_pickup_months
from farehouse.operators.zones import ZoneLookup, deduplicate_zones
from farehouse.plans.gold import rebuild_tip_rates
from farehouse.quality.zones import find_invalid_lookup_keys
from farehouse.schema import BOROUGH, MONTH, ZONE_COLUMNS
from farehouse.sources.lake import Lake
from farehouse.sources.scratch import stash
from farehouse.sources.tables import as_arranged
from farehouse.sources.zone_csv import BAD_LINE_STATUSES, parse_zone_lines

log = logging.getLogger(__name__)


def ingest_zone_lines(lake: Lake, lines: DataFrame) -> DataFrame:
    """Load a hand-edited lookup from `(line_no, line_text)` rows and return each line's status.

    Valid lines are written to `silver/zones`. Invalid lines are written to
    `quarantine/zone_lines` with their original text.
    """
    parsed = stash(parse_zone_lines(lines))
    bad_lines = parsed.filter(F.col("status").isin(*BAD_LINE_STATUSES))
    lake.save(
        "quarantine/zone_lines", bad_lines.select("line_no", "status", "line_text")
    )
    lake.save("silver/zones", parsed.filter("status = 'loaded'").select(*ZONE_COLUMNS))
    return parsed


def restate_boroughs(lake: Lake, revised_zones: DataFrame) -> DataFrame:
    """Update the pickup borough of stored trips from a revised lookup and rebuild the tip mart.

    Returns trip counts and revenue per old and new borough. Duplicate and null IDs are reported in
    `quality/zone_lookup_problems` and resolved by `deduplicate_zones`. Only month partitions in
    which at least one trip changes borough are rewritten.
    """
    lake.recover()
    invalid_keys = lake.save(
        "quality/zone_lookup_problems", find_invalid_lookup_keys(revised_zones)
    )
    if invalid_key_count := invalid_keys.count():
        log.warning(
            "the revised lookup has %d repeated or null id(s)", invalid_key_count
        )
    zones = ZoneLookup(deduplicate_zones(revised_zones))

    stored = lake.silver.read().withColumnRenamed(BOROUGH, "old_borough")
    transitions = lake.save(
        "quality/borough_moves",
        zones.with_pickup_borough(stored)
        .groupBy(MONTH, "old_borough", F.col(BOROUGH).alias("new_borough"))
        .agg(
            F.count("*").alias("trips"),
            F.sum(to_hundredths("total_amount")).alias("cents"),
        ),
    )
    if changed_months := collect_pickup_months(
        transitions.filter("old_borough != new_borough")
    ):
        restated = zones.with_pickup_borough(
            lake.silver.read_all_columns(changed_months)
        )
        lake.silver.rewrite(restated, as_arranged)
    rebuild_tip_rates(lake)
    return transitions.groupBy("old_borough", "new_borough").agg(
        F.sum("trips").alias("trip_count"),
        from_hundredths(F.sum("cents")).alias("total_revenue"),
    )
