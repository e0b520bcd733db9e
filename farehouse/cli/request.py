"""Resolve parsed CLI arguments into the sources, tables and policies that commands use."""

from argparse import Namespace
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from farehouse.operators.cleaning import clean_trips
from farehouse.operators.rules import IN_DELIVERY_MONTH, DEFAULT_POLICY, Policy
from farehouse.operators.zones import ZoneLookup
from farehouse.sources.lake import Lake
from farehouse.sources.landing import Landing
from farehouse.sources.location import Location
from farehouse.sources.zone_csv import read_zones
from farehouse.streaming.feed import TripFeed


@dataclass
class Request:
    """Context for a single command invocation. Inputs are initialized lazily on first access."""

    spark: SparkSession
    options: Namespace

    @cached_property
    def lake(self) -> Lake:
        """The data lake in the output directory."""
        return Lake(self.spark, self.options.lake)

    @cached_property
    def landing(self) -> Landing:
        """The landing directory containing the input files."""
        return Landing(self.spark, self.options.landing)

    @cached_property
    def feed(self) -> TripFeed:
        """The landing directory as a streaming source."""
        return TripFeed(self.landing, poll_interval=self.options.every)

    @cached_property
    def raw(self) -> DataFrame:
        """Raw rows from all files in the landing directory."""
        return self.landing.read()

    @cached_property
    def batch(self) -> DataFrame:
        """Cleaned trips derived from the raw landing rows."""
        return clean_trips(self.raw, self.policy)

    @cached_property
    def silver(self) -> DataFrame:
        """Silver trips for the requested months, or for all months by default."""
        return self.lake.silver.read(self.options.months)

    @cached_property
    def zone_csv(self) -> Location:
        """The zone lookup file from `--zones`, defaulting to the one in the landing directory."""
        location = Location(self.spark, self.options.zones or self.landing.zone_csv)
        if not location.exists():
            raise FileNotFoundError(f"no zone lookup at {location}")
        return location

    @cached_property
    def zone_rows(self) -> DataFrame:
        """Zone lookup rows, which may contain duplicate ids."""
        return read_zones(self.spark, self.zone_csv)

    @cached_property
    def zones(self) -> ZoneLookup:
        """The validated zone lookup."""
        return ZoneLookup(self.zone_rows)

    @cached_property
    def policy(self) -> Policy:
        """The default policy with the `--rule` and `--skip-rule` overrides applied."""
        policy = DEFAULT_POLICY
        for rule in self.options.rule:
            rule_exists = any(existing.name == rule.name for existing in policy.rules)
            policy = (
                policy.amended(rule.name, rule.demand)
                if rule_exists
                else policy.with_rule(rule)
            )
        for name in set(self.options.skip_rule):
            policy = policy.without_rule(name)
        return policy

    @cached_property
    def monitored_policy(self) -> Policy:
        """`policy` plus a rule that rejects rows outside their delivery month."""
        return self.policy.with_rule(IN_DELIVERY_MONTH)
