"""The validation policy shared by the quarantine split, quality gates and audits."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from farehouse.schema import DROPOFF, KEY, PICKUP


@dataclass(frozen=True)
class Rule:
    """A Spark SQL condition that each row must satisfy, named after the violation it detects."""

    name: str
    demand: str

    def holds(self) -> Column:
        """Return the condition as a column: true, false, or null if a required value is null."""
        return F.expr(self.demand)

    def unmet(self) -> Column:
        """Return a predicate for rows where the condition is false or null."""
        return F.expr(f"({self.demand}) IS NOT TRUE")


@dataclass(frozen=True)
class Policy:
    """Rules that quarantine individual rows, and quality gates that fail an entire load.

    `tie_breakers` are extra columns used to break ties when deduplicating a trip's records.
    """

    rules: tuple[Rule, ...]
    gates: tuple[Rule, ...] = ()
    tie_breakers: tuple[str, ...] = ()

    def rule(self, name: str) -> Rule:
        """Look up a rule by name."""
        for rule in self.rules:
            if rule.name == name:
                return rule
        raise ValueError(
            f"no rule named {name!r}; there are {[r.name for r in self.rules]}"
        )

    def with_rule(self, rule: Rule) -> Policy:
        """Return a copy of this policy with `rule` appended."""
        return replace(self, rules=(*self.rules, rule))

    def without_rule(self, name: str) -> Policy:
        """Return a copy of this policy without the named rule. Its gate remains active."""
        dropped = self.rule(name)
        return replace(
            self, rules=tuple(rule for rule in self.rules if rule != dropped)
        )

    def amended(self, name: str, condition: str) -> Policy:
        """Return a copy of this policy with a new condition for a rule and its matching gate."""
        previous = self.rule(name).demand

        def update_checks(checks: tuple[Rule, ...]) -> tuple[Rule, ...]:
            return tuple(
                Rule(c.name, condition) if c.demand == previous else c for c in checks
            )

        return replace(
            self, rules=update_checks(self.rules), gates=update_checks(self.gates)
        )

    def verdict(self) -> Column:
        """Combine all rules with AND: false if any is false, else null if any is null."""
        return _combine_rules(self.rules).holds()

    def rejects(self) -> Column:
        """Return a non-nullable predicate for rows to quarantine."""
        return _combine_rules(self.rules).unmet()

    def breaks_a_gate(self) -> Column:
        """Return a predicate for rows where any gate evaluates to false."""
        return ~_combine_rules(self.gates).holds()

    def gates_on(self, column: str) -> bool:
        """Return whether any gate may reference `column`, based on a substring match."""
        return column.lower() in _combine_rules(self.gates).demand.lower()

    def error_reason(self) -> Column:
        """Return the comma-separated names of all failed rules, in policy order."""
        return F.concat_ws(",", *self._faults())

    def first_fault(self) -> Column:
        """Return the name of the first failed rule, or null for a valid row."""
        return F.coalesce(*self._faults())

    def _faults(self) -> list[Column]:
        return [F.when(rule.unmet(), rule.name) for rule in self.rules]


def _combine_rules(rules: Iterable[Rule]) -> Rule:
    return Rule(
        "any_fault", " AND ".join(f"({rule.demand})" for rule in rules) or "true"
    )


def positive(column: str) -> str:
    """Build a condition requiring a value greater than zero."""
    return f"{column} > 0"


def in_range(column: str, low: float, high: float) -> str:
    """Build a condition requiring a value between `low` and `high`, inclusive."""
    return f"{column} >= {low} AND {column} <= {high}"


def after(end_column: str, start_column: str) -> str:
    """Build a condition requiring one timestamp column to be strictly after another."""
    return f"{end_column} > {start_column}"


def not_before(column: str, start_date: date) -> str:
    """Build a condition requiring a timestamp on or after `start_date`."""
    return f"{column} >= TIMESTAMP_NTZ '{start_date} 00:00:00'"


def during(column: str, start_date: date, end_date: date) -> str:
    """Build a condition requiring a timestamp in the half-open range [`start_date`, `end_date`)."""
    return f"{not_before(column, start_date)} AND NOT {not_before(column, end_date)}"


def one_of(column: str, codes: Iterable[int]) -> str:
    """Build a condition requiring one of the given codes."""
    return f"{column} IN ({', '.join(map(str, codes))})"


def not_null(column: str) -> str:
    """Build a condition requiring a non-null value."""
    return f"{column} IS NOT NULL"


# Validation bounds for a plausible trip.
PAYMENT_CODES = range(7)
FARE_RULE = Rule("invalid_fare", positive("fare_amount"))
DISTANCE_RULE = Rule("invalid_distance", in_range("trip_distance", 0, 100))
DURATION_RULE = Rule("invalid_duration", in_range("trip_duration_mins", 0, 300))
TIME_ORDER_RULE = Rule("negative_trip_time", after(DROPOFF, PICKUP))
START_DATE_RULE = Rule("pre_2024", not_before(PICKUP, date(2024, 1, 1)))
PAYMENT_RULE = Rule("invalid_payment_type", one_of("payment_type", PAYMENT_CODES))

DEFAULT_POLICY = Policy(
    rules=(
        FARE_RULE,
        DISTANCE_RULE,
        DURATION_RULE,
        TIME_ORDER_RULE,
        START_DATE_RULE,
        PAYMENT_RULE,
    ),
    gates=(
        Rule("null_key", not_null(KEY)),
        Rule("duration", DURATION_RULE.demand),
        Rule("payment_type", PAYMENT_RULE.demand),
        Rule("fare", FARE_RULE.demand),
        Rule("distance", DISTANCE_RULE.demand),
        Rule("trip_time", TIME_ORDER_RULE.demand),
        Rule("pre_2024", START_DATE_RULE.demand),
    ),
)

OUT_OF_MONTH = "out_of_month"

IN_DELIVERY_MONTH = Rule(OUT_OF_MONTH, "last_day(pickup_date) = last_day(file_month)")
"""Rejects rows whose pickup date is outside the month in their delivery's name."""


def in_month(month: date) -> Rule:
    """Build a rule that rejects rows with a pickup outside the given calendar month."""
    month_start = month.replace(day=1)
    next_month_start = (month_start + timedelta(days=31)).replace(day=1)
    return Rule(OUT_OF_MONTH, during(PICKUP, month_start, next_month_start))
