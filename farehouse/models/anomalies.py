"""Anomaly detection for trips that pass the fixed validation rules."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.operators.frames import broadcast_if_small
from farehouse.operators.percentiles import exact_percentiles
from farehouse.schema import PICKUP_ZONE, ROUTE, quoted
from farehouse.sources.scratch import stash

ANOMALY_SCORE_THRESHOLD = 6.0

# Bin width for signal values. Binning bounds the size of the histogram used for percentiles.
_STEP = 0.01
# Absolute z-score of the 5th and 95th percentiles of a normal distribution.
_TAIL_DEVIATIONS = 1.645
_RANGE_COLUMNS = ("median", "spread_below", "spread_above")


@dataclass(frozen=True)
class Signal:
    """A trip metric, defined in SQL and compared within the group given by `peers`.

    `min_spread` prevents small differences in a near-constant metric from being flagged.
    """

    name: str
    measure: str
    peers: tuple[str, ...]
    min_spread: float

    def steps(self) -> Column:
        """Quantise the metric to an integer bin index."""
        return F.rint(F.expr(self.measure) / _STEP).try_cast("bigint")

    def peer_group(self) -> Column:
        """Hash the peer columns into a single group key."""
        peer_cols = [F.expr(peer) for peer in self.peers]
        return F.xxhash64(*peer_cols, *(col.isNull() for col in peer_cols))


_DISTANCE_BAND = "floor(4 * ln(trip_distance))"
_DURATION_BAND = "floor(3 * ln(trip_duration_mins))"

# A zero distance is a meter fault that says nothing about the trip. Its logarithm is null, so
# speed and detour are not scored, and the fare is compared within a separate peer group.
SIGNALS = (
    Signal("fare", "ln(fare_amount)", (_DISTANCE_BAND, _DURATION_BAND), 0.1),
    Signal(
        "speed",
        "ln(try_divide(trip_distance, trip_duration_mins))",
        (_DISTANCE_BAND,),
        0.15,
    ),
    Signal("detour", "ln(trip_distance)", ROUTE, 0.2),
    Signal("tip", "asinh(try_divide(tip_amount, fare_amount))", ("payment_type",), 0.1),
    Signal(
        "total",
        "asinh((total_amount - fare_amount - tip_amount) / 10)",
        (PICKUP_ZONE,),
        0.2,
    ),
)


@dataclass(frozen=True)
class AnomalyModel:
    """The expected range of each signal per peer group, from exact percentiles of past trips.

    Percentiles are robust to outliers in the training data. Peer groups with too few observations
    fall back to the range over all trips.
    """

    signals: tuple[Signal, ...]
    peer_ranges: DataFrame
    overall_ranges: dict[int, dict[str, float]]

    @classmethod
    def fit(
        cls,
        history_df: DataFrame,
        signals: tuple[Signal, ...] = SIGNALS,
        min_peers: int = 30,
    ) -> AnomalyModel:
        """Fit the model on Silver trips in a single scan."""
        signal_values = F.array(
            *(
                F.struct(s.peer_group().alias("peers"), s.steps().alias("steps"))
                for s in signals
            )
        )
        histogram_df = (
            history_df.select(F.posexplode(signal_values).alias("signal", "reading"))
            .groupBy("signal", "reading.peers", "reading.steps")
            .count()
            .withColumn("peers", F.explode(F.array("peers", F.lit(None))))
        )
        percentiles_df = exact_percentiles(
            histogram_df, ["signal", "peers"], "steps", (5, 50, 95), weight="count"
        )
        min_spread = F.lit([signal.min_spread / _STEP for signal in signals])[
            F.col("signal")
        ]

        def estimate_spread(tail_col: str) -> Column:
            return F.greatest(
                F.abs(F.col(tail_col) - F.col("p50")) / _TAIL_DEVIATIONS, min_spread
            )

        # Estimate the lower and upper spreads separately, since most signals are skewed.
        ranges_df = stash(
            percentiles_df.filter(F.col("value_count") >= min_peers)
            .select(
                "signal", "peers", "p50", estimate_spread("p5"), estimate_spread("p95")
            )
            .toDF("signal", "peers", *_RANGE_COLUMNS)
        )
        overall_ranges = {
            row.signal: row.asDict()
            for row in ranges_df.filter("peers IS NULL").collect()
        }
        return cls(
            signals, broadcast_if_small(ranges_df, ranges_df.count()), overall_ranges
        )

    def score(
        self, trips_df: DataFrame, threshold: float = ANOMALY_SCORE_THRESHOLD
    ) -> DataFrame:
        """Add `anomaly_score`, `main_signal` and `is_suspicious`.

        The score is the largest absolute robust z-score across all signals. `main_signal` gives
        that signal's name and direction, such as `fare_high`.
        """
        scored_df = trips_df
        for signal_index, signal in enumerate(self.signals):
            scored_df = self._with_deviation(scored_df, signal_index, signal)
        names = [signal.name for signal in self.signals]
        deviations = F.col("_deviations")
        highest = F.array_max(deviations)
        lowest = F.array_min(deviations)
        main_deviation = F.col("_main")
        main_name = F.get(
            F.lit(names), F.array_position(deviations, main_deviation).cast("int") - 1
        )
        direction = F.when(main_deviation > 0, "_high").when(main_deviation < 0, "_low")
        score = F.zeroifnull(F.abs(main_deviation))
        return (
            scored_df.withColumn(
                "_deviations", F.array(*(f"_{name}" for name in names))
            )
            .withColumn("_main", F.when(highest >= -lowest, highest).otherwise(lowest))
            .select(
                *map(quoted, trips_df.columns),
                score.alias("anomaly_score"),
                F.concat(main_name, direction).alias("main_signal"),
                (score >= threshold).alias("is_suspicious"),
            )
        )

    def _with_deviation(
        self, trips_df: DataFrame, signal_index: int, signal: Signal
    ) -> DataFrame:
        """Add `_<signal>`: the trip's signed robust z-score within its peer group, or null."""
        ranges_df = self.peer_ranges.filter(F.col("signal") == signal_index).drop(
            "signal"
        )
        fallback = self.overall_ranges.get(signal_index, {})
        median, spread_below, spread_above = (
            F.coalesce(n, F.lit(fallback.get(n))) for n in _RANGE_COLUMNS
        )
        offset = F.col("_offset")
        return (
            trips_df.join(ranges_df, signal.peer_group() == F.col("peers"), "left")
            .withColumn("_offset", signal.steps() - median)
            .withColumn(
                f"_{signal.name}",
                offset / F.when(offset > 0, spread_above).otherwise(spread_below),
            )
            .drop("peers", "_offset", *_RANGE_COLUMNS)
        )
