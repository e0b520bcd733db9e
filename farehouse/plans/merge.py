"""Upsert a batch into Silver by key, handling late-arriving and corrected trips.

The key includes the pickup time, so only existing trips on the batch's dates can match. Source and
target are joined on the key and compared by a hash of the other columns. New trips are appended,
and a month partition is rewritten, once, only if one of its existing trips actually changes.
"""

from collections import Counter
from collections.abc import Callable, Collection
from dataclasses import dataclass, field
from enum import Enum, auto
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.functions.clock import on_dates
from farehouse.functions.identity import (
    KEY_COLUMNS,
    trip_join_condition,
    standing,
    trip_hash,
    normalized_key_columns,
)
from farehouse.operators.cleaning import semi_join_trips, anti_join_trips
from farehouse.operators.conform import cast_and_fill_columns
from farehouse.operators.frames import (
    broadcast_if_small,
    create_empty_df,
    fits_broadcast,
    create_small_df,
    union_all,
)
from farehouse.operators.rules import DEFAULT_POLICY, Policy
from farehouse.operators.zones import ZoneLookup
from farehouse.parallel import run_in_parallel
from farehouse.plans.batch import Batch
from farehouse.plans.intake import validate_batch, recover_and_conform
from farehouse.plans.quarantine import add_rejects
from farehouse.schema import (
    BOROUGH,
    FIXED_TYPES,
    MONTH,
    SILVER_COLUMNS,
    Columns,
    quoted,
)
from farehouse.sources.lake import Lake
from farehouse.sources.tables import as_arranged

ACTION = "merge_action"
INSERTED = "inserted"
REPLACED = "replaced"
KEPT = "kept"

_MATCH_KEYS = (*KEY_COLUMNS, MONTH, "pickup_date")
_MATCH_COLUMNS = {
    **{name: SILVER_COLUMNS[name] for name in _MATCH_KEYS},
    ACTION: "string",
    "changes": "boolean",
}
_COUNT_COLUMNS = {
    MONTH: "string",
    "valid_rows": "bigint",
    "inserted_rows": "bigint",
    "replaced_rows": "bigint",
}


class OnMatch(Enum):
    """Conflict resolution strategy for an incoming trip whose key already exists."""

    REPLACE = auto()
    """Replace the existing row with the incoming row."""
    KEEP = auto()
    """Keep the existing row."""
    LATEST_DELIVERY = auto()
    """Prefer the latest `file_month`, then the usual deduplication rank, in any arrival order."""


@dataclass(frozen=True)
class MergePlan:
    """Existing trips matched by a batch (`matches`), with the row counts used to plan the merge.

    Per date, `stored` counts existing Silver trips and `changing` those whose values change. Per
    month, `replaced` counts matches where the incoming row takes precedence, and `unchanged` all
    matches whose values stay the same.
    """

    batch: Batch
    matches: DataFrame
    stored: Counter[str] = field(default_factory=Counter)
    changing: Counter[str] = field(default_factory=Counter)
    replaced: Counter[str] = field(default_factory=Counter)
    unchanged: Counter[str] = field(default_factory=Counter)

    def changing_keys(self) -> DataFrame:
        """Return the keys of matched trips whose values change."""
        return self.matches.filter("changes").select(*KEY_COLUMNS)

    def unchanged_keys(self, months: Collection[str]) -> DataFrame | None:
        """Return the keys of unchanged matches in `months` (broadcast if small), or None if empty."""
        if not (row_count := sum(self.unchanged[month] for month in months)):
            return None
        trips = self.matches.filter(
            ~F.col("changes") & F.col(MONTH).isin(sorted(months))
        )
        return broadcast_if_small(trips.select(*KEY_COLUMNS), row_count)


@dataclass(frozen=True)
class MergeResult:
    """An applied merge plan, with the number of trips `inserted` per month."""

    plan: MergePlan
    inserted: Counter[str]

    @property
    def batch(self) -> Batch:
        """The batch that was merged."""
        return self.plan.batch

    @property
    def inserted_rows(self) -> int:
        """Number of new trips inserted."""
        return self.inserted.total()

    @property
    def replaced_rows(self) -> int:
        """Number of existing trips replaced by the batch."""
        return self.plan.replaced.total()

    def monthly_counts(self) -> DataFrame:
        """Return `valid_rows`, `inserted_rows` and `replaced_rows` for each month in the batch."""
        counts = [
            (month, row_count, self.inserted[month], self.plan.replaced[month])
            for month, row_count in self.batch.valid_rows_by_month.items()
        ]
        return create_small_df(self.plan.matches.sparkSession, counts, _COUNT_COLUMNS)


def merge_batch(
    lake: Lake,
    raw: DataFrame,
    zones: ZoneLookup,
    batch_id: str,
    policy: Policy = DEFAULT_POLICY,
    on_match: OnMatch = OnMatch.REPLACE,
) -> MergeResult:
    """Quarantine rejects under `batch_id`, run quality gates and upsert valid rows into Silver.

    Trips are never deleted. The merge is idempotent: rerunning a batch modifies no Silver files.
    """
    batch = ingest_batch(lake, raw, zones, batch_id, policy, on_match)
    return apply_merge(lake, plan_merge(lake, batch, on_match))


def ingest_batch(
    lake: Lake,
    raw: DataFrame,
    zones: ZoneLookup,
    batch_id: str,
    policy: Policy = DEFAULT_POLICY,
    on_match: OnMatch = OnMatch.REPLACE,
    write_rejects: Callable[[str, DataFrame], None] | None = None,
) -> Batch:
    """Validate a batch and write its rejects under `batch_id`, to the quarantine by default."""
    return validate_batch(
        recover_and_conform(lake, raw),
        zones,
        policy,
        quarantine=partial(write_rejects or partial(add_rejects, lake), batch_id),
        latest_delivery_first=on_match is OnMatch.LATEST_DELIVERY,
    )


def plan_merge(
    lake: Lake, batch: Batch, on_match: OnMatch = OnMatch.REPLACE
) -> MergePlan:
    """Find the existing trips that match a batch, without modifying them.

    Matches are saved as `silver/last_merge` and remain readable until the next merge is planned.
    """
    stored_counts = _count_stored_rows_by_date(lake, batch)
    if not stored_counts:
        return MergePlan(batch, create_empty_df(lake.spark, _MATCH_COLUMNS))

    enriched = batch.zones.with_pickup_borough(
        _matches(lake, batch, stored_counts, on_match)
    )
    is_changed = f"{ACTION} = '{REPLACED}' AND (differs OR {BOROUGH} != stored_borough) AS changes"
    matches = enriched.selectExpr(*_MATCH_KEYS, ACTION, is_changed)
    plan = MergePlan(batch, lake.save("silver/last_merge", matches), stored_counts)
    grouped = plan.matches.groupBy(
        MONTH, F.expr("string(pickup_date)"), ACTION, "changes"
    )
    for month, day, action, is_changed, row_count in grouped.count().collect():
        plan.replaced[month] += row_count if action == REPLACED else 0
        if is_changed:
            plan.changing[day] += row_count
        else:
            plan.unchanged[month] += row_count
    return plan


def apply_merge(lake: Lake, plan: MergePlan) -> MergeResult:
    """Apply a merge plan to Silver. If interrupted, create a new plan before retrying."""
    lake.extra_columns.adopt(dict(plan.batch.valid.dtypes))
    rewrite_months = {day.month for day in plan.batch.days if plan.changing[day.date]}
    append_months = set(plan.batch.months) - rewrite_months

    def get_upserts(months: set[str]) -> DataFrame:
        return plan.batch.within(months).trips(plan.unchanged_keys(months))

    def rewrite_partitions() -> None:
        retained, superseded = _split_stored_by_keys(
            lake.full_silver(rewrite_months), plan.changing_keys(), plan.changing
        )
        lake.silver.exchange(
            rewrite_months, retained, superseded, get_upserts(rewrite_months)
        )

    def append_new_trips() -> None:
        lake.silver.append(get_upserts(append_months), as_arranged)

    tasks = [
        task
        for task, months in (
            (rewrite_partitions, rewrite_months),
            (append_new_trips, append_months),
        )
        if months
    ]
    run_in_parallel(lake.spark, *tasks)

    inserted_by_date = _count_stored_rows_by_date(lake, plan.batch) - plan.stored
    inserted_by_month = Counter()
    for day in plan.batch.days:
        inserted_by_month[day.month] += inserted_by_date[day.date]
    return MergeResult(plan, inserted_by_month)


def silver_with_actions(lake: Lake, result: MergeResult) -> DataFrame:
    """Return Silver with each trip's action from the last merge.

    Only dates with both existing and incoming trips need a join. On all other dates, the action
    is inferred from the date alone.
    """
    plan = result.plan
    overlapping = [
        _with_merge_actions(lake, sub_batch, plan.matches)
        for sub_batch in _split_overlapping_dates(plan.batch, plan.stored)
    ]
    non_overlapping = lake.silver.read().filter(~on_dates("pickup_date", plan.stored))
    labeled_by_date = non_overlapping.withColumn(
        ACTION, F.when(plan.batch.touches_date(), INSERTED)
    )
    return union_all([labeled_by_date, *overlapping]).fillna(KEPT, ACTION)


def _split_stored_by_keys(
    target: DataFrame, keys: DataFrame, key_counts: Counter[str]
) -> tuple[DataFrame, DataFrame]:
    """Split existing trips into (unmatched, matched) by `keys`, counted per date in `key_counts`.

    Unmatched rows keep their file layout. Rows are shuffled only if the keys are too large to
    broadcast, and then only those with a matching key hash or, if the hashes are also too large,
    those on the keys' dates.
    """
    on_affected_date = on_dates("pickup_date", key_counts)
    key_count = key_counts.total()
    join_keys = broadcast_if_small(keys, key_count)
    if fits_broadcast(keys, key_count):
        return anti_join_trips(target, join_keys), semi_join_trips(
            target.filter(on_affected_date), join_keys
        )
    candidates = target.filter(on_affected_date)
    unaffected = target.filter(~on_affected_date)
    if _should_broadcast_hashes(keys, key_count):
        candidates = _filter_by_key_hash(candidates, keys)
        unaffected = _filter_by_key_hash(target, keys, "left_anti")
    unmatched = anti_join_trips(candidates, join_keys).hint("rebalance", MONTH)
    return unaffected.union(unmatched), semi_join_trips(candidates, join_keys)


def _should_broadcast_hashes(trips: DataFrame, row_count: int) -> bool:
    """Return whether `trips` is too large to broadcast but its key hashes are small enough."""
    return not fits_broadcast(trips, row_count) and fits_broadcast(
        trips.select(trip_hash()), row_count
    )


def _filter_by_key_hash(
    df: DataFrame, keys: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Semi- or anti-join `df` against the broadcast hashes of `keys`, avoiding a shuffle."""
    hashes = keys.select(trip_hash().alias("_hash")).hint("broadcast")
    return df.join(hashes, trip_hash() == F.col("_hash"), how)


def _prepare_join_sides(
    large_side: DataFrame, small_side: DataFrame, small_count: int
) -> tuple[DataFrame, DataFrame]:
    """Prepare both sides of an inner join on the trip key to minimize shuffling the larger side."""
    candidates = (
        _filter_by_key_hash(large_side, small_side)
        if _should_broadcast_hashes(small_side, small_count)
        else large_side
    )
    return candidates, broadcast_if_small(small_side, small_count)


def _split_overlapping_dates(batch: Batch, stored_counts: Counter[str]) -> list[Batch]:
    """Split the dates that overlap Silver into up to two sub-batches by which join side is smaller.

    A delivery has few late-arriving trips for past dates, and Silver has few trips for the
    delivery's own dates. Joining the two groups separately gives each join a small side.
    """
    small_source_days = [
        day for day in batch.days if stored_counts[day.date] >= day.rows
    ]
    small_target_days = [
        day for day in batch.days if 0 < stored_counts[day.date] < day.rows
    ]
    return [batch.on(days) for days in (small_source_days, small_target_days) if days]


def _with_merge_actions(lake: Lake, batch: Batch, matches: DataFrame) -> DataFrame:
    """Return Silver trips on a merged batch's dates, labeling those it inserted or replaced."""
    matched = matches.filter(batch.touches_date())
    is_replaced = F.bool_or(F.col(ACTION) == REPLACED)
    action = F.when(is_replaced.isNull(), INSERTED).when(is_replaced, REPLACED)
    actions = (
        union_all([batch.valid, matched])
        .groupBy(normalized_key_columns())
        .agg(action.alias(ACTION))
    )
    source = broadcast_if_small(actions, batch.valid_rows).alias("sent")
    target = lake.silver.read(batch.months).filter(batch.touches_date()).alias("stored")
    return target.join(source, trip_join_condition("stored", "sent"), "left").select(
        "stored.*", ACTION
    )


def _matches(
    lake: Lake, batch: Batch, stored_counts: Counter[str], on_match: OnMatch
) -> DataFrame:
    """Return each matched Silver trip with its action and whether the top-ranked source row `differs`.

    In each join, the smaller side is broadcast if it fits, so the larger side is not shuffled. If
    only its key hashes fit, they prefilter the larger side before the shuffle and comparison.
    """
    columns = FIXED_TYPES | lake.extra_columns.widened_by(dict(batch.valid.dtypes))
    rank_by_delivery = on_match is OnMatch.LATEST_DELIVERY
    row_hash = _hash_columns(columns).alias("content")
    rank = standing(rank_by_delivery, batch.tie_breakers_among(columns)).alias(
        "standing"
    )
    trips = cast_and_fill_columns(lake.full_silver(batch.months), columns)
    trips = trips.select(
        *_MATCH_KEYS, BOROUGH, row_hash, *([rank] if rank_by_delivery else [])
    )

    def join_with_target(sub_batch: Batch) -> DataFrame:
        target = trips.filter(sub_batch.touches_date())
        source = cast_and_fill_columns(sub_batch.reports(), columns).select(
            *KEY_COLUMNS, row_hash, rank
        )
        target_count = sum(stored_counts[day.date] for day in sub_batch.days)
        if sub_batch.valid_rows <= target_count:
            target, source = _prepare_join_sides(target, source, sub_batch.valid_rows)
        else:
            source, target = _prepare_join_sides(source, target, target_count)
        should_replace = (
            "sent.standing < stored.standing"
            if rank_by_delivery
            else on_match is OnMatch.REPLACE
        )
        comparison_sql = (
            "struct(sent.standing, sent.content != stored.content AS differs)"
        )
        joined = target.alias("stored").join(
            source.alias("sent"), trip_join_condition("stored", "sent")
        )
        return joined.selectExpr(
            "stored.*", f"{should_replace} AS wins", f"{comparison_sql} AS report"
        )

    return (
        union_all(map(join_with_target, _split_overlapping_dates(batch, stored_counts)))
        .groupBy(*_MATCH_KEYS, F.col(BOROUGH).alias("stored_borough"))
        .agg(
            F.expr(f"if(bool_or(wins), '{REPLACED}', '{KEPT}') AS {ACTION}"),
            F.expr("min(report).differs AS differs"),
        )
    )


def _hash_columns(columns: Columns) -> Column:
    """Hash the given columns, encoding nulls and complex types explicitly.

    Spark's built-in hash skips nulls and does not support maps.
    """
    exprs = (
        f"string({quoted(name)})" if "<" in dtype else quoted(name)
        for name, dtype in columns.items()
    )
    return F.expr(f"xxhash64({', '.join(f'isnull({expr}), {expr}' for expr in exprs)})")


def _count_stored_rows_by_date(lake: Lake, batch: Batch) -> Counter[str]:
    """Count Silver rows for each of the batch's pickup dates, omitting dates with no rows."""
    target = lake.silver.read(batch.months).filter(batch.touches_date())
    counts = (
        target.groupBy("pickup_date").count().selectExpr("string(pickup_date)", "count")
    )
    return Counter(dict(counts.collect()))
