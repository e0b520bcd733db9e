"""Registries of jobs that commands look up by name. Each job takes a `Request`."""

from farehouse.models.anomalies import AnomalyModel
from farehouse.models.duration import DurationModel
from farehouse.models.fares import fit_monthly_tariffs
from farehouse.models.tipping import TipModel, get_labelled_card_trips
from farehouse.models.zone_clusters import cluster_zones
from farehouse.operators.cleaning import (
    valid_rows,
    with_surrogate_key,
    with_time_columns,
)
from farehouse.operators.gates import gate_report
from farehouse.plans.gold import refresh_gold
from farehouse.plans.star import StarSchema
from farehouse.quality import (
    deliveries,
    estimates,
    layers,
    profile,
    reconcile,
    rejects,
    repeats,
)
from farehouse.quality.zones import find_missing_boroughs, duplicate_id_impact
from farehouse.reports import marts, network, revenue, routes, traffic
from farehouse.streaming import dedup, monitor
from farehouse.streaming.counters import DAILY_REVENUE, ZONE_PICKUPS, sliding_demand
from farehouse.streaming.silver import ingest_silver

INSPECTIONS = {
    "layout": lambda ctx: deliveries.schema_drift_report(ctx.landing.as_delivered()),
    "profile": lambda ctx: profile.profile_columns(ctx.raw),
    "stage-counts": lambda ctx: rejects.row_accounting(ctx.raw, ctx.policy),
    "rule-outcomes": lambda ctx: rejects.rule_outcomes(ctx.raw, ctx.policy),
    "gates": lambda ctx: gate_report(
        with_surrogate_key(with_time_columns(ctx.raw)), ctx.policy.gates
    ),
    "reject-alerts": lambda ctx: rejects.reject_alerts(ctx.raw, ctx.policy),
    "repeated-keys": lambda ctx: repeats.repeated_keys(ctx.raw, ctx.policy),
    "late-arrivals": lambda ctx: repeats.late_arrivals(ctx.raw, ctx.policy),
    "total-mismatches": lambda ctx: deliveries.total_mismatches(ctx.raw, ctx.policy),
    "distinct-counts": lambda ctx: estimates.estimate_distinct_counts(ctx.raw),
    "quantiles": lambda ctx: estimates.estimate_quantiles(ctx.raw),
    "heavy-routes": lambda ctx: estimates.heavy_routes(ctx.raw),
}
"""Data quality audits of the files in a landing directory."""

COMPARISONS = {
    "overwrite-loss": lambda ctx: reconcile.overwrite_loss(
        ctx.silver, valid_rows(ctx.raw, ctx.policy)
    ),
    "drift": lambda ctx: profile.distribution_drift(ctx.silver, ctx.batch),
    "anomalies": lambda ctx: AnomalyModel.fit(ctx.silver).score(ctx.batch),
    "durations": lambda ctx: DurationModel.fit(ctx.silver, ctx.zones).predict(
        ctx.batch
    ),
    "tips": lambda ctx: TipModel.fit(ctx.silver, ctx.zones).predict(
        get_labelled_card_trips(ctx.batch)
    ),
}
"""Comparisons of landing files with the Silver table."""

TRIP_REPORTS = {
    "daily-metrics": lambda ctx: marts.daily_metrics(ctx.silver),
    "tip-rates": lambda ctx: marts.tip_rates(ctx.silver),
    "payment-share": lambda ctx: marts.payment_share(ctx.silver),
    "top-routes": lambda ctx: routes.top_routes(ctx.silver),
    "top-route-changes": lambda ctx: routes.top_route_changes(ctx.silver),
    "route-counts": lambda ctx: routes.rank_routes(ctx.silver),
    "route-percentiles": lambda ctx: routes.route_percentiles(ctx.silver),
    "fare-outliers": lambda ctx: routes.fare_outliers(ctx.silver),
    "revenue-subtotals": lambda ctx: revenue.revenue_subtotals(ctx.silver),
    "revenue-trend": lambda ctx: revenue.revenue_trend(ctx.silver),
    "net-flow": lambda ctx: traffic.hourly_net_flow(ctx.silver),
    "peak-concurrency": lambda ctx: traffic.peak_concurrency(ctx.silver),
    "flow-rank": lambda ctx: network.flow_rank(ctx.silver),
    "fastest-paths": lambda ctx: network.fastest_paths(ctx.silver),
    "catchments": lambda ctx: network.catchments(ctx.silver),
    "tariffs": lambda ctx: fit_monthly_tariffs(ctx.silver),
    "zone-clusters": lambda ctx: cluster_zones(ctx.silver),
    "amended-totals": lambda ctx: repeats.amended_totals(ctx.silver),
    "stricter-rules": lambda ctx: rejects.stricter_rules_impact(ctx.silver),
}
"""Reports on the Silver table."""

LAKE_REPORTS = {
    "layers": lambda ctx: layers.layer_row_counts(ctx.lake),
    "files": lambda ctx: layers.file_row_counts(ctx.lake, ctx.options.months).orderBy(
        "file_path"
    ),
    "folders": lambda ctx: layers.folder_summary(
        layers.file_row_counts(ctx.lake, ctx.options.months)
    ),
    "rule-audit": lambda ctx: rejects.rule_audit(ctx.lake.quarantine.read()),
    "invalid-fares": lambda ctx: rejects.invalid_fares(ctx.lake.quarantine.read()),
    "reversals": lambda ctx: repeats.fare_reversals(
        ctx.lake.quarantine.read(), ctx.lake.silver.read()
    ),
    "net-revenue": lambda ctx: repeats.net_revenue(
        ctx.lake.quarantine.read(), ctx.silver
    ),
    "reconcile": lambda ctx: reconcile.reconcile_daily_metrics(
        ctx.lake.daily_metrics.read(), ctx.lake.silver.read()
    ),
    "borough-flows": lambda ctx: StarSchema(ctx.lake).borough_flows(),
    "live-revenue": lambda ctx: DAILY_REVENUE.read(ctx.lake).orderBy("pickup_date"),
    "live-demand": lambda ctx: sliding_demand(ZONE_PICKUPS.read(ctx.lake)),
    "live-outcomes": lambda ctx: monitor.outcome_counts(ctx.lake),
}
"""Reports on other lake tables or across multiple tables."""

REPORTS = TRIP_REPORTS | LAKE_REPORTS

ZONE_CHECKS = {
    "repeated-ids": lambda ctx: duplicate_id_impact(ctx.silver, ctx.zone_rows),
    "gaps": lambda ctx: find_missing_boroughs(ctx.silver, ctx.zones),
}
"""Checks that validate a zone lookup against the Silver table."""

STREAMS = {
    "silver": lambda ctx: ingest_silver(
        ctx.feed, ctx.lake, ctx.zones, ctx.policy, refresh_gold
    ),
    "revenue": lambda ctx: DAILY_REVENUE.follow(ctx.feed, ctx.lake, ctx.policy),
    "demand": lambda ctx: ZONE_PICKUPS.follow(ctx.feed, ctx.lake, ctx.policy),
    "rejects": lambda ctx: monitor.route_rejects(
        ctx.feed, ctx.lake, ctx.monitored_policy
    ),
    "outcomes": lambda ctx: monitor.count_outcomes(
        ctx.feed, ctx.lake, ctx.monitored_policy
    ),
    "dedup": lambda ctx: dedup.deduplicate_feed(
        ctx.feed, ctx.lake, ctx.options.horizon_days, ctx.policy
    ),
}
"""Streaming jobs. Each starts and returns a streaming query."""
