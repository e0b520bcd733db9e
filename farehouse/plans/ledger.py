"""Scheduled incremental loads: merge each landing folder delivery once and track it in a ledger."""

import logging
import re
from collections.abc import Iterator
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.operators.frames import create_small_df
from farehouse.operators.rules import DEFAULT_POLICY, Policy
from farehouse.operators.zones import ZoneLookup
from farehouse.plans.gold import MartRefresh
from farehouse.plans.merge import MergePlan, apply_merge, plan_merge, ingest_batch
from farehouse.schema import BATCH_ID
from farehouse.sources.lake import Lake
from farehouse.sources.landing import Delivery, Landing
from farehouse.sources.tables import PartitionedTable, as_arranged

log = logging.getLogger(__name__)

_DRAFT_COLUMNS = {
    "delivery": "string",
    "file_month": "date",
    "files": "array<string>",
    "months": "array<string>",
    "bronze_rows": "bigint",
    "rejected_rows": "bigint",
    "replaced_rows": "bigint",
}
_ENTRY_COLUMNS = {"run_no": "int", **_DRAFT_COLUMNS, "inserted_rows": "bigint"}


class Ledger:
    """Tracks which deliveries have been ingested into a lake.

    A draft entry is written before Silver is modified, and committed only after the rows are
    written. A resumed run therefore keeps the first attempt's counts, even though some of the
    delivery's trips are already in Silver.
    """

    def __init__(self, lake: Lake) -> None:
        self._lake = lake
        self._drafts = lake.partitioned("ledger/drafts", _DRAFT_COLUMNS, by=BATCH_ID)
        self._entries = lake.partitioned(
            "ledger/deliveries", _ENTRY_COLUMNS, by=BATCH_ID
        )

    def read(self) -> DataFrame:
        """Return one row per loaded delivery, with its run number, files, months and row counts."""
        return self._entries.read()

    def load_new(
        self,
        landing: Landing,
        zones: ZoneLookup,
        policy: Policy = DEFAULT_POLICY,
        *,
        run_no: int | None = None,
        refresh: MartRefresh | None = None,
    ) -> list[str]:
        """Merge pending deliveries, oldest first, and return their names.

        Files already in the ledger are never reread. Late-arriving files for a loaded delivery
        get a separate entry. `run_no` defaults to the last recorded run number plus one.
        """
        if run_no is None:
            run_no = self.read().agg(F.zeroifnull(F.max("run_no"))).first()[0] + 1
        loaded_names = []
        for batch_id, delivery, draft in self._outstanding(landing):
            log.info("run %d loads %s", run_no, batch_id)
            batch = ingest_batch(
                self._lake, landing.read([delivery]), zones, batch_id, policy
            )
            plan = plan_merge(self._lake, batch)
            if draft is None:
                draft = _draft(delivery, plan)
                _write_entry(self._drafts, batch_id, draft)
            result = apply_merge(self._lake, plan)
            if refresh:
                refresh(self._lake, batch)
            inserted_rows = (
                result.inserted_rows + result.replaced_rows - draft["replaced_rows"]
            )
            _write_entry(
                self._entries,
                batch_id,
                draft | {"run_no": run_no, "inserted_rows": inserted_rows},
            )
            loaded_names.append(delivery.name)
        return loaded_names

    def _outstanding(
        self, landing: Landing
    ) -> Iterator[tuple[str, Delivery, dict | None]]:
        """Yield each pending delivery with its batch ID and any draft from an interrupted run."""
        drafts = self._drafts.read()
        for row in drafts.join(self.read(), BATCH_ID, "left_anti").collect():
            delivery = Delivery(row.delivery, row.file_month, tuple(row.files))
            yield row[BATCH_ID], delivery, row.asDict()
        used_ids = {row[BATCH_ID] for row in drafts.select(BATCH_ID).collect()}
        known_files = drafts.select(F.explode("files").alias("file_name"))
        for delivery in landing.deliveries(excluding=known_files):
            prefix = re.sub(r"[^A-Za-z0-9_-]", "_", delivery.name)
            batch_id = next(
                f"{prefix}.{n}" for n in count(1) if f"{prefix}.{n}" not in used_ids
            )
            used_ids.add(batch_id)
            yield batch_id, delivery, None


def _draft(delivery: Delivery, plan: MergePlan) -> dict:
    return {
        "delivery": delivery.name,
        "file_month": delivery.month,
        "files": list(delivery.files),
        "months": plan.batch.months,
        "bronze_rows": plan.batch.bronze_rows,
        "rejected_rows": plan.batch.rejected_rows,
        "replaced_rows": plan.replaced.total(),
    }


def _write_entry(table: PartitionedTable, batch_id: str, entry: dict) -> None:
    columns = {name: dtype for name, dtype in table.columns.items() if name != BATCH_ID}
    entry_df = create_small_df(
        table.spark, [[entry[name] for name in columns]], columns
    )
    table.put_partition(batch_id, entry_df, as_arranged)
