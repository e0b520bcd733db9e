"""Stream schema-validated, conformed trip rows from a landing directory."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from farehouse.operators.conform import MissingColumnsError, union_widened
from farehouse.operators.frames import create_small_df
from farehouse.operators.widening import ColumnTypeError
from farehouse.schema import BATCH_ID, FIXED_TYPES, to_ddl
from farehouse.sources.columns import ExtraColumnRegistry
from farehouse.sources.footers import group_files_by_schema
from farehouse.sources.lake import Lake
from farehouse.sources.landing import Landing, read_conformed
from farehouse.sources.tables import PartitionedTable

log = logging.getLogger(__name__)

BatchHandler = Callable[[DataFrame, str], None]
"""A callback that receives a micro-batch and a batch ID that is stable across replays."""

_REJECTED_FILE_COLUMNS = {"file": "string", "reason": "string"}


@dataclass(frozen=True)
class TripFeed:
    """A streaming source for the trip files in a landing directory, whose schemas may differ.

    Without `poll_interval`, a job processes the available files and stops, which suits scheduled
    runs. With an interval such as `"5 minutes"`, it keeps running. A backlog is processed in
    micro-batches of `max_batch_bytes`.
    """

    landing: Landing
    poll_interval: str | None = None
    max_batch_bytes: int = 256 * 1024**3

    def start(
        self,
        lake: Lake,
        job: str,
        handler: BatchHandler,
        extras: ExtraColumnRegistry | None = None,
    ) -> StreamingQuery:
        """Start or resume the lake's `job`, passing the rows of new files to `handler`.

        Extra columns are preserved only if an `extras` registry is given to validate them against.
        Files with incompatible types or missing required columns are recorded in `refused_files`
        and skipped, since raising an error would make every restart fail on the same file.
        """

        def process_files(files_df: DataFrame, epoch_id: int) -> None:
            batch_id = f"{job}-{epoch_id:08d}"
            if valid_dfs := _read_valid_files(lake, files_df, batch_id, extras):
                handler(union_widened(valid_dfs), batch_id)

        checkpoint_path = (lake.root / "_checkpoints" / job).path
        writer = self._arrivals().writeStream.foreachBatch(process_files)
        writer = writer.option("checkpointLocation", checkpoint_path)
        if self.poll_interval:
            return writer.trigger(processingTime=self.poll_interval).start()
        return writer.trigger(availableNow=True).start()

    def _arrivals(self) -> DataFrame:
        """Stream the `uri` of each new non-empty file, without decoding columns of unknown type."""
        entries = self.landing.entries
        # A stream cannot read a single file path directly, so use braces to make it a glob.
        pattern = entries.parent / ("{" + entries.name + "}")
        return (
            self.landing.spark.readStream.schema(to_ddl(FIXED_TYPES))
            .option("pathGlobFilter", "*.parquet")
            .option("maxBytesPerTrigger", self.max_batch_bytes)
            # By default Spark skips files that are a week older than the newest it has seen.
            .option("maxFileAge", "36500d")
            .parquet(pattern.path)
            .filter("_metadata.row_index = 0")
            .selectExpr("_metadata.file_path AS uri")
        )


def refused_files(lake: Lake) -> PartitionedTable:
    """Return the table recording each `file` rejected by the lake's streams and the `reason`."""
    return lake.partitioned(
        "quarantine/refused_files", _REJECTED_FILE_COLUMNS, by=BATCH_ID
    )


def _read_valid_files(
    lake: Lake, files_df: DataFrame, batch_id: str, extras: ExtraColumnRegistry | None
) -> list[DataFrame]:
    """Read valid files into one DataFrame per schema, and record the rejected files."""
    valid_dfs, rejected_files = [], []
    for paths in group_files_by_schema(files_df):
        try:
            conformed_df = read_conformed(lake.spark, paths)
            if extras:
                extras.widened_by(
                    *(dict(df.dtypes) for df in (*valid_dfs, conformed_df))
                )
            valid_dfs.append(
                conformed_df if extras else conformed_df.select(*FIXED_TYPES)
            )
        except (MissingColumnsError, ColumnTypeError) as error:
            log.error("refusing %d file(s) such as %s: %s", len(paths), paths[0], error)
            rejected_files += [(path, str(error)) for path in paths]
    if rejected_files:
        rejected_df = create_small_df(
            lake.spark, rejected_files, _REJECTED_FILE_COLUMNS
        )
        refused_files(lake).put_partition(batch_id, rejected_df)
    return valid_dfs
