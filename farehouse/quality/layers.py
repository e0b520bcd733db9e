"""Row and file counts for each layer, used to verify loads and detect small files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.clock import month_label
from farehouse.operators.frames import count_by, union_with_labels, align_counts
from farehouse.schema import MONTH
from farehouse.sources.lake import Lake


def layer_row_counts(lake: Lake) -> DataFrame:
    """Return the row count of each layer, with 0 for missing layers."""
    counts = {
        layer: table.read().agg(F.count("*").alias("row_count"))
        for layer, table in lake.layers.items()
    }
    return union_with_labels("layer", counts)


def monthly_gold_trips(lake: Lake) -> DataFrame:
    """Sum the daily mart's trip counts per pickup month as `gold_trips`."""
    by_month = lake.daily_metrics.read().groupBy(
        month_label("pickup_date").alias(MONTH)
    )
    return by_month.agg(F.sum("total_trips").alias("gold_trips"))


def monthly_layer_counts(lake: Lake) -> DataFrame:
    """Return `quarantine_rows`, `silver_rows` and `gold_trips` per pickup month."""
    return align_counts(
        MONTH,
        count_by(lake.quarantine.read(), MONTH, "quarantine_rows"),
        count_by(lake.silver.read(), MONTH, "silver_rows"),
        monthly_gold_trips(lake),
    )


def file_row_counts(lake: Lake, months: list[str] | None = None) -> DataFrame:
    """Return the row count of each non-empty file, optionally limiting Silver to `months`.

    `folder` is the month partition for Silver and `all` for other layers. Missing layers are
    skipped, but an unreadable layer raises an error.
    """
    counts = {}
    for layer, table in lake.layers.items():
        is_silver = table is lake.silver
        df = lake.silver.read(months) if is_silver else table.read()
        folder = F.col(MONTH) if is_silver else F.lit("all")
        by_file = df.groupBy(
            folder.alias("folder"), F.input_file_name().alias("file_path")
        )
        counts[layer] = by_file.agg(F.count("*").alias("row_count"))
    return union_with_labels("layer", counts)


def folder_summary(file_counts: DataFrame) -> DataFrame:
    """Aggregate `file_row_counts` into each folder's row count, file count and max rows per file."""
    return file_counts.groupBy("layer", "folder").agg(
        F.sum("row_count").alias("row_count"),
        F.count("*").alias("file_count"),
        F.max("row_count").alias("largest_file_rows"),
    )
