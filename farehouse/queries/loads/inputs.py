"""Ingestion jobs for delivered source files."""

from pyspark.sql import DataFrame, SparkSession

from farehouse.operators.conform import union_deliveries
from farehouse.plans.zones import ingest_zone_lines
from farehouse.queries.dataset import APRIL, HISTORY, MAY, Dataset
from farehouse.schema import TRIP_COLUMNS
from farehouse.sources.zone_csv import write_zones


def input_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the deliveries in a landing folder and count rows, files and bytes per month."""
    data = Dataset(spark, folder)
    landing = data.new_landing()
    landing.receive(data.combined, source="trips")
    write_zones(data.table("zones"), landing.zone_csv)
    return landing.manifest()


def zone_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Store a hand-edited zone CSV's valid and invalid lines; return their status and fields."""
    data = Dataset(spark, folder)
    return ingest_zone_lines(data.new_lake(), data.table("zone_csv_lines")).drop(
        "line_text"
    )


def bronze_drifted_read(spark: SparkSession, folder: str) -> DataFrame:
    """Union the three raw trip tables under a common schema and log any schema drift."""
    data = Dataset(spark, folder)
    tables = {name: data.table(name) for name in (HISTORY, APRIL, MAY)}
    return union_deliveries(tables, types=TRIP_COLUMNS)
