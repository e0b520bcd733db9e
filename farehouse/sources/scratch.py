"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from farehouse.operators.frames import broadcast_if_small
from farehouse.sources.location import Location


def get_scratch_root(spark: SparkSession) -> Location:
    """The shared folder that the cluster names in `spark.checkpoint.dir`.

    Only a single-machine session without the setting falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = _single_machine_folder()
    return Location(spark, checkpoint_dir) / "farehouse"


def stash(df: DataFrame, parent_dir: Location | None = None) -> DataFrame:
    """Materialize `df` as Parquet in a unique directory and read it back.

    This truncates the lineage and allows column pruning downstream. The directory is created under
    `parent_dir`, which defaults to the scratch root.
    """
    spark = df.sparkSession
    output_dir = (parent_dir or get_scratch_root(spark)).fresh_child("stash")
    df.write.parquet(output_dir.path)
    return spark.read.schema(df.schema).parquet(output_dir.path)


def materialize_for_join(
    df: DataFrame, parent_dir: Location | None = None
) -> DataFrame:
    """Materialize the smaller side of a join, adding a broadcast hint if its row count is small."""
    materialized = stash(df, parent_dir)
    return broadcast_if_small(materialized, materialized.count())


@cache
def _single_machine_folder() -> str:
    return tempfile.mkdtemp(prefix="farehouse-")
