"""Command-line interface with one subcommand per job, for scheduled or interactive use."""

import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from farehouse.cli.parser import build_parser
from farehouse.cli.request import Request
from farehouse.operators.conform import MissingColumnsError
from farehouse.operators.gates import DataQualityError
from farehouse.operators.widening import ColumnTypeError
from farehouse.operators.zones import DuplicateZoneError

log = logging.getLogger(__name__)

_USER_ERRORS = (
    ColumnTypeError,
    DataQualityError,
    MissingColumnsError,
    DuplicateZoneError,
    FileNotFoundError,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 for invalid or missing input."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("farehouse").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"farehouse {options.command}").getOrCreate()
    try:
        result_df = options.run(Request(spark, options))
    except _USER_ERRORS as error:
        log.error("%s", error)
        return 1
    if result_df is not None and options.output:
        result_df.write.parquet(options.output)
    elif result_df is not None:
        result_df.show(options.rows, truncate=False)
    return 0
