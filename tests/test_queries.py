"""Tests that built-in jobs match their reference SQL on sample data and edge cases."""

import inspect
import pkgutil
from importlib import import_module
from pathlib import Path

import pytest

from farehouse import queries
from farehouse.queries.expected import load_expected_sql
from farehouse.queries.loads.inputs import input_manifest
from farehouse.queries.loads.replacing import medallion_full_load, output_file_audit
from tests.comparing import assert_matches_sql


def find_jobs_with_sql():
    for module_info in pkgutil.walk_packages(queries.__path__, f"{queries.__name__}."):
        for _, job in inspect.getmembers(
            import_module(module_info.name), inspect.isfunction
        ):
            if job.__module__ == module_info.name and load_expected_sql(job):
                yield job


@pytest.mark.parametrize("job", list(find_jobs_with_sql()))
def test_job_output_matches_reference_sql(spark, job, any_folder):
    assert_matches_sql(job(spark, any_folder), load_expected_sql(job), any_folder)


def test_every_sql_file_belongs_to_a_job():
    sql_names = {path.stem for path in Path(queries.__file__).parent.glob("*/*.sql")}
    assert sql_names == {job.__name__ for job in find_jobs_with_sql()}


def test_manifest_counts_every_input_row(spark, any_folder):
    manifest_df = input_manifest(spark, any_folder)
    assert all(
        row.file_count > 0 and row.total_bytes > 0 for row in manifest_df.collect()
    )
    assert_matches_sql(
        manifest_df.select("delivery", "row_count"),
        """SELECT strftime(file_month, '%Y-%m') AS delivery, count(*) AS row_count
           FROM (FROM trips UNION ALL FROM trips_april) GROUP BY ALL""",
        any_folder,
    )


def test_file_audit_reports_all_rows_and_one_file_per_directory(spark, any_folder):
    audit_df = output_file_audit(spark, any_folder)
    assert all(
        (r.file_count, r.largest_file_rows) == (1, r.row_count)
        for r in audit_df.collect()
    )
    layer_counts_df = (
        audit_df.groupBy("layer").sum("row_count").toDF("layer", "row_count")
    )
    assert_matches_sql(
        layer_counts_df, load_expected_sql(medallion_full_load), any_folder
    )
