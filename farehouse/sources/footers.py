"""Group Parquet files by schema, reading their footers on the executors."""

from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def group_files_by_schema(files: DataFrame) -> list[list[str]]:
    """Group the files in the `uri` column into one sorted list of paths per distinct schema.

    Schema merging would mask a column that is missing from only some files. A file that Arrow
    cannot open gets its own group, so Spark can either read it or report the error.
    """

    def read_footers(batches):
        for batch in batches:
            schema_keys = []
            for uri in batch["uri"].to_pylist():
                try:
                    schema = pq.read_schema(uri.replace("s3a://", "s3://", 1))
                    schema_keys.append(
                        repr([(field.name, str(field.type)) for field in schema])
                    )
                except (OSError, pa.ArrowException):
                    schema_keys.append(uri)
            file_schemas = pa.table({"layout": schema_keys, "uri": batch["uri"]})
            yield from file_schemas.group_by("layout").aggregate(
                [("uri", "list")]
            ).to_batches()

    groups = files.select("uri").mapInArrow(
        read_footers, "layout string, uri_list array<string>"
    )
    paths_by_schema: dict[str, list[str]] = {}
    for schema_key, uris in groups.collect():
        paths_by_schema.setdefault(schema_key, []).extend(map(unquote, uris))
    return sorted(map(sorted, paths_by_schema.values()))
