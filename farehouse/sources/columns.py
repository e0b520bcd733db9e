"""Schema evolution: track the extra columns that deliveries add to a table, and their types."""

import json
import logging
from threading import RLock

from farehouse.operators.conform import cast_columns
from farehouse.operators.widening import merge_schemas
from farehouse.schema import Columns
from farehouse.sources.location import Location
from farehouse.sources.tables import PartitionedTable, as_arranged

log = logging.getLogger(__name__)


class ExtraColumnRegistry:
    """Keeps column types consistent across a table's files so that they can be read together.

    The types are stored in a small JSON file, so jobs do not have to read every Parquet footer.
    """

    def __init__(self, table: PartitionedTable, registry_dir: Location) -> None:
        self._table = table
        self._folder = registry_dir
        self._intent = registry_dir / "widening"
        self._lock = RLock()

    def read(self) -> Columns:
        """Return the stored columns that are not in the table's declared schema."""
        if versions := self._versions():
            return json.loads(versions[-1].read_text())
        return self._beyond_declared(dict(self._table.read_all_columns().dtypes))

    def widened_by(self, *schemas: Columns) -> Columns:
        """Preview the extra columns after merging in `schemas`. May raise `ColumnTypeError`."""
        return merge_schemas(self.read(), *map(self._beyond_declared, schemas))

    def adopt(self, schema: Columns) -> None:
        """Merge `schema` into the registry, rewriting the table only if a type must be widened."""
        with self._lock:
            current_schema = self.read()
            target_schema = merge_schemas(current_schema, self._beyond_declared(schema))
            if not current_schema.items() <= target_schema.items():
                self._intent.write_text(json.dumps(target_schema))
                self.finish_widening()
            elif target_schema != current_schema or not self._versions():
                self._next_version().write_text(json.dumps(target_schema))

    def finish_widening(self) -> None:
        """Rewrite the table to apply any pending type widening from this or an interrupted job."""
        with self._lock:
            if self._intent.exists():
                target_schema = json.loads(self._intent.read_text())
                log.warning(
                    "rewriting %s with the columns %s",
                    self._table.location,
                    target_schema,
                )
                self._table.rewrite(
                    cast_columns(self._table.read_all_columns(), target_schema),
                    as_arranged,
                )
                self._intent.move_to(self._next_version())

    def _beyond_declared(self, schema: Columns) -> Columns:
        declared_names = {name.lower() for name in self._table.columns}
        return {
            name: dtype
            for name, dtype in schema.items()
            if name.lower() not in declared_names
        }

    def _versions(self) -> list[Location]:
        return self._folder.glob("*.json")

    def _next_version(self) -> Location:
        return self._folder / f"{len(self._versions()):06d}.json"
