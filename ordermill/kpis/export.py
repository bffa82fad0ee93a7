"""Export KPI tables as plain Parquet, CSV and JSON files for consumers outside Spark."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ordermill.session import run_concurrently
from ordermill.storage.folder import Folder
from ordermill.storage.scratch import ScratchSpace

FORMATS = ("parquet", "csv", "json")

_MANIFEST_FILE = "manifest.json"
_POINTER_FILE = "current.json"
_RFC_4180 = {"header": True, "escape": '"'}
_WRITE_OPTIONS = {
    "csv": {
        **_RFC_4180,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
}
# Nulls are written as empty fields and empty strings as "". The reader can only distinguish them
# if nullValue is non-empty, so set it to a Unicode noncharacter.
_READ_OPTIONS = {
    "csv": {**_RFC_4180, "multiLine": True, "lineSep": "\n", "nullValue": "\uffff"}
}


class KpiExport:
    """Versioned exports under ``<version>/<format>/<table>/``, with ``manifest.json`` written last.

    The ``current.json`` pointer in the root folder identifies the active version. It is updated
    only after a new export completes, so readers never see a partial export.
    """

    def __init__(self, folder: Folder):
        self._folder = folder

    def write(
        self, tables: Mapping[str, DataFrame], formats: Sequence[str] = FORMATS
    ) -> Folder:
        """Export ``tables`` by name, computing each only once, and return the export folder."""
        version = f"{max(map(int, self._numbers()), default=0) + 1:06d}"
        export_folder = self._folder / version
        with ScratchSpace(export_folder.spark) as scratch:
            materialized = {name: scratch.keep(df) for name, df in tables.items()}
            run_concurrently(
                export_folder.spark,
                (
                    partial(_save, df, file_format, export_folder / file_format / name)
                    for name, df in materialized.items()
                    for file_format in formats
                ),
            )
        schemas = {name: df.schema.toDDL() for name, df in materialized.items()}
        export_folder.publish_text(
            _MANIFEST_FILE, json.dumps({"formats": list(formats), "schemas": schemas})
        )
        self._folder.write_text(_POINTER_FILE, json.dumps({"folder": version}))
        return export_folder

    def current(self) -> Folder:
        if not (self._folder / _POINTER_FILE).exists():
            raise FileNotFoundError(f"No finished export in {self._folder.path}")
        return (
            self._folder / json.loads(self._folder.read_text(_POINTER_FILE))["folder"]
        )

    def read(self, table_name: str, file_format: str) -> DataFrame:
        """Read a table from the current export using the schema recorded in the manifest."""
        export_folder = self.current()
        schema = StructType.fromDDL(
            json.loads(export_folder.read_text(_MANIFEST_FILE))["schemas"][table_name]
        )
        path = (export_folder / file_format / table_name).path
        options = _READ_OPTIONS.get(file_format, {})
        return export_folder.spark.read.load(path, file_format, schema, **options)

    def _numbers(self) -> list[str]:
        return [name for name in self._folder.names() if name.isdecimal()]


def _save(rows: DataFrame, file_format: str, folder: Folder) -> None:
    rows.write.save(folder.path, file_format, **_WRITE_OPTIONS.get(file_format, {}))
