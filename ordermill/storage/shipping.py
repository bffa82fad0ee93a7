"""Make this package importable on executors for jobs that run Python code there."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path
from threading import Lock
from weakref import WeakSet

from pyspark.sql import SparkSession

from ordermill.storage.scratch import create_scratch_folder

_PACKAGE_DIR = Path(__file__).parent.parent
_ARCHIVE_NAME = f"{_PACKAGE_DIR.name}-sources.zip"
_shipped_applications = WeakSet()
_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Ship the sources to executors once per application, unless provided by ``--py-files``."""
    sc = spark.sparkContext
    with _lock:
        if sc not in _shipped_applications and _PACKAGE_DIR.is_dir():
            folder = create_scratch_folder(spark)
            folder.write_bytes(_ARCHIVE_NAME, _zip_sources())
            sc.addPyFile((folder / _ARCHIVE_NAME).uri)
            _shipped_applications.add(sc)


def _zip_sources() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()
