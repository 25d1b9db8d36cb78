"""Distribute the lendlake package to Spark executors."""

from __future__ import annotations

import io
from pathlib import Path
from threading import Lock
from zipfile import ZIP_DEFLATED, ZipFile

from pyspark.sql import SparkSession

from lendlake.sources import files
from lendlake.sources.workspace import new_checkpoint_path

_PACKAGE_DIR = Path(__file__).parents[1]
_ARCHIVE_NAME = f"{_PACKAGE_DIR.name}.zip"
_distribution_lock = Lock()


def distribute_package(spark: SparkSession) -> None:
    """Make this library importable on the executors, unless ``--py-files`` or an earlier call already has."""
    with _distribution_lock:
        if not _PACKAGE_DIR.is_dir() or any(
            name.endswith(_ARCHIVE_NAME) for name in spark.sparkContext.listFiles
        ):
            return
        buffer = io.BytesIO()
        with ZipFile(buffer, "w", ZIP_DEFLATED, strict_timestamps=False) as archive:
            for module in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
        path = f"{new_checkpoint_path(spark, 'code')}/{_ARCHIVE_NAME}"
        files.create(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
