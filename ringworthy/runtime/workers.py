"""Distribute this package to Python workers on clusters where it is not installed."""

from __future__ import annotations

from collections.abc import Iterator
from importlib.resources import files
from importlib.resources.abc import Traversable
from io import BytesIO
from threading import Lock
from zipfile import ZipFile

from pyspark.sql import SparkSession

from ringworthy.runtime.files import Folder
from ringworthy.runtime.scratch import create_folder

_PACKAGE = "ringworthy"
_ARCHIVE = f"{_PACKAGE}.zip"
_SHIP_LOCK = Lock()


def _iter_module_files(folder: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_module_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()


def ship_library(spark: SparkSession) -> None:
    """Ship the package to executors unless ``--py-files`` or an earlier call already added it."""
    sc = spark.sparkContext
    with _SHIP_LOCK:
        if any(file.endswith(f"/{_ARCHIVE}") for file in sc.listFiles):
            return
        buffer = BytesIO()
        with ZipFile(buffer, "w") as archive:
            for path, source in _iter_module_files(files(_PACKAGE), _PACKAGE):
                archive.writestr(path, source)
        folder = Folder(spark, create_folder(spark))
        folder.write_bytes(_ARCHIVE, buffer.getvalue())
        sc.addPyFile(f"{folder.uri}/{_ARCHIVE}")
