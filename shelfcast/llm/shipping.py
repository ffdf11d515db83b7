"""Distribute the package to the executors so that operators running Python there can import it."""

import io
from contextlib import closing
from functools import cache
from pathlib import Path
from zipfile import ZIP_DEFLATED, ZipFile

from pyspark import SparkContext
from pyspark.sql import SparkSession

from shelfcast.runtime import new_scratch_path
from shelfcast.sources import files

_PACKAGE_DIR = Path(__file__).parents[1]


def ship_package() -> None:
    """Ship the package sources to the executors, once per application.

    If the package was loaded from an archive, the launcher is responsible for distributing it.
    """
    if _PACKAGE_DIR.is_dir():
        _ship(SparkSession.active().sparkContext)


@cache
def _ship(context: SparkContext) -> None:
    archive = io.BytesIO()
    spark = SparkSession.active()
    with ZipFile(archive, "w", ZIP_DEFLATED, strict_timestamps=False) as zip_file:
        for source in _PACKAGE_DIR.rglob("*.py"):
            zip_file.write(source, source.relative_to(_PACKAGE_DIR.parent))
    file_system, archive_path = files.get_filesystem_and_path(
        spark, f"{new_scratch_path(spark, 'package')}.zip"
    )
    with closing(file_system.create(archive_path, False)) as stream:
        stream.write(archive.getvalue())
    file_system.deleteOnExit(archive_path)
    context.addPyFile(archive_path.toString())
