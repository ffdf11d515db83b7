"""Utilities for small files and folder listings on any Hadoop-compatible file system."""

import json
import uuid
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession


def get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def resolve_path(spark: SparkSession, folder: str, path: str = ".") -> str:
    """Return `path` qualified with its scheme and authority. Relative paths are resolved against `folder`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(folder, path)
    return (
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(hadoop_path)
        .toString()
    )


def list_names(spark: SparkSession, folder: str, prefix: str = "") -> list[str]:
    """Return the sorted names of the files and folders in `folder` that start with `prefix`."""
    fs, hadoop_path = get_filesystem_and_path(spark, folder)
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if name.startswith(prefix))


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def require_paths(spark: SparkSession, description: str, *paths: str) -> None:
    """Raise `FileNotFoundError` if any of `paths` is missing, listing all that are."""
    missing = [path for path in paths if not exists(spark, path)]
    if missing:
        raise FileNotFoundError(f"Missing {description}: {', '.join(missing)}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write or overwrite a UTF-8 file by renaming a temporary file, so readers never see a partial write."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    is_local = fs.getUri().getScheme() == "file"
    # Use the raw file system locally to avoid a checksum file, which cannot be renamed atomically with the data.
    with closing(
        (fs.getRawFileSystem() if is_local else fs).create(temp_path, False)
    ) as stream:
        stream.write(text.encode())
    if not (is_local and fs.rename(temp_path, hadoop_path)):
        hadoop = spark._jvm.org.apache.hadoop.fs
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
            temp_path, hadoop_path, options
        )


def copy_folder(spark: SparkSession, source: str, target: str) -> None:
    conf = spark._jsc.hadoopConfiguration()
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        *get_filesystem_and_path(spark, source),
        *get_filesystem_and_path(spark, target),
        False,
        conf,
    )


def read_text(spark: SparkSession, path: str) -> str:
    require_paths(spark, "file", path)
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    write_text(spark, path, json.dumps(document, indent=2, ensure_ascii=False) + "\n")


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(read_text(spark, path))
