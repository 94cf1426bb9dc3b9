"""Stream sources: the file source needs a folder or a glob, not a single file."""

from __future__ import annotations

from pyspark.sql import SparkSession

from payscope.storage import is_directory


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: folders as they are, a single file as a glob."""
    path = path.rstrip("/")
    if is_directory(spark, path):
        return path
    return f"{path[:-1]}[{path[-1]}]"
