"""Results that are replaced as a whole while others read them.

Every version is written to a folder of its own.  It counts only once it is complete and
a row in the list of versions names it, so a run that fails leaves the version before it
in place.  Earlier versions stay until someone removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _write_parquet(df: DataFrame, folder: str) -> None:
    df.write.parquet(folder)


def publish(df: DataFrame, path: str, write: Callable[[DataFrame, str], None] = _write_parquet) -> str:
    """Write ``df`` as the newest version below ``path`` and return its folder.
    ``write(df, folder)`` may choose another format than Parquet."""
    version = uuid.uuid4().hex
    write(df, f"{path}/{version}")
    row = df.sparkSession.range(1).select(F.lit(version).alias("version"), F.current_timestamp().alias("published_at"))
    row.write.mode("append").parquet(f"{path}/versions")
    return f"{path}/{version}"


def newest(spark: SparkSession, path: str) -> str:
    """The folder of the newest complete version below ``path``."""
    versions = spark.read.schema("version string, published_at timestamp").parquet(f"{path}/versions")
    return f"{path}/{versions.agg(F.max_by('version', 'published_at')).first()[0]}"


def publish_parts(df: DataFrame, path: str, part: str) -> None:
    """Write new versions of some parts of the table at ``path``: all parts that ``df`` has rows of,
    told apart by the text column ``part``.  Readers see them all at once, and other parts stay as they are."""
    version = f"v{uuid.uuid4().hex}"
    df.write.partitionBy(part).parquet(f"{path}/parts/version={version}")
    listed = df.sparkSession.read.schema(df.schema).parquet(f"{path}/parts/version={version}").select(part).distinct()
    # One file, which appears as a whole.
    listed.select(part, F.lit(version).alias("version"), F.current_timestamp().alias("published_at")).coalesce(1).write.mode(
        "append").parquet(f"{path}/versions")


def read_parts(spark: SparkSession, path: str, part: str) -> DataFrame:
    """The newest version of each part of a table.  Only their files are opened."""
    versions = spark.read.parquet(f"{path}/versions").groupBy(part).agg(F.max_by("version", "published_at").alias("version"))
    return spark.read.parquet(f"{path}/parts").join(F.broadcast(versions), [part, "version"]).drop("version")
