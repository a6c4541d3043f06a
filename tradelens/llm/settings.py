"""Session settings for the eager steps of an operator."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Spark deletes the shuffle files of each query once it ends, and hands Python fewer texts at
# a time.  Only for steps whose results are written or checkpointed, as nothing reads their
# shuffle files again.  ``toLocalIterator`` can't be used with it: its query counts as ended
# before the rows are read.
STORED_STEPS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
}


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Apply settings within this block, and restore the earlier ones after it."""
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
