"""User-register jobs over a folder of tables (app_users, user_requests,
user_deletions).  Each takes (spark, folder) and returns its DataFrame."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tradelens.operators import users as user_ops
from tradelens.session import new_run_dir
from tradelens.sources import snapshots
from tradelens.sources.tables import read_table

# Creation time given to users inserted by the batch job.
BATCH_TIME = dt.datetime(2025, 8, 1, tzinfo=dt.timezone.utc)

# The search term of the search job: padded, mixed case, non-ASCII.
SEARCH_TERM = " mül "


def validate_users(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised sign-up requests and their form errors."""
    return user_ops.validate_users(read_table(spark, folder, "user_requests"))


def request_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Each sign-up request accepted, or rejected with its messages."""
    return user_ops.request_outcomes(
        read_table(spark, folder, "user_requests"), read_table(spark, folder, "app_users")
    )


def insert_users(spark: SparkSession, folder: str) -> DataFrame:
    """The register after applying the sign-up batch."""
    return user_ops.insert_users(
        read_table(spark, folder, "app_users"), read_table(spark, folder, "user_requests"), BATCH_TIME
    )


def delete_users(spark: SparkSession, folder: str) -> DataFrame:
    """The register after the deletion requests."""
    return user_ops.delete_users(
        read_table(spark, folder, "app_users"), read_table(spark, folder, "user_deletions")
    )


def search_users(spark: SparkSession, folder: str) -> DataFrame:
    """Users whose name or email contains the search term, ignoring case."""
    return user_ops.search_users(read_table(spark, folder, "app_users"), SEARCH_TERM)


def list_users(spark: SparkSession, folder: str) -> DataFrame:
    """All users, newest first."""
    return user_ops.list_users(read_table(spark, folder, "app_users"), "")


def run_register(users: DataFrame, deletions: DataFrame, requests: DataFrame, out: str,
                 now: dt.datetime = BATCH_TIME) -> dict[str, DataFrame]:
    """Apply a night's changes and publish the new register below ``out``; the one before
    stays readable until then.  Returns the register as published, the ``rejected``
    requests with their messages and the ``unknown`` ids that were to be deleted."""
    folder = snapshots.publish(user_ops.apply_changes(users, deletions, requests, now), out)
    return {
        "register": users.sparkSession.read.parquet(folder),
        "rejected": user_ops.rejected_requests(requests, user_ops.delete_users(users, deletions)),
        "unknown": user_ops.unknown_user_ids(users, deletions),
    }


def register_run(spark: SparkSession, folder: str) -> DataFrame:
    """The register after a night's deletions and sign-ups, as published."""
    tables = [read_table(spark, folder, name) for name in ("app_users", "user_deletions", "user_requests")]
    return run_register(*tables, new_run_dir(spark, "register"))["register"]
