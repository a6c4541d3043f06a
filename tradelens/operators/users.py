"""User-register operators: sign-up validation, batch insert with
duplicate-email rejection, deletion by id, search and listing.

Requests are applied as a batch, in ``request_no`` order.  Every decision
that depends on other rows (is the email taken? which request claims it
first?) is made on one row per distinct email, built with partial
aggregates, and joined back; no window collects all requests of an email
into one task, so a hot address costs no more than any other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.functions.text import strip
from tradelens.operators.ordering import global_index

USER_COLUMNS = ["id", "full_name", "email", "created_at"]

# Messages of the sign-up form, in the order they are shown.
NAME_REQUIRED = "Full name is required."
EMAIL_REQUIRED = "Email is required."
EMAIL_INVALID = "Email format looks invalid."
EMAIL_TAKEN = "A user with this email already exists."


def normalized_name(col: Column | str = "full_name") -> Column:
    """Name as stored: stripped of white space, null as ''."""
    c = F.col(col) if isinstance(col, str) else col
    return strip(F.coalesce(c, F.lit("")))


def normalized_email(col: Column | str = "email") -> Column:
    """Email as stored: stripped of white space, then lowercased, null as ''."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(strip(F.coalesce(c, F.lit(""))))


def form_errors(name: Column, mail: Column) -> Column:
    """The form's messages for a normalised name and email, in order."""
    domain = F.substring_index(mail, "@", -1)
    malformed = ~mail.contains("@") | ~domain.contains(".")
    return F.array_compact(F.array(
        F.when(name == "", F.lit(NAME_REQUIRED)),
        F.when(mail == "", F.lit(EMAIL_REQUIRED)).when(malformed, F.lit(EMAIL_INVALID)),
    ))


def validate_users(requests: DataFrame) -> DataFrame:
    """Normalised name and email of every request with its form errors."""
    name, mail = normalized_name(), normalized_email()
    return requests.select(
        "request_no", name.alias("full_name"), mail.alias("email"), form_errors(name, mail).alias("errors")
    )


def request_outcomes(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Accept or reject each request in ``request_no`` order.

    A request with form errors is rejected with them and claims nothing.  A
    valid request is rejected as a duplicate when its email is in ``users``
    or an earlier valid request with the same email was accepted; so of the
    valid requests for an unregistered email, the first one wins.
    """
    checked = validate_users(requests)
    valid = F.size("errors") == 0
    # One row per distinct email among valid requests: its first request.
    first = (
        checked.where(valid)
        .groupBy("email")
        .agg(F.min("request_no").alias("_first"))
    )
    registered = users.select(F.col("email").alias("_taken")).distinct()
    claims = first.join(registered, first["email"] == registered["_taken"], "left_anti")
    decided = checked.join(claims, "email", "left")
    wins = valid & F.coalesce(F.col("request_no") == F.col("_first"), F.lit(False))
    errors = F.when(valid & ~wins, F.array(F.lit(EMAIL_TAKEN))).otherwise(F.col("errors"))
    return decided.select(
        "request_no", "full_name", "email", wins.alias("accepted"), errors.alias("errors")
    )


def insert_users(users: DataFrame, requests: DataFrame, now: dt.datetime) -> DataFrame:
    """The register after a batch: existing rows plus one row per accepted
    request, id = highest existing id + request_no (unique, above all
    existing ids, gaps allowed), created_at = ``now``."""
    return users.select(*USER_COLUMNS).unionByName(new_user_rows(requests, users, users, now))


def new_user_rows(requests: DataFrame, register: DataFrame, id_base: DataFrame, now: dt.datetime) -> DataFrame:
    """Rows to add for the requests accepted against ``register``: id =
    highest id of ``id_base`` + request_no, created_at = ``now``.

    The highest id is a scalar subquery (one value), not a join.
    """
    if now.tzinfo is None:
        now = now.replace(tzinfo=dt.timezone.utc)
    accepted = request_outcomes(requests, register).where("accepted")
    top = id_base.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    return accepted.select(
        (top + F.col("request_no")).cast("long").alias("id"),
        "full_name", "email",
        F.lit(now).cast("timestamp").alias("created_at"),
    )


def apply_changes(users: DataFrame, deletions: DataFrame, requests: DataFrame, now: dt.datetime) -> DataFrame:
    """The register after all deletions and then all sign-up requests.  The email
    of a deleted user is free again; its id is not."""
    remaining = delete_users(users, deletions)
    return remaining.unionByName(new_user_rows(requests, remaining, users, now))


def rejected_requests(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Requests that were turned down, with the messages the form shows."""
    return request_outcomes(requests, users).where(~F.col("accepted"))


def delete_users(users: DataFrame, deletions: DataFrame) -> DataFrame:
    """The register without the users whose id was requested; repeated
    requests delete once, unknown ids delete nothing."""
    ids = deletions.select(F.col("user_id").alias("id")).distinct()
    return users.join(ids, "id", "left_anti").select(*USER_COLUMNS)


def unknown_user_ids(users: DataFrame, deletions: DataFrame) -> DataFrame:
    """Distinct requested ids that match no user (the 'not found' answers)."""
    ids = deletions.select(F.col("user_id").alias("id")).distinct()
    return ids.join(users.select("id"), "id", "left_anti").select(F.col("id").alias("user_id"))


def like_pattern(term: str) -> str:
    """A LIKE pattern for 'contains ``term``': '%' and '_' in the term stay
    wildcards, a backslash escapes the next character; other characters are
    literal."""
    out, i = [], 0
    while i < len(term):
        ch = term[i]
        if ch == "\\" and i + 1 < len(term):
            nxt = term[i + 1]
            out.append("\\" + nxt if nxt in "%_\\" else nxt)
            i += 2
            continue
        out.append("\\\\" if ch == "\\" else ch)
        i += 1
    return "%" + "".join(out) + "%"


def search_users(users: DataFrame, q: str | None) -> DataFrame:
    """Users whose name or email contains ``q`` (stripped), ignoring case;
    a blank ``q`` keeps everyone."""
    term = (q or "").strip()
    if not term:
        return users
    pattern = like_pattern(term)
    return users.where(F.col("full_name").ilike(pattern) | F.col("email").ilike(pattern))


def list_users(users: DataFrame, q: str | None = None) -> DataFrame:
    """Users matching ``q`` newest first: ``rank`` from 1 by created_at
    then id, both descending, and ``created`` as 'yyyy-MM-dd HH:mm'."""
    rows = search_users(users, q).select(*USER_COLUMNS)
    ranked = global_index(rows, [F.desc("created_at"), F.desc("id")], "rank", start=1)
    return ranked.select(
        F.col("rank").cast("long").alias("rank"), *USER_COLUMNS,
        F.date_format("created_at", "yyyy-MM-dd HH:mm").alias("created"),
    )
