"""User-register jobs against reference SQL, plus hand-made cases."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.oracle import assert_same
from tradelens.operators import users as user_ops
from tradelens.plans import users, users_sql

CASES = {
    "register_run": (users.register_run, users_sql.REGISTER_RUN_SQL, ["app_users", "user_deletions", "user_requests"]),
    "validate_users": (users.validate_users, users_sql.VALIDATE_USERS_SQL, ["user_requests"]),
    "request_outcomes": (users.request_outcomes, users_sql.REQUEST_OUTCOMES_SQL, ["user_requests", "app_users"]),
    "insert_users": (users.insert_users, users_sql.INSERT_USERS_SQL, ["user_requests", "app_users"]),
    "delete_users": (users.delete_users, users_sql.DELETE_USERS_SQL, ["app_users", "user_deletions"]),
    "search_users": (users.search_users, users_sql.SEARCH_USERS_SQL, ["app_users"]),
    "list_users": (users.list_users, users_sql.LIST_USERS_SQL, ["app_users"]),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["small", "mid", "odd"])
def test_against_sql(spark, sf_small, sf_mid, odd_dir, name, which):
    folder = {"small": sf_small, "mid": sf_mid, "odd": odd_dir}[which]
    job, sql, tables = CASES[name]
    assert_same(job(spark, folder), sql, folder, tables)


def test_form_rules(spark):
    # Made-up sign-up requests covering each rule.
    rows = [
        (1, "  A  ", "  A@Example.com "),
        (2, "", "x@y.z"),
        (3, "B", None),
        (4, "C", "c.d@example"),
        (5, "D", "@."),
        (6, None, "nope"),
    ]
    df = spark.createDataFrame(rows, "request_no long, full_name string, email string")
    got = {r.request_no: (r.full_name, r.email, r.errors) for r in user_ops.validate_users(df).collect()}
    assert got[1] == ("A", "a@example.com", [])
    assert got[2] == ("", "x@y.z", [user_ops.NAME_REQUIRED])
    assert got[3] == ("B", "", [user_ops.EMAIL_REQUIRED])
    assert got[4][2] == [user_ops.EMAIL_INVALID]
    assert got[5][2] == []
    assert got[6][2] == [user_ops.NAME_REQUIRED, user_ops.EMAIL_INVALID]


def test_duplicates_first_valid_wins(spark):
    # Made-up register and requests.
    reg = spark.createDataFrame(
        [(10, "Old", "old@x.org", dt.datetime(2024, 1, 1))], "id long, full_name string, email string, created_at timestamp"
    )
    req = spark.createDataFrame(
        [(1, "", "new@x.org"), (2, "N", "NEW@x.org"), (3, "N2", "new@x.org"), (4, "O", "old@x.org")],
        "request_no long, full_name string, email string",
    )
    out = {r.request_no: (r.accepted, r.errors) for r in user_ops.request_outcomes(req, reg).collect()}
    assert out[1] == (False, [user_ops.NAME_REQUIRED])
    assert out[2] == (True, [])
    assert out[3] == (False, [user_ops.EMAIL_TAKEN])
    assert out[4] == (False, [user_ops.EMAIL_TAKEN])
    after = user_ops.insert_users(reg, req, dt.datetime(2025, 8, 1)).collect()
    assert sorted(r.email for r in after) == ["new@x.org", "old@x.org"]
    assert {r.id for r in after} == {10, 12}


def test_like_pattern():
    assert user_ops.like_pattern("a%b") == "%a%b%"
    assert user_ops.like_pattern(r"a\%b") == r"%a\%b%"
    assert user_ops.like_pattern(r"a\xb") == "%axb%"
    assert user_ops.like_pattern("a\\") == "%a\\\\%"


def test_list_order(spark, sf_small):
    rows = users.list_users(spark, sf_small).collect()
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r.created_at, r.id) for r in rows]
    assert keys == sorted(keys, reverse=True)
