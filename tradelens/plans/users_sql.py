"""Reference SQL (DuckDB) for the user-register jobs, over views named after
the tables.  Written with window functions where the Spark plans use
per-email aggregates; tests compare the two."""

from __future__ import annotations

from tradelens.functions.text import WHITESPACE

_WS = " || ".join(f"chr({ord(c)})" for c in WHITESPACE)

_NORMALISED = f"""norm AS (
  SELECT request_no, trim(coalesce(full_name, ''), {_WS}) AS name,
         lower(trim(coalesce(email, ''), {_WS})) AS mail
  FROM user_requests
),
checked AS (
  SELECT request_no, name, mail,
    list_filter([
      CASE WHEN name = '' THEN 'Full name is required.' END,
      CASE WHEN mail = '' THEN 'Email is required.'
           WHEN position('@' IN mail) = 0 OR position('.' IN split_part(mail, '@', -1)) = 0
           THEN 'Email format looks invalid.' END
    ], lambda e: e IS NOT NULL) AS errors
  FROM norm
)"""

# Normalised requests and their form errors.
VALIDATE_USERS_SQL = f"""WITH {_NORMALISED}
SELECT request_no, name AS full_name, mail AS email, errors FROM checked"""

_OUTCOMES = f"""{_NORMALISED},
ranked AS (
  SELECT c.*, len(c.errors) = 0 AS valid,
         EXISTS (SELECT 1 FROM app_users u WHERE u.email = c.mail) AS taken,
         row_number() OVER (PARTITION BY c.mail, len(c.errors) = 0 ORDER BY c.request_no) AS nth
  FROM checked c
),
outcome AS (
  SELECT request_no, name, mail, valid AND NOT taken AND nth = 1 AS accepted,
         CASE WHEN valid AND NOT (NOT taken AND nth = 1) THEN ['A user with this email already exists.']
              ELSE errors END AS errors
  FROM ranked
)"""

# Every request accepted or rejected.
REQUEST_OUTCOMES_SQL = f"""WITH {_OUTCOMES}
SELECT request_no, name AS full_name, mail AS email, accepted, errors FROM outcome"""

# The register after the batch (new ids above the highest existing one).
INSERT_USERS_SQL = f"""WITH {_OUTCOMES}
SELECT id, full_name, email, created_at FROM app_users
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM app_users) + request_no, name, mail,
       TIMESTAMPTZ '2025-08-01 00:00:00+00'
FROM outcome WHERE accepted"""

# The register after the deletion requests.
DELETE_USERS_SQL = """SELECT id, full_name, email, created_at FROM app_users
WHERE id NOT IN (SELECT user_id FROM user_deletions WHERE user_id IS NOT NULL)"""

# Users whose name or email contains 'mül', ignoring case.
SEARCH_USERS_SQL = """SELECT id, full_name, email, created_at FROM app_users
WHERE contains(lower(full_name), 'mül') OR contains(lower(email), 'mül')"""

# All users newest first.
LIST_USERS_SQL = """SELECT row_number() OVER (ORDER BY created_at DESC, id DESC) AS rank,
       id, full_name, email, created_at, strftime(created_at, '%Y-%m-%d %H:%M') AS created
FROM app_users"""

# The register after all deletions, then all sign-up requests.
REGISTER_RUN_SQL = f"""WITH remaining AS ({DELETE_USERS_SQL}), {_OUTCOMES.replace("app_users", "remaining")}
SELECT id, full_name, email, created_at FROM remaining
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM app_users) + request_no, name, mail,
       TIMESTAMPTZ '2025-08-01 00:00:00+00'
FROM outcome WHERE accepted"""
