"""Reference SQL (DuckDB dialect) for the row-local and per-client operators.

Each statement states independently what an operator returns, over the
stored tables registered as views under their own names; the tests compare
the Spark operators with them. They are written for clarity, not speed.
"""

from tallybook.functions.text import WHITE_SPACE

_WS = WHITE_SPACE.replace("'", "''")

# Trimmed type and amount text, validity, and the amount's sign / digits.
_PARSED = f"""
parsed AS (
  SELECT *,
    trim(type, '{_WS}') AS kind,
    coalesce(trim(amount, '{_WS}'), '0') AS t,
    amount IS NULL OR regexp_full_match(trim(amount, '{_WS}'), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') AS amount_ok
  FROM ledger_feed
),
pieces AS (
  SELECT *,
    CASE WHEN starts_with(t, '-') THEN '-' ELSE '' END AS sgn,
    CASE WHEN starts_with(t, '-') OR starts_with(t, '+') THEN substr(t, 2) ELSE t END AS body
  FROM parsed
),
parts AS (
  SELECT *,
    CASE WHEN split_part(body, '.', 1) = '' THEN '0' ELSE split_part(body, '.', 1) END AS int_digits,
    CASE WHEN position('.' IN body) > 0 THEN split_part(body, '.', 2) ELSE '' END AS frac
  FROM pieces
),
valid AS (
  SELECT * FROM parts
  WHERE amount_ok AND kind IN ('deposit', 'withdraw', 'dispute', 'resolve', 'chargeback')
)
"""

PARSE_AMOUNTS_SQL = f"""
WITH {_PARSED}
SELECT seq, amount_ok AS parsed,
  CASE WHEN amount_ok THEN CAST(sgn || int_digits || '.' || rpad(substr(frac, 1, 10), 10, '0') AS DECIMAL(38,10))
  END AS amount
FROM parts
"""

CLASSIFY_TRANSACTIONS_SQL = f"""
WITH {_PARSED}
SELECT seq, ts, client, tx, kind AS type,
  CAST(sgn || int_digits || '.' || rpad(substr(frac, 1, 10), 10, '0') AS DECIMAL(38,10)) AS amount
FROM valid
"""

REJECTED_ROWS_SQL = f"""
WITH {_PARSED}
SELECT seq, client, type, amount,
  CASE WHEN NOT amount_ok THEN 'bad_amount' ELSE 'unknown_type' END AS reason
FROM parts
WHERE NOT (amount_ok AND kind IN ('deposit', 'withdraw', 'dispute', 'resolve', 'chargeback'))
"""

# Cut toward zero at four places, on the text.
_CUT = "CAST(sgn || int_digits || '.' || rpad(substr(frac, 1, 4), 4, '0') AS DECIMAL(38,4))"
# Half to even at four places: five digits plus a sticky sixth, then round_even.
_HALF_EVEN = (
    "CAST(round_even(CAST(sgn || int_digits || '.' || rpad(substr(frac, 1, 5), 5, '0') || "
    "CASE WHEN regexp_matches(substr(frac, 6), '[1-9]') THEN '1' ELSE '0' END AS DECIMAL(38,6)), 4) "
    "AS DECIMAL(38,4))"
)

TRUNCATE_DEPOSIT_AMOUNTS_SQL = f"""
WITH {_PARSED}
SELECT seq, {_CUT} AS amount FROM valid WHERE kind = 'deposit'
"""

ROUND_WITHDRAWAL_AMOUNTS_SQL = f"""
WITH {_PARSED}
SELECT seq, {_HALF_EVEN} AS amount FROM valid WHERE kind = 'withdraw'
"""

FILTER_POSITIVE_AMOUNTS_SQL = f"""
WITH {_PARSED},
posted AS (
  SELECT seq, client, tx, kind AS type,
    CASE WHEN kind = 'deposit' THEN {_CUT} ELSE {_HALF_EVEN} END AS amount
  FROM valid WHERE kind IN ('deposit', 'withdraw')
)
SELECT * FROM posted WHERE amount > 0
"""

OPEN_ACCOUNTS_SQL = f"""
WITH {_PARSED}
SELECT client, min(seq) AS opened_seq, arg_min(ts, seq) AS opened_ts
FROM valid WHERE kind = 'deposit' GROUP BY client
"""

HOLD_WITHDRAWALS_SQL = f"""
WITH {_PARSED}
SELECT seq, client,
  row_number() OVER (PARTITION BY client ORDER BY
    CASE WHEN kind = 'withdraw' THEN ts + INTERVAL 1 DAY ELSE ts END,
    CASE WHEN kind = 'withdraw' THEN 0 ELSE 1 END, seq) AS pos
FROM valid
"""

CLIENT_ACTIVITY_SUMMARY_SQL = f"""
WITH {_PARSED},
marked AS (
  SELECT *, amount_ok AND kind IN ('deposit', 'withdraw', 'dispute', 'resolve', 'chargeback') AS ok FROM parts
)
SELECT client, count(*) AS rows,
  count(*) FILTER (WHERE ok AND kind = 'deposit') AS deposits,
  count(*) FILTER (WHERE ok AND kind = 'withdraw') AS withdrawals,
  count(*) FILTER (WHERE ok AND kind = 'dispute') AS disputes,
  count(*) FILTER (WHERE ok AND kind = 'resolve') AS resolves,
  count(*) FILTER (WHERE ok AND kind = 'chargeback') AS chargebacks,
  count(*) FILTER (WHERE NOT ok) AS skipped,
  count(DISTINCT feed_id) AS feeds, min(ts) AS first_ts, max(ts) AS last_ts
FROM marked GROUP BY client
"""

LATE_ROWS_REPORT_SQL = """
WITH prior AS (
  SELECT seq, client, ts,
    max(ts) OVER (PARTITION BY client ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM ledger_feed
)
SELECT seq, client, ts, epoch(m) - epoch(ts) AS behind_seconds FROM prior WHERE ts < m
"""

VALIDATE_FEED_HEADERS_SQL = """
WITH files AS (SELECT DISTINCT file_path FROM feed_files),
headers AS (SELECT file_path, string_split(line, ',') AS names FROM feed_files WHERE line_no = 1),
req AS (
  SELECT f.file_path,
    list_filter(['type', 'client', 'tx', 'amount'], lambda n: NOT list_contains(coalesce(h.names, []), n)) AS missing
  FROM files f LEFT JOIN headers h USING (file_path)
)
SELECT file_path, missing, len(missing) = 0 AS valid FROM req
"""

_KEY_FIELDS = """
fields AS (
  SELECT file_path, line_no, string_split(line, ',') AS f FROM feed_files WHERE line_no > 1
),
keys AS (
  SELECT file_path, line_no, 'client' AS field, CASE WHEN len(f) >= 2 THEN f[2] END AS value, 65535 AS top FROM fields
  UNION ALL
  SELECT file_path, line_no, 'tx', CASE WHEN len(f) >= 3 THEN f[3] END, 4294967295 FROM fields
),
judged AS (
  SELECT *, trim(value, ' ') AS v,
    CASE WHEN value IS NULL OR trim(value, ' ') = '' THEN 'missing'
         WHEN NOT regexp_full_match(trim(value, ' '), '[+-]?[0-9]+') THEN 'not_integer' END AS base
  FROM keys
)
"""

ENFORCE_KEYS_SQL = f"""
WITH {_KEY_FIELDS}
SELECT file_path, line_no, field, value FROM judged
WHERE base IS NOT NULL OR TRY_CAST(v AS BIGINT) IS NULL
"""

ENFORCE_KEYS_NARROW_SQL = f"""
WITH {_KEY_FIELDS},
ranged AS (
  SELECT *, coalesce(base, CASE WHEN TRY_CAST(v AS DECIMAL(38,0)) IS NULL
    OR TRY_CAST(v AS DECIMAL(38,0)) < 0 OR TRY_CAST(v AS DECIMAL(38,0)) > top THEN 'out_of_range' END) AS reason
  FROM judged
)
SELECT file_path, line_no, field, value, reason FROM ranged WHERE reason IS NOT NULL
"""

REFERENCE_SQL = {
    "parse_amounts": PARSE_AMOUNTS_SQL,
    "classify_transactions": CLASSIFY_TRANSACTIONS_SQL,
    "rejected_rows": REJECTED_ROWS_SQL,
    "truncate_deposit_amounts": TRUNCATE_DEPOSIT_AMOUNTS_SQL,
    "round_withdrawal_amounts": ROUND_WITHDRAWAL_AMOUNTS_SQL,
    "filter_positive_amounts": FILTER_POSITIVE_AMOUNTS_SQL,
    "open_accounts": OPEN_ACCOUNTS_SQL,
    "hold_withdrawals": HOLD_WITHDRAWALS_SQL,
    "client_activity_summary": CLIENT_ACTIVITY_SUMMARY_SQL,
    "late_rows_report": LATE_ROWS_REPORT_SQL,
    "validate_feed_headers": VALIDATE_FEED_HEADERS_SQL,
    "enforce_keys": ENFORCE_KEYS_SQL,
    "enforce_keys_narrow": ENFORCE_KEYS_NARROW_SQL,
}
