"""Reference SQL (DuckDB dialect) stating what some jobs return, written the plain way.

Each constant is a whole query over the landed tables registered as views under
their own names.  They use straightforward windows with no blocking, so they are
an independent statement of the same semantics; the tests compare the Spark jobs
with them.  DuckDB's regular expressions have no ``(?U)`` flag, so Unicode white
space and digits are spelled out as classes.
"""

# Python's Unicode white space, as a RE2 character class body.
_WS = r"\s\x{0B}\x{1C}-\x{1F}\x{85}\pZ"

RAW_TRANSACTIONS_CTE = r"""
parsed AS (
  SELECT line_id, account_id, file_name, row_no, date AS date_text, merchant, debit, credit,
    CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           OR regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
         THEN try_strptime(substr(trim(date), 1, 10), '%Y-%m-%d')::DATE END AS d,
    (coalesce(CASE WHEN regexp_full_match(trim(credit), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                   THEN TRY_CAST(trim(credit) AS DECIMAL(18,2)) END, 0)
     - coalesce(CASE WHEN regexp_full_match(trim(debit), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                   THEN TRY_CAST(trim(debit) AS DECIMAL(18,2)) END, 0))::DECIMAL(18,2) AS amount
  FROM statement_lines
),
raw AS (
  SELECT line_id, account_id, d AS date, merchant, amount FROM parsed WHERE d IS NOT NULL
)"""

LEDGER_CTE = RAW_TRANSACTIONS_CTE + r""",
cleaned AS (
  SELECT *, trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
      upper(merchant), '\p{Nd}{4,}', '', 'g'),
      '[""" + _WS + r"""]+[A-Z]{2}\n?$', ''),
      '[^A-Z ]', '', 'g'),
      ' +', ' ', 'g')) AS merchant_clean
  FROM raw
),
ledger AS (
  SELECT line_id, account_id, date, merchant_clean, amount,
    coalesce((SELECT r.category FROM category_rules r
              WHERE contains(c.merchant_clean, r.keyword) ORDER BY r.priority LIMIT 1), 'Other') AS category,
    'historical' AS source
  FROM cleaned c
)"""

STATEMENT_INGEST_SQL = "WITH " + RAW_TRANSACTIONS_CTE + "\nSELECT * FROM raw"

STATEMENT_REJECTS_SQL = "WITH " + RAW_TRANSACTIONS_CTE + r"""
SELECT line_id, account_id, file_name, row_no,
  CASE WHEN date_text = 'Date' AND merchant = 'Description' AND debit = 'Debit' AND credit = 'Credit' THEN 'header'
       WHEN date_text IS NULL OR trim(date_text) = '' THEN 'missing_date'
       ELSE 'bad_date' END AS reason
FROM parsed WHERE d IS NULL"""

LEDGER_BUILD_SQL = "WITH " + LEDGER_CTE + "\nSELECT * FROM ledger"

CATEGORY_COUNTS_SQL = "WITH " + LEDGER_CTE + """
SELECT account_id, category, count(*) AS n FROM ledger GROUP BY ALL"""

RECENT_TRANSACTIONS_SQL = "WITH " + LEDGER_CTE + """
SELECT account_id, rank::INT AS rank, line_id, date, merchant_clean, amount FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY date DESC, line_id DESC) AS rank FROM ledger)
WHERE rank <= 5"""


def _features_sql(order: str, total: str) -> str:
    """Feature rows the plain way: windows over whole (account, category) groups."""
    month_total = "sum(c)" if total == "net" else "sum(CASE WHEN c < 0 THEN c ELSE 0 END)"
    return "WITH " + LEDGER_CTE + f""",
f AS (
  SELECT l.*, date_trunc('month', l.date)::DATE AS month, CAST(l.amount * 100 AS BIGINT) AS c,
         coalesce(b.budget, 0)::DECIMAL(18,2) AS budget
  FROM ledger l LEFT JOIN category_budgets b USING (category)
),
w AS (
  SELECT *,
    sum(c) OVER (PARTITION BY account_id, month, category ORDER BY {order}
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_c,
    sum(c) OVER (PARTITION BY account_id, month, category) AS mct,
    {month_total} OVER (PARTITION BY account_id, month) AS mtot,
    count(*) FILTER (WHERE category = 'Other') OVER (PARTITION BY account_id, month) AS n_other,
    count(*) OVER (PARTITION BY account_id, month) AS n_month,
    count(*) OVER r5 AS rn, sum(c) OVER r5 AS rs, sum(c::HUGEINT * c) OVER r5 AS rss
  FROM f
  WINDOW r5 AS (PARTITION BY account_id, category ORDER BY {order} ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
),
s AS (
  SELECT *, round_even(rs / rn, 0) AS mean_c,
    CASE WHEN rn = 1 THEN 0 ELSE round_even(sqrt(greatest((rn * rss - rs * rs)::DOUBLE, 0) / (rn * (rn - 1))), 0) END AS std_c
  FROM w
)
SELECT line_id, account_id, date, merchant_clean, amount, category, month,
  (cum_c / 100)::DECIMAL(18,2) AS cumulative_category_spend,
  (mct / 100)::DECIMAL(18,2) AS monthly_spend_category,
  budget,
  round_even(100.0 * abs(mct) / CASE WHEN budget = 0 THEN 100 ELSE CAST(budget * 100 AS BIGINT) END, 0) / 100 AS budget_utilization,
  (mtot / 100)::DECIMAL(18,2) AS monthly_total_spend,
  round_even(100.0 * n_other / n_month, 0) / 100 AS other_ratio,
  mean_c / 100 AS rolling_mean,
  std_c / 100 AS rolling_std,
  round_even(100.0 * (c - mean_c) / CASE WHEN std_c = 0 THEN 100 ELSE std_c END, 0) / 100 AS z_score,
  n_other::DOUBLE / n_month AS other_share
FROM s"""


FEATURE_BUILD_SQL = _features_sql("date, line_id", "net")
FEATURES_ARRIVAL_ORDER_SQL = _features_sql("line_id", "expense")

DETECT_ANOMALIES_SQL = f"""
SELECT line_id, account_id,
  coalesce(abs(z_score) > 3, false) AS spike_anomaly,
  coalesce(budget_utilization > 1, false) AS budget_anomaly,
  coalesce(other_share > 0.3, false) AS other_anomaly,
  coalesce(abs(z_score) > 3, false) OR coalesce(budget_utilization > 1, false)
    OR coalesce(other_share > 0.3, false) AS any_anomaly
FROM ({FEATURES_ARRIVAL_ORDER_SQL})"""

# Mail: sender filter, body choice, HTML to text (named entities), collapse, pattern.
_COLLAPSE = "trim(regexp_replace({x}, '[" + _WS + "]+', ' ', 'g'))"
_HTML_TEXT = _COLLAPSE.replace("{x}", r"""replace(replace(replace(replace(replace(replace(replace(
    regexp_replace(regexp_replace(regexp_replace(regexp_replace({h},
      '(?s)<!--.*?-->', '', 'g'),
      '(?is)<script\b[^>]*>.*?</script\s*>', '', 'g'),
      '(?is)<style\b[^>]*>.*?</style\s*>', '', 'g'),
      '(?s)<[^>]*>', '', 'g'),
    '&nbsp;', chr(160)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&#39;', ''''), '&amp;', '&')""")
_ALERT_RE = r"""(?i)(?:for|of) \$([0-9]+\.[0-9]{2}) (?:at|to|from)?[""" + _WS + r"""]*([A-Za-z0-9 &/#'\-]+?)(?: on your|\.|$)"""

MAIL_CTE = r"""
msgs AS (
  SELECT DISTINCT ON (uid, landed_at) * FROM alert_messages
),
bank AS (
  SELECT *,
    CASE WHEN length(text) > 0 THEN text WHEN length(html) > 0 THEN html END AS raw_body
  FROM msgs WHERE contains(lower(sender), 'alerts@northbank.example')
),
bodies AS (
  SELECT *,
    CASE WHEN regexp_matches(raw_body, '^[""" + _WS + r"""]*<') THEN """ + _HTML_TEXT.replace("{h}", "raw_body") + r"""
         ELSE """ + _COLLAPSE.replace("{x}", "raw_body") + r""" END AS body
  FROM bank
),
alerts AS (
  SELECT uid, landed_at, account_id,
    (DATE '1970-01-01' + CAST(floor((epoch(sent_at) + utc_offset_minutes * 60) / 86400) AS INTEGER)) AS date,
    trim(regexp_extract(body, '""" + _ALERT_RE.replace("'", "''") + r"""', 2)) AS merchant,
    -CAST(regexp_extract(body, '""" + _ALERT_RE.replace("'", "''") + r"""', 1) AS DECIMAL(18,2)) AS amount
  FROM bodies WHERE body IS NOT NULL AND regexp_matches(body, '""" + _ALERT_RE.replace("'", "''") + r"""')
)"""

HTML_TO_TEXT_SQL = "WITH " + MAIL_CTE.split(",\nbank AS")[0] + """
SELECT uid, landed_at, """ + _HTML_TEXT.replace("{h}", "html") + """ AS text_out FROM msgs WHERE length(html) > 0"""

ALERT_EXTRACT_SQL = "WITH " + MAIL_CTE + "\nSELECT * FROM alerts"

UNMATCHED_ALERTS_SQL = "WITH " + MAIL_CTE + r"""
SELECT uid, landed_at, account_id,
  CASE WHEN body IS NULL THEN 'no_body' ELSE 'no_match' END AS reason, body
FROM bodies
WHERE body IS NULL OR NOT regexp_matches(body, '""" + _ALERT_RE.replace("'", "''") + r"""')"""

_MERCHANT_CLEAN = r"""trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
      upper({m}), '\p{Nd}{4,}', '', 'g'),
      '[""" + _WS + r"""]+[A-Z]{2}\n?$', ''),
      '[^A-Z ]', '', 'g'),
      ' +', ' ', 'g'))"""

MASTER_CTE = MAIL_CTE + r""",
alert_rows AS (
  SELECT a.account_id, a.date, a.merchant_clean, a.amount,
    coalesce((SELECT r.category FROM category_rules r
              WHERE contains(a.merchant_clean, r.keyword) ORDER BY r.priority LIMIT 1), 'Other') AS category,
    a.uid, a.landed_at
  FROM (SELECT *, """ + _MERCHANT_CLEAN.replace("{m}", "merchant") + r""" AS merchant_clean FROM alerts) a
),
master AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id, date, merchant_clean, amount ORDER BY landed_at, uid) AS rn
    FROM alert_rows) WHERE rn = 1
)"""

ALERT_INGEST_SQL = "WITH " + MASTER_CTE + """
SELECT account_id, date, merchant_clean, amount, category, uid FROM master"""

MERGED_CTE = LEDGER_CTE + "," + MASTER_CTE + r""",
merged AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id, date, merchant_clean, amount
                                 ORDER BY (line_id IS NULL) DESC, line_id DESC, landed_at DESC, uid DESC) AS rn
    FROM (
      SELECT account_id, date, merchant_clean, amount, category, 'historical' AS source, line_id,
             NULL::VARCHAR AS uid, NULL::TIMESTAMPTZ AS landed_at FROM ledger
      UNION ALL
      SELECT account_id, date, merchant_clean, amount, category, 'new', NULL::BIGINT, uid, landed_at FROM master
    )) WHERE rn = 1
)"""

LEDGER_MERGE_SQL = "WITH " + MERGED_CTE + """
SELECT account_id, date, merchant_clean, amount, category, source, line_id, uid FROM merged"""

_SCORED_BODY = r""",
f AS (
  SELECT m.*, date_trunc('month', m.date)::DATE AS month, CAST(m.amount * 100 AS BIGINT) AS c,
         coalesce(b.budget, 0)::DECIMAL(18,2) AS budget
  FROM merged m LEFT JOIN category_budgets b USING (category)
),
w AS (
  SELECT *,
    sum(c) OVER (PARTITION BY account_id, month, category ORDER BY (line_id IS NULL), line_id, landed_at, uid
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_c,
    sum(c) OVER (PARTITION BY account_id, month, category) AS mct,
    sum(CASE WHEN c < 0 THEN c ELSE 0 END) OVER (PARTITION BY account_id, month) AS mtot,
    count(*) FILTER (WHERE category = 'Other') OVER (PARTITION BY account_id, month) AS n_other,
    count(*) OVER (PARTITION BY account_id, month) AS n_month,
    count(*) OVER r5 AS rn, sum(c) OVER r5 AS rs, sum(c::HUGEINT * c) OVER r5 AS rss
  FROM f
  WINDOW r5 AS (PARTITION BY account_id, category ORDER BY (line_id IS NULL), line_id, landed_at, uid
                ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
),
s AS (
  SELECT *, round_even(rs / rn, 0) AS mean_c,
    CASE WHEN rn = 1 THEN 0 ELSE round_even(sqrt(greatest((rn * rss - rs * rs)::DOUBLE, 0) / (rn * (rn - 1))), 0) END AS std_c
  FROM w
),
feat AS (
  SELECT account_id, line_id, uid, landed_at, date, merchant_clean, amount, category, source, month,
    (cum_c / 100)::DECIMAL(18,2) AS cumulative_category_spend,
    (mct / 100)::DECIMAL(18,2) AS monthly_spend_category,
    budget,
    round_even(100.0 * abs(mct) / CASE WHEN budget = 0 THEN 100 ELSE CAST(budget * 100 AS BIGINT) END, 0) / 100 AS budget_utilization,
    (mtot / 100)::DECIMAL(18,2) AS monthly_total_spend,
    round_even(100.0 * n_other / n_month, 0) / 100 AS other_ratio,
    mean_c / 100 AS rolling_mean,
    std_c / 100 AS rolling_std,
    round_even(100.0 * (c - mean_c) / CASE WHEN std_c = 0 THEN 100 ELSE std_c END, 0) / 100 AS z_score,
    n_other::DOUBLE / n_month AS other_share
  FROM s
),
scored AS (
  SELECT *,
    coalesce(abs(z_score) > 3, false) AS spike_anomaly,
    coalesce(budget_utilization > 1, false) AS budget_anomaly,
    coalesce(other_share > 0.3, false) AS other_anomaly,
    coalesce(abs(z_score) > 3, false) OR coalesce(budget_utilization > 1, false)
      OR coalesce(other_share > 0.3, false) AS any_anomaly
  FROM feat
)"""

SCORED_CTE = MERGED_CTE + _SCORED_BODY

DAILY_SCORING_SQL = "WITH " + SCORED_CTE + """
SELECT * EXCLUDE (landed_at, other_share) FROM scored"""

NEW_ANOMALIES_SQL = "WITH " + SCORED_CTE + """
SELECT account_id, date, merchant_clean, amount, category, uid, spike_anomaly, budget_anomaly, other_anomaly
FROM scored WHERE any_anomaly AND source = 'new'"""

RUN_COUNTS_SQL = "WITH " + SCORED_CTE + """
SELECT list_sort(list_distinct(list(source))) AS sources,
  count(*) FILTER (WHERE source = 'new') AS new_rows, count(*) AS total_rows,
  count(*) FILTER (WHERE source = 'new' AND any_anomaly) AS flagged_new,
  count(*) FILTER (WHERE any_anomaly) AS flagged_total
FROM scored"""

MONTHLY_ANOMALY_COUNTS_SQL = "WITH " + SCORED_CTE + """
SELECT account_id, month, count(amount) AS total_transactions, count(*) FILTER (WHERE any_anomaly) AS anomalies,
  count(amount) - count(*) FILTER (WHERE any_anomaly) AS normal
FROM scored GROUP BY ALL"""

_CYCLE = "CASE WHEN day(date) >= 15 THEN date_trunc('month', date)::DATE + 14 ELSE (date_trunc('month', date) - INTERVAL 1 MONTH)::DATE + 14 END"

CYCLE_SPEND_SQL = "WITH " + SCORED_CTE + f"""
SELECT account_id, {_CYCLE} AS cycle_start, category, sum(amount)::DECIMAL(18,2) AS spend FROM scored GROUP BY ALL"""

FLAGGED_CYCLE_SPEND_SQL = "WITH " + SCORED_CTE + f"""
SELECT account_id, {_CYCLE} AS cycle_start, category, sum(amount)::DECIMAL(18,2) AS spend, count(*) AS flagged
FROM scored WHERE any_anomaly GROUP BY ALL"""

THRESHOLD_SWEEP_SQL = "WITH " + SCORED_CTE + r""",
grid AS (
  SELECT z.v AS z_thresh, b.v AS budget_thresh, o.v AS other_ratio_thresh
  FROM (VALUES (2.5), (3.0), (3.5)) z(v), (VALUES (1.0), (1.1)) b(v), (VALUES (0.2), (0.3), (0.4)) o(v)
),
pred AS (
  SELECT g.*, s.any_anomaly AS truth,
    coalesce(abs(s.z_score) > g.z_thresh, false) OR coalesce(s.budget_utilization > g.budget_thresh, false)
      OR coalesce(s.other_share > g.other_ratio_thresh, false) AS p
  FROM scored s, grid g
),
c AS (
  SELECT z_thresh::DOUBLE AS z_thresh, budget_thresh::DOUBLE AS budget_thresh, other_ratio_thresh::DOUBLE AS other_ratio_thresh,
    count(*) FILTER (WHERE p AND truth) AS tp, count(*) FILTER (WHERE p AND NOT truth) AS fp,
    count(*) FILTER (WHERE NOT p AND truth) AS fn, count(*) FILTER (WHERE NOT p AND NOT truth) AS tn
  FROM pred GROUP BY ALL
),
sc AS (
  SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
            CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall FROM c
)
SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM sc"""

SWEEP_RANKING_SQL = """
SELECT row_number() OVER (ORDER BY f1 DESC, z_thresh, budget_thresh, other_ratio_thresh)::INT AS rank,
  z_thresh, budget_thresh, other_ratio_thresh, f1
FROM (""" + THRESHOLD_SWEEP_SQL + ")"

DETECTOR_EVALUATION_SQL = "WITH " + LEDGER_CTE + r""",
flags AS (""" + DETECT_ANOMALIES_SQL.replace("WITH ", "", 0) + r"""),
verdict AS (
  SELECT line_id, arg_max(is_anomaly, (reviewed_at, review_id)) AS v FROM anomaly_reviews GROUP BY line_id
),
j AS (SELECT f.account_id, f.any_anomaly AS p, v.v AS t FROM flags f JOIN verdict v USING (line_id) WHERE v.v IS NOT NULL),
c AS (
  SELECT account_id, count(*) FILTER (WHERE p AND t) AS tp, count(*) FILTER (WHERE p AND NOT t) AS fp,
    count(*) FILTER (WHERE NOT p AND t) AS fn, count(*) FILTER (WHERE NOT p AND NOT t) AS tn FROM j GROUP BY ALL
),
sc AS (
  SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
            CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall FROM c
)
SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM sc"""

SERIES_CTE = LEDGER_CTE + r""",
sums AS (
  SELECT account_id, category, date_trunc('month', date)::DATE AS ds, sum(amount) AS s FROM ledger GROUP BY ALL
),
cal AS (
  SELECT account_id, unnest(generate_series(min(ds), max(ds), INTERVAL 1 MONTH))::DATE AS ds FROM sums GROUP BY account_id
),
cats AS (SELECT unnest(['Bills','Food','Grocery','Other','Shopping','Utility','cashback','trip']) AS category),
series AS (
  SELECT c.account_id, k.category, c.ds, coalesce(s.s, 0)::DOUBLE AS y
  FROM cal c CROSS JOIN cats k LEFT JOIN sums s ON s.account_id = c.account_id AND s.category = k.category AND s.ds = c.ds
)"""

CATEGORY_MONTH_SERIES_SQL = "WITH " + SERIES_CTE + "\nSELECT * FROM series"

MONTH_CATEGORY_PIVOT_SQL = "WITH " + SERIES_CTE + """
SELECT account_id, ds AS month,
  sum(y) FILTER (WHERE category = 'Bills') AS Bills, sum(y) FILTER (WHERE category = 'Food') AS Food,
  sum(y) FILTER (WHERE category = 'Grocery') AS Grocery, sum(y) FILTER (WHERE category = 'Other') AS Other,
  sum(y) FILTER (WHERE category = 'Shopping') AS Shopping, sum(y) FILTER (WHERE category = 'Utility') AS Utility,
  sum(y) FILTER (WHERE category = 'cashback') AS cashback, sum(y) FILTER (WHERE category = 'trip') AS trip
FROM series GROUP BY ALL"""

EXPENSE_CTE = LEDGER_CTE + r""",
exp AS (
  SELECT account_id, date_trunc('month', date)::DATE AS ds, sum(amount)::DOUBLE AS y FROM ledger WHERE amount < 0 GROUP BY ALL
),
ecal AS (
  SELECT account_id, unnest(generate_series(min(ds), max(ds), INTERVAL 1 MONTH))::DATE AS ds FROM exp GROUP BY account_id
),
expense AS (
  SELECT c.account_id, c.ds,
    last_value(e.y IGNORE NULLS) OVER (PARTITION BY c.account_id ORDER BY c.ds ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS y
  FROM ecal c LEFT JOIN exp e USING (account_id, ds)
)"""

MONTHLY_EXPENSE_SERIES_SQL = "WITH " + EXPENSE_CTE + "\nSELECT * FROM expense"

EXPENSE_SERIES_SMOOTHED_SQL = "WITH " + EXPENSE_CTE + r""",
cl AS (
  SELECT account_id, ds, y, least(greatest(y, -1000), -10) AS y_clean FROM expense WHERE ds <> DATE '2025-06-01'
),
md AS (
  SELECT *, CASE WHEN lag(y_clean) OVER w IS NOT NULL AND lead(y_clean) OVER w IS NOT NULL
                 THEN list_sort([lag(y_clean) OVER w, y_clean, lead(y_clean) OVER w])[2] END AS m
  FROM cl WINDOW w AS (PARTITION BY account_id ORDER BY ds)
),
bf AS (
  SELECT *, first_value(m IGNORE NULLS) OVER (PARTITION BY account_id ORDER BY ds ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS b
  FROM md
)
SELECT account_id, ds, y, y_clean,
  coalesce(b, last_value(b IGNORE NULLS) OVER (PARTITION BY account_id ORDER BY ds ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS y_smooth
FROM bf"""

SERIES_SMOOTHING_SQL = "WITH " + SERIES_CTE + """
SELECT *, (lag(y) OVER (PARTITION BY account_id, category ORDER BY ds) + y) / 2 AS y_smooth FROM series"""

HOLDOUT_SPLIT_SQL = "WITH " + SERIES_CTE + """
SELECT account_id, category, ds, row_number() OVER (PARTITION BY account_id, category ORDER BY ds DESC) <= 3 AS is_test
FROM series"""

EVENT_REGRESSOR_SQL = "WITH " + SERIES_CTE + r""",
hits AS (
  SELECT s.account_id, s.category, s.ds, list_sort(list_distinct(list(e.holiday) FILTER (WHERE e.holiday IS NOT NULL))) AS events
  FROM series s LEFT JOIN spend_events e
    ON s.ds BETWEEN (e.ds + to_months(e.lower_window))::DATE AND (e.ds + to_months(e.upper_window))::DATE
  GROUP BY ALL
)
SELECT account_id, category, ds, coalesce(events, []) AS events,
  CASE WHEN len(coalesce(events, [])) > 0 THEN 1.0 ELSE 0.0 END AS event FROM hits"""

LINEAR_TREND_FORECAST_SQL = "WITH " + SERIES_CTE + r""",
t AS (
  SELECT *, datediff('month', min(ds) OVER (PARTITION BY account_id, category), ds)::DOUBLE AS tm FROM series
),
fit AS (
  SELECT account_id, category, min(ds) AS t0, max(ds) AS last, count(*) AS n,
    regr_slope(y, tm) AS b, regr_intercept(y, tm) AS a, avg(y) AS ybar FROM t GROUP BY ALL
),
h AS (SELECT unnest([1, 2, 3]) AS h)
SELECT account_id, category, (last + to_months(h))::DATE AS ds,
  CASE WHEN n = 1 OR b IS NULL THEN ybar ELSE a + b * datediff('month', t0, (last + to_months(h))::DATE) END AS yhat
FROM fit, h"""

TREND_BACKTEST_ERROR_SQL = "WITH " + SERIES_CTE + r""",
t AS (
  SELECT *, datediff('month', min(ds) OVER (PARTITION BY account_id, category), ds)::DOUBLE AS tm,
    row_number() OVER (PARTITION BY account_id, category ORDER BY ds DESC) <= 3 AS is_test,
    count(*) OVER (PARTITION BY account_id, category) AS n
  FROM series
),
fit AS (
  SELECT account_id, category, count(*) AS k, regr_slope(y, tm) AS b, regr_intercept(y, tm) AS a, avg(y) AS ybar
  FROM t WHERE NOT is_test AND n >= 5 GROUP BY ALL
),
e AS (
  SELECT t.account_id, t.category,
    t.y - CASE WHEN f.k = 1 OR f.b IS NULL THEN f.ybar ELSE f.a + f.b * t.tm END AS err
  FROM t JOIN fit f USING (account_id, category) WHERE t.is_test
)
SELECT account_id, category, avg(abs(err)) AS mae, sqrt(avg(err * err)) AS rmse FROM e GROUP BY ALL"""

CLEAN_MERCHANT_SQL = r"""
SELECT line_id, merchant, """ + _MERCHANT_CLEAN.replace("{m}", "merchant") + r""" AS merchant_clean
FROM statement_lines"""

CATEGORIZE_MERCHANT_SQL = r"""
WITH m AS (
  SELECT DISTINCT """ + _MERCHANT_CLEAN.replace("{m}", "merchant") + r""" AS merchant_clean FROM statement_lines
)
SELECT merchant_clean,
  coalesce((SELECT r.category FROM category_rules r WHERE contains(m.merchant_clean, r.keyword)
            ORDER BY r.priority LIMIT 1), 'Other') AS category,
  (SELECT min(r.priority) FROM category_rules r WHERE contains(m.merchant_clean, r.keyword)) AS priority
FROM m WHERE merchant_clean IS NOT NULL"""

RUNNING_CATEGORY_SPEND_SQL = """
SELECT line_id, account_id, month, category, cumulative_category_spend, monthly_spend_category
FROM (""" + FEATURE_BUILD_SQL + ")"

ROLLING_CATEGORY_STATS_SQL = """
SELECT line_id, account_id, category, rolling_mean, rolling_std, z_score FROM (""" + FEATURE_BUILD_SQL + ")"

MONTHLY_TOTALS_SQL = "WITH " + LEDGER_CTE + r"""
SELECT line_id, account_id, date_trunc('month', date)::DATE AS month,
  sum(amount) OVER m AS net_total,
  sum(CASE WHEN amount < 0 THEN amount ELSE 0 END) OVER m AS expense_total,
  (count(*) FILTER (WHERE category = 'Other') OVER m)::DOUBLE / count(*) OVER m AS other_share,
  round_even(100.0 * (count(*) FILTER (WHERE category = 'Other') OVER m) / count(*) OVER m, 0) / 100 AS other_ratio
FROM ledger WINDOW m AS (PARTITION BY account_id, date_trunc('month', date))"""

BUDGET_UTILIZATION_SQL = "WITH " + LEDGER_CTE + r""",
g AS (
  SELECT account_id, date_trunc('month', date)::DATE AS month, category, sum(amount)::DECIMAL(18,2) AS spend
  FROM ledger GROUP BY ALL
)
SELECT g.*, coalesce(b.budget, 0)::DECIMAL(18,2) AS budget,
  round_even(100.0 * abs(CAST(g.spend * 100 AS BIGINT))
             / CASE WHEN coalesce(b.budget, 0) = 0 THEN 100 ELSE CAST(b.budget * 100 AS BIGINT) END, 0) / 100
    AS budget_utilization
FROM g LEFT JOIN category_budgets b USING (category)"""

DETECT_ANOMALIES_MAJORITY_SQL = f"""
SELECT line_id, account_id,
  coalesce(abs(z_score) > 3, false) AS spike_anomaly,
  coalesce(budget_utilization > 1, false) AS budget_anomaly,
  coalesce(other_share > 0.3, false) AS other_anomaly,
  (coalesce(abs(z_score) > 3, false)::INT + coalesce(budget_utilization > 1, false)::INT
    + coalesce(other_share > 0.3, false)::INT) >= 2 AS any_anomaly
FROM ({FEATURES_ARRIVAL_ORDER_SQL})"""

SPIKE_PRIOR_WINDOW_SQL = "WITH " + LEDGER_CTE + r""",
w AS (
  SELECT line_id, account_id, CAST(amount * 100 AS BIGINT) AS c,
    count(*) OVER p AS n, sum(CAST(amount * 100 AS BIGINT)) OVER p AS s,
    sum(CAST(amount * 100 AS BIGINT)::HUGEINT * CAST(amount * 100 AS BIGINT)) OVER p AS ss
  FROM ledger
  WINDOW p AS (PARTITION BY account_id, category ORDER BY date, line_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
),
st AS (
  SELECT *, CASE WHEN n > 0 THEN round_even(s / n, 0) END AS mean_c,
    CASE WHEN n = 1 THEN 0 WHEN n > 1 THEN round_even(sqrt(greatest((n * ss - s * s)::DOUBLE, 0) / (n * (n - 1))), 0) END AS std_c
  FROM w
)
SELECT line_id, account_id, mean_c / 100 AS prior_mean, std_c / 100 AS prior_std,
  round_even(100.0 * (c - mean_c) / CASE WHEN std_c = 0 THEN 100 ELSE std_c END, 0) / 100 AS z_score,
  coalesce(abs(round_even(100.0 * (c - mean_c) / CASE WHEN std_c = 0 THEN 100 ELSE std_c END, 0) / 100) > 3, false)
    AS spike_anomaly
FROM st"""

ANOMALOUS_TRANSACTIONS_SQL = """
SELECT line_id, account_id, date, merchant_clean, amount, category, budget_utilization, other_ratio,
  list_concat(CASE WHEN budget_utilization > 1 THEN ['budget_anomaly'] ELSE [] END,
              CASE WHEN other_share > 0.3 THEN ['other_anomaly'] ELSE [] END,
              CASE WHEN abs(z_score) > 3 THEN ['spike_anomaly'] ELSE [] END) AS reasons
FROM (""" + FEATURE_BUILD_SQL + """)
WHERE budget_utilization > 1 OR other_share > 0.3 OR abs(z_score) > 3"""

MERGE_KEY_COLLISIONS_SQL = "WITH " + LEDGER_CTE + r"""
SELECT l.account_id, l.date, l.merchant_clean, l.amount, count(*) AS rows, count(DISTINCT s.file_name) AS files,
  list_sort(list(l.line_id)) AS line_ids
FROM ledger l JOIN statement_lines s USING (line_id)
GROUP BY ALL HAVING count(*) >= 2"""

ANOMALY_MESSAGES_SQL = "WITH " + SCORED_CTE + r"""
SELECT account_id, date, merchant_clean, amount, 'spike' AS flag,
  'Spike anomaly detected in ' || category || ' on ' || strftime(date, '%Y-%m-%d') AS message FROM scored WHERE spike_anomaly
UNION ALL
SELECT account_id, date, merchant_clean, amount, 'budget',
  'Budget exceeded in ' || category || ' for ' || strftime(date, '%B %Y') FROM scored WHERE budget_anomaly
UNION ALL
SELECT account_id, date, merchant_clean, amount, 'other',
  'Other anomaly in ' || category || ' on ' || strftime(date, '%Y-%m-%d') FROM scored WHERE other_anomaly"""

ANOMALY_LOG_SQL = "WITH " + SCORED_CTE + r"""
SELECT account_id, date, merchant_clean, amount, category, spike_anomaly, budget_anomaly, other_anomaly
FROM scored WHERE any_anomaly AND source = 'new'"""

STATEMENT_ALERT_PAIRS_SQL = "WITH " + LEDGER_CTE + "," + MASTER_CTE + r""",
lines AS (
  SELECT account_id, date, amount, merchant_clean AS statement_merchant, min(line_id) AS line_id,
    count(*) AS statement_copies
  FROM ledger GROUP BY ALL
)
SELECT m.account_id, m.date, m.amount, m.merchant_clean AS alert_merchant, l.statement_merchant, m.uid, l.line_id,
  l.statement_copies
FROM master m JOIN lines l ON l.account_id = m.account_id AND l.date = m.date AND l.amount = m.amount
WHERE length(m.merchant_clean) > 0 AND starts_with(l.statement_merchant, m.merchant_clean || ' ')"""
