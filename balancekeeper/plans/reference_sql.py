"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant computes one job's result from the ledger tables registered as
views under their own names (``txn_log``, ``serving_balances``, ``accounts``,
``posting_schedule``). The test suite runs them in DuckDB and compares with the
Spark jobs. Times are read in UTC.
"""

# Log records once per position, and the subsets the jobs work on:
# well-formed (five fields, known type), valid (and money amount),
# counted (valid and not fraud) with the exact signed amount.
_RECORDS = """
WITH once AS (
  SELECT DISTINCT ON (part, seq) part, seq, log_time, transaction_type, customer_id, amount,
         is_fraud, transaction_time
  FROM txn_log
), formed AS (
  SELECT * FROM once
  WHERE transaction_type IN ('OPENING', 'WITHDRAW', 'DEPOSIT') AND customer_id IS NOT NULL
    AND amount IS NOT NULL AND is_fraud IS NOT NULL AND transaction_time IS NOT NULL
), valid AS (
  SELECT * FROM formed
  WHERE isfinite(amount) AND abs(amount) < 1e16
    AND CAST(TRY_CAST(amount AS DECIMAL(18,2)) AS DOUBLE) = amount
), counted AS (
  SELECT *, CASE WHEN transaction_type = 'WITHDRAW' THEN -CAST(amount AS DECIMAL(18,2))
                 ELSE CAST(amount AS DECIMAL(18,2)) END AS signed
  FROM valid WHERE NOT is_fraud
)
"""

ACCOUNT_BALANCES_SQL = _RECORDS + """
SELECT customer_id, CAST(SUM(signed) AS DOUBLE) AS amount FROM counted GROUP BY customer_id
"""

BALANCES_AS_OF_SQL = _RECORDS + """
SELECT customer_id, CAST(SUM(signed) AS DOUBLE) AS amount FROM counted
WHERE log_time < TIMESTAMPTZ '2026-02-15 00:00:00+00' GROUP BY customer_id
"""

NEGATIVE_BALANCES_SQL = _RECORDS + """
SELECT customer_id, CAST(SUM(signed) AS DOUBLE) AS amount FROM counted
GROUP BY customer_id HAVING SUM(signed) < 0
"""

TOP_BALANCES_SQL = _RECORDS + """
SELECT CAST(row_number() OVER (ORDER BY b DESC, customer_id) AS INTEGER) AS rank, customer_id,
       CAST(b AS DOUBLE) AS amount
FROM (SELECT customer_id, SUM(signed) AS b FROM counted GROUP BY customer_id)
ORDER BY b DESC, customer_id LIMIT 100
"""

LARGEST_WITHDRAWALS_SQL = _RECORDS + """
SELECT CAST(row_number() OVER (ORDER BY amount DESC, log_time, part, seq) AS INTEGER) AS rank,
       part, seq, customer_id, amount, log_time
FROM counted WHERE transaction_type = 'WITHDRAW'
ORDER BY amount DESC, log_time, part, seq LIMIT 100
"""

CUSTOMER_ACTIVITY_SQL = _RECORDS + """
SELECT customer_id, COUNT(*) AS n_records,
       COUNT(*) FILTER (WHERE transaction_type = 'OPENING') AS n_openings,
       COUNT(*) FILTER (WHERE transaction_type = 'DEPOSIT') AS n_deposits,
       COUNT(*) FILTER (WHERE transaction_type = 'WITHDRAW') AS n_withdrawals,
       MIN(log_time) AS first_log_time, MAX(log_time) AS last_log_time
FROM counted GROUP BY customer_id
"""

OPENING_ANOMALIES_SQL = _RECORDS + """
SELECT customer_id, COUNT(*) FILTER (WHERE transaction_type = 'OPENING') AS n_openings,
       COUNT(*) AS n_records
FROM counted GROUP BY customer_id
HAVING COUNT(*) FILTER (WHERE transaction_type = 'OPENING') <> 1
"""

DORMANT_CUSTOMERS_SQL = _RECORDS + """
SELECT customer_id, MAX(log_time) AS last_log_time, CAST(SUM(signed) AS DOUBLE) AS amount
FROM counted GROUP BY customer_id
HAVING MAX(log_time) < TIMESTAMPTZ '2026-03-01 00:00:00+00' AND SUM(signed) <> 0
"""

MONTHLY_STATEMENTS_SQL = _RECORDS + """
, m AS (
  SELECT customer_id, CAST(date_trunc('month', timezone('UTC', log_time)) AS DATE) AS month,
         COALESCE(SUM(CAST(amount AS DECIMAL(18,2))) FILTER (WHERE transaction_type = 'OPENING'), 0) AS openings,
         COALESCE(SUM(CAST(amount AS DECIMAL(18,2))) FILTER (WHERE transaction_type = 'DEPOSIT'), 0) AS deposits,
         COALESCE(SUM(CAST(amount AS DECIMAL(18,2))) FILTER (WHERE transaction_type = 'WITHDRAW'), 0) AS withdrawals,
         SUM(signed) AS net, COUNT(*) AS n_records
  FROM counted GROUP BY 1, 2
)
SELECT customer_id, month,
       CAST(COALESCE(SUM(net) OVER (PARTITION BY customer_id ORDER BY month
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS DOUBLE) AS opening_balance,
       CAST(openings AS DOUBLE) AS openings, CAST(deposits AS DOUBLE) AS deposits,
       CAST(withdrawals AS DOUBLE) AS withdrawals,
       CAST(SUM(net) OVER (PARTITION BY customer_id ORDER BY month
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS closing_balance,
       n_records
FROM m
"""

# The statement lines without their JSON text, whose key order and spacing are free.
STATEMENT_LINES_SQL = _RECORDS + """
SELECT customer_id, CAST(date_trunc('month', timezone('UTC', log_time)) AS DATE) AS month,
       row_number() OVER (PARTITION BY customer_id, date_trunc('month', timezone('UTC', log_time))
                          ORDER BY log_time, part, seq) AS line_no,
       CAST(SUM(signed) OVER (PARTITION BY customer_id ORDER BY log_time, part, seq
                              ROWS UNBOUNDED PRECEDING) AS DOUBLE) AS balance
FROM counted
"""

MONTH_END_RESTATEMENT_SQL = _RECORDS + """
, timed AS (
  SELECT part, seq, CASE WHEN transaction_time >= TIMESTAMPTZ '1970-01-01 00:00:00+00' THEN transaction_time END AS t
  FROM once
), events AS (
  SELECT part, seq, COALESCE(last_value(t IGNORE NULLS) OVER (PARTITION BY part ORDER BY seq ROWS UNBOUNDED PRECEDING),
                             TIMESTAMPTZ '2026-04-01 00:00:00+00') AS event_time
  FROM timed
), dated AS (
  SELECT customer_id, signed, CAST(date_trunc('month', timezone('UTC', log_time)) AS DATE) AS booked_in,
         CAST(date_trunc('month', timezone('UTC', event_time)) AS DATE) AS happened_in
  FROM counted JOIN events USING (part, seq)
), ends AS (
  SELECT customer_id, month, COALESCE(SUM(signed) FILTER (WHERE booked_in <= month), 0) AS booked,
         COALESCE(SUM(signed) FILTER (WHERE happened_in <= month), 0) AS restated
  FROM dated, (SELECT DISTINCT booked_in AS month FROM dated) GROUP BY 1, 2
)
SELECT customer_id, month, CAST(booked AS DOUBLE) AS booked, CAST(restated AS DOUBLE) AS restated
FROM ends WHERE booked <> restated
"""

DAILY_CLOSING_BALANCES_SQL = _RECORDS + """
SELECT customer_id, day,
       CAST(SUM(net) OVER (PARTITION BY customer_id ORDER BY day
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS amount
FROM (SELECT customer_id, CAST(timezone('UTC', log_time) AS DATE) AS day, SUM(signed) AS net
      FROM counted GROUP BY 1, 2)
"""

LEDGER_TOTAL_DAILY_SQL = _RECORDS + """
, d AS (SELECT CAST(timezone('UTC', log_time) AS DATE) AS day, customer_id, signed FROM counted),
days AS (SELECT CAST(unnest(generate_series(MIN(day), MAX(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d),
net AS (SELECT day, SUM(signed) AS net FROM d GROUP BY day),
firsts AS (SELECT day, COUNT(*) AS n FROM (SELECT customer_id, MIN(day) AS day FROM d GROUP BY 1) GROUP BY day)
SELECT days.day,
       CAST(COALESCE(SUM(net.net) OVER (ORDER BY days.day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0)
            AS DOUBLE) AS total,
       CAST(SUM(COALESCE(firsts.n, 0)) OVER (ORDER BY days.day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS BIGINT) AS customers
FROM days LEFT JOIN net USING (day) LEFT JOIN firsts USING (day)
"""

RUNNING_BALANCES_SQL = _RECORDS + """
SELECT part, seq, customer_id, log_time, CAST(signed AS DOUBLE) AS signed_amount,
       CAST(SUM(signed) OVER (PARTITION BY customer_id ORDER BY log_time, part, seq
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS balance
FROM counted
"""

OVERDRAFT_EPISODES_SQL = _RECORDS + """
, r AS (
  SELECT customer_id, part, seq, log_time, signed,
         SUM(signed) OVER (PARTITION BY customer_id ORDER BY log_time, part, seq
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS bal
  FROM counted
), f AS (
  SELECT *, bal < 0 AND bal - signed >= 0 AS is_start, bal >= 0 AND bal - signed < 0 AS is_end FROM r
), n AS (
  SELECT *, SUM(CAST(is_start AS INTEGER)) OVER (PARTITION BY customer_id ORDER BY log_time, part, seq
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ep
  FROM f
)
SELECT customer_id,
       arg_min(part, (log_time, part, seq)) FILTER (WHERE is_start) AS start_part,
       arg_min(seq, (log_time, part, seq)) FILTER (WHERE is_start) AS start_seq,
       MIN(log_time) FILTER (WHERE is_start) AS start_time,
       MIN(log_time) FILTER (WHERE is_end) AS end_time,
       CAST(MIN(bal) FILTER (WHERE bal < 0) AS DOUBLE) AS min_balance
FROM n WHERE ep > 0 AND (bal < 0 OR is_end)
GROUP BY customer_id, ep
"""

ORDERED_DOUBLE_FOLD_SQL = _RECORDS + """
SELECT customer_id,
       list_reduce(list_prepend(0.0::DOUBLE,
           list(CASE WHEN transaction_type = 'WITHDRAW' THEN -amount ELSE amount END
                ORDER BY log_time, part, seq)), lambda a, b: a + b) AS amount
FROM formed WHERE NOT is_fraud GROUP BY customer_id
"""

FRAUD_SHARE_BY_CUSTOMER_SQL = _RECORDS + """
SELECT customer_id, COUNT(*) AS n_valid, COUNT(*) FILTER (WHERE is_fraud) AS n_fraud,
       CAST(COALESCE(SUM(CAST(amount AS DECIMAL(18,2))) FILTER (WHERE is_fraud), 0) AS DOUBLE) AS fraud_amount
FROM valid GROUP BY customer_id
"""

FRAUD_ONLY_CUSTOMERS_SQL = _RECORDS + """
SELECT customer_id, COUNT(*) AS n_fraud, CAST(SUM(CAST(amount AS DECIMAL(18,2))) AS DOUBLE) AS fraud_amount
FROM valid GROUP BY customer_id HAVING bool_and(is_fraud)
"""

FRAUD_SUMMARY_DAILY_SQL = _RECORDS + """
SELECT CAST(timezone('UTC', log_time) AS DATE) AS day, transaction_type, COUNT(*) AS n_valid,
       COUNT(*) FILTER (WHERE is_fraud) AS n_fraud,
       CAST(COALESCE(SUM(CAST(amount AS DECIMAL(18,2))) FILTER (WHERE is_fraud), 0) AS DOUBLE) AS fraud_amount,
       COUNT(*) FILTER (WHERE is_fraud) / COUNT(*) AS fraud_share
FROM valid GROUP BY 1, 2
"""

REFUSED_AMOUNTS_SQL = _RECORDS + """
SELECT part, seq, customer_id, amount,
       CASE WHEN NOT isfinite(amount) THEN 'not_finite' WHEN abs(amount) >= 1e16 THEN 'too_large'
            ELSE 'sub_cent' END AS reason
FROM formed
WHERE NOT (isfinite(amount) AND abs(amount) < 1e16
           AND CAST(TRY_CAST(amount AS DECIMAL(18,2)) AS DOUBLE) = amount)
"""

HEAVY_HITTER_CUSTOMERS_SQL = _RECORDS + """
SELECT customer_id, CAST(COUNT(*) AS DOUBLE) AS records FROM formed GROUP BY customer_id
HAVING COUNT(*) >= 0.01 * (SELECT COUNT(*) FROM formed)
"""

SPLIT_FRAUD_AND_CLEAN_SQL = _RECORDS + """
SELECT part, seq, CASE WHEN is_fraud THEN 0 ELSE 1 END AS branch FROM formed
"""

QUARANTINE_INVALID_TRANSACTIONS_SQL = _RECORDS + """
SELECT part, seq,
       CASE WHEN transaction_type IS NULL OR customer_id IS NULL OR amount IS NULL OR is_fraud IS NULL
                 OR transaction_time IS NULL THEN 'null_field' ELSE 'bad_type' END AS reason
FROM once
WHERE transaction_type IS NULL OR customer_id IS NULL OR amount IS NULL OR is_fraud IS NULL
   OR transaction_time IS NULL OR transaction_type NOT IN ('OPENING', 'WITHDRAW', 'DEPOSIT')
"""

REDELIVERED_RECORDS_SQL = """
SELECT part, seq, COUNT(*) AS copies FROM txn_log GROUP BY part, seq HAVING COUNT(*) > 1
"""

REPEATED_PAYLOADS_SQL = _RECORDS + """
SELECT customer_id, transaction_type, amount, is_fraud, transaction_time, COUNT(*) AS n_records
FROM once GROUP BY ALL HAVING COUNT(*) >= 2
"""

LATE_ARRIVALS_SQL = _RECORDS + """
SELECT CAST(timezone('UTC', log_time) AS DATE) AS day, COUNT(*) AS n_records,
       COUNT(*) FILTER (WHERE late) AS n_late,
       MAX(epoch_ms(log_time) - epoch_ms(transaction_time)) FILTER (WHERE late) AS max_lag_ms
FROM (SELECT *, transaction_time >= TIMESTAMPTZ '1970-01-01 00:00:00+00'
                AND transaction_time < log_time - INTERVAL 24 HOURS AS late FROM once)
GROUP BY 1
"""

OUT_OF_ORDER_ROWS_SQL = _RECORDS + """
SELECT part, COUNT(*) AS n_records, COUNT(*) FILTER (WHERE t < prior) AS n_out_of_order
FROM (SELECT part, t, MAX(t) OVER (PARTITION BY part ORDER BY seq
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
      FROM (SELECT part, seq, CASE WHEN transaction_time >= TIMESTAMPTZ '1970-01-01 00:00:00+00'
                                   THEN transaction_time END AS t FROM once))
GROUP BY part
"""

OFFSET_GAPS_SQL = """
SELECT part, seq + 1 AS first_missing, nxt - 1 AS last_missing, nxt - seq - 1 AS n_missing
FROM (SELECT part, seq, lead(seq) OVER (PARTITION BY part ORDER BY seq) AS nxt
      FROM (SELECT DISTINCT part, seq FROM txn_log))
WHERE nxt > seq + 1
"""

REPAIR_EVENT_TIME_SQL = _RECORDS + """
SELECT part, seq, transaction_time,
       COALESCE(t, last_value(t IGNORE NULLS) OVER (PARTITION BY part ORDER BY seq
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                TIMESTAMPTZ '2026-04-01 00:00:00+00') AS event_time
FROM (SELECT part, seq, transaction_time,
             CASE WHEN transaction_time >= TIMESTAMPTZ '1970-01-01 00:00:00+00' THEN transaction_time END AS t
      FROM once)
"""

MERGED_ACCOUNT_IDS_SQL = """
SELECT customer_id, COUNT(*) AS n_rows, COUNT(DISTINCT opened_at) AS n_opened
FROM accounts GROUP BY customer_id HAVING COUNT(*) >= 2
"""

RECONCILE_TABLE_WITH_LOG_SQL = _RECORDS + """
, b AS (SELECT customer_id, CAST(SUM(signed) AS DOUBLE) AS log_amount FROM counted GROUP BY customer_id)
SELECT customer_id, t.amount AS table_amount, b.log_amount,
       CASE WHEN t.amount IS NULL THEN 'missing_in_table' WHEN b.log_amount IS NULL THEN 'missing_in_log'
            ELSE 'different' END AS status
FROM serving_balances t FULL OUTER JOIN b USING (customer_id)
WHERE t.amount IS NULL OR b.log_amount IS NULL OR t.amount <> b.log_amount
"""

APPLY_TRANSACTIONS_TO_TABLE_SQL = _RECORDS + """
, b AS (SELECT customer_id, SUM(signed) AS net FROM counted GROUP BY customer_id)
SELECT customer_id,
       CASE WHEN b.net IS NULL THEN t.amount WHEN t.amount IS NULL THEN CAST(b.net AS DOUBLE)
            ELSE CAST(CAST(t.amount AS DECIMAL(38,18)) + b.net AS DOUBLE) END AS amount
FROM serving_balances t FULL OUTER JOIN b USING (customer_id)
"""

ACCOUNTS_TO_POSTINGS_SQL = """
SELECT a.customer_id, s.step, s.transaction_type, s.amount, s.is_fraud,
       a.opened_at + to_milliseconds(s.step) AS transaction_time
FROM accounts a CROSS JOIN posting_schedule s
"""

END_TO_END_LEDGER_SQL = """
WITH per_account AS (
  SELECT SUM(CASE WHEN transaction_type = 'WITHDRAW' THEN -CAST(amount AS DECIMAL(18,2))
                  ELSE CAST(amount AS DECIMAL(18,2)) END) AS net
  FROM posting_schedule WHERE NOT is_fraud
), b AS (
  SELECT customer_id, CAST(COUNT(*) * (SELECT net FROM per_account) AS DOUBLE) AS amount
  FROM accounts GROUP BY customer_id
)
SELECT customer_id, COALESCE(b.amount, t.amount) AS amount
FROM serving_balances t FULL OUTER JOIN b USING (customer_id)
"""

LOG_TO_SERVING_TABLE_SQL = _RECORDS + """
, b AS (SELECT customer_id, CAST(SUM(signed) AS DOUBLE) AS amount FROM counted GROUP BY customer_id)
SELECT customer_id, COALESCE(b.amount, t.amount) AS amount
FROM serving_balances t FULL OUTER JOIN b USING (customer_id)
"""

OVERDRAFT_ALERTS_SQL = _RECORDS + """
SELECT part, seq, customer_id, CAST(bal AS DOUBLE) AS balance
FROM (SELECT part, seq, customer_id, signed,
             SUM(signed) OVER (PARTITION BY customer_id ORDER BY log_time, part, seq
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS bal
      FROM counted)
WHERE bal < 0 AND bal - signed >= 0
"""

HOURLY_LEDGER_FLOWS_SQL = _RECORDS + """
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', log_time))) AS hour_start,
       COUNT(*) AS n_valid, COUNT(*) FILTER (WHERE is_fraud) AS n_fraud,
       CAST(COALESCE(SUM(CAST(amount AS DECIMAL(18,2))) FILTER (
            WHERE NOT is_fraud AND transaction_type IN ('OPENING', 'DEPOSIT')), 0) AS DOUBLE) AS inflow,
       CAST(COALESCE(SUM(CAST(amount AS DECIMAL(18,2))) FILTER (
            WHERE NOT is_fraud AND transaction_type = 'WITHDRAW'), 0) AS DOUBLE) AS outflow,
       CAST(COALESCE(SUM(CAST(amount AS DECIMAL(18,2))) FILTER (
            WHERE NOT is_fraud AND transaction_type IN ('OPENING', 'DEPOSIT')), 0)
            - COALESCE(SUM(CAST(amount AS DECIMAL(18,2))) FILTER (
            WHERE NOT is_fraud AND transaction_type = 'WITHDRAW'), 0) AS DOUBLE) AS net
FROM valid GROUP BY 1
"""

FRAUD_FEATURE_TABLE_SQL = _RECORDS + """
SELECT part, seq, count(*) OVER hour AS n_hour,
       CAST(COALESCE(SUM(CAST(amount AS DECIMAL(18,2))) FILTER (WHERE transaction_type = 'WITHDRAW') OVER day, 0) AS DOUBLE)
         AS withdrawn_day,
       count(*) FILTER (WHERE is_fraud) OVER past AS n_fraud,
       CAST(floor((epoch_us(log_time) - max(epoch_us(log_time)) OVER past) / 1000) AS BIGINT) AS ms_since_last,
       CAST(COALESCE(SUM(CASE WHEN transaction_type = 'WITHDRAW' THEN -CAST(amount AS DECIMAL(18,2))
                              ELSE CAST(amount AS DECIMAL(18,2)) END) FILTER (WHERE NOT is_fraud) OVER past, 0) AS DOUBLE)
         AS balance,
       is_fraud
FROM valid
WINDOW hour AS (PARTITION BY customer_id ORDER BY epoch_us(log_time) RANGE BETWEEN 3600000000 PRECEDING AND 1 PRECEDING),
       day AS (PARTITION BY customer_id ORDER BY epoch_us(log_time) RANGE BETWEEN 86400000000 PRECEDING AND 1 PRECEDING),
       past AS (PARTITION BY customer_id ORDER BY epoch_us(log_time) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

# Job name -> the SQL that states its result.
BY_QUERY = {
    "fraud_feature_table": FRAUD_FEATURE_TABLE_SQL,
    "month_end_restatement": MONTH_END_RESTATEMENT_SQL,
    "backfill_balances": ACCOUNT_BALANCES_SQL,
    "balance_as_of": BALANCES_AS_OF_SQL,
    "negative_balances": NEGATIVE_BALANCES_SQL,
    "top_balances": TOP_BALANCES_SQL,
    "largest_withdrawals": LARGEST_WITHDRAWALS_SQL,
    "customer_activity": CUSTOMER_ACTIVITY_SQL,
    "opening_anomalies": OPENING_ANOMALIES_SQL,
    "dormant_customers": DORMANT_CUSTOMERS_SQL,
    "monthly_statements": MONTHLY_STATEMENTS_SQL,
    "daily_closing_balances": DAILY_CLOSING_BALANCES_SQL,
    "ledger_total_daily": LEDGER_TOTAL_DAILY_SQL,
    "running_balances": RUNNING_BALANCES_SQL,
    "overdraft_episodes": OVERDRAFT_EPISODES_SQL,
    "ordered_double_fold": ORDERED_DOUBLE_FOLD_SQL,
    "fraud_share_by_customer": FRAUD_SHARE_BY_CUSTOMER_SQL,
    "fraud_only_customers": FRAUD_ONLY_CUSTOMERS_SQL,
    "fraud_summary_daily": FRAUD_SUMMARY_DAILY_SQL,
    "refused_amounts": REFUSED_AMOUNTS_SQL,
    "heavy_hitter_customers": HEAVY_HITTER_CUSTOMERS_SQL,
    "split_fraud_and_clean": SPLIT_FRAUD_AND_CLEAN_SQL,
    "quarantine_invalid_transactions": QUARANTINE_INVALID_TRANSACTIONS_SQL,
    "redelivered_records": REDELIVERED_RECORDS_SQL,
    "repeated_payloads": REPEATED_PAYLOADS_SQL,
    "late_arrivals": LATE_ARRIVALS_SQL,
    "out_of_order_rows": OUT_OF_ORDER_ROWS_SQL,
    "offset_gaps": OFFSET_GAPS_SQL,
    "repair_event_time": REPAIR_EVENT_TIME_SQL,
    "merged_account_ids": MERGED_ACCOUNT_IDS_SQL,
    "apply_transactions_to_table": APPLY_TRANSACTIONS_TO_TABLE_SQL,
}
