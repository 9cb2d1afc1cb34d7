"""Reference SQL (DuckDB dialect) stating what several jobs return.

The statements run over the raw tables registered as views under their own
names.  Tests compare each job's result with its statement; the statements
share the parsing and bar-building steps below as common table expressions.
"""

from __future__ import annotations

_NUM = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"


def _num(col: str) -> str:
    t = f"trim({col})"
    return (f"CASE WHEN regexp_full_match({t}, '{_NUM}') AND isfinite(try_cast({t} AS DOUBLE)) "
            f"THEN try_cast({t} AS DOUBLE) END")


def _time_text(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN try_strptime(replace({col}, 'T', ' '), '%Y-%m-%d %H:%M:%S') END")


# Typed kline records with a per-record bad flag and a per-file verdict.
KLINE_ROWS_CTE = f"""
kline_typed AS (
  SELECT file_path, rec_no,
         regexp_replace(regexp_extract(file_path, '([^/]*)$', 1), '\\.json$', '') AS symbol,
         coalesce(epoch_ms(open_time), epoch_ms(alt_time_ms)) AS ts,
         {_num('open')} AS open, {_num('high')} AS high, {_num('low')} AS low,
         {_num('close')} AS close, {_num('volume')} AS volume,
         {_num('quote_volume')} AS quote_volume, {_num('taker_buy_base_volume')} AS taker_buy_volume
  FROM kline_records
),
kline_rows AS (
  SELECT *, (ts IS NULL OR open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL) AS bad
  FROM kline_typed
),
kline_valid AS (
  SELECT * FROM kline_rows
  WHERE file_path NOT IN (SELECT file_path FROM kline_rows WHERE bad)
)"""

# Typed candle CSV lines with a bad flag.
CSV_ROWS_CTE = f"""
csv_typed AS (
  SELECT file_path, line_no,
         regexp_replace(regexp_extract(file_path, '([^/]*)$', 1), '\\.csv$', '') AS symbol,
         {_time_text('coalesce(timestamps_text, timestamp_text, date_text)')} AS ts,
         {_num('open')} AS open, {_num('high')} AS high, {_num('low')} AS low,
         {_num('close')} AS close, {_num('volume')} AS volume, {_num('amount')} AS amount
  FROM candle_files
),
csv_rows AS (
  SELECT *, (ts IS NULL OR open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL) AS bad
  FROM csv_typed
)"""

# One bar per (symbol, ts) from valid kline files, the greatest (file_path, rec_no) wins.
CANDLE_BARS_CTE = KLINE_ROWS_CTE + """,
candle_bars AS (
  SELECT symbol, ts, open, high, low, close, volume,
         coalesce(quote_volume, volume * (open + high + low + close) / 4) AS amount, taker_buy_volume
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, ts ORDER BY file_path DESC, rec_no DESC) AS k
        FROM kline_valid)
  WHERE k = 1
)"""


def _numbered(source: str) -> str:
    return f""",
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts) - 1 AS rn,
         count(*) OVER (PARTITION BY symbol) AS n
  FROM {source}
)"""


CANDLE_BARS_SQL = "WITH " + CANDLE_BARS_CTE + "\nSELECT symbol, ts, open, high, low, close, volume, amount, taker_buy_volume FROM candle_bars"

SCAN_CANDLE_TREE_SQL = "WITH " + KLINE_ROWS_CTE + "," + CSV_ROWS_CTE + """
SELECT file_path, format, regexp_replace(regexp_extract(file_path, '([^/]*)$', 1), '\\.(json|csv)$', '') AS symbol,
       count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE bad)::BIGINT AS bad_rows,
       count(*) FILTER (WHERE bad) = 0 AS valid, min(ts) AS min_ts, max(ts) AS max_ts
FROM (SELECT file_path, 'json' AS format, ts, bad FROM kline_rows
      UNION ALL SELECT file_path, 'csv', ts, bad FROM csv_rows)
GROUP BY file_path, format"""

READ_CANDLE_CSV_SQL = "WITH " + CSV_ROWS_CTE + """
SELECT file_path, line_no, symbol, ts, open, high, low, close, volume, amount FROM csv_rows"""

DEDUP_CANDLES_SQL = "WITH " + KLINE_ROWS_CTE + "," + CSV_ROWS_CTE + """,
merged AS (
  SELECT symbol, ts, 0 AS fmt, file_path AS source_path, rec_no AS source_row,
         open, high, low, close, volume, quote_volume AS amount FROM kline_valid
  UNION ALL
  SELECT symbol, ts, 1, file_path, line_no, open, high, low, close, volume, amount
  FROM csv_rows WHERE file_path NOT IN (SELECT file_path FROM csv_rows WHERE bad)
)
SELECT symbol, ts, open, high, low, close, volume, amount, source_path, source_row, copies::BIGINT AS copies
FROM (SELECT *, row_number() OVER (PARTITION BY symbol, ts ORDER BY fmt DESC, source_path DESC, source_row DESC) AS k,
             count(*) OVER (PARTITION BY symbol, ts) AS copies FROM merged)
WHERE k = 1"""

RESAMPLE_OHLCV_SQL = "WITH " + CANDLE_BARS_CTE + """
SELECT symbol, epoch_ms((epoch_ms(ts) // 3600000) * 3600000) AS ts,
       arg_min(open, ts) AS open, max(high) AS high, min(low) AS low, arg_max(close, ts) AS close,
       sum(volume) AS volume, sum(amount) AS amount, sum(taker_buy_volume) AS taker_buy_volume,
       count(*)::BIGINT AS n_bars
FROM candle_bars GROUP BY 1, 2"""

# Exponential averages by plain recursion over row numbers, independent of the blocked scan.
EMA_SQL = "WITH RECURSIVE " + CANDLE_BARS_CTE + _numbered("candle_bars") + """,
rec AS (
  SELECT symbol, rn, ts, close AS e14, close AS e50, close AS e200 FROM numbered WHERE rn = 0
  UNION ALL
  SELECT b.symbol, b.rn, b.ts,
         (2.0/15) * b.close + (1 - 2.0/15) * r.e14,
         (2.0/51) * b.close + (1 - 2.0/51) * r.e50,
         (2.0/201) * b.close + (1 - 2.0/201) * r.e200
  FROM rec r JOIN numbered b ON b.symbol = r.symbol AND b.rn = r.rn + 1
)
SELECT symbol, ts, e14 AS ema_14, e50 AS ema_50, e200 AS ema_200 FROM rec"""

# True range and its exponential average per numbered bar, by plain recursion.
ATR_BARS_CTE = CANDLE_BARS_CTE + _numbered("candle_bars") + """,
tr AS (
  SELECT symbol, rn, n, ts, high, low, close,
         CASE WHEN rn > 0 THEN greatest(high - low, abs(high - lag(close) OVER w), abs(low - lag(close) OVER w)) END AS tr
  FROM numbered WINDOW w AS (PARTITION BY symbol ORDER BY rn)
),
rec AS (
  SELECT symbol, rn, tr AS atr FROM tr WHERE rn = 1
  UNION ALL
  SELECT b.symbol, b.rn, (2.0/15) * b.tr + (1 - 2.0/15) * r.atr
  FROM rec r JOIN tr b ON b.symbol = r.symbol AND b.rn = r.rn + 1
),
atr_bars AS (
  SELECT t.*, r.atr, r.atr / (abs(t.close) + 1e-8) * 100 AS atr_pct
  FROM tr t LEFT JOIN rec r ON r.symbol = t.symbol AND r.rn = t.rn
)"""

ATR_SQL = "WITH RECURSIVE " + CANDLE_BARS_CTE + _numbered("candle_bars") + """,
tr AS (
  SELECT symbol, rn, ts, close,
         CASE WHEN rn > 0 THEN greatest(high - low, abs(high - lag(close) OVER w), abs(low - lag(close) OVER w)) END AS tr
  FROM numbered WINDOW w AS (PARTITION BY symbol ORDER BY rn)
),
rec AS (
  SELECT symbol, rn, ts, close, tr, tr AS atr FROM tr WHERE rn = 1
  UNION ALL
  SELECT b.symbol, b.rn, b.ts, b.close, b.tr, (2.0/15) * b.tr + (1 - 2.0/15) * r.atr
  FROM rec r JOIN tr b ON b.symbol = r.symbol AND b.rn = r.rn + 1
)
SELECT t.symbol, t.ts, t.tr AS true_range, r.atr, r.atr / (abs(t.close) + 1e-8) * 100 AS atr_pct
FROM tr t LEFT JOIN rec r ON r.symbol = t.symbol AND r.rn = t.rn"""

FLAG_PRICE_JUMPS_SQL = "WITH " + CANDLE_BARS_CTE + """
SELECT symbol, ts, prev_close,
       CASE WHEN prev_close IS NULL THEN false WHEN prev_close = 0 THEN open <> 0
            ELSE abs(open / prev_close - 1) > 0.10 END AS jump
FROM (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY ts) AS prev_close FROM candle_bars)"""

LABEL_REVERSALS_SQL = "WITH " + CANDLE_BARS_CTE + _numbered("candle_bars") + """,
w AS (
  SELECT *, max(high) OVER (PARTITION BY symbol ORDER BY rn ROWS BETWEEN 12 PRECEDING AND 12 FOLLOWING) AS around,
         min(close) OVER (PARTITION BY symbol ORDER BY rn ROWS BETWEEN 1 FOLLOWING AND 12 FOLLOWING) AS flow,
         max(high) OVER (PARTITION BY symbol ORDER BY rn ROWS BETWEEN 1 FOLLOWING AND 12 FOLLOWING) AS fhigh
  FROM numbered
),
p AS (
  SELECT *, (rn >= 12 AND rn <= n - 13 AND high = around) AS is_peak,
         CASE WHEN high <> 0 THEN (high - flow) / high * 100 END AS d,
         CASE WHEN high <> 0 THEN (fhigh - high) / high * 100 END AS u
  FROM w
)
SELECT symbol, ts, (CASE WHEN is_peak AND d >= 3.0 AND u <= 0.8 THEN 1 ELSE 0 END)::BIGINT AS label,
       CASE WHEN is_peak THEN coalesce(d, 0) ELSE 0 END AS future_max_drop_pct
FROM p"""

HOURLY_REVERSAL_COUNTS_SQL = "WITH " + CANDLE_BARS_CTE + """,
hourly AS (
  SELECT symbol, epoch_ms((epoch_ms(ts) // 3600000) * 3600000) AS ts, max(high) AS high, arg_max(close, ts) AS close
  FROM candle_bars GROUP BY 1, 2
)""" + _numbered("hourly") + """,
w AS (
  SELECT *, max(high) OVER (PARTITION BY symbol ORDER BY rn ROWS BETWEEN 12 PRECEDING AND 12 FOLLOWING) AS around,
         min(close) OVER (PARTITION BY symbol ORDER BY rn ROWS BETWEEN 1 FOLLOWING AND 12 FOLLOWING) AS flow,
         max(high) OVER (PARTITION BY symbol ORDER BY rn ROWS BETWEEN 1 FOLLOWING AND 12 FOLLOWING) AS fhigh
  FROM numbered
),
p AS (
  SELECT *, (rn >= 12 AND rn <= n - 13 AND high = around) AS is_peak,
         CASE WHEN high <> 0 THEN (high - flow) / high * 100 END AS d,
         CASE WHEN high <> 0 THEN (fhigh - high) / high * 100 END AS u
  FROM w
)
SELECT symbol, count(*)::BIGINT AS bars, count(*) FILTER (WHERE is_peak)::BIGINT AS peaks,
       count(*) FILTER (WHERE is_peak AND d >= 3.0 AND u <= 0.8)::BIGINT AS signals,
       coalesce(max(CASE WHEN is_peak THEN coalesce(d, 0) END), 0) AS max_drop_pct
FROM p GROUP BY symbol"""

SPLIT_CHRONOLOGICAL_SQL = "WITH " + CANDLE_BARS_CTE + _numbered("candle_bars") + """
SELECT symbol, ts, rn,
       CASE WHEN rn < floor(n * 0.7::DOUBLE) THEN 'train' WHEN rn < floor(n * (0.7::DOUBLE + 0.15::DOUBLE)) THEN 'val' ELSE 'test' END AS split
FROM numbered"""

_PROFILE_COLUMNS = ("open", "high", "low", "close", "volume", "amount", "taker_buy_volume")

PROFILE_CANDLES_SQL = "WITH " + CANDLE_BARS_CTE + """,
cells AS (
""" + "\n  UNION ALL ".join(f"SELECT symbol, ts, '{c}' AS column_name, {c} AS v FROM candle_bars"
                            for c in _PROFILE_COLUMNS) + """
)
SELECT symbol, column_name, count(v)::BIGINT AS n, count(*) FILTER (WHERE v IS NULL)::BIGINT AS missing,
       avg(v) AS mean, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM cells GROUP BY symbol, column_name"""

VALIDATE_SERIES_SQL = "WITH " + CSV_ROWS_CTE + """
SELECT file_path, count(*)::BIGINT AS n_bars,
       sum((open IS NULL)::INT + (high IS NULL)::INT + (low IS NULL)::INT + (close IS NULL)::INT
           + (volume IS NULL)::INT)::BIGINT AS null_cells,
       count(*) FILTER (WHERE ts IS NULL)::BIGINT AS null_times,
       sum((open IS NULL)::INT + (high IS NULL)::INT + (low IS NULL)::INT + (close IS NULL)::INT
           + (volume IS NULL)::INT) = 0 AND count(*) FILTER (WHERE ts IS NULL) = 0 AND count(*) >= 400 AS can_score,
       sum((open IS NULL)::INT + (high IS NULL)::INT + (low IS NULL)::INT + (close IS NULL)::INT
           + (volume IS NULL)::INT) = 0 AND count(*) FILTER (WHERE ts IS NULL) = 0 AND count(*) >= 30 AS can_forecast
FROM csv_rows GROUP BY file_path"""

CALENDAR_FEATURES_SQL = "WITH " + CANDLE_BARS_CTE + """
SELECT symbol, ts, minute(ts)::INT AS minute, hour(ts)::INT AS hour, (isodow(ts) - 1)::INT AS weekday,
       day(ts)::INT AS day, month(ts)::INT AS month
FROM candle_bars"""

FILTER_TIME_RANGE_SQL = "WITH " + CANDLE_BARS_CTE + """
SELECT symbol, ts, open, high, low, close, volume, amount, taker_buy_volume FROM candle_bars
WHERE ts >= TIMESTAMP '2026-02-01 00:00:00' AND ts < TIMESTAMP '2026-03-01 00:00:00'"""

LOCAL_PEAKS_SQL = "WITH " + CANDLE_BARS_CTE + _numbered("candle_bars") + """,
framed AS (
  SELECT *, max(high) OVER (PARTITION BY symbol ORDER BY rn ROWS BETWEEN 12 PRECEDING AND 12 FOLLOWING) AS around,
         min(close) OVER (PARTITION BY symbol ORDER BY rn ROWS BETWEEN 1 FOLLOWING AND 12 FOLLOWING) AS low_close,
         max(high) OVER (PARTITION BY symbol ORDER BY rn ROWS BETWEEN 1 FOLLOWING AND 12 FOLLOWING) AS next_high
  FROM numbered
)
SELECT symbol, ts, high,
       CASE WHEN high <> 0 THEN (high - low_close) / high * 100 END AS drop_pct,
       CASE WHEN high <> 0 THEN (next_high - high) / high * 100 END AS upside_pct
FROM framed WHERE rn >= 12 AND rn + 12 <= n - 1 AND high = around"""

SPLIT_HOLDOUT_SQL = "WITH " + CANDLE_BARS_CTE + _numbered("candle_bars") + """
SELECT symbol, ts, rn, CASE WHEN rn < floor(n * 0.8::DOUBLE) THEN 'train' ELSE 'test' END AS split
FROM numbered"""

TOKENIZE_TABLE_SQL = """
SELECT vec_id,
       """ + " + ".join(f"(CASE WHEN embedding[{i + 1}] > 0 AND NOT isnan(embedding[{i + 1}]) THEN {1 << i} ELSE 0 END)"
                          for i in range(10)) + """ AS s1,
       """ + " + ".join(f"(CASE WHEN embedding[{i + 11}] > 0 AND NOT isnan(embedding[{i + 11}]) THEN {1 << i} ELSE 0 END)"
                          for i in range(10)) + """ AS s2
FROM embeddings WHERE embedding IS NOT NULL AND len(embedding) >= 20"""

# Reversal labels of every bar (as label_reversals) and the latest non-NULL score per bar and run.
# One score per (run, symbol, bar): the latest scored copy, the higher probability on equal times.
SCORES_CTE = """
scores AS (
  SELECT run_id, symbol, bar_time, prob
  FROM (SELECT *, row_number() OVER (PARTITION BY run_id, symbol, bar_time
                                     ORDER BY scored_at DESC, prob DESC NULLS LAST) AS k
        FROM signal_scores)
  WHERE k = 1 AND prob IS NOT NULL
)"""

LABELS_CTE = CANDLE_BARS_CTE + _numbered("candle_bars") + """,
lw AS (
  SELECT *, max(high) OVER (PARTITION BY symbol ORDER BY rn ROWS BETWEEN 12 PRECEDING AND 12 FOLLOWING) AS around,
         min(close) OVER (PARTITION BY symbol ORDER BY rn ROWS BETWEEN 1 FOLLOWING AND 12 FOLLOWING) AS flow,
         max(high) OVER (PARTITION BY symbol ORDER BY rn ROWS BETWEEN 1 FOLLOWING AND 12 FOLLOWING) AS fhigh
  FROM numbered
),
labels AS (
  SELECT symbol, ts, (CASE WHEN rn >= 12 AND rn <= n - 13 AND high = around AND high <> 0
                                AND (high - flow) / high * 100 >= 3.0 AND (fhigh - high) / high * 100 <= 0.8
                           THEN 1 ELSE 0 END)::BIGINT AS label
  FROM lw
),
""" + SCORES_CTE + """,
joined AS (
  SELECT s.run_id, s.prob, l.label FROM scores s JOIN labels l ON l.symbol = s.symbol AND l.ts = s.bar_time
)"""

CLASSIFICATION_METRICS_SQL = "WITH " + LABELS_CTE + """,
counts AS (
  SELECT r.run_id, count(j.prob)::BIGINT AS n,
         count(*) FILTER (WHERE j.prob >= 0.5 AND j.label = 1)::BIGINT AS tp,
         count(*) FILTER (WHERE j.prob >= 0.5 AND j.label = 0)::BIGINT AS fp,
         count(*) FILTER (WHERE j.prob < 0.5 AND j.label = 1)::BIGINT AS fn
  FROM (SELECT DISTINCT run_id FROM signal_scores) r LEFT JOIN joined j ON j.run_id = r.run_id
  GROUP BY r.run_id
),
rates AS (
  SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
            CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall
  FROM counts
)
SELECT run_id, n, tp, fp, fn, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1
FROM rates"""

FOCAL_LOSS_SQL = "WITH " + LABELS_CTE + """,
per AS (
  SELECT run_id, label, greatest(least(prob, 1 - 1e-7), 1e-7) AS p FROM joined
),
loss AS (
  SELECT run_id, CASE WHEN label = 1 THEN -0.25 * pow(1 - p, 2) * ln(p)
                      ELSE -0.75 * pow(p, 2) * ln(1 - p) END AS l
  FROM per
)
SELECT run_id, count(*)::BIGINT AS n, avg(l) AS mean_loss, sum(l) AS sum_loss FROM loss GROUP BY run_id"""

ROC_AUC_SQL = "WITH " + LABELS_CTE + """,
ranked AS (
  SELECT run_id, label,
         rank() OVER (PARTITION BY run_id ORDER BY prob) + (count(*) OVER (PARTITION BY run_id, prob) - 1) / 2.0 AS r
  FROM joined
),
sums AS (
  SELECT run_id, count(*) FILTER (WHERE label = 1)::BIGINT AS positives,
         count(*) FILTER (WHERE label = 0)::BIGINT AS negatives,
         sum(r) FILTER (WHERE label = 1) AS rank_sum
  FROM ranked GROUP BY run_id
)
SELECT run_id, positives, negatives,
       CASE WHEN positives = 0 OR negatives = 0 THEN 0.5
            ELSE (rank_sum - positives * (positives + 1) / 2.0) / (positives * negatives) END AS auc
FROM sums"""

CODEBOOK_USAGE_SQL = "WITH tokens AS (" + TOKENIZE_TABLE_SQL + """),
codes AS (
  SELECT 's1' AS head, s1 AS code FROM tokens UNION ALL SELECT 's2', s2 FROM tokens
),
heads AS (
  SELECT head, count(*)::BIGINT AS n, count(DISTINCT code)::BIGINT AS distinct_codes FROM codes GROUP BY head
),
usage AS (
  SELECT h.head, g.code, count(c.code) AS cnt
  FROM heads h CROSS JOIN generate_series(0, 1023) g(code)
  LEFT JOIN codes c ON c.head = h.head AND c.code = g.code
  GROUP BY h.head, g.code
),
entropy AS (
  SELECT head, -sum(((cnt + 1e-4) / total) * ln((cnt + 1e-4) / total)) AS code_entropy
  FROM (SELECT *, sum(cnt + 1e-4) OVER (PARTITION BY head) AS total FROM usage) GROUP BY head
),
bits AS (
  SELECT head, b, avg(((code >> b) & 1)::DOUBLE) AS q
  FROM codes CROSS JOIN generate_series(0, 9) t(b) GROUP BY head, b
),
bit_entropy AS (
  SELECT head, avg(-(CASE WHEN q > 0 THEN q * ln(q) ELSE 0 END)
                   - (CASE WHEN q < 1 THEN (1 - q) * ln(1 - q) ELSE 0 END)) AS bit_entropy_mean
  FROM bits GROUP BY head
)
SELECT head, n, distinct_codes, code_entropy, bit_entropy_mean
FROM heads JOIN entropy USING (head) JOIN bit_entropy USING (head)"""

FUTURE_TIMESTAMPS_SQL = """
SELECT forecast_id, step::INT AS step,
       context_end + (step + 1) * CASE timeframe WHEN '1min' THEN INTERVAL 1 MINUTE WHEN '3min' THEN INTERVAL 3 MINUTE
                                                 WHEN '5min' THEN INTERVAL 5 MINUTE WHEN '15min' THEN INTERVAL 15 MINUTE
                                                 WHEN '1h' THEN INTERVAL 60 MINUTE END AS ts
FROM forecast_jobs, LATERAL (SELECT unnest(range(pred_len)) AS step)"""

SIGNAL_OUTCOMES_SQL = "WITH " + LABELS_CTE + """,
signals AS (
  SELECT s.run_id, s.symbol, s.bar_time, s.prob, b.rn AS e, b.n
  FROM scores s JOIN numbered b ON b.symbol = s.symbol AND b.ts = s.bar_time
  WHERE s.prob >= 0.80 AND b.rn + 13 <= b.n - 1
),
paths AS (
  SELECT g.run_id, g.symbol, g.bar_time, g.prob,
         max(CASE WHEN b.rn = g.e + 1 THEN b.ts END) AS entry_ts,
         max(CASE WHEN b.rn = g.e + 1 THEN b.close END) AS entry_close,
         min(CASE WHEN b.rn > g.e + 1 THEN b.close END) AS low_close,
         max(CASE WHEN b.rn > g.e + 1 THEN b.high END) AS top_high
  FROM signals g JOIN numbered b ON b.symbol = g.symbol AND b.rn BETWEEN g.e + 1 AND g.e + 13
  GROUP BY g.run_id, g.symbol, g.bar_time, g.prob
)
SELECT run_id, symbol, bar_time, entry_ts, prob, entry_close,
       (entry_close - low_close) / entry_close * 100 AS drop_pct,
       (top_high - entry_close) / entry_close * 100 AS risk_pct,
       (entry_close - low_close) / entry_close * 100 >= 2.5 AND (top_high - entry_close) / entry_close * 100 <= 1.0 AS win
FROM paths"""

BACKTEST_SHORT_TRADES_SQL = "WITH RECURSIVE " + LABELS_CTE + """,
signals AS (
  SELECT s.run_id, s.symbol, s.bar_time, e.rn AS entry_rn, e.ts AS entry_ts, e.close AS entry_close
  FROM scores s JOIN numbered b ON b.symbol = s.symbol AND b.ts = s.bar_time
  JOIN numbered e ON e.symbol = b.symbol AND e.rn = b.rn + 1
  WHERE s.prob >= 0.80 AND b.rn + 13 <= b.n - 1 AND e.close > 0
),
ends AS (
  SELECT g.*, b.rn AS exit_rn, b.ts AS exit_ts, b.close AS exit_close,
         CASE WHEN (b.high - entry_close) / entry_close * 100 > 1.0 THEN 'stop'
              WHEN (entry_close - b.close) / entry_close * 100 >= 2.5 THEN 'target'
              WHEN b.rn = entry_rn + 12 THEN 'time' END AS exit_reason
  FROM signals g JOIN numbered b ON b.symbol = g.symbol AND b.rn BETWEEN g.entry_rn + 1 AND g.entry_rn + 12
),
exits AS (
  SELECT * FROM ends WHERE exit_reason IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY run_id, symbol, entry_rn ORDER BY exit_rn) = 1
),
following AS (
  SELECT a.run_id, a.symbol, a.entry_rn, min(b.entry_rn) AS next_rn
  FROM exits a JOIN exits b ON b.run_id = a.run_id AND b.symbol = a.symbol AND b.entry_rn > a.exit_rn
  GROUP BY ALL
),
taken AS (
  SELECT run_id, symbol, min(entry_rn) AS entry_rn FROM exits GROUP BY run_id, symbol
  UNION ALL
  SELECT t.run_id, t.symbol, f.next_rn FROM taken t JOIN following f USING (run_id, symbol, entry_rn)
),
priced AS (
  SELECT e.*, CASE WHEN exit_reason = 'stop' THEN entry_close * 1.01 ELSE exit_close END AS exit_price
  FROM exits e JOIN taken USING (run_id, symbol, entry_rn)
)
SELECT run_id, symbol, bar_time, entry_ts, exit_ts, exit_reason, entry_close, exit_price,
       (entry_close - exit_price) / entry_close * 100 AS return_pct
FROM priced"""

THRESHOLD_SWEEP_SQL = "WITH " + LABELS_CTE + """,
thresholds AS (SELECT * FROM (VALUES (0.50), (0.65), (0.75), (0.80), (0.85), (0.90)) t(threshold)),
signals AS (
  SELECT t.threshold, s.run_id, s.symbol, s.bar_time, b.rn AS e
  FROM scores s JOIN numbered b ON b.symbol = s.symbol AND b.ts = s.bar_time
  JOIN thresholds t ON s.prob >= t.threshold
  WHERE b.rn + 13 <= b.n - 1
),
paths AS (
  SELECT g.threshold, g.run_id, g.symbol, g.bar_time,
         max(CASE WHEN b.rn = g.e + 1 THEN b.close END) AS entry_close,
         min(CASE WHEN b.rn > g.e + 1 THEN b.close END) AS low_close,
         max(CASE WHEN b.rn > g.e + 1 THEN b.high END) AS top_high
  FROM signals g JOIN numbered b ON b.symbol = g.symbol AND b.rn BETWEEN g.e + 1 AND g.e + 13
  GROUP BY g.threshold, g.run_id, g.symbol, g.bar_time
),
outcomes AS (
  SELECT threshold, run_id, (entry_close - low_close) / entry_close * 100 AS drop_pct,
         (top_high - entry_close) / entry_close * 100 AS risk_pct
  FROM paths
)
SELECT r.run_id, t.threshold::DOUBLE AS threshold, count(o.run_id)::BIGINT AS signals,
       coalesce(avg(CASE WHEN o.drop_pct >= 2.5 AND o.risk_pct <= 1.0 THEN 100.0 ELSE 0.0 END), 0) AS win_rate_pct,
       coalesce(avg(o.drop_pct), 0) AS mean_drop_pct, coalesce(avg(o.risk_pct), 0) AS mean_risk_pct
FROM (SELECT DISTINCT run_id FROM scores) r CROSS JOIN thresholds t
LEFT JOIN outcomes o ON o.run_id = r.run_id AND o.threshold = t.threshold
GROUP BY r.run_id, t.threshold"""

LATEST_CONTEXT_SQL = "WITH " + CANDLE_BARS_CTE + """
SELECT symbol, ts, back::INT AS back, open, high, low, close, volume
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) - 1 AS back FROM candle_bars)
WHERE back < 400"""

SELECT_BEST_MODEL_SQL = """
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, epoch ORDER BY logged_at DESC, val_loss ASC) AS k
                 FROM training_metrics)
  WHERE k = 1
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY
             CASE WHEN model_kind = 'classifier' THEN f1 END DESC NULLS LAST,
             CASE WHEN model_kind = 'classifier' THEN epoch END DESC,
             CASE WHEN model_kind <> 'classifier' THEN val_loss END ASC NULLS LAST,
             CASE WHEN model_kind <> 'classifier' THEN epoch END ASC) AS pick,
         count(*) OVER (PARTITION BY run_id) AS epochs
  FROM latest
)
SELECT run_id, model_kind, symbol, epoch::INT AS best_epoch, val_loss,
       CASE WHEN model_kind = 'classifier' THEN f1 END AS f1, epochs::BIGINT AS epochs
FROM ranked WHERE pick = 1"""

FILTER_CANDIDATES_SQL = """
WITH scored AS (
  SELECT context_id, head, token, logit::DOUBLE AS x,
         exp(logit::DOUBLE - max(logit::DOUBLE) OVER (PARTITION BY context_id, head)) AS e
  FROM token_logits
),
ranked AS (
  SELECT *, e / sum(e) OVER (PARTITION BY context_id, head) AS prob,
         row_number() OVER (PARTITION BY context_id, head ORDER BY x DESC, token ASC)::INT AS token_rank
  FROM scored
),
massed AS (
  SELECT *, coalesce(sum(prob) OVER (PARTITION BY context_id, head ORDER BY x DESC, token ASC
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before,
         max(CASE WHEN token_rank = 5 THEN x END) OVER (PARTITION BY context_id, head) AS kth
  FROM ranked
)
SELECT context_id, head, 'top_k_5' AS setting, token, token_rank, prob FROM massed WHERE kth IS NULL OR x >= kth
UNION ALL
SELECT context_id, head, 'top_p_0.9', token, token_rank, prob FROM massed WHERE token_rank = 1 OR before <= 0.9"""

NEXT_TOKEN_PAIRS_SQL = "WITH tokens AS (" + TOKENIZE_TABLE_SQL + """),
numbered AS (SELECT s1, s2, row_number() OVER (ORDER BY vec_id) - 1 AS r FROM tokens),
staged AS (SELECT s1, s2, r // 32 AS window_no, (r % 32)::INT AS pos FROM numbered)
SELECT a.window_no, a.pos, a.s1 AS in_s1, a.s2 AS in_s2, b.s1 AS next_s1, b.s2 AS next_s2
FROM staged a JOIN staged b ON b.window_no = a.window_no AND b.pos = a.pos + 1"""

LABEL_REVERSALS_ATR_SQL = "WITH RECURSIVE " + ATR_BARS_CTE + """,
w AS (
  SELECT *, max(high) OVER (PARTITION BY symbol ORDER BY rn ROWS BETWEEN 12 PRECEDING AND 12 FOLLOWING) AS around,
         min(close) OVER (PARTITION BY symbol ORDER BY rn ROWS BETWEEN 1 FOLLOWING AND 12 FOLLOWING) AS flow,
         max(high) OVER (PARTITION BY symbol ORDER BY rn ROWS BETWEEN 1 FOLLOWING AND 12 FOLLOWING) AS fhigh
  FROM atr_bars
),
p AS (
  SELECT *, (rn >= 12 AND rn <= n - 13 AND high = around) AS is_peak,
         CASE WHEN high <> 0 THEN (high - flow) / high * 100 END AS d,
         CASE WHEN high <> 0 THEN (fhigh - high) / high * 100 END AS u,
         greatest(atr_pct, 1e-5) AS m
  FROM w
)
SELECT symbol, ts, atr_pct,
       (CASE WHEN is_peak AND d >= 1.5 * m AND u <= 0.4 * m THEN 1 ELSE 0 END)::BIGINT AS label,
       CASE WHEN is_peak THEN coalesce(d, 0) ELSE 0 END AS future_max_drop_pct
FROM p"""

SIGNAL_OUTCOMES_ATR_SQL = "WITH RECURSIVE " + ATR_BARS_CTE + """,
scores AS (
  SELECT run_id, symbol, bar_time, prob
  FROM (SELECT *, row_number() OVER (PARTITION BY run_id, symbol, bar_time
                                     ORDER BY scored_at DESC, prob DESC NULLS LAST) AS k
        FROM signal_scores)
  WHERE k = 1 AND prob IS NOT NULL
),
signals AS (
  SELECT s.run_id, s.symbol, s.bar_time, s.prob, b.rn AS e
  FROM scores s JOIN atr_bars b ON b.symbol = s.symbol AND b.ts = s.bar_time
  WHERE s.prob >= 0.80 AND b.rn + 13 <= b.n - 1
),
paths AS (
  SELECT g.run_id, g.symbol, g.bar_time, g.prob,
         max(CASE WHEN b.rn = g.e + 1 THEN b.close END) AS entry_close,
         max(CASE WHEN b.rn = g.e + 1 THEN b.atr_pct END) AS atr_pct,
         min(CASE WHEN b.rn > g.e + 1 THEN b.close END) AS low_close,
         max(CASE WHEN b.rn > g.e + 1 THEN b.high END) AS top_high
  FROM signals g JOIN atr_bars b ON b.symbol = g.symbol AND b.rn BETWEEN g.e + 1 AND g.e + 13
  GROUP BY g.run_id, g.symbol, g.bar_time, g.prob
),
outcomes AS (
  SELECT *, (entry_close - low_close) / entry_close * 100 AS drop_pct,
         (top_high - entry_close) / entry_close * 100 AS risk_pct,
         CASE WHEN atr_pct IS NULL THEN 1.0 ELSE greatest(atr_pct, 1e-5) END AS m
  FROM paths
)
SELECT run_id, symbol, bar_time, prob, m AS atr_pct, drop_pct, risk_pct,
       coalesce(drop_pct >= 2.0 * m AND risk_pct <= 0.8 * m, false) AS win
FROM outcomes"""


# Run lengths of idle bars (no volume) and of equal closes, per numbered bar.
RUNS_CTE = CANDLE_BARS_CTE + _numbered("candle_bars") + """,
marks AS (
  SELECT *, volume <= 1e-8 AS idle,
         CASE WHEN rn = 0 OR close <> lag(close) OVER w THEN rn END AS start_rn,
         CASE WHEN rn > 0 THEN lag(close) OVER w END AS prev_close
  FROM numbered WINDOW w AS (PARTITION BY symbol ORDER BY rn)
),
runs AS (
  SELECT *,
         CASE WHEN idle THEN rn - coalesce(max(CASE WHEN NOT idle THEN rn END) OVER w, -1) ELSE 0 END::BIGINT AS idle_len,
         (rn - max(start_rn) OVER w + 1)::BIGINT AS flat_len
  FROM marks WINDOW w AS (PARTITION BY symbol ORDER BY rn ROWS UNBOUNDED PRECEDING)
)"""

FLAG_ILLIQUID_RUNS_SQL = "WITH " + RUNS_CTE + """
SELECT symbol, ts, idle_len AS run_len, idle_len >= 10 AS illiquid FROM runs"""

FLAG_STAGNANT_RUNS_SQL = "WITH " + RUNS_CTE + """
SELECT symbol, ts, flat_len AS run_len, flat_len >= 10 AS stagnant FROM runs"""

SPLIT_SEGMENTS_SQL = "WITH " + RUNS_CTE + """,
breaks AS (
  SELECT *, (CASE WHEN prev_close IS NULL THEN false WHEN prev_close = 0 THEN open <> 0
                  ELSE abs(open / prev_close - 1) > 0.10 END
             OR idle_len >= 10 OR flat_len >= 10) AS is_break
  FROM runs
),
segs AS (
  SELECT *, sum(CASE WHEN is_break THEN 1 ELSE 0 END) OVER (PARTITION BY symbol ORDER BY rn ROWS UNBOUNDED PRECEDING)::BIGINT AS segment_id
  FROM breaks
),
sized AS (SELECT *, count(*) OVER (PARTITION BY symbol, segment_id)::BIGINT AS segment_len FROM segs)
SELECT symbol, ts, segment_id, segment_len FROM sized WHERE segment_len >= 512"""


CONTEXT_ASOF_SQL = "WITH " + CANDLE_BARS_CTE + """,
asof_rows AS (
  SELECT j.forecast_id, j.symbol, b.ts, b.close,
         row_number() OVER (PARTITION BY j.forecast_id ORDER BY b.ts DESC) - 1 AS back
  FROM forecast_jobs j JOIN candle_bars b ON b.symbol = j.symbol AND b.ts <= j.created_at
)
SELECT forecast_id, back::INT AS back, symbol, ts, close FROM asof_rows WHERE back < 400"""

# Context and future bars of backtest jobs around the first bar after the context end.
WINDOWS_CTE = CANDLE_BARS_CTE + _numbered("candle_bars") + """,
anchors AS (
  SELECT j.forecast_id, j.symbol, j.context_len, j.pred_len,
         (SELECT count(*) FROM numbered b WHERE b.symbol = j.symbol AND b.ts <= j.context_end) AS a
  FROM forecast_jobs j WHERE j.request_id IS NULL
),
windows AS (
  SELECT x.forecast_id, 'context' AS part, (b.rn - greatest(x.a - x.context_len, 0))::INT AS pos,
         b.ts, b.open, b.high, b.low, b.close, b.volume, b.amount
  FROM anchors x JOIN numbered b ON b.symbol = x.symbol AND b.rn >= x.a - x.context_len AND b.rn < x.a
  UNION ALL
  SELECT x.forecast_id, 'future', (b.rn - x.a)::INT, b.ts, b.open, b.high, b.low, b.close, b.volume, b.amount
  FROM anchors x JOIN numbered b ON b.symbol = x.symbol AND b.rn >= x.a AND b.rn < x.a + x.pred_len
),
ctx AS (SELECT * FROM windows WHERE part = 'context')"""

GATHER_WINDOWS_SQL = "WITH " + WINDOWS_CTE + """
SELECT forecast_id, part, pos, ts, open, high, low, close, volume, amount FROM windows"""

SCALE_ZSCORE_SQL = "WITH " + WINDOWS_CTE + """,
stats AS (
  SELECT *, """ + ", ".join(
    f"avg({c}) OVER f AS m_{c}, stddev_pop({c}) OVER f AS s_{c}"
    for c in ("open", "high", "low", "close", "volume", "amount")) + """
  FROM ctx WINDOW f AS (PARTITION BY forecast_id)
)
SELECT forecast_id, pos, """ + ", ".join(
    f"least(greatest(({c} - m_{c}) / (s_{c} + 1e-5), -5), 5) AS z_{c}"
    for c in ("open", "high", "low", "close", "volume", "amount")) + """,
       m_close AS mean_close, s_close AS std_close, m_volume AS mean_volume, s_volume AS std_volume
FROM stats"""

SCALE_LOGRETURN_SQL = "WITH " + WINDOWS_CTE + """,
rets AS (
  SELECT forecast_id, pos, """ + ", ".join(
    f"CASE WHEN pos = 0 THEN 0.0 ELSE ln(greatest({c}, 1e-8) / greatest(lag({c}) OVER w, 1e-8)) END AS r_{c}"
    for c in ("open", "high", "low", "close", "volume", "amount")) + """
  FROM ctx WINDOW w AS (PARTITION BY forecast_id ORDER BY pos)
),
stats AS (
  SELECT *, """ + ", ".join(
    f"avg(r_{c}) OVER f AS m_{c}, stddev_pop(r_{c}) OVER f AS s_{c}"
    for c in ("open", "high", "low", "close", "volume", "amount")) + """
  FROM rets WINDOW f AS (PARTITION BY forecast_id)
)
SELECT forecast_id, pos, """ + ", ".join(
    f"5 * tanh((r_{c} - m_{c}) / (s_{c} + 1e-8) / 5) AS y_{c}"
    for c in ("open", "high", "low", "close", "volume", "amount")) + """,
       m_close AS ret_mean_close, s_close AS ret_std_close, m_volume AS ret_mean_volume, s_volume AS ret_std_volume
FROM stats"""

SCALE_ROBUST_SQL = "WITH " + WINDOWS_CTE + """,
med AS (
  SELECT *, """ + ", ".join(
    f"quantile_cont({c}, 0.5) OVER f AS md_{c}"
    for c in ("open", "high", "low", "close", "volume", "amount")) + """
  FROM ctx WINDOW f AS (PARTITION BY forecast_id)
),
mad AS (
  SELECT *, """ + ", ".join(
    f"quantile_cont(abs({c} - md_{c}), 0.5) OVER f AS mad_{c}"
    for c in ("open", "high", "low", "close", "volume", "amount")) + """
  FROM med WINDOW f AS (PARTITION BY forecast_id)
)
SELECT forecast_id, pos, """ + ", ".join(
    f"5 * tanh(({c} - md_{c}) / (1.4826 * mad_{c} + 1e-8) / 5) AS y_{c}"
    for c in ("open", "high", "low", "close", "volume", "amount")) + """,
       md_close AS median_close, mad_close
FROM mad"""

CLIP_SCALED_SQL = """
SELECT forecast_id, sample_id, step, 5 * tanh(z / 5) AS soft, least(greatest(z, -5), 5) AS hard,
       5 * atanh(least(greatest(z / 5, -0.999999), 0.999999)) AS unsoft
FROM (SELECT DISTINCT forecast_id, sample_id, step, z_close::DOUBLE AS z, z_open, z_high, z_low, z_volume, z_amount
      FROM forecast_draws)"""


CHUNK_WINDOWS_SQL = "WITH " + CANDLE_BARS_CTE + _numbered("candle_bars") + """,
starts AS (SELECT symbol, rn AS window_start FROM numbered WHERE rn % 48 = 0 AND rn + 64 <= n)
SELECT s.symbol, s.window_start::BIGINT AS window_start, (b.rn - s.window_start)::INT AS pos, b.ts, b.close
FROM starts s JOIN numbered b ON b.symbol = s.symbol AND b.rn BETWEEN s.window_start AND s.window_start + 63"""

# Candles of request bodies that are JSON objects with a candles array.
REQUEST_CANDLES_CTE = """
bodies AS (
  SELECT request_id, endpoint, body FROM candle_requests
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.candles') = 'ARRAY'
),
elems AS (
  SELECT request_id, endpoint, body ->> '$.symbol' AS symbol,
         unnest(range(json_array_length(body, '$.candles')::BIGINT)) AS idx, body
  FROM bodies
),
cands AS (
  SELECT request_id, endpoint, symbol, idx, json_extract(body, '$.candles[' || idx::VARCHAR || ']') AS c FROM elems
),
typed AS (
  SELECT request_id, endpoint, symbol, idx::INT AS idx,
         TRY_CAST(c ->> '$.openTime' AS BIGINT) AS open_time, c ->> '$.timestamps' AS ts_text,
         TRY_CAST(c ->> '$.open' AS DOUBLE) AS open, TRY_CAST(c ->> '$.high' AS DOUBLE) AS high,
         TRY_CAST(c ->> '$.low' AS DOUBLE) AS low, TRY_CAST(c ->> '$.close' AS DOUBLE) AS close,
         TRY_CAST(c ->> '$.volume' AS DOUBLE) AS volume,
         coalesce(TRY_CAST(c ->> '$.takerBuyBaseAssetVolume' AS DOUBLE), 0.0) AS taker_buy_volume
  FROM cands
),
request_candles AS (
  SELECT request_id, endpoint, symbol, idx,
         CASE WHEN bool_or(open_time IS NOT NULL) OVER (PARTITION BY request_id) THEN epoch_ms(open_time)
              ELSE try_strptime(replace(replace(ts_text, 'T', ' '), 'Z', ''), '%Y-%m-%d %H:%M:%S') END AS ts,
         open, high, low, close, volume, taker_buy_volume
  FROM typed
)"""

UNNEST_CANDLE_REQUESTS_SQL = "WITH " + REQUEST_CANDLES_CTE + "\nSELECT * FROM request_candles"


_NUMBER = "('BIGINT', 'UBIGINT', 'DOUBLE')"

VALIDATE_REQUESTS_SQL = f"""
WITH docs AS (
  SELECT request_id, endpoint, body FROM candle_requests WHERE json_valid(body) AND json_type(body) = 'OBJECT'
),
parts AS (
  SELECT *, coalesce(json_type(body, '$.symbol') = 'VARCHAR', false) AS has_symbol,
         coalesce(json_type(body, '$.candles') = 'ARRAY', false) AS has_candles
  FROM docs
),
items AS (
  SELECT request_id, json_extract(body, '$.candles[' || i::VARCHAR || ']') AS c
  FROM (SELECT request_id, body, unnest(range(json_array_length(body, '$.candles')::BIGINT)) AS i
        FROM parts WHERE has_candles)
),
bad_items AS (
  SELECT request_id, bool_or(
           coalesce(json_type(c, '$.open') NOT IN {_NUMBER}, true) OR coalesce(json_type(c, '$.high') NOT IN {_NUMBER}, true)
        OR coalesce(json_type(c, '$.low') NOT IN {_NUMBER}, true) OR coalesce(json_type(c, '$.close') NOT IN {_NUMBER}, true)
        OR coalesce(json_type(c, '$.volume') NOT IN {_NUMBER}, true)
        OR (coalesce(json_type(c, '$.openTime'), 'NULL') = 'NULL' AND coalesce(json_type(c, '$.timestamps'), 'NULL') = 'NULL')
         ) AS bad
  FROM items GROUP BY request_id
),
checked AS (
  SELECT p.request_id, p.endpoint,
         CASE WHEN p.has_symbol THEN p.body ->> '$.symbol' END AS symbol,
         CASE WHEN p.has_candles THEN json_array_length(p.body, '$.candles')::BIGINT END AS n_candles,
         CASE WHEN NOT p.has_symbol THEN 'no_symbol'
              WHEN NOT p.has_candles THEN 'no_candles'
              WHEN coalesce(b.bad, false) THEN 'bad_candle'
              WHEN p.endpoint = '/api/v1/signals/short' AND json_array_length(p.body, '$.candles') < 400 THEN 'too_few_candles'
              WHEN p.endpoint = '/api/v1/signals/short'
                   AND coalesce(TRY_CAST(p.body ->> '$.threshold' AS DOUBLE), 0.8) NOT BETWEEN 0.5 AND 0.99 THEN 'bad_threshold'
              WHEN p.endpoint = '/api/v1/forecast/timeseries' AND json_array_length(p.body, '$.candles') < 30 THEN 'too_few_candles'
              WHEN p.endpoint = '/api/v1/forecast/timeseries'
                   AND coalesce(TRY_CAST(p.body ->> '$.pred_len' AS BIGINT), 10) NOT BETWEEN 1 AND 60 THEN 'bad_pred_len'
              WHEN p.endpoint = '/api/v1/forecast/timeseries'
                   AND coalesce(TRY_CAST(p.body ->> '$.sample_count' AS BIGINT), 20) NOT BETWEEN 1 AND 50 THEN 'bad_sample_count'
         END AS reason
  FROM parts p LEFT JOIN bad_items b ON b.request_id = p.request_id
)
SELECT request_id, endpoint, symbol, n_candles, reason IS NULL AS valid, reason FROM checked
UNION ALL
SELECT request_id, endpoint, NULL, NULL, false, 'bad_json' FROM candle_requests
WHERE request_id NOT IN (SELECT request_id FROM docs)"""



# Forward fill in (ts, line_no) order within a file, then backward fill for the leading gap.
FILL_GAPS_SQL = "WITH " + CSV_ROWS_CTE + """
SELECT file_path, line_no, ts, """ + ", ".join(
    f"coalesce(last_value({c} IGNORE NULLS) OVER fwd, first_value({c} IGNORE NULLS) OVER bwd) AS {c}"
    for c in ("open", "high", "low", "close", "volume", "amount")) + """,
       """ + " OR ".join(
    f"({c} IS NULL AND coalesce(last_value({c} IGNORE NULLS) OVER fwd, first_value({c} IGNORE NULLS) OVER bwd) IS NOT NULL)"
    for c in ("open", "high", "low", "close", "volume", "amount")) + """ AS filled
FROM csv_rows WHERE ts IS NOT NULL
WINDOW fwd AS (PARTITION BY file_path ORDER BY ts, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
       bwd AS (PARTITION BY file_path ORDER BY ts, line_no ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"""

# Window starts every 5 bars from 512 whose close rises more than 1.5% within 15 bars, train part only.
FIND_BREAKOUTS_SQL = "WITH " + CANDLE_BARS_CTE + _numbered("candle_bars") + """,
fwd AS (
  SELECT symbol, rn, n, ts, close, lead(close, 15) OVER w AS c15, lag(ts, 511) OVER w AS start_ts
  FROM numbered WINDOW w AS (PARTITION BY symbol ORDER BY rn)
)
SELECT symbol, (rn - 511)::BIGINT AS start_rn, start_ts, ts AS anchor_ts
FROM fwd
WHERE rn >= 512 AND (rn - 512) % 5 = 0 AND rn < floor(n * 0.8) - 60
  AND (c15 - close) / (close + 1e-8) > 0.015"""

# Labeller features: exponential averages and ATR by plain recursion over row numbers.
CANDLE_INDICATORS_SQL = "WITH RECURSIVE " + ATR_BARS_CTE + """,
bars AS (
  SELECT n.*, sum(volume) OVER (PARTITION BY symbol) AS total_volume FROM numbered n
),
ema_rec AS (
  SELECT symbol, rn, volume AS ev20, close AS ec50 FROM bars WHERE rn = 0
  UNION ALL
  SELECT b.symbol, b.rn, (2.0/21) * b.volume + (1 - 2.0/21) * r.ev20, (2.0/51) * b.close + (1 - 2.0/51) * r.ec50
  FROM ema_rec r JOIN bars b ON b.symbol = r.symbol AND b.rn = r.rn + 1
)
SELECT b.symbol, b.ts,
       CASE WHEN b.taker_buy_volume IS NULL OR NOT (b.total_volume > 0) THEN 0.5
            ELSE least(greatest(b.taker_buy_volume / (b.volume + 1e-8), 0), 1) END AS taker_ratio,
       ln(1 + b.volume / (e.ev20 + 1e-5)) AS vol_ratio,
       (b.high - greatest(b.open, b.close)) / (b.high - b.low + 1e-5) AS upper_wick_ratio,
       a.atr, a.atr_pct,
       CASE WHEN b.rn > 0 THEN (b.close - e.ec50) / (a.atr + 1e-5) END AS overextension
FROM bars b JOIN ema_rec e ON e.symbol = b.symbol AND e.rn = b.rn
JOIN atr_bars a ON a.symbol = b.symbol AND a.rn = b.rn"""

# Context bars of every job: backtests from the bar table, request jobs from their request's last candles.
JOB_CONTEXTS_CTE = WINDOWS_CTE + "," + REQUEST_CANDLES_CTE + """,
req_sizes AS (SELECT request_id, max(idx) + 1 AS n FROM request_candles GROUP BY request_id),
job_ctx AS (
  SELECT forecast_id, pos, open, high, low, close, volume, amount FROM ctx
  UNION ALL
  SELECT j.forecast_id, (c.idx - greatest(s.n - j.context_len, 0))::INT, c.open, c.high, c.low, c.close, c.volume,
         c.volume * (c.open + c.high + c.low + c.close) / 4.0
  FROM forecast_jobs j JOIN req_sizes s ON s.request_id = j.request_id
  JOIN request_candles c ON c.request_id = j.request_id
  WHERE j.request_id IS NOT NULL AND c.idx >= greatest(s.n - j.context_len, 0)
),
draws AS (SELECT DISTINCT * FROM forecast_draws)"""

_CH = ("open", "high", "low", "close", "volume", "amount")

# Samples averaged per step, then mapped back by the context mean and population deviation.
ZSCORE_PATHS_CTE = """
zstats AS (
  SELECT forecast_id, """ + ", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in _CH) + """
  FROM job_ctx GROUP BY forecast_id
),
zbar AS (
  SELECT d.forecast_id, d.step, """ + ", ".join(f"avg(d.z_{c}::DOUBLE) AS z_{c}" for c in _CH) + """
  FROM draws d JOIN forecast_jobs j ON j.forecast_id = d.forecast_id AND j.scaling = 'zscore'
  GROUP BY d.forecast_id, d.step
),
zscore_paths AS (
  SELECT z.forecast_id, z.step, """ + ", ".join(f"z.z_{c} * (s.s_{c} + 1e-5) + s.m_{c} AS {c}" for c in _CH) + """
  FROM zbar z JOIN zstats s ON s.forecast_id = z.forecast_id
)"""

UNSCALE_ZSCORE_SQL = "WITH " + JOB_CONTEXTS_CTE + "," + ZSCORE_PATHS_CTE + "\nSELECT * FROM zscore_paths"

# Draws soft-unclipped and mapped back by median and MAD, then candle geometry repaired.
ROBUST_PATHS_CTE = """
med AS (
  SELECT forecast_id, """ + ", ".join(f"quantile_cont({c}, 0.5) AS md_{c}" for c in _CH) + """
  FROM job_ctx GROUP BY forecast_id
),
mad AS (
  SELECT m.forecast_id, """ + ", ".join(f"any_value(m.md_{c}) AS md_{c}, quantile_cont(abs(x.{c} - m.md_{c}), 0.5) AS mad_{c}"
                                      for c in _CH) + """
  FROM med m JOIN job_ctx x ON x.forecast_id = m.forecast_id GROUP BY m.forecast_id
),
xs AS (
  SELECT d.forecast_id, d.sample_id, d.step, """ + ", ".join(
    f"5 * atanh(least(greatest(d.z_{c}::DOUBLE / 5, -0.999999), 0.999999)) * (1.4826 * m.mad_{c} + 1e-8) + m.md_{c} AS {c}"
    for c in _CH) + """
  FROM draws d JOIN forecast_jobs j ON j.forecast_id = d.forecast_id AND j.scaling = 'robust'
  JOIN mad m ON m.forecast_id = d.forecast_id
),
robust_paths AS (
  SELECT forecast_id, sample_id, step, open, greatest(high, open, close) AS high, least(low, open, close) AS low,
         close, greatest(volume, 0) AS volume, greatest(amount, 0) AS amount
  FROM xs
)"""

UNSCALE_ROBUST_SQL = "WITH " + JOB_CONTEXTS_CTE + "," + ROBUST_PATHS_CTE + "\nSELECT * FROM robust_paths"

# Log-return draws rebuilt step by step: the first open within 5% of the last close, each later open the previous
# close, highs and lows pushed outside the body, volume and amount compounded from the last context value.
LOGRETURN_PATHS_CTE = """
rets AS (
  SELECT forecast_id, pos, """ + ", ".join(
    f"CASE WHEN pos = 0 THEN 0.0 ELSE ln(greatest({c}, 1e-8) / greatest(lag({c}) OVER w, 1e-8)) END AS r_{c}"
    for c in _CH) + """
  FROM job_ctx WINDOW w AS (PARTITION BY forecast_id ORDER BY pos)
),
rstats AS (
  SELECT forecast_id, """ + ", ".join(f"avg(r_{c}) AS rm_{c}, stddev_pop(r_{c}) AS rs_{c}" for c in _CH) + """
  FROM rets GROUP BY forecast_id
),
last_bar AS (
  SELECT forecast_id, close AS last_close, volume AS last_volume, amount AS last_amount
  FROM job_ctx QUALIFY pos = max(pos) OVER (PARTITION BY forecast_id)
),
lr AS (
  SELECT d.forecast_id, d.sample_id, d.step, l.last_close, l.last_volume, l.last_amount, """ + ", ".join(
    f"5 * atanh(least(greatest(d.z_{c}::DOUBLE / 5, -0.999999), 0.999999)) * (s.rs_{c} + 1e-8) + s.rm_{c} AS r_{c}"
    for c in _CH) + """
  FROM draws d JOIN forecast_jobs j ON j.forecast_id = d.forecast_id AND j.scaling = 'logreturn'
  JOIN rstats s ON s.forecast_id = d.forecast_id JOIN last_bar l ON l.forecast_id = d.forecast_id
),
lr_closes AS (
  SELECT *,
         greatest(last_close, 1e-8) * exp(least(greatest(first_value(r_open) OVER p, -0.05), 0.05)) AS open0,
         greatest(last_close, 1e-8) * exp(least(greatest(first_value(r_open) OVER p, -0.05), 0.05))
           * exp(sum(r_close) OVER p) AS close,
         greatest(last_volume, 1e-8) * exp(sum(r_volume) OVER p) AS volume,
         greatest(last_amount, 1e-8) * exp(sum(r_amount) OVER p) AS amount
  FROM lr
  WINDOW p AS (PARTITION BY forecast_id, sample_id ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
lr_opens AS (
  SELECT *, coalesce(lag(close) OVER (PARTITION BY forecast_id, sample_id ORDER BY step), open0) AS open
  FROM lr_closes
),
logreturn_paths AS (
  SELECT forecast_id, sample_id, step, open, greatest(open, close) * exp(abs(r_high)) AS high,
         least(open, close) * exp(-abs(r_low)) AS low, close, volume, amount
  FROM lr_opens
)"""

UNSCALE_LOGRETURN_SQL = "WITH " + JOB_CONTEXTS_CTE + "," + LOGRETURN_PATHS_CTE + "\nSELECT * FROM logreturn_paths"

SAMPLE_PATHS_CTE = JOB_CONTEXTS_CTE + "," + ROBUST_PATHS_CTE + "," + LOGRETURN_PATHS_CTE + """,
sample_paths AS (
  SELECT p.*, j.aggregation FROM (SELECT * FROM robust_paths UNION ALL SELECT * FROM logreturn_paths) p
  JOIN forecast_jobs j ON j.forecast_id = p.forecast_id
)"""

# p10 / p50 / p90 per step and channel, interpolated at q * (n - 1) of the sorted sample values.
ENSEMBLE_QUANTILES_SQL = "WITH " + SAMPLE_PATHS_CTE + "\n" + " UNION ALL ".join(
    f"SELECT forecast_id, '{label}' AS quantile, step, "
    + ", ".join(f"quantile_cont({c}, {q}) AS {c}" for c in _CH)
    + " FROM sample_paths WHERE aggregation = 'quantiles' GROUP BY forecast_id, step"
    for label, q in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9)))

# Real closes of backtests against the band from the 10 % to the 90 % quantile of the sampled closes.
FORECAST_COVERAGE_SQL = "WITH " + SAMPLE_PATHS_CTE + """,
bands AS (
  SELECT forecast_id, step, quantile_cont(close, 0.1) AS low, quantile_cont(close, 0.9) AS high FROM sample_paths GROUP BY ALL
),
ends AS (SELECT forecast_id, arg_max(close, pos) AS last_close FROM ctx GROUP BY forecast_id)
SELECT j.model, j.scaling, b.step, count(*) AS jobs,
       avg((w.close BETWEEN b.low AND b.high)::INT) * 100 AS inside_pct, avg((w.close < b.low)::INT) * 100 AS below_pct,
       avg((w.close > b.high)::INT) * 100 AS above_pct, avg((b.high - b.low) / e.last_close * 100) AS width_pct
FROM bands b JOIN windows w ON w.part = 'future' AND w.forecast_id = b.forecast_id AND w.pos = b.step
JOIN ends e ON e.forecast_id = b.forecast_id AND e.last_close > 0
JOIN forecast_jobs j ON j.forecast_id = b.forecast_id
GROUP BY ALL"""

# Mean or median per step of the sample paths; z-score jobs take their averaged-then-unscaled path.
ENSEMBLE_CENTER_SQL = "WITH " + SAMPLE_PATHS_CTE + "," + ZSCORE_PATHS_CTE + """,
centers AS (
  SELECT forecast_id, step, """ + ", ".join(f"avg({c}) AS {c}" for c in _CH) + """
  FROM sample_paths WHERE aggregation = 'mean' GROUP BY forecast_id, step
  UNION ALL
  SELECT forecast_id, step, """ + ", ".join(f"quantile_cont({c}, 0.5) AS {c}" for c in _CH) + """
  FROM sample_paths WHERE aggregation = 'median' GROUP BY forecast_id, step
  UNION ALL
  SELECT z.* FROM zscore_paths z JOIN forecast_jobs j ON j.forecast_id = z.forecast_id
  WHERE j.aggregation IN ('mean', 'median')
),
future AS (""" + FUTURE_TIMESTAMPS_SQL + """)
SELECT c.forecast_id, c.step, f.ts, """ + ", ".join(f"c.{c}" for c in _CH) + """
FROM centers c LEFT JOIN future f ON f.forecast_id = c.forecast_id AND f.step = c.step"""

# Eight regime features at the last bar of each context in ``regime_ctx``; averages are restarted inside the
# context and run bar by bar: the ATR with span 14, the close averages with spans 50 and 200 and the volume average
# with span 20, each span capped at the context length.
REGIME_CTE = """
rg_bars AS (
  SELECT forecast_id, pos, open, high, low, close, volume, taker_buy_volume,
         count(*) OVER (PARTITION BY forecast_id) AS n,
         greatest(high - low, abs(high - CASE WHEN pos = 0 THEN close ELSE lag(close) OVER w END),
                  abs(low - CASE WHEN pos = 0 THEN close ELSE lag(close) OVER w END)) AS tr
  FROM regime_ctx WINDOW w AS (PARTITION BY forecast_id ORDER BY pos)
),
rg_rec AS (
  SELECT forecast_id, pos, n, tr AS atr, close AS ema_short, close AS ema_macro, volume AS ema_vol
  FROM rg_bars WHERE pos = 0
  UNION ALL
  SELECT b.forecast_id, b.pos, b.n,
         (2.0 / 15) * b.tr + (1 - 2.0 / 15) * r.atr,
         (2.0 / (least(50, b.n) + 1)) * b.close + (1 - 2.0 / (least(50, b.n) + 1)) * r.ema_short,
         (2.0 / (least(200, b.n) + 1)) * b.close + (1 - 2.0 / (least(200, b.n) + 1)) * r.ema_macro,
         (2.0 / (least(20, b.n) + 1)) * b.volume + (1 - 2.0 / (least(20, b.n) + 1)) * r.ema_vol
  FROM rg_rec r JOIN rg_bars b ON b.forecast_id = r.forecast_id AND b.pos = r.pos + 1
),
rg_last AS (
  SELECT b.forecast_id, b.n, b.open AS o, b.high AS h, b.low AS l, b.close AS c, b.volume AS v,
         b.taker_buy_volume AS tb, r.atr, r.ema_short, r.ema_macro, r.ema_vol,
         (SELECT close FROM rg_bars x WHERE x.forecast_id = b.forecast_id AND x.pos = greatest(b.n - 60, 0)) AS c60,
         (SELECT close FROM rg_bars x WHERE x.forecast_id = b.forecast_id AND x.pos = greatest(b.n - 240, 0)) AS c240
  FROM rg_bars b JOIN rg_rec r ON r.forecast_id = b.forecast_id AND r.pos = b.pos
  WHERE b.pos = b.n - 1
),
regimes AS (
  SELECT forecast_id, n AS n_bars, atr / (c + 1e-8) AS atr_pct,
         (c - ema_short) / (atr + 1e-8) AS overextension_short, (c - ema_macro) / (atr + 1e-8) AS overextension_macro,
         (c - c60) / (c60 + 1e-8) AS ret_60m, (c - c240) / (c240 + 1e-8) AS ret_240m,
         ln(1 + v / (ema_vol + 1e-8)) AS vol_ratio,
         CASE WHEN tb IS NULL THEN 0.5 ELSE least(greatest(tb / (v + 1e-8), 0), 1) END AS taker_ratio,
         least(greatest((least(o, c) - l) / (h - l + 1e-8), 0), 1) AS lower_wick_ratio
  FROM rg_last
)"""

REGIME_VECTOR_SQL = "WITH RECURSIVE " + WINDOWS_CTE + """,
regime_ctx AS (
  SELECT x.forecast_id, (b.rn - greatest(x.a - x.context_len, 0))::INT AS pos,
         b.open, b.high, b.low, b.close, b.volume, b.taker_buy_volume
  FROM anchors x JOIN numbered b ON b.symbol = x.symbol AND b.rn >= x.a - x.context_len AND b.rn < x.a
),""" + REGIME_CTE + "\nSELECT * FROM regimes"

# Regime flag per job on its own context (request candles carry no taker volume), then the 0.6 quantile per step
# in bullish regimes and the mean otherwise.
REGIME_PATHS_CTE = """
regime_ctx AS (
  SELECT forecast_id, pos, open, high, low, close, volume, NULL::DOUBLE AS taker_buy_volume FROM job_ctx
),""" + REGIME_CTE + """,
regime_paths AS (
  SELECT p.forecast_id, p.step, r.ret_240m > 0.05 OR r.overextension_macro > -0.2 AS bullish, """ + ", ".join(
    f"CASE WHEN r.ret_240m > 0.05 OR r.overextension_macro > -0.2 THEN quantile_cont(p.{c}, 0.6) ELSE avg(p.{c}) END AS {c}"
    for c in _CH) + """
  FROM sample_paths p JOIN regimes r ON r.forecast_id = p.forecast_id
  WHERE p.aggregation = 'regime_aligned'
  GROUP BY p.forecast_id, p.step, r.ret_240m, r.overextension_macro
)"""

ENSEMBLE_REGIME_ALIGNED_SQL = "WITH RECURSIVE " + SAMPLE_PATHS_CTE + "," + REGIME_PATHS_CTE + """
SELECT * FROM regime_paths"""

# The one path each job ends with: its mean/median center, its regime-aligned path or its p50 band.
FINAL_PATHS_CTE = SAMPLE_PATHS_CTE + "," + ZSCORE_PATHS_CTE + "," + REGIME_PATHS_CTE + """,
final_paths AS (
  SELECT forecast_id, step, """ + ", ".join(f"avg({c}) AS {c}" for c in _CH) + """
  FROM sample_paths WHERE aggregation = 'mean' GROUP BY forecast_id, step
  UNION ALL
  SELECT forecast_id, step, """ + ", ".join(f"quantile_cont({c}, 0.5) AS {c}" for c in _CH) + """
  FROM sample_paths WHERE aggregation IN ('median', 'quantiles') GROUP BY forecast_id, step
  UNION ALL
  SELECT z.* FROM zscore_paths z JOIN forecast_jobs j ON j.forecast_id = z.forecast_id
  WHERE j.aggregation IN ('mean', 'median')
  UNION ALL
  SELECT forecast_id, step, """ + ", ".join(_CH) + """ FROM regime_paths
)"""

SUMMARY_CTE = FINAL_PATHS_CTE + """,
ends AS (
  SELECT forecast_id, max(open) FILTER (WHERE step = 0) AS first_open,
         max(close) FILTER (WHERE step = last_step) AS forecasted_close
  FROM (SELECT *, max(step) OVER (PARTITION BY forecast_id) AS last_step FROM final_paths)
  GROUP BY forecast_id
),
changes AS (
  SELECT e.forecast_id, l.last_close AS latest_close, e.first_open, e.forecasted_close,
         (e.first_open - l.last_close) / l.last_close * 100 AS gap_pct,
         (e.forecasted_close - l.last_close) / l.last_close * 100 AS variance_pct
  FROM ends e JOIN last_bar l ON l.forecast_id = e.forecast_id
),
summary AS (
  SELECT *, CASE WHEN variance_pct > 0.5 THEN 'BULLISH' WHEN variance_pct < -0.5 THEN 'BEARISH' ELSE 'NEUTRAL' END
            AS trend_direction
  FROM changes
)"""

FORECAST_SUMMARY_SQL = "WITH RECURSIVE " + SUMMARY_CTE + "\nSELECT * FROM summary"

# Squared and relative errors of the final path against the bars that followed each backtest.
FORECAST_ERROR_SQL = "WITH RECURSIVE " + FINAL_PATHS_CTE + """,
future_bars AS (SELECT * FROM windows WHERE part = 'future'),
complete AS (
  SELECT j.forecast_id FROM forecast_jobs j JOIN future_bars f ON f.forecast_id = j.forecast_id
  WHERE j.request_id IS NULL GROUP BY j.forecast_id, j.pred_len HAVING count(*) = j.pred_len
),
cells AS (
  SELECT p.forecast_id, p.step, u.d, u.a
  FROM final_paths p JOIN complete k ON k.forecast_id = p.forecast_id
  JOIN future_bars f ON f.forecast_id = p.forecast_id AND f.pos = p.step,
  LATERAL (VALUES (p.open - f.open, f.open), (p.high - f.high, f.high), (p.low - f.low, f.low),
                  (p.close - f.close, f.close)) u(d, a)
),
per_job AS (
  SELECT forecast_id, count(DISTINCT step)::INT AS steps, avg(d * d) AS mse, max(abs(d)) AS max_abs_err,
         max(abs(d) / (abs(a) + 1e-9)) AS max_rel_err
  FROM cells GROUP BY forecast_id
)
SELECT * FROM per_job
UNION ALL
SELECT NULL, sum(steps)::INT, avg(mse), max(max_abs_err), max(max_rel_err) FROM per_job"""

# Geometry, open continuity and the first gap of each final path.
AUDIT_CANDLES_SQL = "WITH RECURSIVE " + FINAL_PATHS_CTE + """,
marked AS (
  SELECT *, lag(close) OVER (PARTITION BY forecast_id ORDER BY step) AS prev_close FROM final_paths
),
per AS (
  SELECT forecast_id, count(*)::INT AS steps,
         count(*) FILTER (WHERE high < greatest(open, close) - 1e-7)::INT AS bad_high,
         count(*) FILTER (WHERE low > least(open, close) + 1e-7)::INT AS bad_low,
         count(*) FILTER (WHERE prev_close IS NOT NULL AND abs(open - prev_close) > 1e-7)::INT AS bad_open,
         max(open) FILTER (WHERE step = 0) AS open0
  FROM marked GROUP BY forecast_id
),
gaps AS (
  SELECT p.*, abs(p.open0 / l.last_close - 1) * 100 AS first_gap_pct
  FROM per p JOIN last_bar l ON l.forecast_id = p.forecast_id
)
SELECT forecast_id, steps, bad_high, bad_low, bad_open, first_gap_pct,
       bad_high = 0 AND bad_low = 0 AND bad_open = 0 AND first_gap_pct < 1 AS passed
FROM gaps"""

# Cleaning job: deduplicated bars of both file sets, cut at price jumps only, segments of 512 bars or more.
# One row per bar of "merged", numbered by segment, with the length of its segment.
SEGMENTS_CTE = """
deduped AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol, ts ORDER BY fmt DESC, source_path DESC, source_row DESC) AS k
                 FROM merged)
  WHERE k = 1
),
flagged AS (
  SELECT *, CASE WHEN prev_close IS NULL THEN 0 WHEN prev_close = 0 THEN (open <> 0)::INT
                 ELSE (abs(open / prev_close - 1) > 0.10)::INT END AS flag
  FROM (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY ts) AS prev_close FROM deduped)
),
segs AS (
  SELECT *, sum(flag) OVER (PARTITION BY symbol ORDER BY ts ROWS UNBOUNDED PRECEDING)::BIGINT AS segment_id FROM flagged
),
sized AS (SELECT *, count(*) OVER (PARTITION BY symbol, segment_id) AS segment_len FROM segs)"""

CLEAN_SEGMENTS_CTE = KLINE_ROWS_CTE + "," + CSV_ROWS_CTE + """,
merged AS (
  SELECT symbol, ts, 0 AS fmt, file_path AS source_path, rec_no AS source_row,
         open, high, low, close, volume, quote_volume AS amount, taker_buy_volume FROM kline_valid
  UNION ALL
  SELECT symbol, ts, 1, file_path, line_no, open, high, low, close, volume, amount, NULL
  FROM csv_rows WHERE file_path NOT IN (SELECT file_path FROM csv_rows WHERE bad)
),""" + SEGMENTS_CTE

BUILD_CLEAN_DATASET_SQL = "WITH " + CLEAN_SEGMENTS_CTE + """
SELECT symbol, ts, open, high, low, close, volume, amount, taker_buy_volume, segment_id FROM sized WHERE segment_len >= 512"""

# Clean bars of the uploads that the landing bucket announced under an export name.
CLEAN_UPLOADS_SQL = "WITH " + CSV_ROWS_CTE + """,
uploads AS (
  SELECT DISTINCT object_name FROM object_events
  WHERE event_type = 'OBJECT_FINALIZE' AND starts_with(object_name, 'training-data-workflow/')
    AND regexp_matches(split_part(object_name, '/', 2), '^[A-Z0-9]+_[A-Z0-9]+.*[.]csv$')
),
merged AS (
  SELECT symbol, ts, 1 AS fmt, file_path AS source_path, line_no AS source_row, open, high, low, close, volume, amount
  FROM csv_rows WHERE file_path IN (SELECT object_name FROM uploads) AND file_path NOT IN (SELECT file_path FROM csv_rows WHERE bad)
),""" + SEGMENTS_CTE + """
SELECT symbol, ts, open, high, low, close, volume, amount, segment_id FROM sized WHERE segment_len >= 512"""

# Per symbol account of the cleaning job.
CLEAN_DATASET_REPORT_SQL = "WITH " + CLEAN_SEGMENTS_CTE + """,
rows_in AS (SELECT symbol, count(*) AS rows_in FROM merged GROUP BY symbol),
per_segment AS (SELECT symbol, segment_id, count(*) AS len FROM sized GROUP BY symbol, segment_id)
SELECT p.symbol, r.rows_in::BIGINT AS rows_in, (r.rows_in - sum(p.len))::BIGINT AS duplicates_removed,
       sum(p.len)::BIGINT AS bars, count(*)::BIGINT AS segments,
       count(*) FILTER (WHERE p.len >= 512)::BIGINT AS segments_kept,
       coalesce(sum(p.len) FILTER (WHERE p.len >= 512), 0)::BIGINT AS rows_kept
FROM per_segment p JOIN rows_in r ON r.symbol = p.symbol
GROUP BY p.symbol, r.rows_in"""

# Labelling job: every valid file is one series ordered by (ts, row); labeller features and top-reversal labels
# inside the file, averages by plain recursion over row numbers.
LABELED_FILES_CTE = KLINE_ROWS_CTE + "," + CSV_ROWS_CTE + """,
file_series AS (
  SELECT file_path, rec_no AS row_no, symbol, ts, open, high, low, close, volume, taker_buy_volume FROM kline_valid
  UNION ALL
  SELECT file_path, line_no, symbol, ts, open, high, low, close, volume, NULL
  FROM csv_rows WHERE file_path NOT IN (SELECT file_path FROM csv_rows WHERE bad)
),
fnum AS (
  SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY ts, row_no) - 1 AS rn,
         count(*) OVER (PARTITION BY file_path) AS n,
         sum(volume) OVER (PARTITION BY file_path) AS total_volume
  FROM file_series
),
ftr AS (
  SELECT *, CASE WHEN rn > 0 THEN greatest(high - low, abs(high - lag(close) OVER w), abs(low - lag(close) OVER w)) END AS tr,
         max(high) OVER (PARTITION BY file_path ORDER BY rn ROWS BETWEEN 12 PRECEDING AND 12 FOLLOWING) AS around,
         min(close) OVER (PARTITION BY file_path ORDER BY rn ROWS BETWEEN 1 FOLLOWING AND 12 FOLLOWING) AS flow,
         max(high) OVER (PARTITION BY file_path ORDER BY rn ROWS BETWEEN 1 FOLLOWING AND 12 FOLLOWING) AS fhigh
  FROM fnum WINDOW w AS (PARTITION BY file_path ORDER BY rn)
),
frec AS (
  SELECT file_path, rn, volume AS ev20, close AS ec50, CAST(NULL AS DOUBLE) AS atr FROM ftr WHERE rn = 0
  UNION ALL
  SELECT b.file_path, b.rn, (2.0/21) * b.volume + (1 - 2.0/21) * r.ev20, (2.0/51) * b.close + (1 - 2.0/51) * r.ec50,
         CASE WHEN b.rn = 1 THEN b.tr ELSE (2.0/15) * b.tr + (1 - 2.0/15) * r.atr END
  FROM frec r JOIN ftr b ON b.file_path = r.file_path AND b.rn = r.rn + 1
),
labelled_files AS (
  SELECT b.file_path, b.row_no, b.symbol, b.ts, b.open, b.high, b.low, b.close, b.volume,
         CASE WHEN b.taker_buy_volume IS NULL OR NOT (b.total_volume > 0) THEN 0.5
              ELSE least(greatest(b.taker_buy_volume / (b.volume + 1e-8), 0), 1) END AS taker_ratio,
         ln(1 + b.volume / (e.ev20 + 1e-5)) AS vol_ratio,
         (b.high - greatest(b.open, b.close)) / (b.high - b.low + 1e-5) AS upper_wick_ratio,
         CASE WHEN b.rn > 0 THEN (b.close - e.ec50) / (e.atr + 1e-5) END AS overextension,
         e.atr / (abs(b.close) + 1e-8) * 100 AS atr_pct,
         (b.rn >= 12 AND b.rn <= b.n - 13 AND b.high = b.around) AS is_peak,
         CASE WHEN b.high <> 0 THEN (b.high - b.flow) / b.high * 100 END AS d,
         CASE WHEN b.high <> 0 THEN (b.fhigh - b.high) / b.high * 100 END AS u
  FROM ftr b JOIN frec e ON e.file_path = b.file_path AND e.rn = b.rn
)"""

BUILD_LABELED_DATASET_SQL = "WITH RECURSIVE " + LABELED_FILES_CTE + """
SELECT file_path, row_no, symbol, ts, open, high, low, close, volume, taker_ratio, vol_ratio, upper_wick_ratio,
       overextension, (CASE WHEN is_peak AND d >= 3.0 AND u <= 0.8 THEN 1 ELSE 0 END)::BIGINT AS label,
       CASE WHEN is_peak THEN coalesce(d, 0) ELSE 0 END AS future_max_drop_pct
FROM labelled_files"""

BUILD_LABELED_DATASET_ATR_SQL = "WITH RECURSIVE " + LABELED_FILES_CTE + """
SELECT file_path, row_no, symbol, ts, open, high, low, close, volume, taker_ratio, vol_ratio, upper_wick_ratio,
       overextension, atr_pct,
       (CASE WHEN is_peak AND d >= 1.5 * greatest(atr_pct, 1e-5) AND u <= 0.4 * greatest(atr_pct, 1e-5)
             THEN 1 ELSE 0 END)::BIGINT AS label,
       CASE WHEN is_peak THEN coalesce(d, 0) ELSE 0 END AS future_max_drop_pct
FROM labelled_files"""

LABEL_SUMMARY_SQL = "WITH RECURSIVE " + LABELED_FILES_CTE + """,
labels AS (SELECT file_path, CASE WHEN is_peak AND d >= 3.0 AND u <= 0.8 THEN 1 ELSE 0 END AS label FROM labelled_files)
SELECT file_path, count(*)::BIGINT AS n_rows, coalesce(sum(label), 0)::BIGINT AS signals,
       CASE WHEN count(*) > 0 THEN sum(label) / count(*) * 100 END AS signal_pct
FROM labels GROUP BY ROLLUP (file_path)"""


# Training table per source (kline folder or CSV file): rows with a time, each column filled forward along
# (ts, file, row) and then backward; a still missing amount comes from volume and the mean price.
LOAD_DATASET_SQL = "WITH " + KLINE_ROWS_CTE + "," + CSV_ROWS_CTE + """,
sources AS (
  SELECT regexp_extract(file_path, '^(.*)/[^/]*$', 1) AS source, file_path, rec_no AS row_no, ts,
         open, high, low, close, volume, quote_volume AS amount FROM kline_typed
  UNION ALL
  SELECT file_path, file_path, line_no, ts, open, high, low, close, volume, amount FROM csv_typed
),
filled AS (
  SELECT source, ts,
         coalesce(last_value(open IGNORE NULLS) OVER f, first_value(open IGNORE NULLS) OVER b) AS open,
         coalesce(last_value(high IGNORE NULLS) OVER f, first_value(high IGNORE NULLS) OVER b) AS high,
         coalesce(last_value(low IGNORE NULLS) OVER f, first_value(low IGNORE NULLS) OVER b) AS low,
         coalesce(last_value(close IGNORE NULLS) OVER f, first_value(close IGNORE NULLS) OVER b) AS close,
         coalesce(last_value(volume IGNORE NULLS) OVER f, first_value(volume IGNORE NULLS) OVER b) AS volume,
         coalesce(last_value(amount IGNORE NULLS) OVER f, first_value(amount IGNORE NULLS) OVER b) AS amount
  FROM sources WHERE ts IS NOT NULL
  WINDOW f AS (PARTITION BY source ORDER BY ts, file_path, row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         b AS (PARTITION BY source ORDER BY ts, file_path, row_no ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT source, ts AS timestamps, open, high, low, close, volume,
       coalesce(amount, volume * (open + high + low + close) / 4) AS amount
FROM filled"""


# Report of the written bar table: rows and first and last bar per symbol.
WRITE_CANDLES_SQL = "WITH " + CANDLE_BARS_CTE + """
SELECT symbol, count(*)::BIGINT AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts FROM candle_bars GROUP BY symbol"""


# Strided window starts, 1000 per symbol and split, over each split renumbered from 0; windows of 461 bars.
SAMPLE_WINDOWS_STRIDED_SQL = "WITH " + CANDLE_BARS_CTE + _numbered("candle_bars") + """,
splits AS (
  SELECT symbol, ts,
         CASE WHEN rn < floor(n * 0.7::DOUBLE) THEN 'train' WHEN rn < floor(n * (0.7::DOUBLE + 0.15::DOUBLE)) THEN 'val'
              ELSE 'test' END AS split
  FROM numbered
),
parts AS (
  SELECT symbol, split, ts, row_number() OVER (PARTITION BY symbol, split ORDER BY ts) - 1 AS prn,
         count(*) OVER (PARTITION BY symbol, split) AS pn
  FROM splits WHERE split IN ('train', 'val')
),
sizes AS (SELECT DISTINCT symbol, split, pn - 461 + 1 AS m FROM parts WHERE pn - 461 + 1 > 0),
starts AS (
  SELECT symbol, split, idx,
         CASE WHEN split = 'train' THEN (idx * 9973 + 104729) % m ELSE idx % m END AS start_rn
  FROM sizes, range(0, 1000) t(idx)
)
SELECT s.symbol, s.split, s.idx::INT AS idx, s.start_rn::BIGINT AS start_rn, p.ts AS start_ts
FROM starts s JOIN parts p ON p.symbol = s.symbol AND p.split = s.split AND p.prn = s.start_rn"""


# Latest score per run and symbol on an existing bar, as a short decision at threshold 0.80 with order texts.
SIGNAL_DECISIONS_SQL = "WITH " + CANDLE_BARS_CTE + "," + SCORES_CTE + """,
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, symbol ORDER BY bar_time DESC) AS k FROM scores)
  WHERE k = 1
)
SELECT l.run_id, l.symbol, l.bar_time, round_even(l.prob, 4) AS short_probability,
       printf('%.1f%%', l.prob * 100) AS short_probability_pct, l.prob >= 0.80 AS is_short_signal,
       CASE WHEN l.prob >= 0.80 THEN 'OPEN_SHORT_POSITION' ELSE 'NO_SIGNAL' END AS signal_action,
       b.close AS latest_close, b.high AS latest_high,
       printf('%.4f (-3.5%%)', b.close * 0.965) AS suggested_take_profit,
       printf('%.4f (+0.8%%)', b.high * 1.008) AS suggested_stop_loss
FROM latest l JOIN candle_bars b ON b.symbol = l.symbol AND b.ts = l.bar_time"""


# Response records of answered requests: rounded summary fields and the final path as ordered candles.
NEST_FORECASTS_SQL = "WITH RECURSIVE " + SUMMARY_CTE + """,
future AS (""" + FUTURE_TIMESTAMPS_SQL + """),
candles AS (
  SELECT p.forecast_id,
         list({'openTime': epoch_ms(f.ts), 'datetime': strftime(f.ts, '%Y-%m-%d %H:%M:%S') || '+00:00',
               'open': round_even(p.open, 8), 'high': round_even(p.high, 8), 'low': round_even(p.low, 8),
               'close': round_even(p.close, 8), 'volume': round_even(p.volume, 2)} ORDER BY p.step) AS forecasted_candles
  FROM final_paths p JOIN future f ON f.forecast_id = p.forecast_id AND f.step = p.step
  GROUP BY p.forecast_id
)
SELECT j.request_id, j.forecast_id, j.symbol, j.timeframe, s.latest_close, s.forecasted_close,
       round_even(s.variance_pct, 2) AS variance_pct, printf('%+.2f%%', round_even(s.variance_pct, 2)) AS variance_display,
       s.trend_direction, round_even(s.gap_pct, 2) AS gap_pct, c.forecasted_candles
FROM forecast_jobs j JOIN summary s ON s.forecast_id = j.forecast_id
LEFT JOIN candles c ON c.forecast_id = j.forecast_id
WHERE j.request_id IS NOT NULL"""


ORACLE_SQL = {
    "nest_forecasts": NEST_FORECASTS_SQL,
    "signal_decisions": SIGNAL_DECISIONS_SQL,
    "write_candles": WRITE_CANDLES_SQL,
    "load_dataset": LOAD_DATASET_SQL,
    "clean_dataset_report": CLEAN_DATASET_REPORT_SQL,
    "build_clean_dataset": BUILD_CLEAN_DATASET_SQL,
    "candle_bars": CANDLE_BARS_SQL,
    "scan_candle_tree": SCAN_CANDLE_TREE_SQL,
    "read_candle_csv": READ_CANDLE_CSV_SQL,
    "dedup_candles": DEDUP_CANDLES_SQL,
    "resample_ohlcv": RESAMPLE_OHLCV_SQL,
    "hourly_reversal_counts": HOURLY_REVERSAL_COUNTS_SQL,
    "ema": EMA_SQL,
    "atr": ATR_SQL,
    "flag_price_jumps": FLAG_PRICE_JUMPS_SQL,
    "label_reversals": LABEL_REVERSALS_SQL,
    "split_chronological": SPLIT_CHRONOLOGICAL_SQL,
    "profile_candles": PROFILE_CANDLES_SQL,
    "validate_series": VALIDATE_SERIES_SQL,
    "calendar_features": CALENDAR_FEATURES_SQL,
    "filter_time_range": FILTER_TIME_RANGE_SQL,
    "local_peaks": LOCAL_PEAKS_SQL,
    "split_holdout": SPLIT_HOLDOUT_SQL,
    "tokenize_table": TOKENIZE_TABLE_SQL,
    "classification_metrics": CLASSIFICATION_METRICS_SQL,
    "focal_loss": FOCAL_LOSS_SQL,
    "roc_auc": ROC_AUC_SQL,
    "codebook_usage": CODEBOOK_USAGE_SQL,
    "future_timestamps": FUTURE_TIMESTAMPS_SQL,
    "signal_outcomes": SIGNAL_OUTCOMES_SQL,
    "backtest_short_trades": BACKTEST_SHORT_TRADES_SQL,
    "threshold_sweep": THRESHOLD_SWEEP_SQL,
    "latest_context": LATEST_CONTEXT_SQL,
    "select_best_model": SELECT_BEST_MODEL_SQL,
    "filter_candidates": FILTER_CANDIDATES_SQL,
    "next_token_pairs": NEXT_TOKEN_PAIRS_SQL,
    "label_reversals_atr": LABEL_REVERSALS_ATR_SQL,
    "signal_outcomes_atr": SIGNAL_OUTCOMES_ATR_SQL,
    "flag_illiquid_runs": FLAG_ILLIQUID_RUNS_SQL,
    "flag_stagnant_runs": FLAG_STAGNANT_RUNS_SQL,
    "split_segments": SPLIT_SEGMENTS_SQL,
    "context_asof": CONTEXT_ASOF_SQL,
    "gather_windows": GATHER_WINDOWS_SQL,
    "scale_zscore": SCALE_ZSCORE_SQL,
    "scale_logreturn": SCALE_LOGRETURN_SQL,
    "scale_robust": SCALE_ROBUST_SQL,
    "clip_scaled": CLIP_SCALED_SQL,
    "chunk_windows": CHUNK_WINDOWS_SQL,
    "unnest_candle_requests": UNNEST_CANDLE_REQUESTS_SQL,
    "validate_requests": VALIDATE_REQUESTS_SQL,
    "fill_gaps": FILL_GAPS_SQL,
    "find_breakouts": FIND_BREAKOUTS_SQL,
    "candle_indicators": CANDLE_INDICATORS_SQL,
    "unscale_zscore": UNSCALE_ZSCORE_SQL,
    "unscale_robust": UNSCALE_ROBUST_SQL,
    "unscale_logreturn": UNSCALE_LOGRETURN_SQL,
    "ensemble_quantiles": ENSEMBLE_QUANTILES_SQL,
    "ensemble_center": ENSEMBLE_CENTER_SQL,
    "regime_vector": REGIME_VECTOR_SQL,
    "ensemble_regime_aligned": ENSEMBLE_REGIME_ALIGNED_SQL,
    "forecast_summary": FORECAST_SUMMARY_SQL,
    "forecast_error": FORECAST_ERROR_SQL,
    "audit_candles": AUDIT_CANDLES_SQL,
    "forecast_coverage": FORECAST_COVERAGE_SQL,
    "stream_clean_uploads": CLEAN_UPLOADS_SQL,
}
