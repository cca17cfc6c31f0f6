"""DuckDB reference queries for the gold-layer analytics."""

from tickstrata.plans.inputs_sql import VALID_WINDOWS, WINDOW_RETURNS

_STEPS = f"""{VALID_WINDOWS},
steps AS MATERIALIZED (
    SELECT *, row_number() OVER history AS step, lag(avg_price) OVER history AS earlier_price
    FROM series WINDOW history AS (PARTITION BY topic ORDER BY window_start))"""

FEED_GAPS = """
SELECT topic, lag(end_ts) OVER (PARTITION BY topic ORDER BY start_ts) AS gap_start,
    start_ts AS gap_end, date_diff('minute', gap_start, gap_end) AS missing_minutes
FROM gold_windows QUALIFY gap_start < gap_end"""

STALE_PRICE_RUNS = f"""
WITH {VALID_WINDOWS}
SELECT topic, min(window_start) AS run_start, max(window_start) + INTERVAL 1 MINUTE AS run_end,
    count(*) AS run_minutes, avg_price AS price, sum(total_volume) AS total_volume
FROM (
    SELECT *, minute_no - row_number() OVER (PARTITION BY topic, avg_price ORDER BY minute_no) AS run
    FROM series)
GROUP BY topic, avg_price, run HAVING count(*) >= 5"""

MINUTE_GRID_FILL = f"""
WITH {VALID_WINDOWS},
spaced AS (
    SELECT *, lead(minute_no) OVER (PARTITION BY topic ORDER BY minute_no) - minute_no AS lasts
    FROM series)
SELECT topic, window_start + to_minutes(age) AS window_start, avg_price,
    if(age = 0, total_volume, 0) AS total_volume, age::INTEGER AS age_minutes
FROM (SELECT *, unnest(range(least(coalesce(lasts, 1), 61))) AS age FROM spaced)"""

CHART_DOWNSAMPLE = f"""
WITH {VALID_WINDOWS},
placed AS (
    SELECT *, (500 * (minute_no - min(minute_no) OVER whole)
        // (max(minute_no) OVER whole - min(minute_no) OVER whole + 1))::INTEGER AS pixel
    FROM series WINDOW whole AS (PARTITION BY topic))
SELECT topic, window_start, pixel, avg_price FROM placed
QUALIFY 1 IN (
    row_number() OVER (PARTITION BY topic, pixel ORDER BY minute_no),
    row_number() OVER (PARTITION BY topic, pixel ORDER BY minute_no DESC),
    row_number() OVER (PARTITION BY topic, pixel ORDER BY avg_price, minute_no),
    row_number() OVER (PARTITION BY topic, pixel ORDER BY avg_price DESC, minute_no))"""

MOVING_AVERAGE_BANDS = f"""
WITH {VALID_WINDOWS}
SELECT topic, window_start, avg_price, (count(*) OVER frame)::INTEGER AS frame_windows,
    avg(avg_price) OVER frame AS moving_avg,
    moving_avg + 2 * stddev_pop(avg_price) OVER frame AS upper_band,
    moving_avg - 2 * stddev_pop(avg_price) OVER frame AS lower_band
FROM series WINDOW frame AS (PARTITION BY topic ORDER BY minute_no RANGE 19 PRECEDING)"""

REALIZED_VOLATILITY = f"""
WITH {WINDOW_RETURNS}
SELECT topic, window_start::DATE AS trade_date, count(*) AS return_count,
    sqrt(sum(ret * ret)) AS volatility, min(ret) AS worst_return, max(ret) AS best_return
FROM returns GROUP BY ALL"""

MAX_DRAWDOWN = f"""
WITH {VALID_WINDOWS},
falls AS (
    SELECT *, max(avg_price) OVER (PARTITION BY topic ORDER BY minute_no) AS peak_price,
        1 - avg_price / peak_price AS drawdown
    FROM series),
troughs AS (
    FROM falls QUALIFY row_number() OVER (PARTITION BY topic ORDER BY drawdown DESC, minute_no) = 1)
SELECT topic, drawdown,
    (SELECT min(window_start) FROM series s WHERE s.topic = t.topic AND s.avg_price = t.peak_price)
        AS peak_time,
    peak_price, window_start AS trough_time, avg_price AS trough_price,
    (SELECT min(window_start) FROM series s WHERE s.topic = t.topic AND s.minute_no > t.minute_no
        AND s.avg_price >= t.peak_price AND t.drawdown > 0) AS recovery_time
FROM troughs t"""

INTRADAY_SEASONALITY = f"""
WITH {WINDOW_RETURNS}
SELECT topic, hour(window_start)::INTEGER AS hour_of_day, count(*) AS window_count,
    avg(total_volume) AS mean_volume,
    sum(total_volume) / nullif(sum(sum(total_volume)) OVER (PARTITION BY topic), 0) AS volume_share,
    avg(abs(ret)) AS mean_abs_return
FROM moves GROUP BY topic, hour_of_day"""

VOLUME_SPIKES = f"""
WITH {VALID_WINDOWS}
SELECT topic, window_start, total_volume, len(baseline)::INTEGER AS baseline_windows,
    list_sort(baseline)[(len(baseline) + 1) // 2] AS median_volume,
    total_volume / median_volume AS spike_ratio
FROM (
    SELECT *, list(total_volume) OVER (PARTITION BY topic ORDER BY minute_no
        RANGE BETWEEN 60 PRECEDING AND 1 PRECEDING) AS baseline
    FROM series)
WHERE baseline_windows >= 10 AND median_volume > 0 AND total_volume > 5 * median_volume"""

EXPONENTIAL_AVERAGES = f"""
WITH RECURSIVE {_STEPS},
walk AS (
    SELECT *, avg_price AS ema_12, avg_price AS ema_26 FROM steps WHERE step = 1
    UNION ALL
    SELECT s.*, (2 * s.avg_price + 11 * w.ema_12) / 13, (2 * s.avg_price + 25 * w.ema_26) / 27
    FROM walk w JOIN steps s ON s.topic = w.topic AND s.step = w.step + 1)
SELECT topic, window_start, avg_price, ema_12, ema_26 FROM walk"""

RELATIVE_STRENGTH = f"""
WITH RECURSIVE {_STEPS},
walk AS (
    SELECT topic, max(step) AS step, max(window_start) AS window_start,
        avg(greatest(avg_price - earlier_price, 0)) AS gain,
        avg(greatest(earlier_price - avg_price, 0)) AS loss
    FROM steps WHERE step BETWEEN 2 AND 15 GROUP BY topic HAVING count(*) = 14
    UNION ALL
    SELECT s.topic, s.step, s.window_start,
        (13 * gain + greatest(avg_price - earlier_price, 0)) / 14,
        (13 * loss + greatest(earlier_price - avg_price, 0)) / 14
    FROM walk w JOIN steps s ON s.topic = w.topic AND s.step = w.step + 1)
SELECT topic, window_start, if(gain + loss = 0, 50, 100 * gain / (gain + loss)) AS rsi FROM walk"""

CUSUM_EVENTS = f"""
WITH RECURSIVE {_STEPS},
walk AS (
    SELECT topic, step, window_start, 0e0 AS up, 0e0 AS down FROM steps WHERE step = 1
    UNION ALL
    SELECT s.topic, s.step, s.window_start,
        greatest(0, if(greatest(up, down) > 1e-2, 0, up) + ln(avg_price / earlier_price)),
        greatest(0, if(greatest(up, down) > 1e-2, 0, down) - ln(avg_price / earlier_price))
    FROM walk w JOIN steps s ON s.topic = w.topic AND s.step = w.step + 1)
SELECT topic, window_start, row_number() OVER (PARTITION BY topic ORDER BY step) AS event_no,
    if(up > 1e-2, 'up', 'down') AS direction, greatest(up, down) AS drift
FROM walk WHERE greatest(up, down) > 1e-2"""

TOP_MOVERS = f"""
WITH {VALID_WINDOWS},
days AS (
    SELECT topic, window_start::DATE AS trade_date, arg_min(avg_price, minute_no) AS first_price,
        arg_max(avg_price, minute_no) AS last_price, last_price / first_price AS price_ratio,
        sum(total_volume) AS total_volume
    FROM series GROUP BY topic, trade_date)
SELECT trade_date, if(price_ratio > 1, 'gainer', 'loser') AS side,
    (row_number() OVER (PARTITION BY trade_date, side ORDER BY abs(price_ratio - 1) DESC, topic))
        ::INTEGER AS place,
    topic, first_price, last_price, price_ratio, total_volume
FROM days WHERE price_ratio <> 1 QUALIFY place <= 5"""

MARKET_BETA = f"""
WITH {WINDOW_RETURNS}
SELECT topic, count(*) AS minute_count,
    if(min(market) < max(market), regr_slope(ret, market), NULL) AS beta,
    if(min(market) < max(market) AND min(ret) < max(ret), corr(ret, market), NULL) AS correlation
FROM (
    SELECT *, avg(ret) OVER (PARTITION BY minute_no) AS market FROM returns
    QUALIFY count(*) OVER (PARTITION BY minute_no) >= 2)
GROUP BY topic HAVING count(*) >= 30"""

CORRELATED_PEERS = f"""
WITH {WINDOW_RETURNS},
pairs AS (
    SELECT a.topic, b.topic AS peer_topic, count(*) AS shared_minutes, corr(a.ret, b.ret) AS correlation
    FROM returns a JOIN returns b ON a.minute_no = b.minute_no AND a.topic <> b.topic
    GROUP BY a.topic, b.topic
    HAVING count(*) >= 30 AND min(a.ret) < max(a.ret) AND min(b.ret) < max(b.ret))
SELECT topic,
    (row_number() OVER (PARTITION BY topic ORDER BY correlation::DECIMAL(13, 12) DESC, peer_topic))
        ::INTEGER AS place,
    peer_topic, shared_minutes, correlation
FROM pairs QUALIFY place <= 3"""

_TRAILING_MEANS = " UNION ALL ".join(
    f"""SELECT topic, step, avg_price, {span} AS span,
        avg(avg_price) OVER (PARTITION BY topic ORDER BY step ROWS {span - 1} PRECEDING) AS mean FROM steps"""
    for span in (5, 10, 20, 50, 100, 200)
)

CROSSOVER_BACKTEST = f"""
WITH {_STEPS}, means AS ({_TRAILING_MEANS}),
signals AS (
    SELECT topic, step, f.avg_price, f.span AS fast_span, s.span AS slow_span,
        step >= s.span AND f.mean > 1.0001::DOUBLE * s.mean AS signal
    FROM means f JOIN means s USING (topic, step) WHERE f.span <= 20 AND s.span >= 50),
moves AS (
    SELECT *, lag(signal, 1, false) OVER rule <> lag(signal, 2, false) OVER rule AS switches,
        CASE WHEN lag(signal, 2) OVER rule THEN avg_price / lag(avg_price) OVER rule ELSE 1 END AS growth
    FROM signals WINDOW rule AS (PARTITION BY topic, fast_span, slow_span ORDER BY step)),
valued AS (
    SELECT *, product(growth * CASE WHEN switches THEN 0.999 ELSE 1 END)
        OVER (PARTITION BY topic, fast_span, slow_span ORDER BY step) AS equity
    FROM moves),
peaked AS (SELECT *, max(equity) OVER (PARTITION BY topic, fast_span, slow_span ORDER BY step) AS peak FROM valued)
SELECT topic, fast_span, slow_span, count(*) FILTER (switches) AS trades, arg_max(equity, step) AS final_equity,
    max(1 - equity / peak) AS worst_drawdown
FROM peaked GROUP BY ALL"""

VALUE_AT_RISK_BACKTEST = f"""
WITH {VALID_WINDOWS},
losses AS (
    SELECT w.topic, w.window_start::DATE AS trade_date, 1 - w.avg_price / b.avg_price AS loss
    FROM series w JOIN series b ON b.topic = w.topic AND b.minute_no = w.minute_no - 1),
histories AS (SELECT topic, trade_date + unnest([1, 2, 3, 4, 5]) AS trade_date, loss FROM losses),
tails AS (
    SELECT *, count(*) OVER day AS history_count FROM histories WINDOW day AS (PARTITION BY topic, trade_date)
    QUALIFY row_number() OVER (PARTITION BY topic, trade_date ORDER BY loss DESC) <= ceil(history_count / 100)),
estimates AS (
    SELECT topic, trade_date, history_count, min(loss) AS value_at_risk, avg(loss) AS expected_shortfall
    FROM tails WHERE history_count >= 100 GROUP BY ALL)
SELECT estimates.*, count(*) AS minute_count, count(*) FILTER (loss > value_at_risk) AS breaches
FROM estimates JOIN losses USING (topic, trade_date) GROUP BY ALL"""
