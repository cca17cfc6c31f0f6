"""DuckDB reference queries for the tick analytics."""

from tickstrata.plans.inputs_sql import CLEAN_TICKS

OHLC_CANDLES = f"""
WITH {CLEAN_TICKS}
SELECT topic, date_trunc('minute', event_time) AS window_start,
    first(price ORDER BY event_time, price) AS open_price, max(price) AS high_price,
    min(price) AS low_price, last(price ORDER BY event_time, price) AS close_price,
    sum(volume) AS total_volume, sum(price * volume) / nullif(sum(volume), 0) AS vwap,
    count(*) AS tick_count
FROM ticks GROUP BY ALL"""

RUNNING_VWAP = f"""
WITH {CLEAN_TICKS}
SELECT DISTINCT ON (topic, window_start) topic, window_start, sum(volume) OVER today AS day_volume,
    sum(price * volume) OVER today / nullif(day_volume, 0) AS day_vwap
FROM (SELECT *, date_trunc('minute', event_time) AS window_start FROM ticks)
WINDOW today AS (PARTITION BY topic, event_time::DATE ORDER BY window_start)"""

TIME_WEIGHTED_PRICE = f"""
WITH {CLEAN_TICKS},
periods AS (
    SELECT topic, event_time AS since, avg(price) AS price,
        least(lead(event_time) OVER (PARTITION BY topic ORDER BY event_time),
            event_time + INTERVAL 10 MINUTE) AS until
    FROM ticks GROUP BY topic, event_time),
hours AS (
    SELECT *, unnest(range(date_trunc('hour', since), until, INTERVAL 1 HOUR)) AS hour_start
    FROM periods),
pieces AS (
    SELECT *, epoch_us(least(until, hour_start + INTERVAL 1 HOUR))
        - epoch_us(greatest(since, hour_start)) AS held
    FROM hours)
SELECT topic, hour_start, sum(held)::BIGINT AS covered_us, sum(price * held) / sum(held) AS twap
FROM pieces GROUP BY ALL"""

VOLUME_BARS = f"""
WITH {CLEAN_TICKS},
sized AS (
    SELECT *, event_time::DATE AS trade_date,
        (volume::VARCHAR::DECIMAL(28, 6) * 1000000)::HUGEINT AS units
    FROM ticks WHERE units > 0),
placed AS (
    SELECT *, 50 * (sum(units) OVER (PARTITION BY topic, trade_date
            ORDER BY event_time, price, units ROWS UNBOUNDED PRECEDING) - units)
        // sum(units) OVER (PARTITION BY topic, trade_date) AS bar
    FROM sized)
SELECT topic, trade_date, bar::INTEGER AS bar_no, min(event_time) AS first_time,
    max(event_time) AS last_time, first(price ORDER BY event_time, price) AS open_price,
    last(price ORDER BY event_time, price) AS close_price, count(*) AS tick_count,
    sum(units) / 1e6 AS total_volume
FROM placed GROUP BY ALL"""

VOLUME_PROFILE = f"""
WITH {CLEAN_TICKS}
SELECT topic, trade_date, band, pow(1001e-3, band) AS band_low, count(*) AS tick_count,
    sum(volume) AS total_volume,
    sum(volume) / nullif(sum(sum(volume)) OVER (PARTITION BY topic, trade_date), 0) AS volume_share
FROM (
    SELECT *, event_time::DATE AS trade_date, floor(ln(price) / ln(1001e-3))::BIGINT AS band FROM ticks)
GROUP BY topic, trade_date, band"""

ORDER_FLOW_IMBALANCE = f"""
WITH {CLEAN_TICKS},
trades AS (
    SELECT topic, event_time, sum(volume) AS volume,
        nullif(sign(max(price) - lag(max(price)) OVER (PARTITION BY topic ORDER BY event_time)), 0)
            AS change
    FROM ticks GROUP BY topic, event_time),
sided AS (
    SELECT *, last_value(change IGNORE NULLS) OVER (PARTITION BY topic ORDER BY event_time) AS side
    FROM trades)
SELECT topic, time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
    sum(if(side = 1, volume, 0)) AS buy_volume, sum(if(side = -1, volume, 0)) AS sell_volume,
    sum(if(side IS NULL, volume, 0)) AS unsigned_volume,
    buy_volume / nullif(buy_volume + sell_volume, 0) AS buy_share
FROM sided GROUP BY topic, window_start"""

ASOF_BENCHMARK_PRICE = f"""
WITH {CLEAN_TICKS},
busiest AS (SELECT topic FROM ticks GROUP BY topic ORDER BY count(*) DESC, topic LIMIT 1),
quotes AS (
    SELECT event_time AS quoted_at, avg(price) AS quoted FROM ticks SEMI JOIN busiest USING (topic)
    GROUP BY event_time)
SELECT topic, ts_text, price, volume, event_time,
    if(quoted_at + INTERVAL 10 MINUTE >= event_time, quoted_at, NULL) AS benchmark_time,
    if(benchmark_time IS NULL, NULL, quoted) AS benchmark_price,
    price / benchmark_price AS relative_price
FROM (FROM ticks ANTI JOIN busiest USING (topic)) ASOF LEFT JOIN quotes ON event_time >= quoted_at"""

PRICE_OUTLIERS = f"""
WITH {CLEAN_TICKS},
hourly AS (SELECT *, date_trunc('hour', event_time) AS hour_start FROM ticks),
centres AS (
    SELECT topic, hour_start, list_sort(list(price))[(count(*) + 1) // 2] AS median_price
    FROM hourly GROUP BY ALL HAVING count(*) >= 10),
spreads AS (
    SELECT topic, hour_start, median_price,
        list_sort(list(abs(price - median_price)))[(count(*) + 1) // 2] AS mad
    FROM hourly JOIN centres USING (topic, hour_start) GROUP BY ALL)
SELECT topic, ts_text, price, volume, event_time, median_price, mad
FROM hourly JOIN spreads USING (topic, hour_start)
WHERE mad > 0 AND abs(price - median_price) > 10 * mad"""
