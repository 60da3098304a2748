"""DuckDB SQL that reproduces the final results of :mod:`voltledger.plans.streams`."""

from voltledger.plans.anomalies_sql import ALL_BASELINES
from voltledger.plans.deliveries_sql import LATEST_STAGED, VALID_STAGED
from voltledger.plans.loading_sql import KEYED_FILE_READINGS
from voltledger.plans.overview_sql import KPI_AGGREGATES
from voltledger.plans.readings_sql import (
    CLEAN_READINGS,
    UNPIVOT_INDICATORS,
    KEY,
    VALID_FACTS,
)

STREAM_INBOX_FILES = f"""
SELECT distributor, ref_year, ref_month, indicator, count(DISTINCT file_name) AS n_files,
    count(*) AS n_readings, avg(value) AS mean_value
FROM ({KEYED_FILE_READINGS}) GROUP BY ALL
"""

STREAM_FEED_TO_TABLE = VALID_FACTS

STREAM_YEARLY_KPIS = f"""
SELECT distributor, ref_year, indicator, {KPI_AGGREGATES}
FROM (SELECT distributor, ref_year, {UNPIVOT_INDICATORS} FROM ({LATEST_STAGED})) GROUP BY ALL
"""

STREAM_ANOMALY_ALERTS = f"""
SELECT staged_id, indicator, {KEY}, value, hist_mean, hist_std,
    (value - hist_mean) / (hist_std + 1e-6) AS z_score
FROM (SELECT staged_id, {KEY}, {UNPIVOT_INDICATORS} FROM ({VALID_STAGED}))
    JOIN ({ALL_BASELINES}) USING (distributor, set_id, indicator)
WHERE abs(z_score) > 2.5
"""

STREAM_FEED_DISAGREEMENTS = f"""
WITH readings AS (
    SELECT c.*, epoch_us(received_at) AS micros
    FROM ({CLEAN_READINGS}) c JOIN raw_readings USING (reading_id))
SELECT c.reading_id AS csv_reading_id, a.reading_id AS api_reading_id, {KEY}, indicator,
    c.value AS csv_value, a.value AS api_value
FROM readings c JOIN readings a USING ({KEY}, indicator)
WHERE c.feed = 'csv' AND a.feed = 'api' AND c.value <> a.value
    AND abs(c.micros - a.micros) <= 720 * 3600000000
"""

STREAM_INTAKE_MONITOR = f"""
SELECT feed, received_day, count(*) AS n_readings, count(*) FILTER (value IS NULL) AS n_dropped,
    count(*) FILTER (
        CASE WHEN ref_year BETWEEN 2000 AND 2025 AND ref_month BETWEEN 1 AND 12
        THEN received_day >= make_date(ref_year, ref_month, 1) + INTERVAL 3 MONTHS END)
        AS n_overdue,
    max(received_at) AS last_received_at
FROM (SELECT *, (received_at AT TIME ZONE 'UTC')::DATE AS received_day FROM raw_readings)
    LEFT JOIN ({CLEAN_READINGS}) USING (reading_id, feed)
GROUP BY ALL
"""
