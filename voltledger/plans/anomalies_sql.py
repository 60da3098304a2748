"""DuckDB reference SQL for the queries in :mod:`voltledger.plans.anomalies`."""

from voltledger.plans.overview_sql import AVAILABLE_INDICATOR_VALUES, INDICATOR_VALUES

_STDDEV_EXPR = "CASE WHEN min(value) = max(value) THEN 0 ELSE stddev_samp(value) END"

SET_BASELINES = f"""
SELECT distributor, indicator, set_id, count(*) AS n_rows, avg(value) AS hist_mean,
    {_STDDEV_EXPR} AS hist_std
FROM ({AVAILABLE_INDICATOR_VALUES}) GROUP BY ALL
"""

ALL_BASELINES = f"""
SELECT distributor, indicator, set_id, avg(value) AS hist_mean, {_STDDEV_EXPR} AS hist_std
FROM ({INDICATOR_VALUES}) GROUP BY ALL
"""

SCORED_VALUES = f"""
SELECT distributor, indicator, set_id, ref_year, ref_month, set_name, value, hist_mean, hist_std,
    (value - hist_mean) / (hist_std + 1e-6) AS z_score
FROM ({INDICATOR_VALUES}) JOIN ({SET_BASELINES}) USING (distributor, indicator, set_id)
"""

SET_ANOMALIES = f"""
SELECT *, (row_number() OVER (PARTITION BY distributor, indicator, ref_year
    ORDER BY round(z_score, 6) DESC, set_id, ref_month))::INTEGER AS rank_no
FROM ({SCORED_VALUES}) WHERE abs(z_score) > 2.5
"""

WIDESPREAD_ANOMALY_MONTHS = f"""
SELECT distributor, indicator, ref_year, ref_month, count(*) AS n_sets,
    count(*) FILTER (z_score > 2.5) AS n_hit, 100 * n_hit / n_sets AS pct_hit, max(z_score) AS max_z
FROM ({SCORED_VALUES}) GROUP BY distributor, indicator, ref_year, ref_month HAVING n_hit >= 2
"""

ANOMALIES_AGAINST_PAST = f"""
WITH baselines AS (
    SELECT distributor, indicator, set_id, make_date(ref_year, ref_month, 1) AS month_start, value,
        count(*) OVER past AS n_past, avg(value) OVER past AS hist_mean,
        CASE WHEN min(value) OVER past = max(value) OVER past THEN 0
            ELSE stddev_samp(value) OVER past END AS hist_std
    FROM ({INDICATOR_VALUES}) WHERE ref_month BETWEEN 1 AND 12
    WINDOW past AS (PARTITION BY distributor, indicator, set_id ORDER BY ref_year, ref_month
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT *, (value - hist_mean) / (hist_std + 1e-6) AS z_score
FROM baselines WHERE n_past >= 12 AND abs(z_score) > 2.5
"""

CLIPPED_BASELINES = f"""
WITH RECURSIVE clipping AS (
    SELECT distributor, indicator, set_id, count(*) AS n_rows, list(value) AS kept, 0 AS n_rounds
    FROM ({AVAILABLE_INDICATOR_VALUES}) GROUP BY distributor, indicator, set_id
    UNION ALL
    SELECT distributor, indicator, set_id, n_rows, remaining, n_rounds + 1
    FROM (
        SELECT *, [v FOR v IN kept IF abs(v - m) / (s + 1e-6) <= 2.5] AS remaining
        FROM (
            SELECT *, list_avg(kept) AS m, coalesce(list_stddev_samp(kept), 0) AS s FROM clipping))
    WHERE len(remaining) < len(kept))
SELECT distributor, indicator, set_id, n_rows, len(kept) AS n_kept, n_rounds,
    list_avg(kept) AS clipped_mean,
    CASE WHEN list_min(kept) = list_max(kept) THEN 0 ELSE list_stddev_samp(kept) END AS clipped_std
FROM clipping QUALIFY n_rounds = max(n_rounds) OVER (PARTITION BY distributor, indicator, set_id)
"""

LEVEL_SHIFTS = f"""
WITH cuts AS (
    SELECT distributor, indicator, set_id, make_date(ref_year, ref_month, 1) AS month_start,
        count(*) OVER earlier AS n_before, avg(value) OVER earlier AS mean_before,
        count(*) OVER later AS n_after, avg(value) OVER later AS mean_after,
        n_before * var_pop(value) OVER earlier + n_after * var_pop(value) OVER later AS unexplained,
        count(*) OVER whole * var_pop(value) OVER whole AS total
    FROM ({INDICATOR_VALUES}) WHERE ref_month BETWEEN 1 AND 12
    WINDOW whole AS (PARTITION BY distributor, indicator, set_id),
        months AS (whole ORDER BY ref_year, ref_month),
        earlier AS (months ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        later AS (months ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
    QUALIFY min(value) OVER whole < max(value) OVER whole)
SELECT distributor, indicator, set_id, month_start, mean_before, mean_after,
    round(1 - unexplained / total, 6) AS explained_share
FROM cuts WHERE least(n_before, n_after) >= 12 AND explained_share >= 0.3
QUALIFY row_number() OVER (
    PARTITION BY distributor, indicator, set_id ORDER BY explained_share DESC, month_start) = 1
"""
