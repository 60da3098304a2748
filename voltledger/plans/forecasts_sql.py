"""DuckDB reference SQL for the results in :mod:`voltledger.plans.forecasts` that need no fitting."""

from voltledger.plans.deliveries_sql import LATEST_STAGED, UPSERT_STAGED_MONTHS
from voltledger.plans.histories_sql import DATED_FACTS, LONG_SERIES, snap_to_zero
from voltledger.plans.overview_sql import INDICATOR_VALUES
from voltledger.plans.readings_sql import UNPIVOT_INDICATORS

FORECAST_ELIGIBILITY = f"""
SELECT distributor, min(month_start) AS first_month, max(month_start) AS last_month,
    coalesce(datediff('month', first_month, last_month) + 1, 0)::INTEGER AS n_months,
    count(DISTINCT month_start)::INTEGER AS n_observed, n_months >= 24 AS eligible
FROM (SELECT DISTINCT distributor FROM set_months) LEFT JOIN ({DATED_FACTS}) USING (distributor)
GROUP BY distributor
"""

# One-step prediction from differences w and residuals e (newest last), using TYPICAL_COEFFICIENTS.
_NEXT_DIFFERENCE_EXPR = "0.3 * w[-1] + 0.1 * w[-12] - 0.03 * w[-13] - 0.8 * e[-1] - 0.7 * e[-12] + 0.56 * e[-13]"
_INITIAL_LAGS = "list_resize([]::DOUBLE[], 13, 0)"

FORECAST_WITH_GIVEN_MODEL = f"""
WITH RECURSIVE walk AS (
    SELECT distributor, indicator, max(month_start) AS last_month, count(*) AS n, 13 AS t,
        list(value ORDER BY month_start) AS y, {_INITIAL_LAGS} AS w, {_INITIAL_LAGS} AS e
    FROM ({LONG_SERIES}) GROUP BY distributor, indicator
    UNION ALL
    SELECT distributor, indicator, last_month, n, t + 1,
        CASE WHEN t < n THEN y ELSE list_append(y, base + expected) END,
        list_append(w, coalesce(y[t + 1] - base, expected)),
        list_append(e, coalesce(y[t + 1] - base - expected, 0))
    FROM (SELECT *, y[t] + y[t - 11] - y[t - 12] AS base, {_NEXT_DIFFERENCE_EXPR} AS expected FROM walk)
    WHERE t < n + 12),
ahead AS (
    SELECT distributor, indicator, last_month, unnest(range(1, 13))::INTEGER AS step,
        unnest(y[n + 1:]) AS mean, list_dot_product(e, e) / (n - 13) AS noise
    FROM walk WHERE t = n + 12),
-- Within a year, a shock of 1 has moved y by 1 + (phi + theta)(1 + phi + ...) after each month.
margins AS (
    SELECT *, 1.959964 * sqrt(noise * sum(pow(1 - 0.5 * (1 - pow(0.3, step - 1)) / 0.7, 2))
        OVER (PARTITION BY distributor, indicator ORDER BY step)) AS margin
    FROM ahead)
SELECT distributor, indicator, step, (last_month + to_months(step))::DATE AS month_start,
    {snap_to_zero("mean")} AS forecast, {snap_to_zero("mean - margin")} AS lower_bound,
    {snap_to_zero("mean + margin")} AS upper_bound
FROM margins
"""

SET_SERIES_SPANS = f"""
SELECT distributor, indicator, set_id, min(value) AS low, max(value) AS high,
    max(ref_year * 12 + ref_month) - min(ref_year * 12 + ref_month) + 1 AS n_months
FROM ({INDICATOR_VALUES}) WHERE ref_month BETWEEN 1 AND 12 GROUP BY ALL HAVING high > 0
"""

DELIVERED_MEANS = f"""
SELECT distributor, indicator, make_date(ref_year, ref_month, 1) AS month_start,
    count(*) AS n_rows, avg(value) AS actual
FROM (SELECT distributor, ref_year, ref_month, {UNPIVOT_INDICATORS} FROM ({LATEST_STAGED}))
WHERE ref_month BETWEEN 1 AND 12 GROUP BY ALL
"""

MONTH_AFTER_DELIVERIES = f"""
SELECT distributor, (max(make_date(ref_year, ref_month, 1)) + INTERVAL 1 MONTH)::DATE AS month_start
FROM ({UPSERT_STAGED_MONTHS}) WHERE ref_month BETWEEN 1 AND 12 GROUP BY ALL
"""
