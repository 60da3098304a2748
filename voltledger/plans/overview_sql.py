"""DuckDB SQL equivalents of the queries in :mod:`voltledger.plans.overview`."""

from voltledger.plans.readings_sql import UNPIVOT_INDICATORS, KEY, trim_sql

KPI_AGGREGATES = """count(*) AS n_rows, avg(value) AS mean_value, max(value) AS worst_value,
    coalesce(min(value) FILTER (value > 0), 0) AS best_value"""

INDICATOR_VALUES = f"SELECT {KEY}, set_name, {UNPIVOT_INDICATORS} FROM set_months"

AVAILABLE_INDICATOR_VALUES = f"""
SELECT * FROM ({INDICATOR_VALUES}) QUALIFY max(value) OVER (PARTITION BY distributor, indicator) > 0
"""

OVERVIEW_REPORT = f"""
SELECT distributor, indicator, ref_year, {KPI_AGGREGATES} FROM ({AVAILABLE_INDICATOR_VALUES}) GROUP BY ALL
"""

ANNUAL_TREND = f"""
WITH years AS ({OVERVIEW_REPORT})
SELECT y.distributor, y.indicator, y.ref_year, y.mean_value,
    y.mean_value - p.mean_value AS yearly_change
FROM years y LEFT JOIN years p
    ON p.distributor = y.distributor AND p.indicator = y.indicator AND p.ref_year = y.ref_year - 1
"""

KPI_ROLLUP = f"""
SELECT indicator, grain, distributor, ref_year, n_rows, n_sets, mean_value, worst_value, best_value
FROM (
    SELECT indicator, distributor, ref_year, count(DISTINCT set_id) AS n_sets, {KPI_AGGREGATES},
        ['distributor_year', 'distributor', 'year', 'total'][grouping(distributor, ref_year) + 1]
            AS grain
    FROM ({AVAILABLE_INDICATOR_VALUES}) GROUP BY indicator, CUBE (distributor, ref_year))
"""

RESTORATION_TIMES = """
SELECT distributor, ref_year, count(*) FILTER (n_positive = 2) AS n_rows,
    count(*) FILTER (n_positive = 1) AS n_half_reported,
    sum(ind_dec) FILTER (n_positive = 2) / sum(ind_fec) FILTER (n_positive = 2) AS hours_per_outage
FROM (SELECT *, sign(ind_dec) + sign(ind_fec) AS n_positive FROM set_months) GROUP BY ALL
"""

FILTER_OPTIONS = f"""
SELECT distributor, 'indicator' AS kind, indicator AS choice,
    (row_number() OVER (PARTITION BY distributor
        ORDER BY list_position(['DEC', 'FEC', 'DIC', 'FIC'], indicator)))::INTEGER AS list_no
FROM ({INDICATOR_VALUES}) GROUP BY distributor, indicator HAVING sum(value) > 0
UNION ALL
SELECT distributor, 'year', ref_year::VARCHAR,
    (row_number() OVER (PARTITION BY distributor ORDER BY ref_year DESC))::INTEGER
FROM set_months GROUP BY distributor, ref_year
"""

_RESOLVED_SELECTIONS = f"""
WITH defaults AS (
    SELECT distributor, max(choice) FILTER (kind = 'indicator') AS first_indicator,
        (max(choice) FILTER (kind = 'year'))::INTEGER AS newest_year
    FROM ({FILTER_OPTIONS}) WHERE list_no = 1 GROUP BY ALL)
SELECT DISTINCT selection_id, distributor, coalesce(indicator_code, first_indicator) AS indicator,
    coalesce(ref_year, newest_year) AS ref_year, what_if_value, newest_year IS NOT NULL AS known
FROM selections LEFT JOIN defaults USING (distributor)
"""

SELECTION_KPIS = f"""
WITH kpis AS ({OVERVIEW_REPORT}),
offered AS (SELECT DISTINCT distributor, indicator, true AS available FROM kpis)
SELECT selection_id, distributor, indicator, ref_year,
    CASE WHEN NOT known THEN 'unknown_distributor'
        WHEN available IS NULL THEN 'unavailable_indicator'
        WHEN n_rows IS NULL THEN 'no_year' ELSE 'ok' END AS status,
    n_rows, mean_value, worst_value, best_value
FROM ({_RESOLVED_SELECTIONS}) LEFT JOIN offered USING (distributor, indicator)
    LEFT JOIN kpis USING (distributor, indicator, ref_year)
"""

WHAT_IF_PERCENTILES = f"""
WITH history AS ({AVAILABLE_INDICATOR_VALUES}),
sizes AS (
    SELECT distributor, indicator, count(*) AS n_history, avg(value) AS mean
    FROM history GROUP BY ALL),
requests AS (
    SELECT selection_id, distributor, indicator,
        CASE WHEN n_history > 0 THEN coalesce(what_if_value, round(mean, 9)) END AS candidate,
        n_history
    FROM ({_RESOLVED_SELECTIONS}) LEFT JOIN sizes USING (distributor, indicator))
SELECT *, 100 * (
    SELECT count(*) FROM history h
    WHERE h.distributor = r.distributor AND h.indicator = r.indicator AND h.value < r.candidate
) / n_history AS pct_below
FROM requests r
"""

EXACT_WHAT_IF_REQUESTS = f"""
SELECT DISTINCT selection_id, s.distributor, indicator_code, what_if_value, n_history, pct_below
FROM selections s JOIN ({WHAT_IF_PERCENTILES}) USING (selection_id)
WHERE indicator_code IS NOT NULL AND what_if_value IS NOT NULL AND n_history IS NOT NULL
"""

RECORD_PERCENTILES = f"""
SELECT distributor, indicator, set_id, ref_year, ref_month, value,
    100 * (rank() OVER (history ORDER BY value) - 1) / count(*) OVER history AS pct_below
FROM ({AVAILABLE_INDICATOR_VALUES}) WINDOW history AS (PARTITION BY distributor, indicator)
"""

KPI_CHANGE_DRIVERS = f"""
WITH years AS ({OVERVIEW_REPORT}),
shares AS (
    SELECT distributor, indicator, ref_year, set_id, avg(value) AS mean,
        count(*) / sum(count(*)) OVER (PARTITION BY distributor, indicator, ref_year) AS part
    FROM ({AVAILABLE_INDICATOR_VALUES}) GROUP BY distributor, indicator, ref_year, set_id),
compared AS (
    SELECT distributor, indicator, ref_year, set_id, coalesce(s.part, 0) AS share,
        coalesce(p.part, 0) AS prior_share, s.mean AS mean_value, p.mean AS prior_mean
    FROM shares s FULL JOIN (SELECT * REPLACE (ref_year + 1 AS ref_year) FROM shares) p
        USING (distributor, indicator, ref_year, set_id)),
effects AS (
    SELECT compared.*, share * (mean_value - prior_mean) AS own,
        (share - prior_share) * (coalesce(prior_mean, mean_value) - overall) AS mix
    FROM compared SEMI JOIN years USING (distributor, indicator, ref_year)
        JOIN (SELECT distributor, indicator, ref_year + 1 AS ref_year, mean_value AS overall
              FROM years) USING (distributor, indicator, ref_year))
SELECT * EXCLUDE (own, mix), if(abs(own) >= 1e-12, own, 0) AS own_effect,
    if(abs(mix) >= 1e-12, mix, 0) AS mix_effect
FROM effects
"""

CONSUMER_WEIGHTED_HISTORY = f"""
WITH counts AS (
    SELECT {trim_sql("set_id")} AS counted_set, ref_year * 12 + ref_month AS counted_month,
        arg_max(n_consumers, count_id) AS n
    FROM consumer_counts WHERE n_consumers > 0 AND ref_month BETWEEN 1 AND 12 GROUP BY ALL),
weighted AS (
    SELECT *, CASE WHEN ref_month BETWEEN 1 AND 12 AND month_no - counted_month < 12 THEN n END AS w
    FROM (SELECT *, ref_year * 12 + ref_month AS month_no FROM ({INDICATOR_VALUES}))
        ASOF LEFT JOIN counts ON set_id = counted_set AND month_no >= counted_month)
SELECT distributor, ref_year, indicator, count(*) AS n_rows, count(w) AS n_weighted,
    avg(value) AS mean_value, sum(value * w) / sum(w) AS weighted_mean
FROM weighted GROUP BY ALL
"""
