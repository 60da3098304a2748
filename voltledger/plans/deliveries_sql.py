"""DuckDB reference SQL for the queries in :mod:`voltledger.plans.deliveries`."""

from voltledger.plans.overview_sql import KPI_AGGREGATES
from voltledger.plans.readings_sql import (
    UNPIVOT_INDICATORS,
    FACT_COLUMNS,
    IS_VALID,
    KEY,
)

_INDICATOR_COLUMNS_SQL = "ind_dec, ind_fec, ind_dic, ind_fic"
_IS_LATEST = f"row_number() OVER (PARTITION BY {KEY} ORDER BY staged_at DESC, staged_id DESC) = 1"

VALID_STAGED = f"""
SELECT DISTINCT * REPLACE (
    coalesce(ind_dec, 0) AS ind_dec, coalesce(ind_fec, 0) AS ind_fec,
    coalesce(ind_dic, 0) AS ind_dic, coalesce(ind_fic, 0) AS ind_fic)
FROM staged_months WHERE {IS_VALID}
"""

LATEST_STAGED = f"SELECT * FROM ({VALID_STAGED}) QUALIFY {_IS_LATEST}"

MERGE_SOURCES = f"""
SELECT staged_id, feed, {FACT_COLUMNS},
    count(DISTINCT staged_id) OVER (PARTITION BY {KEY}) - 1 AS n_replaced
FROM staged_months
QUALIFY row_number() OVER (
    PARTITION BY {KEY} ORDER BY feed = 'api' DESC, tax_id DESC, staged_id DESC) = 1
"""

VALIDATION_FAILURES = f"""
SELECT staged_id, 'ind_' || lower(indicator) AS column_name, load_id,
    'non_negative' AS check_name, value AS failure_value
FROM (SELECT staged_id, load_id, {UNPIVOT_INDICATORS} FROM staged_months) WHERE value < 0
UNION
SELECT staged_id, 'distributor', load_id, 'not_null', NULL
FROM staged_months WHERE distributor IS NULL
UNION
SELECT staged_id, 'ref_year', load_id, 'not_null', NULL FROM staged_months WHERE ref_year IS NULL
UNION
SELECT staged_id, 'ref_year', load_id, 'in_range', ref_year
FROM staged_months WHERE ref_year NOT BETWEEN 2000 AND 2025
"""

PUBLISH_VALID_LOADS = f"""
WITH verdicts AS (
    SELECT load_id, count(*) AS n_rows, count(*) FILTER (NOT {IS_VALID}) AS n_invalid,
        n_invalid = 0 AS published
    FROM (SELECT DISTINCT * FROM staged_months) GROUP BY load_id),
stored AS (
    SELECT load_id FROM staged_months JOIN verdicts USING (load_id) WHERE published
    QUALIFY {_IS_LATEST})
SELECT *, (SELECT count(*) FROM stored WHERE stored.load_id = verdicts.load_id) AS n_current
FROM verdicts
"""

UPSERT_STAGED_MONTHS = f"""
WITH winners AS ({LATEST_STAGED})
SELECT {FACT_COLUMNS}, staged_id FROM winners
UNION ALL
SELECT {FACT_COLUMNS}, NULL FROM set_months ANTI JOIN winners USING ({KEY})
"""

_CHANGED_COLUMN_EXPRS = ", ".join(
    f"CASE WHEN w.{name} <> s.{name} THEN '{name}' END"
    for name in ("tax_id", "set_name", "ind_dec", "ind_fec", "ind_dic", "ind_fic")
)

CHANGE_PREVIEW = f"""
SELECT {KEY}, staged_id,
    CASE WHEN s.tax_id IS NULL THEN 'insert' WHEN coalesce({_CHANGED_COLUMN_EXPRS}) IS NULL THEN 'same'
        ELSE 'update' END AS change_kind,
    CASE WHEN s.tax_id IS NOT NULL THEN concat_ws(',', {_CHANGED_COLUMN_EXPRS}) END AS changed_columns,
    s.ind_dec AS old_dec, w.ind_dec AS new_dec
FROM ({LATEST_STAGED}) w LEFT JOIN set_months s USING ({KEY})
"""

REVISION_HISTORY = f"""
WITH states AS (
    SELECT {KEY}, staged_at AS valid_from, {_INDICATOR_COLUMNS_SQL} FROM ({VALID_STAGED})
    QUALIFY staged_id = max(staged_id) OVER (PARTITION BY {KEY}, staged_at)
    UNION ALL
    SELECT {KEY}, NULL, {_INDICATOR_COLUMNS_SQL} FROM set_months),
changes AS (
    SELECT * FROM states
    QUALIFY [{_INDICATOR_COLUMNS_SQL}] IS DISTINCT FROM
        lag([{_INDICATOR_COLUMNS_SQL}]) OVER (PARTITION BY {KEY} ORDER BY valid_from NULLS FIRST))
SELECT {KEY}, (row_number() OVER versions)::INTEGER AS version_no, valid_from,
    lead(valid_from) OVER versions AS valid_to, {_INDICATOR_COLUMNS_SQL}
FROM changes WINDOW versions AS (PARTITION BY {KEY} ORDER BY valid_from NULLS FIRST)
"""

REFRESH_TOUCHED_KPIS = f"""
SELECT distributor, ref_year, indicator, {KPI_AGGREGATES}, count(staged_id) > 0 AS refreshed
FROM (SELECT distributor, ref_year, staged_id, {UNPIVOT_INDICATORS} FROM ({UPSERT_STAGED_MONTHS}))
GROUP BY ALL
"""

SELECTIONS_AS_OF = f"""
WITH asked AS (
    SELECT DISTINCT selection_id, selected_at, distributor, indicator_code, ref_year AS asked_year
    FROM selections),
versions AS (
    SELECT distributor, ref_year, valid_from, valid_to, {UNPIVOT_INDICATORS} FROM ({REVISION_HISTORY})),
seen AS MATERIALIZED (
    SELECT selection_id, indicator, ref_year, {KPI_AGGREGATES} FROM asked JOIN versions USING (distributor)
    WHERE coalesce(valid_from <= selected_at, true) AND coalesce(selected_at < valid_to, true)
    GROUP BY ALL),
menus AS (
    SELECT selection_id, max(ref_year) AS newest,
        list(indicator ORDER BY list_position(['DEC', 'FEC', 'DIC', 'FIC'], indicator))
            FILTER (worst_value > 0) AS offered
    FROM seen GROUP BY ALL),
resolved AS (
    SELECT selection_id, distributor, coalesce(indicator_code, offered[1]) AS indicator,
        coalesce(asked_year, newest) AS ref_year, newest IS NOT NULL AS known,
        coalesce(list_contains(offered, indicator), false) AS available
    FROM asked LEFT JOIN menus USING (selection_id)),
finals AS (
    SELECT distributor, indicator, ref_year, avg(value) AS final_mean
    FROM versions WHERE valid_to IS NULL GROUP BY ALL),
answers AS (
    SELECT selection_id, n_rows, mean_value, worst_value, best_value, final_mean
    FROM resolved JOIN seen USING (selection_id, indicator, ref_year)
        JOIN finals USING (distributor, indicator, ref_year)
    WHERE available)
SELECT selection_id, distributor, indicator, ref_year,
    CASE WHEN NOT known THEN 'unknown_distributor' WHEN NOT available THEN 'unavailable_indicator'
        WHEN n_rows IS NULL THEN 'no_year' ELSE 'ok' END AS status,
    n_rows, mean_value, worst_value, best_value, final_mean
FROM resolved LEFT JOIN answers USING (selection_id)
"""
