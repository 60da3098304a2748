"""DuckDB SQL equivalents of the queries in :mod:`voltledger.plans.stored`."""

from voltledger.plans.anomalies_sql import SET_ANOMALIES
from voltledger.plans.deliveries_sql import UPSERT_STAGED_MONTHS
from voltledger.plans.histories_sql import MONTHLY_SERIES
from voltledger.plans.loading_sql import FULL_LOAD
from voltledger.plans.overview_sql import (
    FILTER_OPTIONS,
    OVERVIEW_REPORT,
    SELECTION_KPIS,
)
from voltledger.plans.rankings_sql import (
    EXTREME_SET_HISTORY,
    SET_ANALYSIS_REPORT,
    WORST_AND_BEST_SETS,
)
from voltledger.plans.readings_sql import FACT_COLUMNS, KEY, trim_sql

LIST_DISTRIBUTORS = f"""
SELECT name AS distributor, (row_number() OVER (ORDER BY name))::INTEGER AS list_no,
    count(DISTINCT spelling) AS n_spellings
FROM (SELECT {trim_sql("distributor")} AS name, distributor AS spelling FROM set_months)
WHERE name <> '' GROUP BY name
"""

EXPORT_DISTRIBUTOR_CSV = """
SELECT *, CASE WHEN ref_month BETWEEN 1 AND 12 THEN make_date(ref_year, ref_month, 1) END
    AS month_start
FROM set_months
"""

READ_ONE_DISTRIBUTOR = f"""
SELECT * FROM ({EXPORT_DISTRIBUTOR_CSV})
WHERE distributor = (
    SELECT distributor FROM set_months GROUP BY ALL ORDER BY count(*) DESC, distributor LIMIT 1)
"""

_REPORTS = {
    "filter_options": FILTER_OPTIONS,
    "overview_report": OVERVIEW_REPORT,
    "set_analysis_report": SET_ANALYSIS_REPORT,
    "set_anomalies": SET_ANOMALIES,
    "extreme_set_history": EXTREME_SET_HISTORY,
    "monthly_series": MONTHLY_SERIES,
    "monthly_forecast": f"""
        SELECT distributor, unnest(range(12)) FROM ({MONTHLY_SERIES})
        GROUP BY distributor, indicator""",
}

REFRESH_ALL_REPORTS = " UNION ALL ".join(f"""
    SELECT '{name}' AS report_name, d.distributor, count(r.distributor) AS n_rows
    FROM (SELECT DISTINCT distributor FROM set_months) d
        LEFT JOIN ({report_sql}) r ON r.distributor = d.distributor
    GROUP BY d.distributor""" for name, report_sql in _REPORTS.items())

_REPORT_METRIC_COLUMNS = {
    "overview_report": "mean_value",
    "set_analysis_report": "mean_value",
    "extreme_set_history": "mean_value",
    "set_anomalies": "value",
    "monthly_series": "value",
}

_CLOSED_REPORTS = " UNION ALL ".join(f"""
    SELECT '{name}' AS report_name, d.distributor, count(r.distributor) AS n_rows,
        sum({_REPORT_METRIC_COLUMNS.get(name, "NULL::DOUBLE")}) AS value_sum,
        d.distributor IN (SELECT distributor FROM accepted) AS refreshed
    FROM (SELECT DISTINCT distributor FROM closed) d
        LEFT JOIN ({report_sql.replace("set_months", "closed")}) r ON r.distributor = d.distributor
    GROUP BY d.distributor""" for name, report_sql in _REPORTS.items())

MONTHLY_CLOSE = f"""
WITH accepted AS MATERIALIZED (SELECT {FACT_COLUMNS} FROM ({FULL_LOAD}) WHERE published),
closed AS MATERIALIZED (
    FROM accepted UNION ALL SELECT {FACT_COLUMNS} FROM set_months ANTI JOIN accepted USING ({KEY}))
{_CLOSED_REPORTS}
"""

SERVE_SET_LISTS = f"""
SELECT selection_id, distributor, indicator, ref_year, status, side, rank_no, set_id, set_name,
    lists.mean_value
FROM ({SELECTION_KPIS})
    LEFT JOIN ({WORST_AND_BEST_SETS}) lists USING (distributor, indicator, ref_year)
"""

EXPORT_DOWNLOAD_INDEX = f"""
SELECT distributor, distributor || '_dados_completos.csv' AS download_name, count(*) AS n_rows,
    count(DISTINCT set_id) AS n_sets, min(ref_year) AS first_year, max(ref_year) AS last_year,
    sum(ind_dec) AS dec_sum
FROM ({UPSERT_STAGED_MONTHS}) GROUP BY distributor
"""

STORE_IN_CHOSEN_FORMAT = f"""
SELECT unnest(['parquet', 'orc']) AS table_format, phase, ref_year, distributor, count(*) AS n_rows,
    count(DISTINCT (tax_id, set_id, set_name)) AS n_entries, sum(ind_dec) AS dec_sum,
    sum(ind_fec) AS fec_sum, sum(ind_dic) AS dic_sum, sum(ind_fic) AS fic_sum
FROM (
    SELECT 'written' AS phase, {FACT_COLUMNS} FROM set_months
    UNION ALL SELECT 'merged', {FACT_COLUMNS} FROM ({UPSERT_STAGED_MONTHS}))
GROUP BY phase, ref_year, distributor
"""
