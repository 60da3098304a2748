"""DuckDB reference SQL for the queries in :mod:`voltledger.plans.histories`."""

from voltledger.plans.overview_sql import AVAILABLE_INDICATOR_VALUES

DATED_FACTS = """
SELECT *, make_date(ref_year, ref_month, 1) AS month_start
FROM set_months WHERE ref_month BETWEEN 1 AND 12
"""


def snap_to_zero(expr: str) -> str:
    """Build a SQL expression that replaces ``expr`` with 0 if its absolute value is below 1e-9."""
    return f"CASE WHEN abs({expr}) < 1e-9 THEN 0 ELSE {expr} END"


MONTHLY_SERIES = f"""
WITH observed AS (
    SELECT distributor, indicator, make_date(ref_year, ref_month, 1) AS month_start,
        count(*) AS n, avg(value) AS observed_mean
    FROM ({AVAILABLE_INDICATOR_VALUES}) WHERE ref_month BETWEEN 1 AND 12 GROUP BY ALL),
calendar AS (
    SELECT distributor, indicator, avg(observed_mean) AS filler,
        unnest(generate_series(min(o.month_start), max(o.month_start), INTERVAL 1 MONTH))::DATE
            AS month_start
    FROM observed o GROUP BY distributor, indicator)
SELECT distributor, indicator, month_start, coalesce(n, 0) AS n_rows, observed_mean,
    coalesce(observed_mean, filler) AS value
FROM calendar LEFT JOIN observed USING (distributor, indicator, month_start)
"""

LONG_SERIES = f"""
SELECT * FROM ({MONTHLY_SERIES}) QUALIFY count(*) OVER (PARTITION BY distributor, indicator) >= 24
"""

SEASONAL_DECOMPOSITION = f"""
WITH trended AS (
    SELECT *, month(month_start) AS calendar_month,
        CASE WHEN count(*) OVER (months ROWS BETWEEN 6 PRECEDING AND 6 FOLLOWING) = 13
        THEN (sum(value) OVER (months ROWS BETWEEN 6 PRECEDING AND 5 FOLLOWING)
            + sum(value) OVER (months ROWS BETWEEN 5 PRECEDING AND 6 FOLLOWING)) / 24 END AS smooth
    FROM ({LONG_SERIES})
    WINDOW months AS (PARTITION BY distributor, indicator ORDER BY month_start)),
pattern AS (
    SELECT distributor, indicator, calendar_month, avg(value - smooth)
        - avg(avg(value - smooth)) OVER (PARTITION BY distributor, indicator) AS effect
    FROM trended GROUP BY distributor, indicator, calendar_month)
SELECT distributor, indicator, month_start, value, {snap_to_zero("smooth")} AS trend,
    {snap_to_zero("effect")} AS seasonal, {snap_to_zero("value - smooth - effect")} AS remainder
FROM trended JOIN pattern USING (distributor, indicator, calendar_month)
"""

TRAILING_YEAR_MEANS = f"""
SELECT distributor, set_id, month_start, (count(*) OVER span)::INTEGER AS n_months,
    avg(ind_dec) OVER span AS dec_mean, avg(ind_fec) OVER span AS fec_mean,
    avg(ind_dic) OVER span AS dic_mean, avg(ind_fic) OVER span AS fic_mean
FROM ({DATED_FACTS})
WINDOW span AS (PARTITION BY distributor, set_id ORDER BY month_start
    RANGE BETWEEN INTERVAL 11 MONTHS PRECEDING AND CURRENT ROW)
"""

SET_TRENDS = f"""
SELECT distributor, indicator, set_id, count(*) AS n_rows, avg(value) AS mean_value,
    {snap_to_zero("regr_slope(value, ref_year + (ref_month - 1) / 12)")} AS slope_per_year
FROM ({AVAILABLE_INDICATOR_VALUES}) WHERE ref_month BETWEEN 1 AND 12 GROUP BY ALL HAVING n_rows >= 24
"""

REPORTING_GAPS = f"""
WITH months AS ({DATED_FACTS}),
active AS (SELECT DISTINCT distributor, month_start FROM months),
gaps AS (
    SELECT distributor, set_id, (month_start + INTERVAL 1 MONTH)::DATE AS gap_start,
        (lead(month_start) OVER (PARTITION BY distributor, set_id ORDER BY month_start)
            - INTERVAL 1 MONTH)::DATE AS gap_end
    FROM months)
SELECT *, (datediff('month', gap_start, gap_end) + 1)::INTEGER AS n_months,
    n_months - (
        SELECT count(*)::INTEGER FROM active a
        WHERE a.distributor = g.distributor AND a.month_start BETWEEN gap_start AND gap_end
    ) AS n_silent
FROM gaps g WHERE gap_start <= gap_end
"""

SET_IDENTITY_HISTORY = f"""
WITH marked AS (
    SELECT *, [distributor, tax_id, set_name] IS DISTINCT FROM lag([distributor, tax_id, set_name])
        OVER (PARTITION BY set_id ORDER BY month_start, distributor) AS changed
    FROM ({DATED_FACTS})),
numbered AS (
    SELECT *, (sum(changed::INTEGER)
        OVER (PARTITION BY set_id ORDER BY month_start, distributor))::INTEGER AS spell_no
    FROM marked)
SELECT set_id, spell_no, distributor, tax_id, set_name, min(month_start) AS first_month,
    max(month_start) AS last_month, count(*) AS n_rows
FROM numbered GROUP BY ALL
"""

DISTRIBUTOR_LINEAGE = """
WITH RECURSIVE ids AS (
    SELECT DISTINCT distributor, unnest(['tax ' || tax_id, 'set ' || set_id]) AS id
    FROM set_months),
links AS (
    SELECT DISTINCT a.distributor AS here, b.distributor AS there FROM ids a JOIN ids b USING (id)),
reach AS (
    SELECT here AS distributor, there AS relative FROM links
    UNION
    SELECT distributor, there FROM reach JOIN links ON here = relative),
families AS (SELECT distributor, min(relative) AS family FROM reach GROUP BY ALL),
sizes AS (
    SELECT family, count(DISTINCT distributor) AS n_members, count(DISTINCT set_id) AS n_sets
    FROM set_months JOIN families USING (distributor) GROUP BY ALL)
SELECT distributor, family, n_members, n_sets FROM families JOIN sizes USING (family)
"""

COPIED_FIGURES = """
WITH months AS (
    SELECT distributor, set_id, make_date(ref_year, ref_month, 1) AS month_start,
        ref_year * 12 + ref_month AS month_no, [ind_dec, ind_fec, ind_dic, ind_fic] AS figures
    FROM set_months WHERE ref_month BETWEEN 1 AND 12 AND list_max(figures) > 0),
matched AS (
    SELECT a.distributor, a.set_id, b.distributor AS other_distributor, b.set_id AS other_set_id,
        a.month_start, figures, month_no - row_number() OVER (
            PARTITION BY a.distributor, a.set_id, b.distributor, b.set_id ORDER BY month_no) AS run
    FROM months a JOIN months b USING (month_no, figures)
    WHERE [a.distributor, a.set_id] < [b.distributor, b.set_id])
SELECT distributor, set_id, other_distributor, other_set_id, min(month_start) AS first_month,
    max(month_start) AS last_month, count(*)::INTEGER AS n_months
FROM matched GROUP BY distributor, set_id, other_distributor, other_set_id, run
HAVING n_months >= 6 AND count(DISTINCT figures) > 1
"""
