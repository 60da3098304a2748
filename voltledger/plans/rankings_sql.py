"""DuckDB SQL equivalents of the queries in :mod:`voltledger.plans.rankings`."""

from voltledger.plans.anomalies_sql import SCORED_VALUES
from voltledger.plans.overview_sql import AVAILABLE_INDICATOR_VALUES

_SCORE_EXPR = "round(avg(value), 6)"

SET_ANALYSIS_REPORT = f"""
SELECT distributor, indicator, ref_year, set_id, set_name, avg(value) AS mean_value,
    (row_number() OVER (rivals ORDER BY {_SCORE_EXPR} DESC, set_id, set_name))::INTEGER AS worst_rank,
    (row_number() OVER (rivals ORDER BY {_SCORE_EXPR}, set_id, set_name))::INTEGER AS best_rank,
    count(*) FILTER (abs(z_score) > 2.5) AS n_anomalies
FROM ({SCORED_VALUES}) GROUP BY distributor, indicator, ref_year, set_id, set_name
WINDOW rivals AS (PARTITION BY distributor, indicator, ref_year)
"""

WORST_AND_BEST_SETS = f"""
SELECT * FROM (
    SELECT distributor, indicator, ref_year, unnest(['worst', 'best']) AS side,
        unnest([worst_rank, best_rank]) AS rank_no, set_id, set_name, mean_value
    FROM ({SET_ANALYSIS_REPORT}))
WHERE rank_no <= 20
"""

EXTREME_SET_HISTORY = f"""
SELECT distributor, indicator, p.ref_year AS chosen_year, side, f.ref_year AS history_year, set_id,
    p.set_name, avg(value) AS mean_value
FROM ({WORST_AND_BEST_SETS}) p JOIN ({AVAILABLE_INDICATOR_VALUES}) f USING (distributor, indicator, set_id)
WHERE rank_no = 1 GROUP BY ALL
"""

CHRONIC_WORST_SETS = f"""
SELECT distributor, indicator, set_id, min(ref_year) AS first_year, max(ref_year) AS last_year,
    last_year - first_year + 1 AS n_years, min(worst_rank) AS top_rank
FROM (
    SELECT *, ref_year - dense_rank() OVER (
        PARTITION BY distributor, indicator, set_id ORDER BY ref_year) AS streak
    FROM ({SET_ANALYSIS_REPORT}) WHERE worst_rank <= 20)
GROUP BY distributor, indicator, set_id, streak HAVING n_years >= 3
"""

NATIONAL_SET_RANKING = f"""
SELECT indicator, ref_year, distributor, set_id, set_name, avg(value) AS mean_value,
    row_number() OVER (rivals ORDER BY {_SCORE_EXPR} DESC, distributor, set_id, set_name) AS rank_no,
    100 * (rank() OVER (rivals ORDER BY {_SCORE_EXPR}) - 1) / count(*) OVER rivals AS pct_below
FROM ({AVAILABLE_INDICATOR_VALUES}) GROUP BY indicator, ref_year, distributor, set_id, set_name
WINDOW rivals AS (PARTITION BY indicator, ref_year)
"""

SET_RANK_MOVEMENT = f"""
WITH ranked AS (
    SELECT distributor, indicator, ref_year, set_id, avg(value) AS mean_value,
        (row_number() OVER (PARTITION BY distributor, indicator, ref_year
            ORDER BY {_SCORE_EXPR} DESC, set_id))::INTEGER AS rank_no
    FROM ({AVAILABLE_INDICATOR_VALUES}) GROUP BY distributor, indicator, ref_year, set_id),
earlier AS (
    SELECT distributor, indicator, ref_year + 1 AS ref_year, set_id,
        mean_value AS prior_mean, rank_no AS prior_rank
    FROM ranked)
SELECT *, prior_rank - rank_no AS places_worse
FROM ranked LEFT JOIN earlier USING (distributor, indicator, ref_year, set_id)
"""

DISTRIBUTOR_LEAGUE = f"""
WITH ranked AS (
    SELECT indicator, ref_year, distributor, count(DISTINCT set_id) AS n_sets,
        avg(value) AS mean_value,
        (row_number() OVER (PARTITION BY indicator, ref_year
            ORDER BY {_SCORE_EXPR} DESC, distributor))::INTEGER AS rank_no
    FROM ({AVAILABLE_INDICATOR_VALUES}) GROUP BY indicator, ref_year, distributor),
earlier AS (
    SELECT indicator, ref_year + 1 AS ref_year, distributor,
        mean_value AS prior_mean, rank_no AS prior_rank
    FROM ranked)
SELECT * FROM ranked LEFT JOIN earlier USING (indicator, ref_year, distributor)
"""
