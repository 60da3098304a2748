"""DuckDB SQL equivalents of the queries in :mod:`voltledger.plans.readings`."""

KEY = "distributor, set_id, ref_year, ref_month"
FACT_COLUMNS = "distributor, tax_id, set_id, set_name, ref_year, ref_month, ind_dec, ind_fec, ind_dic, ind_fic"
IS_VALID = """coalesce(
    distributor IS NOT NULL AND ref_year BETWEEN 2000 AND 2025
    AND least(ind_dec, ind_fec, ind_dic, ind_fic, 0) >= 0, false)"""
UNPIVOT_INDICATORS = """
    unnest(['DEC', 'FEC', 'DIC', 'FIC']) AS indicator,
    unnest([ind_dec, ind_fec, ind_dic, ind_fic]) AS value"""


def trim_sql(expr: str) -> str:
    """Build a SQL expression that trims leading and trailing Unicode whitespace from ``expr``."""
    return rf"regexp_replace({expr}, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')"


def _parse_double_sql(expr: str) -> str:
    return rf"""CASE WHEN regexp_full_match({expr}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast({expr} AS DOUBLE)) THEN try_cast({expr} AS DOUBLE) END"""


def _parse_integer_sql(expr: str) -> str:
    return f"CASE WHEN {_parse_double_sql(expr)} % 1 = 0 THEN try_cast({_parse_double_sql(expr)} AS INTEGER) END"


_VALUE_EXPR = _parse_double_sql("replace(vlrindiceenviado, ',', '.')")
_HAS_REQUIRED_FIELDS = """(sigagente || ideconjundconsumidoras || dscconjundconsumidoras
    || anoindice || numperiodoindice || sigindicador) IS NOT NULL"""


def build_clean_sql(raw_table: str) -> str:
    """Build a query that cleans a readings table with ``reading_id``, ``feed`` and raw fields."""
    return f"""
    SELECT reading_id, feed, sigagente AS distributor, numcnpj AS tax_id,
        {trim_sql("ideconjundconsumidoras")} AS set_id,
        {trim_sql("dscconjundconsumidoras")} AS set_name,
        {_parse_integer_sql("anoindice")} AS ref_year, {_parse_integer_sql("numperiodoindice")} AS ref_month,
        sigindicador AS indicator, {_VALUE_EXPR} AS value
    FROM {raw_table} WHERE value IS NOT NULL AND {_HAS_REQUIRED_FIELDS}"""


def build_standardize_sql(raw_table: str) -> str:
    """Build a query that pivots each feed's readings to wide rows with the latest set name."""
    mean_exprs = ", ".join(
        f"""CASE WHEN abs(avg(value) FILTER (indicator = '{code}')) > 1e-12
            THEN avg(value) FILTER (indicator = '{code}') ELSE 0 END AS ind_{code.lower()}"""
        for code in ("DEC", "FEC", "DIC", "FIC")
    )
    return f"""
    WITH clean AS ({build_clean_sql(raw_table)}),
    names AS (
        SELECT feed, set_id, arg_max(set_name, reading_id) AS set_name FROM clean GROUP BY ALL),
    wide AS (
        SELECT feed, tax_id, {KEY}, {mean_exprs} FROM clean
        WHERE tax_id IS NOT NULL AND ref_year IS NOT NULL AND ref_month IS NOT NULL GROUP BY ALL)
    SELECT feed, {FACT_COLUMNS} FROM wide JOIN names USING (feed, set_id)"""


def build_merge_sql(raw_table: str) -> str:
    """Build a query that deduplicates to one wide row per set and month by source precedence."""
    return f"""
    SELECT {FACT_COLUMNS}, feed FROM ({build_standardize_sql(raw_table)})
    QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY feed = 'api' DESC, tax_id DESC) = 1"""


CLEAN_READINGS = build_clean_sql("raw_readings")
STANDARDIZE_READINGS = build_standardize_sql("raw_readings")
_MERGED_FACTS = build_merge_sql("raw_readings")
VALID_FACTS = f"SELECT * FROM ({_MERGED_FACTS}) WHERE {IS_VALID}"
_KEYED_READINGS = f"""
SELECT * FROM ({CLEAN_READINGS})
WHERE tax_id IS NOT NULL AND ref_year IS NOT NULL AND ref_month IS NOT NULL"""

REJECTED_READINGS = f"""
SELECT reading_id, feed, sigagente, vlrindiceenviado,
    CASE WHEN vlrindiceenviado IS NULL THEN 'missing_value'
        WHEN {_VALUE_EXPR} IS NULL THEN 'bad_value'
        WHEN NOT {_HAS_REQUIRED_FIELDS} THEN 'missing_field'
        WHEN {_parse_integer_sql("anoindice")} IS NULL OR {_parse_integer_sql("numperiodoindice")} IS NULL THEN 'bad_period'
        ELSE 'missing_tax_id' END AS reason
FROM raw_readings ANTI JOIN ({_KEYED_READINGS}) USING (reading_id)
"""

LATEST_SET_NAMES = f"""
SELECT feed, set_id, arg_max(c.set_name, c.reading_id) AS set_name, max(c.reading_id) AS reading_id,
    count(DISTINCT c.set_name) AS n_names
FROM ({CLEAN_READINGS}) c GROUP BY feed, set_id
"""

PIVOT_ALL_INDICATORS = f"""
WITH cells AS (
    SELECT feed, tax_id, {KEY}, indicator, avg(value) AS cell FROM ({_KEYED_READINGS}) GROUP BY ALL),
wide AS (SELECT count(DISTINCT (feed, tax_id, {KEY})) AS n FROM cells),
sent AS (SELECT indicator, count(*) AS n_sent, sum(cell) AS total FROM cells GROUP BY ALL),
four AS (SELECT unnest(['DEC', 'FEC', 'DIC', 'FIC']) AS indicator, true AS filled)
SELECT indicator, CASE WHEN filled THEN (FROM wide) ELSE n_sent END AS n_filled,
    CASE WHEN filled THEN 0 ELSE (FROM wide) - n_sent END AS n_null,
    CASE WHEN filled THEN coalesce(total, 0) / nullif((FROM wide), 0) ELSE total / n_sent END
        AS mean_value
FROM sent FULL JOIN four USING (indicator)
"""

VALIDATE_BEFORE_OVERWRITE = f"""
WITH verdict AS (
    SELECT count(*) AS n_checked, coalesce(bool_and({IS_VALID}), false) AS published,
        [count(*) FILTER (ref_year NOT BETWEEN 2000 AND 2025),
         count(*) FILTER (distributor IS NULL),
         count(*) FILTER (ind_dec < 0), count(*) FILTER (ind_fec < 0),
         count(*) FILTER (ind_dic < 0), count(*) FILTER (ind_fic < 0)] AS failed
    FROM ({_MERGED_FACTS}))
SELECT unnest(['ref_year', 'distributor', 'ind_dec', 'ind_fec', 'ind_dic', 'ind_fic'])
        AS column_name,
    n_checked, unnest(failed) AS n_failed, published,
    CASE WHEN published THEN n_checked ELSE (SELECT count(*) FROM set_months) END AS n_table_rows
FROM verdict
"""

LOAD_WITH_QUARANTINE = f"""
SELECT *, CASE WHEN {IS_VALID} THEN 'published' ELSE 'quarantined' END AS status FROM ({_MERGED_FACTS})
"""

BACKFILL_PARTITIONS = f"""
WITH earlier AS (
    SELECT ref_year, distributor, count(*) AS n, sum(ind_dec) AS total
    FROM set_months GROUP BY ALL),
fresh AS (
    SELECT ref_year, distributor, count(*) AS n, sum(ind_dec) AS total
    FROM ({VALID_FACTS}) GROUP BY ALL)
SELECT ref_year, distributor,
    CASE WHEN fresh.n IS NULL THEN 'kept' WHEN earlier.n IS NULL THEN 'added' ELSE 'replaced' END
        AS action,
    coalesce(fresh.n, earlier.n) AS n_rows, coalesce(fresh.total, earlier.total) AS dec_sum
FROM earlier FULL JOIN fresh USING (ref_year, distributor)
"""

FEED_TO_WORST_SETS = f"""
SELECT distributor, ref_year,
    (row_number() OVER (PARTITION BY distributor, ref_year
        ORDER BY round(avg(ind_dec), 6) DESC, set_id, set_name))::INTEGER AS rank_no,
    set_id, set_name, count(*) AS n_rows, avg(ind_dec) AS mean_dec
FROM ({VALID_FACTS}) GROUP BY distributor, ref_year, set_id, set_name QUALIFY rank_no <= 20
"""

CONSUMER_WEIGHTED_MEANS = f"""
WITH figures AS (SELECT feed, tax_id, {KEY}, {UNPIVOT_INDICATORS} FROM ({VALID_FACTS})),
sizes AS (
    SELECT feed, tax_id, {KEY}, avg(value) AS consumers
    FROM ({_KEYED_READINGS}) WHERE indicator = 'QtdUC' GROUP BY ALL HAVING consumers > 0)
SELECT distributor, ref_year, indicator, count(*) AS n_rows, count(consumers) AS n_weighted,
    avg(value) AS mean_value, sum(value * consumers) / sum(consumers) AS weighted_mean
FROM figures LEFT JOIN sizes USING (feed, tax_id, {KEY}) GROUP BY ALL
"""

LOAD_ROW_COUNTS = f"""
SELECT label AS feed,
    (SELECT count(*) FROM raw_readings t WHERE label IN (t.feed, 'all')) AS n_read,
    (SELECT count(*) FROM ({CLEAN_READINGS}) t WHERE label IN (t.feed, 'all')) AS n_cleaned,
    (SELECT count(*) FROM ({STANDARDIZE_READINGS}) t WHERE label IN (t.feed, 'all')) AS n_wide,
    (SELECT count(*) FROM ({_MERGED_FACTS}) t WHERE label IN (t.feed, 'all')) AS n_kept
FROM (VALUES ('csv'), ('api'), ('all')) labels(label)
"""

SOURCE_CONFLICTS = f"""
WITH kept AS (
    SELECT * FROM ({_KEYED_READINGS})
    QUALIFY tax_id = max(tax_id) OVER (PARTITION BY feed, {KEY})
        AND count(DISTINCT feed) OVER (PARTITION BY {KEY}) = 2),
sides AS (
    SELECT {KEY}, indicator, round(avg(value) FILTER (feed = 'csv'), 9) AS csv_value,
        round(avg(value) FILTER (feed = 'api'), 9) AS api_value
    FROM kept WHERE indicator IN ('DEC', 'FEC', 'DIC', 'FIC') GROUP BY ALL)
SELECT *, CASE WHEN api_value IS NULL THEN 'lost' WHEN csv_value IS NULL THEN 'added'
    WHEN abs(csv_value - api_value) > 1e-6 THEN 'changed' END AS conflict_kind
FROM sides WHERE conflict_kind IS NOT NULL
"""

CONFLICTING_READINGS = f"""
SELECT feed, distributor, tax_id, set_id, ref_year, ref_month, indicator, count(*) AS n_readings,
    min(value) AS min_value, max(value) AS max_value, arg_max(value, reading_id) AS latest_value,
    round(avg(value), 9) AS mean_value, min_value < 0 AND mean_value >= 0 AS hides_negative
FROM ({_KEYED_READINGS}) GROUP BY feed, tax_id, {KEY}, indicator HAVING count(DISTINCT value) > 1
"""

ZERO_FILL_IMPACT = f"""
WITH figures AS (SELECT feed, tax_id, {KEY}, {UNPIVOT_INDICATORS} FROM ({VALID_FACTS})),
sent AS (SELECT DISTINCT feed, tax_id, {KEY}, indicator, true AS reported FROM ({_KEYED_READINGS}))
SELECT distributor, ref_year, indicator, count(*) AS n_rows, count(reported) AS n_reported,
    avg(value) AS mean_filled, avg(value) FILTER (reported) AS mean_reported
FROM figures LEFT JOIN sent USING (feed, tax_id, {KEY}, indicator) GROUP BY ALL
"""

EXACT_REPORTING_SETS = f"""
WITH sets AS (
    SELECT feed AS source,
        date_trunc('month', received_at AT TIME ZONE 'UTC')::DATE AS received_month,
        {trim_sql("ideconjundconsumidoras")} AS set_id
    FROM raw_readings WHERE ideconjundconsumidoras IS NOT NULL)
SELECT coalesce(source, 'all') AS feed, received_month, count(*) AS n_readings,
    count(DISTINCT set_id) AS n_sets
FROM sets GROUP BY CUBE (source, received_month) HAVING n_readings > 0
"""
