"""DuckDB reference SQL for the queries in :mod:`voltledger.plans.loading`."""

from voltledger.plans.readings_sql import (
    FACT_COLUMNS,
    IS_VALID,
    KEY,
    build_clean_sql,
    build_merge_sql,
    build_standardize_sql,
    trim_sql,
)
from voltledger.schema import RAW_COLUMNS, RAW_FIELDS

_RAW_COLUMNS_SQL = ", ".join(RAW_COLUMNS)
_IS_ACCEPTED_FILE = (
    "file_name LIKE '%.csv' AND file_name NOT LIKE '.%' AND file_name NOT LIKE '%/%'"
)

# Parse each accepted file into a list of rows, where each row is a list of unquoted fields.
_PARSED_FILES = rf"""
WITH decoded AS (
    SELECT file_name, array_to_string(
        [chr(('0x' || pair)::INTEGER) FOR pair IN regexp_extract_all(hex(file_bytes), '..')], ''
    ) AS content
    FROM inbox_files WHERE {_IS_ACCEPTED_FILE}),
split AS (
    SELECT file_name,
        [regexp_extract_all(line || ';', '("(?:[^"]|"")*"|[^;]*);', 1)
         FOR line IN regexp_split_to_array(content || chr(10), '\r?\n') IF line <> ''] AS quoted
    FROM decoded)
SELECT file_name,
    [[CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
      FOR field IN fields] FOR fields IN quoted] AS parsed,
    parsed[1] AS header, parsed[2:] AS body
FROM split
"""

CSV_FILE_REPORT = f"""
WITH judged AS (
    SELECT *, CASE WHEN NOT ({_IS_ACCEPTED_FILE}) THEN 'ignored' WHEN header IS NULL THEN 'empty'
        WHEN list_max([len(fields) FOR fields IN body]) > len(header) THEN 'malformed'
        ELSE 'read' END AS status
    FROM inbox_files LEFT JOIN ({_PARSED_FILES}) USING (file_name))
SELECT file_name, status, octet_length(file_bytes) AS n_bytes,
    CASE WHEN status = 'read' THEN len(body) END AS n_rows,
    CASE WHEN status = 'read' THEN len([1 FOR fields IN body IF len(fields) < len(header)]) END
        AS n_short_rows,
    CASE WHEN status = 'read' THEN coalesce(array_to_string(
        [name FOR name IN {list(RAW_FIELDS)} IF NOT list_contains(header, name)], ','), '') END
        AS missing_columns
FROM judged
"""

_CSV_FIELDS = ", ".join(
    f"""CASE WHEN fields[list_position(header, '{name}')]
        NOT IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN')
        THEN fields[list_position(header, '{name}')] END AS {name.lower()}"""
    for name in RAW_FIELDS
)

READ_CSV_FOLDER = f"""
SELECT file_name, row_no, {_CSV_FIELDS}
FROM (
    SELECT file_name, header, unnest(body) AS fields, generate_subscripts(body, 1) AS row_no
    FROM ({_PARSED_FILES}))
QUALIFY max(len(fields)) OVER (PARTITION BY file_name) <= len(header)
"""

_PARSED_PAGES = """
SELECT *, CASE WHEN json_type(body, '$.result.records') = 'ARRAY'
    THEN json_extract(body, '$.result.records[*]') END AS records
FROM (
    SELECT * EXCLUDE (response_body),
        CASE WHEN http_status = 200 AND json_valid(response_body) THEN response_body END AS body
    FROM api_pages)
"""

# Deduplicate by resource and offset. Before the first gap, each offset equals its zero-based rank.
_DEDUPLICATED_RECORDS = f"""
SELECT resource_id, record_no, arg_min(record, response_id) AS record,
    record_no + 1 = row_number() OVER (PARTITION BY resource_id ORDER BY record_no) AS unbroken
FROM (
    SELECT resource_id, response_id, unnest(records) AS record,
        page_offset + generate_subscripts(records, 1) - 1 AS record_no
    FROM ({_PARSED_PAGES}))
GROUP BY resource_id, record_no
"""

_JSON_FIELDS = ", ".join(
    f"record ->> '{name}' AS {name.lower()}" for name in RAW_FIELDS
)

LAND_API_RECORDS = f"SELECT resource_id, record_no, {_JSON_FIELDS} FROM ({_DEDUPLICATED_RECORDS}) WHERE unbroken"

API_FEED_REPORT = f"""
WITH coverage AS (
    SELECT resource_id, count(*) FILTER (unbroken) AS reached,
        count(*) FILTER (NOT unbroken) AS beyond
    FROM ({_DEDUPLICATED_RECORDS}) GROUP BY ALL)
SELECT resource_id, count(*) AS n_responses, count(*) FILTER (records IS NULL) AS n_failed,
    coalesce(sum(len(records)), 0)::BIGINT AS n_received, coalesce(max(reached), 0) AS next_offset,
    coalesce(max(beyond), 0) AS n_stranded,
    count(*) FILTER (len(records) = 0 AND page_offset = coalesce(reached, 0)) > 0 AS complete
FROM ({_PARSED_PAGES}) LEFT JOIN coverage USING (resource_id) GROUP BY resource_id
"""

_FILE_READINGS = f"""(
SELECT row_number() OVER (ORDER BY file_name, row_no) AS reading_id, 'csv' AS feed,
    file_name, {_RAW_COLUMNS_SQL}
FROM ({READ_CSV_FOLDER}))"""

_PAGE_READINGS = f"""(
SELECT row_number() OVER (ORDER BY resource_id, record_no) AS reading_id, 'api' AS feed, {_RAW_COLUMNS_SQL}
FROM ({LAND_API_RECORDS}))"""

KEYED_FILE_READINGS = f"""
WITH delivered AS {_FILE_READINGS}
SELECT c.*, file_name FROM ({build_clean_sql("delivered")}) c JOIN delivered USING (reading_id)
WHERE tax_id IS NOT NULL AND ref_year IS NOT NULL AND ref_month IS NOT NULL
"""

RESENT_VALUE_COUNTS = f"""
SELECT file_name, count(*) AS n_figures, count(*) FILTER (nth > 1) AS n_resent
FROM (
    SELECT DISTINCT file_name, tax_id, {KEY}, indicator,
        dense_rank() OVER (PARTITION BY tax_id, {KEY}, indicator ORDER BY file_name) AS nth
    FROM ({KEYED_FILE_READINGS}))
GROUP BY file_name
"""

LOAD_CSV_FOLDER = (
    f"SELECT {FACT_COLUMNS} FROM ({build_standardize_sql(_FILE_READINGS)})"
)

LOAD_API_FEED = f"SELECT {FACT_COLUMNS} FROM ({build_standardize_sql(_PAGE_READINGS)})"

FULL_LOAD = f"""
SELECT *, bool_and({IS_VALID}) OVER () AS published
FROM ({build_merge_sql(f"({_FILE_READINGS} UNION ALL BY NAME {_PAGE_READINGS})")})
"""

LOAD_VERIFY_AND_LIST = f"""
WITH stored AS (
    SELECT {trim_sql("distributor")} AS name, distributor AS spelling, ref_year
    FROM ({FULL_LOAD}) WHERE published)
SELECT name AS distributor, 'ready' AS status,
    (row_number() OVER (ORDER BY name))::INTEGER AS list_no,
    count(DISTINCT (ref_year, spelling)) AS n_partitions, count(*) AS n_rows
FROM stored WHERE name <> '' GROUP BY name
UNION ALL
SELECT NULL, 'no_table', NULL, NULL, NULL WHERE NOT EXISTS (FROM stored)
"""

RELOAD_AFTER_STOP = f"""
WITH loaded AS (SELECT ref_year, distributor, ind_dec FROM ({FULL_LOAD}) WHERE published),
earlier AS (SELECT ref_year, distributor, ind_dec FROM set_months)
SELECT phase, ref_year, distributor, count(*) AS n_rows, sum(ind_dec) AS dec_sum
FROM (
    SELECT 'after_stop' AS phase, * FROM earlier
    UNION ALL SELECT 'after_restart', * FROM loaded
    UNION ALL SELECT 'after_restart', * FROM earlier WHERE NOT EXISTS (FROM loaded))
GROUP BY ALL
"""


def _build_journal_entry_sql(
    run_no: int, include_csv: bool, include_api: bool, max_year: int = 2025
) -> str:
    source_sql = (
        f"(FROM delivered WHERE if(feed = 'csv', {include_csv}, {include_api}))"
    )
    return f"""
    SELECT {run_no} AS run_no, * FROM
        (SELECT count(*) AS n_files, count(*) FILTER (status <> 'read') AS n_skipped
         FROM judged_files WHERE {include_csv} AND status <> 'ignored'),
        (SELECT count(*) FILTER (feed = 'csv') AS n_csv_rows,
            count(*) FILTER (feed = 'api') AS n_api_records FROM {source_sql}),
        (SELECT count(*) AS n_wide FROM ({build_standardize_sql(source_sql)})),
        (SELECT count(*) AS n_kept,
            count(*) FILTER (NOT ({IS_VALID} AND ref_year <= {max_year})) AS n_invalid
         FROM ({build_merge_sql(source_sql)}))"""


LOAD_JOURNAL = f"""
WITH delivered AS MATERIALIZED ({_FILE_READINGS} UNION ALL BY NAME {_PAGE_READINGS}),
judged_files AS MATERIALIZED ({CSV_FILE_REPORT}),
runs AS (
    SELECT run_no,
        CASE WHEN n_kept = 0 THEN 'empty' WHEN n_invalid > 0 THEN 'blocked' ELSE 'published' END
            AS outcome,
        * EXCLUDE (run_no)
    FROM ({_build_journal_entry_sql(1, True, False)} UNION ALL {_build_journal_entry_sql(2, True, True)}
        UNION ALL {_build_journal_entry_sql(3, False, True, 2024)}
        UNION ALL {_build_journal_entry_sql(4, False, False)}))
SELECT *, coalesce(arg_max(n_kept, run_no) FILTER (outcome = 'published') OVER (ORDER BY run_no), 0)
    AS n_table_rows
FROM runs
"""
