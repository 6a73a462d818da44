"""DuckDB SQL for the data profiling jobs."""

from collections.abc import Iterable

from vouchguard.plans.cleaning_sql import CLEANED_CTES, without_marker
from vouchguard.plans.ingest_sql import SPLIT_CTES, try_cast_sql
from vouchguard.sources.catalog import SOURCES

_FORMAT_TEMPLATES = {
    **dict.fromkeys(
        ["timestamp", "timestamp_ntz"],
        "replace(strftime({}, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '')",
    ),
    "boolean": "CASE {} WHEN true THEN 'True' WHEN false THEN 'False' END",
}


def text_cells_sql(tables: Iterable[str]) -> str:
    """Build SQL that unpivots the tables' string columns into ``raw`` and ``value`` (null markers set to NULL)."""
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{name}' AS column_name, {name} AS raw, {without_marker(name)} AS value"
        f" FROM {table}"
        for table in tables
        for name, type_name in SOURCES[table].items()
        if type_name == "string"
    )


def _profile_sql(value_counts_sql: str, type_name: str) -> str:
    format_value = _FORMAT_TEMPLATES.get(type_name, "{}::VARCHAR").format
    has_range = type_name not in ("string", "boolean")
    return f"""
SELECT column_name, '{type_name}' AS data_type, count(value) AS distinct_value_count,
       coalesce({format_value(f"max(value) FILTER ({has_range})")}, '') AS max_value,
       coalesce({format_value(f"min(value) FILTER ({has_range})")}, '') AS min_value,
       sum(if(value IS NULL, cells, 0))::BIGINT AS null_count,
       round(100 * null_count / greatest(sum(cells), 1), 2) AS null_percentage, sum(cells)::BIGINT AS row_count,
       coalesce(array_to_string(
           (list({format_value("value")} ORDER BY cells DESC, value) FILTER (value IS NOT NULL))[:3], ' | '), '')
           AS sample_values,
       table_name
FROM ({value_counts_sql}) counted(table_name, column_name, value, cells) GROUP BY table_name, column_name"""


def column_profile_sql(table: str, relation: str, column: str, type_name: str) -> str:
    """Build SQL that profiles one column of ``relation``, using ``table`` as the reported table name."""
    return _profile_sql(
        f"SELECT '{table}', '{column}', {column}, count(*) FROM {relation} GROUP BY {column}"
        f" UNION ALL SELECT '{table}', '{column}', NULL, 0",
        type_name,
    )


PROFILE_SOURCE_TABLES = CLEANED_CTES + " UNION ALL ".join(
    column_profile_sql(table, f"loaded_{table}", name, type_name)
    for table, columns in SOURCES.items()
    for name, type_name in columns.items()
)

_INFERRED_TYPES = ("int", "bigint", "double", "date", "timestamp", "boolean", "string")
_TYPE_INFERENCE_CASES = " ".join(
    f"WHEN bool_and({try_cast_sql('text', name)} IS NOT NULL) FILTER (text != '') THEN '{name}'"
    for name in _INFERRED_TYPES
)

PROFILE_CSV_EXPORT = f"""{SPLIT_CTES},
names AS (SELECT DISTINCT source_table, unnest(header) AS column_name FROM headers),
fields AS (
    SELECT source_table AS table_name, column_name, fields[list_position(header, column_name)] AS text
    FROM data_lines JOIN names USING (source_table)),
types AS (SELECT table_name, column_name, CASE {_TYPE_INFERENCE_CASES} ELSE 'string' END AS fit FROM fields GROUP BY ALL),
cells AS (SELECT * REPLACE ({without_marker("text")} AS text) FROM fields JOIN types USING (table_name, column_name))
SELECT column_name, 'string' AS data_type, 0 AS distinct_value_count, '' AS max_value, '' AS min_value, 0 AS null_count,
       0 AS null_percentage, 0 AS row_count, '' AS sample_values, source_table AS table_name
FROM names ANTI JOIN data_lines USING (source_table)
UNION ALL """ + " UNION ALL ".join(
    _profile_sql(
        f"SELECT table_name, column_name, {try_cast_sql('text', name)}, count(*) FROM cells WHERE fit = '{name}' GROUP BY ALL",
        name,
    )
    for name in _INFERRED_TYPES
)

# The string, numeric and date/time columns of each shared table.
_SHARED_COLUMNS = {
    "orders": (
        "o_orderstatus o_orderpriority",
        "o_orderkey o_custkey o_totalprice",
        "o_orderdate",
    ),
    "lineitem": (
        "l_returnflag l_linestatus",
        "l_orderkey l_partkey l_suppkey l_linenumber l_quantity l_extendedprice l_discount l_tax",
        "l_shipdate",
    ),
    "events": ("event_type props", "event_id user_id value", "ts"),
    "documents": ("text lang source", "doc_id n_chars", ""),
}
_SHARED_KINDS = (
    (without_marker("{0}"), ""),
    (
        "if(isnan({0}), NULL, {0})",
        ", min(cell)::DOUBLE AS min_number, max(cell)::DOUBLE AS max_number",
    ),
    ("{0}", ", min(cell) AS min_time, max(cell) AS max_time"),
)

PROFILE_SHARED_TABLES = " UNION ALL BY NAME ".join(
    f"""
SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_value_count {min_max_sql}
FROM (SELECT {value_template.format(name)} AS cell FROM {table})"""
    for table, names_by_type in _SHARED_COLUMNS.items()
    for names, (value_template, min_max_sql) in zip(
        names_by_type, _SHARED_KINDS, strict=True
    )
    for name in names.split()
)

NULL_MARKER_CENSUS = rf"""
SELECT table_name, column_name,
       CASE WHEN raw IS NULL THEN 'real_null' WHEN trim(raw, ' ') = '' THEN 'blank'
            WHEN value IS NULL THEN 'marker:' || trim(raw, ' ')
            WHEN lower(trim(raw, e' \t\r\n')) IN ('null', 'nan') THEN 'near_miss' END AS spelling,
       count(*) AS cell_count
FROM ({text_cells_sql(SOURCES)}) WHERE spelling IS NOT NULL GROUP BY ALL
"""

PROFILE_TOP_VALUES = f"""
SELECT table_name, column_name, (row_number() OVER (own_column ORDER BY count(*) DESC, value))::INT AS value_rank,
       value, count(*) AS value_count, count(*) / sum(count(*)) OVER own_column AS share
FROM ({text_cells_sql(SOURCES)}) WHERE value IS NOT NULL GROUP BY table_name, column_name, value
WINDOW own_column AS (PARTITION BY table_name, column_name) QUALIFY value_rank <= 3
"""

PROFILE_TEXT_FORMATS = rf"""
SELECT table_name, column_name,
       CASE WHEN regexp_full_match(value, '[0-9a-f]{{32}}') THEN 'hash'
            WHEN regexp_full_match(value, '[0-9]+') THEN 'digits'
            WHEN value != trim(value, ' ') THEN 'padded'
            WHEN regexp_matches(value, '[\x00-\x1f]') THEN 'control'
            WHEN strlen(value) > length(value) THEN 'non_ascii' ELSE 'plain' END AS text_format,
       count(*) AS cell_count, min(length(value))::INT AS min_length, max(length(value))::INT AS max_length,
       avg(length(value)) AS mean_length
FROM ({text_cells_sql(SOURCES)}) WHERE value IS NOT NULL GROUP BY ALL
"""

PROFILE_MONTHLY_DRIFT = f"""{CLEANED_CTES},
cells AS (
    SELECT date_trunc('month', referral_at)::DATE AS referral_month,
           unnest(['referral_source', 'referral_reward_id', 'user_referral_status_id']) AS column_name,
           coalesce(unnest([referral_source, referral_reward_id, user_referral_status_id::VARCHAR]), '') AS value
    FROM referrals WHERE referral_at IS NOT NULL),
shares AS (
    SELECT referral_month, column_name, value, count(*) AS cells,
           count(*) / sum(count(*)) OVER (PARTITION BY referral_month, column_name) AS share
    FROM cells GROUP BY referral_month, column_name, value),
earlier AS (SELECT * REPLACE ((referral_month + INTERVAL 1 MONTH)::DATE AS referral_month) FROM shares)
SELECT referral_month, column_name, sum(shares.cells)::BIGINT AS row_count,
       coalesce(sum(shares.share) FILTER (value = ''), 0) AS null_share,
       if(count(earlier.share) > 0, sum(abs(coalesce(shares.share, 0) - coalesce(earlier.share, 0))) / 2, NULL)
           AS distance
FROM shares FULL JOIN earlier USING (referral_month, column_name, value) GROUP BY ALL HAVING row_count > 0
"""
