"""DuckDB SQL for the jobs that read raw CSV files."""

from vouchguard.plans.cleaning_sql import without_marker
from vouchguard.plans.report_sql import REFERRAL_AUDIT_REPORT
from vouchguard.sources.catalog import SOURCES, key_column

_TYPE_PATTERNS = {
    "int": r"[+-]?\d+",
    "bigint": r"[+-]?\d+",
    "double": r"[+-]?(\d+\.?\d*|\.\d+)",
    "date": r"\d{4}-\d\d-\d\d",
    "timestamp": r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?Z",
    "boolean": "(?i)true|false",
    "string": "(?s).*",
}


def try_cast_sql(expr: str, type_name: str) -> str:
    """Return SQL that casts a string expression to ``type_name``, yielding null for invalid values."""
    return f"if(regexp_full_match({expr}, '{_TYPE_PATTERNS[type_name]}'), try_cast({expr} AS {type_name}), NULL)"


def _parsed_source_ctes(source: str) -> str:
    field_exprs = {
        name: without_marker(f"fields[list_position(header, '{name}')]")
        for name in SOURCES[source]
    }
    typed_columns = ", ".join(
        f"{try_cast_sql(field_exprs[name], type_name)} AS {name}"
        for name, type_name in SOURCES[source].items()
    )
    has_cast_failure = " OR ".join(
        f"({expr} IS NOT NULL AND {name} IS NULL)" for name, expr in field_exprs.items()
    )
    return f"""
parsed_{source} AS (
    SELECT line_id, source_table, file_name, {typed_columns},
           CASE WHEN len(fields) != len(header) THEN 'field_count' WHEN {has_cast_failure} THEN 'bad_value'
                WHEN {key_column(source)} IS NULL THEN 'missing_key' END AS defect
    FROM data_lines WHERE source_table = '{source}'),
sorted_{source} AS (
    SELECT *, coalesce(defect, if(row_number() OVER (PARTITION BY defect, {key_column(source)} ORDER BY line_id) = 1,
                                  'accepted', 'repeated_key')) AS outcome
    FROM parsed_{source})"""


SPLIT_CTES = """
WITH split_lines AS (
    SELECT line_id, source_table, file_name,
           row_number() OVER (PARTITION BY source_table, file_name ORDER BY line_id) = 1 AS is_header,
           [if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line_text || closing, '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM (
        SELECT *, if(regexp_full_match(line_text, '(("([^"]|"")*"|[^,"][^,]*|),)*"([^"]|"")*'), '",', ',') AS closing
        FROM export_lines WHERE line_text != '')),
headers AS (SELECT source_table, file_name, fields AS header FROM split_lines WHERE is_header),
data_lines AS (FROM split_lines JOIN headers USING (source_table, file_name) WHERE NOT is_header)
"""

PARSED_CTES = f"{SPLIT_CTES}, {', '.join(map(_parsed_source_ctes, SOURCES))}"

CSV_HEADER_CHECK = f"""{SPLIT_CTES},
sources(source_table, declared) AS (VALUES {", ".join(f"('{name}', {list(SOURCES[name])})" for name in SOURCES)}),
files AS (
    SELECT DISTINCT source_table, file_name, declared, coalesce(header, []) AS header
    FROM export_lines JOIN sources USING (source_table) LEFT JOIN headers USING (source_table, file_name))
SELECT source_table, file_name,
       coalesce(array_to_string(list_sort([n FOR n IN declared IF n NOT IN header]), ','), '') AS missing_columns,
       coalesce(array_to_string(list_sort(list_distinct([n FOR n IN header IF n NOT IN declared])), ','), '')
           AS extra_columns,
       header = declared AS matches_exactly,
       (SELECT count(*) FROM data_lines d WHERE d.source_table = f.source_table AND d.file_name = f.file_name)
           AS data_lines
FROM files f
"""

CSV_PERMISSIVE_READ = f"""{PARSED_CTES}
SELECT * EXCLUDE (source_table, file_name, defect), (defect IN ('field_count', 'bad_value')) IS TRUE AS is_malformed
FROM parsed_user_referrals
"""

CSV_INGEST_QUARANTINE = PARSED_CTES + " UNION ALL ".join(
    f"SELECT line_id, source_table, file_name, outcome FROM sorted_{source}"
    for source in SOURCES
)

AUDIT_CSV_EXPORT = f"""{PARSED_CTES},
{", ".join(f"{source} AS (FROM sorted_{source} WHERE outcome = 'accepted')" for source in SOURCES)}
FROM ({REFERRAL_AUDIT_REPORT})
"""


def _row_text_sql(source: str) -> str:
    columns = SOURCES[source].items()
    timestamp_template = "replace(strftime({}, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '')"
    string_exprs = (
        timestamp_template.format(name) if type_name == "timestamp" else f"{name}::TEXT"
        for name, type_name in columns
    )
    return " || ' | ' || ".join(f"coalesce({expr}, '')" for expr in string_exprs)


LOAD_DAMAGED_CSV_FILES = PARSED_CTES + " UNION ALL ".join(
    f"SELECT source_table, {_row_text_sql(source)} AS row_text FROM parsed_{source}"
    for source in SOURCES
)
