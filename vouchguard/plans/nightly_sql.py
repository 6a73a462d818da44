"""DuckDB SQL for the output summary of a full pipeline run."""

from vouchguard.sources.catalog import SOURCES

_COLUMN_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS name, count(*) AS width FROM (DESCRIBE {name})"
    for name in SOURCES
)

PROFILE_THEN_AUDIT_RUN = f"""
SELECT 'profile_' || coalesce(name, 'all_tables') AS output_name, 1 AS step, sum(width)::BIGINT AS row_count,
       10 AS column_count
FROM ({_COLUMN_COUNTS_SQL}) GROUP BY ROLLUP (name)
UNION ALL
SELECT 'audit_report', 2, count(*), 23 FROM user_referrals
"""
