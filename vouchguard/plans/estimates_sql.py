"""DuckDB SQL for ``approx_hot_keys``, the only approximate job with an exact result."""

from vouchguard.plans.cleaning_sql import CLEANED_CTES
from vouchguard.plans.estimates import JOIN_COLUMNS

APPROX_HOT_KEYS = CLEANED_CTES + " UNION ALL ".join(
    f"""
(SELECT '{table}.{column}' AS key_column, {column} AS key_value, (sum(count(*)) OVER ())::BIGINT AS filled_rows,
        count(*) AS count_estimate
 FROM loaded_{table} WHERE {column} IS NOT NULL GROUP BY {column} QUALIFY count_estimate * 100 >= filled_rows)"""
    for table, column in JOIN_COLUMNS
)
