"""DuckDB SQL for the cleaning jobs, and the base CTEs shared by all other queries.

The queries read views named after the tables. Timestamps are timezone-naive UTC.
"""

from vouchguard.sources.catalog import TABLES


def without_marker(text: str) -> str:
    """Return a SQL expression that replaces null markers in ``text`` with NULL."""
    return f"CASE WHEN trim({text}, ' ') NOT IN ('null', 'NULL', 'Null', 'NaN', 'nan', '') THEN {text} END"


def _loaded_table_cte(table: str) -> str:
    converters = {
        "string": without_marker,
        "timestamp": "make_timestamp(epoch_us({}))".format,
    }
    columns = (
        f"{converters.get(type_name, str)(name)} AS {name}"
        for name, type_name in TABLES[table].items()
    )
    return f"loaded_{table} AS (SELECT {', '.join(columns)} FROM {table})"


CLEANED_CTES = f"""
WITH RECURSIVE {", ".join(_loaded_table_cte(table) for table in TABLES if table != "export_lines")},
referrals AS (FROM loaded_user_referrals),
members AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(lower(is_deleted), '\\s*(t|true|y|yes|1)\\s*') THEN true
             WHEN regexp_full_match(lower(is_deleted), '\\s*(f|false|n|no|0)\\s*') THEN false END AS is_deleted)
    FROM loaded_user_logs QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY id) = 1),
leads AS (FROM loaded_lead_log QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY id) = 1),
payments AS (SELECT DISTINCT * FROM loaded_paid_transactions),
entries AS (
    SELECT DISTINCT *, upper(is_reward_granted) = 'TRUE' AS is_grant, upper(is_reward_granted) = 'FALSE' AS is_denial
    FROM loaded_user_referral_logs),
grant_states AS (
    SELECT user_referral_id, bool_or(is_grant) AS is_reward_granted,
           max(created_at) FILTER (is_grant) AS reward_granted_at,
           max(source_transaction_id) FILTER (is_grant) AS source_transaction_id
    FROM entries GROUP BY ALL),
rewards AS (
    SELECT *, try_cast(regexp_extract(reward_value, '[0-9]+') AS INT) AS num_reward_days FROM loaded_referral_rewards),
statuses AS (FROM loaded_user_referral_statuses)
"""

NORMALIZE_NULL_MARKERS = CLEANED_CTES + "FROM referrals"
DEDUPE_MEMBERS = CLEANED_CTES + "FROM members"
DEDUPE_LEADS = CLEANED_CTES + "FROM leads"
COLLAPSE_REWARD_LOG = CLEANED_CTES + "FROM grant_states"

_CLEANED_NAMES = {
    "user_referrals": "referrals",
    "user_logs": "members",
    "lead_log": "leads",
    "paid_transactions": "payments",
    "user_referral_logs": "grant_states",
    "referral_rewards": "rewards",
    "user_referral_statuses": "statuses",
}


def _non_null_count_sql(table: str, relation: str) -> str:
    return f"(SELECT {' + '.join(f'count({name})' for name in TABLES[table])} FROM {relation})"


CLEAN_SOURCE_TABLES = CLEANED_CTES + " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows_in, (SELECT count(*) FROM {cleaned}) AS rows_out,
       {_non_null_count_sql(table, table)} - {_non_null_count_sql(table, f"loaded_{table}")} AS markers_replaced"""
    for table, cleaned in _CLEANED_NAMES.items()
)
