"""DuckDB SQL for the source data quality checks."""

from vouchguard.plans.cleaning_sql import CLEANED_CTES
from vouchguard.plans.enrichment_sql import ENRICHED_CTES
from vouchguard.plans.profiles_sql import text_cells_sql
from vouchguard.sources.catalog import SOURCES

REFERRAL_VALIDATION = f"""{ENRICHED_CTES},
checked AS (
    SELECT referral_id, unnest(map_entries(MAP {{
        'missing_time': referral_at IS NULL OR updated_at IS NULL,
        'updated_before_referral': updated_at < referral_at,
        'unknown_source': (referral_source IN ('User Sign Up', 'Draft Transaction', 'Lead')) IS NOT TRUE,
        'unknown_status': description IS NULL,
        'unknown_reward': referral_reward_id IS NOT NULL AND rewards.id IS NULL,
        'empty_reward': rewards.id IS NOT NULL AND coalesce(num_reward_days, 0) = 0}})) AS test
    FROM keyed_referrals
    LEFT JOIN rewards ON rewards.id = reward_key LEFT JOIN statuses ON statuses.id = user_referral_status_id)
SELECT referral_id, test.key AS problem FROM checked WHERE test.value
"""

# Each entry is (lookup table, raw referral key, referral join key, lookup key).
_JOINS = (
    ("user_logs", "referrer_id", "referrer_id", "user_id"),
    ("lead_log", "referee_id", "referee_id", "lead_id"),
    ("paid_transactions", "transaction_id", "transaction_id", "transaction_id"),
    ("user_referral_logs", "referral_id", "referral_id", "user_referral_id"),
    (
        "user_referral_statuses",
        "user_referral_status_id",
        "user_referral_status_id",
        "id",
    ),
    ("referral_rewards", "referral_reward_id", "reward_key", "id"),
)

LOOKUP_JOIN_CHECK = ENRICHED_CTES + " UNION ALL ".join(
    f"""
SELECT '{table}' AS lookup_table, count(*) FILTER (r.{raw_key} IS NULL) AS null_keys,
       count(DISTINCT referral_id) FILTER (l.{lookup_key} IS NOT NULL) AS matched,
       count(*) FILTER (r.{raw_key} IS NOT NULL AND l.{lookup_key} IS NULL) AS dangling,
       (SELECT count(*) FROM (SELECT 1 FROM loaded_{table} GROUP BY {lookup_key} HAVING count({lookup_key}) > 1)) AS repeated_keys,
       count(*) AS joined_rows
FROM keyed_referrals r LEFT JOIN loaded_{table} l ON r.{join_key} = l.{lookup_key}"""
    for table, raw_key, join_key, lookup_key in _JOINS
)

MEMBER_RECORD_CONFLICTS = f"""{CLEANED_CTES},
cells AS (
    FROM (SELECT id, COLUMNS(* EXCLUDE id)::VARCHAR FROM loaded_user_logs WHERE user_id IS NOT NULL)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (id, user_id)))))
SELECT user_id, column_name, count(DISTINCT [value]) AS value_count, count(*) AS record_count,
       first(value ORDER BY id) AS kept_value, last(value ORDER BY id) AS latest_value
FROM cells GROUP BY ALL HAVING value_count > 1
"""

TIME_ZONE_CHECK = f"""{ENRICHED_CTES},
pairs(club, zone_name) AS (
    SELECT homeclub, timezone_homeclub FROM loaded_user_logs
    UNION ALL SELECT preferred_location, timezone_location FROM loaded_lead_log
    UNION ALL SELECT transaction_location, timezone_transaction FROM loaded_paid_transactions),
counted AS (
    SELECT club, zone_name, count(*) AS row_count, zones.name IS NOT NULL AS is_known
    FROM pairs LEFT JOIN zones ON zones.name = zone_name WHERE club IS NOT NULL GROUP BY ALL)
SELECT *, (SELECT zone_name FROM counted other WHERE other.club = own.club AND other.is_known
           ORDER BY other.row_count DESC, other.zone_name LIMIT 1) AS usual_zone
FROM counted own
"""

_LOOKUP_CELLS = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, row_no, unnest({list(SOURCES[table])}) AS name,
       unnest([{", ".join(f"t.{name}::VARCHAR" for name in SOURCES[table])}]) AS value
FROM (SELECT 1) LEFT JOIN (SELECT *, row_number() OVER () AS row_no FROM loaded_{table}) t ON true"""
    for table in ("user_logs", "lead_log", "paid_transactions")
)

COLUMN_DEPENDENCIES = f"""{CLEANED_CTES},
cells AS MATERIALIZED ({_LOOKUP_CELLS}),
together AS (
    SELECT a.table_name, a.name AS determinant, b.name AS dependent, a.value AS key_value, b.value, count(a.value) AS n
    FROM cells a JOIN cells b ON a.table_name = b.table_name AND a.row_no IS NOT DISTINCT FROM b.row_no
    WHERE a.name != b.name GROUP BY ALL),
per_key AS (
    SELECT table_name, determinant, dependent, key_value, count(key_value) AS variants, sum(n) - max(n) AS dissenting
    FROM together GROUP BY ALL)
SELECT table_name, determinant, dependent, count(key_value) AS key_values,
       count(*) FILTER (variants > 1) AS conflicting_values, sum(dissenting)::BIGINT AS rows_to_drop
FROM per_key GROUP BY ALL
"""

FOREIGN_KEY_DISCOVERY = f"""
WITH members AS (
    SELECT DISTINCT table_name || '.' || column_name AS name, value
    FROM ({text_cells_sql(["user_referrals", "user_logs", "lead_log", "paid_transactions", "user_referral_logs"])})
    WHERE value IS NOT NULL),
sized AS (SELECT *, count(*) OVER (PARTITION BY name) AS size FROM members)
SELECT a.name AS from_column, b.name AS to_column, a.size AS from_values, count(*) AS shared_values,
       count(*) / a.size AS containment
FROM sized a JOIN members b ON a.value = b.value AND a.name != b.name GROUP BY a.name, b.name, a.size
"""
