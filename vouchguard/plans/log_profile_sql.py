"""DuckDB SQL for the cumulative profile of the reward log."""

from vouchguard.plans.cleaning_sql import CLEANED_CTES

PROFILE_INCREMENTAL_MERGE = f"""{CLEANED_CTES},
cells AS (
    SELECT coalesce(strftime(created_at, '%Y-%m'), 'unknown') AS log_month,
           unnest(['id', 'user_referral_id', 'source_transaction_id', 'created_at', 'is_reward_granted'])
               AS column_name,
           unnest([id::VARCHAR, user_referral_id, source_transaction_id, created_at::VARCHAR, is_reward_granted])
               AS value
    FROM loaded_user_referral_logs)
SELECT months.log_month, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(DISTINCT value) AS distinct_value_count,
       count(DISTINCT value) - count(DISTINCT value) FILTER (cells.log_month < months.log_month) AS new_values
FROM (SELECT DISTINCT log_month FROM cells) months JOIN cells ON cells.log_month <= months.log_month GROUP BY ALL
"""
