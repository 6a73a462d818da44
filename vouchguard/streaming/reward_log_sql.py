"""DuckDB SQL for the expected output of the reward log streaming jobs after all input is processed."""

from vouchguard.plans.cleaning_sql import CLEANED_CTES

STREAM_REWARD_STATE = f"""{CLEANED_CTES}
SELECT grant_states.*, max(created_at) AS last_logged_at
FROM grant_states JOIN entries USING (user_referral_id) GROUP BY ALL
"""

STREAM_LOG_HOURLY_COUNTS = f"""{CLEANED_CTES}
SELECT date_trunc('hour', created_at) AS hour_start, count(*) AS entries, count(*) FILTER (is_grant) AS grants,
       count(*) FILTER ((is_grant OR is_denial) IS NOT TRUE) AS unclear_flags,
       count(*) - count(user_referral_id) AS missing_referrals
FROM entries WHERE created_at IS NOT NULL GROUP BY ALL
"""

STREAM_OVERDUE_GRANTS = f"""{CLEANED_CTES},
watched AS (
    SELECT referral_id, min(entries.created_at) AS first_logged_at, first_logged_at + INTERVAL 168 HOUR AS due_at
    FROM referrals JOIN statuses ON statuses.id = user_referral_status_id JOIN entries ON user_referral_id = referral_id
    WHERE lower(description) = 'berhasil' GROUP BY referral_id)
SELECT watched.*, min(created_at) FILTER (is_grant AND created_at > due_at) AS late_granted_at
FROM watched JOIN entries ON user_referral_id = referral_id WHERE due_at < (SELECT max(created_at) FROM entries)
GROUP BY ALL HAVING count(*) FILTER (is_grant AND created_at <= due_at) = 0
"""
