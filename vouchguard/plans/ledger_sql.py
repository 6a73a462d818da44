"""DuckDB SQL for the reward log jobs."""

from vouchguard.plans.cleaning_sql import CLEANED_CTES
from vouchguard.plans.enrichment_sql import ENRICHED_CTES

SUCCESSFUL_WITHOUT_GRANT = f"""{ENRICHED_CTES}
SELECT referral_id, referrer_id, num_reward_days, count(id) AS log_entries, max(created_at) AS last_logged_at
FROM enriched LEFT JOIN entries ON user_referral_id = referral_id
WHERE referral_status = 'Berhasil' AND NOT enriched.is_reward_granted GROUP BY ALL
"""

REWARD_LEDGER_RECONCILIATION = f"""{ENRICHED_CTES},
granted AS (FROM grant_states WHERE is_reward_granted AND user_referral_id IS NOT NULL)
SELECT coalesce(r.referral_id, user_referral_id) AS referral_id,
       CASE WHEN r.referral_id IS NULL THEN 'unknown_referral' WHEN user_referral_id IS NULL THEN 'not_granted'
            WHEN num_reward_days = 0 THEN 'not_rewarded' WHEN transaction_id = source_transaction_id THEN 'agrees'
            WHEN transaction_id != source_transaction_id THEN 'transaction_differs'
            ELSE 'transaction_missing' END AS finding,
       num_reward_days, transaction_id, granted.reward_granted_at, source_transaction_id
FROM enriched r FULL JOIN granted ON user_referral_id = r.referral_id
WHERE num_reward_days > 0 OR user_referral_id IS NOT NULL
"""

REPEATED_GRANTS = f"""{CLEANED_CTES},
granted AS (
    SELECT user_referral_id, count(*) AS grant_count, count(DISTINCT source_transaction_id) AS transaction_count,
           min(created_at) AS first_granted_at, max(created_at) AS last_granted_at
    FROM entries WHERE is_grant AND user_referral_id IS NOT NULL GROUP BY ALL)
SELECT granted.*, count(*) FILTER (is_denial AND created_at > first_granted_at) AS later_denials
FROM granted JOIN entries USING (user_referral_id) GROUP BY ALL HAVING grant_count >= 2 OR later_denials > 0
"""

REWARD_LOG_BURSTS = f"""{CLEANED_CTES},
paused AS (
    SELECT *, created_at - lag(created_at) OVER (PARTITION BY user_referral_id ORDER BY created_at) AS pause
    FROM entries WHERE user_referral_id IS NOT NULL AND created_at IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (pause IS NULL OR pause >= INTERVAL 30 MINUTE)
              OVER (PARTITION BY user_referral_id ORDER BY created_at) AS burst_no
    FROM paused)
SELECT user_referral_id, burst_no, min(created_at) AS started_at, max(created_at) AS ended_at, count(*) AS entries,
       count(*) FILTER (is_grant) AS grants
FROM numbered GROUP BY ALL
"""

GRANT_DELAY_PERCENTILES = f"""{ENRICHED_CTES},
delays AS (
    SELECT referrer_homeclub AS club, (epoch_us(reward_granted_at) - epoch_us(referral_at)) / 1e6 AS delay
    FROM enriched)
SELECT club, count(*) AS referrals, quantile_cont(delay, 0.5) AS p50_seconds, quantile_cont(delay, 0.9) AS p90_seconds,
       quantile_cont(delay, 0.99) AS p99_seconds, max(delay) AS max_seconds
FROM delays WHERE delay IS NOT NULL GROUP BY ALL
"""

REWARD_LOG_LATENESS = f"""{CLEANED_CTES},
delays AS (
    SELECT (max(epoch_us(created_at)) OVER (ORDER BY id) - epoch_us(created_at)) / 1e6 AS late_seconds
    FROM entries WHERE created_at IS NOT NULL)
SELECT ceil(late_seconds / 86400)::BIGINT AS late_days, count(*) AS entries, max(late_seconds) AS max_late_seconds
FROM delays GROUP BY ALL
"""
