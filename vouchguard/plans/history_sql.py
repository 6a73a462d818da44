"""DuckDB SQL for the verdict history. Runs the standard audit on a snapshot of each referral at every event time."""

from vouchguard.plans.updates_sql import VERSIONED_CTES
from vouchguard.plans.verdicts_sql import REFERRAL_VERDICTS

REFERRAL_VERDICT_HISTORY = f"""{VERSIONED_CTES},
instants AS (FROM (
    SELECT referral_id, updated_at AS instant FROM dated_versions
    UNION SELECT referral_id, transaction_at FROM dated_versions JOIN payments USING (transaction_id)
    UNION SELECT user_referral_id, created_at FROM entries WHERE is_grant) WHERE instant IS NOT NULL),
moments AS (
    SELECT v.*, instant, epoch_us(instant) || '/' || v.referral_id AS moment_id
    FROM instants i ASOF JOIN dated_versions v ON v.referral_id = i.referral_id AND instant >= v.updated_at),
payments_then AS (
    SELECT p.* REPLACE (moment_id AS transaction_id)
    FROM moments m JOIN payments p ON p.transaction_id = m.transaction_id
    WHERE transaction_at IS NULL OR transaction_at <= instant),
entries_then AS (
    SELECT e.* REPLACE (moment_id AS user_referral_id) FROM moments JOIN entries e ON user_referral_id = referral_id
    WHERE is_grant AND (created_at IS NULL OR created_at <= instant)),
verdicts_then(moment_id, is_business_logic_valid, fraud_reason) AS (
    WITH user_referrals AS (
        SELECT * REPLACE (moment_id AS referral_id, if(transaction_id IS NULL, NULL, moment_id) AS transaction_id)
        FROM moments),
    paid_transactions AS (FROM payments_then), user_referral_logs AS (FROM entries_then)
    FROM ({REFERRAL_VERDICTS})),
changes AS (
    FROM moments JOIN verdicts_then USING (moment_id) WINDOW in_time AS (PARTITION BY referral_id ORDER BY instant)
    QUALIFY row_number() OVER in_time = 1 OR lag(fraud_reason) OVER in_time IS DISTINCT FROM fraud_reason)
SELECT referral_id, row_number() OVER in_order AS period_no, is_business_logic_valid, fraud_reason,
       instant AS started_at, lead(instant) OVER in_order AS ended_at
FROM changes WINDOW in_order AS (PARTITION BY referral_id ORDER BY instant)
"""
