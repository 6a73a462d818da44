"""DuckDB SQL for the audit summary jobs."""

from vouchguard.plans.cleaning_sql import CLEANED_CTES
from vouchguard.plans.report_sql import REPORT_CTES
from vouchguard.plans.verdicts_sql import VERDICT_CTES

AUDIT_SUMMARY = f"""{VERDICT_CTES}
SELECT referral_status, is_business_logic_valid, fraud_reason, count(*) AS referrals,
       count(*) FILTER (is_reward_granted) AS granted_referrals, sum(num_reward_days)::BIGINT AS reward_days,
       sum(if(is_reward_granted, num_reward_days, 0))::BIGINT AS granted_days
FROM judged GROUP BY ALL
"""

VERDICTS_AGAINST_FINDINGS = f"""{VERDICT_CTES}
SELECT is_business_logic_valid, fraud_reason, count(*) AS referrals, count(is_fraud) AS findings,
       count(*) FILTER (is_fraud) AS frauds, avg(is_fraud::INT) AS fraud_share
FROM judged LEFT JOIN loaded_referral_reviews USING (referral_id) GROUP BY ALL
"""

REFERRER_SCORECARD = f"""{VERDICT_CTES}
SELECT referrer_id, referrer_homeclub, count(*) AS referrals,
       count(*) FILTER (referral_status = 'Berhasil') AS successful_referrals,
       count(*) FILTER (NOT is_business_logic_valid) AS invalid_referrals,
       count(DISTINCT referee_phone) AS referee_phones,
       sum(if(is_reward_granted, num_reward_days, 0))::BIGINT AS granted_days,
       min(referral_at) AS first_referral_at, max(referral_at) AS last_referral_at
FROM judged WHERE referrer_id IS NOT NULL GROUP BY ALL
"""

CLUB_MONTH_ROLLUP = f"""{REPORT_CTES},
placed AS (
    SELECT *, referrer_homeclub AS club, coalesce(strftime(referral_at, '%Y-%m'), 'unknown') AS report_month
    FROM report)
SELECT CASE WHEN club IS NULL AND report_month IS NULL THEN 'total' WHEN club IS NULL THEN 'month'
            WHEN report_month IS NULL THEN 'club' ELSE 'club_month' END AS level,
       club, report_month, count(*) AS referrals, count(fraud_reason) AS invalid_referrals,
       count(fraud_reason) / count(*) AS invalid_share,
       sum(if(is_business_logic_valid, 0, num_reward_days))::BIGINT AS days_at_risk
FROM placed GROUP BY CUBE (club, report_month) HAVING count(*) > 0
"""

TOP_SUSPECT_REFERRERS = f"""{VERDICT_CTES},
suspects AS (
    SELECT referrer_homeclub AS club, referrer_id, count(*) AS invalid_referrals,
           sum(num_reward_days)::BIGINT AS days_at_risk
    FROM judged WHERE NOT is_business_logic_valid AND referrer_id IS NOT NULL GROUP BY ALL)
SELECT club,
       (row_number() OVER (PARTITION BY club ORDER BY days_at_risk DESC, invalid_referrals DESC, referrer_id))::INT
           AS club_rank,
       referrer_id, invalid_referrals, days_at_risk
FROM suspects QUALIFY club_rank <= 10
"""

REWARD_DAYS_RUNNING_TOTAL = f"""{VERDICT_CTES}
SELECT referral_id, referrer_id, reward_granted_at, num_reward_days,
       (sum(num_reward_days) OVER so_far)::BIGINT AS total_days,
       (sum(if(is_business_logic_valid, 0, num_reward_days)) OVER so_far)::BIGINT AS disputed_days
FROM judged WHERE referrer_id IS NOT NULL AND num_reward_days > 0 AND reward_granted_at IS NOT NULL
WINDOW so_far AS (PARTITION BY referrer_id ORDER BY reward_granted_at, referral_id)
"""

REFERRAL_FUNNEL = f"""{VERDICT_CTES},
staged AS (
    SELECT referral_source_category, date_trunc('month', referral_at)::DATE AS referral_month,
           CASE WHEN transaction_id IS NULL THEN 0 WHEN transaction_status != 'Paid' THEN 1
                WHEN referral_status != 'Berhasil' THEN 2 WHEN NOT is_reward_granted THEN 3 ELSE 4 END AS stage
    FROM enriched)
SELECT referral_source_category, referral_month, count(*) AS referred, count(*) FILTER (stage >= 1) AS with_transaction,
       count(*) FILTER (stage >= 2) AS paid, count(*) FILTER (stage >= 3) AS successful,
       count(*) FILTER (stage = 4) AS granted, count(*) FILTER (stage = 4) / count(*) AS conversion
FROM staged GROUP BY ALL
"""

LEAD_STATUS_TRANSITIONS = f"""{CLEANED_CTES},
steps AS (
    SELECT lead_id, EXISTS (FROM referrals WHERE referral_source = 'Lead' AND referee_id = lead_id) AS is_referred,
           current_status AS from_status, lead(current_status) OVER (PARTITION BY lead_id ORDER BY id) AS to_status
    FROM loaded_lead_log WHERE lead_id IS NOT NULL AND current_status IS NOT NULL)
SELECT is_referred, from_status, to_status, count(*) AS transitions, count(DISTINCT lead_id) AS leads,
       count(*) / sum(count(*)) OVER (PARTITION BY is_referred, from_status) AS share
FROM steps WHERE to_status IS NOT NULL GROUP BY is_referred, from_status, to_status
"""
