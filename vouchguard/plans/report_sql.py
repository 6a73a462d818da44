"""DuckDB SQL for the audit report jobs."""

from vouchguard.plans.verdicts_sql import VERDICT_CTES

REPORT_CTES = f"""{VERDICT_CTES},
report AS (
    SELECT row_number() OVER (ORDER BY referral_id) AS referral_details_id, referral_id, referral_source,
           referral_source_category, shown.referral_at, referrer_id, referrer_name, referrer_phone_number,
           referrer_homeclub, referee_id, referee_name, referee_phone, referral_status, num_reward_days,
           transaction_id, transaction_status, shown.transaction_at, transaction_location, transaction_type,
           shown.updated_at, shown.reward_granted_at, is_business_logic_valid, fraud_reason
    FROM judged JOIN local_times shown USING (referral_id))
"""

REFERRAL_AUDIT_REPORT = REPORT_CTES + "FROM report"

REFERRAL_SURROGATE_KEYS = """
SELECT referral_id, row_number() OVER (ORDER BY referral_id) AS referral_details_id FROM user_referrals
"""

_TIME_TEXTS = ", ".join(
    rf"regexp_replace(strftime({name}, '%Y-%m-%d %H:%M:%S.%f'), '(\.000)?000$', '') AS {name}"
    for name in ("referral_at", "transaction_at", "updated_at", "reward_granted_at")
)

REPORT_CSV_FILE = rf"""{REPORT_CTES},
worded AS (
    SELECT * REPLACE ({_TIME_TEXTS}, if(is_business_logic_valid, 'True', 'False') AS is_business_logic_valid)
    FROM report),
texts AS (SELECT coalesce(COLUMNS(*)::VARCHAR, '') AS '\0' FROM worded),
records AS (SELECT referral_details_id::BIGINT AS record_no, list_value(*COLUMNS(*)) AS fields FROM texts)
SELECT record_no, array_to_string(
    [if(regexp_matches(field, '[,"\r\n]'), '"' || replace(field, '"', '""') || '"', field) FOR field IN fields], ','
) AS record_text
FROM records
UNION ALL
SELECT 0, 'referral_details_id,referral_id,referral_source,referral_source_category,referral_at,referrer_id,'
    || 'referrer_name,referrer_phone_number,referrer_homeclub,referee_id,referee_name,referee_phone,referral_status,'
    || 'num_reward_days,transaction_id,transaction_status,transaction_at,transaction_location,transaction_type,'
    || 'updated_at,reward_granted_at,is_business_logic_valid,fraud_reason'
"""

REPORT_MONTHLY_BACKFILL = f"""{REPORT_CTES}
SELECT coalesce(strftime(referral_at, '%Y-%m'), 'unknown') AS report_month, count(*) AS referrals,
       count(*) FILTER (NOT is_business_logic_valid) AS invalid_referrals, sum(num_reward_days)::BIGINT AS reward_days,
       min(referral_details_id) AS min_details_id, max(referral_details_id) AS max_details_id
FROM report GROUP BY ALL
"""
