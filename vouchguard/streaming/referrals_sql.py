"""DuckDB SQL for the expected output of the referral streaming jobs after all input is processed."""

from vouchguard.plans.cleaning_sql import CLEANED_CTES
from vouchguard.plans.enrichment_sql import capitalise_sql
from vouchguard.plans.report_sql import REPORT_CTES
from vouchguard.plans.updates_sql import VERSIONED_CTES

STREAM_REFERRAL_AUDIT = REPORT_CTES + "SELECT * EXCLUDE referral_details_id FROM report"

STREAM_REFERRER_BURST_ALERTS = f"""{CLEANED_CTES},
windowed AS (
    SELECT referrer_id, referral_at,
           time_bucket(INTERVAL 15 MINUTE, referral_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM referrals WHERE referrer_id IS NOT NULL AND referral_at IS NOT NULL)
SELECT referrer_id, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS referrals,
       min(referral_at) AS first_referral_at, max(referral_at) AS last_referral_at
FROM windowed GROUP BY ALL HAVING count(*) >= 3
"""

STREAM_REFERRAL_PAYMENT_MATCH = f"""{CLEANED_CTES}
SELECT referral_id, transaction_id, referral_at, transaction_at, transaction_at < referral_at AS is_before,
       last_day(transaction_at) = last_day(referral_at) AS same_month
FROM referrals JOIN payments USING (transaction_id)
WHERE transaction_at BETWEEN referral_at - INTERVAL 744 HOUR AND referral_at + INTERVAL 744 HOUR
"""

STREAM_STATUS_COUNTS = f"""{VERSIONED_CTES}
SELECT coalesce({capitalise_sql("description")}, 'Unknown') AS referral_status, count(*) AS referrals,
       count(update_id) AS from_updates
FROM winners LEFT JOIN statuses ON statuses.id = user_referral_status_id GROUP BY ALL
"""
