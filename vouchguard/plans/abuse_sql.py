"""DuckDB SQL for the abuse patterns that span multiple referrals."""

from vouchguard.plans.cleaning_sql import CLEANED_CTES
from vouchguard.plans.enrichment_sql import ENRICHED_CTES
from vouchguard.plans.verdicts_sql import VERDICT_CTES

REUSED_TRANSACTIONS = f"""{ENRICHED_CTES},
claims AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY referral_at NULLS LAST, referral_id) AS place
    FROM enriched WHERE transaction_id IS NOT NULL)
SELECT transaction_id, count(*) AS referrals, count(DISTINCT referrer_id) AS referrers,
       arg_min(referral_id, place) AS first_referral_id,
       (sum(num_reward_days) FILTER (place > 1))::BIGINT AS extra_reward_days,
       transaction_id IN (SELECT transaction_id FROM payments) AS is_known
FROM claims GROUP BY transaction_id HAVING count(*) > 1
"""

REPEAT_REFEREES = f"""{CLEANED_CTES}
SELECT referral_id, referee_phone, row_number() OVER in_order AS repeat_no,
       first_value(referral_id) OVER in_order AS first_referral_id,
       lag(referral_id) OVER in_order AS previous_referral_id,
       (epoch_us(referral_at) - lag(epoch_us(referral_at)) OVER in_order) / 1e6 AS gap_seconds,
       (lag(referrer_id) OVER in_order = referrer_id) IS TRUE AS same_referrer
FROM referrals WHERE referee_phone IS NOT NULL AND referral_at IS NOT NULL
WINDOW in_order AS (PARTITION BY referee_phone ORDER BY referral_at, referral_id) QUALIFY repeat_no > 1
"""

DUPLICATE_SUBMISSIONS = f"""{ENRICHED_CTES}
SELECT referral_id, min(referral_id) OVER form AS original_referral_id, num_reward_days,
       count(*) OVER form AS submissions, count(*) FILTER (num_reward_days > 0) OVER form AS rewarded_submissions
FROM enriched WHERE referee_phone IS NOT NULL AND referral_at IS NOT NULL
WINDOW form AS (PARTITION BY referee_phone, referral_at, referrer_id) QUALIFY referral_id != original_referral_id
"""

SELF_REFERRALS = f"""{VERDICT_CTES}
SELECT referral_id, referrer_id,
       EXISTS (FROM members WHERE user_id = referrer_id AND phone_number = referee_phone) AS in_first_record,
       num_reward_days, is_reward_granted, is_business_logic_valid
FROM judged WHERE EXISTS (FROM loaded_user_logs WHERE user_id = referrer_id AND phone_number = referee_phone)
"""

_TRAILING_COUNTS = ", ".join(
    f"count(*) OVER (in_time RANGE {hours * 3_600_000_000 - 1} PRECEDING) AS {name}"
    for name, hours in (("in_hour", 1), ("in_day", 24), ("in_30_days", 720))
)

REFERRAL_VELOCITY = f"""{CLEANED_CTES}
SELECT referral_id, referrer_id, referral_at, {_TRAILING_COUNTS}
FROM referrals WHERE referrer_id IS NOT NULL AND referral_at IS NOT NULL
WINDOW in_time AS (PARTITION BY referrer_id ORDER BY epoch_us(referral_at))
"""

MISSING_TRANSACTION_CANDIDATES = f"""{CLEANED_CTES},
unclaimed AS (FROM payments ANTI JOIN referrals USING (transaction_id))
SELECT referral_id, homeclub, first(p.transaction_id ORDER BY transaction_at, p.transaction_id) AS transaction_id,
       min(transaction_at) AS transaction_at, count(*) AS candidate_count
FROM referrals r JOIN members ON user_id = referrer_id
JOIN unclaimed p
  ON transaction_location = homeclub AND transaction_at BETWEEN referral_at AND referral_at + INTERVAL 24 HOUR
WHERE r.transaction_id IS NULL GROUP BY ALL
"""
