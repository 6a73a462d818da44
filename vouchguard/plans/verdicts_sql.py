"""DuckDB SQL for the reward rules and their diagnostic jobs."""

from vouchguard.plans.enrichment_sql import ENRICHED_CTES, local_time_sql

VERDICT_CTES = f"""{ENRICHED_CTES},
flagged AS (
    SELECT *,
           (num_reward_days > 0 AND referral_status = 'Berhasil' AND transaction_status = 'Paid'
            AND transaction_at > referral_at AND transaction_type = 'New' AND NOT is_deleted
            AND is_reward_granted) IS TRUE AS earned_but_for_calendar,
           (earned_but_for_calendar AND last_day(transaction_at) = last_day(referral_at)
            AND membership_expired_date >= transaction_at::DATE) IS TRUE AS valid_1,
           referral_status IN ('Menunggu', 'Tidak Berhasil') AND num_reward_days = 0 AS valid_2,
           num_reward_days > 0 AND referral_status != 'Berhasil' AS invalid_1,
           num_reward_days > 0 AND transaction_id IS NULL AS invalid_2,
           (num_reward_days = 0 AND transaction_status = 'Paid' AND transaction_at > referral_at) IS TRUE AS invalid_3,
           num_reward_days = 0 AND referral_status = 'Berhasil' AS invalid_4,
           (transaction_at < referral_at) IS TRUE AS invalid_5
    FROM enriched),
judged AS (
    SELECT *, valid_1 OR valid_2 AS is_business_logic_valid,
           CASE WHEN is_business_logic_valid THEN NULL
                WHEN invalid_5 THEN 'Transaction occurred before the referral was created'
                WHEN invalid_2 THEN 'Reward value assigned but referral has no transaction ID'
                WHEN invalid_1 THEN 'Reward value assigned but referral status is not Berhasil'
                WHEN invalid_4 THEN 'Referral status is Berhasil but reward value is null/zero'
                WHEN invalid_3 THEN 'No reward assigned but a paid transaction exists after referral'
                ELSE 'Does not satisfy any known valid pattern' END AS fraud_reason
    FROM flagged),
flags AS (SELECT referral_id, valid_1, valid_2, invalid_1, invalid_2, invalid_3, invalid_4, invalid_5 FROM flagged)
"""

REFERRAL_RULE_FLAGS = VERDICT_CTES + "FROM flags"
REFERRAL_VERDICTS = (
    VERDICT_CTES
    + "SELECT referral_id, is_business_logic_valid, fraud_reason FROM judged"
)

RULE_OVERLAP_MATRIX = f"""{VERDICT_CTES},
held AS (
    FROM (FROM flags UNION ALL BY NAME SELECT '' AS referral_id)
    UNPIVOT INCLUDE NULLS (holds FOR rule IN (COLUMNS('valid_'))))
SELECT a.rule AS rule_a, b.rule AS rule_b, count(*) FILTER (a.holds AND b.holds) AS both_count,
       both_count / nullif(count(*) FILTER (a.holds), 0) AS share_of_a
FROM held a JOIN held b USING (referral_id) GROUP BY a.rule, b.rule
"""

RESIDUAL_FAILURE_CAUSES = f"""{VERDICT_CTES},
checked AS (
    SELECT referral_id, unnest(map_entries(MAP {{
        'reward': num_reward_days > 0,
        'status': referral_status = 'Berhasil',
        'transaction_id': transaction_id IS NOT NULL,
        'paid': transaction_status = 'Paid',
        'new': transaction_type = 'New',
        'after_referral': transaction_at > referral_at,
        'same_month': last_day(transaction_at) = last_day(referral_at),
        'membership': membership_expired_date >= transaction_at::DATE,
        'not_deleted': NOT is_deleted,
        'granted': is_reward_granted}})) AS condition
    FROM judged WHERE NOT (valid_1 OR valid_2 OR invalid_1 OR invalid_2 OR invalid_3 OR invalid_4 OR invalid_5))
SELECT referral_id, condition.key AS cause, condition.value IS NULL AS is_unknown
FROM checked WHERE condition.value IS NOT TRUE
"""

LOCAL_CALENDAR_VERDICT_SHIFT = f"""{VERDICT_CTES},
local_days AS (
    SELECT *, {local_time_sql("referral_at", "referrer_zone")}::DATE AS referred_on,
           {local_time_sql("transaction_at", "referrer_zone")}::DATE AS paid_on
    FROM judged)
SELECT referral_id, referrer_zone, is_business_logic_valid AS valid_utc,
       valid_2 OR (earned_but_for_calendar AND last_day(paid_on) = last_day(referred_on)
                   AND membership_expired_date >= paid_on) IS TRUE AS valid_local
FROM local_days WHERE valid_utc != valid_local
"""
