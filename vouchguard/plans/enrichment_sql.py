"""DuckDB SQL for the enrichment jobs."""

from vouchguard.plans.cleaning_sql import CLEANED_CTES


def capitalise_sql(expr: str) -> str:
    """Return SQL that capitalises each word of a string expression."""
    return f"array_to_string([upper(word[1]) || lower(word[2:]) FOR word IN string_split({expr}, ' ')], ' ')"


def local_time_sql(timestamp_expr: str, timezone_expr: str) -> str:
    """Return SQL that converts a UTC timestamp to local time in the given time zone."""
    return f"timezone({timezone_expr}, timezone('UTC', {timestamp_expr}))"


ENRICHED_CTES = f"""{CLEANED_CTES},
zones AS (SELECT DISTINCT name FROM pg_timezone_names()),
keyed_referrals AS (
    SELECT *, try_cast(regexp_extract(referral_reward_id, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS reward_key
    FROM referrals),
enriched AS (
    SELECT r.referral_id, r.referral_at, r.updated_at, r.referrer_id, r.referee_id, r.referee_phone, r.transaction_id,
           {capitalise_sql("r.referral_source")} AS referral_source,
           coalesce(CASE r.referral_source WHEN 'User Sign Up' THEN 'Online' WHEN 'Draft Transaction' THEN 'Offline'
                         WHEN 'Lead' THEN {capitalise_sql("l.source_category")} END,
                    'Unknown') AS referral_source_category,
           coalesce({capitalise_sql("r.referee_name")}, 'Unknown') AS referee_name,
           coalesce({capitalise_sql("m.name")}, 'Unknown') AS referrer_name,
           coalesce(m.phone_number, 'Unknown') AS referrer_phone_number,
           coalesce(m.homeclub, 'Unknown') AS referrer_homeclub,
           coalesce(club_zone.name, 'Asia/Jakarta') AS referrer_zone,
           m.membership_expired_date, m.is_deleted,
           coalesce({capitalise_sql("s.description")}, 'Unknown') AS referral_status,
           w.id AS reward_id, coalesce(w.num_reward_days, 0) AS num_reward_days,
           coalesce({capitalise_sql("p.transaction_status")}, 'No Transaction') AS transaction_status,
           coalesce({capitalise_sql("p.transaction_type")}, 'No Transaction') AS transaction_type,
           coalesce(p.transaction_location, 'Unknown') AS transaction_location,
           p.transaction_at, payment_zone.name AS transaction_zone,
           coalesce(g.is_reward_granted, false) AS is_reward_granted, g.reward_granted_at
    FROM keyed_referrals r
    LEFT JOIN members m ON m.user_id = r.referrer_id
    LEFT JOIN leads l ON l.lead_id = r.referee_id
    LEFT JOIN statuses s ON s.id = r.user_referral_status_id
    LEFT JOIN rewards w ON w.id = r.reward_key
    LEFT JOIN payments p ON p.transaction_id = r.transaction_id
    LEFT JOIN grant_states g ON g.user_referral_id = r.referral_id
    LEFT JOIN zones club_zone ON club_zone.name = m.timezone_homeclub
    LEFT JOIN zones payment_zone ON payment_zone.name = p.timezone_transaction),
local_times AS (
    SELECT referral_id, referrer_zone,
           {local_time_sql("referral_at", "referrer_zone")} AS referral_at,
           {local_time_sql("updated_at", "referrer_zone")} AS updated_at,
           {local_time_sql("reward_granted_at", "referrer_zone")} AS reward_granted_at,
           {local_time_sql("transaction_at", "transaction_zone")} AS transaction_at
    FROM enriched)
"""

REFERRAL_REWARD_DAYS = (
    ENRICHED_CTES + "SELECT referral_id, reward_id, num_reward_days FROM enriched"
)
REFERRAL_SOURCE_CATEGORY = (
    ENRICHED_CTES + "SELECT referral_id, referral_source_category FROM enriched"
)
REFERRAL_LOCAL_TIMES = ENRICHED_CTES + "FROM local_times"

REFERRAL_DETAILS = f"""{ENRICHED_CTES}
SELECT referral_id, referral_source, referrer_id, referrer_name, referrer_phone_number, referrer_homeclub, referee_id,
       referee_name, referee_phone, referral_status, num_reward_days, transaction_id, transaction_status,
       transaction_location, transaction_type, is_reward_granted
FROM enriched
"""
