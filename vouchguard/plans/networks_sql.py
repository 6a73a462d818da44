"""DuckDB SQL for the referral graph jobs, using naive recursive traversal of all paths."""

from vouchguard.plans.cleaning_sql import CLEANED_CTES
from vouchguard.plans.verdicts_sql import VERDICT_CTES

REFERRER_RINGS = f"""{CLEANED_CTES},
shared AS (
    SELECT DISTINCT referrer_id, unnest(['phone ' || referee_phone, 'payment ' || transaction_id]) AS value
    FROM referrals WHERE referrer_id IS NOT NULL),
ties AS (SELECT DISTINCT a.referrer_id AS one, b.referrer_id AS other FROM shared a JOIN shared b USING (value)),
reached(start, referrer_id) AS (
    SELECT referrer_id, referrer_id FROM shared WHERE referrer_id NOT IN (SELECT one FROM ties WHERE other < one)
    UNION SELECT start, other FROM reached JOIN ties ON one = referrer_id AND other > start),
rings AS (SELECT referrer_id, min(start) AS ring_id FROM reached GROUP BY ALL)
SELECT referrer_id, ring_id, count(*) OVER ring AS ring_size, (sum(count(*)) OVER ring)::BIGINT AS ring_referrals
FROM rings JOIN referrals USING (referrer_id) GROUP BY referrer_id, ring_id WINDOW ring AS (PARTITION BY ring_id)
"""

_MEMBER_REFERRAL_CTES = f"""{CLEANED_CTES},
steps AS (
    SELECT referrer.user_id AS referrer, referee.user_id AS referee, referral_at, referral_id
    FROM referrals JOIN members referrer ON referrer.user_id = referrer_id
    JOIN members referee ON referee.phone_number = referee_phone AND referee.user_id != referrer_id)"""

REFERRAL_CHAIN_DEPTH = f"""{_MEMBER_REFERRAL_CTES},
sponsors AS (
    SELECT user_id, first(referrer ORDER BY referral_at NULLS LAST, referral_id) AS sponsor_id
    FROM members LEFT JOIN steps ON referee = user_id WHERE user_id IS NOT NULL GROUP BY ALL),
chains(user_id, root_id, depth) AS (
    SELECT user_id, user_id, 0 FROM sponsors WHERE sponsor_id IS NULL
    UNION ALL SELECT sponsors.user_id, root_id, depth + 1 FROM chains JOIN sponsors ON sponsor_id = chains.user_id)
FROM sponsors LEFT JOIN chains USING (user_id)
"""

REFERRAL_CYCLES = f"""{_MEMBER_REFERRAL_CTES},
reached(start, finish) AS (
    SELECT referrer, referee FROM steps UNION SELECT start, referee FROM reached JOIN steps ON referrer = finish)
SELECT there.start AS user_id, min(there.finish) AS circle_id, count(*) AS circle_size
FROM reached there JOIN reached back ON back.start = there.finish AND back.finish = there.start GROUP BY ALL
"""

_PROPAGATION_CTES = ", ".join(f"""
scores_{iteration + 1} AS MATERIALIZED (
    SELECT referrer_id, own_score, coalesce((own_score + avg(mean)) / 2, own_score) AS suspicion
    FROM scores_0 LEFT JOIN links USING (referrer_id)
    LEFT JOIN (SELECT referee_phone, avg(suspicion) AS mean FROM links JOIN scores_{iteration} USING (referrer_id)
               GROUP BY ALL) USING (referee_phone)
    GROUP BY referrer_id, own_score)""" for iteration in range(10))

SUSPICION_PROPAGATION = f"""{VERDICT_CTES},
links AS (SELECT DISTINCT referrer_id, referee_phone FROM referrals WHERE referee_phone IS NOT NULL),
scores_0 AS MATERIALIZED (
    SELECT referrer_id, count(fraud_reason) / count(*) AS own_score, own_score AS suspicion
    FROM judged WHERE referrer_id IS NOT NULL GROUP BY referrer_id),
{_PROPAGATION_CTES}
FROM scores_10
"""
