"""DuckDB SQL for the referral update jobs."""

from vouchguard.plans.cleaning_sql import CLEANED_CTES
from vouchguard.plans.report_sql import REFERRAL_AUDIT_REPORT
from vouchguard.plans.verdicts_sql import REFERRAL_VERDICTS

VERSIONED_CTES = f"""{CLEANED_CTES},
versions AS (FROM (FROM referrals UNION ALL BY NAME SELECT * EXCLUDE exported_at FROM loaded_referral_updates)),
winners AS (
    FROM versions
    QUALIFY row_number() OVER (
        PARTITION BY referral_id ORDER BY updated_at DESC NULLS LAST, update_id DESC NULLS LAST) = 1),
dated_versions AS (
    FROM versions WHERE updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY referral_id, updated_at ORDER BY update_id DESC NULLS LAST) = 1)
"""

REFERRAL_UPSERT = f"""{VERSIONED_CTES}
SELECT *, CASE WHEN referral_id NOT IN (SELECT referral_id FROM referrals) THEN 'inserted'
               WHEN update_id IS NOT NULL THEN 'updated' ELSE 'kept' END AS action
FROM winners
"""


def _with_updates_sql(query: str) -> str:
    return f"WITH merged AS ({REFERRAL_UPSERT}) FROM (WITH user_referrals AS (FROM merged) FROM ({query}))"


AUDIT_INCREMENTAL_REFRESH = f"""
SELECT report.* REPLACE (row_number() OVER (ORDER BY original.referral_id, report.referral_id) AS referral_details_id)
FROM ({_with_updates_sql(REFERRAL_AUDIT_REPORT)}) report
LEFT JOIN user_referrals original ON original.referral_id = report.referral_id
"""

AUDIT_VERDICT_CHANGES = f"""
SELECT referral_id,
       CASE WHEN old_valid IS NULL THEN 'new' WHEN new_valid AND NOT old_valid THEN 'cleared'
            WHEN old_valid AND NOT new_valid THEN 'flagged' ELSE 'reason_changed' END AS change,
       old_valid, old_reason, new_valid, new_reason
FROM ({_with_updates_sql(REFERRAL_VERDICTS)}) later(referral_id, new_valid, new_reason)
LEFT JOIN ({REFERRAL_VERDICTS}) earlier(referral_id, old_valid, old_reason) USING (referral_id)
WHERE old_valid IS NULL OR old_reason IS DISTINCT FROM new_reason
"""

REFERRAL_STATUS_HISTORY = f"""{VERSIONED_CTES},
changes AS (
    FROM dated_versions WINDOW in_time AS (PARTITION BY referral_id ORDER BY updated_at)
    QUALIFY row_number() OVER in_time = 1
         OR lag(user_referral_status_id) OVER in_time IS DISTINCT FROM user_referral_status_id)
SELECT referral_id, row_number() OVER in_order AS period_no, user_referral_status_id, updated_at AS valid_from,
       lead(updated_at) OVER in_order AS valid_to
FROM changes WINDOW in_order AS (PARTITION BY referral_id ORDER BY updated_at)
"""

STATUS_AT_GRANT = f"""{VERSIONED_CTES},
grants AS (FROM entries WHERE is_grant AND user_referral_id IS NOT NULL AND created_at IS NOT NULL)
SELECT g.id AS log_id, user_referral_id, g.created_at AS granted_at, updated_at AS version_at, user_referral_status_id,
       (lower(description) = 'berhasil') IS TRUE AS was_successful
FROM grants g
ASOF LEFT JOIN dated_versions v ON v.referral_id = g.user_referral_id AND g.created_at >= v.updated_at
LEFT JOIN statuses ON statuses.id = user_referral_status_id
"""
