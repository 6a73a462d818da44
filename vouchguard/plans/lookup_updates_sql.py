"""DuckDB SQL for the report with all lookup updates applied."""

from vouchguard.plans.report_sql import REFERRAL_AUDIT_REPORT
from vouchguard.plans.updates_sql import AUDIT_INCREMENTAL_REFRESH


def _latest_records_sql(source: str, updates: str, key: str) -> str:
    return f"""
    FROM (FROM {source} UNION ALL BY NAME FROM {updates})
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY update_id DESC NULLS LAST) = 1"""


def _with_lookup_updates_sql(query: str) -> str:
    return f"""
WITH changed_members AS ({_latest_records_sql("user_logs", "member_updates", "id")}),
changed_payments AS ({_latest_records_sql("paid_transactions", "payment_updates", "transaction_id")}),
longer_log AS (FROM user_referral_logs UNION ALL BY NAME FROM reward_log_updates)
FROM (
    WITH user_logs AS (FROM changed_members), paid_transactions AS (FROM changed_payments),
    user_referral_logs AS (FROM longer_log)
    FROM ({query}))
"""


AUDIT_REFRESH_FROM_LOOKUPS = _with_lookup_updates_sql(REFERRAL_AUDIT_REPORT)

AUDIT_REFRESH_ALL = _with_lookup_updates_sql(AUDIT_INCREMENTAL_REFRESH)
