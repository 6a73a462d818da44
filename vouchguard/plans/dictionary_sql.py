"""DuckDB SQL for the data dictionary of the audit report."""

from vouchguard.plans.dictionary import COLUMN_DESCRIPTIONS, PII_COLUMNS
from vouchguard.plans.profiles_sql import column_profile_sql
from vouchguard.plans.report_sql import REPORT_CTES

# Data types of the report's non-string columns.
_TYPES = {
    "referral_details_id": "bigint",
    "num_reward_days": "int",
    "is_business_logic_valid": "boolean",
    **dict.fromkeys(
        ["referral_at", "transaction_at", "updated_at", "reward_granted_at"],
        "timestamp_ntz",
    ),
}

REPORT_DATA_DICTIONARY = REPORT_CTES + " UNION ALL ".join(
    f"""
SELECT {position} AS position, column_name, $${description}$$ AS meaning, data_type, null_percentage, distinct_value_count,
       min_value, max_value, if({name in PII_COLUMNS}, '', sample_values) AS sample_values
FROM ({column_profile_sql("report", "report", name, _TYPES.get(name, "string"))})"""
    for position, (name, description) in enumerate(COLUMN_DESCRIPTIONS.items(), start=1)
)
