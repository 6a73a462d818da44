"""Table definitions for the referral programme: columns, types and keys."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_REFERRAL_COLUMNS = {
    "referral_id": "string",
    "referral_at": "timestamp",
    "referee_id": "string",
    "referee_name": "string",
    "referee_phone": "string",
    "referral_reward_id": "string",
    "referral_source": "string",
    "referrer_id": "string",
    "transaction_id": "string",
    "updated_at": "timestamp",
    "user_referral_status_id": "bigint",
}

# The audit's seven source tables. The first column of each is its primary key.
SOURCES = {
    "user_referrals": _REFERRAL_COLUMNS,
    "user_logs": {
        "id": "bigint",
        "user_id": "string",
        "name": "string",
        "phone_number": "string",
        "homeclub": "string",
        "timezone_homeclub": "string",
        "membership_expired_date": "date",
        "is_deleted": "string",
    },
    "lead_log": {
        "id": "bigint",
        "lead_id": "string",
        "source_category": "string",
        "created_at": "timestamp",
        "preferred_location": "string",
        "timezone_location": "string",
        "current_status": "string",
    },
    "paid_transactions": {
        "transaction_id": "string",
        "transaction_status": "string",
        "transaction_at": "timestamp",
        "transaction_location": "string",
        "timezone_transaction": "string",
        "transaction_type": "string",
    },
    "user_referral_logs": {
        "id": "bigint",
        "user_referral_id": "string",
        "source_transaction_id": "string",
        "created_at": "timestamp",
        "is_reward_granted": "string",
    },
    "referral_rewards": {
        "id": "bigint",
        "reward_value": "string",
        "created_at": "timestamp",
        "reward_type": "int",
    },
    "user_referral_statuses": {
        "id": "bigint",
        "description": "string",
        "created_at": "timestamp",
    },
}

# Maps each lookup table that receives nightly updates to its update table.
LOOKUP_UPDATES = {
    "user_logs": "member_updates",
    "paid_transactions": "payment_updates",
    "user_referral_logs": "reward_log_updates",
}

_EXPORT_COLUMNS = {"update_id": "bigint", "exported_at": "timestamp"}

TABLES = {
    **SOURCES,
    "referral_updates": {**_EXPORT_COLUMNS, **_REFERRAL_COLUMNS},
    **{
        update_table: {**_EXPORT_COLUMNS, **SOURCES[source]}
        for source, update_table in LOOKUP_UPDATES.items()
    },
    "referral_reviews": {
        "referral_id": "string",
        "reviewed_at": "timestamp",
        "is_fraud": "boolean",
    },
    "export_lines": {
        "line_id": "bigint",
        "source_table": "string",
        "file_name": "string",
        "line_text": "string",
    },
}

_TYPES = {
    "string": StringType(),
    "int": IntegerType(),
    "bigint": LongType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "timestamp": TimestampType(),
}


def get_declared_schema(table: str) -> StructType | None:
    """Return a table's declared schema, or None if the table is not in the catalogue."""
    if table not in TABLES:
        return None
    return StructType(
        [
            StructField(name, _TYPES[type_name])
            for name, type_name in TABLES[table].items()
        ]
    )


def key_column(source: str) -> str:
    """Return the name of a source table's primary key column."""
    return next(iter(SOURCES[source]))
