"""Enrichment stage: join lead, grant, payment, referrer, reward and status data to each referral.

Each lookup capitalises its descriptive columns before the join, where there are fewer rows, and
defines its own default values. Club names keep their case. IDs and timestamps are never defaulted,
since a placeholder would affect the rule results.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchguard.functions.parsing import parse_id
from vouchguard.functions.times import known_zone, to_local_ntz
from vouchguard.operators.cleaning import capitalise
from vouchguard.operators.joins import Lookup, enrich_wide
from vouchguard.plans.cleaning import clean_tables, grant_states, is_grant
from vouchguard.registry import job
from vouchguard.sources.loading import Tables, load_tables

# Placeholders for missing values in the report.
UNKNOWN = "Unknown"
NO_TRANSACTION = "No Transaction"

# Fallback time zone for referrals whose referrer has no recognised time zone.
DEFAULT_ZONE = "Asia/Jakarta"

# Maps referral source to category. Lead referrals use the lead's category instead.
SOURCE_CATEGORIES = {"User Sign Up": "Online", "Draft Transaction": "Offline"}
LEAD_SOURCE = "Lead"

# Lookup tables required by the audit rules.
RULE_SOURCES = (
    "user_logs",
    "paid_transactions",
    "user_referral_logs",
    "referral_rewards",
    "user_referral_statuses",
)

# Maps each timestamp column to the column holding its display time zone.
_TIMEZONE_COLUMNS = {
    "referral_at": "referrer_zone",
    "updated_at": "referrer_zone",
    "reward_granted_at": "referrer_zone",
    "transaction_at": "transaction_zone",
}

DETAIL_COLUMNS = (
    "referral_id",
    "referral_source",
    "referrer_id",
    "referrer_name",
    "referrer_phone_number",
    "referrer_homeclub",
    "referee_id",
    "referee_name",
    "referee_phone",
    "referral_status",
    "num_reward_days",
    "transaction_id",
    "transaction_status",
    "transaction_location",
    "transaction_type",
    "is_reward_granted",
)


def _lead_lookup(leads: DataFrame) -> Lookup:
    categories = leads.selectExpr(
        "lead_id", "initcap(source_category) AS lead_category"
    )
    return Lookup(categories, "lead_id", {"lead_category": UNKNOWN})


def _grant_lookup(states: DataFrame) -> Lookup:
    granted = states.filter("is_reward_granted")
    grants = granted.selectExpr(
        "user_referral_id AS referral_id", "is_reward_granted", "reward_granted_at"
    )
    return Lookup(grants, "referral_id", {"is_reward_granted": False})


def _payment_lookup(payments: DataFrame) -> Lookup:
    payments_with_zone = payments.withColumn(
        "transaction_zone", known_zone("timezone_transaction")
    ).drop("timezone_transaction")
    return Lookup(
        capitalise(payments_with_zone, ["transaction_status", "transaction_type"]),
        "transaction_id",
        {
            "transaction_status": NO_TRANSACTION,
            "transaction_type": NO_TRANSACTION,
            "transaction_location": UNKNOWN,
        },
    )


def _referrer_lookup(members: DataFrame) -> Lookup:
    referrers = members.withColumn(
        "referrer_zone", known_zone("timezone_homeclub")
    ).selectExpr(
        "user_id AS referrer_id",
        "id AS referrer_record_id",
        "initcap(name) AS referrer_name",
        "phone_number AS referrer_phone_number",
        "homeclub AS referrer_homeclub",
        "referrer_zone",
        "membership_expired_date",
        "is_deleted",
    )
    defaults = dict.fromkeys(
        ["referrer_name", "referrer_phone_number", "referrer_homeclub"], UNKNOWN
    )
    return Lookup(referrers, "referrer_id", {**defaults, "referrer_zone": DEFAULT_ZONE})


def _reward_lookup(rewards: DataFrame) -> Lookup:
    reward_days = rewards.selectExpr(
        "id AS reward_key", "id AS reward_id", "num_reward_days"
    )
    return Lookup(reward_days, "reward_key", {"num_reward_days": 0})


def status_lookup(statuses: DataFrame) -> Lookup:
    """Build a lookup of capitalised status descriptions, with a flag for whether the description is present."""
    status_names = statuses.selectExpr(
        "id AS user_referral_status_id",
        "initcap(description) AS referral_status",
        "description IS NOT NULL AS is_status_known",
    )
    return Lookup(
        status_names,
        "user_referral_status_id",
        {"referral_status": UNKNOWN, "is_status_known": False},
    )


# Listed in join order. The narrowest large lookups come first to keep rows small during sorts.
_LOOKUPS = {
    "user_referral_logs": _grant_lookup,
    "lead_log": _lead_lookup,
    "paid_transactions": _payment_lookup,
    "user_logs": _referrer_lookup,
    "referral_rewards": _reward_lookup,
    "user_referral_statuses": status_lookup,
}


def referred_lead_id() -> Column:
    """Return the lead ID for lead referrals. Null for other sources, where a referee_id match is meaningless."""
    return F.when(F.col("referral_source") == LEAD_SOURCE, F.col("referee_id"))


def prepare_lookups(tables: Tables) -> Tables:
    """Clean the source tables for :func:`enrich_referrals`, which only needs grant entries from the large reward log."""
    log_table = "user_referral_logs"
    cleaned = clean_tables(
        {name: df for name, df in tables.items() if name != log_table}
    )
    return (
        cleaned | {log_table: grant_states(tables[log_table].filter(is_grant()))}
        if log_table in tables
        else cleaned
    )


def enrich_referrals(
    referrals: DataFrame, cleaned_tables: Tables, extra_lookups: Sequence[Lookup] = ()
) -> DataFrame:
    """Join the given cleaned tables and ``extra_lookups`` to the referrals. Timestamps remain in UTC.

    The referrals are shuffled at most once, regardless of the number of lookups.
    """
    category_map = F.create_map(
        *(F.lit(value) for pair in SOURCE_CATEGORIES.items() for value in pair)
    )
    keyed_referrals = referrals.withColumns(
        {
            "lead_id": referred_lead_id(),
            "reward_key": parse_id("referral_reward_id"),
            "fixed_category": F.try_element_at(category_map, "referral_source"),
            "referee_name": F.coalesce("referee_name", F.lit(UNKNOWN)),
        }
    )
    lookups = [
        build_lookup(cleaned_tables[name])
        for name, build_lookup in _LOOKUPS.items()
        if name in cleaned_tables
    ]
    facts = capitalise(keyed_referrals, ["referral_source", "referee_name"])
    joined = enrich_wide(facts, [*extra_lookups, *lookups], fact_key="referral_id")
    if "lead_log" not in cleaned_tables:
        return joined
    return joined.withColumn(
        "referral_source_category", F.coalesce("fixed_category", "lead_category")
    )


def load_enriched(
    spark: SparkSession, input_dir: str, sources: Collection[str]
) -> DataFrame:
    """Load the referrals from ``input_dir`` and enrich them with the named source tables."""
    tables = load_tables(spark, input_dir, ["user_referrals", *sources])
    return enrich_referrals(tables["user_referrals"], prepare_lookups(tables))


def local_time(column_name: str) -> Column:
    """Convert an enriched timestamp column to the time zone of the referrer's club or the payment location."""
    return to_local_ntz(column_name, F.col(_TIMEZONE_COLUMNS[column_name]))


def with_local_times(enriched: DataFrame) -> DataFrame:
    """Convert the four UTC timestamp columns to local time. Do not evaluate rules on the result."""
    return enriched.withColumns({name: local_time(name) for name in _TIMEZONE_COLUMNS})


@job
def referral_reward_days(spark: SparkSession, input_dir: str) -> DataFrame:
    """Look up each referral's reward by its string key, with the free days parsed from the reward text."""
    return load_enriched(spark, input_dir, ["referral_rewards"]).select(
        "referral_id", "reward_id", "num_reward_days"
    )


@job
def referral_source_category(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify each referral as Online, Offline, its lead's category or Unknown."""
    return load_enriched(spark, input_dir, ["lead_log"]).select(
        "referral_id", "referral_source_category"
    )


@job
def referral_local_times(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return referral timestamps in the club's time zone and payment timestamps in the payment's time zone."""
    enriched = load_enriched(
        spark, input_dir, ["user_logs", "paid_transactions", "user_referral_logs"]
    )
    return with_local_times(enriched).select(
        "referral_id", "referrer_zone", *_TIMEZONE_COLUMNS
    )


@job
def referral_details(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each referral with its referrer, status, reward, payment and grant, formatted as in the report."""
    return load_enriched(spark, input_dir, RULE_SOURCES).select(*DETAIL_COLUMNS)
