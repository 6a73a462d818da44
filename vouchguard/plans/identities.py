"""Entity resolution: link the referees, leads and members that are likely the same person.

Each person is a connected component of matched records. The match rules are:

* a lead referral and the lead it references;
* the same phone number, with names that differ by a single typo;
* the same phone number, with no evidence that it is shared (no second member or conflicting name);
* the same name, if it is rare enough that a collision is unlikely for that phone, that referrer, or globally.

Shared numbers (family, front desk) and common names therefore never produce a match on their own. Names
hashed in the export support equality only, so they do not conflict with plaintext names. Every record gets
a person ID. Records that share a match key are compared only with the first, regardless of group size.
"""

import math
import re
import unicodedata
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vouchguard.operators.graphs import connected_components
from vouchguard.operators.joins import Lookup, enrich, lookup_join, union_all
from vouchguard.plans.enrichment import referred_lead_id
from vouchguard.registry import job
from vouchguard.sources.loading import Tables, load_tables
from vouchguard.workspace import store_compact

# Normalized forms of placeholders entered for a missing name.
_NON_NAMES = ("", "a n", "na", "nan", "none", "null", "unknown")

_CLUE = ["kind", "clue"]
_IS_HASHED = "name RLIKE '^[0-9a-f]{32}$'"

# The prior rarity of a word not seen in other names is one bit per letter plus this offset.
_BITS_PER_WORD = 2

# Smoothing term added to the name count, so that one repeat in a small dataset doesn't make a word common.
_SMOOTHING_NAMES = 200

# Unobserved population assumed for even the smallest programme. Any of these people could share a name.
_UNSEEN_PEOPLE = 4000

# Minimum log-odds against a name collision, in bits, required for a match. The rarity of a hashed name is
# unknown, so it is assumed to exceed the threshold by two bits.
_SURE_BITS = 5
_HASHED_SPARE_BITS = 2

# Minimum word length at which one typo is tolerated.
_LETTERS_PER_SLIP = 4


@cache
def _build_accent_folding_map() -> dict[str, str]:
    """Map lowercase Latin letters with diacritics to their base letters, using Unicode character names."""
    letters = map(chr, range(0xC0, 0x1F00))
    matches = {
        letter: re.match(r"LATIN SMALL LETTER (\w) WITH ", unicodedata.name(letter, ""))
        for letter in letters
    }
    return {letter: match[1].lower() for letter, match in matches.items() if match}


def normalize_name(name: Column | str) -> Column:
    """Lowercase a name, strip accents and punctuation, and sort its words. Return null for placeholder names."""
    accent_map = _build_accent_folding_map()
    lowered = F.lower(name)
    unaccented = F.translate(
        F.regexp_replace(lowered, r"['’\p{M}]", ""),
        "".join(accent_map),
        "".join(accent_map.values()),
    )
    cleaned = F.when(F.octet_length(name) > F.length(name), unaccented).otherwise(
        F.replace(lowered, F.lit("'"))
    )
    normalized = F.array_join(
        F.sort_array(F.regexp_extract_all(cleaned, F.lit(r"[\p{L}\p{N}]+"), 0)), " "
    )
    return F.when(~normalized.isin(*_NON_NAMES), normalized)


def _extract_identity_attributes(tables: Tables) -> DataFrame:
    """Extract every name, phone, lead and referrer observed for each record, with a ``node`` ID such as member:1f44."""

    def build_record_columns(record_type: str, id_column: str) -> list[Column]:
        return [
            F.lit(record_type).alias("record_type"),
            F.concat(F.lit(f"{record_type}:"), id_column).alias("node"),
        ]

    def build_contact_columns(name: str, phone: str) -> list[Column]:
        return [normalize_name(name).alias("name"), F.trim(phone).alias("phone")]

    referees = tables["user_referrals"].withColumn("lead_id", referred_lead_id())
    members = (
        tables["user_logs"]
        .filter("user_id IS NOT NULL")
        .select("user_id", "name", "phone_number")
        .distinct()
    )
    leads = (
        tables["lead_log"].filter("lead_id IS NOT NULL").select("lead_id").distinct()
    )
    return union_all(
        [
            referees.select(
                *build_record_columns("referee", "referral_id"),
                *build_contact_columns("referee_name", "referee_phone"),
                "lead_id",
                "referrer_id",
            ),
            members.select(
                *build_record_columns("member", "user_id"),
                *build_contact_columns("name", "phone_number"),
            ),
            leads.select(*build_record_columns("lead", "lead_id"), "lead_id"),
        ]
    )


def _compute_name_rarity(contacts: DataFrame, contact_count: int) -> DataFrame:
    """Score the rarity of each ``name`` in ``bits``: the sum of -log2 of each word's smoothed frequency in other names."""
    names = contacts.select("name").distinct()
    word = F.explode(F.array_distinct(F.split("name", " "))).alias("word")
    words = store_compact(names.filter(f"NOT {_IS_HASHED}").select("name", word))
    words_with_counts = lookup_join(
        words, words.groupBy("word").count(), ["word"], spread_by="name"
    )
    prior = F.pow(0.5, F.least(F.length("word"), F.lit(64)) + _BITS_PER_WORD)
    frequency = (F.col("count") - 1) / (
        contact_count + _SMOOTHING_NAMES
    ) + prior * _UNSEEN_PEOPLE / (contact_count + _UNSEEN_PEOPLE)
    return words_with_counts.groupBy("name").agg(
        F.sum(-F.log2(frequency)).alias("bits")
    )


def _summarize_match_keys(shared_keys: DataFrame) -> DataFrame:
    """Aggregate each match key's first record (``dst``), attributes and evidence of whether it identifies one person."""

    def at_most_one_value_sql(expr: str) -> str:
        return f"min({expr}) <=> max({expr})"

    short_name = f"if(contains(name, ' ') OR {_IS_HASHED}, NULL, name)"
    full_name = "if(contains(name, ' '), name, NULL)"
    hashed_referee = f"if({_IS_HASHED} AND record_type = 'referee', name, NULL)"
    short_name_matches = (
        f"contains(' ' || min({full_name}), ' ' || min({short_name})) IS NOT FALSE"
    )
    return shared_keys.groupBy(*_CLUE).agg(
        F.min("node").alias("dst"),
        *(F.min(column).alias(column) for column in ("name", "phone", "referrer_id")),
        F.count_distinct("phone").alias("phones"),
        F.expr(at_most_one_value_sql("if(record_type = 'member', node, NULL)")).alias(
            "has_one_member_at_most"
        ),
        F.expr(
            " AND ".join(
                [
                    *map(
                        at_most_one_value_sql, (short_name, full_name, hashed_referee)
                    ),
                    short_name_matches,
                ]
            )
        ).alias("names_agree"),
        F.expr("bool_or(record_type = 'lead') AS has_lead"),
    )


def _build_match_keys(observations: DataFrame, *passthrough_exprs: str) -> DataFrame:
    """Unpivot observations to one row per match key, with a ``kind_bit`` and only the attributes used to score it."""
    return observations.selectExpr(
        *passthrough_exprs,
        """stack(5,
            1, 'lead', lead_id, NULL, NULL, NULL,
            2, 'name and phone', name || '/' || phone, name, phone, NULL,
            4, 'phone', phone, name, NULL, NULL,
            8, 'name', name, name, phone, NULL,
            16, 'name and referrer', name || '/' || referrer_id, name, phone, referrer_id
        ) AS (kind_bit, kind, clue, name, phone, referrer_id)""",
    ).filter("clue IS NOT NULL")


def _find_shared_match_keys(observations: DataFrame) -> DataFrame:
    """Return match keys that occur more than once. Most are unique and are filtered by hash to avoid shuffling strings.

    A unique key survives the filter if its hash collides with another, but then only links its record to itself.
    """
    grouped_by_hash = _build_match_keys(observations, "sighting").groupBy(
        F.xxhash64(*_CLUE)
    )
    unique_keys = grouped_by_hash.agg(
        *(F.min(name).alias(name) for name in ("sighting", "kind_bit"))
    ).filter(F.count("*") == 1)
    # Pack the five-bit flags of twelve observations into one 64-bit mask.
    bucket = F.expr("sighting DIV 12").alias("dozen")
    bit_offset = "int(sighting % 12 * 5)"
    bitmasks = store_compact(
        unique_keys.groupBy(bucket).agg(
            F.expr(f"bit_or(shiftleft(bigint(kind_bit), {bit_offset})) AS flags")
        )
    )
    flagged = lookup_join(
        observations.select("*", bucket), bitmasks, ["dozen"], spread_by="dozen"
    )
    match_keys = _build_match_keys(
        flagged,
        "record_type",
        "node",
        f"shiftright(nvl(flags, 0), {bit_offset}) AS unshared",
    )
    return match_keys.filter("(unshared & kind_bit) = 0").drop("unshared", "kind_bit")


def _build_exact_match_edges(observations: DataFrame) -> DataFrame:
    """Build edges from each record to the first record that shares a trusted match key with it."""
    shared_keys = store_compact(_find_shared_match_keys(observations))
    contacts = store_compact(
        observations.filter("name IS NOT NULL").select("name", "phone").distinct()
    )
    contact_count = contacts.count()
    count_lookups = [
        Lookup(
            contacts.groupBy("phone").agg(F.count("*").alias("names_on_phone")), "phone"
        ),
        Lookup(
            observations.groupBy("referrer_id").agg(F.count("*").alias("referees")),
            "referrer_id",
        ),
    ]
    key_summaries = store_compact(_summarize_match_keys(shared_keys))
    scored_keys = enrich(
        key_summaries,
        [Lookup(_compute_name_rarity(contacts, contact_count), "name"), *count_lookups],
        fact_key="clue",
    )
    population_bits = math.log2(contact_count + _UNSEEN_PEOPLE)
    # Each additional phone, and each pair of names on a shared phone, is another chance of a name collision.
    margin_bits = f"nvl(bits - {_SURE_BITS}, {population_bits + _HASHED_SPARE_BITS}) - log2(greatest(phones - 1, 1))"
    trusted_keys = scored_keys.filter(
        f"""CASE kind
            WHEN 'lead' THEN has_lead
            WHEN 'phone' THEN has_one_member_at_most AND names_agree
            WHEN 'name' THEN has_one_member_at_most AND {margin_bits} >= {population_bits}
            WHEN 'name and referrer' THEN {margin_bits} >= log2(referees)
            WHEN 'name and phone' THEN names_on_phone = 1 OR {margin_bits} >= 2 * log2(names_on_phone - 1) END"""
    )
    representatives = store_compact(trusted_keys.select(*_CLUE, "dst"))
    return lookup_join(
        shared_keys, representatives, _CLUE, spread_by="node", how="inner"
    ).selectExpr("node AS src", "dst")


def _build_fuzzy_match_edges(observations: DataFrame) -> DataFrame:
    """Build edges between names that share a phone and differ by a single edit in one word.

    An edit is an insertion, deletion, substitution or transposition, so the two words become equal after
    deleting at most one letter from each (symmetric delete). Blocking on the phone, each deletion variant
    and the rest of the name keeps blocks small, even for a front-desk number. Phones with only one name
    have nothing to compare and are skipped.
    """
    plaintext_names = observations.filter(
        f"phone IS NOT NULL AND NOT {_IS_HASHED}"
    ).select("phone", "name", "node")
    multi_name_phones = (
        plaintext_names.groupBy("phone")
        .agg(F.expr("min(name) != max(name) AS differ"))
        .filter("differ")
        .select("phone")
    )
    candidates = lookup_join(
        plaintext_names, multi_name_phones, ["phone"], spread_by="node", how="left_semi"
    )
    deletion_hashes = "array_distinct(transform(sequence(1, length(word) + 1), at -> xxhash64(overlay(word, '', at, 1))))"
    blocked_candidates = store_compact(
        candidates.groupBy("phone", F.split("name", " ").alias("words"))
        .agg(F.min("node").alias("node"))
        .selectExpr(
            "*",
            "aggregate(words, 0L, (digest, word) -> digest ^ xxhash64(word)) AS digest",
        )
        .selectExpr("phone", "node", "digest", "explode(array_distinct(words)) AS word")
        .selectExpr(
            "phone",
            "node",
            "word",
            "digest ^ xxhash64(word) AS rest",
            f"explode({deletion_hashes}) AS stem",
        )
    )
    blocking_keys = ["phone", "rest", "stem"]
    representatives = (
        blocked_candidates.groupBy(*blocking_keys)
        .agg(F.expr("max(struct(length(word), word, node)) AS hub"))
        .filter(F.count("*") > 1)
    )
    is_anagram = "array_sort(split(word, '')) = array_sort(split(hub.word, ''))"
    return (
        lookup_join(
            blocked_candidates,
            representatives,
            blocking_keys,
            spread_by="node",
            how="inner",
        )
        .filter(
            f"length(hub.word) >= {_LETTERS_PER_SLIP} AND (levenshtein(word, hub.word, 1) >= 0 OR {is_anagram})"
        )
        .selectExpr("node AS src", "hub.node AS dst")
    )


def resolve_identities(tables: Tables) -> DataFrame:
    """Return one row per referee, lead and member, with its ``person_id`` and that person's record count."""
    observations = store_compact(
        _extract_identity_attributes(tables).withColumn(
            "sighting", F.monotonically_increasing_id()
        )
    )
    components = connected_components(
        _build_exact_match_edges(observations).unionByName(
            _build_fuzzy_match_edges(observations)
        )
    )
    persons = components.groupBy("component").agg(
        F.min("node").alias("person_id"), F.count("*").alias("person_records")
    )
    resolved_nodes = lookup_join(components, persons, ["component"], spread_by="node")
    records = observations.groupBy("node").agg(
        F.first("record_type").alias("record_type")
    )
    return records.join(resolved_nodes, "node", "left").selectExpr(
        "record_type",
        "substring(node, length(record_type) + 2) AS record_id",
        "coalesce(person_id, node) AS person_id",
        "coalesce(person_records, 1) AS person_records",
    )


@job
def resolve_referee_identities(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign a shared ``person_id`` to referees, leads and members that are likely the same person.

    Referees are identified by their referral ID.
    """
    return resolve_identities(
        load_tables(spark, input_dir, ["user_referrals", "user_logs", "lead_log"])
    )
