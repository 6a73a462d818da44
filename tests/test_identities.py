"""Test identity resolution on synthetic records."""

import math
import random
from collections import Counter, defaultdict

from tests.support import rows_of, run_sql, write_tables
from vouchguard.plans.cleaning_sql import CLEANED_CTES
from vouchguard.plans.identities import normalize_name, resolve_referee_identities

# (referral ID, name, phone, referenced lead ID). Each record ID starts with its ground-truth person label.
REFEREES = [
    ("ana 1", "Ana María Ruiz", "111", None),
    ("ana 2", " RUIZ, ana maria", "222", "ana lead"),
    ("ana 3", None, "222", None),
    ("bo 1", "Bo O'Dell", "desk", None),
    ("bo 2", "bo odell", "desk", None),
    ("cy 1", "Cy Tan", "desk", "no such lead"),
    ("di 1", "N/A", "desk", "no such lead"),
    ("ed 1", "N/A", "333", None),
    ("flo 1", "Flo", "old number", None),
    ("gus 1", "Gus Li", "family", None),
    *((f"common{number} 1", "Sam Lee", f"55{number}", None) for number in range(3)),
    *(
        (f"namesake{number} 1", "Maria Garcia", f"66{number}", None)
        for number in range(2)
    ),
    *(
        (f"zeb {number}", "Zebulon Quixotemarsh", f"77{number}", None)
        for number in range(3)
    ),
    ("john 1", "John Smith", "888", None),
    ("john 2", "Jon Smith", "888", None),
    ("tim 1", "Tim Child", "999", None),
    ("dan 1", "Dan Wu", "twins", None),
    ("jan 1", "Jan Wu", "twins", None),
    ("hashed 1", "a" * 32, "000", None),
]
MEMBERS = [
    ("flo member", "Florence Ito", "old number"),
    ("flo member", "Florence Ito", "new number"),
    ("gus member", "GUS LI", "family"),
    ("hal member", "Hal Li", "family"),
    ("rosa member", "Rosa Parent", "999"),
    ("hashed member", "b" * 32, "000"),
]


def test_normalize_name_ignores_formatting_differences(spark):
    raw_names = ["Éva Łuk-Ørb", "orb\tLUK  eva", "Дэк 琉", "-", "\tnull", None]
    keys_df = spark.createDataFrame(
        list(enumerate(raw_names)), "place int, name string"
    ).select("place", normalize_name("name"))
    assert [key for _, key in rows_of(keys_df)] == [
        "eva luk orb",
        "eva luk orb",
        "дэк 琉",
        None,
        None,
        None,
    ]


def test_links_matching_records_without_merging_people_who_share_a_phone(
    either_spark, tmp_path
):
    columns = ("referral_id", "referee_name", "referee_phone", "referee_id")
    tables = {
        "user_referrals": [
            dict(zip(columns, row, strict=True), referral_source="Lead")
            for row in REFEREES
        ],
        "user_logs": [
            {"id": log_id, "user_id": user_id, "name": name, "phone_number": phone}
            for log_id, (user_id, name, phone) in enumerate(MEMBERS)
        ],
        "lead_log": [
            {"id": n, "lead_id": lead_id}
            for n, lead_id in enumerate(["ana lead", "ana lead", "ivy lead"])
        ],
    }
    actual_clusters = defaultdict(set)
    expected_clusters = defaultdict(set)
    resolved = rows_of(
        resolve_referee_identities(either_spark, write_tables(tmp_path, tables))
    )
    for _, record_id, person_id, _ in resolved:
        actual_clusters[person_id].add(record_id)
        expected_clusters[record_id.split()[0]].add(record_id)
    assert len(resolved) == len(REFEREES) + 5 + 2
    assert sorted(map(sorted, actual_clusters.values())) == sorted(
        map(sorted, expected_clusters.values())
    )
    assert all(
        record_count == len(actual_clusters[person_id])
        for _, _, person_id, record_count in resolved
    )


def synthetic_identity_records():
    """Yield (person, name, phone, referrer) records with family phones, name collisions, typos and changed numbers."""
    rng = random.Random(0)

    def make_word(syllables):
        return "".join(
            rng.choice("bdfgklmnprstvz") + rng.choice("aeiou") for _ in range(syllables)
        ).title()

    def add_typo(name):
        pos = rng.choice(
            [i for i in range(1, len(name) - 1) if " " not in name[i - 1 : i + 2]]
        )
        return (
            name[:pos]
            + rng.choice(
                [name[pos + 1], "x" + name[pos + 1], name[pos + 1] + name[pos]]
            )
            + name[pos + 2 :]
        )

    common_first, common_last = ([make_word(3) for _ in range(12)] for _ in range(2))
    for family in range(150):
        is_common = family % 2
        last = rng.choice(common_last) if is_common else make_word(5)
        phone = f"home {family}"
        for first in rng.sample(
            common_first if is_common else [make_word(4) for _ in range(3)],
            rng.randrange(1, 4),
        ):
            person, name, referrer = (
                f"{family}{first}",
                f"{first} {last}",
                f"member {family}",
            )
            yield person, name, phone, referrer
            yield person, rng.choice(
                [add_typo(name), f"{last.upper()}, {first}"]
            ), phone, None
            yield person, name, rng.choice([f"new {person}", "desk"]), rng.choice(
                [referrer, referrer, None]
            )


def test_pairwise_precision_and_recall_on_synthetic_identities(spark, tmp_path):
    columns = ("referral_id", "referee_name", "referee_phone", "referrer_id")
    rows = [
        (f"{person} {number}", *contact)
        for number, (person, *contact) in enumerate(synthetic_identity_records())
    ]
    tables = {
        "user_referrals": [dict(zip(columns, row, strict=True)) for row in rows],
        "user_logs": [],
        "lead_log": [],
    }
    resolved = rows_of(
        resolve_referee_identities(spark, write_tables(tmp_path, tables))
    )
    labels = [
        (record_id.split()[0], person_id) for _, record_id, person_id, _ in resolved
    ]

    def count_pairs(cluster_labels):
        return sum(math.comb(size, 2) for size in Counter(cluster_labels).values())

    assert (
        count_pairs(labels) / count_pairs(predicted_id for _, predicted_id in labels)
        >= 0.98
    )
    assert count_pairs(labels) / count_pairs(true_id for true_id, _ in labels) >= 0.85


def test_resolves_every_record_without_merging_on_front_desk_phone(spark, sample_dir):
    resolved = rows_of(resolve_referee_identities(spark, sample_dir))
    query = f"""{CLEANED_CTES} SELECT 'referee' AS kind, referral_id AS id FROM referrals
    UNION SELECT 'member', user_id FROM members UNION SELECT 'lead', lead_id FROM leads"""
    records = sorted(
        tuple(row.values())
        for row in run_sql(query, sample_dir).drop_null().to_pylist()
    )
    assert [row[:2] for row in resolved] == records
    assert 1 < max(row[3] for row in resolved) < 10
