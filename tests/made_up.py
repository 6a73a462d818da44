"""Generate small test tables with ties, boundary values, dirty data and hot keys.

All names, phone numbers and malformed lines are synthetic. Values are drawn from small pools so
that duplicate keys, tied timestamps and exact time intervals occur often.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta

from tests.support import instant
from vouchguard.sources.catalog import SOURCES

MISSING = [None, None, "null", "NULL", " Null ", "NaN", "nan", "", "  "]
NAMES = [
    "ana MARIA",
    " padded name ",
    "o'neil, JR",
    'say "hi"',
    "back\\slash",
    "two\nlines",
    "cr\rlf\r\n",
    "\tnull",
]
NAMES += [
    "nULL",
    "N/A",
    "éva ÑUK",
    "дэк-ぬ 🏋",
    "#first",
    "0123456789abcdef0123456789abcdef",
    "0042",
    "long " * 900,
]
CLUBS = ["NORTH", "NORTH", "NORTH", "north", "SOUTH, EAST", "Unknown"]
ZONES = [
    "Asia/Jakarta",
    "Asia/Makassar",
    "Australia/Sydney",
    "Asia/Kathmandu",
    "America/New_York",
    "UTC",
]
ZONES += ["Asia/Nowhere", "asia/jakarta", "Asia/Jakarta ", "+07:00"]

# Month ends, a year boundary, DST transitions in New York and Sydney, and a pre-epoch timestamp.
STARTS = [
    "2025-01-31T17:00",
    "2025-03-09T02:30",
    "2025-04-05T15:30",
    "2025-11-02T05:30",
    "2025-12-31T23:00",
]
STARTS += ["2026-02-03T10:00", "1969-12-31T23:10"]
STEPS = [
    timedelta(hours=hours)
    for hours in (0, 0, 0, 0.25, 0.5, 1, 1.5, 24, 25, 168, 720, 744)
]
JITTERS = [timedelta(microseconds=micros) for micros in (0, 0, 0, 0, 1, -1, 250_000)]

REFERRAL_SOURCES = [
    "Lead",
    "Lead",
    "User Sign Up",
    "Draft Transaction",
    "lead",
    "kiosk",
]
REWARD_IDS = ["1", "1", "2", " 2 ", "01", "+3", "promo", "1.0", "\t1", *"456789"]
REWARDS = [
    "14 days",
    "7 days",
    "003 Days",
    "free towel",
    "-5 days",
    "1.5 months",
    "2147483648 days",
    "null",
    "٣ or 9",
]
STATUSES = [
    "Berhasil",
    "Menunggu",
    "Tidak Berhasil",
    "BERHASIL",
    "tidak berhasil",
    "Menunggu ",
    "Ditinjau",
    "null",
]


class _TableGenerator:
    def __init__(self, seed, size):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.size = size

    def text(self, value):
        return self.pick(MISSING) if self.random.random() < 0.08 else value

    def maybe(self, value):
        return None if self.random.random() < 0.05 else value

    def key(self, prefix, cardinality):
        """Generate a skewed key: about a third are one hot key, and a few differ only in case or whitespace."""
        key = f"{prefix}{0 if self.random.random() < 1 / 3 else self.random.randrange(cardinality)}"
        return self.text(self.pick([key] * 30 + [key.upper(), f"{key} "]))

    def time(self, start=None):
        return self.maybe(
            (start or instant(self.pick(STARTS)))
            + self.pick(STEPS)
            + self.pick(JITTERS)
        )

    def with_copies(self, rows):
        rows = (
            rows
            + self.random.choices(rows, k=len(rows) // 10)
            + rows[:1] * (len(rows) // 3)
        )
        return self.random.sample(rows, len(rows))

    def referral(self, referral_id):
        referral_at = self.time()
        return {
            "referral_id": referral_id,
            "referral_at": referral_at,
            "referee_id": self.key("lead", self.size // 6),
            "referee_name": self.text(self.pick(NAMES)),
            "referee_phone": self.key("x", self.size // 2),
            "referral_reward_id": self.text(self.pick(REWARD_IDS)),
            "referral_source": self.text(self.pick(REFERRAL_SOURCES)),
            "referrer_id": self.key("member", self.size // 3 + 5),
            "transaction_id": self.text(self.key("x", self.size * 2)),
            "updated_at": self.time(self.maybe(referral_at)),
            "user_referral_status_id": self.maybe(
                self.pick([1, 1, 1, 1, *range(2, 10)])
            ),
        }

    def member_record(self, record_id):
        user_id = self.key("member", self.size // 3)
        default_phone = (user_id or "").replace("member", "x")
        return {
            "id": record_id,
            "user_id": user_id,
            "name": self.text(self.pick(NAMES)),
            "phone_number": self.pick(
                [default_phone] * 5 + [self.key("x", self.size // 2)]
            ),
            "homeclub": self.text(self.pick(CLUBS)),
            "timezone_homeclub": self.text(self.pick(ZONES)),
            "membership_expired_date": self.maybe(
                self.pick([date(2099, 1, 1)] * 3 + [date(2025, 4, 5)])
            ),
            "is_deleted": self.text(
                self.pick(
                    ["false"] * 6 + ["FALSE", "0", " no\t", "Y", "true", "unsure"]
                )
            ),
        }

    def lead_record(self, record_id):
        return {
            "id": record_id,
            "lead_id": self.key("lead", self.size // 4),
            "source_category": self.text(self.pick(["Online", "OFFLINE", "walk in"])),
            "created_at": self.time(),
            "preferred_location": self.text(self.pick([*CLUBS, "ZONELESS"])),
            "timezone_location": self.text(self.pick(ZONES[6:])),
            "current_status": self.text(self.pick(["Enquired", "Toured", "Signed"])),
        }

    def payment(self, transaction_id, referral_at):
        return {
            "transaction_id": transaction_id,
            "transaction_status": self.text(
                self.pick(["PAID"] * 6 + ["paid", "PAID ", "HALF PAID"])
            ),
            "transaction_at": self.time(self.maybe(referral_at)),
            "transaction_location": self.text(self.pick(CLUBS)),
            "timezone_transaction": self.text(self.pick(ZONES)),
            "transaction_type": self.text(self.pick(["NEW"] * 5 + ["new", "ADD-ON"])),
        }

    def log_entry(self, entry_id):
        return {
            "id": entry_id,
            "user_referral_id": self.key("r", self.size + 20),
            "source_transaction_id": self.key("x", self.size),
            "created_at": self.time(instant(self.pick(STARTS[:2]))),
            "is_reward_granted": self.text(
                self.pick(["TRUE", "TRUE", "true", "FALSE", "false", "TRUE ", "1"])
            ),
        }

    def field(self, value):
        if isinstance(value, datetime):
            value = value.isoformat(
                timespec=self.pick(["seconds", "milliseconds"])
            ).replace("+00:00", "Z")
            return self.pick(
                [value] * 40
                + ["2025-02-30T10:00:00Z", "2025-03-07T24:00:00Z", "2025-03-07", "null"]
            )
        if isinstance(value, int):
            return self.pick(
                [value] * 40 + [f"+0{value}", f" {value}", "seven", 2**63, ""]
            )
        return (
            value.replace("\n", " ").replace("\r", " ")
            if isinstance(value, str)
            else value
        )

    def line(self, fields):
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(fields)
        return buffer.getvalue()

    def file(self, header, rows):
        yield from self.pick([[], [None, ""]])
        yield self.line(header)
        for row in rows:
            extras = {
                "rate": self.pick(["2", "2.0", "-0.5", ""]),
                "flag": self.pick(["TRUE", "false", ""]),
            }
            extras |= {
                "count": self.pick(["7", "+07", "3000000000"]),
                "seen": "2025-03-09T02:30:00.25Z",
            }
            fields = [self.field({**extras, **row}.get(name)) for name in header]
            line = self.line(fields)
            yield from self.pick(
                [[line]] * 25
                + [[line, line], [line, ""], [self.line(fields[:-1])], [line + ",more"]]
            )

    def export_lines(self, tables):
        files = {}
        for source, columns in SOURCES.items():
            names, rows = list(columns), tables[source]
            files[source, "plain.csv"] = self.file(names, rows[::2])
            files[source, "turned +100%.csv"] = self.file(
                [*names[::-1], names[0], "rate", "flag"], rows[1::4]
            )
            files[source, "_narrow.csv"] = self.file(
                [*names[:-1], "count", "seen", "a, b"], rows[3::4]
            )
            files[source, "only header.csv"] = self.file([*names, "unused"], [])
            files[source, "blank.csv"] = ["", None]
        lines = [
            (*file_key, text)
            for file_key, file_lines in files.items()
            for text in file_lines
        ]
        return [
            {
                "line_id": 3 * i,
                "source_table": source,
                "file_name": file_name,
                "line_text": text,
            }
            for i, (source, file_name, text) in self.random.sample(
                list(enumerate(lines)), len(lines)
            )
        ]


def edge_case_tables(seed=0, size=300):
    """Generate all referral programme tables, with ``size`` referrals."""
    gen = _TableGenerator(seed, size)
    # The last two IDs sort differently by code point than in UTF-16.
    referral_ids = [f"r{n}" for n in range(size - 4)] + ["R1", "r1 ", "r￮", "r🏋"]
    referrals = [gen.referral(referral_id) for referral_id in referral_ids]
    referral_times = {
        referral["transaction_id"]: referral["referral_at"] for referral in referrals
    }
    updates = []
    for update_id in range(size):
        original = gen.pick(
            [referrals[0], gen.pick(referrals), {"referral_id": f"new{update_id % 40}"}]
        )
        update = {
            "update_id": update_id,
            "exported_at": instant("2026-03-01"),
            **gen.referral(original["referral_id"]),
        }
        updates.append(
            update | gen.pick([{}, {}, {"updated_at": original.get("updated_at")}])
        )
    tables = {
        "user_referrals": referrals,
        "user_logs": [
            gen.member_record(record_id)
            for record_id in gen.random.sample(range(-9, 9 * size), 2 * size)
        ],
        "lead_log": [
            gen.lead_record(record_id)
            for record_id in gen.random.sample(range(9 * size), size)
        ],
        "paid_transactions": gen.with_copies(
            [
                gen.payment(f"x{n}", referral_times.get(f"x{n}"))
                for n in range(size * 3 // 2)
            ]
        ),
        "user_referral_logs": gen.with_copies(
            [gen.log_entry(entry_id) for entry_id in range(4 * size)]
        ),
        "referral_rewards": [
            {"id": n, "reward_value": text, "reward_type": n % 3}
            for n, text in enumerate(REWARDS, 1)
        ],
        "user_referral_statuses": [
            {"id": n, "description": text} for n, text in enumerate(STATUSES, 1)
        ],
        "referral_updates": gen.with_copies(updates),
        "referral_reviews": [
            {
                "referral_id": referral_id,
                "reviewed_at": gen.time(),
                "is_fraud": gen.pick([True, False, False, None]),
            }
            for referral_id in referral_ids[::2]
        ],
    }
    tables["export_lines"] = gen.export_lines(tables)
    record_ids = [record["id"] for record in tables["user_logs"][: size // 2]] + [
        9 * size,
        9 * size + 1,
    ]
    payment_ids = [f"x{gen.random.randrange(2 * size)}" for _ in range(size // 3)]
    lookup_updates = {
        "member_updates": [
            gen.member_record(gen.pick(record_ids)) for _ in range(size // 2)
        ],
        "payment_updates": [
            gen.payment(key, referral_times.get(key))
            for key in payment_ids + payment_ids[:9]
        ],
        "reward_log_updates": [
            *map(gen.log_entry, range(4 * size, 9 * size // 2)),
            *tables["user_referral_logs"][:9],
        ],
    }
    for name, rows in lookup_updates.items():
        exported_rows = [
            {"update_id": n, "exported_at": instant("2026-03-02"), **row}
            for n, row in enumerate(rows)
        ]
        tables[name] = gen.with_copies(exported_rows)
    return tables
