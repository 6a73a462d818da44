"""End-to-end tests from seven input CSVs to the published files, checked against a hand-computed report.

All names and phone numbers are synthetic.
"""

import pytest

from tests.support import csv_rows, rows_of
from vouchguard.plans.dictionary import report_data_dictionary
from vouchguard.plans.ingest import audit_csv_export
from vouchguard.plans.nightly import profile_then_audit_run
from vouchguard.plans.profiles import profile_csv_export, profile_source_tables
from vouchguard.plans.report import referral_audit_report

FILES = {
    "user_referrals": [
        "referral_at,referral_id,referee_id,referee_name,referee_phone,referral_reward_id,referral_source,"
        "referrer_id,transaction_id,updated_at,user_referral_status_id",
        "2025-05-01T05:00:00Z,b,L1,null,552,null,Lead,null,gone,2025-05-01T05:00:00Z,1",
        '2025-05-30T17:00:00Z,a,L1,"doe, JO",551,1,User Sign Up,m1,t1,2025-05-31T01:00:00Z,2',
        "2025-05-31T16:00:00Z,c,null,cy tan,553,1,Draft Transaction,m1,t2,2025-06-01T01:00:00Z,2",
    ],
    "user_logs": [
        "id,user_id,name,phone_number,homeclub,timezone_homeclub,membership_expired_date,is_deleted",
        "10,m1,later name,559,WEST END,Asia/Jakarta,2025-01-01,true",
        "9,m1,ana ruiz,550,EAST END,Asia/Makassar,2025-12-31,false",
    ],
    "lead_log": [
        "id,lead_id,source_category,created_at,preferred_location,timezone_location,current_status",
        "1,L1,walk in,2025-04-30T06:38:58.322Z,EAST END,Asia/Makassar,Toured",
    ],
    "paid_transactions": [
        "transaction_id,transaction_status,transaction_at,transaction_location,timezone_transaction,transaction_type",
        "t1,PAID,2025-05-30T17:00:00.5Z,WEST END,Asia/Jakarta,NEW",
        "t2,PAID,2025-06-01T00:00:00Z,EAST END,Asia/Makassar,NEW",
    ],
    "user_referral_logs": [
        "id,user_referral_id,source_transaction_id,created_at,is_reward_granted",
        "1,a,t1,2025-06-02T00:00:00Z,TRUE",
        "2,a,null,2025-06-03T00:00:00Z,FALSE",
        "3,c,t2,2025-06-02T00:00:00Z,TRUE",
    ],
    "referral_rewards": [
        "id,reward_value,created_at,reward_type",
        "1,12 days,2025-01-01T00:00:00Z,1",
    ],
    "user_referral_statuses": [
        "id,description,created_at",
        "1,Menunggu,2025-01-01T00:00:00Z",
        "2,Berhasil,2025-01-01T00:00:00Z",
    ],
}

# The first payment only appears to precede its referral because of time zones. The last is in the next UTC month.
REPORT = [
    '1,a,User Sign Up,Online,2025-05-31 01:00:00,m1,Ana Ruiz,550,EAST END,L1,"Doe, Jo",551,Berhasil,12,'
    "t1,Paid,2025-05-31 00:00:00.500,WEST END,New,2025-05-31 09:00:00,2025-06-02 08:00:00,True,",
    "2,b,Lead,Walk In,2025-05-01 12:00:00,,Unknown,Unknown,Unknown,L1,Unknown,552,Menunggu,0,"
    "gone,No Transaction,,Unknown,No Transaction,2025-05-01 12:00:00,,True,",
    "3,c,Draft Transaction,Offline,2025-06-01 00:00:00,m1,Ana Ruiz,550,EAST END,,Cy Tan,553,Berhasil,12,"
    "t2,Paid,2025-06-01 08:00:00,EAST END,New,2025-06-01 09:00:00,2025-06-02 08:00:00,False,"
    "Does not satisfy any known valid pattern",
]


@pytest.fixture(scope="module")
def csv_dir(tmp_path_factory):
    raw_dir = tmp_path_factory.mktemp("raw")
    for name, lines in FILES.items():
        (raw_dir / f"{name}.csv").write_text("".join(f"{line}\n" for line in lines))
    return str(raw_dir)


def test_writes_expected_audit_report(spark, csv_dir, tmp_path):
    outputs_df = profile_then_audit_run(
        spark, csv_dir, str(tmp_path), str(tmp_path), single_file=True
    )
    assert rows_of(outputs_df)[:2] == [
        ("audit_report", 2, 3, 23),
        ("profile_all_tables", 1, 44, 10),
    ]
    assert (tmp_path / "audit_report.csv").read_text().splitlines()[1:] == REPORT


def test_writes_expected_column_profiles(spark, csv_dir, tmp_path):
    profile_source_tables(spark, csv_dir, str(tmp_path))
    assert [
        row[:-1]
        for row in csv_rows(tmp_path / "profiles/profile_user_referral_logs.csv")[2:5]
    ] == [
        ["id", "int", "3", "3", "1", "0", "0.0", "3", "1 | 2 | 3"],
        ["is_reward_granted", "boolean", "2", "", "", "0", "0.0", "3", "True | False"],
        ["source_transaction_id", "string", "2", "", "", "1", "33.33", "3", "t1 | t2"],
    ]


def test_data_dictionary_matches_report_columns_and_excludes_pii(
    spark, csv_dir, tmp_path
):
    report_data_dictionary(spark, csv_dir, str(tmp_path))
    _, *entries = csv_rows(tmp_path / "data_dictionary/data_dictionary.csv")
    assert [entry[1] for entry in entries] == referral_audit_report(
        spark, csv_dir
    ).columns
    assert not any(
        pii in entry[-1]
        for entry in entries
        for pii in ("Ana", "Doe, Jo", "550", "551", "m1")
    )


@pytest.mark.parametrize(
    ("by_file", "by_line"),
    [
        (referral_audit_report, audit_csv_export),
        (profile_source_tables, profile_csv_export),
    ],
)
def test_line_and_file_ingestion_match_for_well_formed_csv(
    spark, csv_dir, by_file, by_line
):
    assert rows_of(by_line(spark, csv_dir)) == rows_of(by_file(spark, csv_dir))
