"""Tests for the subscriber table. All email addresses are fictitious."""

from datetime import datetime, timezone

from pyspark.sql.functions import col, lit

from pennantry import Season
from pennantry.plans import subscribers
from pennantry.runtime import external_name
from pennantry.sources.releases import ReleaseStore
from pennantry.sources.subscriber_table import SubscriberTable
from tests.cases import make_single_matchup
from tests.support import timestamp_at, rows


def test_recipients(spark, tables):
    assert rows(subscribers.recipients(spark, tables(**make_single_matchup()))) == [
        ("normal", "a@example.com;b@example.com;b@example.com", 3),
        ("test", "a@example.com", 1),
    ]
    assert rows(subscribers.recipients(spark, tables())) == [
        ("normal", "", 0),
        ("test", "", 0),
    ]


def test_batches_contain_deduplicated_valid_addresses(spark, tables):
    raw_emails = [
        " B@x.org",
        "b@x.org",
        "a@x.org",
        "c@x.org",
        "a@y.org",
        "a;b@x.org",
        "@x.org",
        "a",
    ]
    records = [(email, 1, 0, None, None) for email in raw_emails] + [
        ("d@x.org", None, 0, None, None)
    ]
    assert rows(
        subscribers.recipient_batches(spark, tables(email_list=records), batch_size=2)
    ) == [
        ("x.org", 1, 2, "a@x.org;b@x.org"),
        ("x.org", 2, 1, "c@x.org"),
        ("y.org", 1, 1, "a@y.org"),
    ]


def test_insert_defaults_added_at_to_current_time(spark, tables):
    started_at = datetime.now(timezone.utc)
    source = tables(email_request=[(1, "new@example.com", None, None, timestamp_at())])
    [(added_at,)] = rows(subscribers.email_list_insert(spark, source), "added_at")
    assert started_at <= added_at <= datetime.now(timezone.utc)


def test_insert_fills_defaults_and_quarantines_invalid_requests(spark, tables, output):
    requests = [
        (1, " New@example.com", None, None, timestamp_at()),
        (1, " New@example.com", None, None, timestamp_at()),
        (2, None, 1, 0, timestamp_at()),
        (3, "", 1, 0, timestamp_at()),
        (4, "x" * 255 + " ", 1, 0, timestamp_at()),
        (5, "flag@example.com", 1, -10, timestamp_at()),
        (6, "\U0001f600" * 255, -9, 9, timestamp_at()),
    ]
    source = tables(email_request=requests)
    run_time = timestamp_at(days=3)
    for _ in range(2):
        subscribers_df = subscribers.email_list_insert(spark, source, output, run_time)
        assert rows(subscribers_df) == [
            (" New@example.com", 1, 0, run_time, run_time),
            ("\U0001f600" * 255, -9, 9, run_time, run_time),
        ]
    rejected_df = ReleaseStore(spark, output).latest().read("rejected_requests")
    assert rows(rejected_df, "request_id", "reason") == [
        (2, "missing_address"),
        (3, "empty_address"),
        (4, "address_too_long"),
        (5, "flag_out_of_range"),
    ]


def test_email_only_insert_uses_column_defaults(spark, output):
    created_at = lit(datetime.now(timezone.utc))
    with external_name(spark) as name:
        table = SubscriberTable.create(spark, name, output)
        spark.sql(f"INSERT INTO {table.name} (email) VALUES ('a@example.com')")
        assert table.insert(spark.sql("SELECT 'b@example.com' AS email")).isEmpty()
        inserted_df = spark.table(table.name).where(
            (col("added_at") >= created_at) & (col("modified_at") >= created_at)
        )
        assert rows(inserted_df, "email", "is_active", "is_test_email") == [
            ("a@example.com", 1, 0),
            ("b@example.com", 1, 0),
        ]


def test_upsert_applies_requests_in_time_order(spark, tables, output):
    source = tables(
        email_list=[
            ("Ann@Example.com ", 1, 0, timestamp_at(), timestamp_at(days=2)),
            ("  ", 1, 0, timestamp_at(), timestamp_at()),
        ],
        email_request=[
            (1, "ann@example.com", 0, None, timestamp_at(days=4)),
            (2, "ANN@example.com", 1, None, timestamp_at(days=3)),
            (3, "ann@example.com", None, 1, timestamp_at(days=1)),
            (4, "Éd@example.com", None, None, timestamp_at(days=5)),
        ],
    )
    assert rows(subscribers.email_list_upsert(spark, source, output)) == [
        ("ann@example.com", 0, 0, timestamp_at(), timestamp_at(days=4)),
        ("Éd@example.com", 1, 0, timestamp_at(days=5), timestamp_at(days=5)),
    ]
    skipped_df = ReleaseStore(spark, output).latest().read("skipped_subscribers")
    assert rows(skipped_df, "email", "reason") == [("  ", "empty_address")]


def test_upsert_is_idempotent(spark, messy, output):
    merged_df = subscribers.email_list_upsert(spark, messy, output)
    updated_season = Season.open(spark, messy).with_tables(email_list=merged_df)
    assert rows(subscribers.email_list_upsert(spark, updated_season, output)) == rows(
        merged_df
    )
