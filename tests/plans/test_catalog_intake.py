import pytest

from tallyloom.plans.catalog.intake import (
    catalog_upsert,
    subscribers_insert_if_absent,
    subscriptions_insert_if_absent,
)
from tallyloom.schemas import CATALOG_TABLES
from tallyloom.sources.store import Store
from tests.brute_force import SequentialTable
from tests.helpers import (
    SimulatedCrash,
    assert_same_rows,
    collect_sorted_rows,
    stop_at_commit,
    read_stored_rows,
    write_table,
)


def read_natural_keys(spark, store_dir):
    """Return an id-to-natural-key mapping for each catalog table."""
    return [
        {
            row[0]: row[1:]
            for row in read_stored_rows(
                spark, store_dir, t.name, t.id_column, *t.natural_key
            )
        }
        for t in CATALOG_TABLES
    ]


def apply_requests_sequentially(spark, data_dir):
    """Apply the requests one at a time and return their outcomes and the final tables."""
    tables = [SequentialTable(keys) for keys in read_natural_keys(spark, data_dir)]
    publishers, magazines, subscribers, subscriptions = tables

    def apply_request(request):
        if request.kind == "publisher":
            return publishers.add((request.name,), request.name is not None)
        if (
            request.kind == "magazine"
            and publishers.find(request.publisher_name) is not None
        ):
            return magazines.add((request.name,), request.name is not None)
        if request.kind == "subscriber":
            subscriber_key = (request.name, request.address)
            return subscribers.add(subscriber_key, None not in subscriber_key)
        subscription_key = (
            subscribers.find(request.name),
            magazines.find(request.magazine_name),
        )
        if request.kind == "signup" and None not in subscription_key:
            return subscriptions.add(
                subscription_key, request.expiration_date is not None
            )
        return "rejected", None

    requests = sorted(set(Store(spark, data_dir).read("intake_requests").collect()))
    outcomes = [
        (request.request_id, kind, *apply_request(request))
        for kind in ("publisher", "magazine", "subscriber", "signup")
        for request in requests
        if request.kind == kind
    ]
    return outcomes, [table.keys for table in tables]


def test_upsert_matches_sequential_reference_after_crash_and_rerun(
    spark, awkward_dir, output_dir
):
    expected_outcomes, expected_keys = apply_requests_sequentially(spark, awkward_dir)
    with stop_at_commit(3), pytest.raises(SimulatedCrash):
        catalog_upsert(spark, awkward_dir, output_dir=output_dir)
    for _ in range(2):
        assert_same_rows(
            catalog_upsert(spark, awkward_dir, output_dir=output_dir), expected_outcomes
        )
        assert read_natural_keys(spark, output_dir) == expected_keys

    assert set(
        read_stored_rows(spark, output_dir, "rejected_signup_requests", "reason")
    ) == {
        ("unknown subscriber",),
        ("unknown magazine",),
        ("expiration_date is missing",),
    }


def test_upsert_populates_empty_catalog_and_writes_listings(
    spark, tmp_path, output_dir
):
    # Synthetic requests, with child records ordered before the parents they reference.
    requests = [
        {
            "kind": "signup",
            "name": "Jo",
            "magazine_name": "Kiln",
            "expiration_date": "2026-01-01",
        },
        {"kind": "magazine", "name": "Loom", "publisher_name": "Fenn"},
        {"kind": "magazine", "name": "Kiln", "publisher_name": "Fenn"},
        {"kind": "subscriber", "name": "Jo", "address": "1 Elm Way"},
        {"kind": "publisher", "name": "Fenn"},
    ]
    requests_with_ids = [
        {"request_id": n, **request} for n, request in enumerate(requests)
    ]
    write_table(
        tmp_path / "intake_requests.parquet", "intake_requests", requests_with_ids
    )
    catalog_upsert(spark, str(tmp_path), output_dir=output_dir, publisher="Fenn")

    assert read_stored_rows(spark, output_dir, "subscriptions") == [
        (1, 1, 2, "2026-01-01")
    ]
    assert read_stored_rows(spark, output_dir, "subscriber_listing") == [
        (1, "Jo", "1 Elm Way")
    ]
    by_name = read_stored_rows(
        spark, output_dir, "magazines_by_name", "sort_position", "name"
    )
    assert by_name == [(1, "Kiln"), (2, "Loom")]
    assert len(read_stored_rows(spark, output_dir, "magazines_of_publisher")) == 2


@pytest.mark.parametrize(
    ("job", "table", "quarantine"),
    [
        (subscribers_insert_if_absent, "subscribers", "rejected_subscriber_requests"),
        (
            subscriptions_insert_if_absent,
            "subscriptions",
            "rejected_subscription_requests",
        ),
    ],
)
def test_insert_if_absent_preserves_existing_rows_and_is_idempotent(
    spark, awkward_dir, output_dir, job, table, quarantine
):
    def run_job():
        result = collect_sorted_rows(job(spark, awkward_dir, output_dir=output_dir))
        return result, *(
            read_stored_rows(spark, output_dir, name) for name in (table, quarantine)
        )

    first_run = _, stored_rows, rejected_rows = run_job()
    assert set(read_stored_rows(spark, awkward_dir, table)) < set(stored_rows)
    assert rejected_rows and all(reason for *_, reason in rejected_rows)
    assert run_job() == first_run
