"""Insert requested publishers, magazines, subscribers and subscriptions if they do not exist.

Existing rows are never updated. Each request kind is processed in one commit that appends the new
rows and logs the results, so a restart resumes with the kinds that are still pending.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, when

from tallyloom.execution import checkpoint, run_concurrently
from tallyloom.operators.inserts import INSERTED, insert_if_absent
from tallyloom.operators.integrity import missing_required_reason, flag_orphans
from tallyloom.operators.lookups import join_aggregated, resolve_id
from tallyloom.operators.unions import union_by_name
from tallyloom.plans.catalog.listings import (
    DEFAULT_PUBLISHER,
    magazines_by_name,
    magazines_of_publisher,
    subscriber_listing,
)
from tallyloom.plans.request_log import RequestLog
from tallyloom.schemas import (
    CATALOG_TABLES,
    MAGAZINES,
    PUBLISHERS,
    SUBSCRIBERS,
    SUBSCRIPTIONS,
    TableSpec,
)
from tallyloom.sources.store import Append, TableChange, Replace, Store, read_table


class ResolvedRequests(NamedTuple):
    """Requests with all target table columns, and any rejection reasons for ``insert_if_absent``."""

    requests: DataFrame
    refused: Column | None = None
    invalid: Column | None = None


def _resolve_no_parents(_: Store, requests: DataFrame) -> ResolvedRequests:
    return ResolvedRequests(requests)


def _resolve_publisher_by_name(store: Store, requests: DataFrame) -> ResolvedRequests:
    publishers = store.read("publishers")
    requests = resolve_id(
        requests, publishers, {"publisher_name": "name"}, "publisher_id"
    )
    return ResolvedRequests(
        requests, refused=when(isnull("publisher_id"), "unknown publisher")
    )


def _resolve_parents_by_name(store: Store, requests: DataFrame) -> ResolvedRequests:
    subscribers = store.read("subscribers")
    magazines = store.read("magazines")
    requests = resolve_id(requests, subscribers, {"name": "name"}, "subscriber_id")
    requests = resolve_id(requests, magazines, {"magazine_name": "name"}, "magazine_id")
    return ResolvedRequests(
        requests,
        refused=_unknown_parent_reason(isnull("subscriber_id"), isnull("magazine_id")),
    )


def _resolve_parents_by_id(store: Store, requests: DataFrame) -> ResolvedRequests:
    requests = flag_orphans(
        requests, store.read("subscribers"), "subscriber_id", "no_subscriber"
    )
    requests = flag_orphans(
        requests, store.read("magazines"), "magazine_id", "no_magazine"
    )
    return ResolvedRequests(
        requests,
        invalid=_unknown_parent_reason(col("no_subscriber"), col("no_magazine")),
    )


def _unknown_parent_reason(
    subscriber_missing: Column, magazine_missing: Column
) -> Column:
    return when(subscriber_missing, "unknown subscriber").when(
        magazine_missing, "unknown magazine"
    )


@dataclass(frozen=True)
class RequestKind:
    """A kind of request: its target table, arguments and foreign key resolver."""

    name: str
    table: TableSpec
    arguments: tuple[str, ...]
    resolve: Callable[[Store, DataFrame], ResolvedRequests]

    @property
    def log(self) -> RequestLog:
        """The log that records each request's ``status`` and row id."""
        result_schema = {"status": "string", self.table.id_column: "bigint"}
        return RequestLog(self.name, self.arguments, result_schema)


PUBLISHER = RequestKind("publisher", PUBLISHERS, ("name",), _resolve_no_parents)
MAGAZINE = RequestKind(
    "magazine", MAGAZINES, ("name", "publisher_name"), _resolve_publisher_by_name
)
SUBSCRIBER = RequestKind(
    "subscriber", SUBSCRIBERS, ("name", "address"), _resolve_no_parents
)
SIGNUP = RequestKind(
    "signup",
    SUBSCRIPTIONS,
    ("name", "magazine_name", "expiration_date"),
    _resolve_parents_by_name,
)
SUBSCRIPTION = RequestKind(
    "subscription",
    SUBSCRIPTIONS,
    ("subscriber_id", "magazine_id", "expiration_date"),
    _resolve_parents_by_id,
)

REQUEST_KINDS = (PUBLISHER, MAGAZINE, SUBSCRIBER, SIGNUP, SUBSCRIPTION)

# Load parent tables before child tables. The kinds within a step are independent of each other.
UPSERT_STEPS = ((PUBLISHER, SUBSCRIBER), (MAGAZINE,), (SIGNUP,))


def catalog_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    publisher: str = DEFAULT_PUBLISHER,
) -> DataFrame:
    """Insert requested publishers, magazines, subscribers and signups into the catalog by name.

    Returns each request's ``status`` (inserted, exists or rejected) and row id. Also rebuilds the
    tables ``subscriber_listing``, ``magazines_by_name`` and, for ``publisher``,
    ``magazines_of_publisher`` from the output store's copy of the catalog.
    """
    store = open_catalog_store(spark, data_dir, output_dir)
    kind_names = [kind.name for kind in chain.from_iterable(UPSERT_STEPS)]
    requests = read_table(spark, data_dir, "intake_requests").filter(
        col("kind").isin(kind_names)
    )
    requests = checkpoint(requests.drop("requested_at").distinct())
    for kinds in UPSERT_STEPS:
        tasks = (
            partial(insert_changes, store, kind, requests, distinct=True)
            for kind in kinds
        )
        store.commit(*chain.from_iterable(run_concurrently(spark, *tasks)))

    store_path = store.folder.path
    publisher_magazines = magazines_of_publisher(spark, store_path, publisher=publisher)
    store.commit(
        Replace("subscriber_listing", subscriber_listing(spark, store_path)),
        Replace("magazines_by_name", magazines_by_name(spark, store_path)),
        Replace("magazines_of_publisher", publisher_magazines),
    )
    return union_by_name(
        kind.log.answers(store).selectExpr(
            "request_id",
            f"'{kind.name}' AS kind",
            "status",
            f"{kind.table.id_column} AS row_id",
        )
        for kind in chain.from_iterable(UPSERT_STEPS)
    )


def subscribers_insert_if_absent(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Insert requested subscribers unless one with the same name and address already exists.

    Returns the resulting table, with the ``request_id`` that inserted each new row.
    """
    store = open_catalog_store(spark, data_dir, output_dir)
    store.commit(
        *insert_changes(
            store, SUBSCRIBER, read_table(spark, data_dir, "intake_requests")
        )
    )
    inserted = SUBSCRIBER.log.accepted(store).filter(col("status") == INSERTED)
    request_ids = inserted.select("subscriber_id", "request_id")
    return store.read("subscribers").join(request_ids, "subscriber_id", "left")


def subscriptions_insert_if_absent(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Insert subscriptions requested by subscriber and magazine id, leaving existing dates as is.

    Returns each request's ``status``, and the id and expiration date of its stored row.
    """
    store = open_catalog_store(spark, data_dir, output_dir)
    requests = read_table(spark, data_dir, "intake_requests")
    store.commit(*insert_changes(store, SUBSCRIPTION, requests))
    results = SUBSCRIPTION.log.answers(store).select(
        "request_id", "status", "subscription_id"
    )
    joined = join_aggregated(results, store.read("subscriptions"), ["subscription_id"])
    return joined.select(*results.columns, "expiration_date")


def open_catalog_store(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Store:
    """Open the store in ``output_dir``, seeding its catalog from ``data_dir``.

    Catalog tables missing from both are created empty. Raises ``FileNotFoundError`` if ``data_dir``
    has no tables at all: the path is likely mistyped, and empty tables would later mask the real ones.
    """
    store = Store(spark, output_dir)
    source = Store(spark, data_dir)
    source_tables = [table for table in CATALOG_TABLES if table.name in source]
    if not source_tables and not source.names():
        raise FileNotFoundError(f"{data_dir} holds no tables")
    store.copy_from(source, *source_tables)
    store.declare(*CATALOG_TABLES)
    return store


def insert_changes(
    store: Store, kind: RequestKind, requests: DataFrame, distinct: bool = False
) -> list[TableChange]:
    """Build the table and log changes for pending requests of one kind. Commit them together.

    Set ``distinct`` only if ``requests`` is already deduplicated.
    """
    table = kind.table
    pending, refused_reason, invalid_reason = kind.resolve(
        store, kind.log.unanswered(store, requests, distinct)
    )
    missing_reason = missing_required_reason(pending, table.required)
    results = insert_if_absent(
        pending,
        store.read(table.name),
        key=table.natural_key,
        id_column=table.id_column,
        highest_id=store.highest_id(table.name),
        invalid=(
            missing_reason
            if invalid_reason is None
            else coalesce(missing_reason, invalid_reason)
        ),
        refused=refused_reason,
    )
    inserted = results.filter(col("status") == INSERTED)
    return [Append(table.name, inserted), kind.log.record(results)]
