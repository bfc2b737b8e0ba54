"""A log of processed requests that makes processing idempotent under at-least-once delivery."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyloom.operators.lookups import prefilter_by_ids
from tallyloom.operators.unions import union_by_name
from tallyloom.schemas import INTAKE_REQUESTS, to_ddl
from tallyloom.sources.literals import create_empty_df
from tallyloom.sources.store import REASON_COLUMN, Append, Replace, Store


@dataclass(frozen=True)
class RequestLog:
    """The log for one request kind, with its ``arguments`` and result schema (``answer``).

    Accepted requests are stored in ``KIND_requests``; rejected ones are quarantined with a reason
    in ``rejected_KIND_requests``. A result is committed atomically with the rows it adds, so a
    request that is redelivered, or replayed after a restart, is never applied twice.
    """

    kind: str
    arguments: tuple[str, ...]
    answer: Mapping[str, str]

    def requests(self, requests: DataFrame, distinct: bool = False) -> DataFrame:
        """Select the ids and arguments of this kind, deduplicating unless already ``distinct``."""
        matching = requests.filter(col("kind") == self.kind).select(
            "request_id", *self.arguments
        )
        return matching if distinct else matching.distinct()

    def unanswered(
        self, store: Store, requests: DataFrame, distinct: bool = False
    ) -> DataFrame:
        """Return the ``requests`` of this kind that have no result in ``store`` yet."""
        incoming = self.requests(requests, distinct)
        if self._table not in store:
            return incoming
        processed = prefilter_by_ids(self.answers(store), requests, "request_id")
        return incoming.join(processed.select("request_id"), "request_id", "left_anti")

    def record(self, results: DataFrame) -> Append:
        """Build the append that logs ``results``, quarantining rows that have a ``reason``."""
        return Append(
            self._table, results.select(*self._columns, REASON_COLUMN), self._quarantine
        )

    def forget(self, store: Store) -> list[Replace]:
        """Build the changes that truncate the log, for when the rows it references are replaced."""
        log_tables = [name for name in (self._table, self._quarantine) if name in store]
        return [Replace(name, store.read(name).limit(0)) for name in log_tables]

    def accepted(self, store: Store) -> DataFrame:
        """Return the logged results of accepted requests."""
        return _read_or_empty(store, self._table, self._columns)

    def answers(self, store: Store) -> DataFrame:
        """Return all logged results, both accepted and rejected."""
        rejected = _read_or_empty(store, self._quarantine, {REASON_COLUMN: "string"})
        return union_by_name([self.accepted(store), rejected])

    @property
    def _table(self) -> str:
        return f"{self.kind}_requests"

    @property
    def _quarantine(self) -> str:
        return f"rejected_{self._table}"

    @property
    def _columns(self) -> dict[str, str]:
        request_columns = {
            name: INTAKE_REQUESTS.columns[name]
            for name in ("request_id", *self.arguments)
        }
        return {**request_columns, **self.answer}


def _read_or_empty(store: Store, name: str, columns: Mapping[str, str]) -> DataFrame:
    return (
        store.read(name)
        if name in store
        else create_empty_df(store.spark, to_ddl(columns))
    )
