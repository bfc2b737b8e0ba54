"""Table schemas and constraints: columns, required fields, natural keys and foreign keys.

Spark does not enforce these constraints. Audits report violations, and jobs that insert rows
validate against them.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and constraints.

    The first column is the non-null id. It is also unique unless ``repeats_rows`` is set, in which
    case rows that share an id are exact duplicates.
    """

    name: str
    columns: Mapping[str, str]
    required: tuple[str, ...] = ()
    natural_key: tuple[str, ...] = ()
    # Each foreign key has the same name as the id column of the table it references.
    foreign_keys: Mapping[str, str] = field(default_factory=dict)
    repeats_rows: bool = False

    @property
    def id_column(self) -> str:
        return next(iter(self.columns))

    @property
    def ddl(self) -> str:
        return to_ddl(self.columns)


def to_ddl(columns: Mapping[str, str]) -> str:
    """Build a Spark DDL schema string from a mapping of column names to types."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


CUSTOMERS = TableSpec(
    "customers",
    {
        "customer_id": "bigint",
        "customer_name": "string",
        "contact": "string",
        "street": "string",
        "city": "string",
        "country": "string",
        "postal_code": "string",
        "phone": "string",
    },
    required=("customer_name",),
    natural_key=("customer_name",),
)
EMPLOYEES = TableSpec(
    "employees",
    {
        "employee_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "phone": "string",
    },
    required=("first_name", "last_name"),
    natural_key=("first_name", "last_name"),
)
PRODUCTS = TableSpec(
    "products",
    {"product_id": "bigint", "product_name": "string", "price": "double"},
    required=("product_name", "price"),
)
ORDER_HEADERS = TableSpec(
    "order_headers",
    {
        "order_id": "bigint",
        "order_date": "string",
        "customer_id": "bigint",
        "employee_id": "bigint",
    },
    foreign_keys={"customer_id": "customers", "employee_id": "employees"},
)
LINE_ITEMS = TableSpec(
    "line_items",
    {
        "line_item_id": "bigint",
        "order_id": "bigint",
        "product_id": "bigint",
        "quantity": "bigint",
    },
    required=("quantity",),
    foreign_keys={"order_id": "order_headers", "product_id": "products"},
    repeats_rows=True,
)

PUBLISHERS = TableSpec(
    "publishers",
    {"publisher_id": "bigint", "name": "string"},
    required=("name",),
    natural_key=("name",),
)
MAGAZINES = TableSpec(
    "magazines",
    {"magazine_id": "bigint", "name": "string", "publisher_id": "bigint"},
    required=("name",),
    natural_key=("name",),
    foreign_keys={"publisher_id": "publishers"},
)
SUBSCRIBERS = TableSpec(
    "subscribers",
    {"subscriber_id": "bigint", "name": "string", "address": "string"},
    required=("name", "address"),
    natural_key=("name", "address"),
)
SUBSCRIPTIONS = TableSpec(
    "subscriptions",
    {
        "subscription_id": "bigint",
        "subscriber_id": "bigint",
        "magazine_id": "bigint",
        "expiration_date": "string",
    },
    required=("expiration_date",),
    natural_key=("subscriber_id", "magazine_id"),
    foreign_keys={"subscriber_id": "subscribers", "magazine_id": "magazines"},
)

INTAKE_REQUESTS = TableSpec(
    "intake_requests",
    {
        "request_id": "bigint",
        "requested_at": "timestamp_ntz",
        "kind": "string",
        "name": "string",
        "address": "string",
        "publisher_name": "string",
        "magazine_name": "string",
        "subscriber_id": "bigint",
        "magazine_id": "bigint",
        "expiration_date": "string",
        "first_name": "string",
        "last_name": "string",
    },
    repeats_rows=True,
)
STAFF_RECORDS = TableSpec(
    "staff_records",
    {
        "record_id": "bigint",
        "name": "string",
        "age": "string",
        "salary": "string",
        "hire_date": "string",
        "department": "string",
        "city": "string",
        "scores": "array<string>",
    },
)
BRANCH_HIRES = TableSpec(
    "branch_hires", {"record_id": "bigint", "name": "string", "hire_date": "string"}
)
INBOUND_FILES = TableSpec(
    "inbound_files",
    {
        "file_id": "bigint",
        "feed": "string",
        "file_name": "string",
        "modified_at": "timestamp_ntz",
        "content": "string",
    },
)
DOCUMENTS = TableSpec("documents", {"doc_id": "bigint", "text": "string"})

# Parent tables come before the tables that reference them.
SALES_TABLES = (CUSTOMERS, EMPLOYEES, PRODUCTS, ORDER_HEADERS, LINE_ITEMS)
CATALOG_TABLES = (PUBLISHERS, MAGAZINES, SUBSCRIBERS, SUBSCRIPTIONS)
INCOMING_TABLES = (
    INTAKE_REQUESTS,
    STAFF_RECORDS,
    BRANCH_HIRES,
    INBOUND_FILES,
    DOCUMENTS,
)
TABLES = {
    table.name: table for table in SALES_TABLES + CATALOG_TABLES + INCOMING_TABLES
}

# The sales tables with only the columns needed for order reports and order intake.
NARROW_SALES_TABLES = (
    TableSpec(
        "customers", {"customer_id": "bigint", "name": "string"}, required=("name",)
    ),
    TableSpec(
        "employees",
        {"employee_id": "bigint", "first_name": "string", "last_name": "string"},
        required=("first_name", "last_name"),
    ),
    TableSpec(
        "products",
        {"product_id": "bigint", "name": "string", "price": "double"},
        required=("name", "price"),
    ),
    TableSpec(
        "order_headers",
        {"order_id": "bigint", "customer_id": "bigint", "employee_id": "bigint"},
    ),
    LINE_ITEMS,
)
# The full-schema equivalent of each narrow table's "name" column.
FULL_NAME_COLUMNS = {"customers": "customer_name", "products": "product_name"}
