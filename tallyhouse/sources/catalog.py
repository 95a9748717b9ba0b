"""Catalog of the bank's tables: names, source files and schemas, with columns in file order.

Ids and account numbers are 64-bit because transaction ids exceed the 32-bit range. Dates remain
strings, as delivered. Readers do not enforce primary key or not-null constraints; the data quality
reports check both.
"""

from dataclasses import dataclass


@dataclass(frozen=True)
class Table:
    """A table definition. ``schema`` is Spark DDL, and its first column is the primary key."""

    name: str
    schema: str
    file_name: str | None = None
    optional: tuple[str, ...] = ()

    @property
    def types(self) -> dict[str, str]:
        """The data type of each column, in file order."""
        return dict(field.split() for field in self.schema.split(","))

    @property
    def columns(self) -> list[str]:
        """The column names, in file order."""
        return list(self.types)

    @property
    def key(self) -> str:
        """The primary key column (not enforced)."""
        return self.columns[0]

    @property
    def required(self) -> list[str]:
        """The non-nullable columns (not enforced)."""
        return [column for column in self.columns if column not in self.optional]


ACCOUNTS = Table(
    "accounts",
    "account_id bigint, district_id bigint, frequency string, date string",
    "account.csv",
)
CARDS = Table(
    "cards",
    "card_id bigint, disp_id bigint, type string, issued string",
    "card.csv",
)
CLIENTS = Table(
    "clients",
    "client_id bigint, gender string, birth_date string, district_id bigint",
    "client.csv",
)
DISPOSITIONS = Table(
    "dispositions",
    "disp_id bigint, client_id bigint, account_id bigint, type string",
    "disp.csv",
)
DISTRICTS = Table(
    "districts",
    "district_id bigint, a2 string, a3 string, a4 int, a5 int, a6 int, a7 int, a8 int, a9 int, "
    "a10 double, a11 double, a12 double, a13 double, a14 int, a15 int, a16 int",
    "district.csv",
    optional=tuple(f"a{number}" for number in range(2, 17)),
)
LOANS = Table(
    "loans",
    "loan_id bigint, account_id bigint, date string, amount double, duration int, "
    "payments double, status string",
    "loan.csv",
)
ORDERS = Table(
    "orders",
    "order_id bigint, account_id bigint, bank_to string, account_to bigint, amount double, "
    "k_symbol string",
    "order.csv",
    optional=("k_symbol",),
)
TRANSACTIONS = Table(
    "transactions",
    "trans_id bigint, account_id bigint, date string, type string, operation string, "
    "amount double, balance double, k_symbol string, branch string, bank string, account bigint",
    "trans.csv",
    optional=("operation", "k_symbol", "branch", "bank", "account"),
)

# The raw text of the source files, one row per line, and the two CDC logs.
EXTRACT_LINES = Table(
    "extract_lines",
    "line_id bigint, file_name string, chunk_id bigint, line_no int, line_text string",
)
TRANSACTION_FEED = Table(
    "transaction_feed",
    "feed_id bigint, change_kind string, posted_at timestamp, received_at timestamp, "
    + TRANSACTIONS.schema,
)
ACCOUNT_UPDATES = Table(
    "account_updates",
    "update_id bigint, change_kind string, changed_at timestamp, " + ACCOUNTS.schema,
)

EXTRACTS = {
    table.name: table
    for table in (
        ACCOUNTS,
        CARDS,
        CLIENTS,
        DISPOSITIONS,
        DISTRICTS,
        LOANS,
        ORDERS,
        TRANSACTIONS,
    )
}
TABLES = EXTRACTS | {
    table.name: table for table in (EXTRACT_LINES, TRANSACTION_FEED, ACCOUNT_UPDATES)
}

# (child, parent) pairs. The child's foreign key has the same name as the parent's primary key.
TABLE_RELATIONSHIPS = (
    (TRANSACTIONS, ACCOUNTS),
    (LOANS, ACCOUNTS),
    (ORDERS, ACCOUNTS),
    (DISPOSITIONS, ACCOUNTS),
    (DISPOSITIONS, CLIENTS),
    (CARDS, DISPOSITIONS),
    (ACCOUNTS, DISTRICTS),
    (CLIENTS, DISTRICTS),
)
