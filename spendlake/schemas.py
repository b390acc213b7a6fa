"""Column names and types of every table, from the raw inputs to the star schema."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

Columns = Mapping[str, str]
"""Ordered mapping of column name to Spark SQL type."""

# Transaction fields, in the order that producers export them.
TRANSACTION_FIELDS = (
    "user_id",
    "name",
    "email",
    "phone",
    "street_address",
    "city",
    "country",
    "transaction_id",
    "transaction_date",
    "amount",
    "currency",
    "merchant",
    "description",
    "transaction_type",
    "payment_method",
)

# Maps each user attribute to its source transaction field.
USER_ATTRIBUTES = {
    "name": "name",
    "address": "street_address",
    "phone_number": "phone",
    "city": "city",
    "country": "country",
    "email": "email",
}

# Maps each payment attribute to its source transaction field.
PAYMENT_ATTRIBUTES = {
    "payment_type": "transaction_type",
    "payment_currency": "currency",
    "payment_method": "payment_method",
}

USER_FIELDS = tuple(sorted({"user_id", *USER_ATTRIBUTES.values()}))
FACT_FIELDS = tuple(sorted(set(TRANSACTION_FIELDS) - set(USER_ATTRIBUTES.values())))

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(38,2)"

RAW_TRANSACTION = dict.fromkeys(TRANSACTION_FIELDS, "string")
TRANSACTION = RAW_TRANSACTION | {
    "transaction_date": "timestamp_ntz",
    "amount": "double",
}

MESSAGE = {
    "msg_offset": "bigint",
    "msg_key": "binary",
    "msg_value": "binary",
    "sent_at": "timestamp_ntz",
}
PARTITIONED_MESSAGE = {
    "message_id": "bigint",
    "msg_partition": "bigint",
    "msg_offset": "bigint",
    "msg_key": "binary",
    "msg_value": "binary",
    "appended_at": "timestamp_ntz",
}
BRONZE = {
    "arrival_seq": "bigint",
    **RAW_TRANSACTION,
    "source_file": "string",
    "received_at": "timestamp_ntz",
}
SILVER = {"arrival_seq": "bigint", **TRANSACTION, "source_file": "string"}
LEDGER = {"file_path": "string", "processed_at": "timestamp_ntz"}
TAXONOMY = {"category": "string", "category_pos": "int", "keywords": "array<string>"}


@dataclass(frozen=True)
class GoldTable:
    """The columns and primary key of a star schema table."""

    columns: Columns
    key: tuple[str, ...]


@dataclass(frozen=True)
class ForeignKey:
    """A column of ``child`` that references the column of the same name in ``parent``."""

    child: str
    column: str
    parent: str


FACT = "transaction_fact"
BRIDGE = "transaction_category_bridge"

GOLD_TABLES = {
    "dim_user": GoldTable(
        {"user_id": "string", **dict.fromkeys(USER_ATTRIBUTES, "string")}, ("user_id",)
    ),
    "dim_date": GoldTable(
        {
            "date_id": "bigint",
            "year": "int",
            "quarter": "int",
            "month": "int",
            "weekday": "string",
            "day": "int",
            "hour": "int",
            "minute": "int",
        },
        ("date_id",),
    ),
    "dim_payment": GoldTable(
        {"payment_id": "bigint", **dict.fromkeys(PAYMENT_ATTRIBUTES, "string")},
        ("payment_id",),
    ),
    "dim_category": GoldTable(
        {"category_id": "bigint", "category_type": "string", "merchant": "string"},
        ("category_id",),
    ),
    FACT: GoldTable(
        {
            "transaction_id": "string",
            "date_id": "bigint",
            "user_id": "string",
            "payment_id": "bigint",
            "transaction_amount": MONEY,
        },
        ("transaction_id",),
    ),
    BRIDGE: GoldTable(
        {"transaction_id": "string", "category_id": "bigint"},
        ("transaction_id", "category_id"),
    ),
}

FOREIGN_KEYS = {
    "fact_date": ForeignKey(FACT, "date_id", "dim_date"),
    "fact_user": ForeignKey(FACT, "user_id", "dim_user"),
    "fact_payment": ForeignKey(FACT, "payment_id", "dim_payment"),
    "bridge_fact": ForeignKey(BRIDGE, "transaction_id", FACT),
    "bridge_category": ForeignKey(BRIDGE, "category_id", "dim_category"),
}


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""

    def __init__(self, source: str, missing: list[str]):
        super().__init__(f"{source} lacks required columns: {', '.join(missing)}")
        self.missing = missing


def require_columns(
    columns: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise :class:`MissingColumnsError` listing all missing required columns, if any."""
    available = set(columns)
    missing = [name for name in required if name not in available]
    if missing:
        raise MissingColumnsError(source, missing)


def to_ddl(columns: Columns) -> str:
    """Return the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
