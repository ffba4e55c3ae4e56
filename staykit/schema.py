"""Declared schemas, defaults and integrity rules of the lodging tables.

Everything the loaders and validators need is data in this module: the column
types of each table, the columns that may be null, the defaults filled in for
omitted columns, the value lists, the text formats, the unique keys and the
foreign keys.  The rule code in :mod:`staykit.operators.rules` reads these
definitions, so adding a rule means adding a line here.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(12, 2)
DAILY_MONEY = DecimalType(14, 2)

# Default zone of a hotel whose timezone_name is not set.
DEFAULT_ZONE = "Europe/Amsterdam"
DEFAULT_CURRENCY = "EUR"

# Allowed values of the enumerated text columns, exact and case-sensitive.
BOOKING_STATUSES = ("pending", "confirmed", "checked_in", "checked_out", "cancelled", "no_show")
BOOKING_CHANNELS = ("direct", "website", "ota", "corporate", "walk_in", "travel_agent")
PAYMENT_TYPES = ("deposit", "balance", "refund", "fee")
PAYMENT_METHODS = ("credit_card", "debit_card", "bank_transfer", "cash", "online_wallet", "voucher")
PAYMENT_STATUSES = ("pending", "authorized", "captured", "failed", "refunded", "voided")

# Statuses that release the room: every other status holds it.
INACTIVE_STATUSES = ("cancelled", "no_show")
# Statuses that must carry a cancellation time, and only they.
CANCELLED_STATUSES = ("cancelled", "no_show")
COMPLETED = "checked_out"
CANCELLED = "cancelled"

# Whole-value text formats (a trailing newline or space fails).
PROPERTY_CODE_PATTERN = r"[A-Z0-9_-]+"
COUNTRY_PATTERN = r"[A-Z]{2}"
CURRENCY_PATTERN = r"[A-Z]{3}"
GUEST_REFERENCE_PATTERN = r"GST-[A-Z0-9-]+"
BOOKING_REFERENCE_PATTERN = r"BKG-[A-Z0-9-]+"
PAYMENT_REFERENCE_PATTERN = r"PAY-[A-Z0-9-]+"
EMAIL_PATTERN = r"[A-Z0-9._%+-]+@[A-Z0-9.-]+\.[A-Z]{2,}"


def _ts(name: str, nullable: bool = False) -> StructField:
    return StructField(name, TimestampType(), nullable)


BOOKING_COLUMNS = [
    StructField("booking_reference", StringType()),
    StructField("property_id", LongType()),
    StructField("guest_id", LongType()),
    StructField("room_id", LongType()),
    _ts("booked_at"),
    StructField("check_in_date", DateType()),
    StructField("check_out_date", DateType()),
    StructField("booking_status", StringType()),
    StructField("booking_channel", StringType()),
    StructField("adults_count", ShortType()),
    StructField("children_count", ShortType()),
    StructField("currency_code", StringType()),
    StructField("agreed_nightly_rate", MONEY),
    _ts("cancelled_at", True),
    StructField("cancellation_reason", StringType()),
    StructField("special_requests", StringType()),
]

SCHEMAS: dict[str, StructType] = {
    "hotel_properties": StructType([
        StructField("property_id", LongType()),
        StructField("property_code", StringType()),
        StructField("property_name", StringType()),
        StructField("city", StringType()),
        StructField("country_code", StringType()),
        StructField("timezone_name", StringType()),
        StructField("currency_code", StringType()),
        StructField("is_active", BooleanType()),
        _ts("created_at"),
        _ts("updated_at"),
    ]),
    "room_types": StructType([
        StructField("room_type_id", LongType()),
        StructField("property_id", LongType()),
        StructField("room_type_code", StringType()),
        StructField("room_type_name", StringType()),
        StructField("base_nightly_rate", MONEY),
        StructField("max_occupancy", ShortType()),
        StructField("is_sellable", BooleanType()),
    ]),
    "rooms": StructType([
        StructField("room_id", LongType()),
        StructField("property_id", LongType()),
        StructField("room_type_id", LongType()),
        StructField("room_number", StringType()),
        StructField("floor_number", ShortType()),
        StructField("is_active", BooleanType()),
    ]),
    "guests": StructType([
        StructField("guest_id", LongType()),
        StructField("guest_reference", StringType()),
        StructField("first_name", StringType()),
        StructField("last_name", StringType()),
        StructField("email", StringType()),
        StructField("phone_number", StringType()),
        StructField("city", StringType()),
        StructField("country_code", StringType()),
        StructField("marketing_consent", BooleanType()),
        _ts("created_at"),
        _ts("updated_at"),
    ]),
    "bookings": StructType(
        [StructField("booking_id", LongType())]
        + BOOKING_COLUMNS
        + [_ts("created_at"), _ts("updated_at")]
    ),
    "payments": StructType([
        StructField("payment_id", LongType()),
        StructField("booking_id", LongType()),
        StructField("payment_reference", StringType()),
        StructField("payment_type", StringType()),
        StructField("payment_method", StringType()),
        StructField("payment_status", StringType()),
        StructField("amount", MONEY),
        StructField("currency_code", StringType()),
        _ts("processed_at", True),
        StructField("provider_name", StringType()),
        StructField("related_payment_id", LongType()),
        _ts("created_at"),
        _ts("updated_at"),
    ]),
    "booking_changes": StructType(
        [
            StructField("change_id", LongType()),
            StructField("booking_id", LongType()),
            StructField("operation", StringType()),
            _ts("changed_at"),
            _ts("received_at"),
        ]
        + BOOKING_COLUMNS
    ),
    "booking_status_history": StructType([
        StructField("booking_id", LongType()),
        StructField("previous_status", StringType()),
        StructField("new_status", StringType()),
        _ts("changed_at"),
        StructField("change_id", LongType()),
        StructField("change_source", StringType()),
        StructField("change_reason", StringType()),
    ]),
}

BOOKING_FIELD_NAMES = [f.name for f in BOOKING_COLUMNS]

# The six core tables, parents before children.
CORE_TABLES = ("hotel_properties", "room_types", "rooms", "guests", "bookings", "payments")

# Columns that may be null; every other column of a core table is required.
NULLABLE: dict[str, tuple[str, ...]] = {
    "hotel_properties": ("timezone_name",),
    "room_types": (),
    "rooms": ("floor_number",),
    "guests": ("email", "phone_number", "city", "country_code"),
    "bookings": ("cancelled_at", "cancellation_reason", "special_requests"),
    "payments": ("processed_at", "provider_name", "related_payment_id"),
    "booking_status_history": ("previous_status", "change_id", "change_reason"),
}


def required_columns(table: str) -> list[str]:
    """Columns of a table that must not be null."""
    return [f.name for f in SCHEMAS[table].fields if f.name not in NULLABLE[table]]


# Defaults for columns omitted from an incoming batch.  "now" stands for the
# batch time given to the loader.
DEFAULTS: dict[str, dict[str, object]] = {
    "hotel_properties": {"timezone_name": DEFAULT_ZONE, "currency_code": DEFAULT_CURRENCY,
                         "is_active": True, "created_at": "now", "updated_at": "now"},
    "room_types": {"is_sellable": True},
    "rooms": {"is_active": True},
    "guests": {"marketing_consent": False, "created_at": "now", "updated_at": "now"},
    "bookings": {"booked_at": "now", "adults_count": 1, "children_count": 0,
                 "currency_code": DEFAULT_CURRENCY, "created_at": "now", "updated_at": "now"},
    "payments": {"currency_code": DEFAULT_CURRENCY, "created_at": "now", "updated_at": "now"},
    "booking_changes": {"booked_at": "now", "adults_count": 1, "children_count": 0,
                        "currency_code": DEFAULT_CURRENCY},
    "booking_status_history": {"changed_at": "now", "change_source": "system"},
}


@dataclass(frozen=True)
class Format:
    column: str
    pattern: str
    ignore_case: bool = False


FORMATS: dict[str, tuple[Format, ...]] = {
    "hotel_properties": (
        Format("property_code", PROPERTY_CODE_PATTERN),
        Format("country_code", COUNTRY_PATTERN),
        Format("currency_code", CURRENCY_PATTERN),
    ),
    "guests": (
        Format("guest_reference", GUEST_REFERENCE_PATTERN),
        Format("email", EMAIL_PATTERN, ignore_case=True),
        Format("country_code", COUNTRY_PATTERN),
    ),
    "bookings": (
        Format("booking_reference", BOOKING_REFERENCE_PATTERN),
        Format("currency_code", CURRENCY_PATTERN),
    ),
    "payments": (
        Format("payment_reference", PAYMENT_REFERENCE_PATTERN),
        Format("currency_code", CURRENCY_PATTERN),
    ),
}

DOMAINS: dict[str, tuple[tuple[str, tuple[str, ...]], ...]] = {
    "bookings": (("booking_status", BOOKING_STATUSES), ("booking_channel", BOOKING_CHANNELS)),
    "payments": (
        ("payment_type", PAYMENT_TYPES),
        ("payment_method", PAYMENT_METHODS),
        ("payment_status", PAYMENT_STATUSES),
    ),
    "booking_status_history": (("previous_status", BOOKING_STATUSES), ("new_status", BOOKING_STATUSES)),
}

# Primary key first, then the other unique keys, per core table.
UNIQUE_KEYS: dict[str, tuple[tuple[str, ...], ...]] = {
    "hotel_properties": (("property_id",), ("property_code",)),
    "room_types": (("room_type_id",), ("property_id", "room_type_code")),
    "rooms": (("room_id",), ("property_id", "room_number")),
    "guests": (("guest_id",), ("guest_reference",)),
    "bookings": (("booking_id",), ("booking_reference",)),
    "payments": (("payment_id",), ("payment_reference",)),
}


@dataclass(frozen=True)
class ForeignKey:
    child: str
    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]

    @property
    def rule(self) -> str:
        return "fk:" + ",".join(self.columns)


FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey("room_types", ("property_id",), "hotel_properties", ("property_id",)),
    ForeignKey("rooms", ("property_id",), "hotel_properties", ("property_id",)),
    ForeignKey("rooms", ("property_id", "room_type_id"), "room_types", ("property_id", "room_type_id")),
    ForeignKey("bookings", ("property_id",), "hotel_properties", ("property_id",)),
    ForeignKey("bookings", ("guest_id",), "guests", ("guest_id",)),
    ForeignKey("bookings", ("property_id", "room_id"), "rooms", ("property_id", "room_id")),
    ForeignKey("payments", ("booking_id",), "bookings", ("booking_id",)),
    ForeignKey("payments", ("related_payment_id",), "payments", ("payment_id",)),
    ForeignKey("booking_status_history", ("booking_id",), "bookings", ("booking_id",)),
)


@dataclass(frozen=True)
class TableSpec:
    """A table's declared schema with its defaults, for conforming input."""

    name: str
    schema: StructType
    defaults: dict[str, object] = field(default_factory=dict)


def spec(name: str) -> TableSpec:
    return TableSpec(name, SCHEMAS[name], DEFAULTS.get(name, {}))


STAY_NIGHTS = IntegerType()
