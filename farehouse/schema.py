"""Column names and types of the trip tables."""

from collections.abc import Mapping

Columns = Mapping[str, str]
"""Column names mapped to Spark SQL type names, in table order."""

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
PICKUP_ZONE = "PULocationID"
DROPOFF_ZONE = "DOLocationID"
ROUTE = (PICKUP_ZONE, DROPOFF_ZONE)
VENDOR = "VendorID"
ZONE_ID = "LocationID"
KEY = "surrogate_key"
MONTH = "pickup_month"
BOROUGH = "valid_pu_borough"
BATCH_ID = "batch_id"

REQUIRED_COLUMNS: Columns = {
    VENDOR: "bigint",
    PICKUP: "timestamp_ntz",
    DROPOFF: "timestamp_ntz",
    "trip_distance": "double",
    PICKUP_ZONE: "bigint",
    DROPOFF_ZONE: "bigint",
    "payment_type": "bigint",
    "fare_amount": "double",
    "tip_amount": "double",
    "total_amount": "double",
}
"""Columns required in every delivery. Loads pass any other columns through."""

TRIP_COLUMNS: Columns = {
    VENDOR: "bigint",
    PICKUP: "timestamp_ntz",
    DROPOFF: "timestamp_ntz",
    "passenger_count": "bigint",
    "trip_distance": "double",
    "rate_code": "bigint",
    "store_and_fwd_flag": "string",
    PICKUP_ZONE: "bigint",
    DROPOFF_ZONE: "bigint",
    "payment_type": "bigint",
    "fare_amount": "double",
    "extra": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "total_amount": "double",
    "airport_fee": "double",
    "trip_note": "string",
    "file_month": "date",
}
"""The standard delivery schema. `file_month` is the month in the delivery name."""

FIXED_TYPES: Columns = {**REQUIRED_COLUMNS, "file_month": "date"}
"""Types of the columns used in load computations. All other columns keep their source types."""

TIME_COLUMNS: Columns = {
    "pickup_date": "date",
    MONTH: "string",
    "pickup_hour": "int",
    "trip_duration_mins": "double",
}
"""Derived from pickup and dropoff before validation, so rejected rows include them too."""

QUARANTINE_COLUMNS: Columns = {
    **REQUIRED_COLUMNS,
    **TIME_COLUMNS,
    "error_reason": "string",
}

VALIDATION_RESULT_COLUMNS = ("error_reason", "outcome")
"""Metadata columns that jobs add to quarantined rows. They are not part of the trip data."""

SILVER_COLUMNS: Columns = {
    **REQUIRED_COLUMNS,
    **TIME_COLUMNS,
    KEY: "string",
    BOROUGH: "string",
}

ZONE_COLUMNS: Columns = {
    ZONE_ID: "bigint",
    "Borough": "string",
    "Zone": "string",
    "service_zone": "string",
}

DAILY_METRICS_COLUMNS: Columns = {
    "pickup_date": "date",
    "total_trips": "bigint",
    "total_revenue": "double",
    "avg_fare_per_mile": "double",
}

TIP_RATES_COLUMNS: Columns = {
    BOROUGH: "string",
    "pickup_hour": "int",
    "tip_rate_pct": "double",
}

# Payment type codes used by reports and models.
CARD = 1
CASH = 2


def quoted(name: str) -> str:
    """Quote a column name with backticks so that Spark treats dots and spaces literally."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(columns: Columns) -> str:
    """Convert a column mapping to a DDL schema string for Spark readers."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in columns.items())
