"""Table schemas, storage limits and keys of the fare tables.

One ``StructType`` per stored table.  Column order is table order.  Every
column lands nullable; the storage constraints (required columns, text length
limits, decimal ranges) are checked as data-quality findings instead, so one
bad record never aborts a load.
"""

from __future__ import annotations

from pyspark.sql import types as T

DEC_FARE = T.DecimalType(12, 2)
DEC_HOURS = T.DecimalType(6, 2)

# The 17 fare columns of an input record: (CSV header, column name, type).
FARE_FIELDS: list[tuple[str, str, T.DataType]] = [
    ("Airline", "airline", T.StringType()),
    ("Source", "source", T.StringType()),
    ("Source Name", "source_name", T.StringType()),
    ("Destination", "destination", T.StringType()),
    ("Destination Name", "destination_name", T.StringType()),
    ("Departure Date & Time", "departure_date_time", T.TimestampNTZType()),
    ("Arrival Date & Time", "arrival_date_time", T.TimestampNTZType()),
    ("Duration (hrs)", "duration_hrs", DEC_HOURS),
    ("Stopovers", "stopovers", T.StringType()),
    ("Aircraft Type", "aircraft_type", T.StringType()),
    ("Class", "class", T.StringType()),
    ("Booking Source", "booking_source", T.StringType()),
    ("Base Fare (BDT)", "base_fare_bdt", DEC_FARE),
    ("Tax & Surcharge (BDT)", "tax_surcharge_bdt", DEC_FARE),
    ("Total Fare (BDT)", "total_fare_bdt", DEC_FARE),
    ("Seasonality", "seasonality", T.StringType()),
    ("Days Before Departure", "days_before_departure", T.IntegerType()),
]

FARE_COLUMNS: list[str] = [name for _, name, _ in FARE_FIELDS]
FARE_TYPES: dict[str, T.DataType] = {name: dtype for _, name, dtype in FARE_FIELDS}

# Maximum text length, in characters, of each bounded string column.
LENGTH_LIMITS: dict[str, int] = {
    "airline": 100,
    "source": 10,
    "source_name": 150,
    "destination": 10,
    "destination_name": 150,
    "stopovers": 20,
    "aircraft_type": 100,
    "class": 50,
    "booking_source": 100,
    "seasonality": 50,
    "file_name": 255,
}

# Columns that must not be NULL in staging.
REQUIRED_COLUMNS: list[str] = [
    "airline", "source", "destination", "departure_date_time", "arrival_date_time",
    "duration_hrs", "stopovers", "class", "base_fare_bdt", "tax_surcharge_bdt",
    "total_fare_bdt", "seasonality", "days_before_departure",
]

# Seasons that count as peak season; matched exactly (case and spaces matter).
PEAK_SEASONS: tuple[str, ...] = ("Winter Holidays", "Eid")

# Text that a CSV reader treats as a missing value (the usual pandas NA tokens).
NA_TOKENS: tuple[str, ...] = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)


def _fields(cols: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


_FARE = [(name, dtype) for _, name, dtype in FARE_FIELDS]

STAGING_SCHEMA = _fields(
    [("id", T.LongType())] + _FARE + [
        ("ingestion_timestamp", T.TimestampType()),
        ("file_name", T.StringType()),
        ("source_row_number", T.LongType()),
        ("batch_id", T.StringType()),
    ]
)

# Staged rows as stored after validation: staging columns plus the verdict.
VALIDATED_SCHEMA = _fields(
    [(f.name, f.dataType) for f in STAGING_SCHEMA.fields]
    + [("is_valid", T.BooleanType()), ("validation_message", T.StringType())]
)

QUARANTINE_SCHEMA = _fields(
    [(f.name, f.dataType) for f in VALIDATED_SCHEMA.fields if f.name != "batch_id"]
    + [
        ("quarantine_timestamp", T.TimestampType()),
        ("quarantine_reason_summary", T.StringType()),
        ("quarantine_notes", T.StringType()),
        ("batch_id", T.StringType()),
    ]
)

FACT_SCHEMA = _fields([
    ("flight_price_id", T.LongType()),
    ("airline", T.StringType()),
    ("source_iata", T.StringType()),
    ("destination_iata", T.StringType()),
    ("departure_date", T.DateType()),
    ("departure_month", T.IntegerType()),
    ("departure_year", T.IntegerType()),
    ("class", T.StringType()),
    ("seasonality", T.StringType()),
    ("is_peak_season", T.BooleanType()),
    ("days_before_departure", T.IntegerType()),
    ("base_fare_bdt", DEC_FARE),
    ("tax_surcharge_bdt", DEC_FARE),
    ("total_fare_bdt", DEC_FARE),
    ("ingestion_timestamp", T.TimestampType()),
    ("batch_id", T.StringType()),
])
FACT_COLUMNS: list[str] = FACT_SCHEMA.fieldNames()

KPI_AIRLINE_SCHEMA = _fields([
    ("airline", T.StringType()),
    ("avg_total_fare_bdt", DEC_FARE),
    ("record_count", T.LongType()),
    ("last_updated", T.TimestampType()),
])
KPI_SEASON_SCHEMA = _fields([
    ("seasonality", T.StringType()),
    ("is_peak_season", T.BooleanType()),
    ("avg_total_fare_bdt", DEC_FARE),
    ("record_count", T.LongType()),
    ("last_updated", T.TimestampType()),
])
KPI_BOOKING_SCHEMA = _fields([
    ("airline", T.StringType()),
    ("booking_count", T.LongType()),
    ("last_updated", T.TimestampType()),
])
KPI_ROUTE_SCHEMA = _fields([
    ("source_iata", T.StringType()),
    ("destination_iata", T.StringType()),
    ("route_name", T.StringType()),
    ("booking_count", T.LongType()),
    ("avg_total_fare_bdt", DEC_FARE),
    ("last_updated", T.TimestampType()),
])

LOAD_RUNS_SCHEMA = _fields([
    ("batch_id", T.StringType()),
    ("run_type", T.StringType()),
    ("file_name", T.StringType()),
    ("started_at", T.TimestampType()),
    ("finished_at", T.TimestampType()),
    ("state", T.StringType()),
    ("try_number", T.IntegerType()),
])

SUMMARY_SCHEMA = _fields([
    ("batch_id", T.StringType()),
    ("total_rows", T.LongType()),
    ("valid_rows", T.LongType()),
    ("invalid_count", T.LongType()),
    ("invalid_pct", T.DoubleType()),
    ("quarantined", T.BooleanType()),
    ("gate_passed", T.BooleanType()),
])
ID_RANGE_SCHEMA = _fields([
    ("batch_id", T.StringType()),
    ("file_path", T.StringType()),
    ("id_start", T.LongType()),
    ("records", T.LongType()),
])
FARE_TOTALS_SCHEMA = _fields([
    ("batch_id", T.StringType()),
    ("airline", T.StringType()),
    ("seasonality", T.StringType()),
    ("is_peak_season", T.BooleanType()),
    ("source_iata", T.StringType()),
    ("destination_iata", T.StringType()),
    ("fare_sum", T.DecimalType(22, 2)),
    ("record_count", T.LongType()),
])

# Judgements of quarantined records after their correction.
REVIEW_SCHEMA = _fields([
    ("batch_id", T.StringType()),
    ("id", T.LongType()),
    ("released", T.BooleanType()),
    ("validation_message", T.StringType()),
    ("reviewed_at", T.TimestampType()),
    ("review", T.LongType()),
])
# Rejected rows as other deployments hand them over: one for each run that rejected a record.
QUARANTINE_RUNS_SCHEMA = _fields(
    [(f.name, f.dataType) for f in STAGING_SCHEMA.fields] + [("quarantine_timestamp", T.TimestampType())]
)
ARRIVALS_SCHEMA = _fields([
    ("arrival_id", T.LongType()),
    ("file_name", T.StringType()),
    ("arrived_at", T.TimestampType()),
])

CSV_LINES_SCHEMA = _fields([
    ("file_name", T.StringType()),
    ("line_number", T.LongType()),
    ("line", T.StringType()),
])

# Declared schemas of the tables a fare deployment exchanges with others.
DECLARED: dict[str, T.StructType] = {
    "fare_csv_lines": CSV_LINES_SCHEMA,
    "fare_staging": STAGING_SCHEMA,
    "fact_fares": FACT_SCHEMA,
    "load_runs": LOAD_RUNS_SCHEMA,
    "kpi_airline_state": KPI_AIRLINE_SCHEMA,
    "kpi_route_state": KPI_ROUTE_SCHEMA,
    "fare_quarantine": QUARANTINE_RUNS_SCHEMA,
    "upload_arrivals": ARRIVALS_SCHEMA,
}
