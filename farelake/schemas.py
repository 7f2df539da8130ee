"""Explicit schemas for all inputs; schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
INT = IntegerType()
STRING = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
BOOLEAN = BooleanType()


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


AIRPORT = schema(id=LONG, code=STRING)
AIRLINE = schema(id=LONG, name=STRING)
CABIN = schema(id=LONG, name=STRING)
CURRENCY = schema(id=LONG, code=STRING)

ZONES = schema(id=LONG, zone_category_id=LONG)
ZONE_AIRPORT = schema(
    zone_id=LONG,
    airline_id=LONG,
    depart_airport_set=STRING,
    arrive_airport_set=STRING,
    min_stops=INT,
    max_stops=INT,
)
ZONE_CABIN = schema(zone_id=LONG, cabin_id=LONG, is_valid=INT)

# The 46 columns of a stored fare. arrv_datetime is the return date, not a landing time.
FARES = schema(
    id=LONG,
    airline_id=LONG,
    dept_arpt_id=LONG,
    arrv_arpt_id=LONG,
    sample_datetime=DATE,
    search_by_cabin_class=STRING,
    dept_datetime=DATE,
    arrv_datetime=DATE,
    fare_class=STRING,
    fare=LONG,
    aircraft=STRING,
    flight_number1=INT,
    flight_number2=INT,
    flight_number3=INT,
    flight_number4=INT,
    operating_airline1=STRING,
    operating_airline2=STRING,
    operating_airline3=STRING,
    operating_airline4=STRING,
    connecting_arpt1=LONG,
    connecting_arpt2=LONG,
    connecting_arpt3=LONG,
    stops1=INT,
    stops2=INT,
    stops3=INT,
    stops4=INT,
    availability_comment=STRING,
    economy_seat_available=INT,
    economy_fare=LONG,
    executive_seat_available=INT,
    executive_fare=LONG,
    intl_economy_lowest_avail=INT,
    intl_economy_flexible_avail=INT,
    intl_executive_lowest_avail=INT,
    intl_executive_flexible_avail=INT,
    economy_fare1=LONG,
    economy_fare2=LONG,
    economy_fare3=LONG,
    economy_fare4=LONG,
    economy_fare5=LONG,
    executive_fare1=LONG,
    executive_fare2=LONG,
    airline_name=STRING,
    currency_id=LONG,
    zone_id=LONG,
    cabin_id=LONG,
)

# Exports written before currency_id, zone_id and cabin_id were added.
LEGACY_FARES = StructType(FARES.fields[:-3])

# Columns the loader reports for each inserted fare.
INSERTED_FARES = schema(
    id=LONG,
    search_id=LONG,
    step=INT,
    airline_id=LONG,
    dept_arpt_id=LONG,
    arrv_arpt_id=LONG,
    cabin_id=LONG,
    zone_id=LONG,
    currency_id=LONG,
    sample_datetime=DATE,
    dept_datetime=DATE,
    arrv_datetime=DATE,
    fare=LONG,
)

ROUTE_PAGES = schema(
    page_id=LONG,
    origin=STRING,
    destination=STRING,
    opened_at=TIMESTAMP,
    airline_options=ArrayType(STRING),
    url=STRING,
)
SEARCHES = schema(
    search_id=LONG,
    run_id=LONG,
    run_started_at=TIMESTAMP,
    airline_id=LONG,
    url=STRING,
    depart=STRING,
    arrive=STRING,
    cabin=STRING,
    outbound_date=DATE,
    return_date=DATE,
)
READINGS = schema(
    search_id=LONG,
    step=INT,
    captured_at=TIMESTAMP,
    received_at=TIMESTAMP,
    nav_ok=BOOLEAN,
    depart_text=STRING,
    return_text=STRING,
    initial_label=STRING,
    updated_label=STRING,
)
SAVED_FILES = schema(
    file_id=LONG,
    kind=STRING,
    file_name=STRING,
    saved_at=TIMESTAMP,
    search_id=LONG,
    step=INT,
    body=STRING,
)

# CSV work lists exchanged between the planner and the collector.
ROUTE_LIST = schema(origin=STRING, destination=STRING)
SEARCH_LIST = schema(url=STRING, depart=STRING, arrive=STRING, cabin=STRING)

TABLE_SCHEMAS = {
    "airport": AIRPORT,
    "airline": AIRLINE,
    "cabin": CABIN,
    "currency": CURRENCY,
    "zones": ZONES,
    "zone_airport": ZONE_AIRPORT,
    "zone_cabin": ZONE_CABIN,
    "flight_availability": FARES,
    "route_pages": ROUTE_PAGES,
    "searches": SEARCHES,
    "readings": READINGS,
    "saved_files": SAVED_FILES,
}
