"""Declared specs of the eight airline source tables.

Each spec gives the columns and types the source declares, the columns it
declares NOT NULL, the columns holding JSON text, and the intended key (which
no layer enforces; :mod:`tarmac.operators.checks` reports violations).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import StructType


@dataclass(frozen=True)
class TableSpec:
    name: str
    ddl: str
    required: tuple[str, ...]
    key: tuple[str, ...] = ()
    json_columns: tuple[str, ...] = ()
    grows: bool = True  # False for reference tables of fixed size
    notes: str = field(default="", compare=False)

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


AIRPORTS = TableSpec(
    "airports",
    "airport_code string, airport_name string, city string, coordinates string, timezone string",
    required=("airport_code", "airport_name", "timezone"),
    key=("airport_code",),
    grows=False,
)
AIRCRAFTS = TableSpec(
    "aircrafts",
    "aircraft_code string, model string, range int",
    required=("aircraft_code", "model", "range"),
    key=("aircraft_code",),
    grows=False,
)
SEATS = TableSpec(
    "seats",
    "aircraft_code string, seat_no string, fare_conditions string",
    required=("aircraft_code", "seat_no", "fare_conditions"),
    key=("aircraft_code", "seat_no"),
    grows=False,
)
FLIGHTS = TableSpec(
    "flights",
    "flight_id bigint, flight_no string, scheduled_departure timestamp, "
    "scheduled_arrival timestamp, actual_departure timestamp, actual_arrival timestamp, "
    "status string, aircraft_code string, departure_airport string, arrival_airport string",
    required=(
        "flight_id",
        "flight_no",
        "scheduled_departure",
        "scheduled_arrival",
        "status",
        "aircraft_code",
        "departure_airport",
        "arrival_airport",
    ),
    key=("flight_id",),
)
BOOKINGS = TableSpec(
    "bookings",
    "book_ref string, book_date timestamp, total_amount decimal(12,2)",
    required=("book_ref", "book_date", "total_amount"),
    key=("book_ref",),
)
TICKETS = TableSpec(
    "tickets",
    "ticket_no string, book_ref string, passenger_id string, passenger_name string, "
    "contact_data string",
    required=("ticket_no", "book_ref", "passenger_name"),
    key=("ticket_no",),
    json_columns=("contact_data",),
)
TICKET_FLIGHTS = TableSpec(
    "ticket_flights",
    "ticket_no string, flight_id bigint, fare_conditions string, amount decimal(12,2)",
    required=("ticket_no", "flight_id", "fare_conditions", "amount"),
    key=("ticket_no", "flight_id"),
)
BOARDING_PASSES = TableSpec(
    "boarding_passes",
    "ticket_no string, flight_id bigint, boarding_no int, seat_no string",
    required=("ticket_no", "flight_id", "boarding_no", "seat_no"),
    key=("ticket_no", "flight_id"),
)

# The eight source tables, in the order the daily load copies them.
SOURCE_TABLES: dict[str, TableSpec] = {
    t.name: t
    for t in (
        BOOKINGS,
        TICKETS,
        TICKET_FLIGHTS,
        BOARDING_PASSES,
        AIRPORTS,
        FLIGHTS,
        AIRCRAFTS,
        SEATS,
    )
}
