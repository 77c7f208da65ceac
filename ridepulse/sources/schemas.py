"""Explicit schemas of every table and feed the jobs read.

Declaring schemas up front lets Spark prune nested columns at the Parquet scan
and keeps the jobs independent of what a particular file happens to contain.
"""

from __future__ import annotations

import json

from pyspark.sql import types as T

# The ten event types of the published ride event schema, in wire (enum index) order.
RIDE_EVENT_SYMBOLS = [
    "RIDE_REQUESTED", "DRIVER_ASSIGNED", "RIDE_STARTED", "RIDE_COMPLETED",
    "RIDE_CANCELED_BY_USER", "RIDE_CANCELED_BY_DRIVER", "DRIVER_ARRIVED",
    "PAYMENT_COMPLETED", "USER_RATED_DRIVER", "DRIVER_RATED_USER",
]

LOCATION = T.StructType([
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("address", T.StringType()),
    T.StructField("city", T.StringType()),
])

RIDE_DETAILS = T.StructType([
    T.StructField("distance_km", T.FloatType()),
    T.StructField("estimated_duration_minutes", T.IntegerType()),
    T.StructField("actual_duration_minutes", T.IntegerType()),
    T.StructField("vehicle_type", T.StringType()),
    T.StructField("base_fare", T.FloatType()),
    T.StructField("surge_multiplier", T.FloatType()),
    T.StructField("total_fare", T.FloatType()),
])

PAYMENT_INFO = T.StructType([
    T.StructField("payment_method", T.StringType()),
    T.StructField("payment_status", T.StringType()),
    T.StructField("payment_id", T.StringType()),
])

RATINGS = T.StructType([
    T.StructField("user_to_driver_rating", T.FloatType()),
    T.StructField("driver_to_user_rating", T.FloatType()),
    T.StructField("user_comment", T.StringType()),
    T.StructField("driver_comment", T.StringType()),
])

CANCELLATION_INFO = T.StructType([
    T.StructField("canceled_by", T.StringType()),
    T.StructField("cancellation_reason", T.StringType()),
    T.StructField("cancellation_fee", T.FloatType()),
])

TRAFFIC_CONDITIONS = T.StructType([
    T.StructField("traffic_level", T.StringType()),
    T.StructField("estimated_delay_minutes", T.IntegerType()),
])

DRIVER_LOCATION = T.StructType([
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("heading", T.FloatType()),
    T.StructField("speed_kmh", T.FloatType()),
])

RIDE_EVENT = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("ride_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("driver_id", T.StringType()),
    T.StructField("pickup_location", LOCATION),
    T.StructField("dropoff_location", LOCATION),
    T.StructField("ride_details", RIDE_DETAILS),
    T.StructField("payment_info", PAYMENT_INFO),
    T.StructField("ratings", RATINGS),
    T.StructField("cancellation_info", CANCELLATION_INFO),
    T.StructField("traffic_conditions", TRAFFIC_CONDITIONS),
    T.StructField("driver_location", DRIVER_LOCATION),
    T.StructField("app_version", T.StringType()),
    T.StructField("platform", T.StringType()),
    T.StructField("session_id", T.StringType()),
])

# Columns of the flat ride table: nested leaves keep their names, except the three
# locations, whose leaves take a pickup_, dropoff_ or driver_ prefix.
LOCATION_PREFIXES = {"pickup_location": "pickup_", "dropoff_location": "dropoff_",
                     "driver_location": "driver_"}

TOPIC_RECORD = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

VENUE_LOCATION = T.StructType([
    T.StructField("latitude", T.FloatType()),
    T.StructField("longitude", T.FloatType()),
    T.StructField("address", T.StringType()),
    T.StructField("city", T.StringType()),
])

# One superset shape for every kind of special event: venue events (concert,
# sports), weather, system outages and fraud labels.  Fields that do not apply are null.
SPECIAL_EVENT = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("venue_zone", T.StringType()),
    T.StructField("venue_location", VENUE_LOCATION),
    T.StructField("event_start", T.StringType()),
    T.StructField("event_end", T.StringType()),
    T.StructField("arrivals_start", T.StringType()),
    T.StructField("arrivals_end", T.StringType()),
    T.StructField("departures_start", T.StringType()),
    T.StructField("departures_end", T.StringType()),
    T.StructField("arrival_rides", T.IntegerType()),
    T.StructField("departure_rides", T.IntegerType()),
    T.StructField("estimated_attendees", T.IntegerType()),
    T.StructField("weather_type", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("affected_zones", T.ArrayType(T.StringType())),
    T.StructField("traffic_factor", T.DoubleType()),
    T.StructField("demand_factor", T.DoubleType()),
    T.StructField("cancellation_increase", T.DoubleType()),
    T.StructField("duration_minutes", T.IntegerType()),
    T.StructField("failure_rate", T.DoubleType()),
    T.StructField("cancellation_rate", T.DoubleType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("end_date", T.StringType()),
    T.StructField("fraud_users", T.ArrayType(T.StringType())),
    T.StructField("fraud_drivers", T.ArrayType(T.StringType())),
    T.StructField("patterns", T.ArrayType(T.StringType())),
])

USERS_STATIC = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("phone_number", T.StringType()),
    T.StructField("signup_date", T.StringType()),
    T.StructField("city", T.StringType()),
])

USERS_DYNAMIC = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("rides_taken", T.IntegerType()),
    T.StructField("money_spent", T.FloatType()),
    T.StructField("avg_rating_given", T.FloatType()),
    T.StructField("cancellation_rate", T.FloatType()),
    T.StructField("last_ride_date", T.StringType()),
    T.StructField("last_updated", T.TimestampType()),
    T.StructField("platform", T.StringType()),
    T.StructField("archetype", T.StringType()),
    T.StructField("rides_per_month", T.DoubleType()),
])

DRIVERS_STATIC = T.StructType([
    T.StructField("driver_id", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("phone_number", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("license_number", T.StringType()),
    T.StructField("vehicle", T.StringType()),
    T.StructField("account_creation_date", T.StringType()),
    T.StructField("vehicle_type", T.StringType()),
    T.StructField("vehicle_powertrain", T.StringType()),
])

DRIVERS_DYNAMIC = T.StructType([
    T.StructField("driver_id", T.StringType()),
    T.StructField("rating", T.FloatType()),
    T.StructField("no_of_rides", T.IntegerType()),
    T.StructField("cancellation_rate", T.FloatType()),
    T.StructField("money_earned", T.FloatType()),
    T.StructField("time_driven", T.FloatType()),
    T.StructField("last_updated", T.TimestampType()),
])

ZONES = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("center", T.ArrayType(T.DoubleType())),
    T.StructField("radius", T.DoubleType()),
    T.StructField("popularity", T.DoubleType()),
    T.StructField("business_coefficient", T.DoubleType()),
    T.StructField("nightlife_coefficient", T.DoubleType()),
    T.StructField("residential_coefficient", T.DoubleType()),
    T.StructField("address_templates", T.ArrayType(T.StringType())),
])

#: Factors of the city's demand and traffic models by hour, weekday (0 = Monday) and month.
CALENDAR_FACTORS = T.StructType([
    T.StructField("model", T.StringType()), T.StructField("kind", T.StringType()), T.StructField("day_type", T.StringType()),
    T.StructField("number", T.LongType()), T.StructField("factor", T.DoubleType()),
])

TABLE_SCHEMAS = {
    "calendar_factors": CALENDAR_FACTORS,
    "ride_events": RIDE_EVENT,
    "ride_messages": TOPIC_RECORD,
    "special_messages": TOPIC_RECORD,
    "special_events": SPECIAL_EVENT,
    "users_static": USERS_STATIC,
    "users_dynamic": USERS_DYNAMIC,
    "drivers_static": DRIVERS_STATIC,
    "drivers_dynamic": DRIVERS_DYNAMIC,
    "zones": ZONES,
}


def _avro_location(name: str, scalars: list[tuple[str, str]]) -> dict:
    return {"type": "record", "name": name,
            "fields": [{"name": n, "type": t} for n, t in scalars]}


def ride_event_avro_schema() -> dict:
    """The published ride event schema as an Avro record.

    Nullable records put null first in their union; nullable scalars put it last.
    """
    def opt(t):
        return [t, "null"]

    location = {
        "type": "record", "name": "Location",
        "fields": [
            {"name": "latitude", "type": "double"},
            {"name": "longitude", "type": "double"},
            {"name": "address", "type": opt("string")},
            {"name": "city", "type": "string"},
        ],
    }
    records = [
        ("ride_details", "RideDetails", [
            ("distance_km", opt("float")), ("estimated_duration_minutes", opt("int")),
            ("actual_duration_minutes", opt("int")), ("vehicle_type", opt("string")),
            ("base_fare", opt("float")), ("surge_multiplier", opt("float")),
            ("total_fare", opt("float"))]),
        ("payment_info", "PaymentInfo", [
            ("payment_method", opt("string")), ("payment_status", opt("string")),
            ("payment_id", opt("string"))]),
        ("ratings", "Ratings", [
            ("user_to_driver_rating", opt("float")), ("driver_to_user_rating", opt("float")),
            ("user_comment", opt("string")), ("driver_comment", opt("string"))]),
        ("cancellation_info", "CancellationInfo", [
            ("canceled_by", opt("string")), ("cancellation_reason", opt("string")),
            ("cancellation_fee", opt("float"))]),
        ("traffic_conditions", "TrafficConditions", [
            ("traffic_level", opt("string")), ("estimated_delay_minutes", opt("int"))]),
        ("driver_location", "DriverLocation", [
            ("latitude", "double"), ("longitude", "double"),
            ("heading", opt("float")), ("speed_kmh", opt("float"))]),
    ]
    fields = [
        {"name": "event_id", "type": "string"},
        {"name": "ride_id", "type": "string"},
        {"name": "event_type", "type": {"type": "enum", "name": "EventType",
                                         "symbols": RIDE_EVENT_SYMBOLS}},
        {"name": "timestamp", "type": {"type": "long", "logicalType": "timestamp-millis"}},
        {"name": "user_id", "type": "string"},
        {"name": "driver_id", "type": opt("string")},
        {"name": "pickup_location", "type": ["null", location]},
        {"name": "dropoff_location", "type": ["null", "Location"]},
    ]
    for field, rec_name, scalars in records:
        fields.append({"name": field, "type": ["null", _avro_location(rec_name, scalars)]})
    fields += [
        {"name": "app_version", "type": "string"},
        {"name": "platform", "type": "string"},
        {"name": "session_id", "type": "string"},
    ]
    return {"type": "record", "name": "RideEvent", "namespace": "ridepulse.events",
            "fields": fields}


def ride_event_avro_schema_json() -> str:
    return json.dumps(ride_event_avro_schema())
