"""Explicit schemas of every input table, so no scan infers types from data."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

YEAR = DecimalType(4, 0)


def _text(*names: str) -> list[StructField]:
    return [StructField(n, StringType()) for n in names]


def hourly_slot_names() -> list[str]:
    """The 24 hourly slot columns of a counts file, midnight first.

    A slot is named ``_<from>_00_<to>_00<am|pm>`` on a 12-hour clock, where the suffix
    belongs to the slot's end: ``_11_00_12_00pm`` ends at noon and ``_11_00_12_00am``
    ends at midnight.
    """
    names = []
    for hour in range(24):
        end = (hour + 1) % 24
        start_label = 12 if hour % 12 == 0 else hour % 12
        end_label = 12 if end % 12 == 0 else end % 12
        suffix = "am" if end < 12 else "pm"
        names.append(f"_{start_label}_00_{end_label}_00{suffix}")
    return names


COUNT_ID_COLUMNS = ["id", "segment_id", "road", "fromroad", "toroad", "direction", "date"]

COUNTS_WIDE = StructType(_text(*COUNT_ID_COLUMNS, *hourly_slot_names()))

GEOCODE_RESPONSES = StructType(
    [
        StructField("request_id", LongType()),
        *_text("road", "crossroad", "response"),
        StructField("fetched_at", TimestampNTZType()),
    ]
)

# Body of one stored geocoder answer.
GEOCODE_BODY = StructType(
    [
        StructField(
            "results",
            ArrayType(
                StructType(
                    [
                        StructField("formatted_address", StringType()),
                        StructField(
                            "geometry",
                            StructType(
                                [
                                    StructField(
                                        "location",
                                        StructType(
                                            [
                                                StructField("lat", DoubleType()),
                                                StructField("lng", DoubleType()),
                                            ]
                                        ),
                                    ),
                                    StructField("location_type", StringType()),
                                ]
                            ),
                        ),
                    ]
                )
            ),
        ),
        StructField("status", StringType()),
    ]
)

ROUTE_REQUESTS = StructType(
    [
        StructField("request_id", LongType()),
        *_text("from_street", "from_cross", "to_street", "to_cross"),
        StructField("depart_hour", IntegerType()),
        StructField("requested_at", TimestampNTZType()),
    ]
)

POINT = StructType(
    [StructField("type", StringType()), StructField("coordinates", ArrayType(DoubleType()))]
)

PINGS = StructType(
    [
        StructField("ping_id", LongType()),
        StructField("user_id", LongType()),
        StructField("time", TimestampNTZType()),
        StructField("received", TimestampNTZType()),
        StructField("loc", POINT),
        *_text("text", "source"),
    ]
)

VERTEX = StructType([StructField("lon", DoubleType()), StructField("lat", DoubleType())])

ZONES = StructType(
    [
        StructField("zone_id", LongType()),
        StructField("name", StringType()),
        StructField("ring", ArrayType(VERTEX)),
    ]
)

HOUSES = StructType(_text("house", "founder", "animal"))

STUDENTS_RAW = StructType(_text("last", "first", "house", "start", "finish"))

TEACHERS = StructType(
    [*_text("last", "first"), StructField("start", YEAR), StructField("finish", YEAR)]
)

CATALOG_FLAT = StructType(
    [
        *_text("artist_name", "artist_type", "member_name"),
        StructField("member_begin_year", YEAR),
        StructField("member_end_year", YEAR),
        StructField("album_title", StringType()),
        StructField("album_year", YEAR),
        *_text("genre", "label", "headquarters", "track_name", "track_number"),
    ]
)

ALBUM_CHANGES = StructType(
    [
        StructField("change_id", LongType()),
        StructField("op", StringType()),
        StructField("album_id", LongType()),
        *_text("title", "artist_name", "year", "genres"),
        StructField("submitted_at", TimestampNTZType()),
    ]
)

TABLES: dict[str, StructType] = {
    "counts_wide": COUNTS_WIDE,
    "geocode_responses": GEOCODE_RESPONSES,
    "route_requests": ROUTE_REQUESTS,
    "pings": PINGS,
    "zones": ZONES,
    "houses": HOUSES,
    "students_raw": STUDENTS_RAW,
    "teachers": TEACHERS,
    "catalog_flat": CATALOG_FLAT,
    "album_changes": ALBUM_CHANGES,
}
