"""Column names and types of every layer.

Raw records carry 16 fields.  The silver layer renames them and adds three
lineage columns; the gold layer adds six derived columns.  Every column is
nullable, the key included.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 16 record fields of a listing page, in the order the listing returns them.
RECORD_FIELDS = [
    "id",
    "name",
    "brewery_type",
    "address_1",
    "address_2",
    "address_3",
    "city",
    "state_province",
    "postal_code",
    "country",
    "longitude",
    "latitude",
    "phone",
    "website_url",
    "state",
    "street",
]

COORDINATE_FIELDS = ["longitude", "latitude"]

# Raw field name -> standard (silver and gold) column name, in record order.
STANDARD_NAMES = {
    "id": "id_brewery",
    "name": "name_brewery",
    "brewery_type": "type_brewery",
    "address_1": "address_line_1",
    "address_2": "address_line_2",
    "address_3": "address_line_3",
    "city": "name_city",
    "state_province": "name_state_province",
    "postal_code": "value_postal_code",
    "country": "name_country",
    "longitude": "longitude",
    "latitude": "latitude",
    "phone": "phone",
    "website_url": "url_website",
    "state": "name_state",
    "street": "name_street",
}

# The record fields other than the id: what a change of a brewery is made of.
VALUE_FIELDS = [f for f in RECORD_FIELDS if f != "id"]

STANDARD_FIELDS = [STANDARD_NAMES[f] for f in RECORD_FIELDS]
LINEAGE_FIELDS = ["processing_date", "processing_timestamp", "source_date"]
SILVER_FIELDS = STANDARD_FIELDS + LINEAGE_FIELDS
DERIVED_FIELDS = [
    "full_address",
    "year",
    "month",
    "day",
    "has_coordinates",
    "has_contact_info",
]
GOLD_FIELDS = SILVER_FIELDS + DERIVED_FIELDS


def _type(field: str) -> T.DataType:
    return T.DoubleType() if field in COORDINATE_FIELDS else T.StringType()


RECORD_SCHEMA = T.StructType([T.StructField(f, _type(f), True) for f in RECORD_FIELDS])

# Pages are parsed with coordinates as text first, so that a quoted decimal such
# as "12.5" is read as the number it spells instead of turning into NULL.
RECORD_TEXT_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType(), True) for f in RECORD_FIELDS]
)

SILVER_SCHEMA = T.StructType(
    [T.StructField(STANDARD_NAMES[f], _type(f), True) for f in RECORD_FIELDS]
    + [
        T.StructField("processing_date", T.DateType(), True),
        T.StructField("processing_timestamp", T.TimestampType(), True),
        T.StructField("source_date", T.DateType(), True),
    ]
)

GOLD_SCHEMA = T.StructType(
    list(SILVER_SCHEMA.fields)
    + [
        T.StructField("full_address", T.StringType(), True),
        T.StructField("year", T.IntegerType(), True),
        T.StructField("month", T.IntegerType(), True),
        T.StructField("day", T.IntegerType(), True),
        T.StructField("has_coordinates", T.BooleanType(), True),
        T.StructField("has_contact_info", T.BooleanType(), True),
    ]
)

SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("source_date", T.DateType(), True),
        T.StructField("page_number", T.LongType(), True),
        T.StructField("landed_at", T.TimestampType(), True),
    ]
    + list(RECORD_SCHEMA.fields)
)

LANDED_PAGE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), True),
        T.StructField("modified_at", T.TimestampType(), True),
        T.StructField("length", T.LongType(), True),
        T.StructField("content", T.StringType(), True),
    ]
)

RUN_SCHEMA = T.StructType(
    [
        T.StructField("run_date", T.DateType(), True),
        T.StructField("total_records", T.LongType(), True),
        T.StructField("total_pages", T.LongType(), True),
        T.StructField("created_at", T.TimestampType(), True),
    ]
)

PAGE_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType(), True),
        T.StructField("run_date", T.DateType(), True),
        T.StructField("page_number", T.LongType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("event_time", T.TimestampType(), True),
    ]
)

PAGE_SIZE = 200
