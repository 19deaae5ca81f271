"""Fixed schemas of the capture archive, the stored tables and the intermediates.

Every read applies one of these; nothing is inferred from the files.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

FETCHES = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("requested_id", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("archived_at", T.TimestampType()),
        T.StructField("html", T.StringType()),
    ]
)

INMATE = T.StructType(
    [
        T.StructField("inmate_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("date_of_birth", T.DateType()),
        T.StructField("race", T.StringType()),
        T.StructField("sex", T.StringType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("weight", T.IntegerType()),
        T.StructField("booked_date", T.DateType()),
        T.StructField("_created_at", T.TimestampType()),
    ]
)

POLL = T.StructType(
    [
        T.StructField("poll_id", T.LongType()),
        T.StructField("inmate_id", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("checked", T.TimestampType()),
    ]
)

INMATE_BOND = T.StructType(
    [
        T.StructField("poll_id", T.LongType()),
        T.StructField("inmate_id", T.StringType()),
        T.StructField("amount", MONEY),
        T.StructField("status", T.StringType()),
    ]
)

INMATE_CHARGES = T.StructType(
    [
        T.StructField("poll_id", T.LongType()),
        T.StructField("inmate_id", T.StringType()),
        T.StructField("statute", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)

COURT_DATE = T.StructType(
    [
        T.StructField("poll_id", T.LongType()),
        T.StructField("inmate_id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("location", T.StringType()),
    ]
)

JAIL_LOCATION = T.StructType(
    [
        T.StructField("poll_id", T.LongType()),
        T.StructField("inmate_id", T.StringType()),
        T.StructField("location", T.StringType()),
    ]
)

VISITATION = T.StructType(
    [
        T.StructField("poll_id", T.LongType()),
        T.StructField("inmate_id", T.StringType()),
        T.StructField("visitation", T.StringType()),
    ]
)

REJECTS = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("requested_id", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

# The fourteen raw page fields, in page order, with the names used throughout.
RAW_FIELDS = (
    "id",
    "name",
    "dob",
    "race",
    "sex",
    "height",
    "weight",
    "booked_date",
    "housing_location",
    "visiting_information",
    "bail_amount",
    "charges",
    "next_court_date",
    "courthouse_location",
)


OBSERVATIONS = T.StructType(
    [
        T.StructField("poll_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("checked", T.TimestampType()),
        T.StructField("inmate_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("date_of_birth", T.DateType()),
        T.StructField("race", T.StringType()),
        T.StructField("sex", T.StringType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("weight", T.IntegerType()),
        T.StructField("booked_date", T.DateType()),
        T.StructField("housing_location", T.StringType()),
        T.StructField("visiting_information", T.StringType()),
        T.StructField("bail_amount", MONEY),
        T.StructField("bail_status", T.StringType()),
        T.StructField("charges", T.ArrayType(T.StringType())),
        T.StructField("next_court_date", T.DateType()),
        T.StructField("courthouse_location", T.StringType()),
    ]
)

# Typed captures: one per fetch_id, capture columns plus the typed page and the
# reason it could not become an observation (NULL when it did, or not a page).
TYPED_CAPTURES = T.StructType(
    [f for f in FETCHES.fields if f.name != "html"]
    + [f for f in OBSERVATIONS.fields if f.name not in ("poll_id", "source", "checked")]
    + [T.StructField("reason", T.StringType())]
)

# The seven stored tables, in the order they are provisioned.
STORED = {
    "inmate": INMATE,
    "poll": POLL,
    "inmate_bond": INMATE_BOND,
    "inmate_charges": INMATE_CHARGES,
    "court_date": COURT_DATE,
    "jail_location": JAIL_LOCATION,
    "visitation": VISITATION,
}

# The five change-only history tables.
HISTORIES = ("inmate_charges", "inmate_bond", "court_date", "jail_location", "visitation")

# Tables a capture load writes, in report order.
LOAD_TABLES = (
    "inmate",
    "poll",
    "inmate_bond",
    "inmate_charges",
    "court_date",
    "jail_location",
    "visitation",
    "rejects",
)

TABLE_SCHEMAS = {**STORED, "rejects": REJECTS, "fetches": FETCHES}
