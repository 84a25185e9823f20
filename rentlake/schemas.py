"""Declared schemas of the rental tables and the sales feed.

Reading with a declared schema skips the footer inference pass on every open, and fails
loudly if a table's column types ever change.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ACTOR = StructType(
    [
        StructField("actor_id", LongType()),
        StructField("first_name", StringType()),
        StructField("last_name", StringType()),
        StructField("last_update", TimestampType()),
    ]
)

CATEGORY = StructType(
    [
        StructField("category_id", LongType()),
        StructField("name", StringType()),
        StructField("last_update", TimestampType()),
    ]
)

FILM = StructType(
    [
        StructField("film_id", LongType()),
        StructField("title", StringType()),
        StructField("description", StringType()),
        StructField("release_year", IntegerType()),
        StructField("rental_rate", DecimalType(4, 2)),
        StructField("length", IntegerType()),
        StructField("rating", StringType()),
        StructField("special_features", ArrayType(StringType())),
        StructField("last_update", TimestampType()),
    ]
)

FILM_ACTOR = StructType(
    [
        StructField("actor_id", LongType()),
        StructField("film_id", LongType()),
        StructField("last_update", TimestampType()),
    ]
)

FILM_CATEGORY = StructType(
    [
        StructField("film_id", LongType()),
        StructField("category_id", LongType()),
        StructField("last_update", TimestampType()),
    ]
)

INVENTORY = StructType(
    [
        StructField("inventory_id", LongType()),
        StructField("film_id", LongType()),
        StructField("store_id", LongType()),
        StructField("last_update", TimestampType()),
    ]
)

RENTAL = StructType(
    [
        StructField("rental_id", LongType()),
        StructField("rental_date", TimestampType()),
        StructField("inventory_id", LongType()),
        StructField("customer_id", LongType()),
        StructField("return_date", TimestampType()),
        StructField("staff_id", LongType()),
        StructField("last_update", TimestampType()),
    ]
)

LOAD_REQUESTS = StructType(
    [
        StructField("request_id", LongType()),
        StructField("feed", StringType()),
        StructField("date", StringType()),
        StructField("raw_dir", StringType()),
        StructField("requested_at", TimestampType()),
    ]
)

PAYMENT = StructType(
    [
        StructField("payment_id", LongType()),
        StructField("customer_id", LongType()),
        StructField("staff_id", LongType()),
        StructField("rental_id", LongType()),
        StructField("amount", DecimalType(12, 2)),
        StructField("payment_date", TimestampType()),
        StructField("last_update", TimestampType()),
    ]
)

STAFF = StructType(
    [
        StructField("staff_id", LongType()),
        StructField("first_name", StringType()),
        StructField("last_name", StringType()),
        StructField("address_id", LongType()),
        StructField("email", StringType()),
        StructField("store_id", LongType()),
        StructField("active", BooleanType()),
        StructField("username", StringType()),
        StructField("password", StringType()),
        StructField("last_update", TimestampType()),
        StructField("picture", StringType()),
    ]
)

# One HTTP response of the paged sales API.
API_PAGES = StructType(
    [
        StructField("run_id", LongType()),
        StructField("feed", StringType()),
        StructField("request_date", StringType()),
        StructField("page", IntegerType()),
        StructField("attempt", IntegerType()),
        StructField("http_status", IntegerType()),
        StructField("body", StringType()),
        StructField("fetched_at", TimestampType()),
    ]
)

# One sales record as stored: the purchase schema.
PURCHASE = StructType(
    [
        StructField("client", StringType(), False),
        StructField("purchase_date", StringType(), False),
        StructField("product", StringType(), False),
        StructField("price", IntegerType(), False),
    ]
)


# Tables opened by name (see ``rentlake.sources.Tables``).
TABLES = {
    "category": CATEGORY,
    "film": FILM,
    "actor": ACTOR,
    "film_actor": FILM_ACTOR,
    "film_category": FILM_CATEGORY,
    "inventory": INVENTORY,
    "rental": RENTAL,
    "payment": PAYMENT,
    "load_requests": LOAD_REQUESTS,
    "api_pages": API_PAGES,
}
