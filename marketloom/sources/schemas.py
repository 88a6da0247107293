"""Explicit schemas and keys for the marketplace exports. Schema inference is never used."""

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
TIME = TimestampNTZType()
AMOUNT = DecimalType(10, 2)
DEGREES = DecimalType(18, 15)


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Schemas of the nine exports. Column order and spelling match the source files, including typos.
RAW_SCHEMAS = {
    "raw_customers": schema_of(
        customer_id=TEXT,
        customer_unique_id=TEXT,
        customer_zip_code_prefix=TEXT,
        customer_city=TEXT,
        customer_state=TEXT,
    ),
    "raw_geolocation": schema_of(
        geolocation_zip_code_prefix=TEXT,
        geolocation_lat=DEGREES,
        geolocation_lng=DEGREES,
        geolocation_city=TEXT,
        geolocation_state=TEXT,
    ),
    "raw_sellers": schema_of(
        seller_id=TEXT,
        seller_zip_code_prefix=TEXT,
        seller_city=TEXT,
        seller_state=TEXT,
    ),
    "raw_products": schema_of(
        product_id=TEXT,
        product_category_name=TEXT,
        product_name_lenght=INT,
        product_description_lenght=INT,
        product_photos_qty=INT,
        product_weight_g=INT,
        product_length_cm=INT,
        product_height_cm=INT,
        product_width_cm=INT,
    ),
    "raw_orders": schema_of(
        order_id=TEXT,
        customer_id=TEXT,
        order_status=TEXT,
        order_purchase_timestamp=TIME,
        order_approved_at=TIME,
        order_delivered_carrier_date=TIME,
        order_delivered_customer_date=TIME,
        order_estimated_delivery_date=TIME,
    ),
    "raw_order_items": schema_of(
        order_id=TEXT,
        order_item_id=INT,
        product_id=TEXT,
        seller_id=TEXT,
        shipping_limit_date=TIME,
        price=AMOUNT,
        freight_value=AMOUNT,
    ),
    "raw_order_payments": schema_of(
        order_id=TEXT,
        payment_sequential=INT,
        payment_type=TEXT,
        payment_installments=INT,
        payment_value=AMOUNT,
    ),
    "raw_order_reviews": schema_of(
        review_id=TEXT,
        order_id=TEXT,
        review_score=INT,
        review_comment_title=TEXT,
        review_comment_message=TEXT,
        review_creation_date=TIME,
        review_answer_timestamp=TIME,
    ),
    "raw_category_translation": schema_of(
        product_category_name=TEXT,
        product_category_name_english=TEXT,
    ),
}

# Raw tables whose first column is a primary key, enforced at load time.
KEYED_RAW_TABLES = ("raw_customers", "raw_sellers", "raw_products", "raw_orders")

# Maximum character length of each string column in the source system. Review comments have no limit.
TEXT_WIDTHS = {
    "customer_id": 32,
    "customer_unique_id": 32,
    "customer_zip_code_prefix": 10,
    "customer_city": 100,
    "customer_state": 2,
    "geolocation_zip_code_prefix": 10,
    "geolocation_city": 100,
    "geolocation_state": 2,
    "seller_id": 32,
    "seller_zip_code_prefix": 10,
    "seller_city": 100,
    "seller_state": 2,
    "product_id": 32,
    "product_category_name": 100,
    "order_id": 32,
    "order_status": 50,
    "payment_type": 50,
    "review_id": 32,
    "product_category_name_english": 100,
}

ORDER_COLUMNS = tuple(RAW_SCHEMAS["raw_orders"].names)

# One CDC event per row: the change metadata, followed by the full order after the change.
ORDER_UPDATES_SCHEMA = StructType(
    schema_of(update_id=LONG, changed_at=TIME, received_at=TIME).fields
    + RAW_SCHEMAS["raw_orders"].fields
)

# One row per landed CSV file, with its full text in ``content``.
LANDING_SCHEMA = schema_of(file_id=LONG, table_name=TEXT, landed_at=TIME, content=TEXT)

INPUT_SCHEMAS = {
    **RAW_SCHEMAS,
    "order_updates": ORDER_UPDATES_SCHEMA,
    "landing_files": LANDING_SCHEMA,
}
