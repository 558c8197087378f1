"""Schemas of the marketplace source tables and the order fact table."""

from collections.abc import Mapping

Schema = Mapping[str, str]

# Timestamps arrive as strings and may be malformed; `functions.times.parse_timestamp` determines which are valid.
_ORDER_SCHEMA = {
    "order_id": "string",
    "customer_id": "string",
    "order_status": "string",
    "order_purchase_timestamp": "string",
    "order_approved_at": "string",
    "order_delivered_carrier_date": "string",
    "order_delivered_customer_date": "string",
    "order_estimated_delivery_date": "string",
}

SOURCE_SCHEMAS: dict[str, Schema] = {
    "market_orders": _ORDER_SCHEMA,
    "order_items": {
        "order_id": "string",
        "order_item_id": "int",
        "product_id": "string",
        "seller_id": "string",
        "shipping_limit_date": "string",
        "price": "double",
        "freight_value": "double",
    },
    "order_payments": {
        "order_id": "string",
        "payment_sequential": "int",
        "payment_type": "string",
        "payment_installments": "int",
        "payment_value": "double",
    },
    "order_reviews": {
        "review_id": "string",
        "order_id": "string",
        "review_score": "int",
        "review_comment_title": "string",
        "review_comment_message": "string",
        "review_creation_date": "string",
    },
    "market_customers": {
        "customer_id": "string",
        "customer_unique_id": "string",
        "customer_zip_code_prefix": "string",
        "customer_city": "string",
        "customer_state": "string",
    },
    "sellers": {
        "seller_id": "string",
        "seller_zip_code_prefix": "string",
        "seller_city": "string",
        "seller_state": "string",
    },
    "products": {
        "product_id": "string",
        "product_category_name": "string",
        "product_weight_g": "double",
        "product_length_cm": "double",
        "product_height_cm": "double",
        "product_width_cm": "double",
    },
    "category_translation": {
        "product_category_name": "string",
        "product_category_name_english": "string",
    },
    "geolocation": {
        "geolocation_zip_code_prefix": "string",
        "geolocation_lat": "double",
        "geolocation_lng": "double",
        "geolocation_city": "string",
        "geolocation_state": "string",
    },
}

# The nine source tables, plus the order change feed read by the incremental jobs.
TABLE_SCHEMAS: dict[str, Schema] = {
    **SOURCE_SCHEMAS,
    "order_updates": {
        "update_id": "bigint",
        "updated_at": "timestamp_ntz",
        **_ORDER_SCHEMA,
    },
}

# String columns that contain timestamps.
TIME_COLUMNS = frozenset(
    (
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
        "shipping_limit_date",
        "review_creation_date",
    )
)

# The expected primary key of each source table.
SOURCE_KEYS = {
    "market_orders": ("order_id",),
    "order_items": ("order_id", "order_item_id"),
    "order_payments": ("order_id", "payment_sequential"),
    "order_reviews": ("review_id",),
    "market_customers": ("customer_id",),
    "sellers": ("seller_id",),
    "products": ("product_id",),
    "category_translation": ("product_category_name",),
    "geolocation": ("geolocation_zip_code_prefix",),
}

CATEGORY_COLUMN = "product_category_name_english"

FACT_SCHEMA: Schema = {
    "order_id": "string",
    "order_status": "string",
    "Purchase_Year": "int",
    "Purchase_Month_Num": "int",
    "Purchase_Month_Name": "string",
    "Purchase_Quarter": "int",
    "Purchase_Week": "int",
    "Days_To_Ship": "bigint",
    "Days_In_Transit": "bigint",
    "Total_Delivery_Days": "bigint",
    "Is_Late": "int",
    "Days_Early_Or_Late": "bigint",
    "Delivery_Speed_Bucket": "string",
    "Total_Revenue": "double",
    "Total_Items": "bigint",
    "Total_Freight": "double",
    "Avg_Item_Price": "double",
    "Freight_Ratio": "double",
    "product_category_name_english": "string",
    "product_weight_g": "double",
    "product_volume_cm3": "double",
    "customer_state": "string",
    "customer_city": "string",
    "seller_state": "string",
    "seller_city": "string",
    "seller_id": "string",
    "review_score": "int",
    "Satisfaction_Label": "string",
    "payment_type": "string",
    "payment_installments": "int",
    "payment_value": "double",
}

FACT_COLUMNS = tuple(FACT_SCHEMA)


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
