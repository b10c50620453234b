"""Declared schemas of the raw marketplace exports and the benchmark inputs.

Postal prefixes are strings: reading them as numbers would lose leading zeros.
Review dates arrive as text in several layouts and are parsed by the cleaner.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, D, I, L, T = StringType(), DoubleType(), IntegerType(), LongType(), TimestampNTZType()

RAW_SCHEMAS: dict[str, StructType] = {
    "purchases": _schema(
        ("order_id", S), ("customer_id", S), ("order_status", S), ("order_purchase_timestamp", T),
        ("order_approved_at", T), ("order_delivered_carrier_date", T), ("order_delivered_customer_date", T),
        ("order_estimated_delivery_date", T),
    ),
    "order_lines": _schema(
        ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", T), ("price", D), ("freight_value", D),
    ),
    "shoppers": _schema(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", S),
        ("customer_city", S), ("customer_state", S),
    ),
    "merchants": _schema(("seller_id", S), ("seller_zip_code_prefix", S), ("seller_city", S), ("seller_state", S)),
    "products": _schema(
        ("product_id", S), ("product_category_name", S), ("product_name_lenght", D),
        ("product_description_lenght", D), ("product_photos_qty", D), ("product_weight_g", D),
        ("product_length_cm", D), ("product_height_cm", D), ("product_width_cm", D),
    ),
    "category_names": _schema(("product_category_name", S), ("product_category_name_english", S)),
    "geo_points": _schema(
        ("geolocation_zip_code_prefix", S), ("geolocation_lat", D), ("geolocation_lng", D),
        ("geolocation_city", S), ("geolocation_state", S),
    ),
    "payments": _schema(
        ("order_id", S), ("payment_sequential", I), ("payment_type", S), ("payment_installments", I),
        ("payment_value", D),
    ),
    "reviews": _schema(
        ("review_id", S), ("order_id", S), ("review_score", I), ("review_comment_title", S),
        ("review_comment_message", S), ("review_creation_date", S), ("review_answer_timestamp", S),
    ),
    "series_packs": _schema(
        ("series_id", L), ("dataset", S), ("item_id", S), ("start", T), ("freq", S), ("target", ArrayType(D, True)),
    ),
    "model_scores": _schema(
        ("run_id", L), ("model", S), ("dataset", S), ("setting", S), ("mase", D), ("mae", D), ("rmse", D),
        ("smape", D),
    ),
}

# The nine tables of the marketplace export, in the order the cleaner reports them.
MARKETPLACE_TABLES = [
    "purchases", "order_lines", "shoppers", "merchants", "products", "category_names", "geo_points",
    "payments", "reviews",
]


def raw_schema(name: str) -> StructType:
    """Declared schema of a raw table; ``KeyError`` names the known tables."""
    try:
        return RAW_SCHEMAS[name]
    except KeyError:
        raise KeyError(f"no declared schema for table {name!r}; known: {sorted(RAW_SCHEMAS)}") from None
