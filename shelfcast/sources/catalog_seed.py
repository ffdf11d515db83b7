"""Seed an empty store catalog from a JSON array of products."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    convert_timezone,
    from_json,
    lit,
    localtimestamp,
    posexplode,
)

from shelfcast.functions.calendar import format_utc_time
from shelfcast.functions.text import deterministic_uuid
from shelfcast.runtime import records_to_dataframe
from shelfcast.sources import files
from shelfcast.sources.schemas import STORE_PRODUCTS

SEED_SCHEMA = """array<struct<stock_code: string, name: string, description: string, price: double, stock: bigint,
    total_sold: bigint>>"""
SEEDED_CATALOG_SCHEMA = f"{STORE_PRODUCTS.ddl}, place int, total_sold bigint"

log = logging.getLogger(__name__)


def seed_catalog(spark: SparkSession, seed_path: str, catalog_path: str) -> DataFrame:
    """Load the seed file if the catalog has no products, and return the catalog.

    Seed data is optional, so a missing or unreadable file logs a warning and leaves the catalog unchanged.
    """
    catalog = _read_catalog(spark, catalog_path)
    if not catalog.isEmpty():
        return catalog
    products = (
        _read_seed(spark, seed_path) if files.exists(spark, seed_path) else catalog
    )
    if products.isEmpty():
        log.warning(
            "No products could be read from %s; the catalog stays empty.", seed_path
        )
        return catalog
    products.write.mode("append").parquet(catalog_path)
    return _read_catalog(spark, catalog_path)


def _read_catalog(spark: SparkSession, path: str) -> DataFrame:
    if files.exists(spark, path):
        return spark.read.schema(SEEDED_CATALOG_SCHEMA).parquet(path)
    return records_to_dataframe(spark, [], SEEDED_CATALOG_SCHEMA)


def _read_seed(spark: SparkSession, path: str) -> DataFrame:
    entries = spark.read.text(path, wholetext=True).select(
        posexplode(from_json("value", SEED_SCHEMA))
    )
    now = convert_timezone(None, lit("UTC"), localtimestamp())
    return (
        entries.select((col("pos") + 1).alias("place"), "col.*")
        .filter(col("name").isNotNull())
        .fillna({"description": "", "price": 0.0, "stock": 0})
        .select(
            deterministic_uuid("seeded-product", col("place")).alias("id"),
            "stock_code",
            "name",
            "description",
            "price",
            "stock",
            lit(None).cast("string").alias("image_data"),
            format_utc_time(now).alias("created_at"),
            "place",
            "total_sold",
        )
    )
