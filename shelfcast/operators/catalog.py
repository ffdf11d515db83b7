"""The store catalog: how it is displayed, how names resolve to products, and how the seller changes it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    format_string,
    lit,
    max_by,
    struct,
    when,
)

from shelfcast.functions.calendar import format_utc_time
from shelfcast.functions.numbers import is_valid_price, nearest_cent
from shelfcast.functions.rules import first_failure, null_to_false
from shelfcast.functions.text import first_keyword, truncate_text
from shelfcast.operators.logs import (
    CREATE,
    DELETE,
    UPDATE,
    carried,
    select_distinct_entries,
    has_op,
    validate_existence,
)

PRODUCT_OPS = (CREATE, UPDATE, DELETE)
# What `merge_catalog` needs of an action besides the name, price and stock that it is vetted on.
MERGE_FIELDS = ("ts", "stock_code", "description", "image_data", "remove_image")

# Display rules of the storefront and the seller's panel.
LOW_STOCK_THRESHOLD = 10
ADMIN_TEXT_LENGTH = 40
CARD_TEXT_LENGTH = 100
PRICE_FORMAT = "S/ %.2f"
# Product categories, tried in this order against the lower-cased name.
CATEGORY_KEYWORDS = (
    "jumbo bag",
    "t-light holder",
    "wrap ",
    "mirror",
    "wooden frame",
    "cutlery",
    "bowl",
    "hottie",
    "hot water bottle",
    "parasol",
    "feather pen",
    "apron",
    "notebook",
    "ribbons",
    "screwdriver",
    "bird",
)


def build_listing(products: DataFrame) -> DataFrame:
    """Each product as the storefront and the seller's panel show it."""
    stock = col("stock")
    availability = (
        when(stock > LOW_STOCK_THRESHOLD, "available")
        .when(stock > 0, "low")
        .otherwise("sold_out")
    )
    return products.select(
        col("id").alias("product_id"),
        availability.alias("availability"),
        truncate_text(col("description"), ADMIN_TEXT_LENGTH).alias("admin_text"),
        truncate_text(col("description"), CARD_TEXT_LENGTH).alias("card_text"),
        format_string(PRICE_FORMAT, nearest_cent(col("price"))).alias("price_text"),
        first_keyword(col("name"), CATEGORY_KEYWORDS, "other").alias("category"),
        null_to_false(col("image_data") != "").alias("has_image"),
    )


def resolve_products_by_name(products: DataFrame) -> DataFrame:
    """The `product_id` and `stock` behind each name. Order items name their product, and the oldest bearer wins."""
    oldest = products.groupBy("name").agg(
        F.min(struct("created_at", "id", "stock")).alias("oldest")
    )
    return oldest.select("name", col("oldest.id").alias("product_id"), "oldest.stock")


def field_validation_error() -> Column:
    """Why a product action is malformed whatever the catalog holds; null if it is not."""
    fields = {
        "missing_name": col("name").isNotNull(),
        "bad_price": is_valid_price(col("price")),
        "bad_stock": col("stock") >= 0,
    }
    rules = {label: has_op(DELETE) | condition for label, condition in fields.items()}
    return first_failure({"missing_id": col("product_id").isNotNull(), **rules})


def validate_product_actions(
    products: DataFrame, actions: DataFrame, fields: Sequence[str] = MERGE_FIELDS
) -> DataFrame:
    """Each create, update and delete once, with the `rejection` that keeps it from applying; null if it applies."""
    requested = select_distinct_entries(
        actions, has_op(*PRODUCT_OPS), "product_id", "name", "price", "stock", *fields
    )
    return validate_existence(
        products,
        requested.withColumn("rejection", field_validation_error()),
        "product_id",
        "unknown_product",
    )


def merge_catalog(products: DataFrame, changes: DataFrame) -> DataFrame:
    """The catalog after the applied `changes`, with the `last_seq` that touched each product.

    An update keeps the stock code. It removes the image on request, else replaces it if it brings one.
    """
    removes_image = has_op(UPDATE) & null_to_false(col("remove_image"))
    sets_image = has_op(CREATE) | removes_image | (col("image_data") != "")
    values = struct(
        "op",
        "name",
        coalesce("description", lit("")).alias("description"),
        "price",
        "stock",
    )
    # The join implies this filter for its own use of `net` only. With it on both, they share one scan and shuffle.
    identified = changes.filter(col("product_id").isNotNull())
    net = identified.groupBy(col("product_id").alias("id")).agg(
        F.max("seq").alias("new_seq"),
        max_by(values, "seq").alias("last"),
        max_by(struct("stock_code", "ts"), when(has_op(CREATE), col("seq"))).alias(
            "creation"
        ),
        max_by(
            array(when(~removes_image, col("image_data"))), when(sets_image, col("seq"))
        ).alias("image"),
    )
    survives = ~null_to_false(col("last.op") == DELETE)
    kept = products.join(net, "id", "left").filter(survives & col("creation").isNull())
    created = net.filter(survives & col("creation").isNotNull()).withColumns(
        {
            "stock_code": col("creation.stock_code"),
            "created_at": format_utc_time(col("creation.ts")),
        }
    )
    overwritten = {
        name: coalesce(f"last.{name}", name)
        for name in ("name", "description", "price", "stock")
    }
    image = when(col("image").isNotNull(), col("image")[0]).otherwise(col("image_data"))
    return (
        kept.unionByName(created, allowMissingColumns=True)
        .withColumns({**overwritten, "image_data": image})
        .withColumn("last_seq", coalesce("new_seq", carried(products, "last_seq")))
        .select(*products.drop("last_seq").columns, "last_seq")
    )
