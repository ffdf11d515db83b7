"""Column expressions for store order line items: `array<struct<name, quantity, price>>`."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    flatten,
    forall,
    from_json,
    get,
    lit,
    size,
    struct,
    transform,
    zeroifnull,
)

from shelfcast.functions.numbers import whole_number

# Parse fields as strings so that one malformed number does not invalidate the whole array.
_ITEM_LISTS = "array<array<struct<name: string, quantity: string, price: string>>>"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_items(items_json: Column) -> Column:
    """Parse a well-formed JSON array of objects, with null for missing fields. Other input yields an empty array."""
    # By default, from_json accepts a bare object and ignores trailing text. Wrapping the value in an outer array,
    # followed by an empty array, turns both into parse errors.
    nested = from_json(
        concat(lit("["), items_json, lit(",[]]")), _ITEM_LISTS, _STRICT_JSON
    )
    well_formed = F.filter(
        array(nested),
        lambda lists: (size(lists) == 2)
        & forall(get(lists, 0), lambda item: item.isNotNull()),
    )
    return transform(
        flatten(transform(well_formed, lambda lists: lists[0])),
        lambda item: _item_struct(
            item["name"],
            whole_number(item["quantity"]),
            item["price"].try_cast("double"),
        ),
    )


def with_item_defaults(items: Column) -> Column:
    """Fill null quantities and prices with 0."""
    return transform(
        items,
        lambda item: _item_struct(
            item["name"], zeroifnull(item["quantity"]), zeroifnull(item["price"])
        ),
    )


def item_units(items: Column) -> Column:
    return aggregate(
        items, lit(0).cast("bigint"), lambda acc, item: acc + item["quantity"]
    )


def item_total(items: Column) -> Column:
    return aggregate(
        items, lit(0.0), lambda acc, item: acc + item["price"] * item["quantity"]
    )


def _item_struct(name: Column, quantity: Column, price: Column) -> Column:
    return struct(name.alias("name"), quantity.alias("quantity"), price.alias("price"))
