"""Named validation rules. Each rule maps a failure label to a required condition; null counts as a failure."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, coalesce, lit, when


def null_to_false(condition: Column) -> Column:
    """Return `condition`, treating null as false."""
    return coalesce(condition, lit(False))


def first_failure(rules: Mapping[str, Column], otherwise: str | None = None) -> Column:
    """Return the label of the first failed rule, or `otherwise` if all rules pass."""
    return coalesce(*_labels(rules), lit(otherwise))


def all_failures(rules: Mapping[str, Column]) -> Column:
    """Return the labels of all failed rules in order, or an empty array if all rules pass."""
    return array_compact(array(*_labels(rules)))


def _labels(rules: Mapping[str, Column]) -> list[Column]:
    return [
        when(~null_to_false(condition), label) for label, condition in rules.items()
    ]
