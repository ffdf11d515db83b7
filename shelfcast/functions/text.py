"""Text cleaning, matching and formatting. Lengths are in code points."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    lower,
    md5,
    nullif,
    regexp_replace,
    substring,
    when,
)

# Email address format accepted by the checkout form.
EMAIL_PATTERN = r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}"

_SPACE = r"\p{IsWhite_Space}"
# The lookbehind allows a match only at the start of a whitespace run, so long interior runs take linear time.
_OUTER_SPACE = rf"\A{_SPACE}++|(?<!{_SPACE}){_SPACE}++\z"


def trimmed(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's `trim` does not remove tabs or non-breaking spaces."""
    return regexp_replace(text, _OUTER_SPACE, "")


def trimmed_or_null(text: Column) -> Column:
    return nullif(trimmed(text), lit(""))


def extract_digits(text: Column) -> Column:
    """Keep only Unicode decimal digits, without normalizing them to ASCII."""
    return regexp_replace(text, r"\P{Nd}+", "")


def is_email(text: Column) -> Column:
    return text.rlike(rf"\A{EMAIL_PATTERN}\z")


def truncate_text(text: Column, length: int) -> Column:
    """Truncate text to `length` for display, appending an ellipsis if it was shortened."""
    return when(
        F.length(text) > length, concat(substring(text, 1, length), lit("..."))
    ).otherwise(text)


def first_keyword(text: Column, keywords: Sequence[str], default: str) -> Column:
    """Return the first keyword, in list order, that is a substring of the lowercased text, or `default` if none is."""
    lowered = lower(text)
    return coalesce(
        *(when(lowered.contains(keyword), keyword) for keyword in keywords),
        lit(default),
    )


def deterministic_uuid(namespace: str, key: Column) -> Column:
    """Hash `namespace` and `key` into a UUID-formatted ID that is stable across reruns and task retries."""
    digest = md5(concat(lit(f"{namespace}:"), key.cast("string")))
    return regexp_replace(digest, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5")
