"""Detect and redact personal data (PII) by bootstrapping context patterns.

Regexes with validators find the *seeds*: email and IP addresses, card and phone numbers, and secrets. The surrounding
words become context patterns, such as "reach me _". Patterns and the values they match form a bipartite graph that is
scored iteratively: a pattern's reliability reflects the fraction of its values that are known, and a new value that
matches a reliable pattern takes that reliability as its confidence, which may make further patterns reliable.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    asc,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    floor,
    inline,
    left,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    upper,
    when,
    zeroifnull,
)

from shelfcast.llm.corpus import join_annotations, bind, document_key
from shelfcast.operators.skew import join_dimension
from shelfcast.operators.timeline import PRECEDING_FRAME
from shelfcast.runtime import materialize

ITERATIONS = 3
MIN_RELIABILITY = 0.75
MIN_SUPPORT = 3
DISCOVERED_ENTITY_TYPE = "identifier"

_CONTEXT_CHARACTERS = 64
_PAGE_CHARACTERS = 1024
# Store confidences as decimals so that their sums do not depend on row order.
_CONFIDENCE_TYPE = "decimal(7, 6)"
_IP_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


@dataclass(frozen=True)
class EntityType:
    """A detection rule for one type of entity.

    `telltale` is a substring used to prefilter texts before running the regex `pattern`. `verdict` validates a match:
    true for a seed, false for a false positive, and null if undecided.
    """

    name: str
    telltale: str
    pattern: str
    verdict: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _validate_card_number(value: Column) -> Column:
    reversed_digits = reverse(regexp_extract_all(value, lit("[0-9]"), 0)).cast(
        "array<int>"
    )
    terms = transform(reversed_digits, lambda digit, index: digit * (index % 2 + 1))
    luhn_sum = aggregate(
        terms, lit(0), lambda acc, term: acc + when(term > 9, term - 9).otherwise(term)
    )
    return when(length(_extract_digits(value)).between(16, 19), luhn_sum % 10 == 0)


# The lookbehinds and possessive quantifiers do not affect what matches. They prevent quadratic backtracking and
# stack overflows on long runs of characters.
SEED_ENTITY_TYPES = (
    EntityType(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    EntityType(
        "ip",
        ".",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        lambda value: value.rlike(rf"\A{_IP_OCTET}(?:\.{_IP_OCTET}){{3}}\z"),
    ),
    EntityType("card", "", r"[0-9](?:[\x20-]?[0-9])++", _validate_card_number),
    EntityType(
        "phone",
        "+",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(8, 15),
    ),
)
# A secret either has a well-known format or is a value of at least eight characters assigned to a sensitive key name.
# Unless it follows a bare equals sign, the value must be quoted or contain a digit, to rule out words and variables.
_SECRET_NAME = (
    r"""(?i)(?:token|secret|passw(?:or)?d|(?:api|access|secret)[_-]?key)["']?"""
)
_SECRET_VALUE = (
    r"""[ \t]*+(?:"[^"\s]{8,}+"|'[^'\s]{8,}+'|(?=[^\s0-9]{0,200}+[0-9])[^\s"']{8,}+)"""
)
_PRIVATE_KEY = r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,20}PRIVATE KEY-----"
SECRET_ENTITY_TYPES = tuple(
    EntityType("secret", required_substring, pattern, lambda value: lit(True))
    for required_substring, pattern in (
        ("=", rf"""{_SECRET_NAME}(?:[ \t]*+={_SECRET_VALUE}|=[^\s"']{{8,}}+)"""),
        (":", rf"{_SECRET_NAME}[ \t]*+:{_SECRET_VALUE}"),
        ("AKIA", r"\bAKIA[A-Z0-9]{16}\b"),
        ("PRIVATE KEY", _PRIVATE_KEY),
    )
)
# Any token of six or more characters that contains a digit, an underscore or an at sign is a candidate identifier.
_CANDIDATE_ENTITY_TYPE = EntityType(
    DISCOVERED_ENTITY_TYPE,
    "",
    r"(?<![\w./@-])(?=[A-Za-z./-]*+[0-9_@])[\w@][\w./@-]{4,}\w",
    lambda value: lit(None),
)
_ENTITY_TYPES = (*SEED_ENTITY_TYPES, *SECRET_ENTITY_TYPES, _CANDIDATE_ENTITY_TYPE)


def find_personal_data(
    documents: DataFrame,
    iterations: int = ITERATIONS,
    min_reliability: float = MIN_RELIABILITY,
    min_support: int = MIN_SUPPORT,
) -> DataFrame:
    """Return the `doc_id` and PII `spans` (`kind`, `start`, exclusive `end`, `confidence`) of each input row.

    Offsets are in code points. Spans are sorted by kind (seeds first), then by start. Seeds of different kinds may
    overlap; a discovered identifier never overlaps a seed. A pattern is used only if it matches `min_support` known
    values and reaches `min_reliability`. False positives, such as a card number with an invalid check digit, lower
    a pattern's reliability and are never reported as identifiers.

    Graph edges are deduplicated by (pattern, value), so duplicate texts and rows add no weight. Only matches are
    shuffled, never full texts. Null and empty texts have no spans, and `doc_id` need not be unique or non-null.
    Each text must fit in memory with its matches. Other columns are ignored, and empty input returns no rows.
    """
    spans = _detect_spans(documents, iterations, min_reliability, min_support)
    span = struct(
        "kind", "start", "end", col("confidence").cast("double").alias("confidence")
    ).alias("span")
    sorted_spans = sort_array(collect_list(struct("kind_number", "start", span)))[
        "span"
    ]
    doc_spans = spans.groupBy("document").agg(sorted_spans.alias("spans"))
    return join_annotations(documents, doc_spans).select(
        "document.doc_id", coalesce("spans", array()).alias("spans")
    )


def redact_personal_data(
    documents: DataFrame,
    iterations: int = ITERATIONS,
    min_reliability: float = MIN_RELIABILITY,
    min_support: int = MIN_SUPPORT,
) -> DataFrame:
    """Replace each span detected by `find_personal_data` with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans are merged into one replacement. If present, `n_chars` is recomputed from the redacted text.
    All other columns, regardless of name, and all rows without spans are unchanged.
    """
    preceding_spans = (
        Window.partitionBy("document")
        .orderBy("start", desc("end"), "kind_number")
        .rowsBetween(*PRECEDING_FRAME)
    )
    spans = _detect_spans(documents, iterations, min_reliability, min_support)
    spans = spans.withColumn(
        "kept_from", zeroifnull(F.max("end").over(preceding_spans))
    )
    edit = when(col("start") >= col("kept_from"), struct("kept_from", "start", "kind"))
    edits = spans.groupBy("document").agg(
        sort_array(collect_list(edit)).alias("edits"), F.max("end").alias("tail")
    )

    pages = regexp_extract_all("row.text", lit(f"(?s).{{1,{_PAGE_CHARACTERS}}}"), 0)
    redacted = join_annotations(documents, edits).withColumn(
        "text", when(col("tail").isNotNull(), bind(pages, _apply_redactions))
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in documents.columns:
        row = row.withField(
            "n_chars", length("text").cast(documents.schema["n_chars"].dataType)
        )
    return redacted.select(
        inline(array(when(col("text").isNotNull(), row).otherwise(col("row"))))
    )


def _detect_spans(
    documents: DataFrame, iterations: int, min_reliability: float, min_support: int
) -> DataFrame:
    mentions = materialize(_extract_mentions(documents))
    known_values = _bootstrap(
        mentions, iterations, min_reliability, min_support
    ).filter(col("confidence") > 0)
    candidates = mentions.filter(col("kind") == DISCOVERED_ENTITY_TYPE)
    discovered = join_dimension(
        candidates,
        known_values,
        ["value"],
        spread_by=["document", "start"],
        how="inner",
    )
    return (
        mentions.filter("verdict")
        .withColumn("confidence", lit(1).cast(_CONFIDENCE_TYPE))
        .unionByName(discovered)
    )


def _extract_matches(text: Column, entity_type: EntityType) -> Column:
    """Return the leftmost non-overlapping matches, each with its context and the length of the preceding gap."""

    def build_match_structs(values: Column, gaps: Column) -> Column:
        return transform(
            values,
            lambda value, index: struct(
                lit(_ENTITY_TYPES.index(entity_type)).alias("kind_number"),
                lit(entity_type.name).alias("kind"),
                index.alias("index"),
                value.alias("value"),
                entity_type.verdict(value).cast("boolean").alias("verdict"),
                length(gaps[index]).alias("gap"),
                right(gaps[index], lit(_CONTEXT_CHARACTERS)).alias("before"),
                left(gaps[index + 1], lit(_CONTEXT_CHARACTERS)).alias("after"),
            ),
        )

    def build_if_nonempty(values: Column) -> Column:
        return when(
            size(values) > 0,
            bind(
                split(text, entity_type.pattern),
                lambda gaps: build_match_structs(values, gaps),
            ),
        )

    matches = when(
        text.contains(entity_type.telltale),
        bind(regexp_extract_all(text, lit(entity_type.pattern), 0), build_if_nonempty),
    )
    return coalesce(matches, array())


def _extract_mentions(documents: DataFrame) -> DataFrame:
    """Extract seeds, false positives and candidates that do not overlap a seed, with their offsets and `patterns`."""
    text = col("text")
    matches = documents.filter(text.rlike("[0-9_@=:-]"))
    matches = matches.select(
        document_key(),
        inline(
            concat(
                *(_extract_matches(text, entity_type) for entity_type in _ENTITY_TYPES)
            )
        ),
    ).distinct()
    cumulative_window = (
        Window.partitionBy("document", "kind_number")
        .orderBy("index")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    spans = matches.repartition("document").withColumn(
        "end", F.sum(col("gap") + length("value")).over(cumulative_window)
    )
    spans = spans.withColumn("start", col("end") - length("value"))

    def aggregate_seed_offsets(
        agg_func: Callable[[Column], Column], column: str, *order_by: Column
    ) -> Column:
        preceding_rows = (
            Window.partitionBy("document")
            .orderBy(*order_by)
            .rowsBetween(*PRECEDING_FRAME)
        )
        return agg_func(when(col("verdict"), col(column))).over(preceding_rows)

    overlaps_prev_seed = aggregate_seed_offsets(
        F.max, "end", asc("start"), asc("kind_number")
    ) > col("start")
    overlaps_next_seed = aggregate_seed_offsets(
        F.min, "start", desc("start"), desc("kind_number")
    ) < col("end")
    spans = spans.withColumn(
        "is_free", ~coalesce(overlaps_prev_seed | overlaps_next_seed, lit(False))
    )
    mentions = spans.filter(
        col("verdict").isNotNull()
        | ((col("kind") == DISCOVERED_ENTITY_TYPE) & col("is_free"))
    )
    return mentions.select(
        "document",
        "kind_number",
        "kind",
        "start",
        "end",
        "value",
        "verdict",
        _context_patterns(),
    )


def _context_patterns() -> Column:
    """Build patterns from a value's previous word, previous two words, and words on both sides, where present."""
    words_before, words_after = (
        regexp_extract_all(lower(side), lit(r"\p{L}+"), 0)
        for side in ("before", "after")
    )
    prev_word = try_element_at(words_before, lit(-1))
    placeholder = lit(" _")
    patterns = array(
        concat(prev_word, placeholder),
        concat(try_element_at(words_before, lit(-2)), lit(" "), prev_word, placeholder),
        concat(prev_word, placeholder, lit(" "), try_element_at(words_after, lit(1))),
    )
    return array_compact(patterns).alias("patterns")


def _bootstrap(
    mentions: DataFrame, iterations: int, min_reliability: float, min_support: int
) -> DataFrame:
    """Return (`value`, `confidence`) for seeds, false positives and all values discovered by bootstrapping."""
    edges = materialize(
        mentions.select("value", explode("patterns").alias("pattern")).distinct()
    )
    labelled_by_value = mentions.filter(col("verdict").isNotNull()).groupBy("value")
    known_values = materialize(
        labelled_by_value.agg(
            F.max(col("verdict").cast(_CONFIDENCE_TYPE)).alias("confidence")
        )
    )
    for _ in range(iterations):
        pattern_stats = (
            join_dimension(edges, known_values, ["value"], spread_by=["pattern"])
            .groupBy("pattern")
            .agg(
                (F.sum("confidence") / (count("*") + 1))
                .cast(_CONFIDENCE_TYPE)
                .alias("reliability"),
                count_if(col("confidence") > 0).alias("support"),
                count_if(col("confidence").isNull()).alias("unknown"),
            )
        )
        is_reliable = (col("reliability") >= min_reliability) & (
            col("support") >= min_support
        )
        reliable_patterns = pattern_stats.filter(
            is_reliable & (col("unknown") > 0)
        ).select("pattern", "reliability")
        reliable_edges = join_dimension(
            edges, reliable_patterns, ["pattern"], spread_by=["value"], how="inner"
        )
        scored_values = reliable_edges.groupBy("value").agg(
            F.max("reliability").alias("confidence")
        )
        new_values = materialize(scored_values.join(known_values, "value", "left_anti"))
        if new_values.count() == 0:
            break
        known_values = known_values.unionByName(new_values)
    return known_values


def _apply_redactions(pages: Column) -> Column:
    """Apply the row's `edits`. The text is chunked into `pages` because seeking to a code point is a linear scan."""

    def slice_text(start: Column, end: Column) -> Column:
        first_page, last_page = (
            floor(offset / _PAGE_CHARACTERS).cast("int") for offset in (start, end)
        )
        page_text = array_join(
            F.slice(pages, first_page + 1, last_page - first_page + 1), ""
        )
        return substr(page_text, start % _PAGE_CHARACTERS + 1, end - start)

    parts = transform(
        "edits",
        lambda edit: concat(
            slice_text(edit.kept_from, edit.start), lit("["), upper(edit.kind), lit("]")
        ),
    )
    return concat(array_join(parts, ""), slice_text(col("tail"), length("row.text")))
