"""Test PII seed detection against reference regexes, and identifier discovery by bootstrapping."""

import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import length

from shelfcast.llm import jobs
from shelfcast.llm.personal_data import find_personal_data, redact_personal_data
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
)
from tests.support import read_records, collect_records, collect_sorted_tuples

# All addresses, numbers, handles and credentials in this file are synthetic test data.
CARD_NUMBER = "4111 1111 1111 1111"
TEXT_FRAGMENTS = (
    *(
        "a@b.c",
        "jo.e+x@mail-1.example.org",
        "_",
        "@",
        ".",
        "-",
        " ",
        " ",
        "\n",
        "😀",
        "é",
        "x",
        "+",
        "(",
        ")",
    ),
    *("7", "00", "10.0.0.255", "256.1.1.1", "0000000000000001.2.3.4"),
    *(CARD_NUMBER, "4111-1111-1111-1112", "+1 (555) 010-9999", "+12 34"),
)


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 16 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def find_seed_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def spans_by_id(spans_df):
    return {
        row.doc_id: [(span.kind, span.start, span.end) for span in row.spans]
        for row in spans_df.collect()
    }


def test_seed_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        *("".join(rng.choices(TEXT_FRAGMENTS, k=12)) for _ in range(600)),
    ]
    actual = spans_by_id(
        find_personal_data(make_corpus(spark, enumerate(texts)), iterations=0)
    )
    assert actual == {
        doc_id: find_seed_spans(text) for doc_id, text in enumerate(texts)
    }


def test_long_repetitive_inputs_do_not_overflow_or_hang(spark):
    texts = ["1" * 200_000, "1-" * 100_000, "a" * 200_000 + "@", "a@b" + ".c" * 100_000]
    texts += ["+1" + " " * 200_000, "1.1.1.1, " * 5000]
    actual = spans_by_id(find_personal_data(make_corpus(spark, enumerate(texts))))
    assert [len(actual[doc_id]) for doc_id in range(6)] == [0, 0, 0, 1, 0, 5000]


def test_bootstrapping_discovers_identifiers_iteratively(session):
    handles = ["jdoe_77", "@kim_lee", "AB-123456"]
    texts = [f"Reach me at user{n}@example.org today" for n in range(40)]
    texts += [f"reach me at: {value}." for value in [*handles, "999.1.1.1"]]
    texts += [
        f"account {value} closed"
        for value in [*handles, *(f"10.0.0.{n}" for n in range(5)), "acct-4471"]
    ]
    texts += [f"model 10.1.1.{n} sold" for n in range(3)] + [
        f"model XR-500{n} sold" for n in range(9)
    ]
    texts += ["ping 10.9.9.9 now"] * 50 + ["ping build-2024 now", generate_text(0, 50)]

    def discover_identifiers(iterations):
        actual = spans_by_id(
            find_personal_data(make_corpus(session, enumerate(texts)), iterations)
        )
        assert all(
            actual[doc_id][: len(find_seed_spans(text))] == find_seed_spans(text)
            for doc_id, text in enumerate(texts)
        )
        return {
            texts[n][start:end]
            for n, spans in actual.items()
            for kind, start, end in spans
            if kind == "identifier"
        }

    assert discover_identifiers(1) == set(handles)
    assert discover_identifiers(3) == {*handles, "acct-4471"}


def test_bootstrapping_matches_reference_confidences_with_high_recall(spark):
    rng, mentions = random.Random(1), set()
    emails = [f"user{n}@example.org" for n in range(400)]
    handles = [f"handle_{n}" for n in range(60)]
    for context, n_emails, n_handles in (
        ("contact", 150, 30),
        ("mail", 120, 20),
        ("ask", 60, 12),
        ("part", 4, 0),
    ):
        mentions |= {
            (context, value)
            for value in rng.sample(emails, n_emails) + rng.sample(handles, n_handles)
        }
    mentions |= {("follow", value) for value in emails[:60] + handles} | {
        ("part", f"part_{n}") for n in range(50)
    }
    mentions, values_by_context, expected = (
        sorted(mentions),
        defaultdict(set),
        dict.fromkeys(emails, 1.0),
    )
    for context, value in mentions:
        values_by_context[context].add(value)
    for _ in range(3):
        scored = sorted(
            (
                sum(expected.get(value, 0) for value in values) / (len(values) + 1),
                values,
            )
            for values in values_by_context.values()
        )
        expected = {
            value: score
            for score, values in scored
            if score >= 0.75
            for value in values
        } | expected

    rows = find_personal_data(
        make_corpus(spark, enumerate(map(" ".join, mentions)))
    ).collect()
    confidences = {
        mentions[row.doc_id][1]: span.confidence for row in rows for span in row.spans
    }
    assert confidences == pytest.approx(
        {value: expected[value] for _, value in mentions if value in expected}, abs=1e-5
    )
    assert len(confidences.keys() & handles) >= 0.9 * len(
        handles
    ) and confidences.keys() <= {*emails, *handles}


def test_redacts_secrets_but_not_harmless_keyword_mentions(spark):
    private_key = "\n".join(
        ["-----BEGIN PRIVATE KEY-----", "bWFkZSB1cA==", "-----END PRIVATE KEY-----"]
    )
    secrets = [
        'token = "abcdefghijkl"',
        "password=hunterhunter",
        "API_KEY: k3y-k3y-k3y",
        "AKIA" + "EXAMPLE0" * 2,
        private_key,
    ]
    harmless = [
        "The secret: patience, mostly.",
        "token = next(tokens)",
        "Choose a password of 12 letters.",
        "token=ab",
    ]
    texts = [*(f"before {secret} after" for secret in secrets), *harmless]
    expected = ["before [SECRET] after"] * len(secrets) + harmless
    assert collect_sorted_tuples(
        redact_personal_data(make_corpus(spark, enumerate(texts))), "doc_id", "text"
    ) == list(enumerate(expected))


def test_redaction_replaces_spans_and_preserves_other_data(session):
    long_text = generate_text(0, 3000) + " 😀"
    cases = [
        *((n, text, text) for n, text in enumerate(EDGE_CASE_TEXTS)),
        (20, f"😀 a@b.co,{CARD_NUMBER}", "😀 [EMAIL],[CARD]"),
        (21, "at 10.0.0.1@example.org.", "at [EMAIL]."),
        (
            22,
            f"{long_text} 1.2.3.4\n{long_text} +1 555 010 9999 {long_text}",
            f"{long_text} [IP]\n{long_text} [PHONE] {long_text}",
        ),
        *[(23, "1.2.3.4", "[IP]")] * 2,
        (23, "same id, other text", "same id, other text"),
        (None, "x a@b.co", "x [EMAIL]"),
    ]
    documents = make_corpus(session, (case[:2] for case in cases)).withColumn(
        "n_chars", length("text")
    )
    redacted_df = redact_personal_data(documents)
    assert redacted_df.dtypes == documents.dtypes
    expected = [
        (doc_id, text, *CONFLICTING_COLUMNS, None if text is None else len(text))
        for doc_id, _, text in cases
    ]
    assert sorted(collect_sorted_tuples(redacted_df), key=repr) == sorted(
        expected, key=repr
    )


def test_empty_corpus_returns_no_rows(spark):
    assert (
        find_personal_data(make_corpus(spark, [])).count()
        == redact_personal_data(make_corpus(spark, [])).count()
        == 0
    )


def test_job_matches_reference_on_sample_corpus(spark, sample_data):
    rows_by_id = {
        row["doc_id"]: row
        for row in collect_records(jobs.personal_data_spans(spark, sample_data))
    }
    for document in read_records(sample_data, "documents"):
        row, expected = rows_by_id[document["doc_id"]], find_seed_spans(
            document["text"]
        )
        serialized_spans = ",".join(":".join(map(str, span)) for span in expected)
        assert row["base_sha256"] == sha256(
            serialized_spans.encode()
        ).hexdigest() and row["spans"].startswith(serialized_spans)
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in expected)
            for kind in PII_RULES
        )
