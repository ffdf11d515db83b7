"""Test suffix arrays against naive sorting, and byte-level deduplication against brute-force window counts."""

from collections import Counter
from hashlib import sha256
from itertools import groupby, pairwise
from os.path import commonprefix

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from shelfcast.llm import jobs
from shelfcast.llm.repeated_bytes import remove_repeated_bytes
from shelfcast.llm.suffix_array import SuffixArrays
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, mutate_text, generate_text
from tests.support import assert_same_rows, read_records, collect_records

PASSAGE = generate_text(0, 150)
ASCII = generate_text(1, 200).encode("ascii", "replace").decode()
ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *(
        (100 + n, f"{generate_text(n, 40)}{PASSAGE}{generate_text(n + 50, 40)}")
        for n in range(2, 30)
    ),
    *((200 + n, mutate_text(generate_text(99, 400), n % 7, 3)) for n in range(9)),
    (300, f"<{ASCII[:399]}>"),
    (301, f"[{ASCII[:399]}]"),
    (302, ASCII[500:900]),
    (303, f"{ASCII[500:900]}!{ASCII[500:900]}{ASCII[500:900]}"),
    (304, PASSAGE[:300]),
    (305, PASSAGE[300:600]),
    (306, "b" * 400),
    (307, "c" * 401),
    (308, generate_text(308, 12_000) + "é" * 9000),
    *[(400, generate_text(400, 90))] * 2,
    (None, generate_text(401, 90)),
]


def brute_force_repeats(rows, min_length, report_length=None):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[start : start + min_length]
        for text in texts
        for start in range(len(text) - min_length + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        removal_mask, spans, end = bytearray(len(text)), [], 0
        for start in range(len(text) - min_length + 1):
            if window_counts[text[start : start + min_length]] > 1:
                removal_mask[start : start + min_length] = b"\1" * min_length
        for is_removed, run in groupby(removal_mask):
            start, end = end, end + len(list(run))
            spans += [{"start": start, "end": end}] * is_removed
        retained_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        results.append(
            {
                "doc_id": doc_id,
                "n_bytes": len(text),
                "spans": spans,
                "kept": retained_bytes,
            }
        )
    report_rows = brute_force_repeats(rows, report_length) if report_length else results
    return [
        row | {"repeats": report_row["spans"]}
        for row, report_row in zip(results, report_rows)
    ]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(b"\0ab\xff"), max_size=40).map(bytes) | st.binary(),
        min_size=1,
        max_size=5,
    )
)
@example([b"graindraining", b"", b"a" * 50, b"ab" * 30 + b"aab" * 9, b"mississippi"])
def test_suffix_and_lcp_arrays_match_reference(texts):
    suffix_arrays = SuffixArrays(texts)
    lcp = suffix_arrays.common_prefixes()
    for start, text in zip(suffix_arrays.starts, texts):
        expected = sorted(range(len(text)), key=lambda offset: text[offset:])
        text_slice = slice(start + 1, start + 1 + len(text))
        assert list(suffix_arrays.order[text_slice] - start) == expected
        adjacent_pairs = pairwise([len(text), *expected])
        assert list(lcp[text_slice]) == [
            len(commonprefix([text[a:], text[b:]])) for a, b in adjacent_pairs
        ]


@pytest.mark.parametrize(
    "options",
    [
        {"report_length": 250},
        {"block_bytes": 20_000, "max_group_bytes": 3000, "report_length": 90},
        {"min_length": 12, "max_group_bytes": 500},
    ],
    ids=["one block", "many blocks and crowded groups", "short strings"],
)
def test_removes_all_occurrences_of_repeated_substrings(spark, options):
    actual = collect_records(remove_repeated_bytes(make_corpus(spark, ROWS), **options))
    assert_same_rows(
        actual,
        brute_force_repeats(
            ROWS, options.get("min_length", 400), options.get("report_length")
        ),
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_corpus_and_null_or_empty_texts(spark, rows):
    assert_same_rows(
        collect_records(remove_repeated_bytes(make_corpus(spark, rows))),
        brute_force_repeats(rows, 400),
    )


def test_job_matches_reference_on_sample_corpus(spark, small_data):
    rows = [
        (row["doc_id"], row["text"]) for row in read_records(small_data, "documents")
    ]
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_bytes": row["n_bytes"],
            "n_removed": row["n_bytes"] - len(row["kept"]),
            "n_spans": len(row["spans"]),
            "kept_sha256": sha256(row["kept"]).hexdigest(),
            "n_repeated": sum(span["end"] - span["start"] for span in row["repeats"]),
        }
        for row in brute_force_repeats(rows, 400, 250)
    ]
    assert_same_rows(
        collect_records(jobs.suffix_array_dedup(spark, small_data)), expected
    )
