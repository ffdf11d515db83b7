"""Test license scanning on injected notices and against a brute-force template search."""

import random
import re
from collections import Counter
from itertools import pairwise

import pytest

from shelfcast.llm import jobs, licenses
from shelfcast.llm.license_templates import standard_templates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    get_executed_plan,
    generate_text,
)
from tests.support import read_records, collect_sorted_tuples


def tokenize(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def max_containment(text, template):
    template_shingles = set(pairwise(tokenize(template)))
    tokens = tokenize(text)
    window_size = len(tokenize(template)) + len(template_shingles) // 5
    return max(
        len(template_shingles & set(pairwise(tokens[start : start + window_size])))
        for start in range(len(tokens))
    ) / len(template_shingles)


def test_standard_templates_match_only_their_own_license_at_any_offset(spark):
    cases = [
        (
            name,
            f"{generate_text(offset, offset)}\n{text.upper()} {generate_text(offset, 3 - offset)}",
        )
        for name, text in standard_templates()
        for offset in range(4)
    ]
    matches_df = licenses.scan_licenses(
        make_corpus(spark, enumerate(text for _, text in cases))
    )
    assert collect_sorted_tuples(
        matches_df, "doc_id", "license", "containment", "first_word"
    ) == [(doc_id, name, 1.0, doc_id % 4) for doc_id, (name, _) in enumerate(cases)]


def test_detects_real_world_notice_formats(spark):
    notices = {
        "Creative Commons Attribution-NonCommercial-NoDerivs 3.0 Unported License": "CC-BY-NC-ND-3.0",
        "Shared under a Creative Commons Attribution-NoDerivs licence.": "CC-BY-ND",
        "Photo: A. Person (CC BY-SA 2.0), cropped": "CC-BY-SA-2.0",
        '<a rel="license" href="https://creativecommons.org/licenses/by-nc/2.5/">': "CC-BY-NC-2.5",
        "// SPDX-License-Identifier: MIT\npragma once": "MIT",
        "# SPDX-License-Identifier: BSD-3-Clause": "BSD-3-Clause",
        "/* SPDX-License-Identifier: GPL-2.0-only */": "GPL-2.0",
        "GPLv3": "GPL-3.0",
        "The library is LGPL v2.1, see COPYING.": "LGPL-2.1",
    }
    matches_df = licenses.scan_licenses(
        make_corpus(
            spark, enumerate([*notices, "An SPDX license identifier names a license."])
        )
    )
    assert collect_sorted_tuples(matches_df, "doc_id", "license") == list(
        enumerate(notices.values())
    )


def test_template_exceeding_index_size_is_verified_in_full(spark, monkeypatch):
    monkeypatch.setattr(licenses, "INDEX_CHARACTERS", 200)
    tokens = [f"w{n}" for n in range(101)]
    texts = [" ".join(tokens[start:]) for start in (0, 1, 20, 21, 50)]
    matches_df = licenses.scan_licenses(
        make_corpus(spark, enumerate(texts)), [("Long", texts[0])]
    )
    assert collect_sorted_tuples(matches_df, "doc_id", "containment") == [
        (0, 1.0),
        (1, 0.99),
        (2, 0.8),
    ]


def test_edited_notices_match_iff_containment_meets_threshold(spark):
    rng = random.Random(0)
    templates = {
        f"L{size}": " ".join(f"w{size}x{n}" for n in range(size))
        for size in (2, 6, 11, 30, 90)
    }
    texts = []
    for seed in range(150):
        tokens = rng.choice(list(templates.values())).split()
        for _ in range(rng.randint(0, 1 + len(tokens) // 7)):
            position = rng.randrange(len(tokens))
            tokens[position : position + rng.randint(0, 1)] = ["changed"] * rng.randint(
                0, 1
            )
        texts.append(
            " ".join(
                [
                    generate_text(seed, rng.randint(1, 9)),
                    *tokens,
                    generate_text(-seed, rng.randint(0, 3)),
                ]
            )
        )
    scores = [
        (doc_id, name, max_containment(text, templates[name]))
        for doc_id, text in enumerate(texts)
        for name in templates
    ]
    matches_df = licenses.scan_licenses(
        make_corpus(spark, enumerate(texts)), list(templates.items())
    )
    assert collect_sorted_tuples(matches_df, "doc_id", "license", "containment") == [
        row for row in scores if row[2] >= 0.8
    ]


def test_handles_edge_cases_long_texts_and_duplicate_rows(spread):
    two_notices = "All rights reserved. Released under the MIT License."
    fragmented_notice = (
        f"under the {generate_text(1, 20)} the MIT {generate_text(2, 20)} MIT license"
    )
    rows = [*enumerate(EDGE_CASE_TEXTS), (20, f"{generate_text(0, 50_000)} CC BY 4.0")]
    rows += [
        (21, two_notices),
        (21, two_notices),
        (22, fragmented_notice),
        (None, two_notices),
    ]
    assert collect_sorted_tuples(
        licenses.scan_licenses(make_corpus(spread, rows)),
        "doc_id",
        "license",
        "first_word",
        "end_word",
    ) == [
        (None, "All-Rights-Reserved", 0, 3),
        (None, "MIT", 4, 8),
        (20, "CC-BY-4.0", 50_000, 50_004),
        (21, "All-Rights-Reserved", 0, 3),
        (21, "MIT", 4, 8),
    ]
    assert licenses.scan_licenses(make_corpus(spread, [])).count() == 0


def test_lists_licenses_per_row_with_null_or_duplicate_ids(session):
    mit_notice = "Released under the MIT License."
    two_notices = "Released under the MIT License. All rights reserved."
    rows = [
        (None, mit_notice),
        (None, "no notice"),
        (1, two_notices),
        (1, "no notice"),
        (2, mit_notice),
        (2, mit_notice),
        (3, None),
    ]
    results = licenses.list_licenses(make_corpus(session, rows)).collect()
    assert Counter((row.doc_id, *row.licenses) for row in results) == Counter(
        [
            (None, "MIT"),
            (None,),
            (1, "All-Rights-Reserved", "MIT"),
            (1,),
            (2, "MIT"),
            (2, "MIT"),
            (3,),
        ]
    )
    assert {
        tuple(match) for row in results if row.doc_id == 2 for match in row.matches
    } == {("MIT", 1.0, 1, 5)}
    assert licenses.list_licenses(make_corpus(session, [])).count() == 0


def test_scans_in_multiple_passes_when_templates_exceed_index_size(spark, monkeypatch):
    monkeypatch.setattr(licenses, "INDEX_CHARACTERS", 30)
    templates = [("A", "free for all good uses"), ("B", "never to be copied")]
    matches_df = licenses.scan_licenses(
        make_corpus(spark, [(1, "Never to be copied; free for all good uses.")]),
        templates,
    )
    assert collect_sorted_tuples(matches_df, "license") == [("A",), ("B",)]
    with pytest.raises(ValueError, match="two words"):
        licenses.scan_licenses(make_corpus(spark, []), [("C", "free")])


@pytest.mark.parametrize("similarity", [0.25, 0.5, 0.75])
def test_band_count_is_minimal_for_target_false_negative_rate(similarity):
    num_bands = licenses.band_count(similarity, 1e-4)
    band_miss_probability = 1 - similarity**licenses.ROWS_PER_BAND
    assert (
        band_miss_probability**num_bands
        <= 1e-4
        < band_miss_probability ** (num_bands - 1)
    )


def test_windows_bands_and_index_join_share_one_codegen_stage(spark):
    plan = get_executed_plan(
        licenses.scan_licenses(make_corpus(spark, [(1, "All rights reserved")]))
    )
    stage_ids = re.findall(
        r"\*\((\d+)\) (?:BroadcastHashJoin \[band_key|Generate .*\[(?:window|factor_0|place)#)",
        plan,
    )
    assert len(set(stage_ids[:4])) == 1 and len(stage_ids) >= 4


def test_job_detects_documents_containing_a_template(spark, sample_data):
    phrases = [
        (name, f" {' '.join(tokenize(text))} ") for name, text in standard_templates()
    ]
    licenses_by_doc = dict(
        collect_sorted_tuples(
            jobs.license_scan(spark, sample_data), "doc_id", "licenses"
        )
    )
    for row in read_records(sample_data, "documents"):
        text = f" {' '.join(tokenize(row['text']))} "
        exact_matches = {name for name, phrase in phrases if phrase in text}
        assert (
            bool(licenses_by_doc[row["doc_id"]]) == bool(exact_matches)
            and set(licenses_by_doc[row["doc_id"]]) <= exact_matches
        )
