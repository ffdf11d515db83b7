"""Test spot signatures against a pure-Python reference, and near-duplicate classes against all-pairs comparison."""

import re
from zlib import crc32

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shelfcast.llm import jobs
from shelfcast.llm.spot_signatures import (
    SpotSignatureConfig,
    compare_texts,
    jaccard_similarity,
    near_duplicate_classes,
    spot_signatures,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    mutate_text,
    generate_text,
    find_connected_components,
)
from tests.support import make_dataframe, read_records, collect_sorted_tuples

TEXTS = [
    *EDGE_CASE_TEXTS,
    "no anchors here",
    "nor here either",
    *(mutate_text(generate_text(n % 3, 300 - 2 * n), n, n % 11 * 2) for n in range(90)),
    *[generate_text(5, 40)] * 30,
    generate_text(6, 40_000),
]


def extract_spot_signatures(text, config=SpotSignatureConfig()):
    words, stopwords = re.findall(r"[^\W_]+", (text or "").lower()), {
        *config.anchors,
        *config.fillers,
    }
    words, signatures = ["", *words], set()
    for i, word in enumerate(words):
        if word in config.anchors or (
            word not in stopwords and crc32(word.encode()) % config.anchor_one_in == 0
        ):
            content_words = [
                token for token in words[i + 1 : i + 400] if token not in stopwords
            ]
            signatures.add(
                (
                    word,
                    *content_words[config.distance - 1 :: config.distance][
                        : config.chain
                    ],
                )
            )
    return signatures


def jaccard(a, b):
    return len(a & b) / len(a | b) if a or b else 1.0


@pytest.mark.parametrize(
    "spots",
    [
        SpotSignatureConfig(),
        SpotSignatureConfig(("the", "is"), ("a", "of"), chain=3, distance=2),
    ],
)
def test_jaccard_similarity_matches_reference_unless_pruned_by_length(spark, spots):
    pairs = list(zip(TEXTS, TEXTS[1:])) + list(zip(TEXTS, TEXTS[3:]))
    df = make_dataframe(spark, "a string, b string", pairs).select(
        *(spot_signatures(col(name), spots).alias(name) for name in "ab")
    )
    for texts, (size, similarity) in zip(
        pairs, df.select(F.size("a"), jaccard_similarity(df.a, df.b, 0.25)).collect()
    ):
        a, b = (extract_spot_signatures(text, spots) for text in texts)
        is_pruned = 4 * min(len(a), len(b)) < max(len(a), len(b))
        assert (size, similarity) == (len(a), 0.0 if is_pruned else jaccard(a, b))


def test_similarity_ignores_case_and_punctuation_and_tolerates_boilerplate_or_extra_anchor(
    spark,
):
    article = generate_text(7, 300)
    long_words_text = " ".join(
        word for word in generate_text(8, 700).split() if len(word) > 4
    )
    pairs = [
        ("The cat sat on a red mat", "THE cat, sat on\na red mat!"),
        (article, f"Home | Login | Cart\n{article} Share Print"),
        (long_words_text, f"{long_words_text} my end"),
        (long_words_text, f"{long_words_text} the end"),
    ]
    exact_match, *near_matches = (
        compare_texts(make_dataframe(spark, "a string, b string", pairs), "a", ["b"])
        .select("likenesses.b")
        .collect()
    )
    assert exact_match.b == 1 and all(row.b > 0.9 for row in near_matches)


def test_compare_texts_returns_exact_similarity_regardless_of_length(spark):
    full_text = generate_text(9, 2000)
    texts = [
        *EDGE_CASE_TEXTS,
        full_text[:900],
        full_text[:900],
        full_text,
        generate_text(6, 40_000),
    ]
    df = make_corpus(spark, enumerate(texts)).withColumns(
        {"set_0": lit(full_text), "likenesses": lit(1)}
    )
    similarity_df = compare_texts(df, "text", ["set_0"])
    assert collect_sorted_tuples(similarity_df, "row.doc_id", "likenesses.set_0") == [
        (
            doc_id,
            jaccard(extract_spot_signatures(text), extract_spot_signatures(full_text)),
        )
        for doc_id, text in enumerate(texts)
    ]
    assert (
        collect_sorted_tuples(similarity_df, "row.*") == collect_sorted_tuples(df)
        and compare_texts(df.limit(0), "text", ["set_0"]).isEmpty()
    )


@pytest.mark.parametrize(("fixture", "threshold"), [("spread", 0.8), ("spark", 0.6)])
def test_near_duplicate_classes_match_all_pairs_reference(request, fixture, threshold):
    signatures_by_id = {
        doc_id: extract_spot_signatures(text) for doc_id, text in enumerate(TEXTS)
    }
    expected = find_connected_components(
        signatures_by_id, lambda a, b: jaccard(a, b) >= threshold
    )
    documents = make_corpus(
        request.getfixturevalue(fixture),
        [*enumerate(TEXTS), (None, TEXTS[20]), (0, None)],
    )
    assert collect_sorted_tuples(near_duplicate_classes(documents, threshold)) == [
        (None, expected[20]),
        (0, 0),
        *expected.items(),
    ]


def test_empty_corpus_returns_no_rows(spark):
    assert near_duplicate_classes(make_corpus(spark, [])).count() == 0


def test_job_matches_reference_on_sample_corpus(spark, small_data):
    signatures_by_id = {
        row["doc_id"]: extract_spot_signatures(row["text"])
        for row in read_records(small_data, "documents")
    }
    expected = find_connected_components(
        signatures_by_id, lambda a, b: jaccard(a, b) >= 0.8
    )
    assert collect_sorted_tuples(
        jobs.spot_signature_classes(spark, small_data)
    ) == sorted(expected.items())
