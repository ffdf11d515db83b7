"""Test the accuracy of the compression-based toxicity classifier on unseen documents."""

import math
import random
import zlib
from itertools import accumulate

import numpy as np
import pytest
import zstandard
from pyspark.sql.functions import col

from shelfcast.llm import jobs, toxicity
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_corpus,
    mutate_text,
    generate_text,
    write_corpus,
)
from tests.support import (
    make_dataframe,
    read_records,
    collect_records,
    collect_sorted_tuples,
)

# Made-up insults.
INSULTS = ("grobnard", "snivelq", "blatherox", "Quarkface", "zwoddler")
LABELS_SCHEMA = "doc_id long, toxic int"


def generate_toxic_text(seed, n_words=120):
    rng = random.Random(seed)
    words = generate_text(seed, n_words).split()
    for i in rng.sample(range(n_words), 3 + n_words // 60):
        words[i] = rng.choice(INSULTS)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 120) if n % 5 else generate_toxic_text(n), int(n % 5 == 0))
        for n in range(400)
    ]
    rows += [
        (400 + n, mutate_text(generate_toxic_text(400), n, 1), 1) for n in range(30)
    ]
    rows += [
        (500, None, 0),
        (501, generate_toxic_text(501), None),
        (None, generate_toxic_text(502), 1),
        rows[0],
    ]
    labels = make_dataframe(
        spark,
        LABELS_SCHEMA,
        [(doc_id, label) for doc_id, _, label in rows] + [(999, 1)],
    )
    return toxicity.fit_toxicity(make_corpus(spark, (row[:2] for row in rows)), labels)


def test_drops_unseen_toxic_texts_and_preserves_clean_rows(spark, model):
    clean = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 50_000),
        *(generate_text(n, 20 + n % 400) for n in range(1000, 1100)),
        "same",
        "same",
    ]
    toxic = [generate_toxic_text(n, 20 + n % 400) for n in range(2000, 2050)]
    filtered_df = toxicity.drop_toxic(
        make_corpus(spark, ((1, text) for text in clean + toxic)), model
    )
    assert sorted(collect_sorted_tuples(filtered_df), key=repr) == sorted(
        ((1, text, *CONFLICTING_COLUMNS) for text in clean), key=repr
    )


def test_detects_toxic_passage_at_end_of_long_text(model):
    clean_score, toxic_score = model.scores(
        [
            generate_text(1, 5000).encode(),
            f"{generate_text(1, 5000)} {generate_toxic_text(7, 400)}".encode(),
        ]
    )
    assert clean_score < 0.5 <= toxic_score


def test_scores_match_per_window_compression_reference(model):
    toxic_dict = model.dictionaries.toxic
    clean_dict = model.dictionaries.ordinary
    assert all(
        zstandard.ZstdCompressionDict(dictionary).dict_id()
        for dictionary in (toxic_dict, clean_dict)
    )
    combined_compressor = toxicity._build_compressor(toxic_dict + clean_dict)
    clean_compressor = toxicity._build_compressor(clean_dict)
    for text in (
        "",
        "Grobnard!",
        generate_text(900, 200),
        generate_toxic_text(901),
        f"{generate_text(902, 900)} {generate_toxic_text(903, 50)}",
    ):
        words = text.lower().replace("!", "").encode().split()
        prefix_sums = (
            accumulate(byte * (2 * i + 1) for i, byte in enumerate(b" " + word))
            for word in [*words, b""]
        )
        encoded, window_scores = (
            bytes(total % 256 for word_sums in prefix_sums for total in word_sums),
            [],
        )
        for start in range(0, max(len(encoded) - 12, 1), 48):
            window = encoded[start : start + 60] + bytes(24)
            gain = len(clean_compressor.compress(window)) - len(
                combined_compressor.compress(window)
            )
            window_scores.append(
                gain - model.gain_threshold + 1 if gain >= model.gain_threshold else 0
            )
        max_rolling_sum = max(
            sum(window_scores[i : i + 48]) for i in range(len(window_scores))
        )
        logit = model.weights[0] + model.weights[1] * math.log1p(
            max_rolling_sum * 48 / (min(len(window_scores), 48) + 4)
        )
        assert model.scores([text.encode()])[0] == pytest.approx(
            1 / (1 + math.exp(-logit)), abs=1e-12
        )


@pytest.mark.parametrize(
    "space", [" ", ""], ids=["a phrase of ordinary words", "text without spaces"]
)
def test_detects_toxic_phrases_with_or_without_spaces(space):
    def generate_example(seed):
        words = generate_text(seed, 80, vocabulary=300).split()
        if seed % 2:
            words.insert(
                seed % 80, space.join(["bade", "the", "fide", "gode", "with", "hude"])
            )
        return space.join(words).encode()

    model = toxicity.fit_sample(
        [*map(generate_example, range(300))],
        np.arange(300) % 2 == 1,
        0.5,
        toxicity.MAX_OVERLAP,
    )
    assert (
        (model.scores([*map(generate_example, range(300, 500))]) >= 0.5)
        == np.arange(200) % 2
    ).mean() >= 0.99


@pytest.mark.parametrize(
    ("labels", "is_toxic"), [([], False), ([(0, 0)], False), ([(0, 1)], True)]
)
def test_score_is_constant_when_training_data_lacks_a_class(spark, labels, is_toxic):
    documents = make_corpus(
        spark, enumerate([generate_text(0, 30), generate_toxic_text(1), None])
    )
    model = toxicity.fit_toxicity(
        documents, make_dataframe(spark, LABELS_SCHEMA, labels)
    )
    ((score,),) = collect_sorted_tuples(
        documents.select(model.score(col("text"))).distinct()
    )
    assert (score >= 0.5) == is_toxic


@pytest.mark.parametrize("rows", [[], [(0, ""), (1, "x")]])
def test_scores_are_valid_with_empty_or_minimal_training_data(spark, rows):
    model = toxicity.fit_toxicity(
        make_corpus(spark, rows), make_dataframe(spark, LABELS_SCHEMA, [(0, 0), (1, 1)])
    )
    assert all(0 <= score <= 1 for score in model.scores([b"", b"some words"]))


def test_training_sample_is_bounded_and_deduplicated(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "fit_sample", lambda texts, *_: texts)
    documents = make_corpus(spark, ((n, f"{n % 50:010}") for n in range(200)))
    labels = make_dataframe(spark, LABELS_SCHEMA, ((n, n % 2) for n in range(200)))
    sizes = [
        len(toxicity.fit_toxicity(documents, labels, *limits))
        for limits in [(), (7,), (7, 35)]
    ]
    assert sizes == [50, 14, 6]


def test_job_does_not_train_on_held_out_labels(spark, sample_data, tmp_path):
    labels = [
        {
            **row,
            "toxic": (
                row["toxic"]
                if zlib.crc32(str(row["doc_id"]).encode()) % 5
                else 1 - row["toxic"]
            ),
        }
        for row in read_records(sample_data, "labels")
    ]
    flipped_dir = write_corpus(
        tmp_path, documents=read_records(sample_data, "documents"), labels=labels
    )
    assert collect_sorted_tuples(
        jobs.toxicity_scores(spark, flipped_dir)
    ) == collect_sorted_tuples(jobs.toxicity_scores(spark, sample_data))


def test_held_out_precision_and_recall(spark, large_data):
    labels_by_id = {
        row["doc_id"]: row["toxic"] for row in read_records(large_data, "labels")
    }
    held_out_rows = [
        row
        for row in collect_records(jobs.toxicity_scores(spark, large_data))
        if row["held_out"]
    ]
    outcomes = [
        (labels_by_id[row["doc_id"]], row["predicted"])
        for row in held_out_rows
        if row["doc_id"] in labels_by_id
    ]
    tp, fn, fp = (outcomes.count(outcome) for outcome in [(1, 1), (1, 0), (0, 1)])
    assert tp / (tp + fn) >= 0.9 and tp / (tp + fp) >= 0.9
