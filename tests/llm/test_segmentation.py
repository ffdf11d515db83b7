"""Test sampled segmentations against exhaustive enumeration, and round trips through the SentencePiece decoder."""

import math
import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from shelfcast.llm import jobs, lattice, segmentation
from shelfcast.llm.lattice import load_vocabulary
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, generate_text
from tests.support import (
    make_dataframe,
    read_records,
    collect_records,
    collect_sorted_tuples,
)

MODEL = Path(os.environ["TOKENIZER_DIR"], segmentation.DEFAULT_MODEL)
PROCESSOR = SentencePieceProcessor(model_file=str(MODEL))


def enumerate_segmentations(text, alpha):
    def iter_segmentations(suffix):
        if not suffix:
            yield ()
        for length in range(1, len(suffix) + 1):
            if (
                piece_id := PROCESSOR.piece_to_id(suffix[:length])
            ) != PROCESSOR.unk_id():
                yield from (
                    (piece_id, *tail) for tail in iter_segmentations(suffix[length:])
                )

    log_probs = load_vocabulary(MODEL.read_bytes()).log_probs
    weights = {
        ids: math.exp(alpha * log_probs[list(ids)].sum())
        for ids in iter_segmentations(PROCESSOR.normalize(text))
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def group_by_document(samples_df):
    grouped = defaultdict(list)
    for row in sorted(collect_records(samples_df), key=lambda row: row["sample"]):
        grouped[row["doc_id"]].append({**row, "ids": tuple(row["ids"])})
    return grouped


def test_exhaustive_sampling_returns_each_segmentation_once_with_its_probability(spark):
    expected = enumerate_segmentations("the  cats", 0.3)
    actual = group_by_document(
        segmentation.sample_segmentations(
            make_corpus(spark, [(1, "the  cats")]), samples=999, alpha=0.3
        )
    )[1]
    assert len(actual) == len(expected) > 100
    assert {row["ids"]: math.exp(row["log_prob"]) for row in actual} == pytest.approx(
        expected
    )
    assert {row["log_inclusion"] for row in actual} == {0.0}


@pytest.mark.parametrize(
    "text",
    ["to a", f"a{'字' * 30} a{'字' * 70} to"],
    ids=["close choices", "distant choices"],
)
def test_samples_without_replacement_with_unbiased_inclusion_weights(spark, text):
    n_docs = 6000
    probs = enumerate_segmentations(text, 0.1)
    documents = make_corpus(spark, ((doc_id, text) for doc_id in range(n_docs)))
    doc_samples = group_by_document(
        segmentation.sample_segmentations(documents, samples=3, alpha=0.1)
    ).values()
    first_counts, second_counts = (
        Counter(samples[i]["ids"] for samples in doc_samples) for i in range(2)
    )
    estimated_probs = Counter()
    for row in (row for samples in doc_samples for row in samples):
        estimated_probs[row["ids"]] += (
            math.exp(row["log_prob"] - row["log_inclusion"]) / n_docs
        )
    for ids, prob in probs.items():
        second_draw_prob = sum(
            other_prob * prob / (1 - other_prob)
            for other_ids, other_prob in probs.items()
            if other_ids != ids
        )
        observed = (
            first_counts[ids] / n_docs,
            second_counts[ids] / n_docs,
            estimated_probs[ids],
        )
        assert observed == pytest.approx((prob, second_draw_prob, prob), abs=0.02)


def test_edge_case_and_long_texts_round_trip(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "  a ▁ b <s> <0x41> 𠀀 \U000f0000 ",
        "漢字" * 500,
        generate_text(0, 40_000),
    ]
    samples_df = segmentation.sample_segmentations(make_corpus(spark, enumerate(texts)))
    samples_by_id = group_by_document(
        samples_df.withColumn("decoded", segmentation.decode_pieces(col("ids")))
    )
    for doc_id, text in enumerate(texts):
        assert (
            len({row["ids"] for row in samples_by_id[doc_id]})
            == len(samples_by_id[doc_id])
            >= 1
        )
        for row in samples_by_id[doc_id]:
            assert row["round_trips"] and row["decoded"] == PROCESSOR.decode(
                list(row["ids"])
            ) == (text or "")
            assert -math.inf < row["log_inclusion"] <= 0
    assert [row["ids"] for row in samples_by_id[0] + samples_by_id[1]] == [(), ()]


def test_lattice_paths_and_probabilities_are_independent_of_shared_step_limit(
    monkeypatch,
):
    # The gene sequence is synthetic.
    texts = [
        "a" * 1500,
        f"gene {''.join(random.Random(0).choices('acgt', k=3000))} {'=' * 1100}",
        "",
        generate_text(0, 50),
    ]

    def sample_paths(shared_steps):
        monkeypatch.setattr(lattice, "_SHARED_STEPS", shared_steps)
        token_lattice = lattice.Lattice(
            load_vocabulary(MODEL.read_bytes()), texts, segmentation.ALPHA
        )
        uniforms = np.random.default_rng(0).random(token_lattice.ends[-1])
        return [
            (ids.tolist(), log_prob)
            for ids, log_prob in token_lattice.walk(token_lattice.starts, uniforms)
        ]

    expected = [
        (ids, pytest.approx(log_prob)) for ids, log_prob in sample_paths(math.inf)
    ]
    assert sample_paths(0) == expected
    assert sample_paths(3) == expected
    assert sample_paths(1024) == expected


def test_sampling_is_deterministic_per_doc_id_and_seed(spark):
    text = generate_text(0, 200)
    single_doc_samples = group_by_document(
        segmentation.sample_segmentations(make_corpus(spark, [(7, text)]))
    )
    rows = [(n, generate_text(n, 90)) for n in range(7)] + [
        (7, text),
        (7, text),
        (8, text),
        (None, text),
    ]
    batch_samples = group_by_document(
        segmentation.sample_segmentations(make_corpus(spark, rows))
    )
    assert batch_samples[7][::2] == batch_samples[7][1::2] == single_doc_samples[7]
    assert (
        batch_samples[8][0]["ids"]
        != single_doc_samples[7][0]["ids"]
        != batch_samples[None][0]["ids"]
    )
    assert (
        group_by_document(
            segmentation.sample_segmentations(make_corpus(spark, [(7, text)]), seed=1)
        )
        != single_doc_samples
    )


def test_epochs_use_distinct_segmentations_when_possible(spark):
    encoded_df = segmentation.encode_epochs(
        make_corpus(
            spark, [(1, generate_text(1, 9))] * 3 + [(2, None)] * 2 + [(3, "x")]
        )
    )
    expected = [(1, 1, 1), (1, 2, 2), (1, 3, 3), (2, 1, 1), (2, 2, 1), (3, 1, 1)]
    assert collect_sorted_tuples(encoded_df, "doc_id", "epoch", "sample") == expected
    assert len({row["ids"] for row in group_by_document(encoded_df)[1]}) == 3
    assert segmentation.encode_epochs(make_corpus(spark, [])).count() == 0


def test_truncated_copy_is_assigned_to_last_epoch(session):
    rows = (
        [(1, "one two")]
        + [(1, "one two three")] * 2
        + [(None, "a"), (None, "bb"), (2, "x")]
    )
    encoded_df = segmentation.encode_epochs(make_corpus(session, rows), keep=["weight"])
    decoded_df = encoded_df.select(
        "doc_id", "epoch", segmentation.decode_pieces(col("ids")), "weight"
    )
    expected = [
        (None, 1, "bb"),
        (None, 2, "a"),
        (1, 1, rows[1][1]),
        (1, 2, rows[1][1]),
        (1, 3, "one two"),
        (2, 1, "x"),
    ]
    assert collect_sorted_tuples(decoded_df) == [(*row, "weight") for row in expected]


def test_accepts_model_uri_and_raises_when_no_model_is_configured(spark, monkeypatch):
    uri = f"file://{os.environ['TOKENIZER_DIR']}/{segmentation.DEFAULT_MODEL}"
    documents = make_corpus(spark, [(1, "x")])
    monkeypatch.delenv("TOKENIZER_DIR")
    assert segmentation.sample_segmentations(documents, uri).first().round_trips
    with pytest.raises(ValueError, match="set TOKENIZER_DIR"):
        segmentation.sample_segmentations(documents)


def test_decodes_external_and_invalid_token_ids(spark):
    sequences = [
        None,
        [],
        [1, *PROCESSOR.encode("héllo\n😀"), 2],
        [PROCESSOR.piece_to_id("<0xFF>")],
        [None, 10**6],
    ]
    decoded_df = make_dataframe(spark, "ids array<int>", zip(sequences)).select(
        segmentation.decode_pieces(col("ids"))
    )
    assert [row[0] for row in decoded_df.collect()] == [
        None,
        "",
        "héllo\n😀",
        "�",
        "⁇  ⁇ ",
    ]


def test_job_encodes_every_document(spark, small_data):
    samples_by_id = group_by_document(jobs.sampled_segmentations(spark, small_data))
    for row in read_records(small_data, "documents"):
        assert {
            PROCESSOR.decode(list(sample["ids"]))
            for sample in samples_by_id[row["doc_id"]]
        } == {row["text"]}
