"""Tests for SentencePiece encoding with merge dropout (BPE-dropout) and for decoding."""

import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from tests.comparing import to_sorted_tuples, values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs_df,
    numbered,
    random_paragraph,
    with_conflicting_columns,
)
from turnwise.llm import merge_agenda, merge_dropout
from turnwise.llm.inputs import load_sentencepiece_model
from turnwise.llm.merge_dropout import decode_ids, encode_with_dropout


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(17)
    fragments = [
        *"aeth  \n\r\t=-.é中文😀\U000e0041\x00",
        "tion",
        "<s>",
        "<0x41>",
        "    ",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 90))) for _ in range(200)
    ]
    return [
        *random_texts,
        "a" * 999,
        " " * 200 + "x",
        "the" * 3_000,
        "=" * 64,
        random_paragraph(rng, 9_000),
        "",
    ]


def test_ids_match_sentencepiece_without_dropout(spark, texts):
    rows_by_id = collect_by_id(
        encode_with_dropout(
            numbered(spark, texts), load_sentencepiece_model(), dropout=0
        )
    )
    expected = SentencePieceProcessor(model_proto=load_sentencepiece_model()).encode(
        texts
    )
    assert [rows_by_id[doc_id].ids for doc_id in range(len(texts))] == expected
    assert not any(row.n_skipped for row in rows_by_id.values())


@pytest.mark.parametrize("dropout", [0.1, 0.6, 1])
def test_encode_decode_round_trip_is_lossless(spark, texts, dropout):
    all_texts = [*texts, *EDGE_CASE_TEXTS, "▁ ▁▁a"]
    encoded_df = encode_with_dropout(
        numbered(spark, all_texts), load_sentencepiece_model(), dropout
    )
    decoded = to_sorted_tuples(
        decode_ids(encoded_df.drop("text"), load_sentencepiece_model()),
        "doc_id",
        "text",
        "lossless",
    )
    assert decoded == [
        (doc_id, text or "", True) for doc_id, text in enumerate(all_texts)
    ]


def test_segmentation_is_deterministic_per_seed_and_id_and_matches_dropout_rate(spark):
    text = random_paragraph(random.Random(18), 200)
    docs = make_docs_df(
        spark,
        [(1, text), (2, text), (None, text), (3, "other"), (1, text), (None, text)],
    )

    def encode(df, seed):
        encoded_df = encode_with_dropout(
            df.filter("text != 'other'"), load_sentencepiece_model(), 0.2, seed
        )
        return to_sorted_tuples(encoded_df, "doc_id", "ids", "n_skipped")

    seed0_rows = encode(docs, 0)
    seed1_rows = encode(docs, 1)
    assert seed0_rows == encode(with_conflicting_columns(docs.repartition(4), "ids"), 0)
    assert len({tuple(ids) for _, ids, _ in seed0_rows + seed1_rows}) == 6
    for _, ids, n_skipped in seed0_rows:
        assert n_skipped / (n_skipped + len(text) + 1 - len(ids)) == pytest.approx(
            0.2, abs=0.02
        )


def test_segmentation_is_independent_of_heap_use_and_batch_size(texts, monkeypatch):
    piece_table = merge_agenda.piece_table(load_sentencepiece_model())
    truncated_texts = [text[:40_000] for text in texts]

    def encode():
        ids, skip_counts = merge_dropout._encode(
            piece_table,
            truncated_texts,
            np.arange(len(truncated_texts), dtype=np.uint64),
            0.3,
        )
        return ids.to_pylist(), skip_counts.tolist()

    baseline = encode()
    monkeypatch.setattr(merge_agenda, "_WIDTHS", (1,))
    assert encode() == baseline
    monkeypatch.setattr(merge_dropout, "PORTION_CHARACTERS", 500)
    assert encode() == baseline


def test_handles_edge_case_token_ids_and_empty_input(spark):
    rows = [(None,), ([],), ([1, None, 272, -5, 99_999, 2],), ([3 + 0xFF],)]
    ids_df = spark.createDataFrame(rows, "ids array<int>")
    assert values(decode_ids(ids_df, load_sentencepiece_model()), "text") == [
        "",
        "",
        "the",
        "�",
    ]
    assert (
        encode_with_dropout(
            make_docs_df(spark, []), load_sentencepiece_model()
        ).collect()
        == []
    )
    assert values(
        encode_with_dropout(numbered(spark, [None]), load_sentencepiece_model()), "ids"
    ) == [[]]
