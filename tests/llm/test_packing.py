"""Tests for tokenization, chunking and sequence packing."""

import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.comparing import to_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    numbered,
    random_paragraph,
    with_conflicting_columns,
)
from turnwise.llm.inputs import load_word_vocabulary
from turnwise.llm.packing import OpenBins, assemble_sequences, pack_documents
from turnwise.llm.token_pieces import token_pieces


def reference_pieces(rows: list[tuple], max_length: int) -> Counter:
    tokenizer = Tokenizer.from_file(load_word_vocabulary().path)
    pieces = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), max_length)):
            chunk = ids[start : start + max_length]
            pieces[doc_id, piece_index, start, len(chunk), chunk.tobytes()] += 1
    return pieces


@pytest.mark.parametrize("limit", [1, 3, 50])
def test_open_bins_matches_list_based_best_fit(limit):
    rng, bins, free_spaces, bin_usage = (
        random.Random(limit),
        OpenBins(40, limit),
        [],
        Counter(),
    )
    for length in rng.choices(range(1, 41), k=2_000):
        best_fit = min((space for space in free_spaces if space >= length), default=40)
        if best_fit < 40:
            free_spaces.remove(best_fit)
        if best_fit > length:
            free_spaces = sorted(free_spaces)[len(free_spaces) == limit :] + [
                best_fit - length
            ]
        bin_id, offset = bins.place(length)
        assert offset == bin_usage[bin_id] == 40 - best_fit
        bin_usage[bin_id] += length


@pytest.mark.parametrize("by_word", [True, False])
def test_token_pieces_match_reference_tokenizer(spark, by_word):
    rng = random.Random(12)
    fragments = [
        *"aBΣİé́ \n\t\v\x1c\x85\xa0'.,1😀한ᅡ\x00",
        "'s",
        "<|endoftext|>",
        "the",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=50)) for _ in range(300)),
        random_paragraph(rng, 7_000),
    ]
    pieces_df = token_pieces(
        numbered(spark, texts), replace(load_word_vocabulary(), by_word=by_word), 500
    )
    assert Counter(map(tuple, pieces_df.collect())) == reference_pieces(
        list(enumerate(texts)), 500
    )


def test_packing_is_contiguous_dense_and_independent_of_partitioning(spark):
    rng = random.Random(13)
    rows = [
        (doc_id, random_paragraph(rng, rng.choice((1, 1, 1, 2, 4, 9))))
        for doc_id in range(900)
    ]
    rows += [(None, None), (None, None), (5, "twice"), (5, "twice"), (901, "a " * 255)]
    docs_df = with_conflicting_columns(
        make_docs_df(spark, rows), "length", "shard", "ids"
    )
    packed_df, repacked_df = (
        pack_documents(df, load_word_vocabulary(), capacity=256, docs_per_shard=400)
        for df in (docs_df, docs_df.repartition(5))
    )
    pieces = to_sorted_tuples(packed_df)
    assert pieces == to_sorted_tuples(repacked_df)
    assert Counter(piece[:5] for piece in pieces) == reference_pieces(rows, 256)

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for doc_id, _, _, length, ids, checksum, sequence_id, offset in pieces:
        assert sequences[sequence_id].ids[4 * offset : 4 * (offset + length)] == ids
        assert (doc_id, offset) in zip(
            sequences[sequence_id].doc_ids, sequences[sequence_id].offsets
        )
        assert checksum == zlib.crc32(ids)
    lengths = [row.length for row in sequences.values()]
    assert max(lengths) == 256 and sum(lengths) > 0.97 * 256 * len(lengths)


def test_empty_input_produces_no_sequences(spark):
    assert (
        assemble_sequences(
            pack_documents(make_docs_df(spark, []), load_word_vocabulary())
        ).collect()
        == []
    )
