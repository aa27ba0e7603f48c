"""SentencePiece encoding with seeded BPE-dropout, and the matching decoder.

``model`` is a serialized BPE model with byte fallback and identity normalization. It is shipped
in the task closure, so executors do not need a copy of the model file.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from turnwise.llm import documents
from turnwise.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_bounds,
    from_list_array,
    mix64,
    segment_sums,
    to_list_array,
)
from turnwise.llm.batches import Columns, with_computed_columns
from turnwise.llm.merge_agenda import (
    MERGED_AWAY,
    NO_PIECE,
    MergeAgenda,
    PieceTable,
    piece_table,
)

PORTION_CHARACTERS = 600_000

# The first code points that take two, three and four bytes in UTF-8.
_UTF8_LENGTH_THRESHOLDS = (0x80, 0x800, 0x10000)


def encode_with_dropout(
    docs: DataFrame, model: bytes, dropout: float = 0.1, seed: int = 0
) -> DataFrame:
    """Tokenize documents, adding ``ids``, ``n_tokens``, ``n_skipped`` and ``lossless``.

    ``n_skipped`` counts skipped merges, and ``lossless`` is true if decoding reproduces the text.

    Each candidate merge is skipped with probability ``dropout``, based on a hash of ``seed``,
    ``doc_id``, its position and its piece. Task retries are therefore deterministic; use a new seed
    per epoch to resample. With ``dropout`` 0 the ids match SentencePiece's, except that a literal
    U+2581 (its whitespace marker) is encoded with byte fallback so that it round-trips.

    Rows with the same text and ``doc_id`` (including null) get the same token ids. Null or empty
    text produces no tokens.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must lie between 0 and 1")

    def encode_batch(texts: pa.Array, keys: pa.Array) -> Columns:
        table = piece_table(model)
        ids, skip_counts = _encode(
            table, texts.to_pylist(), keys.to_numpy().view(np.uint64), dropout
        )
        is_lossless = pc.equal(_decode(table, ids), texts.cast(pa.binary()))
        return {
            "ids": ids,
            "n_tokens": ids.value_lengths(),
            "n_skipped": skip_counts,
            "lossless": is_lossless,
        }

    fields = "ids array<int>, n_tokens long, n_skipped long, lossless boolean"
    dropout_key = xxhash64(lit(seed).cast("long"), documents.doc_id())
    return with_computed_columns(
        docs, encode_batch, fields, documents.text(), dropout_key
    )


def decode_ids(rows: DataFrame, model: bytes) -> DataFrame:
    """Decode the ``ids`` column into a ``text`` column.

    A null or empty list decodes to an empty string. Null, control and unknown ids are ignored, and
    invalid UTF-8 is replaced with U+FFFD.
    """

    def decode_batch(ids: pa.Array) -> Columns:
        decoded_bytes = _decode(piece_table(model), ids).to_pylist()
        return {"text": [text.decode(errors="replace") for text in decoded_bytes]}

    return with_computed_columns(
        rows, decode_batch, "text string", col("ids").cast("array<int>")
    )


def _encode(
    table: PieceTable, texts: list[str], keys: np.ndarray, dropout: float
) -> tuple[pa.Array, np.ndarray]:
    """Return the token ids and the number of skipped merges for each text."""
    texts = [table.prefix + text if text else "" for text in texts]
    bounds = lengths_to_bounds(np.array([len(text) for text in texts]))
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    base_keys = keys - bounds[:-1].view(np.uint64) * GOLDEN_RATIO_64
    ids, token_counts, skip_counts = [], 0, 0
    for start, end in pairwise(_chunk_bounds(table, code_points)):
        local_bounds = np.clip(bounds, start, end) - start
        position_keys = np.arange(
            start, end, dtype=np.uint64
        ) * GOLDEN_RATIO_64 + base_keys.repeat(np.diff(local_bounds))
        symbols = table.of_character[code_points[start:end]]
        agenda = MergeAgenda(table, symbols, mix64(position_keys), dropout)
        agenda.run(local_bounds)
        chunk_ids, tokens_per_char = _with_byte_fallback(
            table, symbols, code_points[start:end]
        )
        ids.append(chunk_ids)
        token_counts = token_counts + segment_sums(tokens_per_char, local_bounds)
        skip_counts = skip_counts + segment_sums(agenda.skips, local_bounds)
    return (
        to_list_array(np.concatenate(ids), lengths_to_bounds(token_counts)),
        skip_counts,
    )


def _chunk_bounds(table: PieceTable, code_points: np.ndarray) -> list[int]:
    """Return chunk boundaries that no piece can span, to limit ``MergeAgenda`` memory use."""
    split_points = []
    for offset in range(PORTION_CHARACTERS, len(code_points), PORTION_CHARACTERS):
        symbols = table.of_character[
            code_points[offset - 1 : offset + PORTION_CHARACTERS]
        ]
        split_points += (
            offset + np.flatnonzero(~table.look_up(symbols[:-1], symbols[1:])[1])[:1]
        ).tolist()
    return [0, *split_points, len(code_points)]


def _with_byte_fallback(
    table: PieceTable, symbols: np.ndarray, code_points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return token ids after byte fallback, and the number of tokens starting at each character."""
    unknown_code_points = code_points[symbols == NO_PIECE]
    token_counts = (symbols != MERGED_AWAY).astype(np.int64)
    token_counts[symbols == NO_PIECE] = 1 + np.digitize(
        unknown_code_points, _UTF8_LENGTH_THRESHOLDS
    )
    ids = np.repeat(symbols, token_counts)
    utf8_bytes = unknown_code_points.tobytes().decode("utf-32-le").encode()
    ids[ids == NO_PIECE] = table.byte_ids[np.frombuffer(utf8_bytes, np.uint8)]
    return ids, token_counts


def _decode(table: PieceTable, id_lists: pa.Array) -> pa.Array:
    values, bounds = from_list_array(id_lists)
    ids = values.fill_null(NO_PIECE).to_numpy()
    pieces = table.spellings.take(pa.array(ids, mask=(ids < 0) | (ids >= table.size)))
    texts = pc.binary_join(
        to_list_array(pieces.fill_null(b""), bounds), b""
    ).to_pylist()
    return pa.array(
        [text.removeprefix(table.prefix.encode()) for text in texts], pa.binary()
    )
