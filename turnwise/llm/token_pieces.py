"""Tokenize documents with a ``tokenizers`` vocabulary and split long ones into chunks."""

import json
from dataclasses import dataclass
from functools import lru_cache
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from turnwise.llm import documents
from turnwise.llm.batches import Columns, flat_map_texts
from turnwise.llm.word_merges import ID_TYPE, WordMerges

WORD_CACHE_SIZE = 600_000


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file available at ``path`` on every executor, and its end-of-document token id.

    Set ``by_word`` if the tokenizer discards whitespace and encodes each word independently.
    Each distinct word in a block is then encoded once, which is several times faster.
    """

    path: str
    end_id: int
    by_word: bool = False


def token_pieces(docs: DataFrame, vocabulary: Vocabulary, max_length: int) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split into chunks of ``max_length`` tokens.

    The last chunk may be shorter. The columns are ``doc_id``, ``piece`` (zero-based chunk index),
    ``start`` (token offset in the document), ``length`` and ``ids`` (little-endian uint32). Every
    input row is a document, even with a null or duplicate id. A null or empty text yields only
    ``end_id``.
    """
    end_token = np.array(vocabulary.end_id, ID_TYPE).tobytes()
    chunk_bytes = max_length * ID_TYPE.itemsize

    def encode_and_chunk(texts: pa.Array) -> tuple[np.ndarray, Columns]:
        encoder = _get_encoder(vocabulary.path)
        encoded = encoder.by_word(texts) if vocabulary.by_word else encoder.whole(texts)
        text_indices, chunk_indices, ids = zip(
            *(
                (text_index, start // chunk_bytes, content[start : start + chunk_bytes])
                for text_index, content in enumerate(
                    token_ids + end_token for token_ids in encoded
                )
                for start in range(0, len(content), chunk_bytes)
            )
        )
        lengths = np.array([len(chunk) for chunk in ids]) // ID_TYPE.itemsize
        starts = np.array(chunk_indices) * max_length
        return np.array(text_indices), {
            "piece": chunk_indices,
            "start": starts,
            "length": lengths,
            "ids": ids,
        }

    texts = documents.select_key_and_text(docs).select("doc_id", "text")
    return flat_map_texts(
        texts, encode_and_chunk, "piece int, start long, length long, ids binary"
    )


class _Encoder:
    """A tokenizer wrapper that caches the token ids of up to ``WORD_CACHE_SIZE`` words."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[str, bytes] = {}
        config = json.loads(self._tokenizer.to_str())
        self._merges = WordMerges(config) if WordMerges.fits(config) else None

    def whole(self, texts: pa.Array) -> list[bytes]:
        encodings = (
            self._tokenizer.encode(t, add_special_tokens=False)
            for t in texts.to_pylist()
        )
        return [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings]

    def by_word(self, texts: pa.Array) -> list[bytes]:
        word_lists = pc.ascii_split_whitespace(texts)
        dict_encoded = word_lists.flatten().dictionary_encode()
        token_ids = self._of_words(dict_encoded.dictionary).take(dict_encoded.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, token_ids), b""
        ).to_pylist()

    def _of_words(self, words: pa.Array) -> pa.Array:
        if self._merges is None:
            return self._recall(words)
        is_plain = self._merges.are_plain(words)
        parts = [
            self._merges.encode(words.filter(is_plain)),
            self._recall(words.filter(~is_plain)),
        ]
        indices = (
            np.where(is_plain, is_plain.cumsum(), is_plain.sum() + (~is_plain).cumsum())
            - 1
        )
        return pa.concat_arrays(parts).take(indices)

    def _recall(self, column: pa.Array) -> pa.Array:
        words = column.to_numpy(zero_copy_only=False)
        ids = np.fromiter(map(self._known.get, words), object, len(words))
        cache_misses = np.flatnonzero(np.equal(ids, None))
        ids[cache_misses] = np.fromiter(
            self._learn(words[cache_misses].tolist()), object, len(cache_misses)
        )
        return pa.array(ids, pa.binary())

    def _learn(self, words: list[str]) -> list[bytes]:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        content = np.array(encoding.ids, ID_TYPE).tobytes()
        bounds = (
            np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
            * ID_TYPE.itemsize
        )
        ids = [content[start:end] for start, end in pairwise(bounds.tolist())]
        self._known.update(islice(zip(words, ids), WORD_CACHE_SIZE - len(self._known)))
        return ids


@lru_cache(maxsize=1)
def _get_encoder(path: str) -> _Encoder:
    return _Encoder(path)
