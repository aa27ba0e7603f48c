"""Test vectorized BPE encoding of plain words against the tokenizers library."""

import json
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from turnwise.llm.inputs import load_word_vocabulary
from turnwise.llm.word_merges import ID_TYPE, WordMerges


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(load_word_vocabulary().path)


@pytest.fixture(scope="module")
def merges(tokenizer):
    return WordMerges(json.loads(tokenizer.to_str()))


@pytest.mark.parametrize(
    "letters", ["a", "ab.", "etaoinshrÉé", "".join(map(chr, range(33, 256)))]
)
def test_plain_word_ids_match_reference_tokenizer(tokenizer, merges, letters):
    rng = random.Random(letters)
    words = pa.array(
        "".join(rng.choices(letters, k=rng.randint(1, 26))) for _ in range(3_000)
    )
    words = words.filter(merges.are_plain(words))
    actual = [
        np.frombuffer(ids, ID_TYPE).tolist() for ids in merges.encode(words).to_pylist()
    ]
    assert len(actual) > 100
    assert actual == [
        tokenizer.encode(w, add_special_tokens=False).ids for w in words.to_pylist()
    ]


def test_unsupported_words_are_excluded_from_fast_path(merges):
    words = pa.array(
        ["", "it's", "<|endoftext|>", "é", "İ", "a\xa0b", "2×3", "a" * 25]
    )
    is_plain = merges.are_plain(words)
    assert not is_plain.any()
    assert merges.encode(words.filter(is_plain)).to_pylist() == []


def test_detects_incompatible_tokenizer_config(tokenizer):
    config = json.loads(tokenizer.to_str())
    assert WordMerges.fits(config)
    assert not WordMerges.fits(config | {"normalizer": None})
    assert not WordMerges.fits(config | {"model": config["model"] | {"dropout": 0.1}})
