"""Test the queries on the sample tables against reference implementations from other test modules."""

from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.comparing import to_sorted_tuples, values
from tests.llm.corpora import numbered
from tests.llm.test_credentials import ACCESS, HEX, reference_strong_matches
from tests.llm.test_line_quality import COUNT_COLUMNS, plain_counts
from tests.llm.test_near_duplicates import reference_groups
from tests.llm.test_packing import reference_pieces
from tests.llm.test_repeated_bytes import reference_byte_removal
from turnwise.llm import queries


@pytest.fixture(scope="module")
def texts(sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id")
    assert table["doc_id"].to_pylist() == list(range(table.num_rows))
    return table["text"].to_pylist()


def test_linked_secrets(spark, sample_dir, texts):
    expected = []
    for doc_id, matches in enumerate(
        reference_strong_matches(text, group=0) for text in texts
    ):
        counts = [
            sum(match[0] == kind for match in matches)
            for kind in ("assign", "access", "hex")
        ]
        spans = ",".join(f"{kind}:{start}:{end}" for kind, start, end in matches)
        expected.append((doc_id, *counts, sha256(spans.encode()).hexdigest()))
    assert [
        row[:5] for row in to_sorted_tuples(queries.linked_secrets(spark, sample_dir))
    ] == expected


def test_assignment_span_covers_full_match(spark, tmp_path):
    # These are fake credentials for testing.
    cases = {
        f'😀 Token" = "{HEX}"': "assign:2:44,hex:12:44",
        f"{ACCESS}TOKEN=abcdef": "access:0:25,assign:20:32",
        "secret=abc passwd:  abcdef": "assign:11:26",
        None: "",
    }
    numbered(spark, list(cases)).write.parquet(f"{tmp_path}/documents.parquet")
    actual = to_sorted_tuples(
        queries.linked_secrets(spark, str(tmp_path)), "doc_id", "spans", "base_sha256"
    )
    expected = [(spans, sha256(spans.encode()).hexdigest()) for spans in cases.values()]
    assert [row[1:] for row in actual] == expected


def test_line_verdicts(spark, sample_dir, texts):
    rows = to_sorted_tuples(
        queries.line_verdicts(spark, sample_dir), "doc_id", *COUNT_COLUMNS, "kept"
    )
    assert [row[1:-1] for row in rows] == list(map(plain_counts, texts))
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    is_correct = [
        rows[x["doc_id"]][-1] == x["quality"]
        for x in labels
        if not rows[x["doc_id"]][-2]
    ]
    assert np.mean(is_correct) > 0.98


def test_packing_plan(spark, sample_dir, texts):
    rows = to_sorted_tuples(queries.packing_plan(spark, sample_dir))
    expected = sorted(
        piece[:4] for piece in reference_pieces(list(enumerate(texts)), 4096)
    )
    assert [row[:4] for row in rows] == expected
    assert len({row[5] for row in rows}) <= sum(row[3] for row in rows) / 4096 + 2


def test_embedding_neighbours(spark, large_dir):
    table = pq.read_table(f"{large_dir}/embeddings.parquet")
    ids = table["vec_id"].to_numpy()
    vectors = np.array(table["embedding"].to_pylist())
    expected = {
        (query_id, neighbour_id)
        for query_id, query_vector in zip(ids[ids % 100 == 0], vectors[ids % 100 == 0])
        for neighbour_id in ids[
            np.argsort(np.linalg.norm(vectors - query_vector, axis=1))[1:11]
        ]
    }
    actual = to_sorted_tuples(
        queries.embedding_neighbours(spark, large_dir), "query_id", "vec_id"
    )
    assert len(actual) == len(expected) and len(expected & set(actual)) >= 0.95 * len(
        expected
    )


def test_near_duplicates(spark, sample_dir, texts):
    assert to_sorted_tuples(
        queries.near_duplicates(spark, sample_dir)
    ) == reference_groups(texts)


def test_repeated_byte_report(spark, sample_dir, texts):
    expected = [
        (
            doc_id,
            len(kept_bytes) + n_removed,
            n_removed,
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, kept_bytes, spans, n_removed in reference_byte_removal(texts, 200)
    ]
    assert to_sorted_tuples(queries.repeated_byte_report(spark, sample_dir)) == expected


@pytest.mark.parametrize(
    "job",
    [
        queries.quality_grades,
        queries.without_repeated_passages,
        queries.dropout_encodings,
    ],
)
def test_returns_one_row_per_document(spark, sample_dir, texts, job):
    assert values(job(spark, sample_dir), "doc_id") == list(range(len(texts)))


def test_maximal_chats_preserves_all_turns_of_unrelated_conversations(
    spark, sample_dir
):
    turn_count = pq.read_table(f"{sample_dir}/conversations.parquet").num_rows
    assert (
        sum(values(queries.maximal_chats(spark, sample_dir), "n_turns")) == turn_count
    )
