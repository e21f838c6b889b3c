"""Tests for wavelet matrices and token files against plain lists of token IDs."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from mastline.llm import queries
from mastline.llm.encoding import read_tokenizer
from mastline.llm.token_files import TokenFiles, write_token_files
from mastline.llm.wavelet import WaveletMatrix, to_bit_planes
from tests.compare import assert_same_rows
from tests.llm.corpus import documents

END_TOKEN_ID = 1


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return read_tokenizer("word_bpe_49k.json")


@pytest.fixture(scope="module")
def ids_of(tokenizer):
    reference = Tokenizer.from_str(tokenizer)
    return lambda text: np.array(
        [*reference.encode(text or "", add_special_tokens=False).ids, END_TOKEN_ID],
        "<u4",
    )


@pytest.mark.parametrize("length", [1, 63, 64, 511, 512, 513, 200_000])
@pytest.mark.parametrize("vocabulary", [1, 2, 300, 2**16, 2**20])
def test_wavelet_matrix_queries_match_plain_array(length, vocabulary):
    ids = np.random.default_rng(length).integers(vocabulary, size=length)
    matrix = WaveletMatrix(to_bit_planes(ids), length)
    assert (matrix.decode() == ids).all()
    assert (matrix.access(np.arange(length)[-2000:]) == ids[-2000:]).all()
    query_ids = [0, int(ids[-1]), vocabulary - 1, vocabulary, 2**40, -1]
    assert matrix.count(np.array(query_ids)).tolist() == [
        (ids == token).sum() for token in query_ids
    ]
    for token in query_ids:
        assert [
            pos for batch in matrix.occurrences(token) for pos in batch
        ] == np.flatnonzero(ids == token).tolist()


def test_token_files_round_trip_and_support_count_and_search(
    spark, docs, rows, tokenizer, ids_of, tmp_path
):
    write_token_files(docs, str(tmp_path), tokenizer, END_TOKEN_ID, shard_tokens=3000)
    files = TokenFiles(spark, str(tmp_path))
    actual = sorted(files.documents().collect(), key=lambda row: row.start)
    assert_same_rows(
        [(row.doc_id, row.ids) for row in actual],
        [(row[0], ids_of(row[1]).tobytes()) for row in rows],
    )
    assert [row.doc_id for row in actual] == sorted(
        (row[0] for row in rows), key=lambda x: (x is not None, x)
    )

    stream = [
        (row.doc_id, *token)
        for row in actual
        for token in enumerate(np.frombuffer(row.ids, "<u4").tolist())
    ]
    assert [row.start for row in actual] == [
        pos for pos, (_, offset, _) in enumerate(stream) if offset == 0
    ]
    positions = range(0, len(stream), 97)
    assert_same_rows(
        files.tokens_at([-1, *positions, len(stream)]),
        [(pos, stream[pos][2]) for pos in positions],
    )
    token = int(ids_of("ka")[0])
    matches = [
        (pos, doc_id, offset)
        for pos, (doc_id, offset, token_id) in enumerate(stream)
        if token_id == token
    ]
    assert_same_rows(files.occurrences(token), matches)
    assert_same_rows(
        files.counts([token, 60_000]),
        [(token, len(matches)), (60_000, 0)] if rows else [],
    )

    if rows:
        shards = list(tmp_path.glob("shards/*.parquet"))
        assert len(shards) > 8 and {
            pq.read_metadata(shard).num_rows for shard in shards
        } == {1}
        assert sum(shard.stat().st_size for shard in shards) < 2 * len(stream)


def test_skewed_doc_id_is_split_across_write_tasks(spark, tokenizer, ids_of, tmp_path):
    doc_ids = [*range(2000), *[700] * 2000]
    docs = documents(spark, [(doc_id, "one two") for doc_id in doc_ids]).repartition(16)
    files = write_token_files(
        docs, str(tmp_path), tokenizer, END_TOKEN_ID, task_bytes=7500
    )
    assert (
        max(map(len, pq.read_table(tmp_path / "shards")["doc_ids"])) < len(doc_ids) / 4
    )
    ids = ids_of("one two")
    expected = [
        (doc_id, i * len(ids), len(ids), ids.tobytes())
        for i, doc_id in enumerate(sorted(doc_ids))
    ]
    assert_same_rows(files.documents(), expected)


def test_digests_match_full_text_encoding(spark, sample_dir, ids_of):
    expected, start = [], 0
    for row in (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = ids_of(row["text"])
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert_same_rows(queries.token_file_digests(spark, sample_dir), expected)
