"""Tests for writing token IDs to shard files and reading them back."""

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext

from tests.comparing import assert_rows_equal
from tests.llm import corpora
from wordvote.llm import queries, token_files
from wordvote.llm.encoding import get_tokenizer_path
from wordvote.llm.token_files import Shard, open_token_files, write_token_files


def expected_token_records(rows, encode):
    start = 0
    for doc_id, text in corpora.texts_by_doc_id(rows).items():
        ids = np.array([*encode(text).ids, 2], "<u4")
        yield doc_id, start, len(ids), ids.tobytes()
        start += len(ids)


def test_round_trips_documents_and_single_tokens(spark, docs, table, encode, tmp_path):
    rows = corpora.edge_case_rows() + corpora.make_document_rows(
        (corpora.random_text(i, i) for i in range(99)), 100
    )
    write_token_files(
        docs(rows), str(tmp_path), get_tokenizer_path(), end_id=2, shard_tokens=500
    )
    files = open_token_files(spark, str(tmp_path))
    expected = list(expected_token_records(rows, encode))
    assert_rows_equal(files.documents(), expected)
    assert files.manifest.count() == len(list(tmp_path.rglob("*.dac"))) > 10

    token_ids = np.frombuffer(b"".join(row[3] for row in expected), "<u4").tolist()
    valid_positions = {
        *range(0, len(token_ids), 997),
        *(row[1] for row in expected),
        len(token_ids) - 1,
    }
    positions_df = table(
        [(pos,) for pos in (*valid_positions, 0, 0, -1, None, len(token_ids))],
        "position long",
    )
    assert_rows_equal(
        files.tokens_at(positions_df),
        [(pos, token_ids[pos]) for pos in valid_positions],
    )


def test_ignores_files_from_failed_task_attempts(docs, encode, tmp_path, monkeypatch):
    def fail_on_first_attempt(*args, **kwargs):
        from wordvote.llm.token_files import _write_shards

        yield from _write_shards(*args, **kwargs)
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionResetError("lost for the test")

    monkeypatch.setattr(token_files, "_write_shards", fail_on_first_attempt)
    rows = corpora.make_document_rows(["one", "two three"])
    files = write_token_files(docs(rows), str(tmp_path), get_tokenizer_path(), end_id=2)
    assert len(list(tmp_path.rglob("*.dac"))) == 2 * files.manifest.count()
    assert_rows_equal(files.documents(), expected_token_records(rows, encode))


def test_overwrite_is_opt_in_and_allows_empty_output(spark, docs, tmp_path):
    args = str(tmp_path), get_tokenizer_path(), 2
    write_token_files(docs(corpora.make_document_rows(["one"])), *args)
    with pa.memory_map(str(next(Path(tmp_path).rglob("*.dac")))) as file:
        assert Shard(file).ids[1] == 2
    with pytest.raises(FileExistsError):
        write_token_files(docs([]), *args)
    write_token_files(docs([]), *args, overwrite=True)
    assert open_token_files(spark, str(tmp_path)).documents().collect() == []
    with pytest.raises(ValueError, match="not a shard"):
        Shard(pa.BufferReader(bytes(64)))


def test_stored_token_ids_returns_offsets_and_checksums(spark, data_dir, encode):
    table_dir = str(data_dir / "sf0.001")
    records = expected_token_records(
        queries.read_documents(spark, table_dir).collect(), encode
    )
    expected = [(*metadata, zlib.crc32(ids)) for *metadata, ids in records]
    assert_rows_equal(queries.stored_token_ids(spark, table_dir), expected)
