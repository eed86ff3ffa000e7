"""Tests for versioned output, directory trees, SequenceFiles, and model and prediction storage."""

import json
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.clientserver import ClientServerConnection
from pyarrow import fs
from pyspark import TaskContext

import wordvote
from tests import samples
from tests.comparing import (
    assert_model_matches_corpus,
    assert_rows_equal,
    collect_sorted_rows,
)
from wordvote.jobs.classification import classify_with_stored_model
from wordvote.jobs.exchange import pack_corpus
from wordvote.operators.model import Model
from wordvote.sources import folders, packs, versions
from wordvote.sources.models import MODEL_SCHEMAS
from wordvote.sources.sequence_files import write_pairs
from wordvote.sources.tables import read_table, write_table

FORMATS = ["parquet", "sequencefile"]


def test_replacing_output_requires_overwrite(spark, tmp_path):
    path = str(tmp_path / "out")
    first_version_df = write_table(spark.range(2), path)
    with pytest.raises(FileExistsError):
        write_table(spark.range(5, 6), path)
    write_table(
        read_table(spark, path).selectExpr("id + 5 AS id"), path, overwrite=True
    )
    assert collect_sorted_rows(read_table(spark, path)) == [(5,), (6,)]
    assert collect_sorted_rows(first_version_df) == [(0,), (1,)]


def test_uncommitted_output_is_ignored_and_does_not_block_writes(spark, tmp_path):
    path = str(tmp_path / "out")
    with pytest.raises(InterruptedError), versions.publish(
        spark, path
    ) as uncommitted_dir:
        spark.range(9).write.parquet(uncommitted_dir)
        raise InterruptedError
    with pytest.raises(FileNotFoundError, match="no complete output"):
        read_table(spark, path)
    write_table(spark.range(1), path)
    assert collect_sorted_rows(read_table(spark, path)) == [(0,)]
    assert versions.list_stale_folders(spark, path) == [uncommitted_dir]


def test_overwrite_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="not an output"):
        write_table(spark.range(1), str(tmp_path), overwrite=True)
    assert [child.name for child in tmp_path.iterdir()] == ["notes.txt"]


def test_directory_read_preserves_file_names_and_contents(spark, tmp_path):
    root = samples.write_tree(tmp_path / "a root+%20\xe9", samples.EDGE_CASE_FILES)
    files_df = folders.read_files(folders.list_files(spark, root), root)
    assert {
        path: bytes(content) for path, content in files_df.collect()
    } == samples.EDGE_CASE_FILES

    corpus_df = wordvote.read_corpus_dir(spark, root)
    replacement_char = "\N{REPLACEMENT CHARACTER}"
    assert collect_sorted_rows(corpus_df.where("label = '0% f+b'")) == [
        (
            "training",
            "0% f+b",
            "d+ 2%20[x].gz",
            12,
            f"caf{replacement_char}\nok\n{replacement_char}\n",
        )
    ]
    assert_rows_equal(
        wordvote.keep_word_lines(corpus_df).drop("n_bytes"),
        [
            ("training", "farm", "a.txt", "wheat corn wheat "),
            ("training", "farm", "digits.txt", ""),
            ("training", "farm", "empty.txt", ""),
            ("training", "fuel", "a.txt", "oil gas oil price "),
            ("training", "0% f+b", "d+ 2%20[x].gz", "ok "),
            ("test", "farm", "t.txt", "wheat corn "),
            ("test", "fuel", "t.txt", "oil "),
            ("test", "fuel", "empty.txt", ""),
            ("more, {odd}*", "farm", "x.txt", "corn "),
        ],
    )


@pytest.fixture
def store(tmp_path, monkeypatch):
    """Simulate a remote file system that is not mounted locally.

    Returns a function that writes a directory tree and returns its root and a listing log reader.
    Each log entry holds the directory and the partition ID of the task that listed it, or None
    outside a task. The first attempt to list the ``flaky`` directory fails.
    """
    log_path = tmp_path / "listings"
    local_fs = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())

    class FakeRemoteHandler(fs.FSSpecHandler):
        def get_type_name(self):
            return "store"

        def get_file_info(self, paths):
            return local_fs.get_file_info(paths)

        def get_file_info_selector(self, selector):
            task_context = TaskContext.get()
            if (
                selector.base_dir.endswith("/flaky")
                and not task_context.attemptNumber()
            ):
                raise ConnectionError("dropped by the test")
            with log_path.open("a") as log_file:
                print(
                    json.dumps(
                        [selector.base_dir, task_context and task_context.partitionId()]
                    ),
                    file=log_file,
                )
            return local_fs.get_file_info(selector)

        def open_input_stream(self, path):
            return local_fs.open_input_file(path)

    def populate_store(tree):
        root = samples.write_tree(tmp_path / "bucket", tree)
        return root, lambda: [
            tuple(json.loads(line)) for line in log_path.read_text().splitlines()
        ]

    monkeypatch.setattr(
        folders,
        "open_tree",
        lambda *_: (fs.PyFileSystem(FakeRemoteHandler(None)), "bucket"),
    )
    return populate_store


def test_reads_directory_tree_from_remote_file_system(spark, store, monkeypatch):
    root, _ = store(samples.EDGE_CASE_FILES)
    monkeypatch.setattr(folders, "_NAMES_PER_BATCH", 2)
    files_df = folders.read_files(folders.list_files(spark, root), root)
    assert {
        path: bytes(content) for path, content in files_df.collect()
    } == samples.EDGE_CASE_FILES
    test_pack_paths = [
        (path,) for path in samples.EDGE_CASE_FILES if path.startswith("test/")
    ]
    assert_rows_equal(folders.list_files(spark, root, ["test"]), test_pack_paths)


def test_remote_file_names_are_not_sent_to_python_driver(
    spark, store, tmp_path, monkeypatch
):
    labels = ["flaky", *"abcde", "big", "big", "big"]
    tree = {f"training/{labels[i % 9]}/unseen{i}": b"rye" * (i % 2) for i in range(180)}
    root, read_listings = store(tree)
    py4j_messages = []
    original_send = ClientServerConnection.send_command

    def spy_send_command(connection, command):
        py4j_messages.extend([command, response := original_send(connection, command)])
        return response

    with monkeypatch.context() as patch:
        patch.setattr(ClientServerConnection, "send_command", spy_send_command)
        records_df = pack_corpus(spark, root, str(tmp_path / "packs"))
    assert py4j_messages and not any("unseen" in message for message in py4j_messages)

    partition_by_dir = dict(read_listings())
    assert (
        len(partition_by_dir) == len(read_listings()) == 2 + 7
        and None not in partition_by_dir.values()
    )
    assert len({partition_by_dir[f"bucket/training/{label}"] for label in labels}) == 7
    expected = [
        ("training", f"{labels[i % 9]}:unseen{i}", "rye " * (i % 2)) for i in range(180)
    ]
    assert_rows_equal(records_df, expected)


def test_listing_prunes_directories_that_cannot_contain_documents(spark, store):
    root, read_listings = store(
        {**samples.EDGE_CASE_FILES, "training/a:b/x": b"", ".git/objects/x": b""}
    )
    assert folders.list_documents(spark, root, ["training", ".git"]).count() == 5
    listed_dirs = {folder.removeprefix("bucket") for folder, _ in read_listings()}
    assert listed_dirs == {
        "",
        "/training",
        "/training/farm",
        "/training/fuel",
        "/training/0% f+b",
    }


def test_path_manifest_replaces_listing_and_balances_skewed_class(
    spark, table, tmp_path
):
    tree = {
        f"training/{'big' if i % 10 else 'small'}/{i}": b"x" * (i % 2)
        for i in range(800)
    }
    root = samples.write_tree(tmp_path, {**tree, "training/big/unlisted": b"x"})
    manifest_df = table(
        [(path,) for path in [*tree, *tree, None, "test/a/b"]], "file_path string"
    )
    corpus_df = wordvote.read_corpus_dir(spark, root, ["training"], manifest_df)
    rows = corpus_df.selectExpr(
        "label", "doc_name", "text", "spark_partition_id() AS task"
    ).collect()
    assert_rows_equal(
        [(f"training/{row[0]}/{row[1]}", row.text.encode()) for row in rows],
        tree.items(),
    )
    rows_per_partition = Counter(row.task for row in rows if row.label == "big")
    assert (
        max(rows_per_partition.values())
        <= 2 * 720 / spark.sparkContext.defaultParallelism
    )


def test_missing_root_or_file_raises(spark, table, tmp_path):
    with pytest.raises(FileNotFoundError):
        wordvote.read_corpus_dir(spark, str(tmp_path / "nowhere"))
    listing_df = table([("p/c/gone",)], "file_path string")
    with pytest.raises(Exception, match="gone"):
        folders.read_files(listing_df, str(tmp_path)).collect()


def test_packs_are_standard_text_to_text_sequence_files(spark, table, tmp_path):
    rows = [(i, "farm", text) for i, text in enumerate(samples.EDGE_CASE_TEXTS)]
    wordvote.write_corpus_seq(table(rows), str(tmp_path / "ours"), "doc_id")
    records = [(f"farm:{i}", text or "") for i, _, text in rows]
    assert_rows_equal(
        spark.sparkContext.sequenceFile(str(tmp_path / "ours")).collect(), records
    )
    header = (tmp_path / "ours" / "part-00000").read_bytes()
    assert header.startswith(b"SEQ\x06" + b"\x19org.apache.hadoop.io.Text" * 2)

    codec = "org.apache.hadoop.io.compress.DefaultCodec"
    spark.sparkContext.parallelize(records, 1).saveAsSequenceFile(
        str(tmp_path / "theirs"), codec
    )
    single_file_df = wordvote.read_corpus_seq(
        spark, str(tmp_path / "theirs" / "part-00000")
    )
    assert_rows_equal(
        single_file_df, [("farm", str(i), text or "") for i, _, text in rows]
    )


def test_pack_names_support_special_characters(spark, table, tmp_path):
    names = ["", "%", "_a", ".", "..", "a/b", "x,y:{z}*", "t\xe9st"]
    for name in names:
        write_pairs(
            table([("c:d", name)], packs.RECORD_SCHEMA),
            packs.pack_folder(str(tmp_path), name),
        )
    assert_rows_equal(
        packs.read_packs(spark, str(tmp_path)), [(name, "c:d", name) for name in names]
    )


@pytest.mark.parametrize("file_format", FORMATS)
@pytest.mark.parametrize(
    "rows", [[], [*samples.MARKET_TRAINING, (5, "", "k:1 k:2 : \U0001f33e")]]
)
def test_model_save_load_round_trip(spark, table, tmp_path, file_format, rows):
    wordvote.save_model(wordvote.fit(table(rows)), str(tmp_path), file_format)
    assert_model_matches_corpus(wordvote.load_model(spark, str(tmp_path)), rows)


@pytest.mark.parametrize("file_format", [*FORMATS, "flat"])
def test_overflowed_count_is_ignored_in_every_format(
    spark, table, tmp_path, file_format
):
    counts = [*zip("abc", "xxx", (-5, 1, 90)), *zip("abc", "yyy", (100, 99, 10))]
    counts_df = table(counts, MODEL_SCHEMAS["term_counts"])
    model_path = str(tmp_path / "model")
    if file_format == "flat":
        counts_df.write.parquet(model_path)
    else:
        wordvote.save_model(Model.from_counts(counts_df), model_path, file_format)
    write_table(table([(1, None, "x x x")]), str(tmp_path / "docs"))
    is_flat = file_format == "flat"
    output_path = str(tmp_path / "out")
    result = classify_with_stored_model(
        spark, model_path, str(tmp_path / "docs"), output_path, is_flat
    )
    assert result.ignored_counts == 1 and (result.folder == output_path) == is_flat
    assert pq.read_table(result.folder).to_pylist() == [{"doc_id": 1, "predicted": "c"}]


def test_overflowed_class_total_is_recomputed(spark, table, tmp_path):
    records = {
        "term_counts": [
            ("a:x", 2**31 - 1),
            ("a:y", 2**31 - 1),
            ("a:z", 9),
            ("b:x", 50),
        ],
        "class_totals": [("a", 7), ("b", 50)],
        "vocabulary": [(term, 1) for term in "xyz"],
    }
    for name, pairs in records.items():
        write_pairs(table(pairs, "key string, n bigint"), str(tmp_path / name))
    model = wordvote.load_model(spark, str(tmp_path))
    assert_rows_equal(model.class_totals, [("a", 2**32 + 7), ("b", 50)])


def test_classify_raises_on_negative_count(table):
    model = Model.from_counts(
        table([("a", "x", -5), ("b", "x", 9)], MODEL_SCHEMAS["term_counts"])
    )
    with pytest.raises(Exception, match="a weight is null"):
        wordvote.classify(table(samples.MARKET_TEST), model)


def test_sequence_file_model_uses_colon_delimited_keys_and_32_bit_counts(
    spark, market_model, tmp_path
):
    wordvote.save_model(market_model, str(tmp_path), "sequencefile")
    model_dir = Path(versions.resolve_read_path(spark, str(tmp_path)))

    def read_records(name):
        return spark.sparkContext.sequenceFile(str(model_dir / name)).collectAsMap()

    assert read_records("term_counts")["farm:wheat"] == 3
    assert read_records("class_totals") == {"farm": 6, "fuel": 8}
    assert read_records("vocabulary") == dict.fromkeys(
        ["wheat", "corn", "price", "oil", "gas"], 1
    )
    assert b"io.IntWritable" in (model_dir / "vocabulary" / "part-00000").read_bytes()


@pytest.mark.parametrize(
    ("counts", "complaint"),
    [
        ([("a", "x", 2**31)], "does not fit 32 bits"),
        ([("a", "x", 2**31 - 1), ("a", "y", 1)], "does not fit 32 bits"),
        ([("a:b", "x", 1)], "cannot be part of a key"),
    ],
)
def test_sequence_file_save_rejects_values_only_parquet_supports(
    spark, table, tmp_path, counts, complaint
):
    model = Model.from_counts(table(counts, MODEL_SCHEMAS["term_counts"]))
    assert_rows_equal(
        wordvote.save_model(model, str(tmp_path / "table")).term_counts, counts
    )
    with pytest.raises(Exception, match=complaint):
        wordvote.save_model(model, str(tmp_path / "files"), "sequencefile")
    with pytest.raises(FileNotFoundError):
        wordvote.load_model(spark, str(tmp_path / "files"))


@pytest.mark.parametrize("file_format", FORMATS)
def test_predictions_write_read_round_trip(spark, table, tmp_path, file_format):
    rows = [("a:1", "farm"), ("", "")]
    wordvote.write_predictions(
        table(rows, "doc_name string, predicted string"), str(tmp_path), file_format
    )
    assert_rows_equal(
        wordvote.read_predictions(spark, str(tmp_path), file_format), rows
    )
