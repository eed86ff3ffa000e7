"""The streaming jobs, each stopped at the worst moment and started again.

`run_in_two` ends the first run with an error once its batch is wholly written and before Spark
notes that, so the second run is given the same batch once more, followed by new rows.
"""

import itertools
import os
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

import wordvote
from tests import brute_force, samples
from tests.comparing import (
    assert_model_matches_corpus,
    assert_rows_equal,
    collect_sorted_rows,
)
from tests.samples import MARKET_TRAINING, timestamp_at
from wordvote import commands
from wordvote.sources import storage, versions
from wordvote.sources.tables import SCHEMAS, read_table
from wordvote.streaming import corpus, learning, serving
from wordvote.streaming.arrivals import read_file_stream
from wordvote.streaming.outputs import BatchTable

MARCH_8 = date(2025, 3, 8)
MARCH_9 = date(2025, 3, 9)
MARCH_11 = date(2025, 3, 11)


class StreamInputDir:
    """A file stream source directory for a standard table, read one file per micro-batch."""

    def __init__(self, spark, parent, name):
        self.folder = parent / name
        self.name = name
        self.numbers = itertools.count(1)
        self.folder.mkdir()
        self.stream = read_file_stream(spark, str(self.folder), name, files_per_batch=1)

    def deliver(self, rows, modified=None):
        file_number = next(self.numbers)
        file_path = self.folder / f"{file_number}.parquet"
        pq.write_table(samples.to_arrow_table(rows, SCHEMAS[self.name]), file_path)
        mtime = (modified or timestamp_at(file_number)).timestamp()
        os.utime(file_path, (mtime, mtime))


@pytest.fixture
def inbox(spark, tmp_path):
    return lambda name: StreamInputDir(spark, tmp_path, name)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def run_in_two(monkeypatch):
    def run_with_restart(start_query, batches_by_source, stop_after_commit=True):
        """``batches_by_source`` maps each input directory to its first-run and second-run rows."""
        original_foreach_batch = DataStreamWriter.foreachBatch

        def inject_failure(*_, **__):
            raise InterruptedError("stopped by the test")

        def failing_foreach_batch(writer, process_batch):
            return original_foreach_batch(
                writer,
                lambda batch_df, batch_id: inject_failure(
                    process_batch(batch_df, batch_id)
                ),
            )

        for source, (first_batch, _) in batches_by_source.items():
            source.deliver(first_batch)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped by"
        ):
            patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
            if not stop_after_commit:
                patch.setattr(storage, "move_files", inject_failure)
            start_query().awaitTermination()
        for source, (_, second_batch) in batches_by_source.items():
            source.deliver(second_batch)
        start_query().awaitTermination()

    return run_with_restart


def make_incoming_row(doc_id, text, queued=0, published=None, feed=None):
    return doc_id, feed, published, timestamp_at(queued), text


def read_output_parquet(spark, output_path, table_name):
    """Read the current version of an output table with PyArrow, as an external reader would."""
    rows = pq.read_table(
        f"{versions.resolve_read_path(spark, output_path)}/{table_name}"
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def test_files_are_appended_once_regardless_of_age(spark, inbox, out):
    files = inbox("corpus_files")
    files.deliver(
        [
            ("training/farm/a", b"rye\n12\noats", timestamp_at(0)),
            ("training/.x/a", b"x", timestamp_at(0)),
        ]
    )
    corpus.stream_pack_files(files.stream, out).awaitTermination()
    files.deliver(
        [("test/fuel/b", b"", timestamp_at(-900)), ("stray", b"x", timestamp_at(0))],
        modified=timestamp_at(-900),
    )
    corpus.stream_pack_files(files.stream, out).awaitTermination()
    expected = [("training", "farm", "a", "rye oats "), ("test", "fuel", "b", "")]
    assert_rows_equal(corpus.read_packed_files(spark, out), expected)
    assert_rows_equal(
        corpus.read_skipped_files(spark, out),
        [("training/.x/a", "hidden"), ("stray", "wrong_depth")],
    )


@pytest.mark.parametrize("stop_after_commit", [True, False])
def test_training_counts_each_record_exactly_once(
    spark, inbox, out, run_in_two, stop_after_commit
):
    records = inbox("packed_records")
    first_batch = [("farm:a", "rye rye", "training"), ("farm:t", "unseen", "test")]
    second_batch = [
        ("farm:a", "rye rye", "training"),
        ("nocolon", "k:1 rye", "training"),
    ]
    run_in_two(
        lambda: learning.stream_train(records.stream, out),
        {records: (first_batch, second_batch)},
        stop_after_commit,
    )
    assert_model_matches_corpus(
        learning.read_model(spark, out),
        [(1, "farm", "rye " * 4), (2, "nocolon", "k:1 rye")],
    )


def test_batch_and_streaming_outputs_cannot_overwrite_each_other(
    spark, market_model, inbox, out, tmp_path
):
    records = inbox("packed_records")
    snapshot_path = str(tmp_path / "saved")
    records.deliver([("farm:a", "rye", "training")])
    learning.stream_train(records.stream, out).awaitTermination()
    assert_model_matches_corpus(wordvote.load_model(spark, out), [(1, "farm", "rye")])
    with pytest.raises(FileExistsError, match="streaming job"):
        wordvote.save_model(market_model, out, overwrite=True)

    commands.snapshot_model(spark, out, snapshot_path)
    assert_model_matches_corpus(
        wordvote.load_model(spark, snapshot_path), [(1, "farm", "rye")]
    )
    with pytest.raises(FileExistsError, match="no checkpoint"):
        learning.stream_train(records.stream, snapshot_path)


def test_most_duplicates_are_dropped_before_rocksdb_state_store(
    spark, market_model, inbox, out
):
    docs = inbox("incoming_docs")
    docs.deliver([make_incoming_row(1, "zinc")] * 30_000)
    query = serving.stream_new_terms(docs.stream, market_model.vocabulary, out)
    query.awaitTermination()
    (state_operator,) = query.recentProgress[0]["stateOperators"]
    assert state_operator["customMetrics"]["numDroppedDuplicateRows"] < 10
    assert "rocksdbPutCount" in state_operator["customMetrics"]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


@pytest.mark.parametrize(
    ("within", "n_docs", "keys_kept"), [("1 day", 2, 2), ("1 millisecond", 3, 1)]
)
def test_state_keys_expire_after_deduplication_window(
    spark, market_model, inbox, out, within, n_docs, keys_kept
):
    docs = inbox("incoming_docs")
    for rows in (
        [make_incoming_row(1, "zinc")],
        [make_incoming_row(2, "zinc", queued=-900)],
        [],
        [make_incoming_row(1, "zinc")],
    ):
        docs.deliver(rows)
    query = serving.stream_new_terms(
        docs.stream, market_model.vocabulary, out, None, within
    )
    query.awaitTermination()
    assert collect_sorted_rows(
        serving.read_new_terms(spark, out, 1), "term", "n_docs"
    ) == [("zinc", n_docs)]
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == keys_kept


def test_periodic_snapshots_preserve_all_counts(spark, inbox, out):
    records = inbox("packed_records")
    rows = [(i, "farm", f"rye word{i}") for i in range(7)]
    for i, label, text in rows:
        records.deliver([(f"{label}:{i}", text, "training")])
    learning.stream_train(records.stream, out, save_every=3).awaitTermination()
    assert list(versions.list_committed_versions(spark, out)) == [3, 6, 7]
    model = learning.read_model(spark, out)
    assert_model_matches_corpus(model, rows)
    assert len(versions.list_stale_folders(spark, out)) == 2
    assert all(
        versions.resolve_read_path(spark, out) in file
        for file in model.term_counts.inputFiles()
    )
    summed_deltas_df = (
        read_table(spark, f"{out}/count_changes").groupBy("label", "term").sum("n")
    )
    assert_rows_equal(summed_deltas_df, model.term_counts.collect())


def test_model_is_readable_while_stream_is_running(spark, inbox, out):
    records = inbox("packed_records")
    rows = [(i, "farm", f"word{i}") for i in range(3)]
    for i, label, text in rows:
        records.deliver([(f"{label}:{i}", text, "training")])
    query = learning.stream_train(
        records.stream, out, every="50 milliseconds", save_every=2
    )
    try:
        query.processAllAvailable()
        assert_model_matches_corpus(learning.read_model(spark, out), rows)
        assert_model_matches_corpus(wordvote.load_model(spark, out), rows[:2])
        assert_rows_equal(
            read_output_parquet(spark, out, "vocabulary"), [("word0",), ("word1",)]
        )
    finally:
        query.stop()


def test_append_completes_partially_committed_partition_without_duplicates(
    spark, out, monkeypatch
):
    def move_one_file(_, source, target, last):
        name = max(name for name in os.listdir(source) if name.endswith(".parquet"))
        os.renames(f"{source}/{name}", f"{target}/{name}")

    table = BatchTable(spark, out, "id bigint")
    with monkeypatch.context() as patch:
        patch.setattr(storage, "move_files", move_one_file)
        table.append(0, spark.range(6, numPartitions=3))
    assert len(pq.read_table(out)) == 2 and table.read().collect() == []
    for _ in range(2):
        table.append(0, spark.range(6, numPartitions=2))
        assert sorted(pq.read_table(out)["id"].to_pylist()) == list(range(6))
    assert_rows_equal(table.read(), [(i, 0) for i in range(6)])


def test_all_readers_see_each_prediction_once_after_ten_batches(
    spark, market_model, inbox, out
):
    docs = inbox("incoming_docs")
    for doc_id in range(10):
        docs.deliver(
            [make_incoming_row(doc_id, "wheat"), make_incoming_row(0, "wheat")]
        )
    serving.stream_classify(docs.stream, market_model, out).awaitTermination()
    predictions_path = f"{out}/predictions"
    expected = [(i, "farm", i) for i in range(10)]
    for df in (
        spark.read.parquet(predictions_path),
        read_table(spark, predictions_path),
    ):
        assert_rows_equal(df.select("doc_id", "predicted", "batch_id"), expected)
    assert sorted(pq.read_table(predictions_path)["doc_id"].to_pylist()) == list(
        range(10)
    )


def test_out_of_order_change_does_not_override_newer_change(
    spark, table, inbox, out, run_in_two
):
    changes = inbox("corpus_changes")
    first_batch = [
        (5, 4, "delete", None, None, timestamp_at(2)),
        (6, 1, "put", "rye", "a b", timestamp_at(2)),
        (7, 2, None, "x", "x", timestamp_at(2)),
    ]
    second_batch = [
        (9, 4, "put", "fuel", "too late", timestamp_at(1)),
        (4, 1, "delete", None, None, timestamp_at(2)),
        (8, 8, "put", "void", None, timestamp_at(0)),
        *first_batch,
    ]
    initial_df = table(MARKET_TRAINING)
    run_in_two(
        lambda: corpus.stream_corpus_changes(initial_df, changes.stream, out),
        {changes: (first_batch, second_batch)},
    )
    expected_totals = [("farm", 2, 3, 0.6), ("rye", 1, 2, 0.4), ("void", 1, 0, 0.0)]
    assert_rows_equal(corpus.read_class_totals(spark, out), expected_totals)
    assert_rows_equal(read_table(spark, f"{out}/class_totals"), expected_totals)
    assert collect_sorted_rows(
        corpus.read_rejected_changes(spark, out), "change_id"
    ) == [(7,)]


def test_each_document_is_classified_exactly_once(
    spark, market_model, inbox, out, run_in_two, broadcast_budget
):
    broadcast_budget(300)
    docs = inbox("incoming_docs")
    first_batch = [make_incoming_row(1, "wheat corn", feed="a")] * 500
    second_batch = [make_incoming_row(2, None, queued=-900), first_batch[0]]
    run_in_two(
        lambda: serving.stream_classify(docs.stream, market_model, out),
        {docs: (first_batch, second_batch)},
    )
    counts = brute_force.train(MARKET_TRAINING)
    expected = [
        (i, feed, *brute_force.predict(counts, text))
        for i, feed, _, _, text in second_batch
    ]
    assert_rows_equal(serving.read_stream_predictions(spark, out), expected)


def test_late_documents_update_counts_for_their_publication_date(
    spark, market_model, inbox, out, run_in_two
):
    docs = inbox("incoming_docs")
    first_batch = [
        make_incoming_row(1, "wheat", 1, published=timestamp_at(0)),
        make_incoming_row(2, "oil", 30),
    ]
    second_batch = [
        make_incoming_row(3, "wheat", 500, published=timestamp_at(23)),
        make_incoming_row(4, "corn", 2, timestamp_at(1, -1)),
        *first_batch,
    ]
    run_in_two(
        lambda: serving.stream_class_mix(docs.stream, market_model, out),
        {docs: (first_batch, second_batch)},
    )
    assert_rows_equal(
        serving.read_class_mix(spark, out),
        [(MARCH_8, "farm", 3, 2), (MARCH_9, "fuel", 1, 0)],
    )


def test_new_term_counts_accumulate_across_batches(
    spark, market_model, inbox, out, run_in_two
):
    docs = inbox("incoming_docs")
    first_batch = [
        make_incoming_row(1, "zinc zinc tin oil", 30),
        make_incoming_row(2, "zinc tin oil", 80),
    ]
    second_batch = [make_incoming_row(3, "zinc oil", 0), *first_batch]
    vocabulary_df = market_model.vocabulary
    run_in_two(
        lambda: serving.stream_new_terms(docs.stream, vocabulary_df, out),
        {docs: (first_batch, second_batch)},
    )
    assert_rows_equal(
        serving.read_new_terms(spark, out), [("zinc", 3, 4, MARCH_8, MARCH_11)]
    )
    assert read_output_parquet(spark, out, "new_terms") == [
        ("zinc", 3, 4, MARCH_8, MARCH_11)
    ]


def test_reviews_join_documents_regardless_of_arrival_order(
    spark, market_model, inbox, out, run_in_two
):
    docs = inbox("incoming_docs")
    reviews = inbox("label_reviews")
    first_reviews = [
        (1, 1, "farm", timestamp_at(0)),
        (2, 2, "farm", timestamp_at(72)),
        (3, 99, "farm", timestamp_at(1)),
    ]
    excluded_reviews = [
        (4, 1, "farm", timestamp_at(0, -1)),
        (5, 2, "fuel", timestamp_at(72, 1)),
        (6, 1, None, timestamp_at(1)),
    ]
    batches_by_source = {
        docs: (
            [make_incoming_row(1, "wheat")],
            [make_incoming_row(2, "oil"), make_incoming_row(1, "wheat")],
        ),
        reviews: (
            first_reviews,
            [(7, 1, "fuel", timestamp_at(5)), *excluded_reviews, *first_reviews],
        ),
    }
    run_in_two(
        lambda: serving.stream_review_accuracy(
            docs.stream, reviews.stream, market_model, out
        ),
        batches_by_source,
    )
    assert_rows_equal(
        serving.read_review_accuracy(spark, out),
        [(MARCH_8, 2, 1, 0.5), (MARCH_11, 1, 0, 0.0)],
    )
    assert collect_sorted_rows(serving.read_pending_reviews(spark, out), "doc_id") == [
        (99,)
    ]


def test_term_counts_reflect_latest_review(spark, inbox, out, run_in_two):
    docs = inbox("incoming_docs")
    reviews = inbox("label_reviews")
    first_batch = [
        make_incoming_row(1, "moved moved"),
        make_incoming_row(2, "stays"),
        make_incoming_row(3, "unreviewed"),
    ]
    batches_by_source = {
        docs: (first_batch, [make_incoming_row(4, "late"), *first_batch]),
        reviews: (
            [
                (1, 1, "wrong", timestamp_at(1)),
                (2, 2, "a", timestamp_at(5)),
                (3, 4, "b", timestamp_at(1)),
                (4, 99, "c", timestamp_at(1)),
            ],
            [
                (5, 1, "a", timestamp_at(1)),
                (6, 2, "older", timestamp_at(4)),
                (7, 2, None, timestamp_at(9)),
            ],
        ),
    }
    run_in_two(
        lambda: learning.stream_learn_from_reviews(docs.stream, reviews.stream, out),
        batches_by_source,
    )
    assert_model_matches_corpus(
        learning.read_model(spark, out),
        [(1, "a", "moved moved stays"), (4, "b", "late")],
    )
    expected_counts = [("a", "moved", 2), ("a", "stays", 1), ("b", "late", 1)]
    assert_rows_equal(read_output_parquet(spark, out, "term_counts"), expected_counts)
    assert_rows_equal(
        read_output_parquet(spark, out, "class_totals"), [("a", 3), ("b", 1)]
    )
    assert_rows_equal(
        read_output_parquet(spark, out, "vocabulary"),
        [(term,) for _, term, _ in expected_counts],
    )
    state_rows = (
        spark.read.format("statestore")
        .load(f"{out}/{versions.STREAM_CHECKPOINT}")
        .collect()
    )
    assert sorted(row.key.doc_id for row in state_rows) == [1, 2, 3, 4, 99]
    assert not any(
        text in repr(state_rows) for text in ("moved", "stays", "unreviewed")
    )


def test_review_lookup_scans_only_partitions_of_its_document(
    spark, inbox, out, monkeypatch
):
    docs = inbox("incoming_docs")
    reviews = inbox("label_reviews")
    review_batches = [
        [(1, 0, "a", timestamp_at(1))],
        [],
        [(2, 1, "b", timestamp_at(1))],
        [(3, 1, "c", timestamp_at(2))],
    ]
    for doc_id, rows in enumerate(review_batches):
        docs.deliver([make_incoming_row(doc_id, f"word{doc_id}")])
        reviews.deliver(rows)
    scanned_partitions = {}
    original_look_up = BatchTable.look_up

    def spy_look_up(table, keys_df):
        matched_df = original_look_up(table, keys_df)
        scanned_partitions[table.folder.split("/")[-1]] = {
            file.split("/")[-2] for file in matched_df.inputFiles()
        }
        return matched_df

    monkeypatch.setattr(BatchTable, "look_up", spy_look_up)
    learning.stream_learn_from_reviews(
        docs.stream, reviews.stream, out
    ).awaitTermination()
    assert scanned_partitions == {
        "documents": {"batch_id=1"},
        "reviews": {"batch_id=2"},
    }
    assert_model_matches_corpus(
        wordvote.load_model(spark, out), [(0, "a", "word0"), (1, "c", "word1")]
    )


def test_later_documents_are_classified_with_model_updated_by_reviews(
    spark, table, inbox, out, run_in_two
):
    docs = inbox("incoming_docs")
    reviews = inbox("label_reviews")
    text = "zinc zinc tin oil"
    batches_by_source = {
        docs: (
            [make_incoming_row(1, text)],
            [
                make_incoming_row(2, text),
                make_incoming_row(1, text),
                make_incoming_row(3, None),
            ],
        ),
        reviews: (
            [(1, 1, "metal", timestamp_at(1))],
            [(2, 1, "mine", timestamp_at(2))],
        ),
    }
    job_args = docs.stream, reviews.stream, table(MARKET_TRAINING), out
    run_in_two(
        lambda: learning.stream_classify_while_learning(*job_args, save_every=1),
        batches_by_source,
    )

    initial_counts = brute_force.train(MARKET_TRAINING)
    updated_counts = brute_force.train([*MARKET_TRAINING, (1, "metal", text)])
    expected = [
        (1, *brute_force.predict(initial_counts, text), 0),
        (2, *brute_force.predict(updated_counts, text), 1),
        (3, *brute_force.predict(updated_counts, None), 1),
    ]
    assert [row[1] for row in expected] == ["fuel", "metal", "fuel"]
    assert_rows_equal(learning.read_live_predictions(spark, out), expected)
    assert_model_matches_corpus(
        learning.read_model(spark, out), [*MARKET_TRAINING, (1, "mine", text)]
    )


def test_online_model_is_prepared_once_per_snapshot(
    spark, table, inbox, out, monkeypatch
):
    docs = inbox("incoming_docs")
    reviews = inbox("label_reviews")
    reviews.deliver([(1, 0, "metal", timestamp_at(1))])
    for doc_id in range(3):
        docs.deliver([make_incoming_row(doc_id, "zinc zinc tin oil")])
    calls = []
    original_naive_bayes = learning.naive_bayes
    monkeypatch.setattr(
        learning,
        "naive_bayes",
        lambda model: calls.append(1) or original_naive_bayes(model),
    )
    job_args = docs.stream, reviews.stream, table(MARKET_TRAINING), out
    learning.stream_classify_while_learning(*job_args, save_every=2).awaitTermination()
    predictions_df = learning.read_live_predictions(spark, out).drop("score")
    assert_rows_equal(predictions_df, [(0, "fuel", 0), (1, "fuel", 0), (2, "metal", 2)])
    assert len(calls) == 2
