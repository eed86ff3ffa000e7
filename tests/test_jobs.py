"""Tests for batch job outputs, failure recovery and reruns."""

import pytest

import wordvote
from tests import samples
from tests.comparing import (
    assert_model_matches_corpus,
    assert_rows_equal,
    collect_sorted_rows,
)
from tests.samples import MARKET_TEST, MARKET_TRAINING, timestamp_at
from wordvote.jobs import classification, exchange, maintenance
from wordvote.sources import storage
from wordvote.sources.packs import read_packs
from wordvote.sources.sequence_files import write_pairs
from wordvote.sources.tables import SCHEMAS, read_table

CHANGES = [
    (1, 1, "delete", "farm", "wheat", timestamp_at(0)),
    (2, 4, "put", "coal", "coal oil", timestamp_at(1)),
    (3, 4, "put", "fuel", "superseded", timestamp_at(0)),
    (4, 9, "delete", None, None, timestamp_at(0)),
    (5, 9, "put", "farm", "rye", timestamp_at(0)),
    (6, 2, "rename", "fuel", "ignored", timestamp_at(0)),
]
CHANGED_TRAINING = [*MARKET_TRAINING[1:3], (4, "coal", "coal oil"), (9, "farm", "rye")]
FOLDER_PREDICTIONS = [
    ("farm", "t.txt", "farm"),
    ("fuel", "t.txt", "fuel"),
    ("fuel", "empty.txt", "fuel"),
]


@pytest.fixture
def place(tmp_path):
    """Return a function that builds a path under the test's temporary directory."""
    return lambda name: str(tmp_path / name)


@pytest.fixture
def stopped_at(monkeypatch):
    """Return a function that runs a job and interrupts it just before the named output commits."""

    def run_interrupted(output_name, job, *args):
        make_marker = storage.make_marker

        def failing_make_marker(spark, path):
            if f"/{output_name}/" in path:
                raise InterruptedError
            make_marker(spark, path)

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(storage, "make_marker", failing_make_marker)
            job(*args)

    return run_interrupted


def test_repacking_overwrites_all_packs(spark, tmp_path, place):
    exchange.pack_corpus(
        spark,
        samples.write_tree(tmp_path / "old", samples.EDGE_CASE_FILES),
        place("packs"),
    )
    assert wordvote.read_corpus_seq(spark, place("packs/test")).count() == 3
    root = samples.write_tree(tmp_path / "new", {"training/farm/a": b"rye\n"})
    assert collect_sorted_rows(exchange.pack_corpus(spark, root, place("packs"))) == [
        ("training", "farm:a", "rye ")
    ]


def test_read_error_commits_no_packs(spark, table, tmp_path, place, monkeypatch):
    root = samples.write_tree(tmp_path / "tree", {"test/farm/a": b"rye\n"})
    listing_df = table(
        [("test/farm/a",), ("training/farm/vanished",)], "file_path string"
    )
    monkeypatch.setattr(exchange, "list_documents", lambda *_: listing_df)
    with pytest.raises(Exception, match="vanished"):
        exchange.pack_corpus(spark, root, place("packs"))
    with pytest.raises(FileNotFoundError):
        wordvote.read_corpus_seq(spark, place("packs/test"))


def test_train_classify_and_evaluate_end_to_end(spark, table, place, stopped_at):
    wordvote.write_corpus_seq(table(MARKET_TRAINING), place("training"), "doc_id")
    wordvote.write_corpus_seq(table(MARKET_TEST), place("test"), "doc_id")
    paths = [place(name) for name in ("training", "test", "model", "predictions")]

    stopped_at("model", classification.train_and_classify, spark, *paths)
    assert not storage.exists(spark, place("predictions"))

    legacy_options = {
        "unseen": "inverted",
        "tokenizer": "space",
        "model_format": "sequencefile",
    }
    run = classification.train_and_classify(spark, *paths, **legacy_options)
    assert list(run.progress.finished) == ["train", "classify"]
    assert collect_sorted_rows(run.predictions, "doc_name", "predicted")[:2] == [
        ("1", "fuel"),
        ("2", "farm"),
    ]

    classification.train_and_classify(spark, *paths)
    metrics = classification.evaluate_predictions(
        spark, place("predictions"), place("test")
    )
    assert_rows_equal(
        metrics,
        [("farm", 1, 0, 2, 1.0, 1 / 3, 0.5), ("fuel", 2, 2, 0, 0.5, 1.0, 2 / 3)],
    )


def test_classify_folders_resumes_from_interrupted_step(
    spark, tmp_path, place, stopped_at
):
    root = samples.write_tree(tmp_path / "tree", samples.EDGE_CASE_FILES)
    stopped_at("model", classification.classify_folders, spark, root, place("out"))
    resumed_run = classification.classify_folders(
        spark, root, place("out"), resume=True
    )
    assert list(resumed_run.progress.finished) == ["model", "predictions"]
    assert_rows_equal(resumed_run.predictions, FOLDER_PREDICTIONS)

    samples.write_tree(tmp_path / "tree", {"test/farm/new.txt": b"corn"})
    rerun = classification.classify_folders(spark, root, place("out"), resume=True)
    assert list(rerun.progress.finished) == ["packs", "model", "predictions"]
    assert_rows_equal(
        rerun.predictions, [*FOLDER_PREDICTIONS, ("farm", "new.txt", "farm")]
    )
    assert read_packs(spark, place("out/packs")).count() == 10


def test_classify_table_rejects_existing_output_before_training(spark, table, place):
    tables = table(MARKET_TRAINING), table(MARKET_TEST)
    first_run = classification.classify_table(
        *tables, place("model"), place("predictions")
    )
    with pytest.raises(FileExistsError):
        classification.classify_table(
            *tables, place("other model"), place("predictions")
        )
    assert not storage.exists(spark, place("other model"))

    tables[1].write.parquet(place("documents"))
    paths = place("model"), place("documents"), place("predictions")
    reloaded_run = classification.classify_with_stored_model(spark, *paths)
    assert collect_sorted_rows(reloaded_run.predictions) == collect_sorted_rows(
        first_run.predictions
    )

    single_class_df = table([(1, "rye", "rye")])
    classification.classify_table(
        single_class_df, single_class_df, place("model"), place("predictions"), True
    )
    assert collect_sorted_rows(read_table(spark, place("predictions"))) == [(1, "rye")]


def test_ignored_counts_are_reported(spark, table, place):
    stored_counts = [(1, "a", "x", 3), (2, "a", "x", -4), (1, "b", "x", 0)]
    table(stored_counts, SCHEMAS["stored_counts"]).write.parquet(place("counts"))
    table([(1, None, "x")]).write.parquet(place("documents"))
    run = classification.classify_with_stored_model(
        spark, place("counts"), place("documents"), place("out")
    )
    assert (run.ignored_counts, collect_sorted_rows(run.predictions)) == (2, [(1, "a")])


def test_export_splits_corpus_into_valid_and_rejected_records(table, place):
    corpus = table([(1, "", None), (-2, "a", " x\n"), (3, None, "y"), (4, "a:b", "z")])
    export = exchange.export_corpus(corpus, place("out"))
    assert_rows_equal(export.records, [(":1", ""), ("a:-2", " x\n")])
    assert_rows_equal(
        export.rejected,
        [(3, None, "y", "null_label"), (4, "a:b", "z", "colon_in_label")],
    )
    with pytest.raises(FileExistsError):
        exchange.export_corpus(corpus, place("out"))
    assert exchange.export_corpus(
        table([]), place("out"), overwrite=True
    ).records.isEmpty()


def test_import_counts_sums_runs_without_int32_overflow(spark, table, place):
    runs = {
        "first": [("a:k:1", 2**31 - 1), ("b:x", -7)],
        "second": [("a:k:1", 5), ("a:y", 0)],
    }
    for name, records in runs.items():
        write_pairs(table(records, "model_key string, n int"), place(name))
    model = exchange.import_counts(
        spark, [place(name) for name in runs], place("model")
    )
    assert collect_sorted_rows(model.term_counts) == [("a", "k:1", 2**31 + 4)]
    assert (
        collect_sorted_rows(model.class_totals),
        collect_sorted_rows(model.vocabulary),
    ) == (
        [("a", 2**31 + 4)],
        [("k:1",)],
    )
    assert_rows_equal(
        read_table(spark, place("model/rejected")), [("b:x", -7), ("a:y", 0)]
    )


def test_add_training_batch_is_atomic_and_idempotent(
    spark, table, market_model, place, stopped_at
):
    wordvote.save_model(market_model, place("model"))
    monday_batch = [(1, "farm", "wheat rye"), (2, None, "x")]
    tuesday_batch = [(1, "coal", "coal")]
    stopped_at(
        "model",
        maintenance.add_training_batch,
        place("model"),
        table(monday_batch),
        "monday",
    )
    assert_model_matches_corpus(
        wordvote.load_model(spark, place("model")), MARKET_TRAINING
    )

    merged_df = maintenance.add_training_batch(
        place("model"), table(monday_batch), "monday"
    )
    expected_upserts = [("farm", "rye", 1, "inserted"), ("farm", "wheat", 4, "updated")]
    assert (
        collect_sorted_rows(merged_df.where("merge_status != 'unchanged'"))
        == expected_upserts
    )
    maintenance.add_training_batch(place("model"), table(tuesday_batch), "tuesday")
    maintenance.add_training_batch(place("model"), table(monday_batch), "monday")
    assert_model_matches_corpus(
        wordvote.load_model(spark, place("model")),
        MARKET_TRAINING + monday_batch + tuesday_batch,
    )


@pytest.mark.parametrize("budget", [0, 10**8])
def test_incremental_update_matches_full_retrain(
    spark, table, market_model, place, stopped_at, broadcast_budget, budget
):
    def update_model(changes):
        changelog_df = table(changes, SCHEMAS["corpus_changes"])
        return maintenance.update_model_from_changes(
            place("model"), table(MARKET_TRAINING), changelog_df
        )

    broadcast_budget(budget)
    wordvote.save_model(market_model, place("model"))
    stopped_at("model", update_model, CHANGES)
    assert_model_matches_corpus(
        wordvote.load_model(spark, place("model")), MARKET_TRAINING
    )

    assert ("fuel", "superseded", 0, 1) in collect_sorted_rows(
        update_model(CHANGES[2:])
    )
    assert ("fuel", "superseded", 1, 0) in collect_sorted_rows(
        update_model(CHANGES[:4])
    )
    assert update_model(CHANGES).isEmpty()
    assert_model_matches_corpus(
        wordvote.load_model(spark, place("model")), CHANGED_TRAINING
    )


def test_apply_corpus_changes_is_idempotent(spark, table, place):
    changelog_df = table(CHANGES + CHANGES[:2], SCHEMAS["corpus_changes"])
    assert_rows_equal(
        maintenance.apply_corpus_changes(
            table(MARKET_TRAINING), changelog_df, place("corpus")
        ),
        CHANGED_TRAINING,
    )
    stored_df = read_table(spark, place("corpus/documents"))
    assert_rows_equal(
        maintenance.apply_corpus_changes(stored_df, changelog_df, place("corpus")),
        CHANGED_TRAINING,
    )
    assert collect_sorted_rows(
        read_table(spark, place("corpus/rejected")), "change_id"
    ) == [(6,)]


def test_prune_model_is_idempotent(market_model, place):
    pruned_once = maintenance.prune_model(
        market_model.term_counts, place("model"), min_count=3
    )
    pruned_twice = maintenance.prune_model(
        pruned_once.term_counts, place("model"), min_count=3, overwrite=True
    )
    assert_model_matches_corpus(
        pruned_twice,
        [(1, "farm", "wheat " * 3 + "price"), (2, "fuel", "oil " * 4 + "price " * 2)],
    )


def test_delete_from_pruned_model_subtracts_only_retained_terms(
    spark, table, market_model, place
):
    maintenance.prune_model(market_model.term_counts, place("model"), min_count=3)
    changelog_df = table(
        [(1, 2, "delete", None, None, timestamp_at(0))], SCHEMAS["corpus_changes"]
    )
    maintenance.update_model_from_changes(
        place("model"), table(MARKET_TRAINING), changelog_df
    )
    remaining_rows = [(1, "farm", "wheat " * 3), (2, "fuel", "oil " * 4 + "price " * 2)]
    assert_model_matches_corpus(
        wordvote.load_model(spark, place("model")), remaining_rows
    )


def test_rescoring_upserts_stored_predictions(table, place):
    stored_df = table([(2, "fuel"), (77, "farm")], "doc_id bigint, predicted string")
    wordvote.write_predictions(stored_df, place("predictions"))
    inputs = (
        table(MARKET_TRAINING),
        table(CHANGES, SCHEMAS["corpus_changes"]),
        table(MARKET_TEST[:2]),
    )
    for _ in range(2):
        rescored_df = maintenance.rescore_after_changes(*inputs, place("predictions"))
        assert_rows_equal(
            rescored_df, [(1, "farm", "farm"), (2, "coal", "fuel"), (77, "farm", None)]
        )


def test_export_term_vectors_writes_indexed_vocabulary(spark, table, place):
    train_df = table([(1, "a", "b \U0001f33e \uff5e B")])
    vectors = exchange.export_term_vectors(
        train_df, table([(1, None, "b x b B")]), place("out")
    )
    assert collect_sorted_rows(vectors) == [(1, [0, 1], [1, 2], 1)]
    expected_vocabulary = [("B", 0), ("b", 1), ("\uff5e", 2), ("\U0001f33e", 3)]
    assert_rows_equal(read_table(spark, place("out/vocabulary")), expected_vocabulary)
