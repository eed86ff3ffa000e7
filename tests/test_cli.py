"""End-to-end CLI tests, from ingesting a directory tree to computing metrics."""

import inspect
from pathlib import Path

import pytest

import wordvote
from tests import samples
from tests.comparing import assert_model_matches_corpus, collect_sorted_rows
from wordvote import cli, commands
from wordvote.plans.corpora import audit_corpus_files
from wordvote.sources.packs import read_packs
from wordvote.sources.tables import Tables, read_table
from wordvote.sources.versions import STREAM_CHECKPOINT


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_pack_train_classify_and_evaluate(spark, run, tmp_path, capsys):
    root = samples.write_tree(tmp_path / "tree", samples.EDGE_CASE_FILES)
    packs, model, predictions, metrics = (
        tmp_path / n for n in ("packs", "model", "out", "metrics")
    )
    run("pack", root, packs, "--only", "training", "test")
    assert collect_sorted_rows(
        read_packs(spark, str(packs)).select("pack").distinct()
    ) == [
        ("test",),
        ("training",),
    ]
    run("train", packs / "training", model)
    run("classify-pack", model, packs / "test", predictions)
    run("evaluate", predictions, packs / "test", metrics)
    assert collect_sorted_rows(
        read_table(spark, str(metrics)), "label", "tp", "fn"
    ) == [
        ("farm", 0, 1),
        ("fuel", 2, 0),
    ]
    assert "class_precision" in capsys.readouterr().out


def test_audit_and_import_tree(spark, run, odd_dir, tmp_path):
    root = samples.write_tree(tmp_path / "tree", samples.EDGE_CASE_FILES)
    run("audit-tree", root, tmp_path / "audit")
    assert collect_sorted_rows(
        read_table(spark, f"{tmp_path}/audit")
    ) == collect_sorted_rows(audit_corpus_files(spark, odd_dir))
    run("import-tree", root, tmp_path / "corpus")
    assert read_table(spark, f"{tmp_path}/corpus").count() == 9


def test_write_query_output_and_list_versions(spark, run, odd_dir, tmp_path, capsys):
    run("query", "vocabulary", odd_dir, tmp_path)
    run("query", "model_stats", odd_dir, tmp_path, "--overwrite")
    run("current", tmp_path)
    run("unused", tmp_path)
    current, unused = capsys.readouterr().out.splitlines()
    assert spark.read.parquet(current).columns == ["total_tokens", "vocab_size"]
    assert Path(unused).name.startswith("v00000001")
    with pytest.raises(SystemExit, match="confusion_matrix"):
        run("query", "no_such_query", odd_dir, tmp_path)


def test_save_update_prune_and_apply_model(spark, run, odd_dir, tmp_path):
    training, test, changes = map(
        Tables(spark, odd_dir).path, ("train_docs", "test_docs", "corpus_changes")
    )
    model = tmp_path / "model"
    updated = tmp_path / "changed"
    output = tmp_path / "out"
    run("classify-table", training, test, model, output)
    run("update-model", model, training, changes)
    run("add-batch", model, test, "first")
    run("apply-changes", training, changes, updated)
    corpus = (
        read_table(spark, f"{updated}/documents").collect()
        + read_table(spark, test).collect()
    )
    assert_model_matches_corpus(wordvote.load_model(spark, str(model)), corpus)

    run("prune", model, model, "--min-count", 2, "--overwrite")
    run("classify", model, test, output)
    assert collect_sorted_rows(
        read_table(spark, str(output)), "doc_id"
    ) == collect_sorted_rows(read_table(spark, test), "doc_id")


def test_release_model_and_merge_duplicate_classes(
    spark, run, odd_dir, tmp_path, capsys
):
    table_names = (
        "train_docs",
        "corpus_changes",
        "incoming_docs",
        "label_reviews",
        "test_docs",
    )
    run(
        "retrain-and-release",
        *map(Tables(spark, odd_dir).path, table_names),
        tmp_path / "release",
    )
    assert "released" in spark.read.parquet(capsys.readouterr().out.strip()).columns
    run("merge-classes", tmp_path / "release" / "current", 1, tmp_path / "merged")
    totals_df = wordvote.load_model(spark, f"{tmp_path}/merged").class_totals
    assert collect_sorted_rows(totals_df.where("label LIKE 'twin%'")) == [("twin a", 8)]


@pytest.mark.parametrize(
    "command", [c for c in commands.COMMANDS if "stream" in c.__name__]
)
def test_streaming_command_terminates_on_empty_input(
    run, market_model, odd_dir, tmp_path, command
):
    (tmp_path / "inbox").mkdir()
    wordvote.save_model(market_model, str(tmp_path / "model"))
    paths = {"model": tmp_path / "model", "training": f"{odd_dir}/train_docs.parquet"}
    params = inspect.signature(command).parameters.values()
    _, *input_names, _ = (
        param.name for param in params if param.default is param.empty
    )
    args = (paths.get(name, tmp_path / "inbox") for name in input_names)
    run(command.__name__.replace("_", "-"), *args, tmp_path / "out")
    assert (tmp_path / "out" / STREAM_CHECKPOINT).is_dir()


@pytest.mark.parametrize("command", commands.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([command.__name__.replace("_", "-"), "--help"])
    assert exc_info.value.code == 0
    assert command.__doc__.split()[0] in capsys.readouterr().out
