"""Stage-by-stage tests for the corpus pipeline. The toxic texts are synthetic test data."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests import samples
from tests.llm import corpora
from tests.llm.corpora import replace_random_words, random_text
from wordvote.llm.packing import assemble_sequences
from wordvote.operators.checkpoints import materialize


@pytest.fixture
def write_tables(tmp_path):
    def write(documents, labels):
        pq.write_table(
            samples.to_arrow_table(documents, corpora.DOCUMENTS_SCHEMA),
            tmp_path / "documents.parquet",
        )
        pq.write_table(
            samples.to_arrow_table(labels, "doc_id long, toxic int"),
            tmp_path / "labels.parquet",
        )
        return str(tmp_path)

    return write


def test_each_stage_processes_previous_stage_output(spark, docs, write_tables, encode):
    clean_rows = corpora.make_document_rows(
        (random_text(100, i) for i in range(200)), 100
    )
    toxic_texts = (
        f"{random_text(20, -i)} blockhead {random_text(9, (i, i))}"
        for i in range(1, 41)
    )
    toxic_rows = corpora.make_document_rows(toxic_texts, 400)
    duplicates = corpora.make_document_rows(
        [clean_rows[0][1].replace(" ", "")] * 60, 500
    )
    near_duplicates = corpora.make_document_rows(
        (replace_random_words(clean_rows[1][1], 1, i) for i in range(60)), 600
    )
    rows = (
        corpora.edge_case_rows()
        + clean_rows
        + toxic_rows
        + duplicates
        + near_duplicates
    )
    table_dir = write_tables(
        [], [(i, int(i >= 400)) for i, *_ in clean_rows[:150] + toxic_rows[:30]]
    )

    df, ids_by_stage = docs(rows), {
        "input": Counter(corpora.texts_by_doc_id(rows).keys())
    }
    for name, stage in corpus_pipeline.STAGES[:-1]:
        df = materialize(stage(spark, df, table_dir), as_table=True)
        assert df.dtypes == docs(rows).dtypes
        ids_by_stage[name] = Counter(
            row.doc_id for row in df.select("doc_id").collect()
        )
    assert set(ids_by_stage["input"] - ids_by_stage["toxicity"]) == set(range(400, 440))
    assert set(ids_by_stage["toxicity"] - ids_by_stage["exact_dedup"]) == {
        -3,
        -2,
        2**63 - 1,
        *range(500, 560),
    }
    assert set(ids_by_stage["exact_dedup"] - ids_by_stage["jaccard_join"]) == {
        1,
        4,
        *range(600, 660),
    }
    assert ids_by_stage["mixing"].keys() <= ids_by_stage["jaccard_join"].keys()
    assert set(ids_by_stage["mixing"].values()) == {1, 2}

    token_counts = Counter()
    texts = corpora.texts_by_doc_id(rows)
    for piece in corpus_pipeline.STAGES[-1][1](spark, df, table_dir).collect():
        token_counts[piece.doc_id] += piece.length
    assert token_counts == {
        i: n * (len(encode(texts[i]).ids) + 1)
        for i, n in ids_by_stage["mixing"].items()
    }


def test_final_stage_output_assembles_into_training_sequences(spark, docs, encode):
    rows = corpora.make_document_rows(random_text(40 * i, i) for i in range(30))
    pieces_df = materialize(
        corpus_pipeline.STAGES[-1][1](spark, docs(rows), ""), as_table=True
    )
    actual = sorted(
        (piece.doc_id, piece.start + pos, int(token))
        for sequence in assemble_sequences(pieces_df, 1024).collect()
        for piece in sequence.segments
        for tokens in [np.frombuffer(sequence.ids, "<u4")[piece.offset :]]
        for pos, token in enumerate(tokens[: piece.length])
    )
    token_ids = {doc_id: [*encode(text).ids, 0] for doc_id, text, _ in rows}
    assert actual == [
        (i, pos, token) for i in token_ids for pos, token in enumerate(token_ids[i])
    ]


def test_empty_tables(spark, write_tables):
    assert corpus_pipeline.run(spark, write_tables([], [])).collect() == []
