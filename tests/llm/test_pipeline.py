"""Test the pipeline stages on a corpus with injected defects."""

import random

import pytest

import corpus_pipeline
from tests.llm.corpus import documents, edge_case_rows, random_prose
from tillstream.runtime import materialize
from tillstream.sources.tables import table_path


def build_full_documents(spark, rows):
    return documents(spark, rows).selectExpr(
        "*", "nullif(source, 'b') AS lang", "bigint(length(text)) AS n_chars"
    )


@pytest.fixture(scope="module")
def planted():
    rng = random.Random(8)
    texts, passage = {
        doc_id: random_prose(rng, rng.randint(120, 200)) for doc_id in range(300)
    }, random_prose(rng, 51)
    clean_texts = dict(texts)
    # Synthetic text, corrupted on purpose.
    texts |= {doc_id: texts[doc_id].replace(" ", "$$$ ") for doc_id in range(20)}
    texts |= {
        doc_id: f"Accept our cookies.\n{texts[doc_id]}" for doc_id in range(20, 60)
    }
    texts |= {
        61: texts[60],
        62: texts[60] + " one more",
        70: f"{texts[70]}\n{passage}",
        71: f"{passage}\t{texts[71]}",
    }
    return texts, clean_texts


def test_each_stage_removes_its_target_defect(spark, planted):
    texts, clean_texts = planted
    docs = build_full_documents(
        spark,
        [(doc_id, text, "a") for doc_id, text in texts.items()] + edge_case_rows(),
    )
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, ""))
        stage_outputs.append(docs.collect())
    for rows in stage_outputs[:-1]:
        assert tuple(rows[0].asDict()) == corpus_pipeline.DOCUMENT_COLUMNS
        assert all(row.n_chars == len(row.text) and row.text.strip() for row in rows)

    filtered, stripped, deduplicated, without_repeats = (
        dict(row[:2] for row in rows if row.doc_id in texts)
        for rows in stage_outputs[:-1]
    )
    assert filtered == {doc_id: text for doc_id, text in texts.items() if doc_id >= 20}
    assert stripped == filtered | {
        doc_id: clean_texts[doc_id] for doc_id in range(20, 60)
    }
    assert deduplicated == {
        doc_id: text for doc_id, text in stripped.items() if doc_id not in (61, 62)
    }
    assert without_repeats == deduplicated | {
        70: clean_texts[70] + "\n",
        71: "\t" + clean_texts[71],
    }
    assert sum(row.piece == 0 for row in stage_outputs[-1]) == len(stage_outputs[-2])
    assert [
        sum(row.doc_id == doc_id for row in stage_outputs[-2])
        for doc_id in (9000, 9005, None)
    ] == [2, 1, 2]


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[1:4]])
def test_downstream_stages_handle_null_and_empty_text(spark, stage):
    result = stage(
        spark,
        build_full_documents(
            spark, [(None, None, None), (1, "", "a"), (2, "Some words", None)]
        ),
        "",
    )
    assert [row.doc_id for row in result.collect() if row.text] == [2]


def test_empty_table(spark, tmp_path):
    build_full_documents(spark, []).write.parquet(
        table_path(str(tmp_path), "documents")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
