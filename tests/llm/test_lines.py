"""Tests of boilerplate removal and quality rules against hand-computed results and reference SQL."""

import random

import duckdb
import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    edge_case_rows,
    random_prose,
)
from tillstream.llm import plans, plans_sql
from tillstream.llm.boilerplate import drop_boilerplate
from tillstream.llm.quality_rules import METRIC_COLUMNS, Rules, apply_rules
from tillstream.sources.tables import table_path


def test_boilerplate_is_detected_per_host(spark):
    rows = [
        (1, "Menu\nalpha\n\n Menu \r\nhalf", "big"),
        (2, "beta\nMenu\n\nhalf", "big"),
        (3, "Menu", "big"),
        (4, "gamma\ngamma\ngamma\n", "big"),
        (5, "Menu\ndelta", "other"),
        *[(6, "same row\nagain", "other")] * 3,
        (7, None, "other"),
        (8, "Legal\nmenu", None),
        (None, "Legal\nown", None),
    ]
    result = drop_boilerplate(documents(spark, rows), ratio=0.5, min_pages=2).collect()
    expected = [
        (1, "alpha\n\nhalf", 2),
        (2, "beta\n\nhalf", 1),
        (3, "", 1),
        (8, "menu", 1),
        (None, "own", 1),
    ]
    expected += [(doc_id, text, 0) for doc_id, text, _ in rows[3:9]]
    assert_same_rows(
        [(row.doc_id, row.text, row.n_removed_lines) for row in result], expected
    )
    assert_extra_columns_preserved(result)


def test_quality_metrics_match_hand_computed_values(spark):
    cases = {
        "a b c x a b c": (7, 7, 0, 0, 6),
        "a a a": (3, 3, 0, 0, 0),
        "a a a a": (4, 4, 0, 0, 4),
        "é😀 #1\n\n \n \né😀 #1\né😀 #1 \n<&>": (7, 15, 6, 1, 6),
        "ab c d a bc d\va b": (7, 11, 0, 0, 0),
        "": (0, 0, 0, 0, 0),
        None: (0, 0, 0, 0, 0),
    }
    result = apply_rules(documents(spark, [(1, text, "a") for text in cases])).collect()
    assert {
        row.text: tuple(row[name] for name in METRIC_COLUMNS) for row in result
    } == cases
    assert all(row.base_failed and not row.kept for row in result)
    assert_extra_columns_preserved(result, "n_words", "kept")


def test_removes_frequent_lines_and_rejects_documents_left_too_short(spark):
    rows = [
        (1, "Posted on 12 May!\nfour words of mine\nOK", "a"),
        (2, "posted on 3 may\nonly two\nOK", "a"),
        (3, "POSTED, on 2024 May\nthree own words\nOK", "a"),
        (4, "Posted on 12 May!\nelsewhere", "b"),
        *[(5, "one document however often repeated", "a")] * 3,
    ]
    rules = Rules(min_words=5, max_documents=2, max_documents_if_short=3)
    result_df = apply_rules(documents(spark, rows), rules=rules).select(
        "doc_id", "text", "n_removed_words", "kept"
    )
    expected = [(1, "four words of mine\nOK", 4, True), (2, "only two\nOK", 4, False)]
    expected += [(3, "three own words\nOK", 4, True)]
    assert_same_rows(
        result_df.collect(),
        expected + [(doc_id, text, 0, True) for doc_id, text, _ in rows[3:]],
    )


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory, corpus_dir):
    rng = random.Random(3)
    common_lines = [random_prose(rng, rng.randint(1, 40)) for _ in range(6)] + ["", " "]
    pages = [
        (
            doc_id,
            "\n".join(
                [*rng.choices(common_lines, k=3), random_prose(rng, rng.randint(0, 70))]
            ),
            rng.choice(["a", "b", None]),
        )
        for doc_id in range(150)
    ]
    data_dirs = {"sample": corpus_dir}
    for name, rows in {
        "odd": pages + pages[:9] + edge_case_rows(),
        "empty": [],
    }.items():
        data_dirs[name] = str(tmp_path_factory.mktemp(name))
        documents(spark, rows).write.parquet(table_path(data_dirs[name], "documents"))
    return data_dirs


@pytest.mark.parametrize("corpus", ["sample", "odd", "empty"])
@pytest.mark.parametrize("plan", [plans.pages_without_boilerplate, plans.rule_verdicts])
def test_plan_matches_reference_sql_without_python_workers(
    spark, folders, plan, corpus
):
    result_df = plan(spark, folders[corpus])
    input_df = spark.read.parquet(table_path(folders[corpus], "documents")).select(
        "doc_id", "text", "source"
    )
    with duckdb.connect() as connection:
        connection.register("documents", input_df.toArrow())
        expected = connection.sql(getattr(plans_sql, plan.__name__.upper()))
        assert result_df.columns == expected.columns
        assert_same_rows(result_df.collect(), expected.fetchall())
    physical_plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in physical_plan and "Arrow" not in physical_plan
