"""Tests for sliding-window line deduplication."""

import random

from tests.event_log import SessionActivity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    run_reference_sql,
    write_corpus,
    create_docs_df,
)
from tests.support import assert_rows_equal
from tillhouse.llm.lines import remove_repeated_lines
from tillhouse.llm.queries import deduplicated_lines


def test_query_matches_reference_sql_without_python_udfs(spark, tmp_path):
    rng = random.Random(3)
    lines = ["", " ", "a", "b", "ab", "c d", "é\r", "e", "f"]
    texts = [
        *("\n".join(rng.choices(lines, k=rng.randint(1, 12))) for _ in range(200)),
        *EDGE_CASE_TEXTS,
    ]
    texts.append("\n".join(str(rng.randint(0, 30)) for _ in range(30_000)))
    corpus_dir = write_corpus(tmp_path, documents=list(enumerate(texts)))
    activity = SessionActivity(spark)
    assert_rows_equal(
        deduplicated_lines(spark, corpus_dir),
        run_reference_sql(corpus_dir, "deduplicated_lines"),
    )
    assert not [
        name
        for name in activity.operators()
        if "Python" in name or "Arrow" in name or "Pandas" in name
    ]


def test_merges_overlapping_spans_and_handles_ties(spark):
    repeated_text = "a\nb\nc\nd\nnew\nb\nc\nd"
    docs = create_docs_df(
        spark,
        [
            (None, "a\nb\nc"),
            (2, repeated_text),
            (2, repeated_text),
            (1, "a\nb\nc\nd"),
            (1, "a\nb\nc\nd"),
            (3, "a\nb"),
        ],
    )
    result = remove_repeated_lines(docs).selectExpr(
        "doc_id", "text", "string(removed_spans)"
    )
    unchanged = (1, "a\nb\nc\nd", "[]")
    deduplicated = (2, "new", "[{0, 4}, {5, 8}]")
    assert_rows_equal(
        result,
        [
            unchanged,
            unchanged,
            deduplicated,
            deduplicated,
            (3, "a\nb", "[]"),
            (None, "", "[{0, 3}]"),
        ],
    )
