"""Tests for quality metrics against a pure-Python reference, and for rule ordering and filtering in the cascade."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    write_corpus,
    create_docs_df,
    generate_words,
    stored,
    split_words,
)
from tests.support import assert_rows_equal, sample_folder
from tillhouse.llm.quality import RULES, find_first_failed_rules, order_rules
from tillhouse.llm.queries import quality_verdicts


def reference_quality_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_query_matches_reference_metrics_and_exhaustive_rule_evaluation(
    spark, tmp_path
):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices(["a ", "a ", "é ", "\n", "#", "\t"], k=rng.randint(0, 150)))
        for _ in range(300)
    ]
    texts += (
        EDGE_CASE_TEXTS
        + [" ".join(generate_words(rng, 40))] * 6
        + [" ".join(generate_words(rng, 200_000))]
    )
    keep_mask = [
        not any(rule(pa.array([text or ""]))[0] for rule in RULES.values())
        for text in texts
    ]
    expected = [
        (i, *reference_quality_metrics(text), kept)
        for i, (text, kept) in enumerate(zip(texts, keep_mask))
    ]
    assert_rows_equal(
        quality_verdicts(
            spark, write_corpus(tmp_path, documents=list(enumerate(texts)))
        ),
        expected,
    )
    assert any(keep_mask) and not any(failed and kept for *_, failed, kept in expected)


def test_rejects_low_quality_and_keeps_clean_documents(spark):
    corpus_dir = sample_folder("sf0.1")
    results_by_id = {
        row.doc_id: row for row in quality_verdicts(spark, corpus_dir).collect()
    }
    high_quality, low_quality = (
        [
            results_by_id[row["doc_id"]]
            for row in stored(corpus_dir, "labels")
            if row["quality"] == q
        ]
        for q in (1, 0)
    )
    assert np.mean([row.kept for row in high_quality if not row.base_failed]) > 0.999
    assert np.mean([row.kept for row in low_quality]) < 0.01


def test_rules_are_ordered_by_marginal_rejections_per_cost(spark):
    def make_rule(predicate, cost: int):
        def apply(texts):
            sum(range(cost))
            return [predicate(int(text)) for text in texts.to_pylist()]

        return apply

    rules = {
        "costly": make_rule(lambda number: number < 60, 8_000_000),
        "redundant": make_rule(lambda number: number % 20 == 0, 400_000),
        "cheap": make_rule(lambda number: number % 2 == 0, 400_000),
    }
    docs = create_docs_df(spark, [(number, str(number)) for number in range(100)])
    assert list(order_rules(docs, rules)) == ["cheap", "costly", "redundant"]


def test_cascade_short_circuits_on_first_failed_rule():
    seen = []

    def second_rule(texts):
        seen.extend(texts.to_pylist())
        return [text == "c" for text in texts.to_pylist()]

    cascade = {
        "first": lambda texts: [text == "a" for text in texts.to_pylist()],
        "second": second_rule,
    }
    assert find_first_failed_rules(pa.array(["a", "b", "c"]), cascade).tolist() == [
        "first",
        None,
        "second",
    ]
    assert seen == ["b", "c"]
