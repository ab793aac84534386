"""Tests for soft-membership domain mixing, using two synthetic languages and mixed-language texts."""

import random
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.event_log import SessionActivity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    generate_words,
    stored,
    split_words,
)
from tests.support import assert_rows_equal, sample_folder
from tillhouse.llm import mixing
from tillhouse.llm.mixing import DomainClassifier, explode_copies, mix_domains
from tillhouse.llm.queries import LANGUAGE_WEIGHTS, domain_mix
from tillhouse.session import SHARED_FOLDER_SETTING


@pytest.fixture(scope="module")
def blend(session):
    rng = random.Random(6)
    north, south = "ba de fi go", "ru se ti vo"
    texts = [
        " ".join(
            generate_words(rng, rng.randint(5, 60), south if i % 4 == 0 else north)
        )
        for i in range(1200)
    ]
    texts += [
        " ".join(generate_words(rng, 8, north) + generate_words(rng, 8, south))
        for _ in range(300)
    ] + EDGE_CASE_TEXTS
    docs = create_docs_df(session, [*enumerate(texts), (None, texts[0]), (1, texts[1])])
    labels = session.range(400).selectExpr(
        "id AS doc_id", "if(id % 4 = 0, 'south', 'north') AS domain"
    )
    return docs, DomainClassifier.fit(
        docs, labels, ["north", "south"], max_labelled=300
    )


def collect_mix_arrays(mixed) -> list[np.ndarray]:
    return [
        np.array(column.to_pylist())
        for column in mixed.select("n_tokens", "posterior", "rate").toArrow().columns
    ]


def test_expected_and_sampled_token_counts_match_targets(spark, blend):
    mixed = mix_domains(*blend, {"north": 1, "south": 3}, token_share=0.8)
    tokens, posterior, rates = collect_mix_arrays(mixed)
    assert len(tokens) == blend[0].count() and np.allclose(posterior.sum(axis=1), 1)
    assert (
        np.abs(posterior[:, 0] - 0.5) < 0.45
    ).sum() > 100, "blended texts belong to both domains"
    assert rates.min() >= 0 and rates.max() > 1
    assert np.allclose(
        (tokens * rates) @ posterior / tokens.sum(), [0.2, 0.6], atol=1e-3
    )
    sampled_tokens, sampled_posterior, _ = collect_mix_arrays(explode_copies(mixed))
    assert np.allclose(
        sampled_tokens @ sampled_posterior / tokens.sum(), [0.2, 0.6], atol=0.04
    )


@pytest.mark.parametrize("weights, max_rate", [((0, 1), 8.0), ((1, 9), 1.5)])
def test_infeasible_targets_yield_bounded_least_squares_solution(
    spark, blend, weights, max_rate
):
    tokens, posterior, rates = collect_mix_arrays(
        mix_domains(*blend, dict(zip(blend[1].domains, weights)), max_rate=max_rate)
    )
    targets = np.array(weights) / sum(weights) * tokens.sum()
    scale = np.maximum(tokens @ posterior, targets / max_rate)
    optimal_rates = np.zeros(len(tokens))
    for _ in range(20_000):
        optimal_rates = np.clip(
            optimal_rates
            + posterior @ ((targets - (tokens * optimal_rates) @ posterior) / scale),
            0,
            max_rate,
        )
    assert 0 <= rates.min() and rates.max() <= max_rate
    assert np.allclose(
        (tokens * (rates - optimal_rates)) @ posterior / tokens.sum(), 0, atol=0.01
    )


def test_keep_text_false_yields_same_sample_without_materializing_text(spark, blend):
    shared_dir = Path(spark.conf.get(SHARED_FOLDER_SETTING))
    weights = {"north": 1, "south": 1}
    existing_files = set(shared_dir.rglob("*.parquet"))
    without_text = mix_domains(*blend, weights, keep_text=False)
    new_files = set(shared_dir.rglob("*.parquet")) - existing_files
    assert new_files and not any(
        "text" in pq.read_schema(file).names for file in new_files
    )
    columns = ["doc_id", "rate", "copies"]
    assert_rows_equal(
        without_text.select(columns), mix_domains(*blend, weights).select(columns)
    )


def test_raises_on_invalid_max_rate_or_non_convergence(spark, blend, monkeypatch):
    with pytest.raises(ValueError, match="max_rate"):
        mix_domains(*blend, {"north": 1, "south": 0}, max_rate=0)
    monkeypatch.setattr(mixing, "MAX_STEPS", 1)
    with pytest.raises(ArithmeticError, match="not settled"):
        mix_domains(*blend, {"north": 1, "south": 3})


def test_query_classifies_unlabelled_documents_without_python_udfs(spark):
    corpus_dir = sample_folder("sf0.01")
    activity = SessionActivity(spark)
    result = domain_mix(spark, corpus_dir).toPandas().set_index("doc_id")
    assert not [
        name
        for name in activity.operators()
        if "Python" in name or "Arrow" in name or "Pandas" in name
    ]
    posterior = result[[f"p_{language}" for language in LANGUAGE_WEIGHTS]]
    token_fractions = (
        (result.n_tokens * result.rate) @ posterior / result.n_tokens.sum()
    )
    assert np.allclose(token_fractions, list(LANGUAGE_WEIGHTS.values()), atol=1e-3)
    labelled_ids = {row["doc_id"] for row in stored(corpus_dir, "labels")}
    unlabelled_docs = [
        row
        for row in stored(corpus_dir, "documents")
        if row["doc_id"] not in labelled_ids
    ]
    predictions = posterior.idxmax(axis=1)
    assert (
        np.mean(
            [
                predictions[row["doc_id"]] == f"p_{row['lang']}"
                for row in unlabelled_docs
            ]
        )
        > 0.9
    )
    assert all(
        result.n_tokens[row["doc_id"]] == len(split_words(row["text"]))
        for row in unlabelled_docs
    )
