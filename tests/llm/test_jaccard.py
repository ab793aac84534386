"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import itertools
import random
from fractions import Fraction

import pytest

from tests.event_log import SessionActivity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    run_reference_sql,
    write_corpus,
    create_docs_df,
    generate_words,
    split_words,
)
from tests.support import assert_rows_equal, sample_folder
from tillhouse.llm import shingles
from tillhouse.llm.jaccard import drop_near_duplicates, jaccard_components
from tillhouse.llm.queries import similar_documents


def brute_force_components(rows: list[tuple], n: int, threshold: str) -> list[tuple]:
    sets = []
    for _, text in rows:
        words = [word.encode().lower() for word in split_words(text)]
        sets.append(
            {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))}
            if words
            else set()
        )
    components = [{i} for i in range(len(rows))]
    degrees = [0] * len(rows)
    for a, b in itertools.combinations(range(len(rows)), 2):
        if sets[a] & sets[b] and Fraction(
            len(sets[a] & sets[b]), len(sets[a] | sets[b])
        ) >= Fraction(threshold):
            degrees[a], degrees[b], merged = (
                degrees[a] + 1,
                degrees[b] + 1,
                components[a] | components[b],
            )
            for member in merged:
                components[member] = merged
    component_ids = [
        min({rows[member][0] for member in component} - {None}, default=None)
        for component in components
    ]
    return [
        (row[0], len(shingle_set), *rest)
        for row, shingle_set, *rest in zip(rows, sets, component_ids, degrees)
    ]


def generate_near_duplicates(seed: int) -> list[tuple]:
    """Generate near-duplicate chains and clusters above and below each threshold, plus small-vocabulary texts."""
    rng = random.Random(seed)
    texts = [" ".join(rng.choices("aAbc", k=rng.randint(1, 14))) for _ in range(80)]
    for size in (2, 3, 5, 8, 20, 40, 90):
        cluster = [generate_words(rng, rng.randint(20, 160))]
        while len(cluster) < size:
            words = list(rng.choice([cluster[0], cluster[-1]]))
            for _ in range(rng.randint(0, 3)):
                pos = rng.randrange(len(words))
                words[pos : pos + rng.randint(0, 2)] = generate_words(
                    rng, rng.randint(0, 2)
                )
            cluster.append(words)
        texts += map(" ".join, cluster)
    texts += EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    return [*rows, *rows[:5], (None, texts[7]), (None, "by itself"), (8, texts[9])]


@pytest.mark.parametrize(
    "n, threshold, cell_sets",
    [(3, "0.9", 1024), (5, "0.8", 7), (2, "0.5", 1), (1, "1", 16)],
)
def test_links_and_components_match_brute_force(
    spark, monkeypatch, n, threshold, cell_sets
):
    monkeypatch.setattr(shingles, "PACKET_BYTES", 1_000)
    rows = generate_near_duplicates(n)
    assert_rows_equal(
        jaccard_components(create_docs_df(spark, rows), n, float(threshold), cell_sets),
        brute_force_components(rows, n, threshold),
    )


def test_query_matches_reference_sql(spark, tmp_path):
    long_doc = generate_words(random.Random(9), 400_000)
    rows = [
        *generate_near_duplicates(10),
        (1000, " ".join(long_doc)),
        (1001, " ".join(long_doc[5000:])),
        (1002, " ".join(long_doc[:300_000])),
    ]
    for corpus_dir in (sample_folder("sf0.01"), write_corpus(tmp_path, documents=rows)):
        assert_rows_equal(
            similar_documents(spark, corpus_dir),
            run_reference_sql(corpus_dir, "similar_documents"),
        )


def test_counts_all_links_in_large_cluster_without_shuffling_pairs(spark):
    words = generate_words(random.Random(11), 150)
    rows = [
        (i, " ".join([*words[: i % 150], f"own{i}", *words[i % 150 :]]))
        for i in range(3000)
    ]
    activity = SessionActivity(spark)
    result = jaccard_components(create_docs_df(spark, rows), cell_sets=500)
    assert_rows_equal(result.select("component_id", "n_links").distinct(), [(0, 2999)])
    assert sum(activity.shuffled_rows_per_task()) < 40 * len(rows)


def test_deduplication_keeps_one_row_per_cluster(spark):
    words = generate_words(random.Random(12), 100)
    text = " ".join(words)
    near_dup = " ".join([*words, "more"])
    rows = [
        (5, text),
        (2, near_dup),
        (2, near_dup),
        (None, text),
        (2, "unrelated"),
        (None, "nameless"),
        (8, None),
        (9, None),
    ]
    deduplicated = drop_near_duplicates(create_docs_df(spark, rows))
    assert_rows_equal(
        deduplicated,
        [(2, near_dup), (2, "unrelated"), (None, "nameless"), (8, None), (9, None)],
    )


def test_skipping_connected_sets_preserves_deduplication_result(spark):
    rows = list(enumerate(text for _, text in generate_near_duplicates(13)))
    component_ids = {
        component_id for *_, component_id, _ in brute_force_components(rows, 5, "0.8")
    }
    assert_rows_equal(
        drop_near_duplicates(create_docs_df(spark, rows), cell_sets=4),
        [rows[doc_id] for doc_id in component_ids],
    )


def test_deduplication_scales_linearly_for_cluster_spanning_100_cells(spark):
    words = generate_words(random.Random(14), 150)
    rows = [
        (i, " ".join([*words[: i % 150], f"own{i}", *words[i % 150 :]]))
        for i in range(3000)
    ]
    activity = SessionActivity(spark)
    assert_rows_equal(
        drop_near_duplicates(create_docs_df(spark, rows), cell_sets=30), rows[:1]
    )
    assert sum(activity.shuffled_rows_per_task()) < 40 * len(
        rows
    ), "all tiles would take each set a hundred times"


def test_link_counting_scales_linearly_for_cluster_spanning_100_cells(spark):
    rng = random.Random(15)
    words = generate_words(rng, 300)
    position_pairs = rng.sample(list(itertools.combinations(range(300), 2)), 3000)
    texts = [
        " ".join(
            "other" if i in edit_positions else word for i, word in enumerate(words)
        )
        for edit_positions in position_pairs
    ]
    activity = SessionActivity(spark)
    result = jaccard_components(
        create_docs_df(spark, list(enumerate(texts))), cell_sets=30
    )
    assert_rows_equal(result.select("component_id", "n_links").distinct(), [(0, 2999)])
    assert sum(activity.shuffled_rows_per_task()) < 40 * len(
        texts
    ), "all tiles would take each set a hundred times"
