"""Tests for benchmark decontamination against a full dynamic-programming edit distance. All items are synthetic."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    generate_words,
    stored,
    table,
)
from tests.support import assert_rows_equal, sample_folder
from tillhouse.llm import edit_search
from tillhouse.llm.decontamination import flag_contamination
from tillhouse.llm.edit_search import ItemIndex, find_closest_passage
from tillhouse.llm.queries import benchmark_contamination
from tillhouse.session import SHARED_FOLDER_SETTING


def reference_edit_distance(item: list, text: list) -> int:
    text, positions = np.array(text), np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for i, word in enumerate(item, 1):
        row = np.append(i, np.minimum(row[:-1] + (text != word), row[1:] + 1))
        row = np.minimum.accumulate(row - positions) + positions
    return int(row.min())


def apply_random_edits(rng: random.Random, item: list[str], n_edits: int) -> list[str]:
    words = list(item)
    for _ in range(n_edits):
        pos, (n_deleted, n_inserted) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        words[pos : pos + n_deleted] = generate_words(rng, n_inserted)
    return words


def test_bit_vector_edit_distance_matches_reference():
    rng = random.Random(13)
    for _ in range(500):
        item = rng.choices(range(3), k=rng.randint(1, 80))
        text = rng.choices(range(3), k=rng.randint(1, 120))
        edits, start, end = find_closest_passage(item, text)
        assert (
            edits
            == reference_edit_distance(item, text)
            == reference_edit_distance(item, text[start:end])
        )
        for truncated in (
            (text[: end - 1], text[start + 1 : end]) if start < end else ()
        ):
            assert reference_edit_distance(item, truncated) > edits


def test_meets_target_recall_at_edit_threshold_without_false_positives():
    rng = random.Random(14)
    items = [generate_words(rng, rng.randint(8, 120)) for _ in range(150)]
    cases = [
        (i % 150, len(items[i % 150]) // 5 + rng.choice([0, 0, 0, 3]))
        for i in range(1500)
    ]
    texts = [
        generate_words(rng, rng.randint(0, 40))
        + apply_random_edits(rng, items[i], edits)
        + generate_words(rng, 9)
        for i, edits in cases
    ]
    index = ItemIndex(pa.array(map(" ".join, items)), 0.2, 8, 0.99, seed=0)
    results = index.search(pa.array(map(" ".join, texts)))
    actual = {
        (doc, item): match.edits
        for doc, matches in enumerate(results)
        for item, match in matches.items()
    }
    distances = {
        (doc, item): reference_edit_distance(items[item], texts[doc])
        for doc, (item, _) in enumerate(cases)
    }
    expected = {
        pair: edits
        for pair, edits in distances.items()
        if edits <= len(items[pair[1]]) // 5
    }
    assert actual.items() <= expected.items()
    assert len(expected) < len(cases) and len(actual) >= 0.99 * len(expected)


@pytest.mark.parametrize("share", [0.1, 0.2, 0.4])
def test_prefilter_retains_every_match_start(monkeypatch, share):
    monkeypatch.setattr(edit_search, "_MARGIN", 0)
    rng = random.Random(19)
    items = [generate_words(rng, rng.randint(1, 40)) for _ in range(100)]
    starts = [rng.choice([0, 0, 5]) for _ in range(3000)]
    passages = [
        apply_random_edits(rng, item, int(share * len(item)))
        for item in rng.choices(items, k=len(starts))
    ]
    texts = [
        generate_words(rng, start) + passage + generate_words(rng, rng.choice([0, 5]))
        for start, passage in zip(starts, passages)
    ]
    item_words, text_words = (
        edit_search.NormalizedTexts(pa.array(map(" ".join, word_lists))).words
        for word_lists in (items, texts)
    )
    band = edit_search._LengthBand(
        item_words, item_words.counts, (share * item_words.counts).astype(np.int64)
    )
    assert np.isin(
        text_words.offsets[:-1] + starts,
        band.possible_starts(edit_search._build_ngrams(text_words)),
    ).all()


def test_long_item_matches_in_full_regardless_of_edit_positions():
    rng = random.Random(18)
    item = generate_words(rng, 10_000)
    texts = [
        apply_random_edits(rng, item, 2_000),
        ["?x"] * 2_000 + item[2_000:],
        item[2_001:],
        item[:5_000],
    ]
    texts = [generate_words(rng, 50) + text for text in texts[:2]] + texts[2:]
    results = ItemIndex(pa.array([" ".join(item)]), 0.2, 8, 0.99, seed=0).search(
        pa.array(map(" ".join, texts))
    )
    edits = [[match.edits for match in matches.values()] for matches in results]
    assert edits == [[reference_edit_distance(item, texts[0])], [2_000], [], []]


def test_match_offsets_refer_to_original_text_including_cjk():
    items = [
        "Wie groß ist die Fläche der Ägäis in km, wenn İzmir fehlt",
        "小明有12个苹果，给了小红三个，还剩几个？",
    ]
    passages = [
        "WIE GROß ist die\nFläche des Ägäis in km – wenn İzmir fehlt",
        "小明有12个橘子,给了小红三个。还剩几个",
    ]
    texts = ["", *(f"🙂 “é 前文{passage}后文” {passage}" for passage in passages)]
    results = ItemIndex(pa.array(items), 0.2, 8, 0.99, seed=0).search(pa.array(texts))
    assert results == [
        {},
        {0: (1, 7, 7 + len(passages[0]))},
        {1: (2, 7, 7 + len(passages[1]))},
    ]


def test_handles_multiple_blocks_reformatted_text_and_edge_cases(spark):
    rng = random.Random(15)
    first = generate_words(rng, 20)
    second = generate_words(rng, 30)
    items = [
        (1, " ".join(first)),
        (1, " ".join(first)),
        (2, " ".join(second)),
        (None, " ".join(second)),
    ]
    benchmark = spark.createDataFrame(
        table("benchmark", [*items, (3, None), (4, ""), (5, "two words")])
    )
    docs = [
        (100, "“" + ",\n".join(first).upper() + "”"),
        (
            101,
            " ".join(generate_words(rng, 300_000) + second[:9] + second[10:] + first),
        ),
        (102, " ".join(first[:10])),
        (103, " ".join(first[10:])),
    ]
    flagged = flag_contamination(
        create_docs_df(spark, [*docs, docs[0], *enumerate(EDGE_CASE_TEXTS)]),
        benchmark,
        block_bytes=200,
    )
    assert flagged.count() == len(docs) + 1 + len(EDGE_CASE_TEXTS)
    matches = flagged.where("contaminated").selectExpr("doc_id", "inline(matches)")
    assert_rows_equal(
        matches.where("doc_id = 100").select("start", "end"),
        [(1, len(docs[0][1]) - 1)] * 2,
    )
    matches = matches.drop("start", "end")
    assert_rows_equal(
        matches,
        [
            (100, 1, 20, 0),
            (100, 1, 20, 0),
            (101, 1, 20, 0),
            (101, 2, 30, 1),
            (101, None, 30, 1),
        ],
    )


def test_multi_block_search_does_not_materialize_corpus(spark):
    rng = random.Random(17)
    items = [" ".join(generate_words(rng, 20)) for _ in range(8)]
    rows = [
        (i, " ".join([*generate_words(rng, 5_000), items[i % 8], items[(i + 1) % 8]]))
        for i in range(80)
    ]
    docs = create_docs_df(spark, rows).selectExpr(
        "*", "'mine' AS key", "'mine' AS more"
    )
    benchmark = spark.createDataFrame(table("benchmark", list(enumerate(items))))
    shared_dir = Path(spark.conf.get(SHARED_FOLDER_SETTING))
    existing_files = set(shared_dir.rglob("*.parquet"))
    flagged = flag_contamination(docs, benchmark, block_bytes=400).collect()
    actual = {
        row.doc_id: ([match.item_id for match in row.matches], row.key, row.more)
        for row in flagged
    }
    assert actual == {
        i: (sorted([i % 8, (i + 1) % 8]), "mine", "mine") for i in range(80)
    }
    bytes_written = sum(
        file.stat().st_size
        for file in set(shared_dir.rglob("*.parquet")) - existing_files
    )
    assert bytes_written < sum(len(text) for _, text in rows) / 50


def test_query_flags_all_verbatim_matches_and_few_other_documents(spark):
    corpus_dir = sample_folder("sf0.01")
    items = [row["text"] for row in stored(corpus_dir, "benchmark")]
    verbatim_ids = {
        row["doc_id"]
        for row in stored(corpus_dir, "documents")
        if any(item in row["text"] for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in benchmark_contamination(spark, corpus_dir)
        .where("contaminated")
        .collect()
    }
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(verbatim_ids)
    )
