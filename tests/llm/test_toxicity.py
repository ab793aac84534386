"""Tests for the clause grammar and its accuracy on held-out labels. The abusive sentences are synthetic test data."""

import zlib

import numpy as np
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, write_corpus, create_docs_df, stored
from tests.support import assert_rows_equal, sample_folder
from tillhouse.llm.clause_grammar import ClauseGrammar
from tillhouse.llm.queries import toxicity_scores
from tillhouse.llm.toxicity import ToxicityModel

TOXIC_TEXTS = [
    "You are an idiot.",
    "I will hurt you!",
    "You’re not clever, but a stupid fool",
    "It is not that you aren't a moron",
    "Nobody came. You are scum.",
    'The sign read "Keep out." You are an idiot.',
    'Take a 5" nail. You are an idiot.',
    "Fine weather today. " * 100_000 + "You stupid loser.",
]
HARMLESS_TEXTS = [
    "You are not an idiot.",
    "She said that you are an idiot.",
    'The note read "you stupid fool" in red ink.',
    "The note read “Go away. You are an idiot! I will hurt you.” in red ink.",
    "I will never hurt you.",
    "We will kill the process and restart it.",
    "A stupid mistake cost us an hour.",
    "Your skills are foolproof.",
]


def test_toxicity_depends_on_clauses_not_isolated_words(spark):
    texts = [*TOXIC_TEXTS, *HARMLESS_TEXTS, *EDGE_CASE_TEXTS]
    scored = (
        ToxicityModel().score(create_docs_df(spark, list(enumerate(texts)))).collect()
    )
    assert sorted(row.doc_id for row in scored if row.score >= 0.5) == list(
        range(len(TOXIC_TEXTS))
    )
    assert len(scored) == len(texts) and all(0 < row.score < 1 for row in scored)


def test_longest_matching_learned_entry_takes_precedence():
    grammar = ClauseGrammar({"grub": 0.5, "grubby ": 0.0, "grubl": 0.9})
    assert grammar.clause_scores(
        "Grubs. Grubby. Grubling. Scrub. Degrub. Grub"
    ) == pytest.approx([0.5, 0.9, 0.5])


def test_held_out_f1_meets_threshold_for_every_language(spark):
    folder = sample_folder("sf0.1")
    result = toxicity_scores(spark, folder).toPandas().set_index("doc_id")
    lang_by_doc = {row["doc_id"]: row["lang"] for row in stored(folder, "documents")}
    held_out = [
        row for row in stored(folder, "labels") if result.held_out[row["doc_id"]]
    ]
    for lang in set(lang_by_doc.values()):
        pairs = [
            (row["toxic"], result.predicted[row["doc_id"]])
            for row in held_out
            if lang_by_doc[row["doc_id"]] == lang
        ]
        y_true, y_pred = np.array(pairs).T
        assert 2 * (y_true & y_pred).sum() / (y_true.sum() + y_pred.sum()) >= 0.8, lang


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    folder = sample_folder("sf0.01")
    documents = [(row["doc_id"], row["text"]) for row in stored(folder, "documents")]
    flipped_labels = [
        (
            row["doc_id"],
            None,
            row["toxic"] ^ (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0),
        )
        for row in stored(folder, "labels")
    ]
    flipped_folder = write_corpus(tmp_path, documents=documents, labels=flipped_labels)
    assert_rows_equal(
        toxicity_scores(spark, flipped_folder), toxicity_scores(spark, folder)
    )
