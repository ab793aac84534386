"""Tests that token counts match the output of the tokenizer libraries on full texts."""

import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.event_log import SessionActivity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    write_corpus,
    create_docs_df,
    generate_words,
    stored,
)
from tests.support import assert_rows_equal, sample_folder
from tillhouse.llm import queries
from tillhouse.llm.tokens import TokenCountCache, count_tokens


def make_reference_counter(vocabulary: str):
    path = os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    if vocabulary.endswith(".model"):
        processor = SentencePieceProcessor(model_file=path)
        return lambda text: len(processor.encode(text or ""))
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.mark.parametrize(
    "vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_counts_are_exact_when_sample_misses_most_words(spark, vocabulary):
    rng = random.Random(1)
    fragments = [*"ab'sÉ7.    \n\t\r  ́▁中", "<|endoftext|>", "the"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(2000)),
    ]
    texts.append(" ".join(generate_words(rng, 250_000)))
    reference_count = make_reference_counter(vocabulary)
    result = count_tokens(
        create_docs_df(spark, list(enumerate(texts))), vocabulary, sample_rows=50
    )
    activity = SessionActivity(spark)
    assert_rows_equal(
        result.select("doc_id", "n_tokens"),
        [(i, reference_count(text)) for i, text in enumerate(texts)],
    )
    assert sum(activity.shuffled_rows_per_task()) == len(
        texts
    ), "only the test's own repartition may shuffle"


def test_query_reports_bytes_tokens_and_overflow(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *(row["text"] for row in stored(sample_folder("sf0.001"), "documents")),
    ]
    reference_count = make_reference_counter(queries.VOCABULARY)
    expected = [
        (
            i,
            len((text or "").encode()),
            reference_count(text),
            reference_count(text) > 2048,
        )
        for i, text in enumerate(texts)
    ]
    assert_rows_equal(
        queries.token_counts(
            spark, write_corpus(tmp_path, documents=list(enumerate(texts)))
        ),
        expected,
    )
    assert any(exceeds_limit for *_, exceeds_limit in expected)


def test_evicted_key_is_a_cache_miss():
    cache = TokenCountCache(4)
    cache.put(np.array([1, 2, 5], np.uint64), np.array([10, 20, 50]))
    assert cache.get(np.array([0, 1, 2, 5], np.uint64)).tolist() == [-1, -1, 20, 50]
