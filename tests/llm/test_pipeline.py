"""End-to-end pipeline tests, plus operator contract tests for empty input and pass-through columns."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import create_map, lit

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    write_corpus,
    create_docs_df,
    generate_words,
    table,
)
from tillhouse.llm import queries
from tillhouse.llm.decontamination import flag_contamination
from tillhouse.llm.jaccard import drop_near_duplicates
from tillhouse.llm.lines import remove_repeated_lines
from tillhouse.llm.mixing import DomainClassifier, explode_copies, mix_domains
from tillhouse.llm.quality import judge_quality, measure_texts
from tillhouse.llm.sharding import assign_shards
from tillhouse.llm.tokens import count_tokens
from tillhouse.llm.toxicity import ToxicityModel

SYLLABLES = {
    "en": "ba de fi go hu",
    "de": "ka le mi no pu",
    "fr": "ra se ti vo wu",
    "es": "xa ye zi qo ju",
}


def test_pipeline_drops_bad_documents_then_mixes_and_shards(spark, tmp_path):
    rng = random.Random(16)
    languages = rng.choices(list(SYLLABLES), [55, 15, 15, 15], k=2000)
    texts = [
        " ".join(generate_words(rng, 80, SYLLABLES[language])) for language in languages
    ]
    item = " ".join(generate_words(rng, 30))
    bad_texts = [
        texts[0],
        f"{texts[1]} more",
        " ".join([*generate_words(rng, 50), item]),
        "buy### now$$$ " * 40,
        *EDGE_CASE_TEXTS,
    ]
    documents = [
        (i, text, language, "web", len(text))
        for i, (text, language) in enumerate(zip(texts, languages))
    ]
    corpus_dir = write_corpus(
        tmp_path,
        documents=[
            *documents,
            documents[2],
            *enumerate(bad_texts, 5000),
            (None, texts[3]),
        ],
        labels=[(i, 1, 0) for i in range(600)],
        benchmark=[(0, item)],
    )
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet").withColumns(
        {"kept": lit(False), "rate": lit("x")}
    )
    for stage_index, (name, stage) in enumerate(corpus_pipeline.STAGES[:3]):
        stage(spark, docs, corpus_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.columns == corpus_pipeline.DOCUMENT_COLUMNS, stage_index
    assert sorted(map(tuple, docs.collect())) == documents

    result = corpus_pipeline.run(spark, corpus_dir).collect()
    assert len({row.doc_id for row in result} & set(range(2000))) == len(result)
    assert {row.shard for row in result} == set(range(40))
    language_counts = Counter(row.lang for row in result)
    for language, weight in queries.LANGUAGE_WEIGHTS.items():
        assert language_counts[language] / 2000 == pytest.approx(
            corpus_pipeline.TARGET_TOKEN_FRACTION * weight, abs=0.02
        )


@pytest.mark.parametrize("stage", [stage_fn for _, stage_fn in corpus_pipeline.STAGES])
def test_each_stage_handles_unfiltered_edge_cases(spark, tmp_path, stage):
    corpus_dir = write_corpus(
        tmp_path,
        documents=[*enumerate(EDGE_CASE_TEXTS), (None, None), (None, None), (3, "one")],
    )
    result = stage(
        spark, spark.read.parquet(f"{corpus_dir}/documents.parquet"), corpus_dir
    )
    assert {row.text for row in result.collect()} <= set(EDGE_CASE_TEXTS)


@pytest.mark.parametrize(
    "query",
    [
        queries.token_counts,
        queries.benchmark_contamination,
        queries.domain_mix,
        queries.warc_round_trip,
        queries.similar_documents,
        queries.toxicity_scores,
        queries.deduplicated_lines,
        queries.byte_balanced_shards,
        queries.quality_verdicts,
        queries.secret_findings,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


def mixed(docs):
    classifier = DomainClassifier.fit(
        docs, docs.selectExpr("doc_id", "'only' AS domain"), ["only"]
    )
    return explode_copies(mix_domains(docs, classifier, {"only": 1}))


@pytest.mark.parametrize(
    "result_column, operator",
    {
        "n_tokens": lambda docs: count_tokens(docs, queries.VOCABULARY),
        "matches": lambda docs: flag_contamination(
            docs, docs.sparkSession.createDataFrame(table("benchmark", []))
        ),
        "rate": mixed,
        "score": ToxicityModel().score,
        "n_lines": remove_repeated_lines,
        "slot": lambda docs: assign_shards(docs, 2),
        "rejected_by": judge_quality,
        "n_words": measure_texts,
        None: drop_near_duplicates,
    }.items(),
)
def test_extra_columns_pass_through_regardless_of_name(spark, result_column, operator):
    extra_columns = "key _key Range offset fields document starts lines buckets scores odds copy draw row label a.b c`d".split()
    docs = create_docs_df(spark, [(1, "some words"), (2, None)])
    docs = docs.withColumns(
        {name: create_map(lit(1), lit(name)) for name in extra_columns}
    )
    rows = operator(docs.withColumn(result_column or "other", lit("stale"))).collect()
    assert len(rows) == 2 and all(
        row[name] == {1: name} for row in rows for name in extra_columns
    )
    assert result_column is None or all(row[result_column] != "stale" for row in rows)
