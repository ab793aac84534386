"""Training data pipeline: quality filtering, deduplication, decontamination, domain mixing and sharding.

Each stage takes the SparkSession, the previous stage's output, and the corpus directory containing the ``benchmark``
and ``labels`` tables. Extra input columns are dropped, and all stages but the last return only ``DOCUMENT_COLUMNS``.
Nulls, empty texts, ties and duplicate rows are handled by the underlying operator. Empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.corpus import read_table
from tillhouse.llm.decontamination import flag_contamination
from tillhouse.llm.jaccard import drop_near_duplicates
from tillhouse.llm.mixing import explode_copies, mix_domains
from tillhouse.llm.quality import judge_quality
from tillhouse.llm.queries import LANGUAGE_WEIGHTS, SHARDS, train_language_classifier
from tillhouse.llm.sharding import assign_shards
from tillhouse.session import materialize

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
TARGET_TOKEN_FRACTION = 0.75


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule, including those with null or empty text."""
    return (
        judge_quality(docs.select(DOCUMENT_COLUMNS))
        .where("kept")
        .select(DOCUMENT_COLUMNS)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (Jaccard similarity >= 0.8 on 5-word shingles), keeping the lowest ID per cluster."""
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), shingle_words=5, threshold=0.8
    )


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of a benchmark item."""
    flagged = flag_contamination(
        docs.select(DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )
    return flagged.where("NOT contaminated").select(DOCUMENT_COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample ``TARGET_TOKEN_FRACTION`` of the tokens according to the target language weights.

    The sampling rate is capped at 1 to avoid reintroducing duplicates.
    """
    classifier = train_language_classifier(docs, read_table(spark, sf_dir, "labels"))
    mixed = mix_domains(
        docs.select(DOCUMENT_COLUMNS),
        classifier,
        LANGUAGE_WEIGHTS,
        TARGET_TOKEN_FRACTION,
        max_rate=1.0,
    )
    return explode_copies(mixed).select(DOCUMENT_COLUMNS)


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign documents to shards of roughly equal byte size, adding ``size``, ``shard`` and ``slot`` columns."""
    return assign_shards(docs.select(DOCUMENT_COLUMNS), SHARDS)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("mixing", mix_to_weights),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
