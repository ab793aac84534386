"""Queries that run each corpus operator with production parameters on the full tables in a corpus directory."""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    map_filter,
    octet_length,
    sha2,
    size,
    transform,
    when,
    zeroifnull,
)

from tillhouse.llm import quality
from tillhouse.llm.corpus import read_table
from tillhouse.llm.credentials import DETECTORS, scan_secrets
from tillhouse.llm.decontamination import flag_contamination
from tillhouse.llm.jaccard import jaccard_components
from tillhouse.llm.lines import remove_repeated_lines
from tillhouse.llm.mixing import DomainClassifier, mix_domains
from tillhouse.llm.sharding import assign_shards
from tillhouse.llm.tokens import count_tokens
from tillhouse.llm.toxicity import ToxicityModel
from tillhouse.llm.warc import read_warc, resolve_revisits, write_warc
from tillhouse.session import create_scratch_folder

VOCABULARY = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
SHARDS = 40
LANGUAGE_WEIGHTS = {"en": 0.50, "de": 0.19, "fr": 0.19, "es": 0.12}


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the training context length."""
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), VOCABULARY
    )
    n_bytes = zeroifnull(octet_length("text")).cast("bigint").alias("n_bytes")
    return counts_df.select(
        "doc_id",
        n_bytes,
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items in each document, allowing up to 20% of an item's words to differ."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    flagged_df = flag_contamination(docs, read_table(spark, data_dir, "benchmark"))
    return flagged_df.select(
        "doc_id", "contaminated", size("matches").alias("n_items"), "matches"
    )


def train_language_classifier(docs: DataFrame, labels: DataFrame) -> DomainClassifier:
    """Train a classifier for the ``LANGUAGE_WEIGHTS`` languages on the ``lang`` of documents labelled high quality."""
    high_quality_ids = labels.where("quality = 1").select("doc_id")
    language_labels = docs.select("doc_id", col("lang").alias("domain")).join(
        high_quality_ids, "doc_id", "left_semi"
    )
    return DomainClassifier.fit(docs, language_labels, list(LANGUAGE_WEIGHTS))


def domain_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sampling rates and copy counts so that each language reaches its target token share."""
    docs = read_table(spark, data_dir, "documents")
    classifier = train_language_classifier(docs, read_table(spark, data_dir, "labels"))
    mixed_df = mix_domains(
        docs.select("doc_id", "source", "text"),
        classifier,
        LANGUAGE_WEIGHTS,
        keep_text=False,
    )
    posterior_cols = [
        col("posterior")[i].alias(f"p_{domain}")
        for i, domain in enumerate(classifier.domains)
    ]
    return mixed_df.select(
        "doc_id", "source", "n_tokens", *posterior_cols, "rate", "copies"
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read back each record's metadata."""
    archive_dir = f"{create_scratch_folder(spark)}/archives"
    write_warc(read_table(spark, data_dir, "pages"), archive_dir)
    page_id = col("headers")["page-id"].cast("bigint")
    records_df = read_warc(spark, archive_dir).select(
        page_id.alias("page_id"),
        page_id.alias("response"),
        length("payload").cast("bigint").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        map_filter(
            "headers", lambda name, _: name.isin("warc-record-id", "warc-refers-to")
        ).alias("headers"),
    )
    resolved_df = resolve_revisits(
        records_df, ["response", "payload_bytes", "payload_digest"]
    )
    refers_to = when(col("record_type") == "revisit", col("response")).alias(
        "refers_to"
    )
    return resolved_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", refers_to
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with Jaccard similarity of at least 0.9 over three-word shingles, and count their links."""
    return jaccard_components(
        read_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, training on 80% of the labels and holding out the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    scored_df = ToxicityModel.fit(
        docs, read_table(spark, data_dir, "labels").where(~is_held_out)
    ).score(docs)
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted, "n_clauses"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate spans of three or more lines across the corpus, keeping the first occurrence."""
    deduped_df = remove_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduped_df.select(
        "doc_id",
        "text",
        "n_lines",
        "n_removed_lines",
        size("removed_spans").alias("n_spans"),
    )


def byte_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and a slot within it, balancing the shards by byte size."""
    sharded_df = assign_shards(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), SHARDS
    )
    checksum = crc32(coalesce("text", lit(""))).alias("text_crc32")
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id", "size", checksum, strategy, "shard", "slot", grown_shard
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rule cascade to each document and return the verdict with the basic text metrics."""
    verdicts_df = quality.judge_quality(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    is_short = col("n_words") < quality.MIN_WORDS
    is_repetitive = 100 * col("n_repeat_words") > quality.MAX_REPEAT_PERCENT * col(
        "n_words"
    )
    base_failed = (is_short | is_repetitive).alias("base_failed")
    return quality.measure_texts(verdicts_df).select(
        "doc_id", *quality.MEASURES, base_failed, "kept"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan for secrets, treating each document as a repository and its source as the owner."""
    scanned_df = scan_secrets(
        read_table(spark, data_dir, "documents"), repository="doc_id", owner="source"
    )

    def count_findings(field: str, value: str) -> Column:
        return (
            size(F.filter("findings", lambda finding: finding[field] == value))
            .cast("bigint")
            .alias(f"n_{value}")
        )

    def format_spans(findings: Column) -> Column:
        return array_join(
            transform(
                findings, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
            ),
            ",",
        )

    return scanned_df.select(
        "doc_id",
        *[
            count_findings("kind", detector.kind)
            for detector in DETECTORS
            if detector.is_base
        ],
        sha2(
            format_spans(F.filter("findings", lambda finding: finding["is_base"])), 256
        ).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
        *[
            count_findings("verdict", verdict)
            for verdict in ("live", "example", "placeholder")
        ],
    )


def sql_definition(name: str) -> str:
    """Load the brute-force DuckDB reference SQL that the tests compare with the named query."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
