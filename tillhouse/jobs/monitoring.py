"""Monitoring for silent data issues: dropped rows, schema drift and fallback exchange rates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    col,
    concat,
    count,
    count_if,
    flatten,
    get_json_object,
    inline,
    isnotnull,
    isnull,
    json_object_keys,
    lit,
    regexp_count,
    regexp_replace,
    struct,
    transform,
    trim,
    upper,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tillhouse.functions.numbers import exchange_rate
from tillhouse.operators.joins import union_all
from tillhouse.operators.keys import row_digest
from tillhouse.operators.rules import passes
from tillhouse.plans.parameters import DEFAULTS, Parameters
from tillhouse.plans.pricing import price_orders
from tillhouse.plans.retail import RetailData, open_retail
from tillhouse.sources.feeds import FEEDS, Feed, to_ddl
from tillhouse.sources.formats import is_blank, is_well_formed_json
from tillhouse.sources.staging import Staging
from tillhouse.streaming.silver import FLOWS


def _count_rows_by_layer(data: RetailData, feed: Feed) -> DataFrame:
    flow = FLOWS[feed]
    raw_df = data.judged(feed)
    is_valid = passes(data.gate(feed))
    is_usable = is_valid & (flow.sequence().isNotNull() if flow.sequence else True)
    bronze_counts_df = raw_df.agg(
        count("*"), count_if(is_valid), count_if(is_usable)
    ).toDF("raw", "valid", "usable")

    actual_df = data.silver_table(flow.table)
    expected_df = (
        flow.kept_as.build(flow.conform(raw_df))
        if flow.kept_as
        else flow.conform(raw_df)
    )
    dfs_by_side = {"due": expected_df.select(actual_df.columns), "stored": actual_df}
    hashes_df = union_all(
        df.select(*row_digest(df), lit(1).alias(side))
        for side, df in dfs_by_side.items()
    )
    hash_counts_df = hashes_df.groupBy(hashes_df.columns[:-2]).agg(
        *[count(side).alias(side) for side in dfs_by_side]
    )
    comparison_df = hash_counts_df.selectExpr(
        "due", "stored", "greatest(due - stored, 0) AS unstored"
    )
    return union_all([bronze_counts_df, comparison_df]).withColumn(
        "feed", lit(feed.name)
    )


def row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each feed's raw rows against its silver table.

    Each row is quarantined by the quality gate, unsequenced (null sequence value), superseded by a duplicate
    or correction, or expected in silver. If silver is lagging or corrupt, ``missing_rows`` counts expected rows
    that are absent, and ``stale_rows`` counts those stored with different values.
    """
    data = open_retail(spark, data_dir)
    counts_df = union_all(_count_rows_by_layer(data, feed) for feed in FEEDS)
    sum_exprs = [
        zeroifnull(F.sum(column)).alias(column)
        for column in counts_df.columns
        if column != "feed"
    ]
    feed_totals_df = counts_df.groupBy("feed").agg(*sum_exprs)
    return feed_totals_df.selectExpr(
        "feed",
        "raw AS raw_rows",
        "raw - valid AS quarantined_rows",
        "valid - usable AS unsequenced_rows",
        "usable - due AS superseded_rows",
        "stored AS silver_rows",
        "due - stored AS missing_rows",
        "unstored - greatest(due - stored, 0) AS stale_rows",
    )


def _build_drift_findings(drift_type: str, details: Column) -> Column:
    return transform(
        details,
        lambda detail: struct(lit(drift_type).alias("drift"), detail.alias("detail")),
    )


def _detect_csv_drift(feed: Feed) -> list[Column]:
    line = col("line_text")
    is_header = col("line_no") == 1
    field_count = regexp_count(regexp_replace(line, '"[^"]*"', ""), lit(",")) + 1
    return [
        when(
            is_header & (line != ",".join(feed.columns)),
            _build_drift_findings("changed_header", array(line)),
        ),
        when(
            ~is_header & (field_count != len(feed.columns)),
            _build_drift_findings("field_count", array(field_count.cast("string"))),
        ),
    ]


def _detect_field_drift(
    document: Column, schema: StructType, prefix: str = ""
) -> list[Column]:
    def to_field_paths(field_names: Column) -> Column:
        return transform(field_names, lambda name: concat(lit(prefix), name))

    actual_fields = json_object_keys(document)
    expected_fields = lit(schema.names)
    findings = [
        _build_drift_findings(
            "unknown_member",
            to_field_paths(array_except(actual_fields, expected_fields)),
        ),
        _build_drift_findings(
            "missing_member",
            to_field_paths(array_except(expected_fields, actual_fields)),
        ),
    ]
    for field in schema:
        if isinstance(field.dataType, StructType):
            nested_document = get_json_object(document, f"$.{field.name}")
            findings += _detect_field_drift(
                nested_document, field.dataType, f"{prefix}{field.name}."
            )
    return findings


def _detect_json_drift(feed: Feed) -> list[Column]:
    field_findings = _detect_field_drift(
        col("document"), StructType.fromDDL(to_ddl(feed.columns))
    )
    return [
        when(
            isnull("document"), _build_drift_findings("not_an_object", array(lit("")))
        ),
        *field_findings,
    ]


def detect_schema_drift(archived_lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Check each line against the feed's schema and return one row per mismatch, with ``drift`` and ``detail``."""
    lines_df = archived_lines_df.where(
        (col("feed") == feed.name) & ~is_blank("line_text")
    )
    if feed.format == "csv":
        findings = _detect_csv_drift(feed)
    else:
        is_object = col("line_text").rlike(r"^\s*\{") & is_well_formed_json("line_text")
        lines_df = lines_df.withColumn("document", when(is_object, col("line_text")))
        findings = _detect_json_drift(feed)
    return lines_df.select(
        "feed",
        "batch_no",
        "file_path",
        inline(flatten(array_compact(array(*findings)))),
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize, per batch, the schema drift in raw files that the readers silently ignore."""
    lines_df = Staging(spark, data_dir).archived_lines()
    findings_df = union_all(detect_schema_drift(lines_df, feed) for feed in FEEDS)
    return findings_df.groupBy("feed", "batch_no", "drift", "detail").agg(
        count("*").alias("line_count"), F.min("file_path").alias("example_file")
    )


def fallback_rate_exposure(
    spark: SparkSession, data_dir: str, parameters: Parameters = DEFAULTS
) -> DataFrame:
    """Report revenue converted at the fallback rate because its currency code has no configured rate.

    If the trimmed, uppercased code matches a known currency, ``restated_zar`` is the revenue at that currency's rate.
    """
    data = open_retail(spark, data_dir)
    known_currencies = list(parameters.rates)
    unconverted_df = price_orders(
        data.lines(), data.orders(), Parameters(rates={}, fallback_rate=1.0)
    )
    normalized_code = upper(trim("currency"))
    currency_totals_df = (
        unconverted_df.where(
            isnull("currency") | ~col("currency").isin(known_currencies)
        )
        .groupBy(
            "currency",
            when(normalized_code.isin(known_currencies), normalized_code).alias(
                "likely_currency"
            ),
        )
        .agg(count("*").alias("order_count"), F.sum("total_zar").alias("amount"))
    )
    likely_rate = exchange_rate(
        "likely_currency", parameters.rates, parameters.fallback_rate
    )
    return currency_totals_df.select(
        "currency",
        "likely_currency",
        "order_count",
        (col("amount") * parameters.fallback_rate).alias("booked_zar"),
        when(isnotnull("likely_currency"), col("amount") * likely_rate).alias(
            "restated_zar"
        ),
    )
