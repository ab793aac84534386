"""Every query with a reference SQL definition returns the same rows, columns and types as that SQL in DuckDB."""

import pytest

from tests.support import SQL, assert_rows_equal, run_sql, sample_folder
from tillhouse.operators.timeline import SLICE_ROWS_SETTING
from tillhouse.queries import discover_queries
from tillhouse.session import settings

QUERIES = discover_queries()


def check_query_matches_sql(spark, name, data_dir):
    expected = run_sql(data_dir, SQL[name])
    assert_rows_equal(QUERIES[name](spark, data_dir), expected)
    return expected.num_rows


@pytest.mark.parametrize("name", [name for name in QUERIES if name in SQL])
def test_matches_sql_on_edge_cases(spark, awkward, name):
    assert check_query_matches_sql(spark, name, awkward) > 0


@pytest.mark.parametrize(
    "name",
    [
        "gold_customer_360",
        "gold_product_performance",
        "gold_web_conversions",
        "silver_customers",
        "bronze_products",
        "read_csv_products",
        "read_json_clickstream",
        "read_change_envelopes",
        "basket_pairs",
        "revenue_restatements",
    ],
)
def test_matches_sql_on_sample_tables(spark, name):
    assert check_query_matches_sql(spark, name, sample_folder("sf0.01")) > 0


@pytest.mark.parametrize(
    "name",
    [
        "silver_orders",
        "customer_history_with_deletes",
        "orders_with_customer_as_of",
        "loyalty_tier_periods",
        "change_chain_breaks",
        "referrer_attribution",
        "rfm_scores",
    ],
)
def test_matches_sql_with_sliced_keys(spark, awkward, name):
    with settings(spark, {SLICE_ROWS_SETTING: 4}):
        check_query_matches_sql(spark, name, awkward)


@pytest.mark.parametrize(
    "name",
    [
        "landing_to_gold_run",
        "ingest_restart",
        "ingest_text_files",
        "landing_audit",
        "silver_expectations",
        "customer_history_merge_delta",
        "quarantine_replay",
        "stream_silver_consumer",
        "revenue_restatements",
        "rfm_scores",
        "frequent_product_sets",
        "customer_identity_groups",
    ],
)
def test_matches_sql_on_empty_tables(spark, empty, name):
    check_query_matches_sql(spark, name, empty)
