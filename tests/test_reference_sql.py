"""Library queries over the shared test tables equal their reference SQL (DuckDB)."""

from __future__ import annotations

import os

import pytest

from refinery.plans import athletes, identity, medals, warehouse

from tests.helpers import assert_same_as_sql, duck

CASES = [
    (athletes.parse_measures_lenient, athletes.PARSE_MEASURES_LENIENT_SQL),
    (athletes.parse_measures_strict, athletes.PARSE_MEASURES_STRICT_SQL),
    (athletes.clean_text_all_columns, athletes.CLEAN_TEXT_ALL_COLUMNS_SQL),
    (athletes.clean_text_null_safe, athletes.CLEAN_TEXT_NULL_SAFE_SQL),
    (athletes.clean_text_udf_parity, athletes.CLEAN_TEXT_ALL_COLUMNS_SQL),
    (athletes.dedup_bio_rows, athletes.DEDUP_BIO_ROWS_SQL),
    (athletes.dedup_results_rows, athletes.DEDUP_RESULTS_ROWS_SQL),
    (athletes.join_bio_results_prefixed, athletes.JOIN_BIO_RESULTS_PREFIXED_SQL),
    (athletes.join_fact_country_survives, athletes.JOIN_FACT_COUNTRY_SURVIVES_SQL),
    (athletes.results_without_bio, athletes.RESULTS_WITHOUT_BIO_SQL),
    (athletes.bio_valid_measures, athletes.BIO_VALID_MEASURES_SQL),
    (athletes.bio_valid_measures_strict, athletes.BIO_VALID_MEASURES_STRICT_SQL),
    (athletes.results_enriched_agg, athletes.RESULTS_ENRICHED_AGG_SQL),
    (athletes.batch_enriched_agg, athletes.BATCH_ENRICHED_AGG_SQL),
    (athletes.decode_messages, athletes.DECODE_MESSAGES_SQL),
    (athletes.decode_messages_quarantine, athletes.DECODE_MESSAGES_QUARANTINE_SQL),
    (athletes.json_roundtrip_results, athletes.JSON_ROUNDTRIP_RESULTS_SQL),
    (warehouse.gold_avg_lineitem_part, warehouse.GOLD_AVG_LINEITEM_PART_SQL),
    (warehouse.lineitem_part_avg_unrounded, warehouse.LINEITEM_PART_AVG_UNROUNDED_SQL),
    (warehouse.clean_documents_text, warehouse.CLEAN_DOCUMENTS_TEXT_SQL),
    (warehouse.dedup_documents, warehouse.DEDUP_DOCUMENTS_SQL),
    (warehouse.documents_stage_counts, warehouse.DOCUMENTS_STAGE_COUNTS_SQL),
    (warehouse.nation_run_timestamp, warehouse.NATION_RUN_TIMESTAMP_SQL),
    (warehouse.encode_region_json, warehouse.ENCODE_REGION_JSON_SQL),
    (warehouse.publish_nation_topic, warehouse.PUBLISH_NATION_TOPIC_SQL),
    (warehouse.customer_clean_all_strings, warehouse.CUSTOMER_CLEAN_ALL_STRINGS_SQL),
    (warehouse.orders_customer_prefixed_join, warehouse.ORDERS_CUSTOMER_PREFIXED_JOIN_SQL),
    (warehouse.orders_customer_using_drop, warehouse.ORDERS_CUSTOMER_USING_DROP_SQL),
    (warehouse.events_decode_props, warehouse.EVENTS_DECODE_PROPS_SQL),
    (warehouse.events_json_roundtrip, warehouse.EVENTS_JSON_ROUNDTRIP_SQL),
    (identity.athlete_dimension, identity.ATHLETE_DIMENSION_SQL),
    (identity.results_fill_athlete_ids, identity.RESULTS_FILL_ATHLETE_IDS_SQL),
    (identity.athlete_careers, identity.ATHLETE_CAREERS_SQL),
    (medals.edition_medal_table, medals.EDITION_MEDAL_TABLE_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    """The sf0.01 tables, and the small copy with nulls, repeated rows and keys when present."""
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no table set {request.param}")
    return path, duck(path)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_equals_reference_sql(spark, tables, query, sql):
    path, con = tables
    assert assert_same_as_sql(query(spark, path), con, sql) > 0


def test_encoded_results_decode_back_to_the_table(spark, sf001):
    encoded = athletes.encode_results_json(spark, sf001)
    assert encoded.where("key is not null").count() == 0
    roundtrip = athletes.json_roundtrip_results(spark, sf001)
    table = spark.read.parquet(f"{sf001}/athlete_event_results.parquet")
    assert roundtrip.exceptAll(table).count() == 0 and table.exceptAll(roundtrip).count() == 0


def test_keep_nulls_lists_every_field(spark, sf001):
    import json
    values = [json.loads(r.value) for r in athletes.encode_results_json_keep_nulls(spark, sf001)
              .limit(200).collect()]
    assert all(list(v) == athletes.RESULT_COLUMNS for v in values)
