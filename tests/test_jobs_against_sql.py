"""Check that every job with an exact result matches its reference SQL query."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from postpulse.plans import (
    crawl,
    crawl_sql,
    dashboards,
    dashboards_sql,
    deployment,
    deployment_sql,
    ingest,
    ingest_sql,
    labels,
    labels_sql,
    layers,
    layers_sql,
    learning,
    learning_sql,
    network,
    network_sql,
    reports,
    reports_sql,
    subscriptions,
    subscriptions_sql,
)
from postpulse.schemas import LANDED_SCHEMAS
from tests.helpers import assert_same_rows, append_input_rows, large_data_paths, run_sql

SQL_BY_JOB = {
    ingest.publish_subscribed_posts: ingest_sql.PUBLISHED_POSTS,
    ingest.sink_message_publish: ingest_sql.REPUBLISHED_POSTS,
    ingest.source_message_stream: ingest_sql.CONSUMED_MESSAGES,
    ingest.archive_raw_messages: ingest_sql.ARCHIVED_MESSAGES,
    ingest.replay_archive_files: ingest_sql.REBUILT_DAYS,
    ingest.validate_messages: ingest_sql.VALIDATION_COUNTS,
    ingest.project_post_fields: ingest_sql.POST_DETAILS,
    ingest.json_parse_envelope: ingest_sql.ENVELOPE_FIELDS,
    ingest.project_flatten_payload: ingest_sql.FLAT_POSTS,
    ingest.text_repair_encoding: ingest_sql.REPAIRED_TEXTS,
    ingest.time_parse_created_at: ingest_sql.POST_TIMES,
    ingest.time_minute_bucket: ingest_sql.POST_MINUTES,
    subscriptions.filter_stream_rules: subscriptions_sql.SUBSCRIBED_POSTS,
    subscriptions.list_rules_with_volume: subscriptions_sql.RULE_VOLUMES,
    subscriptions.stream_changing_rules: subscriptions_sql.SUBSCRIBED_ON_ARRIVAL,
    subscriptions.publish_under_rule_edits: subscriptions_sql.PUBLISHED_WITH_RULE_EDITS,
    deployment.stream_frames_to_feeds: deployment_sql.LAST_PUSHED_VALUES,
    deployment.query_stored_tables: deployment_sql.STORED_ROWS,
    layers.stream_all_layers: layers_sql.GOLD_FROM_MESSAGES,
    layers.stream_bronze: layers_sql.BRONZE_FROM_MESSAGES,
    layers.stream_silver: layers_sql.SILVER_FROM_BRONZE,
    layers.stream_gold: layers_sql.NEW_POSTS_LABELLED,
    layers.gold_lookback_refresh: layers_sql.RECENT_POSTS_LABELLED,
    layers.backfill_gold: layers_sql.BACKFILLED_GOLD,
    layers.merge_insert_only: layers_sql.MERGED_GOLD,
    layers.relabel_gold: layers_sql.LABEL_TRANSITIONS,
    layers.gold_gap_audit: layers_sql.GOLD_GAPS,
    layers.latest_post_versions: layers_sql.LATEST_VERSIONS,
    layers.project_conform_gold: layers_sql.CONFORMED_GOLD,
    layers.reset_layer_tables: layers_sql.LAYER_RESET_REPORT,
    layers.sink_stream_append: layers_sql.APPENDED_BRONZE,
    layers.sink_table_overwrite: layers_sql.CURRENT_USERS,
    layers.source_table_stream: layers_sql.COPIED_BRONZE,
    layers.stream_late_split: layers_sql.ROUTE_SUMMARY,
    labels.author_sentiment_from_messages: labels_sql.AUTHOR_SENTIMENT,
    labels.text_translate: labels_sql.TRANSLATIONS,
    labels.translation_coverage: labels_sql.TRANSLATION_COVERAGE,
    labels.text_sentiment: labels_sql.SENTIMENT_SCORES,
    labels.text_emotion: labels_sql.EMOTIONS,
    labels.text_topic: labels_sql.TOPICS,
    labels.text_enrich_all: labels_sql.ALL_LABELS,
    labels.text_extra_classifiers: labels_sql.EXTRA_LABELS,
    labels.text_label_scores: labels_sql.RANKED_LABELS,
    labels.plugin_model_labels: labels_sql.EMOTIONS_AND_TOPICS,
    learning.learn_glossary_entries: learning_sql.GLOSSARY_ENTRIES,
    dashboards.scan_table: dashboards_sql.ALL_GOLD_ROWS,
    dashboards.sort_newest_first: dashboards_sql.NEWEST_FIRST,
    dashboards.filter_recent: dashboards_sql.RECENT_POSTS,
    dashboards.filter_recent_gold: dashboards_sql.RECENT_GOLD_ROWS,
    dashboards.filter_author_label: dashboards_sql.AUTHOR_NEGATIVE_POSTS,
    dashboards.agg_sentiment_count: dashboards_sql.AUTHOR_POSITIVE_COUNT,
    dashboards.agg_sentiment_summary: dashboards_sql.SENTIMENT_SUMMARY,
    dashboards.agg_emotion_volume: dashboards_sql.EMOTION_VOLUME,
    dashboards.agg_topic_volume: dashboards_sql.TOPIC_VOLUME,
    dashboards.agg_minute_volume: dashboards_sql.RECENT_MINUTES,
    dashboards.latest_minute_volume: dashboards_sql.LATEST_MINUTE,
    dashboards.json_rows_payload: dashboards_sql.EMOTION_OBJECTS,
    dashboards.latest_minute_feed: dashboards_sql.LATEST_MINUTE_PUSHED,
    dashboards.recent_gold_feed: dashboards_sql.RECENT_GOLD_PUSHED,
    dashboards.stream_author_feed: dashboards_sql.AUTHOR_FEED_OBJECTS,
    dashboards.stream_volume_feed: dashboards_sql.ALL_MINUTES,
    dashboards.stream_sliding_volume: dashboards_sql.SLIDING_VOLUME,
    dashboards.stream_live_sentiment: dashboards_sql.SENTIMENT_PER_TAG_AND_MINUTE,
    reports.sentiment_timeline: reports_sql.SENTIMENT_TIMELINE,
    reports.top_topics_per_hour: reports_sql.HOURLY_TOP_TOPICS,
    reports.volume_spikes: reports_sql.VOLUME_SPIKES,
    reports.audience_sentiment_breakdown: reports_sql.SENTIMENT_BREAKDOWN,
    reports.place_sentiment: reports_sql.PLACE_SENTIMENT,
    reports.sentiment_toward_accounts: reports_sql.SENTIMENT_TOWARD_ACCOUNTS,
    reports.author_scorecard: reports_sql.AUTHOR_SCORECARD,
    crawl.crawl_from_responses: crawl_sql.NAMED_CRAWL_EDGES,
    crawl.graph_two_hop_mentions: crawl_sql.TWO_HOP_EDGES,
    crawl.graph_dim_users: crawl_sql.CRAWLED_USERS,
    crawl.upsert_dim_users: crawl_sql.UPSERTED_USERS,
    crawl.crawl_retry_list: crawl_sql.FAILING_LOOKUPS,
    crawl.source_mention_responses: crawl_sql.MENTION_RECORDS,
    crawl.source_api_records: crawl_sql.PROFILE_RECORDS,
    crawl.project_mention_edge: crawl_sql.LATEST_RESPONSE_EDGES,
    crawl.lookup_users_by_name: crawl_sql.RESOLVED_NAMES,
    crawl.lookup_users_by_id: crawl_sql.MENTIONING_USERS,
    crawl.topk_mentions_per_user: crawl_sql.LATEST_MENTIONS,
    crawl.join_frontier_mentions: crawl_sql.WATCHED_MENTIONS,
    crawl.distinct_endpoints: crawl_sql.EDGE_ENDPOINTS,
    crawl.union_all_edges: crawl_sql.ALL_EDGES,
    crawl.union_distinct_users: crawl_sql.ENDPOINT_PROFILES,
    network.graph_endpoint_degrees: network_sql.DEGREES,
    network.named_mention_network: network_sql.NAMED_NETWORK,
    network.stream_reply_counts: network_sql.QUICK_REPLIES,
    network.stream_mention_edges: network_sql.EDGES_FROM_HANDLES,
}


@pytest.fixture(scope="module")
def empty_data(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for table_name in LANDED_SCHEMAS:
        append_input_rows(data_dir, table_name, [])
    return str(data_dir)


@pytest.fixture(
    scope="module", params=["sample", "awkward", "awkward-as-large", "empty"]
)
def comparisons(request, spark):
    """Compare each selected job with its reference SQL on one dataset and return the futures keyed by job."""
    dataset, _, as_large = request.param.partition("-")
    data_dir = request.getfixturevalue(f"{dataset}_data")
    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    jobs = [case["job"] for case in cases if case["comparisons"] == request.param]

    def assert_matches_sql(job):
        assert_same_rows(job(spark, data_dir), run_sql(data_dir, SQL_BY_JOB[job]))

    # Run jobs concurrently because a single small job leaves most cores idle.
    with large_data_paths(spark) if as_large else nullcontext(), ThreadPoolExecutor(
        4
    ) as pool:
        return {job: pool.submit(assert_matches_sql, job) for job in jobs}


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(comparisons, job):
    comparisons[job].result()


@pytest.mark.parametrize(
    "job",
    [
        subscriptions.filter_stream_rules,
        crawl.graph_two_hop_mentions,
        network.stream_mention_edges,
        network.stream_reply_counts,
    ],
    ids=lambda job: job.__name__,
)
def test_prefiltering_large_tables_by_small_key_set_preserves_results(
    spark, awkward_data, inputs_are_large, job
):
    assert_same_rows(job(spark, awkward_data), run_sql(awkward_data, SQL_BY_JOB[job]))
