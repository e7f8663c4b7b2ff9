"""Physical plan shape: enrichment stays shuffle-free, scans read only what they need."""

from rivulet.operators.tweets import enrich_tweets, route_key, union_routes
from rivulet.plans import jobs, store_runs
from rivulet.plans.tables import Tables


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrichment_has_no_exchange(spark, small):
    t = Tables(spark, small)
    text = plan(jobs.processed_messages(t.raw_records, t.model()))
    assert "Exchange" not in text
    assert "ArrowEvalPython" in text
    assert text.count("FileScan parquet") == 1


def test_route_key_scans_once_where_union_scans_twice(spark, small):
    t = Tables(spark, small)
    enriched = enrich_tweets(t.raw_records, t.model(), ["partition", "offset"])
    assert plan(route_key(enriched)).count("FileScan parquet") == 1
    assert plan(union_routes(enriched)).count("FileScan parquet") == 2


def test_scans_of_topics_are_not_shuffled(spark, small):
    assert "Exchange" not in plan(Tables(spark, small).raw_records)


def test_geo_filter_runs_before_sentiment_udf(spark, small):
    t = Tables(spark, small)
    text = plan(enrich_tweets(t.raw_records, t.model(), ["partition", "offset"]).where("geo is not null"))
    assert text.index("ArrowEvalPython") < text.index("Filter")


def test_hashtag_report_reads_only_hashtags(spark, small):
    text = plan(store_runs.hashtag_counts(spark, small))
    assert "ReadSchema: struct<hashtags:array<string>>" in text


def test_lookups_are_scans_without_shuffle(spark, small):
    from rivulet.operators import lookups as L
    docs = Tables(spark, small).stored_tweets
    for found in (L.hashtag(docs, "RiverAlert"), L.exact_geo(docs, "Point", (44.1732, -97.4419)),
                  L.geo_box(docs, 44.15, 44.20, -97.46, -97.42)):
        assert "Exchange" not in plan(found)


def test_hot_key_reports_aggregate_before_the_shuffle(spark, small):
    from rivulet.plans import topic_runs
    for run in (store_runs.hashtag_counts, store_runs.hashtag_counts_folded, store_runs.geo_grid_counts,
                store_runs.top_geo_points, store_runs.store_reconciliation, store_runs.sentiment_by_hashtag,
                topic_runs.dedupe_raw_records, topic_runs.tweets_per_author, topic_runs.ingest_delay_quantiles):
        text = plan(run(spark, small))
        first_exchange = text.rfind("Exchange hashpartitioning")
        assert first_exchange > 0, run.__name__
        assert "partial_" in text[first_exchange:], run.__name__
