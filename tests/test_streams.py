"""Streaming stages: stream equals batch, bounded micro-batches, restarts and state."""

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rivulet.operators.records import MESSAGE_ID
from rivulet.plans import jobs
from rivulet.plans import stream_runs
from rivulet.plans import topic_runs
from rivulet.plans.enrichment_runs import encode_key_value
from rivulet.plans.tables import Tables
from rivulet.streaming.sinks import in_small_batches, latest_per_key, start_batch_log
from tests.helpers import fresh, write_dump_file, write_topic_files


def rows(df, cols=None):
    return sorted(map(repr, (df.select(*(cols or df.columns))).collect()))


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)


def test_enrich_stream_equals_batch(spark, small):
    streamed = stream_runs.enrich_job(spark, small)
    assert rows(streamed) == rows(encode_key_value(spark, small))


def test_store_stream_equals_batch(spark, small):
    streamed = stream_runs.store_job(spark, small)
    batch = topic_runs.store_job_rows(spark, small)
    assert rows(streamed, batch.columns) == rows(batch)


def test_a_large_partition_is_cut_in_turns(spark, small, scratch):
    raw = stream_runs.read_topic(spark, f"{small}/raw_records.parquet", streaming=True).select("partition", "offset")
    log, ckpt = fresh(scratch, "log"), fresh(scratch, "ckpt")
    bounded = in_small_batches(raw, 25, fresh(scratch, "spool"), ("partition", "offset"), turn_records=50)
    start_batch_log(bounded, log, ckpt, trigger={"availableNow": True}).awaitTermination()
    got = spark.read.parquet(log).orderBy("batch_id").collect()
    assert sorted((r.partition, r.offset) for r in got) == sorted(map(tuple, spark.read.parquet(f"{small}/raw_records.parquet").select("partition", "offset").collect()))
    last, sizes = {}, {}
    for r in got:
        before = last.setdefault(r.partition, (r.batch_id, -1))
        assert before[0] == r.batch_id or r.offset > before[1]
        last[r.partition] = (r.batch_id, max(r.offset, before[1]))
        sizes[r.batch_id] = sizes.get(r.batch_id, 0) + 1
    assert sorted(sizes) == list(range(len(sizes))) and max(sizes.values()) <= 25


def test_restart_from_checkpoint_loses_and_repeats_nothing(spark, small, scratch):
    t = Tables(spark, small)
    raw = pq.read_table(f"{small}/raw_records.parquet")
    cut = pc.less(raw["offset"], 60)
    topic, out, ckpt = fresh(scratch, "topic"), fresh(scratch, "out"), fresh(scratch, "ckpt")
    write_topic_files(raw.filter(cut), topic, 10_000, 0)
    jobs.run_until_caught_up(jobs.start_enrich_job(spark, topic, out, ckpt, t.model()))
    first = stream_runs.read_processed_sink(spark, out).count()
    assert first == raw.filter(cut).num_rows
    write_topic_files(raw.filter(pc.invert(cut)), topic, 10_000, 1, base_time=1_800_000_000.0)
    jobs.run_until_caught_up(jobs.start_enrich_job(spark, topic, out, ckpt, t.model()))
    final = stream_runs.read_processed_sink(spark, out)
    assert final.count() == raw.num_rows
    assert final.select(*MESSAGE_ID).distinct().count() == raw.num_rows
    assert rows(final) == rows(encode_key_value(spark, small))


def test_latest_per_key_keeps_newest_update(spark):
    log = spark.createDataFrame([("a", 1, 0), ("a", 3, 2), ("b", 1, 1), (None, 5, 0), (None, 6, 1)],
                                "k string, n int, batch_id long")
    assert sorted(map(tuple, latest_per_key(log, ["k"]).collect()), key=repr) == \
        sorted([("a", 3), ("b", 1), (None, 6)], key=repr)


def test_publish_job_sends_each_line_once(spark, scratch):
    # Dump lines made up for the test, including empty and junk lines.
    dumps, topic, ckpt = fresh(scratch, "dumps"), fresh(scratch, "topic"), fresh(scratch, "ckpt")
    write_dump_file(dumps, "a/one.jsonl", ['{"text":"x"}', "", "not json", '{"text":"x"}'])
    jobs.run_until_caught_up(jobs.start_publish_job(spark, dumps, topic, ckpt, max_records_per_batch=3))
    write_dump_file(dumps, "b/two.jsonl", ['{"text":"y"}\r'])
    jobs.run_until_caught_up(jobs.start_publish_job(spark, dumps, topic, ckpt, max_records_per_batch=3))
    got = stream_runs.read_topic(spark, topic)
    assert sorted((r["key"], bytes(r["value"])) for r in got.collect()) == sorted(
        [(None, b'{"text":"x"}'), (None, b""), (None, b"not json"), (None, b'{"text":"x"}'),
         (None, b'{"text":"y"}')])
    # Each batch has its own range of offsets.
    sizes = got.groupBy(F.shiftright("offset", 33)).count().collect()
    assert len(sizes) >= 3 and max(r["count"] for r in sizes) <= 3
    assert got.select("topic", "partition", "offset", "timestamp").dropna().distinct().count() == 5


def test_dump_stream_equals_batch(spark, small, scratch):
    t = Tables(spark, small)
    lines = pq.read_table(f"{small}/tweet_lines.parquet").sort_by([("line_no", "ascending")])
    dumps, out, ckpt = fresh(scratch, "dumps"), fresh(scratch, "out"), fresh(scratch, "ckpt")
    write_dump_file(dumps, "d/dump.jsonl", lines["value"].to_pylist())
    jobs.run_until_caught_up(jobs.start_dump_enrich_job(spark, dumps, out, ckpt, t.model()))
    got = stream_runs.read_processed_sink(spark, out, ["line_no"])
    msgs = t.tweet_lines.select("line_no", F.lit(None).cast("binary").alias("key"),
                                F.regexp_replace("value", "\r\\z", "").cast("binary").alias("value"))
    want = jobs.processed_messages(msgs, t.model(), ["line_no"])
    assert rows(got, ["line_no", "key", "value"]) == rows(want)
    store = fresh(scratch, "store")
    jobs.run_until_caught_up(jobs.start_store_job(spark, out, store, fresh(scratch, "ckpt")))
    assert stream_runs.read_store(spark, store, stream_runs.STORE_ROW).count() == want.where("key = 'geo_tweets'").count() > 0


def test_windowed_counts_emit_exact_closed_windows(spark, small):
    streamed = stream_runs.windowed_hashtag_counts_stream(spark, small)
    rows_out = streamed.collect()
    keys = [(r["window_start"], r["hashtag"]) for r in rows_out]
    assert len(keys) == len(set(keys)) and rows_out
    batch = topic_runs.store_job_rows(spark, small).where("timestamp is not null").select(
        F.window("timestamp", "10 minutes").alias("w"),
        F.explode(F.array_distinct(F.filter("hashtags", lambda t: t.isNotNull()))).alias("hashtag"))
    counts = {(r["s"], r["hashtag"]): r["n"] for r in batch.groupBy(F.col("w.start").alias("s"), "hashtag")
              .agg(F.count("*").alias("n")).collect()}
    for r in rows_out:
        assert counts[(r["window_start"], r["hashtag"])] == r["n_tweets"]


def test_geo_tweet_slice_round_trip_changes_nothing(spark, small):
    from rivulet.operators.tweets import enrich_tweets, filter_geo
    from rivulet.plans.enrichment_runs import geo_tweet_slice
    t = Tables(spark, small)
    msgs = t.tweet_lines.select("path", "line_no", F.lit(None).cast("binary").alias("key"),
                                F.col("value").cast("binary").alias("value"))
    direct = filter_geo(enrich_tweets(msgs, t.model(), ["path", "line_no"]))
    got = geo_tweet_slice(spark, small)
    assert got.count() > 0
    assert rows(got) == rows(direct)


def _two_arrivals(small, scratch, table):
    data = pq.read_table(f"{small}/{table}.parquet")
    cut = pc.less(data["offset"], 40)
    topic = fresh(scratch, "topic")
    write_topic_files(data.filter(cut), topic, 10_000, 0)
    return topic, lambda: write_topic_files(data.filter(pc.invert(cut)), topic, 10_000, 1,
                                            base_time=1_800_000_000.0)


def test_store_job_restart_adds_no_duplicates(spark, small, scratch):
    topic, second = _two_arrivals(small, scratch, "processed_records")
    store, ckpt = fresh(scratch, "store"), fresh(scratch, "ckpt")
    jobs.run_until_caught_up(jobs.start_store_job(spark, topic, store, ckpt))
    second()
    jobs.run_until_caught_up(jobs.start_store_job(spark, topic, store, ckpt))
    got = stream_runs.read_store(spark, store, stream_runs.STORE_ROW)
    want = topic_runs.store_job_rows(spark, small)
    assert rows(got, want.columns) == rows(want)


def test_enrich_stream_with_join_plan_equals_batch(spark, small, scratch):
    from rivulet.operators import dictionaries as D
    from rivulet.operators.text_model import SentimentModel
    t = Tables(spark, small)
    lem, lex = D.load_lemma_dictionary(t.lemma_lines), D.load_sentiment_lexicon(t.lexicon_lines)
    joined = SentimentModel(spark, lem, lex, lookup="join")
    raw = pq.read_table(f"{small}/raw_records.parquet")
    topic, out, ckpt = fresh(scratch, "topic"), fresh(scratch, "out"), fresh(scratch, "ckpt")
    write_topic_files(raw, topic, 100)
    jobs.run_until_caught_up(jobs.start_enrich_job(spark, topic, out, ckpt, joined))
    got = stream_runs.read_processed_sink(spark, out)
    assert rows(got) == rows(encode_key_value(spark, small))
