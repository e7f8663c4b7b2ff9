"""The tweet store: sink round trip, backfill, merges, upserts, compaction and pruning."""

import datetime as dt
import os
import re

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from rivulet import schemas, start
from rivulet.plans import jobs
from rivulet.plans import store_runs, stream_runs, topic_runs
from rivulet.plans.tables import Tables
from rivulet.operators import lookups as L
from rivulet.operators.geo_reports import incidents
from rivulet.sinks.store import batch_appender, read_store, write_store
from tests.helpers import fresh, write_topic_files

ROW = schemas.SOURCED_TWEET


def rows(df, cols=None):
    return sorted(map(repr, df.select(*(cols or df.columns)).collect()))


def files_under(path):
    return [os.path.join(d, f) for d, _, fs in os.walk(path) for f in fs if f.endswith(".parquet")]


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)


def test_document_sink_round_trip(spark, small):
    docs = Tables(spark, small).stored_tweets
    got = stream_runs.document_sink(spark, small)
    assert rows(got, docs.columns) == rows(docs)
    dates = got.select("timestamp", "event_date").collect()
    for r in dates:
        assert (r["event_date"] is None) == (r["timestamp"] is None)
        if r["timestamp"] is not None:
            assert r["event_date"] == r["timestamp"].date()


def test_backfill_is_idempotent(spark, small, scratch):
    store = fresh(scratch, "store")
    location = Tables(spark, small).path("processed_records")
    jobs.backfill_store(spark, location, store)
    once = rows(read_store(spark, store, ROW))
    jobs.backfill_store(spark, location, store)
    assert rows(read_store(spark, store, ROW)) == once
    assert once == rows(topic_runs.store_job_rows(spark, small))


def write_in_parts(docs, store, n=4):
    for part in docs.randomSplit([1.0] * n, seed=1):
        write_store(part, store)


def files_per_date(store):
    """Number of files per date folder."""
    return {d: len(files_under(f"{store}/{d}")) for d in os.listdir(store) if d.startswith("event_date=")}


def test_time_lookup_prunes_date_partitions(spark, small, scratch):
    store = fresh(scratch, "store")
    write_store(Tables(spark, small).stored_tweets, store)
    docs = read_store(spark, store, schemas.STORED_TWEET)
    found = L.time_range(docs, store_runs.BUSY_DAY_START, store_runs.BUSY_DAY_END)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan
    direct = store_runs.lookup_time_range(spark, small)
    assert rows(found.drop("event_date")) == rows(direct)


def test_place_lookups_skip_files(spark, small, scratch):
    store = fresh(scratch, "store")
    docs = Tables(spark, small).stored_tweets
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 2)
    try:
        write_store(docs, store)
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    stored = read_store(spark, store, schemas.STORED_TWEET, with_place=True)
    town, box = store_runs.TOWN_POINT, store_runs.TOWN_BOX
    for found, want in ((L.exact_geo(stored, "Point", town), L.exact_geo(docs, "Point", town)), (L.geo_box(stored, *box), L.geo_box(docs, *box))):
        assert rows(found, want.columns) == rows(want) != []
        spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)
        plan = found.select("*")._jdf.queryExecution().executedPlan().toString()
        spark.conf.unset("spark.sql.maxMetadataStringLength")
        low, high = (int(re.search(rf"{way}\(place,(\d+)\)", plan)[1]) for way in ("GreaterThanOrEqual", "LessThanOrEqual"))
        groups = [pq.ParquetFile(f).metadata.row_group(0) for f in files_under(store)]
        columns = [[g.column(i) for i in range(g.num_columns)] for g in groups]
        spans = [next(c.statistics for c in cs if c.path_in_schema == "place") for cs in columns]
        read = [s for s in spans if s.has_min_max and s.min <= high and s.max >= low]
        assert 0 < len(read) < len(spans) / 2


def sourced(spark, *tweets):
    """Stored rows made up for the test: ``(partition, offset, text, day of September or None)``."""
    return spark.createDataFrame(
        [(p, o, text, day and dt.datetime(2025, 9, day, 12), None, None, 0) for p, o, text, day in tweets], ROW)


def texts(spark, store):
    return {(r["partition"], r["offset"]): (r["text"], r["event_date"] and r["event_date"].day)
            for r in read_store(spark, store, ROW).collect()}


def test_a_batch_repeated_after_a_restart_adds_only_what_is_missing(spark, scratch):
    store, keys = fresh(scratch, "store"), ["partition", "offset"]
    first, second = sourced(spark, (0, 1, "a", 3), (0, 2, "b", None), (1, 1, "c", 4)), sourced(spark, (0, 3, "d", 3))
    append = batch_appender(store, keys)
    append(first, 0)
    append(second, 1)
    write_store(sourced(spark, (0, 4, "e", 5)), store)  # part of a batch whose run was ended while it wrote
    batch_appender(store, keys)(sourced(spark, (0, 4, "e", 5), (0, 5, "f", 5), (0, 6, "g", None)), 2)
    batch_appender(store, keys)(first, 0)
    assert read_store(spark, store, ROW).count() == 7
    assert texts(spark, store) == {(0, 1): ("a", 3), (0, 2): ("b", None), (1, 1): ("c", 4), (0, 3): ("d", 3), (0, 4): ("e", 5),
                                   (0, 5): ("f", 5), (0, 6): ("g", None)}


def test_backfill_leaves_dates_that_the_topic_lacks(spark, small, scratch):
    store = fresh(scratch, "store")
    old = spark.createDataFrame([(9, 9, "an old tweet", dt.datetime(2001, 1, 1), None, None, 0)], ROW)
    write_store(old, store)
    jobs.backfill_store(spark, Tables(spark, small).path("processed_records"), store)
    kept = read_store(spark, store, ROW)
    assert rows(kept.where("event_date = date'2001-01-01'"), ROW.fieldNames()) == rows(old)
    assert kept.count() == topic_runs.store_job_rows(spark, small).count() + 1


def test_a_sent_again_message_is_stored_once_also_after_a_restart(spark, small, scratch):
    data = pq.read_table(f"{small}/processed_records.parquet").slice(0, 60)
    topic, store, ckpt = (fresh(scratch, name) for name in ("topic", "store", "ckpt"))
    write_topic_files(data, topic, 100)

    def stored():
        jobs.run_until_caught_up(jobs.start_store_job(spark, topic, store, ckpt, resent_within="30 days", trigger=None))
        return rows(read_store(spark, store, ROW))

    once = stored()
    assert len(once) == len({(r["key"], r["value"] or r["offset"]) for r in data.to_pylist() if r["key"] == b"geo_tweets"})
    again = data.set_column(data.schema.get_field_index("offset"), "offset", pc.add(data["offset"], 10_000))
    write_topic_files(again, topic, 100, 1, base_time=1_800_000_000.0)
    held = len([r for r in again.to_pylist() if r["key"] == b"geo_tweets" and r["value"] is None])
    assert len(stored()) == len(once) + held


def test_store_stage_writes_tweets_only_to_another_sink(spark, small, scratch):
    out, ckpt = fresh(scratch, "documents"), fresh(scratch, "ckpt")
    start.main(["store", "--source", Tables(spark, small).path("processed_records"), "--target", "unused", "--checkpoint", ckpt,
                "--store-format", "parquet", "--store-option", f"path={out}", "--once"])
    got = spark.read.parquet(out)
    assert got.columns == schemas.PROCESSED_COLUMNS
    assert rows(got) == rows(topic_runs.store_job_rows(spark, small).select(*schemas.PROCESSED_COLUMNS))


def test_deleted_tweets_leave_the_store(spark, small, scratch):
    # Messages made up for the test: a tweet sent twice, its deletion, and others that stay.
    geo = '"geo":{"type":"Point","coordinates":[1.5,2.5]}'
    values = ['{"id":9007199254740993,"text":"gone",%s}' % geo, '{"delete":{"status":{"id":9007199254740993}}}',
              '{"id":9007199254740993,"text":"gone",%s}' % geo, '{"id":9007199254740992,"text":"stays",%s}' % geo,
              '{"text":"no id",%s}' % geo, None, "junk"]
    raw = spark.createDataFrame([(None, v and v.encode(), "raw", 0, i, None, 0) for i, v in enumerate(values)],
                                schemas.ENVELOPE)
    store = fresh(scratch, "store")
    write_store(sourced(spark, (7, 7, "gone", 3)), store)
    jobs.store_without_deleted(spark, raw, store, Tables(spark, small).model())
    assert texts(spark, store) == {(0, 3): ("stays", None), (0, 4): ("no id", None)}
    held = [pq.ParquetFile(f).read(["text"])["text"].to_pylist() for f in files_under(store)]
    assert "gone" not in sum(held, [])


def test_incidents_join_neighbouring_cells_and_hours(spark):
    # Places and times made up for the test: (hour, latitude, longitude, tweets, score).
    spots = [(1, 10.005, 20.005, 3, 1), (2, 10.015, 20.015, 4, -1), (3, 10.025, 20.005, 3, None),
             (5, 10.025, 20.005, 3, 0), (1, 10.035, 20.005, 2, 1), (1, -5.005, 20.005, 5, None)]
    docs = spark.createDataFrame(
        [(f"{i}-{k}", "", dt.datetime(2025, 9, 3, hour, 30), ("Point", [lat, lon]), None, score)
         for i, (hour, lat, lon, n, score) in enumerate(spots) for k in range(n)], schemas.STORED_TWEET)
    got = {(r["start_hour"].hour, r["cell_lat"], r["cell_lon"]):
           (r["end_hour"].hour, r["n_cells"], r["n_tweets"], r["mean_sentiment"]) for r in incidents(docs).collect()}
    assert got == {(1, 1000, 2000): (3, 3, 10, -1 / 7), (5, 1002, 2000): (5, 1, 3, 0.0),
                   (1, -501, 2000): (1, 1, 5, None)}
