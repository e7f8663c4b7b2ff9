"""Decoding, flattening, routing and encoding of single messages."""

import datetime as dt

from pyspark.sql import functions as F

from rivulet import schemas
from rivulet.operators import records as RC
from rivulet.operators import tweets as TW

ID = ["id"]

# Tweet values made up for the test, including malformed and wrongly typed ones.
CASES = [
    (1, '{"id":1,"text":"Good help","created_at":"Thu Sep 12 18:30:05 +0000 2013","entities":{"hashtags":'
        '[{"text":"Rain","indices":[0,5]},{"text":"rain"},{"text":"Rain"}]},'
        '"geo":{"type":"Point","coordinates":[40.0,-105.25]}}', "Good help", ["Rain", "rain", "Rain"], "geo_tweets"),
    (2, '{"text":"a","entities":{"hashtags":[]},"geo":null}', "a", [], "non_geo_tweets"),
    (3, '{"text":"b"}', "b", None, "non_geo_tweets"),
    (4, '{"text":"c","geo":{}}', "c", None, "geo_tweets"),
    (5, '{"text":"d","entities":{"hashtags":[{"indices":[0,1]}]}}', "d", [None], "non_geo_tweets"),
    (6, '{"text":"e","geo":"x","created_at":"q"}', "e", None, "non_geo_tweets"),
    (7, '{"text":"f","geo":{"type":"Point","coordinates":"x"}}', "f", None, "geo_tweets"),
    (8, '{"text":42}', "42", None, "non_geo_tweets"),
    (9, "{}", None, None, "non_geo_tweets"),
    (10, '{"Text":"i"}', None, None, "non_geo_tweets"),
    (11, "", None, None, "non_geo_tweets"),
    (12, None, None, None, "non_geo_tweets"),
    (13, "not json", None, None, "non_geo_tweets"),
    (14, '{"text":"g","geo":', None, None, "non_geo_tweets"),
    (15, '[{"text":"h"}]', None, None, "non_geo_tweets"),
]


def _envelopes(spark):
    rows = [(i, None, None if v is None else v.encode("utf-8")) for i, v, *_ in CASES]
    return spark.createDataFrame(rows, "id int, key binary, value binary")


def test_decode_flatten_and_route(spark):
    tweets = TW.extract_hashtags(RC.decode_records(_envelopes(spark), schemas.RAW_TWEET, ID))
    routed = TW.route_key(tweets)
    got = {r["id"]: (r["text"], r["hashtags"], r["key"]) for r in routed.collect()}
    assert len(got) == len(CASES)
    for i, _, text, tags, key in CASES:
        assert got[i] == (text, tags, key), i


def test_geo_struct_tested_not_content(spark):
    tweets = RC.decode_records(_envelopes(spark), schemas.RAW_TWEET, ID)
    geo = {r["id"]: r["geo"] for r in tweets.collect()}
    assert geo[4] is not None and geo[4]["type"] is None
    assert geo[7] is not None and geo[7]["coordinates"] is None
    assert geo[6] is None


def test_filters_partition_rows_and_union_equals_route(spark):
    tweets = RC.decode_records(_envelopes(spark), schemas.RAW_TWEET, ID)
    geo = {r["id"] for r in TW.filter_geo(tweets).collect()}
    non_geo = {r["id"] for r in TW.filter_non_geo(tweets).collect()}
    assert geo.isdisjoint(non_geo) and geo | non_geo == {c[0] for c in CASES}
    union = sorted(tuple(r) for r in TW.union_routes(tweets).select("id", "key").collect())
    routed = sorted(tuple(r) for r in TW.route_key(tweets).select("id", "key").collect())
    assert union == routed


def test_encode_then_decode_round_trip(spark):
    rows = [
        ("t1", dt.datetime(2025, 9, 3, 14, 22, 5), {"type": "Point", "coordinates": [44.1, -97.4]}, ["A", None], 1),
        ("t2", None, {"type": None, "coordinates": None}, [], 0),
        (None, dt.datetime(2025, 9, 3, 0, 0), None, None, -1),
    ]
    df = spark.createDataFrame(rows, schemas.PROCESSED_TWEET)
    encoded = RC.encode_key_value(TW.route_key(df))
    values = [r["value"] for r in encoded.collect()]
    assert '"timestamp":"2025-09-03T14:22:05.000Z"' in values[0]
    assert '"geo":{}' in values[1] and '"hashtags":[]' in values[1]
    assert '"text"' not in values[2] and '"key":"non_geo_tweets"' in values[2]
    back = RC.decode_records(encoded.select(F.col("key").cast("binary"), F.col("value").cast("binary")),
                             schemas.PROCESSED_TWEET)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))


def test_filter_by_key_is_exact(spark):
    keys = ["geo_tweets", "GEO_TWEETS", "geo", "geo_tweets ", None, "non_geo_tweets"]
    df = spark.createDataFrame([(None if k is None else k.encode(), b"x") for k in keys], "key binary, value binary")
    kept = [r["key"] for r in RC.envelope_cast(RC.filter_by_key(df)).collect()]
    assert kept == ["geo_tweets"]


def test_only_one_whole_object_decodes(spark):
    """Made-up values that aren't exactly one JSON object."""
    from rivulet.functions.records import decode_raw

    good = ['{"text":"a"}', ' {"text":"a"}\r', '{"text":"a","x":[1]}']
    bad = ['{"text":"a"} trailing', '{"text":"a"}{"text":"b"}', '{"text":"a"},{"text":"b"}', "{'text':'a'}", "", "not json", None,
           '{"text":"a"}] junk', '{"text":"a"}]} junk', '{"text":"a"},0] junk', '{"text":"a"},{"end of value":1}] junk', "null", "42", '"text"', '[{"text":"a"}]',
           '[]', '{"text":"a"},']
    df = spark.createDataFrame([(i, v) for i, v in enumerate(good + bad)], "i int, v string")
    got = [r["t"] for r in df.select("i", decode_raw(F.col("v")).getField("text").alias("t")).orderBy("i").collect()]
    assert got == ["a"] * len(good) + [None] * len(bad)


def test_fields_of_the_wrong_type_are_null(spark):
    """Made-up values with one field of another JSON type than the schema's."""
    from rivulet.functions.records import decode_processed, decode_raw

    texts = {'["a"]': None, '{"a":1}': None, "[]": None, "{}": None, '"[a]"': "[a]", '"{}"': "{}", "42": "42", "true": "true", "null": None}
    df = spark.createDataFrame([(i, '{"text":%s,"created_at":"c"}' % v) for i, v in enumerate(texts)], "i int, v string")
    got = df.select("i", decode_raw(F.col("v")).alias("t")).orderBy("i").collect()
    assert [r["t"]["text"] for r in got] == list(texts.values()) and {r["t"]["created_at"] for r in got} == {"c"}

    instant = dt.datetime(2025, 9, 3, 14, 22, 5)
    stamps = {'"2025-09-03T14:22:05.000Z"': instant, '"2025-09-03T16:22:05+02:00"': instant, "1378": None, "1.5e9": None,
              '"soon"': None, '"2025-13-01T00:00:00Z"': None, '["2025-09-03"]': None}
    df = spark.createDataFrame([(i, '{"timestamp":%s,"sentimentScore":1}' % v) for i, v in enumerate(stamps)], "i int, v string")
    got = df.select("i", decode_processed(F.col("v")).alias("t")).orderBy("i").collect()
    assert [r["t"]["timestamp"] for r in got] == list(stamps.values()) and {r["t"]["sentimentScore"] for r in got} == {1}

    points = ['{"geo":{"type":"Point","coordinates":["NaN",1.0]}}', '{"geo":{"type":"Point","coordinates":["Infinity",1.0]}}']
    df = spark.createDataFrame([(v,) for v in points], "v string")
    for row in df.select(decode_raw(F.col("v")).alias("t")).collect():
        assert row["t"]["geo"]["type"] == "Point" and not row["t"]["geo"]["coordinates"]


def test_nested_fields_of_the_wrong_type_are_null(spark):
    """Made-up values with arrays and objects where a nested text belongs."""
    from rivulet.functions.records import decode_processed, decode_raw

    raw = '{"text":"a","entities":{"hashtags":[{"text":["x"]},{"text":{"y":1}},{"text":"[z]"},{"text":7},"no",null]},"geo":{"type":{"b":1},"coordinates":[1.5,2]}}'
    processed = '{"text":"a","hashtags":["x",{"y":1},["z"],null,"{}"],"geo":{"type":["Point"]}}'
    df = spark.createDataFrame([(raw, processed)], "raw string, processed string")
    row = df.select(decode_raw(F.col("raw")).alias("r"), decode_processed(F.col("processed")).alias("p")).first()
    assert row.r.text == row.p.text == "a"
    assert row.r.geo.asDict() == {"type": None, "coordinates": [1.5, 2.0]} and row.p.geo.asDict() == {"type": None, "coordinates": None}
    assert row.p.hashtags == ["x", None, None, None, "{}"]
    tags = row.r.entities.hashtags
    assert tags is None or [t and t.text for t in tags][:4] == [None, None, "[z]", "7"]


def test_quarantine_and_notices_judge_whole_values(spark):
    """Made-up messages; each is one JSON object or isn't, whatever it begins with."""
    from rivulet.operators.quality import notice_counts, with_quarantine_reason

    good = "Wed Sep 03 14:22:05 +0000 2025"
    cases = {'{"text":"a"} trailing': "malformed", '{"delete":{}} junk': "malformed", '{"text":"a"}] junk': "malformed", "[]": "malformed",
             '{"delete":{}}': "notice", ' {"limit":null} ': "notice", '{"delete":{},"text":null}': "no_text", '{"text":["a"]}': "no_text", "{}": "no_text",
             '{"text":"a"}': "bad_created_at", '{"text":"a","created_at":"%s"}' % good: None, '{"text":"a","created_at":"%s","limit":1}' % good: None}
    when = dt.datetime(2025, 9, 3)
    raw = spark.createDataFrame([(None, v.encode(), "raw", 0, i, when, 0) for i, v in enumerate(cases)], schemas.ENVELOPE)
    got = with_quarantine_reason(raw).orderBy("offset").collect()
    assert [r.reason for r in got] == list(cases.values())
    assert {(r.kind, r.n_messages) for r in notice_counts(raw).collect()} == {("delete", 2), ("limit", 2)}
