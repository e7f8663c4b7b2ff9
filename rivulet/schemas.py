"""Fixed schemas of the tweet data model.

Schemas are applied on read and never inferred; fields a schema does not name are
dropped by decoding, so a decoded tweet carries no id and no author.
"""

from pyspark.sql import types as T

#: ``geo`` as tweets carry it: a type name and ``[latitude, longitude]``.
GEO = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("coordinates", T.ArrayType(T.DoubleType())),
    ]
)

#: Hashtag entity of a raw tweet.
HASHTAG_ENTITY = T.StructType(
    [
        T.StructField("text", T.StringType()),
        T.StructField("indices", T.ArrayType(T.IntegerType())),
    ]
)

#: Schema a raw tweet value is decoded with.
RAW_TWEET = T.StructType(
    [
        T.StructField("text", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField(
            "entities",
            T.StructType([T.StructField("hashtags", T.ArrayType(HASHTAG_ENTITY))]),
        ),
        T.StructField("geo", GEO),
    ]
)

#: Enriched tweet, as published on the processed topic and kept in the store.
PROCESSED_TWEET = T.StructType(
    [
        T.StructField("text", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("geo", GEO),
        T.StructField("hashtags", T.ArrayType(T.StringType())),
        T.StructField("sentimentScore", T.IntegerType()),
    ]
)

PROCESSED_COLUMNS = [f.name for f in PROCESSED_TWEET.fields]

#: Message envelope delivered by a topic source.
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

#: Stored tweet document: a store-assigned id and the processed tweet.
STORED_TWEET = T.StructType(
    [T.StructField("_id", T.StringType())] + list(PROCESSED_TWEET.fields)
)

#: Processed tweet keyed by the partition and offset of the message it came from.
SOURCED_TWEET = T.StructType(
    [T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType())]
    + list(PROCESSED_TWEET.fields)
)

#: Fields outside the decoding schema that identify a tweet and its author.
TWEET_IDENTITY = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("user", T.StructType([T.StructField("id", T.LongType())])),
    ]
)

#: A message's tweet id, and the id of the tweet that it asks to delete.
_ID = T.StructField("id", T.LongType())
DELETION = T.StructType(
    [_ID, T.StructField("delete", T.StructType([T.StructField("status", T.StructType([_ID]))]))]
)

#: Who wrote a tweet and whom it mentions.
_ACCOUNT = T.StructType([T.StructField("screen_name", T.StringType())])
MENTIONS = T.StructType([T.StructField("user", _ACCOUNT), T.StructField(
    "entities", T.StructType([T.StructField("user_mentions", T.ArrayType(_ACCOUNT))]))])

#: What tells a usable tweet from a notice: each field with whatever it holds.
NOTICE = T.StructType([T.StructField(name, T.VariantType()) for name in ("delete", "limit")])
CHECKED_TWEET = T.StructType([T.StructField(name, T.StringType()) for name in ("text", "created_at")] + NOTICE.fields)

#: Route keys of the processed topic.
GEO_KEY = "geo_tweets"
NON_GEO_KEY = "non_geo_tweets"

#: Topic names used by the three stages.
RAW_TOPIC = "raw-tweets-topic"
PROCESSED_TOPIC = "processed-tweets-topic"
