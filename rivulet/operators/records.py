"""Envelope and payload operators: cast, decode, flatten, filter by key, encode."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet import schemas
from rivulet.functions import records as R

#: Columns that identify a topic message.
MESSAGE_ID = ("partition", "offset")


def envelope_cast(envelopes: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``key`` and ``value`` as UTF-8 text; other envelope columns are dropped unless kept."""
    return envelopes.select(*keep, R.as_text("key").alias("key"), R.as_text("value").alias("value"))


def with_computed(df: DataFrame, keep: Sequence[str] | None = None, **columns) -> DataFrame:
    """Add costly derived columns (JSON parses) so that each is evaluated once per row.

    Catalyst pushes a later filter below a projection by copying the projected expressions
    into it, once per use, so a filter on a parsed field would parse the text again.
    The columns are produced by a one-row ``inline`` instead: a filter on them cannot move
    below a generator, and the parse runs once.
    """
    struct = F.struct(*[c.alias(name) for name, c in columns.items()])
    return df.select(*(keep if keep is not None else ["*"]), F.inline(F.array(struct)))


def parse_values(records: DataFrame, schema: T.StructType, keep: Sequence[str] = (),
                 out: str = "tweet") -> DataFrame:
    """Parse each text ``value`` with ``schema`` into one struct column; no row is dropped."""
    return with_computed(records, list(keep), **{out: R.decode(F.col("value"), schema)})


def struct_flatten(parsed: DataFrame, column: str = "tweet", keep: Sequence[str] = ()) -> DataFrame:
    """Promote the fields of a parsed struct to top-level columns."""
    return parsed.select(*keep, f"{column}.*")


def decode_records(envelopes: DataFrame, schema: T.StructType,
                   keep: Sequence[str] = ()) -> DataFrame:
    """Cast, parse with ``schema`` and flatten: one typed row per message, none dropped."""
    return struct_flatten(parse_values(envelope_cast(envelopes, keep), schema, keep), keep=keep)


def filter_by_key(envelopes: DataFrame, key: str = schemas.GEO_KEY) -> DataFrame:
    """Messages whose key, as text, equals ``key`` exactly; values are not read.

    On binary keys the test compares the UTF-8 bytes, which is the same test and lets the
    scan push it into the parquet reader (or skip row groups by their statistics).
    """
    if isinstance(envelopes.schema["key"].dataType, T.BinaryType):
        return envelopes.where(F.col("key") == F.lit(bytearray(key.encode("utf-8"))))
    return envelopes.where(F.col("key") == F.lit(key))


def encode_key_value(routed: DataFrame, keep: Sequence[str] = (),
                     columns: Sequence[str] = (*schemas.PROCESSED_COLUMNS, "key")) -> DataFrame:
    """Serialise each row, ``key`` included, as a JSON ``value`` beside its ``key``.

    Null fields are left out and timestamps are written in UTC as
    ``yyyy-MM-ddTHH:mm:ss.SSSZ``.
    """
    value = F.to_json(
        F.struct(*columns),
        {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'", "timeZone": "UTC",
         "ignoreNullFields": "true"},
    )
    return routed.select(*keep, F.col("key"), value.alias("value"))
