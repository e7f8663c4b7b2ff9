"""Which fields a collection of JSON lines holds, with the types and frequency of each."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

JSON_TYPES = {dict: "object", list: "array", str: "string", float: "number", bool: "boolean", type(None): "null"}
KEPT = 100_000


def _refuse(constant: str) -> None:
    raise ValueError(constant)


def fields_of(line: str) -> set[tuple[str, str]]:
    """``(path, type)`` of everything in a line that is exactly one JSON object; nothing for any other line."""
    try:
        # Numbers may be longer than Python reads; only their type matters.
        found = json.loads(line, parse_int=lambda s: 0.0, parse_float=lambda s: 0.0, parse_constant=_refuse)
    except (ValueError, RecursionError):
        return set()
    if not isinstance(found, dict):
        return set()
    fields, inner = set(), [("", found)]
    while inner:
        path, value = inner.pop()
        parts = ((f"{path}.{name}" if path else name, v) for name, v in value.items()) if isinstance(value, dict) else (
            (f"{path}[]", v) for v in value)
        for name, part in parts:
            fields.add((name, JSON_TYPES[type(part)]))
            if isinstance(part, (dict, list)):
                inner.append((name, part))
    return fields


def schema_paths(schema: T.DataType, path: str = "") -> list[str]:
    """The paths that a schema reads, written as in :func:`fields_of`."""
    if isinstance(schema, T.ArrayType):
        return [f"{path}[]", *schema_paths(schema.elementType, f"{path}[]")]
    if not isinstance(schema, T.StructType):
        return []
    names = [(f"{path}.{f.name}" if path else f.name, f.dataType) for f in schema]
    return [p for name, kind in names for p in (name, *schema_paths(kind, name))]


def field_profile(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """``path, type, n_lines, in_schema`` of every field and type in the text column ``value``, each line counted once.

    Array elements have ``[]`` in their path. Tasks count their own lines first, so few rows are shuffled. Null lines and
    lines that aren't exactly one JSON object have no fields.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[tuple[str, str]] = Counter()

        def counted() -> pa.RecordBatch:
            paths = [path.encode("utf-8", "replace").decode() for path, _ in counts]
            return pa.record_batch([pa.array(paths, pa.string()), pa.array([kind for _, kind in counts], pa.string()),
                                    pa.array(counts.values(), pa.int64())], ["path", "type", "n_lines"])

        for batch in batches:
            for line in batch[0]:
                counts.update(fields_of(line.as_py() or ""))
                if len(counts) > KEPT:
                    yield counted()
                    counts.clear()
        yield counted()

    found = lines.select("value").mapInArrow(count, "path string, type string, n_lines long")
    return found.groupBy("path", "type").agg(F.sum("n_lines").alias("n_lines")).select(
        "path", "type", "n_lines", F.col("path").isin(schema_paths(schema)).alias("in_schema"))
