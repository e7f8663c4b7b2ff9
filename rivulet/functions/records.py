"""Column expressions over message envelopes and JSON payloads."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet import schemas

#: Field that marks the end of a value while it is parsed.
END = "end of value"

JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def as_text(c) -> Column:
    """Decode binary message bytes as UTF-8 text; null stays null."""
    return F.col(c).cast("string") if isinstance(c, str) else c.cast("string")


def _open(kind: T.DataType) -> T.DataType:
    """The type with every text and instant as a variant, which keeps the JSON type of what stood there."""
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, _open(f.dataType)) for f in kind])
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(_open(kind.elementType))
    return T.VariantType() if isinstance(kind, (T.StringType, T.TimestampType)) else kind


def _closed(found: Column, kind: T.DataType) -> Column:
    """What :func:`_open` read, in its own type; null where the JSON type doesn't fit.

    A number or boolean counts as a text, an array or object doesn't. An instant must be a text that begins with a date.
    """
    if _open(kind) == kind:
        return found
    if isinstance(kind, T.StructType):
        return F.when(found.isNotNull(), F.struct(*(_closed(found[f.name], f.dataType).alias(f.name) for f in kind)))
    if isinstance(kind, T.ArrayType):
        return F.transform(found, lambda element: _closed(element, kind.elementType))
    text = found.cast("string")
    if isinstance(kind, T.TimestampType):
        return F.when(text.rlike(r"^\d{4}-\d"), text.try_cast("timestamp"))
    return F.when(~text.rlike(r"^[\[{]") | ~F.schema_of_variant(found).rlike("^(ARRAY|OBJECT)<"), text)


def one_object(value: Column, schema: T.StructType) -> Column:
    """The fields of a text that is exactly one JSON object, white space around it allowed; null for any other text.

    Texts and instants are variants: null if the field is missing, not if it holds a JSON null. The parser stops at the end of
    the first value, so the text is parsed in an array, before an object that holds its hash. Text behind the object
    would end the array early, or add to it, and can't hold its own hash.
    """
    mark = F.xxhash64(value)
    marked = T.StructType([*_open(schema).fields, T.StructField(END, T.LongType())])
    whole = F.concat(F.lit("["), value, F.lit(f',{{"{END}":'), mark.cast("string"), F.lit("}]"))
    found = F.from_json(whole, T.ArrayType(marked), JSON_OPTIONS)
    # A lambda's argument is computed once, however often its body names it.
    return F.transform(F.array(found), lambda e: F.when((F.size(e) == 2) & (F.get(e, F.lit(1))[END] == mark), F.get(e, F.lit(0))))[0]


def decode(value: Column, schema: T.StructType) -> Column:
    """Parse a text that is exactly one JSON object with a fixed schema.

    Never fails: any other text gives a struct of nulls, and a field of the wrong type, at any depth,
    is null while its siblings survive. Field names match case-sensitively.
    """
    fields = F.transform(F.array(one_object(value, schema)), lambda o: F.struct(*(_closed(o[f.name], f.dataType).alias(f.name) for f in schema)))
    return F.when(value.isNotNull(), fields[0])


def decode_raw(value: Column) -> Column:
    """Parse a raw tweet value with :data:`rivulet.schemas.RAW_TWEET`."""
    return decode(value, schemas.RAW_TWEET)


def decode_processed(value: Column) -> Column:
    """Parse a processed tweet value, restoring ``timestamp`` from ISO-8601 text."""
    return decode(value, schemas.PROCESSED_TWEET)


def decode_deletion(value: Column) -> Column:
    """Parse a message's own tweet ``id``, and the id at ``delete.status.id`` of a deletion notice."""
    return decode(value, schemas.DELETION)


def text_of(field: Column) -> Column:
    """A field of :func:`one_object` as text, null if it holds an array or object."""
    return _closed(field, T.StringType())


def notice_kind(message: Column) -> Column:
    """'delete' or 'limit' for a :func:`one_object` with a ``delete`` (or else ``limit``) field."""
    return F.when(message["delete"].isNotNull(), F.lit("delete")).when(message["limit"].isNotNull(), F.lit("limit"))
