"""Strict JSON parsing on top of ``from_json``.

``from_json`` is permissive: it stops after the first value and returns partial results for
malformed input. To reject truncated messages and files, the text is parsed inside an envelope,
followed by a random sentinel that the input cannot predict. The text is exactly one well-formed
value if the parser reports no error and finds the sentinel immediately after that value.

The public functions take column names so that these large expressions can be built once and cached.
"""

import uuid
from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_position,
    btrim,
    col,
    concat,
    decode,
    exists,
    from_json,
    get,
    isnull,
    lit,
    ltrim,
    map_keys,
    map_values,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    size,
    struct,
    substr,
    substring,
    transform,
    try_validate_utf8,
    unhex,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from stockpot.functions.columns import let

_SENTINEL_KEY = f"seal_{uuid.uuid4().hex}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_STRING_LITERAL = f'"({_STRING_BODY})"'
_NUMBER = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+(?!\s*+:)"
_STRING_TAG = "'"
# Matches a key whose value is a number, an array or an object.
_NON_STRING_VALUE = r'"\s*+:\s*+[-\d\[{]'
# Matches an escaped non-ASCII character: a surrogate pair or a single non-surrogate code unit.
_NON_ASCII_ESCAPE = r"(?i:\\ud[89ab]..\\ud[c-f]..|\\u(?!00[0-7]|d[89a-f])....)"


def _parse_array(
    array_text: Column, item_type: DataType, sentinel_field: str
) -> Column:
    """Parse exactly one JSON array of objects, else null. Items must expose ``sentinel_field``."""
    schema = (
        StructType()
        .add(_SENTINEL_KEY, ArrayType(ArrayType(item_type)))
        .add("damage", StringType())
    )
    envelope = concat(
        lit(f'{{"{_SENTINEL_KEY}":['),
        array_text,
        lit(f',[{{"{sentinel_field}":"{_SENTINEL_KEY}"}}]]}}'),
    )

    def unwrap_envelope(parsed: Column) -> Column:
        items = get(parsed[_SENTINEL_KEY], 0)
        sentinel = get(get(parsed[_SENTINEL_KEY], 1), 0)
        is_valid = parsed["damage"].isNull() & (
            sentinel[sentinel_field].cast("string") == _SENTINEL_KEY
        )
        return when(is_valid & ~exists(items, isnull), items)

    return let(from_json(envelope, schema, _STRICT_JSON_OPTIONS), unwrap_envelope)


def _parse_keys(array_text: Column, keys: Sequence[str]) -> Column:
    """Parse an array of objects into structs with one string field for each of ``keys``.

    Spark reformats numbers and escapes emoji when it converts a value to a string. To prevent this,
    if the text has non-string values, every literal is first encoded as a tagged string: ``"x"``
    becomes ``"':x"`` and ``1.50`` becomes ``"'1.50:"``. The extracted values are then decoded.
    """

    def parse(text: Column, prefix: str) -> Column:
        item_type = StructType(
            [StructField(prefix + key, StringType()) for key in keys]
        )
        return _parse_array(text, item_type, prefix + keys[0])

    def decode_value(value: Column) -> Column:
        literal_pattern = f'(")\':({_STRING_BODY}")|"\'([^:]++):"'
        return (
            when(value.startswith("':"), substr(value, lit(3)))
            .when(value.startswith("'"), btrim(value, lit("':")))
            .otherwise(
                _unescape_unicode(regexp_replace(value, literal_pattern, "$1$2$3"))
            )
        )

    def decode_item(item: Column) -> Column:
        values = transform(array(*[item[f"':{key}"] for key in keys]), decode_value)
        return let(
            values, lambda arr: struct(*[arr[i].alias(k) for i, k in enumerate(keys)])
        )

    def parse_preserving_literals(text: Column) -> Column:
        tagged = regexp_replace(
            text, rf"(?<!\\)(?:{_STRING_LITERAL}|({_NUMBER}))", '"\'$2:$1"'
        )
        decoded = transform(parse(tagged, "':"), decode_item)
        return when(text.rlike(_NON_STRING_VALUE), decoded).otherwise(parse(text, ""))

    return let(try_validate_utf8(array_text), parse_preserving_literals)


def _wrap_in_brackets(text: Column) -> Column:
    return concat(lit("["), text, lit("]"))


def _starts_with_bracket(text: Column) -> Column:
    return ltrim(text, lit(" \t\r\n")).startswith("[")


def _as_array(text: Column) -> Column:
    return when(_starts_with_bracket(text), text).otherwise(_wrap_in_brackets(text))


@cache
def parse_object(column: str, keys: tuple[str, ...]) -> Column:
    """Parse exactly one JSON object into a struct of the given keys. Other input returns null.

    Strings are unescaped, missing keys and JSON nulls become null, and other values are returned as
    compact JSON with their original number formatting and key order. Keys are matched exactly, and
    the last occurrence of a duplicate key is used.
    """
    items = _parse_keys(_wrap_in_brackets(col(column)), keys)
    return let(items, lambda parsed: when(size(parsed) == 1, get(parsed, 0)))


@cache
def parse_objects(column: str, keys: tuple[str, ...]) -> Column:
    """Parse a JSON object or array of objects into an array of structs. See ``parse_object``."""
    text = col(column)
    items = _parse_keys(_as_array(text), keys)
    return let(
        items,
        lambda parsed: when((size(parsed) == 1) | _starts_with_bracket(text), parsed),
    )


@cache
def describe_objects(column: str) -> Column:
    """List each object's distinct keys as ``(field, kind)``: 'string', 'null' or 'other'.

    Accepts the same input as ``parse_objects``. ``7`` and ``"7"`` are indistinguishable when parsed
    as strings, so every string literal, including keys, is tagged before parsing.
    """
    text = col(column)
    tagged = regexp_replace(
        try_validate_utf8(_as_array(text)), _STRING_LITERAL, f'"{_STRING_TAG}$1"'
    )

    def describe_item(item: Column) -> Column:
        keys = reverse(map_keys(item))
        values = reverse(map_values(item))

        def describe_field(key: Column) -> Column:
            tag = substring(
                get(values, array_position(keys, key).cast("int") - 1), 1, 1
            )
            kind = when(tag == _STRING_TAG, "string").when(tag.isNull(), "null")
            return struct(
                substr(key, lit(2)).alias("field"),
                kind.otherwise("other").alias("kind"),
            )

        return transform(array_distinct(map_keys(item)), describe_field)

    return let(
        _parse_array(tagged, MapType(StringType(), StringType()), _SENTINEL_KEY),
        lambda parsed: when(
            (size(parsed) == 1) | _starts_with_bracket(text),
            transform(parsed, describe_item),
        ),
    )


@cache
def unescape_non_ascii(column: str) -> Column:
    """Decode non-ASCII Unicode escapes in JSON text, leaving everything else unchanged."""
    return _unescape_unicode(col(column).cast("string"))


def _unescape_unicode(text: Column) -> Column:
    def decode_chunk(chunk: Column) -> Column:
        code_units = unhex(replace(chunk, lit("\\u")))
        return when(
            chunk.rlike(f"^{_NON_ASCII_ESCAPE}"), decode(code_units, "UTF-16BE")
        ).otherwise(chunk)

    pattern = rf"{_NON_ASCII_ESCAPE}|(?:[^\\]++|(?!{_NON_ASCII_ESCAPE})\\.)++"
    chunks = transform(regexp_extract_all(text, lit(pattern), 0), decode_chunk)
    return when(text.contains("\\u"), array_join(chunks, "")).otherwise(text)
