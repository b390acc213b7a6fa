"""Strict JSON parsing on top of Spark's lenient JSON functions.

By default, ``from_json`` accepts single quotes and ``NaN``, ignores trailing content after the
first value, and reformats numbers. None of that is acceptable for raw ingestion.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendlake.functions.binding import bind_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_STRING = f'"{_STRING_BODY}"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
# Matches a number that the parser would reformat. Most messages have none.
_REFORMATTED_NUMBER = r"[:,\[]\s*+(?:-0|-?\d++[.eE])[\d.eE+-]*+\s*+[,}\]]"
# Captures everything before the next numeric value (skipping over strings), then the number.
_NEXT_NUMBER = rf'\G((?:[^"\d-]++|{_STRING})*+)({_NUMBER})(?=\s*+[,}}\]])'


def _parse_with_sentinels(text: Column, field_names: Sequence[str] = ()) -> Column:
    """Parse a single JSON value into ``[sentinel, value, sentinel]``, or null if it is invalid.

    The text is wrapped in an array between two sentinels containing its hash. Trailing content
    then causes a syntax error, and input that closes the array early cannot forge the sentinels.
    With ``field_names``, the value must be an object and becomes a struct; otherwise it stays a
    string.
    """
    fields = ", ".join(f"`{name}`: string" for name in field_names)
    item_type = f"struct<{fields}>" if field_names else "string"
    schema = f"items array<{item_type}>, corrupt string"
    sentinel_field = field_names[0] if field_names else "seal"

    def parse(body: Column) -> Column:
        digest = F.xxhash64(body).cast("string")
        sentinel = F.concat(F.lit(f'{{"{sentinel_field}":'), digest, F.lit("}"))
        document = F.concat(
            F.lit('{"items":['), F.concat_ws(",", sentinel, body, sentinel), F.lit("]}")
        )

        def is_sentinel(item: Column) -> Column:
            return (item[sentinel_field] if field_names else item).contains(digest)

        def get_items_if_valid(parsed: Column) -> Column:
            items = parsed["items"]
            has_sentinels = is_sentinel(F.get(items, 0)) & is_sentinel(F.get(items, 2))
            return F.when(parsed["corrupt"].isNull() & has_sentinels, items)

        return bind_once(
            F.from_json(document, schema, _STRICT_JSON_OPTIONS), get_items_if_valid
        )

    return bind_once(text, parse)


def is_json(text: Column) -> Column:
    """Check that the text is exactly one standard JSON value, ignoring surrounding whitespace."""
    return _parse_with_sentinels(text).isNotNull()


def decode_object(text: Column, field_names: Sequence[str]) -> Column:
    """Parse the given fields of a JSON object into a struct of strings; null for other input.

    Field names must match exactly, and duplicate keys resolve to the last value. Non-string
    values are returned as JSON text, with number formatting preserved at any nesting depth.
    """
    with_exact_numbers = bind_once(
        F.md5(text),
        lambda marker: _decode_preserving_numbers(text, field_names, marker),
    )
    return F.when(text.rlike(_REFORMATTED_NUMBER), with_exact_numbers).otherwise(
        _parse_with_sentinels(text, field_names)[1]
    )


def _decode_preserving_numbers(
    text: Column, field_names: Sequence[str], marker: Column
) -> Column:
    """Parse with numbers temporarily quoted and wrapped in markers the input cannot contain."""
    replacement = F.concat(F.lit('$1"<'), marker, F.lit("$2>"), marker, F.lit('"'))
    marker_pattern = F.concat(F.lit('"?<'), marker, F.lit("|>"), marker, F.lit('"?'))

    def strip_markers(record: Column) -> Column:
        fields = (
            F.regexp_replace(record[name], marker_pattern, "").alias(name)
            for name in field_names
        )
        return F.when(record.isNotNull(), F.struct(*fields))

    marked_text = F.regexp_replace(text, F.lit(_NEXT_NUMBER), replacement)
    return bind_once(_parse_with_sentinels(marked_text, field_names)[1], strip_markers)


def encode_object(fields: Column | str) -> Column:
    """Serialize a struct or map to a JSON object string, keeping null fields."""
    return F.to_json(fields, {"ignoreNullFields": "false"})


def member_types(valid_object: Column) -> Column:
    """Return ``(field_name, json_type)`` per JSON object member, in order, including duplicates."""
    # Prefix every string with "s" so that a value's first character identifies its type.
    tagged_json = F.regexp_replace(valid_object, f'"({_STRING_BODY})"', '"s$1"')

    def describe_member(member: Column) -> Column:
        first_char = F.substring(member["value"], 1, 1)
        json_type = (
            F.when(first_char == "s", "string")
            .when(first_char.isNull(), "null")
            .when(first_char.isin("t", "f"), "boolean")
            .when(first_char == "{", "object")
            .when(first_char == "[", "array")
            .otherwise("number")
        )
        name = F.substr(member["key"], F.lit(2))
        return F.struct(name.alias("field_name"), json_type.alias("json_type"))

    return F.transform(
        F.map_entries(F.from_json(tagged_json, "map<string,string>")), describe_member
    )
