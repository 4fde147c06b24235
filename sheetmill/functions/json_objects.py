"""Strict parsing and editing of JSON objects with Spark's built-in parser.

``from_json`` alone is too lenient for raw feeds: it ignores anything after the first value, and it
does not distinguish the string "26" from the number 26. Each line is therefore wrapped in an
envelope that detects trailing content, and each string is prefixed with a marker before parsing.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from sheetmill.functions.columns import ColumnOrName, as_column, switch

JSON_VALUE_TYPES = (
    "null",
    "integer",
    "fraction",
    "string",
    "boolean",
    "array",
    "object",
)

_STRING_TAIL_PATTERN = r'(?:[^"\\]++|\\.)*+"'
_TOKEN_PATTERN = rf'"{_STRING_TAIL_PATTERN}|[\[\]{{}},]|[^"\[\]{{}},]++'
_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_KEY_MARKER = "$"
# Safe as a delimiter: valid JSON contains no raw control characters other than whitespace.
_SPLIT_DELIMITER = "\x01"

_ENVELOPE_SCHEMA = "objects array<map<string, string>>, damage string"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def parse_object_members(json_text: ColumnOrName) -> Column:
    """Parse a JSON object's members in reverse order; null unless the text is one valid object.

    Use the other functions in this module to read the result.
    """
    marked_json = F.regexp_replace(
        json_text, f'"({_STRING_TAIL_PATTERN})', rf'"\{_KEY_MARKER}$1'
    )
    sentinel = F.xxhash64(json_text).cast("string")
    envelope = F.concat(
        F.lit('{"objects":['), marked_json, F.lit(',{"seal":'), sentinel, F.lit("}]}")
    )

    def extract_members(parsed: Column) -> Column:
        objects = parsed["objects"]
        has_sentinel = F.try_element_at(F.get(objects, 1), F.lit("seal")) == sentinel
        entries = F.reverse(F.map_entries(F.get(objects, 0)))
        return F.when(parsed["damage"].isNull() & has_sentinel, entries)

    return F.transform(
        F.array(F.from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)),
        extract_members,
    )[0]


def _lookup_value(members: Column, marked_key: Column) -> Column:
    position = F.call_function("array_position", members["key"], marked_key)
    return F.get(members, position.cast("int") - 1)["value"]


def member_value(members: ColumnOrName, key: str) -> Column:
    """Return the value for a key, using the last occurrence if the key is duplicated."""
    return _lookup_value(as_column(members), F.lit(_KEY_MARKER + key))


def member_types(members: ColumnOrName) -> Column:
    """Return an array of each distinct key (``json_key``) and its value's JSON type (``kind``)."""
    members = as_column(members)
    return F.transform(
        F.array_distinct(members["key"]),
        lambda key: F.struct(
            as_string(key).alias("json_key"),
            _infer_json_type(_lookup_value(members, key)).alias("kind"),
        ),
    )


def _infer_json_type(value: Column) -> Column:
    type_by_prefix = {
        _KEY_MARKER: "string",
        "t": "boolean",
        "f": "boolean",
        "[": "array",
        "{": "object",
    }
    fallback_type = F.when(value.isNull(), "null").when(
        value.rlike(_INTEGER_PATTERN), "integer"
    )
    return F.coalesce(
        switch(F.left(value, F.lit(1)), type_by_prefix),
        fallback_type,
        F.lit("fraction"),
    )


def as_string(value: Column) -> Column:
    """Return the value if it is a JSON string, else null."""
    return F.when(value.startswith(_KEY_MARKER), F.substr(value, F.lit(2)))


def as_number(value: Column) -> Column:
    """Return the value as a double if it is a JSON number, else null."""
    # The parser quotes numbers that overflow a double.
    return F.replace(value, F.lit('"')).try_cast("double")


def as_integer(value: Column) -> Column:
    """Parse a JSON number or string as a 32-bit integer; null if it is not one."""
    text = F.coalesce(as_string(value), value)
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def as_date(value: Column) -> Column:
    """Parse a JSON string as a yyyy-mm-dd date; null if it is not a valid date in that format."""
    text = as_string(value)
    return F.when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def _split_members(body: Column) -> Column:
    """Split the text between an object's braces on top-level commas."""

    def append_token(acc: Column, token: Column) -> Column:
        depth_delta = (
            F.when(token.isin("{", "["), 1).when(token.isin("}", "]"), -1).otherwise(0)
        )
        fragment = F.when(
            (token == ",") & (acc["depth"] == 0), _SPLIT_DELIMITER
        ).otherwise(token)
        text = F.concat(acc["text"], fragment)
        return F.struct((acc["depth"] + depth_delta).alias("depth"), text.alias("text"))

    tokens = F.regexp_extract_all(body, F.lit(_TOKEN_PATTERN), 0)
    initial_state = F.struct(F.lit(0).alias("depth"), F.lit("").alias("text"))
    return F.split(
        F.aggregate(tokens, initial_state, append_token)["text"], _SPLIT_DELIMITER
    )


def set_members(
    json_text: ColumnOrName, members: ColumnOrName, updates: Mapping[str, Column]
) -> Column:
    """Upsert keys into a JSON object and return it as one line, keeping other members verbatim."""
    keys = as_column(members)["key"]
    updated_keys = [_KEY_MARKER + key for key in updates]
    body = F.translate(F.regexp_extract(json_text, r"(?s)\{(.*)\}", 1), "\r\n", "  ")
    other_members = F.zip_with(
        F.reverse(keys),
        _split_members(body),
        lambda key, member: F.when(~key.isin(*updated_keys), member),
    )
    retained_members = F.when(
        F.arrays_overlap(keys, F.lit(updated_keys)), other_members
    ).when(F.size(keys) > 0, F.array(body))
    new_members = F.struct(*[value.alias(key) for key, value in updates.items()])
    json_suffix = F.substr(
        F.to_json(new_members, {"ignoreNullFields": "false"}), F.lit(2)
    )
    return F.concat(F.lit("{"), F.concat_ws(",", retained_members, json_suffix))
