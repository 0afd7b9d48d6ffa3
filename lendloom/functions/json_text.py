"""SQL expression builders for parsing JSON objects with mixed-type values.

Parsing into a map of strings makes ``5`` and ``"5"`` indistinguishable. Every JSON string, including
keys, is therefore prefixed with a marker first, so a value's first character identifies its type.
"""

from __future__ import annotations

from lendloom.functions import sql

_STRING_MARKER = "~"
_STRING_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def parse_document(text: str) -> str:
    """Parse a JSON document into an intermediate column to pass to ``top_level_members``.

    Spark's parser ignores anything after the first complete value. To detect trailing content, the
    text is wrapped in an array and followed by a hash-based sentinel that the input cannot spoof.
    """
    marked = f"""regexp_replace({text}, r'{_STRING_PATTERN}', '"{_STRING_MARKER}$1')"""
    wrapped = f"""concat('[', {marked}, ',{{"end":"', xxhash64({text}), '"}}]')"""
    return f"from_json({wrapped}, 'array<map<string, string>>', {_STRICT_JSON_OPTIONS})"


def top_level_members(parsed: str, text: str) -> str:
    """Return the marker-prefixed members if the document is exactly one valid object, else null."""
    return f"IF(get({parsed}, 1)['end'] = string(xxhash64({text})), {parsed}[0], NULL)"


def nested_members(value: str) -> str:
    """Return the marker-prefixed members if the value is an object, else null."""
    return f"IF(startswith({value}, '{{'), from_json({value}, 'map<string, string>'), NULL)"


def deduplicate_keys(members: str) -> str:
    """Deduplicate map entries, keeping the last value for each key."""
    keys = f"map_keys({members})"
    is_last = f"NOT array_contains(slice({keys}, at + 2, size({members})), entry.key)"
    deduplicated = (
        f"map_from_entries(filter(map_entries({members}), (entry, at) -> {is_last}))"
    )
    return (
        f"IF(size(array_distinct({keys})) < size({members}), {deduplicated}, {members})"
    )


def key(name: str) -> str:
    """Return the marker-prefixed SQL literal used to look up a member."""
    return sql.literal(_STRING_MARKER + name)


def is_string(value: str) -> str:
    return f"startswith({value}, '{_STRING_MARKER}')"


def is_string_or_number(value: str) -> str:
    return f"left({value}, 1) NOT IN ('t', 'f', '[', '{{')"


def to_text(value: str) -> str:
    """Strip the marker from a string or key; return any other value as JSON text."""
    return f"IF({is_string(value)}, substr({value}, 2), {value})"


def to_double(value: str) -> str:
    """Cast a number or numeric string to a double (possibly infinite); otherwise return null.

    The JSON parser has already validated numbers, so only strings need a regex check.
    """
    parsed_string = sql.parse_double(f"substr({value}, 2)")
    return f"IF({is_string(value)}, {parsed_string}, try_cast({value} AS DOUBLE))"
