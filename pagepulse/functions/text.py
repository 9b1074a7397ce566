"""Text helpers: JSON field access with type checks, UUIDs and integer text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_HEX32 = "[0-9a-fA-F]{32}"
_HEX_DASHED = "[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}"
_UUID_BODY = f"(?:{_HEX32}|{_HEX_DASHED})"
# A UUID as a request may spell it: plain or hyphenated, optionally in braces or
# after `urn:uuid:`.
UUID_TEXT_PATTERN = rf"^(?:{_UUID_BODY}|\{{{_UUID_BODY}\}}|urn:uuid:{_UUID_BODY})$"


def canonical_uuid(text: Column) -> Column:
    """Lower-case hyphenated form of a UUID text; NULL when the text is not one."""
    hexes = F.lower(F.regexp_replace(F.regexp_replace(text, r"^urn:uuid:", ""), r"[{}\-]", ""))
    dashed = F.concat_ws("-", F.substring(hexes, 1, 8), F.substring(hexes, 9, 4),
                         F.substring(hexes, 13, 4), F.substring(hexes, 17, 4),
                         F.substring(hexes, 21, 12))
    return F.when(text.rlike(UUID_TEXT_PATTERN), dashed)


def int_text(text: Column) -> Column:
    """The integer written as ``-?[0-9]+`` exactly, as a long; NULL otherwise
    (also when it does not fit in 64 bits)."""
    return F.when(text.rlike(r"^-?[0-9]+$"), text.try_cast("long"))


def is_json_object_text(text: Column, parsed: Column) -> Column:
    """True when ``text`` is one JSON object and nothing else.

    The parser stops after the first complete value. Put into brackets and into braces,
    a text with anything behind its object fails to parse in one of them, or has a
    second element.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    return (parsed.isNotNull()
            & text.rlike(r"^[ \t\r\n]*\{")
            & text.rlike(r"\}[ \t\r\n]*$")
            & listed.isNotNull()
            & F.try_variant_get(listed, "$[1]", "variant").isNull()
            & F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit("}"))).isNotNull())


def json_field_type(variant: Column, path: str) -> Column:
    """The JSON type of the value at ``path`` (``STRING``, ``BOOLEAN``, ``BIGINT``,
    ``VOID`` for null, ...); NULL when absent."""
    return F.schema_of_variant(F.try_variant_get(variant, path, "variant"))


def json_field_string(variant: Column, path: str) -> Column:
    """The JSON string at ``path``; NULL when absent, null or not a string."""
    return F.when(json_field_type(variant, path) == "STRING",
                  F.try_variant_get(variant, path, "string"))


def json_field_bool(variant: Column, path: str) -> Column:
    """The JSON boolean at ``path``; NULL when absent, null or not a boolean."""
    return F.when(json_field_type(variant, path) == "BOOLEAN",
                  F.try_variant_get(variant, path, "boolean"))


def json_field_int(variant: Column, path: str) -> Column:
    """The JSON integer at ``path`` as an int; NULL when absent, null, not an
    integer number (a quoted number is text) or outside the 32-bit range."""
    return F.when(json_field_type(variant, path) == "BIGINT",
                  F.try_variant_get(variant, path, "bigint").try_cast("int"))
