"""Strict JSON parsing and array deduplication."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
    # Raise the parser limits so that large documents are not rejected as malformed.
    **dict.fromkeys(("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)),
}


def decode_json(text: Column, schema: str) -> Column:
    """Parse ``text`` into a one-element array, or an empty array if it is not one valid JSON value.

    On its own, ``from_json`` ignores trailing content and accepts an object where the schema
    declares an array. To prevent this, the text is parsed as the only element of an array, inside
    an envelope object whose keys before and after the text contain its hash. Input that escapes
    the array either adds a key or truncates the second one, and cannot forge the keys because it
    cannot contain its own hash. The lambdas bind the hash and the parsed value, so the text is
    hashed and parsed only once.
    """
    envelope_schema = f"frame map<string, array<{schema}>>, error string"

    def parse_with_envelope(digest: Column) -> Column:
        keys = F.array(F.concat(F.lit("<"), digest), F.concat(digest, F.lit(">")))
        envelope_json = F.concat(
            F.lit('{"frame":{"<'),
            digest,
            F.lit('":['),
            text,
            F.lit('],"'),
            digest,
            F.lit('>":[]}}'),
        )
        valid_envelopes = F.filter(
            F.array(F.from_json(envelope_json, envelope_schema, _STRICT_JSON_OPTIONS)),
            lambda parsed: parsed["error"].isNull()
            & (F.map_keys(parsed["frame"]) == keys),
        )
        payloads = F.transform(
            valid_envelopes, lambda parsed: F.map_values(parsed["frame"])[0]
        )
        return F.flatten(F.filter(payloads, lambda items: F.size(items) == 1))

    return F.transform(F.array(F.md5(text)), parse_with_envelope)[0]


def is_json(text: Column) -> Column:
    """Check whether ``text`` is exactly one well-formed JSON value of any type."""
    return F.size(decode_json(text, "string")) == 1


def is_blank(text: Column) -> Column:
    """Check whether ``text`` is null or contains only spaces, tabs and line breaks."""
    return text.isNull() | (F.btrim(text, F.lit(" \t\r\n")) == "")


def deduplicate_by_field(items: Column, field: str) -> Column:
    """Keep the first struct of ``items`` for every non-null value of ``field``."""
    return F.filter(
        items,
        lambda item, index: F.array_position(items[field], item[field]) == index + 1,
    )
