"""Strict JSON parsing built on ``from_json``.

By default, ``from_json`` ignores trailing text after the first value, coerces numbers to strings and
accepts single quotes and NaN. These expressions detect such input so it can be rejected.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from callsieve.schemas import CALL_FIELDS

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Maps each column type to a regex of the Spark variant types it accepts.
_ACCEPTED_TYPE_PATTERNS = {
    "string": "STRING",
    "bigint": "BIGINT",
    "double": "BIGINT|DOUBLE|DECIMAL",
}

# Matches a quote followed by a literal or escaped opening brace, which can only occur at the start of or inside a string.
_BRACE_IN_STRING = r'"(\{|\\u007[bB])'


def _checksum(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def is_single_json_value(text: Column) -> Column:
    """Check whether the text is exactly one standard JSON value.

    The text is wrapped in an array with its own checksum as a sentinel second element. The parser
    reaches the sentinel only if the text is a complete value with no trailing content.
    """
    parsed = F.from_json(
        F.concat(F.lit("["), text, F.lit(","), _checksum(text), F.lit("]")),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    return F.get(parsed, 1).eqNullSafe(_checksum(text))


def is_json_object(text: Column) -> Column:
    """Check whether the text, assumed to be valid JSON, is an object."""
    return text.rlike(r"^[ \t\r\n]*\{")


def _parse_array_elements(text: Column) -> Column:
    with_sentinel = F.concat(
        F.lit("["), text, F.lit(",["), _checksum(text), F.lit("]]")
    )
    parsed = F.from_json(with_sentinel, "array<array<string>>", _STRICT_JSON_OPTIONS)
    validated = F.transform(
        F.array(parsed),
        lambda pair: F.when(F.get(pair, 1) == F.array(_checksum(text)), F.get(pair, 0)),
    )
    return validated[0]


def parse_json_array(text: Column) -> Column:
    """Parse a JSON array into ``(text, is_object)`` structs, or null if the text is not exactly one array.

    Spark returns string elements unquoted, so the string ``"{}"`` looks like an object. The few
    inputs that could contain such a string are parsed again with those braces masked.
    """
    masked_elements = F.when(
        text.rlike(_BRACE_IN_STRING),
        _parse_array_elements(F.regexp_replace(text, _BRACE_IN_STRING, '"_')),
    )
    return F.zip_with(
        _parse_array_elements(text),
        F.coalesce(masked_elements, F.array()),
        lambda element, masked_element: F.struct(
            element.alias("text"),
            F.coalesce(
                F.coalesce(masked_element, element).startswith("{"), F.lit(False)
            ).alias("is_object"),
        ),
    )


def parse_call_fields(text: Column) -> Column:
    """Parse the call fields of a valid JSON object as variants, preserving their source types."""
    fields_ddl = ", ".join(f"{name} variant" for name in CALL_FIELDS)
    return F.from_json(
        text, f"{fields_ddl}, _corrupt_record string", _STRICT_JSON_OPTIONS
    )


def has_valid_field_types(fields: Column) -> Column:
    """Check that every field returned by ``parse_call_fields`` is missing, null or of its declared type."""
    type_checks = [
        F.coalesce(
            F.schema_of_variant(fields[name]).rlike(
                f"^(VOID|{_ACCEPTED_TYPE_PATTERNS[data_type]})"
            ),
            F.lit(True),
        )
        for name, data_type in CALL_FIELDS.items()
    ]
    return reduce(and_, type_checks, fields["_corrupt_record"].isNull())


def cast_call_fields(fields: Column) -> list[Column]:
    """Cast the fields returned by ``parse_call_fields`` to typed columns."""
    return [
        F.try_variant_get(fields[name], "$", data_type).alias(name)
        for name, data_type in CALL_FIELDS.items()
    ]
