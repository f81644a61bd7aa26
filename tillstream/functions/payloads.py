"""JSON message payload parsing."""

import secrets
from collections.abc import Callable, Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstream.functions.reuse import built_once
from tillstream.functions.values import as_column
from tillstream.schemas import Schema, to_struct_ddl

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}

# Field name for the JSON wrapper, randomised so that a payload cannot spoof it.
_WRAPPER_KEY = f"f{secrets.token_hex(6)}"

# Java regexes for numbers with a fraction or an exponent: a cheap pre-check, and the next match outside strings.
_MAY_HAVE_FRACTION = r"[:,\[]\s*+-?\d++[.eE]"
_NEXT_FRACTION = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|-?\d++(?![.eE]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?=\s*+[,}\]])"
)


def string_struct_type(field_names: Iterable[str]) -> str:
    """Return the DDL for a struct of string fields, so that ``7`` and ``"7"`` parse to the same value."""
    return to_struct_ddl(dict.fromkeys(field_names, "string"))


@built_once
def json_object(payload: Column | str, struct_type: str) -> Column:
    """Parse the payload as ``struct_type``, returning null unless it is exactly one valid JSON object.

    A field with a type mismatch becomes null without affecting other fields. ``from_json`` alone cannot
    guarantee this: it ignores trailing text and reports truncated payloads and type mismatches the same way.
    The payload is therefore parsed inside a wrapper whose trailing sentinel must be reached. The rare payloads
    that ``from_json`` flags as corrupt fall back to the slower variant parser, or to per-field parsing if they
    have duplicate keys. Fractional numbers are quoted first to avoid losing precision through a double.

    The result is a single-row generator: use it as a top-level column of a ``select``. Filters cannot be
    pushed down through a generator, so each payload is parsed once however many fields are filtered on later.
    """
    fields = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(struct_type)
    }

    def build_wrapper_ddl(schema: Schema) -> str:
        return f"struct<{_WRAPPER_KEY}:array<{to_struct_ddl({**schema, _WRAPPER_KEY: 'boolean'})}>,unparsed:string>"

    def unwrap(wrapper: Column) -> Column:
        items = wrapper[_WRAPPER_KEY]
        return F.when(
            (F.size(items) == 2) & F.get(items, 1)[_WRAPPER_KEY],
            items[0].dropFields(_WRAPPER_KEY),
        )

    def parse_each_field(raw_fields: Column) -> Column:
        parsed_fields = (
            _parse_field(raw_fields[name], data_type).alias(name)
            for name, data_type in fields.items()
        )
        return F.when(raw_fields.isNotNull(), F.struct(*parsed_fields))

    def unwrap_or_reparse(wrapper: Column) -> Column:
        corrupt_record = wrapper["unparsed"]
        if set(fields.values()) == {"string"}:
            # Any value parses as a string, so only malformed JSON is flagged as corrupt.
            return F.when(corrupt_record.isNull(), unwrap(wrapper))
        string_wrapper = F.from_json(
            corrupt_record,
            build_wrapper_ddl(dict.fromkeys(fields, "string")),
            _STRICT_JSON_OPTIONS,
        )
        fallback = F.coalesce(
            _chain_steps(
                _parse_lenient(corrupt_record, build_wrapper_ddl(fields)), unwrap
            ),
            _chain_steps(string_wrapper, unwrap, parse_each_field),
        )
        return F.when(corrupt_record.isNull(), unwrap(wrapper)).otherwise(fallback)

    text = as_column(payload)
    quoted = F.when(
        text.rlike(_MAY_HAVE_FRACTION), F.regexp_replace(text, _NEXT_FRACTION, '$1"$2"')
    ).otherwise(text)
    wrapped = F.concat(
        F.lit(f'{{"{_WRAPPER_KEY}":['), quoted, F.lit(f',{{"{_WRAPPER_KEY}":true}}]}}')
    )
    return F.explode(
        F.transform(
            F.array(
                F.from_json(wrapped, build_wrapper_ddl(fields), _STRICT_JSON_OPTIONS)
            ),
            unwrap_or_reparse,
        )
    )


def _parse_lenient(text: Column, data_type: str) -> Column:
    return F.try_variant_get(F.try_parse_json(text), "$", data_type)


def _parse_field(text: Column, data_type: str) -> Column:
    if data_type == "string":
        return text
    has_expected_prefix = text.startswith("[" if data_type.startswith("array") else "{")
    return F.when(
        has_expected_prefix,
        F.coalesce(_parse_lenient(text, data_type), F.from_json(text, data_type)),
    )


def _chain_steps(value: Column, *steps: Callable[[Column], Column]) -> Column:
    """Apply the steps in order, evaluating each step's input only once."""
    return reduce(F.transform, steps, F.array(value))[0]


@built_once
def may_mention(payload: str, *words: str) -> Column:
    """Build a pre-filter that is false only if none of the literal ``words`` can be a key or value in the payload.

    Searching the raw text is far cheaper than parsing it. Payloads with escapes could encode any word, so they pass.
    """
    return reduce(
        or_,
        (
            F.col(payload).contains(text)
            for text in (*(f'"{word}"' for word in words), "\\")
        ),
    )


@built_once
def surely_has_text(payload: str, parent: str, field: str) -> Column:
    """Return true only if ``parent.field`` is a string or the payload has no top-level object ``parent``.

    This is a conservative check on the raw text. It requires that the payload has no escape sequences, that
    the parent's name occurs once, and that no brace appears between the parent's opening brace and the field.
    """
    text = F.col(payload)
    parent = f'"{parent}"'
    field = f'"{field}"'
    parent_body = F.substring_index(
        F.substring_index(F.substring_index(text, parent, -1), "}", 1), "{", 2
    )
    is_parent_unique = F.octet_length(
        F.substring_index(text, parent, 2)
    ) == F.octet_length(text)
    return parent_body.contains(field + ':"') & ~text.contains("\\") & is_parent_unique


@built_once
def json_without_nulls(fields: Column | str) -> Column:
    """Convert a map of fields to a JSON object, omitting null values."""
    return F.to_json(F.map_filter(fields, lambda _, value: value.isNotNull()))


def payload_digest(payload: Column | str) -> Column:
    """Return the payload's SHA-256 digest, for use in equality comparisons."""
    return F.unhex(F.sha2(payload, 256))
