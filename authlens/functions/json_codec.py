"""JSON codec for login records: message value -> typed record struct, record -> JSON bytes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from authlens.schema import (
    CORRUPT_COLUMN,
    JSON_RECORD_SCHEMA,
    RECORD_COLUMNS,
    RECORD_FIELDS,
)

# A bare NaN token read into a string field comes back as its quoted spelling.
_BARE_NAN = '"NaN"'
_TEXT_FIELDS = [f.name for f in JSON_RECORD_SCHEMA.fields if f.dataType.simpleString() == "string"]
_STRICT = {"allowSingleQuotes": "false"}
_JSON_OPTIONS = {"columnNameOfCorruptRecord": CORRUPT_COLUMN, "mode": "PERMISSIVE", **_STRICT}
# One object without nested ones, and nothing around it. Possessive, so that long values don't deepen the stack.
_FLAT_OBJECT = r'\A\s*+\{(?:[^{}"]++|"(?:[^"\\]++|\\.)*+")*+\}\s*+\z'
_END = "end of value"


def missing_if_nan(c: Column) -> Column:
    """Null for the bare JSON token NaN, else the text unchanged."""
    return F.when(c != F.lit(_BARE_NAN), c)


def parse_record_json(text: Column) -> Column:
    """Parse one JSON record text against the record schema.

    Each field is read by exact (case-sensitive) name. A field of the wrong JSON type is null
    on its own, the rest of the record is kept. Returns the struct (with the corrupt-record
    column) or null for empty input.
    """
    return F.from_json(text, JSON_RECORD_SCHEMA, _JSON_OPTIONS)


def one_json_value(text: Column) -> Column:
    """Whether ``text`` is one JSON value with nothing after it.

    The parser stops at the end of the first value, so the text is read as the first of two
    elements of an array.
    """
    read = F.from_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')), "ARRAY<STRING>", _STRICT)
    return F.coalesce((F.size(read) == 2) & (F.get(read, F.lit(1)) == _END), F.lit(False))


def json_is_record(value: Column, parsed: Column) -> Column:
    """Whether a binary message value is a complete JSON object holding a record field.

    ``parsed`` is ``parse_record_json`` of the decoded value. The cheap typed parse decides
    most rows; only rows it flags (syntax or type problem) or finds empty are parsed a second
    time, as a map, to tell a mistyped field from broken JSON and to look for record keys. Text
    after the object, which the parser skips, shows in a pattern; only objects that hold others
    need another parse for that.
    """
    text = value.cast("string")
    fields = [parsed.getField(name) for name in RECORD_FIELDS]
    all_null = F.lit(True)
    for c in fields:
        all_null = all_null & c.isNull()
    suspicious = parsed.getField(CORRUPT_COLUMN).isNotNull() | all_null
    as_map = F.from_json(text, "MAP<STRING,STRING>", _STRICT)
    names = F.array(*[F.lit(n) for n in RECORD_FIELDS])
    keys_ok = F.coalesce(F.arrays_overlap(F.map_keys(as_map), names), F.lit(False))
    return (
        F.when(value.isNull(), F.lit(False))
        .when(~F.is_valid_utf8(value), F.lit(False))
        .when(parsed.isNull(), F.lit(False))
        .when(~text.rlike(_FLAT_OBJECT) & ~one_json_value(text), F.lit(False))
        .when(suspicious, keys_ok)
        .otherwise(F.lit(True))
    )


def normalized_from_json(parsed: Column) -> list[Column]:
    """Landed-dataset-shaped columns (``RECORD_COLUMNS``) from a parsed JSON record.

    Text fields lose the bare NaN token; ASN keeps its 32-bit JSON integer; the flags keep
    JSON booleans only.
    """
    out = []
    for field, column in zip(RECORD_FIELDS, RECORD_COLUMNS):
        c = parsed.getField(field)
        if field in _TEXT_FIELDS:
            c = missing_if_nan(c)
        out.append(c.alias(column))
    return out


def record_to_json(columns: dict[str, Column] | None = None) -> Column:
    """UTF-8 JSON bytes of one record, keyed by the 16 source field names, nulls kept.

    ``columns`` maps source field names to columns; by default the landed-dataset columns
    (``record_index`` ... ``is_account_takeover``) are used.
    """
    if columns is None:
        columns = {f: F.col(c) for f, c in zip(RECORD_FIELDS, RECORD_COLUMNS)}
    struct = F.struct(*[columns[f].alias(f) for f in RECORD_FIELDS])
    return F.to_json(struct, {"ignoreNullFields": "false"}).cast("binary")
