"""Strict parsers for JSON and CSV input records."""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from dateline.functions.text import null_if_empty

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_KEY = "__end_of_record__"
_SENTINEL_VALUE = secrets.token_hex(16)

_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
# This runs on every record, and skipping to each colon is faster than trying every position.
_NUMBER_OR_NESTED_VALUE = r'\A(?:(?>[^:]*):(?!(?<=["\s]:)\s*+[-0-9\[{]))*+(?>[^:]*):'
_BRACKET_OR_CONTENT = rf'[\[\]{{}}]|(?:{_JSON_STRING}|[^"\[\]{{}}]++)++'
_UP_TO_NUMBER = rf'\G((?:{_JSON_STRING}|[^"0-9-]++)*+)([0-9.eE+-]++)'
_JSON_ESCAPES = {"\\": r"\\", '"': r"\"", "\n": r"\n", "\r": r"\r", "\t": r"\t"}

# A quote escapes commas and line breaks only when it is the first character of a cell.
_CSV_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_CSV_CELL = rf'(?:"{_CSV_QUOTED_CONTENT}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'


def string_schema(*names: str) -> StructType:
    """Build a schema of nullable string fields."""
    return StructType([StructField(name, StringType()) for name in names])


def parse_json_object(text: Column, schema: StructType) -> Column:
    """Parse text into a ``schema`` struct, or return null unless it is exactly one JSON object.

    ``from_json`` ignores trailing content after the first object. To detect it, the text is parsed
    as the first element of an array, followed by a random sentinel. The sentinel is the second
    element only if there is no trailing content.

    Non-string values keep their original text. Since ``from_json`` would normalise ``41.90`` to
    ``41.9``, the few objects with numbers or nested values are reparsed with those values quoted.
    """
    item_schema = StructType([*schema.fields, StructField(_SENTINEL_KEY, StringType())])
    wrapper_schema = string_schema("damage").add("items", ArrayType(item_schema))
    prefix = F.lit('{"items":[')
    suffix = F.lit(f',{{"{_SENTINEL_KEY}":"{_SENTINEL_VALUE}"}}]}}')

    def parse(json_text: Column) -> Column:
        options = _STRICT_JSON | {"columnNameOfCorruptRecord": "damage"}
        return F.from_json(F.concat(prefix, json_text, suffix), wrapper_schema, options)

    def extract_valid_record(parsed: Column) -> Column:
        items = parsed[0]["items"]
        has_sentinel = (F.size(items) == 2) & (
            F.get(items, 1)[_SENTINEL_KEY] == _SENTINEL_VALUE
        )
        record = F.get(F.element_at(parsed, -1)["items"], 0)
        return F.when(has_sentinel & parsed[0]["damage"].isNull(), record)

    needs_quoting = text.rlike(_NUMBER_OR_NESTED_VALUE)
    variants = F.when(needs_quoting, F.array(text, _quote_json_values(text))).otherwise(
        F.array(text)
    )
    return F.get(
        F.transform(F.array(F.transform(variants, parse)), extract_valid_record), 0
    )


def _quote_json_values(text: Column) -> Column:
    """Quote a JSON object's top-level number, array and object values as strings."""

    def append_token(acc: Column, token: Column) -> Column:
        is_opening = token.isin("[", "{")
        is_closing = token.isin("]", "}")
        depth = acc["depth"] + is_opening.cast("int")
        escaped = token
        for character, escape in _JSON_ESCAPES.items():
            escaped = F.replace(escaped, F.lit(character), F.lit(escape))
        fragment = (
            F.when(depth < 2, F.regexp_replace(token, _UP_TO_NUMBER, '$1"$2"'))
            .when((depth == 2) & is_opening, F.concat(F.lit('"'), token))
            .when((depth == 2) & is_closing, F.concat(token, F.lit('"')))
            .otherwise(escaped)
        )
        return make_state(
            depth - is_closing.cast("int"), F.concat(acc["done"], fragment)
        )

    def make_state(depth: Column, output: Column) -> Column:
        return F.struct(depth.alias("depth"), output.alias("done"))

    tokens = F.regexp_extract_all(text, F.lit(_BRACKET_OR_CONTENT), 0)
    return F.aggregate(tokens, make_state(F.lit(0), F.lit("")), append_token)["done"]


def cell_value(cell: Column) -> Column:
    """Strip a staged cell's enclosing quotes and unescape doubled quotes inside. Null if empty."""
    unquoted = F.replace(
        F.substring(cell, 2, F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return null_if_empty(F.when(cell.like('"%"'), unquoted).otherwise(cell))


def split_csv_records(text: Column) -> Column:
    """Split CSV text into non-empty records on LF or CRLF outside quotes."""
    record_pattern = rf"({_CSV_CELL}(?:,{_CSV_CELL})*+)(?:\r?\n|\z)"
    return F.array_remove(F.regexp_extract_all(text, F.lit(record_pattern), 1), "")


def split_csv_cells(record: Column) -> Column:
    """Split a CSV record into cells, preserving their quotes."""
    return F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_CSV_CELL})"), 1
    )


def unquote_csv_cell(cell: Column) -> Column:
    """Unquote a cell from ``split_csv_cells``. Null if empty. EOF closes an unterminated quote."""
    pattern = rf'(?s)\A"({_CSV_QUOTED_CONTENT})"?+(.*)'
    quoted_text, trailing_text = (
        F.regexp_extract(cell, pattern, group) for group in (1, 2)
    )
    unquoted = F.concat(F.replace(quoted_text, F.lit('""'), F.lit('"')), trailing_text)
    return null_if_empty(F.when(cell.startswith('"'), unquoted).otherwise(cell))
