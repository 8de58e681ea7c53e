"""Column functions for list text: cells that hold the printed form of a Python
list of dicts, such as ``[{'id': 18, 'name': 'Drama'}, {'id': 35, 'name': None}]``.

Parsing runs on the JVM. The text is rewritten into JSON with three quote-aware
regular expressions and handed to ``from_json`` with a schema that names only the
fields a job reads, so Jackson skips every other key without materialising it.
A cell that is not a valid list of records parses to ``NULL`` and is counted by
``list_parse_report`` rather than hidden.

``plain_records`` reads plainly printed cells in Python instead, several times as
fast, for jobs that go over every list of every film.
"""

from __future__ import annotations

import ast
import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Bare Python words outside quoted strings: None, True and False all become the
# JSON null. Only string fields are ever read, so the booleans' values are not
# needed, and one pass keeps the rewrite linear in the cell length. The \G
# anchor walks the text from the start, skipping whole quoted strings, so a
# word inside a string (a name such as 'None of them') is never touched.
_BARE_WORDS = (
    r"""\G((?:'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+"|[^'"NTF]++)*+)"""
    r"""(?:None|True|False)"""
)
# Python's \xNN escape becomes JSON's \u00NN. Escaped backslashes (\\) are
# consumed as pairs first, so the text \\x is left alone.
_HEX_ESCAPE = r"""\G((?:[^\\]++|\\[^x])*+)\\x"""
# Python's \U0000NNNN escape for a code point in the basic plane becomes \uNNNN.
_WIDE_ESCAPE = r"""\G((?:[^\\]++|\\[^U]|\\U(?!0000))*+)\\U0000"""
# A list of dicts and nothing else. Outside quoted strings only Python's own
# words may stand; a comma may follow the last record.
_STRING = r"""'(?:[^'\\]++|\\[\s\S])*+'|"(?:[^"\\]++|\\[\s\S])*+\""""
_RECORD = r"\{(?:[^'\"{}A-Za-z]++|None|True|False|(?<=[0-9.])[eE](?=[-+0-9])|" + _STRING + r")*+\}\s*+"
_LIST_SHAPE = r"\A[ \t]*+\[\s*+(?:" + _RECORD + r"(?:,\s*+" + _RECORD + r")*+,?+\s*+)?+\]\s*+\z"
_LAST_COMMA = r",\s*\]\s*\z"
_BRACKET = r"\A\s*\]\s*\z"
# Escapes of code points beyond the basic plane, which JSON has no short form for.
_FAR_ESCAPE = r"\\U(?=00(?:0[1-9a-f]|10)[0-9a-f]{4})"

_JSON_OPTIONS = {
    "allowSingleQuotes": "true",
    "allowBackslashEscapingAnyCharacter": "true",
    "mode": "PERMISSIVE",
}


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once per row, however often it is mentioned."""
    return F.element_at(F.transform(F.array(value), use), 1)


def python_list_to_json(text: Column) -> Column:
    """Rewrite Python list text into JSON text that ``from_json`` accepts."""
    out = F.regexp_replace(text, _BARE_WORDS, "$1null")
    # What follows the last comma is short; a whole cell is searched only if that is a bare bracket.
    out = once(out, lambda text: F.when(F.substring_index(text, ",", -1).rlike(_BRACKET), F.regexp_replace(text, _LAST_COMMA, "]")).otherwise(text))
    letter = lambda p: F.concat(F.decode(F.unhex(F.substring(p, 1, 8)), "UTF-32"), F.substr(p, F.lit(9)))

    def spelled(text: Column) -> Column:
        parts = F.split(text, _FAR_ESCAPE)
        return F.concat(parts[0], F.array_join(F.transform(F.slice(parts, 2, F.size(parts)), letter), ""))

    def escaped(text: Column) -> Column:
        short = F.regexp_replace(F.regexp_replace(text, _HEX_ESCAPE, "$1\\\\u00"), _WIDE_ESCAPE, "$1\\\\u")
        return once(short, lambda text: F.when(text.contains("\\U"), spelled(text)).otherwise(text))

    # Few cells hold a backslash; only they are searched for escapes.
    return once(out, lambda text: F.when(text.contains("\\"), escaped(text)).otherwise(text))


def parse_records(text: Column, fields: list[str] | tuple[str, ...]) -> Column:
    """Parse list text into ``array<struct<field: string, ...>>``.

    ``NULL`` for a null cell and for text that is not a list of records; an
    empty array for ``[]``. Only ``fields`` are extracted.
    """
    schema = "array<struct<" + ",".join(f"`{f}`:string" for f in fields) + ">>"
    parsed = F.from_json(python_list_to_json(text), schema, _JSON_OPTIONS)
    return F.when(text.rlike(_LIST_SHAPE), parsed)


# One value of a plainly printed record: one space after each comma and colon, and only the common escapes.
_ESCAPE = r"""\\(?:['"\\nrt]|x[0-9a-f]{2}|u(?!d[89a-f])[0-9a-f]{4})"""
_PLAIN_STRING = rf"""'(?:[^'\\\x00-\x1f]++|{_ESCAPE})*+'|"(?:[^"\\\x00-\x1f]++|{_ESCAPE})*+\""""
_PLAIN_VALUE = rf"(?:{_PLAIN_STRING}|None|-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+)"


def _plain_record(field: str) -> re.Pattern:
    """A plainly printed record and what follows it; the groups are the value of ``field`` and the end of the list."""
    other = rf"'(?!{field}')[A-Za-z0-9_]++': {_PLAIN_VALUE}"
    return re.compile(rf"\{{(?:{other}, )*+(?:'{field}': ({_PLAIN_STRING}|None)|{other})(?:, {other})*+\}}(?:, |(\]\Z))")


def _plain_values(text: str | None, record: re.Pattern) -> list[str | None] | None:
    if text is None or not text.startswith("["):
        return None
    values, at, end = [], 1, text == "[]"
    while not end:
        found = record.match(text, at)
        if found is None:
            return None
        value, end = found.groups()
        if value is None or value == "None":
            values.append(None)
        else:
            values.append(ast.literal_eval(value) if "\\" in value else value[1:-1])
        at = found.end()
    return values


def plain_records(text: Column, field: str) -> Column:
    """``parse_records`` of one field for cells without rare escapes or unusual spacing, in a fraction of its time.

    ``NULL`` for all other cells, valid or not, which are left to ``parse_records``.
    """
    record = _plain_record(field)

    @F.arrow_udf("array<string>")
    def values(cells: pa.Array) -> pa.Array:
        return pa.array([_plain_values(cell, record) for cell in cells.to_pylist()], pa.list_(pa.string()))

    return F.transform(values(text), lambda v: F.struct(v.alias(field)))


def record_tokens(records: Column, field: str) -> Column:
    """The non-null values of ``field``, one per record, in record order."""
    return F.filter(F.transform(records, lambda r: r[field]), lambda t: t.isNotNull())


def list_size(records: Column) -> Column:
    """Records per cell, duplicates included; ``NULL`` for a missing cell."""
    return F.when(records.isNotNull(), F.size(records))


# The list columns of the film tables and the one field each feature reads.
LIST_FIELDS = {
    "genres": "name",
    "production_countries": "iso_3166_1",
    "spoken_languages": "iso_639_1",
    "production_companies": "name",
    "Keywords": "name",
    "cast": "name",
    "crew": "name",
}

# How many of the commonest tokens become indicators per capped list column.
TOP_K = {
    "production_countries": 20,
    "spoken_languages": 20,
    "production_companies": 35,
    "Keywords": 35,
    "cast": 40,
    "crew": 40,
}
