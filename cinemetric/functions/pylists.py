"""Parse Python-style list and object text embedded in catalogue CSV fields.

Catalogue exports write nested values the way Python prints them:
``[{'id': 35, 'name': 'Comedy'}, {'name': "Kes's Films", 'id': 12}]``. That is
almost JSON: quotes may be single or double, ``None``/``True``/``False`` are bare
words and non-ASCII bytes may appear as ``\\xHH`` escapes. The expressions here
rewrite those three differences into JSON and hand the text to ``from_json``, so
parsing stays a JVM expression inside whole-stage code generation.

A list is *valid* when the text starts with ``[`` and ends with ``]``, parses,
and every element is an object with a non-null ``name``. An invalid list is
null as a whole, never a partial list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Jackson options for Python-style text: single quotes, escapes such as \' .
PY_JSON_OPTIONS = {
    "allowSingleQuotes": "true",
    "allowUnquotedFieldNames": "true",
    "allowBackslashEscapingAnyCharacter": "true",
    "mode": "PERMISSIVE",
}

# Bare Python literals and their JSON spelling.
_BARE_WORDS = (("None", "null"), ("True", "true"), ("False", "false"))
_QUOTED = r"""'(?:[^'\\]|\\.)*+'|"(?:[^"\\]|\\.)*+\""""


def python_to_json(text: Column) -> Column:
    """Rewrite Python literal text into JSON text that Jackson accepts.

    Each match starts where the last one ended and steps over quoted strings
    whole, so words inside names stay as they are.
    """
    out = text
    for word, json_word in _BARE_WORDS:
        between = rf"(?:{_QUOTED}|[^'\"{word[0]}]++|{word[0]}(?!{word[1:]}\b))*+"
        out = F.regexp_replace(out, rf"\G({between}){word}\b", f"$1{json_word}")
    # \xHH is a Latin-1 code point; JSON spells it \u00HH. After an escaped backslash, x is just a letter.
    return F.regexp_replace(out, r"(?<!\\)((?:\\\\)*+)\\x([0-9a-fA-F]{2})", r"$1\\u00$2")


def _only_value(json: Column, ddl: str) -> Column:
    """The parsed value, or null if anything follows it: it must be an array's only element."""
    wrapped = F.from_json(F.concat(F.lit("["), json, F.lit("]")), f"array<{ddl}>", PY_JSON_OPTIONS)
    # Bound to a variable, so the text is parsed once.
    return F.transform(F.array(wrapped), lambda w: F.when(F.size(w) == 1, w[0]))[0]


def looks_like_list(text: Column) -> Column:
    """True when the text starts with '[' and ends with ']' (trailing spaces ignored)."""
    return text.startswith("[") & F.rtrim(text).endswith("]")


def parse_list_text(text: Column, element_ddl: str = "id string, name string") -> Column:
    """Raw parse of a Python-style list of objects (not yet validated)."""
    return F.when(looks_like_list(text),
                  _only_value(python_to_json(text), f"array<struct<{element_ddl}>>"))


def valid_list(parsed: Column) -> Column:
    """The parsed list when every element is an object with a name, else null."""
    every_named = F.forall(parsed, lambda e: e.isNotNull() & e["name"].isNotNull())
    return F.when(every_named, parsed)


def parse_object_list(text: Column, element_ddl: str = "id string, name string") -> Column:
    """Parse a Python-style list of objects; null unless every element has a name.

    ``element_ddl`` lists the object fields to keep; it must contain ``name``.
    Fields are read as text so that a quoted or unusual id does not null out the
    whole list; callers convert them (see ``values.whole_number``). In a
    DataFrame prefer :func:`with_object_list`, which parses each text once.
    """
    return valid_list(parse_list_text(text, element_ddl))


def with_computed(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add expensive columns (parsers) so that each is evaluated once per row.

    Catalyst pushes a filter on a derived column below the projection that
    derives it by substituting the expression, and inlines an alias into every
    expression that uses it. For a cheap expression that is right; for a
    parser (``from_csv``, ``from_json``) it repeats the parse once per use.
    Columns produced by a generator are not substituted, so the parsers run in
    a one-row ``inline_outer`` and later filters apply to their results.
    """
    row = F.struct(*[c.alias(name) for name, c in columns.items()])
    return df.select("*", F.inline_outer(F.array(row)))


def with_object_list(df: DataFrame, text_col: str, out_col: str,
                     element_ddl: str = "id string, name string") -> DataFrame:
    """Add ``out_col`` = validated parse of ``text_col``, parsed once per row."""
    raw = f"_{out_col}_raw"
    parsed = with_computed(df, {raw: parse_list_text(F.col(text_col), element_ddl)})
    return parsed.withColumn(out_col, valid_list(F.col(raw))).drop(raw)


def parse_object(text: Column, ddl: str = "id string, name string") -> Column:
    """Parse a single Python-style object; null when the text is not one."""
    stripped = F.trim(text)
    parsed = _only_value(python_to_json(text), f"struct<{ddl}>")
    return F.when(stripped.startswith("{") & stripped.endswith("}"), parsed)


def element_names(parsed: Column) -> Column:
    """Names of a parsed list, in order, repeats kept."""
    return F.transform(parsed, lambda e: e["name"])
