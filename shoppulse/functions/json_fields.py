"""JSON text handling for log bodies and change-row images.

A text is parsed once into a VARIANT with ``try_parse_json`` (null when it is
not valid JSON); fields are then read from the binary variant with
``try_variant_get``, which stays inside Spark's generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Stands behind the text when it is parsed, to show that nothing else follows.
END_MARK = 918273645


def parse(text: Column | str) -> Column:
    """VARIANT of a JSON text, null when the text is not exactly one valid JSON value.

    The parser stops after the first value and ignores what follows.  The text is
    therefore parsed as the first of two array elements, so that trailing text or
    a second value breaks the array.
    """
    text = F.col(text) if isinstance(text, str) else text
    pair = F.array(F.try_parse_json(F.concat(F.lit("["), text, F.lit(f",{END_MARK}]"))))
    whole = lambda v: (F.size(v.try_cast("array<variant>")) == 2) & (F.try_variant_get(v, "$[1]", "int") == END_MARK)
    return F.get(F.transform(pair, lambda v: F.when(whole(v), F.try_variant_get(v, "$[0]", "variant"))), F.lit(0))


def with_parsed(df: DataFrame, text: Column, name: str) -> DataFrame:
    """Add the parsed VARIANT of ``text`` as column ``name``, parsing each row once.

    The value comes out of a one-element ``explode``.  Filters and projections
    that use it then refer to the generator's output, which the optimizer
    cannot push below the generator; a plain alias would be inlined into every
    predicate pushed towards the scan and re-parse the text once per use.
    """
    return df.select("*", F.explode(F.array(parse(text))).alias(name))


def is_object(text: Column | str, parsed: Column) -> Column:
    """True when ``text`` is valid JSON whose top-level value is an object."""
    text = F.col(text) if isinstance(text, str) else text
    return parsed.isNotNull() & F.regexp(text, F.lit(r"^[ \t\r\n]*\{"))


def field_text(parsed: Column, key: str) -> Column:
    """A key's value as text: a string as is, a number as its decimal text.

    Missing keys and JSON null give null.
    """
    return F.try_variant_get(parsed, f"$['{key}']", "string")


def field_is_string(parsed: Column, key: str) -> Column:
    """True when the key holds a JSON string (not a number, null or object)."""
    return F.schema_of_variant(F.try_variant_get(parsed, f"$['{key}']", "variant")) == F.lit("STRING")


def as_object_map(parsed: Column) -> Column:
    """The object as MAP<STRING, VARIANT>; null for any other JSON value."""
    return parsed.try_cast("map<string,variant>")
