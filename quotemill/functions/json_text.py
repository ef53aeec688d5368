"""Strict JSON parsing: the entire string must be a single value that matches the schema."""

from pyspark.sql import Column
from pyspark.sql import functions as F

STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_strict(text: Column, schema: str) -> Column:
    """Parse ``text`` as ``schema``; return null on truncation, trailing data or schema mismatch.

    On its own, ``from_json`` stops after the first value and accepts an object as a one-element
    array. To detect this, the text is embedded as the only array element in a wrapper whose last
    field is the text's length. The parser reaches that field only if the text is exactly one value.
    """
    length = F.octet_length(text)
    wrapped = F.concat(
        F.lit('{"values":['), text, F.lit('],"length":'), length, F.lit("}")
    )
    wrapper_schema = f"array<struct<values:array<{schema}>,length:int>>"
    valid_wrappers = F.filter(
        F.from_json(wrapped, wrapper_schema, STANDARD_JSON),
        lambda wrapper: (wrapper["length"] == length)
        & (F.size(wrapper["values"]) == 1),
    )
    return F.get(F.get(valid_wrappers, 0)["values"], 0)
