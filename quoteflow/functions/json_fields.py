"""Strict reading of flat JSON objects with a fixed field list.

Spark's typed ``from_json`` converts any JSON token to text for a STRING
field and accepts quoted "NaN" for a DOUBLE field, so it cannot tell a
number from a string. Here every declared top-level field is read as a
VARIANT in a single ``from_json`` pass, which keeps the JSON kind of each
value; ``schema_of_variant`` then names that kind and ``try_variant_get``
extracts the typed value. Unknown keys are skipped by the parser and never
materialised. Everything stays inside Spark's JVM expressions.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_END = "_end_of_text"


def variant_schema(names: Iterable[str]) -> str:
    """DDL of a struct holding each named field as a VARIANT, plus the mark that follows a text."""
    return ", ".join([*(f"`{n}` VARIANT" for n in names), f"`{_END}` BIGINT"])


def read_object(text: Column, names: Iterable[str]) -> Column:
    """Parse ``text`` as a JSON object into a struct of VARIANT fields.

    The result is null unless the text is one complete JSON object: the parser
    would stop at the end of an object and ignore what follows, so the text is
    read as the first element of an array whose second and last is a mark, the
    text's own hash, which no text can hold on purpose.
    """
    mark = F.xxhash64(text)
    both = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{_END}":'), mark, F.lit("}]")), f"ARRAY<STRUCT<{variant_schema(names)}>>",
                       {"allowSingleQuotes": "false"})
    return F.get(F.get(F.filter(F.array(both), lambda b: (F.size(b) == 2) & (F.get(b, F.lit(1))[_END] == mark)), F.lit(0)), F.lit(0))


def is_json_object(parsed: Column) -> Column:
    return parsed.isNotNull()


def kind(value: Column) -> Column:
    """JSON kind of a VARIANT value: STRING, BIGINT, DECIMAL(p,s), DOUBLE,
    BOOLEAN, VOID (JSON null), OBJECT<...>, ARRAY<...>; null when absent."""
    return F.schema_of_variant(value)


def kind_fits(k: Column, sql_type: str) -> Column:
    """True when a value of kind ``k`` may fill a field of ``sql_type``.

    Absent keys and JSON null fit every type. A DOUBLE field takes any JSON
    number (integers, decimals, exponent forms, NaN, Infinity); an integer
    field takes only integer literals; text only JSON strings.
    """
    empty = k.isNull() | (k == F.lit("VOID"))
    if sql_type == "string" or sql_type == "timestamp":
        ok = k == F.lit("STRING")
    elif sql_type == "double":
        ok = k.isin("BIGINT", "DOUBLE") | k.startswith("DECIMAL(")
    elif sql_type in ("bigint", "int"):
        ok = k == F.lit("BIGINT")
    elif sql_type == "boolean":
        ok = k == F.lit("BOOLEAN")
    else:
        raise ValueError(f"unsupported field type {sql_type}")
    return empty | ok


# The first four letters of the kind names a field of each type accepts.
# VOID (JSON null) and an absent key fit every type.
_ACCEPTED_PREFIXES = {
    "string": ("VOID", "STRI"),
    "timestamp": ("VOID", "STRI"),
    "double": ("VOID", "BIGI", "DOUB", "DECI"),
    "bigint": ("VOID", "BIGI"),
    "int": ("VOID", "BIGI"),
    "boolean": ("VOID", "BOOL"),
}


def fits_sql(struct: str, name: str, sql_type: str) -> str:
    """SQL text of :func:`kind_fits` for field ``name`` of the parsed struct
    column ``struct``; one kind lookup per field."""
    accepted = ", ".join(f"'{p}'" for p in _ACCEPTED_PREFIXES[sql_type])
    return f"left(coalesce(schema_of_variant(`{struct}`.`{name}`), 'VOID'), 4) IN ({accepted})"


def all_fit(struct: str, fields: Iterable[tuple[str, str]]) -> Column:
    """True when every listed field of the parsed struct holds a value of its kind."""
    return F.expr(" AND ".join(fits_sql(struct, n, t) for n, t in fields))


def value(v: Column, sql_type: str) -> Column:
    """Typed value of a VARIANT field; null for absent, JSON null or wrong kind."""
    target = "string" if sql_type == "timestamp" else sql_type
    return F.try_variant_get(v, "$", target)


def with_parsed(df: DataFrame, text: Column, names: Iterable[str], alias: str) -> DataFrame:
    """Add the parsed object of ``text`` as column ``alias``, parsed once per row.

    Filters on fields derived from the parsed value (such as a reject
    reason) would otherwise be pushed below the projection by the optimizer,
    inlining the JSON parse once per referenced field. Producing the value
    through a one-element generator keeps every filter that reads it above
    the parse.
    """
    return df.select("*", F.explode(F.array(read_object(text, names))).alias(alias))


def bare_non_finite(text: Column, names: Iterable[str]) -> Column:
    """Write NaN and infinities of the number fields ``names`` as numbers; ``to_json`` quotes them."""
    return F.regexp_replace(text, f'"({"|".join(names)})":"(NaN|-?Infinity)"', '"$1":$2')
