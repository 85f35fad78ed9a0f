"""Quote messages: strict parsing, rejects, conforming, stamping and encoding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow.functions import json_fields as jf
from quoteflow.functions.timefmt import format_quote_time, parse_quote_time, truncate_to_second
from quoteflow.schemas import CONFORMED_FIELDS, QUOTE_FIELDS, RECORD_KEY

_PARSED = "_quote"
_ZERO_VALUES = {"double": 0.0, "bigint": 0, "boolean": False, "string": ""}


def _zero(sql_type: str) -> Column:
    """The zero value of a type: 0, 0.0, false or ""."""
    return F.lit(_ZERO_VALUES[sql_type]).cast(sql_type)

# Reject reasons, in the order they are tested.
NOT_JSON, NO_SYMBOL, BAD_TIMESTAMP, BAD_FIELD = "not_json", "no_symbol", "bad_timestamp", "bad_field"


def _field(name: str) -> Column:
    return F.col(_PARSED).getField(name)


def classify_quote_messages(records: DataFrame, compat: bool = False,
                            keep: list[str] | None = None) -> DataFrame:
    """Attach ``reason`` (null for a valid quote) and the typed quote fields.

    A record is a valid quote when ``msg_value`` is one JSON object whose
    ``symbol`` is a string, whose ``quoteTimeStamp`` is text of exactly the
    form yyyy-MM-dd'T'HH:mm:ss (UTC), and whose other quote fields each hold
    a value of their kind or JSON null. Keys are case-sensitive; other keys
    are ignored. With ``compat`` an absent or null number reads as 0 and an
    absent or null ``tradeable`` as false, as the legacy engine read them.

    ``keep`` limits the typed output fields (validation always covers all 45);
    by default all 45 are produced. Input columns are kept.
    """
    names = [n for n, _ in QUOTE_FIELDS]
    parsed = jf.with_parsed(records, F.col("msg_value"), names, _PARSED)

    def k(n: str) -> Column:
        return jf.kind(_field(n))

    # The reason is one expression over the parsed struct; no per-field alias
    # columns are introduced, which keeps the optimizer's constraint
    # inference linear in the number of fields.
    ts = parse_quote_time(jf.value(_field("quoteTimeStamp"), "string"))
    fields_ok = jf.all_fit(_PARSED, [(n, t) for n, t in QUOTE_FIELDS
                                     if n not in ("symbol", "quoteTimeStamp")])
    reason = (F.when(~jf.is_json_object(F.col(_PARSED)) | F.col("msg_value").isNull(), F.lit(NOT_JSON))
              .when(k("symbol").isNull() | (k("symbol") != "STRING"), F.lit(NO_SYMBOL))
              .when(k("quoteTimeStamp").isNull() | (k("quoteTimeStamp") != "STRING") | ts.isNull(),
                    F.lit(BAD_TIMESTAMP))
              .when(~fields_ok, F.lit(BAD_FIELD)))

    wanted = [(n, t) for n, t in QUOTE_FIELDS if keep is None or n in keep]
    out_fields = []
    for n, t in wanted:
        if n == "quoteTimeStamp":
            out_fields.append(ts.alias(n))
            continue
        v = jf.value(_field(n), t)
        if compat and t in ("double", "bigint", "boolean"):
            v = F.coalesce(v, _zero(t))
        out_fields.append(v.alias(n))
    base = [c for c in records.columns]
    return parsed.select(*base, reason.alias("reason"), *out_fields)


def parse_quotes(records: DataFrame, compat: bool = False,
                 keep: list[str] | None = None) -> DataFrame:
    """Valid quotes only: the record's key columns, ``arrival_ts`` and the typed fields."""
    c = classify_quote_messages(records, compat=compat, keep=keep)
    fields = [n for n, _ in QUOTE_FIELDS if keep is None or n in keep]
    return c.filter(F.col("reason").isNull()).select(*RECORD_KEY, "arrival_ts", *fields)


def quote_rejects(records: DataFrame) -> DataFrame:
    """Records that are not valid quotes, unchanged, with the first failing reason."""
    c = classify_quote_messages(records, keep=[])
    return (c.filter(F.col("reason").isNotNull())
            .select(*RECORD_KEY, "arrival_ts", "msg_value", "reason"))


def conform_vendor_quotes(vendor: DataFrame, compat: bool = False,
                          carry: list[str] | None = None) -> DataFrame:
    """Conform vendor records to the 44 quote fields by exact name.

    Vendor columns that are not quote fields are dropped; quote fields the
    vendor does not send are null. With ``compat`` every null becomes the
    zero value of its type (0, "" or false), as the legacy producer did.
    ``carry`` names extra input columns to keep at the end.
    """
    have = set(vendor.columns)
    cols = [F.col("fetch_id")]
    for n, t in CONFORMED_FIELDS:
        v = F.col(n) if n in have else F.lit(None).cast(t)
        if compat:
            v = F.coalesce(v, _zero(t))
        cols.append(v.cast(t).alias(n))
    cols.extend(F.col(c) for c in (carry or []))
    return vendor.select(*cols)


def stamp(ts: Column) -> Column:
    """Event time of a fetched quote: the ingest clock cut to whole seconds."""
    return truncate_to_second(ts)


def encode_quote(conformed: list[str] | None = None, time_col: str = "quoteTimeStamp") -> Column:
    """JSON text of a quote: 45 keys in declared order, null fields omitted,
    quoteTimeStamp as yyyy-MM-dd'T'HH:mm:ss UTC text."""
    parts = []
    for n, _ in QUOTE_FIELDS:
        if n == "quoteTimeStamp":
            parts.append(format_quote_time(F.col(time_col)).alias(n))
        else:
            parts.append(F.col(n))
    return jf.bare_non_finite(F.to_json(F.struct(*parts)), [n for n, t in QUOTE_FIELDS if t == "double"])
