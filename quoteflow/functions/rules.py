"""Trade rules: request mapping, strict parsing of stored rule texts, listing,
encoding and side labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow.functions import json_fields as jf

_PARSED = "_rule"
# Keys a stored rule text may carry. The rule list writes the type under
# ruleType; the engine's own record calls it tradeType. Both are read.
_PAYLOAD_FIELDS = [
    ("accountNumber", "string"),
    ("symbol", "string"),
    ("sellPrice", "double"),
    ("buyPrice", "double"),
    ("sellQuantity", "bigint"),
    ("buyQuantity", "bigint"),
    ("tradeType", "bigint"),
    ("ruleType", "bigint"),
]
RULE_COLUMNS = ["rule_number", "accountNumber", "symbol", "sellPrice", "buyPrice",
                "sellQuantity", "buyQuantity", "tradeType", "stored_at"]

# Reject reasons, in the order they are tested.
NOT_JSON, NO_SYMBOL, BAD_FIELD, BAD_TYPE = "not_json", "no_symbol", "bad_field", "bad_type"

BUY, SELL = 0, 1


def _field(name: str) -> Column:
    return F.col(_PARSED).getField(name)


def classify_rules(store: DataFrame, compat: bool = False) -> DataFrame:
    """Attach ``reason`` (null for a valid rule) and the typed rule fields.

    A stored rule is valid when its payload is one JSON object whose
    ``symbol`` is a string, whose fields each hold a value of their kind or
    null, and whose type is 0 (BUY) or 1 (SELL). The type is ``tradeType``
    when present and not null, else ``ruleType``, else 0. Absent or null
    prices and quantities read as 0.

    With ``compat`` the type is read only from ``tradeType`` (else 0), as the
    legacy engine did; ``ruleType`` is ignored entirely, so most rules
    stored through the rule service read as BUY.
    """
    names = [n for n, _ in _PAYLOAD_FIELDS]
    parsed = jf.with_parsed(store, F.col("payload"), names, _PARSED)
    checked = [n for n, _ in _PAYLOAD_FIELDS if not (compat and n == "ruleType")]
    vals = {n: jf.value(_field(n), t) for n, t in _PAYLOAD_FIELDS}
    sym_kind = jf.kind(_field("symbol"))
    fields_ok = jf.all_fit(_PARSED, [(n, t) for n, t in _PAYLOAD_FIELDS if n in checked])
    if compat:
        rule_type = F.coalesce(vals["tradeType"], F.lit(0).cast("bigint"))
    else:
        rule_type = F.coalesce(vals["tradeType"], vals["ruleType"], F.lit(0).cast("bigint"))
    reason = (F.when(~jf.is_json_object(F.col(_PARSED)), F.lit(NOT_JSON))
              .when(sym_kind.isNull() | (sym_kind != "STRING"), F.lit(NO_SYMBOL))
              .when(~fields_ok, F.lit(BAD_FIELD))
              .when(~rule_type.isin(BUY, SELL), F.lit(BAD_TYPE)))
    zero_d, zero_l = F.lit(0.0), F.lit(0).cast("bigint")
    return parsed.select(
        *store.columns,
        reason.alias("reason"),
        vals["accountNumber"].alias("accountNumber"),
        vals["symbol"].alias("symbol"),
        F.coalesce(vals["sellPrice"], zero_d).alias("sellPrice"),
        F.coalesce(vals["buyPrice"], zero_d).alias("buyPrice"),
        F.coalesce(vals["sellQuantity"], zero_l).alias("sellQuantity"),
        F.coalesce(vals["buyQuantity"], zero_l).alias("buyQuantity"),
        F.when(rule_type.isin(BUY, SELL), rule_type.cast("int")).alias("tradeType"),
    )


def parse_rules(store: DataFrame, compat: bool = False) -> DataFrame:
    """Valid stored rules with typed fields; repeated rules stay separate rows."""
    c = classify_rules(store, compat=compat)
    return c.filter(F.col("reason").isNull()).select(*RULE_COLUMNS)


def rule_rejects(store: DataFrame) -> DataFrame:
    """Stored rules that cannot be evaluated, unchanged, with the first failing reason."""
    c = classify_rules(store)
    return (c.filter(F.col("reason").isNotNull())
            .select("rule_number", "stored_at", "payload", "reason"))


def list_rules(store: DataFrame, compat: bool = False) -> DataFrame:
    """Every stored rule with its fields, newest (highest number) first.

    No row is dropped. A payload that is not one JSON object gives nulls; a
    field of the wrong kind is null; absent numbers are 0 and absent text
    null. The type is ``tradeType``, else ``ruleType``, else 0, unvalidated.
    With ``compat`` the account is "" and the type 0 in every row, as the
    legacy rule service returned them.
    """
    names = [n for n, _ in _PAYLOAD_FIELDS]
    parsed = jf.with_parsed(store, F.col("payload"), names, _PARSED)
    obj = jf.is_json_object(F.col(_PARSED))

    def field(n: str, t: str, absent_zero: bool) -> Column:
        v = _field(n)
        k = jf.kind(v)
        fits = jf.kind_fits(k, t)
        typed = F.when(fits, jf.value(v, t))
        if absent_zero:
            zero = F.lit(0.0) if t == "double" else F.lit(0).cast("bigint")
            typed = F.when(k.isNull() | (k == "VOID"), zero).otherwise(typed)
        return F.when(obj, typed)

    def type_from(n: str) -> Column:
        v = _field(n)
        k = jf.kind(v)
        return k, F.when(jf.kind_fits(k, "bigint"), jf.value(v, "bigint"))

    tk, tv = type_from("tradeType")
    rk, rv = type_from("ruleType")
    def present(k: Column) -> Column:
        return k.isNotNull() & (k != "VOID")

    rule_type = (F.when(present(tk), tv).when(present(rk), rv)
                 .otherwise(F.lit(0).cast("bigint")))
    account = field("accountNumber", "string", False)
    listed_type = F.when(obj, rule_type).try_cast("int")
    if compat:
        account = F.lit("")
        listed_type = F.lit(0)
    return parsed.select(
        "rule_number",
        account.alias("accountNumber"),
        field("symbol", "string", False).alias("symbol"),
        field("sellPrice", "double", True).alias("sellPrice"),
        field("buyPrice", "double", True).alias("buyPrice"),
        field("sellQuantity", "bigint", True).alias("sellQuantity"),
        field("buyQuantity", "bigint", True).alias("buyQuantity"),
        listed_type.alias("tradeType"),
    ).orderBy(F.col("rule_number").desc())


def rule_from_request(requests: DataFrame) -> DataFrame:
    """Unwrap rule submissions into the stored rule shape.

    ``acctNumber`` becomes ``accountNumber`` and ``tradeType`` becomes
    ``ruleType``; values are unchanged. Submissions without a rule are skipped.
    """
    r = F.col("tradeRule")
    return requests.filter(r.isNotNull()).select(
        "request_id",
        r.getField("acctNumber").alias("accountNumber"),
        r.getField("symbol").alias("symbol"),
        r.getField("sellPrice").alias("sellPrice"),
        r.getField("buyPrice").alias("buyPrice"),
        r.getField("sellQuantity").alias("sellQuantity"),
        r.getField("buyQuantity").alias("buyQuantity"),
        r.getField("tradeType").alias("ruleType"),
    )


def side_label(code: Column) -> Column:
    """BUY for 0, SELL for 1, the decimal text of any other code, null for null."""
    return (F.when(code == BUY, F.lit("BUY")).when(code == SELL, F.lit("SELL"))
            .otherwise(code.cast("string")))


def side_code(label: Column) -> Column:
    """Inverse of :func:`side_label`: 0 for BUY, 1 for SELL, else the number in the text."""
    return (F.when(label == "BUY", F.lit(BUY)).when(label == "SELL", F.lit(SELL))
            .otherwise(label.try_cast("int")))


def encode_rule(rule_type: Column | None = None) -> Column:
    """Seven-key stored rule text with the type under ruleType; a null account is "".
    The type comes from ``rule_type`` (default: the tradeType column)."""
    if rule_type is None:
        rule_type = F.col("tradeType")
    return jf.bare_non_finite(F.to_json(F.struct(
        F.coalesce(F.col("accountNumber"), F.lit("")).alias("accountNumber"),
        F.col("symbol"),
        F.col("sellPrice"),
        F.col("buyPrice"),
        F.col("sellQuantity"),
        F.col("buyQuantity"),
        rule_type.alias("ruleType"),
    )), ["sellPrice", "buyPrice"])
