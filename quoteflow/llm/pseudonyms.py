"""Format-preserving pseudonyms for personal data in texts.

Payment cards, phone numbers, network addresses, e-mail names and dates are taken
apart into symbols, each with its own range: digits, letters, bytes. A keyed
Feistel network permutes the symbols within their ranges, so that a value keeps
its format, different values stay different, and the same value gets the same
pseudonym in every document. Only valid values are replaced, and pseudonyms are
valid too: cards get a right check digit, dates are days of the calendar.

All of it is SQL expressions; no text leaves the engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm.tables import read

KEY_SETTING = "spark.quoteflow.pseudonymKey"
_ROUNDS = 8

_PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "address": r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9]|\.[0-9])",
    "date": r"(?<![0-9-])[0-9]{4}-[0-9]{2}-[0-9]{2}(?![0-9-])",
    "card": r"(?<![0-9])(?:[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{1,7}|[0-9]{13,19})(?![0-9])",
    "phone": r"(?<![0-9])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
}
# Days are numbered from this one on and permuted within blocks of 65,536. The last block ends with the year 9999.
_FIRST_DAY = "date'0001-01-01'"
_LAST_BLOCK = 55


def _permute(symbols: str, ranges: str) -> str:
    """SQL for the array ``symbols``, permuted; symbol ``i`` stays below ``ranges[i]``.

    Every round shifts one half by a keyed digest of the other half.
    """
    return f"""aggregate(sequence(1, {_ROUNDS}), {symbols}, (v, k) -> transform(v, (x, i) ->
        if((i < size(v) div 2) = (k % 2 = 1),
           cast(pmod(x + cast(conv(substr(sha2(concat_ws(':', :key, k, i, size(v), array_join(
             if(k % 2 = 1, slice(v, size(v) div 2 + 1, size(v)), slice(v, 1, size(v) div 2)), ',')), 256), 1, 12), 16, 10) as bigint),
             {ranges}[i]) as int), x)))"""


def _permute_text(text: str) -> str:
    """SQL that permutes digits, small and capital letters among themselves and leaves other characters."""
    chars = f"filter(split({text}, ''), c -> c <> '')"
    code = f"transform({chars}, c -> ascii(c))"
    low = f"transform({code}, c -> case when c between 48 and 57 then 48 when c between 65 and 90 then 65 when c between 97 and 122 then 97 else c end)"
    size = f"transform({code}, c -> case when c between 48 and 57 then 10 when c between 65 and 90 or c between 97 and 122 then 26 else 1 end)"
    symbols = f"transform({code}, (c, i) -> cast(c - {low}[i] as int))"
    return f"array_join(transform({_permute(symbols, size)}, (x, i) -> chr(x + {low}[i])), '')"


def _replacements() -> dict[str, str]:
    """For every kind, SQL of the pseudonym of the match ``m``; ``m`` itself if it isn't valid."""
    octets = "transform(split(m, '[.]'), x -> cast(x as int))"
    address = f"array_join({_permute(octets, 'array_repeat(256, 4)')}, '.')"
    day = f"datediff(try_to_date(m, 'yyyy-MM-dd'), {_FIRST_DAY})"
    def days(rows: int, columns: int) -> str:
        place = f"{day} % 65536"
        new = _permute(f"array(cast({place} div {columns} as int), {place} % {columns})", f"array({rows}, {columns})")
        return (f"transform(array({new}), d -> cast(date_add({_FIRST_DAY}, "
                f"cast({day} div 65536 * 65536 + d[0] * {columns} + d[1] as int)) as string))[0]")

    date = f"if({day} div 65536 = {_LAST_BLOCK}, {days(49, 971)}, {days(256, 256)})"
    # all digits but the check digit are permuted, then the check digit that fits is looked for
    body = _permute_text("substr(m, 1, length(m) - 1)")
    card = (f"transform(array({body}), b -> filter(transform(sequence(0, 9), d -> concat(b, d)), "
            "n -> luhn_check(regexp_replace(n, '[ -]', '')))[0])[0]")
    country = r"regexp_extract(m, '^([+][0-9]{1,3}[ .-]?)?', 0)"
    phone = f"concat({country}, {_permute_text(f'substr(m, length({country}) + 1)')})"
    name = "substring_index(m, '@', 1)"
    return {
        "email": f"concat({_permute_text(name)}, substr(m, length({name}) + 1))",
        "address": f"if(exists({octets}, x -> x > 255), m, {address})",
        "date": f"if({day} >= 0, {date}, m)",
        "card": f"if(luhn_check(regexp_replace(m, '[ -]', '')), {card}, m)",
        "phone": phone,
    }


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and the number of pseudonyms as ``n_pseudonyms``.

    The same ``key`` gives the same pseudonyms in every run; keep it secret. Null
    and empty texts stay as they are. Other columns are untouched.
    """
    every = "|".join(f"(?:{p})" for p in _PATTERNS.values()).replace(r"([ -])", r"(?<gap>[ -])").replace(r"\1", r"\k<gap>")
    quoted = "'" + key.encode().hex() + "'"
    cases = " ".join(f"when m rlike r'^{_PATTERNS[kind]}$' then {sql}" for kind, sql in _replacements().items())
    found = F.regexp_extract_all("text", F.lit(every), F.lit(0))
    # rows travel in a struct, so that no column of theirs can clash with one added here
    parts = docs.select(F.struct(*docs.columns).alias("row"), "text", found.alias("_found"))
    parts = parts.withColumn("_new", F.expr(f"transform(_found, m -> case {cases} else m end)".replace(":key", quoted)))
    between = F.split("text", every, -1)
    text = F.when(F.size("_found") > 0, F.array_join(F.flatten(F.zip_with(
        between, "_new", lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")).otherwise(F.col("text"))
    count = F.expr("cast(coalesce(size(filter(_found, (m, i) -> m <> _new[i])), 0) as long)")
    return parts.select(*(text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns), count.alias("n_pseudonyms"))


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with pseudonyms, under the key of the session's setting ``spark.quoteflow.pseudonymKey``."""
    key = spark.conf.get(KEY_SETTING, "quoteflow")
    return pseudonymise(read(spark, data_dir, "documents"), key).select("doc_id", "text", "n_pseudonyms")
