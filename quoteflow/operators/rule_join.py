"""Matching moving averages to rules, and firing orders.

A rule matches an averaged quote symbol when the rule's symbol ends with it
(case-sensitive, untrimmed): rule "Q:ABC" matches quote "ABC", and rule
"ABC" also matches quote "BC". A plain ``endswith`` join condition plans as
a nested-loop join over every (average, rule) pair. Instead the match is
found between symbols: each distinct rule symbol is exploded into all its
suffixes (including the empty one) and equi-joined to the quote symbols. All
suffixes of one string differ, so no pair repeats. The rules themselves are
moved once, by their own symbol.

A symbol may hold a large share of all rules. Its rules are dealt to parts of
about ``RULES_PER_PART``, and its averages are copied to every part, so that
many tasks share the symbol; a copy is tested against thousands of rules, which
costs far more than making it.

Pairs outnumber rules and averages by far, so their order decides how much room they
take when they are written. A symbol's averages are joined in runs of a few hundred
batches, in order of price too: all rules of a part, in order of price, are tested on one
run before the next. Rows that follow each other then repeat their rule, and the same
batches come again with every rule, which column files and their compression store in next
to no room.

The firing test is applied as pairs are formed, so non-firing pairs are
never written or moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.functions.rules import BUY, SELL
from quoteflow.operators.batches import batch_end
from quoteflow.storage import work_root

SUFFIX = "suffix"
EXACT = "exact"

MATCH_KEY = "_match_key"
# Rules of one symbol that are tested in one task.
RULES_PER_PART = 2_000
# Averages of one symbol that a rule is tested on before the next rule's turn.
AVERAGES_PER_RUN = 256


def rule_match_keys(rules: DataFrame, match: str = SUFFIX) -> DataFrame:
    """Add the join key: every suffix of the rule symbol, or the symbol itself."""
    s = F.col("symbol")
    if match == EXACT:
        return rules.withColumn(MATCH_KEY, s)
    if match != SUFFIX:
        raise ValueError(f"unknown match mode {match!r}")
    suffixes = F.transform(F.sequence(F.lit(1), F.length(s) + 1), lambda i: F.substr(s, i))
    return rules.withColumn(MATCH_KEY, F.explode(suffixes))


def _usable(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x)


def buy_fires(average: str = "avgBidPrice", trade_type: str = "tradeType") -> Column:
    """A BUY rule fires when the moving bid average is strictly below its buy price."""
    bid, price = F.col(average), F.col("buyPrice")
    return (F.col(trade_type) == BUY) & _usable(bid) & _usable(price) & (bid < price)


def sell_fires(average: str = "avgAskPrice", trade_type: str = "tradeType") -> Column:
    """A SELL rule fires when the moving ask average is strictly above its sell price."""
    ask, price = F.col(average), F.col("sellPrice")
    return (F.col(trade_type) == SELL) & _usable(ask) & _usable(price) & (ask > price)


def match_rules(averages: DataFrame, rules: DataFrame, match: str = SUFFIX, condition: Column | None = None,
                by_stored_at: bool = False, rules_per_part: int = RULES_PER_PART) -> DataFrame:
    """Pair every average row (batch_id, symbol) with every rule it matches.

    ``averages`` has batch_id, symbol, avgBidPrice, avgAskPrice; ``rules`` has
    rule_number and the rule fields. The result has ``quote_symbol`` for the
    average's symbol next to all rule columns and the other columns of ``averages``. ``condition``
    is tested as pairs are formed. With ``by_stored_at`` a rule applies to a
    batch only when it was stored before the batch's end.
    """
    # Rules are read several times below; they are parsed once.
    spark = rules.sparkSession
    work_root(spark)
    rules = rules.checkpoint(eager=True)
    symbols = rules.groupBy("symbol").agg(F.ceil(F.count(F.lit(1)) / rules_per_part).alias("_parts"))
    keys = rule_match_keys(symbols, match).select(
        MATCH_KEY, F.col("symbol").alias("_symbol"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_parts") - 1)).alias("_part"))
    tested = [c for c in averages.columns if c not in ("batch_id", "symbol")]
    place = F.row_number().over(Window.partitionBy("symbol").orderBy("batch_id"))
    runs = averages.withColumn("_run", F.floor((place - 1) / AVERAGES_PER_RUN)).groupBy("symbol", "_run").agg(
        F.sort_array(F.collect_list(F.struct(*tested, "batch_id"))).alias("_averages"))
    a = runs.withColumnRenamed("symbol", "quote_symbol").join(keys, F.col("quote_symbol") == F.col(MATCH_KEY))
    # At most one row for every rules_per_part rules.
    split = F.broadcast(symbols.where("_parts > 1").select(F.col("symbol").alias("_split"), "_parts"))
    part = F.coalesce(F.pmod(F.xxhash64(*rules.columns), F.col("_parts")), F.lit(0))
    r = rules.join(split, F.col("symbol") == F.col("_split"), "left").withColumn("_rule_part", part)
    # The few rows that are joined say little about the many that come out, so their partitions must not be merged by size.
    # A column file stores repeated values once only while few of them differ, so no task gets many more rules than a part has.
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rules.count() // rules_per_part))
    by_price = [c for c in ("tradeType", "buyPrice", "sellPrice") if c in rules.columns]
    fields = by_price + [c for c in rules.columns if c not in (*by_price, "symbol")]
    r = r.repartition(tasks, "symbol", "_rule_part").groupBy("symbol", "_rule_part").agg(
        F.sort_array(F.collect_list(F.struct(*fields))).alias("_rules"))
    a = a.repartition(tasks, "_symbol", "_part")
    met = r.join(a, (F.col("_symbol") == F.col("symbol")) & (F.col("_part") == F.col("_rule_part")))
    pairs = met.select("quote_symbol", "symbol", "_averages", F.explode("_rules").alias("_rule"))
    pairs = pairs.select("quote_symbol", "symbol", "_rule", F.explode("_averages").alias("_average"))
    origin = {"symbol": F.col("symbol")} | {c: F.col("_rule")[c] for c in fields}
    pairs = pairs.select(*(F.col("quote_symbol") if c == "symbol" else F.col("_average")[c].alias(c) for c in averages.columns),
                         *(origin[c].alias(c) for c in rules.columns))
    if by_stored_at:
        pairs = pairs.where(F.col("stored_at") < batch_end(F.col("batch_id")))
    return pairs if condition is None else pairs.where(condition)


def fire_orders(averages: DataFrame, rules: DataFrame, match: str = SUFFIX,
                sides: tuple[str, ...] = ("BUY", "SELL"), by_stored_at: bool = False,
                carry: tuple[str, ...] = ()) -> DataFrame:
    """Orders that fire, one per batch, rule and matched quote symbol.

    Type-0 rules with avgBidPrice < buyPrice give BUY buyQuantity at
    buyPrice; type-1 rules with avgAskPrice > sellPrice give SELL
    sellQuantity at sellPrice. Equality, null and NaN fire nothing. The
    order carries the rule's account and symbol, not the quote's, and the columns in ``carry``.
    """
    types = [t for side, t in (("BUY", BUY), ("SELL", SELL)) if side in sides]
    tests = [t for side, t in (("BUY", buy_fires()), ("SELL", sell_fires())) if side in sides]
    fires = tests[0] if len(tests) == 1 else tests[0] | tests[1]
    r = rules.filter(F.col("tradeType").isin(*types))
    m = match_rules(averages, r, match=match, condition=fires, by_stored_at=by_stored_at)
    is_buy = F.col("tradeType") == BUY
    return m.select(
        "batch_id", "rule_number", "quote_symbol", "accountNumber", "symbol",
        F.when(is_buy, F.col("buyQuantity")).otherwise(F.col("sellQuantity")).alias("quantity"),
        F.when(is_buy, F.col("buyPrice")).otherwise(F.col("sellPrice")).alias("price"),
        F.when(is_buy, F.lit("BUY")).otherwise(F.lit("SELL")).alias("orderType"), *carry,
    )
