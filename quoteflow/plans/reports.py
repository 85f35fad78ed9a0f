"""Reports for those who run the order stream, look after the rules or study prices.

Each report is a function of DataFrames, so that it can run on any part of the
landed tables; the functions of ``(spark, data_dir)`` below apply it to all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteflow.functions.quotes import parse_quotes
from quoteflow.functions.rules import BUY, SELL, classify_rules, parse_rules, side_label
from quoteflow.functions.timefmt import MICROS_PER_SECOND, utc_date
from quoteflow.operators.batches import batch_end, batch_start, running_totals_by_batch
from quoteflow.operators.rule_join import MATCH_KEY, buy_fires, fire_orders, match_rules, rule_match_keys, sell_fires
from quoteflow.operators.windows import explode_windows
from quoteflow.plans import pipeline as P
from quoteflow.plans.rules import classify_submissions, filled_rules
from quoteflow.schemas import ORDER_KEY, RECORD_KEY
from quoteflow.sources import tables
from quoteflow.sources.topics import DEFAULT_TOPICS, select_topics
from quoteflow.storage import run_dir, work_root


def _price(x: str) -> Column:
    """Whether a column is a real price: a finite number above 0."""
    return F.col(x).isNotNull() & (F.col(x) > 0) & (F.col(x) < F.lit(float("inf")))


def _seconds_between(early: Column, late: Column) -> Column:
    return (F.unix_micros(late) - F.unix_micros(early)) / F.lit(float(MICROS_PER_SECOND))


# ---------------------------------------------------------------------------
# Prices.

def price_bars(records: DataFrame, topics: str = DEFAULT_TOPICS, seconds: int = 60) -> DataFrame:
    """First, greatest, least and last price of every symbol in each interval of quote time that has a quote.

    Only valid quotes with a market price count. First and last follow quote time,
    then arrival, then the record's place in its topic; both come from the same
    aggregation as the other values.
    """
    q = parse_quotes(select_topics(records, topics), keep=["symbol", "regularMarketPrice", "bid", "ask", "quoteTimeStamp"])
    q = q.distinct().where(_price("regularMarketPrice"))
    micros, size = F.unix_micros("quoteTimeStamp"), F.lit(seconds * MICROS_PER_SECOND)
    placed = F.struct("quoteTimeStamp", "arrival_ts", *RECORD_KEY)
    return q.groupBy("symbol", F.timestamp_micros(micros - F.pmod(micros, size)).alias("minute_start")).agg(
        F.min_by("regularMarketPrice", placed).alias("open"), F.max("regularMarketPrice").alias("high"),
        F.min("regularMarketPrice").alias("low"), F.max_by("regularMarketPrice", placed).alias("close"),
        F.count("*").alias("quotes"), F.avg(F.when(_price("bid") & _price("ask"), F.col("ask") - F.col("bid"))).alias("avg_spread"))


def outages(events: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Spans of arrival batches without a quote, for every watched symbol.

    A span is what lies between two quoted batches of the symbol, or between one and
    the end of the feed. How many of its batches no symbol was quoted in follows from
    the running numbers of the quoted batches around it, so no batch is listed.
    """
    quoted = events.select("batch_id").distinct()
    numbered = running_totals_by_batch(quoted, quoted, value="batch_id").select("batch_id", F.col("count").alias("number"))
    ends = numbered.agg(F.min("batch_id").alias("low"), F.max("batch_id").alias("high"), F.max("number").alias("last")).where("low is not null")
    watched = watchlist.select("symbol").distinct()
    own = events.select("symbol", "batch_id").join(watched, "symbol", "left_semi").distinct().join(numbered, "batch_id")
    # the feed's ends stand beside the first and the last batch
    around = watched.crossJoin(F.broadcast(ends)).select(
        "symbol", F.explode(F.expr("array(struct(low - 1 as batch_id, 0L as number), struct(high + 1 as batch_id, last + 1 as number))")).alias("end"))
    own = own.select("symbol", "batch_id", "number").unionByName(around.select("symbol", "end.*"))
    following = Window.partitionBy("symbol").orderBy("batch_id")
    gaps = own.withColumns({"next_batch": F.lead("batch_id").over(following), "next_number": F.lead("number").over(following)})
    return gaps.where("next_batch > batch_id + 1").select(
        "symbol", (F.col("batch_id") + 1).alias("first_batch"), (F.col("next_batch") - 1).alias("last_batch"),
        (F.col("next_batch") - F.col("batch_id") - 1).alias("batches"),
        F.expr("next_batch - batch_id - 1 - (next_number - number - 1)").cast("long").alias("silent_batches"))


# ---------------------------------------------------------------------------
# The order stream and its rules.

def commit_latency(events: DataFrame, log: DataFrame, allowed_seconds: float = 5.0) -> DataFrame:
    """How long after its end every quoted arrival batch was committed by all writers that took part in it."""
    committed = F.max(F.when(F.col("event") == "committed", F.col("logged_at")))
    shares = log.groupBy("batch_id", "writer").agg(committed.alias("at"))
    batches = shares.groupBy("batch_id").agg(F.max("at").alias("at"), F.count_if(F.col("at").isNull()).alias("missing")).where("missing = 0")
    found = events.select("batch_id").distinct().join(batches, "batch_id", "left")
    late = _seconds_between(batch_end(F.col("batch_id")), F.col("at"))
    status = F.when(late.isNull(), F.lit("open")).when(late <= allowed_seconds, F.lit("in_time")).otherwise(F.lit("late"))
    return found.select("batch_id", batch_end(F.col("batch_id")).alias("batch_end"), F.col("at").alias("committed_at"),
                        late.alias("latency_seconds"), status.alias("status"))


def churn(store: DataFrame, log: DataFrame) -> DataFrame:
    """Per day: rules stored, stored so far, firing for the first time, and firing for the last time."""
    stored = store.groupBy(utc_date(F.col("stored_at")).alias("day")).agg(F.count("*").alias("stored"))
    fired = log.groupBy("rule_number").agg(*(utc_date(batch_start(f("batch_id"))).alias(n) for f, n in ((F.min, "first"), (F.max, "last"))))
    first = fired.groupBy(F.col("first").alias("day")).agg(F.count("*").alias("first_fired"))
    last = fired.groupBy(F.col("last").alias("day")).agg(F.count("*").alias("gone_dormant"))
    days = stored.select("day").union(first.select("day")).union(last.select("day"))
    days = days.agg(F.min("day").alias("a"), F.max("day").alias("b")).where("a is not null").select(F.explode(F.sequence("a", "b")).alias("day"))
    found = days.join(stored, "day", "left").join(first, "day", "left").join(last, "day", "left")
    every = Window.orderBy("day")  # one row a day
    latest = F.max(F.when(F.col("gone_dormant").isNotNull(), F.col("day"))).over(Window.partitionBy())
    return found.select(
        "day", F.coalesce("stored", F.lit(0)).alias("stored"), F.coalesce(F.sum("stored").over(every), F.lit(0)).alias("total_stored"),
        F.coalesce("first_fired", F.lit(0)).alias("first_fired"),
        F.when(F.col("day") == latest, 0).otherwise(F.coalesce("gone_dormant", F.lit(0))).cast("long").alias("gone_dormant"))


def audit_orders(log: DataFrame, store: DataFrame, late_seconds: float = 5.0) -> DataFrame:
    """Sent orders that should not have been sent, or not then, each with its first fault."""
    rules = classify_rules(store).select("rule_number", "stored_at", "reason", F.lit(True).alias("known"))
    turn = F.row_number().over(Window.partitionBy("batch_id", "rule_number").orderBy("sent_at", "order_id"))
    found = log.withColumn("turn", turn).join(rules, "rule_number", "left")
    end = batch_end(F.col("batch_id"))
    delay = _seconds_between(end, F.col("sent_at"))
    fault = (F.when(F.col("known").isNull(), "unknown_rule").when(F.col("reason").isNotNull(), "invalid_rule")
             .when(F.col("stored_at") >= end, "not_yet_stored").when(F.col("turn") > 1, "repeat").when(delay > late_seconds, "late"))
    return found.select("order_id", "rule_number", "batch_id", "sent_at", delay.alias("delay_seconds"), fault.alias("fault")).where("fault is not null")


# ---------------------------------------------------------------------------
# Orders in hindsight.

def backtest(requests: DataFrame, averages: DataFrame) -> DataFrame:
    """How often every submitted BUY or SELL rule would have fired on the given averages, when and for how much.

    A rule fires on the averages beyond its price. So the averages that a rule symbol
    matches are sorted by price and summed up from the best one on, once for all rules
    with the same matches; no rule is paired with its averages. ``averages`` has one row per
    batch and symbol.
    """
    # They are read several times. Spark takes parsed quotes for far fewer bytes than they have and
    # would send them whole to every task; it knows the size of files.
    saved = run_dir(averages.sparkSession, "averages")
    averages.write.parquet(saved)
    averages = averages.sparkSession.read.schema(averages.schema).parquet(saved)

    accepted = classify_submissions(requests).where("reason is null")
    is_buy = F.col("tradeType") == BUY
    # SELL prices are negated, so that every rule fires below its limit.
    rules = (filled_rules(accepted).withColumnRenamed("ruleType", "tradeType").where(F.col("tradeType").isin(BUY, SELL))
             .select("request_id", "symbol", "tradeType", F.when(is_buy, F.col("buyPrice")).otherwise(F.col("sellPrice")).alias("price"),
                     F.when(is_buy, F.col("buyQuantity")).otherwise(F.col("sellQuantity")).alias("quantity"))
             .withColumn("value", F.when(is_buy, F.col("price")).otherwise(0 - F.col("price"))))
    matches = longest_matches(rules.select("symbol").distinct(), averages)
    rules = rules.join(matches, "symbol", "left")

    side = ["longest", "tradeType"]
    values = matched_averages(matches, averages).select("longest", "batch_id", F.inline(F.array(
        F.struct(F.lit(BUY).alias("tradeType"), F.col("avgBidPrice").alias("value")),
        F.struct(F.lit(SELL).alias("tradeType"), (0 - F.col("avgAskPrice")).alias("value")))))
    # A batch fires if its best average does. It has at most one average for every suffix of the symbol.
    rank = F.row_number().over(Window.partitionBy(*side, "batch_id").orderBy("value"))
    points = values.where(F.col("value").isNotNull() & ~F.isnan("value")).select(*side, "value", F.when(rank == 1, F.col("batch_id")).alias("batch_id"))
    found = _totals_below(points, rules.where("longest is not null").select(*side, "value").distinct(), side)

    counts = {c: F.coalesce(c, F.lit(0)).cast("long") for c in ("matched", "orders", "batches_fired")}
    quantity = counts["orders"] * F.col("quantity")
    return rules.join(found, [*side, "value"], "left").select(
        "request_id", side_label(F.col("tradeType")).alias("side"), *(c.alias(n) for n, c in counts.items()), "first_batch", "last_batch",
        quantity.alias("total_quantity"), (quantity * F.col("price")).alias("notional"),
        F.when(is_buy, F.col("least_bid")).otherwise(F.col("greatest_ask")).alias("best_average"))


def longest_matches(symbols: DataFrame, averages: DataFrame) -> DataFrame:
    """For every rule symbol with a match: the longest quote symbol it ends with, and what all its matches hold.

    A rule symbol's other matches are endings of the longest one too. So rule symbols
    with the same longest match have all matches in common.
    """
    real = {c: F.when(~F.isnan(c), F.col(c)) for c in ("avgBidPrice", "avgAskPrice")}
    quoted = averages.groupBy(F.col("symbol").alias(MATCH_KEY)).agg(
        F.count("*").alias("matched"), F.min(real["avgBidPrice"]).alias("least_bid"), F.max(real["avgAskPrice"]).alias("greatest_ask"))
    return rule_match_keys(symbols).join(quoted, MATCH_KEY).groupBy("symbol").agg(
        F.max_by(MATCH_KEY, F.length(MATCH_KEY)).alias("longest"), F.sum("matched").alias("matched"),
        F.min("least_bid").alias("least_bid"), F.max("greatest_ask").alias("greatest_ask"))


def matched_averages(matches: DataFrame, averages: DataFrame) -> DataFrame:
    """The averages that each ``longest`` match of :func:`longest_matches` ends with, however many rule symbols share it."""
    keys = rule_match_keys(matches.select(F.col("longest").alias("symbol")).distinct()).withColumnRenamed("symbol", "longest")
    # A few rows for every ticker, whatever the number of quotes and rules.
    return averages.join(F.broadcast(keys), F.col("symbol") == F.col(MATCH_KEY)).drop("symbol", MATCH_KEY)


def _totals_below(points: DataFrame, limits: DataFrame, keys: list[str]) -> DataFrame:
    """For every limit, its key's points with a smaller ``value``: their number, and the number, least and greatest of their batches.

    Running totals are taken within steps of about 2 % of the price, and across the
    steps' totals, so that no task has to sort all points of a frequent symbol.
    A point without a batch counts only as an order.
    """
    step = F.signum("value") * F.floor(F.log1p(F.abs("value")) * 50)
    rows = points.withColumn("is_point", F.lit(True)).unionByName(limits.withColumn("is_point", F.lit(False)), allowMissingColumns=True)
    rows = rows.withColumn("step", step.cast("long"))
    # A limit stands before the points of its own value.
    order = Window.partitionBy(*keys, "step").orderBy("value", "is_point")
    within = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.select(
        *keys, "step", "value", "is_point", F.lead(F.lit(1)).over(order).isNull().alias("is_last"),
        F.count(F.when(F.col("is_point"), 1)).over(within).alias("orders"), F.count("batch_id").over(within).alias("batches_fired"),
        F.min("batch_id").over(within).alias("first_batch"), F.max("batch_id").over(within).alias("last_batch"))
    # The last row of a step holds the step's totals. Only these rows and the limits go on.
    rows = rows.where("is_last or not is_point")
    earlier = Window.partitionBy(*keys).orderBy("step", "is_last").rowsBetween(Window.unboundedPreceding, -1)

    def before(total, column: str) -> Column:
        return total(F.when(F.col("is_last"), F.col(column))).over(earlier)

    return rows.select(
        *keys, "value", "is_point", *((F.col(c) + F.coalesce(before(F.sum, c), F.lit(0))).alias(c) for c in ("orders", "batches_fired")),
        F.least("first_batch", before(F.min, "first_batch")).alias("first_batch"),
        F.greatest("last_batch", before(F.max, "last_batch")).alias("last_batch")).where("not is_point").drop("is_point")


def unsound_quote_effects(events: DataFrame, rules: DataFrame, lateness_seconds: float = 5.0) -> DataFrame:
    """Orders that fire only because of unsound quotes, or would fire without them.

    A quote is unsound if a price is given but isn't one, or if it arrived before its
    time stamp or too late. Averages of all and of sound quotes come from one pass,
    and each is matched to the rules once.
    """
    delay = _seconds_between(F.col("quoteTimeStamp"), F.col("arrival_ts"))
    sound = (F.col("bid").isNull() | _price("bid")) & (F.col("ask").isNull() | _price("ask")) & delay.between(0, lateness_seconds)
    means = explode_windows(events.withColumn("sound", sound)).groupBy("batch_id", "symbol", "start").agg(
        *(F.avg(c).alias(c) for c in ("bid", "ask")), *(F.avg(F.when(F.col("sound"), F.col(c))).alias(f"sound_{c}") for c in ("bid", "ask")))
    averages = means.groupBy("batch_id", "symbol").agg(
        F.avg("bid").alias("avgBidPrice"), F.avg("ask").alias("avgAskPrice"), F.avg("sound_bid").alias("sound_bid"), F.avg("sound_ask").alias("sound_ask"))
    is_buy = F.col("tradeType") == BUY

    def fires(bid: str, ask: str) -> Column:
        buys = is_buy & ~F.isnan(bid) & ~F.isnan("buyPrice") & (F.col(bid) < F.col("buyPrice"))
        return F.coalesce(buys, F.lit(False)) | F.coalesce(~is_buy & ~F.isnan(ask) & (F.col(ask) > F.col("sellPrice")), F.lit(False))

    every, only_sound = fires("avgBidPrice", "avgAskPrice"), fires("sound_bid", "sound_ask")
    changed = match_rules(averages, rules, condition=every != only_sound, by_stored_at=True)
    return changed.select(
        *ORDER_KEY, F.when(every, "false_order").otherwise("missed_order").alias("effect"), side_label(F.col("tradeType")).alias("orderType"),
        F.when(is_buy, F.col("buyQuantity")).otherwise(F.col("sellQuantity")).alias("quantity"),
        F.when(is_buy, F.col("buyPrice")).otherwise(F.col("sellPrice")).alias("price"),
        F.when(is_buy, F.col("avgBidPrice")).otherwise(F.col("avgAskPrice")).alias("all_average"),
        F.when(is_buy, F.col("sound_bid")).otherwise(F.col("sound_ask")).alias("sound_average"))


def two_sided(rules: DataFrame, averages: DataFrame) -> DataFrame:
    """The rules of accounts that could buy and sell one quoted symbol: the account has a BUY
    and a SELL rule with a quantity that both match it."""
    quoted = averages.select(F.col("symbol").alias(MATCH_KEY)).distinct()
    quantity = F.when(F.col("tradeType") == BUY, F.col("buyQuantity")).otherwise(F.col("sellQuantity"))
    able = rules.where((quantity > 0) & (F.col("accountNumber") != ""))
    owned = rule_match_keys(able.select("accountNumber", "symbol", "tradeType").distinct()).join(quoted, MATCH_KEY, "left_semi")
    both = owned.groupBy("accountNumber", MATCH_KEY).agg(
        F.min("tradeType").alias("least"), F.max("tradeType").alias("most")).where("least < most")
    found = owned.join(both, ["accountNumber", MATCH_KEY], "left_semi").select("accountNumber", "symbol").distinct()
    return able.join(found, ["accountNumber", "symbol"], "left_semi").select(rules.columns)


def washed(orders: DataFrame) -> DataFrame:
    """What accounts buy and sell of the same quoted symbol in the same batch."""
    sides = {name: F.sum(F.when(F.col("orderType") == side, F.col("quantity"))) for name, side in (("buy_quantity", "BUY"), ("sell_quantity", "SELL"))}
    found = orders.where("quantity > 0 and accountNumber <> ''").groupBy("batch_id", "accountNumber", "quote_symbol").agg(
        *(total.alias(name) for name, total in sides.items()))
    return found.where("buy_quantity > 0 and sell_quantity > 0").withColumn("washed_quantity", F.least("buy_quantity", "sell_quantity"))


def _fired(averages: DataFrame, rules: DataFrame, carry: dict[str, tuple[str, str]]) -> DataFrame:
    """Orders on ``averages``, with values of the average's row: for BUY the first column of each pair, for SELL the second."""
    is_buy = F.col("tradeType") == BUY
    met = match_rules(averages, rules, condition=buy_fires() | sell_fires(), by_stored_at=True)
    return met.select(*ORDER_KEY, side_label(F.col("tradeType")).alias("orderType"),
                      F.when(is_buy, F.col("buyQuantity")).otherwise(F.col("sellQuantity")).alias("quantity"),
                      *(F.when(is_buy, F.col(buy)).otherwise(F.col(sell)).alias(name) for name, (buy, sell) in carry.items()))


def spells(averages: DataFrame, rules: DataFrame) -> DataFrame:
    """Unbroken spells in which a rule fired on a symbol, in all batches that had an average to test.

    An order begins a spell if the rule didn't fire on the average tested before it, and ends
    one if it doesn't fire on the next. Only these orders leave the rule join; how many lie
    between follows from the running numbers of the tested averages.
    """
    is_buy = F.col("tradeType") == BUY
    around = {}
    for side in ("Bid", "Ask"):
        price = F.col(f"avg{side}Price")
        around[f"{side}_tested"] = F.when(price.isNotNull() & ~F.isnan(price), F.struct(price.alias("price"), "batch_id"))
    tested = averages.withColumns(around)
    own = Window.partitionBy("symbol").orderBy("batch_id")
    for side in ("Bid", "Ask"):
        at = f"{side}_tested"
        tested = tested.withColumns({
            f"{side}_test": F.count(at).over(own),
            f"{side}_before": F.last(at, ignorenulls=True).over(own.rowsBetween(Window.unboundedPreceding, -1)),
            f"{side}_after": F.expr(f"lead({at}) ignore nulls over (partition by symbol order by batch_id)")})

    def fires(which: str) -> Column:
        bid, ask = F.col(f"Bid_{which}"), F.col(f"Ask_{which}")
        price = F.when(is_buy, bid["price"] < F.col("buyPrice")).otherwise(ask["price"] > F.col("sellPrice"))
        stored = F.col("stored_at") < batch_end(F.when(is_buy, bid["batch_id"]).otherwise(ask["batch_id"]))
        return F.coalesce(price & stored, F.lit(False))

    begins, ends = ~fires("before"), ~fires("after")
    edges = match_rules(tested.drop("Bid_tested", "Ask_tested"), rules, by_stored_at=True,
                        condition=(buy_fires() | sell_fires()) & (begins | ends))
    edges = edges.select("rule_number", "quote_symbol", "batch_id", begins.alias("begins"), ends.alias("ends"), side_label(F.col("tradeType")).alias("orderType"),
                         F.when(is_buy, F.col("buyQuantity")).otherwise(F.col("sellQuantity")).alias("quantity"),
                         F.when(is_buy, F.col("Bid_test")).otherwise(F.col("Ask_test")).alias("test"))
    following = Window.partitionBy("rule_number", "quote_symbol").orderBy("batch_id")
    last = {f"last_{c}": F.when(F.col("ends"), F.col(c)).otherwise(F.lead(c).over(following)) for c in ("batch_id", "test")}
    orders = F.col("last_test") - F.col("test") + 1
    return edges.withColumns(last).where("begins").select(
        "rule_number", "quote_symbol", F.col("batch_id").alias("first_batch"), F.col("last_batch_id").alias("last_batch"), "orderType",
        orders.alias("orders"), (F.col("quantity") * (orders - 1)).alias("repeated_quantity"))


def markout(averages: DataFrame, rules: DataFrame, minutes: tuple[int, ...] = (1, 5, 30)) -> DataFrame:
    """For every order, the average that it was tested on, and the last one known up to some minutes later."""
    ahead, carry = {}, {"at_order": ("avgBidPrice", "avgAskPrice")}
    for m in minutes:
        later = Window.partitionBy("symbol").orderBy("batch_id").rangeBetween(1, 12 * m)
        for side in ("Bid", "Ask"):
            known = F.when(~F.isnan(f"avg{side}Price"), F.col(f"avg{side}Price"))
            ahead[f"{side}_{m}"] = F.last(known, ignorenulls=True).over(later)
        carry[f"after_{m}m"] = (f"Bid_{m}", f"Ask_{m}")
    return _fired(averages.withColumns(ahead), rules, carry).drop("quantity")


# ---------------------------------------------------------------------------
# The reports over the landed tables.

def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.quote_events(tables.quote_messages(spark, data_dir))


def _rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_rules(tables.rule_store(spark, data_dir))


def quote_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute price bars of every symbol."""
    return price_bars(tables.quote_messages(spark, data_dir))


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans in which a watchlist ticker had no quotes."""
    return outages(_events(spark, data_dir), tables.watchlist(spark, data_dir))


def order_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long after its end each arrival batch was committed."""
    return commit_latency(_events(spark, data_dir), tables.read_table(spark, data_dir, "stream_log"))


def rule_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules stored, first fired and gone dormant per day."""
    return churn(tables.rule_store(spark, data_dir), tables.read_table(spark, data_dir, "order_log"))


def order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders of past sessions that should not have been sent, or not then."""
    return audit_orders(tables.read_table(spark, data_dir, "order_log"), tables.rule_store(spark, data_dir))


def rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submitted rules tested against all recorded quotes."""
    return backtest(tables.rule_requests(spark, data_dir), P.moving_averages(_events(spark, data_dir)))


def bad_quote_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that unsound quotes caused or prevented."""
    return unsound_quote_effects(_events(spark, data_dir), _rules(spark, data_dir))


def wash_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that buy and sell the same ticker in the same batch."""
    # Most accounts have no rules on both sides of a ticker; their orders needn't be made and grouped.
    work_root(spark)
    averages = P.moving_averages(_events(spark, data_dir)).checkpoint(eager=True)
    return washed(fire_orders(averages, two_sided(_rules(spark, data_dir), averages), by_stored_at=True))


def firing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbroken spells in which a rule kept firing."""
    return spells(P.moving_averages(_events(spark, data_dir)), _rules(spark, data_dir))


def order_markout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price one, five and thirty minutes after every order."""
    return markout(P.moving_averages(_events(spark, data_dir)), _rules(spark, data_dir))
