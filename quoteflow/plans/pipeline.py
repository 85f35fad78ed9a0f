"""The quote-to-order pipeline as DataFrame transforms shared by replay,
streaming and the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.functions.orders import encode_order
from quoteflow.functions.quotes import classify_quote_messages, parse_quotes
from quoteflow.functions.rules import parse_rules
from quoteflow.operators.batches import BATCH_SECONDS, assign_batches
from quoteflow.operators.rule_join import SUFFIX, fire_orders
from quoteflow.operators.windows import moving_averages_from_quotes
from quoteflow.schemas import RECORD_KEY
from quoteflow.sources.topics import DEFAULT_TOPICS, select_topics

# The quote fields the order logic reads.
EVENT_FIELDS = ["symbol", "bid", "ask", "quoteTimeStamp"]


def quote_events(records: DataFrame, topics: str = DEFAULT_TOPICS, compat: bool = False,
                 interval_seconds: int = BATCH_SECONDS) -> DataFrame:
    """Distinct valid quotes of the listed topics with their arrival batch.

    Records are parsed first and de-duplicated after, so the shuffle that
    removes landed copies moves only the narrow parsed columns, not the
    message text. Copies of a record are identical in every column, so a
    distinct over the narrow row removes them (a hash aggregation).
    """
    q = parse_quotes(select_topics(records, topics), compat=compat, keep=EVENT_FIELDS)
    q = q.distinct()
    return assign_batches(q, interval_seconds=interval_seconds)


def classified_events(records: DataFrame, topics: str = DEFAULT_TOPICS,
                      interval_seconds: int = BATCH_SECONDS) -> DataFrame:
    """Every distinct record of the listed topics with its reject reason (null
    when valid), the fields the order logic reads, and its arrival batch.
    The message text is kept only for rejected records."""
    c = classify_quote_messages(select_topics(records, topics), keep=EVENT_FIELDS)
    c = c.select(*RECORD_KEY, "arrival_ts",
                 F.when(F.col("reason").isNotNull(), F.col("msg_value")).alias("msg_value"),
                 "reason", *EVENT_FIELDS)
    c = c.distinct()
    return assign_batches(c, interval_seconds=interval_seconds)


def moving_averages(events: DataFrame, compat: bool = False) -> DataFrame:
    """Per batch and symbol moving averages of valid quote events."""
    return moving_averages_from_quotes(events, keys=("batch_id",), bid_from_ask=compat)


def orders(events: DataFrame, rules: DataFrame, compat: bool = False, match: str = SUFFIX,
           sides: tuple[str, ...] = ("BUY", "SELL"), by_stored_at: bool = False) -> DataFrame:
    """Orders fired by valid quote events against parsed rules."""
    return fire_orders(moving_averages(events, compat=compat), rules, match=match,
                       sides=sides, by_stored_at=by_stored_at)


def replay_orders(records: DataFrame, store: DataFrame, topics: str = DEFAULT_TOPICS) -> DataFrame:
    """Orders each arrival batch would produce, using the rules stored by the
    batch's end."""
    return orders(quote_events(records, topics), parse_rules(store), by_stored_at=True)


def with_order_message(orders_df: DataFrame) -> DataFrame:
    return orders_df.withColumn("order_json", encode_order())
