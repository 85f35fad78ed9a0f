"""Vendor-side queries: conforming fetched vendor records to quotes,
stamping, encoding, the watchlist, publishing and data-quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.functions.quotes import conform_vendor_quotes, encode_quote, stamp
from quoteflow.functions.rules import parse_rules
from quoteflow.functions.timefmt import format_quote_time
from quoteflow.plans import pipeline as P
from quoteflow.plans.quotes import archive_records
from quoteflow.schemas import QUOTE_MESSAGES
from quoteflow.sources import tables
from quoteflow.storage import run_dir

QUOTE_TOPIC = "quotes.live"
INGEST_COLUMNS = ["fetch_id", "symbol", "quoteTimeStamp", "msg_value"]


def quote_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor records conformed to the 44 quote fields by exact name; missing fields null."""
    return conform_vendor_quotes(tables.vendor_quotes(spark, data_dir))


def quote_normalize_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor records conformed as the legacy producer did: gaps become zero values."""
    return conform_vendor_quotes(tables.vendor_quotes(spark, data_dir), compat=True)


def quote_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event time of each fetched record: the ingest clock cut to whole seconds.
    The vendor's own regularMarketTime is not used."""
    v = tables.vendor_quotes(spark, data_dir)
    ts = stamp(F.col("fetched_at"))
    return v.select("fetch_id", ts.alias("quoteTimeStamp"),
                    format_quote_time(ts).alias("quote_time_text"))


def encoded_quotes(vendor: DataFrame) -> DataFrame:
    """Conform, stamp and encode in one projection: fetch_id, symbol,
    quoteTimeStamp, fetched_at and the JSON message text."""
    v = vendor.withColumn("_stamp", stamp(F.col("fetched_at")))
    c = conform_vendor_quotes(v, carry=["_stamp", "fetched_at"])
    return c.select("fetch_id", "symbol", F.col("_stamp").alias("quoteTimeStamp"), "fetched_at",
                    encode_quote(time_col="_stamp").alias("msg_value"))


def quote_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vendor record as the JSON quote message the quote topic carries."""
    return encoded_quotes(tables.vendor_quotes(spark, data_dir)).select("fetch_id", "msg_value")


def on_watchlist(vendor: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Vendor records whose symbol equals a watchlist symbol exactly. A ticker
    in two slots does not duplicate records (semi join)."""
    wl = watchlist.select("symbol").distinct()
    return vendor.join(wl, "symbol", "left_semi")


def watchlist_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetched vendor records of watchlist tickers."""
    v = on_watchlist(tables.vendor_quotes(spark, data_dir), tables.watchlist(spark, data_dir))
    return v.select("fetch_id", "fetched_at", "symbol")


def ingest(vendor: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Watchlist records conformed, stamped and encoded as quote messages."""
    return encoded_quotes(on_watchlist(vendor, watchlist))


def as_topic_records(messages: DataFrame, topic: str = QUOTE_TOPIC) -> DataFrame:
    """Shape published quote messages like landed topic records: unkeyed, the
    fetch id as a stable offset, arriving at their fetch time."""
    return messages.select(
        F.lit(topic).alias("topic"), F.lit(0).alias("topic_partition"),
        F.col("fetch_id").alias("msg_offset"), F.lit(None).cast("string").alias("msg_key"),
        "msg_value", F.col("fetched_at").alias("arrival_ts"))


def publish_quotes(messages: DataFrame, topic_path: str, archive_path: str | None = None,
                   topic: str = QUOTE_TOPIC, fmt: str = "parquet",
                   options: dict[str, str] | None = None) -> None:
    """Publish quote messages unkeyed to the quote topic (``fmt="kafka"`` with
    broker options) or a landing folder, and archive them by arrival date."""
    records = as_topic_records(messages, topic)
    if fmt == "kafka":
        (records.select(F.col("msg_value").alias("value")).write.format("kafka")
         .options(**(options or {})).option("topic", topic).save())
    else:
        records.write.mode("append").parquet(topic_path)
    if archive_path:
        archive_records(records, archive_path, topics=topic)


def quote_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish watchlist quotes to a landing folder and archive them; return the
    messages published."""
    out = run_dir(spark, "quote-ingest")
    msgs = ingest(tables.vendor_quotes(spark, data_dir), tables.watchlist(spark, data_dir))
    publish_quotes(msgs, f"{out}/topic", f"{out}/archive")
    landed = spark.read.schema(QUOTE_MESSAGES).parquet(f"{out}/topic")
    ids = msgs.select("fetch_id", "symbol", "quoteTimeStamp")
    return landed.select(F.col("msg_offset").alias("fetch_id"), "msg_value").join(ids, "fetch_id") \
                 .select(*INGEST_COLUMNS)


def end_to_end_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor records through ingestion and the order logic together: the
    published messages are parsed as the engine parses them, batched by
    their fetch time, averaged and tested against every valid stored rule."""
    msgs = ingest(tables.vendor_quotes(spark, data_dir), tables.watchlist(spark, data_dir))
    events = P.quote_events(as_topic_records(msgs), topics=QUOTE_TOPIC)
    return P.orders(events, parse_rules(tables.rule_store(spark, data_dir)))


def vendor_quote_lag(spark: SparkSession, data_dir: str, grace_seconds: int = 60) -> DataFrame:
    """Vendor records whose market time is missing, or behind the fetch by more
    than the grace period plus the exchange's declared delay."""
    v = tables.vendor_quotes(spark, data_dir)
    rmt = F.col("regularMarketTime")
    lag = F.unix_seconds(stamp(F.col("fetched_at"))) - rmt
    missing = rmt.isNull() | (rmt == 0)
    allowed = F.lit(grace_seconds) + F.lit(60) * F.coalesce(F.col("exchangeDataDelayedBy"), F.lit(0))
    status = F.when(missing, F.lit("missing")).when(lag > allowed, F.lit("stale"))
    return (v.select("fetch_id", "symbol", "fetched_at", "regularMarketTime",
                     F.when(~missing, lag).alias("lag_seconds"), status.alias("status"))
            .filter(F.col("status").isNotNull()))


def repeat_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers the vendor returned more than once within the same second."""
    v = tables.vendor_quotes(spark, data_dir)
    g = v.groupBy("symbol", stamp(F.col("fetched_at")).alias("second")).agg(
        F.count(F.lit(1)).alias("fetches"),
        F.sort_array(F.collect_list("fetch_id")).alias("fetch_ids"))
    return g.filter(F.col("fetches") >= 2)


def quote_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the watchlist's quote messages unkeyed to a quote topic folder
    and read the topic records back (offset = fetch id, arrival = fetch time)."""
    out = run_dir(spark, "quote-publish")
    msgs = ingest(tables.vendor_quotes(spark, data_dir), tables.watchlist(spark, data_dir))
    publish_quotes(msgs, f"{out}/topic")
    return spark.read.schema(QUOTE_MESSAGES).parquet(f"{out}/topic")
