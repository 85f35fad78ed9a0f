"""Fixed record schemas. Every reader applies one of these; none is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

# The 45 quote fields in their published order (symbol first, quoteTimeStamp
# last). quoteTimeStamp travels as yyyy-MM-dd'T'HH:mm:ss text in JSON.
QUOTE_FIELDS: list[tuple[str, str]] = [
    ("symbol", "string"),
    ("shortName", "string"),
    ("quoteType", "string"),
    ("regularMarketChangePercent", "double"),
    ("regularMarketPreviousClose", "double"),
    ("regularMarketPrice", "double"),
    ("regularMarketTime", "bigint"),
    ("regularMarketChange", "double"),
    ("regularMarketOpen", "double"),
    ("regularMarketDayHigh", "double"),
    ("regularMarketDayLow", "double"),
    ("regularMarketVolume", "bigint"),
    ("bid", "double"),
    ("ask", "double"),
    ("bidSize", "bigint"),
    ("askSize", "bigint"),
    ("preMarketPrice", "double"),
    ("preMarketChangePercent", "double"),
    ("preMarketTime", "bigint"),
    ("postMarketPrice", "double"),
    ("postMarketChange", "double"),
    ("postMarketChangePercent", "double"),
    ("postMarketTime", "bigint"),
    ("fiftyTwoWeekLowChange", "double"),
    ("fiftyTwoWeekLowChangePercent", "double"),
    ("fiftyTwoWeekHighChange", "double"),
    ("fiftyTwoWeekHighChangePercent", "double"),
    ("fiftyTwoWeekLow", "double"),
    ("fiftyTwoWeekHigh", "double"),
    ("fiftyDayAverage", "double"),
    ("fiftyDayAverageChange", "double"),
    ("fiftyDayAverageChangePercent", "double"),
    ("twoHundredDayAverage", "double"),
    ("twoHundredDayAverageChange", "double"),
    ("twoHundredDayAverageChangePercent", "double"),
    ("averageDailyVolume3Month", "double"),
    ("currency", "string"),
    ("tradeable", "boolean"),
    ("exchangeDataDelayedBy", "bigint"),
    ("sourceInterval", "bigint"),
    ("exchangeTimezoneName", "string"),
    ("exchangeTimezoneShortName", "string"),
    ("market", "string"),
    ("exchange", "string"),
    ("quoteTimeStamp", "timestamp"),
]

QUOTE_FIELD_NAMES = [name for name, _ in QUOTE_FIELDS]
# The 44 fields a vendor record conforms to; quoteTimeStamp is stamped later.
CONFORMED_FIELDS = [(n, t) for n, t in QUOTE_FIELDS if n != "quoteTimeStamp"]

QUOTE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"

RECORD_KEY = ["topic", "topic_partition", "msg_offset"]

QUOTE_MESSAGES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("msg_value", T.StringType()),
    T.StructField("arrival_ts", T.TimestampType()),
])

VENDOR_QUOTES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("shortName", T.StringType()),
    T.StructField("quoteType", T.StringType()),
    T.StructField("marketState", T.StringType()),
    T.StructField("regularMarketPrice", T.DoubleType()),
    T.StructField("regularMarketTime", T.LongType()),
    T.StructField("regularMarketChange", T.DoubleType()),
    T.StructField("regularMarketChangePercent", T.DoubleType()),
    T.StructField("regularMarketPreviousClose", T.DoubleType()),
    T.StructField("regularMarketOpen", T.DoubleType()),
    T.StructField("regularMarketDayHigh", T.DoubleType()),
    T.StructField("regularMarketDayLow", T.DoubleType()),
    T.StructField("regularMarketVolume", T.LongType()),
    T.StructField("bid", T.DoubleType()),
    T.StructField("ask", T.DoubleType()),
    T.StructField("bidSize", T.LongType()),
    T.StructField("askSize", T.LongType()),
    T.StructField("fiftyTwoWeekLow", T.DoubleType()),
    T.StructField("fiftyTwoWeekHigh", T.DoubleType()),
    T.StructField("fiftyDayAverage", T.DoubleType()),
    T.StructField("twoHundredDayAverage", T.DoubleType()),
    T.StructField("averageDailyVolume3Month", T.DoubleType()),
    T.StructField("currency", T.StringType()),
    T.StructField("tradeable", T.BooleanType()),
    T.StructField("exchangeDataDelayedBy", T.LongType()),
    T.StructField("sourceInterval", T.LongType()),
    T.StructField("exchangeTimezoneName", T.StringType()),
    T.StructField("exchangeTimezoneShortName", T.StringType()),
    T.StructField("market", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("fullExchangeName", T.StringType()),
    T.StructField("priceHint", T.IntegerType()),
])

TRADE_RULE = T.StructType([
    T.StructField("acctNumber", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("sellPrice", T.DoubleType()),
    T.StructField("buyPrice", T.DoubleType()),
    T.StructField("sellQuantity", T.LongType()),
    T.StructField("buyQuantity", T.LongType()),
    T.StructField("tradeType", T.IntegerType()),
])

RULE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("client", T.StringType()),
    T.StructField("tradeRule", TRADE_RULE),
])

RULE_STORE = T.StructType([
    T.StructField("rule_number", T.LongType()),
    T.StructField("stored_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

WATCHLIST = T.StructType([
    T.StructField("slot", T.IntegerType()),
    T.StructField("symbol", T.StringType()),
])

STREAM_LOG = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("logged_at", T.TimestampType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("writer", T.LongType()),
    T.StructField("event", T.StringType()),
    T.StructField("detail", T.StringType()),
])

ORDER_LOG = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("rule_number", T.LongType()),
])

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "quote_messages": QUOTE_MESSAGES,
    "vendor_quotes": VENDOR_QUOTES,
    "rule_requests": RULE_REQUESTS,
    "rule_store": RULE_STORE,
    "watchlist": WATCHLIST,
    "stream_log": STREAM_LOG,
    "order_log": ORDER_LOG,
}

# Fields of a stored rule, in the order the rule list writes them.
RULE_FIELDS: list[tuple[str, str]] = [
    ("accountNumber", "string"),
    ("symbol", "string"),
    ("sellPrice", "double"),
    ("buyPrice", "double"),
    ("sellQuantity", "bigint"),
    ("buyQuantity", "bigint"),
]

ORDER_COLUMNS = ["batch_id", "rule_number", "quote_symbol", "accountNumber", "symbol",
                 "quantity", "price", "orderType"]
ORDER_KEY = ["batch_id", "rule_number", "quote_symbol"]
