"""Reference SQL (DuckDB dialect) stating what the queries return.

Each constant computes one query's result directly from the landed tables,
registered as views under their table names. Tests run them in DuckDB and
compare with the Spark plans. They share common table expressions: valid
quotes of the default topic, valid stored rules, moving averages, matches.
"""

from __future__ import annotations

from quoteflow.schemas import QUOTE_FIELDS

_KINDS = {
    "string": "('VARCHAR')",
    "timestamp": "('VARCHAR')",
    "double": "('DOUBLE', 'UBIGINT', 'BIGINT')",
    "bigint": "('UBIGINT', 'BIGINT')",
    "boolean": "('BOOLEAN')",
}
_CASTS = {"string": "VARCHAR", "double": "DOUBLE", "bigint": "BIGINT", "boolean": "BOOLEAN"}


def _kind(doc: str, name: str) -> str:
    return f"json_type({doc}, '$.{name}')"


def _fits(doc: str, name: str, t: str) -> str:
    k = _kind(doc, name)
    ok = f"({k} IS NULL OR {k} = 'NULL' OR {k} IN {_KINDS[t]})"
    if t == "bigint":
        ok = (f"({ok} AND ({k} IS DISTINCT FROM 'UBIGINT' OR "
              f"json_extract_string({doc}, '$.{name}')::HUGEINT <= 9223372036854775807))")
    return ok


def _value(doc: str, name: str, t: str) -> str:
    k = _kind(doc, name)
    return (f"CASE WHEN {k} IN {_KINDS[t]} THEN "
            f"json_extract_string({doc}, '$.{name}')::{_CASTS[t]} END")


_TS_SHAPE = "'[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}'"


def _quote_reason(doc: str) -> str:
    ts = f"json_extract_string({doc}, '$.quoteTimeStamp')"
    others = " AND ".join(_fits(doc, n, t) for n, t in QUOTE_FIELDS if n not in ("symbol", "quoteTimeStamp"))
    return f"""CASE
      WHEN {doc} IS NULL OR NOT json_valid({doc}) THEN 'not_json'
      WHEN json_type({doc}) <> 'OBJECT' THEN 'not_json'
      WHEN {_kind(doc, 'symbol')} IS DISTINCT FROM 'VARCHAR' THEN 'no_symbol'
      WHEN {_kind(doc, 'quoteTimeStamp')} IS DISTINCT FROM 'VARCHAR'
           OR NOT regexp_full_match({ts}, {_TS_SHAPE})
           OR try_strptime({ts}, '%Y-%m-%dT%H:%M:%S') IS NULL THEN 'bad_timestamp'
      WHEN NOT ({others}) THEN 'bad_field'
    END"""


def _quote_values(doc: str, compat: bool = False) -> str:
    cols = []
    for n, t in QUOTE_FIELDS:
        if n == "quoteTimeStamp":
            cols.append(f"strptime(json_extract_string({doc}, '$.quoteTimeStamp'), '%Y-%m-%dT%H:%M:%S') AS quoteTimeStamp")
            continue
        v = _value(doc, n, t)
        if compat and t in ("double", "bigint"):
            v = f"coalesce({v}, 0)::{_CASTS[t]}"
        if compat and t == "boolean":
            v = f"coalesce({v}, false)"
        cols.append(f"{v} AS {n}")
    return ",\n      ".join(cols)


# Distinct records of the default topic.
SOURCE_CTE = """src AS (
    SELECT DISTINCT topic, topic_partition, msg_offset, msg_key, msg_value, arrival_ts
    FROM quote_messages WHERE topic = 'quotes.live'
)"""

CLASSIFIED_CTE = f"""cls AS (
    SELECT *, {_quote_reason('msg_value')} AS reason FROM src
)"""


def _valid_cte(compat: bool) -> str:
    return f"""valid AS (
    SELECT topic, topic_partition, msg_offset, arrival_ts,
      {_quote_values('msg_value', compat)}
    FROM cls WHERE reason IS NULL
)"""


_BATCH = "CAST(floor(epoch_us(arrival_ts) / 5000000) AS BIGINT)"

EVENTS_CTE = f"""events AS (
    SELECT {_BATCH} AS batch_id, symbol, bid, ask, quoteTimeStamp FROM valid
)"""

WINDOWS_CTE = """wins AS (
    SELECT e.batch_id, e.symbol,
           make_timestamp(epoch_us(e.quoteTimeStamp) - k * 1000000) AS start,
           e.bid, e.ask
    FROM events e, (VALUES (0), (1), (2)) o(k)
),
stats AS (
    SELECT batch_id, symbol, start, start + INTERVAL 3 SECOND AS "end",
           favg(bid) AS avgBid, min(bid) AS minBid, max(bid) AS maxBid, count(bid) AS bidCount,
           favg(ask) AS avgAsk, min(ask) AS minAsk, max(ask) AS maxAsk, count(ask) AS askCount
    FROM wins GROUP BY batch_id, symbol, start
)"""


def _averages_cte(compat: bool) -> str:
    bid = "favg(avgAsk)" if compat else "favg(avgBid)"
    return f"""avgs AS (
    SELECT batch_id, symbol, {bid} AS avgBidPrice, favg(avgAsk) AS avgAskPrice
    FROM stats GROUP BY batch_id, symbol
)"""


_RULE_FIELDS = [("accountNumber", "string"), ("symbol", "string"), ("sellPrice", "double"),
                ("buyPrice", "double"), ("sellQuantity", "bigint"), ("buyQuantity", "bigint"),
                ("tradeType", "bigint"), ("ruleType", "bigint")]


def _rules_cte(compat: bool) -> str:
    doc = "doc"
    checked = [f for f in _RULE_FIELDS if not (compat and f[0] == "ruleType")]
    fits = " AND ".join(_fits(doc, n, t) for n, t in checked)
    tt = _value(doc, "tradeType", "bigint")
    rt = _value(doc, "ruleType", "bigint")
    rtype = f"coalesce({tt}, 0)" if compat else f"coalesce({tt}, {rt}, 0)"
    return f"""rule_cls AS (
    SELECT rule_number, stored_at, payload,
      CASE
        WHEN doc IS NULL OR json_type({doc}) <> 'OBJECT' THEN 'not_json'
        WHEN {_kind(doc, 'symbol')} IS DISTINCT FROM 'VARCHAR' THEN 'no_symbol'
        WHEN NOT ({fits}) THEN 'bad_field'
        WHEN {rtype} NOT IN (0, 1) THEN 'bad_type'
      END AS reason,
      {_value(doc, 'accountNumber', 'string')} AS accountNumber,
      {_value(doc, 'symbol', 'string')} AS symbol,
      coalesce({_value(doc, 'sellPrice', 'double')}, 0.0) AS sellPrice,
      coalesce({_value(doc, 'buyPrice', 'double')}, 0.0) AS buyPrice,
      coalesce({_value(doc, 'sellQuantity', 'bigint')}, 0) AS sellQuantity,
      coalesce({_value(doc, 'buyQuantity', 'bigint')}, 0) AS buyQuantity,
      CAST({rtype} AS INTEGER) AS tradeType
    FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS doc FROM rule_store)
),
rules AS (
    SELECT rule_number, accountNumber, symbol, sellPrice, buyPrice, sellQuantity, buyQuantity,
           tradeType, stored_at
    FROM rule_cls WHERE reason IS NULL
)"""


MATCH_CTE = """matched AS (
    SELECT a.batch_id, r.rule_number, a.symbol AS quote_symbol, a.avgBidPrice, a.avgAskPrice,
           r.accountNumber, r.symbol, r.sellPrice, r.buyPrice, r.sellQuantity, r.buyQuantity,
           r.tradeType, r.stored_at
    FROM avgs a JOIN rules r ON ends_with(r.symbol, a.symbol)
)"""

EXACT_MATCH_CTE = MATCH_CTE.replace("ends_with(r.symbol, a.symbol)", "r.symbol = a.symbol")

FIRED_CTE = """fired AS (
    SELECT batch_id, rule_number, quote_symbol, accountNumber, symbol,
           CASE WHEN tradeType = 0 THEN buyQuantity ELSE sellQuantity END AS quantity,
           CASE WHEN tradeType = 0 THEN buyPrice ELSE sellPrice END AS price,
           CASE WHEN tradeType = 0 THEN 'BUY' ELSE 'SELL' END AS orderType,
           stored_at
    FROM matched
    WHERE (tradeType = 0 AND avgBidPrice IS NOT NULL AND NOT isnan(avgBidPrice)
           AND NOT isnan(buyPrice) AND avgBidPrice < buyPrice)
       OR (tradeType = 1 AND avgAskPrice IS NOT NULL AND NOT isnan(avgAskPrice)
           AND NOT isnan(sellPrice) AND avgAskPrice > sellPrice)
)"""

ORDER_COLS = "batch_id, rule_number, quote_symbol, accountNumber, symbol, quantity, price, orderType"


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


def _pipeline(compat: bool = False, exact: bool = False) -> str:
    return _with(SOURCE_CTE, CLASSIFIED_CTE, _valid_cte(compat), EVENTS_CTE, WINDOWS_CTE,
                 _averages_cte(compat), _rules_cte(compat), EXACT_MATCH_CTE if exact else MATCH_CTE,
                 FIRED_CTE)


QUOTE_SOURCE_SQL = _with(SOURCE_CTE) + "SELECT topic, topic_partition, msg_offset, arrival_ts, msg_value FROM src"

QUOTE_PARSE_SQL = _with(SOURCE_CTE, CLASSIFIED_CTE, _valid_cte(False)) + "SELECT * FROM valid"
QUOTE_PARSE_COMPAT_SQL = _with(SOURCE_CTE, CLASSIFIED_CTE, _valid_cte(True)) + "SELECT * FROM valid"

QUOTE_REJECTS_SQL = (_with(SOURCE_CTE, CLASSIFIED_CTE) +
                     "SELECT topic, topic_partition, msg_offset, arrival_ts, msg_value, reason "
                     "FROM cls WHERE reason IS NOT NULL")

MICRO_BATCH_SQL = (_with(SOURCE_CTE, CLASSIFIED_CTE, _valid_cte(False)) +
                   f"SELECT topic, topic_partition, msg_offset, symbol, quoteTimeStamp, arrival_ts, "
                   f"{_BATCH} AS batch_id FROM valid")

WINDOW_STATS_SQL = (_with(SOURCE_CTE, CLASSIFIED_CTE, _valid_cte(False), EVENTS_CTE, WINDOWS_CTE) +
                    'SELECT batch_id, symbol, start, "end", avgBid, minBid, maxBid, bidCount, '
                    "avgAsk, minAsk, maxAsk, askCount FROM stats")

MOVING_AVERAGE_SQL = (_with(SOURCE_CTE, CLASSIFIED_CTE, _valid_cte(False), EVENTS_CTE, WINDOWS_CTE,
                            _averages_cte(False)) + "SELECT * FROM avgs")
MOVING_AVERAGE_COMPAT_SQL = (_with(SOURCE_CTE, CLASSIFIED_CTE, _valid_cte(True), EVENTS_CTE, WINDOWS_CTE,
                                   _averages_cte(True)) + "SELECT * FROM avgs")

AVERAGE_PREVIEW_SQL = (_with(SOURCE_CTE, CLASSIFIED_CTE, _valid_cte(False), EVENTS_CTE, WINDOWS_CTE,
                             _averages_cte(False)) +
                       "SELECT batch_id, rank, symbol, avgBidPrice, avgAskPrice FROM ("
                       "SELECT *, CAST(row_number() OVER (PARTITION BY batch_id ORDER BY symbol)"
                       " AS INTEGER) AS rank FROM avgs) WHERE rank <= 20")

RULE_PARSE_SQL = _with(_rules_cte(False)) + "SELECT * FROM rules"
RULE_PARSE_COMPAT_SQL = _with(_rules_cte(True)) + "SELECT * FROM rules"
RULE_REJECTS_SQL = (_with(_rules_cte(False)) +
                    "SELECT rule_number, stored_at, payload, reason FROM rule_cls WHERE reason IS NOT NULL")

RULE_MATCH_SQL = (_with(SOURCE_CTE, CLASSIFIED_CTE, _valid_cte(False), EVENTS_CTE, WINDOWS_CTE,
                        _averages_cte(False), _rules_cte(False), MATCH_CTE) +
                  "SELECT batch_id, rule_number, quote_symbol, avgBidPrice, avgAskPrice FROM matched")

TRADE_ORDERS_SQL = _pipeline() + f"SELECT {ORDER_COLS} FROM fired"
TRADE_ORDERS_COMPAT_SQL = _pipeline(compat=True) + f"SELECT {ORDER_COLS} FROM fired"
TRADE_ORDERS_EXACT_MATCH_SQL = _pipeline(exact=True) + f"SELECT {ORDER_COLS} FROM fired"
BUY_ORDERS_SQL = _pipeline() + f"SELECT {ORDER_COLS} FROM fired WHERE orderType = 'BUY'"
SELL_ORDERS_SQL = _pipeline() + f"SELECT {ORDER_COLS} FROM fired WHERE orderType = 'SELL'"
ORDER_REPLAY_SQL = (_pipeline() + f"SELECT {ORDER_COLS} FROM fired "
                    "WHERE stored_at < make_timestamp((batch_id + 1) * 5000000)")

RULE_FIRE_COUNTS_SQL = _pipeline() + """SELECT rule_number, count(*) AS orders,
       count(DISTINCT batch_id) AS batches_fired, min(batch_id) AS first_batch,
       max(batch_id) AS last_batch, sum(quantity) AS total_quantity
FROM fired GROUP BY rule_number"""

ORDER_VOLUME_BY_ACCOUNT_SQL = _pipeline() + """SELECT accountNumber, orderType, count(*) AS orders,
       sum(quantity) AS total_quantity, sum(quantity * price) AS notional
FROM fired GROUP BY accountNumber, orderType"""

RULE_FANOUT_SQL = _with(SOURCE_CTE, CLASSIFIED_CTE, _valid_cte(False), _rules_cte(False)) + """SELECT s.symbol,
       count(r.rule_number) AS matching_rules,
       count(r.rule_number) FILTER (WHERE r.tradeType = 0) AS buy_rules,
       count(r.rule_number) FILTER (WHERE r.tradeType = 1) AS sell_rules
FROM (SELECT DISTINCT symbol FROM valid) s LEFT JOIN rules r ON ends_with(r.symbol, s.symbol)
GROUP BY s.symbol"""

DORMANT_RULES_SQL = _with(SOURCE_CTE, CLASSIFIED_CTE, _valid_cte(False), _rules_cte(False)) + """SELECT r.rule_number, r.accountNumber, r.symbol, r.tradeType FROM rules r
WHERE NOT EXISTS (SELECT 1 FROM (SELECT DISTINCT symbol FROM valid) s WHERE ends_with(r.symbol, s.symbol))"""

RULE_REFRESH_SQL = (_with(SOURCE_CTE, CLASSIFIED_CTE, _valid_cte(False), EVENTS_CTE, _rules_cte(False)) +
                    """SELECT b.batch_id, count(r.rule_number) AS rules_in_effect, max(r.rule_number) AS newest_rule
FROM (SELECT DISTINCT batch_id FROM events) b
LEFT JOIN rules r ON r.stored_at < make_timestamp((b.batch_id + 1) * 5000000)
GROUP BY b.batch_id""")

QUOTE_REDELIVERY_SQL = """SELECT topic, topic_partition, msg_offset, count(*) AS copies
FROM quote_messages GROUP BY topic, topic_partition, msg_offset HAVING count(*) > 1"""

QUOTE_RETRIES_SQL = _with(SOURCE_CTE) + """SELECT topic, msg_value, count(*) AS copies,
       min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival
FROM src WHERE msg_value IS NOT NULL GROUP BY topic, msg_value HAVING count(*) >= 2"""

LATE_QUOTES_SQL = _with(SOURCE_CTE, CLASSIFIED_CTE, _valid_cte(False)) + """SELECT * FROM (
  SELECT topic, topic_partition, msg_offset, symbol, quoteTimeStamp, arrival_ts,
         (epoch_us(arrival_ts) - epoch_us(quoteTimeStamp)) / 1000000.0 AS delay_seconds
  FROM valid) x,
LATERAL (SELECT CASE WHEN delay_seconds < 0 THEN 'ahead'
                     WHEN delay_seconds > 5 AND delay_seconds <= 3600 THEN 'late'
                     WHEN delay_seconds > 3600 THEN 'stale' END AS category)
WHERE category IS NOT NULL"""

WATCHLIST_COVERAGE_SQL = _with(SOURCE_CTE, CLASSIFIED_CTE, _valid_cte(False)) + f"""SELECT w.symbol,
       count(v.msg_offset) AS quotes, min(v.quoteTimeStamp) AS first_quote,
       max(v.quoteTimeStamp) AS last_quote,
       count(DISTINCT CASE WHEN v.msg_offset IS NOT NULL THEN CAST(floor(epoch_us(v.arrival_ts) / 5000000) AS BIGINT) END) AS batches
FROM (SELECT DISTINCT symbol FROM watchlist) w LEFT JOIN valid v ON v.symbol = w.symbol
GROUP BY w.symbol"""

WATCHLIST_FILTER_SQL = """SELECT fetch_id, fetched_at, symbol FROM vendor_quotes
WHERE symbol IN (SELECT symbol FROM watchlist)"""

QUOTE_STAMP_SQL = """SELECT fetch_id, make_timestamp(epoch_us(fetched_at) - (epoch_us(fetched_at) % 1000000)) AS quoteTimeStamp,
       strftime(make_timestamp(epoch_us(fetched_at) - (epoch_us(fetched_at) % 1000000)), '%Y-%m-%dT%H:%M:%S') AS quote_time_text
FROM vendor_quotes"""

VENDOR_QUOTE_LAG_SQL = """SELECT * FROM (
  SELECT fetch_id, symbol, fetched_at, regularMarketTime,
         CASE WHEN regularMarketTime IS NULL OR regularMarketTime = 0 THEN NULL
              ELSE CAST(floor(epoch_us(fetched_at) / 1000000) AS BIGINT) - regularMarketTime END AS lag_seconds,
         CASE WHEN regularMarketTime IS NULL OR regularMarketTime = 0 THEN 'missing'
              WHEN CAST(floor(epoch_us(fetched_at) / 1000000) AS BIGINT) - regularMarketTime
                   > 60 + 60 * coalesce(exchangeDataDelayedBy, 0) THEN 'stale' END AS status
  FROM vendor_quotes) WHERE status IS NOT NULL"""

REPEAT_FETCHES_SQL = """SELECT symbol, make_timestamp(epoch_us(fetched_at) - (epoch_us(fetched_at) % 1000000)) AS second,
       count(*) AS fetches, list_sort(list(fetch_id)) AS fetch_ids
FROM vendor_quotes GROUP BY 1, 2 HAVING count(*) >= 2"""

RULE_SIDE_SQL = """SELECT DISTINCT request_id, tradeRule.tradeType AS tradeType,
       CASE WHEN tradeRule.tradeType = 0 THEN 'BUY' WHEN tradeRule.tradeType = 1 THEN 'SELL'
            ELSE CAST(tradeRule.tradeType AS VARCHAR) END AS side
FROM rule_requests WHERE tradeRule IS NOT NULL"""

RULE_FROM_REQUEST_SQL = """SELECT DISTINCT request_id, tradeRule.acctNumber AS accountNumber, tradeRule.symbol AS symbol,
       tradeRule.sellPrice AS sellPrice, tradeRule.buyPrice AS buyPrice,
       tradeRule.sellQuantity AS sellQuantity, tradeRule.buyQuantity AS buyQuantity,
       tradeRule.tradeType AS ruleType
FROM rule_requests WHERE tradeRule IS NOT NULL"""

RULES_PER_ACCOUNT_SQL = _with(_rules_cte(False)) + """SELECT accountNumber, count(*) AS rules,
       count(*) FILTER (WHERE tradeType = 0) AS buy_rules, count(*) FILTER (WHERE tradeType = 1) AS sell_rules,
       count(DISTINCT symbol) AS symbols
FROM rules GROUP BY accountNumber"""

DUPLICATE_RULES_SQL = _with(_rules_cte(False)) + """SELECT accountNumber, symbol, sellPrice, buyPrice, sellQuantity,
       buyQuantity, tradeType, count(*) AS copies, min(rule_number) AS first_rule, max(rule_number) AS last_rule
FROM rules GROUP BY ALL HAVING count(*) >= 2"""

RULE_SUBMIT_SQL = """WITH s AS (SELECT DISTINCT * FROM rule_requests),
ok AS (
  SELECT * FROM s WHERE tradeRule IS NOT NULL
    AND (tradeRule.sellPrice IS NULL OR NOT (isnan(tradeRule.sellPrice) OR isinf(tradeRule.sellPrice)))
    AND (tradeRule.buyPrice IS NULL OR NOT (isnan(tradeRule.buyPrice) OR isinf(tradeRule.buyPrice))))
SELECT (SELECT coalesce(max(rule_number), 0) FROM rule_store)
         + row_number() OVER (ORDER BY received_at, request_id) AS ruleNumber,
       request_id, coalesce(tradeRule.acctNumber, '') AS accountNumber, coalesce(tradeRule.symbol, '') AS symbol,
       coalesce(tradeRule.sellPrice, 0) AS sellPrice, coalesce(tradeRule.buyPrice, 0) AS buyPrice,
       coalesce(tradeRule.sellQuantity, 0) AS sellQuantity, coalesce(tradeRule.buyQuantity, 0) AS buyQuantity,
       CAST(coalesce(tradeRule.tradeType, 0) AS INTEGER) AS ruleType
FROM ok"""

QUOTE_FIELD_COVERAGE_SQL = _with(SOURCE_CTE, CLASSIFIED_CTE) + """SELECT key AS key_name, count(*) AS present,
       count(*) FILTER (WHERE json_type(msg_value, '$."' || key || '"') = 'NULL') AS null_values
FROM (SELECT msg_value, unnest(json_keys(msg_value)) AS key FROM cls WHERE reason IS NULL)
GROUP BY key"""

QUOTE_EVENTS_SQL = (_with(SOURCE_CTE, CLASSIFIED_CTE, _valid_cte(False)) +
                    f"SELECT topic, topic_partition, msg_offset, {_BATCH} AS batch_id, symbol, bid, ask, "
                    "quoteTimeStamp FROM valid")

WINDOW_FLATTEN_SQL = (_with(SOURCE_CTE, CLASSIFIED_CTE, _valid_cte(False), EVENTS_CTE, WINDOWS_CTE) +
                      'SELECT batch_id, start, "end", avgBid, minBid, maxBid, bidCount, avgAsk, minAsk, maxAsk, '
                      "askCount, symbol FROM stats")

RULE_APPEND_SQL = ("SELECT request_id, CAST(ruleNumber AS VARCHAR) AS ruleNumber FROM (" + RULE_SUBMIT_SQL + ")")

BY_QUERY: dict[str, str] = {
    "rule_append": RULE_APPEND_SQL,
    "quote_source": QUOTE_SOURCE_SQL,
    "quote_parse": QUOTE_PARSE_SQL,
    "quote_parse_compat": QUOTE_PARSE_COMPAT_SQL,
    "quote_rejects": QUOTE_REJECTS_SQL,
    "micro_batch": MICRO_BATCH_SQL,
    "rule_parse": RULE_PARSE_SQL,
    "rule_parse_compat": RULE_PARSE_COMPAT_SQL,
    "rule_rejects": RULE_REJECTS_SQL,
    "quote_redelivery": QUOTE_REDELIVERY_SQL,
    "quote_retries": QUOTE_RETRIES_SQL,
    "late_quotes": LATE_QUOTES_SQL,
    "watchlist_coverage": WATCHLIST_COVERAGE_SQL,
    "watchlist_filter": WATCHLIST_FILTER_SQL,
    "quote_stamp": QUOTE_STAMP_SQL,
    "vendor_quote_lag": VENDOR_QUOTE_LAG_SQL,
    "repeat_fetches": REPEAT_FETCHES_SQL,
    "rule_side": RULE_SIDE_SQL,
    "rule_from_request": RULE_FROM_REQUEST_SQL,
    "rules_per_account": RULES_PER_ACCOUNT_SQL,
    "duplicate_rules": DUPLICATE_RULES_SQL,
    "rule_submit": RULE_SUBMIT_SQL,
    "quote_field_coverage": QUOTE_FIELD_COVERAGE_SQL,
}
