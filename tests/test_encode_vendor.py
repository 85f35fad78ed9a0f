import datetime as dt

from pyspark.sql import functions as F

from quoteflow.functions.orders import decode_order, encode_order
from quoteflow.functions.quotes import conform_vendor_quotes, parse_quotes
from quoteflow.plans.vendor import as_topic_records, encoded_quotes, on_watchlist
from quoteflow.schemas import CONFORMED_FIELDS, VENDOR_QUOTES, WATCHLIST


def _vendor(spark, rows):
    """rows: dicts of vendor fields; the rest are null. Values are made up for the test."""
    names = [f.name for f in VENDOR_QUOTES.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], VENDOR_QUOTES)


def _vrows():
    t = dt.datetime(2026, 3, 2, 14, 30, 1, 987654)
    return [
        {"fetch_id": 1, "fetched_at": t, "symbol": "AAPL", "shortName": "Ünïcode \"quoted\" Co", "bid": 24.19,
         "ask": 1.0e7, "bidSize": 300, "tradeable": True, "regularMarketTime": 1772462017, "marketState": "REGULAR"},
        {"fetch_id": 2, "fetched_at": t, "symbol": " aapl ", "bid": None, "ask": 0.1 + 0.2, "tradeable": False},
        {"fetch_id": 3, "fetched_at": t + dt.timedelta(seconds=1), "symbol": "IBM", "regularMarketTime": 0},
        {"fetch_id": 4, "fetched_at": t, "symbol": "AAPL", "bid": -0.5, "averageDailyVolume3Month": 123456789.125},
    ]


def test_normalize_default_and_compat(spark):
    v = _vendor(spark, _vrows())
    rows = {r.fetch_id: r for r in conform_vendor_quotes(v).collect()}
    assert rows[1].preMarketPrice is None and rows[2].bid is None and rows[1].shortName.startswith("Ü")
    assert len(conform_vendor_quotes(v).columns) == 1 + len(CONFORMED_FIELDS)
    comp = {r.fetch_id: r for r in conform_vendor_quotes(v, compat=True).collect()}
    assert comp[2].bid == 0.0 and comp[3].shortName == "" and comp[3].tradeable is False
    assert comp[1].preMarketTime == 0 and comp[1].bid == 24.19


def test_encode_then_parse_is_identity(spark):
    v = _vendor(spark, _vrows())
    enc = encoded_quotes(v)
    stamps = {r.fetch_id: r.quoteTimeStamp for r in enc.collect()}
    assert stamps[1] == dt.datetime(2026, 3, 2, 14, 30, 1)
    back = parse_quotes(as_topic_records(enc)).collect()
    assert len(back) == 4
    conformed = {r.fetch_id: r for r in conform_vendor_quotes(v).collect()}
    for r in back:
        c = conformed[r.msg_offset]
        for n, _ in CONFORMED_FIELDS:
            assert getattr(r, n) == getattr(c, n), n
        assert r.quoteTimeStamp == stamps[r.msg_offset]
    first = enc.filter("fetch_id = 1").first().msg_value
    assert first.startswith('{"symbol":"AAPL"') and first.endswith('"quoteTimeStamp":"2026-03-02T14:30:01"}')
    assert "preMarketPrice" not in first


def test_watchlist_semi_join(spark):
    v = _vendor(spark, _vrows())
    wl = spark.createDataFrame([(1, "AAPL"), (2, "IBM"), (3, "AAPL")], WATCHLIST)
    got = sorted(r.fetch_id for r in on_watchlist(v, wl).collect())
    assert got == [1, 3, 4]


def test_order_encode_round_trip(spark):
    rows = [("A1", "Q:XYZ", 5, 60.0, "BUY"), (None, "X", -3, 1e-7, "SELL"), ("é\"", "Y", 2, 1.0e7, "BUY")]
    df = spark.createDataFrame(rows, "accountNumber STRING, symbol STRING, quantity BIGINT, price DOUBLE, orderType STRING")
    out = df.select(encode_order().alias("j"))
    texts = [r.j for r in out.collect()]
    assert texts[0] == '{"accountNumber":"A1","symbol":"Q:XYZ","quantity":5,"price":60.0,"orderType":"BUY"}'
    assert texts[1].startswith('{"symbol":"X"')
    back = [tuple(r.o) for r in out.select(decode_order(F.col("j")).alias("o")).collect()]
    assert back == rows
