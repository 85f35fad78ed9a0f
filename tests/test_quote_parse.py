from pyspark.sql import functions as F

from builders import quote_json, records
from quoteflow.functions.quotes import classify_quote_messages, parse_quotes, quote_rejects
from quoteflow.schemas import QUOTE_FIELD_NAMES

BASE = '"symbol":"AAPL","bid":10,"ask":11,"quoteTimeStamp":"2024-01-01T00:00:00"'

# Each case varies one valid message; the values are made up for the test.
CASES = [
    ("{" + BASE + "}", None),
    ("{" + BASE + ',"extra":"x"}', None),
    ('{"symbol":"AAPL","ask":11,"quoteTimeStamp":"2024-01-01T00:00:00"}', None),
    ('{"symbol":"AAPL","bid":0,"ask":11,"quoteTimeStamp":"2024-01-01T00:00:00"}', None),
    ('{"symbol":"AAPL","bid":10,"ask":NaN,"quoteTimeStamp":"2024-01-01T00:00:00"}', None),
    ('{"symbol":"AAPL","bid":null,"ask":11,"quoteTimeStamp":"2024-01-01T00:00:00"}', None),
    ('{"Symbol":"AAPL","bid":10,"ask":11,"quoteTimeStamp":"2024-01-01T00:00:00"}', "no_symbol"),
    ('{"symbol":null,"quoteTimeStamp":"2024-01-01T00:00:00"}', "no_symbol"),
    ('{"symbol":5,"quoteTimeStamp":"2024-01-01T00:00:00"}', "no_symbol"),
    ('{"symbol":"AAPL","bid":10,"ask":11}', "bad_timestamp"),
    ('{"symbol":"AAPL","bid":10,"ask":11,"quoteTimeStamp":"soon"}', "bad_timestamp"),
    ('{"symbol":"AAPL","bid":10,"ask":11,"quoteTimeStamp":""}', "bad_timestamp"),
    ('{"symbol":"AAPL","bid":10,"ask":11,"quoteTimeStamp":"2024-01-01T00:00:00Z"}', "bad_timestamp"),
    ('{"symbol":"AAPL","bid":10,"ask":11,"quoteTimeStamp":"2024-01-01 00:00:00"}', "bad_timestamp"),
    ('{"symbol":"AAPL","bid":10,"ask":11,"quoteTimeStamp":"2024-02-30T00:00:00"}', "bad_timestamp"),
    ('{"symbol":"AAPL","bid":10,"ask":11,"quoteTimeStamp":null}', "bad_timestamp"),
    ('{"symbol":"AAPL","bid":"1.5","ask":11,"quoteTimeStamp":"2024-01-01T00:00:00"}', "bad_field"),
    ('{"symbol":"AAPL","bid":"NaN","ask":11,"quoteTimeStamp":"2024-01-01T00:00:00"}', "bad_field"),
    ('{"symbol":"AAPL","shortName":5,"quoteTimeStamp":"2024-01-01T00:00:00"}', "bad_field"),
    ('{"symbol":"AAPL","bidSize":1.5,"quoteTimeStamp":"2024-01-01T00:00:00"}', "bad_field"),
    ('{"symbol":"AAPL","tradeable":"true","quoteTimeStamp":"2024-01-01T00:00:00"}', "bad_field"),
    ('{"symbol":"AAPL","ask":[1],"quoteTimeStamp":"2024-01-01T00:00:00"}', "bad_field"),
    ('{"symbol":"AAPL","bid":10,"ask"', "not_json"),
    ("", "not_json"),
    ("   ", "not_json"),
    (None, "not_json"),
    ("null", "not_json"),
    ("[]", "not_json"),
    ("{}", "no_symbol"),
    ("42", "not_json"),
]


def test_reasons(spark):
    df = records(spark, [(i, v, 0) for i, (v, _) in enumerate(CASES)])
    got = {r.msg_offset: r.reason for r in classify_quote_messages(df, keep=[]).collect()}
    for i, (value, want) in enumerate(CASES):
        assert got[i] == want, (value, got[i], want)


def test_values_and_compat(spark):
    df = records(spark, [(i, v, 0) for i, (v, _) in enumerate(CASES[:6])])
    rows = {r.msg_offset: r for r in parse_quotes(df).collect()}
    assert rows[0].bid == 10.0 and rows[0].ask == 11.0 and rows[0].symbol == "AAPL"
    assert rows[2].bid is None
    assert rows[3].bid == 0.0
    assert rows[4].ask != rows[4].ask  # NaN
    assert rows[5].bid is None
    assert str(rows[0].quoteTimeStamp) == "2024-01-01 00:00:00"
    compat = {r.msg_offset: r for r in parse_quotes(df, compat=True).collect()}
    assert compat[2].bid == 0.0 and compat[5].bid == 0.0
    assert compat[0].tradeable is False and compat[0].bidSize == 0
    assert compat[0].shortName is None


def test_parse_keeps_all_fields_in_order(spark):
    df = records(spark, [(0, "{" + BASE + "}", 0)])
    cols = parse_quotes(df).columns
    assert cols == ["topic", "topic_partition", "msg_offset", "arrival_ts"] + QUOTE_FIELD_NAMES


def test_text_kept_byte_for_byte(spark):
    value = quote_json(" aapl ", 1, 2, 0, shortName="Øresund é AB")
    row = parse_quotes(records(spark, [(0, value, 0)])).first()
    assert row.symbol == " aapl " and row.shortName == "Øresund é AB"


def test_parse_and_rejects_partition_every_record(spark):
    df = records(spark, [(i, v, 0) for i, (v, _) in enumerate(CASES)])
    good = {r.msg_offset for r in parse_quotes(df).select("msg_offset").collect()}
    bad = {r.msg_offset for r in quote_rejects(df).select("msg_offset").collect()}
    assert good.isdisjoint(bad) and good | bad == set(range(len(CASES)))
    kept = quote_rejects(df).filter(F.col("msg_offset") == 0).count()
    assert kept == 0
