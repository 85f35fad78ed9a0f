"""Order messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def encode_order() -> Column:
    """Five-key order JSON (accountNumber, symbol, quantity, price, orderType),
    in this order, null fields omitted."""
    return F.to_json(F.struct("accountNumber", "symbol", "quantity", "price", "orderType"))


ORDER_MESSAGE_SCHEMA = ("accountNumber STRING, symbol STRING, quantity BIGINT, "
                        "price DOUBLE, orderType STRING")


def decode_order(text: Column) -> Column:
    """Parse an order message back into its five typed values."""
    return F.from_json(text, ORDER_MESSAGE_SCHEMA)
