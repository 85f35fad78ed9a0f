"""quoteflow: market quote analytics and trade-rule evaluation on Apache Spark.

Quotes arrive as JSON messages on quote topics. quoteflow parses and
validates them, cuts them into 5-second arrival batches, computes sliding
window bid/ask statistics and per-symbol moving averages, and tests those
averages against customers' stored price rules to emit BUY and SELL orders.
The same DataFrame functions serve historical replay over landed tables and
Structured Streaming over live topics or landing folders.
"""

__version__ = "0.1.0"
