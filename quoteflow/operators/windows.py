"""Sliding-window statistics and moving averages per batch and symbol.

Windows are ``[start, start + length)`` with ``start`` a whole multiple of
the slide, so a quote lies in ``length / slide`` windows. A window exists
only where the batch has a quote in it. The moving average of a batch and
symbol is the unweighted mean of that batch's window means, not the mean of
its quotes.

Both aggregations run with Spark's partial (map-side) aggregation, so a hot
symbol is pre-aggregated in every task before the shuffle; nothing is
repartitioned by symbol by hand.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.functions.timefmt import MICROS_PER_SECOND

WINDOW_SECONDS = 3
SLIDE_SECONDS = 1

STAT_COLUMNS = ["avgBid", "minBid", "maxBid", "bidCount", "avgAsk", "minAsk", "maxAsk", "askCount"]


def explode_windows(quotes: DataFrame, time_col: str = "quoteTimeStamp",
                    length_seconds: int = WINDOW_SECONDS,
                    slide_seconds: int = SLIDE_SECONDS) -> DataFrame:
    """One row per quote and window holding it, with the window's ``start``."""
    length = length_seconds * MICROS_PER_SECOND
    slide = slide_seconds * MICROS_PER_SECOND
    n = -(-length_seconds // slide_seconds)
    t = F.unix_micros(F.col(time_col))
    last_start = t - F.pmod(t, F.lit(slide))
    starts = F.array(*[last_start - F.lit(k * slide) for k in range(n)])
    exploded = quotes.withColumn("_start", F.explode(starts))
    # With a slide that does not divide the length, the oldest candidate can
    # end at or before the quote; drop it.
    if length_seconds % slide_seconds:
        exploded = exploded.filter(F.col("_start") + F.lit(length) > t)
    return exploded.withColumn("start", F.timestamp_micros(F.col("_start"))).drop("_start")


def window_stats(quotes: DataFrame, keys: Sequence[str] = ("batch_id",),
                 time_col: str = "quoteTimeStamp",
                 length_seconds: int = WINDOW_SECONDS,
                 slide_seconds: int = SLIDE_SECONDS) -> DataFrame:
    """Per key, symbol and window: mean, least, greatest and count of the
    non-null bids and asks. NaN ranks above every number (it makes the mean
    and maximum NaN, not the minimum)."""
    w = explode_windows(quotes.select(*keys, "symbol", "bid", "ask", time_col),
                        time_col, length_seconds, slide_seconds)
    return summarise_windows(w, keys, length_seconds)


def summarise_windows(placed: DataFrame, keys: Sequence[str] = (),
                      length_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """The statistics of :func:`window_stats` over quotes that :func:`explode_windows` has placed."""
    keys = list(keys)
    stats = placed.groupBy(*keys, "symbol", "start").agg(
        F.avg("bid").alias("avgBid"), F.min("bid").alias("minBid"),
        F.max("bid").alias("maxBid"), F.count("bid").alias("bidCount"),
        F.avg("ask").alias("avgAsk"), F.min("ask").alias("minAsk"),
        F.max("ask").alias("maxAsk"), F.count("ask").alias("askCount"),
    )
    end = F.timestamp_micros(F.unix_micros("start") + F.lit(length_seconds * MICROS_PER_SECOND))
    return stats.select(*keys, "symbol", "start", end.alias("end"), *STAT_COLUMNS)


def window_means(quotes: DataFrame, keys: Sequence[str] = ("batch_id",),
                 time_col: str = "quoteTimeStamp",
                 length_seconds: int = WINDOW_SECONDS,
                 slide_seconds: int = SLIDE_SECONDS) -> DataFrame:
    """Only the window means a moving average needs (avgBid, avgAsk)."""
    keys = list(keys)
    w = explode_windows(quotes.select(*keys, "symbol", "bid", "ask", time_col),
                        time_col, length_seconds, slide_seconds)
    return w.groupBy(*keys, "symbol", "start").agg(
        F.avg("bid").alias("avgBid"), F.avg("ask").alias("avgAsk"))


def moving_average(windows: DataFrame, keys: Sequence[str] = ("batch_id",),
                   bid_from_ask: bool = False) -> DataFrame:
    """Per key and symbol, the unweighted mean of the window means.

    Windows whose mean is null are skipped; a NaN window mean makes the
    result NaN. With ``bid_from_ask`` the bid average is filled from the ask
    average, reproducing the legacy engine's output.
    """
    keys = list(keys)
    avgs = windows.groupBy(*keys, "symbol").agg(
        F.avg("avgBid").alias("avgBidPrice"), F.avg("avgAsk").alias("avgAskPrice"))
    if bid_from_ask:
        avgs = avgs.withColumn("avgBidPrice", F.col("avgAskPrice"))
    return avgs.select(*keys, "symbol", "avgBidPrice", "avgAskPrice")


def moving_averages_from_quotes(quotes: DataFrame, keys: Sequence[str] = ("batch_id",),
                                bid_from_ask: bool = False,
                                length_seconds: int = WINDOW_SECONDS,
                                slide_seconds: int = SLIDE_SECONDS) -> DataFrame:
    return moving_average(window_means(quotes, keys, length_seconds=length_seconds,
                                       slide_seconds=slide_seconds),
                          keys, bid_from_ask=bid_from_ask)


def average_preview(averages: DataFrame, rows: int = 20,
                    keys: Sequence[str] = ("batch_id",)) -> DataFrame:
    """Per key, the ``rows`` averages with the smallest symbols in code point
    order, numbered from 1. Spark plans the rank filter as a group limit
    below the shuffle, so each task keeps at most ``rows`` per batch."""
    from pyspark.sql import Window

    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(F.col("symbol").asc())
    ranked = averages.withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= rows).select(
        *keys, "rank", "symbol", "avgBidPrice", "avgAskPrice")
