"""Live trading: quotes are published, rules accepted and orders sent, in one streaming query.

Fetched vendor quotes and rule submissions are two sources of the same query, so one
checkpoint holds how far both have been read. An order can't be recalled, so an arrival
batch is only analysed once it is final: when quotes and submissions have both passed its
end. Until then its quotes wait under ``state``, and no micro-batch reads more history than
the quotes still waiting, the rules, and one row of progress.

Under ``out_dir`` each micro-batch writes, in a folder of its own,

``quotes``   the published quote messages, unkeyed, as topic records;
``rules``    accepted submissions as rule table rows, in effect from the time they were received;
``replies``  the rule number given to each accepted submission;
``rejects``  the other submissions with the reason;
``orders``   the orders of the batches that became final, with their unkeyed JSON message.

A micro-batch that is run again after a crash finds the state its predecessor left and
replaces its own folders, so nothing is lost or repeated, wherever the job stopped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quoteflow.functions.rules import RULE_COLUMNS, parse_rules
from quoteflow.operators.batches import batch_id
from quoteflow.plans import pipeline as P
from quoteflow.plans.orders import publish_orders
from quoteflow.plans.rules import RULE_TABLE_SCHEMA, classify_submissions, rule_table_rows, stored_rules, stored_rules_of
from quoteflow.plans.vendor import QUOTE_TOPIC, as_topic_records, ingest
from quoteflow.schemas import ORDER_COLUMNS, QUOTE_MESSAGES
from quoteflow.sources import tables
from quoteflow.storage import read_if_present, run_dir
from quoteflow.streaming.sources import stream_table

ORDER_TOPIC = "orders"
ORDER_SCHEMA = ("batch_id BIGINT, rule_number BIGINT, quote_symbol STRING, accountNumber STRING, symbol STRING, "
                "quantity BIGINT, price DOUBLE, orderType STRING, msg_key STRING, msg_value STRING")
WAITING_SCHEMA = "batch_id BIGINT, symbol STRING, bid DOUBLE, ask DOUBLE, quoteTimeStamp TIMESTAMP"
# Batches below final_before are final and their orders sent; late_quotes arrived after that.
PROGRESS_SCHEMA = ("epoch_id BIGINT, quotes_to TIMESTAMP, submissions_to TIMESTAMP, last_rule BIGINT, "
                   "final_before BIGINT, late_quotes BIGINT")

# Name of the orders folder that is written when the input has ended.
LAST = -1


class LiveTrading:
    """The ``foreachBatch`` function of the live job, and the commands to start and end it.

    ``watchlist`` and ``rule_store`` are the tables at the start; from then on this job is
    the only one that adds rules. ``max_delay`` is how much later than a quote a submission
    of the same time may land, and the other way round: a source that is quiet for longer no
    longer holds orders back. None waits for both sources without limit. What lands later
    still is published and stored as usual, but batches already final stay as they are: late
    quotes only count in the progress, and late rules apply from the next open batch.

    With ``kafka`` (the options of Spark's Kafka sink) quotes and orders also go to the topics
    ``quotes.live`` and ``orders``; there a micro-batch that is run again sends its messages again.
    """

    def __init__(self, out_dir: str, watchlist: DataFrame, rule_store: DataFrame,
                 max_delay: dt.timedelta | None = dt.timedelta(seconds=10), kafka: dict[str, str] | None = None):
        self.out_dir = out_dir.rstrip("/")
        self.watchlist = watchlist
        self.rule_store = rule_store
        self.max_delay = max_delay
        self.kafka = kafka

    def start(self, vendor: DataFrame, requests: DataFrame, checkpoint: str,
              trigger: dict | None = None) -> StreamingQuery:
        """Start the job over streams of vendor quotes and rule submissions. The ids of
        submissions seen so far are kept in the query's state, so each is stored once."""
        if read_if_present(vendor.sparkSession, f"{self.out_dir}/orders/epoch_id={LAST}", ORDER_SCHEMA) is not None:
            raise ValueError(f"the input of {self.out_dir} has ended; start again with a new folder")
        landed = vendor.select(F.struct("*").alias("quote")).unionByName(
            requests.dropDuplicates(["request_id"]).select(F.struct("*").alias("request")), allowMissingColumns=True)
        return (landed.writeStream.foreachBatch(self).option("checkpointLocation", checkpoint)
                .trigger(**(trigger or {"processingTime": "1 second"})).start())

    def __call__(self, landed: DataFrame, epoch_id: int) -> None:
        spark = landed.sparkSession
        before = self._progress(spark, epoch_id)
        landed = landed.persist()
        try:
            quotes_to, submissions_to, submissions = landed.agg(
                F.max("quote.fetched_at"), F.max("request.received_at"), F.count("request")).first()
            last_rule = before.last_rule
            if submissions:
                last_rule = self.answer(landed.where("request is not null").select("request.*"), last_rule, epoch_id)
            if quotes_to is not None:
                self.publish(landed.where("quote is not null").select("quote.*"), epoch_id)
        finally:
            landed.unpersist()
        quotes_to = _latest(before.quotes_to, quotes_to)
        submissions_to = _latest(before.submissions_to, submissions_to)
        final_before = max(before.final_before, self._final_before(spark, quotes_to, submissions_to))

        waiting = _read(spark, f"{self._state(epoch_id - 1)}/waiting", WAITING_SCHEMA) if epoch_id else None
        new = read_if_present(spark, f"{self.out_dir}/quotes/epoch_id={epoch_id}", _ddl(QUOTE_MESSAGES))
        late = 0
        if new is not None:
            events = P.quote_events(new, QUOTE_TOPIC).select("batch_id", "symbol", "bid", "ask", "quoteTimeStamp")
            late = events.where(F.col("batch_id") < before.final_before).count()
            events = events.where(F.col("batch_id") >= before.final_before)
            waiting = events if waiting is None else waiting.unionByName(events)
        if waiting is None:
            waiting = spark.createDataFrame([], WAITING_SCHEMA)
        if final_before > before.final_before:
            self.send(waiting.where(F.col("batch_id") < final_before), epoch_id)
        _write(waiting.where(F.col("batch_id") >= final_before), f"{self._state(epoch_id)}/waiting")
        progress = (epoch_id, quotes_to, submissions_to, last_rule, final_before, before.late_quotes + late)
        _write(spark.createDataFrame([progress], PROGRESS_SCHEMA), f"{self._state(epoch_id)}/progress")

    def answer(self, requests: DataFrame, last_rule: int, epoch_id: int) -> int:
        """Store, number and answer new submissions; returns the last rule number given out.
        Rules are written before their replies, so every number sent belongs to a stored rule."""
        spark = requests.sparkSession
        requests = classify_submissions(requests)
        stored = stored_rules(requests.where("reason is null"), last_rule, carry=["received_at"])
        path = f"{self.out_dir}/rules/epoch_id={epoch_id}"
        _write(rule_table_rows(stored, F.col("received_at")), path)
        rules = _read(spark, path, RULE_TABLE_SCHEMA)
        _write(rules.select("request_id", F.col("rule_number").cast("string").alias("reply")),
               f"{self.out_dir}/replies/epoch_id={epoch_id}")
        _write(requests.where("reason is not null").select("request_id", "received_at", "reason"),
               f"{self.out_dir}/rejects/epoch_id={epoch_id}")
        return rules.agg(F.max("rule_number")).first()[0] or last_rule

    def publish(self, vendor: DataFrame, epoch_id: int) -> None:
        """Publish the watchlist's quotes as unkeyed messages."""
        path = f"{self.out_dir}/quotes/epoch_id={epoch_id}"
        _write(as_topic_records(ingest(vendor, self.watchlist)), path)
        if self.kafka:
            (_read(vendor.sparkSession, path, _ddl(QUOTE_MESSAGES)).select(F.col("msg_value").alias("value"))
             .write.format("kafka").options(**self.kafka).option("topic", QUOTE_TOPIC).save())

    def send(self, quotes: DataFrame, epoch_id: int) -> None:
        """Send the orders of final batches, given all their quotes."""
        spark = quotes.sparkSession
        fired = P.with_order_message(P.orders(quotes, self._rules(spark), by_stored_at=True))
        path = f"{self.out_dir}/orders/epoch_id={epoch_id}"
        _write(fired.select(*ORDER_COLUMNS, F.lit(None).cast("string").alias("msg_key"),
                            F.col("order_json").alias("msg_value")), path)
        if self.kafka:
            publish_orders(_read(spark, path, ORDER_SCHEMA), path, "kafka", self.kafka | {"topic": ORDER_TOPIC})

    def end_input(self, spark: SparkSession) -> None:
        """Send the orders of the batches still open. Call it when the query has stopped and
        nothing more will ever land; the job can't be started on this folder again."""
        reached = [p for slot in (0, 1)
                   if (p := read_if_present(spark, f"{self._state(slot)}/progress", PROGRESS_SCHEMA)) is not None]
        if reached:
            last = max(p.first().epoch_id for p in reached)
            self.send(_read(spark, f"{self._state(last)}/waiting", WAITING_SCHEMA), LAST)

    def _state(self, epoch_id: int) -> str:
        """Two folders in turn: a micro-batch reads its predecessor's and replaces the one before that."""
        return f"{self.out_dir}/state/slot={epoch_id % 2}"

    def _progress(self, spark: SparkSession, epoch_id: int) -> Row:
        if epoch_id == 0:
            top = self.rule_store.agg(F.coalesce(F.max("rule_number"), F.lit(0))).first()[0]
            return Row(quotes_to=None, submissions_to=None, last_rule=top, final_before=-2**63, late_quotes=0)
        found = _read(spark, f"{self._state(epoch_id - 1)}/progress", PROGRESS_SCHEMA).first()
        if found.epoch_id != epoch_id - 1:
            raise ValueError(f"{self.out_dir} holds the state of micro-batch {found.epoch_id}, not of {epoch_id - 1}")
        return found

    def _final_before(self, spark: SparkSession, quotes_to: dt.datetime | None,
                      submissions_to: dt.datetime | None) -> int:
        """The first batch that is still open, given how far each source has come."""
        if self.max_delay is not None:
            newest = _latest(quotes_to, submissions_to)
            if newest is not None:
                quotes_to = _latest(quotes_to, newest - self.max_delay)
                submissions_to = _latest(submissions_to, newest - self.max_delay)
        if quotes_to is None or submissions_to is None:
            return -2**63
        reached = spark.createDataFrame([(min(quotes_to, submissions_to),)], "t TIMESTAMP")
        return reached.select(batch_id(F.col("t"))).first()[0]

    def _rules(self, spark: SparkSession) -> DataFrame:
        """The store's valid rules and every submission accepted so far, as it was given."""
        rules = parse_rules(self.rule_store)
        accepted = read_if_present(spark, f"{self.out_dir}/rules", RULE_TABLE_SCHEMA)
        if accepted is None:
            return rules
        submitted = stored_rules_of(accepted, carry=["stored_at"]).withColumnsRenamed(
            {"ruleNumber": "rule_number", "ruleType": "tradeType"})
        return rules.unionByName(submitted.select(*RULE_COLUMNS))


def _latest(a: dt.datetime | None, b: dt.datetime | None) -> dt.datetime | None:
    return max((t for t in (a, b) if t is not None), default=None)


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def _ddl(schema) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)


def read_sent_orders(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every order sent so far."""
    found = read_if_present(spark, f"{out_dir}/orders", ORDER_SCHEMA)
    return (spark.createDataFrame([], ORDER_SCHEMA) if found is None else found).select(*ORDER_COLUMNS)


def start_landed(spark: SparkSession, data_dir: str, out_dir: str, trigger: dict | None = None,
                 **options) -> tuple[LiveTrading, StreamingQuery]:
    """Start live trading over the tables that land in ``data_dir``; its checkpoint is kept in ``out_dir``."""
    job = LiveTrading(out_dir, tables.watchlist(spark, data_dir), tables.rule_store(spark, data_dir), **options)
    query = job.start(stream_table(spark, data_dir, "vendor_quotes"), stream_table(spark, data_dir, "rule_requests"),
                      f"{job.out_dir}/_checkpoint", trigger)
    return job, query


def live_trading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole system over the landed vendor quotes and rule submissions and return the orders it sent."""
    out = run_dir(spark, "live-trading")
    job, query = start_landed(spark, data_dir, out, trigger={"availableNow": True}, max_delay=None)
    query.awaitTermination()
    job.end_input(spark)
    return read_sent_orders(spark, out)
