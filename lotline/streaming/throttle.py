"""The request limiter as a Structured Streaming job over an arriving request log.

Rows are read with a declared schema and copies dropped by ``event_id`` within
the watermark. Requests may arrive up to the late tolerance after their timestamp, so a client's new requests are appended to a
list in its state, until a timer tells that the watermark has passed them. They are then
decided in (ts, event_id) order: the output equals the batch replay. Timers end on full steps of five minutes, so that a
request is carried over a few times at most, however often batches run, and a client without new or due requests
costs nothing. A bucket idle for ``burst / rate`` seconds is full, and its state is dropped by a timer. Once a finite log has ended,
:func:`drain` decides the requests that still wait in the saved state. A file sink plus the
checkpoint make a restart neither lose nor repeat output rows.
"""

from __future__ import annotations

import math
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from lotline.config import DEFAULT_RULES, RollRules
from lotline.operators.throttle import (
    DECISION_SCHEMA,
    WALK_SCHEMA,
    bucket_walk,
    client_key,
    decisions_from_walk,
)

# The Pandas functions below run on executors; ship this module's code with
# them so workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

REQUEST_LOG_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("forwarded_for", T.StringType()),
        T.StructField("real_ip", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("path", T.StringType()),
    ]
)

BUCKET_STATE = "tokens double, last_us long"
WAITING_STATE = "event_id long, ts_us long"
STEP_MS = 300_000

# The state store that keeps each entry of a client's state by itself.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"


def _decide(client: str, requests: list[tuple[int, int]], rate: float, burst: float, tokens, last_us):
    """Decisions of one client's (event_id, ts_us) in order, and the bucket after them."""
    ts_us = [r[1] for r in requests]
    allowed, remaining, retry, tokens, last_us = bucket_walk(ts_us, rate, burst, tokens, last_us)
    decisions = pd.DataFrame(
        {
            "event_id": [r[0] for r in requests],
            "client_key": client,
            "ts_us": ts_us,
            "allowed": allowed,
            "remaining": remaining,
            "retry_after": retry,
        }
    )
    return decisions, tokens, last_us


class Buckets(StatefulProcessor):
    """The token bucket of each client, and the requests that wait for the watermark."""

    def __init__(self, rate: float, burst: float) -> None:
        self.rate, self.burst = rate, burst
        self.gap_us = math.ceil(burst / rate * 1e6) if rate > 0 else 0

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.bucket = handle.getValueState("bucket", BUCKET_STATE)
        self.waiting = handle.getListState("waiting", WAITING_STATE)

    def _wake_after(self, ts_us: int) -> None:
        """Have the timer run once the watermark has passed the step of a request."""
        self.handle.registerTimer((ts_us // 1000 // STEP_MS + 1) * STEP_MS)

    def handleInputRows(self, key, rows, timerValues):
        new = [row for pdf in rows for row in zip(pdf["event_id"].tolist(), pdf["ts_us"].tolist())]
        self.waiting.appendList(new)
        self._wake_after(min(us for _, us in new))
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        watermark_ms = timerValues.getCurrentWatermarkInMs()
        passed_us = watermark_ms // STEP_MS * STEP_MS * 1000
        requests = sorted(self.waiting.get(), key=lambda r: (r[1], r[0]))
        ready = [tuple(r) for r in requests if r[1] < passed_us]
        later = [tuple(r) for r in requests[len(ready) :]]
        tokens, last_us = self.bucket.get() if self.bucket.exists() else (None, None)
        if ready:
            decisions, tokens, last_us = _decide(key[0], ready, self.rate, self.burst, tokens, last_us)
            if later:
                self.waiting.put(later)
            else:
                self.waiting.clear()
            yield decisions
        if later:
            self._wake_after(later[0][1])
        full_ms = 0 if last_us is None else (last_us + self.gap_us) // 1000 + 1
        if full_ms <= watermark_ms:
            self.bucket.clear()  # a missing bucket is a full one
        else:
            self.bucket.update((float(tokens), int(last_us)))
            self.handle.registerTimer(full_ms)

    def close(self) -> None:
        """Nothing is held open."""


def throttle_stream(events: DataFrame, rules: RollRules = DEFAULT_RULES) -> DataFrame:
    """Streaming decisions for a streaming request log (declared schema)."""
    keyed = (
        events.withWatermark("ts", rules.late_tolerance)
        .dropDuplicatesWithinWatermark(["event_id"])
        .select("event_id", "ts", client_key().alias("client_key"), F.unix_micros("ts").alias("ts_us"))
    )
    walked = keyed.groupBy("client_key").transformWithStateInPandas(
        Buckets(rules.rate_per_sec, rules.burst), WALK_SCHEMA, "Append", "EventTime"
    )
    return decisions_from_walk(walked)


def start_throttle_stream(
    spark: SparkSession,
    source: str,
    location: str,
    rules: RollRules = DEFAULT_RULES,
    available_now: bool = True,
):
    """Start the stream over the Parquet files arriving at ``source``, a folder or a path pattern.

    A batch takes every file that has arrived. Files are told apart in time only by when they were last changed, which
    is often the same for many; read one by one, an early one could come after the watermark had passed its requests.
    Output goes to ``location/out``, the checkpoint to ``location/checkpoint``.
    """
    events = spark.readStream.schema(REQUEST_LOG_SCHEMA).parquet(source)
    writer = (
        throttle_stream(events, rules)
        .writeStream.format("parquet")
        .option("path", f"{location}/out")
        .option("checkpointLocation", f"{location}/checkpoint")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    before = spark.conf.get(_STATE_STORE_SETTING)
    spark.conf.set(_STATE_STORE_SETTING, STATE_STORE)
    try:
        return writer.start()  # the query keeps the settings that it starts with
    finally:
        spark.conf.set(_STATE_STORE_SETTING, before)


def _waiting_decisions(rate: float, burst: float):
    """A ``mapInPandas`` function over saved buckets: decides the requests waiting in each."""

    def run(batches):
        for pdf in batches:
            for client, tokens, last_us, ids, stamps in pdf.itertuples(index=False):
                requests = sorted(zip(ids.tolist(), stamps.tolist()), key=lambda r: (r[1], r[0]))
                known = not pd.isna(tokens)
                yield _decide(client, requests, rate, burst, tokens if known else None, int(last_us) if known else None)[0]

    return run


def drain(spark: SparkSession, location: str, rules: RollRules = DEFAULT_RULES) -> DataFrame:
    """Every decision of a stream whose input has ended.

    Requests within the late tolerance of the newest timestamp still wait for the
    watermark then. They are read from the stream's saved state and decided
    from each client's bucket there; everything else is what the stream wrote.
    """
    emitted = spark.read.schema(DECISION_SCHEMA).parquet(f"{location}/out")
    state = spark.read.format("statestore").option("path", f"{location}/checkpoint")
    buckets = state.option("stateVarName", "bucket").load().select("key.client_key", "value.*")
    waiting = state.option("stateVarName", "waiting").load().select("key.client_key", "list_element.*")
    waiting = waiting.groupBy("client_key").agg(F.collect_list(F.struct("event_id", "ts_us")).alias("rows"))
    waiting = waiting.select("client_key", F.col("rows.event_id").alias("ids"), F.col("rows.ts_us").alias("stamps"))
    waiting = waiting.join(buckets, "client_key", "left").select("client_key", "tokens", "last_us", "ids", "stamps")
    decided = waiting.mapInPandas(_waiting_decisions(rules.rate_per_sec, rules.burst), WALK_SCHEMA)
    return emitted.unionByName(decisions_from_walk(decided))


def run_throttle_stream(
    spark: SparkSession, source: str, location: str, rules: RollRules = DEFAULT_RULES
) -> DataFrame:
    """Run the stream over everything now at ``source`` and return every decision."""
    query = start_throttle_stream(spark, source, location, rules, available_now=True)
    query.awaitTermination()
    return drain(spark, location, rules)
