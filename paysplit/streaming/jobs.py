"""Streaming jobs.  Each reads one source table as a stream of files and keeps a current table.

All four run with ``trigger(availableNow=True)`` by default: every file
present when the query starts is processed, in bounded micro-batches,
and progress is checkpointed, so a stopped query resumes where it stopped
and a finished one does nothing when started again.  Sinks are written from
``foreachBatch`` as replaceable groups (see ``groups``), so a replayed
batch changes nothing and late data is never dropped for being late.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from paysplit.operators import denials
from paysplit.plans import forecast as fc
from paysplit.plans.incremental import commit_lines
from paysplit.session import stored
from paysplit.settings import RunSettings
from paysplit.sources import roster
from paysplit.sources.catalogue import Tables, table_schema
from paysplit.streaming import groups

FORECAST_STREAM_COLUMNS = ["line_id", "partic_seq", "payout_id", "invoice_seq", "item_seq", "beneficiary_id",
                           "forecast_amount"]
DENIAL_STREAM_COLUMNS = ["line_id", "account_id", "partic_seq", "billed_value", "denied_value", "adjustment_kind",
                         "ref_time", "reason"]
UNBOUNDED = RunSettings(window_start=None, window_end=None)
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def _source(spark: SparkSession, name: str, path: str, files_per_batch: int) -> DataFrame:
    return spark.readStream.schema(table_schema(name)).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool = True):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def latest_versions(lines: DataFrame, key: str = "line_id", version: str = "updated_at") -> DataFrame:
    """One row per key: the version with the latest ``version`` time (ties: the greatest row)."""
    cols = [c for c in lines.columns if c != key]
    time = F.coalesce(F.col(version), F.lit("0001-01-01").cast("timestamp_ntz"))
    best = F.max(F.struct(time.alias("time"), F.struct(*cols).alias("row")))
    return lines.groupBy(key).agg(best.alias("_v")).select(key, "_v.row.*").select(*lines.columns)


# -- forecast ---------------------------------------------------------------------------------

def forecast_stream_load(spark: SparkSession, base: str, source: str, sink: str, checkpoint: str,
                         settings: RunSettings = UNBOUNDED, files_per_batch: int = 1,
                         available_now: bool = True, state_partitions: int | None = None):
    """Keep the forecast of every line current as line versions stream in from ``source``.

    The latest version of each line is kept in the streaming state store by
    a stateful aggregation in update mode (latest ``updated_at`` wins, so a
    re-delivered or older version never replaces a newer one).  Each
    micro-batch therefore receives exactly the lines whose current version
    changed, recomputes their forecast rows against the other tables read
    whole, and replaces those lines in ``sink/forecast``.  No batch rereads
    the history of the stream.

    One task handles each partition of the state, so their number should follow the size of a micro-batch.
    ``state_partitions`` sets it when the stream first starts; a resumed stream keeps the number it began with.  By
    default it is the session's number of shuffle partitions.
    """
    def deliver(lines: DataFrame, production: DataFrame, forecast: DataFrame, batch_id: int) -> None:
        groups.write_batch(forecast.select(*FORECAST_STREAM_COLUMNS), lines, f"{sink}/forecast", batch_id)

    return _forecast_stream(spark, base, source, deliver, checkpoint, settings, files_per_batch, available_now,
                            state_partitions)


def forecast_stream_runs(spark: SparkSession, base: str, source: str, store: str, checkpoint: str,
                         clock: Callable[[], dt.datetime], settings: RunSettings = UNBOUNDED, files_per_batch: int = 1,
                         available_now: bool = True, state_partitions: int | None = None):
    """The same forecast, with each micro-batch committed as a run of a forecast store beside the scheduled loads.

    The store's current snapshot takes the batches up by the time that ``clock`` gives when a batch is handled, and
    ``compact_runs`` folds them with all other runs.  A replayed batch that was committed is skipped.  Runs are named
    after the checkpoint folder, so a stream that starts anew needs a new one.
    """
    name = hashlib.sha256(checkpoint.encode()).hexdigest()[:12]

    def deliver(lines: DataFrame, production: DataFrame, forecast: DataFrame, batch_id: int) -> None:
        commit_lines(spark, store, f"stream-{name}-{batch_id:09d}", clock(), lines, production, forecast)

    return _forecast_stream(spark, base, source, deliver, checkpoint, settings, files_per_batch, available_now,
                            state_partitions)


def _forecast_stream(spark: SparkSession, base: str, source: str, deliver: Callable, checkpoint: str,
                     settings: RunSettings, files_per_batch: int, available_now: bool, state_partitions: int | None):
    """Forecast the lines whose latest version changed, and ``deliver`` each micro-batch."""
    t = Tables(spark, base)
    latest = latest_versions(_source(spark, "procedure_lines", source, files_per_batch))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = stored(batch, "line-versions")  # several writes read it
        production = fc.production_rows(batch, t.payouts, t.payout_batches, t.accounts, t.encounters)
        forecast = fc.forecast_stages(t, settings, rows=production).forecast
        deliver(batch.select("line_id"), production, forecast, batch_id)

    writer = latest.writeStream.outputMode("update").foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    before = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, state_partitions or before)
    try:
        query = writer.start()  # the stream goes on with the settings of this moment
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, before)
    if available_now:
        query.awaitTermination()
    return query


def current_forecast(spark: SparkSession, sink: str) -> DataFrame:
    return groups.current(spark, f"{sink}/forecast", ["line_id"]).select(*FORECAST_STREAM_COLUMNS)


# -- insurer denials --------------------------------------------------------------------------

RETURN_BUCKETS = 64


def denial_stream_ledger(spark: SparkSession, base: str, source: str, sink: str, checkpoint: str,
                         files_per_batch: int = 1, available_now: bool = True):
    """Keep each line's insurer denials (latest standing return, unbounded window) current.

    A batch lands its return lines under ``sink/returns``, partitioned by a
    hash bucket of the line, then recomputes the lines it touched and the
    lines of every return it reverses, since a reversal can bring an
    earlier return back.  Only the buckets of those lines are read back in
    full; whether a return stands is judged from a narrow column scan of
    every landed line.  Exact repeated lines stay repeated.
    """
    t = Tables(spark, base)
    schema = table_schema("return_denials")
    landed_schema = StructType(list(schema.fields) + [StructField("batch", LongType()),
                                                      StructField("bucket", LongType())])
    bucket = F.pmod(F.xxhash64("line_id"), F.lit(RETURN_BUCKETS))

    def handle(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("bucket", bucket).write.partitionBy("bucket").mode("overwrite")
         .parquet(f"{sink}/returns/batch={batch_id}"))
        landed = groups.accumulated(spark, f"{sink}/returns", landed_schema)
        reversed_ids = batch.select(F.col("reverses_return_id").alias("return_id")).filter(
            F.col("return_id").isNotNull())
        touched = (
            batch.select("line_id")
            .unionByName(landed.select("return_id", "line_id").join(reversed_ids, "return_id", "left_semi")
                         .select("line_id"))
            .filter(F.col("line_id").isNotNull()).distinct()
        )
        buckets = [r[0] for r in touched.select(bucket.alias("b")).distinct().collect()]
        lines = landed.filter(F.col("bucket").isin(buckets)).join(touched, "line_id", "left_semi")
        rows = denials.insurer_denials(lines.drop("bucket", "batch"), t.reference_codes,
                                       all_returns=landed.drop("bucket", "batch"))
        groups.write_batch(rows.select(*DENIAL_STREAM_COLUMNS), touched, f"{sink}/ledger", batch_id)

    return _run(_source(spark, "return_denials", source, files_per_batch), handle, checkpoint, available_now)


def current_denials(spark: SparkSession, sink: str) -> DataFrame:
    return groups.current(spark, f"{sink}/ledger", ["line_id"]).select(*DENIAL_STREAM_COLUMNS)


# -- rosters ----------------------------------------------------------------------------------

def roster_stream_current(spark: SparkSession, source: str, sink: str, checkpoint: str,
                          files_per_batch: int = 1, available_now: bool = True):
    """Keep each institution's current roster: its latest parsable delivery by (received_at, delivery_id).

    The latest delivery per institution is kept in the streaming state store
    (a stateful aggregation in update mode); each batch replaces the rosters
    of the institutions it updated.  Unparsable deliveries never become
    current and are written to ``sink/bad``.
    """
    feed = _source(spark, "roster_feed", source, files_per_batch)
    parsed = roster.parsed_deliveries(feed)
    good = parsed.filter(F.col("entries").isNotNull())
    latest = good.groupBy("institution_id").agg(F.max_by(
        F.struct("delivery_id", "received_at", "entries"), F.struct("received_at", "delivery_id")).alias("d"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("institution_id", F.col("d.delivery_id").alias("delivery_id"),
                            F.posexplode("d.entries").alias("position", "entry")).select(
            "institution_id", "delivery_id", F.col("position").cast("int").alias("position"),
            F.when(F.col("entry.cpf") == "", None).otherwise(F.col("entry.cpf")).alias("tax_id"))
        groups.write_batch(rows, batch.select("institution_id"), f"{sink}/roster", batch_id)

    writer = (latest.writeStream.outputMode("update").foreachBatch(handle)
              .option("checkpointLocation", f"{checkpoint}/current"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    bad = parsed.filter(F.col("entries").isNull()).select(
        "delivery_id", "institution_id", "received_at", F.lit("payload does not parse").alias("reason"))
    bad_writer = bad.writeStream.format("parquet").option("path", f"{sink}/bad").option(
        "checkpointLocation", f"{checkpoint}/bad")
    bad_query = (bad_writer.trigger(availableNow=True) if available_now
                 else bad_writer.trigger(processingTime="1 minute")).start()
    query = writer.start()
    if available_now:
        query.awaitTermination()
        bad_query.awaitTermination()
    return query


def current_rosters(spark: SparkSession, sink: str) -> DataFrame:
    return groups.current(spark, f"{sink}/roster", ["institution_id"]).select(
        "institution_id", "delivery_id", "position", "tax_id")


# -- payout batches ---------------------------------------------------------------------------

#: Payouts with neighbouring ids whose versions share one state.
STATE_PAYOUTS = 1024
#: A payout's latest version in a state.  The flags are 0 or 1; a payout outside all totals has none set.
PAYOUT_VERSION = np.dtype([(c, np.int64) for c in ("place", "time", "batch_id", "counts", "reversal", "has_value", "cents")])
NO_TIME = np.iinfo(np.int64).max
BATCH_DELTA = ("batch_id bigint, payouts bigint, released decimal(25,2), released_n bigint, reversals bigint, "
               "reversed decimal(25,2), reversed_n bigint")
TOTALS = ["batch_id", "payouts", "released", "released_n", "reversals", "reversed", "reversed_n"]


def _payout_versions(payouts: DataFrame) -> DataFrame:
    """The columns of ``PAYOUT_VERSION`` and ``ids``, the range of ids that share a state."""
    counts = F.col("released_at").isNotNull() & F.col("batch_id").isNotNull()
    return payouts.select(
        F.shiftright("payout_id", STATE_PAYOUTS.bit_length() - 1).alias("ids"),
        F.coalesce(F.col("payout_id").bitwiseAND(STATE_PAYOUTS - 1), F.lit(0)).alias("place"),
        F.col("updated_at").alias("time"),
        F.coalesce("batch_id", F.lit(0)).alias("batch_id"),
        counts.cast("long").alias("counts"),
        (counts & F.coalesce(F.col("status") == "E", F.lit(False))).cast("long").alias("reversal"),
        (counts & F.col("released_value").isNotNull()).cast("long").alias("has_value"),
        F.when(counts, (F.col("released_value") * 100).cast("long")).otherwise(0).alias("cents"),
    ).fillna(0, ["cents"])


def _payout_deltas(key, frames, state):
    """Keep the latest version of each payout in state and emit what the new ones change in the batch totals.

    A version counts toward its batch when it is released and has a batch.
    A newer version first withdraws what the previous one contributed,
    then adds its own; an older or equal version changes nothing.
    """
    import pandas as pd

    rows = pd.concat(list(frames), ignore_index=True)
    new = np.empty(len(rows), PAYOUT_VERSION)
    for name in PAYOUT_VERSION.names:
        new[name] = rows[name].to_numpy("datetime64[us]").view(np.int64) if name == "time" else rows[name].to_numpy()
    new["time"][rows["time"].isna()] = NO_TIME
    new = new[np.lexsort((new["time"], new["place"]))]
    new = new[np.append(new["place"][1:] != new["place"][:-1], True)]

    old = np.frombuffer(bytes(state.get[0]), PAYOUT_VERSION) if state.exists else new[:0]
    _, at, before = np.intersect1d(new["place"], old["place"], assume_unique=True, return_indices=True)
    stays = (new["time"][at] <= old["time"][before]) & (old["time"][before] != NO_TIME)
    new, gone = np.delete(new, at[stays]), before[~stays]
    if not len(new):
        return
    state.update((np.concatenate([np.delete(old, gone), new]).tobytes(),))
    changed = pd.DataFrame({
        name: np.concatenate([new[name], old[name][gone] * (1 if name == "batch_id" else -1)])
        for name in PAYOUT_VERSION.names[2:]})
    changed["reversed"], changed["reversed_n"] = (
        changed[c] * (changed["reversal"] != 0) for c in ("cents", "has_value"))
    counted = changed[changed["counts"] != 0].groupby("batch_id", as_index=False).sum()
    if len(counted):
        counted = counted.rename(columns={"counts": "payouts", "cents": "released", "has_value": "released_n",
                                          "reversal": "reversals"})
        yield counted[TOTALS]


def payout_batch_stream_totals(spark: SparkSession, source: str, sink: str, checkpoint: str,
                               files_per_batch: int = 1, available_now: bool = True):
    """Keep released totals per payout batch as payout versions stream in.

    Each payout's latest version lives in the streaming state store
    (``applyInPandasWithState``, one state for up to ``STATE_PAYOUTS``
    payouts with neighbouring ids).  A new version withdraws what the previous one contributed to
    its batch and adds its own, so a payout moving between batches or being
    reversed is accounted exactly.  Each micro-batch sums its deltas per
    payout batch and adds them to that batch's running totals; a batch left
    without released payouts disappears.  Totals are read as of the previous
    micro-batch, so a replayed micro-batch recomputes the same result.
    """
    from pyspark.sql.streaming.state import GroupStateTimeout

    payouts = _source(spark, "payouts", source, files_per_batch).select(
        "payout_id", "batch_id", "status", "released_at", "released_value", "updated_at")
    cents = ", ".join(f"{c} bigint" for c in TOTALS)
    deltas = _payout_versions(payouts).groupBy("ids").applyInPandasWithState(
        _payout_deltas, cents, "versions binary", "Append", GroupStateTimeout.NoTimeout)
    deltas = deltas.withColumns({c: F.expr(f"CAST({c} * 0.01BD AS decimal(25,2))") for c in ("released", "reversed")})

    def handle(batch: DataFrame, batch_id: int) -> None:
        change = stored(batch.groupBy("batch_id").agg(*[F.sum(c).alias(c) for c in TOTALS[1:]]), "batch-changes")
        before = groups.current_before(spark, f"{sink}/totals", ["batch_id"], batch_id, _totals_schema())
        merged = before.join(change.select("batch_id"), "batch_id", "left_semi").unionByName(change).groupBy(
            "batch_id").agg(*[F.sum(c).alias(c) for c in TOTALS[1:]])
        rows = merged.filter(F.col("payouts") > 0).select(
            "batch_id", *[F.col(c).cast(t) for c, t in zip(TOTALS[1:], ["bigint", "decimal(25,2)", "bigint", "bigint",
                                                                        "decimal(25,2)", "bigint"])])
        groups.write_batch(rows.select(*[F.col(c).alias(c) for c in TOTALS]), change.select("batch_id"),
                           f"{sink}/totals", batch_id)

    return _run(deltas, handle, checkpoint, available_now)


def _totals_schema() -> StructType:
    return StructType.fromDDL(BATCH_DELTA)


def current_batch_totals(spark: SparkSession, sink: str) -> DataFrame:
    """Current totals per payout batch; a sum with no non-NULL values reads as NULL."""
    cur = groups.current(spark, f"{sink}/totals", ["batch_id"])
    return cur.select(
        "batch_id", "payouts", F.when(F.col("released_n") > 0, F.col("released")).alias("released"),
        "reversals", F.when(F.col("reversed_n") > 0, F.col("reversed")).alias("reversed"))
