"""Streaming health states, anomaly alerts and verdicts.

Measurements arrive as a stream (for example files landing in a folder, in
``received_at`` order).  Late rows and corrected re-sends change the
baselines, rules and states of the rows after them, so each micro-batch
recomputes the series it touches from the earliest period of timestamps it
delivers rows for:

1. the stored rows of the series from that period on are merged with the
   batch's rows by the canonical-row choice;
2. they get positions after the rows of earlier periods, and are analysed
   together with the last ``lookback`` of those as read-only context, which
   is all the look-back the baselines and the 30-row severe run need;
3. a summary per series and period holds its row, state and rule counts and
   its first anomaly.  The summaries of earlier periods give the first position;
   all of a series' summaries give its verdict.

Stored rows hold their warning state only.  Whether any other row is GREEN or
RECOVERING depends on the first anomaly of its series, which the summaries tell
whoever reads the rows, so a batch goes through its rows once.  All rows travel
by series and period: one exchange brings together a period's stored rows, its new
rows and what the summaries say about it.

A batch stores the rows it analysed in a few parts by series hash, however widely
their timestamps are spread, and each summary names the batch that holds its period's current rows.
A later batch reads only the parts that its periods name, so the cost of in-order
deliveries does not depend on the history before them; a late row costs the periods
after it.

A batch writes its rows, summaries and state changes under one version name and
marks that version last, so a batch that stops part-way is invisible.  The name
holds the stream and the batch number: a batch that is replayed after a restart
is skipped, and a new stream may go on from the same stored rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..config import BLACKOUT, GREEN, RECOVERING, RED, RULE_LABELS, YELLOW, SeriesLayout, Settings, DEFAULT
from ..operators import verdicts
from ..operators.analysis import flag_rows, lookback_rows
from ..operators.features import FEATURE_COLUMNS
from ..operators.rules import rule_column
from ..operators.series import POS, best_first, floor_div, usable_rows
from ..session import work_dir
from ..sources import store, tables

#: Timestamps per period, and parts by series hash.  Both must stay the same for a state folder.
PERIOD = 1024
BUCKETS = 16

DELIVERY_COLUMNS = [f.name for f in tables.DELIVERY_SCHEMA.fields]
RULE_COLUMNS = [rule_column(label) for label in RULE_LABELS]
ROW_COLUMNS = [*DELIVERY_COLUMNS, *FEATURE_COLUMNS, "anomaly_flag", "anomaly_reason", "state", *RULE_COLUMNS, POS]
STORED_COLUMNS = [c if c != "state" else "warning_state" for c in ROW_COLUMNS] + ["previous_state"]
BATCH = "batch"
COUNT_COLUMNS = ["total_count", "fail_count", "critical_count", "warning_count", *[f"hits_{x}" for x in RULE_LABELS]]
SCHEMAS = {
    "rows": tables.DELIVERY_SCHEMA.simpleString()[len("struct<") : -1].replace(":", " ")
    + ", "
    + ", ".join(f"{c} double" for c in FEATURE_COLUMNS)
    + ", anomaly_flag int, anomaly_reason string, warning_state string, "
    + ", ".join(f"{c} boolean" for c in RULE_COLUMNS)
    + f", {POS} bigint, previous_state string, {BATCH} bigint",
    "summaries": "scenario_id string, period bigint, "
    + ", ".join(f"{c} bigint" for c in COUNT_COLUMNS)
    + f", first_anomaly bigint, {BATCH} bigint",
    "state_changes": "scenario_id string, timestamp bigint, previous_state string, state string, epoch bigint",
}


def _read(spark: SparkSession, state_dir: str, name: str, done: list[str], parts: list[str] | None = None) -> DataFrame:
    """Current rows of a stored table, or of some of its parts."""
    folders = store.newest_of_parts(spark, f"{state_dir}/{name}", done, parts)
    return spark.read.schema(SCHEMAS[name]).parquet(*folders) if folders else spark.createDataFrame([], SCHEMAS[name])


def _write(df: DataFrame, state_dir: str, name: str, part: Column, version: str) -> None:
    """Write new parts of a stored table; they count once ``version`` is marked."""
    placed = df.withColumns({"part": part, "v": F.lit(version)}).hint("rebalance", "part")
    placed.write.mode("append").partitionBy("part", "v").parquet(f"{state_dir}/{name}")


def _with_first_anomaly(summaries: DataFrame, keys: list[str]) -> DataFrame:
    """(series, ``period``, ``batch``) with the first anomaly of the whole series as ``_first``."""
    return summaries.select(*keys, "period", BATCH, F.min("first_anomaly").over(Window.partitionBy(*keys)).alias("_first"))


def _state(order: str, first: str) -> Column:
    """The state of a row whose series has its first anomaly at ``first``."""
    return F.coalesce("warning_state", F.when(F.col(order) > F.col(first), F.lit(RECOVERING)).otherwise(F.lit(GREEN)))


def _with_state(rows: DataFrame, held: DataFrame, order: str) -> DataFrame:
    """The stored rows that are current by ``held`` (see ``_with_first_anomaly``), with their ``state``."""
    placed = rows.withColumn("period", floor_div(F.col(order), PERIOD))
    return placed.join(held, [c for c in held.columns if c != "_first"]).withColumn("state", _state(order, "_first"))


def current_rows(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current analyzed rows of every series seen so far."""
    done = store.versions(spark, state_dir)
    held = _with_first_anomaly(_read(spark, state_dir, "summaries", done), ["scenario_id"])
    return _with_state(_read(spark, state_dir, "rows", done), held, "timestamp").select(*ROW_COLUMNS)


def current_profiles(spark: SparkSession, state_dir: str) -> DataFrame:
    """Counts of every series seen so far."""
    summaries = _read(spark, state_dir, "summaries", store.versions(spark, state_dir))
    return summaries.groupBy("scenario_id").agg(*[F.sum(c).alias(c) for c in COUNT_COLUMNS])


def _summary() -> list[Column]:
    """``COUNT_COLUMNS`` and the first anomaly of a group of analyzed rows."""
    warnings = {"fail_count": BLACKOUT, "critical_count": RED, "warning_count": YELLOW}
    return [
        F.count(F.lit(1)).alias("total_count"),
        *[F.count_if(F.col("warning_state") == state).alias(name) for name, state in warnings.items()],
        *[F.count_if(F.col(rule_column(x))).alias(f"hits_{x}") for x in RULE_LABELS],
        F.min(F.when(F.col("anomaly_flag") == 1, F.col("timestamp"))).alias("first_anomaly"),
    ]


class _Held:
    """Frames a micro-batch persists; released when the batch ends.  A lost
    executor recomputes them from their short lineage (the batch and the
    stored parts)."""

    def __init__(self) -> None:
        self._frames: list[DataFrame] = []

    def keep(self, df: DataFrame) -> DataFrame:
        df = df.persist()
        self._frames.append(df)
        return df

    def __enter__(self) -> "_Held":
        return self

    def __exit__(self, *exc) -> None:
        for df in self._frames:
            df.unpersist()


def process_batch(
    batch: DataFrame, epoch_id: int, state_dir: str, settings: Settings = DEFAULT, stream: str = "stream"
) -> None:
    """Handle one micro-batch (the ``foreachBatch`` body) of the stream named ``stream``."""
    done = store.versions(batch.sparkSession, state_dir)
    name = f"{stream}-{epoch_id}"
    if any(version.split("-", 2)[2] == name for version in done):
        return
    number = int(done[-1].split("-")[0]) + 1 if done else 0
    with _Held() as held:
        _process(batch, epoch_id, state_dir, settings, done, number, f"{number:012d}-{uuid.uuid4().hex[:8]}-{name}", held)


def _spans(incoming: DataFrame, summaries: DataFrame, lookback: int, keys: list[str]) -> DataFrame:
    """The periods of each touched series that its new rows need or change.

    ``_held_in`` is the batch with a period's current rows, if it has any.
    ``_from`` is the first changed period and ``_kept`` the number of rows before
    it; ``_first`` is the first anomaly of the series so far.
    """
    known = summaries.select(*keys, "period", "total_count", "first_anomaly", BATCH)
    delivered = incoming.select(*keys, "period", F.lit(True).alias("_new")).distinct()
    periods = (
        known.unionByName(delivered, allowMissingColumns=True)
        .groupBy(*keys, "period")
        .agg(F.max(BATCH).alias("_held_in"), F.max("total_count").alias("_n"), F.min("first_anomaly").alias("_first"), F.max("_new").alias("_new"))
    )
    series = Window.partitionBy(*keys)
    later = series.orderBy(F.desc("period")).rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.col("period") < F.col("_from")
    size = F.when(earlier, F.col("_n"))
    return (
        periods.withColumns({"_from": F.min(F.when(F.col("_new"), F.col("period"))).over(series), "_first": F.min("_first").over(series)})
        .where(F.col("_from").isNotNull())
        .withColumns({"_kept": F.coalesce(F.sum(size).over(series), F.lit(0)), "_after": F.coalesce(F.sum(size).over(later), F.lit(0))})
        .where(~earlier | (F.col("_after") < lookback))
        .select(*keys, "period", "_held_in", "_from", "_kept", "_first")
    )


def _merged_rows(stored: DataFrame, incoming: DataFrame, spans: DataFrame, lookback: int, layout: SeriesLayout) -> DataFrame:
    """The canonical rows of the changed periods and the ``lookback`` rows before them, with their positions.

    ``previous_state`` is the state that a row's place in the series had so far.
    """
    keys, order = list(layout.keys), layout.order
    part = [*keys, "period"]
    delivered = usable_rows(stored.unionByName(incoming.select(*DELIVERY_COLUMNS), allowMissingColumns=True), layout)
    before = F.col("period") < F.col("_from")
    placed = (
        delivered.withColumn("period", floor_div(F.col(order), PERIOD))
        .join(spans, part)
        .where(F.col(BATCH).isNull() | (F.col(BATCH) == F.col("_held_in")))
        .where(~before | (F.col(POS) >= F.col("_kept") - lookback))
    )
    # Numbers of rows come from a narrow branch, as in ``canonical_rows``.
    sizes = placed.groupBy(*part, "_kept").agg(F.count_distinct(order).alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    first_place = F.greatest(F.col("_kept") - lookback, F.lit(0)) + F.coalesce(F.sum("_n").over(earlier), F.lit(0))
    offsets = sizes.select(*part, first_place.alias("_offset"))

    same_place = Window.partitionBy(*part, order)
    in_period = Window.partitionBy(*part).orderBy(order)
    best = Window.partitionBy(*part).orderBy(order, *best_first(delivered.select(*DELIVERY_COLUMNS), layout))
    held_state = F.when(F.col(BATCH).isNotNull(), _state(order, "_first"))
    return (
        placed.withColumns({"_held_state": held_state, "_lookback_row": before})
        .withColumn("_place_before", F.lag(order).over(best))
        .withColumn("previous_state", F.max("_held_state").over(same_place))
        .where(F.col("_place_before").isNull() | (F.col("_place_before") != F.col(order)))
        .withColumn("_number", F.row_number().over(in_period) - 1)
        .join(offsets, part)
        .select(*DELIVERY_COLUMNS, "previous_state", "_lookback_row", (F.col("_offset") + F.col("_number")).cast("long").alias(POS))
    )


def _process(
    batch: DataFrame, epoch_id: int, state_dir: str, settings: Settings, done: list[str], number: int, version: str, held: _Held
) -> None:
    spark = batch.sparkSession
    layout = settings.layout
    keys, order = list(layout.keys), layout.order
    period = floor_div(F.col(order), PERIOD)
    bucket = F.pmod(F.xxhash64(*keys), F.lit(BUCKETS)).cast("string")
    lookback = lookback_rows(settings)

    incoming = tables.conform(batch, tables.DELIVERY_SCHEMA).dropna(subset=[*keys, order]).withColumn("period", period)
    buckets = [r[0] for r in incoming.select(bucket).distinct().collect()]
    if not buckets:
        return
    summaries = _read(spark, state_dir, "summaries", done, buckets)
    spans = held.keep(_spans(incoming, summaries, lookback, keys))
    # Names of parts only: at most one for each earlier batch and series hash.
    holders = spans.where("_held_in IS NOT NULL").select(F.concat_ws("_", "_held_in", bucket))
    needed = [r[0] for r in holders.distinct().collect()]

    stored = _read(spark, state_dir, "rows", done, needed).select(*DELIVERY_COLUMNS, "warning_state", POS, BATCH)
    merged = _merged_rows(stored, incoming, spans, lookback, layout)
    flagged = flag_rows(merged, settings).where(~F.col("_lookback_row"))
    _write(flagged.select(*STORED_COLUMNS, F.lit(number).cast("long").alias(BATCH)), state_dir, "rows", F.concat_ws("_", BATCH, bucket), version)

    rows = _read(spark, state_dir, "rows", [version], [f"{number}_{b}" for b in buckets])
    fresh = rows.groupBy(*keys, period.alias("period")).agg(*_summary(), F.lit(number).cast("long").alias(BATCH))
    unchanged = summaries.join(fresh.select(*keys, "period"), [*keys, "period"], "left_anti")
    _write(unchanged.unionByName(fresh), state_dir, "summaries", bucket, version)

    firsts = _with_first_anomaly(_read(spark, state_dir, "summaries", [version], buckets), keys)
    changes = (
        _with_state(rows.select(*keys, order, "warning_state", "previous_state", BATCH), firsts, order)
        .where(~F.col("state").eqNullSafe(F.col("previous_state")))
        .select(*keys, order, "previous_state", "state", F.lit(epoch_id).cast("long").alias("epoch"))
    )
    # Each batch is a part of its own, as changes are only ever added.
    _write(changes, state_dir, "state_changes", F.lit(version), version)
    store.finish_run(spark, state_dir, version)


def start(
    source: DataFrame,
    state_dir: str,
    checkpoint_location: str,
    settings: Settings = DEFAULT,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the monitoring stream over a streaming DataFrame of deliveries."""
    work_dir(source.sparkSession)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        # Spark names a stream in its checkpoint folder and numbers its batches from 0.
        stream = batch.sparkSession.read.json(f"{checkpoint_location}/metadata").first()["id"]
        process_batch(batch, epoch_id, state_dir, settings, stream)

    writer = source.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_deliveries(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """A stream of delivery files (Parquet) landing in ``landing_dir``."""
    return (
        spark.readStream.schema(tables.DELIVERY_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(landing_dir)
    )


def health_states(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current state of every series row delivered so far."""
    return current_rows(spark, state_dir).select("scenario_id", "timestamp", "state")


def anomaly_alerts(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current anomalous rows: an alert whose row no longer qualifies is gone."""
    alerts = current_rows(spark, state_dir).where(F.col("anomaly_flag") == 1)
    return alerts.select("scenario_id", "timestamp", "anomaly_reason")


def state_changes(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every state change emitted so far, with the micro-batch that made it
    (changes of a batch that stopped before completing are left out)."""
    return _read(spark, state_dir, "state_changes", store.versions(spark, state_dir))


def series_verdicts(spark: SparkSession, state_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Verdict and action of every series from its current counts."""
    judged = verdicts.judge(verdicts.profile_from_counts(current_profiles(spark, state_dir)), settings.verdicts)
    return judged.select("scenario_id", "final_result", "recommended_action_actual")
