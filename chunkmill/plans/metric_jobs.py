"""Jobs over JVM metric snapshots: per-section views, alerts, GC deltas, JVM runs,
quantiles, hourly health and a current-state table per host."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkmill.functions.levels import normalised_level
from chunkmill.functions.times import floor_millis
from chunkmill.operators.logs import distinct_events
from chunkmill.operators.merge import merge_new_keys
from chunkmill.operators.ordering import with_previous
from chunkmill.session import materialize, run_dir
from chunkmill.sources.snapshots import blocked_count, parse_snapshots
from chunkmill.sources.tables import load

HOUR_MS = 3_600_000
DAY_MS = 86_400_000


def snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_snapshots(load(spark, data_dir, "jvm_snapshots"))


def cpu_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot: process and system CPU load, CPU time, processors, load average."""
    return snapshots(spark, data_dir).select(
        "host", "collected_at",
        F.col("s.cpu.processCpuLoad").alias("process_cpu_load"),
        F.col("s.cpu.systemCpuLoad").alias("system_cpu_load"),
        F.col("s.cpu.processCpuTime").alias("process_cpu_time"),
        F.col("s.cpu.availableProcessors").alias("available_processors"),
        F.col("s.cpu.systemLoadAverage").alias("system_load_average"))


def memory_area_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per memory area: heap, non-heap (kind ``total``) and each pool (kind ``pool``).

    Every snapshot is parsed once; its areas are laid out as one array of structs and
    expanded with ``inline``. A missing section gives no row."""
    snaps = snapshots(spark, data_dir)

    def area(name, kind, pool_type, usage, peak, collection):
        return F.struct(name.alias("area"), F.lit(kind).alias("kind"), pool_type.alias("pool_type"),
                        usage["init"].alias("init"), usage["used"].alias("used"),
                        usage["committed"].alias("committed"), usage["max"].alias("max"),
                        peak.alias("peak_used"), collection.alias("collection_used"))

    none_long = F.lit(None).cast("long")
    none_text = F.lit(None).cast("string")
    totals = F.filter(F.array(
        *[F.when(F.col(f"s.memory.{n}").isNotNull(),
                 area(F.lit(n), "total", none_text, F.col(f"s.memory.{n}"), none_long, none_long))
          for n in ("heap", "nonHeap")]), lambda x: x.isNotNull())
    pools = F.transform(F.coalesce(F.col("s.memoryPools"), F.array()), lambda p: area(
        p["name"], "pool", p["type"], p["usage"], p["peakUsage"]["used"], p["collectionUsage"]["used"]))
    return snaps.select("host", "collected_at", F.inline(F.concat(totals, pools)))


def jvm_system_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot the machine, class loading and runtime sections that the other metric
    jobs leave out."""
    return snapshots(spark, data_dir).select(
        "host", "collected_at", F.col("s.os").alias("os"), F.col("s.classLoading").alias("class_loading"),
        F.col("s.runtime").alias("runtime"))


def gc_collector_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per garbage collector per snapshot with cumulative count, time and pools."""
    return (snapshots(spark, data_dir)
            .select("host", "collected_at", F.explode("s.gc").alias("g"))
            .select("host", "collected_at", F.col("g.name").alias("collector"),
                    F.col("g.collectionCount").alias("collection_count"),
                    F.col("g.collectionTime").alias("collection_time_ms"),
                    F.col("g.memoryPoolNames").alias("pool_names")))


def thread_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot, one row per thread state seen, with the thread totals."""
    return (snapshots(spark, data_dir)
            .select("host", "collected_at", F.explode("s.threads.states").alias("state", "threads"),
                    F.col("s.threads.threadCount").alias("thread_count"),
                    F.col("s.threads.peakThreadCount").alias("peak_thread_count"),
                    F.col("s.threads.daemonThreadCount").alias("daemon_thread_count")))


def blocked_alerts(snaps: DataFrame, threshold: int = 5) -> DataFrame:
    """Snapshots with more than ``threshold`` BLOCKED threads (absent state counts 0)."""
    return (snaps.select("host", "collected_at", blocked_count().alias("blocked"),
                         F.col("s.threads.threadCount").alias("thread_count"))
            .where(F.col("blocked") > threshold))


def blocked_thread_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documented deadlock warning: more than five BLOCKED threads."""
    return blocked_alerts(snapshots(spark, data_dir))


def buffer_pool_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per NIO buffer pool per snapshot."""
    return (snapshots(spark, data_dir)
            .select("host", "collected_at", F.explode("s.bufferPools").alias("b"))
            .select("host", "collected_at", F.col("b.name").alias("pool"),
                    F.col("b.count").alias("buffers"), F.col("b.memoryUsed").alias("memory_used"),
                    F.col("b.totalCapacity").alias("total_capacity")))


def gc_activity_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-interval collections and pause time per host and collector from cumulative
    counters; a changed JVM start time or a falling counter marks a restart.

    The previous snapshot of each host, counters included, is found per day with a small carry
    table, so a host with years of snapshots is never one window partition."""
    counters = F.transform("s.gc", lambda g: F.struct(
        g["name"].alias("name"), g["collectionCount"].alias("c"), g["collectionTime"].alias("t")))
    snaps = snapshots(spark, data_dir).select(
        "host", "collected_at", F.col("s.runtime.startTime").alias("start"), counters.alias("gc"))
    snaps = with_previous(snaps, ["host"], "collected_at", ["start", "gc"], span=DAY_MS)
    current = snaps.where(F.col("prev_collected_at").isNotNull()).select(
        "host", "collected_at", "prev_collected_at", "start", "prev_start", "prev_gc", F.explode("gc").alias("g"))
    before = F.get(F.filter("prev_gc", lambda p: p["name"] == F.col("g.name")), F.lit(0))
    joined = current.withColumn("p", before).select(
        "host", "collected_at", "prev_collected_at", "start", "prev_start", F.col("g.name").alias("collector"),
        "g.c", "g.t", F.col("p.c").alias("pc"), F.col("p.t").alias("pt"))
    restarted = (~F.col("start").eqNullSafe(F.col("prev_start"))
                 | F.coalesce(F.col("c") < F.col("pc"), F.lit(False))
                 | F.coalesce(F.col("t") < F.col("pt"), F.lit(False)))
    fresh = restarted | F.col("pc").isNull()
    return joined.select(
        "host", "collected_at", "collector", "prev_collected_at",
        F.when(fresh, F.col("c")).otherwise(F.col("c") - F.col("pc")).alias("count_delta"),
        F.when(fresh, F.col("t")).otherwise(F.col("t") - F.col("pt")).alias("time_delta_ms"),
        restarted.alias("restarted"))


def jvm_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each JVM run per host (by start time): pid, first and last snapshot, uptime."""
    snaps = snapshots(spark, data_dir)
    return snaps.groupBy("host", F.col("s.runtime.startTime").alias("start_time")).agg(
        F.max_by("s.runtime.pid", "collected_at").alias("pid"),
        F.min("collected_at").alias("first_collected_at"),
        F.max("collected_at").alias("last_collected_at"),
        F.count(F.lit(1)).alias("snapshots"),
        F.max("s.runtime.uptime").alias("max_uptime_ms"))


def heap_used_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50/p95/p99 used heap per host (values that occur), exact n and max."""
    used = snapshots(spark, data_dir).select("host", F.col("s.memory.heap.used").alias("used")).where(
        F.col("used").isNotNull())
    agg = used.groupBy("host").agg(
        F.count(F.lit(1)).alias("n"), F.max("used").alias("max_used"),
        F.percentile_approx("used", [0.5, 0.95, 0.99], 1000).alias("q"))
    return agg.select("host", "n", "max_used", F.col("q")[0].alias("p50_used"),
                      F.col("q")[1].alias("p95_used"), F.col("q")[2].alias("p99_used"))


def host_hourly_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per host and UTC hour: error events, snapshots, peak heap ratio, peak BLOCKED."""
    events = distinct_events(load(spark, data_dir, "log_events").select("host", "seq", "epoch_millis", "level"))
    errors = events.groupBy("host", floor_millis(F.col("epoch_millis"), HOUR_MS).alias("hour")).agg(
        F.count(F.when(F.upper(F.trim("level")).isin("ERROR", "FATAL"), 1)).alias("error_events"))
    snaps = snapshots(spark, data_dir)
    heap = F.col("s.memory.heap")
    ratio = F.when(heap["max"] > 0, heap["used"] / heap["max"])
    health = snaps.groupBy("host", floor_millis(F.col("collected_at"), HOUR_MS).alias("hour")).agg(
        F.count(F.lit(1)).alias("snapshots"), F.max(ratio).alias("max_heap_ratio"),
        F.max(blocked_count()).alias("max_blocked"))
    out = errors.join(health, ["host", "hour"], "full")
    return out.select("host", "hour",
                      F.coalesce("error_events", F.lit(0)).cast("long").alias("error_events"),
                      F.coalesce("snapshots", F.lit(0)).cast("long").alias("snapshots"),
                      "max_heap_ratio", "max_blocked")


def latest_host_metrics(history: DataFrame) -> DataFrame:
    """Current state per host from the merged snapshot history: newest snapshot wins."""
    return history.groupBy("host").agg(
        F.max_by(F.struct("collected_at", "heap_used", "heap_max", "thread_count", "blocked",
                          "process_cpu_load", "start_time"), "collected_at").alias("cur"),
        F.count(F.lit(1)).alias("snapshots")).select("host", "cur.*", "snapshots")


def latest_host_metrics_merge(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Upsert each host's newest readable snapshot into a current-state table.

    Snapshots are merged into a keyed history first (new ``(host, collected_at)`` keys
    only), so replaying rows in any order never changes the result, and an older
    snapshot can never replace a newer one.
    """
    table = table or os.path.join(run_dir(spark, "host_metrics"), "history")
    snaps = snapshots(spark, data_dir).select(
        "host", "collected_at", F.col("s.memory.heap.used").alias("heap_used"),
        F.col("s.memory.heap.max").alias("heap_max"),
        F.col("s.threads.threadCount").alias("thread_count"), blocked_count().alias("blocked"),
        F.col("s.cpu.processCpuLoad").alias("process_cpu_load"),
        F.col("s.runtime.startTime").alias("start_time"))
    history = merge_new_keys(spark, snaps, table, ["host", "collected_at"])
    return latest_host_metrics(history)


# Reference SQL (DuckDB, tables registered as views). A readable snapshot is a body that
# is one JSON object; repeated rows count once.

_READABLE = """(SELECT DISTINCT host, collected_at, body FROM jvm_snapshots
                 WHERE json_valid(body) AND json_type(body) = 'OBJECT')"""

BLOCKED_THREAD_ALERTS_SQL = f"""
SELECT host, collected_at, coalesce(json_extract(body, '$.threads.states.BLOCKED')::INTEGER, 0) AS blocked,
       json_extract(body, '$.threads.threadCount')::INTEGER AS thread_count
FROM {_READABLE} WHERE coalesce(json_extract(body, '$.threads.states.BLOCKED')::INTEGER, 0) > 5
"""

CPU_METRICS_SQL = f"""
SELECT host, collected_at,
       json_extract(body, '$.cpu.processCpuLoad')::DOUBLE AS process_cpu_load,
       json_extract(body, '$.cpu.systemCpuLoad')::DOUBLE AS system_cpu_load,
       json_extract(body, '$.cpu.processCpuTime')::BIGINT AS process_cpu_time,
       json_extract(body, '$.cpu.availableProcessors')::INTEGER AS available_processors,
       json_extract(body, '$.cpu.systemLoadAverage')::DOUBLE AS system_load_average
FROM {_READABLE}
"""

JVM_LIFETIMES_SQL = f"""
SELECT host, json_extract(body, '$.runtime.startTime')::BIGINT AS start_time,
       arg_max(json_extract(body, '$.runtime.pid')::BIGINT, collected_at) AS pid,
       MIN(collected_at) AS first_collected_at, MAX(collected_at) AS last_collected_at,
       COUNT(*)::BIGINT AS snapshots, MAX(json_extract(body, '$.runtime.uptime')::BIGINT) AS max_uptime_ms
FROM {_READABLE} GROUP BY ALL
"""


def silent_hosts(spark: SparkSession, data_dir: str, silence_ms: int = 10 * 60_000) -> DataFrame:
    """Hosts whose newest readable snapshot is more than ``silence_ms`` older than the
    newest snapshot of any host: candidates for a dead or hung JVM.

    Returns ``host, last_collected_at, behind_ms`` (how far the host lags the fleet).
    """
    last = materialize(snapshots(spark, data_dir).groupBy("host").agg(
        F.max("collected_at").alias("last_collected_at")))
    fleet_last = last.agg(F.max("last_collected_at")).first()[0]
    if fleet_last is None:
        return last.select("host", "last_collected_at", F.lit(0).cast("long").alias("behind_ms")).where(F.lit(False))
    return (last.select("host", "last_collected_at",
                        (F.lit(fleet_last) - F.col("last_collected_at")).cast("long").alias("behind_ms"))
            .where(F.col("behind_ms") > silence_ms))


SILENT_HOSTS_SQL = f"""
WITH l AS (SELECT host, MAX(collected_at) AS last_collected_at FROM {_READABLE} GROUP BY host)
SELECT host, last_collected_at, (SELECT MAX(last_collected_at) FROM l) - last_collected_at AS behind_ms
FROM l WHERE (SELECT MAX(last_collected_at) FROM l) - last_collected_at > 600000
"""


def jvm_heap_pressure_windows(spark: SparkSession, data_dir: str, threshold: float = 0.9,
                              width: str = "1 hour", slide: str = "10 minutes") -> DataFrame:
    """Sliding windows of heap pressure per host: snapshots with heap use and a defined
    heap maximum, the share of them above ``threshold`` of it, and the peak ratio.

    Spark's sliding ``window`` expands each snapshot into the windows that cover it, then
    aggregates per host and window with partial aggregation.
    """
    snaps = snapshots(spark, data_dir)
    heap = F.col("s.memory.heap")
    rated = snaps.where((heap["max"] > 0) & heap["used"].isNotNull()).select(
        "host", F.timestamp_millis("collected_at").alias("at"), (heap["used"] / heap["max"]).alias("ratio"))
    agg = rated.groupBy("host", F.window("at", width, slide).alias("w")).agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.avg((F.col("ratio") > threshold).cast("double")).alias("share_above"),
        F.max("ratio").alias("max_ratio"))
    return agg.select("host", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "snapshots", "share_above", "max_ratio")


def restart_incidents(snaps: DataFrame, events: DataFrame, before_ms: int = HOUR_MS) -> DataFrame:
    """Each JVM restart with the old process's last state and the errors logged before it.

    ``snaps`` are parsed snapshots, ``events`` log events. A restart is a snapshot with another
    start time than the host's snapshot before it. Errors are distinct events of level ERROR or
    FATAL in the ``before_ms`` before the new start. They meet the restarts by host and stretch of
    time, so a busy host is spread over as many keys as it has stretches.
    """
    seen = snaps.where(F.col("s.runtime.startTime").isNotNull()).select(
        "host", "collected_at", F.col("s.runtime.startTime").alias("start_time"), F.col("s.memory.heap.used").alias("used"),
        F.col("s.memory.heap.max").alias("most"), blocked_count().alias("blocked"))
    paired = with_previous(seen, ["host"], "collected_at", ["start_time", "used", "most", "blocked"], span=DAY_MS)
    restarts = materialize(paired.where("start_time <> prev_start_time").select(
        "host", "collected_at", "start_time", F.col("prev_collected_at").alias("last_seen"),
        F.when(F.col("prev_most") > 0, F.col("prev_used") / F.col("prev_most")).alias("heap_ratio"), F.col("prev_blocked").alias("blocked")))
    errors = distinct_events(events.where(normalised_level(F.col("level")).isin("ERROR", "FATAL")).select("host", "seq", "epoch_millis", "message"))
    stretch = lambda at: F.floor(at / before_ms)
    wanted = restarts.select("host", "collected_at", "start_time", F.explode(F.sequence(
        stretch(F.col("start_time") - before_ms), stretch(F.col("start_time") - 1))).alias("stretch"))
    before = wanted.join(errors.withColumn("stretch", stretch(F.col("epoch_millis"))), ["host", "stretch"]).where(
        (F.col("epoch_millis") >= F.col("start_time") - before_ms) & (F.col("epoch_millis") < F.col("start_time")))
    logged = before.groupBy("host", "collected_at").agg(
        F.count(F.lit(1)).alias("errors"), F.max(F.struct("epoch_millis", "seq", "message")).alias("last"))
    return restarts.join(logged, ["host", "collected_at"], "left").select(
        *restarts.columns, F.coalesce("errors", F.lit(0)).cast("long").alias("errors"), F.col("last.message").alias("last_error"))


def memory_growth(snaps: DataFrame) -> DataFrame:
    """Per JVM run how fast its memory in use after garbage collection grows, and when the heap is full.

    What is in use after a collection is live data, so steady growth points to a leak. The growth is
    the slope of the least-squares line through all snapshots of the run that tell it.
    """
    given = F.filter(F.transform("s.memoryPools", lambda pool: pool["collectionUsage"]["used"]), lambda used: used.isNotNull())
    told = snaps.where((F.size(given) > 0) & F.col("s.runtime.startTime").isNotNull()).select(
        "host", F.col("s.runtime.startTime").alias("start_time"), "collected_at", F.col("s.memory.heap.max").alias("heap_max"),
        F.aggregate(given, F.lit(0).cast("long"), lambda total, used: total + used).alias("after_gc"))
    hours = (F.col("collected_at") - F.col("start_time")) / F.lit(HOUR_MS)
    runs = told.groupBy("host", "start_time").agg(
        F.count(F.lit(1)).alias("snapshots"), F.min("collected_at").alias("first_collected_at"),
        F.max("collected_at").alias("last_collected_at"), F.max_by(F.struct("after_gc", "heap_max"), "collected_at").alias("last"),
        F.regr_slope("after_gc", hours).alias("growth_per_hour"))
    to_full = (F.col("last.heap_max") - F.col("last.after_gc")) / F.col("growth_per_hour")
    return runs.select("host", "start_time", "snapshots", "first_collected_at", "last_collected_at",
                       F.col("last.after_gc").alias("last_after_gc"), "growth_per_hour",
                       F.when((F.col("growth_per_hour") > 0) & (F.col("last.heap_max") > 0), to_full).alias("hours_to_full"))


def jvm_memory_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth of memory in use after garbage collection, per JVM run."""
    return memory_growth(snapshots(spark, data_dir))


def jvm_restart_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every JVM restart, the state the old process was last seen in and the errors of the hour before."""
    return restart_incidents(snapshots(spark, data_dir), load(spark, data_dir, "log_events"))
