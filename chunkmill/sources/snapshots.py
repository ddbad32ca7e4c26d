"""JVM metric snapshots (``jvm_snapshots``) parsed into a typed struct.

A snapshot is readable when its body is one JSON object; unreadable bodies (null or
truncated) are left out, and a snapshot stored twice counts once per
``(host, collected_at)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

USAGE = "struct<init: bigint, used: bigint, committed: bigint, max: bigint>"

SNAPSHOT_SCHEMA = (
    "timestamp bigint, "
    "os struct<name: string, arch: string, version: string, availableProcessors: int, "
    "systemLoadAverage: double, totalPhysicalMemorySize: bigint, freePhysicalMemorySize: bigint, "
    "committedVirtualMemorySize: bigint, totalSwapSpaceSize: bigint, freeSwapSpaceSize: bigint>, "
    "cpu struct<processCpuLoad: double, processCpuTime: bigint, systemCpuLoad: double, "
    "availableProcessors: int, systemLoadAverage: double>, "
    f"memory struct<heap: {USAGE}, nonHeap: {USAGE}, objectPendingFinalizationCount: int>, "
    f"memoryPools array<struct<name: string, type: string, usage: {USAGE}, peakUsage: {USAGE}, "
    f"collectionUsage: {USAGE}>>, "
    "gc array<struct<name: string, collectionCount: bigint, collectionTime: bigint, "
    "memoryPoolNames: array<string>>>, "
    "threads struct<threadCount: int, peakThreadCount: int, totalStartedThreadCount: bigint, "
    "daemonThreadCount: int, states: map<string, int>>, "
    "classLoading struct<loadedClassCount: int, totalLoadedClassCount: bigint, unloadedClassCount: bigint>, "
    "runtime struct<vmName: string, vmVendor: string, vmVersion: string, specVersion: string, "
    "uptime: bigint, startTime: bigint, inputArguments: array<string>, pid: bigint>, "
    "bufferPools array<struct<name: string, count: bigint, memoryUsed: bigint, totalCapacity: bigint>>"
)


def readable(body) -> "F.Column":
    """True when the body is one JSON object and nothing else."""
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    return F.json_object_keys(body).isNotNull() & F.coalesce(alone, F.lit(False))


def parse_snapshots(raw: DataFrame) -> DataFrame:
    """``host, collected_at, s`` with ``s`` the typed snapshot, readable bodies only,
    one row per ``(host, collected_at)``."""
    valid = raw.where(readable(F.col("body"))).dropDuplicates(["host", "collected_at"])
    return valid.select("host", "collected_at", F.from_json("body", SNAPSHOT_SCHEMA).alias("s"))


def quarantine(raw: DataFrame) -> DataFrame:
    """Snapshots whose body cannot be read, kept aside with their raw text."""
    return raw.where(~F.coalesce(readable(F.col("body")), F.lit(False)))


def blocked_count(s: str = "s") -> "F.Column":
    """BLOCKED thread count (exact key), 0 when the state is absent."""
    return F.coalesce(F.try_element_at(F.col(f"{s}.threads.states"), F.lit("BLOCKED")), F.lit(0))
