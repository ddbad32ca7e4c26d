"""Files put together while their slices arrive.

Every transfer has its own keyed state: what each slice said of itself, and the bytes of the slices
as long as its file isn't written. The state lives in the stream's state store, so a task holds
one slice at a time, a restart resumes with all slices, and an expired transfer leaves nothing.
"""

from __future__ import annotations

import hashlib
import os
import posixpath
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from chunkmill.operators.writers import filesystem, inside
from chunkmill.streaming.common import run_available, stream_dirs, table_stream

#: Keyed state of this kind needs RocksDB. Batches without new rows are off, since timers would ask for
#: them forever and a run over the available input would never end.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}
LONGEST_NAME_BYTES = 255

_SUMMARY = ("began long, expires long, broken boolean, slices long, last long, finals long, path string, "
            "size long, content_md5 string")
_REPORT = "transfer_id long, began long, complete boolean, path string, slices long, size long, content_md5 string"


def target_of(root: str, transfer_id: int, path: str) -> str:
    """Where a transfer's file goes: ``files/<transfer_id>/<path>`` below ``root``, or
    ``set_aside/<transfer_id>`` if its path leads out of that folder or can't name a file."""
    folder = posixpath.join(root, "files", str(transfer_id))
    if "\0" not in path and all(len(part.encode()) <= LONGEST_NAME_BYTES for part in path.split("/")):
        try:
            return inside(folder, path.lstrip("/"))
        except ValueError:
            pass
    return posixpath.join(root, "set_aside", str(transfer_id))


class TransferAssembler(StatefulProcessor):
    """Collects the slices of each transfer and writes its file as soon as it is complete.

    A slice that contradicts what came before breaks the transfer for good; a file that was
    written already then moves to ``withdrawn/<transfer_id>``. ``idle_ms`` after the last slice, the
    transfer expires and its state is dropped.
    """

    def __init__(self, root: str, idle_ms: int) -> None:
        self.root = root
        self.idle_ms = idle_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.summary = handle.getValueState("summary", _SUMMARY)
        self.slices = handle.getMapState("slices", "slice_no long", "digest string, end long, bytes long, final boolean")
        self.contents = handle.getMapState("contents", "slice_no long", "data binary")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        now = timerValues.getCurrentProcessingTimeInMs()
        kept = self.summary.get()
        if kept is None:
            now_is = dict(began=now, expires=None, broken=False, slices=0, last=-1, finals=0, path=None, size=None, content_md5=None)
        else:
            now_is = dict(zip([part.split()[0] for part in _SUMMARY.split(", ")], kept))
        for row in rows:
            self._add(now_is, row)
        if now_is["broken"]:
            self._give_up(key[0], now_is)
        elif now_is["content_md5"] is None and now_is["finals"] == 1 and now_is["slices"] == now_is["last"] + 1:
            if self._fits_together(now_is["slices"]):
                self._write(key[0], now_is)
            else:
                now_is["broken"] = True
                self.contents.clear()
        if now_is["expires"] is not None:
            self.handle.deleteTimer(now_is["expires"])
        now_is["expires"] = now + self.idle_ms
        self.handle.registerTimer(now_is["expires"])
        self.summary.update(tuple(now_is.values()))
        complete = now_is["content_md5"] is not None
        yield Row(transfer_id=key[0], began=now_is["began"], complete=complete, path=now_is["path"] if complete else None,
                  slices=now_is["slices"], size=now_is["size"], content_md5=now_is["content_md5"])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        self.summary.clear()
        self.slices.clear()
        self.contents.clear()
        return iter([])

    def close(self) -> None:
        pass

    def _add(self, now_is: dict, row: Row) -> None:
        """Take in one slice; a retry, equal in all but its sending time, changes nothing."""
        number = (row.slice_no,)
        if self.slices.containsKey(number):
            now_is["broken"] |= self.slices.getValue(number)[0] != row.digest
            return
        self.slices.updateValue(number, (row.digest, row.offset, row.read_bytes, row.done))
        now_is["slices"] += 1
        now_is["finals"] += bool(row.done)
        now_is["last"] = max(now_is["last"], row.slice_no)
        if now_is["path"] is None:
            now_is["path"] = row.path
        # A new slice after the file was complete contradicts the slice that was the last.
        now_is["broken"] |= (row.data is None or row.slice_no < 0 or row.path != now_is["path"]
                             or now_is["finals"] > 1 or now_is["content_md5"] is not None)
        if not now_is["broken"]:
            self.contents.updateValue(number, (bytes(row.data),))

    def _fits_together(self, slices: int) -> bool:
        """Whether each slice ends where the sizes up to it say, and only the last is final."""
        through = 0
        for number in range(slices):
            _, end, size, final = self.slices.getValue((number,))
            through += size
            if end != through or final != (number == slices - 1):
                return False
        return True

    def _write(self, transfer_id: int, now_is: dict) -> None:
        """Write the file through a temporary name, slice by slice, and drop the slices' bytes."""
        fs, base = filesystem(self.root)
        target = target_of(base, transfer_id, now_is["path"])
        fs.create_dir(posixpath.dirname(target), recursive=True)
        unfinished = posixpath.join(posixpath.dirname(target), f".{uuid.uuid4().hex}.tmp")
        digest, size = hashlib.md5(), 0
        with fs.open_output_stream(unfinished) as out:
            for number in range(now_is["slices"]):
                data = bytes(self.contents.getValue((number,))[0])
                out.write(data)
                digest.update(data)
                size += len(data)
        fs.move(unfinished, target)
        self.contents.clear()
        now_is.update(size=size, content_md5=digest.hexdigest())

    def _give_up(self, transfer_id: int, now_is: dict) -> None:
        self.contents.clear()
        if now_is["content_md5"] is not None:
            fs, base = filesystem(self.root)
            target = target_of(base, transfer_id, now_is["path"])
            if fs.get_file_info(target).is_file:
                withdrawn = posixpath.join(base, "withdrawn", str(transfer_id))
                fs.create_dir(posixpath.dirname(withdrawn), recursive=True)
                fs.move(target, withdrawn)
            now_is.update(size=None, content_md5=None)


def described_slices(slices: DataFrame) -> DataFrame:
    """Slices with their decoded bytes (null unless valid base64 of ``read_bytes`` bytes) and a
    digest of all that retries have in common."""
    valid = (F.length("content") % 4 == 0) & F.col("content").rlike(r"\A[A-Za-z0-9+/]*+={0,2}\z")
    data = F.when(valid, F.unbase64("content"))
    said = F.to_json(F.struct("path", "offset", "read_bytes", "done", "content"))
    return slices.select("transfer_id", "slice_no", "path", "offset", "read_bytes", "done",
                         F.when(F.octet_length(data) == F.col("read_bytes"), data).alias("data"), F.sha2(said, 256).alias("digest"))


def assemble_transfers_stream(spark: SparkSession, data_dir: str, idle_seconds: int = 86_400,
                              run_id: str | None = None) -> DataFrame:
    """Put transferred files together while their slices arrive, in any order.

    One row per transfer: transfer_id, status, path, slices, size, content_md5. A complete file is
    written once, below the run's output folder. What is unfinished when the input ends counts as
    ``abandoned``; a later run with the same ``run_id`` still completes it if its slices come within
    ``idle_seconds``. After that time a transfer's state is dropped and its outcome stands.
    """
    checkpoint, out = stream_dirs(spark, "assemble_transfers_stream", run_id)
    reports = os.path.join(out, "reports")
    states = described_slices(table_stream(spark, data_dir, "upload_slices")).groupBy("transfer_id").transformWithState(
        TransferAssembler(out, idle_seconds * 1000), _REPORT, "Update", "ProcessingTime")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(reports, f"batch={batch_id}"))

    before = {name: spark.conf.get(name, None) for name in STREAM_SETTINGS}
    for name, value in STREAM_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        run_available(states.writeStream.outputMode("update").foreachBatch(write)
                      .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
    # A transfer that expired and came again has several beginnings; a complete one counts first.
    fields = ["complete", "path", "slices", "size", "content_md5"]
    latest = spark.read.parquet(reports).groupBy("transfer_id", "began").agg(F.max_by(F.struct(*fields), "batch").alias("last"))
    outcome = latest.groupBy("transfer_id").agg(F.max_by("last", F.struct("last.complete", "began")).alias("last"))
    return outcome.select("transfer_id", F.when(F.col("last.complete"), "complete").otherwise("abandoned").alias("status"),
                          *[f"last.{name}" for name in fields[1:]])
