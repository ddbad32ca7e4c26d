"""Executor-side file writing with exact names and bytes.

Spark's own text writer picks file names and ends every row with a newline, which a
JSON chunk must not have. These helpers write one whole file per call from inside a
task: bytes go to a hidden temporary name first and are renamed into place, so a failed
or retried task never leaves a partial file visible, and a rerun replaces, never appends.
Paths may be local or any filesystem URI that ``pyarrow.fs`` understands.
"""

from __future__ import annotations

import posixpath
import uuid

import pyarrow.fs as pafs

ROW_GROUP_BYTES = 4 << 20
"""Chunk bytes that :class:`ChunkRows` gathers before it writes them."""


def filesystem(root: str) -> tuple[pafs.FileSystem, str]:
    """Filesystem and base path for ``root`` (a local path or a URI; ``s3a`` and ``s3n`` are S3)."""
    scheme, found, rest = root.partition("://")
    if found:
        root = f"{'s3' if scheme in ('s3a', 's3n') else scheme}://{rest}"
        return pafs.FileSystem.from_uri(root)
    return pafs.LocalFileSystem(), root


def leaves_folder(path):
    """Condition on a column of relative paths: :func:`inside` would refuse them."""
    from pyspark.sql import functions as F

    # Depth after each part: a folder goes down one level, ".." up one, "." and "" stay.
    step = F.transform(F.split(path, "/"), lambda part: F.when(part == "..", -1).when(part.isin("", "."), 0).otherwise(1))
    depths = F.aggregate(step, F.array(F.lit(0)), lambda seen, one: F.concat(seen, F.array(F.element_at(seen, -1) + one)))
    return path.startswith("/") | (F.array_min(depths) < 0) | (F.element_at(depths, -1) <= 0)


def inside(base: str, relative: str) -> str:
    """``relative`` joined to ``base``; a path that would leave ``base`` is refused."""
    joined = posixpath.normpath(posixpath.join(base, relative))
    if relative.startswith("/") or not joined.startswith(posixpath.normpath(base).rstrip("/") + "/"):
        raise ValueError(f"path leaves the output folder: {relative!r}")
    return joined


def write_atomic(fs: pafs.FileSystem, path: str, data: bytes) -> None:
    """Write ``data`` to ``path`` through a temporary sibling and a rename."""
    folder, name = posixpath.split(path)
    fs.create_dir(folder, recursive=True)
    temp = posixpath.join(folder, f".{name}.{uuid.uuid4().hex}.tmp")
    with fs.open_output_stream(temp) as out:
        out.write(data)
    fs.move(temp, path)


def chunk_file_name(prefix: str, number: int, ext: str) -> str:
    """``p_00012.csv`` style names: prefix, five-digit zero-padded number, extension."""
    return f"{prefix}_{number:05d}{ext}"


class ChunkRows:
    """Chunks of one source as rows (``chunk_id``, ``content``) of the Parquet file
    ``<root>/<source>/p_NNNNN.parquet``, named after the first and renamed into place when closed."""

    def __init__(self, root: str, source: str, first_id: int):
        import pyarrow as pa
        import pyarrow.parquet as pq

        self.fs, base = filesystem(root)
        self.final = inside(base, f"{source}/{chunk_file_name('p', first_id, '.parquet')}")
        folder, name = posixpath.split(self.final)
        self.fs.create_dir(folder, recursive=True)
        self.temp = posixpath.join(folder, f".{name}.{uuid.uuid4().hex}.tmp")
        self.schema = pa.schema([("chunk_id", pa.int64()), ("content", pa.large_binary())])
        self.out = pq.ParquetWriter(self.temp, self.schema, filesystem=self.fs, compression="zstd", compression_level=1,
                                    use_dictionary=False, write_statistics=["chunk_id"])
        self.waiting, self.waiting_bytes = [], 0

    def write(self, ids, contents) -> None:
        """Add chunks; small ones wait until there are enough for a row group."""
        import pyarrow as pa

        self.waiting.append(pa.record_batch([pa.array(ids, pa.int64()), contents], schema=self.schema))
        self.waiting_bytes += contents.nbytes
        if self.waiting_bytes >= ROW_GROUP_BYTES:
            self._flush()

    def _flush(self) -> None:
        import pyarrow as pa

        self.out.write_table(pa.Table.from_batches(self.waiting, self.schema))
        self.waiting, self.waiting_bytes = [], 0

    def close(self) -> None:
        self._flush()
        self.out.close()
        self.fs.move(self.temp, self.final)


def concat_groups(df, group: str, order: str, content: str, root: str, name_of,
                  num_partitions: int | None = None):
    """Byte-exact concatenation of ``content`` per ``group`` in ``order``, written as one
    file per group at ``<root>/<name_of(group)>``.

    Rows are hash-partitioned by group and sorted within partitions, then streamed: each
    group's target is written through a temporary name and renamed into place, and its
    MD5 is updated piece by piece, so a task holds one batch of rows at a time, never a
    whole group. Returns ``group, n_files, n_bytes, content_md5``.
    """
    import hashlib

    import numpy as np
    import pyarrow as pa
    from pyspark.sql import functions as F

    from chunkmill.session import ship_package

    ship_package(df.sparkSession)
    parts = num_partitions or 4 * df.sparkSession.sparkContext.defaultParallelism
    ordered = (df.select(F.col(group).alias("g"), F.col(order).alias("o"), F.coalesce(F.col(content), F.lit(b"")).alias("c"))
               .repartition(parts, "g").sortWithinPartitions("g", "o").select("g", "c"))

    def run(batches):
        fs, base = filesystem(root)
        state = None

        def finish(st):
            st["out"].close()
            fs.move(st["temp"], st["final"])
            return pa.RecordBatch.from_pylist([{"group": st["group"], "n_files": st["files"], "n_bytes": st["bytes"],
                                                "content_md5": st["md5"].hexdigest()}])

        for batch in batches:
            if not batch.num_rows:
                continue
            # Contents lie end to end in a batch, so those of one group are one slice.
            contents = batch.column("c").cast(pa.large_binary())
            offsets = np.frombuffer(contents.buffers()[1], np.int64, len(contents) + 1, contents.offset * 8)
            data = memoryview(contents.buffers()[2] or b"")
            runs = batch.column("g").dictionary_encode()
            numbers = runs.indices.fill_null(-1).to_numpy(zero_copy_only=False)
            starts = np.flatnonzero(np.diff(numbers, prepend=-2))
            for first, last in zip(starts.tolist(), [*starts[1:].tolist(), len(numbers)]):
                g = runs[first].as_py()
                if state is None or state["group"] != g:
                    if state is not None:
                        yield finish(state)
                    final = inside(base, name_of(g))
                    folder = posixpath.dirname(final)
                    fs.create_dir(folder, recursive=True)
                    temp = posixpath.join(folder, f".{posixpath.basename(final)}.{uuid.uuid4().hex}.tmp")
                    state = {"group": g, "files": 0, "bytes": 0, "md5": hashlib.md5(),
                             "final": final, "temp": temp, "out": fs.open_output_stream(temp)}
                piece = data[offsets[first]:offsets[last]]
                state["out"].write(piece)
                state["md5"].update(piece)
                state["files"] += last - first
                state["bytes"] += len(piece)
        if state is not None:
            yield finish(state)

    return ordered.mapInArrow(run, "group string, n_files long, n_bytes long, content_md5 string")


def concat_files(parts, root: str, delete_inputs: bool = False, num_partitions: int | None = None):
    """Concatenate files byte for byte: ``parts(target, ordinal, path)`` lists, per target,
    the input files in order. Each target is written under a temporary name and renamed
    into place; inputs are deleted only when asked and only after the target is in place.
    Targets are spread over tasks; each task streams its inputs in 1 MiB blocks.
    Returns ``target, n_files, n_bytes, content_md5``.
    """
    import hashlib

    import pandas as pd

    from chunkmill.session import ship_package

    ship_package(parts.sparkSession)
    n = num_partitions or parts.sparkSession.sparkContext.defaultParallelism
    ordered = parts.select("target", "ordinal", "path").repartition(n, "target").sortWithinPartitions(
        "target", "ordinal")

    def run(batches):
        fs, base = filesystem(root)
        cur = None

        def close(st):
            st["out"].close()
            fs.move(st["temp"], st["final"])
            if delete_inputs:
                for p in st["inputs"]:
                    fs.delete_file(p)
            return (st["target"], len(st["inputs"]), st["bytes"], st["md5"].hexdigest())

        for pdf in batches:
            done = []
            for target, path in zip(pdf["target"], pdf["path"]):
                if cur is None or cur["target"] != target:
                    if cur is not None:
                        done.append(close(cur))
                    final = inside(base, target)
                    fs.create_dir(posixpath.dirname(final), recursive=True)
                    temp = f"{posixpath.dirname(final)}/.{posixpath.basename(final)}.{uuid.uuid4().hex}.tmp"
                    cur = {"target": target, "inputs": [], "bytes": 0, "md5": hashlib.md5(),
                           "final": final, "temp": temp, "out": fs.open_output_stream(temp)}
                with fs.open_input_stream(path) as src:
                    while True:
                        block = src.read(1 << 20)
                        if not block:
                            break
                        cur["out"].write(block)
                        cur["md5"].update(block)
                        cur["bytes"] += len(block)
                cur["inputs"].append(path)
            if done:
                yield pd.DataFrame(done, columns=["target", "n_files", "n_bytes", "content_md5"])
        if cur is not None:
            yield pd.DataFrame([close(cur)], columns=["target", "n_files", "n_bytes", "content_md5"])

    return ordered.mapInPandas(run, "target string, n_files long, n_bytes long, content_md5 string")
