"""Run an Arrow kernel over one column of a DataFrame and keep chosen columns beside it."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructField, StructType

from chunkmill.llm.kernels import text_slices


def with_computed(df: DataFrame, source: str, outputs: Sequence[tuple[str, DataType, pa.DataType]],
                  kernel: Callable[[pa.Array], Sequence], keep: Sequence[str], slice_bytes: int | None = None) -> DataFrame:
    """Columns ``keep`` of ``df`` plus ``outputs``, which ``kernel`` computes per Arrow batch.

    ``kernel`` gets the ``source`` column and returns one array (or list) per output, row
    for row. Only ``keep`` and ``source`` are read. A kept column whose name equals an
    output's is replaced by the output, so clashing extra columns do no harm. With
    ``slice_bytes``, a batch of texts is computed and handed on in slices of about that size,
    so what a kernel holds doesn't grow with the batch.
    """
    names = [name for name, _, _ in outputs]
    kept = [c for c in dict.fromkeys(keep) if c not in names]
    fields = [df.schema[c] for c in kept] + [StructField(n, t, True) for n, t, _ in outputs]
    arrow_types = [arrow for _, _, arrow in outputs]
    source_at = kept.index(source) if source in kept else len(kept)

    def sliced(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        if slice_bytes is None:
            yield batch
        else:
            for first, last, _, _ in text_slices(batch.column(source_at), slice_bytes):
                yield batch.slice(first, last - first)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in sliced(whole)):
            made = [value if isinstance(value, pa.Array) else pa.array(value, type=arrow)
                    for value, arrow in zip(kernel(batch.column(source_at)), arrow_types, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(i) for i in range(len(kept))] + made, names=kept + names)

    columns = [df[c] for c in kept] + ([df[source]] if source_at == len(kept) else [])
    return df.select(*columns).mapInArrow(run, StructType(fields))
