"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridspread.sources.tables import ensure_checkpoint_dir

#: Separators between words: space and the ASCII controls tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"
#: Text handed to a Python function at once, which bounds a worker's memory.
SLICE_BYTES = 8 << 20
#: Relations of at most this many (short) rows may be broadcast.
BROADCAST_ROWS = 100_000


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores appended until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cuts a batch into runs of rows of about ``SLICE_BYTES``; a row stays whole."""
    rows = max(1, batch.num_rows * SLICE_BYTES // max(batch.nbytes, SLICE_BYTES))
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)


def derive(df: DataFrame, inputs: list[str], name: str, schema: str,
           prepare: Callable[[], Callable[..., list[tuple]]], keep: list[str] | None = None) -> DataFrame:
    """Adds a struct column ``name`` of fields ``schema`` computed in Python.

    ``prepare`` runs once per task and returns the function that turns the
    value lists of the columns ``inputs`` into one tuple per row.  The columns
    ``keep`` (default: all) pass through unchanged.
    """
    keep = df.columns if keep is None else keep
    fields = StructType.fromDDL(schema)
    out = StructType([df.schema[c] for c in keep]).add(name, fields)
    arrow, kind = to_arrow_schema(out), to_arrow_schema(fields)

    def run(batches):
        compute = prepare()
        for batch in batches:
            for part in slices(batch):
                rows = compute(*(part.column(c).to_pylist() for c in range(len(inputs))))
                values = zip(*rows) if rows else [[] for _ in kind]
                made = pa.StructArray.from_arrays(
                    [pa.array(list(v), f.type) for v, f in zip(values, kind)], fields=list(kind))
                passed = [part.column(len(inputs) + i).cast(arrow.field(i).type) for i in range(len(keep))]
                yield pa.RecordBatch.from_arrays([*passed, made], schema=arrow)

    # positions, not names, so that columns may be both input and kept
    picked = df.select(*[F.col(f"`{c}`").alias(f"_in{i}") for i, c in enumerate(inputs)],
                       *[F.col(f"`{c}`").alias(f"_keep{i}") for i, c in enumerate(keep)])
    return picked.mapInArrow(run, out)


def settled(df: DataFrame) -> DataFrame:
    """Checkpoints ``df`` into the shared folder of the session, so that later
    steps neither repeat its work nor depend on one executor."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def settled_small(df: DataFrame) -> DataFrame:
    """``settled``, and marked for broadcast if it has few rows; a longer
    relation is left to a shuffled join."""
    kept = settled(df)
    return F.broadcast(kept) if kept.count() <= BROADCAST_ROWS else kept


def task_number() -> int:
    """Number of the running task's partition."""
    return TaskContext.get().partitionId()
