"""Access to the document tables, and helpers shared by the operators."""

from __future__ import annotations

import ctypes
import os
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Text handled at once by vectorised code, in bytes: its temporary arrays take
#: some tens of times as much.
BLOCK_BYTES = 2 << 20


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents table below ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")


def benchmark(spark: SparkSession, root: str) -> DataFrame:
    """The benchmark table below ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet")


def id_and_text(docs: DataFrame) -> DataFrame:
    """Only ``doc_id`` and ``text``, a null text as an empty one."""
    return docs.select("doc_id", F.coalesce(docs["text"], F.lit("")).alias("text"))


def held_out(doc_id, modulus: int, remainder: int):
    """Whether a document is kept from learning: crc32 of its id as text decides.

    A null id counts as the empty text.
    """
    key = F.coalesce(doc_id.cast("string"), F.lit(""))
    return F.crc32(key.cast("binary")) % modulus == remainder


_held: dict = {}


def held(key, build: Callable[[], object]):
    """What an operator keeps in a Python worker from task to task; only the last thing is kept."""
    if key not in _held:
        drop_held()
        _held[key] = build()
    return _held[key]


def drop_held() -> None:
    """Free what ``held`` keeps, and return the memory to the system.

    The allocators would keep most of it for this worker, while the executor's other
    processes need it.
    """
    if _held:
        _held.clear()
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None) if os.name == "posix" else None  # only glibc has it
        if trim is not None:
            trim(0)


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text", holds: bool = False, most: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of rows whose text takes about ``most`` bytes.

    A single longer text is a block by itself. Workers outlive a job, so an operator
    that ``holds`` nothing frees what an earlier one has left there.
    """
    if not holds:
        drop_held()
    for batch in batches:
        sizes = batch.column(column).nbytes
        if sizes <= most:
            if batch.num_rows:
                yield batch
            continue
        lengths = pa.compute.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        start = size = 0
        for row, length in enumerate(lengths):
            if size and size + length > most:
                yield batch.slice(start, row - start)
                start, size = row, 0
            size += int(length)
        yield batch.slice(start)


def drop_documents(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` isn't in ``dropped``; a null id matches a null one."""
    ids = dropped.select(F.col("doc_id").alias("_dropped_id"))
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["_dropped_id"]), "left_anti")
