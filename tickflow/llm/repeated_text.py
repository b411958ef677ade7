"""Removal of every long byte string that occurs more than once in the corpus.

Each 400-byte window belongs to an anchor: the smallest hash of 32 consecutive
bytes in it. Equal windows have equal anchors at equal places, so windows are only
compared below a common anchor. Consecutive windows of one anchor make an item.
Items that occur twice as a whole are repeated throughout. The windows of all other
items are split into runs by the place of their anchor. The windows of a run have a
core of 308 bytes in common, so only runs with equal cores can share windows. These
runs are split again, into parts whose windows have 389 bytes in common. Parts that are
equal are repeated throughout; of the others with equal cores, only the few bytes beside
the core are left to compare. This is done in a suffix array, where equal windows are
neighbours. So a text takes a few short rows for each place where it begins to differ
from others, however many others there are.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.hashing import mix, text_bytes
from tickflow.llm.suffix_array import suffix_array
from tickflow.llm.tables import blocks, documents, id_and_text
from tickflow.session import stage_table

LENGTH = 400
GRAM = 32
#: Parts with the same core that are compared in one suffix array.
GROUP_ITEMS = 512
#: Bytes that are hashed at once; a longer text is cut into overlapping pieces.
PIECE = 1 << 22

_U = np.uint64
_BASE = _U(0xD6E8FEB86659FD93)
_INVERSE = _U(pow(int(_BASE), -1, 1 << 64))
_BYTES = np.random.default_rng(9).integers(1, 1 << 63, 256, np.uint64)
#: Runs that the windows of an item are compared in, by how far their anchor is from their start.
RUNS = 4
#: Windows in a run, and the bytes that all of them have in common.
_STEP = -(-(LENGTH - GRAM + 1) // RUNS)
_CORE = LENGTH - _STEP + 1
#: Windows in a part of a run.
PART = 12
#: Stands for the core between the bytes beside it; in no UTF-8 text.
_MARK = 0xFE
_CORES = [f"core_{run}" for run in range(RUNS)]
_COLUMNS = ["low", "high", "at", "anchor", "content", *_CORES]
_ITEM = ", ".join(["doc_id {kind}, text_key long, low long, high long, at long, anchor long, content long", *(f"{c} int" for c in _CORES)])


@lru_cache(maxsize=2)
def _powers(base: int) -> np.ndarray:
    powers = np.full(PIECE + LENGTH, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


def rolling(data: np.ndarray) -> np.ndarray:
    """Running hash sums; differences of them are hashes of substrings."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * _powers(int(_BASE))[: len(data)], out=sums[1:])
    return sums


def substring_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix((sums[ends] - sums[starts]) * _powers(int(_INVERSE))[starts])


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values, from minima within fixed blocks."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max)
    padded[: len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def items(text: bytes) -> Iterator[tuple[np.ndarray, ...]]:
    """For the items of a text, the columns ``_COLUMNS``.

    ``low`` and ``high`` are an item's first and last window, ``at`` is its anchor. A
    core is a hash of the bytes that all windows of a run have in common, 0 if the item
    has no window in that run.
    """
    for cut in range(0, len(text) - LENGTH + 1, PIECE):
        data = np.frombuffer(text[cut : cut + PIECE + LENGTH - 1], np.uint8)
        sums = rolling(data)
        at = np.arange(len(data) - GRAM + 1)
        grams = substring_hashes(sums, at, at + GRAM)
        # The position in the low bits lets the leftmost of equal hashes win.
        place = _U((1 << 23) - 1)
        least = sliding_minimum((grams & ~place) | at.astype(np.uint64), LENGTH - GRAM + 1)
        low = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
        high = np.concatenate((low[1:], [len(least)])) - 1
        anchor = (least[low] & place).astype(np.int64)
        content = mix(substring_hashes(sums, low, high + LENGTH) + ((anchor - low) << 20 | (high - low)).astype(np.uint64))
        cores = []
        for nearest in range(0, RUNS * _STEP, _STEP):
            first, last = anchor - nearest - _STEP + 1, anchor - nearest
            there = (first <= high) & (last >= low)
            core = substring_hashes(sums, np.where(there, last, 0), np.where(there, first + LENGTH, 0))
            cores.append(np.where(there, core, _U(0)).astype(np.uint32).view(np.int32))
        yield low + cut, high + cut, anchor + cut, grams[anchor].view(np.int64), content.view(np.int64), *cores


def _itemise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        rows, parts = [], []
        for row, text in enumerate(block.column("text")):
            for part in items(text.as_buffer().to_pybytes()):
                rows.append(np.full(len(part[0]), row))
                parts.append(part)
        if rows:
            keys = [block.column(c).take(pa.array(np.concatenate(rows))) for c in ("doc_id", "text_key")]
            yield pa.RecordBatch.from_arrays([*keys, *(pa.array(np.concatenate(c)) for c in zip(*parts))], names=["doc_id", "text_key", *_COLUMNS])


def repeated_windows(texts: list[bytes], length: int) -> list[list[int]]:
    """For each text, the starts of its windows of ``length`` bytes that occur again in any of the texts."""
    times = Counter(texts)
    distinct = list(times)
    found = dict(zip(distinct, _shared_windows(distinct, length))) if len(distinct) > 1 else {}
    return [sorted(found[t]) if times[t] == 1 else list(range(len(t) - length + 1)) for t in texts]


def _shared_windows(texts: list[bytes], length: int) -> list[set[int]]:
    """The same for texts that all differ, from equal neighbours among their sorted suffixes."""
    joined = b"\0".join(t.replace(b"\0", b"\xff") for t in texts)  # 0xFF is in no UTF-8 text
    owner, offset = [], []
    for k, text in enumerate(texts):
        owner += [k] * (len(text) + 1)
        offset += range(len(text), -1, -1)
    order = [s for s in suffix_array(joined) if offset[s] >= length]
    found: list[set[int]] = [set() for _ in texts]
    for a, b in zip(order, order[1:]):
        if joined[a : a + length] == joined[b : b + length]:
            for s in (a, b):
                found[owner[s]].add(len(texts[owner[s]]) - offset[s])
    return found


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parts of runs: a hash of the core of each, and as ``edge`` the bytes beside it.

    Of the windows in a part, each has the core and PART - 1 bytes of the edge.
    """
    for block in blocks(batches, "bytes"):
        data, offsets = text_bytes(block.column("bytes"))
        sums = rolling(data)
        low, before = (block.column(c).to_numpy().astype(np.int64) for c in ("low", "skip"))
        # Windows are told apart by how many bytes they have before the core of the run.
        least = before - (np.diff(offsets) - LENGTH)
        for part in range(0, _STEP, PART):
            first, last = np.minimum(before, part + PART - 1), np.maximum(least, part)
            rows = np.flatnonzero(first >= last)
            first, last, skipped = first[rows], last[rows], (before - first)[rows]
            begin = offsets[rows] + skipped
            left, sizes = first - part, first - last + PART
            core = mix(substring_hashes(sums, begin + left, begin + left + LENGTH - PART + 1) + _U(part))
            ends = np.concatenate(([0], np.cumsum(sizes)))
            at = np.arange(ends[-1]) - np.repeat(ends[:-1] + left, sizes)  # 0 at the mark
            edge = data[np.repeat(begin + left, sizes) + at + np.where(at > 0, LENGTH - PART, 0)]
            edge[at == 0] = _MARK
            edges = pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(edge)])
            keys = [block.column(c).take(pa.array(rows)) for c in ("doc_id", "text_key", "n")]
            yield pa.RecordBatch.from_arrays([*keys, pa.array(low[rows] + skipped), pa.array(core.view(np.int64)), edges], names=["doc_id", "text_key", "n", "low", "core", "edge"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated windows of parts that come in groups with the same core."""
    for batch in batches:
        rows = []
        for group in batch.column("parts"):
            parts = group.as_py()
            for part, starts in zip(parts, repeated_windows([p["edge"] for p in parts], PART)):
                if part["n"] == 1:
                    rows += [(part["doc_id"], part["text_key"], part["low"] + w) for w in starts]
        if rows:
            ids, keys, starts = zip(*rows)
            kind = batch.column("parts").type.value_type.field("doc_id").type
            yield pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(keys, pa.int64()), pa.array(starts, pa.int64())], names=["doc_id", "text_key", "start"])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        out = {name: [] for name in ("n_bytes", "n_removed", "n_spans", "kept")}
        for text, spans in zip(block.column("text").to_pylist(), block.column("spans").to_pylist()):
            kept, end, last, removed = [], 0, -1, 0
            for low, high in sorted((s["low"], s["high"] + LENGTH) for s in spans or ()):
                if low > end or last < 0:
                    kept.append(text[end:low])
                    removed += 1
                end = last = max(end, high)
            kept.append(text[end:])
            rest = b"".join(kept)
            for name, value in zip(out, (len(text), len(text) - len(rest), removed, rest)):
                out[name].append(value)
        columns = [pa.array(v, pa.binary() if n == "kept" else pa.int64()) for n, v in out.items()]
        yield pa.RecordBatch.from_arrays([block.column("doc_id"), *columns], names=["doc_id", *out])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every document.

    ``kept`` is the text's bytes without any byte that lies in a string of LENGTH
    bytes which also starts elsewhere, in this or another document. Null texts count
    as empty and shorter texts stay whole. A repeated row repeats all its strings.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = id_and_text(docs).select("doc_id", F.xxhash64("text").alias("text_key"), F.col("text").cast("binary").alias("text"))
    found = stage_table(texts.mapInArrow(_itemise, _ITEM.format(kind=kind)), "repeats")
    contents = found.groupBy("anchor", "content").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "text_key", "low", "high", "at", *_CORES)).alias("item"))
    contents = stage_table(contents, "repeats")
    whole = found.join(contents.where("n > 1").select("anchor", "content"), ["anchor", "content"], "left_semi").select("doc_id", "text_key", "low", "high")

    # Runs of different items decide by their bytes, where one of the items is unique.
    runs = contents.select("anchor", "n", "item.*", F.posexplode(F.array(*[f"item.{c}" for c in _CORES])).alias("run", "core")).where("core <> 0")
    first, last = (F.col("at") - (F.col("run") + k) * _STEP for k in (1, 0))
    runs = runs.select("anchor", "run", "core", "n", F.col("doc_id").alias("item_id"), F.col("text_key").alias("item_key"), last.alias("core_at"), F.greatest("low", first + 1).alias("low"), F.least("high", last).alias("high"))
    run = ["anchor", "run", "core"]
    shared = runs.groupBy(run).agg(F.count(F.lit(1)).alias("different"), F.min("n").alias("least")).where("different > 1 and least = 1").drop("least")
    same = texts["doc_id"].eqNullSafe(F.col("item_id")) & (texts["text_key"] == F.col("item_key"))
    cut = F.substring("text", F.col("low").cast("int") + 1, (F.col("high") - F.col("low")).cast("int") + LENGTH)
    open_runs = runs.join(shared, run).join(texts, same).select("n", "doc_id", "text_key", "low", (F.col("core_at") - F.col("low")).cast("int").alias("skip"), cut.alias("bytes"))
    parts = stage_table(open_runs.mapInArrow(_split, f"doc_id {kind}, text_key long, n long, low long, core long, edge binary"), "repeats")

    # Equal parts are repeated; one of them stands for all when it is compared with others.
    one = [F.first(c).alias(c) for c in ("doc_id", "text_key", "low")]
    edges = stage_table(parts.groupBy("core", "edge").agg(F.sum("n").alias("n"), *one), "repeats")
    equal = parts.where("n = 1").join(edges.where("n > 1").select("core", "edge"), ["core", "edge"], "left_semi")
    equal = equal.select("doc_id", "text_key", "low", (F.col("low") + F.length("edge") - PART).alias("high"))
    shared = edges.groupBy("core").agg(F.count(F.lit(1)).alias("different"), F.min("n").alias("least")).where("different > 1 and least = 1")
    differing = edges.join(shared.drop("least"), "core")
    grouped = differing.where(F.col("different") <= GROUP_ITEMS).groupBy("core").agg(F.collect_list(F.struct("doc_id", "text_key", "low", "n", "edge")).alias("parts"))
    compared = grouped.select("parts").mapInArrow(_compare, f"doc_id {kind}, text_key long, start long")
    # Too many for one suffix array: their windows are counted, without the core.
    windows = F.transform(F.sequence(F.lit(1), F.length("edge") - PART + 1), lambda k: F.substring("edge", k, F.lit(PART)))
    counted = differing.where(F.col("different") > GROUP_ITEMS).select("core", "n", "doc_id", "text_key", "low", F.posexplode(windows).alias("at", "window"))
    twice = counted.groupBy("core", "window").agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    dealt = counted.where("n = 1").join(twice, ["core", "window"], "left_semi").select("doc_id", "text_key", (F.col("low") + F.col("at")).alias("start"))

    single = compared.union(dealt).select("doc_id", "text_key", F.col("start").alias("low"), F.col("start").alias("high")).union(equal)
    spans = whole.union(single).groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).agg(F.collect_set(F.struct("low", "high")).alias("spans"))
    rows = texts.join(spans, texts["doc_id"].eqNullSafe(spans["_id"]) & (texts["text_key"] == spans["_key"]), "left")
    return rows.select("doc_id", "text", "spans").mapInArrow(_remove, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Repeated strings of the documents table, with a digest of what is left of each text."""
    return remove_repeats(documents(spark, root)).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
