"""Hard negatives from an inverted multi-index.

Vectors are cut into two halves, and each half-space has its own small codebook; a
pair of codewords is a cell. For an anchor, a half's bound is its inner product with
the codeword plus its length times the codeword's radius, so the two bounds of a cell
add up to more than any score inside it. A heap walks the cells from the highest sum
down, and stops once no cell left can change the answer. The results are exact; the
codebooks only decide how much is visited.

Rows and anchors are dealt into blocks of bounded size. A task searches one block of
rows for one block of anchors, and returns a few rows for each anchor, which are then
merged.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow.session import stage_table

#: Codewords of each half-space.
CODEWORDS = 8
#: Vectors from which the codebooks are learnt, those with the least hashes of their ids.
SAMPLE = 4096
#: Most rows, on average, and anchors that a task holds.
BLOCK_ROWS, BLOCK_ANCHORS = 32_768, 8_192
#: Rows gathered from the heap's cells before they are scored together.
GATHER = 2_048
_FOUND = "anchor long, positive long, positive_score long, id long, score long"


def usable_vectors(rows: DataFrame, scale: int = 256) -> DataFrame:
    """``id``, ``label`` and whole-number ``vector`` of the rows that can take part.

    Left out are rows with a null label or vector, or a null or non-finite component.
    A component x becomes floor(scale * x).
    """
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform(F.col("vector").cast("array<double>"), lambda x: F.floor(x * scale).cast("long"))
    return rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & ~bad).select("id", "label", whole.alias("vector"))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; a shorter vector ends in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values, ends = column.flatten().to_numpy(zero_copy_only=False), np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False))
    if len(values) == width * len(column):
        return values.reshape(len(column), width).astype(np.float64)
    out = np.zeros((len(column), width))
    for k, part in enumerate(np.split(values, ends[:-1])):
        out[k, : len(part)] = part
    return out


def learn_codebook(points: np.ndarray, size: int = CODEWORDS, steps: int = 12) -> np.ndarray:
    """Codewords of a half-space by k-means, from the first different points on."""
    words = np.unique(points, axis=0)
    words = words[np.linspace(0, len(words) - 1, min(size, len(words))).astype(int)]
    for _ in range(steps):
        near = nearest(points, words)
        for k in range(len(words)):
            if (near == k).any():
                words[k] = points[near == k].mean(0)
    return words


def nearest(points: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.argmin((words**2).sum(1) - 2 * points @ words.T, 1)


@dataclass
class Block:
    """Rows of one block, those of a cell side by side."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    starts: np.ndarray
    words: tuple[np.ndarray, np.ndarray]
    radii: tuple[np.ndarray, np.ndarray]

    @classmethod
    def of(cls, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, words: tuple[np.ndarray, np.ndarray]) -> Block:
        middle = words[0].shape[1]
        halves = vectors[:, :middle], vectors[:, middle:]
        near = [nearest(h, w) for h, w in zip(halves, words)]
        radii = []
        for half, word, at in zip(halves, words, near):
            far = np.zeros(len(word))
            np.maximum.at(far, at, np.sqrt(((half - word[at]) ** 2).sum(1)))
            radii.append(far)
        cell = near[0] * len(words[1]) + near[1]
        order = np.lexsort((ids, cell))
        starts = np.searchsorted(cell[order], np.arange(len(words[0]) * len(words[1]) + 1))
        return cls(ids[order], labels[order], vectors[order], starts, words, (radii[0], radii[1]))

    def descending(self, anchor: np.ndarray) -> Iterator[tuple[float, int, int]]:
        """Cells with rows, from the highest bound on: the bound, and where their rows lie."""
        middle = self.words[0].shape[1]
        sides = []
        for half, word, radius in zip((anchor[:middle], anchor[middle:]), self.words, self.radii):
            bound = word @ half + np.sqrt(half @ half) * radius
            order = np.argsort(-bound)
            sides.append((bound[order].tolist(), order.tolist()))
        (a, first), (b, second) = sides
        heap, seen = [(-a[0] - b[0], 0, 0)], {(0, 0)}
        while heap:
            bound, i, j = heapq.heappop(heap)
            cell = first[i] * len(b) + second[j]
            if self.starts[cell] < self.starts[cell + 1]:
                # Rounding of the bound must not hide a row.
                yield -bound * (1 + 1e-9 * (bound < 0)) + 1e-3, self.starts[cell], self.starts[cell + 1]
            for after in ((i + 1, j), (i, j + 1)):
                if after[0] < len(a) and after[1] < len(b) and after not in seen:
                    seen.add(after)
                    heapq.heappush(heap, (-a[after[0]] - b[after[1]], *after))

    def search(self, anchor: np.ndarray, wanted: list[tuple[Callable[[np.ndarray], np.ndarray], int, float, float]]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window, the best rows: ids and scores.

        A window is a test of rows by their places, how many rows it takes, and its
        least and greatest score. It is certain once it is full and every cell left is
        bounded below its last score, or once they all lie below its least score.
        """
        best = [(np.empty(0, np.int64), np.empty(0)) for _ in wanted]
        open_windows, gathered, size = set(range(len(wanted))), [], 0
        cells = self.descending(anchor)
        upcoming = next(cells, None)
        while upcoming and open_windows:
            gathered.append(np.arange(upcoming[1], upcoming[2]))
            size += len(gathered[-1])
            upcoming = next(cells, None)
            if upcoming and size < GATHER:
                continue
            at = np.concatenate(gathered)
            gathered, size = [], 0
            scores = self.vectors[at] @ anchor
            for k in list(open_windows):
                fits, count, least, most = wanted[k]
                inside = np.flatnonzero((scores >= least) & (scores <= most))
                inside = inside[fits(at[inside])]
                ids, values = np.concatenate((best[k][0], self.ids[at[inside]])), np.concatenate((best[k][1], scores[inside]))
                order = np.lexsort((ids, -values))[:count]
                best[k] = ids[order], values[order]
                if upcoming and (upcoming[0] < least or len(order) == count and upcoming[0] < best[k][1][-1]):
                    open_windows.discard(k)
        return best


def _search_blocks(rows: DataFrame, anchors: DataFrame, words: tuple[np.ndarray, np.ndarray], sizes: tuple[int, int], windows: Callable) -> DataFrame:
    """What ``windows`` asks of every block of rows for every anchor, unmerged.

    ``windows(block, anchor)`` gives pairs of a positive, as id and score, and its window.
    """
    row_blocks, anchor_blocks = sizes
    dealt = lambda blocks: F.pmod(F.xxhash64("id", "vector"), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    left = rows.select("*", dealt(row_blocks).alias("r"), every(anchor_blocks).alias("a"))
    right = anchors.select("*", every(row_blocks).alias("r"), dealt(anchor_blocks).alias("a"))
    width = words[0].shape[1] + words[1].shape[1]

    def search(block: pa.Table, asked: pa.Table) -> pa.Table:
        found = {name: [] for name in ("anchor", "positive", "positive_score", "id", "score")}
        if block.num_rows and asked.num_rows:
            held = Block.of(block["id"].to_numpy(), block["label"].to_numpy(), matrix(block["vector"], width), words)
            vectors = matrix(asked["vector"], width)
            for row, anchor in zip(asked.drop_columns(["vector"]).to_pylist(), vectors):
                named = windows(held, row)
                for (positive, positive_score, _), (ids, scores) in zip(named, held.search(anchor, [w for _, _, w in named])):
                    for name, value in (("anchor", row["id"]), ("positive", positive), ("positive_score", positive_score)):
                        found[name].append(np.full(len(ids), value, np.int64))
                    found["id"].append(ids)
                    found["score"].append(scores.astype(np.int64))
        return pa.table({name: np.concatenate(parts) if parts else np.empty(0, np.int64) for name, parts in found.items()})

    return left.groupBy("r", "a").cogroup(right.groupBy("r", "a")).applyInArrow(search, _FOUND)


def _merged(found: DataFrame, keys: list[str], count: int) -> DataFrame:
    """The best ``count`` rows of each key, with their ``rank`` from 1."""
    best = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)


def hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90) -> DataFrame:
    """For every anchor and each of its best positives, the best negatives in a window.

    ``rows`` and ``anchors`` have ``id``, ``label`` and ``vector``, as `usable_vectors`
    gives them; anchors are searched among all rows. A score is an inner product.
    Positives are the best rows with the anchor's label and another id; negatives have
    another label and a score from ``least`` to ``most`` percent of the positive's.
    Higher scores come first, then smaller ids. Rows that share an id are rows of their
    own. Scores must be below 2**53. Without rows or anchors there is no result.
    """
    rows, anchors = stage_table(rows, "vectors"), stage_table(anchors.withColumnRenamed("label", "own"), "vectors")
    count, width = rows.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    sample = rows.select(F.xxhash64("id", "vector").alias("h"), "vector").orderBy("h").limit(SAMPLE).select("vector").toArrow()["vector"]
    learnt = matrix(sample, max(width or 0, 2))
    middle = learnt.shape[1] // 2
    empty = np.zeros((1, learnt.shape[1]))
    learnt = learnt if len(learnt) else empty
    words = learn_codebook(learnt[:, :middle]), learn_codebook(learnt[:, middle:])
    tasks = rows.sparkSession.sparkContext.defaultParallelism
    sizes = max(-(-(count or 0) // BLOCK_ROWS), tasks), -(-anchors.count() // BLOCK_ANCHORS) or 1

    def same_label(block: Block, row: dict) -> list:
        fits = lambda at: (block.labels[at] == row["own"]) & (block.ids[at] != row["id"])
        return [(0, 0, (fits, positives, -np.inf, np.inf))]

    def other_label(block: Block, row: dict) -> list:
        fits = lambda at: block.labels[at] != row["own"]
        # Whole scores s with least * p <= 100 * s <= most * p; none if p is below 0.
        bounds = lambda p: (-(-least * p // 100), most * p // 100)
        return [(p["id"], p["score"], (fits, negatives, *bounds(p["score"]))) for p in row["positives"]]

    near = _merged(_search_blocks(rows, anchors, words, sizes, same_label), ["anchor"], positives)
    near = near.groupBy("anchor").agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    asked = stage_table(anchors.join(near, anchors["id"] == near["anchor"]).drop("anchor"), "vectors")
    found = _search_blocks(rows, asked, words, sizes, other_label)
    return _merged(found, ["anchor", "positive"], negatives).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), F.col("rank").cast("int"),
        F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"),
    )


def embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The embeddings table below ``root`` as ``id``, ``label`` and ``vector``."""
    table = spark.read.parquet(f"{root.rstrip('/')}/embeddings.parquet")
    return table.select(F.col("vec_id").alias("id"), F.col("label").cast("long").alias("label"), F.col("embedding").alias("vector"))


def embedding_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives for every hundredth vector of the embeddings table."""
    rows = usable_vectors(embeddings(spark, root))
    return hard_negatives(rows, rows.where("id % 100 = 0"))
