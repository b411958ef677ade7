"""Exact duplicates, owned by radix tries.

Texts are equal when they are identical after every run of white space
(space, tab to carriage return) is replaced by one space. Each task first
merges the copies it meets; what is left is dealt out by length and content
hash. The task that owns a hash range inserts the full byte strings into a
compressed radix (Patricia) trie whose terminal nodes hold the smallest
identifier and the number of copies, so equality is decided on the bytes. A
trie that outgrows its memory moves whole subtrees to a spill file, and they
are finished one after another.
"""

from __future__ import annotations

import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow.llm.tables import documents

#: Bytes of labels that one trie holds in memory before it spills a subtree.
TRIE_BYTES = 96 << 20
#: What a node is taken to need besides its label.
NODE_BYTES = 200

_OWNED = "text_sha256 string, n_bytes long, text binary, keep_id long, copies long"
_GROUPS = "text_sha256 string, keep_id long, group_size long"


def smaller(a: int | None, b: int | None) -> int | None:
    """The smaller identifier; a missing one loses."""
    if a is None or b is None:
        return b if a is None else a
    return min(a, b)


class Node:
    """A trie node: edges by first byte, and the group that ends here, if any.

    What lies below a node with a ``file`` has been moved there.
    """

    __slots__ = ("edges", "group", "file")

    def __init__(self, file=None):
        self.edges: dict[int, tuple[bytes, Node]] = {}
        self.group: list | None = None
        self.file = file


class RadixTrie:
    """Groups of equal byte strings, with bounded memory.

    ``add`` takes a string with its identifier, copies and tag; ``groups``
    yields ``(tag, smallest identifier, copies)`` once for every distinct string.
    """

    def __init__(self, limit: int = TRIE_BYTES):
        self.limit = limit
        self.root = Node()
        self.size = 0
        self.spilled: list = []

    def add(self, text: bytes, ident: int | None, copies: int, tag: str) -> None:
        node, at = self.root, 0
        while at < len(text) and node.file is None:
            edge = node.edges.get(text[at])
            if edge is None:
                leaf = Node()
                node.edges[text[at]] = (text[at:], leaf)
                self.size += len(text) - at + NODE_BYTES
                node, at = leaf, len(text)
                break
            label, child = edge
            if text.startswith(label, at):
                node, at = child, at + len(label)
                continue
            same = common_prefix(label, text[at : at + len(label)])
            middle = Node()
            middle.edges[label[same]] = (label[same:], child)
            node.edges[text[at]] = (label[:same], middle)
            self.size += NODE_BYTES
            node, at = middle, at + same
        if node.file is not None:
            pickle.dump((text[at:], ident, copies, tag), node.file)
            return
        if node.group is None:
            node.group = [tag, ident, copies]
        else:
            node.group[1] = smaller(node.group[1], ident)
            node.group[2] += copies
        while self.size > self.limit and self._spill():
            pass

    def _spill(self) -> bool:
        """Move the largest subtree below the first branching to a file; its later strings follow it.

        What all strings begin with stays, however long it is. Without a branching
        there is nothing to move.
        """
        node = self.root
        while len(held := [e for e in node.edges.values() if e[1].file is None]) == 1:
            node = held[0][1]
        if not held:
            return False
        size, first = max((held_bytes(label, child), label[0]) for label, child in held)
        label, child = node.edges[first]
        file = tempfile.TemporaryFile()
        for prefix, below in walk(child, label[1:]):
            if below.group is not None:
                tag, ident, copies = below.group
                pickle.dump((prefix, ident, copies, tag), file)
            if below.file is not None:  # moved before, from further down
                self.spilled.remove(below.file)
                for text, *rest in stored(below.file):
                    pickle.dump((prefix + text, *rest), file)
        node.edges[first] = (label[:1], Node(file))
        self.spilled.append(file)
        self.size += NODE_BYTES + 1 - size
        return True

    def groups(self) -> Iterator[tuple[str, int | None, int]]:
        trie, waiting = self, []
        while True:
            for _, node in walk(trie.root, b""):
                if node.group is not None:
                    yield tuple(node.group)
            waiting += trie.spilled
            if not waiting:
                return
            trie.root, trie = Node(), RadixTrie(self.limit)
            for string in stored(waiting.pop()):
                trie.add(*string)


def common_prefix(a: bytes, b: bytes) -> int:
    """Length of the common prefix, by bisection on slices."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[:middle] == b[:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def walk(node: Node, prefix: bytes) -> Iterator[tuple[bytes, Node]]:
    """Every node from ``node`` down with its string; an explicit stack allows deep tries."""
    stack = [(node, prefix)]
    while stack:
        node, prefix = stack.pop()
        yield prefix, node
        stack.extend((child, prefix + label) for label, child in node.edges.values())


def held_bytes(label: bytes, node: Node) -> int:
    """What an edge and all below it take in memory, as ``RadixTrie`` counts it."""
    total, stack = 0, [(label, node)]
    while stack:
        label, node = stack.pop()
        total += len(label) + NODE_BYTES
        stack.extend(node.edges.values())
    return total


def stored(file) -> Iterator[tuple]:
    """The strings of a spill file, which is closed at its end."""
    with file:
        file.seek(0)
        while True:
            try:
                yield pickle.load(file)
            except EOFError:
                return


def _merge_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Send each distinct text of this task once; later copies only as a count."""
    seen: dict[str, list] = {}
    for batch in batches:
        rows = {name: [] for name in ("text_sha256", "n_bytes", "text", "keep_id", "copies")}
        ids, shas = batch.column("doc_id").to_pylist(), batch.column("text_sha256").to_pylist()
        texts = batch.column("text")
        for row, (ident, sha) in enumerate(zip(ids, shas)):
            later = seen.get(sha)
            if later is not None:
                later[1] = smaller(later[1], ident)
                later[2] += 1
                continue
            text = texts[row].as_py()
            seen[sha] = [len(text), None, 0]
            for name, value in zip(rows, (sha, len(text), text, ident, 1)):
                rows[name].append(value)
        yield _owned(rows)
    again = [(sha, n, None, ident, copies) for sha, (n, ident, copies) in seen.items() if copies]
    if again:
        yield _owned(dict(zip(("text_sha256", "n_bytes", "text", "keep_id", "copies"), map(list, zip(*again)))))


def _owned(rows: dict[str, list]) -> pa.RecordBatch:
    types = (pa.string(), pa.int64(), pa.binary(), pa.int64(), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(rows.values(), types)], names=list(rows))


def _own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Insert all texts of one partition into its trie and emit a row for each group."""
    trie, counted = RadixTrie(), {}
    for batch in batches:
        for sha, text, ident, copies in zip(*(batch.column(c).to_pylist() for c in ("text_sha256", "text", "keep_id", "copies"))):
            if text is None:  # the text itself came, or comes, in another row
                held = counted.setdefault(sha, [None, 0])
                held[0], held[1] = smaller(held[0], ident), held[1] + copies
            else:
                trie.add(text, ident, copies, sha)
    out: list[tuple] = []
    for sha, ident, copies in trie.groups():
        more = counted.get(sha, (None, 0))
        out.append((sha, smaller(ident, more[0]), copies + more[1]))
        if len(out) == 10_000:
            yield _group_batch(out)
            out = []
    if out:
        yield _group_batch(out)


def _group_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows))
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[0], pa.string()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int64())],
        names=["text_sha256", "keep_id", "group_size"],
    )


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document with its group of equal texts.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``. A null text
    counts as empty. The smallest non-null ``doc_id`` of a group stays; a group
    without any keeps one of its rows. If a row is repeated with its id, one of
    the repeated rows is kept. Other columns of ``docs`` are ignored.
    """
    plain = F.regexp_replace(F.coalesce(docs["text"], F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), plain.cast("binary").alias("text"))
    texts = texts.withColumn("text_sha256", F.sha2("text", 256))
    groups = (
        texts.mapInArrow(_merge_in_task, _OWNED)
        .repartition("n_bytes", "text_sha256")
        .mapInArrow(_own, _GROUPS)
    )
    # Repeated rows are numbered before the join, on a key that no large group shares.
    repeats = Window.partitionBy("text_sha256", "doc_id").orderBy("text_sha256")
    rows = texts.select("doc_id", "text_sha256").withColumn("_repeat", F.row_number().over(repeats))
    return rows.join(groups, "text_sha256").select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("_repeat") == 1)).alias("kept"),
        "text_sha256",
    )


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Exact duplicates of the documents table."""
    return exact_duplicates(documents(spark, root))
