"""Token counts of whole texts, by a two-tier lookup in the map tasks.

A byte-level BPE never merges across pre-tokens (a word with its leading space,
a run of digits or signs), so a text has as many tokens as its pre-tokens
together. The lengths of frequent pre-tokens travel to every task in one
bounded table; the tokenizer encodes the others once, and a bounded cache in
the Python worker keeps them. No pre-token is ever shuffled.
"""

from __future__ import annotations

import json
import os
import re
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.tables import blocks, documents, held, id_and_text

#: Documents, in expectation, from which frequent pre-tokens are learned. They
#: only decide what is looked up fast, never a count.
SAMPLE_DOCS = 2000
#: Entries of the shared table, and of a worker's cache with it.
TABLE_ENTRIES = 50_000
CACHE_ENTRIES = 400_000

#: The pre-tokens, in terms of the standard library's classes. They agree with
#: the tokenizer's own on the characters below; other texts are encoded whole.
_PIECES = re.compile(r" ?[^\W\d_]+|'(?:[stmd]|re|ve|ll)| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
_OTHER = re.compile("[^\t\n\r -~¡-±´¶-¸»¿-ɏΑ-ΡΣ-ωА-я‐-‧ぁ-ゖァ-ヺ一-龥]")


class TokenCounter:
    """Counts the tokens of texts as the tokenizer's own encoding would."""

    def __init__(self, tokenizer_json: str, frequent: dict[str, int] | None = None, cache_entries: int = CACHE_ENTRIES):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        ranks = merge_ranks(tokenizer_json)
        self.merges = ranks and tiktoken.Encoding("merges", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={})
        self.cache_entries = cache_entries
        self.lengths = dict(frequent or {})

    def pieces(self, text: str) -> list[str] | None:
        """The pre-tokens, or None for a text that the tokenizer must take whole."""
        if _OTHER.search(text) or any(token in text for token in self.special):
            return None
        return _PIECES.findall(text)

    def encoded_lengths(self, texts: list[str]) -> list[int]:
        return [len(e) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text. What the tables lack is encoded together."""
        totals, missing, whole = [0] * len(texts), [], []
        for row, text in enumerate(texts):
            pieces = self.pieces(text)
            if pieces is None:
                whole.append(row)
                continue
            lengths = list(map(self.lengths.get, pieces))
            if None in lengths:
                missing += [(row, piece) for piece, n in zip(pieces, lengths) if n is None]
                lengths = filter(None, lengths)
            totals[row] = sum(lengths)
        for row, n in zip(whole, self.encoded_lengths([texts[row] for row in whole])):
            totals[row] = n
        found = self.piece_lengths({piece for _, piece in missing})
        for row, piece in missing:
            totals[row] += found[piece]
        room = self.cache_entries - len(self.lengths)
        self.lengths.update(found if len(found) <= room else dict(list(found.items())[: max(0, room)]))
        return totals

    def piece_lengths(self, pieces: Iterable[str]) -> dict[str, int]:
        """Tokens of single pre-tokens, each encoded once."""
        if self.merges is None:
            pieces = list(pieces)
            return dict(zip(pieces, self.encoded_lengths(pieces)))
        return {piece: len(self.merges.encode_ordinary(piece)) for piece in pieces}


def merge_ranks(tokenizer_json: str) -> dict[bytes, int] | None:
    """The vocabulary as ranks of byte strings, or None if its merges are not in order of their ids.

    With ranks the same merges run several times faster on short strings.
    """
    model = json.loads(tokenizer_json)["model"]
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    to_byte = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
    vocabulary = model["vocab"]
    merged = [vocabulary.get("".join(m if isinstance(m, list) else m.split(" "))) for m in model["merges"]]
    if model.get("ignore_merges") or merged != list(range(256, 256 + len(merged))) or len(vocabulary) != 256 + len(merged):
        return None
    return {bytes(map(to_byte.__getitem__, word)): rank for word, rank in vocabulary.items()}


def worker_counter(key: str, shared: Broadcast) -> TokenCounter:
    """The counter that a Python worker keeps from task to task of one job."""
    return held(("counter", key), lambda: TokenCounter(*shared.value))


def frequent_lengths(docs: DataFrame, tokenizer_json: str, sample_docs: int = SAMPLE_DOCS, entries: int = TABLE_ENTRIES) -> dict[str, int]:
    """Token counts of the most frequent pre-tokens in a bounded sample of documents."""
    n = docs.count()
    if not n:
        return {}

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, seen = TokenCounter(tokenizer_json), Counter()
        for batch in batches:
            for text in batch.column("text").to_pylist():
                seen.update(p for p in counter.pieces(text) or () if len(p) <= 32)
        top = [(p, k) for p, k in seen.most_common(entries) if k > 1]
        yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in top], pa.string()), pa.array([k for _, k in top], pa.int64())], names=["piece", "n"])

    sample = docs.select("text").sample(fraction=min(1.0, sample_docs / n), seed=7)
    counts: Counter = Counter()
    table = sample.mapInArrow(tally, "piece string, n long").toArrow()
    for piece, k in zip(table.column("piece").to_pylist(), table.column("n").to_pylist()):
        counts[piece] += k
    pieces = [p for p, _ in counts.most_common(entries)]
    return TokenCounter(tokenizer_json).piece_lengths(pieces)


def token_counts(docs: DataFrame, tokenizer_json: str, limit: int = 512) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every document.

    ``tokenizer_json`` is the content of a byte-level BPE file of the tokenizers
    library. A null text counts as empty and has no tokens. The strings of
    special tokens count as the library takes them by default. Each row is
    counted by itself, so repeated rows repeat in the result.
    """
    spark = docs.sparkSession
    docs = id_and_text(docs)
    shared = spark.sparkContext.broadcast((tokenizer_json, frequent_lengths(docs, tokenizer_json)))

    key = uuid.uuid4().hex

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = worker_counter(key, shared)
        for block in blocks(batches, holds=True):
            tokens = pa.array(counter.count(block.column("text").to_pylist()), pa.int64())
            sizes = pa.compute.binary_length(block.column("text")).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), sizes, tokens], names=["doc_id", "n_bytes", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    counted = docs.mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts of the documents table; the tokenizer file defaults to one below TOKENIZER_DIR."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        return token_counts(documents(spark, root), file.read())
