"""SentencePiece models run by the tokenizers library.

The model file is a protocol buffer. Its pieces, scores, normaliser settings and
byte pieces are read directly and rebuilt as a tokenizer: a unigram model keeps
its scores, a BPE model gets the merges that its scores imply. White space
becomes the marker U+2581, and as no piece has the marker behind another
character, every word is encoded by itself and remembered. Each word that is new
to a worker is also encoded by the sentencepiece library; where the two differ,
the library's ids are taken and the difference is counted.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from tickflow.llm.tables import blocks, documents, held

MARK = "▁"
#: Bytes of words and ids that a worker remembers; Python's own take comes on top of
#: them, about four times as much.
CACHE_BYTES = 4 << 20
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_CHUNKS = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")


def _fields(data: bytes) -> Iterator[tuple[int, object]]:
    """Field numbers and raw values of a protocol buffer message."""

    def varint(at: int) -> tuple[int, int]:
        value = shift = 0
        while True:
            value |= (data[at] & 127) << shift
            at, shift = at + 1, shift + 7
            if data[at - 1] < 128:
                return value, at

    at = 0
    while at < len(data):
        tag, at = varint(at)
        if tag & 7 == 0:
            value, at = varint(at)
        elif tag & 7 == 2:
            size, at = varint(at)
            value, at = data[at : at + size], at + size
        else:
            size = 4 if tag & 7 == 5 else 8
            value, at = struct.unpack("<f" if size == 4 else "<d", data[at : at + size])[0], at + size
        yield tag >> 3, value


class Model:
    """What a SentencePiece file says: pieces ``(text, score, kind)`` and settings."""

    def __init__(self, data: bytes):
        self.pieces: list[tuple[str, float, int]] = []
        self.unigram, self.charsmap = True, b""
        self.dummy_prefix, self.squeeze = True, True
        for field, value in _fields(data):
            if field == 1:
                piece = dict(_fields(value))
                self.pieces.append((piece[1].decode(), piece.get(2, 0.0), piece.get(3, _NORMAL)))
            elif field == 2:
                self.unigram = dict(_fields(value)).get(3, 1) == 1
            elif field == 3:
                spec = dict(_fields(value))
                self.charsmap = spec.get(2, b"")
                self.dummy_prefix, self.squeeze = bool(spec.get(3, 1)), bool(spec.get(4, 1))

    def tokenizer(self):
        """The model as a tokenizer for single words with their marker."""
        from tokenizers import Tokenizer, models

        unknown = next((k for k, p in enumerate(self.pieces) if p[2] == _UNKNOWN), 0)
        fallback = any(kind == _BYTE for _, _, kind in self.pieces)
        if self.unigram:
            return Tokenizer(models.Unigram([(text, score) for text, score, _ in self.pieces], unknown, fallback))
        ids = {text: k for k, (text, _, _) in enumerate(self.pieces)}
        merges = []
        for text, score, kind in self.pieces:
            if kind == _NORMAL:
                halves = [(text[:k], text[k:]) for k in range(1, len(text)) if text[:k] in ids and text[k:] in ids]
                merges += [(-score, ids[a], ids[b], (a, b)) for a, b in halves]
        return Tokenizer(models.BPE(ids, [m[3] for m in sorted(merges)], unk_token=self.pieces[unknown][0], byte_fallback=fallback, fuse_unk=True))


class Codec:
    """Encodes and decodes texts; ``differing`` counts words on which the libraries disagreed."""

    def __init__(self, data: bytes, cache_bytes: int = CACHE_BYTES):
        import sentencepiece
        from tokenizers import normalizers

        self.model = Model(data)
        self.tokenizer = self.model.tokenizer()
        self.library = sentencepiece.SentencePieceProcessor(model_proto=data)
        self.charsmap = normalizers.Precompiled(self.model.charsmap) if self.model.charsmap else None
        self.by_word = not any(MARK in text.lstrip(MARK) for text, _, kind in self.model.pieces if kind == _NORMAL)
        self.room, self.cache, self.differing = cache_bytes, {}, 0
        self.table = [self._bytes(text, kind) for text, _, kind in self.model.pieces]

    @staticmethod
    def _bytes(text: str, kind: int) -> bytes:
        if kind == _BYTE:
            return bytes([int(text[1:-1], 16)])
        if kind == _CONTROL:
            return b""
        return " ⁇ ".encode() if kind == _UNKNOWN else text.replace(MARK, " ").encode()

    def normalised(self, text: str) -> str:
        """The text as the model sees it, with markers for spaces."""
        if self.charsmap:
            text = self.charsmap.normalize_str(text)
        if self.model.squeeze:
            text = re.sub(" +", " ", text).strip(" ")
        if text and self.model.dummy_prefix:
            text = " " + text
        return text.replace(" ", MARK)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text; words that aren't remembered are encoded in one batch."""
        split = [_CHUNKS.findall(t) if self.by_word else [t] if t else [] for t in map(self.normalised, texts)]
        new = list({word for words in split for word in words if word not in self.cache})
        found = {}
        for word, encoding in zip(new, self.tokenizer.encode_batch(new, add_special_tokens=False)):
            found[word] = np.array(self._checked(word, encoding.ids), np.int32).tobytes()
        look = self.cache.get
        out = [np.frombuffer(b"".join([found[w] if (ids := look(w)) is None else ids for w in words]), np.int32) for words in split]
        for word in new:
            self.room -= len(word) + len(found[word])
            if self.room < 0:
                break
            self.cache[word] = found[word]
        return out

    def _checked(self, word: str, ids: list[int]) -> list[int]:
        if self.model.charsmap or self.model.squeeze or (self.model.dummy_prefix and not word.startswith(MARK)):
            return ids  # the library would normalise such a word again
        plain = word.replace(MARK, " ")
        expected = self.library.encode(plain[1:] if self.model.dummy_prefix else plain)
        if len(plain) > 1 and expected != ids:
            self.differing += 1
            return expected
        return ids

    def decode(self, ids: np.ndarray) -> str:
        """The text of a sequence of ids; bytes that aren't UTF-8 become U+FFFD."""
        text = b"".join(map(self.table.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if self.model.dummy_prefix and text.startswith(" ") else text


def worker_codec(shared: Broadcast) -> Codec:
    """The codec that a Python worker keeps from task to task."""
    return held(("codec", hash(shared.value)), lambda: Codec(shared.value))


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """Adds ``token_ids``, ``n_tokens`` and ``round_trip`` to the columns of ``docs``.

    ``round_trip`` tells whether the decoded ids give the text again. ``model`` is
    the content of a SentencePiece file. A null text counts as empty and has no
    tokens. Columns of ``docs`` that have one of these names are replaced.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "true")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = [c for c in docs.columns if c.lower() not in ("token_ids", "n_tokens", "round_trip")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = worker_codec(shared)
        for block in blocks(batches, holds=True):
            texts = [t or "" for t in block.column("text").to_pylist()]
            encoded = codec.encode(texts)
            sizes = np.array([len(e) for e in encoded], np.int64)
            ids = pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32), np.concatenate(encoded))
            same = pa.array([codec.decode(e) == t for e, t in zip(encoded, texts)], pa.bool_())
            yield pa.RecordBatch.from_arrays([*block.columns, ids, pa.array(sizes), same], names=[*names, "token_ids", "n_tokens", "round_trip"])

    docs = docs.select(*names)
    kinds = StructType([*docs.schema.fields]).add("token_ids", ArrayType(IntegerType())).add("n_tokens", "long").add("round_trip", "boolean")
    return docs.mapInArrow(encode, kinds)


def model_file(path: str | None = None) -> bytes:
    """The content of a model file; the default is one below TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def document_subwords(spark: SparkSession, root: str) -> DataFrame:
    """Ids of every document of the documents table."""
    docs = documents(spark, root).select("doc_id", F.col("text"))
    return encode_documents(docs, model_file()).drop("text")
