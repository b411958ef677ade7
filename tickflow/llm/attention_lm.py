"""Text scores from a small causal self-attention model, trained here in numpy.

The weights are learned from every training document: all tasks train copies of
the model on their own documents, and the copies are averaged after each round.

The model reads subword ids. It predicts the class of the next id from a window of
those before it; within a class, ids follow their frequency. Windows overlap by
half, and each id is scored once, in the window that gives it the longer context.

A word's probability mixes the product of its subwords' probabilities with its
smoothed share in all training text, in which all unseen words are one event. Word counts cover every training document: frequent
words are looked up in a bounded table that each task has, all others are joined.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from copy import copy
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.hashing import text_bytes, word_hashes
from tickflow.llm.subword_codec import MARK, Codec, Model, model_file
from tickflow.llm.tables import blocks, documents, held, held_out, id_and_text
from tickflow.session import stage_table

CONTEXT, SCORED = 32, 16
WIDTH, CLASSES = 16, 128
#: Windows in a training step, and steps that a small corpus is repeated for.
BATCH, LEAST_STEPS = 96, 600
#: Times that the copies of the model are averaged.
ROUNDS = 4
#: Subwords, about, that one task trains on in all rounds together.
TASK_SUBWORDS = 4_000_000
#: Words whose counts every task holds (16 bytes each).
FREQUENT_WORDS = 500_000
#: Words whose subwords a worker remembers (about 40 bytes each).
REMEMBERED_WORDS = 300_000
#: Text that is spelled and scored at once, in bytes. Each has many subwords, with several numbers for each of them.
SPELLED_BYTES = 1 << 19
#: Weight of the attention model in a word's probability.
SHARE = 0.2
BEGIN, END = 1, 2
#: Stands for the end of a text among word hashes.
END_WORD = np.uint64(0x5DEECE66D1234567)


class AttentionModel:
    """One attention head over subword embeddings, with a class-factored output."""

    def __init__(self, counts: np.ndarray, seed: int = 3):
        """``counts`` has the number of times that each subword occurs in the training texts."""
        random = np.random.default_rng(seed)
        vocabulary, counts = len(counts), counts + 0.1
        order = np.argsort(-counts, kind="stable")
        own = CLASSES * 3 // 4  # the most frequent ids are classes by themselves
        self.of = np.empty(vocabulary, np.int64)
        self.of[order[:own]] = np.arange(own)
        rest = np.cumsum(counts[order[own:]])
        self.of[order[own:]] = own + np.minimum((rest / rest[-1] * (CLASSES - own)).astype(np.int64), CLASSES - own - 1)
        self.inside = np.log(counts / np.bincount(self.of, counts, CLASSES)[self.of])
        draw = lambda *shape: (random.standard_normal(shape) / np.sqrt(shape[-2])).astype(np.float32)
        self.w = {
            "embed": 0.3 * random.standard_normal((vocabulary, WIDTH)).astype(np.float32),
            "place": 0.1 * random.standard_normal((CONTEXT, WIDTH)).astype(np.float32),
            "query": draw(WIDTH, WIDTH), "key": draw(WIDTH, WIDTH), "value": draw(WIDTH, WIDTH), "last": draw(WIDTH, WIDTH),
            "out": draw(WIDTH, CLASSES), "bias": np.zeros(CLASSES, np.float32),
        }
        # A scored position sees itself and everything before it.
        self.mask = np.where(np.arange(CONTEXT) <= np.arange(CONTEXT - SCORED, CONTEXT)[:, None], 0, -1e9).astype(np.float32)

    def copy(self) -> AttentionModel:
        """The same model with weights of its own."""
        other = copy(self)
        other.w = {n: p.copy() for n, p in self.w.items()}
        return other

    def forward(self, x: np.ndarray, first: np.ndarray):
        """Scores of the next class, up to a constant, for the last SCORED places of each window in a row.

        ``x`` has the embeddings of the windows, ``first`` those that begin a text:
        their places before it are not read.
        """
        w, n = self.w, len(x)
        x += w["place"]
        tail, x = x[:, -SCORED:].reshape(-1, WIDTH), x.reshape(-1, WIDTH)
        kv = (x @ np.hstack((w["key"], w["value"]))).reshape(n, -1, 2 * WIDTH)
        q, k, v = (tail @ w["query"]).reshape(n, -1, WIDTH), kv[:, :, :WIDTH], kv[:, :, WIDTH:]
        a = (q * np.float32(WIDTH**-0.5)) @ k.transpose(0, 2, 1)
        a += self.mask
        a[first, :, : CONTEXT - SCORED] = -1e9
        a -= a.max(axis=2, keepdims=True)
        np.exp(a, out=a)
        a /= a.sum(axis=2, keepdims=True)
        h = np.tanh(tail @ w["last"] + (a @ v).reshape(-1, WIDTH))
        logits = h @ w["out"]
        logits += w["bias"]
        # No part of h exceeds 1, so small weights can't overflow the exponential.
        if (np.abs(w["out"]).sum(axis=0) + np.abs(w["bias"])).max() > 60:
            logits -= logits.max(axis=1, keepdims=True)
        return logits, (x, tail, q, k, v, a, h)

    def gradients(self, x: np.ndarray, first: np.ndarray, targets: np.ndarray, valid: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross entropy over the valid targets; that of ``embed`` has a row for each input."""
        w, n = self.w, len(x)
        d, (x, tail, q, k, v, a, h) = self.forward(x, first)
        np.exp(d, out=d)
        weight = (valid.ravel() / max(1, valid.sum())).astype(np.float32)
        d *= (weight / (d @ np.ones(CLASSES, np.float32)))[:, None]
        d[np.arange(len(d)), targets.ravel()] -= weight
        flat = lambda m: m.reshape(-1, WIDTH)
        g = {"out": (d.T @ h).T, "bias": np.ones(len(d), np.float32) @ d}
        dy = (d @ w["out"].T) * (1 - h * h)
        g["last"] = tail.T @ dy
        by_window = dy.reshape(n, SCORED, WIDTH)
        da, dv = by_window @ v.transpose(0, 2, 1), flat(a.transpose(0, 2, 1) @ by_window)
        da *= a
        ds = da - a * da.sum(axis=2, keepdims=True)
        ds *= np.float32(WIDTH**-0.5)
        dq, dk = flat(ds @ k), flat(ds.transpose(0, 2, 1) @ q)
        g["query"], g["key"], g["value"] = tail.T @ dq, x.T @ dk, x.T @ dv
        dx = (dk @ w["key"].T + dv @ w["value"].T).reshape(n, CONTEXT, WIDTH)
        dx[:, -SCORED:] += (dq @ w["query"].T + dy @ w["last"].T).reshape(n, SCORED, WIDTH)
        g["place"], g["embed"] = dx.sum(axis=0), flat(dx)
        return g

    def train(self, parts: Iterable[tuple[np.ndarray, np.ndarray]], passes: int, steps: float, done: float = 0.0, share: float = 1.0, rate: float = 0.01) -> np.ndarray:
        """Adam on batches of windows, ``passes`` times over each part; returns how often each subword was read.

        A part has the ids of some texts, one after another, and their numbers. The
        rate falls from the share ``done`` of the whole training by ``share`` over the
        expected number of ``steps``.
        """
        random = np.random.default_rng(4)
        state = {n: np.stack((p, np.zeros_like(p), np.zeros_like(p)), axis=-2) for n, p in self.w.items()}
        seen, step, number = np.zeros(len(self.of), np.int64), 0, np.zeros(len(self.of), np.int32)
        for ids, sizes in parts:
            windows = Windows(ids, sizes)
            for _ in range(passes):
                order = random.permutation(len(windows.starts))
                for at in range(0, len(order), BATCH):
                    inputs, targets, first, valid = windows.take(order[at : at + BATCH])
                    step, inputs = step + 1, inputs.ravel()
                    # Only the embeddings that are read are updated. The last place of each id stands for it.
                    number[inputs] = np.arange(len(inputs), dtype=np.int32)
                    read = inputs[number[inputs] == np.arange(len(inputs))]
                    number[read] = np.arange(len(read), dtype=np.int32)
                    which = number[inputs]
                    seen[read] += np.bincount(which)
                    used = state["embed"].take(read, axis=0)
                    x = used[:, 0].take(which, axis=0).reshape(-1, CONTEXT, WIDTH)
                    gradients = self.gradients(x, first, self.of.take(targets), valid)
                    cells = which[:, None] * WIDTH + np.arange(WIDTH)
                    gradients["embed"] = np.bincount(cells.ravel(), gradients["embed"].ravel()).astype(np.float32).reshape(-1, WIDTH)
                    now = rate * max(0.01, 1 - done - share * min(1.0, step / steps)) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
                    for n, g in gradients.items():
                        part = used if n == "embed" else state[n]
                        p, m, s = (part[..., k, :] for k in range(3))
                        m += np.float32(0.1) * (g - m)
                        s += np.float32(0.01) * (g * g - s)
                        p -= np.float32(now) * m / (np.sqrt(s) + np.float32(1e-8))
                        if n != "embed":
                            self.w[n] = np.ascontiguousarray(p)
                    state["embed"][read] = used
        self.w["embed"] = state["embed"][:, 0].copy()
        return seen

    def score(self, ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Natural log probability of every id of some texts, which follow one another in ``ids``."""
        windows, out = Windows(ids, sizes), self.inside.take(ids)
        done = 0
        for at in range(0, len(windows.starts), BATCH):
            inputs, targets, first, valid = windows.take(slice(at, at + BATCH))
            logits, _ = self.forward(self.w["embed"].take(inputs, axis=0), first)
            chosen = logits[np.arange(len(logits)), self.of.take(targets).ravel()]
            chosen -= np.log(np.exp(logits, out=logits) @ np.ones(CLASSES, np.float32))
            chosen = chosen[valid.ravel()]
            out[done : done + len(chosen)] += chosen
            done += len(chosen)
        return out


class Windows:
    """Overlapping windows over texts, cut when they are needed.

    Each text lies behind enough BEGINs for its first window, so the targets of a
    window are its inputs, one place on.
    """

    def __init__(self, ids: np.ndarray, sizes: np.ndarray):
        before = CONTEXT - SCORED + 1
        counts = -(-sizes // SCORED)
        ends = np.cumsum(before + counts * SCORED)
        begins = ends - counts * SCORED - before
        laid = np.full(ends[-1] if len(ends) else 0, BEGIN, np.int32)
        laid[np.arange(len(ids)) + np.repeat(begins + before - (np.cumsum(sizes) - sizes), sizes)] = ids
        place = (np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)) * SCORED
        self.starts, self.first = np.repeat(begins, counts) + place, place == 0
        self.left = np.minimum(np.repeat(sizes, counts) - place, SCORED)
        self.views = np.lib.stride_tricks.sliding_window_view(laid, CONTEXT + 1) if len(ids) else laid

    def take(self, rows) -> tuple[np.ndarray, ...]:
        """Input ids, the SCORED next ids, whether the window begins its text, and which next ids exist."""
        cut = self.views[self.starts[rows]]
        return cut[:, :-1], cut[:, -SCORED:], self.first[rows], np.arange(SCORED) < self.left[rows][:, None]


class Speller:
    """Subwords of the words of texts. Words are known by their hashes, and each is encoded once while it is remembered."""

    def __init__(self, library):
        self.library = library
        self.known, self.begins, self.sizes = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
        self.ids = np.empty(0, np.int32)

    def spell(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Hashes of the lower-cased words of all texts, an END_WORD behind each text, and the words in each text.

        Then follow the ids of all these words and how many each word has.
        """
        hashes, starts, stops, firsts = word_hashes(texts)
        words, where, which = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.minimum(np.searchsorted(self.known, words), max(0, len(self.known) - 1))
        new = np.flatnonzero(self.known[at] != words) if len(self.known) else np.arange(len(words))
        data = text_bytes(texts)[0].tobytes().lower()
        plain = [data[a:b].decode().replace(MARK, "_") for a, b in zip(starts[where[new]].tolist(), stops[where[new]].tolist())]
        spelled = [ids or [self.library.unk_id()] for ids in self.library.encode(plain, num_threads=1)] if plain else []
        new_sizes = np.fromiter(map(len, spelled), np.int64, len(spelled))
        new_ids = np.fromiter(chain.from_iterable(spelled), np.int32, new_sizes.sum())
        new_begins = len(self.ids) + np.cumsum(new_sizes) - new_sizes
        begins, sizes = (x[at] if len(x) else np.zeros(len(words), np.int64) for x in (self.begins, self.sizes))
        begins[new], sizes[new] = new_begins, new_sizes
        ids = np.concatenate((self.ids, new_ids, np.array([END], np.int32)))
        if len(self.known) + len(new) <= REMEMBERED_WORDS:
            order = np.argsort(known := np.concatenate((self.known, words[new])))
            self.known, self.ids = known[order], ids[:-1]
            self.begins, self.sizes = (np.concatenate(x)[order] for x in ((self.begins, new_begins), (self.sizes, new_sizes)))
        begins, sizes = (np.insert(x[which], firsts[1:], end) for x, end in ((begins, len(ids) - 1), (sizes, 1)))
        run = np.cumsum(sizes)
        return np.insert(hashes, firsts[1:], END_WORD), np.diff(firsts) + 1, ids[np.arange(run[-1]) + np.repeat(begins - run + sizes, sizes)], sizes


def subwords(codec: Codec, texts: list[str]) -> list[np.ndarray]:
    """Ids of the lower-cased words of each text, then END."""
    _, words, ids, sizes = Speller(codec.library).spell(pa.array(texts, pa.string()))
    return np.split(ids, np.cumsum(sizes)[np.cumsum(words) - 1][:-1])


def worker_speller(shared: Broadcast) -> Speller:
    """The speller that a Python worker keeps from task to task."""
    from sentencepiece import SentencePieceProcessor

    return held(("speller", hash(shared.value)), lambda: Speller(SentencePieceProcessor(model_proto=shared.value)))


def count_words(docs: DataFrame) -> DataFrame:
    """``word, n``: hashes of all words of the documents, ends of texts included, with their counts."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            hashes = word_hashes(block.column("text"))[0]
            words, n = np.unique(np.append(hashes, np.full(block.num_rows, END_WORD)), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], names=["word", "n"])

    return docs.select("text").mapInArrow(tally, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def encode_training(docs: DataFrame, sentencepiece_model: bytes) -> DataFrame:
    """``ids, part``: the subwords of each document as bytes of 32-bit numbers, and the round that reads it."""
    shared = docs.sparkSession.sparkContext.broadcast(sentencepiece_model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        speller = worker_speller(shared)
        for block in blocks(batches, holds=True, most=SPELLED_BYTES):
            _, words, ids, sizes = speller.spell(block.column("text"))
            ends = np.concatenate(([0], np.cumsum(sizes)[np.cumsum(words) - 1])).astype(np.int32) * np.int32(4)
            texts = pa.Array.from_buffers(pa.binary(), len(words), [None, pa.py_buffer(ends), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays([texts, block.column("part")], names=["ids", "part"])

    part = F.pmod(F.xxhash64("doc_id", "text"), F.lit(ROUNDS)).cast("int").alias("part")
    return stage_table(docs.select("text", part).mapInArrow(encode, "ids binary, part int"), "subwords")


def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The texts of ``encode_training``, some at a time: their ids, one after another, and the length of each."""
    for block in blocks(batches, "ids"):
        data, offsets = text_bytes(block.column("ids"))
        yield data.view(np.int32), np.diff(offsets) // 4


def count_subwords(encoded_docs: DataFrame, vocabulary: int) -> np.ndarray:
    """How often each subword occurs in all documents."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(vocabulary, np.int64)
        for ids, _ in encoded(batches):
            n += np.bincount(ids, minlength=vocabulary)
        found = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n[found])], names=["id", "n"])

    sums = encoded_docs.select("ids").mapInArrow(tally, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(vocabulary, np.int64)
    counts[sums.column("id").to_numpy()] = sums.column("n").to_numpy()
    return counts


def train_model(docs: DataFrame, sentencepiece_model: bytes) -> AttentionModel:
    """Train the attention weights on all documents.

    In each round, every task goes on from the same weights with its share of the
    documents. The changes are averaged by how much each task has read; those of an
    embedding by how often the task has read that subword. Every document is read in
    one round; a corpus too small for LEAST_STEPS is repeated in all of them.
    """
    context = docs.sparkSession.sparkContext
    docs = encode_training(docs, sentencepiece_model)
    counts = count_subwords(docs, len(Model(sentencepiece_model).pieces))
    model, total = AttentionModel(counts), int(counts.sum())
    if not total:
        return model
    tasks, least = max(1, total // TASK_SUBWORDS), LEAST_STEPS * BATCH * SCORED
    passes = -(-least // (total * ROUNDS)) if total < least else 1
    steps = max(total * passes if total < least else total / ROUNDS, 1) / tasks / BATCH / SCORED
    sizes = {n: p.size for n, p in model.w.items()}
    for turn in range(ROUNDS):
        shared = context.broadcast(model)

        def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = shared.value.copy()
            seen = own.train(encoded(batches), passes, steps, turn / ROUNDS, 1 / ROUNDS)
            if seen.any():
                changes = [(own.w[n] - p) * (seen[:, None] if n == "embed" else seen.sum()) for n, p in shared.value.w.items()]
                flat = np.concatenate([*(c.ravel() for c in changes), seen]).astype(np.float64)
                yield pa.RecordBatch.from_arrays([pa.array([flat.tobytes()], pa.binary())], names=["changes"])

        read = docs if total < least else docs.where(F.col("part") == turn)
        changes = read.select("ids").coalesce(tasks).mapInArrow(train, "changes binary").rdd.map(lambda row: np.frombuffer(row[0]))
        summed = changes.treeAggregate(np.zeros(1), np.add, np.add, depth=3)
        if len(summed) > 1:
            *parts, seen = np.split(summed, np.cumsum(list(sizes.values())))
            model = model.copy()
            for (n, p), change in zip(model.w.items(), parts):
                weight = np.maximum(seen, 1)[:, None] if n == "embed" else seen.sum()
                p += (change.reshape(p.shape) / weight).astype(np.float32)
    return model


def score_batches(batches: Iterator[pa.RecordBatch], speller: Speller, frequent: np.ndarray, seen: np.ndarray, model: AttentionModel, scale: float) -> Iterator[pa.RecordBatch]:
    """A row for each document with the sums over its words in ``frequent``, which occur ``seen`` times, and one for each other word.

    ``scale`` is the logarithm that the word counts are divided by.
    """
    for block in blocks(batches, holds=True, most=SPELLED_BYTES):
        hashes, words, ids, sizes = speller.spell(block.column("text"))
        ends, run = np.cumsum(words), np.cumsum(sizes)
        by_word = np.add.reduceat(model.score(ids, np.diff(run[ends - 1], prepend=0)), run - sizes) / np.log(10)
        at = np.minimum(np.searchsorted(frequent, hashes), max(0, len(frequent) - 1))
        found = frequent[at] == hashes if len(frequent) else np.zeros(len(hashes), np.bool_)
        n = np.where(found, seen[at] if len(frequent) else 0, 0)
        starts = np.concatenate(([0], ends[:-1]))
        summed = lambda x: np.add.reduceat(np.where(found, x, 0), starts)
        mixed = np.log10(SHARE * 10.0**by_word + (1 - SHARE) * (n + 1.0) / 10.0**scale)
        doc = np.repeat(np.arange(block.num_rows), np.diff(np.concatenate(([0], ends))))
        rare = np.flatnonzero(~found)
        rows = np.concatenate((np.arange(block.num_rows), doc[rare]))
        zeros = np.zeros(len(rare))
        # First the documents, then the other words.
        columns = {
            "word": np.concatenate((block.column("text_key").to_numpy(), hashes[rare].view(np.int64))),
            "whole": np.arange(len(rows)) < block.num_rows,
            "spelled": np.concatenate((np.zeros(block.num_rows), by_word[rare])),
            "n_tokens": np.concatenate((np.diff(np.concatenate(([0], ends))), zeros.astype(np.int64))),
            "n_known": np.concatenate((summed(1).astype(np.int64), zeros.astype(np.int64))),
            "base_score": np.concatenate((summed(np.log10(n + 1.0) - scale), zeros)),
            "score": np.concatenate((summed(mixed), zeros)),
        }
        keys = [block.column(c).take(pa.array(rows)) for c in ("doc_id", "text_key")]
        yield pa.RecordBatch.from_arrays([*keys, *map(pa.array, columns.values())], names=["doc_id", "text_key", *columns])


def score_texts(docs: DataFrame, training: DataFrame, sentencepiece_model: bytes) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for every document.

    Tokens are the words between white space, A to Z lower-cased, and one end.
    ``base_score`` is the log10 probability under add-one smoothed word counts,
    ``score`` that of the model. Null texts count as empty: they have only an end.
    Repeated rows repeat in the result. Without training documents all words are
    unknown.
    """
    spark = docs.sparkSession
    training = id_and_text(training)
    counts = stage_table(count_words(training), "words")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("v")).first()
    tokens, distinct = total["n"], total["v"]
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow()
    words, known = top.column("word").to_numpy().view(np.uint64), top.column("n").to_numpy()
    order = np.argsort(words)
    shared_model = spark.sparkContext.broadcast(sentencepiece_model)
    shared = spark.sparkContext.broadcast((words[order], known[order], train_model(training, sentencepiece_model)))
    scale = np.log10(tokens + distinct + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return score_batches(batches, worker_speller(shared_model), *shared.value, scale)

    docs = id_and_text(docs).withColumn("text_key", F.xxhash64("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, text_key long, word long, whole boolean, spelled double, n_tokens long, n_known long, base_score double, score double"
    parts = docs.mapInArrow(score, schema).join(counts, "word", "left")
    n = F.coalesce("n", F.lit(0))
    mixed = F.log10(F.lit(SHARE) * F.pow(F.lit(10.0), "spelled") + F.lit(float((1 - SHARE) / 10.0**scale)) * (n + F.lit(1.0)))
    parts = parts.select(
        "doc_id", "text_key", F.col("whole").cast("long").alias("rows"), "n_tokens",
        F.when(F.col("whole"), F.col("n_known")).otherwise((n > 0).cast("long")).alias("n_known"),
        F.when(F.col("whole"), F.col("base_score")).otherwise(F.log10(n + F.lit(1.0)) - F.lit(float(scale))).alias("base_score"),
        F.when(F.col("whole"), F.col("score")).otherwise(mixed).alias("score"),
    )
    # Repeated rows fall into one group; it is divided among them again.
    sums = parts.groupBy("doc_id", "text_key").agg(*[F.sum(c).alias(c) for c in ("rows", "n_tokens", "n_known", "base_score", "score")])
    each = sums.withColumn("_row", F.explode(F.sequence(F.lit(1), "rows")))
    whole = lambda c: F.expr(f"{c} div rows").alias(c)
    return each.select("doc_id", whole("n_tokens"), whole("n_known"), F.lit(tokens).cast("long").alias("train_tokens"), (F.col("base_score") / F.col("rows")).alias("base_score"), (F.col("score") / F.col("rows")).alias("score"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of the documents table, learned from six sevenths of it."""
    docs = documents(spark, root)
    scored = score_texts(docs, docs.where(~held_out(docs["doc_id"], 7, 2)), model_file())
    return scored.select("doc_id", held_out(scored["doc_id"], 7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
