"""Secrets in texts, found by one automaton for all rules.

The rules' expressions are combined by subset construction, minimised and laid
out as one transition array. A single pass over a text tells where a match of
any rule first ends; from there the rule's reversed automaton finds the leftmost
start and its own automaton the longest end. The scan of that rule goes on after
the match, so matches of one rule never overlap.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.automaton import Automaton, Expression
from tickflow.llm.tables import blocks, documents, id_and_text


@dataclass(frozen=True)
class Rule:
    """A kind of secret. ``least`` is the length that a match needs, or, where
    ``value`` gives the characters of its trailing value, that the value needs."""

    kind: str
    pattern: str
    least: int
    prefix: str = ""


_WORDS = ("password", "passwd", "secret", "token", "api_?key")


def _any_case(word: str) -> str:
    return "".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in word)


_ASSIGN = "(" + "|".join(map(_any_case, _WORDS)) + ")[\"']? *[:=] *[\"']?"

#: In the order in which kinds are listed when they start at the same place.
RULES = (
    Rule("assign", _ASSIGN + "[A-Za-z0-9+/_.=-]+", 12, prefix=_ASSIGN),
    Rule("access", "AKIA[A-Z0-9]+", 18),
    Rule("hex", "[0-9a-f]{16,}", 16),
    Rule("code_host", "gh[pousr]_[A-Za-z0-9]+", 40),
    Rule("chat", "xox[abeprs]-[A-Za-z0-9-]+", 20),
    Rule("cloud_key", "AIza[A-Za-z0-9_-]+", 39),
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----", 1),
)
#: Kinds whose spans the digest column of the job covers.
BASE = ("assign", "access", "hex")


class SecretScanner:
    """All rules, compiled once."""

    def __init__(self, rules: tuple[Rule, ...] = RULES):
        self.rules = rules
        self.search = Automaton([Expression(r.pattern) for r in rules], search=True)
        self.forward = [Automaton([Expression(r.pattern)], search=False) for r in rules]
        self.backward = [Automaton([Expression(r.pattern, reverse=True)], search=False) for r in rules]
        self.single = [Automaton([Expression(r.pattern)], search=True) for r in rules]
        self.prefix = [Automaton([Expression(r.prefix)], search=False) if r.prefix else None for r in rules]

    def scan(self, text: str) -> list[tuple[int, int, str]]:
        """``(start, end, kind)`` in code points, by start and then in the order of the rules."""
        data = text.encode("ascii", "replace")
        table, accepting, rules = self.search.table, self.search.accepting, self.search.rules
        found: list[tuple[int, int, int]] = []
        done = [0] * len(self.rules)
        state = self.search.start
        for at, char in enumerate(data):
            state = table[state + char]
            if state >= accepting:
                for rule in rules[state]:
                    if at >= done[rule]:
                        self._take(data, rule, at, done, found)
        return [(start, end, self.rules[rule].kind) for start, rule, end in sorted(found)]

    def _take(self, data: bytes, rule: int, at: int, done: list[int], found: list) -> None:
        """Handle a match of ``rule`` that first ends with the character ``at``."""
        start = self._longest(self.backward[rule], reversed(data[done[rule] : at + 1]))
        if not start:
            # It began inside the last match. Look for the next one behind that.
            at, ended = self._next_end(rule, data, done[rule], at)
            if not ended:
                done[rule] = at
                return
            start = self._longest(self.backward[rule], reversed(data[done[rule] : at + 1]))
        start = at + 1 - start
        end = start + self._longest(self.forward[rule], memoryview(data)[start:])
        prefix = self.prefix[rule]
        skipped = self._longest(prefix, memoryview(data)[start:end]) if prefix else 0
        if end - start - skipped >= self.rules[rule].least:
            found.append((start, rule, end))
        done[rule] = end

    def _next_end(self, rule: int, data: bytes, begin: int, least: int) -> tuple[int, bool]:
        """Where a match from ``begin`` on first ends, or, from ``least`` on, where nothing is under way."""
        machine = self.single[rule]
        state = machine.start
        for at in range(begin, len(data)):
            state = machine.table[state + data[at]]
            if state >= machine.accepting:
                return at, True
            if at >= least and state == machine.start:
                return at + 1, False
        return len(data), False

    @staticmethod
    def _longest(machine: Automaton, data) -> int:
        """Length of the longest match from the first byte, 0 if there is none."""
        table, accepting, dead, state, longest = machine.table, machine.accepting, machine.dead, machine.start, 0
        for n, char in enumerate(data, 1):
            state = table[state + char]
            if state >= accepting:
                longest = n
            elif state == dead:
                break
        return longest


def secret_spans(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id, spans`` for every document; spans are structs ``start, end, kind``.

    Offsets count code points, the end is exclusive. A null text counts as
    empty. Repeated rows repeat in the result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(SecretScanner(rules))
    item = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            found = [[dict(zip(("start", "end", "kind"), s)) for s in shared.value.scan(t)] for t in block.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(found, pa.list_(item))], names=["doc_id", "spans"])

    docs = id_and_text(docs)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(scan, f"doc_id {kind}, spans array<struct<start: long, end: long, kind: string>>")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of the documents table: counts by base kind, a digest of the base spans, and all spans."""
    found = secret_spans(documents(spark, root))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds):
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE],
        F.sha2(listed(of(*BASE)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
