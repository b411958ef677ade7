"""License texts in documents: winnowed fingerprints, then a banded alignment.

The templates' words are hashed in groups of three; the smallest hash of every
three neighbouring groups goes into an inverted index, so five equal words in a
row always meet in it. Where a document meets the index, the template is aligned
with the words around that place, within a band that allows for some added and
missing words. A match is reported with the share of the template's words found.
It needs all words that tell the license from its variants, and of matches that
share most of their words only the one with the most is reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.hashing import PUNCTUATION, shingle_hashes, text_bytes, word_hashes
from tickflow.llm.license_texts import TEMPLATES
from tickflow.llm.tables import blocks, documents, id_and_text

GROUP = WINDOW = 3
#: Words by which a document may run ahead of or behind the template.
BAND = 12
#: Share of a template's words that a match needs.
COVERAGE = 0.8


def fingerprints(hashes: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Winnowed group hashes, the text of each and the word that it starts with."""
    groups, where = shingle_hashes(hashes, firsts, GROUP)
    text = np.repeat(np.arange(len(where) - 1), np.diff(where))
    ends = where[1:][text]
    at = np.arange(len(groups))
    padded = np.concatenate((groups, np.full(WINDOW, np.iinfo(np.uint64).max)))
    near = np.stack([np.where(at + k < ends, padded[at + k], np.iinfo(np.uint64).max) for k in range(WINDOW)])
    # Short windows at the end of a text only add fingerprints.
    chosen = np.unique(at + near.argmin(axis=0)) if len(groups) else at
    return groups[chosen], text[chosen], chosen - where[text[chosen]]


def align(template: list[int], words: list[int], shift: int) -> list[tuple[int, int]]:
    """Equal words ``(template, document)`` of the longest common subsequence near one diagonal."""
    width = 2 * BAND + 1
    rows = [[0] * (width + 1)]
    for i, word in enumerate(template):
        above, row = rows[-1], [0] * (width + 1)
        for b in range(width):
            j = i + shift + b - BAND
            best = max(above[b + 1], row[b - 1] if b else 0)
            if 0 <= j < len(words) and words[j] == word:
                best = max(best, above[b] + 1)
            row[b] = best
        rows.append(row)
    pairs, i = [], len(template)
    b = max(range(width), key=rows[i].__getitem__)
    while i and b >= 0 and rows[i][b]:
        j = i - 1 + shift + b - BAND
        if 0 <= j < len(words) and words[j] == template[i - 1] and rows[i][b] == rows[i - 1][b] + 1:
            pairs.append((i - 1, j))
            i -= 1
        elif rows[i][b] == rows[i - 1][b + 1]:
            i, b = i - 1, b + 1
        else:
            b -= 1
    return pairs[::-1]


def contains(words: list[int], phrases: list[list[int]]) -> bool:
    """Whether each phrase stands somewhere in the words without a gap."""
    return all(any(words[k : k + len(p)] == p for k, word in enumerate(words) if word == p[0]) for p in phrases)


class LicenseIndex:
    """The inverted index over all templates."""

    def __init__(self, templates: list[tuple[str, str]] = TEMPLATES):
        self.names = [name for name, _ in templates]
        hashes, _, _, firsts = word_hashes(pa.array([text for _, text in templates]), PUNCTUATION)
        self.words = [hashes[a:b].tolist() for a, b in zip(firsts[:-1], firsts[1:])]
        #: Phrases in braces, which a match of the template must have.
        self.needed = [[word_hashes(pa.array([p]), PUNCTUATION)[0].tolist() for p in re.findall("{(.+?)}", text)] for _, text in templates]
        prints, template, word = fingerprints(hashes, firsts)
        order = np.argsort(prints, kind="stable")
        self.prints, self.template, self.word = prints[order], template[order], word[order]

    def scan(self, texts: pa.Array) -> list[list[dict]]:
        """The matches in each text, by place: ``license, start, end, coverage``, offsets in code points."""
        found: list[list[dict]] = [[] for _ in range(len(texts))]
        hashes, starts, stops, firsts = word_hashes(texts, PUNCTUATION)
        prints, text, word = fingerprints(hashes, firsts)
        low, high = np.searchsorted(self.prints, prints), np.searchsorted(self.prints, prints, "right")
        places = set()
        for k in np.flatnonzero(low < high):
            for entry in range(low[k], high[k]):
                places.add((int(text[k]), int(self.template[entry]), int(word[k] - self.word[entry])))
        data, offsets = text_bytes(texts)
        last = None
        for row, template, shift in sorted(places):
            if last and last[:2] == (row, template) and shift - last[2] <= BAND // 2:
                continue  # the alignment before has this place in its band
            last = (row, template, shift)
            first = max(0, shift - BAND)
            words = hashes[firsts[row] + first : min(firsts[row + 1], firsts[row] + shift + len(self.words[template]) + BAND)].tolist()
            if not contains(words, self.needed[template]):
                continue
            pairs = align(self.words[template], words, shift - first)
            coverage = len(pairs) / len(self.words[template])
            if coverage < COVERAGE or not contains(words[pairs[0][1] : pairs[-1][1] + 1], self.needed[template]):
                continue
            begin, end = (firsts[row] + first + pairs[k][1] for k in (0, -1))
            start = len(data[offsets[row] : starts[begin]].tobytes().decode())
            match = {"license": self.names[template], "start": start, "end": start + len(data[starts[begin] : stops[end]].tobytes().decode()), "coverage": coverage}
            found[row].append((match, {first + j for _, j in pairs}))
        return [best(f) for f in found]


def best(matches: list[tuple[dict, set[int]]]) -> list[dict]:
    """The matches by place, without those that share most of their words with a larger one."""
    kept: list[tuple[dict, set[int]]] = []
    for m, words in sorted(matches, key=lambda m: (-len(m[1]), -m[0]["coverage"], m[0]["start"], m[0]["license"])):
        if not any(2 * len(words & others) > len(words) for _, others in kept):
            kept.append((m, words))
    return sorted((m for m, _ in kept), key=lambda m: (m["start"], -m["end"], m["license"]))


def license_matches(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """``doc_id, matches`` for every document; null texts count as empty, repeated rows repeat."""
    shared = docs.sparkSession.sparkContext.broadcast(LicenseIndex(templates))
    item = pa.struct([("license", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("coverage", pa.float64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            matches = pa.array(shared.value.scan(block.column("text")), pa.list_(item))
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), matches], names=["doc_id", "matches"])

    docs = id_and_text(docs)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(scan, f"doc_id {kind}, matches array<struct<license: string, start: long, end: long, coverage: double>>")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License notices in the documents table, with the licenses found in each document."""
    found = license_matches(documents(spark, root))
    return found.select("doc_id", F.array_sort(F.array_distinct("matches.license")).alias("licenses"), F.size("matches").cast("long").alias("n_matches"), "matches")
