"""Language identification by rank-order profiles of character n-grams.

A language's profile is the list of its most frequent n-grams (one to three
letters, with word borders) in order of frequency. A document's own most
frequent n-grams are compared with each profile: the out-of-place distance sums
how far each n-gram's rank is from its rank in the profile. The nearest
profile wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow.llm.tables import blocks, documents, held_out

#: Ranks in a profile, and the distance of an n-gram that it lacks.
PROFILE_SIZE = 400
#: Labelled documents per language, in expectation, from which profiles are learned.
TRAINING_DOCS = 3000
UNDETERMINED = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), np.bool_, 0x110000)


def ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Codes and counts of the n-grams of a text, in order of code.

    Text is lower-cased; whatever stands between letters becomes one space. A
    code packs up to three code points of 21 bits each.
    """
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[points]
    if not letter.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    one = np.where(letter, points, 32)[keep].astype(np.int64)
    one = np.concatenate(([32], one, [32])) if one[-1] != 32 else np.concatenate(([32], one))
    two = (one[:-1] << 21) | one[1:]
    three = (two[:-1] << 21) | one[2:]
    return np.unique(np.concatenate((one[one != 32], two, three)), return_counts=True)


class Profiles:
    """Ranks of all profiles, side by side."""

    def __init__(self, profiles: dict[str, list[int]], size: int = PROFILE_SIZE):
        self.size = size
        self.languages = sorted(profiles)
        self.codes = np.unique(np.array([c for p in profiles.values() for c in p], np.int64))
        self.ranks = np.full((len(profiles), len(self.codes) + 1), -1, np.int64)  # the last column: n-grams of no profile
        for row, language in enumerate(self.languages):
            codes = np.array(profiles[language], np.int64)
            self.ranks[row, np.searchsorted(self.codes, codes)] = np.arange(len(codes))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The nearest language and a score from 0 to 1; ties go to the first name."""
        codes, counts = ngrams(text or "")
        if not len(codes) or not self.languages:
            return UNDETERMINED, 0.0
        top = codes[np.argsort(-counts, kind="stable")[: self.size]]
        at = np.minimum(np.searchsorted(self.codes, top), len(self.codes) - 1)
        at = np.where(self.codes[at] == top, at, len(self.codes))
        ranks = self.ranks[:, at]
        apart = np.where(ranks < 0, self.size, np.abs(ranks - np.arange(len(top))))
        distance = apart.sum(axis=1) / (self.size * len(top))
        best = int(distance.argmin())
        return self.languages[best], float(1 - distance[best])


def learn_profiles(labelled: DataFrame, training_docs: int = TRAINING_DOCS, size: int = PROFILE_SIZE) -> dict[str, list[int]]:
    """Profiles from ``text`` and non-null ``lang``; a bounded sample of each language suffices."""
    labelled = labelled.where("lang is not null and text is not null").select("lang", "text")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return {}
    sample = labelled.sampleBy("lang", {k: min(1.0, training_docs / n) for k, n in sizes.items()}, seed=11)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            found: dict[str, list] = {}
            for language, text in zip(block.column("lang").to_pylist(), block.column("text").to_pylist()):
                found.setdefault(language, []).append(ngrams(text))
            for language, parts in found.items():
                codes, where = np.unique(np.concatenate([c for c, _ in parts]), return_inverse=True)
                counts = np.bincount(where, np.concatenate([n for _, n in parts]), len(codes)).astype(np.int64)
                names = pa.array([language] * len(codes), pa.string())
                yield pa.RecordBatch.from_arrays([names, pa.array(codes), pa.array(counts)], names=["lang", "code", "n"])

    counts = sample.mapInArrow(tally, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "code")
    top = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
    profiles: dict[str, list[int]] = {}
    for row in top.orderBy("lang", "rank").collect():
        profiles.setdefault(row["lang"], []).append(row["code"])
    return profiles


def identify_languages(docs: DataFrame, profiles: dict[str, list[int]]) -> DataFrame:
    """``doc_id, lang_pred, score`` for every document, from its text alone.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text if there are no profiles. Repeated rows repeat in the result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Profiles(profiles))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            found = [shared.value.predict(t) for t in block.column("text").to_pylist()]
            columns = [block.column("doc_id"), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")


def keep_identified(docs: DataFrame, profiles: dict[str, list[int]]) -> DataFrame:
    """The documents, with all their columns, that have a language.

    Any text with a letter has one: the nearest profile counts however far it is, and
    without profiles the language is only unknown.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Profiles(profiles))

    def identified(text: str | None) -> bool:
        return shared.value.predict(text)[0] != UNDETERMINED if profiles else len(ngrams(text or "")[0]) > 0

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            known = [identified(t) for t in block.column("text").to_pylist()]
            yield block.filter(pa.array(known, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Languages of the documents table, learned from two thirds of its labelled rows."""
    docs = documents(spark, root)
    profiles = learn_profiles(docs.where(~held_out(docs["doc_id"], 3, 1)))
    found = identify_languages(docs, profiles)
    return found.select("doc_id", held_out(found["doc_id"], 3, 1).alias("held_out"), "lang_pred", "score")
