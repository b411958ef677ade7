"""Near duplicates by an inverted join of MinHash signature coordinates.

Texts are sets of five-word shingles. Texts with the same set are one class from
the start. Classes are posted under each (coordinate, value) pair of their
signatures. Two similar classes agree on many coordinates, so they must meet
among the few rarest pairs of each (its prefix), and only that prefix is joined;
values that many dissimilar texts share are skipped. Pairs that agree on enough
coordinates are confirmed on the full shingle sets.

Each member of a list of postings meets the list's most typical member first. Lists
whose members that leaves in several components are then cut into blocks of bounded
size, and every two blocks are compared in one task. A task skips pairs that are
already connected and returns only links that connect something new.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.hashing import mix, shingle_hashes, word_hashes
from tickflow.llm.tables import blocks, documents, id_and_text
from tickflow.session import stage_table

WIDTH = 5
COORDINATES = 64
#: Chance at most that a pair just at the threshold has too few equal coordinates
#: and is missed.
MISSED = 3e-6
#: Classes, and shingles of all its classes, in a block of a list of postings.
BLOCK_CLASSES = 512
BLOCK_SHINGLES = 2_000_000

_SEEDS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)


def least_matches(similarity: float) -> int:
    """Equal coordinates that a pair of this similarity has but for a chance of MISSED, and one at least."""
    fewer = 0.0
    for equal in range(COORDINATES):
        fewer += math.comb(COORDINATES, equal) * similarity**equal * (1 - similarity) ** (COORDINATES - equal)
        if fewer > MISSED:
            return max(1, equal)
    return COORDINATES


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    hashes, _, _, firsts = word_hashes(texts)
    shingles, where = shingle_hashes(hashes, firsts, WIDTH)
    return [np.unique(shingles[a:b]) for a, b in zip(where[:-1], where[1:])]


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash signatures, one row for each set; an empty set's row is zero."""
    out = np.zeros((len(sets), COORDINATES), np.int32)
    sizes = np.array([len(s) for s in sets], np.int64)
    full = np.flatnonzero(sizes)
    if len(full):
        values = np.concatenate(sets)
        starts = np.concatenate(([0], np.cumsum(sizes[full])[:-1]))
        for k, seed in enumerate(_SEEDS):
            least = np.minimum.reduceat((values ^ seed) * seed, starts)
            out[full, k] = (least >> np.uint64(32)).astype(np.uint32).view(np.int32)
    return out


def _key(shingles: np.ndarray) -> bytes | None:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        sets = shingle_sets(block.column("text"))
        signed = pa.ListArray.from_arrays(np.arange(0, (len(sets) + 1) * COORDINATES, COORDINATES, dtype=np.int32), signatures(sets).ravel())
        columns = [block.column("doc_id"), block.column("text_key"), pa.array([len(s) for s in sets], pa.int64()), pa.array([_key(s) for s in sets], pa.binary()), signed]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text_key", "n_shingles", "set_key", "signature"])


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        sets = pa.array([s.tobytes() for s in shingle_sets(block.column("text"))], pa.binary())
        yield pa.RecordBatch.from_arrays([block.column("set_key"), sets], names=["set_key", "shingles"])


def _confirm(similarity: float):
    percent = round(similarity * 100)

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("left"), batch.column("right")):
                a, b = np.frombuffer(left.as_buffer(), np.uint64), np.frombuffer(right.as_buffer(), np.uint64)
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return confirm


def new_links(keys: list, component: np.ndarray, part: np.ndarray, signed: np.ndarray, sets: list[np.ndarray], similarity: float) -> list[tuple]:
    """Links between the classes of two parts, or within one, that join different components."""
    percent, least, found = round(similarity * 100), least_matches(similarity), []
    component = component.copy()
    sizes = np.array([len(s) for s in sets])
    shingles, place = np.unique(np.concatenate(sets), return_inverse=True)
    places = np.split(place, np.cumsum(sizes)[:-1])
    marked = np.zeros(len(shingles), np.bool_)
    right = np.flatnonzero(part == part.max())
    for a in np.flatnonzero(part == part.min()):
        near = right[component[right] != component[a]]
        near = near[np.minimum(sizes[near], sizes[a]) * 100 >= np.maximum(sizes[near], sizes[a]) * percent]
        equal = np.count_nonzero(signed[near] == signed[a], axis=1)
        marked[places[a]] = True
        for b in near[np.argsort(-equal, kind="stable")][: np.count_nonzero(equal >= least)]:
            if component[a] != component[b]:
                both = np.count_nonzero(marked[places[b]])
                if 100 * both >= percent * (sizes[a] + sizes[b] - both):
                    found.append((keys[a], keys[b]))
                    component[component == component[b]] = component[a]
        marked[places[a]] = False
    return found


def _link_blocks(similarity: float):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for members in batch.column("members"):
                members = members.values
                component = members.field("root").dictionary_encode().indices.to_numpy()
                signed = members.field("signature").flatten().to_numpy().reshape(-1, COORDINATES)
                sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in members.field("shingles")]
                found += new_links(members.field("set_key").to_pylist(), component, members.field("part").to_numpy(), signed, sets, similarity)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.binary()) for x in zip(*found)], names=["a", "b"])

    return link


def connected(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of the links ``a, b``: nodes of one component share a root.

    Each round replaces every node by the least one next to it, which at least
    halves the nodes that still have links; tables written between rounds cut
    the lineage.
    """
    edges = stage_table(links.select("a", "b").distinct(), "components")
    roots = None
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy(F.col("a").alias("old")).agg(F.least(F.min("b"), F.first("a")).alias("new"))
        least = stage_table(least, "components")
        if roots is None:
            roots = least.select(F.col("old").alias("node"), F.col("new").alias("root"))
        else:
            roots = roots.join(least, roots["root"] == least["old"], "left").select("node", F.coalesce("new", "root").alias("root"))
            roots = stage_table(roots, "components")
        moved = edges.join(least, edges["a"] == least["old"]).select(F.col("new").alias("a"), "b")
        moved = moved.join(least, moved["b"] == least["old"]).select("a", F.col("new").alias("b"))
        edges = stage_table(moved.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "components")
    return roots if roots is not None else links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _prefixes(classes: DataFrame, least: int) -> DataFrame:
    """``posting, set_key, weight``: each class under the rarest pairs of its signature.

    Pairs that no other class has come first and are not posted. ``weight`` is
    high for a class whose values many others share.
    """
    posted = classes.select("set_key", F.posexplode("signature").alias("k", "value"))
    posted = posted.select("set_key", F.struct("k", "value").alias("posting"))
    shared = posted.groupBy("posting").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    of_class = posted.join(shared, "posting").groupBy("set_key").agg(F.array_sort(F.collect_list(F.struct("n", "posting"))).alias("pairs"), F.sum("n").alias("weight"))
    # Of the COORDINATES - least + 1 rarest pairs, those without company are already used up.
    room = F.size("pairs") - F.lit(least - 1)
    return of_class.where(room > 0).select("set_key", "weight", F.explode(F.slice("pairs", 1, room)["posting"]).alias("posting"))


def near_duplicates(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every document.

    Documents are linked when the Jaccard similarity of their shingle sets is at
    least ``similarity`` (in whole percent). ``component_id`` is the smallest
    ``doc_id`` that links reach. Texts without words, also null ones, are linked
    with nothing. A null ``doc_id`` is larger than any other; repeated rows get the
    same result each.
    """
    least = least_matches(similarity)
    texts = id_and_text(docs).withColumn("text_key", F.xxhash64("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    signed = stage_table(texts.mapInArrow(_sign, f"doc_id {kind}, text_key long, n_shingles long, set_key binary, signature array<int>"), "near")
    classes = signed.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.min("text_key").alias("text_key"), F.first("n_shingles").alias("n"), F.first("signature").alias("signature")
    )
    lists = stage_table(_prefixes(classes, least), "near")

    # The classes that meet another one; their full sets are made again from the texts.
    met = lists.select("set_key").distinct().join(classes, "set_key")
    met = stage_table(met, "near")
    wanted = met.select("set_key", "text_key")
    sets = texts.join(wanted, "text_key").select("set_key", "text")
    sets = stage_table(sets.mapInArrow(_gather, "set_key binary, shingles binary").dropDuplicates(["set_key"]), "near")

    def confirmed(pairs: DataFrame) -> DataFrame:
        """Pairs ``a, b`` that agree on enough coordinates and then on their full sets."""
        a, b = (met.select(F.col("set_key").alias(x), F.col("n").alias(f"n_{x}"), F.col("signature").alias(f"s_{x}")) for x in "ab")
        equal = F.size(F.filter(F.zip_with("s_a", "s_b", lambda x, y: x == y), lambda e: e))
        sized = F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * round(similarity * 100)
        alike = pairs.join(a, "a").join(b, "b").where(sized).where(equal >= least).select("a", "b")
        left, right = sets.select(F.col("set_key").alias("a"), F.col("shingles").alias("left")), sets.select(F.col("set_key").alias("b"), F.col("shingles").alias("right"))
        return alike.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(_confirm(similarity), "a binary, b binary")

    centre = lists.groupBy("posting").agg(F.max(F.struct("weight", "set_key"))["set_key"].alias("b"))
    pairs = lists.join(centre, "posting").select(F.col("set_key").alias("a"), "b").where("a != b").distinct()
    links = stage_table(confirmed(pairs), "near")
    roots = connected(links)

    # Lists with several components; of two members, one was the centre.
    placed = lists.join(roots, lists["set_key"] == roots["node"], "left").select("posting", "set_key", F.coalesce("root", "set_key").alias("root"))
    placed = stage_table(placed.join(met.select("set_key", "n"), "set_key"), "near")
    measured = placed.groupBy("posting").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count(F.lit(1)).alias("classes"), F.sum("n").alias("shingles"))
    parts = F.ceil(F.greatest(F.col("classes") / BLOCK_CLASSES, F.col("shingles") / BLOCK_SHINGLES))
    open_lists = measured.where("low != high and classes > 2").select("posting", parts.alias("parts"))
    members = placed.join(open_lists, "posting").withColumn("part", F.pmod(F.xxhash64("set_key"), "parts"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    members = members.join(met.select("set_key", "signature"), "set_key").join(sets, "set_key")
    blocks_of_two = members.groupBy("posting", F.least("part", "other").alias("left"), F.greatest("part", "other").alias("right"))
    compared = blocks_of_two.agg(F.collect_list(F.struct("set_key", "root", "part", "signature", "shingles")).alias("members"))
    more = stage_table(compared.select("members").mapInArrow(_link_blocks(similarity), "a binary, b binary"), "near")
    if not more.isEmpty():
        roots = connected(links.union(more))

    named = classes.select("set_key", "doc_id").join(roots, F.col("set_key") == F.col("node"))
    names = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    found = named.join(names, "root").select("set_key", "component_id")
    alone = classes.select("set_key", F.col("doc_id").alias("own_id"))
    found = alone.join(found, "set_key", "left").select("set_key", F.coalesce("component_id", "own_id").alias("component_id"))
    rows = signed.select("doc_id", "n_shingles", "set_key").join(found, "set_key", "left")
    component = F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return rows.select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))


def document_near_copies(spark: SparkSession, root: str, similarity: float = 0.85) -> DataFrame:
    """Near duplicates of the documents table."""
    return near_duplicates(documents(spark, root), similarity)
