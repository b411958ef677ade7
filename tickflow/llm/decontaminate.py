"""Benchmark passages in documents, found by winnowed word fingerprints.

A window is ten consecutive words of a benchmark item. Of the hashed word
groups inside a window, the smallest is its fingerprint, so equal windows always
have equal fingerprints and no shared window can be missed. Documents and
benchmark meet on the fingerprints; a hit counts once the windows' words are
equal, and neighbouring hits extend to whole passages. Everything here is made
of built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.tables import benchmark, documents, id_and_text
from tickflow.session import stage_table

WINDOW = 10
#: Words in a hashed group. A window holds WINDOW - GROUP + 1 groups.
GROUP = 8
#: Distinct benchmark windows, of about 200 bytes each, that are broadcast;
#: more of them are joined by a shuffle.
BROADCAST_WINDOWS = 200_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """The words of a text: runs of digits, letters a to z and anything beyond ASCII.

    Only A to Z are lower-cased.
    """
    ascii_only = F.octet_length(text) == F.char_length(text)
    lower = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _windows(rows: DataFrame, width: int) -> DataFrame:
    """One row for every window of ``width`` words: its ``start``, words ``w0``... and fingerprint.

    The fingerprint is the smallest hash of GROUP consecutive words. The outer
    form of ``posexplode`` matters: for the other one Spark infers a filter on
    its input that splits every text twice.
    """
    keys, group = [c for c in rows.columns if c != "words"], min(GROUP, width)
    shifted = [F.col("words").alias("w0")] + [F.slice("words", k + 1, F.greatest(F.size("words"), F.lit(1))).alias(f"w{k}") for k in range(1, width)]
    exploded = rows.select(*keys, F.posexplode_outer(F.arrays_zip(*shifted)).alias("start", "w"))
    word = [F.col("w").getField(f"w{k}").alias(f"w{k}") for k in range(width)]
    full = exploded.select(*keys, "start", *word).where(F.col(f"w{width - 1}").isNotNull())
    hashes = [F.xxhash64(*[f"w{k}" for k in range(i, i + group)]) for i in range(width - group + 1)]
    return full.withColumn("fingerprint", F.least(*hashes) if len(hashes) > 1 else hashes[0])


def _joined(windows: DataFrame, width: int) -> DataFrame:
    """Replace the words of each window by one text."""
    text = F.concat_ws(" ", *[f"w{k}" for k in range(width)]).alias("window")
    return windows.select(*[c for c in windows.columns if c not in {f"w{k}" for k in range(width)}], text)


def benchmark_overlap(docs: DataFrame, items: DataFrame) -> DataFrame:
    """How much of each document occurs in benchmark items.

    ``docs`` has ``doc_id, text``, ``items`` has ``item_id, text``. Returns
    ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated``. An item of
    fewer than ten words is one window; null and wordless texts have none. A null
    ``item_id`` counts as the empty text. Repeated rows repeat in the result.
    """
    listed = items.select(F.coalesce(items["item_id"].cast("string"), F.lit("")).alias("item"), words(F.coalesce(items["text"], F.lit(""))).alias("words"))
    listed = stage_table(listed.where(F.size("words") > 0), "benchmark")
    widths = [r["width"] for r in listed.select(F.least(F.size("words"), F.lit(WINDOW)).alias("width")).distinct().collect()]
    rows = id_and_text(docs).select("doc_id", F.xxhash64("text").alias("_text_key"), words(F.col("text")).alias("words"))

    hits = None
    for width in sorted(widths, reverse=True):
        whole = F.size("words") >= WINDOW if width == WINDOW else F.size("words") == width
        known = _joined(_windows(listed.where(whole), width), width)
        known = stage_table(known.groupBy("fingerprint", "window").agg(F.collect_set("item").alias("items")), "benchmark")
        if known.count() <= BROADCAST_WINDOWS:
            known = F.broadcast(known)
        found = _joined(_windows(rows, width).join(known.select("fingerprint"), "fingerprint", "left_semi"), width)
        found = found.join(known, ["fingerprint", "window"])
        found = found.select("doc_id", "_text_key", F.struct("start", (F.col("start") + width).alias("end")).alias("span"), "items")
        hits = found if hits is None else hits.unionByName(found)

    counted = rows.select("doc_id", "_text_key", F.size("words").cast("long").alias("n_words"))
    if hits is None:
        per_doc = counted.select("*", F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("items"))
    else:
        # Covered words: the part of each span that lies behind all earlier ones.
        covered = F.aggregate(
            F.array_sort("spans"),
            F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
            lambda a, s: F.struct(
                F.greatest(a["end"], s["end"]).alias("end"),
                (a["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(a["end"], s["start"]))).alias("n"),
            ),
        )["n"]
        hit = hits.groupBy(F.col("doc_id").alias("_id"), F.col("_text_key").alias("_key")).agg(F.collect_set("span").alias("spans"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
        hit = hit.select("_id", "_key", covered.alias("n_hit"), "items")
        per_doc = counted.join(hit, counted["doc_id"].eqNullSafe(hit["_id"]) & (counted["_text_key"] == hit["_key"]), "left")
    found_items = F.coalesce("items", F.array().cast("array<string>"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return per_doc.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size(found_items).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(found_items), ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def document_benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in the documents table."""
    return benchmark_overlap(documents(spark, root), benchmark(spark, root))
