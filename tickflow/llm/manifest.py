"""A Merkle manifest of a dataset: one digest for all rows, and proofs for each.

Every row is a leaf. The leaves of a source, in order of their ids, are hashed in
runs of sixteen, the digests again, until one is left; the sources' digests are
hashed in the same way to the root. The tree is stored as records from a digest to
those of its children. To prove rows, requests descend from the root: at each node
the digits of a rank choose a child, and the children that aren't chosen are
collected. Requests of one run share their way down and travel as one row. The
segments, read backwards, lead from a leaf to the root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow.llm.tables import documents
from tickflow.session import stage_table

#: Children of a node.
FANOUT = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_SEGMENT = "struct<left:string,right:string>"


def digest(*parts: Column) -> Column:
    """Hexadecimal SHA-256 of the parts in a row."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def leaf_digest(fields: list[Column]) -> Column:
    """Digest of a row: each value with its length in bytes before it, a null as ``-``."""
    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return digest(*map(part, fields))


def ranked(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with their ``rank`` from 0 within ``group``, in ascending ``order``.

    Rows are dealt out by ranges of the order and numbered where they lie; how many
    lie in earlier ranges is added from one count for each range and group. No group
    has to fit in a task. Equal rows are ranked in any order.
    """
    dealt = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    dealt = stage_table(dealt.withColumn("_at", F.monotonically_increasing_id()), "manifest")
    # The id has the number of the range in its upper bits.
    dealt = dealt.withColumn("_range", F.shiftright("_at", 33))
    counts = dealt.groupBy(F.col(group).alias("_group"), F.col("_range").alias("_of")).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_group").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("_group", "_of", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    same = dealt[group].eqNullSafe(counts["_group"]) & (dealt["_range"] == counts["_of"])
    return dealt.join(counts, same).select(*rows.columns, (F.col("_at") + F.col("_shift")).alias("rank"))


def hash_runs(nodes: DataFrame, group: str) -> tuple[DataFrame, list[DataFrame]]:
    """The last digest of each group of ``nodes``, and the records of each level.

    ``nodes`` has ``group``, ``rank`` and ``digest``. The first result has one row a
    group with ``digest`` and ``height``, the levels above its nodes. A record has a
    ``digest`` and its ``children`` in order.
    """
    level = nodes.select(group, "rank", F.col("digest").alias("digest"))
    sizes = level.groupBy(group).agg(F.count(F.lit(1)).alias("n"))
    most = sizes.agg(F.max("n")).first()[0] or 0
    level = level.join(sizes.withColumnRenamed(group, "_of"), level[group].eqNullSafe(F.col("_of"))).drop("_of")
    tops, records, height = [], [], 0
    while True:
        tops.append(level.where("n = 1").select(group, "digest", F.lit(height).alias("height")))
        if most <= 1:
            break
        runs = level.where("n > 1").groupBy(group, F.expr(f"rank div {FANOUT}").alias("rank"), F.expr(f"(n + {FANOUT - 1}) div {FANOUT}").alias("n"))
        runs = runs.agg(F.sort_array(F.collect_list(F.struct("rank", "digest"))).alias("children"))
        runs = runs.withColumn("children", F.transform("children", lambda c: c["digest"]))
        level = stage_table(runs.withColumn("digest", digest(F.array_join("children", ""))), "manifest")
        records.append(level.select(F.col("digest").alias("of"), "children").distinct())
        most, height = -(-most // FANOUT), height + 1
    top = tops[0]
    for t in tops[1:]:
        top = top.unionByName(t)
    return top, records


def _cut(children: Column, k: Column) -> Column:
    """What a proof needs beside child ``k``: the children before and after it."""
    return F.struct(
        F.array_join(F.slice(children, F.lit(1), k), "").alias("left"),
        F.array_join(F.slice(children, k + 2, F.lit(FANOUT)), "").alias("right"),
    )


def descend(paths: DataFrame, records: list[DataFrame], down_to: int) -> DataFrame:
    """Follow ``paths`` from their nodes to those at height ``down_to``.

    A path has ``digest``, ``height``, ``rank`` (of the node within its level) and
    ``segments``, the children left out so far, from the root on. A node below its
    tree's top has the rank of its parent as leading digits. Lower nodes stay as they are.
    """
    others = [c for c in paths.columns if c not in ("digest", "height", "rank", "segments")]
    for height in range(len(records), down_to, -1):
        record = records[height - 1]
        found = paths.join(record, (paths["digest"] == record["of"]) & (paths["height"] == height), "left")
        stay = F.array(F.struct("digest", F.col("height"), F.col("rank"), F.col("segments")))
        chosen = F.transform("children", lambda child, k: F.struct(
            child.alias("digest"), F.lit(height - 1).alias("height"), (F.col("rank") * FANOUT + k).alias("rank"),
            F.concat("segments", F.array(_cut(F.col("children"), k))).alias("segments"),
        ))
        paths = found.select(*others, F.explode(F.coalesce(chosen, stay)).alias("_p")).select(*others, "_p.*")
    return paths


def prove_rows(docs: DataFrame, received: str = "text") -> DataFrame:
    """A proof for every row of ``docs``, and whether the text received of it passes.

    ``received`` names a column with each row's text as it came back from elsewhere, a
    mirror for example. Per row: its ``leaf`` digest, the ``subroot`` of its source, the
    ``root``, the digest ``proof_sha256`` of all siblings from the leaf up,
    ``folded_root``, which hashes the received row with these siblings, and
    ``verified``, whether that is the root. A null source is a source; null ids come
    first. Equal rows get a leaf each. An empty table gives no rows.
    """
    columns = {c: docs[c] for c in FIELDS}
    other = ~docs[received].eqNullSafe(docs["text"])
    leaves = docs.select(
        "doc_id", "source", leaf_digest(list(columns.values())).alias("digest"),
        F.when(other, leaf_digest(list((columns | {"text": docs[received]}).values()))).alias("seen"),
    )
    leaves = stage_table(ranked(leaves, "source", ["doc_id", "digest", "seen"]), "manifest")

    subroots, records = hash_runs(leaves, "source")
    subroots = stage_table(subroots.withColumn("all", F.lit(0)), "manifest")
    sources = stage_table(ranked(subroots, "all", ["source"]), "manifest")
    top, upper = hash_runs(sources, "all")

    # From the root to the sources, then from each source to its runs of leaves.
    start = top.select("digest", "height", F.lit(0).cast("long").alias("rank"), F.array().cast(f"array<{_SEGMENT}>").alias("segments"), F.col("digest").alias("root"))
    paths = descend(start, upper, 0).select("root", "segments", F.col("rank").alias("_source"))
    paths = paths.join(sources, paths["_source"] == sources["rank"])
    paths = paths.select("root", "segments", "source", F.col("digest").alias("subroot"), "digest", "height", F.lit(0).cast("long").alias("rank"))
    paths = descend(paths, records, 1)
    if records:
        paths = paths.join(records[0], (paths["digest"] == records[0]["of"]) & (paths["height"] == 1), "left").drop("of")
    else:
        paths = paths.withColumn("children", F.lit(None).cast("array<string>"))

    requests = leaves.groupBy(F.col("source").alias("_of"), F.expr(f"rank div {FANOUT}").alias("_run")).agg(
        F.collect_list(F.struct((F.col("rank") % FANOUT).cast("int").alias("digit"), "doc_id", F.col("digest").alias("leaf"), "seen")).alias("wanted"))
    met = paths.join(requests, paths["source"].eqNullSafe(requests["_of"]) & (paths["rank"] == requests["_run"]))
    above = F.reverse("segments")
    met = met.select("root", "subroot", "children", above.alias("above"), F.array_join(F.transform(above, lambda s: F.concat(s["left"], s["right"])), "").alias("rest"), F.explode("wanted").alias("w"))
    # A lone leaf is its source's digest, so nothing lies between them.
    beside = F.when(F.col("children").isNotNull(), _cut(F.col("children"), F.col("w.digit")))
    met = met.select("root", "subroot", "above", "rest", "w.*", beside.alias("beside"))
    seen = F.coalesce("seen", "leaf")
    first = F.coalesce(digest(F.col("beside.left"), seen, F.col("beside.right")), seen)
    folded = F.aggregate("above", first, lambda below, s: digest(s["left"], below, s["right"]))
    return met.select(
        "doc_id", "leaf", "subroot", "root",
        digest(F.coalesce("beside.left", F.lit("")), F.coalesce("beside.right", F.lit("")), F.col("rest")).alias("proof_sha256"),
        folded.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def document_proofs(spark: SparkSession, root: str) -> DataFrame:
    """Proofs of every document of the documents table, as it is stored."""
    return prove_rows(documents(spark, root))
