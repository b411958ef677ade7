"""Quality rules whose limits follow the corpus instead of being fixed.

Every text is measured once: words, symbols, repeated lines and repeated
three-word windows. Two fixed rules drop what is too short or mostly repetition.
Of the texts that pass, quantile sketches are built for each language and source;
a text far outside the usual range of its own group is dropped. Sketches merge, so
a group with few texts takes the limits of its whole language, and a language with
few texts those of the whole corpus. All of it is built-in Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.tables import documents
from tickflow.session import stage_table

#: Words are separated by blanks and by these.
OTHER_BLANKS = "\t\n\v\f\r"
WORD = r"[^\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"
#: Texts with fewer words fail.
LEAST_WORDS = 50
#: Texts with more than this share of their words in repeated windows fail.
MOST_REPEATED = 0.5
#: Texts a group needs to have limits of its own.
LEAST_GROUP = 200
#: A limit lies this many times the distance between the quartiles beyond them.
REACH = 6.0
#: Least distance between the quartiles that is assumed, by measure. Most texts have
#: no symbols and no repeated lines, so their quartiles are often equal.
SPREAD = {"symbol_share": 0.05, "word_length": 0.25, "line_share": 0.1}
_QUARTILES = (0.25, 0.75)


def _next(items: str, step: int = 1) -> Column:
    """The items from the one ``step`` places further on; its end has no partner in a zip."""
    return F.slice(items, F.lit(step + 1), F.size(items))


def _replaced(text: Column, characters: str, by: str) -> Column:
    for c in characters:
        text = F.replace(text, F.lit(c), F.lit(by))
    return text


def measure_texts(docs: DataFrame) -> DataFrame:
    """Counts of every row of ``docs``, with its ``doc_id``, ``lang`` and ``source``.

    A null text counts as an empty one. ``n_repeat_words`` are the words inside
    three-word windows that occur at least twice in the text, ``n_dup_lines`` the
    lines with a word that equal an earlier line of the text, ``n_lines`` all lines
    with a word. Windows are compared by 64-bit hashes.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(WORD))
    d = docs.select("doc_id", "lang", "source", text.alias("_text"), _replaced(text, OTHER_BLANKS, " ").alias("_flat"), lines.alias("_lines"))
    # Words are hashed where they are split: an array of numbers is passed on, not of strings.
    words = F.array_remove(F.split("_flat", " ", -1), "")
    d = d.select(
        "doc_id", "lang", "source",
        F.length(_replaced(F.col("_flat"), " ", "")).cast("long").alias("word_chars"),
        (F.length("_text") - F.length(_replaced(F.col("_text"), SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.transform(words, lambda w: F.xxhash64(w)).alias("_words"),
    )
    d = d.withColumn("n_words", F.size("_words").cast("long"))
    windows = F.transform(F.arrays_zip("_words", _next("_words"), _next("_words", 2)), lambda w: F.xxhash64(w))
    d = d.withColumn("_windows", F.slice(windows, F.lit(1), F.greatest(F.size("_words") - 2, F.lit(0)))).drop("_words")
    # Where a window occurs twice, sorting brings equal ones together.
    numbered = F.transform("_windows", lambda w, i: F.struct(w.alias("w"), i.alias("i")))
    d = d.withColumn("_sorted", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), F.sort_array(numbered))).drop("_windows")
    twice = F.zip_with("_sorted", _next("_sorted"), lambda a, b: F.when(a["w"] == b["w"], F.array(a["i"], b["i"])))
    d = d.withColumn("_starts", F.sort_array(F.array_distinct(F.flatten(F.filter(twice, lambda x: x.isNotNull()))))).drop("_sorted")
    covered = F.zip_with("_starts", _next("_starts"), lambda a, b: F.least(F.lit(3), F.coalesce(b - a, F.lit(3))))
    repeated = F.coalesce(F.aggregate(covered, F.lit(0).cast("long"), lambda total, k: total + k), F.lit(0))
    return d.withColumn("n_repeat_words", repeated).drop("_starts")


def _measures() -> dict[str, Column]:
    """Ratios that don't depend on how long a text is; null where there is nothing to divide by."""
    share = lambda a, b: F.try_divide(F.col(a).cast("double"), F.col(b).cast("double"))
    return {
        "symbol_share": share("n_symbols", "n_words"), "word_length": share("word_chars", "n_words"),
        "line_share": share("n_dup_lines", "n_lines"),
    }


def group_limits(measured: DataFrame, least_group: int = LEAST_GROUP, reach: float = REACH) -> DataFrame:
    """Lowest and highest usual value of every measure for each ``lang`` and ``source``.

    ``measured`` holds the counts of texts that passed the fixed rules. One pass
    builds a sketch for each group; the sketches of a language and of the corpus are
    merged from these, not built anew. Null is a language and a source like others.
    """
    names = list(SPREAD)
    sketches = [F.kll_sketch_agg_double(m).alias(name) for name, m in _measures().items()]
    groups = stage_table(measured.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("n"), *sketches), "quality")

    merged = [F.kll_merge_agg_double(name).alias(f"lang_{name}") for name in names]
    languages = groups.groupBy(F.col("lang").alias("_lang")).agg(F.sum("n").alias("lang_n"), *merged)
    # One row whatever the corpus: a few sketches of some kilobytes.
    corpus = groups.agg(*[F.kll_merge_agg_double(name).alias(name) for name in names]).first()
    limits = groups.join(languages, groups["lang"].eqNullSafe(languages["_lang"]), "left")
    low, high = _QUARTILES

    def bounds(name: str) -> list[Column]:
        sketch = (F.when(F.col("n") >= least_group, F.col(name)).when(F.col("lang_n") >= least_group, F.col(f"lang_{name}"))
                  .otherwise(F.lit(corpus[name])))
        q = [F.kll_sketch_get_quantile_double(sketch, F.lit(rank)) for rank in (low, high)]
        slack = F.greatest(q[1] - q[0], F.lit(SPREAD[name])) * reach
        return [(q[0] - slack).alias(f"least_{name}"), (q[1] + slack).alias(f"most_{name}")]

    return limits.select("lang", "source", *[b for name in names for b in bounds(name)])


def judge_texts(docs: DataFrame, least_group: int = LEAST_GROUP, reach: float = REACH) -> DataFrame:
    """Every row of ``docs`` with its counts, ``base_failed`` and ``kept``.

    A text is kept if it has enough words, not too many of them repeated, and each
    of its measures lies within the limits of its language and source. Empty and
    null texts fail. Equal rows get equal results; an empty table gives no rows.
    """
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    measured = stage_table(measure_texts(docs).withColumn("base_failed", failed), "quality")
    limits = group_limits(measured.where("not base_failed"), least_group, reach)
    limits = limits.withColumnsRenamed({"lang": "_lang", "source": "_source"})
    same = measured["lang"].eqNullSafe(limits["_lang"]) & measured["source"].eqNullSafe(limits["_source"])
    usual = F.lit(True)
    for name, measure in _measures().items():
        usual &= F.coalesce(measure.between(F.col(f"least_{name}"), F.col(f"most_{name}")), F.lit(True))
    return measured.join(limits, same, "left").select(*measured.columns, (~F.col("base_failed") & usual).alias("kept"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict for every document of the documents table."""
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lang", "source"]
    return judge_texts(documents(spark, root)).select(*columns)
