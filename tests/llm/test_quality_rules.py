"""Quality counts against plain Python, and what the adaptive limits drop. Texts are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

from tickflow.llm.quality_rules import judge_texts

SCHEMA = "doc_id long, text string, lang string, source string, kept string, n_words int"
COUNTS = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]


def plain_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    inside = {k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 50 or 100 * len(inside) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside), failed)


def prose(n: int, seed: int, tail: str = "") -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdeiourst") for _ in range(r.randint(2, 9))) + tail for _ in range(n))


def judged(spark, rows: list[tuple]) -> dict:
    return {r.doc_id: r for r in judge_texts(spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA)).collect()}


def test_counts_equal_a_plain_version(spark):
    base = prose(60, 1)
    texts = [None, "", " \t\n ", "one", "a b a b a b a b", "a a a a a", f"{base}\n{base}", f"{base}\n\n \nx\ny\nx\n \nx", "été 日本 🎉 #*$%&|<>" * 9,
             " \v".join([base, "the end of it", prose(9, 2), "the end of it"]), prose(20_000, 3), "x\r\ny\r\nx\r\n" * 30]
    rows = [(k, text, None if k % 2 else "en", None) for k, text in enumerate(texts)]
    got = judged(spark, rows)
    for k, text in enumerate(texts):
        assert tuple(got[k][c] for c in COUNTS[1:]) == plain_counts(text), k


def test_limits_follow_language_and_source(spark):
    # In one source every word carries a symbol, which is usual there and nowhere else.
    # The source "few" is too small for limits of its own and takes those of the corpus.
    rows = [(k, prose(80, k), "en", "books") for k in range(800)] + [(1000 + k, prose(80, k, "#"), "en", "tags") for k in range(250)]
    rows += [(2000, prose(80, 1, "#"), "en", "books"), (2001, prose(80, 1, "#%$"), None, "few"), (2002, prose(80, 5), None, "few"), (2003, "short", "en", "books")]
    got = judged(spark, rows)
    assert all(got[k].kept for k, *_ in rows[:1050])
    assert [got[k].kept for k in (2000, 2001, 2002, 2003)] == [False, False, True, False]


def test_an_empty_table_gives_no_rows(spark):
    assert judge_texts(spark.createDataFrame([], SCHEMA)).collect() == []
