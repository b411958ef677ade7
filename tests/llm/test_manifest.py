"""Merkle proofs against a tree built in plain Python. All texts are made up for the test."""

from __future__ import annotations

import hashlib

from tickflow.llm.manifest import FIELDS, prove_rows

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received string, root int"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[: len(FIELDS)]])


def tree(digests: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """The last digest, and for each leaf the siblings before and after it on each level."""
    paths, at = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        for k, place in enumerate(at):
            run, digit = digests[place // 16 * 16 : place // 16 * 16 + 16], place % 16
            paths[k].append((run[:digit], run[digit + 1 :]))
            at[k] = place // 16
        digests = [sha(*digests[k : k + 16]) for k in range(0, len(digests), 16)]
    return digests[0], paths


def plain_proofs(rows: list[tuple]) -> list[tuple]:
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted(groups[s], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for s in order]
    trees = [tree([leaf(r) for r in group]) for group in groups]
    root, upper = tree([subroot for subroot, _ in trees])
    out = []
    for group, (subroot, paths), above in zip(groups, trees, upper):
        for row, path in zip(group, paths):
            folded = leaf((*row[:4], row[5]))
            for left, right in path + above:
                folded = sha(*left, folded, *right)
            siblings = [d for left, right in path + above for d in left + right]
            out.append((row[0], leaf(row), subroot, root, sha(*siblings), folded, folded == root))
    return out


def test_proofs_equal_a_plain_tree(spark):
    # Sources of 1, 16, 17 and 300 rows, so that trees differ in height; odd rows in one.
    rows = [(k, source, "en", 4, f"Text {k}", f"Text {k}" if k % 5 else f"text {k}", 1)
            for source, n in {"one": 1, "run": 16, "more": 17, "été": 300}.items() for k in range(n)]
    rows += [(5, None, None, None, None, None, 1), (6, None, "", 0, "", None, 1), (None, None, "fr", 3, "é", "é", 1), (7, None, "x", 1, "a", "a", 1), (7, None, "x", 1, "a", "a", 1)]
    got = [tuple(r) for r in prove_rows(spark.createDataFrame(rows, SCHEMA), "received").collect()]
    assert sorted(got, key=repr) == sorted(plain_proofs(rows), key=repr)
    assert {r[-1] for r in got} == {True, False}


def test_one_row_and_none(spark):
    row = (1, None, None, None, None, None, 1)
    assert [tuple(r) for r in prove_rows(spark.createDataFrame([row], SCHEMA)).collect()] == plain_proofs([row])
    assert prove_rows(spark.createDataFrame([], SCHEMA)).collect() == []
