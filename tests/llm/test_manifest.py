"""Merkle manifests against a plain tree over small rows made up for these tests."""

from __future__ import annotations

from hashlib import sha256

import pytest

from racelake.llm import manifest


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def tree(leaves: list[str]) -> list[list[str]]:
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([digest("".join(levels[-1][i:i + 8])) for i in range(0, len(levels[-1]), 8)])
    return levels


def beside(levels: list[list[str]], at: int) -> str:
    out = ""
    for level in levels[:-1]:
        run = level[at // 8 * 8:at // 8 * 8 + 8]
        out += "".join(run[:at % 8] + run[at % 8 + 1:])
        at //= 8
    return out


# One group of more than a block, one of exactly a run, one leaf alone, rows without a group or an id, and repeated rows.
SIZES = {"big": 5000, "run": 8, "one": 1, "nine": 9, None: 3, "é": 2, "": 1}


@pytest.fixture(scope="module")
def rows():
    out = [(i, group, digest(f"{group}{i}")) for group, size in SIZES.items() for i in range(size)]
    return out + [(None, "nine", digest("no id")), (4, "nine", digest("nine4")), (4, "nine", digest("another row 4"))]


def test_every_row_has_the_proof_that_a_plain_tree_gives(spark, rows):
    groups: dict = {}
    for i, group, leaf in rows:
        groups.setdefault(group, []).append((i is not None, i or 0, leaf))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([leaf for *_, leaf in sorted(groups[g])]) for g in order}
    crown = tree([trees[g][-1][0] for g in order])
    want = sorted((leaf, trees[g][-1][0], crown[-1][0], beside(trees[g], at) + beside(crown, order.index(g)))
                  for g in order for at, (*_, leaf) in enumerate(sorted(groups[g])))
    # Every third row is altered, as if a copy had changed.
    altered = [(i, g, leaf, digest("altered") if n % 3 == 0 else leaf) for n, (i, g, leaf) in enumerate(rows)]
    table = spark.createDataFrame(altered, "row long, group string, leaf string, presented string")
    got = manifest.prove_rows(table).collect()
    assert sorted((r.leaf, r.subroot, r.root, "".join(r.beside)) for r in got) == want
    assert sum(r.verified for r in got) == sum(leaf == presented for *_, leaf, presented in altered)
    assert all(r.verified == (r.folded_root == crown[-1][0]) for r in got)


def test_one_row_is_its_own_root_and_no_rows_have_none(spark):
    schema = "row long, group string, leaf string, presented string"
    only = manifest.prove_rows(spark.createDataFrame([(1, "a", "x", "x")], schema)).first()
    assert (only.leaf, only.subroot, only.root, only.beside, only.verified) == ("x", "x", "x", [], True)
    assert manifest.prove_rows(spark.createDataFrame([], schema)).count() == 0


def test_digests_tell_fields_apart(spark):
    table = spark.createDataFrame([("a", "bc"), ("ab", "c"), (None, "-"), ("-", None), ("", "é")], "x string, y string")
    got = [r[0] for r in table.select(manifest.row_digest([table.x, table.y])).collect()]
    assert got == [digest("1:a2:bc"), digest("2:ab1:c"), digest("-1:-"), digest("1:--"), digest("0:2:é")]
