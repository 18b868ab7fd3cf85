"""The dataset manifest against a plain Merkle tree."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from vinca.llm import merkle


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def climb(nodes):
    """The root over ``nodes`` and every node's siblings on the way up."""
    paths, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for at in range(0, len(nodes), 3):
            run = nodes[at:at + 3]
            for i in range(len(run)):
                for leaf in owners[at + i]:
                    paths[leaf] += run[:i] + run[i + 1:]
        owners = [sum(owners[at:at + 3], []) for at in range(0, len(nodes), 3)]
        nodes = [digest(*nodes[at:at + 3]) for at in range(0, len(nodes), 3)]
    return nodes[0], paths


def plain_manifest(rows):
    """(doc_id, leaf, subroot, root, digest of the proof) of every row."""
    sources = defaultdict(list)
    for r in rows:
        leaf = digest(*(field(r[c]) for c in ("doc_id", "source", "lang", "n_chars", "text")))
        sources[r["source"]].append((r["doc_id"] is not None, r["doc_id"] or 0, leaf, r["doc_id"]))
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = [(sorted(sources[s]), *climb([leaf for _, _, leaf, _ in sorted(sources[s])])) for s in order]
    root, above = climb([top for _, top, _ in trees])
    return sorted(((i, leaf, top, root, digest(*path, *last))
                   for (leaves, top, paths), last in zip(trees, above)
                   for (_, _, leaf, i), path in zip(leaves, paths)), key=repr)


def proofs(docs):
    found = merkle.manifest(docs).withColumn("back", merkle.folded("leaf"))
    rows = found.select("doc_id", "leaf", "subroot", "root", merkle.proof_digest().alias("proof"), "back").collect()
    assert all(r["back"] == r["root"] for r in rows)
    return sorted((tuple(r)[:5] for r in rows), key=repr)


@pytest.mark.parametrize("levels", [2, merkle.BLOCK_LEVELS])
def test_manifest_of_a_table(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", levels)
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    assert proofs(docs) == plain_manifest(docs.collect())


def test_awkward_rows(awkward, repeated, empty):
    assert proofs(repeated) == plain_manifest(repeated.collect())
    assert proofs(empty) == []
    one = awkward.filter("doc_id = 5")
    assert proofs(one) == plain_manifest(one.collect())


def test_changed_rows_do_not_lead_to_the_root(awkward):
    """The texts are changed for the test: every one gets a full stop."""
    changed = merkle.leaf_digest("doc_id", "source", "lang", "n_chars", F.concat("text", F.lit(".")))
    for r in merkle.manifest(awkward, carried=changed).withColumn("back", merkle.folded("carried")).collect():
        assert (r["back"] == r["root"]) == (r["doc_id"] == 0)  # the first text is null and stays so
