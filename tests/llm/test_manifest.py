"""Tests for the manifest against a reference Merkle tree that is fully rehashed for every leaf."""

from collections import Counter
from hashlib import sha256
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import midstates
from tallyhouse.llm.manifest import (
    build_manifest,
    get_merkle_root,
    find_unlisted_rows,
    verify,
)
from tests.builders import tuples
from tests.llm.corpora import documents, edge_case_documents, random_text

SCHEMA = "doc_id BIGINT, source STRING, lang STRING, n_chars BIGINT, text STRING"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def compute_merkle_root_and_proof(
    nodes: list[str], index: int
) -> tuple[str, list[tuple[str, str]]]:
    """Return the Merkle root and the inclusion proof for the node at ``index``."""
    proof = []
    while len(nodes) > 1:
        start = index - index % 16
        proof.append(
            ("".join(nodes[start:index]), "".join(nodes[index + 1 : start + 16]))
        )
        nodes = [
            digest(*nodes[offset : offset + 16]) for offset in range(0, len(nodes), 16)
        ]
        index //= 16
    return nodes[0], proof


def brute_force(rows: list[tuple], modify_row=lambda row: row) -> Counter:
    def sort_key(row: tuple) -> tuple:
        return (
            row[1] is not None,
            (row[1] or "").encode(),
            row[0] is not None,
            row[0],
            leaf(row),
        )

    source_groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row[1])
    ]
    leaves = [list(map(leaf, group)) for group in source_groups]
    subroots = [
        compute_merkle_root_and_proof(source_leaves, 0)[0] for source_leaves in leaves
    ]
    expected = Counter()
    for source_index, group in enumerate(source_groups):
        root, source_proof = compute_merkle_root_and_proof(subroots, source_index)
        for index, row in enumerate(group):
            proof = (
                *compute_merkle_root_and_proof(leaves[source_index], index)[1],
                *source_proof,
            )
            computed_root = leaf(modify_row(row))
            for left, right in proof:
                computed_root = digest(left, computed_root, right)
            expected[
                row[0],
                leaf(row),
                subroots[source_index],
                root,
                proof,
                computed_root,
                computed_root == root,
            ] += 1
    return expected


def results(report_df) -> Counter:
    return Counter(
        (*row[:4], tuple(map(tuple, row.proof)), *row[5:])
        for row in report_df.collect()
    )


def corpus() -> list[tuple]:
    rng = Random(20)
    sizes = {
        None: 2,
        "": 1,
        "Z": 16,
        "a": 17,
        "\uffff": 256,
        "\U0001f3ae": 257,
        "hot": 700,
    }
    sizes |= {f"small {i}": 1 for i in range(25)}
    sources = [source for source, size in sizes.items() for _ in range(size)]
    rng.shuffle(sources)
    rows = [
        (n - 50, source, "en", n, random_text(rng, 4))
        for n, source in enumerate(sources)
    ]
    return rows + [
        (doc_id, "odd", None, None, text) for doc_id, text in edge_case_documents()
    ]


@pytest.mark.parametrize("block_levels", [1, 3])
def test_roots_proofs_and_verification_match_reference_tree(
    spark, crowded, monkeypatch, block_levels
):
    monkeypatch.setattr("tallyhouse.llm.manifest._BLOCK_LEVELS", block_levels)

    def modify_row(row: tuple) -> tuple:
        return (
            (*row[:4], row[4].upper()) if row[1] != "odd" and row[0] % 5 == 0 else row
        )

    rows = corpus()
    conflicting_columns = dict.fromkeys(
        ("id", "tier", "size", "position", "key", "root"), F.lit(0)
    )
    manifest_df = build_manifest(
        documents(spark, rows, SCHEMA).withColumns(conflicting_columns)
    )
    modified_df = documents(
        spark, list(map(modify_row, reversed(rows))), SCHEMA
    ).withColumns(conflicting_columns)
    expected = brute_force(rows, modify_row)
    assert results(verify(manifest_df, modified_df)) == expected
    assert {row[-1] for row in expected} == {True, False}
    assert {get_merkle_root(manifest_df)} == {row[3] for row in expected}


def test_stored_manifest_detects_missing_added_and_modified_rows(spark, tmp_path):
    rows = [(doc_id, "a", None, 0, "") for doc_id in range(4)]
    build_manifest(documents(spark, rows, SCHEMA)).write.parquet(
        str(tmp_path / "manifest")
    )
    manifest_df = spark.read.parquet(str(tmp_path / "manifest"))
    modified_rows = [
        rows[0],
        (1, "a", "", 0, None),
        (2, "b", None, 0, ""),
        (9, "a", None, 0, ""),
    ]
    modified_df = documents(spark, modified_rows, SCHEMA)

    report_df = verify(manifest_df, modified_df).selectExpr(
        "doc_id", "verified", "folded_root IS NULL"
    )
    assert tuples(report_df) == [
        (doc_id, doc_id == 0, doc_id == 3) for doc_id in range(4)
    ]
    assert tuples(find_unlisted_rows(manifest_df, modified_df), "doc_id") == [
        (1,),
        (2,),
        (9,),
    ]


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None, None, None)]], ids=["no row", "one"]
)
def test_root_is_leaf_hash_for_single_row_and_none_for_empty_input(spark, rows):
    docs_df = documents(spark, rows, SCHEMA)
    manifest_df = build_manifest(docs_df)
    assert get_merkle_root(manifest_df) == (leaf(rows[0]) if rows else None)
    assert results(verify(manifest_df, docs_df)) == brute_force(rows)


def test_rehashing_parent_does_not_reread_left_siblings():
    children = [digest(str(i)) for i in range(16)]
    parent = midstates.ParentNode("".join(children).encode())
    parent._children = b"?" * 64 * 10 + parent.right_of(9)
    expected = digest(*children[:9], children[0], *children[10:])
    assert parent.with_child(9, children[0].encode()).decode() == expected


def test_hashed_fields_must_include_id_and_source(spark):
    with pytest.raises(ValueError, match="among the hashed fields"):
        build_manifest(documents(spark, [], SCHEMA), ["text"])
