from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from hashlib import sha256

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, expr, sha2, transform, when

from dropmill.llm.merkle import (
    DOCUMENT_FIELDS,
    ManifestIntegrityError,
    Manifest,
    MerkleNode,
    audit_rows,
    build_manifest,
    root_from_proof,
)
from dropmill.workspace import create_local_df
from tests.helpers import assert_rows
from tests.llm import corpus

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(document: dict) -> str:
    values = (document[name] for name in DOCUMENT_FIELDS)
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def compute_root_and_proof(
    nodes: list[str], position: int = 0
) -> tuple[str, list[str]]:
    """Return the Merkle root and the sibling digests on the path from `position` to the root."""
    siblings = []
    while len(nodes) > 1:
        start = position - position % 8
        siblings += nodes[start:position] + nodes[position + 1 : start + 8]
        nodes, position = [
            digest(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)
        ], position // 8
    return nodes[0], siblings


def group_by_language(documents: list[dict]) -> list[list[dict]]:
    languages = sorted(
        {d["lang"] for d in documents},
        key=lambda lang: (lang is not None, (lang or "").encode()),
    )
    ordered = sorted(
        documents, key=lambda d: (d["doc_id"] is not None, d["doc_id"], leaf_of(d))
    )
    return [[d for d in ordered if d["lang"] == lang] for lang in languages]


def compute_root_with_leaf(
    leaves: list[list[str]], tree: int, position: int, leaf: str
) -> str:
    """Rebuild all trees with one leaf replaced and return the new root."""
    updated = [list(tree_leaves) for tree_leaves in leaves]
    updated[tree][position] = leaf
    return compute_root_and_proof(
        [compute_root_and_proof(tree_leaves)[0] for tree_leaves in updated]
    )[0]


def compute_reference_proofs(
    documents: list[dict], get_updates: Callable[[dict], dict]
):
    trees = group_by_language(documents)
    leaves = [list(map(leaf_of, tree)) for tree in trees]
    subroots = [compute_root_and_proof(tree_leaves)[0] for tree_leaves in leaves]
    for tree, members in enumerate(trees):
        root, subroot_proof = compute_root_and_proof(subroots, tree)
        for position, document in enumerate(members):
            proof = digest(
                *compute_root_and_proof(leaves[tree], position)[1], *subroot_proof
            )
            new_root = compute_root_with_leaf(
                leaves, tree, position, leaf_of(document | get_updates(document))
            )
            yield document["doc_id"], leaves[tree][position], subroots[
                tree
            ], root, proof, new_root, new_root == root


def make_grouped_rows(sizes: list[int]) -> list[tuple]:
    languages = [None, "", "Z", "a", "\uffff", "\U0001f600", *"bcdefgh"]
    row_languages = [lang for lang, size in zip(languages, sizes) for _ in range(size)]
    return [
        (id * 37 % 1009 - 500, f"Text É {id}", lang, None, id)
        for id, lang in enumerate(row_languages)
    ]


def test_leaf_update_copies_only_nodes_on_its_path():
    leaves = [digest(str(n)) for n in range(75)]
    tree = MerkleNode.over(leaves, 3)
    copies = tree.with_leaf(70, digest("new"))
    assert [node.height for node in copies] == [0, 1, 2, 3]
    assert (
        copies[-1].digest == compute_root_with_leaf([leaves], 0, 70, digest("new"))
        and tree.digest == compute_root_and_proof(leaves)[0]
    )

    def collect_node_ids(node: MerkleNode) -> set[int]:
        return {id(node)}.union(*map(collect_node_ids, node.children))

    assert collect_node_ids(copies[-1]) - collect_node_ids(tree) == set(map(id, copies))


@pytest.mark.parametrize(
    ("sizes", "block_height"),
    [([1, 2, 8, 9, 64, 65, 513, 3, 1, 7], 1), ([600], 2), ([1], 3)],
)
def test_roots_proofs_and_versions_are_independent_of_block_height(
    spark, sizes, block_height
):
    rows = make_grouped_rows(sizes)
    manifest = build_manifest(
        create_local_df(spark, rows, corpus.DOCUMENT_SCHEMA).repartition(3),
        block_height=block_height,
    )
    leaves = [
        list(map(leaf_of, tree))
        for tree in group_by_language([dict(zip(COLUMNS, row)) for row in rows])
    ]
    assert manifest.root == compute_root_with_leaf(leaves, 0, 0, leaves[0][0])
    leaf_keys = [
        (tree, position)
        for tree, tree_leaves in enumerate(leaves)
        for position in range(len(tree_leaves))
    ]
    roots_df = manifest.proofs().select(
        "tree", "position", "digest", root_from_proof(col("digest"), col("proof"))
    )
    assert_rows(
        roots_df,
        [
            (tree, position, leaves[tree][position], manifest.root)
            for tree, position in leaf_keys
        ],
    )

    edits = [(*key, digest(str(key))) for key in leaf_keys[::7]] + [
        (0, 0, digest(str(n))) for n in range(30)
    ]
    invalid_edits = [(0, 0, None), (0, -1, "x"), (0, sizes[0], "x"), (99, 0, "x")]
    versions_df = manifest.versions(
        create_local_df(
            spark,
            edits * 2 + invalid_edits,
            "tree bigint, position bigint, digest string",
        )
    )
    assert_rows(
        versions_df.drop("copies"),
        [(*edit, compute_root_with_leaf(leaves, *edit)) for edit in edits],
    )


def test_audit_of_edge_case_rows_matches_full_rebuild(odd):
    audit_df = audit_rows(
        odd.withColumn("moved to", when(col("source") != "s1", "s2")),
        {"source": "moved to"},
    )
    documents = [dict(zip(COLUMNS, row)) for row in corpus.EDGE_CASE_ROWS]
    expected = compute_reference_proofs(
        documents,
        lambda doc: {"source": None if doc["source"] in (None, "s1") else "s2"},
    )
    assert_rows(audit_df.drop("n_copied_nodes"), expected)


def test_empty_table(empty):
    manifest = build_manifest(empty)
    assert (
        manifest.root is None
        and manifest.proofs().isEmpty()
        and manifest.versions(manifest.leaves).isEmpty()
    )


SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
RECORDED_ROWS = [
    (id, f"text {id}", "en" if id < 70 else None, "web", 6) for id in [*range(71), 5]
]


@pytest.fixture(scope="module")
def kept(spark, tmp_path_factory) -> Manifest:
    path = f"{tmp_path_factory.mktemp('manifests')}/[first]"
    manifest = build_manifest(
        create_local_df(spark, RECORDED_ROWS, SCHEMA), block_height=1
    )
    manifest.write(path)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        manifest.write(path)
    return Manifest.read(spark, path)


def test_manifest_round_trip_preserves_root_and_versions(spark, kept):
    leaves = [
        list(map(leaf_of, tree))
        for tree in group_by_language(
            [dict(zip(COLUMNS, row)) for row in RECORDED_ROWS]
        )
    ]
    assert (
        kept.root
        == compute_root_and_proof(
            [compute_root_and_proof(tree_leaves)[0] for tree_leaves in leaves]
        )[0]
    )
    kept.require_root(kept.root)
    edits_df = create_local_df(
        spark, [(1, 66, digest("new"))], "tree bigint, position bigint, digest string"
    )
    assert_rows(
        kept.versions(edits_df).select("root"),
        [(compute_root_with_leaf(leaves, 1, 66, digest("new")),)],
    )


@pytest.mark.parametrize(
    "forgery", ["lost", "repeated", "swapped", "changed", "emptied"]
)
def test_rejects_tampered_manifest(kept, forgery):
    # Simulate corruption of the manifest blocks.
    is_target_block, is_other_block = (
        expr(f"tree = 1 AND block = {block}") for block in (3, 4)
    )
    tampered_members = transform(
        "members", lambda member: member.withField("digest", sha2(member.digest, 256))
    )
    tampered_blocks = {
        "lost": kept.blocks.where(~is_target_block),
        "repeated": kept.blocks.union(kept.blocks.where(is_target_block)),
        "swapped": kept.blocks.where(~is_target_block).union(
            kept.blocks.where(is_other_block)
        ),
        "changed": kept.blocks.withColumn(
            "members", when(is_target_block, tampered_members).otherwise(col("members"))
        ),
        "emptied": kept.blocks.limit(0),
    }
    with pytest.raises(ManifestIntegrityError):
        replace(kept, blocks=tampered_blocks[forgery]).require_root(kept.root)


def test_differences_reports_missing_changed_and_added_rows(spark, kept):
    current_rows = [
        *RECORDED_ROWS[1:7],
        (7, None, "en", "web", 6),
        *RECORDED_ROWS[8:71],
        RECORDED_ROWS[9],
        (None, "", None, None, None),
    ]
    expected = [
        (0, "missing", 1, 0),
        (5, "changed", 1, 0),
        (7, "changed", 1, 1),
        (9, "changed", 0, 1),
    ]
    diff_df = kept.differences(
        corpus.with_conflicting_columns(create_local_df(spark, current_rows, SCHEMA))
    )
    assert_rows(diff_df, [*expected, (None, "added", 0, 1)])
    assert kept.differences(create_local_df(spark, RECORDED_ROWS, SCHEMA)).isEmpty()
    assert (
        kept.differences(create_local_df(spark, [], SCHEMA))
        .where("status = 'missing'")
        .count()
        == 71
    )


def test_empty_manifest_round_trip(spark, empty, tmp_path):
    build_manifest(empty).write(str(tmp_path))
    manifest = Manifest.read(spark, str(tmp_path))
    manifest.require_root(None)
    assert manifest.root is None and manifest.differences(empty).isEmpty()
