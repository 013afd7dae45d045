"""A Merkle manifest of a dataset, stored as a persistent tree (Driscoll, Sarnak, Sleator and Tarjan, 1989).

Each row is a leaf. The leaves of each group form a tree with a fan-out of eight, and the roots of those trees
(*subroots*) form the top tree in the same way. Nodes are immutable. Updating a leaf creates a *version* by path
copying: the leaf's ancestors are copied and all other nodes are shared with the manifest.

The trees are stored as *blocks*: aligned ranges of ``8 ** height`` nodes, each the bottom level of a subtree. The
block roots of one tier are the nodes of the next tier. A task processes one block at a time and needs only the
sibling digests on the path from that block to the root, so neither a group nor the root becomes a hot key.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from hashlib import sha256
from operator import and_
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_sort,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    element_at,
    every,
    expr,
    greatest,
    inline,
    length,
    lit,
    octet_length,
    sha2,
    size,
    struct,
    transform,
    when,
)

from dropmill import storage
from dropmill.errors import DropmillError
from dropmill.llm.frames import (
    assign_block,
    join_lookup,
    named,
    map_rows,
    with_row_index,
)
from dropmill.workspace import create_local_df, materialize

FAN_OUT = 8
DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_TOP_TREE_ID = -1
_CHUNK_NODES = 2048
_DIGEST_CHARS = 64
_MANIFEST_PARTS = ("blocks", "trees", "head")
# Each proof step holds the concatenated digests of the siblings before a node, and of those after it.
_PROOF_TYPE = "array<struct<before: string, after: string>>"
ProofStep = tuple[str, str]


class ManifestIntegrityError(DropmillError):
    """Raised when a stored manifest's leaves don't exactly match the trusted root."""


class MerkleNode(NamedTuple):
    """An immutable Merkle tree node with a hex digest."""

    digest: str
    height: int = 0
    children: tuple[MerkleNode, ...] = ()

    @classmethod
    def above(cls, children: Sequence[MerkleNode]) -> MerkleNode:
        digest = sha256(
            "".join(child.digest for child in children).encode()
        ).hexdigest()
        return cls(digest, children[0].height + 1, tuple(children))

    @classmethod
    def over(cls, digests: Sequence[str], height: int) -> MerkleNode:
        """Build a block's subtree. A trailing partial group also gets a parent, even if it is a single node."""
        nodes = [cls(digest) for digest in digests]
        for _ in range(height):
            nodes = [
                cls.above(nodes[start : start + FAN_OUT])
                for start in range(0, len(nodes), FAN_OUT)
            ]
        return nodes[0]

    def with_leaf(self, slot: int, digest: str) -> list[MerkleNode]:
        """Return the nodes created by replacing a leaf, from the leaf up. Unchanged siblings are shared."""
        if not self.children:
            return [MerkleNode(digest)]
        child_index, child_slot = divmod(slot, FAN_OUT ** (self.height - 1))
        copies = self.children[child_index].with_leaf(child_slot, digest)
        return [
            *copies,
            MerkleNode.above(
                [
                    *self.children[:child_index],
                    copies[-1],
                    *self.children[child_index + 1 :],
                ]
            ),
        ]

    def proofs(
        self, ancestor_steps: tuple[ProofStep, ...] = ()
    ) -> Iterator[tuple[ProofStep, ...]]:
        """Yield each leaf's inclusion proof up to this node, in leaf order."""
        if not self.children:
            yield ancestor_steps
        digests = [child.digest for child in self.children]
        for index, child in enumerate(self.children):
            yield from child.proofs(
                (
                    ("".join(digests[:index]), "".join(digests[index + 1 :])),
                    *ancestor_steps,
                )
            )


@dataclass(frozen=True)
class Manifest:
    """A Merkle manifest backed by DataFrames.

    ``leaves`` has each leaf's ``tree``, ``position``, ``digest`` and ``row`` (its id and passthrough columns).
    ``trees`` has each ``tree`` with its ``group``, ``n_leaves`` and ``subroot``. ``root`` is None if there are no rows.
    """

    leaves: DataFrame
    trees: DataFrame
    root: str | None
    blocks: DataFrame
    block_size: int

    @classmethod
    def read(cls, spark: SparkSession, location: str) -> Manifest:
        """Load a manifest saved by :meth:`write`. It is unverified until :meth:`require_root` passes."""
        blocks_df, trees_df, header_df = (
            spark.read.parquet(storage.literal_glob(storage.join(location, p)))
            for p in _MANIFEST_PARTS
        )
        root, block_size = header_df.first()
        return cls(
            blocks_df.select("tree", inline("members")),
            trees_df,
            root,
            blocks_df,
            block_size,
        )

    def write(self, location: str) -> None:
        """Save the manifest to a new directory. The root is written last, so a partial write can't be read."""
        header_df = create_local_df(
            self.blocks.sparkSession,
            [(self.root, self.block_size)],
            "root string, block_size bigint",
        )
        for part, df in zip(_MANIFEST_PARTS, (self.blocks, self.trees, header_df)):
            df.write.parquet(storage.join(location, part))

    def require_root(self, root: str | None) -> None:
        """Raise :class:`ManifestIntegrityError` unless the leaf digests exactly match a trusted ``root``.

        Every leaf's proof must hash to the root. This detects modified and added leaves, but not missing or duplicate
        ones. To detect those, each ancestor must be reached from all of its children, and each leaf must occur once.
        """
        proofs_df = self.proofs().select(
            "digest",
            "proof",
            root_from_proof(col("digest"), col("proof")).alias("root"),
        )
        path = transform(
            "proof", lambda step: array(length(step.before), length(step.after))
        )
        is_valid = col("root").eqNullSafe(lit(root)) & (
            length("digest") == _DIGEST_CHARS
        )
        nodes_df = materialize(
            proofs_df.groupBy(path.alias("way")).agg(
                (every(is_valid) & (count("*") == 1)).alias("sound")
            )
        )
        for depth in range(nodes_df.agg(F.max(size("way"))).first()[0] or 0, 0, -1):
            is_deepest = size("way") == depth
            n_children = F.max(col("way")[0][0] + col("way")[0][1]) / _DIGEST_CHARS + 1
            parents = nodes_df.where(is_deepest).groupBy(
                F.slice("way", 2, depth).alias("upper")
            )
            parents = parents.agg(every("sound") & (count("*") == n_children))
            nodes_df = materialize(nodes_df.where(~is_deepest).union(parents))
        n_roots, n_valid = nodes_df.agg(count("*"), count_if("sound")).first()
        if not n_roots == n_valid == (root is not None):
            raise ManifestIntegrityError(
                f"the stored leaves aren't those of the root {root}"
            )

    def differences(
        self,
        rows: DataFrame,
        fields: Sequence[str] = DOCUMENT_FIELDS,
        id: str = "doc_id",
    ) -> DataFrame:
        """Return each ``id`` whose ``rows`` differ from the manifest, as ``added``, ``missing`` or ``changed``.

        Alongside that ``status``, ``n_lost`` counts leaves with no matching row and ``n_new`` counts rows with no
        matching leaf. Duplicate rows are counted separately, and null is a valid id. Rows are hashed before the shuffle.
        """
        recorded_df = self.leaves.select("row.id", "digest", lit(True).alias("is_leaf"))
        current_df = rows.select(
            named(id), leaf_digest([named(name) for name in fields]), lit(False)
        )
        counts = count_if("is_leaf").alias("before"), count_if(~col("is_leaf")).alias(
            "now"
        )
        count_delta = col("now") - col("before")
        status = (
            when(F.sum("before") == 0, "added")
            .when(F.sum("now") == 0, "missing")
            .otherwise("changed")
        )
        by_id = (
            recorded_df.union(current_df)
            .groupBy("id", "digest")
            .agg(*counts)
            .groupBy("id")
        )
        return by_id.agg(
            status.alias("status"),
            F.sum(greatest(-count_delta, lit(0))).alias("n_lost"),
            F.sum(greatest(count_delta, lit(0))).alias("n_new"),
        ).where("n_lost + n_new > 0")

    def proofs(self) -> DataFrame:
        """Return ``leaves`` with each leaf's inclusion ``proof``, for :func:`root_from_proof`. Requires no shuffle."""
        return _members_with_proofs(self.blocks)

    def versions(self, edits: DataFrame) -> DataFrame:
        """Create a version for each distinct edit (``tree``, ``position``, new ``digest``) to an existing leaf.

        Returns those columns with the version's ``root`` and ``copies``, the digests of its unshared nodes from
        the leaf up. Ancestors are copied within the leaf's block first, then along the path from the block
        to the root. Edits containing a null are skipped.
        """
        edits = edits.select("tree", "position", "digest").dropna().distinct()
        edits = edits.withColumn("block", expr(f"position DIV {self.block_size}"))
        # Any number of edits may target one block, so salt them into buckets of about ``block_size`` edits.
        bucket_counts_df = edits.groupBy("tree", "block").agg(
            ceil(count("*") / self.block_size).alias("n_shares")
        )
        joined_df = edits.join(materialize(bucket_counts_df), ["tree", "block"])
        salt = assign_block(struct("position", "digest"), col("n_shares"))
        edit = struct((col("position") % self.block_size).alias("slot"), "digest")
        buckets_df = joined_df.groupBy("tree", "block", salt).agg(
            collect_list(edit).alias("edits")
        )

        inputs = [col("members.digest"), col("height"), col("edits")]
        block_versions = map_rows(
            _apply_edits,
            inputs,
            "versions array<struct<slot: bigint, path: array<string>>>",
            _CHUNK_NODES,
        )
        block_paths_df = buckets_df.join(self.blocks, ["tree", "block"]).select(
            "tree", "block", "above", block_versions.alias("made")
        )
        block_paths_df = block_paths_df.select(
            "tree", "block", "above", inline("made.versions")
        )

        def append_parent_digest(path: Column, step: Column) -> Column:
            return array_append(path, _parent_digest(element_at(path, -1), step))

        position = (col("block") * self.block_size + col("slot")).alias("position")
        copies = aggregate("above", "path", append_parent_digest).alias("copies")
        versions_df = block_paths_df.select(
            "tree", position, col("path")[0].alias("digest"), copies
        )
        return versions_df.withColumn("root", element_at("copies", -1))


def leaf_digest(values: Sequence[Column]) -> Column:
    """Return the SHA-256 of the concatenated values, each encoded as ``<byte length>:<text>``, or ``-`` if null."""
    texts = (value.cast("string") for value in values)
    length_prefixed = (
        concat(octet_length(text).cast("string"), lit(":"), text) for text in texts
    )
    return sha2(concat(*(coalesce(value, lit("-")) for value in length_prefixed)), 256)


def root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the root from a leaf and its proof. It matches the manifest's root only if the leaf is unchanged."""
    return aggregate(proof, leaf, _parent_digest)


def build_manifest(
    rows: DataFrame,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    *,
    group: str = "lang",
    id: str = "doc_id",
    carried: Sequence[Column] = (),
    block_height: int = 3,
) -> Manifest:
    """Hash the ``fields`` of every row, regardless of length, and build the trees. The input is scanned once.

    Groups are sorted in byte order and leaves by id, nulls first, with ties broken by digest. Duplicate rows get
    separate leaves. A single leaf is its own subroot, and a single subroot is the root. Other columns are dropped,
    except for ``carried``. ``block_height`` bounds the memory used per task and doesn't affect any digest.
    """
    digest = leaf_digest([named(name) for name in fields])
    row = struct(named(id).alias("id"), *carried)
    hashed_df = materialize(
        rows.select(
            named(group).alias("group"), digest.alias("digest"), row.alias("row")
        )
    )
    indexed_df = with_row_index(hashed_df, struct("group", "row.id", "digest"), "place")
    group_stats_df = indexed_df.groupBy("group").agg(
        F.min("place").alias("first"), count("*").alias("width")
    )
    trees_df = materialize(with_row_index(group_stats_df, col("group"), "tree"))
    n_trees, max_width = trees_df.agg(count("*"), F.max("width")).first()

    position = (col("place") - col("first")).alias("position")
    leaves_df = join_lookup(indexed_df, col("group"), trees_df).select(
        "tree", position, "digest", "row", "width"
    )
    tiers = _build_tiers(leaves_df, max_width or 0, block_height)
    subroots_df = tiers[-1].select("tree", col("top").alias("subroot"))
    tiers[-1] = tiers[-1].withColumns(
        {"up_tree": lit(_TOP_TREE_ID), "up_position": col("tree")}
    )
    tiers += _build_tiers(
        _next_tier_nodes(tiers[-1]).withColumn("width", lit(n_trees)),
        n_trees,
        block_height,
    )

    # Propagate proofs top-down, so that each block stores the proof from its own root to the manifest root.
    blocks_df = tiers[-1].withColumn("above", array().cast(_PROOF_TYPE))
    for tier_df in reversed(tiers[:-1]):
        proofs_df = (
            _members_with_proofs(blocks_df)
            .select("tree", "position", "proof")
            .toDF("up_tree", "up_position", "above")
        )
        blocks_df = tier_df.join(materialize(proofs_df), ["up_tree", "up_position"])
    root_row = tiers[-1].select("top").first()
    tree_summary_df = trees_df.join(subroots_df, "tree").select(
        "tree", "group", col("width").alias("n_leaves"), "subroot"
    )
    return Manifest(
        leaves_df.drop("width"),
        materialize(tree_summary_df),
        root_row and root_row.top,
        blocks_df,
        FAN_OUT**block_height,
    )


def audit_rows(
    rows: DataFrame,
    observed_columns: Mapping[str, str],
    fields: Sequence[str] = DOCUMENT_FIELDS,
    **options: object,
) -> DataFrame:
    """Build a manifest of ``rows`` and verify values observed later against it.

    ``observed_columns`` maps a subset of ``fields`` to the columns holding their later values. Returns each row's
    ``id``, ``leaf``, ``subroot``, ``root`` and ``proof_sha256`` (the digest of its siblings from the leaf up). For a
    changed row, ``folded_root`` is the root of its version, which has ``n_copied_nodes`` new nodes; otherwise it is
    the root computed from its proof. ``verified`` is true if ``folded_root`` equals ``root``. See
    :func:`build_manifest` for ``options`` and edge cases.
    """
    recorded_values = [named(name) for name in fields]
    observed_values = [named(observed_columns.get(name, name)) for name in fields]
    is_unchanged = reduce(
        and_,
        (
            recorded.eqNullSafe(observed)
            for recorded, observed in zip(recorded_values, observed_values)
        ),
    )
    manifest = build_manifest(
        rows,
        fields,
        carried=[when(~is_unchanged, leaf_digest(observed_values)).alias("changed")],
        **options,
    )

    siblings = array_join(
        transform("proof", lambda step: concat(step.before, step.after)), ""
    )
    join_keys = ["tree", "position"]
    root = lit(manifest.root).cast("string")
    changed_digest = col("row.changed")
    proofs_df = manifest.proofs().select(
        *join_keys,
        "row.id",
        col("digest").alias("leaf"),
        sha2(siblings, 256).alias("proof_sha256"),
        when(
            changed_digest.isNull(), root_from_proof(col("digest"), col("proof"))
        ).alias("refolded"),
    )
    versions_df = manifest.versions(
        manifest.leaves.withColumn("digest", changed_digest)
    )
    versions_df = materialize(
        versions_df.select(*join_keys, "root", size("copies").alias("n_copied_nodes"))
    )
    computed_root = coalesce("root", "refolded")
    return (
        proofs_df.join(manifest.trees, "tree")
        .join(versions_df, join_keys, "left")
        .select(
            "id",
            "leaf",
            "subroot",
            root.alias("root"),
            "proof_sha256",
            computed_root.alias("folded_root"),
            (computed_root == root).alias("verified"),
            coalesce("n_copied_nodes", lit(0)).alias("n_copied_nodes"),
        )
    )


def _parent_digest(digest: Column, step: Column) -> Column:
    return sha2(concat(step.before, digest, step.after), 256)


def _build_tiers(
    nodes_df: DataFrame, max_width: int, block_height: int
) -> list[DataFrame]:
    """Build and materialize tiers of blocks until every tree fits in a single block.

    A node's ``width`` is the number of nodes in its tree at that level. A tree already reduced to one
    node passes through the remaining tiers in blocks of height 0.
    """
    block_size = FAN_OUT**block_height
    width = col("width")
    height = sum((width > FAN_OUT**level).cast("int") for level in range(block_height))
    member = struct(
        *(name for name in nodes_df.columns if name not in ("tree", "width"))
    )
    grouped = nodes_df.groupBy(
        "tree", expr(f"position DIV {block_size}").alias("block"), "width"
    )
    blocks_df = grouped.agg(
        array_sort(collect_list(member), _compare_by_position).alias("members")
    )
    block_root = map_rows(
        _block_roots, [col("members.digest"), height], "digest string", _CHUNK_NODES
    )["digest"]
    tier_df = materialize(blocks_df.withColumns({"height": height, "top": block_root}))
    tier_df = tier_df.withColumns({"up_tree": col("tree"), "up_position": col("block")})
    if max_width <= block_size:
        return [tier_df]
    next_nodes_df = _next_tier_nodes(tier_df).withColumn(
        "width", expr(f"(width + {block_size - 1}) DIV {block_size}")
    )
    return [
        tier_df,
        *_build_tiers(next_nodes_df, -(-max_width // block_size), block_height),
    ]


def _compare_by_position(one: Column, other: Column) -> Column:
    return (one.position - other.position).cast("int")


def _next_tier_nodes(tier_df: DataFrame) -> DataFrame:
    return tier_df.select("up_tree", "up_position", "top", "width").toDF(
        "tree", "position", "digest", "width"
    )


def _members_with_proofs(blocks_df: DataFrame) -> DataFrame:
    block_proofs = map_rows(
        _block_proofs,
        [col("members.digest"), col("height")],
        f"proofs array<{_PROOF_TYPE}>",
        _CHUNK_NODES,
    )
    blocks_df = blocks_df.select(
        "tree", "above", "members", block_proofs["proofs"].alias("within")
    )
    members_df = blocks_df.select(
        "tree", "above", inline(arrays_zip("members", "within"))
    )
    return members_df.select(
        "tree", "members.*", concat("within", "above").alias("proof")
    )


def _build_subtrees(digests: pa.Array, heights: pa.Array) -> Iterator[MerkleNode]:
    return map(MerkleNode.over, digests.to_pylist(), heights.to_pylist())


def _block_roots(digests: pa.Array, heights: pa.Array) -> list[list]:
    return [[subtree.digest for subtree in _build_subtrees(digests, heights)]]


def _block_proofs(digests: pa.Array, heights: pa.Array) -> list[list]:
    return [[list(subtree.proofs()) for subtree in _build_subtrees(digests, heights)]]


def _apply_edits(digests: pa.Array, heights: pa.Array, edits: pa.Array) -> list[list]:
    def build_versions(
        subtree: MerkleNode, n_leaves: int, block_edits: list[dict]
    ) -> list[tuple]:
        valid_edits = (edit for edit in block_edits if 0 <= edit["slot"] < n_leaves)
        return [
            (edit["slot"], [node.digest for node in subtree.with_leaf(**edit)])
            for edit in valid_edits
        ]

    return [
        list(
            map(
                build_versions,
                _build_subtrees(digests, heights),
                map(len, digests),
                edits.to_pylist(),
            )
        )
    ]
