"""Cluster near-duplicate documents with an inverted-index join on MinHash signature coordinates.

1. Documents with identical shingle sets are collapsed into one node.
2. Each node is indexed under every (coordinate, value) of its signature. Prefix filtering joins only
   its rarest postings, since any pair with enough collisions must share one of them.
3. Every member of a posting list is compared with the list's leader, its most representative member.
   This connects a cluster of near duplicates of any size in linear time.
4. If a posting list still spans several components, its remaining cross-component pairs are compared
   in tiles of bounded size. No posting list is truncated or dropped.

Each comparison counts signature collisions, then verifies pairs that reach the match threshold against
their full shingle sets. Pairs are enumerated within tasks; only edges that merge two components are emitted.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from bursalens.llm import id_filter, minhash
from bursalens.llm.batches import map_batches, map_texts, sanitize_text
from bursalens.llm.minhash import SimilarityConfig
from bursalens.operators.graphs import connected_components
from bursalens.operators.joins import salted_join
from bursalens.sources.workspace import materialize, materialize_with_cleanup

BLOCK_NODES = 512

# A node occupies one slot in a block, plus one more for each multiple of this many shingles.
_SHINGLES_PER_SLOT = 1024
_FIRST_TURN, _LAST_TURN = -1, 2**63 - 1


def near_duplicate_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Cluster near duplicates and return `doc_id`, `n_shingles`, `component_id` and `kept` for every row.

    The component id is the smallest `doc_id` in the connected component, and that document is kept. Text
    is split on ASCII whitespace, with ASCII letters lowercased. Null texts and texts without words match
    nothing. Rows that share an id are each evaluated on their own text. Rows with a null id are excluded
    from matching, get a null component and are kept. Other columns are ignored.
    """
    spark = documents.sparkSession
    texts = documents.select(
        col("doc_id").cast("bigint"), xxhash64("text").alias("text_key"), "text"
    )
    compute_sketches = partial(minhash.sketch, similarity=similarity)
    sketches = materialize(
        map_texts(
            texts, ["doc_id", "text_key"], compute_sketches, minhash.SKETCH_SCHEMA
        )
    )
    is_eligible = expr("n_shingles > 0 AND doc_id IS NOT NULL")
    nodes = materialize(_deduplicate_shingle_sets(sketches.filter(is_eligible)))
    roots = materialize_with_cleanup(
        spark, lambda: _find_component_roots(nodes, texts, similarity, block_nodes)
    )

    fingerprints = sketches.select("doc_id", "n_shingles", "fingerprint")
    component_id = coalesce(when(is_eligible, col("first_id")), "doc_id")
    return salted_join(
        fingerprints,
        _get_component_ids(nodes, roots),
        ["fingerprint"],
        ["doc_id"],
        "left",
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents kept by `near_duplicate_groups`. Rows that share an id are all kept if any one is."""

    def find_duplicate_ids() -> DataFrame:
        keep_flags = (
            near_duplicate_groups(documents, similarity)
            .groupBy("doc_id")
            .agg(bool_or("kept").alias("kept"))
        )
        return keep_flags.filter("NOT kept").select("doc_id")

    return id_filter.anti_join(
        documents,
        materialize_with_cleanup(documents.sparkSession, find_duplicate_ids),
        "doc_id",
    )


def _find_component_roots(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig, block_nodes: int
) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node reachable through verified edges."""
    postings = materialize(
        _with_leaders(materialize(_build_prefixes(nodes, similarity)), block_nodes)
    )

    def find_edges(tiles: DataFrame) -> DataFrame:
        candidates = materialize(
            _generate_candidates(materialize(tiles), nodes, similarity)
        )
        return materialize(_verify_candidates(candidates, texts, similarity))

    roots = connected_components(find_edges(_leader_tiles(postings)))
    remaining_edges = find_edges(_remaining_tiles(postings, roots, block_nodes))
    return (
        roots
        if remaining_edges.isEmpty()
        else connected_components(roots.union(remaining_edges))
    )


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return one `node` per distinct shingle set, represented by the document with the smallest id."""
    first_document = F.min(
        struct("doc_id", "text_key", "n_shingles", "signature")
    ).alias("first")
    distinct_sets = sketches.groupBy("fingerprint").agg(first_document)
    return distinct_sets.select(
        monotonically_increasing_id().alias("node"), "fingerprint", "first.*"
    )


def _build_prefixes(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build each node's token `prefix`, rarest first, omitting tokens unique to it (counted in `private`)."""
    signature_values = nodes.select(
        "node", posexplode("signature").alias("coordinate", "value")
    )
    token = shiftleft(col("coordinate").cast("bigint"), 32) + col("value").bitwiseAND(
        0xFFFFFFFF
    )
    postings = signature_values.select("node", token.alias("token"))
    token_counts = materialize(postings.groupBy("token").count().filter("count > 1"))
    shared_postings = salted_join(
        postings, token_counts, ["token"], ["node"], sizes=token_counts
    )
    sorted_tokens = shared_postings.groupBy("node").agg(
        sort_array(collect_list(struct("count", "token"))).alias("shared")
    )
    num_unshared = similarity.coordinates - size("shared")
    prefix = F.slice("shared.token", 1, similarity.prefix_length - num_unshared)
    node_slots = nodes.select(
        "node", (1 + col("n_shingles") / _SHINGLES_PER_SLOT).alias("places")
    )
    candidate_nodes = sorted_tokens.filter(num_unshared < similarity.prefix_length)
    return candidate_nodes.select(
        "node", num_unshared.alias("private"), prefix.alias("prefix")
    ).join(node_slots, "node")


def _with_leaders(prefixes: DataFrame, block_nodes: int) -> DataFrame:
    """Return the postings of multi-member posting lists, with each list's `leader` and number of `blocks`."""
    coordinates = transform(
        "prefix", lambda token: shiftright(token, 32).cast("smallint")
    )
    postings = prefixes.withColumn("coordinates", coordinates).select(
        "*", posexplode("prefix").alias("n", "token")
    )
    list_stats = postings.groupBy("token").agg(
        count("*").alias("count"),
        F.min(struct("private", "node"))["node"].alias("leader"),
        ceil(F.sum("places") / block_nodes).alias("blocks"),
    )
    list_stats = materialize(list_stats.filter("count > 1"))
    members = postings.select(
        "token", "node", "places", F.slice("coordinates", 1, col("n")).alias("earlier")
    )
    return salted_join(members, list_stats, ["token"], ["node"], sizes=list_stats).drop(
        "count"
    )


def _leader_tiles(postings: DataFrame) -> DataFrame:
    """Build tiles that compare each leader with its followers, using only one shared posting list per pair."""
    followers = postings.filter("node != leader").groupBy("leader", "node")
    pairs = followers.agg(
        F.min("token").alias("token"), min_by("blocks", "token").alias("blocks")
    )
    tiled_pairs = pairs.withColumn("tile", xxhash64("token", _block_id("blocks")))
    tile_members = tiled_pairs.selectExpr(
        "tile", "stack(2, leader, true, node, false) AS (node, probes)"
    ).distinct()
    probe_order = when(col("probes"), _FIRST_TURN).otherwise(_LAST_TURN)
    return tile_members.withColumns(
        {
            "label": col("node"),
            "turn": probe_order,
            "earlier": array().cast("array<smallint>"),
        }
    )


def _remaining_tiles(
    postings: DataFrame, roots: DataFrame, block_nodes: int
) -> DataFrame:
    """Build tiles that compare followers outside a posting list's largest component with its other followers."""
    followers = postings.filter("node != leader").join(roots, "node", "left")
    followers = followers.select(
        "token", "node", "places", "earlier", coalesce("root", "node").alias("label")
    )
    component_sizes = followers.groupBy("token", "label").agg(
        F.sum("places").alias("places")
    )
    list_stats = component_sizes.groupBy("token").agg(
        F.sum("places").alias("count"),
        F.max(struct("places", "label"))["label"].alias("largest"),
        ceil((F.sum("places") - F.max("places")) / block_nodes).alias("probe_blocks"),
        ceil(F.sum("places") / block_nodes).alias("blocks"),
    )
    list_stats = materialize(list_stats.filter("probe_blocks > 0"))

    def assign_tiles(is_probe: bool) -> Column:
        def build_entry(other_block: Column) -> Column:
            block_pair = (
                (_block_id("probe_blocks"), other_block)
                if is_probe
                else (other_block, _block_id("blocks"))
            )
            return struct(
                xxhash64("token", *block_pair).alias("tile"),
                lit(is_probe).alias("probes"),
            )

        return transform(
            sequence(lit(0), col("blocks" if is_probe else "probe_blocks") - 1),
            build_entry,
        )

    in_largest_component = col("label") == col("largest")
    return salted_join(
        followers, list_stats, ["token"], ["node"], sizes=list_stats
    ).select(
        "node",
        "label",
        when(in_largest_component, _LAST_TURN).otherwise(col("label")).alias("turn"),
        "earlier",
        inline(
            when(in_largest_component, assign_tiles(False)).otherwise(
                concat(assign_tiles(False), assign_tiles(True))
            )
        ),
    )


def _block_id(num_blocks_col: str) -> Column:
    return pmod(xxhash64("node"), col(num_blocks_col))


def _generate_candidates(
    tiles: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    df = id_filter.inner_join(tiles, nodes, ["node"]).select(
        "tile",
        "node",
        "label",
        "turn",
        "probes",
        "earlier",
        "n_shingles",
        "signature",
        "doc_id",
        "text_key",
    )
    compare_signatures = partial(
        minhash.count_collisions, similarity.min_matches, similarity.percent
    )
    schema = "tile bigint, node bigint, label bigint, doc_id bigint, text_key bigint, partners array<bigint>"
    return map_batches(
        _partition_by_tile(df), partial(minhash.per_tile, compare_signatures), schema
    )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    df = id_filter.inner_join(candidates, texts, ["doc_id", "text_key"])
    df = df.select("tile", "node", "label", "partners", sanitize_text().alias("text"))
    verify_tiles = partial(minhash.per_tile, partial(minhash.confirm_links, similarity))
    return map_batches(
        _partition_by_tile(df), verify_tiles, "tile bigint, label bigint, other bigint"
    ).drop("tile")


def _partition_by_tile(df: DataFrame) -> DataFrame:
    return df.repartition("tile").sortWithinPartitions("tile", "node")


def _get_component_ids(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Map each `fingerprint` to the smallest document id in its node's connected component."""
    members = nodes.join(roots, "node", "left").selectExpr(
        "fingerprint", "doc_id", "coalesce(root, node) AS root"
    )
    members = materialize(members)
    min_doc_ids = members.groupBy("root").agg(F.min("doc_id").alias("first_id"))
    return salted_join(members, min_doc_ids, ["root"], ["doc_id"]).select(
        "fingerprint", "first_id"
    )
