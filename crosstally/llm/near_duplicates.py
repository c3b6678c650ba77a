"""Cluster near-duplicate documents using an inverted-index join on MinHash signature coordinates.

1. Documents with identical shingle sets are deduplicated into one node.
2. Each node is indexed by every (coordinate, value) pair in its signature. Two nodes with enough collisions must
   share a posting in their prefixes (each node's rarest postings in the corpus), so only the prefixes are kept.
3. The most typical node in each posting list is its leader, and lists with the same leader form a neighbourhood.
   Every member is compared with its leader and, in large neighbourhoods, with a few blocks of followers (members
   that match the leader). This resolves a group of near-identical documents of any size in linear time.
4. Members that are still unconnected are joined with the rest of their neighbourhood in tiles (block pairs) of
   bounded size. Collisions are counted by prefix and skip merging, and pairs that meet the match threshold are
   verified on their full sets. A tile emits only edges that merge separate components.
5. The clusters are the connected components of all edges.

Shingles unique to a node limit the size of any set it can match. This prunes similar but non-matching texts before
step 4, provided each has unique words. Texts that fill a template with shared values do reach step 4, and belong to
many neighbourhoods at once. They are compared only in the largest, using their differences from the template.
Posting lists are not capped, so such a group still has quadratic cost, but its tiles are distributed across executors.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from crosstally.llm.blocks import (
    block_udf,
    to_list_array,
    map_blocks,
    pack_hashes,
    unpack_hashes,
)
from crosstally.llm.components import connected_components
from crosstally.llm.minhash import MatchRule, ShingleSets, join_tile, linked_pairwise
from crosstally.llm.tables import (
    DOCUMENT_KEY,
    IntermediateTables,
    select_keyed_rows,
    select_keyed_texts,
    store,
)

SKETCHES = "doc_id long, text_hash long, n_shingles long, set_digest binary, signature array<long>"
HELD_SHINGLES = "doc_id long, number long, shingle long"
NODE = "struct<doc_id: long, number: long>"
NODE_OVERHEAD_BYTES = 4096

# Bit flags for a member's kind within a neighbourhood.
SHORT, WEAK, FOLLOWS, COVERED = 1, 2, 4, 8
KINDS = range(16)
# Number of follower blocks to compare first in a large neighbourhood. Affects performance only, not results.
TRIAL_BLOCKS = 4


def find_near_duplicate_clusters(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    coordinates: int = 128,
    miss_chance: float = 1e-6,
    block_bytes: int = 2 << 20,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Documents match when the Jaccard similarity of their word shingle sets is at least ``similarity``.
    Words are split on ASCII whitespace, A-Z are lower-cased, and shingles are compared by 64-bit hashes.
    ``component_id`` is the smallest id in the connected component, and ``kept`` marks the document with that id.
    There are no false positives. A pair exactly at the threshold is missed with probability at most ``miss_chance``,
    and more similar pairs far less often. Each task joins two blocks of about ``block_bytes`` at a time.

    Texts are never truncated, and one shorter than a shingle becomes a single shingle. Null or wordless texts
    never match. Neither do rows with a null id, which are kept and have a null ``component_id``. Rows that share
    an id are each evaluated on their own text, so duplicate rows get identical results. Ids must be integers,
    other columns are ignored, and empty input produces no rows.
    """
    rule = MatchRule.of(similarity, coordinates, miss_chance)
    texts = select_keyed_texts(docs)
    sketch_block = partial(
        _sketch, shingle_words=shingle_words, coordinates=coordinates
    )
    sketches = store(map_blocks(texts, sketch_block, SKETCHES), "sketches")
    is_matchable = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    with IntermediateTables() as steps:
        nodes = _deduplicate_sets(sketches.filter(is_matchable), steps)
        candidates = steps.store(
            _with_shingles(
                _select_prefix_postings(nodes, rule, steps), texts, shingle_words
            ),
            "candidates",
        )
        members = _compare_with_leaders(candidates, rule, steps)
        members = _with_indirect_followers(
            members, candidates, rule, block_bytes, steps
        )
        leader_edges = members.filter("follows").select(
            "node", col("leader").alias("partner")
        )
        roots = connected_components(
            leader_edges.union(
                _tile_links(members, candidates, rule, block_bytes, steps)
            ),
            steps,
        )
        min_doc_id = coalesce("root.doc_id", "node.doc_id").alias("smallest")
        clusters = store(
            nodes.join(roots, "node", "left").select("set_digest", min_doc_id),
            "classes",
        )
    component_id = when(is_matchable, col("smallest")).otherwise(col("doc_id"))
    clustered = sketches.join(clusters, "set_digest", "left").withColumn(
        "component_id", component_id
    )
    return clustered.selectExpr(
        *DOCUMENT_KEY, "n_shingles", "component_id", "component_id <=> doc_id AS kept"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, with all its columns. Repeated rows are deduplicated."""
    duplicates = store(
        find_near_duplicate_clusters(docs, shingle_words, similarity).filter(
            "NOT kept"
        ),
        "duplicates",
    )
    return (
        select_keyed_rows(docs)
        .dropDuplicates(DOCUMENT_KEY)
        .join(duplicates, DOCUMENT_KEY, "left_anti")
        .select("row.*")
    )


def _sketch(block: pa.RecordBatch, shingle_words: int, coordinates: int) -> dict:
    sets = ShingleSets.of(block["text"], shingle_words)
    flat_signatures = sets.signatures(coordinates).view(np.int64).ravel()
    return {
        **{name: block[name] for name in DOCUMENT_KEY},
        "n_shingles": sets.sizes,
        "set_digest": sets.digests(),
        "signature": to_list_array(
            flat_signatures, np.arange(len(block) + 1) * coordinates
        ),
    }


def _deduplicate_sets(sketches: DataFrame, steps: IntermediateTables) -> DataFrame:
    """Keep the lowest-id document per shingle set and assign it a unique ``node`` key that sorts by that id."""
    first_doc = F.min(struct(*DOCUMENT_KEY, "n_shingles", "signature")).alias("first")
    unique_sets = (
        sketches.groupBy("set_digest").agg(first_doc).select("set_digest", "first.*")
    )
    node = struct("doc_id", monotonically_increasing_id().alias("number"))
    return steps.store(unique_sets.withColumn("node", node), "sets")


def _select_prefix_postings(
    nodes: DataFrame, rule: MatchRule, steps: IntermediateTables
) -> DataFrame:
    """Apply prefix filtering: return the nodes with enough shared coordinates to match, and their prefix postings.

    Postings unique to one node are the rarest, so they count towards the prefix length but are not stored.
    """
    signature_values = nodes.select(
        "node.number", posexplode("signature").alias("coordinate", "value")
    )
    postings = signature_values.select(
        "number", xxhash64("coordinate", "value").alias("posting")
    )
    shared_postings = steps.store(
        postings.groupBy("posting").count().filter("count > 1"), "shared-postings"
    )
    node_postings = (
        postings.join(shared_postings, "posting")
        .groupBy("number")
        .agg(
            sort_array(collect_list(struct("count", "posting"))).alias("by_rarity"),
            F.sum("count").alias("typicality"),
        )
    )
    prefix_length = F.size("by_rarity") - rule.min_matches + 1
    prefix = F.slice("by_rarity.posting", 1, prefix_length).alias("prefix")
    prefixes = steps.store(
        node_postings.filter(prefix_length > 0).select("number", "typicality", prefix),
        "prefixes",
    )
    return nodes.join(prefixes, col("node.number") == col("number"))


def _with_shingles(
    prefixes: DataFrame, texts: DataFrame, shingle_words: int
) -> DataFrame:
    """Recompute full shingle sets for the candidates only, which is cheaper than storing them for all documents."""

    def compute_packed_shingles(block: pa.Array) -> pa.Array:
        sets = ShingleSets.of(block, shingle_words)
        return pack_hashes(sets.hashes, sets.bounds)

    shingles = block_udf(compute_packed_shingles, "binary")("text").alias("shingles")
    # The candidates grow with the corpus, so the join must shuffle the texts. Deduplication reuses that shuffle.
    joined = texts.dropDuplicates(DOCUMENT_KEY).join(prefixes, DOCUMENT_KEY)
    return joined.select(
        "node", "n_shingles", "typicality", "prefix", "signature", shingles
    )


def _count_unshared_shingles(candidates: DataFrame) -> DataFrame:
    """Count the shingles of each ``node`` that appear in no other candidate, as the ``private`` column."""

    def explode_shingles(block: pa.RecordBatch) -> dict:
        shingles, offsets = unpack_hashes(block["shingles"])
        node_columns = {
            name: np.repeat(block[name].to_numpy(), np.diff(offsets))
            for name in ("doc_id", "number")
        }
        return {**node_columns, "shingle": shingles}

    by_shingle = map_blocks(
        candidates.select("node.*", "shingles"),
        explode_shingles,
        HELD_SHINGLES,
        "shingles",
    ).groupBy("shingle")
    node = struct(
        F.max("doc_id").alias("doc_id"), F.max("number").alias("number")
    ).alias("node")
    unshared = by_shingle.agg(count("*").alias("holders"), node).filter("holders = 1")
    return unshared.groupBy("node").agg(count("*").alias("private"))


def _compare_with_leaders(
    candidates: DataFrame, rule: MatchRule, steps: IntermediateTables
) -> DataFrame:
    """Return one row per (``node``, ``leader``) pair, with ``follows`` indicating whether they match.

    ``shareable`` counts the node's shingles that also appear in other candidates. Nodes with too few to match are
    dropped. ``is_weak`` marks nodes that can only match a smaller set, so two weak nodes never match each other.
    """
    postings = candidates.select(
        "node", "typicality", explode("prefix").alias("posting")
    )
    posting_leaders = postings.groupBy("posting").agg(
        F.max(struct("typicality", "node"))["node"].alias("leader")
    )
    members = postings.join(steps.store(posting_leaders, "leaders"), "posting").filter(
        "node != leader"
    )
    # The collected set is bounded: a node has at most one leader per prefix posting.
    nodes = members.groupBy("node").agg(collect_set("leader").alias("leaders"))
    size = col("n_shingles")
    max_overlap = col("n_shingles") - zeroifnull("private")
    enriched_nodes = nodes.join(
        _count_unshared_shingles(candidates), "node", "left"
    ).join(candidates, "node")
    leaders = candidates.selectExpr(
        "node AS leader", "shingles AS leader_shingles", "signature AS leader_signature"
    )
    pairs = enriched_nodes.filter(
        rule.reached(max_overlap, size, max_overlap)
    ).withColumn("leader", explode("leaders"))
    match_udf = block_udf(partial(linked_pairwise, rule=rule), "boolean")
    compared = pairs.join(leaders, "leader").select(
        "node",
        "leader",
        "n_shingles",
        match_udf("shingles", "signature", "leader_shingles", "leader_signature").alias(
            "follows"
        ),
        max_overlap.alias("shareable"),
        (~rule.reached(max_overlap, size, size)).alias("is_weak"),
    )
    return steps.store(compared, "members")


def _with_indirect_followers(
    members: DataFrame,
    candidates: DataFrame,
    rule: MatchRule,
    block_bytes: int,
    steps: IntermediateTables,
) -> DataFrame:
    """In large neighbourhoods, also mark members as followers if they match a node in the first follower blocks.

    There, a member with one match usually has many. Once one is found, the remaining followers can be skipped.
    """
    is_follower = col("follows")
    is_probe = expr("NOT (follows OR is_weak)")
    block_counts = members.groupBy("leader").agg(
        _count_blocks(is_follower, block_bytes).alias("following"),
        _count_blocks(is_probe, block_bytes).alias("tried"),
    )
    large_neighbourhoods = block_counts.filter(
        f"following > {2 * TRIAL_BLOCKS} AND tried > 0"
    )
    if large_neighbourhoods.isEmpty():
        return members
    block_id = expr("pmod(hash(node), IF(follows, following, tried))")
    bucketed = members.join(
        steps.store(large_neighbourhoods, "crowds"), "leader"
    ).withColumn("place", block_id)
    selected = bucketed.filter(
        is_probe | (is_follower & (col("place") < TRIAL_BLOCKS))
    ).join(candidates, "node")
    tiles = selected.withColumn(
        "other", expr(f"explode(sequence(0, IF(follows, tried, {TRIAL_BLOCKS}) - 1))")
    )
    edges = _joined_tiles(
        tiles,
        "IF(follows, array(other, place), array(place, other))",
        "true",
        "follows",
        rule,
    )
    new_followers = edges.selectExpr(
        "node", "partner AS leader", "true AS is_reached"
    ).distinct()
    joined = members.join(new_followers, ["node", "leader"], "left")
    return steps.store(
        joined.withColumn("follows", coalesce("is_reached", is_follower)).drop(
            "is_reached"
        ),
        "members",
    )


def _classify_members(
    members: DataFrame, rule: MatchRule, steps: IntermediateTables
) -> DataFrame:
    """Return the members of neighbourhoods that still contain non-followers, each with its ``kind`` bitmask.

    A member is ``SHORT`` if it is not weak and is small enough to match a weak non-follower.
    A neighbourhood's ``cover`` is the largest neighbourhood containing any of its members. If that is a different
    neighbourhood, members of both are ``COVERED`` and are compared with each other in the cover instead.
    """
    is_weak = col("is_weak")
    is_follower = col("follows")
    size = col("n_shingles")
    max_match_size = F.max(
        when(is_weak & ~is_follower, rule.longest_partner(col("shareable"), size))
    ).alias("stray_reach")
    is_unresolved = expr("count(*) > 1 AND NOT every(follows) AS is_open")
    rank = expr("struct(count(*) AS members, leader.number) AS rank")
    unresolved = steps.store(
        members.groupBy("leader")
        .agg(max_match_size, is_unresolved, rank)
        .filter("is_open"),
        "open-neighbourhoods",
    )
    ranked = steps.store(members.join(unresolved, "leader"), "ranked-members")
    # Window partitions are bounded: a node has at most one leader per prefix posting.
    with_max_rank = ranked.withColumn(
        "home", F.max("rank").over(Window.partitionBy("node"))
    )
    covers = steps.store(
        with_max_rank.groupBy("leader").agg(F.max("home").alias("cover")), "covers"
    )
    is_covered = expr("home = cover AND rank != cover")
    is_short = ~is_weak & (size <= zeroifnull("stray_reach"))
    flags = {SHORT: is_short, WEAK: is_weak, FOLLOWS: is_follower, COVERED: is_covered}
    kind = sum(condition.cast("int") * flag for flag, condition in flags.items())
    return steps.store(
        with_max_rank.join(covers, "leader").select(
            *members.columns, kind.alias("kind")
        ),
        "kinds",
    )


def _needs_comparison(one: int, other: int) -> bool:
    """Return whether comparing members of these two kinds could connect separate components."""
    if one & other & COVERED:
        return False
    if WEAK in (one & ~COVERED, other & ~COVERED):
        return bool((one | other) & SHORT)
    return not one & other & (WEAK | FOLLOWS)


def _tile_links(
    members: DataFrame,
    candidates: DataFrame,
    rule: MatchRule,
    block_bytes: int,
    steps: IntermediateTables,
) -> DataFrame:
    """Find the edges not already established by the leader comparison.

    Each neighbourhood's members are grouped by kind and hashed into blocks. A tile pairs two blocks, or a block with
    itself, whose kinds need comparing. A neighbourhood that fits in one block forms a single tile, containing only
    the members that need a comparison.
    """
    classified = _classify_members(members, rule, steps)
    layouts = classified.groupBy("leader").agg(
        array(
            *(_count_blocks(col("kind") == kind, block_bytes) for kind in KINDS)
        ).alias("blocks"),
        (_count_blocks(lit(True), block_bytes) == 1).alias("is_small"),
    )
    kinds_to_compare = lit(
        [[other for other in KINDS if _needs_comparison(kind, other)] for kind in KINDS]
    )[col("kind")]
    bucketed = (
        classified.join(steps.store(layouts, "layouts"), "leader")
        .withColumn("met", kinds_to_compare)
        .selectExpr(
            *("node", "leader", "follows", "shareable", "is_small"),
            "array(kind, pmod(hash(node), blocks[kind])) AS block",
            "filter(transform(met, other -> struct(other AS kind, blocks[other] AS count)), it -> it.count > 0) AS met",
        )
    )
    other_blocks = "flatten(transform(met, it -> transform(sequence(0, it.count - 1), place -> array(it.kind, place))))"
    to_compare = bucketed.filter("size(met) > 0").join(candidates, "node")
    tiles = to_compare.withColumn(
        "other", expr(f"explode(IF(is_small, array(block), {other_blocks}))")
    )
    tile = "IF(is_small, NULL, sort_array(array(block, other)))"
    return _joined_tiles(tiles, tile, "block <= other", "block >= other", rule)


def _count_blocks(condition: Column, block_bytes: int) -> Column:
    """Return an aggregate for the number of blocks needed to hold the members that satisfy ``condition``."""
    estimated_bytes = col("n_shingles") * 8 + NODE_OVERHEAD_BYTES
    return ceil(F.sum(when(condition, estimated_bytes).otherwise(0)) / block_bytes)


def _joined_tiles(
    rows: DataFrame, tile: str, is_probe: str, is_target: str, rule: MatchRule
) -> DataFrame:
    """Find the edges in each ``tile`` of each neighbourhood. Followers never probe and use their leader's node key."""
    tiles = rows.selectExpr(
        f"struct(leader.number, {tile} AS blocks) AS tile",
        f"{is_probe} AND NOT follows AS is_probe",
        f"{is_target} AS is_target",
        "IF(follows, leader, node) AS node",
        *("follows", "shareable", "signature", "shingles"),
    )
    return tiles.groupBy("tile").applyInArrow(
        lambda tile: join_tile(tile, rule), f"node {NODE}, partner {NODE}"
    )
