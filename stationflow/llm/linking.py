"""Cluster similar sets from MinHash buckets, without enumerating all pairs in a bucket or losing any matches.

The clusters connect at least the items that verifying all pairs in every bucket would, and every edge is verified.

1. Compare each bucket member with a single *anchor*, and merge the matches into connected components.
2. Compare only the members outside their anchor's component with the bucket's other components.

This is linear for a hot bucket of near duplicates, but not for one of variants just below the similarity threshold.
Members of hot buckets are therefore first rebucketed by prefix filtering (Xiao et al., 2008). Under any fixed token
order, two similar sets must share a prefix token, so no pair is lost. With rare tokens first, a variant that differs
too much generates no candidate pairs.

Templated texts filled in from a few values have no rare tokens, so most of them still become candidates. Parity bitmaps
of the full sets then bound the set difference inside the join (Sandes et al., 2020), so few false positives are
shuffled.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_intersect,
    array_repeat,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    element_at,
    explode,
    get,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from stationflow.functions.numeric import is_true
from stationflow.llm.runtime import by_default
from stationflow.llm.union_find import find_roots, with_root
from stationflow.operators.joins import look_up
from stationflow.sources.workspace import materialize

# Buckets with more members than this are considered hot and are rebucketed by prefix filtering.
CROWD = 32
# Minimum count for a pool's core tokens, and the approximate number of members sampled. Only affects token order.
_CORE_VOTES, _CORE_VOTERS = 4, 64
# Bucket members per salted slice. Each slice is joined in one task to the members outside the anchor's component.
_SLICE = 1024
# Scanning this many sketches for a first match is still cheaper than fetching one item's tokens.
_SEARCHABLE = 4096
PARITY_WORDS = 16
_PARTITION_BYTES = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_HASH_JOIN_BYTES = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"


def find_cluster_representatives(
    items: DataFrame,
    fetch: Callable[[DataFrame], DataFrame],
    tokens: Column,
    verify: Callable[[DataFrame, DataFrame], DataFrame],
    percent: int,
    max_bucket_size: int = CROWD,
    sketch_filter: Callable[[Column, Column], Column] | None = None,
    parity: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return ``node, leader`` for each matched item, where ``leader`` is the minimum ``rank`` in its cluster.

    ``items`` has a unique long ``node``, a ``rank`` and ``buckets``, and is scanned several times. ``fetch`` returns
    one row of ``node`` and contents per requested item, and ``tokens`` computes that row's set of distinct longs.
    ``verify(pairs, contents)`` keeps the pairs ``(a, b)`` whose Jaccard similarity is at least ``percent``.

    If random bucket collisions are common, add a ``sketch`` column and pass a ``sketch_filter`` that checks whether two
    sketches could belong to a similar pair. Contents are then fetched only for items with such a match in a bucket.

    If hot buckets may hold templated texts, pass ``parity``, which folds a token array into ``PARITY_WORDS`` longs by
    flipping one bit per token. It has no false negatives, and becomes ineffective at about 2,000 tokens per set.
    """
    buckets, members = _shared_buckets(
        items.select("node", explode("buckets").alias("bucket"))
    )
    if sketch_filter:
        buckets, members = _shared_buckets(
            _filter_candidate_entries(
                members, items.select("node", "sketch"), sketch_filter
            )
        )

    is_hot = col("members") > max_bucket_size
    small_buckets = members.groupBy("node").agg(
        collect_list(when(~is_hot, col("bucket"))).alias("buckets")
    )
    candidates = materialize(
        items.drop("buckets").join(small_buckets, "node"), "candidates"
    )
    contents = materialize(fetch(candidates), "contents")

    # A size of 0 bypasses the positional filter, which does not apply to MinHash buckets.
    sets = candidates.select(
        "node", "buckets", lit(0).alias("size"), lit(1).alias("slices")
    )
    anchors = buckets.select("bucket", "anchor", lit(0).alias("smallest"))
    anchor_pairs = members.filter(~is_hot).select("node", "anchor")
    bitmaps = None
    if not buckets.filter(is_hot).isEmpty():
        token_sets = _token_sets(
            _pool_hot_buckets(members.filter(is_hot)).join(contents, "node"), tokens
        )
        if parity:
            bitmap = struct(
                F.size("tokens").cast("long").alias("size"),
                parity(col("tokens")).alias("bits"),
            )
            bitmaps = materialize(
                token_sets.select("node", bitmap.alias("bitmap")).distinct(), "bitmaps"
            )
        prefixes = _build_prefix_buckets(token_sets, percent, max_bucket_size)
        prefix_anchors = _select_bucket_anchors(prefixes)
        sets = sets.unionByName(prefixes.drop("typicality"))
        anchors = anchors.unionByName(prefix_anchors)
        anchor_pairs = anchor_pairs.union(
            _select_probe_buckets(prefixes)
            .join(prefix_anchors, "bucket")
            .select("node", "anchor")
        )
    if bitmaps is not None:
        anchor_pairs = _with_bitmap(
            _with_bitmap(anchor_pairs, bitmaps, "node", "left"),
            bitmaps,
            "anchor",
            "right",
        )
        anchor_pairs = anchor_pairs.filter(_passes_bitmap_filter(percent))

    checked_pairs = materialize(
        _distinct_pairs(anchor_pairs, "node", "anchor"), "tried"
    )
    roots = find_roots(verify(checked_pairs, contents))
    # Skip checked pairs: any that still span two components have already failed verification.
    new_pairs = _cross_component_candidates(
        sets, anchors, roots, percent, bitmaps
    ).join(checked_pairs, ["a", "b"], "anti")
    cross_edges = verify(new_pairs, contents)
    cross_edges = with_root(
        with_root(cross_edges, roots, "a", "root_a"), roots, "b", "root_b"
    )
    merged = find_roots(
        cross_edges.select(col("root_a").alias("a"), col("root_b").alias("b"))
    )

    clusters = with_root(
        with_root(candidates.select("node", "rank"), roots, root="first_root"),
        merged,
        "first_root",
    )
    clusters = materialize(clusters, "groups")
    representatives = (
        clusters.groupBy("root")
        .agg(F.min("rank").alias("leader"), count("*").alias("n"))
        .filter(col("n") > 1)
    )
    return look_up(clusters, representatives, "root").select("node", "leader")


def join_pair_contents(pairs: DataFrame, contents: DataFrame, column: str) -> DataFrame:
    """Join ``column`` from ``contents`` onto both nodes of each pair ``(a, b)``, as ``left`` and ``right``."""
    pairs = pairs.select("a", "b")
    for node, side in (("a", "left"), ("b", "right")):
        pairs = look_up(
            pairs,
            contents.select(col("node").alias(node), col(column).alias(side)),
            node,
        )
    return pairs


def meets_jaccard_threshold(common: Column, total_size: Column, percent: int) -> Column:
    """Check whether two sets with combined size ``total_size`` and ``common`` shared tokens meet the threshold."""
    return (100 + percent) * common.cast("long") >= percent * total_size.cast("long")


def _shared_buckets(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the buckets with multiple ``members``, each with its ``anchor``, and the entries in those buckets."""
    buckets = entries.groupBy("bucket").agg(
        count("*").alias("members"), F.min("node").alias("anchor")
    )
    buckets = materialize(buckets.filter(col("members") > 1), "buckets")
    spark = entries.sparkSession
    # Most entries have no match, so use a sort-merge join only if the shared buckets are too large for a hash join.
    with by_default(spark, _HASH_JOIN_BYTES, spark.conf.get(_PARTITION_BYTES)):
        return buckets, materialize(entries.join(buckets, "bucket"), "members")


def _filter_candidate_entries(
    members: DataFrame,
    sketches: DataFrame,
    sketch_filter: Callable[[Column, Column], Column],
) -> DataFrame:
    """Keep entries with a sketch match in their bucket, plus all entries in buckets that are too large to search."""
    is_searchable = col("members") <= _SEARCHABLE
    entries = (
        members.filter(is_searchable).select("node", "bucket").join(sketches, "node")
    )
    join_cond = (col("x.bucket") == col("y.bucket")) & (col("x.node") != col("y.node"))
    matched = entries.alias("x").join(
        entries.alias("y"),
        join_cond & sketch_filter(col("x.sketch"), col("y.sketch")),
        "semi",
    )
    return materialize(
        matched.select("node", "bucket").union(
            members.filter(~is_searchable).select("node", "bucket")
        ),
        "kept",
    )


def _pool_hot_buckets(members: DataFrame) -> DataFrame:
    """Pool hot buckets by their highest-degree member, since one large cluster fills a bucket in every band."""
    degrees = members.groupBy("node").agg(F.sum("members").alias("neighbours"))
    members = members.join(degrees, "node")
    pool_ids = members.groupBy("bucket").agg(
        F.max(struct("neighbours", "node"))["node"].alias("crowd")
    )
    pools = materialize(
        look_up(members, pool_ids, "bucket")
        .select("crowd", "node", "neighbours")
        .distinct(),
        "crowds",
    )
    return look_up(
        pools, pools.groupBy("crowd").agg(count("*").alias("members")), "crowd"
    )


def _token_sets(pools: DataFrame, tokens: Column) -> DataFrame:
    sets = pools.repartition("crowd", "node").select(
        "crowd", "node", "members", "neighbours", tokens.alias("tokens")
    )
    return materialize(sets, "sets")


def _build_prefix_buckets(
    sets: DataFrame, percent: int, max_rare_count: int
) -> DataFrame:
    """Build each member's new ``buckets`` from its prefix tokens, using null for tokens that no other member has.

    Tokens shared by much of a pool would be hot keys. These core tokens are sorted once and joined to each member as
    an array. Only the remaining tokens are shuffled and counted. They sort before the core, in three classes:

    1. Singleton tokens, whose only member is identified in the same aggregation as the count.
    2. Tokens in up to ``max_rare_count`` members. Their buckets are small in any order, so they are sorted by value
       and their counts are not joined back.
    3. Frequent tokens, rarest first. These can be hot keys in a very large pool, so a skew-aware join adds the counts.
    """
    rarest_first = sort_array(collect_list(struct("count", "token")))["token"]
    core_tokens = (
        sets.filter(pmod(xxhash64("node"), "members") < _CORE_VOTERS)
        .select("crowd", explode("tokens").alias("token"))
        .groupBy("crowd", "token")
        .count()
        .filter(col("count") >= _CORE_VOTES)
        .groupBy("crowd")
        .agg(rarest_first.alias("core"))
    )
    core = coalesce("core", array())
    token_cols = {
        "common": array_intersect(core, "tokens"),
        "own": array_except("tokens", core),
    }
    sets = (
        look_up(sets, core_tokens, "crowd", "left")
        .withColumns(token_cols)
        .drop("tokens", "core")
    )
    sets = materialize(sets.repartition("crowd", "node"), "parted")

    postings = sets.select("crowd", "node", explode("own").alias("token"))
    is_singleton = col("count") == 1
    is_frequent = col("count") > max(max_rare_count, 1)
    counts = postings.groupBy("crowd", "token").agg(
        count("*").alias("count"), F.min("node").alias("node")
    )
    counts = materialize(counts.filter(is_singleton | is_frequent), "counts")
    ranked_tokens = (
        look_up(postings, counts.filter(is_frequent).drop("node"), ["crowd", "token"])
        .unionByName(counts.filter(is_singleton))
        .groupBy("crowd", "node")
        .agg(
            rarest_first.alias("counted"),
            count_if(is_singleton).cast("int").alias("n_lone"),
        )
    )
    counted = coalesce("counted", array())
    n_singletons = coalesce("n_lone", lit(0))
    placeholders = array_repeat(lit(None).cast("long"), n_singletons)
    non_core = concat(
        sort_array(array_except("own", counted)),
        F.slice(counted, n_singletons + 1, F.size(counted)),
    )
    size = (F.size("own") + F.size("common")).cast("long")
    prefix_length = (size - ceil(size * percent / 100) + 1).cast("int")
    prefix = F.slice(concat(placeholders, non_core, "common"), 1, prefix_length)
    prefixes = sets.join(ranked_tokens, ["crowd", "node"], "left").select(
        "node",
        transform(prefix, lambda token: token.bitwiseXOR(xxhash64("crowd"))).alias(
            "buckets"
        ),
        size.alias("size"),
        ceil(col("members") / _SLICE).alias("slices"),
        struct(F.size("common") / size, "neighbours", size, "node").alias("typicality"),
    )
    return materialize(prefixes, "prefixes")


def _select_bucket_anchors(prefixes: DataFrame) -> DataFrame:
    """Return ``bucket, anchor, smallest``: the most typical set and minimum set size per shared prefix token."""
    anchors = (
        prefixes.select(
            explode(array_compact("buckets")).alias("bucket"), "typicality", "size"
        )
        .groupBy("bucket")
        .agg(
            F.max("typicality")["node"].alias("anchor"),
            F.min("size").alias("smallest"),
            count("*").alias("n"),
        )
    )
    return materialize(anchors.filter(col("n") > 1).drop("n"), "anchors")


def _select_probe_buckets(prefixes: DataFrame) -> DataFrame:
    """Select each set's middle and last prefix buckets, whose anchors it is compared with first.

    A near duplicate reaches the core tokens by the middle of its prefix.
    """
    middle = get("buckets", (F.size("buckets") / 2).cast("int"))
    last = element_at("buckets", -1)
    return prefixes.select("node", explode(array(middle, last)).alias("bucket"))


def _cross_component_candidates(
    sets: DataFrame,
    anchors: DataFrame,
    roots: DataFrame,
    percent: int,
    bitmaps: DataFrame | None,
) -> DataFrame:
    """Return the pairs that share a bucket, are in different components, and could meet the similarity threshold.

    For positional filtering, ``reach`` counts a set's tokens from the bucket's token onwards. It is an upper bound on
    the overlap with any set that shares no earlier token.
    """
    postings = (
        materialize(with_root(sets, roots), "labelled")
        .select("*", posexplode("buckets").alias("position", "bucket"))
        .withColumn("reach", greatest(col("size") - col("position"), lit(0)))
    )
    member = struct("node", "root", "size", "reach")
    x = col("x")
    y = col("y")
    all_slices = explode(sequence(lit(0), col("slices") - 1))
    unmatched = (
        look_up(postings, with_root(anchors, roots, "anchor", "home"), "bucket")
        .filter(col("root") != col("home"))
        .filter(
            meets_jaccard_threshold(
                col("reach"), col("size") + col("smallest"), percent
            )
        )
        .select("bucket", all_slices.alias("slice"), "home", member.alias("x"))
    )
    members = postings.select(
        "bucket", pmod(xxhash64("node"), "slices").alias("slice"), member.alias("y")
    )
    is_candidate = (y["root"] == col("home")) | (x["root"] < y["root"])
    is_candidate &= meets_jaccard_threshold(
        least(x["reach"], y["reach"]), x["size"] + y["size"], percent
    )
    if bitmaps is not None:
        # Bitmaps are wider than postings, so join them only for buckets with a member outside the anchor's component.
        unmatched = materialize(unmatched, "outsiders")
        members = look_up(
            members, unmatched.select("bucket").distinct(), "bucket", "semi"
        )
        unmatched = _with_bitmap(unmatched, bitmaps, "x.node", "left")
        members = _with_bitmap(members, bitmaps, "y.node", "right")
        is_candidate &= _passes_bitmap_filter(percent)
    return _distinct_pairs(
        unmatched.join(members, ["bucket", "slice"]).filter(is_candidate),
        "x.node",
        "y.node",
    )


def _with_bitmap(
    df: DataFrame, bitmaps: DataFrame, node_col: str, name: str
) -> DataFrame:
    """Add the bitmap for ``node_col`` as column ``name``. It is null for items that are not in a hot bucket."""
    return look_up(
        df.withColumn("owner", col(node_col)),
        bitmaps.toDF("owner", name),
        "owner",
        "left",
    ).drop("owner")


def _passes_bitmap_filter(percent: int) -> Column:
    """Return false if bitmaps ``left`` and ``right`` rule out a match. Each differing bit implies an unshared token."""
    left, right = col("left"), col("right")
    hamming = sum(
        bit_count(left["bits"][word].bitwiseXOR(right["bits"][word]))
        for word in range(PARITY_WORDS)
    )
    return ~is_true(
        (100 + percent) * hamming > (100 - percent) * (left["size"] + right["size"])
    )


def _distinct_pairs(df: DataFrame, left_col: str, right_col: str) -> DataFrame:
    pairs = df.select(
        least(left_col, right_col).alias("a"), greatest(left_col, right_col).alias("b")
    )
    return pairs.filter(col("a") != col("b")).distinct()
