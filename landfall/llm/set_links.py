"""Find connected components of similar sets without comparing all pairs in a candidate bucket.

Each set is a row ``(node, size, tokens)``. ``tokens`` may omit tokens unique to the set, since they
contribute to no intersection; ``size`` is the full cardinality.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    max_by,
    sort_array,
    struct,
)

from landfall.operators.graphs import connected_components
from landfall.operators.joins import doubly_salted_join, salted_join
from landfall.sources.workspace import Workspace

# Per-pass growth factor for the number of members compared against the rest of their bucket.
_QUOTA_GROWTH = 32

_SKETCH_WORDS = 4

_SIZE_FILTER = "size <= other_max_partner AND other_size <= max_partner"

# Deterministic per-node value in [0, 1), consistent across buckets.
_SAMPLING_HASH = "pmod(hash(node), 1048576) / 1048576"


def exact_threshold(threshold: float) -> Fraction:
    """Convert a decimal similarity threshold to a fraction for exact comparisons."""
    if not 0 < threshold <= 1:
        raise ValueError("a similarity threshold must lie above 0 and at most at 1")
    return Fraction(threshold).limit_denominator(10**6)


def has_enough_shared_tokens(threshold: Fraction) -> Column:
    """Check whether a set has enough shared tokens overall to possibly match another set."""
    num_shared = F.size("tokens").cast("bigint")
    size = col("size")
    return num_shared * threshold.denominator >= size * threshold.numerator


def max_partner(threshold: Fraction) -> Column:
    """Return an upper bound on the size of a matching set, given this set's shared token count."""
    p, q = threshold.numerator, threshold.denominator
    return expr(f"bigint(size(tokens)) * {p + q} div {p} - size").alias("max_partner")


def filter_shared_tokens(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Drop unique tokens from the materialized ``sets``, then drop sets that cannot match.

    ``tokens`` is returned in a global order, rarest first, with a parallel ``frequencies`` array.
    ``typicality`` is the mean frequency over all of a set's tokens. Each token flips one bit in
    ``sketch``, so the Hamming distance between two sketches is a lower bound on the number of
    tokens in which the sets differ (Sandes et al.,
    "Bitmap Filter: Speeding up Exact Set Similarity Joins with Bitwise Operations", 2020).
    """
    tokens = sets.select("node", explode("tokens").alias("token"))
    frequencies = tokens.groupBy("token").agg(count("*").alias("frequency"))
    shared_tokens = salted_join(tokens, frequencies.filter("frequency > 1"), ["token"])
    sorted_tokens = sort_array(collect_list(struct("frequency", "token")))
    bit = "shiftleft(1L, int(token & 63))"
    word = f"pmod(token >> 6, {_SKETCH_WORDS})"
    sketch = (
        expr(f"bit_xor(if({word} = {i}, {bit}, 0))") for i in range(_SKETCH_WORDS)
    )
    aggregated = (
        shared_tokens.repartition("node")
        .groupBy("node")
        .agg(
            sorted_tokens["token"].alias("tokens"),
            sorted_tokens["frequency"].alias("frequencies"),
            F.sum("frequency").alias("typicality"),
            array(*sketch).alias("sketch"),
        )
    )
    candidates = aggregated.join(sets.drop("tokens"), "node").filter(
        has_enough_shared_tokens(threshold)
    )
    return candidates.withColumn("typicality", expr("float(typicality / size)"))


def find_similar_components(
    sets: DataFrame, postings: DataFrame, threshold: Fraction
) -> DataFrame:
    """Connect sets that share a bucket and have a Jaccard similarity of at least ``threshold``.

    ``sets`` comes from :func:`filter_shared_tokens`. ``postings`` has ``bucket``, ``node``,
    ``size``, ``typicality`` and ``max_partner``, the size of the largest set the node could match
    in that bucket. Both inputs should be materialized. The result has ``node`` and ``component``,
    and omits the smallest node of each component.

    Every bucket member is first compared with the bucket's centre, which connects a group of
    duplicates with about one comparison each. Later passes revisit only buckets that still span
    multiple components, comparing a growing sample of the members outside the largest component
    with all members of other components. A pair is skipped only if its sets are already connected.
    """
    with Workspace(sets.sparkSession) as workspace:
        with_centres = workspace.store(_with_bucket_centres(postings))
        checked_pairs = workspace.store(
            _pairs(with_centres.filter("node <> other_node"))
        )
        components = connected_components(
            _verify_candidate_pairs(checked_pairs, sets, threshold)
        )

        postings, quota = with_centres.select(*postings.columns), _QUOTA_GROWTH
        sketches = sets.select(
            "node", "sketch", F.size("tokens").cast("bigint").alias("shared")
        )
        while True:
            members = workspace.store(
                _find_cross_component_postings(postings, components).join(
                    sketches, "node"
                )
            )
            max_outsiders = members.agg(F.max("outsiders")).first()[0]
            if max_outsiders is None:
                return components
            is_sampled = expr(
                f"party <> largest AND {_SAMPLING_HASH} * outsiders < {quota}"
            )
            sampled = members.filter(is_sampled).toDF(
                *(f"other_{name}" for name in members.columns)
            )
            sampled = sampled.withColumnRenamed("other_bucket", "bucket")
            candidates = doubly_salted_join(members, sampled, ["bucket"])
            pairs = _pairs(
                candidates.filter(
                    f"party <> other_party AND {_build_candidate_filter(threshold)}"
                )
            )
            pairs = workspace.store(pairs.join(checked_pairs, ["a", "b"], "left_anti"))
            edges = workspace.store(_verify_candidate_pairs(pairs, sets, threshold))
            if not edges.isEmpty():
                components = connected_components(components.union(edges))
            if max_outsiders <= quota:
                return components
            postings = members.filter(~is_sampled).select(*postings.columns)
            checked_pairs, quota = checked_pairs.union(pairs), quota * _QUOTA_GROWTH


def _build_candidate_filter(threshold: Fraction) -> str:
    p, q = threshold.numerator, threshold.denominator
    bit_diffs = (
        f"bit_count(sketch[{i}] ^ other_sketch[{i}])" for i in range(_SKETCH_WORDS)
    )
    max_overlap = f"(shared + other_shared - {' - '.join(bit_diffs)}) div 2"
    return f"{_SIZE_FILTER} AND {max_overlap} * {p + q} >= (size + other_size) * {p}"


def _with_bucket_centres(postings: DataFrame) -> DataFrame:
    """Join postings to their bucket's centre (highest typicality) and apply the size filter."""
    centre = max_by("node", expr(f"typicality + {_SAMPLING_HASH} / 1e3"))
    bucket_stats = postings.groupBy("bucket").agg(
        centre.alias("other_node"),
        F.min("size").alias("other_size"),
        F.max("max_partner").alias("other_max_partner"),
        count("*").alias("members"),
    )
    return salted_join(postings, bucket_stats.filter("members > 1"), ["bucket"]).filter(
        _SIZE_FILTER
    )


def _find_cross_component_postings(
    postings: DataFrame, components: DataFrame
) -> DataFrame:
    """Return postings in buckets that span multiple components, with the component ID as ``party``.

    ``largest`` is the component with the most members in the bucket; ``outsiders`` counts the rest.
    """
    component_id = coalesce("component", "node").alias("party")
    members = postings.join(components, "node", "left").select(
        *postings.columns, component_id
    )
    component_sizes = members.groupBy("bucket", "party").count()
    bucket_stats = component_sizes.groupBy("bucket").agg(
        F.max(struct("count", "party"))["party"].alias("largest"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
    )
    return salted_join(members, bucket_stats.filter("outsiders > 0"), ["bucket"])


def _pairs(candidates: DataFrame) -> DataFrame:
    endpoints = "least(node, other_node) AS a", "greatest(node, other_node) AS b"
    return candidates.selectExpr(*endpoints).distinct()


def _verify_candidate_pairs(
    pairs: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Filter materialized pairs ``(a, b)`` by Jaccard threshold, salting joins to handle skew."""
    for side in "ab":
        side_sets = sets.selectExpr(
            f"node AS {side}", f"size AS size_{side}", f"tokens AS tokens_{side}"
        )
        pairs = salted_join(pairs, side_sets, [side])
    overlap = F.size(array_intersect("tokens_a", "tokens_b")).cast("bigint")
    p, q = threshold.numerator, threshold.denominator
    return pairs.filter(overlap * (p + q) >= expr("size_a + size_b") * p).select(
        "a", "b"
    )
