"""Edit-distance join."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, length, levenshtein

from landfall.operators.joins import lookup_join


def find_similar_names(
    names: DataFrame, candidates: DataFrame, max_edits: int
) -> DataFrame:
    """Return every ``(name, candidate, edits)`` with Levenshtein distance at most ``max_edits``.

    Both inputs have one string column; ``candidates`` should be the larger. Each candidate is split
    into ``max_edits + 1`` segments, at least one of which must appear unchanged near the same
    position in any match (Li et al., "Pass-Join", 2011). Only pairs that share such a segment are
    compared, with no false negatives.
    """
    join_keys = ["length", "piece_no", "piece"]
    segments = (
        candidates.toDF("candidate")
        .distinct()
        .withColumn("length", length("candidate"))
    )
    segments = _explode_segments(segments, max_edits).selectExpr(
        "*", "substr(candidate, start + 1, size) AS piece"
    )

    lengths = (
        f"sequence(greatest(length(name) - {max_edits}, 0), length(name) + {max_edits})"
    )
    probes = names.toDF("name").distinct().withColumn("length", explode(expr(lengths)))
    probes = (
        _explode_segments(probes, max_edits)
        # At least one unchanged segment has no more edits on each side than segments on that side.
        .withColumn("shift", expr("explode(sequence(-piece_no, piece_no))"))
        .filter(f"abs(length(name) - length - shift) <= {max_edits} - piece_no")
        .filter("start + shift BETWEEN 0 AND length(name) - size")
        .withColumn("piece", expr("substr(name, start + shift + 1, size)"))
        .select(*join_keys, "name")
        .distinct()
    )
    pairs = lookup_join(segments.select(*join_keys, "candidate"), probes, join_keys)
    distances = pairs.select(
        "name", "candidate", levenshtein("name", "candidate").alias("edits")
    )
    return distances.filter(col("edits") <= max_edits).distinct()


def _explode_segments(df: DataFrame, max_edits: int) -> DataFrame:
    """Emit a row per segment of a string of ``length``, with zero-based ``start`` and ``size``."""
    num_segments = max_edits + 1
    return (
        df.withColumn("piece_no", expr(f"explode(sequence(0, {max_edits}))"))
        .withColumn("start", expr(f"int(piece_no * length div {num_segments})"))
        .withColumn(
            "size", expr(f"int((piece_no + 1) * length div {num_segments}) - start")
        )
    )
