"""Exact nearest-string lookup by edit distance, without a cross join.

If a known string is split into `d + 1` segments, `d` edits leave at least one segment unchanged and
near its original position (Li, Deng, Wang and Feng, "Pass-Join", 2011). Only strings that share a
segment therefore need to be compared. However, place names share long suffixes, so a single bucket
can hold a third of them. Such hot buckets are split recursively: the shared segment is removed from
every member, along with any prefix or suffix common to the bucket's known strings, and the
remainders are bucketed again until every bucket is small on one side. No matches are lost.
"""

from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    concat,
    count,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    left,
    levenshtein,
    lit,
    reverse,
    sequence,
    struct,
    substr,
    substring,
    xxhash64,
)

from casewire.operators.skew import salted_join
from casewire.workspace.scratch import materialize, materialize_and_count

# A bucket with more rows than this on both sides is split further instead of being compared.
HOT_BUCKET_THRESHOLD = 64


def nearest_strings(
    queries: DataFrame,
    known: DataFrame,
    max_distance: int,
    crowded_bucket: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return the `label` and `distance` of the nearest `known` text for each `text` in `queries`.

    Ties are broken by the smallest label. Texts with no match within `max_distance` are omitted.
    """
    initial_cols = {"bucket": lit(0).cast("bigint"), "rest": col("text")}
    queries = queries.select("text").distinct().withColumns(initial_cols)
    known = (
        known.groupBy("text")
        .agg(F.min("label").alias("label"))
        .withColumns(initial_cols)
    )
    known = known.select("bucket", "rest", struct("label", "text").alias("candidate"))

    candidate_dfs = []
    while True:
        probes = _generate_probes(queries, max_distance)
        segments = _segments(known, max_distance)
        bucket_sizes = _count_by_bucket(probes, "probes").join(
            _count_by_bucket(segments, "segments"), "bucket"
        )
        is_hot = least("probes", "segments") > crowded_bucket
        buckets, n_hot = materialize_and_count(bucket_sizes, is_hot)
        small_buckets = buckets.where(~is_hot)
        hot_buckets = buckets.where(is_hot)
        probe_texts = probes.select("bucket", "text")
        small_probes = materialize(
            salted_join(probe_texts, small_buckets, "bucket", "left_semi")
        )
        candidate_dfs.append(
            small_probes.join(segments, "bucket").select("text", "candidate")
        )
        if not n_hot:
            break
        hot_segments = materialize(
            salted_join(segments, hot_buckets, "bucket", "left_semi")
        )
        affix_lengths = materialize(
            _common_affix_lengths(hot_segments, margin=max_distance)
        )
        known = materialize(_trim_affixes(hot_segments, affix_lengths))
        queries = materialize(_trim_affixes(probes, affix_lengths)).distinct()

    distance = levenshtein("text", "candidate.text", max_distance).cast("bigint")
    return (
        reduce(DataFrame.union, candidate_dfs)
        .select("text", distance.alias("distance"), "candidate.label")
        .where("distance >= 0")
        .groupBy("text")
        .agg(F.min(struct("distance", "label")).alias("best"))
        .select("text", "best.label", "best.distance")
    )


def _count_by_bucket(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy("bucket").agg(count("*").alias(name))


def _common_affix_lengths(known: DataFrame, margin: int) -> DataFrame:
    """Return the common prefix (`head`) and suffix (`tail`) lengths of `rest` for each bucket.

    Both are reduced by `margin` to preserve characters that edits may have shifted towards an end.
    """

    def common_prefix_length(text: Column) -> Column:
        first, last = F.min(text), F.max(text)
        lengths = sequence(lit(0), F.length(first))
        matching_lengths = F.filter(lengths, lambda n: left(first, n) == left(last, n))
        return greatest(array_max(matching_lengths) - margin, lit(0))

    head = common_prefix_length(col("rest"))
    tail = common_prefix_length(reverse("rest"))
    return known.groupBy("bucket").agg(head.alias("head"), tail.alias("tail"))


def _trim_affixes(df: DataFrame, affix_lengths: DataFrame) -> DataFrame:
    """Trim `rest` by its bucket's affix lengths. Equal trimming never increases edit distance."""
    trimmed = expr("substring(rest, head + 1, greatest(length(rest) - head - tail, 0))")
    return (
        df.join(affix_lengths, "bucket")
        .withColumn("rest", trimmed)
        .drop("head", "tail")
    )


def _segments(known: DataFrame, max_distance: int) -> DataFrame:
    """Index each known string by every segment of its `rest` value.

    Very short values produce empty segments, which act as a fallback when nothing else matches.
    All strings in such a bucket are then equally distant, so only the smallest label is kept.
    """
    segments = known.select(
        "*", explode(sequence(lit(0), lit(max_distance))).alias("part")
    ).select("candidate", *_extract_segment(F.length("rest"), lit(0), max_distance))
    representatives = (
        segments.where("width = 0")
        .groupBy("bucket")
        .agg(F.min(struct("candidate", "rest")).alias("first"))
        .select("bucket", "first.*")
    )
    return segments.where("width > 0").drop("width").unionByName(representatives)


def _generate_probes(queries: DataFrame, max_distance: int) -> DataFrame:
    """Generate a probe for every bucket that may hold a match within `max_distance` of a query."""
    shifts = range(-max_distance, max_distance + 1)
    # Edits before the intact segment shift it by `before`; those after it add `after` characters.
    alignments = ", ".join(
        f"struct({part} AS part, {before} AS before, {after} AS after)"
        for part, before, after in product(range(max_distance + 1), shifts, shifts)
        if abs(before) + abs(after) <= max_distance
    )
    length = F.length("rest") - col("before") - col("after")
    # If no segment is empty, some intact segment has no more edits than segments on either side.
    in_bounds = (F.abs("before") <= col("part")) & (
        F.abs("after") <= max_distance - col("part")
    )
    return (
        queries.select("*", inline(expr(f"array({alignments})")))
        .where((length >= 0) & (in_bounds | (length <= max_distance)))
        .select("text", *_extract_segment(length, col("before"), max_distance))
        .drop("width")
    )


def _extract_segment(length: Column, shift: Column, max_distance: int) -> list[Column]:
    """Extract segment `part` for the given `length`, returning `bucket`, `rest` and `width`."""
    start, end = (
        floor((col("part") + i) * length / (max_distance + 1)).cast("int")
        for i in (0, 1)
    )
    segment = substring("rest", start + shift + 1, end - start)
    remainder = concat(left("rest", start + shift), substr("rest", end + shift + 1))
    return [
        xxhash64("bucket", length, "part", segment).alias("bucket"),
        remainder.alias("rest"),
        (end - start).alias("width"),
    ]
