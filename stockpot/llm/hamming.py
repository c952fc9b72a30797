"""Hamming distance self-join of 64-bit fingerprints using multi-index hashing (Norouzi, 2012).

Fingerprints are split into segments, each the key of one hash table. Two fingerprints within the
distance threshold must be within a smaller radius in at least one segment. Each fingerprint thus
probes a small Hamming ball around each of its segments and checks the candidates' full distance.

Near duplicates skew a few buckets. Instead of scanning such a hot bucket, a probe enumerates the
rest of its Hamming ball and looks up full fingerprints, which are unique. This finds the same pairs
and bounds the work per fingerprint regardless of the size of a near-duplicate cluster.
"""

from itertools import combinations
from math import comb
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, explode, inline

from stockpot.functions.columns import constant_array
from stockpot.llm.relational import broadcast_if_small

BITS = 64


class Segment(NamedTuple):
    """The bit range used as one hash table's key, and its Hamming search radius."""

    bits: range
    radius: int

    @property
    def mask(self) -> int:
        """The segment's bitmask as a signed 64-bit integer."""
        return _signed_mask(self.bits)

    @property
    def other_bits(self) -> list[int]:
        """The bit positions outside this segment."""
        return [bit for bit in range(BITS) if bit not in self.bits]


def _signed_mask(bits) -> int:
    mask = sum(1 << bit for bit in bits)
    return mask - (mask >> (BITS - 1) << BITS)


def _hamming_ball(bits, radius: int) -> list[int]:
    """Return all XOR masks that flip at most ``radius`` of ``bits``, ordered by bit count."""
    return [
        _signed_mask(subset)
        for n in range(radius + 1)
        for subset in combinations(bits, n)
    ]


def _hamming_ball_size(n_bits: int, radius: int) -> int:
    return sum(comb(n_bits, n) for n in range(radius + 1))


def plan_segments(max_distance: int, n_segments: int) -> list[Segment]:
    """Choose segments so that exceeding every radius takes ``max_distance + 1`` flipped bits."""
    if max_distance < 0 or not 1 <= n_segments <= BITS:
        raise ValueError(f"Need a distance of 0 or more, and 1 to {BITS} segments")
    n_segments = min(n_segments, max_distance + 1)
    return [
        Segment(
            range(i * BITS // n_segments, (i + 1) * BITS // n_segments),
            (max_distance - i) // n_segments,
        )
        for i in range(n_segments)
    ]


def _explode_buckets(
    fingerprints: DataFrame, segments: list[Segment], probing: bool
) -> DataFrame:
    """Emit each fingerprint's ``bucket`` per ``segment``, or all probe buckets if ``probing``."""
    probe_specs = [
        {"segment": i, "mask": segment.mask, "flip": flip}
        for i, segment in enumerate(segments)
        for flip in _hamming_ball(segment.bits, segment.radius if probing else 0)
    ]
    probe_array = constant_array(
        probe_specs, "struct<segment: int, mask: bigint, flip: bigint>"
    )
    base_bucket = col("fingerprint").bitwiseAND(col("mask"))
    return (
        fingerprints.select("fingerprint", inline(probe_array))
        .withColumn("bucket", base_bucket.bitwiseXOR(col("flip")))
        # Probing is symmetric, so probe only from the larger bucket key to avoid duplicates.
        .filter(col("bucket") <= base_bucket)
        .drop("mask")
    )


def _find_links_by_enumeration(
    probes: DataFrame,
    fingerprints: DataFrame,
    segments: list[Segment],
    max_distance: int,
) -> DataFrame:
    """Enumerate the remaining bit flips outside each probe's segment; keep existing neighbours."""
    balls = constant_array(
        (_hamming_ball(s.other_bits, max_distance) for s in segments), "array<bigint>"
    )
    ball_sizes = constant_array(
        (
            [_hamming_ball_size(len(s.other_bits), n) for n in range(max_distance + 1)]
            for s in segments
        ),
        "array<int>",
    )
    segment = col("segment")
    flip_masks = F.slice(
        balls[segment], 1, ball_sizes[segment][max_distance - bit_count("flip")]
    )
    neighbour = col("fingerprint").bitwiseXOR(col("flip")).bitwiseXOR(col("rest"))
    return (
        probes.withColumn("rest", explode(flip_masks))
        .filter((col("flip") != 0) | (neighbour < col("fingerprint")))
        .select("fingerprint", neighbour.alias("neighbour"))
        .join(fingerprints.toDF("neighbour"), "neighbour", "left_semi")
    )


def find_hamming_pairs(
    fingerprints: DataFrame,
    max_distance: int,
    n_segments: int = 2,
    max_bucket_size: int | None = None,
) -> DataFrame:
    """Pair distinct ``fingerprint`` values with each ``neighbour`` within ``max_distance`` bits.

    Every such pair is returned, in either order, at most once per segment. A bucket is hot above
    ``max_bucket_size`` entries, by default the size at which enumeration is cheaper than a scan.
    """
    fingerprints = fingerprints.select("fingerprint")
    segments = plan_segments(max_distance, n_segments)
    if max_bucket_size is None:
        max_bucket_size = _hamming_ball_size(len(segments[0].other_bits), max_distance)
    join_keys = ["segment", "bucket"]
    entries = _explode_buckets(fingerprints, segments, probing=False).select(
        *join_keys, col("fingerprint").alias("neighbour")
    )
    hot_buckets = broadcast_if_small(
        entries.groupBy(*join_keys).count().filter(col("count") > max_bucket_size)
    )
    probes = _explode_buckets(fingerprints, segments, probing=True)

    distance = bit_count(col("fingerprint").bitwiseXOR(col("neighbour")))
    is_canonical_pair = (col("flip") != 0) | (col("neighbour") < col("fingerprint"))
    pairs = (
        probes.join(hot_buckets, join_keys, "left_anti")
        .join(entries.join(hot_buckets, join_keys, "left_anti"), join_keys)
        .filter(is_canonical_pair & (distance <= max_distance))
        .select("fingerprint", "neighbour")
    )
    if hot_buckets.isEmpty():
        return pairs
    hot_probes = probes.join(hot_buckets, join_keys, "left_semi")
    return pairs.unionByName(
        _find_links_by_enumeration(hot_probes, fingerprints, segments, max_distance)
    )
