"""Bucketed Hamming distance joins on 64-bit fingerprints, splitting oversized buckets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardpulse.llm.corpus import compact_partitions
from wardpulse.operators.joins import Lookup
from wardpulse.session import get_max_rows_per_task

BUCKET_LIMIT = 512


def distance(left: Column | str, right: Column | str) -> Column:
    """Return the Hamming distance between two fingerprints."""
    left, right = (
        F.col(side) if isinstance(side, str) else side for side in (left, right)
    )
    return F.bit_count(left.bitwiseXOR(right))


def as_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def _split_bits_round_robin(bits: Column, num_masks: int) -> Column:
    """Distribute the set bits of ``bits`` round-robin across ``num_masks`` masks."""
    single_bits = F.expr("transform(sequence(0, 63), place -> shiftleft(1L, place))")
    set_bits = F.filter(single_bits, lambda bit: bit.bitwiseAND(bits) != 0)

    def build_mask(mask_idx: Column) -> Column:
        assigned_bits = F.filter(set_bits, lambda _, i: i % num_masks == mask_idx)
        return F.aggregate(
            assigned_bits, F.lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return F.transform(F.sequence(F.lit(0), F.lit(num_masks - 1)), build_mask)


def _split_oversized_buckets(df: DataFrame, oversized_lookup: Lookup) -> DataFrame:
    def get_sub_bucket(mask: Column) -> Column:
        return F.xxhash64("bucket", mask, mask.bitwiseAND(F.col("fingerprint")))

    buckets = F.coalesce(F.transform("masks", get_sub_bucket), F.array("bucket"))
    return oversized_lookup.join(df, "left").select(
        F.explode(buckets).alias("bucket"), "fingerprint"
    )


def _hint_hash_join_if_small(build_df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join if the build side fits, to avoid sorting the large probe side."""
    spark = build_df.sparkSession
    max_rows = int(
        spark.conf.get("spark.sql.shuffle.partitions")
    ) * get_max_rows_per_task(spark)
    return build_df.hint("shuffle_hash") if build_df.count() <= max_rows else build_df


def close_pairs(
    build_df: DataFrame,
    probe_df: DataFrame,
    radius: int,
    bucket_limit: int = BUCKET_LIMIT,
    mutual: bool = True,
) -> DataFrame:
    """Return same-bucket pairs ``a < b`` of build and probe fingerprints within ``radius`` bits.

    Both inputs must hold distinct rows of the long columns ``bucket`` and ``fingerprint``. Each
    probe row joins at most ``bucket_limit`` build rows. A larger bucket is split by distributing
    its varying bits across ``radius + 1`` masks. Fingerprints within ``radius`` match under at
    least one mask, so no pair is lost, but the output may contain duplicates.

    If ``mutual`` is false, pairs with a smaller probe fingerprint are also returned, with that
    fingerprint as ``a``.
    """
    bucket_limit = max(bucket_limit, 2**radius)
    varying_bits = (
        F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint")).alias("varying")
    )
    while True:
        bucket_stats = build_df.groupBy("bucket").agg(
            F.count("*").alias("hosts"), varying_bits
        )
        masks = _split_bits_round_robin(F.col("varying"), radius + 1).alias("masks")
        oversized_df = bucket_stats.filter(F.col("hosts") > bucket_limit).select(
            "bucket", masks
        )
        oversized_lookup = Lookup(compact_partitions(oversized_df), ["bucket"])
        if oversized_lookup.is_empty:
            break
        build_df = _split_oversized_buckets(build_df, oversized_lookup)
        probe_df = _split_oversized_buckets(probe_df, oversized_lookup)
    build_df = build_df.withColumnRenamed("fingerprint", "a")
    probe_df = probe_df.withColumnRenamed("fingerprint", "b")
    a = F.col("a")
    b = F.col("b")
    within_radius = distance("a", "b") <= radius
    if mutual:
        return (
            build_df.join(probe_df, "bucket")
            .filter((a < b) & within_radius)
            .select(a, b)
        )
    pairs_df = (
        _hint_hash_join_if_small(build_df)
        .join(probe_df, "bucket")
        .filter((a != b) & within_radius)
    )
    return pairs_df.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
