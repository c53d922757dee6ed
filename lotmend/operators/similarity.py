"""Self-join on trigram Jaccard similarity.

MinHash LSH banding groups likely matches into small buckets. Oversized buckets, such as those
caused by a long common prefix, are split further by lossless prefix filtering, and any that remain
large are salted across tasks. No candidate is dropped because of bucket size. Buckets hold only
numeric data, and each pair is emitted from the first band in which it collides.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    explode,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from lotmend.functions.columns import any_of, is_true
from lotmend.functions.text import char_ngrams
from lotmend.operators.joins import join_lookup
from lotmend.operators.rows import evaluate_once
from lotmend.session import checkpoint

# Maximum number of texts compared pairwise in one unit of work.
MAX_BUCKET_ROWS = 500

_HASHES_PER_BAND = 6
# Bands computed per aggregate row, limited to keep the generated code small enough.
_BANDS_PER_ROW = 5


def find_similar_pairs(
    df: DataFrame,
    column: str,
    threshold: float,
    recall: float = 0.98,
    bucket_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Return pairs of distinct texts, ``first`` < ``second``, with ``similarity`` >= threshold.

    The similarity is exact. A pair at the threshold is found with probability ``recall``, and
    more similar pairs with higher probability. Texts are deduplicated first, so duplicates
    cannot skew a bucket.
    """
    distinct_texts = (
        df.select(col(column).alias("text")).filter(length("text") >= 3).distinct()
    )
    num_bands = (
        math.ceil(_compute_num_bands(threshold, recall) / _BANDS_PER_ROW)
        * _BANDS_PER_ROW
    )
    texts = checkpoint(
        _compute_minhash_buckets(distinct_texts, num_bands).withColumn(
            "id", monotonically_increasing_id()
        )
    )
    entries = texts.select("*", posexplode("buckets").alias("band", "bucket")).select(
        "id", "size", F.slice("buckets", 1, col("band")).alias("earlier"), "bucket"
    )
    oversized_buckets = (
        entries.groupBy("bucket").count().filter(col("count") > bucket_rows)
    )
    if oversized_buckets.isEmpty():
        all_entries = entries.withColumn("place", lit(0))
        candidates = _find_candidate_pairs(
            all_entries, all_entries, threshold, num_bands
        )
    else:
        regular_entries = join_lookup(
            entries, oversized_buckets, ["bucket"], "left_anti"
        ).withColumn("place", lit(0))
        skewed_entries = join_lookup(
            entries, oversized_buckets, ["bucket"], "left_semi"
        )
        split_entries = checkpoint(
            _split_buckets_by_rare_trigrams(skewed_entries, texts, threshold)
        )
        salted_sides = _salt_buckets(
            split_entries.filter("rarest"), split_entries, bucket_rows
        )
        candidates = _find_candidate_pairs(
            regular_entries, regular_entries, threshold, num_bands
        ).unionByName(
            _find_candidate_pairs(*salted_sides, threshold, num_bands).distinct()
        )

    for side in ("smaller", "larger"):
        side_texts = texts.select("id", "text", "size").toDF(
            f"{side}_id", side, f"{side}_size"
        )
        candidates = candidates.join(side_texts.hint("merge"), f"{side}_id")
    shared_trigrams = F.filter(
        char_ngrams("smaller", 3), lambda gram: col("larger").contains(gram)
    )
    similarity = col("shared") / (
        col("smaller_size") + col("larger_size") - col("shared")
    )
    return (
        evaluate_once(candidates, "shared", size(shared_trigrams))
        .filter(similarity >= threshold)
        .select(
            least("smaller", "larger").alias("first"),
            greatest("smaller", "larger").alias("second"),
            similarity.alias("similarity"),
        )
    )


def _compute_num_bands(threshold: float, recall: float) -> int:
    collision_prob = threshold**_HASHES_PER_BAND
    return (
        1
        if collision_prob >= recall
        else math.ceil(math.log(1 - recall) / math.log(1 - collision_prob))
    )


def _compute_minhash_buckets(texts: DataFrame, num_bands: int) -> DataFrame:
    """Return each ``text`` with its trigram count (``size``) and ``buckets``, one per band."""
    row_indices = list(range(num_bands // _BANDS_PER_ROW))
    hashed = (
        texts.withColumn("gram", explode(char_ngrams("text", 3)))
        .withColumn("row", explode(lit(row_indices)))
        .withColumn("hash", xxhash64("gram", "row"))
    )

    def hash_band(band: int) -> Column:
        seeds = range(band * _HASHES_PER_BAND, (band + 1) * _HASHES_PER_BAND)
        return xxhash64(*(F.min(xxhash64("hash", lit(seed))) for seed in seeds))

    signatures = hashed.groupBy("text", "row").agg(
        count("*").alias("size"),
        array(*map(hash_band, range(_BANDS_PER_ROW))).alias("buckets"),
    )
    ordered_buckets = sort_array(collect_list(struct("row", "buckets")))["buckets"]
    return signatures.groupBy("text", "size").agg(
        flatten(ordered_buckets).alias("buckets")
    )


def _split_buckets_by_rare_trigrams(
    entries: DataFrame, texts: DataFrame, threshold: float
) -> DataFrame:
    """Split buckets by prefix filtering on the rarest trigrams, without losing any similar pair.

    Each text's trigrams are sorted by ascending frequency. Similar texts share most trigrams, so
    the first shared one falls within a prefix of both lists, and within a shorter prefix for the
    smaller text. Entries in that shorter prefix are flagged ``rarest``. See Xiao et al.,
    "Efficient Similarity Joins for Near Duplicate Detection" (2008).
    """

    def prefix_length(min_overlap_ratio: float) -> Column:
        return col("size") - ceil(col("size") * min_overlap_ratio - 1e-9) + 1

    skewed_texts = texts.join(entries, "id", "left_semi")
    trigrams = skewed_texts.select(
        "id", "size", explode(char_ngrams("text", 3)).alias("gram")
    )
    sorted_trigrams = sort_array(collect_list(struct("count", "gram")))["gram"]
    prefixes = (
        join_lookup(trigrams, trigrams.groupBy("gram").count(), ["gram"])
        .groupBy("id", "size")
        .agg(
            F.slice(sorted_trigrams, 1, prefix_length(threshold).cast("int")).alias(
                "rare"
            )
        )
    )
    in_short_prefix = col("place") < prefix_length(2 * threshold / (1 + threshold))
    return (
        entries.join(prefixes, ["id", "size"])
        .select(*entries.columns, posexplode("rare").alias("place", "gram"))
        .withColumns({"bucket": xxhash64("bucket", "gram"), "rarest": in_short_prefix})
        .drop("gram")
    )


def _salt_buckets(
    left: DataFrame, right: DataFrame, bucket_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Salt each bucket on the left side and replicate the right side for every salt value."""
    salt_counts = left.groupBy("bucket").agg(
        ceil(count("*") / bucket_rows).alias("tiles")
    )

    def apply_salt(entries: DataFrame, salt: Column) -> DataFrame:
        salted = join_lookup(entries, salt_counts, ["bucket"], "inner").withColumn(
            "tile", salt
        )
        return salted.withColumn("bucket", xxhash64("bucket", "tile"))

    row_salt = pmod(xxhash64("id"), "tiles") + 1
    all_salts = explode(sequence(lit(1), "tiles"))
    return apply_salt(left, row_salt), apply_salt(right, all_salts)


def _find_candidate_pairs(
    smaller: DataFrame, larger: DataFrame, threshold: float, num_bands: int
) -> DataFrame:
    """Return same-bucket id pairs that can reach the threshold and collided in no earlier band.

    Uses positional filtering: if a bucket's trigram is the first that two texts share, none of the
    rarer ones before its ``place`` overlap, which gives an upper bound on their similarity.
    """
    # Force a sort-merge join: size estimates ignore exploded rows and could trigger a broadcast.
    joined = smaller.alias("a").join(larger.hint("merge").alias("b"), "bucket")
    size_a, size_b = col("a.size"), col("b.size")
    is_ordered = (size_a < size_b) | ((size_a == size_b) & (col("a.id") < col("b.id")))
    max_overlap = least(size_a - col("a.place"), size_b - col("b.place"))
    can_reach_threshold = max_overlap / (size_a + size_b - max_overlap) >= threshold
    collided_earlier = any_of(
        get("a.earlier", band) == get("b.earlier", band)
        for band in range(num_bands - 1)
    )
    return joined.filter(
        is_ordered & can_reach_threshold & ~is_true(collided_earlier)
    ).select(col("a.id").alias("smaller_id"), col("b.id").alias("larger_id"))
