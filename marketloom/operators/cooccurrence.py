"""Exact item co-occurrence counts that avoid a quadratic pair explosion on very large baskets.

The input has non-null ``basket`` and ``item`` columns; duplicate rows don't affect the result.

Only baskets up to a size limit are expanded into pairs, which bounds the cost per row. Items that
occur in exactly the same large baskets share a fingerprint (``twin_key``) and are equivalent apart
from their ids, so a few representatives can replace the group. This usually reduces the large
baskets to a handful of items, and the algorithm then recurses on them with a higher limit.
"""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    array_min,
    bit_count,
    bit_xor,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    map_from_entries,
    map_values,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform_values,
    when,
    xxhash64,
)

from marketloom.functions.numeric import coalesce_zero
from marketloom.operators.frames import union_all
from marketloom.operators.joins import lookup_join
from marketloom.operators.selection import first_per_key, top_per_key
from marketloom.operators.sizes import materialize_unless_small
from marketloom.session import shuffle_partitions
from marketloom.sources.scratch import materialize

# Number of 64-bit words per bitmap page, with one bit per basket.
_WORDS_PER_PAGE = 16


@dataclass(frozen=True)
class PairingConfig:
    """Controls which baskets are expanded into pairs. Affects performance only, never the result.

    Each basket is split into ``slices`` and paired two slices at a time, so raising the limit
    produces more groups rather than larger ones.
    """

    slice_size: int = 200
    slices: int = 1

    @property
    def limit(self) -> int:
        return self.slice_size * self.slices

    def widened(self) -> Self:
        return replace(self, slices=4 * self.slices)

    def slice_of(self, item_col: str) -> Column:
        return pmod(xxhash64(item_col), lit(self.slices)) if self.slices > 1 else lit(0)

    def tile_of(self, first_slice: Column, second_slice: Column) -> Column:
        return least(first_slice, second_slice) * self.slices + greatest(
            first_slice, second_slice
        )


DEFAULT_PAIRING_CONFIG = PairingConfig()


def find_top_partners(
    basket_items: DataFrame,
    top: int,
    min_shared: int = 1,
    config: PairingConfig = DEFAULT_PAIRING_CONFIG,
) -> DataFrame:
    """Find the ``top`` partners of each ``item`` by ``shared`` basket count, breaking ties by smallest id.

    Returns item, partner, shared and position. A partner must share at least ``min_shared`` baskets.
    """
    small_baskets, large_baskets = _split_by_size(basket_items, config.limit)
    pairs = _count_pairs(small_baskets, config)
    meets_min_shared = col("shared") >= min_shared
    if large_baskets is None:
        candidates = _symmetrize_pairs(pairs.filter(meets_min_shared))
    else:
        fingerprints = _fingerprint_basket_sets(large_baskets)
        # A partner that shares only large baskets can't rank higher overall than it does on large baskets alone.
        candidates = (
            _symmetrize_pairs(
                _add_large_basket_counts(pairs, large_baskets, fingerprints).filter(
                    meets_min_shared
                )
            )
            .unionByName(
                _partners_in_large_baskets(
                    large_baskets, fingerprints, top, min_shared, config.widened()
                )
            )
            .groupBy("item", "partner")
            .agg(F.max("shared").alias("shared"))
        )
    return top_per_key(candidates, ["item"], [desc("shared"), "partner"], top)


def find_spanning_links(
    basket_items: DataFrame,
    min_shared: int,
    config: PairingConfig = DEFAULT_PAIRING_CONFIG,
) -> DataFrame:
    """Find (``item``, ``partner``) pairs that share at least ``min_shared`` baskets.

    Returns a subset of the qualifying pairs with the same connected components as the full set.
    """
    small_baskets, large_baskets = _split_by_size(basket_items, config.limit)
    pairs = _count_pairs(small_baskets, config)
    meets_min_shared = col("shared") >= min_shared
    if large_baskets is None:
        return pairs.filter(meets_min_shared).drop("shared")
    fingerprints = _fingerprint_basket_sets(large_baskets)
    small_basket_links = _add_large_basket_counts(
        pairs, large_baskets, fingerprints
    ).filter(meets_min_shared)
    eligible_items = fingerprints.filter(col("large_baskets") >= min_shared)
    representatives = eligible_items.groupBy("twin_key").agg(
        F.min("item").alias("partner")
    )
    intra_group_links = lookup_join(eligible_items, representatives, "twin_key").filter(
        col("item") != col("partner")
    )
    reduced_baskets = lookup_join(
        large_baskets,
        representatives.select(col("partner").alias("item")),
        "item",
        "left_semi",
    )
    inter_group_links = find_spanning_links(
        materialize_unless_small(reduced_baskets, "leader_members"),
        min_shared,
        config.widened(),
    )
    return union_all(
        links.select("item", "partner")
        for links in (small_basket_links, intra_group_links, inter_group_links)
    )


def _split_by_size(
    basket_items: DataFrame, limit: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows of baskets with at most ``limit`` rows, and the deduplicated rows of larger baskets or None."""
    oversized = materialize_unless_small(
        basket_items.groupBy("basket").count().filter(col("count") > limit),
        "large_baskets",
    )
    if oversized.isEmpty():
        return basket_items, None
    large_baskets = lookup_join(
        basket_items, oversized, "basket", "left_semi"
    ).distinct()
    return lookup_join(basket_items, oversized, "basket", "left_anti"), materialize(
        large_baskets, "large_basket_members"
    )


def _count_pairs(basket_items: DataFrame, config: PairingConfig) -> DataFrame:
    """Count the baskets containing each unordered item pair, with the smaller id as ``item``."""
    item_slice = config.slice_of("item")
    tiled = basket_items.withColumn(
        "other_slice", explode(sequence(lit(0), lit(config.slices - 1)))
    )
    tiled = tiled.withColumn("tile", config.tile_of(item_slice, col("other_slice")))
    if config.slices > 1:
        # Few rows explode into many pairs. An explicit partition count stops AQE from coalescing by input size.
        tiled = tiled.repartition(
            shuffle_partitions(basket_items.sparkSession), "basket", "tile"
        )
    return (
        tiled.groupBy("basket", "tile")
        .agg(sort_array(collect_set("item")).alias("items"))
        .filter(size("items") > 1)
        .select("tile", "items", posexplode("items").alias("index", "item"))
        .select(
            "tile",
            "item",
            explode(F.slice("items", col("index") + 2, size("items"))).alias("partner"),
        )
        .filter(config.tile_of(item_slice, config.slice_of("partner")) == col("tile"))
        .groupBy("item", "partner")
        .agg(count("*").alias("shared"))
    )


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    reversed_pair = struct(col("partner").alias("item"), col("item").alias("partner"))
    return pairs.select(
        inline(array(struct("item", "partner"), reversed_pair)), "shared"
    )


def _fingerprint_basket_sets(large_baskets: DataFrame) -> DataFrame:
    """Compute each item's ``large_baskets`` count and ``twin_key``, a 128-bit fingerprint of that basket set."""
    hash_halves = (
        F.hex(bit_xor(xxhash64(lit(half), "basket"))) for half in ("low", "high")
    )
    fingerprints = large_baskets.groupBy("item").agg(
        count("*").alias("large_baskets"),
        concat_ws("-", *hash_halves).alias("twin_key"),
    )
    return materialize(fingerprints, "twin_items")


def _add_large_basket_counts(
    pairs: DataFrame, large_baskets: DataFrame, fingerprints: DataFrame
) -> DataFrame:
    """Add the number of shared large baskets to each pair's count. It depends only on the two fingerprints."""
    keyed_pairs = pairs = materialize(pairs, "item_pairs")
    for side, other_side in (("item", "partner"), ("partner", "item")):
        keys = fingerprints.select(
            col("item").alias(side),
            struct("large_baskets", "twin_key").alias(f"{side}_reach"),
        )
        keyed_pairs = lookup_join(
            keyed_pairs, keys, side, salt_by=other_side, keys_from=pairs
        )
    basket_sets = array_compact(array("item_reach", "partner_reach"))
    both_sets = when(size(basket_sets) == 2, basket_sets)
    key_cols = {
        "rarer": array_min(both_sets)["twin_key"],
        "commoner": array_max(both_sets)["twin_key"],
    }
    keyed_pairs = materialize(
        keyed_pairs.withColumns(key_cols).select(
            "item", "partner", "shared", *key_cols
        ),
        "keyed_pairs",
    )

    common_counts = materialize_unless_small(
        common_baskets(
            keyed_pairs.select(*key_cols).dropna().distinct(),
            large_baskets,
            fingerprints,
        ),
        "common_baskets",
    )
    joined = lookup_join(
        keyed_pairs, common_counts, list(key_cols), salt_by=["item", "partner"]
    )
    return joined.select(
        "item", "partner", (col("shared") + coalesce_zero("common")).alias("shared")
    )


def common_baskets(
    key_pairs: DataFrame, large_baskets: DataFrame, fingerprints: DataFrame
) -> DataFrame:
    """Count the large baskets shared by each (``rarer``, ``commoner``) fingerprint pair, as ``common``.

    Each key's basket set is a paged bitmap. A pair expands to one row per non-empty page of its rarer key
    rather than one per basket, and every join is many-to-one, so hot keys can be salted.
    """
    basket_numbers = (
        large_baskets.select("basket")
        .distinct()
        .withColumn("number", monotonically_increasing_id())
    )
    basket_items = lookup_join(
        large_baskets,
        first_per_key(fingerprints, ["twin_key"], ["item"]),
        "item",
        "inner",
        salt_by="basket",
    )
    basket_items = lookup_join(
        basket_items,
        materialize(basket_numbers, "basket_numbers"),
        "basket",
        salt_by="item",
        keys_from=large_baskets,
    )
    pages = materialize(
        basket_items.groupBy("twin_key", shiftright("number", 6).alias("word"))
        .agg(expr("bit_or(shiftleft(1L, int(number % 64)))").alias("bits"))
        .groupBy("twin_key", floor(col("word") / _WORDS_PER_PAGE).alias("page"))
        .agg(map_from_entries(collect_list(struct("word", "bits"))).alias("words")),
        "basket_pages",
    )
    used_pages = pages.groupBy(col("twin_key").alias("rarer")).agg(
        collect_list("page").alias("pages")
    )
    pair_pages = lookup_join(
        materialize(key_pairs, "key_pairs"), used_pages, "rarer", salt_by="commoner"
    )
    joined = pair_pages = materialize(
        pair_pages.select("rarer", "commoner", explode("pages").alias("page")),
        "wanted_pages",
    )
    for side, other_side in (("rarer", "commoner"), ("commoner", "rarer")):
        side_pages = pages.toDF(side, "page", f"{side}_words")
        joined = lookup_join(
            joined,
            side_pages,
            [side, "page"],
            "inner",
            salt_by=other_side,
            keys_from=pair_pages,
        )
    intersection = transform_values(
        "rarer_words", lambda word, bits: bits.bitwiseAND(col("commoner_words")[word])
    )
    common_count = aggregate(
        map_values(intersection),
        lit(0),
        lambda acc, bits: acc + coalesce_zero(bit_count(bits)),
    )
    return joined.groupBy("rarer", "commoner").agg(F.sum(common_count).alias("common"))


def _partners_in_large_baskets(
    large_baskets: DataFrame,
    fingerprints: DataFrame,
    top: int,
    min_shared: int,
    config: PairingConfig,
) -> DataFrame:
    """Find each item's ``top`` partners, counting large baskets only.

    Among items with the same fingerprint, only the ``top + 1`` smallest ids can be partners, since ties
    are broken by id. The remaining items have the same partners as the last of these representatives.
    """
    fingerprints = fingerprints.filter(col("large_baskets") >= min_shared)
    representatives = materialize(
        top_per_key(fingerprints, ["twin_key"], ["item"], top + 1), "leading_twins"
    )
    reduced_baskets = materialize_unless_small(
        lookup_join(large_baskets, representatives, "item", "left_semi"),
        "leader_members",
    )
    partner_lists = (
        find_top_partners(reduced_baskets, top, min_shared, config)
        .groupBy(col("item").alias("stand_in"))
        .agg(collect_list(struct("partner", "shared")).alias("partners"))
    )
    last_representatives = representatives.groupBy("twin_key").agg(
        F.max("item").alias("last_leader")
    )
    item_representatives = lookup_join(
        fingerprints, last_representatives, "twin_key"
    ).withColumn("stand_in", least("item", "last_leader"))
    return lookup_join(item_representatives, partner_lists, "stand_in", "inner").select(
        "item", inline("partners")
    )
