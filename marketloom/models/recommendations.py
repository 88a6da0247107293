"""Product recommendations based on popularity, category affinity and co-purchases.

A product's score estimates the probability that it is the customer's next purchase. It blends the product's share of
all purchases with its share within the customer's own categories, weighted by observed category loyalty, and adds
co-purchase evidence from the products the customer already owns. Products bought in one basket say little about the
next, so two of a customer's purchases count as a pair only if they were in different orders.

Each best-seller ranking is read to a depth of the number of products the customer owns in it plus the number of
recommendations, so everyone gets a full list. Two quadratic costs are avoided without changing any score: pairing
all products of a very large customer (see ``_build_copurchase_links``), and joining all co-purchase partners of a
very popular product to all its buyers (see ``_get_copurchase_candidates``).
"""

from collections.abc import Callable
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    desc,
    element_at,
    explode,
    greatest,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    sqrt,
    struct,
    var_pop,
    when,
    xxhash64,
)

from marketloom.functions.numeric import coalesce_zero, safe_divide
from marketloom.operators.frames import union_all
from marketloom.operators.joins import hot_keys, lookup_join
from marketloom.operators.ordering import assign_sorted_blocks, with_lag_and_lead
from marketloom.operators.selection import first_per_key, top_per_key
from marketloom.operators.sizes import is_broadcastable, materialize_unless_small
from marketloom.reports.customers import CUSTOMER_KEY
from marketloom.session import shuffle_partitions
from marketloom.sources.scratch import materialize

# Pseudocount added to each product's buyer count to shrink the evidence from rarely bought products.
_SMOOTHING_BUYERS = 200
# Sum scores as decimals so that tie-breaking is deterministic.
_SCORE_TYPE = "decimal(20,18)"
# Type of score subtotals that are summed again. With any higher precision, Spark would reduce the total's scale.
_SUBTOTAL_TYPE = "decimal(26,18)"
# The shelf column identifies a category, or the whole catalogue when it has this sentinel value.
_ALL_CATEGORIES = ""
# Minimum support for a link. A single shared buyer is treated as noise.
_MIN_SHARED_BUYERS = 2
# Approximate bucket size when pairing a customer's purchases. Affects performance only, not results.
_SLICE_SIZE = 200
# Few customers need best sellers beyond this rank. Affects performance only, not results.
_RANKING_HEAD_SIZE = 50


def recommend_from_orders(
    orders: DataFrame, items: DataFrame, products: DataFrame, top: int = 5
) -> DataFrame:
    """Run ``recommend`` for every customer with an order, even if none of their products is in the catalogue."""
    buyers = orders.filter(col(CUSTOMER_KEY).isNotNull()).select(
        "order_id", CUSTOMER_KEY
    )
    products = products.select(
        "product_id", col("product_category_name").alias("category")
    )
    known_items = lookup_join(
        items, products, "product_id", "inner", salt_by="order_id"
    )
    customer_items = lookup_join(
        known_items, buyers, "order_id", "inner", salt_by="product_id", keys_from=items
    )
    single_order_id = when(
        F.min("order_id") == F.max("order_id"), F.min("order_id")
    ).alias("order_id")
    purchases = materialize(
        customer_items.groupBy(CUSTOMER_KEY, "product_id", "category").agg(
            single_order_id
        ),
        "purchases",
    )
    return recommend(
        purchases,
        top,
        buyers=buyers,
        products=products,
        loyalty=category_loyalty(purchases),
    )


def category_loyalty(purchases: DataFrame) -> float:
    """Return the chance-corrected rate (0 to 1) at which a customer's cross-order product pairs share a ``category``.

    Each customer contributes one equally weighted rate over all their pairs. Two standard errors are subtracted
    from the mean rate so that noise isn't mistaken for loyalty.
    """
    purchases = _with_visits(purchases.filter(col("category").isNotNull()))
    lower_bound = avg("stayed") - 2 * sqrt(
        safe_divide(var_pop("stayed"), count("stayed"))
    )
    (observed,) = (
        _apply_per_customer(_same_category_rates, purchases, purchases)
        .agg(lower_bound)
        .first()
    )
    (expected,) = (
        purchases.groupBy("category")
        .count()
        .agg(F.sum(col("count") ** 2) / F.sum("count") ** 2)
        .first()
    )
    return (
        round((observed - expected) / (1 - expected), 6)
        if observed and observed > expected
        else 0.0
    )


def _same_category_rates(purchases: DataFrame) -> DataFrame:
    """Compute ``stayed``, the fraction of each customer's cross-visit product pairs that share a category."""
    counts = purchases.groupBy(CUSTOMER_KEY, "visit", "category").count()

    def count_pairs(name: str, *keys: str) -> DataFrame:
        sizes = counts.groupBy(CUSTOMER_KEY, *keys).agg(F.sum("count").alias("size"))
        return sizes.select(CUSTOMER_KEY, (col("size") * col("size")).alias(name))

    grouping_sets = {
        "person": [],
        "visit": ["visit"],
        "category": ["category"],
        "both": ["visit", "category"],
    }
    pair_counts = union_all(
        count_pairs(f"same_{name}", *keys) for name, keys in grouping_sets.items()
    )
    rate = safe_divide(
        F.sum("same_category") - F.sum("same_both"),
        F.sum("same_person") - F.sum("same_visit"),
    )
    return pair_counts.groupBy(CUSTOMER_KEY).agg(rate.alias("stayed"))


def recommend(
    purchases: DataFrame,
    top: int = 5,
    buyers: DataFrame | None = None,
    products: DataFrame | None = None,
    loyalty: float = 0.0,
) -> DataFrame:
    """Recommend ``top`` unpurchased products per customer (all of them if fewer), with position, score and reason.

    ``purchases`` has one row per customer and product. Its ``order_id`` is null if the product was in several orders;
    without that column, each purchase counts as a separate order. ``buyers`` and ``products`` may include entries
    with no purchases. A non-zero ``loyalty`` requires a ``category`` column in both purchases and products.
    """
    shelf_keys = [
        lit(_ALL_CATEGORIES),
        *([concat(lit("/"), "category")] if loyalty else []),
    ]
    shelf_col = explode(array_compact(array(*shelf_keys))).alias("shelf")
    sales = purchases.select(
        CUSTOMER_KEY, "product_id", shelf_col, lit(1).alias("sold")
    )
    catalogue = (purchases if products is None else products).select(
        "product_id", shelf_col
    )
    all_customers = (purchases if buyers is None else buyers).select(
        CUSTOMER_KEY, lit(_ALL_CATEGORIES).alias("shelf")
    )

    ranking = _rank_best_sellers(union_all([sales, catalogue]))
    ranking_head = materialize_unless_small(
        ranking.filter(col("position") <= _RANKING_HEAD_SIZE), "shelf_fronts"
    )
    get_best_sellers = partial(
        _get_popularity_candidates, front=ranking_head, ranking=ranking, loyalty=loyalty
    )
    owned = materialize(
        _apply_per_customer(
            _count_owned_per_category, union_all([sales, all_customers]), purchases
        ),
        "owned",
    )
    owned = owned.withColumn("depth", col("on_shelf") + top)
    candidates = union_all(
        [
            get_best_sellers(owned),
            _get_copurchase_candidates(purchases, owned, get_best_sellers),
            purchases.select(CUSTOMER_KEY, "product_id", lit(True).alias("owned")),
        ]
    )
    return _apply_per_customer(
        partial(_select_top_candidates, top=top), candidates, purchases
    )


def _apply_per_customer(
    transform: Callable[[DataFrame], DataFrame], df: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Repartition ``df`` by customer and apply ``transform``, so its per-customer aggregations share one shuffle.

    Hot keys (customers with too many ``purchases`` for one task) are processed separately, and are shuffled by the
    transform's own, finer-grained keys.
    """
    hot_ids = (
        []
        if is_broadcastable(purchases)
        else list(chain(*hot_keys(purchases, CUSTOMER_KEY, with_null=False).values()))
    )
    is_hot = coalesce(col(CUSTOMER_KEY).isin(hot_ids), lit(False))
    non_hot_result = transform(
        df.filter(~is_hot).repartition(
            shuffle_partitions(df.sparkSession), CUSTOMER_KEY
        )
    )
    return (
        non_hot_result.unionByName(transform(df.filter(is_hot)))
        if hot_ids
        else non_hot_result
    )


def _select_top_candidates(candidates: DataFrame, top: int) -> DataFrame:
    """Select each customer's ``top`` candidates by ``chance`` plus ``evidence``, excluding owned products."""
    popularity = coalesce_zero(F.max("chance"))
    evidence = coalesce_zero(F.sum("evidence"))
    popularity_reason = when(
        F.max("in_category"), "best_seller_in_own_category"
    ).otherwise("best_seller")
    reason = when(evidence > popularity, "bought_by_similar_buyers").otherwise(
        popularity_reason
    )
    scored_candidates = (
        candidates.groupBy(CUSTOMER_KEY, "product_id")
        .agg(
            (popularity + evidence).alias("score"),
            reason.alias("reason"),
            count("owned").alias("owned"),
        )
        .filter(col("owned") == 0)
    )
    top_candidates = top_per_key(
        scored_candidates, [CUSTOMER_KEY], [desc("score"), "product_id"], top
    )
    return top_candidates.select(
        CUSTOMER_KEY, "position", "product_id", col("score").cast("double"), "reason"
    )


def _rank_best_sellers(sales: DataFrame) -> DataFrame:
    """Rank products by buyer count within each ``shelf``, returning ``buyers``, ``position`` and sales shares."""
    counts = sales.groupBy("shelf", "product_id").agg(count("sold").alias("buyers"))
    sort_keys = ["lack", "product_id"]
    blocks = assign_sorted_blocks(
        counts.withColumn("lack", -col("buyers")), ["shelf", *sort_keys]
    )
    totals = materialize_unless_small(
        blocks.groupBy("shelf").agg(F.sum("buyers").alias("total")), "shelf_totals"
    )
    ranked = with_lag_and_lead(blocks, "shelf", sort_keys, lit(0))
    shares = {
        "shelf_share": coalesce_zero(safe_divide("buyers", "total")),
        "share": coalesce_zero(
            safe_divide("buyers", totals.agg(F.max("total")).scalar())
        ),
    }
    ranked = lookup_join(
        ranked, totals, "shelf", salt_by="product_id", keys_from=blocks
    ).withColumns(shares)
    return materialize(
        ranked.select("shelf", "position", "product_id", "buyers", *shares),
        "best_sellers",
    )


def _count_owned_per_category(sales: DataFrame) -> DataFrame:
    """Count the products each customer owns per ``shelf`` (``on_shelf``) and in total (``in_all``)."""
    counts = (
        sales.filter(col(CUSTOMER_KEY).isNotNull())
        .groupBy(CUSTOMER_KEY, "shelf")
        .agg(count("sold").alias("on_shelf"))
    )
    return counts.withColumn(
        "in_all", F.max("on_shelf").over(Window.partitionBy(CUSTOMER_KEY))
    )


def _get_popularity_candidates(
    owned: DataFrame, front: DataFrame, ranking: DataFrame, loyalty: float
) -> DataFrame:
    """Return the top ``depth`` best sellers per customer and ``shelf``, with their purchase probability (``chance``).

    The ranking's head, ``front``, is joined separately: it covers nearly all rows and doesn't grow with the product count.
    """
    slots = owned.withColumn("position", explode(sequence(lit(1), "depth")))
    in_head = col("position") <= _RANKING_HEAD_SIZE
    join_inputs = [
        (slots.filter(in_head), front),
        (slots.filter((col("depth") > _RANKING_HEAD_SIZE) & ~in_head), ranking),
    ]
    matched = union_all(
        lookup_join(df, ranks, ["shelf", "position"], "inner", salt_by=CUSTOMER_KEY)
        for df, ranks in join_inputs
    )
    is_category = col("shelf") != _ALL_CATEGORIES
    category_score = when(
        is_category, col("shelf_share") * safe_divide("on_shelf", "in_all")
    ).otherwise(0)
    return matched.select(
        CUSTOMER_KEY,
        "product_id",
        ((1 - loyalty) * col("share") + loyalty * category_score)
        .cast(_SCORE_TYPE)
        .alias("chance"),
        is_category.alias("in_category"),
    )


def _with_visits(purchases: DataFrame) -> DataFrame:
    """Add a ``visit`` key that two of a customer's purchases share only if both were in the same order and no other."""
    order_id = (
        col("order_id") if "order_id" in purchases.columns else lit(None).cast("string")
    )
    fallback_key = when(order_id.isNull(), col("product_id"))
    return purchases.withColumn(
        "visit", struct(order_id.alias("order_id"), fallback_key.alias("product_id"))
    )


def _build_copurchase_links(purchases: DataFrame) -> DataFrame:
    """Link each product to every ``partner`` that enough of its buyers bought in another order, counted in ``shared``.

    A purchase is paired with the rest of the customer's history, unless that history is long and exceeds the product's
    buyer count. Such a purchase is flagged as rare, and is cheaper to pair through the product's other buyers.
    """
    visits = _with_visits(purchases).select(CUSTOMER_KEY, "product_id", "visit")
    history_size = when(F.min("visit") != F.max("visit"), count("*")).alias("size")
    repeat_customers = materialize_unless_small(
        visits.groupBy(CUSTOMER_KEY).agg(history_size).dropna(), "returning_buyers"
    )
    visits = materialize(
        lookup_join(
            visits, repeat_customers, CUSTOMER_KEY, "inner", salt_by="product_id"
        ),
        "visits",
    )
    linkable = (
        visits.groupBy("product_id")
        .agg(count("*").alias("buyers"))
        .filter(col("buyers") >= _MIN_SHARED_BUYERS)
    )
    visits = lookup_join(
        visits,
        materialize_unless_small(linkable, "linkable_products"),
        "product_id",
        "inner",
        salt_by=CUSTOMER_KEY,
    )
    is_rare = col("size") > greatest("buyers", lit(_SLICE_SIZE))
    visits = materialize(visits.withColumn("rare", is_rare), "linkable_visits")

    direct_pairs = _pair_across_visits(
        visits.filter(~col("rare")), visits, [CUSTOMER_KEY]
    )
    pairs = [
        direct_pairs.select("product_id", "partner"),
        direct_pairs.filter("rare_partner").select(
            col("partner").alias("product_id"), col("product_id").alias("partner")
        ),
        _rare_pairs(visits).select("product_id", "partner"),
    ]
    counts = (
        union_all(pairs)
        .groupBy("product_id", "partner")
        .agg(count("*").alias("shared"))
    )
    return counts.filter(col("shared") >= _MIN_SHARED_BUYERS)


def _rare_pairs(visits: DataFrame) -> DataFrame:
    """Return each customer's distinct pairs of rare purchases.

    Pairs that no other customer shares may be omitted, since they can't form a link. Purchases are paired within the
    customer's overlap with each other customer, or within the union of those overlaps if that produces fewer pairs.
    """
    rare_purchases = visits.filter("rare")
    peer_purchases = visits.join(
        rare_purchases.select("product_id").distinct(), "product_id", "left_semi"
    )
    overlaps = (
        _join_pairs(
            rare_purchases,
            peer_purchases,
            ["product_id"],
            "buyers",
            struct(col(CUSTOMER_KEY).alias("peer")),
        )
        .filter(col("peer") != col(CUSTOMER_KEY))
        .withColumn("size", count("*").over(Window.partitionBy(CUSTOMER_KEY, "peer")))
    )
    overlaps = materialize(overlaps.filter(col("size") > 1), "overlaps")
    costs = overlaps.groupBy(CUSTOMER_KEY).agg(
        F.sum("size").alias("pairs"), count_distinct("product_id").alias("pool")
    )
    is_pooled = col("pairs") > col("pool") * col("pool")
    group_cols = {
        "peer": when(is_pooled, col(CUSTOMER_KEY)).otherwise(col("peer")),
        "size": when(is_pooled, col("pool")).otherwise(col("size")),
    }
    groups = (
        lookup_join(overlaps, costs, CUSTOMER_KEY, "inner", salt_by="product_id")
        .withColumns(group_cols)
        .distinct()
    )
    return (
        _pair_across_visits(groups, groups, [CUSTOMER_KEY, "peer"])
        .select(CUSTOMER_KEY, "product_id", "partner")
        .distinct()
    )


def _pair_across_visits(
    left: DataFrame, right: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Join each purchase in ``left`` on ``join_keys`` to every ``partner`` in ``right`` from a different visit."""
    aliases = {"product_id": "partner", "visit": "other_visit", "rare": "rare_partner"}
    partner_struct = struct(
        *(col(column).alias(alias) for column, alias in aliases.items())
    )
    return _join_pairs(left, right, join_keys, "size", partner_struct).filter(
        col("visit") != col("other_visit")
    )


def _join_pairs(
    left: DataFrame,
    right: DataFrame,
    join_keys: list[str],
    size_col: str,
    right_struct: Column,
) -> DataFrame:
    """Add the ``right_struct`` fields with a salted many-to-many join. ``size_col`` bounds the ``right`` rows per key."""
    num_buckets = ceil(col(size_col) / _SLICE_SIZE)
    salt = pmod(xxhash64(right_struct), num_buckets).alias("slice")
    salted_right = right.groupBy(*join_keys, salt).agg(
        collect_list(right_struct).alias("others")
    )
    # This join has a high fan-out. An explicit partition count stops AQE from coalescing partitions by input size.
    return (
        left.withColumn("slice", explode(sequence(lit(0), num_buckets - 1)))
        .repartition(shuffle_partitions(left.sparkSession), *join_keys, "slice")
        .join(salted_right, [*join_keys, "slice"])
        .select(*left.columns, inline("others"))
    )


def _get_copurchase_candidates(
    purchases: DataFrame,
    owned: DataFrame,
    get_best_sellers: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Sum each candidate product's co-purchase ``evidence`` over all of a customer's purchases, including weak links.

    Partner lists are expanded in full, except for those of the customer's ``lead`` products. Those lists are only
    probed for their own top partners and for candidates from the other lists or the best-seller rankings.
    """
    evidence = (
        safe_divide(col("shared") - 1, col("buyers") + _SMOOTHING_BUYERS)
        .cast(_SCORE_TYPE)
        .alias("evidence")
    )
    links = _build_copurchase_links(purchases).join(
        purchases.groupBy("product_id").agg(count("*").alias("buyers")), "product_id"
    )
    links = materialize(links.select("product_id", "partner", evidence), "links")
    neighbours = collect_list(struct("partner", "evidence")).alias("neighbours")
    partner_lists = materialize_unless_small(
        links.groupBy("product_id").agg(neighbours, count("*").alias("length")),
        "neighbour_lists",
    )
    linked_purchases = lookup_join(
        purchases,
        partner_lists.drop("neighbours"),
        "product_id",
        "inner",
        salt_by=CUSTOMER_KEY,
    )
    linked_purchases = materialize(
        linked_purchases.select(CUSTOMER_KEY, "product_id", "length"),
        "linked_purchases",
    )
    owned = materialize(
        owned.join(
            linked_purchases.select(CUSTOMER_KEY).distinct(), CUSTOMER_KEY, "left_semi"
        ),
        "linked_buyers",
    )

    leads = _select_lead_products(
        linked_purchases,
        owned.filter(col("shelf") == _ALL_CATEGORIES).select(CUSTOMER_KEY, "depth"),
    )
    non_leads = linked_purchases.join(
        leads.select(CUSTOMER_KEY, explode("lead").alias("product_id")),
        [CUSTOMER_KEY, "product_id"],
        "left_anti",
    )
    non_lead_evidence = lookup_join(
        non_leads,
        partner_lists.drop("length"),
        "product_id",
        "inner",
        salt_by=CUSTOMER_KEY,
        keys_from=linked_purchases,
    )
    non_lead_evidence = non_lead_evidence.select(CUSTOMER_KEY, inline("neighbours"))
    best_sellers = get_best_sellers(
        owned.join(leads, CUSTOMER_KEY, "left_semi")
    ).withColumnRenamed("product_id", "partner")
    sources = [
        non_lead_evidence.join(leads, CUSTOMER_KEY, "left_semi"),
        best_sellers,
        _get_top_lead_partners(leads, links),
    ]
    candidates = union_all(
        source.select(CUSTOMER_KEY, "partner") for source in sources
    ).distinct()
    lead_evidence = _join_lead_evidence(
        candidates.join(leads.select(CUSTOMER_KEY, "lead"), CUSTOMER_KEY), links
    )
    return (
        union_all([non_lead_evidence, lead_evidence])
        .groupBy(CUSTOMER_KEY, col("partner").alias("product_id"))
        .agg(F.sum("evidence").cast(_SUBTOTAL_TYPE).alias("evidence"))
    )


def _select_lead_products(linked_purchases: DataFrame, depths: DataFrame) -> DataFrame:
    """Select each customer's ``lead``, if any: the products whose partner lists are cheaper to probe than to expand.

    The lead is a prefix of the customer's products, sorted by descending list length. Each of its lists must be longer
    than the number of probes into it, the remaining lists must be short, and enough customers must share the lead to
    amortize ``_get_top_lead_partners``. The choice affects performance only, not results.
    """
    customer_window = Window.partitionBy(CUSTOMER_KEY)
    running_window = customer_window.orderBy(desc("length"), "product_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    list_stats = {
        "lists": count("*").over(running_window),
        "spared": F.sum("length").over(running_window),
        "total": F.sum("length").over(customer_window),
    }
    is_long_list = col("length") > col("lists") * col("depth")
    candidate_leads = (
        linked_purchases.join(depths, CUSTOMER_KEY)
        .withColumns(list_stats)
        .filter(is_long_list)
        .withColumn("lead", collect_list("product_id").over(running_window))
        .filter(col("lists") * (col("total") - col("spared")) < col("spared"))
    )
    candidate_leads = materialize(
        candidate_leads.select(CUSTOMER_KEY, "depth", "lists", "lead"), "lead_options"
    )
    common_leads = (
        candidate_leads.groupBy("lists", "lead")
        .count()
        .filter(col("count") >= col("lists"))
    )
    candidate_leads = lookup_join(
        candidate_leads,
        common_leads,
        ["lists", "lead"],
        "left_semi",
        salt_by=CUSTOMER_KEY,
    )
    return materialize(
        first_per_key(candidate_leads, [CUSTOMER_KEY], [desc("lists")]), "leads"
    )


def _get_top_lead_partners(leads: DataFrame, links: DataFrame) -> DataFrame:
    """Return every ``partner`` that could be recommended to each customer on their lead products' evidence alone.

    Each partner list is ranked once per distinct lead prefix, by its own evidence plus that of the preceding lists.
    In the last list containing a partner, that sum is its total evidence. If it ranks beyond the customer's ``depth``
    there, it can be pruned: enough unpurchased products either score higher or win the tie-break.
    """
    prefixes = F.transform("lead", lambda _, index: F.slice("lead", 1, index + 1))
    customer_prefixes = leads.select(
        CUSTOMER_KEY, "depth", explode(prefixes).alias("lead")
    )
    prefix_depths = customer_prefixes.groupBy("lead").agg(
        F.max("depth").alias("deepest")
    )
    prefix_partners = prefix_depths.withColumn(
        "product_id", element_at("lead", -1)
    ).join(links, "product_id")
    ranked = (
        _join_lead_evidence(prefix_partners.select("lead", "deepest", "partner"), links)
        .groupBy("lead", "deepest", "partner")
        .agg(F.sum("evidence").alias("evidence"))
        .withColumn(
            "position",
            row_number().over(
                Window.partitionBy("lead").orderBy(desc("evidence"), "partner")
            ),
        )
        .filter(col("position") <= col("deepest"))
    )
    ranked = materialize_unless_small(
        ranked.select("lead", col("position").cast("long"), "partner"),
        "strongest_partners",
    )
    slots = customer_prefixes.withColumn("position", explode(sequence(lit(1), "depth")))
    return lookup_join(
        slots, ranked, ["lead", "position"], "inner", salt_by=CUSTOMER_KEY
    )


def _join_lead_evidence(df: DataFrame, links: DataFrame) -> DataFrame:
    """Return each row once per ``lead`` product linked to its ``partner``, with that link's ``evidence``."""
    exploded = materialize(df, "contenders").withColumn("product_id", explode("lead"))
    return lookup_join(exploded, links, ["product_id", "partner"], "inner").drop(
        "product_id"
    )
