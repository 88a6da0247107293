"""Exact near-duplicate clustering by Jaccard similarity of word shingles, using a size-aware set similarity join.

The join follows Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical Guarantees" (2018). With shingles
sorted by ascending document frequency, two similar sets share two shingles within a short prefix of each. *Small* sets
generate candidates by enumerating the shingle pairs in their prefix. *Large* sets would produce too many pairs, so they
probe the posting list of each prefix shingle and keep the sets that match at least twice. The size boundary minimises
the combined cost. Every candidate pair is then verified against the full sets.

Three preprocessing steps keep the cost roughly linear in the corpus size, without introducing false negatives:

- Identical sets are deduplicated to one representative.
- Sets with too many corpus-unique shingles are pruned, as they can't reach the similarity threshold.
- Sets on a hot (very long) posting list are first compared with a leader from that list. Matches form a group, and the
  join only pairs sets from different groups, so a million near duplicates cost a million comparisons. These sets also
  carry a bitmap signature, which prunes most pairs that overlap but miss the threshold before they become candidates.

Shingles are compared by a 64-bit hash, and full sets by a 128-bit fingerprint.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    bit_count,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    floor,
    least,
    lit,
    log2,
    pmod,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from marketloom.functions.numeric import flag, coalesce_zero, integer_divide
from marketloom.llm.corpus import (
    Store,
    join_to_documents,
    hint_shuffle_hash,
    select_id_and_text,
    let,
    deduplicate_by_key,
    stored_steps,
)
from marketloom.llm.words import (
    PhraseHasher,
    Words,
    enumerate_runs,
    lengths_to_offsets,
    run_starts,
    iter_text_chunks,
)
from marketloom.operators.components import connected_components
from marketloom.operators.joins import lookup_join
from marketloom.operators.selection import first_per_key, top_per_key
from marketloom.sources.scratch import materialize

_SUBSET_SIZE = 2
# The prefix filter's sketch is long enough to contain at least 1/N of a set's required overlap.
_SCREENED_ONE_IN = 8
# Minimum number of sets on a hot posting list. After grouping, only sets from other groups count.
_CROWD = 32
_LEADERS_TRIED = 2
# Posting lists are split across tasks in chunks of this many entries.
_POSTING_CHUNK_SIZE = 256
_BITMAP_WORDS = 16
# Approximate cost of a shuffled row, in posting list comparisons. Each subset and each list probe shuffles one row.
_ROW_COST = 8


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 75,
    boundary: int | None = None,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_shingles``, ``component_id`` and ``copy_of``.

    A document's shingle set is its distinct n-grams of ``shingle_words`` words after ASCII lowercasing; a shorter text
    is a single shingle. Two documents match if their Jaccard similarity is at least ``min_percent`` percent.
    ``component_id`` is the smallest id in the connected component, and ``copy_of`` the smallest with an identical set;
    both may be the document's own id. A null text or one without words has an empty set and matches nothing. Rows with
    a null ``doc_id`` are dropped, and rows sharing an id are deduplicated by keeping the greatest text.

    Sets with at least ``boundary`` shingles count as large. It defaults to a cost-based choice and never affects
    the result.
    """
    with stored_steps(docs.sparkSession, "near_duplicates") as store:
        canonical_ids, similarity_join = _prepare_similarity_join(
            docs, shingle_words, min_percent, store
        )
        components = similarity_join.components(boundary)
        labelled = lookup_join(
            canonical_ids,
            components.withColumnRenamed("node", "copy_of"),
            "copy_of",
            salt_by="doc_id",
        )
        component_id = coalesce("component", "copy_of").alias("component_id")
        groups = labelled.select(
            "doc_id", col("size").alias("n_shingles"), component_id, "copy_of"
        )
        return materialize(groups, "near_duplicate_groups")


def similar_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 75,
    boundary: int | None = None,
) -> DataFrame:
    """Return each edge of the ``near_duplicate_groups`` graph once, as ``doc_id``, ``partner`` and ``similarity``.

    Documents with identical sets are paired with their canonical (smallest id) document at similarity 1, and only
    canonical documents are compared with each other. Hot posting lists are not grouped, so n near duplicates produce
    up to n * (n - 1) / 2 rows. Intended for analysing the matches.
    """
    with stored_steps(docs.sparkSession, "similar_pairs") as store:
        canonical_ids, similarity_join = _prepare_similarity_join(
            docs, shingle_words, min_percent, store
        )
        exact_pairs = canonical_ids.filter(col("doc_id") != col("copy_of")).select(
            "doc_id", "copy_of", lit(1.0)
        )
        return materialize(
            similarity_join.links(boundary).union(exact_pairs), "similar_pairs"
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 75
) -> DataFrame:
    """Keep the document with the smallest id in each of the ``near_duplicate_groups``, preserving all columns."""
    docs = deduplicate_by_key(docs)
    groups = near_duplicate_groups(docs, shingle_words, min_percent)
    duplicates = groups.filter(col("doc_id") != col("component_id"))
    return docs.join(
        hint_shuffle_hash(duplicates),
        docs["doc_id"] == duplicates["doc_id"],
        "left_anti",
    )


def _prepare_similarity_join(
    docs: DataFrame, shingle_words: int, min_percent: int, store: Store
) -> tuple[DataFrame, "SizeAwareJoin"]:
    """Return the ``_find_exact_duplicates`` mapping and a join over the distinct sets that pass the prefix filter."""
    if not 50 < min_percent <= 100 or shingle_words < 1:
        raise ValueError(
            "min_percent must be over 50 and at most 100, and shingle_words positive."
        )
    texts = select_id_and_text(deduplicate_by_key(docs))
    sketch_fn = partial(
        _compute_sketches, shingle_words=shingle_words, min_percent=min_percent
    )
    sketches = texts.mapInArrow(
        sketch_fn, "doc_id long, size long, fingerprint binary, lowest array<long>"
    )
    sketches = store(sketches, "sketches")
    canonical_ids = store(_find_exact_duplicates(sketches, store), "copies")
    distinct_sketches = sketches.join(
        canonical_ids.filter(col("doc_id") == col("copy_of")).select("doc_id"), "doc_id"
    )
    candidate_docs = texts.join(
        hint_shuffle_hash(
            store(_apply_prefix_filter(distinct_sketches, min_percent), "contenders")
        ),
        "doc_id",
        "left_semi",
    )
    shingle_fn = partial(_sets, shingle_words=shingle_words)
    shingle_sets = candidate_docs.mapInArrow(
        shingle_fn, "doc_id long, size long, shingles array<long>"
    )
    return canonical_ids, SizeAwareJoin(store(shingle_sets, "sets"), min_percent, store)


def _build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text in ascending order."""
    words = Words(pc.ascii_lower(texts))
    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    row_indices, positions = enumerate_runs(shingle_counts)
    starts = words.offsets[row_indices] + positions
    hashes = PhraseHasher(words)(
        starts, np.minimum(starts + shingle_words, words.offsets[row_indices + 1])
    )
    sorted_hashes = map(
        np.sort, np.split(hashes, lengths_to_offsets(shingle_counts)[1:-1])
    )
    return [shingles[run_starts(shingles)] for shingles in sorted_hashes]


def _sets(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        shingle_sets = pa.array(
            _build_shingle_sets(chunk["text"], shingle_words), pa.list_(pa.int64())
        )
        sizes = shingle_sets.value_lengths().cast(pa.int64())
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "size": sizes, "shingles": shingle_sets}
        )


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], shingle_words: int, min_percent: int
) -> Iterator[pa.RecordBatch]:
    """Yield each set's size, fingerprint and k ``lowest`` hashes, where k exceeds the number a similar set may lack."""
    for chunk in iter_text_chunks(batches):
        shingle_sets = _build_shingle_sets(chunk["text"], shingle_words)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        min_overlaps = -(-sizes * min_percent // 100)
        prefix_lengths = sizes - min_overlaps - (-min_overlaps // _SCREENED_ONE_IN)
        lowest_hashes = [
            shingles[:length]
            for shingles, length in zip(shingle_sets, prefix_lengths, strict=True)
        ]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "size": sizes,
                "fingerprint": pa.array(
                    map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
                ),
                "lowest": pa.array(lowest_hashes, pa.list_(pa.int64())),
            }
        )


def _find_exact_duplicates(sketches: DataFrame, store: Store) -> DataFrame:
    """Map each ``doc_id`` to its ``size`` and ``copy_of``, the smallest id with an identical non-empty set."""
    fingerprints = sketches.select("doc_id", "size", "fingerprint")
    by_fingerprint = fingerprints.filter(col("size") > 0).groupBy("fingerprint")
    canonical_ids = by_fingerprint.agg(
        F.min("doc_id").alias("copy_of"), F.count("*").alias("copies")
    ).filter(col("copies") > 1)
    joined = lookup_join(
        fingerprints, store(canonical_ids, "firsts"), "fingerprint", salt_by="doc_id"
    )
    return joined.select(
        "doc_id", "size", coalesce("copy_of", "doc_id").alias("copy_of")
    )


def _apply_prefix_filter(sketches: DataFrame, min_percent: int) -> DataFrame:
    """Return the ids of the sets that could be similar to another set.

    The smallest hashes shared by two similar sets appear in both ``lowest`` arrays. A set can therefore be pruned if
    too many of its ``lowest`` hashes occur in no other sketch for it to reach the required overlap.
    """
    by_shingle = sketches.select("doc_id", explode("lowest").alias("shingle")).groupBy(
        "shingle"
    )
    singletons = by_shingle.agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("holders")
    ).filter(col("holders") == 1)
    doc_stats = join_to_documents(
        sketches.select("doc_id", "size"),
        singletons.groupBy("doc_id").agg(F.count("*").alias("unshared")),
    )
    max_overlap = col("size") - coalesce("unshared", lit(0))
    return doc_stats.filter(
        (max_overlap >= _SUBSET_SIZE) & (100 * max_overlap >= min_percent * col("size"))
    ).select("doc_id")


def _bitmap() -> Column:
    """Build a set's signature: its ``unshared`` count, and bitmap ``words`` where each shared shingle flips one bit."""

    def build_word(word_index: Column) -> Column:
        word_shingles = F.filter(
            "shared",
            lambda shingle: pmod(shiftright(shingle, 6), lit(_BITMAP_WORDS))
            == word_index,
        )
        one = lit(1).cast("long")
        masks = transform(
            word_shingles,
            lambda shingle: call_function(
                "shiftleft", one, shingle.bitwiseAND(63).cast("int")
            ),
        )
        return aggregate(
            masks, lit(0).cast("long"), lambda acc, mask: acc.bitwiseXOR(mask)
        )

    words = transform(sequence(lit(0), lit(_BITMAP_WORDS - 1)), build_word)
    return struct(
        (col("size") - F.size("shared")).alias("unshared"), words.alias("words")
    )


def _hamming_lower_bound(left: Column, right: Column) -> Column:
    """Return a lower bound on the Hamming distance of two sets from their bitmaps, or 0 if either bitmap is null."""
    differing_bits = (
        bit_count(left["words"][n].bitwiseXOR(right["words"][n]))
        for n in range(_BITMAP_WORDS)
    )
    return coalesce_zero(sum(differing_bits, left["unshared"] + right["unshared"]))


def choose_size_boundary(costs: list[tuple[int, float, float]]) -> int:
    """Return the set size at which to switch to list scans, given each bucket's (max size, subset cost, scan cost)."""
    costs = sorted(costs)
    extra_costs = accumulate(
        (subset_cost - scan_cost for _, subset_cost, scan_cost in costs), initial=0
    )
    return min(zip(extra_costs, [0, *(size + 1 for size, _, _ in costs)], strict=True))[
        1
    ]


class SizeAwareJoin:
    """Similarity self-join of distinct ``shingle_sets``, each with a ``doc_id``, ``size`` and ``shingles`` array.

    A set has one *posting* in the inverted index per prefix shingle. It holds ``doc_id``, ``size``, ``shingle``, the
    shingle's ``position`` in the set, the set's ``group``, the posting list's ``length``, and the number of other
    groups (``other_groups``) and their postings (``others``) that a scan would visit. The smaller set of a pair needs a
    shorter prefix, the indexing prefix, so a scan only visits postings within it.
    """

    def __init__(self, shingle_sets: DataFrame, min_percent: int, store: Store):
        self._percent, self._store = min_percent, store
        self._sets = store(self._rarest_first(shingle_sets), "ordered_sets")

    def components(self, boundary: int | None = None) -> DataFrame:
        """Return each matched set as ``node``, with the smallest id in its connected component as ``component``."""
        postings, leader_edges = self._group_crowds()
        return connected_components(
            self._join(postings, boundary).unionByName(leader_edges),
            "doc_id",
            "partner",
        )

    def links(self, boundary: int | None = None) -> DataFrame:
        """Return each similar (``doc_id``, ``partner``) pair once, with its ``similarity``."""
        return self._join(
            self._counted(self._prefixes(self._sets, col("doc_id"))), boundary
        )

    def _join(self, postings: DataFrame, boundary: int | None) -> DataFrame:
        """Return all similar pairs of sets from different groups."""
        is_small = col("size") < (
            self._choose_boundary(postings) if boundary is None else boundary
        )
        subsets = self._store(self._subsets(postings.filter(is_small)), "subsets")
        small_pairs = self._meetings(subsets, subsets).distinct()
        large_pairs = (
            self._meetings(postings.filter(~is_small), postings)
            .groupBy("doc_id", "partner")
            .count()
        )
        candidates = small_pairs.unionByName(
            large_pairs.filter(col("count") >= _SUBSET_SIZE).drop("count")
        )
        return self._verified(candidates)

    @staticmethod
    def _choose_boundary(postings: DataFrame) -> int:
        """Choose the boundary by comparing subset enumeration and scan costs, with four buckets per size doubling."""
        set_stats = postings.groupBy("doc_id", "size").agg(
            F.count("*").alias("lists"), F.sum("other_groups").alias("scans")
        )
        bucket_costs = set_stats.groupBy(floor(4 * log2("size")).alias("class")).agg(
            F.max("size"),
            F.sum(col("lists") * (col("lists") - 1) / 2 * _ROW_COST),
            F.sum(col("lists") * _ROW_COST + col("scans").cast("double")),
        )
        return choose_size_boundary(
            [tuple(row) for row in bucket_costs.drop("class").collect()]
        )

    def _rarest_first(self, shingle_sets: DataFrame) -> DataFrame:
        """Return each set's ``size``, its ``shared`` shingles by ascending frequency, and the count of ``rare`` ones.

        Shingles unique to the set are omitted but would sort first. Sets whose prefix extends past the rare shingles
        also get a ``bitmap``.
        """
        postings = shingle_sets.select(
            "doc_id", "size", explode("shingles").alias("shingle")
        )
        doc_frequencies = self._store(
            postings.groupBy("shingle").count().filter(col("count") > 1), "holders"
        )
        return (
            lookup_join(postings, doc_frequencies, "shingle", "inner", salt_by="doc_id")
            .groupBy("doc_id", "size")
            .agg(
                sort_array(collect_list(struct("count", "shingle")))["shingle"].alias(
                    "shared"
                ),
                count_if(col("count") < _CROWD).alias("rare"),
            )
            .filter(100 * F.size("shared").cast("long") >= self._percent * col("size"))
            .withColumn("bitmap", when(col("rare") < self._prefix_length(), _bitmap()))
        )

    def _prefix_length(self) -> Column:
        """Count the shared shingles in a set's prefix, whose length is the number a similar set may lack plus two."""
        return (
            F.size("shared")
            - ceil(col("size") * self._percent / 100).cast("int")
            + _SUBSET_SIZE
        )

    def _prefixes(self, shingle_sets: DataFrame, group: Column) -> DataFrame:
        """Explode each set's prefix into one posting per shingle, without posting list statistics."""
        prefix = posexplode(F.slice("shared", 1, self._prefix_length())).alias(
            "place", "shingle"
        )
        unshared_count = (col("size") - F.size("shared")).alias("unshared")
        position_cols = {
            "position": col("unshared") + col("place"),
            "is_common": col("place") >= col("rare"),
        }
        postings = shingle_sets.select(
            "doc_id",
            "size",
            "bitmap",
            group.alias("group"),
            unshared_count,
            "rare",
            prefix,
        )
        return postings.withColumns(position_cols).drop("unshared", "rare", "place")

    def _group_crowds(self) -> tuple[DataFrame, DataFrame]:
        """Group the sets on hot posting lists, and return the postings and the edges that formed the groups.

        Repeats with new leaders while hot lists would dominate the join and each round at least halves their cost.
        """
        hot_postings = self._prefixes(self._sets, col("doc_id")).filter("is_common")
        edges = self._verified(self._with_leaders(hot_postings, 0))
        previous_cost = math.inf
        for attempt in count(1):
            groups = connected_components(edges, "doc_id", "partner").withColumnRenamed(
                "node", "doc_id"
            )
            grouped_postings = self._prefixes(
                join_to_documents(self._sets, groups), coalesce("component", "doc_id")
            )
            postings = self._counted(
                self._store(grouped_postings.drop("is_common"), "prefixes")
            )
            cost, posting_count = postings.agg(
                coalesce_zero(F.sum(col("others").cast("double"))), F.count("*")
            ).first()
            if cost <= _CROWD * posting_count or cost > previous_cost / 2:
                break
            new_edges = self._verified(
                self._with_leaders(postings.filter(col("others") >= _CROWD), attempt)
            )
            if new_edges.isEmpty():
                break
            edges = edges.unionByName(new_edges)
            previous_cost = cost
        return postings, edges

    def _counted(self, postings: DataFrame) -> DataFrame:
        """Add posting list statistics to each posting, and drop lists that can't produce a cross-group pair."""
        indexed_count = count_if(self._reach() >= col("size")).alias("own_early")
        group_stats = self._store(
            postings.groupBy("shingle", "group").agg(
                F.count("*").alias("own"), indexed_count
            ),
            "list_parts",
        )
        has_indexed = flag(col("own_early") > 0)
        list_stats = group_stats.groupBy("shingle").agg(
            F.sum("own").alias("length"),
            F.sum("own_early").alias("early"),
            F.count("*").alias("groups"),
            F.sum(has_indexed).alias("early_groups"),
        )
        list_stats = list_stats.filter((col("groups") > 1) & (col("early") > 0))
        group_stats = lookup_join(
            group_stats, list_stats, "shingle", "inner", salt_by="group"
        ).select(
            "shingle",
            "group",
            "length",
            (col("early") - col("own_early")).alias("others"),
            (col("early_groups") - has_indexed).alias("other_groups"),
        )
        return self._store(
            lookup_join(
                postings, group_stats, ["shingle", "group"], "inner", salt_by="doc_id"
            ),
            "entries",
        )

    def _reach(self) -> Column:
        """Return the maximum size of a similar set whose second shared shingle is this posting (positional filter)."""
        max_overlap = col("size") - col("position") + _SUBSET_SIZE - 1
        return integer_divide(
            max_overlap * (100 + self._percent), lit(self._percent)
        ) - col("size")

    def _with_leaders(self, postings: DataFrame, attempt: int) -> DataFrame:
        """Pair each set with the most frequent leaders of its posting lists.

        On the first attempt, a list's leader is the set with the fewest rarer shingles, which among near duplicates is
        the one closest to the original. Later attempts pick a pseudorandom leader.
        """
        sort_key = (
            col("position")
            if attempt == 0
            else xxhash64("doc_id", "shingle", lit(attempt))
        )
        leaders = first_per_key(postings, ["shingle"], [sort_key, "doc_id"])
        leaders = leaders.select(
            "shingle",
            col("doc_id").alias("partner"),
            col("group").alias("partner_group"),
        )
        with_leaders = lookup_join(
            postings, leaders, "shingle", "inner", salt_by="doc_id"
        )
        leader_counts = (
            with_leaders.filter(col("group") != col("partner_group"))
            .groupBy("doc_id", "partner")
            .count()
        )
        top_leaders = top_per_key(
            leader_counts,
            ["doc_id"],
            [desc("count"), xxhash64("doc_id", "partner")],
            _LEADERS_TRIED,
        )
        return top_leaders.select("doc_id", "partner")

    def _subsets(self, postings: DataFrame) -> DataFrame:
        """Build a posting for each shingle pair in a prefix, keyed by the pair's hash, at the later position."""
        prefix = sort_array(
            collect_list(struct("position", "shingle", "length"))
        ).alias("prefix")
        prefixes = postings.groupBy("doc_id", "size", "bitmap", "group").agg(prefix)
        exploded = prefixes.select("*", posexplode("prefix").alias("place", "later"))
        return exploded.withColumn(
            "earlier", explode(F.slice("prefix", 1, col("place")))
        ).select(
            "doc_id",
            "size",
            "bitmap",
            "group",
            "later.position",
            xxhash64("earlier.shingle", "later.shingle").alias("shingle"),
            least("earlier.length", "later.length").alias("length"),
        )

    def _meetings(
        self, probe_postings: DataFrame, index_postings: DataFrame
    ) -> DataFrame:
        """Return a (``doc_id``, ``partner``) row per posting list that a probe set shares with a smaller candidate.

        Probes are joined to a list's groups first and then to their members. This skips the probe's own group and any
        group whose members are all ruled out by the size and positional filters.
        """
        max_match_size = self._reach()
        num_chunks = ceil(col("length") / _POSTING_CHUNK_SIZE)
        members = index_postings.filter(max_match_size >= col("size")).select(
            "shingle",
            num_chunks.alias("parts"),
            col("group").alias("partner_group"),
            col("doc_id").alias("partner"),
            col("size").alias("partner_size"),
            col("bitmap").alias("partner_bitmap"),
            least(
                max_match_size, integer_divide(100 * col("size"), lit(self._percent))
            ).alias("partner_reach"),
        )
        groups = members.groupBy("shingle", "parts", "partner_group").agg(
            F.min("partner_size").alias("partner_size"),
            F.max("partner_reach").alias("partner_reach"),
            when(F.count("*") == 1, F.min("partner_bitmap")).alias("partner_bitmap"),
        )
        size = col("size")
        partner_size = col("partner_size")
        is_candidate = size.between(partner_size, col("partner_reach")) & (
            partner_size <= col("reach")
        )
        min_distance = _hamming_lower_bound(col("bitmap"), col("partner_bitmap"))
        is_candidate &= min_distance * (100 + self._percent) <= (
            size + partner_size
        ) * (100 - self._percent)
        return (
            probe_postings.withColumns(
                {"part": pmod(xxhash64("doc_id"), num_chunks), "reach": max_match_size}
            )
            .join(
                groups.withColumn("part", explode(sequence(lit(0), col("parts") - 1))),
                ["shingle", "part"],
            )
            .filter(is_candidate & (col("group") != col("partner_group")))
            .drop("partner_size", "partner_reach", "partner_bitmap")
            .join(members, ["shingle", "partner_group"])
            .filter(
                is_candidate
                & ((partner_size < size) | (col("partner") < col("doc_id")))
            )
            .select("doc_id", "partner")
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Return the (``doc_id``, ``partner``) pairs whose full sets meet the threshold, with their ``similarity``."""
        candidates = self._store(candidates, "candidates")
        partners = self._sets.drop("rare", "bitmap").toDF(
            "partner", "partner_size", "partner_shared"
        )
        pairs = lookup_join(
            candidates, self._sets, "doc_id", "inner", salt_by="partner"
        )
        pairs = lookup_join(
            pairs, partners, "partner", "inner", salt_by="doc_id", keys_from=candidates
        )
        overlap = F.size(array_intersect("shared", "partner_shared")).cast("long")

        def compute_jaccard(overlap: Column) -> Column:
            union_size = col("size") + col("partner_size") - overlap
            return when(
                100 * overlap >= self._percent * union_size, overlap / union_size
            )

        scored_pairs = pairs.select(
            "doc_id", "partner", let(overlap, compute_jaccard).alias("similarity")
        )
        return self._store(scored_pairs, "scored_pairs").dropna()
