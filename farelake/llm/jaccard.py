"""Group near-duplicate documents using an exact Jaccard similarity join on word shingles.

Prefix filtering: two sets with enough overlap share a token in their prefixes under any token
ordering. Here a pair must pass this filter under several global orderings before it is verified
(based on Rong et al., "Efficient and scalable processing of string similarity join", 2013).

1. Documents with identical sets are deduplicated. Every ordering starts with the shingles unique
   to one set, so a set whose prefix contains only those is pruned. This removes most documents.
2. The first ordering is by ascending frequency. Sets that share a token in that prefix, early
   enough to reach the threshold, are candidates. The other orderings are independent permutations.
3. The sets containing each token are first compared with the most central one. After that, only
   candidates in different groups are compared, so a large group costs about one pair per member.

No link that would merge two groups is missed. `jaccard_join` replaces step 3 by verifying all
candidates, so it also returns the links within groups. Shingles are compared as 64-bit hashes.
"""

from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from farelake.llm.arrays import list_array, lengths_to_offsets
from farelake.llm.components import connected_components, with_component
from farelake.llm.tasks import Columns, select_ids_and_texts, map_text_chunks
from farelake.llm.words import compute_shingle_sets
from farelake.operators.materialize import Materializer, scratch_table, workspace

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
N_ORDERINGS = 3

# The prefilter samples this multiple of the prefix length to show that a set's prefix is unshared.
_PROBE_MARGIN = Fraction(3, 2)

# For each token, sets outside its largest group are salted into buckets of about this size.
_LOT_SETS = 256

_SHINGLE_SET_SCHEMA = "doc_id long, digest binary, size long, shingles array<long>"


class NearDuplicates(NamedTuple):
    """The result of `find_near_duplicates` or `jaccard_join`.

    Attributes:
        documents: one row per input row: doc_id, n_shingles, component_id (the minimum doc_id in
            its connected component) and copy_of (the minimum doc_id with the same shingle set).
        links: verified pairs `a`, `b` of `copy_of` ids, with their `similarity`. They connect
            every group. Without `every_link`, pairs not needed for connectivity may be omitted.
    """

    documents: DataFrame
    links: DataFrame


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_similarity: float = MIN_SIMILARITY,
    orders: int = N_ORDERINGS,
    *,
    every_link: bool = False,
) -> NearDuplicates:
    """Link documents whose shingle sets have a Jaccard similarity of at least `min_similarity`.

    Sets come from `compute_shingle_sets`. A null or blank text has an empty set and no links. Rows
    with the same id belong to one group, which can be linked through any of their texts. Rows with
    a null id are excluded from matching and get a null component_id. Empty input produces empty
    output.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    threshold = Fraction(min_similarity).limit_denominator(10**6)
    texts = select_ids_and_texts(docs)
    with workspace(docs.sparkSession) as materialize:
        members, candidate_ids = _prefilter_documents(
            texts, shingle_words, threshold, materialize
        )
        sets = _build_shingle_sets(
            texts.join(candidate_ids, "doc_id", "left_semi"), shingle_words, Fraction(1)
        )
        sets = _with_prefixes(sets, threshold, orders, materialize)
        links = scratch_table(
            _find_similar_pairs(sets, threshold, every_link, materialize)
        )
    duplicate_links = members.select(
        F.col("doc_id").alias("a"), F.col("copy_of").alias("b")
    )
    components = connected_components(
        duplicate_links.unionByName(links.select("a", "b"))
    )
    documents = with_component(members, "doc_id", components)
    documents = documents.select("doc_id", "n_shingles", "component_id", "copy_of")
    return NearDuplicates(documents, links)


def jaccard_join(docs: DataFrame, **settings) -> NearDuplicates:
    """Find all links between distinct sets and add `n_links`, the count of other rows linked.

    See `find_near_duplicates` for settings and edge cases. Rows with the same `copy_of` are linked
    to each other and share their links. Exact duplicates are only counted, but n near-duplicates
    produce n² links.
    """
    documents, links = find_near_duplicates(docs, every_link=True, **settings)
    has_shingles = F.col("n_shingles") > 0
    copy_counts = (
        documents.where(has_shingles).groupBy(F.col("copy_of").alias("b")).count()
    )
    pairs = links.where("a != b").select("a", "b").distinct()
    neighbour_counts = (
        pairs.union(pairs.select("b", "a")).join(copy_counts, "b").select("a", "count")
    )
    grouped = neighbour_counts.union(copy_counts.selectExpr("b", "count - 1")).groupBy(
        F.col("a").alias("copy_of")
    )
    link_counts = scratch_table(grouped.agg(F.sum("count").alias("n_links")))
    docs_with_counts = documents.join(link_counts, "copy_of", "left").select(
        *documents.columns,
        F.zeroifnull(F.when(has_shingles, F.col("n_links"))).alias("n_links"),
    )
    return NearDuplicates(docs_with_counts, links)


def drop_near_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """Keep the rows with the minimum id in each group and rows with a null id, with all columns.

    See `find_near_duplicates` for settings. Rows with the same id and text are deduplicated.
    """
    groups = find_near_duplicates(docs, **settings).documents
    duplicate_ids = groups.where("doc_id != component_id").select("doc_id")
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    retained = rows.where(F.isnotnull("doc_id")).join(
        duplicate_ids, "doc_id", "left_anti"
    )
    deduplicated = retained.withColumn("version", F.md5("row.text")).dropDuplicates(
        ["doc_id", "version"]
    )
    return deduplicated.select("row.*").unionByName(docs.where(F.isnull("doc_id")))


def _prefilter_documents(
    texts: DataFrame, shingle_words: int, threshold: Fraction, materialize: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return each row's `n_shingles` and `copy_of`, and the ids whose prefix may share a shingle.

    Shingles in one hash range are counted exactly across all sets. This gives a lower bound on
    each set's unshared shingles, so the filter has no false negatives.
    """
    with workspace(texts.sparkSession) as materialize_temp:
        sampled_sets = materialize_temp(
            _build_shingle_sets(
                texts, shingle_words, min(_PROBE_MARGIN * (1 - threshold), 1)
            )
        )
        is_valid = F.isnotnull("doc_id") & (F.col("size") > 0)
        set_hash = F.xxhash64("digest").alias("owner")
        unshared_counts = (
            sampled_sets.select(set_hash, F.explode("shingles").alias("shingle"))
            .groupBy("shingle")
            .agg(F.min("owner").alias("owner"), F.max("owner").alias("last_owner"))
            .where("owner = last_owner")
            .groupBy("owner")
            .agg(F.count("*").alias("unshared"))
        )
        distinct_sets = materialize_temp(
            sampled_sets.where(is_valid)
            .groupBy("digest", "size")
            .agg(F.min("doc_id").alias("least_id"))
            .withColumn("owner", set_hash)
            .join(unshared_counts, "owner", "left")
        )
        copy_of = F.when(is_valid, F.col("least_id")).otherwise(F.col("doc_id"))
        members = sampled_sets.join(distinct_sets, ["digest", "size"], "left").select(
            "doc_id", F.col("size").alias("n_shingles"), copy_of.alias("copy_of")
        )
        is_candidate = F.col("size") - F.zeroifnull("unshared") >= _min_overlap(
            threshold
        )
        candidate_ids = distinct_sets.where(is_candidate).select(
            F.col("least_id").alias("doc_id")
        )
        return scratch_table(members), materialize(candidate_ids)


def _with_prefixes(
    sets: DataFrame, threshold: Fraction, orders: int, materialize: Materializer
) -> DataFrame:
    """Compute each set's `shared` shingles, rarest first, and the shared part of its `prefixes`."""
    with workspace(sets.sparkSession) as materialize_temp:
        distinct_sets = sets.where("size > 0").dropDuplicates(["doc_id", "digest"])
        sets = materialize_temp(
            distinct_sets.withColumn("set_no", F.monotonically_increasing_id())
        )
        tokens = sets.select("set_no", F.explode("shingles").alias("shingle"))
        frequencies = materialize_temp(
            tokens.groupBy("shingle").count().where("count > 1")
        )
        rarest_first = F.sort_array(F.collect_list(F.struct("count", "shingle")))[
            "shingle"
        ]
        shared = tokens.join(frequencies, "shingle").groupBy("set_no")
        shared = shared.agg(rarest_first.alias("shared"))

        def rehash_and_sort(seed: int) -> Column:
            return F.sort_array(
                F.transform("shared", lambda x: F.xxhash64(F.lit(seed), x))
            )

        prefix_length = (F.size("shared") - _min_overlap(threshold) + 1).cast("int")
        orderings = [F.col("shared"), *map(rehash_and_sort, range(1, orders))]
        prefixes = F.array(
            *(F.slice(ordering, 1, prefix_length) for ordering in orderings)
        )
        joined = shared.join(sets.select("set_no", "doc_id", "size"), "set_no")
        return materialize(
            joined.where(prefix_length > 0).withColumn("prefixes", prefixes)
        )


def _find_similar_pairs(
    sets: DataFrame, threshold: Fraction, every_link: bool, materialize: Materializer
) -> DataFrame:
    """Return all verified pairs if `every_link` is set, otherwise enough to connect every group."""
    # `rest` is an upper bound on the overlap of two sets whose first common token is this one.
    postings = materialize(
        sets.withColumn("n_shared", F.size("shared"))
        .select("*", F.posexplode(F.col("prefixes")[0]).alias("position", "token"))
        .selectExpr("token", "set_no", "doc_id", "size", "n_shared - position AS rest")
    )
    if every_link:
        singletons = postings.withColumn("component_id", F.col("set_no"))
        return _verify_candidates(
            _pair_across_groups(singletons, threshold, materialize), sets, threshold
        )
    centre_links = materialize(
        _verify_candidates(
            _pair_with_centres(postings, threshold, materialize), sets, threshold
        )
    )
    grouped = materialize(
        with_component(postings, "doc_id", connected_components(centre_links))
    )
    return centre_links.unionByName(
        _verify_candidates(
            _pair_across_groups(grouped, threshold, materialize), sets, threshold
        )
    )


def _pair_with_centres(
    postings: DataFrame, threshold: Fraction, materialize: Materializer
) -> DataFrame:
    """Pair each token's sets with the one where it appears earliest, the likely original."""
    centrality = (F.col("rest") / F.col("size")).alias("centrality")
    tie_breaker = F.bitwise_not("doc_id").alias("age")
    most_central = F.max(F.struct(centrality, tie_breaker, "set_no", "size", "rest"))
    centres = materialize(
        postings.groupBy("token")
        .agg(most_central.alias("best"))
        .select("token", "best.*")
    )
    pairs = postings.alias("a").join(centres.alias("b"), "token")
    return _filter_candidate_pairs(pairs.where("a.set_no != b.set_no"), threshold)


def _pair_across_groups(
    postings: DataFrame, threshold: Fraction, materialize: Materializer
) -> DataFrame:
    """For each token, pair the sets outside its largest group with sets from other groups."""
    n_outside_largest = F.sum("count") - F.max("count")
    multi_group_tokens = materialize(
        postings.groupBy("token", "component_id")
        .count()
        .groupBy("token")
        .agg(
            F.max_by("component_id", "count").alias("largest"),
            F.ceil(n_outside_largest / _LOT_SETS).alias("lots"),
        )
        .where("lots > 0")
    )
    members = materialize(postings.join(multi_group_tokens, "token"))
    outside_largest = members.where("component_id != largest")
    outside_largest = outside_largest.withColumn(
        "lot", F.pmod(F.xxhash64("set_no"), "lots")
    )
    replicated = members.withColumn(
        "lot", F.explode(F.sequence(F.lit(0), F.col("lots") - 1))
    )
    pairs = outside_largest.alias("a").join(replicated.alias("b"), ["token", "lot"])
    dedup_condition = "b.component_id = b.largest OR a.component_id < b.component_id"
    return _filter_candidate_pairs(pairs.where(dedup_condition), threshold)


def _filter_candidate_pairs(pairs: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the distinct pairs of postings `a` and `b` whose overlap bound meets the threshold."""
    is_candidate = _is_similar(
        F.least("a.rest", "b.rest"), F.expr("a.size + b.size"), threshold
    )
    pair_exprs = (
        "least(a.set_no, b.set_no) AS set_a",
        "greatest(a.set_no, b.set_no) AS set_b",
    )
    return pairs.where(is_candidate).selectExpr(*pair_exprs).distinct()


def _verify_candidates(
    candidates: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return candidates that meet the threshold, joining full sets only if all prefixes overlap."""

    def join_both_sides(pairs: DataFrame, *columns: str) -> DataFrame:
        for side in "ab":
            renamed = (f"{name} AS {name}_{side}" for name in columns)
            pairs = pairs.join(
                sets.selectExpr(f"set_no AS set_{side}", *renamed), f"set_{side}"
            )
        return pairs

    prefixes_overlap = F.zip_with(
        "prefixes_a", "prefixes_b", lambda a, b: F.arrays_overlap(a, b)
    )
    filtered = (
        join_both_sides(candidates, "prefixes")
        .where(F.array_min(prefixes_overlap))
        .select("set_a", "set_b")
    )
    overlap = F.size(F.array_intersect("shared_a", "shared_b"))
    total_size = F.expr("size_a + size_b")
    return (
        join_both_sides(filtered, "doc_id", "size", "shared")
        .where(_is_similar(overlap, total_size, threshold))
        .select(
            F.least("doc_id_a", "doc_id_b").alias("a"),
            F.greatest("doc_id_a", "doc_id_b").alias("b"),
            (overlap / (total_size - overlap)).alias("similarity"),
        )
    )


def _is_similar(overlap: Column, total_size: Column, threshold: Fraction) -> Column:
    overlap = overlap.cast("long")
    return (
        overlap * threshold.denominator >= (total_size - overlap) * threshold.numerator
    )


def _min_overlap(threshold: Fraction) -> Column:
    """Return the minimum overlap a set needs to match another: ceil(`size` * threshold)."""
    numerator, denominator = threshold.as_integer_ratio()
    return F.expr(f"(size * {numerator} + {denominator - 1}) DIV {denominator}")


def _build_shingle_sets(
    texts: DataFrame, shingle_words: int, share: Fraction
) -> DataFrame:
    """Compute each set's `digest`, `size` and `shingles` in the lowest `share` of hash space."""
    last_hash = int(share * (2**64 - 1)) - 2**63
    return map_text_chunks(
        texts,
        partial(_hash_shingle_sets, shingle_words, last_hash),
        _SHINGLE_SET_SCHEMA,
    )


def _hash_shingle_sets(
    shingle_words: int, last_hash: int, chunk: pa.RecordBatch
) -> Columns:
    sets = compute_shingle_sets(chunk["text"], shingle_words)
    sampled = [
        shingles[: shingles.searchsorted(last_hash, "right")] for shingles in sets
    ]
    return {
        "doc_id": chunk["doc_id"],
        "digest": list(map(xxh3_128_digest, sets)),
        "size": list(map(len, sets)),
        "shingles": list_array(
            np.concatenate(sampled), lengths_to_offsets(list(map(len, sampled)))
        ),
    }
