"""Cluster near-duplicate documents by exact Jaccard similarity, using a token-group matrix.

Tokens are word shingles. The similarity join has four steps, none of which introduces false negatives:

1. Deduplicate identical sets to one representative document. Prune sets with too many unique shingles to
   be similar to any other set, which eliminates most of a corpus.
2. Partition the remaining documents into groups of similar documents. A document is attached to a leader
   only by a verified match, so each group is connected and pairs within it need no comparison.
3. Store each group's token union in pages of bounded size. The pages are the rows of the matrix, and its
   columns give each token's frequency across groups.
4. Query the matrix with every document. Its rarest tokens select the candidate groups, and its overlap with
   a page's union is an upper bound on its overlap with each member. Pages whose bound is too low are skipped.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    exists,
    explode,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from wingtally.llm.components import connected_components, relabel
from wingtally.llm.frames import (
    select_texts_with_id,
    keep_documents,
    settle,
    exclude_documents,
)
from wingtally.llm.shingles import count_unshared_shingles, build_shingle_sets

# Number of smallest shingle hashes per document that are used as blocking keys to find group leaders.
_NUM_ANCHORS = 8


@dataclass(frozen=True)
class _JaccardThreshold:
    """Predicates for a Jaccard similarity threshold, given as a percentage and checked with integer arithmetic."""

    percent: int

    def reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return (
            overlap.cast("long") * (100 + self.percent)
            >= (size + other_size) * self.percent
        )

    def reachable(
        self, max_overlap: Column, size: Column, min_other_size: Column
    ) -> Column:
        """Check whether two sets that share at most ``max_overlap`` tokens can still meet the threshold."""
        return self.reached(max_overlap, size, greatest(max_overlap, min_other_size))

    def linked(self, shingles: Column, other: Column) -> Column:
        size = F.size(shingles).cast("long")
        other_size = F.size(other).cast("long")
        passes_size_filter = self.reached(least(size, other_size), size, other_size)
        return passes_size_filter & self.reached(
            F.size(array_intersect(other, shingles)), size, other_size
        )


def _candidate_sets(
    texts: DataFrame, sets: DataFrame, width: int, threshold: _JaccardThreshold
) -> DataFrame:
    """Return ``shingles`` and ``rarity`` (fraction of unshared shingles) for representatives that could match."""
    unshared_counts = count_unshared_shingles(
        texts, width, sets.agg(F.sum("size")).first()[0] or 0
    )
    n_unshared = when(col("one_text"), coalesce("n_private", lit(0))).otherwise(0)
    candidates = settle(
        sets.where((col("doc_id") == col("component_id")) & (col("size") > 0))
        .join(unshared_counts, "doc_id", "left")
        .where(threshold.reachable(col("size") - n_unshared, col("size"), lit(0)))
        .select("doc_id", "fingerprint", (n_unshared / col("size")).alias("rarity"))
    )
    shingled = build_shingle_sets(keep_documents(texts, candidates), width)
    row_number = F.row_number().over(
        Window.partitionBy("doc_id", "fingerprint").orderBy("size")
    )
    deduplicated = shingled.withColumn("copy", row_number).where("copy = 1")
    return settle(
        deduplicated.join(candidates, ["doc_id", "fingerprint"]).select(
            "doc_id", "size", "rarity", "shingles"
        )
    )


def _find_group_roots(members: DataFrame, threshold: _JaccardThreshold) -> DataFrame:
    """Group documents by linking each to its anchors' leaders (lowest ``rarity``) when they meet the threshold."""
    anchors = members.select(
        "doc_id",
        "size",
        "rarity",
        explode(F.slice("shingles", 1, _NUM_ANCHORS)).alias("anchor"),
    )
    leaders = settle(
        anchors.groupBy("anchor").agg(
            F.min(struct("rarity", "doc_id", "size")).alias("leader")
        )
    )
    sizes = col("size"), col("leader.size")
    candidate_pairs = (
        anchors.join(leaders, "anchor")
        .where(
            (col("doc_id") != col("leader.doc_id"))
            & threshold.reached(least(*sizes), *sizes)
        )
        .select(col("doc_id").alias("a"), col("leader.doc_id").alias("b"))
        .distinct()
        .join(members.select(col("doc_id").alias("a"), "shingles"), "a")
        .join(
            members.select(col("doc_id").alias("b"), col("shingles").alias("other")),
            "b",
        )
    )
    return connected_components(
        candidate_pairs.where(threshold.linked(col("shingles"), col("other")))
    )


def _token_group_matrix(
    members: DataFrame, membership: DataFrame, page_tokens: int
) -> DataFrame:
    """Build one row per ``group_id`` and ``page``, with its shingle ``sets``, their ``union`` and ``least_size``."""
    page_counts = membership.groupBy("group_id").agg(
        ceil(F.sum("size") / page_tokens).alias("pages")
    )
    page = pmod(xxhash64("doc_id"), "pages").alias("page")
    page_assignments = membership.join(settle(page_counts), "group_id").select(
        "doc_id", "group_id", page
    )
    return settle(
        members.join(page_assignments, "doc_id")
        .groupBy("group_id", "page")
        .agg(collect_list("shingles").alias("sets"), F.min("size").alias("least_size"))
        .withColumn("union", array_distinct(flatten("sets")))
    )


def _candidate_groups(
    members: DataFrame,
    membership: DataFrame,
    matrix: DataFrame,
    threshold: _JaccardThreshold,
) -> DataFrame:
    """Find, for each document, the other groups that may contain a similar set of equal or smaller size.

    Returns ``doc_id``, ``home`` (the document's own group) and the candidate ``group_id``.

    Uses prefix filtering. Tokens are ordered from rare to common, and ``rest`` is the length of a document's
    suffix starting at a given token. The overlap of two sets is bounded by either suffix length at their first
    common token. For the smaller of two similar sets, that suffix must be long enough to meet the threshold
    against a set of its own size, so only a few of its tokens need to be indexed.
    """
    cells = matrix.select("group_id", explode("union").alias("token"))
    spans_groups = (F.min("group_id") < F.max("group_id")).alias("spans_groups")
    token_counts = (
        cells.groupBy("token")
        .agg(count("*").alias("holders"), spans_groups)
        .where("spans_groups")
    )
    tokens = members.select("doc_id", "size", explode("shingles").alias("token"))
    size, suffix_length = col("size"), col("rest")
    probes = settle(
        tokens.join(settle(token_counts.select("token", "holders")), "token")
        .withColumn(
            "rest",
            F.row_number().over(
                Window.partitionBy("doc_id").orderBy(desc("holders"), "token")
            ),
        )
        .where(threshold.reachable(suffix_length, size, lit(0)))
        .join(membership.select("doc_id", col("group_id").alias("home")), "doc_id")
    )
    prefix_index = settle(
        probes.where(threshold.reached(suffix_length, size, size))
        .groupBy("token", col("home").alias("group_id"))
        .agg(F.min(size).alias("least_size"), F.max(suffix_length).alias("most_rest"))
    )
    return settle(
        probes.join(prefix_index, "token")
        .where((col("home") != col("group_id")) & (col("least_size") <= size))
        .where(
            threshold.reachable(
                least(suffix_length, "most_rest"), size, col("least_size")
            )
        )
        .select("doc_id", "home", "group_id")
        .distinct()
    )


def _verify_group_links(
    candidates: DataFrame,
    members: DataFrame,
    pages: DataFrame,
    threshold: _JaccardThreshold,
) -> DataFrame:
    """Return the (``home``, ``group_id``) pairs where a candidate document matches a set in one of ``pages``."""
    shingles = col("shingles")
    max_overlap = F.size(array_intersect("union", shingles))
    may_match = exists(
        array(max_overlap),
        lambda n: threshold.reachable(n, col("size"), col("least_size")),
    )
    has_match = exists("sets", lambda other: threshold.linked(shingles, other))
    candidate_pages = candidates.join(members, "doc_id").join(pages, "group_id")
    return settle(
        candidate_pages.where(when(may_match, has_match))
        .select("home", "group_id")
        .distinct()
    )


def cluster_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    percent: int = 75,
    page_tokens: int = 1 << 15,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the document's connected component.

    Text is split on ASCII whitespace, and only A-Z is lowercased. Each document is represented by its set of
    distinct shingles; a text with fewer than ``shingle_words`` words is a single shingle. Two documents are
    linked if their Jaccard similarity is at least ``percent``. Texts that are null or have no words have an
    empty set and never match. Rows with a null id are ignored. Rows that share an id produce one output row,
    using the smallest set if their sets differ.
    """
    if not 0 < percent <= 100 or shingle_words < 1:
        raise ValueError("percent must be 1 to 100 and shingle_words at least 1")
    texts = select_texts_with_id(documents)
    threshold = _JaccardThreshold(percent)
    sets = _assign_set_representatives(texts, shingle_words)
    members = _candidate_sets(texts, sets, shingle_words, threshold)
    groups = _find_group_roots(members, threshold)
    membership = settle(
        relabel(
            members.selectExpr("doc_id", "size", "doc_id AS group_id"),
            "group_id",
            groups,
        )
    )
    matrix = _token_group_matrix(members, membership, page_tokens)
    candidates = _candidate_groups(members, membership, matrix, threshold)

    # One link is enough to merge two groups, so checking page 0 first often avoids scanning the remaining pages.
    first_page_links = _verify_group_links(
        candidates, members, matrix.where("page = 0"), threshold
    )
    symmetric_links = first_page_links.union(
        first_page_links.select("group_id", "home")
    )
    unresolved = candidates.join(symmetric_links, ["home", "group_id"], "left_anti")
    remaining_links = _verify_group_links(
        unresolved, members, matrix.where("page > 0"), threshold
    )

    roots = connected_components(
        groups.union(first_page_links).union(remaining_links).toDF("a", "b")
    )
    return relabel(
        sets.select("doc_id", col("size").alias("n_shingles"), "component_id"),
        "component_id",
        roots,
    )


def _assign_set_representatives(texts: DataFrame, width: int) -> DataFrame:
    """Return each id's set ``size``, ``fingerprint`` and ``component_id`` (the smallest id with the same set)."""
    set_key = struct("size", "fingerprint")
    sets = settle(
        build_shingle_sets(texts, width, with_shingles=False)
        .groupBy("doc_id")
        .agg(
            F.min(set_key).alias("set"),
            (F.min(set_key) == F.max(set_key)).alias("one_text"),
        )
        .select("doc_id", "set.*", "one_text")
    )
    counts = (
        sets.where("size > 0")
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("first"), count("*").alias("n"))
    )
    with_first_id = sets.join(settle(counts.where("n > 1")), "fingerprint", "left")
    return settle(
        with_first_id.select(
            *sets.columns, coalesce("first", "doc_id").alias("component_id")
        )
    )


def remove_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, percent: int = 75
) -> DataFrame:
    """Keep the rows that have the smallest id in their cluster or a null id, preserving all columns."""
    clusters = cluster_near_duplicates(documents, shingle_words, percent)
    return exclude_documents(
        documents, clusters.where(col("doc_id") != col("component_id"))
    )
