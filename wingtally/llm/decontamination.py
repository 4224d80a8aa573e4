"""Detect benchmark contamination using size-partitioned MinHash containment, in pure Spark SQL.

The Jaccard similarity of a short item and a long document is near zero even if the item is quoted in
full, so only items are sketched. An item's bottom-k MinHash sketch (its smallest shingle hashes) is a
uniform sample of its shingles, so the fraction of the sketch found in a document estimates containment.

Items are partitioned by shingle count. Each partition uses the sketch length its largest item needs to
guarantee no false negatives, so short items need few index entries. Every document shingle is looked up
in the sketch index, and candidate pairs are then verified against the exact shingle text.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_sort,
    ceil,
    col,
    collect_set,
    count,
    explode,
    floor,
    least,
    lit,
    log2,
    lower,
    md5,
    regexp_extract_all,
    sequence,
    size,
    split,
    transform,
    unhex,
    xxhash64,
)

from wingtally.dataflow import evaluate_once, lookup_join
from wingtally.llm.frames import (
    select_texts_with_id,
    keep_documents,
    settle,
    exclude_documents,
)

_WORD = r"[\p{L}\p{M}\p{N}]+"
# Extra sketch values beyond the number a match may be missing. Higher values yield fewer false-positive candidates.
_SPARE_VALUES = 4


def _with_words(rows: DataFrame) -> DataFrame:
    words = regexp_extract_all(lower("text"), lit(_WORD), 0)
    return evaluate_once(rows, "words", words).drop("text")


def _explode_shingles(texts: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Return ``doc_id`` and ``shingle`` (an array of words) for every word n-gram whose length is in ``widths``."""
    with_width = _with_words(texts).withColumn(
        "width", explode(lit(list(widths)).cast("array<int>"))
    )
    starts = explode(sequence(lit(1), size("words") - col("width") + 1))
    with_start = with_width.where(size("words") >= col("width")).withColumn(
        "start", starts
    )
    return with_start.select(
        "doc_id", F.slice("words", "start", "width").alias("shingle")
    )


def _max_missing_shingles(n_shingles: Column, percent: int) -> Column:
    return floor(n_shingles.cast("long") * (100 - percent) / 100)


def sketch_items(
    items: DataFrame, shingle_words: int = 5, percent: int = 75
) -> DataFrame:
    """Compute ``shingles``, ``size_class``, ``sketch`` and ``min_hits`` for each distinct item that has words.

    Items in size class c have at most 2**c shingles. A document containing ``percent`` of an item's shingles
    always matches at least ``min_hits`` sketch values. ``wording`` is a hash of the item's normalized words.
    """
    tokenized = (
        _with_words(items.select("item_id", col("text").cast("string")))
        .where(size("words") > 0)
        .distinct()
    )
    width = least(size("words"), lit(shingle_words))
    starts = sequence(lit(1), size("words") - width + 1)
    shingles = array_distinct(
        transform(starts, lambda start: array_join(F.slice("words", start, width), " "))
    )
    hashes = array_sort(
        transform("shingles", lambda shingle: xxhash64(split(shingle, " ")))
    )
    sketch_length = (
        _max_missing_shingles(F.pow(lit(2), "size_class"), percent) + _SPARE_VALUES
    )
    return (
        evaluate_once(tokenized, "shingles", shingles)
        .withColumns({"wording": unhex(md5(array_join("words", " "))), "width": width})
        .withColumn("size_class", ceil(log2(size("shingles"))))
        .withColumn("sketch", F.slice(hashes, 1, sketch_length.cast("int")))
        .withColumn(
            "min_hits",
            size("sketch") - _max_missing_shingles(size("shingles"), percent),
        )
        .drop("words")
    )


def _find_candidates(
    texts: DataFrame, unique_items: DataFrame, widths: Sequence[int]
) -> DataFrame:
    index = unique_items.select("wording", "min_hits", explode("sketch").alias("value"))
    probes = _explode_shingles(texts, widths).select(
        "doc_id", xxhash64("shingle").alias("value")
    )
    hits = lookup_join(probes, index, "value").groupBy("doc_id", "wording", "min_hits")
    hit_counts = hits.agg(size(collect_set("value")).alias("hits"))
    return hit_counts.where(col("hits") >= col("min_hits")).select("doc_id", "wording")


def find_contamination(
    documents: DataFrame, items: DataFrame, shingle_words: int = 5, percent: int = 75
) -> DataFrame:
    """Find every (document, item) pair where the document contains at least ``percent`` of the item's shingles.

    ``items`` must have ``item_id`` and ``text``. Returns ``doc_id``, ``item_id``, ``n_shared``, ``n_shingles``
    (of the item) and ``containment``.

    Words are lowercased runs of letters and digits, so matching ignores case, spacing and punctuation. An item
    with fewer than ``shingle_words`` words is a single shingle. Texts that are null or have no words never
    match, and documents with a null id are ignored. Duplicate rows count once. Texts that share a ``doc_id``
    are treated as one document, while texts that share an ``item_id`` (including null) remain separate items.
    Empty input returns no rows.
    """
    if not 0 < percent <= 100 or shingle_words < 1:
        raise ValueError("percent must be 1 to 100 and shingle_words at least 1")
    texts = select_texts_with_id(documents)
    sketches = settle(sketch_items(items, shingle_words, percent))
    unique_items = settle(sketches.drop("item_id").dropDuplicates(["wording"]))
    widths = [row.width for row in unique_items.select("width").distinct().collect()]
    candidates = settle(_find_candidates(texts, unique_items, widths))

    item_shingles = unique_items.select(
        "wording",
        size("shingles").alias("n_shingles"),
        explode("shingles").alias("shingle"),
    )
    doc_shingles = _explode_shingles(keep_documents(texts, candidates), widths)
    doc_shingles = doc_shingles.select(
        "doc_id", array_join("shingle", " ").alias("shingle")
    )
    # Avoid a semi join: Catalyst would push it below the slice and shuffle the full word array with each shingle.
    doc_shingles = lookup_join(
        doc_shingles, settle(item_shingles.select("shingle").distinct()), "shingle"
    )
    overlaps = (
        lookup_join(candidates, item_shingles, "wording")
        .join(doc_shingles, ["doc_id", "shingle"], "left_semi")
        .groupBy("doc_id", "wording", "n_shingles")
        .agg(count("*").alias("n_shared"))
        .where(
            col("n_shingles") - col("n_shared")
            <= _max_missing_shingles(col("n_shingles"), percent)
        )
    )
    containment = (col("n_shared") / col("n_shingles")).alias("containment")
    matches = lookup_join(overlaps, sketches.select("wording", "item_id"), "wording")
    return matches.select(
        "doc_id", "item_id", "n_shared", col("n_shingles").cast("long"), containment
    )


def remove_contaminated(
    documents: DataFrame, items: DataFrame, shingle_words: int = 5, percent: int = 75
) -> DataFrame:
    """Drop the documents flagged by :func:`find_contamination`, preserving all columns."""
    return exclude_documents(
        documents, find_contamination(documents, items, shingle_words, percent)
    )
