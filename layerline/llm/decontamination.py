"""Finds benchmark items inside documents by containment MinHash.

An item is a short set of word shingles, a document a long one, so their
Jaccard similarity says little and the document is not sketched at all: the
item's smallest shingle hashes are looked up among all of the document's.
Items are partitioned by size. A partition's sketches hold one hash more than
the shingles that a contained item of that size may lack, so every document
that contains enough of an item has at least one hash of its sketch. What is
found this way is then verified: the item's shingles, as text, are counted in
the document.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerline.llm.tables import kept, other_columns_apart, read

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
#: Sketch rows that may be broadcast: 2 million of two longs, under 100 MB. Beyond it the search shuffles.
BROADCAST_ROWS = 2_000_000


def words(text: Column) -> Column:
    """Lower-case words, as white space separates them; null gives none."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[ \t\n\x0B\f\r]+"), lambda w: w != "")


def _runs(texts: DataFrame, key: str, size: int, word: Callable[[Column], Column], run: Callable[..., Column]) -> DataFrame:
    """(``key``, ``run``) for every run of ``size`` words of every text.

    The words are zipped with themselves, shifted, so that a run is one
    element and the work stays in proportion to the text.
    """
    split = texts.select(key, F.transform(words(F.col("text")), word).alias("w")).where(F.size("w") >= size)
    count = F.size("w") - size + 1
    shifted = F.arrays_zip(*[F.slice("w", F.lit(k + 1), count).alias(f"w{k}") for k in range(size)])
    zipped = split.select(key, F.explode(shifted).alias("run"))
    return zipped.select(key, run(*[F.col("run")[f"w{k}"] for k in range(size)]).alias("run"))


def shingles(texts: DataFrame, key: str, size: int = SHINGLE_WORDS) -> DataFrame:
    """(``key``, ``shingle``): every distinct run of words, joined by blanks; none if there are fewer words."""
    return _runs(texts, key, size, lambda w: w, lambda *run: F.concat_ws(" ", *run)).withColumnRenamed("run", "shingle").distinct()


def shingle_hashes(texts: DataFrame, key: str, size: int = SHINGLE_WORDS) -> DataFrame:
    """(``key``, ``hash``) for every run of ``size`` words of every text."""
    return _runs(texts, key, size, lambda w: F.xxhash64(w), lambda *run: F.xxhash64(*run)).withColumnRenamed("run", "hash")


def item_sketches(items: DataFrame, containment: float = CONTAINMENT, size: int = SHINGLE_WORDS) -> DataFrame:
    """(``item_id``, ``hash``): the smallest hashes of each item, as many as its size partition needs."""
    sets = shingle_hashes(items, "item_id", size).groupBy("item_id").agg(F.array_sort(F.collect_set("hash")).alias("hashes"))
    largest = F.pow(F.lit(2), F.ceil(F.log2(F.size("hashes"))))
    needed = (F.floor(F.lit(1 - containment) * largest + F.lit(1e-9)) + 1).cast("int")
    return sets.select("item_id", F.explode(F.slice("hashes", F.lit(1), needed)).alias("hash"))


def find_items(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT, size: int = SHINGLE_WORDS) -> DataFrame:
    """Documents that hold at least ``containment`` of an item's shingles.

    Returns ``doc_id``, ``item_id``, ``shared``, ``item_shingles`` and
    ``containment``, once per pair. Items and documents of fewer than
    ``size`` words, null texts included, match nothing. Rows that repeat a
    doc_id are searched as one document, as are those without any.
    """
    docs, items = docs.select("doc_id", "text"), items.select("item_id", "text")
    sketches = kept(item_sketches(items, containment, size), "sketches")
    if sketches.count() <= BROADCAST_ROWS:
        sketches = F.broadcast(sketches)
    found = shingle_hashes(docs, "doc_id", size).join(sketches, "hash").select("doc_id", "item_id").distinct()
    found = kept(found, "candidates")

    wanted = found.select(F.col("doc_id").alias("_doc")).distinct()
    texts = docs.join(wanted, F.col("doc_id").eqNullSafe(F.col("_doc")), "left_semi")
    in_docs, in_items = shingles(texts, "doc_id", size), shingles(items, "item_id", size)
    sizes = in_items.groupBy("item_id").agg(F.count(F.lit(1)).alias("item_shingles"))
    shared = in_docs.join(in_items, "shingle").groupBy("doc_id", "item_id").agg(F.count(F.lit(1)).alias("shared"))
    both = shared.join(sizes, "item_id").withColumn("containment", F.col("shared") / F.col("item_shingles"))
    return both.where(F.col("containment") >= containment).select("doc_id", "item_id", "shared", "item_shingles", "containment")


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items found in the whole ``documents`` table."""
    return find_items(read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark"))


@other_columns_apart("doc_id", "text")
def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item. Each text is judged by itself, also under a repeated doc_id or none."""
    text_id = F.xxhash64("text")
    texts = docs.select(F.struct("doc_id", text_id.alias("text_id")).alias("doc_id"), "text")
    found = find_items(texts, items).select(F.col("doc_id.doc_id").alias("_id"), F.col("doc_id.text_id").alias("_text_id"))
    found = kept(found.distinct(), "contaminated")
    return docs.join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (text_id == F.col("_text_id")), "left_anti")
