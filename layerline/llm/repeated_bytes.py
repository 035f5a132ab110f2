"""Removes every byte that lies in a long string found more than once in a corpus.

The strings are sorted into buckets by a short gram, and a bucket is refined
by sorting its members on the bucket pointers of a later offset: once pointers
tell n bytes apart, those at the start and n bytes further on tell 2n apart.
Each pass reads the pointers that the last one updated, and members left alone
in their bucket are not sorted again. Sorting every position of the corpus
would move many times its size, so three things keep the work near the repeats:

- Every string of ``length`` bytes is filed under the smallest of its short
  grams, its anchor. Equal strings have equal anchors, and neighbouring
  strings mostly share one, which leaves about one row per 80 bytes.
- Anchors whose gram occurs once are dropped.
- If all strings of an anchor, taken as one stretch of text, occur again as a
  whole, all are repeated. Only where stretches differ, at the edges of
  repeated passages, are single strings compared, once per distinct stretch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from layerline.llm.blocks import pair_ids, run_ids, text_blocks
from layerline.llm.tables import kept, read

LENGTH = 200
GRAM = 32
#: Distinct stretches of one gram that a single task compares; Spark counts the strings of larger buckets.
BUCKET_STRETCHES = 2000


def anchor_positions(grams: np.ndarray, width: int) -> np.ndarray:
    """The position of the smallest of each ``width`` neighbouring grams, the first if there are several."""
    low = np.uint64(0xFFFFFFFF)
    size, keys = 1, (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
    while size < width:
        step = min(size, width - size)
        keys = np.minimum(keys[: len(keys) - step], keys[step:])
        size += step
    return (keys & low).astype(np.int64)


def _anchors(docs: DataFrame, length: int, gram: int) -> DataFrame:
    """One row per anchor: its document, the first of its strings, how many follow one another, gram and stretch identifiers."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            found = [[np.empty(0, t)] for t in (np.int64, np.int32, np.int32, np.uint64, np.uint64)]
            for row, (start, end) in enumerate(zip(block.starts.tolist(), block.starts[1:].tolist())):
                if end - start < length:
                    continue
                data = block.data[start:end]
                grams, strings = run_ids(data, gram), run_ids(data, length)
                at = anchor_positions(grams, length - gram + 1)
                first = np.flatnonzero(np.diff(at, prepend=-1))
                last = np.append(first[1:], len(at)) - 1
                ends = pair_ids(strings[first], strings[last]) + (last - first).astype(np.uint64)
                for part, values in zip(found, (np.full(len(first), row), first, last - first + 1, grams[at[first]], ends)):
                    part.append(values)
            rows, first, count, grams, stretches = map(np.concatenate, found)
            docs_of = [block.rows.column(c).take(pa.array(rows)) for c in ("doc_id", "version")]
            columns = [pa.array(first.astype(np.int32)), pa.array(count.astype(np.int32)), pa.array(grams.view(np.int64)), pa.array(stretches.view(np.int64))]
            yield pa.RecordBatch.from_arrays([*docs_of, *columns], ["doc_id", "version", "first", "strings", "gram", "stretch"])

    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, version int, first int, strings int, gram long, stretch long")


def repeated_positions(data: np.ndarray, left: np.ndarray, length: int) -> np.ndarray:
    """The positions whose next ``length`` bytes start at another position too; ``left`` holds the bytes from each to its text's end."""
    gram, keys = 1, data.astype(np.uint64)
    while 2 * gram <= min(8, length):
        keys = (keys[:-gram] << np.uint64(8 * gram)) | keys[gram:]
        gram *= 2
    pointers, high = np.zeros(len(data), np.uint64), np.uint64(32)
    members, depth = np.flatnonzero(left >= gram), gram
    keys, old = keys[members], np.zeros(len(members), np.uint64)
    while True:
        order = np.argsort(keys)
        members, keys, old = members[order], keys[order], old[order]
        rank = np.arange(len(members))
        first = np.diff(keys, prepend=~keys[:1]) != 0
        bucket = np.maximum.accumulate(np.where(first, rank, 0))
        parent = np.maximum.accumulate(np.where(np.diff(old, prepend=~old[:1]) != 0, rank, 0))
        pointers[members] = old + (bucket - parent).astype(np.uint64)
        members = members[~(first & np.append(first[1:], True))]
        if depth == length or not len(members):
            return np.sort(members)
        step = min(depth, length - depth)
        depth += step
        members = members[left[members] >= depth]
        old = pointers[members]
        keys = (old << high) | pointers[members + step]


def _strings(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of all strings in ``texts``: the text's number, the position in it and the identifier."""
    counts = np.array([len(t) - length + 1 for t in texts])
    owner = np.repeat(np.arange(len(texts)), counts)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    begins = np.cumsum([0, *map(len, texts[:-1])])
    return owner, place, run_ids(np.frombuffer(b"".join(texts), np.uint8), length)[begins[owner] + place]


def _stretch_batches(batches: Iterable[pa.RecordBatch], limit: int = 1 << 20) -> Iterator[list[dict]]:
    """The stretches of as many whole buckets at a time as have ``limit`` bytes; no string occurs in two buckets."""
    some, size = [], 0
    for batch in batches:
        for members in batch.column("members").to_pylist():
            some += members
            size += sum(len(m["text"]) for m in members)
            if size >= limit:
                yield some
                some, size = [], 0
        if some:
            yield some
            some, size = [], 0


def _compared_in_tasks(stretches: DataFrame, length: int) -> DataFrame:
    """Runs of repeated strings within stretches that occur once, each bucket in one task."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in _stretch_batches(batches):
            sizes = np.array([len(m["text"]) for m in some])
            ends = np.cumsum(sizes)
            owner = np.repeat(np.arange(len(some)), sizes)
            place = np.arange(len(owner)) - (ends - sizes)[owner]
            once = np.array([m["copies"] == 1 for m in some])
            found = repeated_positions(np.frombuffer(b"".join(m["text"] for m in some), np.uint8), sizes[owner] - place, length)
            found = found[once[owner[found]]]
            first = np.flatnonzero((np.diff(found, prepend=-2) != 1) | (place[found] == 0))
            runs = zip(found[first].tolist(), np.diff(first, append=len(found)).tolist())
            rows = [some[owner[i]] | {"at": int(place[i]), "strings": n} for i, n in runs]
            spans = [{**r, "first": r["first"] + r["at"]} for r in rows]
            yield pa.RecordBatch.from_pylist(spans, schema)

    doc_id = to_arrow_type(stretches.schema["doc_id"].dataType)
    schema = pa.schema([("doc_id", doc_id), ("version", pa.int32()), ("first", pa.int32()), ("strings", pa.int32())])
    members = stretches.groupBy("gram").agg(F.collect_list(F.struct("text", "copies", "doc_id", "version", "first")).alias("members"))
    return members.mapInArrow(run, _span_schema(stretches))


def _compared_by_spark(stretches: DataFrame, length: int) -> DataFrame:
    """The same for buckets of any size: one row per string, counted by identifier."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                owner, place, ids = _strings(part.column("text").to_pylist(), length)
                rows = part.take(pa.array(owner))
                first = rows.column("first").to_numpy() + place.astype(np.int32)
                columns = [rows.column("doc_id"), rows.column("version"), pa.array(first), rows.column("gram"), rows.column("copies"), pa.array(ids.view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "version", "first", "gram", "copies", "string"])

    doc_id = stretches.schema["doc_id"].dataType.simpleString()
    strings = stretches.mapInArrow(run, f"doc_id {doc_id}, version int, first int, gram long, copies long, string long")
    several = strings.groupBy("gram", "string").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return strings.where("copies = 1").join(several, ["gram", "string"]).select("doc_id", "version", "first", F.lit(1).alias("strings"))


SPAN = ["doc_id", "version", "first", "strings"]


def _span_schema(df: DataFrame) -> str:
    return f"doc_id {df.schema['doc_id'].dataType.simpleString()}, version int, first int, strings int"


def _per_document(rows: DataFrame, columns: list[str], name: str) -> DataFrame:
    return rows.groupBy("doc_id", "version").agg(F.collect_list(F.struct(*columns)).alias(name))


def _with_lists(docs: DataFrame, lists: DataFrame, how: str) -> DataFrame:
    """Joins lists made by ``_per_document``; a null doc_id is a key like any other."""
    lists = lists.withColumnsRenamed({"doc_id": "_id", "version": "_version"})
    return docs.join(lists, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("version") == F.col("_version")), how).drop("_id", "_version")


def _cut(docs: DataFrame, length: int) -> DataFrame:
    """Applies ``runs`` and ``more_runs`` of repeated strings to the text."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept_text, spans = [], []
            for text, runs, more in zip(*(batch.column(c).to_pylist() for c in ("text", "runs", "more_runs"))):
                change = np.zeros(len(text) + 1, np.int32)
                for r in (runs or []) + (more or []):
                    change[r["first"]] += 1
                    change[r["first"] + r["strings"] - 1 + length] -= 1
                gone = np.cumsum(change[:-1]) > 0
                kept_text.append(np.frombuffer(text, np.uint8)[~gone].tobytes())
                edges = np.flatnonzero(np.diff(gone, prepend=False, append=False)).tolist()
                spans.append([{"first": a, "end": b} for a, b in zip(edges[::2], edges[1::2])])
            spans = pa.array(spans, pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())])))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(kept_text, pa.binary()), spans], ["doc_id", "kept", "removed"])

    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, kept binary, removed array<struct<first:int,end:int>>")


def remove_repeated_bytes(docs: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """What stays of each document once every repeated string of ``length`` bytes is removed.

    Returns ``doc_id``, ``kept`` (binary) and ``removed``, the maximal runs
    of removed bytes as positions (first, end). A string is repeated if its
    bytes also start anywhere else, in the same document or another; all
    copies go, overlapping ones too. Matches never cross documents. Null
    texts are empty. Repeated rows are copies of each other, so texts of at
    least ``length`` bytes go from all of them.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", text.alias("text"), F.hash(text).alias("version"))
    anchors = kept(_anchors(docs, length, gram), "anchors")
    repeated = anchors.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("gram")
    repeated = kept(repeated, "repeated-grams")  # Spark splits skewed keys only between plain tables
    anchors = kept(anchors.join(repeated, "gram"), "repeated-anchors")

    stretches = anchors.groupBy("gram", "stretch").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct(*SPAN)).alias("one"))
    stretches = kept(stretches, "distinct-stretches")
    buckets = stretches.groupBy("gram").agg(F.count(F.lit(1)).alias("stretches")).where("stretches > 1")
    unsure = stretches.join(buckets, "gram").select("gram", "copies", "stretches", "one.*")
    whole = anchors.join(stretches.where("copies > 1").select("gram", "stretch"), ["gram", "stretch"])
    lists = _per_document(whole, ["first", "strings"], "runs").join(
        _per_document(unsure, ["first", "strings", "gram", "copies", "stretches"], "unsure").withColumnsRenamed({"doc_id": "_id", "version": "_v"}),
        F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("version") == F.col("_v")),
        "full",
    )
    lists = lists.select(F.coalesce("doc_id", "_id").alias("doc_id"), F.coalesce("version", "_v").alias("version"), "runs", "unsure")
    docs = _with_lists(docs.withColumn("text", F.col("text").cast("binary")), lists.withColumn("touched", F.lit(True)), "left")
    docs = kept(docs, "touched-texts")

    asked = docs.where("unsure is not null").select("doc_id", "version", "text", F.explode("unsure").alias("u"))
    context = F.expr(f"substring(text, u.first + 1, u.strings - 1 + {length})").alias("text")
    asked = kept(asked.select("doc_id", "version", "u.first", "u.gram", "u.copies", "u.stretches", context), "stretches")
    small = F.col("stretches") <= BUCKET_STRETCHES
    runs = _compared_in_tasks(asked.where(small), length).union(_compared_by_spark(asked.where(~small), length))

    touched = _with_lists(docs.where("touched").drop("unsure", "touched"), _per_document(runs, ["first", "strings"], "more_runs"), "left")
    same = docs.where("touched is null").select("doc_id", F.col("text").alias("kept"), F.expr("array()").cast("array<struct<first:int,end:int>>").alias("removed"))
    return same.union(_cut(touched, length))


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without the strings of 200 bytes that occur more than once: sizes, removed runs, digest of the rest."""
    cut = remove_repeated_bytes(read(spark, sf_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["first"])
    return cut.select(
        "doc_id",
        (F.octet_length("kept") + removed).cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
