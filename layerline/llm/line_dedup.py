"""Deletes later copies of repeated runs of lines.

The corpus is read as sequences of line identifiers, and their suffixes are
sorted by prefix doubling: a suffix's rank by its first 2n lines follows from
its own rank by n lines and that of the suffix n lines further on. Suffixes
of equal rank form an interval whose common prefix is at least that long;
those alone in their interval drop out, so that each round only touches text
that repeats. A run of any length between n and 2n lines is told apart by two
overlapping blocks of n lines.

A repeated run is covered by looking up, from each line, the shortest run that
is long enough, and those that go on to where the next line's begins to be: so
closing lines too short for a run of their own go with the lines before them.
All in all these are at most two runs for each line.

Lines without text are passed over: they neither count nor interrupt a run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from layerline.llm.tables import kept, other_columns_apart, read

#: Characters that a repeated run must have; shorter ones, such as a lone "Yes.", repeat by chance.
MIN_CHARS = 20
KEY = ["doc_id", "version"]


def _lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Every line with text: identifier, place among the document's lines, and the runs from it to look up.

    ``last_lines`` are the lines that these runs end with, ``run_lines`` is the first run's number of lines; each other has one more.
    """
    lines = docs.select(*KEY, F.posexplode(F.split("text", "\n", -1)).alias("line", "content"))
    lines = lines.withColumn("content", F.rtrim("content", F.lit("\r")))  # a carriage return ends a line too
    lines = lines.withColumn("chars", F.length(F.trim("content")))
    lines = lines.where("chars > 0").select(*KEY, "line", "chars", F.xxhash64("content").alias("id"), F.hash("content").alias("id2"))
    lines = lines.repartition(*KEY).dropDuplicates([*KEY, "line"])  # rows that repeat a document count once
    in_order = Window.partitionBy(*KEY).orderBy("line")
    lines = lines.withColumn("place", F.row_number().over(in_order)).withColumn("end", F.sum("chars").over(in_order))
    # The run from a line has enough characters with the first line whose end lies min_chars or more past its beginning.
    begin = F.col("end") - F.col("chars")
    run = Window.partitionBy(*KEY).orderBy("begin").rangeBetween(0, min_chars - 1)
    lines = lines.withColumn("begin", begin).withColumn("run", F.collect_list("line").over(run))
    lines = lines.withColumn("long_enough", F.max("end").over(run) - F.col("begin") >= min_chars)
    following = Window.partitionBy(*KEY).orderBy("begin")
    after, last = F.lead("run").over(following), F.element_at("run", -1)
    after = F.when(F.lead("long_enough").over(following), F.slice(after, 1, F.size(after) - 1)).otherwise(after)
    lines = lines.withColumn("after", F.coalesce(after, F.array().cast("array<int>")))
    last_lines = F.concat(F.array(last), F.filter("after", lambda line: line > last))
    lines = lines.withColumn("last_lines", F.when(F.col("long_enough"), last_lines)).withColumn("run_lines", F.when(F.col("long_enough"), F.size("run")))
    return lines.drop("begin", "end", "chars", "run", "long_enough", "after")


def _first_ranks(lines: DataFrame) -> DataFrame:
    """Suffixes ranked by their first line: the number of suffixes whose line has a smaller identifier."""
    ids = lines.groupBy("id", "id2").agg(F.count(F.lit(1)).alias("n")).where("n > 1").withColumn("part", F.shiftright("id", 52))
    before = Window.partitionBy(F.lit(0)).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # 4096 parts at most
    parts = ids.groupBy("part").agg(F.sum("n").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    within = Window.partitionBy("part").orderBy("id", "id2")
    ranks = ids.join(parts, "part").select("id", "id2", (F.col("base") + F.sum("n").over(within) - F.col("n")).alias("rank"))
    return lines.join(kept(ranks, "ranks"), ["id", "id2"]).drop("id", "id2")  # as a table, so that Spark splits hot lines


def _double(suffixes: DataFrame, n: int) -> DataFrame:
    """Ranks by 2n lines from those by n lines, for suffixes that are still not alone."""
    further = Window.partitionBy(*KEY).orderBy("place").rangeBetween(n, n)
    pairs = suffixes.withColumn("next", F.first("rank").over(further))
    within = Window.partitionBy("rank").orderBy(F.col("next").asc_nulls_first())
    # Ranks only need to differ, so pairs that occur once go before the window: a common line has very many of them.
    counts = pairs.where("next is not null").groupBy("rank", "next").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    ranks = counts.withColumn("new", F.col("rank") + F.sum("n").over(within) - F.col("n")).drop("n")
    return pairs.join(kept(ranks, "ranks"), ["rank", "next"]).drop("rank", "next").withColumnRenamed("new", "rank")


def _later_copies(suffixes: DataFrame, n: int) -> DataFrame:
    """Runs of n to 2n - 1 lines that are long enough and occur earlier too."""
    due = suffixes.select(*KEY, "line", "place", "rank", "run_lines", F.posexplode("last_lines").alias("more", "last_line"))
    due = due.withColumn("run_lines", F.col("run_lines") + F.col("more")).where(F.col("run_lines").between(n, 2 * n - 1))
    if n == 1:
        due = due.withColumn("end_rank", F.col("rank"))
    else:
        ends = suffixes.select(*[F.col(k).alias(f"_{k}") for k in KEY], F.col("place").alias("_place"), F.col("rank").alias("end_rank"))
        same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("version") == F.col("_version"))
        due = due.join(ends, same & (F.col("_place") == F.col("place") + F.col("run_lines") - n))
    run, at = ["run_lines", "rank", "end_rank"], F.struct(*KEY, "place")
    first = due.groupBy(*run).agg(F.min(at).alias("first"))
    return due.join(kept(first, "first-runs"), run).where(at > F.col("first")).select(*KEY, "line", "last_line")


def _merged(runs: DataFrame) -> DataFrame:
    """Overlapping and adjoining runs of a document as maximal ones."""
    in_order = Window.partitionBy(*KEY).orderBy("line", "last_line")
    reach = F.max("last_line").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = runs.withColumn("new", F.coalesce((F.col("line") > reach + 1).cast("int"), F.lit(1)))
    starts = starts.withColumn("run", F.sum("new").over(in_order))
    return starts.groupBy(*KEY, "run").agg(F.min("line").alias("line"), F.max("last_line").alias("last_line")).drop("run")


def _version(text: Column) -> Column:
    return F.xxhash64(text)


def repeated_runs(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Maximal runs of lines that are later copies: ``doc_id``, ``version`` (the text's hash), ``line`` and ``last_line`` from 0.

    A run counts if it has at least ``min_chars`` characters, blanks around
    lines left out. The copy in the smallest doc_id stays, and within a
    document the first. Rows with equal doc_id and text are one document; a
    null text has no lines.
    """
    lines = kept(_lines(docs.select("doc_id", _version(F.col("text")).alias("version"), "text"), min_chars), "lines")
    suffixes, n, runs = kept(_first_ranks(lines), "suffixes"), 1, []
    while True:
        runs.append(_later_copies(suffixes, n))
        if (suffixes.agg(F.max(F.col("run_lines") + F.size("last_lines") - 1)).first()[0] or 0) < 2 * n:
            break
        suffixes, n = kept(_double(suffixes, n), "suffixes"), 2 * n
    found = runs[0]
    for more in runs[1:]:
        found = found.union(more)
    return _merged(found)


@other_columns_apart("doc_id", "text", "deleted")
def delete_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` without the later copies of repeated runs of lines.

    All documents stay, a full copy with an empty text. Adds ``deleted``, the
    runs taken out, null where there are none, in place of an earlier column
    of this name; other columns are as before.
    """
    runs = repeated_runs(docs, min_chars).groupBy(*KEY).agg(F.collect_list(F.struct("line", "last_line")).alias("deleted"))
    runs = runs.withColumnsRenamed({"doc_id": "_id", "version": "_version"})
    docs = docs.drop("deleted")
    found = docs.join(runs, F.col("doc_id").eqNullSafe(F.col("_id")) & (_version(F.col("text")) == F.col("_version")), "left")

    def stays(line: Column, number: Column) -> Column:
        return ~F.exists("deleted", lambda run: number.between(run["line"], run["last_line"]))

    rest = F.array_join(F.filter(F.split("text", "\n", -1), stays), "\n")
    return found.withColumn("text", F.when(F.col("deleted").isNull(), F.col("text")).otherwise(rest)).select(*docs.columns, "deleted")


def document_line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without later copies of repeated runs of lines."""
    return delete_repeated_lines(read(spark, sf_dir, "documents"))
