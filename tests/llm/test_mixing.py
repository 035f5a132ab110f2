"""Source mixing against plain Python, on rows made up for the tests."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from layerline.llm import mixing


def plain_targets(sizes, weights, most=3):
    """Targets by handing out the words again and again until no source is above its limit."""
    full = set()
    while True:
        rest = sum(sizes.values()) - sum(most * sizes[s] for s in full)
        open_weight = sum(w for s, w in weights.items() if s not in full)
        targets = {s: most * sizes[s] if s in full else rest * weights[s] / open_weight for s in sizes}
        above = {s for s in sizes if s not in full and targets[s] > most * sizes[s]}
        if not above:
            return targets
        full |= above


@pytest.mark.parametrize("seed", range(4))
def test_targets_share_all_words_by_weight_up_to_the_limit(spark, seed):
    rnd = random.Random(seed)
    names = [None, "", "a", "B", "é", "z", "\U0001f600", "ab"]
    sizes = {s: rnd.choice([0, 1, 10, 500, rnd.randint(1, 10**6)]) for s in names}
    sources = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    rows = mixing.with_targets(mixing.with_cyclic_weights(sources, [1, 2, 3])).collect()
    order = sorted((s for s in names if s is not None), key=lambda s: [ord(c) for c in s]) + [None]
    weights = {s: i % 3 + 1 for i, s in enumerate(order)}
    assert {r.source: r.weight for r in rows} == weights
    expected = plain_targets(sizes, weights)
    assert {r.source: r.target for r in rows} == pytest.approx(expected)
    assert sum(r.target for r in rows) == pytest.approx(sum(sizes.values()))


def test_words_are_counted_between_ascii_white_space(spark):
    texts = [None, "", "  \n", "a b", "\ta\x0bb\x0c c\r\n", "a\x1cb c", "x" * 100_000, " ".join("w" * 30_000)]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    got = {r.i: r.n for r in rows.select("i", mixing.word_count(F.col("text")).alias("n")).collect()}
    assert got == {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in enumerate(texts)}


def test_each_document_is_taken_by_the_rate_of_its_source(spark):
    docs = spark.range(30_000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "a").when(F.col("id") % 3 == 1, "b").alias("source"),
        F.lit("x").alias("copies"), F.lit("y").alias("rate"), F.lit("z").alias("of"),
    )
    rates = {"a": 2.25, "b": 0.5, None: 3.0}
    sources = spark.createDataFrame([(s, 100, 100 * r) for s, r in rates.items()], "source string, source_size long, target double")
    mixed = mixing.mix(docs, sources)
    assert mixed.columns == docs.columns
    rows = mixed.collect()
    assert {(r.copies, r["rate"], r.of) for r in rows} == {("x", "y", "z")}
    times = Counter((r.source, r.doc_id) for r in rows)
    for source, rate in rates.items():
        taken = [n for (s, _), n in times.items() if s == source]
        assert sum(taken) == pytest.approx(10_000 * rate, rel=0.05)
        assert set(taken) <= {int(rate), int(rate) + 1 if rate % 1 else int(rate)}
    assert Counter((r.source, r.doc_id) for r in mixing.mix(docs.repartition(7), sources).collect()) == times


def test_document_mix_of_a_table_with_odd_rows(spark, tmp_path):
    rows = [(1, "a b c", "s"), (2, None, "s"), (3, "", None), (None, "d e", None), (None, "d e", None), (4, "f " * 50, "t")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("target", F.lit("own"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = mixing.document_mix(spark, str(tmp_path)).collect()
    assert Counter((r.doc_id, r["size"], r.source_size) for r in got) == Counter(
        [(1, 3, 3), (2, 0, 3), (3, 0, 4), (None, 2, 4), (None, 2, 4), (4, 50, 50)]
    )
    assert all(r.taken <= 3 * r["size"] and r.taken % max(r["size"], 1) == 0 for r in got)
    # Weights s 1, t 2, null 3 of 57 words: s and the null source stop at three times their size.
    assert {(r.source_size, r.target) for r in got} == {(3, 9.0), (4, 12.0), (50, 36.0)}


def test_an_empty_table_gives_an_empty_mix(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    assert mixing.document_mix(spark, str(tmp_path)).count() == 0
