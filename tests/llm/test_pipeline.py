"""The corpus pipeline over a small table made up for the test."""

import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from layerline.llm import byte_bpe, decontamination, line_dedup

#: Names that the stages use inside.
CLASHES = ["_id", "_text_id", "_doc", "_version", "median", "band_lang", "n_words", "text_id", "kept", "lower", "rank", "component", "deleted"]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rnd = random.Random(8)
    words = ["".join(rnd.choices(["ba", "ke", "lo", "mi", "nu", "ra", "sto"], k=rnd.randint(1, 4))) for _ in range(400)]
    texts = [" ".join(rnd.choices(words, k=rnd.randint(60, 200))) for _ in range(64)]
    item = " ".join(rnd.choices(words, k=30))
    shared = "\n".join(" ".join(rnd.choices(words, k=30)) for _ in range(3))
    rows = [(i, t) for i, t in enumerate(texts[:60])] + [
        (100, texts[0]), (101, f"{texts[1]} {item}"), (None, f"{texts[60]}\n{item}"), (None, texts[61]),
        (102, f"{texts[62]}\n{shared}"), (103, f"{texts[63]}\n{shared}"), (104, "too short"), (105, None),
    ]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars int")
    docs = docs.select("*", *[F.concat(F.lit(f"{c} of "), F.coalesce(F.col("doc_id").cast("string"), F.lit("none"))).alias(c) for c in CLASHES])
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, dict(rows), item, shared


def test_pipeline_keeps_clean_documents_and_their_other_columns(spark, tables):
    folder, texts, item, shared = tables
    rows = corpus_pipeline.run(spark, folder).collect()
    found = {r.doc_id: r for r in rows}
    assert len(rows) == len(found)
    assert not {101, 104, 105} & found.keys()  # a leak, and two without enough words
    assert found[100].text == ""  # nothing is left of a copy
    assert len(found.keys() & set(range(60)) - {1}) >= 56 and None in found and item not in found[None].text
    assert found[102].text == texts[102] and found[103].text == texts[103].replace("\n" + shared, "")
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE))
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for r in rows:
        assert r.n_chars == len(r.text) and r.n_tokens == len(library.encode_ordinary(r.text))
        assert all(r[c] == f"{c} of {'none' if r.doc_id is None else r.doc_id}" for c in CLASHES)


def test_one_leak_leaves_other_documents_of_the_same_id(spark):
    words = [f"w{i}" for i in range(90)]
    item, clean, leak = " ".join(words[:20]), " ".join(words[30:60]), " ".join(words[60:] + words[:20])
    docs = spark.createDataFrame([(None, clean), (None, leak), (1, clean), (1, leak), (1, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    kept = decontamination.drop_contaminated(docs, items).collect()
    assert sorted(kept, key=str) == sorted([(None, clean), (1, clean), (1, None)], key=str)


def test_a_carriage_return_does_not_hide_a_repeated_line(spark):
    line = "a line that is surely long enough"
    docs = spark.createDataFrame([(1, f"{line}\nend"), (2, f"begin\r\n{line}\r\nother")], "doc_id long, text string")
    found = {r.doc_id: r.text for r in line_dedup.delete_repeated_lines(docs).collect()}
    assert found == {1: f"{line}\nend", 2: "begin\r\nother"}
