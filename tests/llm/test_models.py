"""Tokens, length histogram, scores and quality rules, against plain Python, on texts made up for the tests."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken

from layerline.llm import byte_bpe, token_counts, toxicity


@pytest.fixture(scope="module")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE)


def odd_texts(n):
    rnd = random.Random(4)
    parts = ["the", "tion", " ", "  ", "\n", "\t", "\r\n", "\x1c", " ", "é", "中", "🙂", "12", "$$", "'s", "aaaa", "Über", " \t "]
    return ["".join(rnd.choices(parts, k=rnd.randint(0, 40))) for _ in range(n)]


def test_tokens_equal_the_tiktoken_library_and_decode_to_the_text(spark, ranks_path):
    ranks = byte_bpe.read_ranks(ranks_path)
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = [*odd_texts(500), "x" * 5000, "", None, "<|endoftext|>"]
    docs = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    for r in byte_bpe.decode(byte_bpe.encode(docs, ranks_path), ranks_path).collect():
        expected = library.encode_ordinary(r["text"] or "")
        assert np.frombuffer(r["token_ids"], "<u4").tolist() == expected and r["n_tokens"] == len(expected)
        assert r["decoded"] == (r["text"] or "").encode()


def test_an_encoding_is_extended_from_its_prefix(ranks_path):
    encoder = byte_bpe.PrefixEncoder(byte_bpe.read_ranks(ranks_path))
    word = b"internationalisationally" * 5
    whole = encoder.last_tokens(word)
    assert all(encoder.last_tokens(word, whole[:n]) == whole for n in range(0, len(word), 7))


def test_histogram_answers_every_limit(spark, monkeypatch):
    monkeypatch.setattr(token_counts, "RANGE", 8)
    rnd = random.Random(1)
    lengths = [rnd.choice([0, 3, 7, 8, 9, 40, rnd.randint(0, 90)]) for _ in range(300)]
    histogram = token_counts.length_histogram(spark.createDataFrame([(n,) for n in [*lengths, None]], "n_tokens long"))
    for r in histogram.collect():
        assert (r["docs"], r["docs_from"]) == (lengths.count(r["n_tokens"]), sum(n >= r["n_tokens"] for n in lengths))
        assert r["truncated_tokens"] == sum(min(n, r["n_tokens"]) for n in lengths) and r["total_tokens"] == sum(lengths)
    answers = token_counts.answer_limits(histogram, [0, 10, 1000]).collect()
    assert {r["context_limit"]: (r["docs_fitting"], r["truncated_tokens"]) for r in answers} == {
        x: (sum(n <= x for n in lengths), sum(min(n, x) for n in lengths)) for x in (0, 10, 1000)
    }
    assert token_counts.length_quantile(histogram, 0.5).first()[0] == sorted(lengths)[149]
    assert token_counts.length_histogram(spark.createDataFrame([], "n_tokens long")).count() == 0


def grammar_texts(n):
    """Sentences in two made-up languages, which only context tells apart."""
    rnd = random.Random(8)
    tongues = [["ka", "kara", "kil", "kossa"], ["mu", "mela", "mino", "mosse"]]
    return [" ".join(rnd.choice(tongue) + rnd.choice(["", "ra", "ti"]) for _ in range(30)) for tongue in rnd.choices(tongues, k=n)]


def sentences(rnd, n):
    """``n`` made-up sentences of six to ten words, the first with a capital, the last with a full stop."""
    words = [["".join(rnd.choices("aeiklmnorstu", k=rnd.randint(2, 8))) for _ in range(rnd.randint(6, 10))] for _ in range(n)]
    return " ".join(" ".join(w).capitalize() + "." for w in words)


def topic_text(rnd, n):
    """A text of ``n`` words that mixes two made-up vocabularies in its own proportion."""
    share = rnd.random()
    return " ".join("".join(rnd.choices("aeiklmnorstu" if rnd.random() < share else "xyz", k=rnd.randint(3, 8))) for _ in range(n))


def test_toxic_documents_are_found_by_their_words(spark):
    rnd = random.Random(7)
    texts = grammar_texts(600)
    toxic = [rnd.random() < 0.2 for _ in texts]
    texts = [f"{t} {rnd.choice(['vilo', 'gruk'])}{rnd.choice(['', 'ra', 'ti'])}" if bad else t for t, bad in zip(texts, toxic)]
    docs = spark.createDataFrame([*enumerate(texts), (1000, ""), (1001, None), (None, "ka")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(bad)) for i, bad in enumerate(toxic)] + [(None, 1), (1001, None)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels.where("doc_id < 400 or doc_id is null"))
    rows = {r["doc_id"]: r for r in toxicity.score(docs, model).collect()}
    assert all((rows[i]["score"] >= 0.7) == toxic[i] for i in range(400, 600))
    assert all(rows[i]["score"] < 0.1 for i in (1000, 1001, None))
    assert toxicity.score(docs, toxicity.fit(docs, labels.limit(0))).where("score between 0 and 1").count() == docs.count()


def test_index_search_equals_comparing_all_examples(monkeypatch):
    monkeypatch.setattr(toxicity, "BLOCK_EXAMPLES", 16)
    rng = np.random.default_rng(2)
    weights, labels = rng.random(300) ** 4 + 1e-9, rng.integers(0, 2, 500)
    often = 1 / np.arange(1, 301)  # some terms are common, most are rare
    vectors = [(rng.choice(300, n, replace=False, p=often / often.sum()), rng.integers(1, 5, n)) for n in rng.integers(0, 12, 500)]
    dense = np.zeros((500, 300))
    for row, (at, times) in zip(dense, vectors):
        row[at] = (1 + np.log(times)) * weights[at]
    dense /= np.maximum(np.sqrt((dense**2).sum(axis=1, keepdims=True)), 1e-300)
    index = toxicity.BlockMaxIndex(weights, vectors, labels)
    assert 0 < len(index.common) < 100
    for i in range(150):
        cosines = dense @ dense[i]
        cosines[i] = 0
        ids, found = index.nearest(vectors[i], 15, without=i)
        best = np.sort(cosines)[::-1][:15]
        assert np.allclose(found, best[best > 0], atol=1e-5) and np.allclose(cosines[ids], found, atol=1e-5)
        assert i not in ids and len(set(ids)) == len(ids)


def test_information_gain_is_the_fall_in_entropy():
    rnd = random.Random(5)
    examples = [(rnd.random() < 0.3, rnd.random() < 0.4) for _ in range(200)]

    def entropy(labels):
        shares = [n / len(labels) for n in Counter(labels).values()]
        return -sum(p * math.log(p) for p in shares)

    parts = [[toxic for toxic, has in examples if has is side] for side in (True, False)]
    want = entropy([toxic for toxic, _ in examples]) - sum(len(p) / 200 * entropy(p) for p in parts)
    got = toxicity.information_gain(np.array([sum(parts[0])]), np.array([len(parts[0])]), sum(t for t, _ in examples), 200)
    assert got[0] == pytest.approx(want)
