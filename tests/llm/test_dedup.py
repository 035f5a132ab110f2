"""Sharding, line and byte dedup, near duplicates and leaks against brute force, on small texts made up for the tests."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from layerline.llm import components, decontamination, line_dedup, repeated_bytes, sharding, simhash

SCHEMA = "doc_id long, text string, version string, n string"  # the last two clash with names used inside


def table(spark, texts, schema=SCHEMA):
    rows = texts if texts and isinstance(texts[0], tuple) else list(enumerate(texts))
    return spark.createDataFrame([(i, t, "x", None) for i, t in rows], schema).repartition(3)


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(5)
    lines = [" ".join(rnd.choices(["ab", "cde", "fgh", "ü"], k=rnd.randint(1, 9))) for _ in range(12)]
    made = ["\n".join(rnd.choices([*lines, "", "Yes."], k=rnd.randint(0, 30))) for _ in range(60)]
    return [*made, made[3], made[3], "", None, None, " \n ", "a" * 900, "long " * 5000]


def test_removes_exactly_the_repeated_strings(spark, texts, monkeypatch):
    length, data = 40, [(t or "").encode() for t in texts]
    counts = Counter(t[i : i + length] for t in data for i in range(len(t) - length + 1))
    expected = Counter()
    for number, t in enumerate(data):
        gone = [False] * len(t)
        for i in range(len(t) - length + 1):
            if counts[t[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        expected[number, hashlib.sha256(bytes(b for b, g in zip(t, gone) if not g)).hexdigest(), sum(gone)] += 1
    for bucket in (repeated_bytes.BUCKET_STRETCHES, 1):  # within tasks, and counted by Spark
        monkeypatch.setattr(repeated_bytes, "BUCKET_STRETCHES", bucket)
        rows = repeated_bytes.remove_repeated_bytes(table(spark, texts), length, gram=8).collect()
        found = Counter((r["doc_id"], hashlib.sha256(r["kept"]).hexdigest(), sum(s["end"] - s["first"] for s in r["removed"])) for r in rows)
        assert found == expected


@pytest.mark.parametrize("length", [1, 2, 7, 8, 9, 40, 200])
def test_refined_buckets_hold_the_positions_of_equal_strings(texts, length):
    data = [(t or "").encode() for t in texts[:70]]
    left = np.concatenate([np.arange(len(t), 0, -1) for t in data])
    whole = b"".join(data)
    strings = {i: whole[i : i + length] for i in np.flatnonzero(left >= length).tolist()}
    times = Counter(strings.values())
    found = repeated_bytes.repeated_positions(np.frombuffer(whole, np.uint8), left, length)
    assert found.tolist() == [i for i, string in strings.items() if times[string] > 1]


def test_deletes_later_copies_of_line_runs(spark, texts):
    chars, seen, expected = 20, set(), {}
    for number, text in enumerate(texts):
        lines = (text or "").split("\n")
        full, dead = [i for i, line in enumerate(lines) if line.strip(" ")], set()
        for a in range(len(full)):
            size = 0
            for b in range(a, len(full)):
                size += len(lines[full[b]].strip(" "))
                run = tuple(lines[i] for i in full[a : b + 1])
                if size >= chars and run in seen:
                    dead.update(range(full[a], full[b] + 1))
                seen.add(run)
        expected[number] = text if text is None else "\n".join(line for i, line in enumerate(lines) if i not in dead)
    found = line_dedup.delete_repeated_lines(table(spark, texts), chars)
    assert found.columns == ["doc_id", "text", "version", "n", "deleted"]
    assert {r["doc_id"]: r["text"] for r in found.collect()} == expected


def test_short_closing_lines_go_with_the_run_before_them(spark):
    text = "a line that is long enough\nYes.\n\nNo."
    rows = [(1, text), (2, text), (3, f"{text}\nBye."), (4, "Yes.\nNo.")]
    found = {r["doc_id"]: r["text"] for r in line_dedup.delete_repeated_lines(table(spark, rows)).collect()}
    assert found == {1: text, 2: "", 3: "Bye.", 4: "Yes.\nNo."}


def test_repeated_rows_of_one_document_keep_their_lines(spark):
    rows = [(1, "a line that is long enough"), (1, "a line that is long enough"), (None, "another line, without a number"), (None, None)]
    found = line_dedup.delete_repeated_lines(table(spark, rows))
    assert sorted(found.select("doc_id", "text").collect(), key=str) == sorted(table(spark, rows).select("doc_id", "text").collect(), key=str)


def fingerprint(text):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_groups_equal_brute_force(spark):
    rnd = random.Random(3)
    base = [[rnd.choice("abcdefghij") * rnd.randint(1, 4) for _ in range(150)] for _ in range(8)]
    made = [" ".join(w if rnd.random() > 0.01 else "zz" for w in rnd.choice(base)) for _ in range(80)]
    texts = [*made, "", None, "One two", "one TWO"]
    prints, group = [fingerprint(t) for t in texts], list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 4) for i in range(len(texts))]
    rows = simhash.near_groups(table(spark, texts)).collect()
    assert {r["doc_id"]: (r["fingerprint"] & (1 << 64) - 1, r["component_id"]) for r in rows} == dict(enumerate(zip(prints, group)))
    kept = simhash.keep_one_per_group(table(spark, texts))
    assert kept.columns == SCHEMA.replace(" long", "").replace(" string", "").split(", ")
    assert {r["doc_id"] for r in kept.collect()} == set(group)


def test_different_texts_stay_under_one_or_no_doc_id(spark):
    texts = [" ".join(f"{word}{i}" for i in range(40)) for word in ("oak", "elm", "ash", "fir")]
    rows = [(None, texts[0]), (None, texts[1]), (5, texts[2]), (5, texts[3]), (5, texts[3]), (7, texts[0])]
    found = simhash.keep_one_per_group(table(spark, rows)).collect()
    assert sorted((r["text"], r["doc_id"]) for r in found) == sorted(zip(texts, (7, None, 5, 5)))


def test_link_tree_connects_all_values_in_reach():
    rnd = random.Random(1)
    values = list({rnd.choice([0, 255 << 20]) ^ sum(1 << rnd.randrange(40) for _ in range(rnd.randint(0, 5))) for _ in range(400)})
    tree, group = simhash.LinkTree(3), {v: v for v in values}

    def root(v):
        return v if group[v] == v else root(group[v])

    for v in values:
        for other in tree.add(v):
            assert (v ^ other).bit_count() <= 3
            group[root(v)] = root(other)
    assert all(root(a) == root(b) for a in values for b in values if (a ^ b).bit_count() <= 3)


def test_components_of_a_chain_a_star_and_nothing(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(7, 7), (200, 201), (201, 200)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long"))
    expected = {i: 0 for i in range(41)} | {i: 100 for i in range(100, 120)} | {200: 200, 201: 200}
    assert {r["node"]: r["component"] for r in found.collect()} == expected
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_finds_items_inside_documents(spark):
    rnd = random.Random(2)
    words = [f"w{i}" for i in range(200)]
    items = [" ".join(rnd.choices(words, k=n)) for n in (5, 9, 30, 60)] + ["too short", None]
    cut = " ".join(items[2].split()[3:])  # 23 of 26 runs of five words
    half = " ".join(items[3].split()[:30])
    texts = [" ".join(rnd.choices(words, k=300)) + f"\n{x} " + " ".join(rnd.choices(words, k=3000)) for x in (*items[:4], cut, half)]
    items = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.find_items(table(spark, [*texts, items.first()["text"].upper(), "too short", "", None]), items).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(0, 0), (1, 1), (2, 2), (3, 3), (4, 2), (6, 0)]
    assert {r["doc_id"] for r in decontamination.drop_contaminated(table(spark, [*texts, "", None]), items).collect()} == {5, 6, 7}


def test_an_added_shard_takes_rows_only_into_itself(spark):
    keys = spark.range(3000).selectExpr("cast(id as string) as key")
    old, new = ([r[0] for r in keys.select(sharding.rendezvous_shard(keys["key"], w)).collect()] for w in ([1, 1, 2], [1, 1, 2, 1]))
    assert all(a == b or b == 3 for a, b in zip(old, new)) and 450 < new.count(3) < 750
    assert 1350 < old.count(2) < 1650  # twice the weight
    rows = spark.createDataFrame([(i % 7 if i % 5 else None, i % 3) for i in range(100)], "doc_id long, shard int")
    slots = Counter((r["shard"], r["slot"]) for r in sharding.number_rows(rows, "shard", "doc_id", []).collect())
    assert slots == Counter((i % 3, i // 3) for i in range(100))


@pytest.mark.parametrize(
    "apply",
    [
        repeated_bytes.remove_repeated_bytes,
        line_dedup.delete_repeated_lines,
        simhash.near_groups,
        simhash.keep_one_per_group,
        lambda docs: decontamination.find_items(docs, docs.withColumnRenamed("doc_id", "item_id")),
    ],
)
def test_empty_tables_give_empty_results(spark, apply):
    assert apply(spark.createDataFrame([], SCHEMA)).count() == 0
