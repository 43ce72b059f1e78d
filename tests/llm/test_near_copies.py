"""Fingerprint links, components and repeated paragraphs against brute force on small made-up rows."""

import random

import numpy as np
import pytest

from farebox.llm import components, paragraphs, simhash, word_runs


def groups_of(n, links):
    parent = list(range(n))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return [find(i) for i in range(n)]


def test_components_equal_union_find(spark):
    rng = random.Random(1)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)] + [(400 + i, 401 + i) for i in range(60)]
    links += [(500, 501 + i) for i in range(40)]
    want = groups_of(600, links)
    got = components.connected_components(spark.createDataFrame(links + [(None, 3)], "a long, b long")).collect()
    assert {r["node"] for r in got} == {x for a, b in links if a != b for x in (a, b)} and len(got) == len(set(got))
    assert all(want[r["node"]] == r["component"] for r in got)


def test_components_without_links(spark):
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("distance, segments, block_rows", [(4, 3, 200_000), (4, 3, 50), (3, 4, 200_000), (5, 2, 200_000)])
def test_links_join_all_fingerprints_within_the_distance(spark, distance, segments, block_rows):
    rng = np.random.default_rng(distance * segments)
    centres = rng.integers(0, 2**63, 40, np.uint64)
    flips = np.array([sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 5), False)) for _ in range(700)], np.uint64)
    prints = np.unique(np.concatenate((centres, centres[rng.integers(0, 6, 700)] ^ flips)))
    near = np.bitwise_count(prints[:, None] ^ prints[None]) <= distance
    want = groups_of(len(prints), np.argwhere(np.triu(near, 1)).tolist())
    table = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "fingerprint long")
    at = {int(p): i for i, p in enumerate(prints.view(np.int64))}
    links = [(at[r["a"]], at[r["b"]]) for r in
             simhash.fingerprint_links(table, distance, segments, block_rows).collect()]
    assert all(near[a, b] for a, b in links) and groups_of(len(prints), links) == want


def test_one_of_each_group_stays(spark, odd_texts):
    kept = simhash.keep_one_of_each(odd_texts, "doc_id", "text")
    assert kept.columns == odd_texts.columns
    # Blank texts share fingerprint 0; the row without an id is alone in its group.
    assert sorted(map(str, [r["doc_id"] for r in kept.collect()])) == ["1", "4", "5", "6", "None"]
    assert simhash.keep_one_of_each(odd_texts.limit(0), "doc_id", "text").count() == 0


def test_similar_and_equal_paragraphs_form_classes(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(3000)]
    base = rng.sample(words, 100)
    near, far = [*base[:99], "other"], [*base[:50], *rng.sample(words, 50)]
    texts = [base, near, base, far, rng.sample(words, 60)]
    docs = [(i, "short line\n" + " ".join(t) + "\nshort line") for i, t in enumerate(texts)] + [(9, None), (10, "")]
    rows = paragraphs.repeated_paragraphs(spark.createDataFrame(docs, "id long, text string"), "id", "text").collect()
    assert {(r["id"], r["paragraph"], r["removed"]) for r in rows} == {(0, 2, False), (1, 2, True), (2, 2, True)}
    assert len({r["class_id"] for r in rows}) == 1
    cut = paragraphs.without_repeats(spark.createDataFrame(docs, "id long, text string"), "id", "text").collect()
    got = {r["id"]: r["text"] for r in cut}
    assert got[1] == got[2] == "short line\nshort line" and got[0] == docs[0][1] and got[9] is None and len(got) == 7


def test_bucket_blocks_lose_no_link(spark):
    # Made-up chain: each text is similar to the next one only, and all share most of their words.
    words = [f"w{i}" for i in range(400)]
    texts = [(i, " ".join(words[6 * i:6 * i + 120])) for i in range(30)]
    table = spark.createDataFrame(texts, "hash long, text string")
    for rows in (5_000, 4):
        links = paragraphs.similar_links(table, 0.8, 0.999999, 5, rows).collect()
        assert set(groups_of(30, [tuple(r) for r in links])) == {0}


def test_odd_texts_have_no_paragraph_classes(spark, odd_texts):
    assert paragraphs.repeated_paragraphs(odd_texts, "doc_id", "text").count() == 0


def test_passages_inside_longer_lines_are_found(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(5000)]
    shared = rng.sample(words, 50)
    docs = [(i, " ".join(rng.sample(words, 40 * i) + (shared if i % 2 else shared[:24]) + rng.sample(words, 70)))
            for i in range(8)]
    docs[3] = (3, docs[3][1].upper().replace(" ", "\n"))
    rows = word_runs.shared_runs(spark.createDataFrame(docs, "id long, text string"), "id", "text").collect()
    assert {r["id"] for r in rows} == {1, 3, 5, 7} and {r["id"] for r in rows if r["removed"]} == {3, 5, 7}
    assert all(40 * r["id"] < r["first_word"] <= 40 * r["id"] + 26 for r in rows)


def test_odd_texts_share_no_runs(spark, odd_texts):
    assert word_runs.shared_runs(odd_texts, "doc_id", "text").count() == 0
    assert word_runs.shared_runs(odd_texts.limit(0), "doc_id", "text").count() == 0


@pytest.mark.parametrize("first", ["一", "ก"])
def test_lines_without_spaces_are_compared_by_characters(spark, first):
    # Made-up lines in Chinese and Thai letters.
    rng = random.Random(9)
    letters = [chr(ord(first) + i) for i in range(45)]
    line = lambda n: "".join(rng.choice(letters) for _ in range(n))
    copied, passage = line(120), line(60)
    docs = [(1, copied), (2, copied), (3, copied[:60] + line(1) + copied[61:]), (4, line(120)), (5, "一二三。\n" * 3),
            (6, line(30) + passage + line(30)), (7, line(45) + passage + line(20))]
    table = spark.createDataFrame(docs, "id long, text string")
    assert {r["id"] for r in paragraphs.repeated_paragraphs(table, "id", "text").collect()} == {1, 2, 3}
    assert {r["id"] for r in word_runs.shared_runs(table, "id", "text").collect()} == {1, 2, 3, 6, 7}


def test_paragraph_classes_equal_all_pairs(spark):
    # Made-up lines in families of copies with ever more words changed.
    rng = random.Random(12)
    words = [f"w{i}" for i in range(2000)]
    texts = []
    for _ in range(40):
        base = rng.sample(words, 60)
        for changes in (0, 1, 2, 3, 5, 9):
            texts.append(" ".join(rng.choice(words) if i in rng.sample(range(60), changes) else w for i, w in enumerate(base)))
    sets = [{tuple(t.split()[i:i + 5]) for i in range(56)} for t in texts]
    links = [(i, j) for i in range(len(sets)) for j in range(i) if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    want = groups_of(len(texts), links)
    rows = paragraphs.repeated_paragraphs(spark.createDataFrame(list(enumerate(texts)), "id long, text string"), "id", "text").collect()
    found = {r["id"]: r["class_id"] for r in rows}
    kept = sum(i in found and found.get(i) == found.get(j) for i, j in links)
    assert kept >= 0.95 * len(links) > 50
    assert all(want[i] == want[j] for i in found for j in found if found[i] == found[j])
