"""Operators that compare documents with each other, against brute force on small tables.

All texts, insults included, are made up for the tests.
"""

import random
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from llm.helpers import by_id

from tillroll.llm import components, exact_dedup, line_dedup, mixing, near_dedup, quality, toxicity
from tillroll.llm.components import connected_components


def sentence(pick, n, vocabulary=500):
    return " ".join(f"w{pick.randrange(vocabulary)}" for _ in range(n))


def test_shared_lines(documents):
    menu = "Home | News | Sport | Weather | Contact us today"
    rows = [(i, f"own line {i}\n  {menu.upper() if i % 2 else menu}\t\n\nshort") for i in range(5)]
    rows += [(7, None), (8, ""), (None, menu), (9, f"{menu}x\n{menu}x")]
    found = by_id(line_dedup.drop_shared_lines(documents(rows)))
    texts = dict(rows)
    for i in range(4):
        assert found[i] == {"n_lines": 4, "n_dropped": 1, "text": f"own line {i}\n\nshort"}
    for i in (4, None, 9):
        assert found[i]["text"] == texts[i] and found[i]["n_dropped"] == 0
    assert found[7] == found[8] == {"n_lines": 1, "n_dropped": 0, "text": ""}
    four = line_dedup.drop_shared_lines(documents([r for r in rows if r[0] != 3]))
    assert all(r.n_dropped == 0 for r in four.collect())


@pytest.mark.parametrize("n", [1, 2, 3, 7, 1000, 5000])
def test_perfect_hash_is_minimal(n):
    digests = exact_dedup._numbers([sha256(str(i).encode()).digest() for i in range(n)])
    seeds, slots = exact_dedup.perfect_hash(digests)
    assert sorted(slots.tolist()) == list(range(n))
    assert (exact_dedup.find_slots(seeds, n, digests) == slots).all()


def test_exact_copies(documents, monkeypatch):
    monkeypatch.setattr(exact_dedup, "PART_ROWS", 4)  # spreads the copies over several tasks
    rows = [(i, ["One text", "one TEXT", "other", "ÄÖ", "äö", None, ""][i % 7]) for i in range(70)]
    rows += [(100, "twice"), (100, "twice"), (None, "other"), (None, "no id"), (None, "no id")]
    groups = defaultdict(list)
    for i, text in rows:
        groups["".join(c.lower() if c.isascii() else c for c in text or "")].append(i)
    found = exact_dedup.find_copies(documents(rows)).collect()
    expected = Counter()
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        for i in ids:
            expected[sha256(text.encode()).digest(), i, keep, len(ids)] += 1
    assert Counter((bytes(r.digest), r.doc_id, r.keep_id, r.copies) for r in found) == expected
    kept = Counter(bytes(r.digest) for r in found if r.kept)
    assert kept == {sha256(text.encode()).digest(): 1 for text in groups}
    left = exact_dedup.drop_copies(documents(rows))
    assert left.columns == documents([]).columns and left.count() == len(groups)
    assert exact_dedup.find_copies(documents([])).count() == 0


def test_copies_of_known_texts(documents):
    known = exact_dedup.DigestIndex(
        exact_dedup.distinct_digests(exact_dedup.text_digests(documents([(1, "old"), (2, "OLD")]), "doc_id", "text"))
    )
    batch = documents([(10, "Old"), (11, "new"), (12, "NEW"), (13, "single")])
    found = by_id(exact_dedup.find_copies_of_known(batch, known))
    summary = {i: (r["keep_id"], r["copies"], r["kept"]) for i, r in found.items()}
    assert summary == {10: (2, 2, False), 11: (12, 2, False), 12: (12, 2, True), 13: (13, 1, True)}


def brute_force_components(rows, size):
    sets = {}
    for i, text in rows:
        ws = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        sets[i] = {tuple(ws[k : k + size]) for k in range(max(1, len(ws) - size + 1) if ws else 0)}
    component = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 80 * len(a | b) and component[i] != component[j]:
                    component[i] = component[j] = min(component[i], component[j])
                    changed = True
    return {i: (len(sets[i]), component[i]) for i in sets}


@pytest.mark.parametrize("block", [near_dedup.BLOCK_SHINGLES, 1500])
def test_near_duplicates(documents, monkeypatch, block):
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", block)
    pick, rows = random.Random(3), [(900, None), (901, ""), (902, "one"), (903, "ONE"), (904, " one two ")]
    for group in range(6):
        base = sentence(pick, 120).split()
        for copy in range(12):
            text = list(base)
            for _ in range(pick.choice([0, 0, 1, 3, 5, 8])):
                text[pick.randrange(len(text))] = f"x{pick.randrange(9)}"
            rows.append((group * 20 + copy, " ".join(text)))
    found = by_id(near_dedup.find_near_duplicates(documents(rows), shingle_words=4))
    expected = brute_force_components(rows, 4)
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in found.items()} == expected
    assert all(r["kept"] == (r["component_id"] == i) for i, r in found.items())
    kept = near_dedup.drop_near_duplicates(documents([(i, t) for i, t in rows if i > 890] + [(None, "one")]))
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 900, 901, 902, 904]


def test_near_duplicates_of_rows_that_share_an_id(documents):
    rows = [(1, "one two three"), (2, "ONE two three"), (2, "another text"), (3, "last"), (3, "last")]
    kept = near_dedup.drop_near_duplicates(documents(rows))
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [
        (1, "one two three"),
        (2, "another text"),
        (3, "last"),
    ]


def test_rows_of_a_frequent_key_are_joined_in_parts(spark, monkeypatch):
    monkeypatch.setattr(components, "PART_ROWS", 3)
    links = spark.createDataFrame([(i, 0) for i in range(1, 30)] + [(51, 50), (52, 51)], "a long, b long")
    found = connected_components(links).collect()
    assert {r.node: r.component for r in found} == {i: 0 for i in range(30)} | {50: 50, 51: 50, 52: 50}
    assert len(found) == 33


def test_documents_that_share_a_labelled_id_are_one_example(spark, documents):
    texts = documents([(1, f"text {i}") for i in range(5000)] + [(2, "bad")])
    labels = spark.createDataFrame([(1, 0), (1, 0), (2, 1)], "doc_id long, toxic int")
    index = toxicity.index_examples(texts, labels)
    assert sorted(zip(index.ids.tolist(), index.labels.tolist())) == [(1, 0.0), (2, 1.0)]


def test_components_of_long_paths(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (103, 101), (7, 7)]
    random.Random(1).shuffle(links)
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    expected = {i: 0 for i in range(41)} | {100: 100, 101: 100, 103: 100}
    assert {r.node: r.component for r in found.collect()} == expected


def test_source_mix(documents):
    pick = random.Random(5)
    rows = [
        (i, sentence(pick, 1 + int(pick.paretovariate(1)) % 900), source)
        for i, source in enumerate(["a"] * 900 + ["b"] * 700 + ["c"] * 60 + [None] * 300)
    ]
    rows += [(5000, None, "a"), (5001, "", None)]
    found = [by_id(mixing.mix_sources(documents(rows).repartition(n))) for n in (1, 5)]
    assert found[0] == found[1]
    total, sources = 0, defaultdict(lambda: [0, 0, 0.0, 0])
    for i, text, source in rows:
        row = found[0][i]
        assert row["size"] == len((text or "").split()) and row["copies"] in (0, 1, 2)
        total += row["size"]
        sources[source][0] += row["size"]
        sources[source][1] += row["size"] * row["copies"]
        sources[source][2] = row["target"]
    # Weights by name, None last: a 5, b 2, c 1, None 5.
    assert sum(target for _, _, target, _ in sources.values()) == pytest.approx(1.5 * total)
    for size, taken, target, _ in sources.values():
        assert target <= 2 * size + 1e-6 and abs(taken - target) <= 0.02 * target + 1
    mix = mixing.take_mix(documents(rows))
    assert mix.columns == [*documents([]).columns, "copy_"]
    assert Counter(r.doc_id for r in mix.collect()) == Counter(
        {i: r["copies"] for i, r in found[0].items() if r["copies"]}
    )


def test_mix_of_rows_that_share_an_id_or_have_none(documents):
    pick = random.Random(6)
    # Ids are missing in one source, and equal in half of another.
    rows = [(None, sentence(pick, 20 + i % 30), "a") for i in range(400)]
    rows += [(7 if i % 2 else i, sentence(pick, 20 + i % 30), "b") for i in range(1000, 1400)]
    taken = mixing.mix_sources(documents(rows)).select("source_size", "target").distinct().collect()
    mixes = [mixing.take_mix(documents(rows).repartition(n)).collect() for n in (1, 4)]
    assert Counter((r.doc_id, r.text, r.copy_) for r in mixes[0]) == Counter(
        (r.doc_id, r.text, r.copy_) for r in mixes[1]
    )
    words = Counter()
    for r in mixes[0]:
        words[r.source] += len(r.text.split())
    assert sorted(words.values()) == pytest.approx(sorted(r.target for r in taken), rel=0.02)


def test_balanced_sampling_keeps_totals():
    random_numbers = np.random.default_rng(2)
    sizes, chances = random_numbers.integers(1, 1000, 400), np.full(400, 0.3)
    moved = mixing.balance(sizes, chances, random_numbers.random(400))
    assert ((moved > 0) & (moved < 1)).sum() <= 2
    assert moved.sum() == pytest.approx(120) and moved @ sizes == pytest.approx(0.3 * sizes.sum())


def labelled(pick, n, marks, every):
    """Made-up documents of which one in ``every`` has marks among its words."""
    rows, labels = [], []
    for i in range(n):
        ws = sentence(pick, 60).split()
        if i % every == 0:
            for _ in range(8):
                ws[pick.randrange(60)] = pick.choice(marks)
        rows.append((i, " ".join(ws)))
        labels.append((i, int(i % every == 0)))
    return rows, labels


def test_quality_of_held_out_documents(spark, documents):
    rows, labels = labelled(random.Random(8), 600, ["!!!", "$$$ $$$", "BUY"], every=3)
    table = spark.createDataFrame([(i, 1 - y) for i, y in labels if i < 400] + [(1, None)], "doc_id long, quality int")
    texts = documents([*rows, (1000, None), (None, "x")])
    weights = quality.train_quality_model(texts, table)
    assert (quality.train_quality_model(texts.repartition(7), table) == weights).all()
    scores = by_id(quality.score_quality(texts, weights))
    right = sum((scores[i]["score"] < 0.5) == bool(y) for i, y in labels if i >= 400)
    assert right >= 0.95 * 200 and 0 <= scores[1000]["score"] <= 1
    untrained = quality.train_quality_model(texts, table.limit(0))
    assert by_id(quality.score_quality(texts, untrained))[0]["score"] == 0.5


def test_toxicity_of_held_out_documents(spark, documents, monkeypatch):
    rows, labels = labelled(random.Random(9), 600, ["zonk", "zonked", "blarg", "fnordling"], every=8)
    table = spark.createDataFrame([(i, y) for i, y in labels if i < 400] + [(1, None)], "doc_id long, toxic int")
    texts = documents([*rows, (1000, None), (None, "x")])
    monkeypatch.setattr(toxicity, "MAX_SHARE", 0.2)
    index = toxicity.index_examples(texts, table)
    scores = by_id(toxicity.score_toxicity(texts, index))
    right = sum((scores[i]["score"] >= 0.3) == bool(y) for i, y in labels if i >= 400)
    assert right >= 0.95 * 200
    assert scores[1000]["evidence"] == [] and scores[1000]["score"] == pytest.approx(50 / 400)
    kept = toxicity.drop_toxic(texts, index, threshold=0.4)
    assert kept.columns == texts.columns and abs(kept.count() - (602 - 75)) <= 20
    # The index gives the same neighbours as comparing with every example.
    vectors = np.zeros((len(index.ids), len(index.idf)))
    for place, i in enumerate(index.ids):
        at, weights = index.vector(toxicity.stem_counts(rows[i][1].encode()))
        vectors[place, at] = weights
    for i in range(400, 450):
        counts = toxicity.stem_counts(rows[i][1].encode())
        at, weights = index.vector(counts)
        cosines = np.sort(vectors[:, at] @ weights)[::-1][: toxicity.NEIGHBOURS]
        assert index.nearest(counts)[1] == pytest.approx(cosines[cosines > 0], abs=1e-6)


def test_toxicity_where_insults_are_frequent_or_rare(spark, documents):
    pick = random.Random(4)
    insults = ["zonk", "blarg", "fnord", "quux"]
    rows = [(i, sentence(pick, 40)) for i in range(1500)]
    labels = [(i, int(i % 5 == 0)) for i in range(1500)]
    # A fifth of the texts are toxic, most by insults that many share and some by a rare one.
    for i in range(0, 1500, 5):
        rows[i] = (i, f"{rows[i][1]} {'wirp wirp' if i % 250 == 0 else ' '.join(pick.sample(insults, 3))}")
    hot = f"{sentence(pick, 20)} blarg fnord quux"
    copies = [(i, hot) for i in range(2000, 2300)]
    table = spark.createDataFrame([x for x in labels if x[0] < 1400], "doc_id long, toxic int")
    texts = documents([*rows, *copies])
    index = toxicity.index_examples(texts, table)
    assert {"zonk", "blar", "fnor", "quux", "wirp"} <= index.number.keys()
    scores = by_id(toxicity.score_toxicity(texts, index))
    assert all(scores[i]["score"] >= 0.3 for i, _ in copies)
    right = sum((scores[i]["score"] >= 0.3) == bool(y) for i, y in labels if i >= 1400)
    assert right >= 95


def test_words_with_equal_checksums_are_told_apart(documents):
    # Made-up words; "plumless" and "buckeroo" have the same 32-bit checksum.
    texts = [(1, "plumless one two three"), (2, "buckeroo one two three")]
    found = by_id(near_dedup.find_near_duplicates(documents(texts), shingle_words=4))
    assert {row["component_id"] for row in found.values()} == {1, 2}
