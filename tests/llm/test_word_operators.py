"""Phrases, spelling variants and quality rules against plain versions, on texts made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tillroll.llm import collocations, quality_rules, spelling_variants
from tillroll.llm.jobs import phrase_collocations, usual_texts

LOWER = {capital: capital + 32 for capital in range(65, 91)}


def rows(df):
    return {tuple(r) for r in df.collect()}


@pytest.fixture(scope="module")
def texts(spark):
    """Texts in three languages that share passages, with odd rows among them."""
    dice = random.Random(5)
    words = [f"{a}{b}" for a in ("ba", "É", "co-", "de", "the") for b in ("", "ra", "lu", "mi")]
    passages = [" ".join(dice.choices(words, k=7)) for _ in range(4)]
    made = []
    for n in range(160):
        parts = dice.choices(words, [1 / (i + 1) for i in range(len(words))], k=dice.randrange(60))
        made.append((" ".join(parts) + dice.choice([". ", "\n", " ", "\t"]) + dice.choice(passages), dice.choice(["en", "fr", None])))
    made += [(None, "en"), ("", "en"), ("  \n", None), ("a a a a a a a", "fr"), (made[0][0] * 50, "en"), made[1], made[1]]
    rows = [(n, text, lang, "x", 1) for n, (text, lang) in enumerate(made)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, phrase string, n int").repartition(3)


def best_phrases(documents, min_count, limit, max_words=5):
    """The definition of the collocations, word for word."""
    counts, totals = defaultdict(Counter), Counter()
    for row in documents.collect():
        lang = row.lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", (row.text or "").translate(LOWER)):
            found = re.findall("[^ \t]+", piece)
            totals[lang] += len(found)
            for size in range(1, max_words + 1):
                counts[lang].update(tuple(found[i : i + size]) for i in range(len(found) - size + 1))
    result = set()
    for lang, count in counts.items():
        phrases = {p for p, n in count.items() if len(p) > 1 and n >= min_count}
        parts = {
            p[i:j] for p in phrases for i in range(len(p)) for j in range(i + 2, len(p) + 1)
            if j - i < len(p) and count[p] >= count[p[i:j]]
        }
        scored = []
        for p in phrases - parts:
            cuts = [(1000 * count[p] * totals[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            scored.append((-score, -count[p], " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:limit], 1):
            result.add((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return result


@pytest.mark.parametrize("first_reach", [1, 64])
def test_collocations_equal_their_definition(texts, monkeypatch, first_reach):
    # From a narrow first search the frontier has to be extended.
    monkeypatch.setattr(collocations, "FIRST_REACH", first_reach)
    found = collocations.find_collocations(texts, min_count=6, limit=15)
    assert rows(found) == best_phrases(texts, 6, 15)


def test_collocations_of_a_small_batch_and_of_nothing(texts, monkeypatch):
    monkeypatch.setattr(collocations, "_BATCH_WORDS", 50)
    assert rows(collocations.count_phrases(texts.select(F.coalesce("lang", F.lit("und")), "text"), 1).select("lang", "phrase"))
    assert collocations.find_collocations(texts.limit(0)).count() == 0


def test_collocation_job(texts, spark, scratch_dir):
    texts.write.parquet(f"{scratch_dir}/documents.parquet")
    found = phrase_collocations(spark, scratch_dir)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert rows(found) == best_phrases(texts, 100, 2000)


def edits(word):
    letters = "abcdefghijklmnopqrstuvwxyzàé"
    for i in range(len(word) + 1):
        yield from (word[:i] + c + word[i:] for c in letters)
        if i < len(word):
            yield word[:i] + word[i + 1 :]
            yield from (word[:i] + c + word[i + 1 :] for c in letters)


def test_spelling_variants_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(spelling_variants, "_PART_WORDS", 3)  # so that blocks are cut
    dice = random.Random(3)
    base = ["grammar", "grammarà", "separate", "necessary", "stopping", "mnopqrstu"]
    words = [word for word in base for _ in range(400)]
    for word in base:
        words += [w for w in dice.sample(sorted(set(edits(word))), 60) for _ in range(dice.choice([1, 2, 3, 30]))]
    words += ["lantern"] * 400 + ["lanterns"] * 40 + ["lanternst"] * 4  # a variant of a variant
    dice.shuffle(words)
    texts = [(" 7".join(words[i::40]).replace("gra", "GRA"),) for i in range(40)]
    texts += [(None,), ("",), ("É" * 5000 + " " + "É" * 5001,), ("É" * 5000 + " " + "É" * 5001,)]
    df = spark.createDataFrame(texts, "text string").withColumns({"word": F.lit(1), "n": F.lit("x")}).repartition(3)

    counts = Counter(w for (text,) in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (text or "").translate(LOWER)))
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: set(edits(w)) & counts.keys() - {w} for w in counts}
    near["É" * 5000], near["É" * 5001] = {"É" * 5001}, {"É" * 5000}
    form = {w: min(near[w], key=lambda x: (-counts[x], x)) for w in counts if near[w]}
    form = {w: f for w, f in form.items() if counts[f] >= 10 * counts[w]}
    expected = set()
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        expected.add((word, form.get(word), root, n, len(near[word]), counts.get(form.get(word))))
    assert rows(spelling_variants.find_variants(df)) == expected
    assert any(f in form for f in form.values())
    assert spelling_variants.find_variants(df.limit(0)).count() == 0


def plain_counts(text):
    words = re.findall("[^ \t-\r]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if line.strip(" \t\n\r\x0b\x0c")]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_quality_rules(spark, scratch_dir):
    dice = random.Random(1)
    usual = lambda: " ".join("".join(dice.choices("abcdefgé", k=dice.randrange(3, 8))) for _ in range(80))
    texts = [usual() for _ in range(230)]
    odd = {
        "symbols": " ### ".join(usual().split()),
        "word_length": " ".join(word * 4 for word in usual().split()),
        "repeated_lines": usual() + "\n" + "\n".join(["read more"] * 9),
        "repeated_words": usual() + 8 * " this is so very much",
    }
    short = ["", None, "a b a b a b", usual()[:90], "x " * 90, "\n \x0b\n" + usual()]
    rows = [(n, text, "en", "web") for n, text in enumerate([*texts, *odd.values(), *short])]
    rows += [(900, odd["symbols"], None, None), (901, None, None, "web")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    df.withColumns({"kept": F.lit(1), "n_words": F.lit("x")}).repartition(3).write.parquet(f"{scratch_dir}/documents.parquet")
    found = {r.doc_id: r for r in usual_texts(spark, scratch_dir).collect()}
    assert len(found) == len(rows)
    for doc_id, text, *_ in rows:
        r = found[doc_id]
        assert tuple(r)[1:6] == plain_counts(text or ""), doc_id
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
    assert sum(found[n].kept for n in range(230)) == 230
    for n, reason in enumerate(odd, 230):
        assert reason in found[n].reasons and not found[n].kept, reason
    assert [found[n].kept for n in range(234, 240)] == [False] * 5 + [True]
    # The only document of its kind is what is usual there.
    assert found[900].kept
    assert quality_rules.judge_texts(df.limit(0)).count() == 0


def test_sketches_of_parts_are_merged(spark):
    measured = spark.range(3000).selectExpr(
        "'en' AS lang", "'web' AS source", "100L AS n_words", "300 + id % 200 AS word_chars", "0L AS n_symbols",
        "10L AS n_lines", "0L AS n_dup_lines", "0L AS n_repeat_words", "false AS base_failed",
    )
    whole = quality_rules.sketch_ratios(measured)
    parts = [quality_rules.sketch_ratios(measured.where(f"word_chars % 3 = {n}")) for n in range(3)]
    merged = parts[0].unionByName(parts[1]).unionByName(parts[2])
    ranges = quality_rules.usual_ranges(whole).first()
    assert quality_rules.usual_ranges(merged).first() == ranges
    # Quartiles of 3.5 and 4.5, and five times their distance on both sides.
    assert abs(ranges.word_length.low + 1.5) < 0.3 and abs(ranges.word_length.high - 9.5) < 0.3
