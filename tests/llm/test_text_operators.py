"""Operators on single texts, against plain versions of what they compute.

All texts, licence notices aside, are made up for the tests.
"""

import os
import random

import pytest
from llm.helpers import by_id
from tokenizers import Tokenizer

from tillroll.llm import decontamination, license_scan, main_text, token_counts

WORDS = "the of red Über straße 42 naïve dont xray a b c".split()


def made_up(seed, n):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(n))


def test_license_phrases_and_notices(documents):
    grant = (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "without restriction."
    )
    found = by_id(
        license_scan.scan_licenses(
            documents(
                [
                    (1, "The MIT\nLicense. Or: mit license"),
                    (2, "Apache License, Version 2.0 and GNU General Public License, version 3"),
                    (3, grant),
                    (4, "So: " + grant.replace("free of charge", "for money")),
                    (5, "mit licenses; license mit; general public"),
                    (6, None),
                    (7, ""),
                    (None, "MIT License"),
                ]
            )
        )
    )
    labels = {i: [(m["label"], m["first_word"]) for m in row["matches"]] for i, row in found.items()}
    assert labels[1] == [("mit", 1), ("mit", 4)]
    assert labels[2] == [
        ("apache", 0), ("apache-2.0", 0), ("gpl-3.0", 6), ("gpl", 7),
    ]
    assert labels[3] == [("mit", 0)] and found[3]["score"] == pytest.approx(1.0)
    assert labels[4] == labels[5] == labels[6] == labels[7] == []
    assert 0 < found[4]["score"] < 1 and found[6]["n_words"] == 0 and found[6]["score"] == 0
    assert labels[None] == [("mit", 0)]


def test_licenses_on_empty_table(documents):
    assert license_scan.scan_licenses(documents([])).count() == 0


def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_token_counts_equal_the_tokenizer(documents, monkeypatch):
    library = Tokenizer.from_file(tokenizer_path())
    pick = random.Random(7)
    letters = "abcdethiS'sredll 19.,!\n\t<|>éß中文字Σςİ́\x00\x1c\x85"
    texts = ["".join(pick.choice(letters) for _ in range(pick.randint(0, 80))) for _ in range(3000)]
    texts += ["", " ", "it's <|endoftext|>we'LL x<|startoftext|>don't <|endoftext", "a" * 5000]
    expected = [len(library.encode(t, add_special_tokens=False).ids) for t in texts]
    counter = token_counts.TokenCounter(open(tokenizer_path(), encoding="utf-8").read())
    assert [counter.count(t) for t in texts] == expected
    # The same through state maps of many short chunks.
    monkeypatch.setattr(token_counts, "CHUNK", 5)
    assert [counter.count(t) for t in texts] == expected
    # And with tables that overflow all the time.
    monkeypatch.setattr(token_counts, "TABLE_SIZE", 3)
    assert [counter.count(t) for t in texts[:300]] == expected[:300]


def test_token_counts_of_a_table(documents):
    rows = [(1, "a photo of Übung"), (2, None), (3, ""), (3, ""), (None, "cat")]
    found = token_counts.count_tokens(documents(rows), tokenizer_path()).collect()
    counted = sorted((r.doc_id or 0, r.n_bytes, r.n_tokens) for r in found)
    library = Tokenizer.from_file(tokenizer_path())
    n = len(library.encode("a photo of Übung", add_special_tokens=False).ids)
    assert counted == [(0, 3, 1), (1, 17, n), (2, 0, 0), (3, 0, 0), (3, 0, 0)]


def test_benchmark_passages(spark, documents):
    items = {1: made_up(1, 30), 2: made_up(2, 12), 3: "Only FOUR words here", 4: None, 5: "..."}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    inside = items[1].split(" ")
    # Only A-Z count as upper case.
    shouted = "".join(c.upper() if c.isascii() else c for c in " ".join(inside[3:15]))
    rows = [
        (1, "Intro: " + shouted + " end"),
        (2, " ".join(inside[3:12])),
        (3, "x " + items[2] + ", only four? words! here"),
        (4, None),
        (5, items[1] + " / " + items[1]),
    ]
    texts = dict(rows)
    found = by_id(decontamination.find_benchmark_passages(documents(rows), benchmark))
    assert [found[i]["items"] for i in range(1, 6)] == [["1"], [], ["2", "3"], [], ["1"]]
    first = found[1]["passages"][0]
    assert texts[1][first["start"] : first["end"]] == shouted
    n_words = len(decontamination.words(texts[3].encode()))
    assert found[3]["passages"][0]["word"] == 1 and found[3]["n_words"] == n_words
    kept = decontamination.drop_contaminated(documents(rows), benchmark)
    assert sorted(r.doc_id for r in kept.collect()) == [2, 4]


def test_passages_of_a_benchmark_in_many_blocks(spark, documents, monkeypatch):
    benchmark = spark.createDataFrame([(i, made_up(i, 25)) for i in range(20)], "item_id long, text string")
    texts = documents([(i, made_up(100 + i, 9) + " | " + made_up(i, 25)) for i in range(20)] + [(99, "no")])
    whole = by_id(decontamination.find_benchmark_passages(texts, benchmark))
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 300)
    assert by_id(decontamination.find_benchmark_passages(texts, benchmark)) == whole


ARTICLE = "The river rose in the night and the people of the town had to leave it for a while. " * 4


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("", ""),
        ("plain < text", ""),
        (
            "<nav><a href=/>Home</a></nav><article><header><h1>A &amp; B</h1></header><p>One<b>two</b>\n"
            "three<p>Four&nbsp;five<div class='comments'><p>Nice!</div></article><footer>(c)</footer>",
            "A & B\n\nOnetwo three\n\nFour five",
        ),
        (
            "<html class=has-sidebar><title>T</title><script>'<p>x</p>'</script><!-- <p>no --><div class=menu>"
            f"<ul><li><a>All the news of the day</a></ul></div><h2>Flood</h2><p>{ARTICLE}</p><p>It was so.</p>"
            f"<p>{ARTICLE}</p><div><a>Next of the many stories that we have for you</a></div>"
            "<div id=cookie-notice>We use cookies on the site and you have to agree with it</div>",
            f"Flood\n\n{ARTICLE.strip()}\n\nIt was so.\n\n{ARTICLE.strip()}",
        ),
        ("<main><p>" + ARTICLE + "<aside>" + ARTICLE + "</aside></main><p>" + ARTICLE, ARTICLE.strip()),
        (  # the story stands outside the articles, which are teasers
            f"<div><h1>Flood</h1><p>{ARTICLE}</p><p>It was so.</p><p>{ARTICLE}</p></div>"
            "<article><h3><a href=/1>Storm</a></h3><p>More on the storm.</p></article>"
            "<article><h3><a href=/2>Snow</a></h3><p>More on the snow.</p></article>",
            f"Flood\n\n{ARTICLE.strip()}\n\nIt was so.\n\n{ARTICLE.strip()}",
        ),
        (  # a block of links ends the article, whose short blocks belong to it
            f"<h1>Flood</h1><article><p>{ARTICLE}</p><p>Yes.</p><p><a>Water</a> <a>Rain</a></p></article>",
            f"Flood\n\n{ARTICLE.strip()}\n\nYes.",
        ),
        (  # a long list of links in the article is no text, nor is its heading
            f"<article><p>{ARTICLE}</p><h2>See also</h2><ul><li><a>{ARTICLE}</a></ul><p>It was so.</p></article>",
            f"{ARTICLE.strip()}\n\nIt was so.",
        ),
        (  # a short citation stays between paragraphs, and so does a block without function words
            f"<article><p>{ARTICLE}</p><p><a>River report</a></p><p>{'Rain 12 mm, ' * 9}</p><p>{ARTICLE}</p></article>",
            f"{ARTICLE.strip()}\n\nRiver report\n\n{('Rain 12 mm, ' * 9).strip()}\n\n{ARTICLE.strip()}",
        ),
        (
            f"<div class='layout has-sidebar'><article><p>{ARTICLE}</p></article>"
            f"<div class=sidebar><p>{ARTICLE}</p></div></div>",
            ARTICLE.strip(),
        ),
        (  # by its name the wrapper is an aside, but it holds the article
            f"<div class=sidebar-left><article><p>It rained.</p><div class=share>Tell all</div></article></div>"
            f"<div class=related-posts><p>{ARTICLE}</p></div>",
            "It rained.",
        ),
        (f"<article><p>It rained.</p><div class=promo><p>{ARTICLE}</p></div></article>", "It rained."),
        (f"<p>{ARTICLE}</p><div class=post-comments><p>{ARTICLE}</p><p>{ARTICLE}</p></div>", ARTICLE.strip()),
        (f"<div id=widget><p>{ARTICLE}</p><p class=ad>Buy now</p></div>", ARTICLE.strip()),
    ],
)
def test_main_text(html, text):
    assert main_text.main_text(html) == text


def test_main_text_of_a_table(spark):
    rows = [(1, None, "<article>a<br>b<br><br>c</article>"), (2, "u", None), (2, "u", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = main_text.extract_main_text(pages).collect()
    assert sorted((r.page_id, r.text) for r in found) == [(1, "a b\n\nc"), (2, ""), (2, "")]
