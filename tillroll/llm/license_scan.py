"""Finds software licence notices in whole texts with a positional index of rare words.

Every licence template is a run of words. The index keeps, for the rarest words of each
template (highest inverse document frequency among the templates), where in the template
they stand. A text's words are looked up once; each hit proposes the place where that
template would start, and hits that propose the same place are intersected. Only such
places are compared word by word, and a notice counts when its mandatory phrases stand
there in full and enough of the remaining words, weighted by rarity, are in place.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tillroll.llm.texts import map_texts, words


@dataclass(frozen=True)
class Template:
    """A licence notice: its label, its words and the phrases that must stand in full."""

    label: str
    text: str
    phrases: tuple[str, ...]


def phrase(label: str, text: str) -> Template:
    """A template that is one mandatory phrase."""
    return Template(label, text, (text,))


# Names that state a licence family wherever they stand.
FAMILY_PHRASES = (
    phrase("mit", "mit license"),
    phrase("apache", "apache license"),
    phrase("gpl", "general public license"),
)
# Versions and notices, labelled with their public licence identifiers.
NOTICES = (
    phrase("apache-2.0", "apache license version 2 0"),
    phrase("gpl-2.0", "gnu general public license version 2"),
    phrase("gpl-3.0", "gnu general public license version 3"),
    phrase("lgpl", "gnu lesser general public license"),
    phrase("agpl", "gnu affero general public license"),
    phrase("mpl-2.0", "mozilla public license version 2 0"),
    phrase("bsd-3-clause", "bsd 3 clause license"),
    phrase("bsd-2-clause", "bsd 2 clause license"),
    phrase("cc-by", "creative commons attribution"),
    Template(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this "
        "software and associated documentation files the software to deal in the software "
        "without restriction",
        ("permission is hereby granted free of charge", "without restriction"),
    ),
    Template(
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or "
        "without fee is hereby granted",
        ("for any purpose with or without fee is hereby granted",),
    ),
    Template(
        "bsd",
        "redistribution and use in source and binary forms with or without modification are "
        "permitted provided that the following conditions are met",
        ("redistribution and use in source and binary forms",),
    ),
    Template(
        "gpl",
        "this program is free software you can redistribute it and or modify it under the terms "
        "of the gnu general public license as published by the free software foundation",
        ("free software", "gnu general public license"),
    ),
)
# Rare words that the index holds of each template, and the share of a template's word
# weight that must be in place beside its mandatory phrases.
RARE_WORDS = 3
MIN_SHARE = 0.8


class RareWordIndex:
    """Positions of each template's rarest words, for lookup by word."""

    def __init__(self, templates: tuple[Template, ...]) -> None:
        self.templates = [(t.label, words(t.text.encode())) for t in templates]
        used_by = Counter(w for _, ws in self.templates for w in set(ws))
        self.idf = {w: math.log(1 + len(templates) / n) for w, n in used_by.items()}
        self.weight = [sum(self.idf[w] for w in ws) for _, ws in self.templates]
        self.mandatory = [_phrase_places(t) for t in templates]
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        self.needed = []
        for number, (_, ws) in enumerate(self.templates):
            rare = sorted(range(len(ws)), key=lambda i: (-self.idf[ws[i]], i))[:RARE_WORDS]
            # A template is proposed by any one of these when the others may be altered.
            self.needed.append(len(rare) if len(self.mandatory[number]) == len(ws) else 1)
            for place in rare:
                self.postings[ws[place]].append((number, place))

    def find(self, text_words: list[bytes]) -> tuple[list[tuple[int, int, float]], float]:
        """Matches as (template, first word, share of weight), and the best share seen."""
        votes: Counter[tuple[int, int]] = Counter()
        postings = self.postings
        for i in [i for i, w in enumerate(text_words) if w in postings]:
            for number, place in postings[text_words[i]]:
                votes[number, i - place] += 1
        found, best = [], 0.0
        for (number, start), n in votes.items():
            ws = self.templates[number][1]
            if n < self.needed[number] or start < 0:
                continue
            here = text_words[start : start + len(ws)]
            share = sum(self.idf[a] for a, b in zip(ws, here) if a == b) / self.weight[number]
            best = max(best, share)
            if share >= MIN_SHARE and all(
                p < len(here) and here[p] == ws[p] for p in self.mandatory[number]
            ):
                found.append((number, start, min(share, 1.0)))
        return sorted(found, key=lambda m: (m[1], m[0])), min(best, 1.0)


def _phrase_places(template: Template) -> list[int]:
    """Places in the template that its mandatory phrases cover."""
    ws, places = words(template.text.encode()), set()
    for text in template.phrases:
        part = words(text.encode())
        starts = [i for i in range(len(ws)) if ws[i : i + len(part)] == part]
        if not starts:
            raise ValueError(f"{template.label}: phrase {text!r} is not in the template")
        places.update(range(starts[0], starts[0] + len(part)))
    return sorted(places)


_MATCH = T.StructType(
    [
        T.StructField("label", T.StringType()),
        T.StructField("family", T.BooleanType()),
        T.StructField("first_word", T.LongType()),
        T.StructField("share", T.DoubleType()),
    ]
)
_RESULT = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("matches", T.ArrayType(_MATCH)),
        T.StructField("score", T.DoubleType()),
    ]
)


def scan_licenses(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    families: tuple[Template, ...] = FAMILY_PHRASES,
    notices: tuple[Template, ...] = NOTICES,
) -> DataFrame:
    """Every licence notice in every whole text, one row per document.

    Returns the id, ``n_words``, ``matches`` (label, whether it is a family phrase, number
    of its first word from 0, share of the template in place) in text order, and ``score``,
    the best share any template reached. Null and empty texts have no words, no matches and
    a score of 0; repeated rows each get their own row; a null id stays null.
    """
    templates = families + notices

    def start():
        index = RareWordIndex(templates)

        def compute(texts):
            for text in texts:
                ws = words(text)
                found, best = index.find(ws)
                labelled = [
                    {
                        "label": templates[n].label,
                        "family": n < len(families),
                        "first_word": at,
                        "share": share,
                    }
                    for n, at, share in found
                ]
                yield len(ws), labelled, best

        return compute

    return map_texts(documents, [id_column], text_column, _RESULT, start)
