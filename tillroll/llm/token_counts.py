"""Counts subword tokens with a tokenizer compiled to a deterministic transducer.

The tokenizer file lists merges of a byte-pair encoding whose words end in a marker. The
encoding of a word's first bytes never depends on later ones except through its last few
tokens, so encoding is finite-state: a state holds the starts from which a token may still
end later, with the token before each start. A transition reads one byte and carries the
number of tokens by which the encoding grows. States are made when a text first needs them.

A text is read in chunks. A chunk's state map says how many tokens lie between its first and
last white space and keeps the open ends; maps compose associatively, so they are combined
pairwise in a logarithmic number of rounds, whatever the length of the text.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable
from functools import lru_cache

import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tillroll.llm.texts import map_texts

# Entries kept for words, states and token pairs before a table starts afresh.
TABLE_SIZE = 400_000
# Characters in a chunk of a text.
CHUNK = 1 << 16
# Rank of pairs that never merge.
_NEVER = float("inf")

_FIRST_SPACE = regex.compile(r"\s")
_LAST_SPACE = regex.compile(r"(?r)\s")


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable bytes stand for themselves; the others take the letters from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class _Table(dict):
    """Computes missing entries and starts afresh when full, which bounds its memory."""

    def __init__(self, compute: Callable) -> None:
        super().__init__()
        self.compute = compute

    def __missing__(self, key):
        value = self.compute(key)
        if len(self) >= TABLE_SIZE:
            self.clear()
        self[key] = value
        return value


class _State:
    """Where a token may still have started: (text since, token before, tokens since)."""

    __slots__ = ("open", "transitions")

    def __init__(self, open_starts: tuple[tuple[str, str, int], ...]) -> None:
        self.open = open_starts
        self.transitions: dict[str, tuple[_State, int]] = {}


class CountingTransducer:
    """Token counts of single words, read byte by byte."""

    def __init__(self, merges: list[tuple[str, str]], alphabet: list[str], word_end: str) -> None:
        self.rank = {pair: i for i, pair in enumerate(merges)}
        self.tokens = {a + b for a, b in merges} | {x + e for x in alphabet for e in ("", word_end)}
        self.beginnings = {t[:i] for t in self.tokens for i in range(1, len(t))}
        self.word_end = word_end
        self.letters = _byte_letters()
        self.edges = _Table(self._edges)
        self.follows = _Table(self._follows)
        self.states = _Table(_State)

    def _edges(self, token: str) -> tuple[list, list] | None:
        """Pieces at the token's left and right edge while it is merged from single letters.

        Each comes with the rank of the merge that takes it up. None if merging the token's
        letters gives other tokens.
        """
        stem = token.removesuffix(self.word_end)
        parts = [*stem[:-1], stem[-1] + token[len(stem) :]]
        if len(parts) == 1:
            return [(token, _NEVER)], [(token, _NEVER)]
        while len(parts) > 2:
            ranks = [self.rank.get(pair, _NEVER) for pair in zip(parts, parts[1:])]
            i = ranks.index(min(ranks))
            if ranks[i] == _NEVER:
                return None
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        last = self.rank.get(tuple(parts), _NEVER)
        if last == _NEVER:
            return None
        (left, _), (_, right) = self.edges[parts[0]], self.edges[parts[1]]
        whole = (token, _NEVER)
        return [*left[:-1], (parts[0], last), whole], [*right[:-1], (parts[1], last), whole]

    def _follows(self, pair: tuple[str, str]) -> bool:
        """Whether the second token stands after the first ('' at a word's start) unmerged.

        They would merge across their border if, at some time, the pieces on either side of
        it form a pair that ranks before the merges that take those pieces up.
        """
        before, token = pair
        if self.edges[token] is None:
            return False
        if not before:
            return True
        ending, starting = iter(self.edges[before][1]), iter(self.edges[token][0])
        (left, left_until), (right, right_until) = next(ending), next(starting)
        while True:
            rank = self.rank.get((left, right), _NEVER)
            if rank < left_until and rank <= right_until and rank != _NEVER:
                return False
            if left_until == right_until == _NEVER:
                return True
            if left_until <= right_until:
                left, left_until = next(ending)
            else:
                right, right_until = next(starting)

    def _read(self, state: _State, letter: str) -> tuple[_State, int]:
        """Adds the transition for ``letter``: the next state and the encoding's growth."""
        for since, before, behind in state.open:
            token = since + letter
            if token in self.tokens and self.follows[before, token]:
                break
        else:
            raise ValueError(f"no token ends at {letter!r}")
        grown, begins = 1 - behind, self.beginnings
        still_open = [(s + letter, b, n + grown) for s, b, n in state.open if s + letter in begins]
        following = self.states[(*still_open, ("", token, 0))]
        state.transitions[letter] = following, grown
        return following, grown

    def count(self, word: str) -> int:
        """Tokens of one word."""
        letters = [self.letters[b] for b in word.encode()]
        letters[-1] += self.word_end
        state, total = self.states[("", "", 0),], 0
        for letter in letters:
            state, grown = state.transitions.get(letter) or self._read(state, letter)
            total += grown
        return total


class TokenCounter:
    """Counts the tokens of whole texts as the tokenizer file defines them."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        model = spec["model"]
        steps = spec["normalizer"]["normalizers"]
        split, *_ = spec["pre_tokenizer"]["pretokenizers"]
        if (
            model["type"] != "BPE"
            or not model["end_of_word_suffix"]
            or [s["type"] for s in steps] != ["NFC", "Replace", "Lowercase"]
            or split["behavior"] != "Removed"
            or not split["invert"]
        ):
            raise ValueError("only lower-case byte-pair encodings with word ends are supported")
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        letters = [*_byte_letters().values()]
        self.transducer = CountingTransducer(merges, letters, model["end_of_word_suffix"])
        self.find_words = regex.compile(split["pattern"]["Regex"]).findall
        self.counts = _Table(self.transducer.count)
        special = [t["content"] for t in spec["added_tokens"] if t["special"]]
        self.special = re.compile("|".join(map(re.escape, special)) or "(?!)")

    def _plain(self, text: str) -> int:
        """Tokens of text that starts and ends at white space or a text's end."""
        return sum(map(self.counts.__getitem__, self.find_words(text)))

    def state_map(self, chunk: str) -> tuple[str, int | None, str]:
        """Open start, tokens between the first and last white space, open end.

        Without white space the chunk is all open start and the count is None.
        """
        first = _FIRST_SPACE.search(chunk)
        if first is None:
            return chunk, None, ""
        start, end = first.start(), _LAST_SPACE.search(chunk).end()
        return chunk[:start], self._plain(chunk[start:end]), chunk[end:]

    def compose(self, left: tuple, right: tuple) -> tuple:
        """The state map of two neighbouring chunks read one after the other."""
        (a, n, b), (c, m, d) = left, right
        if n is None:
            return a + c, m, d
        if m is None:
            return a, n, b + c
        return a, n + self._plain(b + c) + m, d

    def _segment(self, text: str) -> int:
        if not text.isascii():
            # Sigma is lower-cased without regard to its place in a word.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        text = text.lower()
        if len(text) <= CHUNK:
            return self._plain(text)
        maps = [self.state_map(text[i : i + CHUNK]) for i in range(0, len(text), CHUNK)]
        while len(maps) > 1:
            pairs = [self.compose(*maps[i : i + 2]) for i in range(0, len(maps) - 1, 2)]
            maps = pairs + maps[2 * len(pairs) :]
        start, count, end = maps[0]
        return self._plain(start) + (count or 0) + self._plain(end)

    def count(self, text: str) -> int:
        """Tokens of a whole text; special strings in it count as one token each."""
        if "<" not in text:
            return self._segment(text)
        parts = self.special.split(text)
        return len(parts) - 1 + sum(map(self._segment, parts))


@lru_cache(maxsize=1)
def _counter(definition: str) -> TokenCounter:
    """One counter for all tasks of a Python worker, so that its tables stay warm."""
    return TokenCounter(definition)


_RESULT = T.StructType(
    [T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())]
)


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """UTF-8 bytes and tokens of every whole text: the id, ``n_bytes`` and ``n_tokens``.

    ``tokenizer_path`` is a tokenizer definition on the machine that starts the job; it is
    sent to the tasks once. Null and empty texts have 0 bytes and 0 tokens; repeated rows
    each get their own row; a null id stays null.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())

    def start():
        counter = _counter(definition.value)
        return lambda texts: ((len(t), counter.count(t.decode())) for t in texts)

    return map_texts(documents, [id_column], text_column, _RESULT, start)
