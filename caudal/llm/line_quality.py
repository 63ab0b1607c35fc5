"""Line-first cleaning of documents.

Each line is judged by itself: its punctuation, whether it is navigation, whether it is
boilerplate. Failing lines go, and a document that loses too much of its text goes with them.
Counts over the whole text (repeated word windows, repeated lines, symbols) reject documents
that no single line gives away.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from caudal.llm.frames import scan_texts
from caudal.llm.textscan import Texts, mix, windows

SYMBOLS = "#*$%&|<>"
SENTENCE_ENDS = tuple(".!?…:;。！？\"'”’»)")
_SEPARATOR = re.compile(r"\s(?:[|›»•·/]|>|::)\s")
_SHOUTED = re.compile(r"[!?]{2,}(?:\s|$)")
_BOILERPLATE = re.compile(
    r"all rights reserved|copyright|©|licensed under|terms of (?:use|service)|privacy policy"
    r"|cookie|javascript|subscribe to|sign up|log ?in\b|read more|click here|lorem ipsum",
    re.IGNORECASE,
)
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS.encode()))


def _word_count(text: str) -> int:
    """Runs of characters other than space and tab to carriage return, as everywhere here."""
    return len(text.encode().split())


@dataclass(frozen=True)
class LineRules:
    """Limits of the rules; ``max_lost`` is the share of its words a document may lose. Lines
    of ``long_line`` words or more are paragraphs: they need no final punctuation, and a
    boilerplate phrase inside them doesn't count."""

    max_symbols_per_word: float = 0.3
    max_separators_per_word: float = 0.2
    max_shouts_per_word: float = 0.3
    long_line: int = 20
    max_lost: float = 0.5
    min_words: int = 50
    max_repeated: float = 0.5


def keep_line(line: str, rules: LineRules) -> bool:
    """Whether a line is running text. Lines without words are kept."""
    n = _word_count(line)
    if not n:
        return True
    if n < rules.long_line and (not line.rstrip().endswith(SENTENCE_ENDS) or _BOILERPLATE.search(line)):
        return False
    if sum(map(line.count, SYMBOLS)) > rules.max_symbols_per_word * n:
        return False
    return (
        len(_SEPARATOR.findall(line)) <= rules.max_separators_per_word * n
        and len(_SHOUTED.findall(line)) <= rules.max_shouts_per_word * n
    )


def _repeats(keys: np.ndarray) -> np.ndarray:
    """How often each key occurs."""
    _, at, n = np.unique(keys, return_inverse=True, return_counts=True)
    return n[at]


def _measures(column: pa.Array, rules: LineRules) -> list[pa.Array]:
    texts = Texts(column)
    size = len(texts)
    starts, ends, owner = texts.words()
    words = texts.hashes(starts, ends)
    n_words = np.bincount(owner, minlength=size)
    characters = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
    word_chars = np.bincount(owner, characters[ends] - characters[starts], size).astype(np.int64)
    n_symbols = texts.total(_IS_SYMBOL[texts.data])

    window, at = windows(words, owner, 3)
    again = at[_repeats(window ^ mix(owner[at].astype(np.uint64))) > 1]
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[again + k] = True
    n_repeat_words = np.bincount(owner[covered], minlength=size)

    line_start, line_end, line_owner = texts.lines()
    has_word = np.searchsorted(starts, line_end) > np.searchsorted(starts, line_start)
    key = texts.hashes(line_start, line_end)[has_word] ^ mix(line_owner[has_word].astype(np.uint64))
    first = np.zeros(len(key), bool)
    first[np.unique(key, return_index=True)[1]] = True
    n_dup_lines = np.bincount(line_owner[has_word][~first], minlength=size)

    clean, kept_words = [], np.zeros(size, np.int64)
    for i, text in enumerate(column.to_pylist()):
        lines = [line for line in (text or "").split("\n") if keep_line(line, rules)]
        clean.append(None if text is None else "\n".join(lines))
        kept_words[i] = sum(map(_word_count, lines))
    failed = (n_words < rules.min_words) | (n_repeat_words > rules.max_repeated * n_words)
    kept = ~failed & (kept_words >= (1 - rules.max_lost) * n_words)
    counts = [pa.array(x, pa.int64()) for x in (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)]
    return [*counts, pa.array(failed), pa.array(kept), pa.array(clean, column.type)]


def clean_lines(docs: DataFrame, text: str = "text", rules: LineRules = LineRules()) -> DataFrame:
    """Every row of ``docs`` with its counts, the verdicts ``base_failed`` and ``kept``, and
    ``clean_text``, the lines that passed.

    ``n_words`` are runs of characters other than space and tab to carriage return, and
    ``word_chars`` their characters. ``n_symbols`` counts the characters #*$%&|<>.
    ``n_dup_lines`` are lines with a word that equal an earlier line. ``n_repeat_words`` are
    the words in windows of three that the text has more than once. ``base_failed`` marks
    texts of fewer than ``min_words`` words or with a larger repeated share than
    ``max_repeated``. NULL texts have no words and fail; their ``clean_text`` is NULL.
    Columns with the names of the added ones are replaced.
    """
    added = (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean, clean_text string"
    )
    return scan_texts(docs, text, added, lambda column: _measures(column, rules))
