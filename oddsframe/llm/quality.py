"""Line-first cleaning: drop bad lines by rule, then reject documents that lose too much text."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from oddsframe.llm.tables import over_batches
from oddsframe.llm.words import mix, windows, word_blocks

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: What parts the items of a menu; short items with three or more between them are navigation.
SEPARATOR = re.compile(r"[|»›•·]|>>?|::")
#: Words for each separator up to which items count as short.
MENU_WORDS = 2
#: A line that is nothing but a page link.
LINK = re.compile(
    r"^\W*(?:home|menu|next|previous|back to top|skip to content|read more|"
    r"click here|log ?in|sign (?:in|up)|share this|page \d+(?: of \d+)?)\W*$", re.I)
#: Text that sites put on every page.  It only counts in short lines, as prose may speak of these things too.
BOILERPLATE = re.compile(
    r"all rights reserved|(?:privacy|cookie) policy|terms (?:of (?:use|service)|and conditions)|uses? cookies|"
    r"enable javascript|subscribe to our|licen[sc]ed under|general public license|copyright (?:\(c\)|©|\d{4})|"
    r"lorem ipsum", re.I)
#: Characters up to which a line is short.
SHORT_LINE = 200
#: How a line ends that was cut off in the middle of a sentence.
CUT_OFF = ("...", "…", "[…]", "[...]")
#: Shares of a line's words that may be followed or made up by symbols before it counts as broken.
MAX_SYMBOLS_PER_WORD = 0.5


def line_fails(line: str) -> str | None:
    """The rule that a line breaks: ``punctuation``, ``navigation`` or ``boilerplate``, else None.

    Every rule takes time in proportion to the line.
    """
    words, separators = len(line.split()), len(SEPARATOR.findall(line))
    if separators >= 3 and words <= (MENU_WORDS + 1) * separators or len(line) <= SHORT_LINE and LINK.match(line):
        return "navigation"
    if len(line) <= SHORT_LINE and BOILERPLATE.search(line):
        return "boilerplate"
    if len(line) <= SHORT_LINE and line.rstrip(SPACES).endswith(CUT_OFF):
        return "punctuation"
    symbols = sum(map(line.count, SYMBOLS)) + max(0, line.count("!") - 1) + max(0, line.count("?") - 1)
    if symbols > MAX_SYMBOLS_PER_WORD * words or not any(map(str.isalpha, line)):
        return "punctuation"
    return None


def clean_lines(text: str) -> tuple[str, int]:
    """The text without its failing lines, and the number of characters in those lines."""
    kept, lost = [], 0
    for line in text.split("\n"):
        if line.strip(SPACES) and line_fails(line):
            lost += len(line)
        else:
            kept.append(line)
    return "\n".join(kept), lost


def _repeat_words(texts: list[bytes]) -> np.ndarray:
    """Per text, the words that lie in a run of three found at least twice in that text."""
    out = np.zeros(len(texts), np.int64)
    for block in word_blocks(texts):
        runs, at = windows(block, 3)
        docs = block.docs
        key = mix(runs + docs[at].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
        order = np.argsort(key)
        same = key[order[1:]] == key[order[:-1]]
        again = at[order[np.concatenate((same, [False])) | np.concatenate(([False], same))]] if len(at) else at
        covered = np.zeros(len(block.hashes), bool)
        for k in range(3):
            covered[again + k] = True
        out[block.first:block.first + len(block.counts)] = np.bincount(docs[covered], minlength=len(block.counts))
    return out


def _word_counts(texts: list[bytes]) -> np.ndarray:
    return np.concatenate([b.counts for b in word_blocks(texts)])


def clean_documents(docs: DataFrame, max_lost: float = 0.3, with_text: bool = True) -> DataFrame:
    """Clean whole documents line by line and say which to keep.

    Input: ``doc_id``, ``text`` (null counts as empty); other columns are ignored.  Output per row:
    ``doc_id``, counts of words, characters in words, symbol characters, repeated lines and repeated
    words, ``base_failed`` (under 50 words, or over half of them in repeated runs of three),
    ``lost_chars`` in removed lines, ``kept`` (not failed, and at most ``max_lost`` of the characters
    lost) and, with ``with_text``, ``clean_text``.  Repeated rows get equal results; an empty or null
    text has no words and fails.  Very long texts and lines are read whole; an empty table stays empty.
    """
    schema = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
              "base_failed boolean, lost_chars long, kept boolean" + ", clean_text string" * with_text)

    def run(batch: pa.RecordBatch) -> dict:
        texts = [t or "" for t in batch.column("text").to_pylist()]
        raw = [t.encode() for t in texts]
        n_words, repeated = _word_counts(raw), _repeat_words(raw)
        lines = [[x for x in t.split(b"\n") if x.strip()] for t in raw]
        cleaned = [clean_lines(t) for t in texts]
        lost = np.array([x for _, x in cleaned], np.int64)
        failed = (n_words < 50) | (100 * repeated > 50 * n_words)
        return {
            "doc_id": batch.column("doc_id"), "n_words": n_words,
            "word_chars": [len(t) - sum(map(t.count, SPACES)) for t in texts],
            "n_symbols": [sum(map(t.count, SYMBOLS)) for t in texts],
            "n_dup_lines": [len(x) - len(set(x)) for x in lines], "n_repeat_words": repeated, "base_failed": failed,
            "lost_chars": lost, "kept": ~failed & (lost <= max_lost * np.array([len(t) for t in texts])),
            "clean_text": [t for t, _ in cleaned]}

    return over_batches(docs.select("doc_id", "text"), schema, run)
