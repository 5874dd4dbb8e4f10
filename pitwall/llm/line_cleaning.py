"""Cleaning texts line by line, then judging what is left.

Each line is held against rules on punctuation, navigation and boilerplate. Lines
that fail are removed, and a document that loses too much of its text that way is
rejected. Word repetition is judged over the whole text first.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.textbytes import mix, text_word_hashes

LEAST_WORDS = 50
#: Percent of words that may stand in repeated word triples.
MOST_REPEATED = 50
#: Percent of a text's characters that may be lost with its lines.
MOST_LOST = 50
WINDOW = 3
SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\v\f\r"

#: An end mark, perhaps followed by quotes, brackets or a footnote.
_END = re.compile(r"[.!?…:;。！？；：।؟۔][\"'”’»)\]}」』*_ ]*(?:\[\d+\])?\s*$")
#: A long line that ends within a sentence is prose that was cut short.
_INNER_END = re.compile(r"\w[.!?…。！？।؟]+[\"'”’»)]*\s+\w")
_LETTER = re.compile(r"[^\W\d_]")
_MENU = re.compile(r"\s[|•·»›>/]\s|\s[|•·»›]|[|•·»›]\s")
_BOILERPLATE = re.compile(
    r"\b(?:all rights reserved|terms of (?:use|service)|privacy policy|cookie(?:s| policy| settings)|enable javascript|"
    r"(?:log|sign) ?(?:in|up|out)\b|subscribe (?:now|to)|click here|read more|share (?:this|on)|follow us|skip to (?:main )?content|"
    r"back to top|add to cart|lorem ipsum|powered by|page not found)",
    re.IGNORECASE,
)
#: Up to this many words, boilerplate words make a whole line boilerplate.
SHORT = 12


def broken_rule(line: str) -> str | None:
    """The first rule that a line fails, or none: blank lines pass, as they hold no text."""
    if not line.strip():
        return None
    words = len(line.split())
    if len(_MENU.findall(line)) >= 2:
        return "navigation"
    if words <= SHORT and _BOILERPLATE.search(line):
        return "boilerplate"
    if 2 * len(_LETTER.findall(line)) < len(line.replace(" ", "")):
        return "letters"
    if line.count("!") * 3 > words > 3:
        return "shouting"
    if words > 3 and 3 * sum(map(line.count, SYMBOLS)) > words:
        return "symbols"
    if not _END.search(line) and not (words > SHORT and _INNER_END.search(line)):
        return "punctuation"
    return None


def _repeated_words(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each row, its words that lie in a run of WINDOW words found twice or more in that row."""
    n = max(0, len(words) - WINDOW + 1)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    run = np.zeros(n, np.uint64)
    for k in range(WINDOW):
        run = mix(run + words[k : k + n] + np.uint64(k + 1))
    run = run[whole := np.flatnonzero(row[:n] == row[WINDOW - 1 :])] + row[whole].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    _, which, count = np.unique(run, return_inverse=True, return_counts=True)
    again = whole[count[which] > 1]
    inside = np.zeros(len(words), bool)
    for k in range(WINDOW):
        inside[again + k] = True
    return np.bincount(row[inside], minlength=len(bounds) - 1)


def _clean(text: str) -> tuple[str, list[str], int]:
    """The text without failing lines, the rules that they failed, and its lines that repeat an earlier one."""
    kept, failed, seen, again = [], [], set(), 0
    for line in text.split("\n"):
        if line.strip(BLANKS):
            again += line in seen
            seen.add(line)
        if rule := broken_rule(line):
            failed.append(rule)
        else:
            kept.append(line)
    return "\n".join(kept), failed, again


FIELDS = {
    "doc_id": pa.int64(), "n_words": pa.int64(), "word_chars": pa.int64(), "n_symbols": pa.int64(), "n_dup_lines": pa.int64(),
    "n_repeat_words": pa.int64(), "base_failed": pa.bool_(), "kept": pa.bool_(), "lost_chars": pa.int64(),
    "failed_lines": pa.map_(pa.string(), pa.int32()), "clean_text": pa.string(),
}
SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, lost_chars long, failed_lines map<string,int>, clean_text string"
)


def clean_lines(
    docs: DataFrame, least_words: int = LEAST_WORDS, most_repeated: int = MOST_REPEATED, most_lost: int = MOST_LOST, with_text: bool = True,
) -> DataFrame:
    """Each row of `docs` (doc_id, text) judged, with its text after cleaning.

    Counts are of the whole text: `n_words`, `word_chars` (characters in words),
    `n_symbols`, `n_dup_lines` (lines that repeat an earlier one) and `n_repeat_words`
    (words in runs of three that the text holds twice or more). `base_failed` marks
    texts with too few or too often repeated words; `kept` is false for these and for
    texts that lose more than `most_lost` percent of their word characters with lines
    that fail a rule. `failed_lines` counts these lines by rule, and `clean_text` is the
    text without them, unless `with_text` is off.

    A null text has no words and stays null. Repeated rows are judged each. Other
    columns are ignored; an empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column("doc_id").to_pylist(), batch.column("text")
            for first, end, words, bounds in text_word_hashes(texts):
                rows = []
                for i, count, repeated in zip(range(first, end), np.diff(bounds).tolist(), _repeated_words(words, bounds).tolist()):
                    text = texts[i].as_py() or ""
                    clean, failed, again = _clean(text)
                    chars, left = (len(t) - sum(map(t.count, BLANKS)) for t in (text, clean))
                    base = count < least_words or 100 * repeated > most_repeated * count
                    rows.append((
                        ids[i], count, chars, sum(map(text.count, SYMBOLS)), again, repeated, base,
                        not base and 100 * (chars - left) <= most_lost * chars, chars - left,
                        [(rule, failed.count(rule)) for rule in sorted(set(failed))], clean if with_text and texts[i].is_valid else None,
                    ))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), FIELDS.values())], names=list(FIELDS))

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, SCHEMA)
