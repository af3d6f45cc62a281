"""Text quality signals: counts used by the quality rules and as features of the quality classifier."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import try_divide

from tallymap.llm.frames import annotate, sanitize_text
from tallymap.llm.words import (
    NON_WHITESPACE,
    Words,
    byte_set,
    flatten_bytes,
    number_values,
    sum_runs,
)

SIGNALS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "markup characters",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a run of three that the text has more than once",
    "n_lines": "lines with a word",
    "n_closed_lines": "lines that end like a sentence",
    "n_letter_words": "words with a letter",
    "n_plain_words": "words of letters, with no more than ordinary punctuation",
    "n_upper_words": "words in capitals",
    "n_function_words": "common articles, prepositions and conjunctions",
    "n_top_word": "occurrences of the most frequent word",
}

SYMBOLS = "#*$%&|<>"
# The most common function words of English, French, German and Spanish.
FUNCTION_WORDS = (
    "the be to of and that have with a in is it for on as "
    "le la les de des du un une et que dans pour en "
    "der die das den und zu mit von ein ist im für "
    "el los las del y por con para se"
).split()

_PLAIN_WORD = r"^[\p{Ps}\p{Pi}\"'¿¡]?[\pL\pM]+(?:['’-][\pL\pM]+)*[\p{Pe}\p{Pf}\"']?[.,;:!?…]?[\p{Pf}\"']?$"
_SENTENCE_END = r"[.!?…。][\p{Pe}\p{Pf}\"']?$"


def with_signals(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the counts in ``SIGNALS`` to every row. They are all 0 for a null or empty text."""
    return annotate(
        docs,
        sanitize_text(text_col),
        _compute_signals,
        ", ".join(f"{name} bigint" for name in SIGNALS),
    )


def ratio(count: str, of: str = "n_words") -> Column:
    """Return the ratio of two signals, or null if the denominator is 0."""
    return try_divide(count, of)


def _compute_signals(texts: pa.Array) -> dict[str, np.ndarray]:
    words = Words(texts, NON_WHITESPACE)
    word_ids, vocab = number_values(words.strings)
    vocab_bytes, offsets = flatten_bytes(vocab)
    vocab_signals = {
        "word_chars": pc.utf8_length(vocab),
        "n_symbols": sum_runs(byte_set(SYMBOLS)[vocab_bytes], offsets),
        "n_letter_words": pc.match_substring_regex(vocab, r"\pL"),
        "n_plain_words": pc.match_substring_regex(vocab, _PLAIN_WORD),
        "n_upper_words": pc.utf8_is_upper(vocab),
        "n_function_words": pc.is_in(
            pc.ascii_lower(vocab), pa.array(FUNCTION_WORDS, vocab.type)
        ),
    }
    # Re-encode by (text, word) so that identical words share an id only within the same text.
    text_word_ids, _ = number_values(words.text_no * len(vocab) + word_ids)
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(
        top_word_counts, words.text_no, np.bincount(text_word_ids)[text_word_ids]
    )
    ends_sentence = np.asarray(pc.match_substring_regex(vocab, _SENTENCE_END))[word_ids]
    return {
        "n_words": words.counts,
        "n_top_word": top_word_counts,
        "n_repeat_words": sum_runs(
            _in_repeated_trigram(words, text_word_ids), words.bounds
        ),
        **{
            name: sum_runs(np.asarray(values)[word_ids], words.bounds)
            for name, values in vocab_signals.items()
        },
        **_compute_line_signals(texts, words, ends_sentence),
    }


def _in_repeated_trigram(words: Words, text_word_ids: np.ndarray) -> np.ndarray:
    is_repeated = np.bincount(text_word_ids)[text_word_ids] > 1
    starts = np.flatnonzero(
        words.followed_by(2)
        & is_repeated
        & np.roll(is_repeated, -1)
        & np.roll(is_repeated, -2)
    )
    trigram_ids = text_word_ids[starts]
    for offset in (1, 2):
        trigram_ids, _ = number_values(
            trigram_ids * len(words) + text_word_ids[starts + offset]
        )
    is_covered = np.zeros(len(words), bool)
    is_covered[
        starts[np.bincount(trigram_ids)[trigram_ids] > 1, None] + np.arange(3)
    ] = True
    return is_covered


def _compute_line_signals(
    texts: pa.Array, words: Words, ends_sentence: np.ndarray
) -> dict[str, np.ndarray]:
    lines = Words(texts, ~byte_set("\n"))
    word_stops = np.searchsorted(words.starts, lines.ends)
    has_word = word_stops > np.searchsorted(words.starts, lines.starts)
    line_ids, _ = number_values(lines.strings)
    is_duplicate = has_word.copy()
    is_duplicate[
        np.unique(lines.text_no * len(lines) + line_ids, return_index=True)[1]
    ] = False
    has_terminal_punctuation = has_word & np.append(False, ends_sentence)[word_stops]
    flags = {
        "n_lines": has_word,
        "n_dup_lines": is_duplicate,
        "n_closed_lines": has_terminal_punctuation,
    }
    return {name: sum_runs(values, lines.bounds) for name, values in flags.items()}
