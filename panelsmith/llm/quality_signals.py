"""Language-agnostic signals of how closely a text resembles prose, based on the Gopher and C4 corpus filters."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelsmith.llm.words import RaggedArray, encode_tokens, ngram_hashes, split_words

PROSE_PUNCTUATION = ".,;:?'\"()-"
CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "prose_marks": PROSE_PUNCTUATION,
    "symbols": "".join(
        char for char in string.punctuation if char not in PROSE_PUNCTUATION
    ),
    "white_space": string.whitespace,
}
SIGNALS = (
    *CHARACTER_CLASSES,
    *(
        "length",
        "shouted_words",
        "odd_words",
        "long_words",
        "echoed_words",
        "repeated_words",
        "repeated_trigrams",
    ),
    *("repeated_lines", "short_lines", "unfinished_lines"),
)
LONG_WORD, SHORT_LINE = 25, 30


def text_signals(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row per text and one column per name in :data:`SIGNALS`, with values in [0, 1].

    Each value is the square root of a fraction, which spreads out the small fractions that separate prose from junk.
    """
    signals = _character_signals(texts) | _word_signals(texts) | _line_signals(texts)
    return np.sqrt(np.column_stack([signals[name] for name in SIGNALS])).astype(
        np.float32
    )


def _character_signals(texts: pa.Array) -> dict[str, np.ndarray]:
    counts = np.stack(
        [np.bincount(text, minlength=256) for text in RaggedArray.from_strings(texts)]
    )
    n_chars = np.maximum(pc.utf8_length(texts).to_numpy(), 1)
    return {
        name: counts[:, list(chars.encode())].sum(axis=1) / n_chars
        for name, chars in CHARACTER_CLASSES.items()
    }


def _word_signals(texts: pa.Array) -> dict[str, np.ndarray]:
    vocabulary, words = split_words(texts)
    rows = words.owners
    n_words = np.maximum(words.lengths, 1)
    trimmed = pc.utf8_trim(vocabulary, PROSE_PUNCTUATION)
    lengths = pc.utf8_length(trimmed).to_numpy()

    def word_fraction(matched_rows: np.ndarray) -> np.ndarray:
        return np.bincount(matched_rows, minlength=len(words)) / n_words

    def find_duplicate_ngrams(n: int) -> np.ndarray:
        hashes = ngram_hashes(words.values, n)
        ngram_rows = rows[: len(hashes)]
        keys = np.sort(
            ((ngram_rows << 40) | (hashes >> 24).astype(np.int64))[
                ngram_rows == rows[n - 1 :]
            ]
        )
        return keys[1:][keys[1:] == keys[:-1]] >> 40

    return {
        "length": words.lengths / (words.lengths + 100),
        "shouted_words": word_fraction(
            rows[(np.asarray(pc.utf8_is_upper(trimmed)) & (lengths > 1))[words.values]]
        ),
        "odd_words": word_fraction(
            rows[~np.asarray(pc.utf8_is_alpha(trimmed))[words.values]]
        ),
        "long_words": word_fraction(rows[(lengths >= LONG_WORD)[words.values]]),
        "echoed_words": word_fraction(
            rows[1:][(words.values[1:] == words.values[:-1]) & (rows[1:] == rows[:-1])]
        ),
        "repeated_words": word_fraction(find_duplicate_ngrams(1)),
        "repeated_trigrams": word_fraction(find_duplicate_ngrams(3)),
    }


def _line_signals(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the fraction of each text's characters that are in duplicate, short and unterminated lines."""
    distinct_lines, lines = encode_tokens(pc.split_pattern(texts, "\n"))
    rows = lines.owners
    lengths = pc.utf8_length(distinct_lines).to_numpy()[lines.values]
    n_chars = np.maximum(np.bincount(rows, lengths, len(lines)), 1)
    is_duplicate = np.ones(len(rows), bool)
    is_duplicate[
        np.unique(rows * len(distinct_lines) + lines.values, return_index=True)[1]
    ] = False
    trimmed = pc.utf8_rtrim(distinct_lines, " \t\r\"')")
    is_terminated = pc.not_equal(
        pc.binary_length(pc.utf8_rtrim(trimmed, ".?!:。")), pc.binary_length(trimmed)
    )
    masks = {
        "repeated_lines": is_duplicate,
        "short_lines": lengths < SHORT_LINE,
        "unfinished_lines": ~np.asarray(is_terminated)[lines.values],
    }
    return {
        name: np.bincount(rows, lengths * mask, len(lines)) / n_chars
        for name, mask in masks.items()
    }
