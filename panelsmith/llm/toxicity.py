"""Score texts for toxicity with a weighted lexicon, matched in one Aho-Corasick pass over the normalized text."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelsmith.llm.corpus import select_texts
from panelsmith.llm.folding import folded_words
from panelsmith.llm.words import rebatch_by_text_size

# Text length, in words, at which the length normalization factor is 1.
PIVOT_WORDS = 100


@dataclass(frozen=True)
class Lexicon:
    """Terms with positive weights, exception phrases that suppress matches inside them, and scoring parameters.

    A term is a word or a phrase. A trailing ``*`` makes its last word a prefix match.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    length_exponent: float = 0.5
    intercept: float = -4.0
    slope: float = 6.0

    def density(self, evidence: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """Return the evidence normalized by text length, on a log scale."""
        return np.log1p(
            evidence * (PIVOT_WORDS / np.maximum(n_words, 1)) ** self.length_exponent
        )

    def score(self, evidence: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        logit = self.intercept + self.slope * self.density(evidence, n_words)
        return np.where(evidence > 0, np.exp(-np.logaddexp(0, -logit)), 0.0)


class LexiconMatcher:
    """Matches a lexicon's terms and exceptions with one automaton. Patterns are space-padded to mark word boundaries."""

    def __init__(self, lexicon: Lexicon):
        self._automaton = ahocorasick.Automaton()
        exceptions = dict.fromkeys(lexicon.exceptions, math.inf)
        for phrase, weight in {**lexicon.weights, **exceptions}.items():
            if words := folded_words(phrase):
                pattern = " " + " ".join(words) + ("" if phrase.endswith("*") else " ")
                self._automaton.add_word(
                    pattern, (len(pattern), -weight, phrase, len(words))
                )
        self._automaton.make_automaton()

    def hits(self, words: list[str]) -> list[tuple[str, int, int]]:
        """Return each term found in the normalized ``words``, with its start and end word index.

        A match is skipped if it is contained in an exception, an earlier match or a higher-weight match that starts
        at the same word.
        """
        text = f" {' '.join(words)} "
        matches = self._automaton.iter(text) if len(self._automaton) else ()
        hits = []
        char_offset = 0
        start_word = 0
        covered_end = 0
        for start, neg_weight, phrase, n_words in sorted(
            (last + 1 - size, *entry) for last, (size, *entry) in matches
        ):
            start_word = start_word + text.count(" ", char_offset, start)
            char_offset = start
            if start_word + n_words > covered_end and math.isfinite(neg_weight):
                hits.append((phrase, start_word, start_word + n_words))
            covered_end = max(covered_end, start_word + n_words)
        return hits


def score_toxicity(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1, ``evidence``, ``n_words`` and the matched ``terms`` for each row.

    A word or phrase matched n times adds ``weight * (1 + ln n)`` to the evidence. Texts are matched in full, with no
    shuffle. Texts with no matches, including null or empty ones, score 0. Rows with null or duplicate ids are scored
    normally. Other columns are ignored, and empty input produces empty output.
    """
    schema = (
        "doc_id long, score double, evidence double, n_words long, terms array<string>"
    )
    return select_texts(documents).mapInArrow(partial(_score_batches, lexicon), schema)


def _score_batches(
    lexicon: Lexicon, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    matcher = LexiconMatcher(lexicon)
    for batch in rebatch_by_text_size(batches):
        evidence = np.zeros(len(batch))
        n_words = np.zeros(len(batch), np.int64)
        terms = []
        for row, words in enumerate(map(folded_words, batch["text"].to_pylist())):
            counts = Counter(
                (term, *words[start:end]) for term, start, end in matcher.hits(words)
            )
            evidence[row] = sum(
                lexicon.weights[hit[0]] * (1 + math.log(count))
                for hit, count in counts.items()
            )
            n_words[row] = len(words)
            terms.append(sorted({hit[0] for hit in counts}))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "score": lexicon.score(evidence, n_words),
                "evidence": evidence,
                "n_words": n_words,
                "terms": pa.array(terms, pa.list_(pa.string())),
            }
        )
