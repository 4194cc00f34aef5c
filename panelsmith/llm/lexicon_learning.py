"""Train a toxicity lexicon from labelled documents in any language."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelsmith.functions.draws import uniform
from panelsmith.llm.corpus import consistent_labels, select_texts
from panelsmith.llm.folding import folded_words
from panelsmith.llm.joins import broadcast_if_small
from panelsmith.llm.toxicity import Lexicon, LexiconMatcher, score_toxicity
from panelsmith.llm.words import rebatch_by_text_size
from panelsmith.runtime import materialize

STEM_LENGTHS = (4, 5, 6, 7)
LENGTH_EXPONENTS = (0.125, 0.25, 0.5, 1.0)


@dataclass(frozen=True)
class LexiconTrainingConfig:
    """Sample size and term selection thresholds for lexicon training.

    About ``examples_per_label`` documents are randomly sampled per label. A term needs a log-likelihood ratio of at
    least ``min_evidence`` against the null hypothesis of equal frequency under both labels, and must be at least
    ``min_lift`` times as frequent in toxic text. The lexicon size has no cap, so only the sample size bounds it.
    """

    examples_per_label: int = 20_000
    min_evidence: float = 12.0
    min_lift: float = 5.0
    seed: int = 0


def learn_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    config: LexiconTrainingConfig = LexiconTrainingConfig(),
) -> Lexicon:
    """Learn words, stems, weights, exception phrases and score calibration from ``labels`` (``doc_id``, ``label``).

    Label 1 is toxic. Null labels, unknown ids and ids with conflicting labels are ignored, and texts are deduplicated.
    If either label has no text, the lexicon is empty and every document scores 0.
    """
    examples = _sample_examples(documents, consistent_labels(labels), config)
    lexicon = Lexicon(_learn_toxic_terms(examples, config))
    if not lexicon.weights:
        return lexicon
    return _calibrate_lexicon(
        replace(lexicon, exceptions=_learn_exception_phrases(examples, lexicon)),
        examples,
    )


def _sample_examples(
    documents: DataFrame, labels: DataFrame, config: LexiconTrainingConfig
) -> DataFrame:
    labels = materialize(labels)
    n_toxic, n_clean = labels.agg(
        F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)
    ).first()
    sample_key = uniform(config.seed, "lexicon", "doc_id") * F.when(
        F.col("label") == 1, n_toxic
    ).otherwise(n_clean)
    sampled_labels = broadcast_if_small(
        labels.where(sample_key < config.examples_per_label)
    )
    return materialize(
        select_texts(documents)
        .join(sampled_labels, "doc_id")
        .select("label", "text")
        .distinct()
    )


def _learn_toxic_terms(
    examples: DataFrame, config: LexiconTrainingConfig
) -> dict[str, float]:
    """Return the words and stems that are significantly more frequent in toxic text, weighted by lift.

    A word is counted once per distinct preceding word. Otherwise a toxic text with many near-duplicates or repeated
    lines would make all its benign words look toxic. Weights are the square root of the log lift, which keeps the
    strongest terms from dominating a combination of several weak matches.
    """
    by_word = (
        examples.mapInArrow(
            _extract_word_contexts, "label int, word string, before int"
        )
        .distinct()
        .groupBy("word")
    )
    word_counts = materialize(
        by_word.agg(
            F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")
        )
    )
    n_toxic, n_clean = word_counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not (n_toxic and n_clean):
        return {}
    stems = [
        F.when(F.length("word") >= n, F.concat(F.substring("word", 1, n), F.lit("*")))
        for n in STEM_LENGTHS
    ]
    by_term = word_counts.select(
        "*", F.explode(F.array_compact(F.array("word", *stems))).alias("term")
    ).groupBy("term")
    term_counts = by_term.agg(
        F.sum("toxic").alias("toxic"),
        F.sum("clean").alias("clean"),
        F.count("*").alias("forms"),
    )
    toxic = F.col("toxic")
    clean = F.col("clean")
    toxic_share = n_toxic / (n_toxic + n_clean)

    def llr_contribution(count: Column, expected_share: float) -> Column:
        return F.when(
            count > 0, count * F.log(count / (toxic + clean) / expected_share)
        ).otherwise(0.0)

    log_likelihood_ratio = llr_contribution(toxic, toxic_share) + llr_contribution(
        clean, 1 - toxic_share
    )
    lift = (toxic / toxic_share + 1) / (clean / (1 - toxic_share) + 1)
    candidate_terms = term_counts.where("forms > 1 OR NOT endswith(term, '*')")
    significant_terms = candidate_terms.where(
        (log_likelihood_ratio >= config.min_evidence) & (lift >= config.min_lift)
    )
    return _prune_dominated_terms(
        dict(sorted(significant_terms.select("term", F.sqrt(F.log(lift))).collect()))
    )


def _prune_dominated_terms(weights: dict[str, float]) -> dict[str, float]:
    """Drop terms that start with a higher-weighted stem, since that stem always takes precedence when matching."""
    return {
        term: weight
        for term, weight in weights.items()
        if all(weights.get(f"{term[:n]}*", 0) <= weight for n in STEM_LENGTHS)
    }


def _extract_word_contexts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        word_lists = [folded_words(text) for text in batch["text"].to_pylist()]
        prev_word_hashes = (
            xxhash.xxh32_intdigest(word.encode())
            for words in word_lists
            for word in ["", *words][:-1]
        )
        yield pa.record_batch(
            {
                "label": np.repeat(
                    batch["label"].to_numpy(), [len(words) for words in word_lists]
                ),
                "word": pa.array(word_lists, pa.list_(pa.string())).flatten(),
                "before": np.fromiter(prev_word_hashes, np.uint32).view(np.int32),
            }
        )


def _learn_exception_phrases(examples: DataFrame, lexicon: Lexicon) -> tuple[str, ...]:
    """Return matches, alone or with an adjacent word, that occur in multiple clean examples and no toxic ones."""
    by_phrase = examples.mapInArrow(
        partial(_extract_matched_phrases, lexicon), "phrase string, label int"
    ).groupBy("phrase")
    clean_phrases = by_phrase.agg(
        F.count("*").alias("texts"), F.max("label").alias("toxic")
    ).where("texts > 1 AND toxic = 0")
    return tuple(
        sorted(phrase for (phrase,) in clean_phrases.select("phrase").collect())
    )


def _extract_matched_phrases(
    lexicon: Lexicon, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    matcher = LexiconMatcher(lexicon)
    for batch in rebatch_by_text_size(batches):
        phrases, labels = [], []
        for label, words in zip(
            batch["label"].to_pylist(), map(folded_words, batch["text"].to_pylist())
        ):
            doc_phrases = {
                " ".join(words[max(start - n_before, 0) : end + n_after])
                for _, start, end in matcher.hits(words)
                for n_before, n_after in ((0, 0), (1, 0), (0, 1))
            }
            phrases.extend(doc_phrases)
            labels.extend([label] * len(doc_phrases))
        yield pa.record_batch(
            {
                "phrase": pa.array(phrases, pa.string()),
                "label": pa.array(labels, pa.int32()),
            }
        )


def _calibrate_lexicon(lexicon: Lexicon, examples: DataFrame) -> Lexicon:
    """Fit a logistic regression for each length exponent and keep the one with the lowest log loss."""
    # Pass the label as doc_id so that it is carried through scoring.
    scores = score_toxicity(examples.withColumnRenamed("label", "doc_id"), lexicon)
    labels, evidence, n_words = map(
        np.asarray, scores.select("doc_id", "evidence", "n_words").toArrow().columns
    )
    fits = []
    for exponent in LENGTH_EXPONENTS:
        density = replace(lexicon, length_exponent=exponent).density(evidence, n_words)
        design = np.column_stack([np.ones(len(labels)), density])
        weights = np.zeros(2)
        ridge = 0.01 * np.eye(2)
        for _ in range(25):
            probs = np.exp(-np.logaddexp(0, -design @ weights))
            hessian = design.T * (probs * (1 - probs)) @ design + ridge
            weights -= np.linalg.solve(
                hessian, (probs - labels) @ design + ridge @ weights
            )
        loss = np.logaddexp(0, (1 - 2 * labels) * (design @ weights)).sum()
        fits.append((round(loss, 6), exponent, *weights.round(6).tolist()))
    _, exponent, intercept, slope = min(fits)
    return replace(lexicon, length_exponent=exponent, intercept=intercept, slope=slope)
