"""Score documents for toxicity by matching their clauses against a weighted grammar.

The grammar starts from a small seed lexicon. Labelled documents extend it with corpus-specific
insults and calibrate the mapping from clause weights to toxicity scores.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from quayline.llm.documents import sanitize_text
from quayline.llm.tasks import Columns, annotate, iter_chunks, map_batches
from quayline.llm.toxicity_grammar import (
    HARM,
    INSULT,
    WORD,
    WORDS_BY_CLASS,
    clause_weight,
)
from quayline.workspace import scratch_table

# A term of exactly this length is also a stem: it matches any longer word with that prefix.
STEM_LETTERS = 5

# Cap on the independent occurrences of a term counted per text, since authors repeat their words.
USES_PER_TEXT = 3

CALIBRATION_SWEEPS = 500

_TOKEN = re.compile(r"""[^\W\d_]+(?:'[^\W\d_]+)?|["“”„«»]""")
_CLAUSE = re.compile(r"[^.!?;\n]+")
_PLAIN_WORD = (WORD, 1.0)


@dataclass(frozen=True)
class ToxicityOptions:
    """Options for learning insults from a sample of at most ``sample_rows`` labelled document IDs.

    A word or stem is an insult if at least ``min_precision`` of its occurrences are in toxic texts
    and its log-likelihood ratio against the base rate is at least ``min_evidence``. Its evidence
    must also average at least ``min_share`` of the top term's in the same texts, which excludes
    terms that merely co-occur with a stronger one. The top ``lexicon_size`` terms are considered.
    """

    sample_rows: int = 100_000
    min_precision: float = 0.75
    min_evidence: float = 12.0
    min_share: float = 0.1
    lexicon_size: int = 50_000


@dataclass(frozen=True)
class ToxicityModel:
    """Learned ``insults`` with their strengths, and logistic regression ``coefficients``.

    The coefficients are the intercept and the two feature weights. The defaults need no training.
    """

    insults: Mapping[str, float] = field(default_factory=dict)
    coefficients: tuple[float, ...] = (-4.0, 4.0, 0.75)

    @cached_property
    def _lexicon(self) -> dict[str, tuple[str, float]]:
        learned = {term: (INSULT, strength) for term, strength in self.insults.items()}
        seed = {
            word: (kind, 1.0)
            for kind, words in WORDS_BY_CLASS.items()
            for word in words.split()
        }
        return learned | seed

    @cached_property
    def _stems(self) -> dict[str, tuple[str, float]]:
        insults = {
            term: entry for term, entry in self._lexicon.items() if entry[0] == INSULT
        }
        return {
            term: entry for term, entry in insults.items() if len(term) == STEM_LETTERS
        }

    @cached_property
    def _triggers(self) -> set[str]:
        return {
            term for term, (kind, _) in self._lexicon.items() if kind in (INSULT, HARM)
        }

    def match(self, text: str) -> tuple[list[tuple[int, int, float]], int]:
        """Return the (start, length, weight) of each matched clause, and the text's word count."""
        words, matches = _tokenize(text), []
        triggers = self._triggers & _extract_terms(words)
        for clause in _CLAUSE.finditer(text) if triggers else ():
            normalized = _normalize_text(clause[0])
            if any(trigger in normalized for trigger in triggers):
                if weight := clause_weight(
                    map(self._classify, _TOKEN.findall(normalized))
                ):
                    matches.append((clause.start(), len(clause[0]), weight))
        return matches, len(words)

    def judge(self, texts: pa.Array) -> Columns:
        """Return each text's score, its matched clauses, and the two model features.

        The features are the maximum clause weight and the weight per 100 words, both log-scaled.
        """
        clauses, word_counts = zip(*map(self.match, texts.to_pylist()))
        weights = [[weight for _, _, weight in matches] or [0.0] for matches in clauses]
        max_weight = np.log1p([max(row) for row in weights])
        density = np.log1p(
            [
                100 * sum(row) / max(count, 100)
                for row, count in zip(weights, word_counts)
            ]
        )
        intercept, max_weight_coef, density_coef = self.coefficients
        scores = _logistic(
            intercept + max_weight_coef * max_weight + density_coef * density
        )
        return scores, clauses, max_weight, density

    def _classify(self, word: str) -> tuple[str, float]:
        return self._lexicon.get(word) or self._stems.get(
            word[:STEM_LETTERS], _PLAIN_WORD
        )


def with_toxicity(
    documents: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1, based only on the text, and columns that explain it.

    ``clauses`` holds the ``start``, ``length`` in code points and ``weight`` of every matched
    clause; ``worst`` and ``density`` are the model features. Texts without a match, including null
    and empty ones, all get the minimum score. Every row, including duplicates, is scored on its
    full text, and empty input gives empty output. Existing columns are preserved unless an output
    column has the same name.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    clauses_type = "array<struct<start: int, length: int, weight: double>>"
    schema = {
        "score": "double",
        "clauses": clauses_type,
        "worst": "double",
        "density": "double",
    }
    return annotate(
        documents,
        [sanitize_text()],
        lambda texts: broadcast_model.value.judge(texts),
        schema,
    )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    options: ToxicityOptions = ToxicityOptions(),
) -> ToxicityModel:
    """Fit a model on the documents whose ``doc_id`` has a ``toxic`` value of 1 or 0 in ``labels``.

    Labels with a null are skipped, and an ID with conflicting labels is treated as toxic. Returns
    the default model unless there are examples of both classes.
    """
    valid_labels = labels.select("doc_id", F.col("toxic").cast("boolean")).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        options.sample_rows
    )
    texts = documents.select("doc_id", sanitize_text().alias("text"))
    with scratch_table(
        texts.join(F.broadcast(sample), "doc_id").drop("doc_id")
    ) as examples:
        if examples.select("toxic").distinct().count() < 2:
            return ToxicityModel()
        return _calibrate(examples, ToxicityModel(_learn_insults(examples, options)))


def _normalize_text(text: str) -> str:
    return text.lower().replace("’", "'")


def _tokenize(text: str) -> list[str]:
    return _TOKEN.findall(_normalize_text(text))


def _extract_terms(words: list[str]) -> set[str]:
    distinct = set(words)
    return distinct.union([word[:STEM_LETTERS] for word in distinct])


def _logistic(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _log_likelihood_ratio(toxic: float, clean: float, base_rate: float) -> float:
    """Return the log-likelihood ratio of a term's observed toxic rate against ``base_rate``."""
    classes = ((toxic, base_rate), (clean, 1 - base_rate))
    return sum(
        count * math.log(count / (toxic + clean) / prior)
        for count, prior in classes
        if count
    )


def _find_candidate_terms(
    examples: DataFrame, options: ToxicityOptions
) -> tuple[dict[str, Row], float]:
    """Return candidate terms chosen by document frequency, and the toxic base rate of all terms."""
    schema = {"term": "string", "toxic": "int", "clean": "int"}
    term, toxic, clean = map(F.col, schema)
    partial_counts = map_batches(examples, _count_terms, schema)
    counts = partial_counts.groupBy(term).agg(
        F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean")
    )
    candidates = counts.filter(term.isNull() | ((toxic > 1) & (toxic > clean)))
    totals, *rows = candidates.orderBy(toxic.desc(), term).take(
        options.lexicon_size + 1
    )
    return {row.term: row for row in rows}, (totals.toxic + 1) / (
        totals.toxic + totals.clean + 2
    )


def _learn_insults(examples: DataFrame, options: ToxicityOptions) -> dict[str, float]:
    """Map each learned insult to its precision, which is used as its strength.

    Duplicates of a toxic text make all its rare words look like insults, but always in the same
    context. A term's toxic count is therefore capped at its number of distinct contexts.
    """
    candidates, base_rate = _find_candidate_terms(examples, options)
    evidence = {
        term: _log_likelihood_ratio(row.toxic, row.clean, base_rate)
        for term, row in candidates.items()
    }
    occurrences = map_batches(
        examples.filter("toxic"),
        partial(_list_term_occurrences, evidence=evidence),
        {"term": "string", "surrounding": "string", "share": "double"},
    )
    term_stats = occurrences.groupBy("term").agg(
        F.count_distinct("surrounding"), F.avg("share")
    )
    insults = {}
    for term, context_count, share in sorted(term_stats.collect()):
        toxic = min(context_count, USES_PER_TEXT * candidates[term].toxic)
        clean = candidates[term].clean
        precision = toxic / (toxic + clean + 1)
        is_precise = precision >= max(options.min_precision, base_rate)
        is_significant = (
            _log_likelihood_ratio(toxic, clean, base_rate) >= options.min_evidence
        )
        if is_precise and is_significant and share >= options.min_share:
            insults[term] = precision
    return insults


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield each term's toxic and clean document frequencies. The null term holds the totals."""
    for chunk in iter_chunks(batches, 8 << 20):
        toxic, clean = Counter(), Counter()
        for text, is_toxic in zip(
            chunk["text"].to_pylist(), chunk["toxic"].to_pylist()
        ):
            (toxic if is_toxic else clean).update(_extract_terms(_tokenize(text)))
        yield [None], [toxic.total()], [clean.total()]
        yield list(toxic), list(toxic.values()), np.zeros(len(toxic), np.int32)
        yield list(clean), np.zeros(len(clean), np.int32), list(clean.values())


def _list_term_occurrences(
    batches: Iterator[pa.RecordBatch], evidence: dict[str, float]
) -> Iterator[Columns]:
    """Yield each candidate occurrence with its context and evidence relative to the text's max."""
    for chunk in iter_chunks(batches):
        occurrences = []
        for words in map(_tokenize, chunk["text"].to_pylist()):
            matched_terms = evidence.keys() & _extract_terms(words)
            max_evidence = max(map(evidence.get, matched_terms), default=0.0)
            occurrences += [
                (
                    term,
                    " ".join(words[max(index - 1, 0) : index + 2]),
                    evidence[term] / max_evidence,
                )
                for index, word in enumerate(words)
                for term in matched_terms.intersection((word, word[:STEM_LETTERS]))
            ]
        if occurrences:
            yield list(zip(*occurrences))


def _calibrate(examples: DataFrame, model: ToxicityModel) -> ToxicityModel:
    """Fit a logistic regression with non-negative weights, weakly regularized toward the defaults.

    The features are collected as a histogram, whose size does not grow with the example count.
    """
    scored = with_toxicity(examples, model)
    bins = scored.groupBy(F.round("worst", 2), F.round("density", 1))
    bins = np.array(sorted(bins.agg(F.count("*"), F.count_if("toxic")).collect()))
    features, (counts, toxic_counts) = (
        np.insert(bins[:, :2], 0, 1.0, axis=1),
        bins[:, 2:].T,
    )

    defaults = np.array(model.coefficients)
    l2_penalty = 0.1
    fitted = defaults.copy()
    for _ in range(CALIBRATION_SWEEPS):
        for index, feature in enumerate(features.T):
            probs = _logistic(features @ fitted)
            gradient = (
                feature @ (counts * probs - toxic_counts)
                + l2_penalty * (fitted - defaults)[index]
            )
            curvature = feature**2 @ (counts * probs * (1 - probs)) + l2_penalty
            fitted[index] -= min(max(gradient / curvature, -0.25), 0.25)
            fitted[1:] = np.maximum(fitted[1:], 0.0)
    return replace(model, coefficients=tuple(fitted.tolist()))
