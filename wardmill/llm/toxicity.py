"""Toxicity scoring with a weighted lexicon.

Text is normalized (folded) to undo homoglyph and digit obfuscation, then matched against all terms and exception
phrases in one pass. The weights of terms outside exception phrases are summed and divided by the text length, and a
logistic function maps that density to a score. Scoring requires no shuffle.

Define a lexicon manually with ``Lexicon.of``, or learn one from labelled documents with ``fit_lexicon``.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Container, Iterable, Mapping
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    count_if,
    explode,
    format_string,
    left,
    lit,
    split,
    sqrt,
    trim,
    xxhash64,
)

from wardmill.llm.corpus import to_utf8_bytes
from wardmill.llm.fitting import bounded_sample, fit_logistic, sigmoid
from wardmill.llm.lexicon import (
    TermMatcher,
    tokenize_normalized,
    pattern_of,
    join_and_pad,
)
from wardmill.llm.tasks import make_row_udf
from wardmill.sources.scratch import materialize, scratch_scope

THRESHOLD = 0.3

# Density is weight per this many words. It is also added to every length, so one word cannot dominate a short text.
_PIVOT_WORDS = 100

# Priors that regularize the weights of rare words: about one word in a thousand is toxic, such a word multiplies the
# odds of a text being toxic by about e^5, and the latter prior has the strength of ten examples.
_PRIOR_LOG_ODDS = -7.0
_TERM_LOG_ODDS = 5.0
_TERM_CERTAINTY = 10.0

# Terms below this weight are almost all spurious and would only add noise.
_MIN_WEIGHT = 0.1

# Minimum odds ratio for a candidate word, and minimum number of clean texts containing an exception phrase.
_MIN_ODDS_RATIO = 3.0
_MIN_EXCEPTION_TEXTS = 3

# A stem pools evidence across a word's inflections and compounds, so it also matches forms unseen in training. It
# must therefore be long enough to be meaningful, prefix several words in toxic texts, and have a far higher odds ratio.
_STEM_LETTERS = range(5, 13)
_MIN_STEM_FORMS = 3
_MIN_STEM_ODDS_RATIO = 10.0

# Cap the intercept so that a text with no matching terms scores at most about 0.12, regardless of class balance.
_MAX_BIAS = -2.0

_SIGNATURE_WORDS = 5
_MATCHES_SCHEMA = "terms map<string, bigint>, patterns array<string>"


@dataclass(frozen=True)
class Lexicon:
    """A weighted lexicon that scores text as ``logistic(bias + slope * density)``.

    ``weights`` and ``exceptions`` hold normalized patterns.
    """

    weights: Mapping[str, float]
    exceptions: tuple[str, ...] = ()
    bias: float = -4.0
    slope: float = 8.0

    @classmethod
    def of(
        cls, weights: Mapping[str, float], exceptions: Iterable[str] = ()
    ) -> Lexicon:
        """Build a lexicon from words and phrases, where ``*`` matches any suffix. Use weight 1 for a typical insult."""
        return cls(
            {pattern_of(term): weight for term, weight in weights.items()},
            tuple(map(pattern_of, exceptions)),
        )

    @cached_property
    def matcher(self) -> TermMatcher:
        return TermMatcher(self.weights, self.exceptions)

    def terms_in(self, folded: str) -> Counter[str]:
        """Count term matches, keeping only the longest at each start offset (e.g. a word rather than its stem)."""
        return Counter(dict(self.matcher.hits(folded)).values())

    def score(self, text: bytes) -> float:
        words = tokenize_normalized(text.decode(errors="replace"))
        total_weight = sum(
            self.weights[term] * count
            for term, count in self.terms_in(join_and_pad(words)).items()
        )
        return float(
            sigmoid(self.bias + self.slope * _density(total_weight, len(words)))
        )


def _density(weight: float, words: int) -> float:
    return weight * _PIVOT_WORDS / (words + _PIVOT_WORDS)


def _broadcast_lexicon(df: DataFrame, lexicon: Lexicon) -> Broadcast:
    """Broadcast a copy of the lexicon without its cached automaton, which each worker rebuilds."""
    return df.sparkSession.sparkContext.broadcast(replace(lexicon))


def _score(docs: DataFrame, lexicon: Lexicon) -> Column:
    lexicon_bc = _broadcast_lexicon(docs, lexicon)
    return make_row_udf(
        docs.sparkSession, lambda text: lexicon_bc.value.score(text), "double"
    )(to_utf8_bytes("text"))


def toxicity_scores(
    docs: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, the full text's ``score`` (0 to 1) and ``predicted`` (1 at or above the threshold).

    The score depends only on the text. Null and empty texts score the same as any text with no matching terms. Each
    input row produces one output row regardless of its id, and empty input produces empty output.
    """
    scored = docs.select("doc_id", _score(docs, lexicon).alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score below the threshold in ``toxicity_scores``, preserving all columns."""
    return docs.filter(_score(docs, lexicon) < threshold)


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    *,
    examples_per_class: int = 20_000,
    max_terms: int = 50_000,
) -> Lexicon:
    """Learn words, stems, weights, exceptions and logistic coefficients from the 0/1 ``toxic`` column of ``labels``.

    Training samples at most ``examples_per_class`` documents per class, and keeps at most ``max_terms`` terms and
    ``max_terms`` exceptions. Exact duplicates and most near-duplicates are removed; otherwise every word of a heavily
    duplicated toxic text would look toxic. The logistic regression is fitted on leave-one-out densities, which
    exclude each example's own label from the weights.

    Null labels and labels with no matching document are ignored, and a document with conflicting labels is treated
    as toxic. Unless both classes are present, the lexicon is empty and rejects nothing.
    """
    with scratch_scope():
        doc_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(
            "doc_id"
        )
        doc_labels = materialize(
            doc_labels.agg((F.max(col("toxic").cast("int")) > 0).alias("toxic"))
        )
        label_counts = dict(doc_labels.groupBy("toxic").count().collect())
        examples = _sample_examples(docs, doc_labels, examples_per_class)
        sample_counts = dict(examples.groupBy("toxic").count().collect())
        if len(sample_counts) < 2:
            return Lexicon({})
        toxic_share = sample_counts[True] / sum(sample_counts.values())

        candidates = Lexicon(
            dict.fromkeys(
                _select_candidate_patterns(examples, toxic_share, max_terms), 1.0
            )
        )
        candidates = replace(
            candidates,
            exceptions=_find_exceptions(examples, candidates, toxic_share, max_terms),
        )
        match_udf = make_row_udf(
            docs.sparkSession,
            partial(_match_candidates, _broadcast_lexicon(docs, candidates)),
            _MATCHES_SCHEMA,
        )
        matches = materialize(
            examples.select("toxic", "words", match_udf("folded").alias("found"))
        )
        doc_frequencies = {
            term: counts
            for term, *counts in _count_texts_by_pattern(
                matches, col("found.patterns")
            ).collect()
        }

        density_udf = make_row_udf(
            docs.sparkSession,
            partial(_leave_one_out_density, doc_frequencies, toxic_share),
            "double",
        )
        densities = matches.select(
            density_udf("toxic", "words", "found.terms"), col("toxic").cast("double")
        )
        density, is_toxic = np.array(sorted(densities.collect())).T

    # Reweight the sample to match the class distribution of the full label set.
    sample_weights = np.where(
        is_toxic,
        label_counts[True] / sample_counts[True],
        label_counts[False] / sample_counts[False],
    )
    features = np.column_stack([np.ones(len(density)), density])
    prior = np.array([Lexicon.bias, Lexicon.slope])
    bias, slope = fit_logistic(
        features,
        is_toxic,
        sample_weights / sample_weights.mean(),
        prior=prior,
        stiffness=0.05,
    ).tolist()
    raw_weights = {
        term: _term_weight(*counts, toxic_share)
        for term, counts in sorted(doc_frequencies.items())
    }
    weights = {
        term: weight
        for term in raw_weights
        if (weight := max(map(raw_weights.get, _expand_with_stems(term, raw_weights))))
    }
    return Lexicon(weights, candidates.exceptions, min(bias, _MAX_BIAS), slope)


def _featurize_text(text: bytes) -> tuple[str, int, int]:
    """Return the normalized text, its word count and a MinHash signature that near-duplicates are likely to share."""
    words = tokenize_normalized(text.decode(errors="replace"))
    shingles = zip(
        *(words[start:] for start in range(min(_SIGNATURE_WORDS, len(words))))
    )
    return (
        join_and_pad(words),
        len(words),
        min(map(xxhash.xxh3_64_intdigest, map(" ".join, shingles)), default=0) >> 1,
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_per_class: int
) -> DataFrame:
    toxic_labels, clean_labels = (
        bounded_sample(labels.filter(condition), xxhash64("doc_id"), max_per_class)
        for condition in ("toxic", "!toxic")
    )
    featurize_udf = make_row_udf(
        docs.sparkSession,
        _featurize_text,
        "folded string, words bigint, signature bigint",
    )
    sampled_docs = docs.select("doc_id", "text").join(
        broadcast(toxic_labels.union(clean_labels)), "doc_id"
    )
    featurized = sampled_docs.select(
        "toxic", featurize_udf(to_utf8_bytes("text")).alias("example")
    )
    deduplicated = featurized.groupBy("toxic", "example.signature").agg(
        F.min("example").alias("example")
    )
    return materialize(deduplicated.select("toxic", "example.folded", "example.words"))


def _count_texts_by_pattern(examples: DataFrame, patterns: Column) -> DataFrame:
    """Count the toxic and clean examples that contain each ``pattern``."""
    occurrences = examples.select("toxic", explode(patterns).alias("pattern"))
    return occurrences.groupBy("pattern").agg(
        count_if("toxic").alias("in_toxic"), count_if(~col("toxic")).alias("in_clean")
    )


def _select_candidate_patterns(
    examples: DataFrame, share: float, max_terms: int
) -> list[str]:
    """Return the most predictive word and stem patterns. Stem counts here include a text once per word form in it."""
    in_toxic = col("in_toxic")
    in_clean = col("in_clean")

    def select_predictive(
        counts: DataFrame, min_odds_ratio: float, pattern_format: str
    ) -> DataFrame:
        predictive = counts.filter(
            (in_toxic > 1)
            & (in_toxic * (1 - share) >= min_odds_ratio * share * in_clean)
        )
        return predictive.select(
            format_string(pattern_format, "pattern").alias("pattern"),
            in_toxic,
            in_clean,
        )

    word_counts = materialize(
        _count_texts_by_pattern(
            examples.filter("words > 0"), array_distinct(split(trim("folded"), " "))
        )
    )
    stem_counts = (
        word_counts.withColumn("letters", explode(lit(list(_STEM_LETTERS))))
        .filter(col("letters") <= F.length("pattern"))
        .groupBy(left("pattern", "letters").alias("pattern"))
        .agg(
            *[F.sum(name).alias(name) for name in ("in_toxic", "in_clean")],
            count_if(in_toxic > 0).alias("forms"),
        )
        .filter(col("forms") >= _MIN_STEM_FORMS)
    )
    patterns = select_predictive(word_counts, _MIN_ODDS_RATIO, " %s ").union(
        select_predictive(stem_counts, _MIN_STEM_ODDS_RATIO, " %s")
    )
    association_score = (in_toxic - share * (in_toxic + in_clean)) / sqrt(
        in_toxic + in_clean
    )
    return [
        row.pattern
        for row in patterns.orderBy(association_score.desc(), "pattern").take(max_terms)
    ]


def _expand_with_stems(term: str, known_patterns: Container[str]) -> set[str]:
    """Return the term and the known stems that prefix it. The term's effective weight is the maximum over this set."""
    return {
        term,
        *(
            stem
            for length in _STEM_LETTERS
            if (stem := term[: 1 + length]) in known_patterns
        ),
    }


def _match_candidates(
    candidates: Broadcast, folded: str
) -> tuple[Counter[str], list[str]]:
    terms = candidates.value.terms_in(folded)
    return terms, list(
        {
            pattern
            for term in terms
            for pattern in _expand_with_stems(term, candidates.value.weights)
        }
    )


def _phrases_around_terms(candidates: Broadcast, folded: str) -> list[str]:
    phrases = set()
    for start, term in candidates.value.matcher.hits(folded):
        end = start + len(term)
        if start > 0:
            phrases.add(folded[folded.rfind(" ", 0, start) : end])
        if end < len(folded):
            phrases.add(folded[start : folded.find(" ", end) + 1])
    return list(phrases)


def _find_exceptions(
    examples: DataFrame, candidates: Lexicon, share: float, max_phrases: int
) -> tuple[str, ...]:
    """Return phrases that are common in clean texts and not predictive of toxicity.

    Each phrase is either a candidate term plus an adjacent word, or a single word form of a stem.
    """
    in_toxic = col("in_toxic")
    in_clean = col("in_clean")
    extract_phrases = partial(
        _phrases_around_terms, _broadcast_lexicon(examples, candidates)
    )
    phrase_counts = _count_texts_by_pattern(
        examples,
        make_row_udf(examples.sparkSession, extract_phrases, "array<string>")("folded"),
    )
    exceptions = phrase_counts.filter(
        (in_clean >= _MIN_EXCEPTION_TEXTS)
        & (in_toxic <= share * (in_toxic + in_clean) / 2)
    )
    return tuple(
        row.pattern
        for row in exceptions.orderBy(in_clean.desc(), "pattern").take(max_phrases)
    )


def _log_beta(a: float, b: float) -> float:
    return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)


def _term_weight(in_toxic: int, in_clean: int, share: float) -> float:
    """Return a term's posterior probability of being toxic, times its normalized precision gain over ``share``."""
    prior_mean = float(sigmoid(math.log(share / (1 - share)) + _TERM_LOG_ODDS))
    toxic_prior = _TERM_CERTAINTY * prior_mean
    clean_prior = _TERM_CERTAINTY * (1 - prior_mean)
    toxic_log_likelihood = _log_beta(
        in_toxic + toxic_prior, in_clean + clean_prior
    ) - _log_beta(toxic_prior, clean_prior)
    null_log_likelihood = in_toxic * math.log(share) + in_clean * math.log(1 - share)
    precision = (in_toxic + toxic_prior) / (in_toxic + in_clean + _TERM_CERTAINTY)
    weight = (
        float(sigmoid(_PRIOR_LOG_ODDS + toxic_log_likelihood - null_log_likelihood))
        * (precision - share)
        / (1 - share)
    )
    return weight if weight >= _MIN_WEIGHT else 0.0


def _leave_one_out_density(
    texts_with: Mapping[str, list[int]],
    share: float,
    toxic: bool,
    words: int,
    terms: list[tuple[str, int]],
) -> float:
    total_weight = 0.0
    for term, count in terms:
        class_counts = map(texts_with.get, _expand_with_stems(term, texts_with))
        total_weight += count * max(
            _term_weight(in_toxic - toxic, in_clean - (not toxic), share)
            for in_toxic, in_clean in class_counts
        )
    return _density(total_weight, words)
