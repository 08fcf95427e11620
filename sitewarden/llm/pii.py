"""PII detection and redaction using weak supervision and native Spark expressions.

Regexes generate candidate spans, and regex, gazetteer and context labeling functions vote on each.
Spark aggregates the vote combinations across the corpus. From these counts,
expectation-maximisation estimates each labeling function's reliability, and the resulting soft
labels train the span classifier. Inference is a per-row expression, so text is never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitewarden.llm import weak_supervision
from sitewarden.llm.expressions import (
    bind,
    empty_if_null,
    prefix_scan,
    span,
    substrings,
)
from sitewarden.llm.odds import log_odds
from sitewarden.llm.pii_rules import (
    PREFILTER_PATTERNS,
    FINDERS,
    PII_TYPES,
    AUXILIARY_FEATURES,
    CandidateFinder,
)
from sitewarden.operators.frames import alias_columns

_CONTEXT_CHARS = 48
_PRIOR_INTERCEPT = -0.25


@dataclass(frozen=True)
class SpanClassifier:
    """Fitted parameters for one finder.

    `weights` covers the labeling functions, followed by the auxiliary features.
    """

    reliabilities: dict[str, float]
    intercept: float
    weights: dict[str, float]


@dataclass(frozen=True)
class PersonalDataModel:
    """PII model with one span classifier per candidate finder, keyed by finder name."""

    classifiers: Mapping[str, SpanClassifier]

    def spans(self, text: Column | str) -> Column:
        """Return all PII spans in the text as structs of `kind`, `start`, `end` and `is_certain`.

        Offsets are in code points. Spans are sorted by start, then by `PII_TYPES` order, and spans
        of different types may overlap. Well-formed emails, IP addresses, card numbers and
        international phone numbers are marked certain and always included; the classifier decides
        on the remaining candidates. Null input yields no spans.
        """

        def classify_candidate(finder: CandidateFinder, candidate: Column) -> Column:
            classifier = self.classifiers[finder.name]
            features = _extract_features(finder, candidate).items()
            terms = [
                F.when(condition, classifier.weights[name]).otherwise(0)
                for name, condition in features
            ]
            fields = {
                "start": candidate["start"],
                "kind": F.lit(PII_TYPES.index(finder.kind)),
                "end": candidate["end"],
                "is_certain": (
                    finder.is_certain(candidate) if finder.is_certain else F.lit(False)
                ),
                "is_likely": sum(terms, classifier.intercept) > 0,
            }
            return F.struct(*alias_columns(fields))

        def format_span(candidate: Column) -> Column:
            fields = {
                field: candidate[field] for field in ("start", "end", "is_certain")
            }
            return F.struct(
                *alias_columns(
                    {"kind": F.get(F.lit(list(PII_TYPES)), candidate["kind"]), **fields}
                )
            )

        pii_spans = F.filter(
            _map_candidates(text, classify_candidate),
            lambda c: c["is_certain"] | c["is_likely"],
        )
        return F.transform(F.sort_array(pii_spans), format_span)

    def redact(self, text: Column | str) -> Column:
        """Replace each PII span with a placeholder for its type, such as `[EMAIL]`.

        Overlapping spans are merged and use the first span's type. Nulls and texts without
        spans are returned unchanged.
        """
        text = F.col(text) if isinstance(text, str) else text
        return bind(
            self.spans(text),
            lambda spans: F.when(
                F.size(spans) > 0, _replace_spans(text, spans)
            ).otherwise(text),
        )

    def redact_documents(self, documents: DataFrame) -> DataFrame:
        """Redact the `text` column and recompute `n_chars`, if present, for modified rows."""
        redacted_df = documents.select(
            F.struct("*").alias("row"), self.redact("text").alias("text")
        )
        redacted_row = F.col("row").withField("text", F.col("text"))
        if "n_chars" in documents.columns:
            n_chars = F.length("text").cast(documents.schema["n_chars"].dataType)
            redacted_row = redacted_row.withField("n_chars", n_chars)
        output_row = F.when(F.col("text") != F.col("row.text"), redacted_row).otherwise(
            F.col("row")
        )
        return redacted_df.select(F.inline(F.array(output_row)))


def train_personal_data_model(documents: DataFrame) -> PersonalDataModel:
    """Fit the model to all candidates in the `text` column. No labels are needed.

    The driver collects one count per finder and observed feature combination, at most a few
    thousand rows. Input rows are not deduplicated. If a finder has no candidates (for example,
    on an empty table), its labeling functions keep their prior reliabilities.
    """

    def build_feature_row(finder: CandidateFinder, candidate: Column) -> Column:
        features = F.array(*_extract_features(finder, candidate).values())
        return F.struct(F.lit(finder.name).alias("finder"), features.alias("tests"))

    features_df = documents.select(F.inline(_map_candidates("text", build_feature_row)))
    feature_counts = {finder.name: {} for finder in FINDERS}
    for finder, features, count in sorted(
        features_df.groupBy("finder", "tests").count().collect()
    ):
        feature_counts[finder][tuple(features)] = count
    return PersonalDataModel(
        {f.name: _fit_span_classifier(f, feature_counts[f.name]) for f in FINDERS}
    )


def _fit_span_classifier(
    finder: CandidateFinder, feature_counts: Mapping[tuple[bool, ...], int]
) -> SpanClassifier:
    labeler_names = [labeler.name for labeler in finder.labelers]
    polarities = np.array([labeler.vote for labeler in finder.labelers])
    prior_reliabilities = np.array([labeler.trust for labeler in finder.labelers])
    features = np.array(list(feature_counts), float).reshape(
        -1, len(labeler_names) + len(AUXILIARY_FEATURES)
    )
    counts = np.array(list(feature_counts.values()), float)
    votes = features[:, : len(labeler_names)] * polarities

    reliabilities = weak_supervision.estimate_reliabilities(
        votes, counts, prior_reliabilities
    )
    targets = weak_supervision.soft_labels(votes, reliabilities)
    labeler_weights = polarities * log_odds(reliabilities)
    prior = np.concatenate(
        [[_PRIOR_INTERCEPT], labeler_weights, np.zeros(len(AUXILIARY_FEATURES))]
    )
    design_matrix = np.column_stack([np.ones(len(features)), features])
    intercept, *weights = weak_supervision.fit_classifier(
        design_matrix, targets, counts, prior
    ).tolist()
    return SpanClassifier(
        reliabilities=dict(zip(labeler_names, reliabilities.tolist(), strict=True)),
        intercept=intercept,
        weights=dict(zip([*labeler_names, *AUXILIARY_FEATURES], weights, strict=True)),
    )


def _extract_features(finder: CandidateFinder, candidate: Column) -> dict[str, Column]:
    predicates = {
        labeler.name: labeler.test for labeler in finder.labelers
    } | AUXILIARY_FEATURES
    return {name: predicate(candidate) for name, predicate in predicates.items()}


def _map_candidates(
    text: Column | str, func: Callable[[CandidateFinder, Column], Column]
) -> Column:
    """Apply `func` to every finder's candidates and return the results as one array."""
    text = empty_if_null(text)

    def apply_finder(finder: CandidateFinder, flags: Column) -> Column:
        results = F.transform(
            _extract_candidates(text, finder.pattern),
            lambda candidate: func(finder, candidate),
        )
        return F.coalesce(F.when(flags[finder.clue], results), F.array())

    prefilter_flags = F.struct(
        *alias_columns(
            {name: text.rlike(pattern) for name, pattern in PREFILTER_PATTERNS.items()}
        )
    )
    return bind(
        prefilter_flags,
        lambda flags: F.concat(*[apply_finder(f, flags) for f in FINDERS]),
    )


def _extract_candidates(text: Column, pattern: str) -> Column:
    """Return regex matches with their offsets and context, or null if there are none.

    Spark does not return match offsets, so they are derived from cumulative match and gap lengths.
    """

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_candidate(end: Column, idx: Column) -> Column:
            fields = {
                "start": end - F.length(F.get(matches, idx)),
                "end": end,
                "value": F.get(matches, idx),
                "before": F.right(F.get(gaps, idx), F.lit(_CONTEXT_CHARS)),
                "after": F.left(F.get(gaps, idx + 1), F.lit(_CONTEXT_CHARS)),
            }
            return F.struct(*alias_columns(fields))

        segment_lengths = F.transform(
            matches, lambda value, idx: F.length(F.get(gaps, idx)) + F.length(value)
        )
        return F.transform(prefix_scan(segment_lengths), build_candidate)

    def build_candidates_or_null(matches: Column) -> Column:
        candidates = bind(
            F.split(text, pattern), lambda gaps: locate_matches(matches, gaps)
        )
        return F.when(F.size(matches) > 0, candidates)

    return bind(F.regexp_extract_all(text, F.lit(pattern), 0), build_candidates_or_null)


def _replace_spans(text: Column, spans: Column) -> Column:
    def build_redacted_text(running_max_ends: Column) -> Column:
        def get_preceding_gap(start: Column, idx: Column) -> Column:
            return span(F.least(F.get(running_max_ends, idx), start), start)

        def build_placeholder(pii_span: Column, idx: Column) -> Column:
            placeholder = F.concat(F.lit("["), F.upper(pii_span["kind"]), F.lit("]"))
            return F.when(
                pii_span["start"] >= F.get(running_max_ends, idx), placeholder
            )

        gaps = F.transform(
            F.concat(spans["start"], F.array(F.length(text))), get_preceding_gap
        )
        parts = F.zip_with(
            substrings(text, gaps),
            F.transform(spans, build_placeholder),
            lambda gap_text, placeholder: F.concat_ws("", gap_text, placeholder),
        )
        return F.array_join(parts, "")

    return bind(
        prefix_scan(F.concat(F.array(F.lit(0)), spans["end"]), F.greatest),
        build_redacted_text,
    )
