"""A toxicity classifier trained to be invariant to the identity group a sentence mentions.

Frequently targeted groups are often mentioned in toxic texts, so a naive classifier learns to flag
their names. To counter this, training swaps the identity terms in labelled sentences and penalises
any resulting change in score (Garg et al., "Counterfactual fairness in text
classification through robustness", 2019).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitewarden.llm.batches import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    iter_text_slices,
)
from sitewarden.llm.identities import IDENTITY_TERMS, IdentityTermSwapper
from sitewarden.llm.odds import sigmoid
from sitewarden.llm.shingles import shingle_hashes
from sitewarden.llm.terms import TermCounts, count_terms
from sitewarden.sources.workspace import materialize, scratch_scope

MAX_EXAMPLES = 20_000
THRESHOLD = 0.5

_TYPICAL_WORDS = 250
# Approximate number of new terms per toxic text; any may correlate with toxicity by chance.
_TERMS_PER_TEXT = 200
_PRIOR_VARIANCE = 9.0
_SWEEPS, _SETTLED = 200, 1e-3
# Below this (strongly negative) evidence, a text changes a weight by less than `_SETTLED`.
_NO_EVIDENCE = float(np.log(_SETTLED / _PRIOR_VARIANCE))
_SCREENING_BYTES = 2**20
_PAIR_BATCH_SIZE = 2048
_SHINGLE_WORDS, _SKETCH_HASHES = 5, 8

# A sparse matrix as sorted cell indices, packed as `row << 32 | column`, and their values.
_SparseMatrix = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression on log-scaled term counts and text length."""

    term_weights: dict[str, float]
    intercept: float
    length_weight: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the whole text is toxic, or 0 if it is null or has no words."""
        vocabulary = pa.array(list(self.term_weights), pa.string())
        weights = np.array(list(self.term_weights.values()))

        def score_batch(texts: pa.Array) -> np.ndarray:
            term_counts = count_terms(texts, vocabulary)
            contributions = weights[term_counts.columns] * np.log1p(term_counts.counts)
            logits = self.intercept + self.length_weight * _length_feature(
                term_counts.words_per_text
            )
            logits += np.bincount(term_counts.rows, contributions, len(texts))
            return np.where(term_counts.words_per_text > 0, sigmoid(logits), 0.0)

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate(
                    [score_batch(chunk) for chunk in iter_text_slices(texts)]
                )
            )

        return toxicity(text)

    def drop_toxic(
        self, documents: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Return the rows whose `text` scores below the threshold, unchanged."""
        return documents.where(self.score("text") < threshold)


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = MAX_EXAMPLES,
    swap_penalty: float = 1.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Train on the documents' `text` and the labels' `toxic` (0 or 1), joined on `doc_id`.

    At most `max_examples` labelled ids are sampled by hash, each with its full text. Spark counts
    all their terms and selects those associated with toxicity, with no cap on vocabulary size.
    Only those counts are collected to the driver to fit the weights. Term weights are constrained
    to be non-negative, so abuse cannot be offset by polite words around it.

    Null ids and labels are dropped, and an id with conflicting labels is treated as toxic.
    Duplicate rows, duplicate texts and near-duplicates count once. With no toxic examples, the
    model accepts every text. Other columns are ignored.
    """
    with scratch_scope(documents.sparkSession):
        examples = _deduplicate_examples(
            materialize(_sample_training_examples(documents, labels, max_examples))
        )
        priors = _compute_priors(
            _prune_dominated_stems(materialize(_select_toxic_terms(examples)))
        )
        vocabulary = pa.array(list(priors), pa.string())
        cells, values = _build_swap_penalty_matrix(
            examples, vocabulary, IdentityTermSwapper(identity_terms)
        )
        penalty = cells, swap_penalty * values
        coefficients = _fit_logistic_regression(
            *_vectorize_examples(examples, vocabulary), priors.values(), penalty
        )
    *weights, intercept, length_weight = coefficients.tolist()
    nonzero_weights = {term: w for term, w in zip(priors, weights, strict=True) if w}
    return ToxicityModel(nonzero_weights, intercept, length_weight)


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    valid_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") == 1).alias("is_toxic")
    ).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("is_toxic").alias("is_toxic"))
    sampled_labels = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    labelled = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return labelled.groupBy("doc_id", "is_toxic").agg(F.max("text").alias("text"))


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Drop examples that share at least half their bottom-k sketch with same-label lower ids.

    Otherwise every rare word in a heavily duplicated toxic text would look like abuse.
    """

    @F.arrow_udf("array<long>")
    def bottom_k_sketch(texts: pa.Array) -> pa.Array:
        contents = (text.as_py() or b"" for text in texts.cast(pa.binary()))
        hashes = (
            shingle_hashes(text, _SHINGLE_WORDS).view(np.int64) for text in contents
        )
        min_hashes = [
            np.unique(text_hashes)[:_SKETCH_HASHES].tolist() for text_hashes in hashes
        ]
        return pa.array(min_hashes, pa.list_(pa.int64()))

    sketches = examples.select(
        "doc_id", "is_toxic", bottom_k_sketch("text").alias("hashes")
    )
    min_doc_id = F.min("doc_id").over(Window.partitionBy("is_toxic", "hash"))
    exploded = sketches.withColumn("hash", F.explode_outer("hashes")).withColumn(
        "first", min_doc_id
    )
    novelty = exploded.groupBy("doc_id").agg(
        F.expr("avg(int(doc_id = first)) AS share")
    )
    originals = materialize(novelty.where("share > 0.5"))
    return examples.join(F.broadcast(originals), "doc_id", "left_semi")


def _select_toxic_terms(examples: DataFrame) -> DataFrame:
    """Select terms associated with toxicity strongly enough for training to change their weight.

    Each term has its `evidence` against chance and its `lift`, both on a log scale. Term counts are
    capped at two per text so that no single text dominates.
    """

    def count_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_toxic = batch["is_toxic"].to_numpy(zero_copy_only=False)
            for texts in iter_text_slices(batch["text"], _SCREENING_BYTES):
                term_counts = count_terms(texts)
                indices = np.concatenate(
                    [np.flatnonzero(term_counts.counts > n) for n in (0, 1)]
                )
                rows = term_counts.rows[indices]
                columns = term_counts.columns[indices]
                toxic = np.bincount(
                    columns[is_toxic[rows]], minlength=len(term_counts.terms)
                )
                total = np.bincount(columns, minlength=len(term_counts.terms))
                yield pa.record_batch(
                    {"term": term_counts.terms, "toxic": toxic, "total": total}
                )
                is_toxic = is_toxic[len(texts) :]

    counts = examples.mapInArrow(
        count_occurrences, "term string, toxic long, total long"
    )
    num_toxic, num_texts = examples.agg(
        F.count_if("is_toxic") + 0.5, F.count("*") + 1
    ).first()
    base_rate = num_toxic / num_texts
    log_num_tests = float(np.log(_TERMS_PER_TEXT * num_toxic))
    toxic, total = F.sum("toxic"), F.sum("total")

    def log_likelihood_term(observed: Column, expected: Column) -> Column:
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0)

    evidence = log_likelihood_term(toxic, total * base_rate) + log_likelihood_term(
        total - toxic, total * (1 - base_rate)
    )
    lift = F.log((toxic / base_rate + 1) / ((total - toxic) / (1 - base_rate) + 1))
    terms = counts.groupBy("term").agg(
        (evidence - log_num_tests).alias("evidence"), lift.alias("lift")
    )
    return terms.where((F.col("lift") > 0) & (F.col("evidence") > _NO_EVIDENCE))


def _prune_dominated_stems(terms: DataFrame) -> DataFrame:
    """Keep all words, and only the stems with more evidence than every longer term they prefix.

    Otherwise 'wor*' would transfer the toxicity of 'worthless' to 'world'.
    """
    bare_term = F.replace("term", F.lit("*"))
    lengths = F.sequence(F.lit(0), F.length(bare_term) - 1)
    stems = F.transform(
        lengths, lambda length: F.concat(F.left(bare_term, length), F.lit("*"))
    )
    extension_evidence = terms.select(F.explode(stems).alias("term"), "evidence")
    max_extension_evidence = extension_evidence.groupBy("term").agg(
        F.max("evidence").alias("rival")
    )
    joined = terms.join(max_extension_evidence, "term", "left")
    return joined.where("rival IS NULL OR evidence > rival").drop("rival")


def _compute_priors(terms: DataFrame) -> dict[str, tuple[float, float]]:
    """Return the prior mean and variance of each term's weight, in descending order of evidence.

    With so many terms, some correlate with toxicity by chance; these are shrunk towards 0. A term
    with strong evidence starts at its lift, so it counts even if it only co-occurred with other
    abuse. If a stem has stronger evidence, the longer terms get a mean of 0 and only adjust it.
    """
    order = [F.desc("evidence"), F.length(F.replace("term", F.lit("*"))).desc(), "term"]
    priors = {}
    for term, evidence, lift in terms.orderBy(order).collect():
        has_stem = any(f"{term[:length]}*" in priors for length in range(len(term)))
        confidence = sigmoid(evidence)
        priors[term] = (
            0 if has_stem else confidence * lift / np.log(2)
        ), confidence * _PRIOR_VARIANCE
    return priors


def _build_swap_penalty_matrix(
    examples: DataFrame, vocabulary: pa.Array, swapper: IdentityTermSwapper
) -> _SparseMatrix:
    """Build `M` such that `w @ M @ w` is the sum of squared logit changes from identity swaps."""

    def featurize(sentences: Sequence[str], sign: int) -> _SparseMatrix:
        term_counts = count_terms(pa.array(sentences), vocabulary)
        return term_counts.rows << 32 | term_counts.columns, sign * np.log1p(
            term_counts.counts
        )

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slices = (
            texts for batch in batches for texts in iter_text_slices(batch["text"])
        )
        pairs = (pair for texts in slices for pair in swapper.pairs(texts))
        while pair_batch := list(islice(pairs, _PAIR_BATCH_SIZE)):
            original, swapped = zip(*pair_batch, strict=True)
            cells, sums = _gram_matrix(
                _sum_sparse_matrices(featurize(original, 1), featurize(swapped, -1))
            )
            yield pa.record_batch({"cell": cells, "product": sums})

    partial_sums = examples.select("text").mapInArrow(
        compute_partial_gram, "cell long, product double"
    )
    cells, sums = partial_sums.groupBy("cell").sum("product").toArrow().sort_by("cell")
    return cells.to_numpy(), sums.to_numpy()


def _sum_sparse_matrices(*matrices: _SparseMatrix) -> _SparseMatrix:
    """Sum sparse matrices and drop zero entries. Input cells may be duplicated or unsorted."""
    input_cells, values = map(np.concatenate, zip(*matrices, strict=True))
    cells, inverse = np.unique(input_cells, return_inverse=True)
    sums = np.bincount(inverse, values, len(cells)).astype(float)
    return cells[sums != 0], sums[sums != 0]


def _gram_matrix(matrix: _SparseMatrix) -> _SparseMatrix:
    """Compute `matrix.T @ matrix` from each pair of cells in the same row."""
    cells, values = matrix
    rows, columns = np.divmod(cells, 2**32)
    starts = rows.searchsorted(rows)
    ends = rows.searchsorted(rows, "right")
    left = np.repeat(np.arange(len(cells)), ends - starts)
    right = starts[left] + np.arange(len(left)) - left.searchsorted(left)
    return _sum_sparse_matrices(
        (columns[left] << 32 | columns[right], values[left] * values[right])
    )


def _vectorize_examples(
    examples: DataFrame, vocabulary: pa.Array
) -> tuple[TermCounts, np.ndarray]:
    """Collect the examples' vocabulary term counts and labels, ordered by id."""

    @F.arrow_udf("columns array<int>, counts array<int>, words double")
    def vectorize(texts: pa.Array) -> pa.Array:
        parts = []
        for chunk in iter_text_slices(texts):
            term_counts = count_terms(chunk, vocabulary)
            offsets = lengths_to_offsets(
                np.bincount(term_counts.rows, minlength=len(chunk))
            )
            arrays = term_counts.columns, term_counts.counts.astype(np.int32)
            fields = [
                *(pa.ListArray.from_arrays(offsets, a) for a in arrays),
                term_counts.words_per_text,
            ]
            parts.append(
                pa.StructArray.from_arrays(fields, ["columns", "counts", "words"])
            )
        return pa.concat_arrays(parts)

    vectorized = examples.select("doc_id", "is_toxic", vectorize("text").alias("found"))
    table = (
        vectorized.select("doc_id", "is_toxic", "found.*").toArrow().sort_by("doc_id")
    )
    columns, counts = (table[name].combine_chunks() for name in ("columns", "counts"))
    arrays = (lists.flatten().to_numpy() for lists in (columns, counts))
    rows = offsets_to_parent_indices(columns.offsets.to_numpy())
    term_counts = TermCounts(rows, *arrays, vocabulary, table["words"].to_numpy())
    return term_counts, table["is_toxic"].to_numpy()


def _fit_logistic_regression(
    term_counts: TermCounts,
    is_toxic: np.ndarray,
    priors: Iterable[tuple],
    penalty: _SparseMatrix,
) -> np.ndarray:
    """Fit the term weights, intercept and length weight by coordinate descent."""
    num_terms = len(term_counts.terms)
    all_rows = np.arange(len(is_toxic))
    order = term_counts.columns.argsort(kind="stable")
    indices_by_term = np.split(
        order,
        lengths_to_offsets(np.bincount(term_counts.columns, minlength=num_terms))[1:],
    )[:-1]
    features = [
        (term_counts.rows[idx], np.log1p(term_counts.counts[idx]))
        for idx in indices_by_term
    ]
    features.append((all_rows, np.ones(len(all_rows))))
    features.append((all_rows, _length_feature(term_counts.words_per_text)))
    # The intercept's negative prior makes texts non-toxic in the absence of evidence.
    means, variances = np.array(
        [*priors, (-3, _PRIOR_VARIANCE), (0, _PRIOR_VARIANCE)]
    ).T
    penalty_rows, penalty_cols = np.divmod(penalty[0], 2**32)
    penalty_hessian = 2 * penalty[1]
    row_offsets = penalty_rows.searchsorted(np.arange(len(features) + 1))
    penalty_diag = np.bincount(
        penalty_rows, penalty_hessian * (penalty_rows == penalty_cols), len(features)
    )
    weights = means.copy()
    logits = np.full(len(is_toxic), means[num_terms])
    for _ in range(_SWEEPS):
        prev_weights = weights.copy()
        for j, (rows, values) in enumerate(features):
            probs = sigmoid(logits[rows])
            row_slice = slice(row_offsets[j], row_offsets[j + 1])
            reg_gradient = penalty_hessian[row_slice] @ weights[penalty_cols[row_slice]]
            reg_gradient += (weights[j] - means[j]) / variances[j]
            gradient = (probs - is_toxic[rows]) @ values + reg_gradient
            curvature = (
                (probs * (1 - probs)) @ values**2 + penalty_diag[j] + 1 / variances[j]
            )
            step = (
                max(-gradient / curvature, -weights[j])
                if j < num_terms
                else -gradient / curvature
            )
            step = min(max(step, -0.5), 0.5)
            weights[j] += step
            logits[rows] += step * values
        if np.abs(weights - prev_weights).max() < _SETTLED:
            break
    return weights


def _length_feature(word_counts: np.ndarray) -> np.ndarray:
    return np.log1p(word_counts / _TYPICAL_WORDS) - np.log(2)
