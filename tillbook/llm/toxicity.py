"""Toxicity scoring by k-nearest neighbours over labelled examples, using TF-IDF cosine similarity.

Toxicity depends on a few words, whose signal would be diluted over the full vocabulary. Vectors
therefore have one dimension per word or stem associated with the toxic label, plus one that counts
all words to represent the length of the text.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    ln,
    xxhash64,
)

from tillbook.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    find,
    flatten_lists,
    parent_indices,
    concat_ranges,
)
from tillbook.llm.block_max import BlockMaxIndex
from tillbook.llm.frames import with_computed_columns, workspace
from tillbook.llm.words import Words

_STEM_LENGTHS = (4, 5, 6, 7)
# Added to each cosine distance so that an exact match doesn't dominate the vote.
_MIN_DISTANCE = 0.05


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN model. Examples with identical vectors share one entry, keyed by their smallest id."""

    vocabulary: np.ndarray
    idf: np.ndarray
    index: BlockMaxIndex
    example_ids: np.ndarray
    examples: np.ndarray
    toxic_examples: np.ndarray
    neighbours: int
    slope: float = 0.0
    intercept: float = -np.inf

    def vote(
        self,
        entries: np.ndarray,
        cosines: np.ndarray,
        exclude_label: float | None = None,
    ) -> float:
        """Return the toxic fraction of the nearest examples, weighted by inverse distance.

        Identical examples share the remaining top-k slots. For leave-one-out scoring, pass
        ``exclude_label`` to remove one example with that label from the nearest entry.
        """
        counts = self.examples[entries]
        toxic_counts = self.toxic_examples[entries]
        if exclude_label is not None:
            counts[:1] -= 1
            toxic_counts[:1] -= exclude_label
        top_k_counts = np.clip(
            self.neighbours - (np.cumsum(counts) - counts), 0, counts
        )
        weights = top_k_counts / (1 - cosines + _MIN_DISTANCE)
        return (
            weights @ (toxic_counts / np.maximum(counts, 1)) / weights.sum()
            if top_k_counts.any()
            else 0.0
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    neighbours: int = 15,
    max_examples: int = 20_000,
    max_terms: int = 4_096,
    min_evidence: float = 15.0,
    min_lift: float = 7.0,
) -> ToxicityModel:
    """Fit a toxicity model on ``docs`` joined to binary ``labels`` on the integer ``key``.

    Training uses a hash sample of at most ``max_examples`` labelled texts, deduplicated with their
    labels averaged. The vocabulary is the top ``max_terms`` terms by G statistic. Each must be at
    least ``min_lift`` times as common in toxic examples, with a G statistic of at least
    ``min_evidence`` or two thirds of the best term's, whichever is lower (for small samples). The
    two maximums cap the size of the model, which is broadcast. IDF is computed over all ``docs``.

    Null ids and labels other than 0 and 1 are ignored. A model with no examples always scores 0.
    """
    texts = docs.select(col(key).cast("long").alias("id"), col(text).alias("text"))
    doc_labels = labels.select(
        col(key).alias("id"), col(label).cast("double").alias("label")
    )
    with workspace(docs.sparkSession, "toxicity") as scratch:
        sample = scratch.store(
            _sample_examples(texts, doc_labels, max_examples), "examples"
        )
        vocabulary = _select_toxic_terms(sample, max_terms, min_evidence, min_lift)
        term_counts = (
            _with_term_counts(sample, vocabulary).drop("text").toArrow().sort_by("id")
        )
    return _build_calibrated_index(
        term_counts, vocabulary, _compute_idf(texts, vocabulary), neighbours
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, text: str = "text", evidence: int = 5
) -> DataFrame:
    """Add ``score`` (toxicity probability) and ``evidence`` (nearest examples) columns.

    Existing columns with those names are replaced. Both depend only on the text, so duplicate rows
    get the same result. Null texts and texts without words get no evidence and the lowest score.
    Empty input returns no rows.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        return _score_texts(model_broadcast.value, texts, evidence)

    schema = "score double, evidence array<struct<doc_id: long, cosine: double, toxic: double>>"
    return with_computed_columns(docs, text, schema, score_batch)


def _sample_examples(
    texts: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    hashed = texts.withColumn("hash", xxhash64("text"))
    sampled_labels = (
        hashed.join(labels.filter(col("label").isin(0, 1)).distinct(), "id")
        .groupBy("hash")
        .agg(F.min("id").alias("id"), avg("label").alias("label"))
        .orderBy("hash")
        .limit(sample_size)
    )
    return (
        hashed.join(broadcast(sampled_labels), ["id", "hash"]).drop("hash").distinct()
    )


def _extract_terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every word and each of its prefix stems."""
    text_indices = parent_indices(words.bounds)
    term_text_indices = [text_indices]
    hashes = [words.hashes()]
    for length in _STEM_LENGTHS:
        long_words = np.flatnonzero(words.ends - words.starts > length)
        term_text_indices.append(text_indices[long_words])
        hashes.append(
            ~words.hashes(words.starts[long_words], words.starts[long_words] + length)
        )
    return np.concatenate(term_text_indices), np.concatenate(hashes)


def _distinct_terms(texts: pa.Array) -> tuple[list[np.ndarray]]:
    text_indices, hashes = _extract_terms(Words(texts))
    hashes = hashes[np.argsort(text_indices, kind="stable")].view(np.int64)
    offsets = lengths_to_offsets(np.bincount(text_indices, minlength=len(texts)))
    return ([np.unique(hashes[start:end]) for start, end in pairwise(offsets)],)


def _select_toxic_terms(
    sample: DataFrame, max_terms: int, min_evidence: float, min_lift: float
) -> np.ndarray:
    """Return the sorted hashes of the terms associated with the toxic label."""
    total, total_toxic = sample.agg(count("*"), F.sum("label")).first()
    if not 0 < (total_toxic or 0) < total:
        return np.empty(0, np.uint64)
    num_toxic = F.sum("label")
    num_clean = F.sum(1 - col("label"))
    total_clean = total - total_toxic

    def log_likelihood(hits: Column, trials: float) -> Column:
        return sum(
            coalesce(n * ln(n / trials), lit(0.0)) for n in (hits, trials - hits)
        )

    per_class_ll = log_likelihood(num_toxic, total_toxic) + log_likelihood(
        num_clean, total_clean
    )
    top_terms = (
        with_computed_columns(sample, "text", "terms array<long>", _distinct_terms)
        .select("label", explode("terms").alias("term"))
        .groupBy("term")
        .agg(
            (2 * (per_class_ll - log_likelihood(num_toxic + num_clean, total))).alias(
                "evidence"
            ),
            ((num_toxic + 0.5) / (num_clean + 0.5) * (total_clean / total_toxic)).alias(
                "lift"
            ),
        )
        .filter(col("lift") >= min_lift)
        .orderBy(desc("evidence"), "term")
        .limit(max_terms)
        .collect()
    )
    threshold = (
        min(min_evidence, top_terms[0].evidence * 2 / 3) if top_terms else min_evidence
    )
    terms = [row.term for row in top_terms if row.evidence >= threshold]
    return np.sort(np.array(terms, np.int64).view(np.uint64))


def _term_counts(texts: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return CSR offsets, terms and counts. Term ``len(vocabulary)`` is each text's word count."""
    words = Words(texts)
    num_features = len(vocabulary) + 1
    text_indices, hashes = _extract_terms(words)
    terms = find(vocabulary, hashes)
    in_vocab = terms >= 0
    lengths = np.diff(words.bounds)
    length_indices = np.flatnonzero(lengths) * num_features + num_features - 1
    flat_indices = np.append(
        text_indices[in_vocab] * num_features + terms[in_vocab], length_indices
    )
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    text_indices, terms = np.divmod(flat_indices, num_features)
    counts[terms == num_features - 1] = lengths[lengths > 0]
    return np.searchsorted(text_indices, np.arange(len(texts) + 1)), terms, counts


def _with_term_counts(texts: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    def count_batch(batch: pa.Array) -> tuple[pa.Array, pa.Array]:
        offsets, terms, counts = _term_counts(batch, vocabulary)
        return to_list_array(offsets, terms), to_list_array(offsets, counts)

    return with_computed_columns(
        texts, "text", "terms array<int>, counts array<int>", count_batch
    )


def _compute_idf(texts: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """Compute each term's smoothed inverse document frequency, ignoring texts without words."""
    terms = _with_term_counts(texts.select("text"), vocabulary).select(explode("terms"))
    frequencies = np.zeros(len(vocabulary) + 1)
    for term, frequency in terms.groupBy("col").count().collect():
        frequencies[term] = frequency
    return 1 + np.log((1 + frequencies[-1]) / (1 + frequencies))


def _normalised_tfidf(
    offsets: np.ndarray, terms: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    weights = (1 + np.log(counts)) * idf[terms]
    text_indices = parent_indices(offsets)
    return weights / np.sqrt(np.bincount(text_indices, weights**2))[text_indices]


def _group_identical_vectors(
    offsets: np.ndarray, terms: np.ndarray, weights: np.ndarray
) -> Iterator[list[int]]:
    """Return the row indices of each group of identical vectors."""
    groups: dict[bytes, list[int]] = {}
    for row_idx, (start, end) in enumerate(pairwise(offsets)):
        key = terms[start:end].tobytes() + weights[start:end].tobytes()
        groups.setdefault(key, []).append(row_idx)
    return iter(groups.values())


def _build_calibrated_index(
    term_counts: pa.Table, vocabulary: np.ndarray, idf: np.ndarray, neighbours: int
) -> ToxicityModel:
    """Index the examples and calibrate the scores on their leave-one-out votes."""
    offsets, terms = flatten_lists(term_counts["terms"])
    terms, labels = terms.to_numpy().astype(int), term_counts["label"].to_numpy()
    weights = _normalised_tfidf(
        offsets, terms, flatten_lists(term_counts["counts"])[1].to_numpy(), idf
    )

    def get_vector(group: list[int]) -> tuple[np.ndarray, np.ndarray]:
        span = slice(offsets[group[0]], offsets[group[0] + 1])
        return terms[span], weights[span]

    def sort_key(group: list[int]) -> tuple[bool, list[int]]:
        return labels[group].mean() > 0.5, get_vector(group)[0].tolist()

    groups = sorted(_group_identical_vectors(offsets, terms, weights), key=sort_key)
    representatives = np.array([group[0] for group in groups], int)
    lengths = np.diff(offsets)[representatives]
    postings = concat_ranges(offsets[representatives], lengths)
    model = ToxicityModel(
        vocabulary,
        idf,
        BlockMaxIndex(
            lengths_to_offsets(lengths), terms[postings], weights[postings], len(idf)
        ),
        example_ids=term_counts["id"].to_numpy()[representatives],
        examples=np.array([len(group) for group in groups], int),
        toxic_examples=np.array([labels[group].sum() for group in groups]),
        neighbours=neighbours,
    )
    if not groups:
        return model
    votes = np.zeros(len(labels))
    for group in groups:
        nearest = model.index.search(*get_vector(group), neighbours + 1)
        vote_by_label = {
            label: model.vote(*nearest, label) for label in set(labels[group])
        }
        votes[group] = [vote_by_label[label] for label in labels[group]]
    slope, intercept = _fit_sigmoid(votes, labels)
    return replace(model, slope=slope, intercept=intercept)


def _fit_sigmoid(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling by Newton's method; fall back to a constant if the slope isn't positive."""
    num_toxic = labels.sum()
    num_clean = (1 - labels).sum()
    targets = labels * (num_toxic + 1) / (num_toxic + 2) + (1 - labels) / (
        num_clean + 2
    )
    inputs = np.column_stack([votes, np.ones_like(votes)])
    coef = np.zeros(2)
    for _ in range(50):
        probs = _sigmoid(inputs @ coef)
        hessian = (inputs.T * probs * (1 - probs)) @ inputs + 1e-6 * np.eye(2)
        coef += np.linalg.solve(hessian, inputs.T @ (targets - probs))
    return (
        tuple(coef)
        if coef[0] > 0
        else (0.0, np.log(targets.mean() / (1 - targets.mean())))
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _score_texts(
    model: ToxicityModel, texts: pa.Array, evidence_limit: int
) -> tuple[np.ndarray, pa.Array]:
    offsets, terms, counts = _term_counts(texts, model.vocabulary)
    weights = _normalised_tfidf(offsets, terms, counts, model.idf)
    votes = np.zeros(len(texts))
    group_ids = np.zeros(len(texts), int)
    nearest = []
    for group in _group_identical_vectors(offsets, terms, weights):
        span = slice(offsets[group[0]], offsets[group[0] + 1])
        entries, cosines = model.index.search(
            terms[span], weights[span], model.neighbours
        )
        votes[group], group_ids[group] = model.vote(entries, cosines), len(nearest)
        nearest.append((entries[:evidence_limit], cosines[:evidence_limit]))
    entries, cosines = map(np.concatenate, zip(*nearest))
    toxic_fractions = model.toxic_examples[entries] / model.examples[entries]
    evidence = to_list_array(
        lengths_to_offsets([len(group_entries) for group_entries, _ in nearest]),
        pa.StructArray.from_arrays(
            [model.example_ids[entries], np.minimum(cosines, 1), toxic_fractions],
            ["doc_id", "cosine", "toxic"],
        ),
    )
    return _sigmoid(model.slope * votes + model.intercept), evidence.take(group_ids)
