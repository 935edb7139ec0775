"""Language identification that labels the spans of mixed-language text.

A word's Unicode script determines its candidate languages, which are scored by character n-grams.
Viterbi decoding then assigns a language to every word, with a penalty for each language switch.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, struct

from tillbook.llm.arrays import to_list_array, parent_indices, run_start_mask
from tillbook.llm.frames import iter_chunks, prepare_workers, with_computed_columns
from tillbook.llm.words import LETTERS, Words, character_class, character_ranges

UNDETERMINED = "und"

# Recognised Unicode scripts. Letters from any other script share a single fallback category.
SCRIPTS = """Latin Greek Cyrillic Armenian Hebrew Arabic Syriac Thaana Devanagari Bengali Gurmukhi
Gujarati Oriya Tamil Telugu Kannada Malayalam Sinhala Thai Lao Tibetan Myanmar Georgian Hangul
Ethiopic Cherokee Khmer Mongolian Han Hiragana Katakana""".split()

_NO_LETTER, _OTHER_SCRIPT = 0, 1
_SCRIPT_COUNT = len(SCRIPTS) + 2
_MAX_NGRAM_LENGTH = 4
_NGRAM_HASH_BITS = 18
_NGRAM_BUCKETS = 2**_NGRAM_HASH_BITS
_UNSEEN_PROBABILITY = 1e-7
# Costs are integers so that sums and ties are exact. Each letter contributes one n-gram per length.
_UNITS_PER_NGRAM_NAT = 15
_UNITS_PER_NAT = _UNITS_PER_NGRAM_NAT * _MAX_NGRAM_LENGTH
_WINDOW_WORDS = 1024


@dataclass(frozen=True)
class LanguageModel:
    """Hashed n-gram costs and scripts for each language, ordered by descending word count."""

    languages: tuple[str, ...]
    gram_costs: np.ndarray
    scripts: np.ndarray


def fit_languages(
    docs: DataFrame,
    *,
    text: str = "text",
    language: str = "lang",
    min_script_share: float = 0.01,
    max_languages: int = 512,
) -> LanguageModel:
    """Fit a model on all labelled rows that contain letters, without deduplicating them.

    A language is assigned each script that makes up at least ``min_script_share`` of its words.
    The model takes 256 KiB per language regardless of corpus size. Raises ``ValueError`` if there
    are more than ``max_languages`` languages.
    """
    prepare_workers(docs.sparkSession)
    labelled_docs = (
        docs.select(col(language).cast("string"), text)
        .toDF("language", "text")
        .dropna()
    )
    feature_counts = (
        labelled_docs.mapInArrow(
            _count_features, "language string, feature int, count long"
        )
        .groupBy("language", "feature")
        .agg(F.sum("count").alias("count"))
        .groupBy("language")
        .agg(collect_list(struct("feature", "count")).alias("counts"))
    )

    def build_profiles(chunk: pa.Array) -> list[tuple]:
        return list(
            zip(
                *(
                    _build_language_profile(counts.values, min_script_share)
                    for counts in chunk
                )
            )
        )

    schema = "words long, gram_costs binary, scripts array<boolean>"
    profiles = (
        with_computed_columns(feature_counts, "counts", schema, build_profiles)
        .drop("counts")
        .filter("words > 0")
    )
    rows = (
        profiles.orderBy(desc("words"), "language").limit(max_languages + 1).collect()
    )
    if len(rows) > max_languages:
        raise ValueError(f"{language} has more than {max_languages} different values")
    return LanguageModel(
        tuple(row.language for row in rows),
        np.frombuffer(b"".join(row.gram_costs for row in rows), np.uint8).reshape(
            -1, _NGRAM_BUCKETS
        ),
        np.array([row.scripts for row in rows], bool).reshape(-1, _SCRIPT_COUNT),
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    text: str = "text",
    switch_penalty: float = 10.0,
    max_word_evidence: float = 8.0,
    prefix: str = "",
) -> DataFrame:
    """Add or overwrite the ``lang_pred``, ``score`` and ``spans`` columns, named with ``prefix``.

    ``spans`` gives the language of each run of words, with end-exclusive code point offsets.
    ``lang_pred`` is the language with the most letters; ties go to the one more frequent in the
    training data. ``score``, from 0 to 1, is its share of the letters times its confidence.
    ``switch_penalty`` and ``max_word_evidence`` (the cap on how much one word can count against a
    language) are in nats.

    The prediction is ``und`` with score 0 if the text is null or has no letters, or if the model is
    empty. Words in a script that no language uses form ``und`` spans; text with only such words
    falls back to the most frequent language with score 0. Each result depends only on the row's
    full text, so duplicate rows get identical results. Empty input returns an empty result.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    penalty, max_word_cost = (
        round(n * _UNITS_PER_NAT) for n in (switch_penalty, max_word_evidence)
    )

    def predict(texts: pa.Array) -> tuple:
        return _identify_batch(broadcast_model.value, texts, penalty, max_word_cost)

    schema = (
        f"{prefix}lang_pred string, {prefix}score double,"
        f" {prefix}spans array<struct<start: long, end: long, lang: string>>"
    )
    return with_computed_columns(docs, text, schema, predict)


def viterbi_decode(costs: np.ndarray, penalty: int) -> np.ndarray:
    """Return a row index for each column of ``costs``, minimising total cost plus switch penalties.

    Ties are broken in favour of not switching, then by the lowest row index.
    """
    path_costs = np.empty_like(costs)
    prev_column = np.zeros(len(costs), costs.dtype)
    for start in range(0, costs.shape[1], _WINDOW_WORDS):
        window = slice(start, start + _WINDOW_WORDS)
        path_costs[:, window] = _fill_viterbi_table(
            prev_column, costs[:, window], penalty
        )
        prev_column = path_costs[:, window][:, -1]
    get_switch_points = cache(
        lambda row: np.flatnonzero(path_costs[row] > path_costs.min(0) + penalty) + 1
    )
    labels = np.empty(costs.shape[1], int)
    end = costs.shape[1]
    while end:
        row = path_costs[:, end - 1].argmin()
        n_prior_switches = get_switch_points(row).searchsorted(end)
        start = get_switch_points(row)[n_prior_switches - 1] if n_prior_switches else 0
        labels[start:end], end = row, start
    return labels


def _fill_viterbi_table(
    prev_column: np.ndarray, costs: np.ndarray, penalty: int
) -> np.ndarray:
    """Compute the Viterbi table that follows ``prev_column``, vectorised along each row.

    A path cost is the row's cumulative sum plus the minimum cost of entering the row so far. Each
    iteration allows one more switch, until the costs converge.
    """
    cumulative_costs = costs.cumsum(1)
    entry_costs = np.empty_like(cumulative_costs)
    entry_costs[:, 0] = np.minimum(prev_column, prev_column.min() + penalty)
    best_costs = (cumulative_costs + entry_costs[:, :1]).min(0)
    while True:
        np.subtract(
            best_costs[:-1] + penalty, cumulative_costs[:, :-1], out=entry_costs[:, 1:]
        )
        path_costs = cumulative_costs + np.minimum.accumulate(entry_costs, axis=1)
        prev_best_costs = best_costs
        best_costs = path_costs.min(0)
        if np.array_equal(prev_best_costs, best_costs):
            return path_costs


@cache
def _build_script_table() -> np.ndarray:
    is_letter = character_class(r"\p{L}")
    table = np.full(len(is_letter), _OTHER_SCRIPT, np.uint8)
    for script_id, script in enumerate(SCRIPTS, _OTHER_SCRIPT + 1):
        for start, end in character_ranges(rf"\p{{Script={script}}}"):
            table[start:end] = script_id
    return table * is_letter


def _detect_word_scripts(words: Words) -> np.ndarray:
    """Return each word's script ID. Mixed-script words get the one listed last in ``SCRIPTS``."""
    return np.maximum.reduceat(_build_script_table().take(words.points), words.starts)


def _hash_ngrams(words: Words) -> np.ndarray:
    """Hash the n-gram of each length ending at each position. N-grams never span multiple words."""
    symbols = words.folded * words.in_word + np.uint32(1)
    ngrams = np.empty((_MAX_NGRAM_LENGTH, len(symbols)), np.intp)
    context = np.zeros_like(symbols)
    for length in range(_MAX_NGRAM_LENGTH):
        hashes = (context + symbols + np.uint32(length << 24)) * np.uint32(0x9E3779B1)
        ngrams[length] = hashes >> np.uint32(32 - _NGRAM_HASH_BITS)
        context[1:] = hashes[:-1] * words.in_word[:-1]
    return ngrams


def _get_scored_positions(words: Words) -> np.ndarray:
    """Return a mask of the letters and the position after each word, where suffix n-grams end."""
    return words.in_word | np.roll(words.in_word, 1)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield feature counts per batch and language. Feature IDs cover n-grams, then scripts."""
    for batch in batches:
        for language in batch["language"].unique():
            counts = np.zeros(_NGRAM_BUCKETS + _SCRIPT_COUNT, np.int64)
            for texts in iter_chunks(
                batch["text"].filter(pc.equal(batch["language"], language))
            ):
                words = Words(texts, LETTERS)
                ngrams = _hash_ngrams(words).take(
                    np.flatnonzero(_get_scored_positions(words)), axis=1
                )
                np.add.at(counts, ngrams.ravel(), 1)
                counts[_NGRAM_BUCKETS:] += np.bincount(
                    _detect_word_scripts(words), minlength=_SCRIPT_COUNT
                )
            feature_ids = np.flatnonzero(counts)
            columns = [
                pa.repeat(language, len(feature_ids)),
                feature_ids.astype(np.int32),
                counts[feature_ids],
            ]
            yield pa.record_batch(columns, ["language", "feature", "count"])


def _build_language_profile(
    feature_counts: pa.StructArray, min_script_share: float
) -> tuple[int, bytes, list[bool]]:
    counts = np.zeros(_NGRAM_BUCKETS + _SCRIPT_COUNT)
    counts[feature_counts.field("feature").to_numpy()] = feature_counts.field(
        "count"
    ).to_numpy()
    ngram_counts = counts[:_NGRAM_BUCKETS]
    script_counts = counts[_NGRAM_BUCKETS:]
    script_counts[_NO_LETTER] = 0
    costs = np.rint(
        -np.log(ngram_counts / ngram_counts.sum() + _UNSEEN_PROBABILITY)
        * _UNITS_PER_NGRAM_NAT
    )
    uses_script = (script_counts > 0) & (
        script_counts >= min_script_share * script_counts.sum()
    )
    return (
        int(script_counts.sum()),
        costs.astype(np.uint8).tobytes(),
        uses_script.tolist(),
    )


def _compute_word_costs(
    words: Words, ngram_costs: list[np.ndarray], is_allowed: np.ndarray
) -> np.ndarray:
    """Return each word's cost per language, relative to the best language its script allows."""
    ngrams = _hash_ngrams(words)
    is_scored = _get_scored_positions(words)
    costs = np.empty(is_allowed.shape, np.int64)
    for row, cost_table in zip(costs, ngram_costs):
        position_costs = cost_table.take(ngrams).sum(0, dtype=np.uint16) * is_scored
        row[:] = np.add.reduceat(position_costs, words.starts, dtype=np.int64)
    return costs - np.where(is_allowed, costs, costs.max(0)).min(0)


def _identify_batch(
    model: LanguageModel, texts: pa.Array, penalty: int, max_word_cost: int
) -> tuple:
    words, n_texts = Words(texts, LETTERS), len(texts)
    if not (model.languages and len(words.starts)):
        return [UNDETERMINED] * n_texts, np.zeros(n_texts), [[]] * n_texts
    scripts = _detect_word_scripts(words)
    text_indices = parent_indices(words.bounds)
    has_script = np.bincount(scripts, minlength=_SCRIPT_COUNT) > 0
    candidates = np.union1d(0, np.flatnonzero(model.scripts[:, has_script].any(1)))
    is_allowed = model.scripts[candidates].take(scripts, axis=1)
    is_known_script = is_allowed.any(0)
    costs = _compute_word_costs(
        words, [model.gram_costs[row] for row in candidates], is_allowed
    )
    disallowed_cost = 2 * penalty + max_word_cost + 50 * _UNITS_PER_NAT
    costs = np.where(
        is_allowed, np.minimum(costs, max_word_cost), disallowed_cost * is_known_script
    )
    labels = np.concatenate(
        [
            viterbi_decode(costs[:, start:end], penalty)
            for start, end in pairwise(words.bounds)
        ]
    )

    word_lengths = (words.ends - words.starts) * (scripts != _NO_LETTER)
    flat_counts = np.bincount(
        labels * n_texts + text_indices,
        word_lengths * is_known_script,
        len(candidates) * n_texts,
    )
    letter_counts = flat_counts.reshape(-1, n_texts)
    total_letters = np.bincount(text_indices, word_lengths, n_texts)
    predictions = letter_counts.argmax(0)
    matches_prediction = labels == predictions[text_indices]
    costs_in_nats = (
        np.array(
            [
                np.bincount(text_indices, row * matches_prediction, n_texts)
                for row in costs
            ]
        )
        / _UNITS_PER_NAT
    )
    likelihoods = np.exp(costs_in_nats.min(0) - costs_in_nats)
    confidence = likelihoods[predictions, np.arange(n_texts)] / likelihoods.sum(0)

    language_names = pa.array(
        [*(model.languages[row] for row in candidates), UNDETERMINED]
    )
    return (
        language_names.take(np.where(total_letters > 0, predictions, len(candidates))),
        confidence * letter_counts.max(0) / np.maximum(total_letters, 1),
        _build_spans(
            words,
            text_indices,
            np.where(is_known_script, labels, len(candidates)),
            language_names,
        ),
    )


def _build_spans(
    words: Words, text_indices: np.ndarray, labels: np.ndarray, language_names: pa.Array
) -> pa.Array:
    first_words = np.flatnonzero(run_start_mask(text_indices, labels))
    last_words = np.append(first_words[1:], len(labels)) - 1
    text_offsets = words.text_starts[text_indices[first_words]]
    starts = words.starts[first_words] - text_offsets
    ends = words.ends[last_words] - text_offsets
    fields = [starts, ends, language_names.take(labels[first_words])]
    spans = pa.StructArray.from_arrays(fields, ["start", "end", "lang"])
    return to_list_array(np.searchsorted(first_words, words.bounds), spans)
