"""A toxicity classifier with counterfactual logit pairing (Garg et al., AIES 2019).

The model is a sparse logistic regression on binary unigram, bigram and stem features, so an insult has the same weight
in a long text as in a short one. Stems let the model generalise to inflected forms absent from the training data.

Abusive text often mentions a group, so a naive classifier learns to flag the identity terms themselves. To counter
this, each labelled sentence containing an identity term is paired with copies in which the terms are swapped, and any
score difference is penalised.

Spark counts the features and builds the pairs on a bounded sample of labelled rows. Only features positively associated
with toxicity in that sample are collected to the driver for training.
"""

import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    log,
)

from graftline.llm.arrays import (
    expand_counts,
    is_run_start,
    lengths_to_offsets,
    chunk_texts,
    splitmix64,
    unnest,
)
from graftline.llm.labels import sample_labels
from graftline.llm.words import (
    PUNCTUATION_TABLE,
    TokenizedTexts,
    combine_hashes,
    distinct,
    utf8_bytes,
)
from graftline.sources.scratch import Workspace

# Lower-case identity terms. Terms in the same tuple entry are interchangeable in a sentence.
IDENTITY_TERMS = (
    "christian muslim jewish hindu buddhist sikh atheist catholic black white asian african european arab latino "
    "mexican chinese indian american gay lesbian bisexual straight transgender queer male female deaf blind disabled",
    "christians muslims jews hindus buddhists sikhs atheists catholics asians africans europeans arabs latinos "
    "mexicans indians americans gays lesbians women men girls boys immigrants refugees people",
    "woman man girl boy jew immigrant refugee person",
)

_SENTENCE_END_PATTERN = re.compile(rb"[.!?\n]")
_PREFILTER_MASK = 2**18 - 1
# Stems are word prefixes of these byte lengths, which keeps stemming language-independent.
_STEM_BYTES = range(4, 9)


@dataclass(frozen=True)
class ToxicitySettings:
    """Training uses at most ``max_rows`` labelled rows, ``max_features`` features and ``max_swaps`` distinct swaps.

    ``pairing`` weights the squared change in a sentence's logit under a swap, relative to the loss on one document.
    ``sparsity`` scales the L1 penalty that determines which features enter the model.
    """

    max_rows: int = 40_000
    max_features: int = 4096
    max_swaps: int = 100_000
    pairing: float = 1.0
    sparsity: float = 0.2
    identity_terms: Sequence[str] = IDENTITY_TERMS
    swaps_per_sentence: int = 4


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier. ``features`` holds the sorted hashes of the weighted unigrams, bigrams and stems."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text_col: str = "text") -> Column:
        """Return the probability that the whole text is toxic. Null is scored as an empty string."""

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            logits = [
                _build_presence_matrix(chunk, self.features).times(self.weights)
                for _, chunk in chunk_texts(texts)
            ]
            return pa.array(_sigmoid(np.concatenate(logits) + self.bias))

        return toxicity(utf8_bytes(text_col))


@dataclass(frozen=True)
class _Sparse:
    """A sparse matrix in coordinate (COO) format, with ``values`` at ``(rows, columns)``, sorted by row."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray | float = 1.0

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, vector[self.columns] * self.values, self.n_rows
        ).astype(np.float64)

    def column_sums(self, row_weights: np.ndarray, n_columns: int) -> np.ndarray:
        return np.bincount(
            self.columns, row_weights[self.rows] * self.values, n_columns
        ).astype(np.float64)

    def curvature_bound(self, n_columns: int) -> np.ndarray:
        """Return a diagonal upper bound on the Gram matrix ``A.T @ A``."""
        abs_matrix = _Sparse(self.n_rows, self.rows, self.columns, np.abs(self.values))
        return abs_matrix.column_sums(abs_matrix.times(np.ones(n_columns)), n_columns)

    def only(self, column_mask: np.ndarray) -> "_Sparse":
        """Return a copy with all columns outside ``column_mask`` set to zero."""
        entry_mask = column_mask[self.columns]
        values = np.broadcast_to(self.values, entry_mask.shape)[entry_mask]
        return _Sparse(
            self.n_rows, self.rows[entry_mask], self.columns[entry_mask], values
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Train a classifier on the documents whose ``doc_id`` has a label of 0 or 1.

    Null texts are treated as empty, and duplicate ids are resolved by keeping the lexicographically smallest text. With
    no labelled texts, every score is just below 0.5. Other columns are ignored.
    """
    texts = documents.select(col("doc_id").cast("long"), utf8_bytes().alias("data"))
    labelled = texts.join(
        broadcast(sample_labels(labels, label_col, settings.max_rows)), "doc_id"
    )
    with Workspace(documents.sparkSession) as workspace:
        sample = workspace.materialize(
            labelled.groupBy("doc_id", "label").agg(F.min("data").alias("data"))
        )
        features = _select_features(sample, settings.max_features)
        features = np.setdiff1d(
            features, _identity_stem_features(settings.identity_terms)
        )
        examples = sample.mapInArrow(
            partial(_vectorize_examples, features=features),
            "doc_id BIGINT, label INT, has ARRAY<INT>",
        )
        swaps = sample.mapInArrow(
            partial(_count_swap_changes, features=features, settings=settings),
            "changes ARRAY<INT>, n BIGINT",
        )
        swaps = (
            swaps.groupBy("changes")
            .agg(F.sum("n").alias("n"))
            .orderBy(desc("n"), "changes")
        )
        examples, swaps = (
            examples.toArrow().sort_by("doc_id"),
            swaps.limit(settings.max_swaps).toArrow(),
        )
    rows, _, columns = unnest(examples["has"])
    swap_rows, _, changes = unnest(swaps["changes"])
    scale = np.sqrt(
        settings.pairing * np.asarray(swaps["n"]) / settings.swaps_per_sentence
    )
    swap_diffs = _Sparse(
        len(swaps), swap_rows, np.abs(changes) - 1, np.sign(changes) * scale[swap_rows]
    )
    is_toxic = np.asarray(examples["label"], np.float64)
    return _fit_relaxed_lasso(
        features,
        _Sparse(len(examples), rows, columns),
        is_toxic,
        swap_diffs,
        settings.sparsity,
    )


def generate_counterfactuals(
    text: bytes, substitutes: dict[bytes, list[bytes]], n_swaps: int
) -> Iterator[tuple[bytes, bytes]]:
    """Yield ``n_swaps`` (original, counterfactual) pairs per sentence with identity terms, substituting each term."""
    if substitutes.keys().isdisjoint(text.translate(PUNCTUATION_TABLE).split()):
        return
    for sentence in _SENTENCE_END_PATTERN.split(text):
        words = sentence.translate(PUNCTUATION_TABLE).split()
        for swap_index in range(0 if substitutes.keys().isdisjoint(words) else n_swaps):
            seed = zlib.crc32(sentence) + 7 * swap_index
            swapped = (
                (
                    substitutes[word][seed % len(substitutes[word])]
                    if word in substitutes
                    else word
                )
                for word in words
            )
            yield sentence, b" ".join(swapped)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _hash_features(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of text indices and feature hashes, which may contain duplicate pairs.

    A stem shared by two distinct words of a text is stronger evidence, so it adds an extra feature: its hash plus one.
    """
    words = TokenizedTexts(texts, PUNCTUATION_TABLE)
    rows = expand_counts(np.diff(words.first))[0]
    hashes = words.hashes()
    prefixes = words.openings()
    bigram_starts = np.flatnonzero(rows[:-1] == rows[1:])
    sort_order = np.lexsort((hashes, prefixes.byteswap(), rows))
    unique_words = sort_order[is_run_start(rows[sort_order], hashes[sort_order])]
    parts = [
        (unique_words, hashes[unique_words]),
        (
            bigram_starts,
            combine_hashes(hashes[bigram_starts], hashes[bigram_starts + 1]),
        ),
    ]
    for length in _STEM_BYTES:
        unique_words = unique_words[words.lengths[unique_words] >= length]
        stems = splitmix64(prefixes[unique_words] & np.uint64(2 ** (8 * length) - 1))
        parts.append((unique_words, stems + ~is_run_start(rows[unique_words], stems)))
    word_indices, features = map(np.concatenate, zip(*parts))
    return rows[word_indices], features.view(np.int64)


def _identity_stem_features(identity_terms: Sequence[str]) -> np.ndarray:
    """Return the shared-stem features of identity terms. These can span two sentences, which no single swap covers."""
    return (
        _hash_features(
            [term.encode() for group in identity_terms for term in group.split()]
        )[1]
        + 1
    )


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each chunk, count the texts containing each ``feature`` (``n``) and how many of those are ``toxic``."""
    for batch in batches:
        labels = batch["label"].to_numpy()
        for start, texts in chunk_texts(batch["data"]):
            rows, hashes = _hash_features(texts)
            features, columns = np.unique(hashes, return_inverse=True)
            columns, rows = np.divmod(distinct(columns * len(texts) + rows), len(texts))
            n_toxic = np.bincount(
                columns[labels[start + rows] == 1], minlength=len(features)
            )
            yield pa.record_batch(
                {"feature": features, "n": np.bincount(columns), "toxic": n_toxic}
            )


def _build_presence_matrix(texts: Sequence[bytes], features: np.ndarray) -> _Sparse:
    """Build a binary text-by-feature matrix. A prefilter on the low hash bits cheaply rejects most non-matches."""
    rows, hashes = _hash_features(texts)
    prefilter = np.zeros(_PREFILTER_MASK + 1, bool)
    prefilter[features & _PREFILTER_MASK] = True
    candidates = np.flatnonzero(prefilter[hashes & _PREFILTER_MASK])
    columns = np.searchsorted(features, hashes[candidates])
    is_match = features.take(columns, mode="clip") == hashes[candidates]
    flat_indices = distinct(
        rows[candidates[is_match]] * len(features) + columns[is_match]
    )
    return _Sparse(len(texts), *np.divmod(flat_indices, max(len(features), 1)))


def _select_features(sample: DataFrame, limit: int) -> np.ndarray:
    """Select the features most overrepresented in toxic texts, ranked by the G statistic of their document counts."""
    base_rate = sample.agg(avg("label")).first()[0]
    if base_rate in (None, 0, 1):
        return np.zeros(0, np.int64)
    counts = sample.mapInArrow(
        _count_features, "feature BIGINT, n BIGINT, toxic BIGINT"
    ).groupBy("feature")
    counts = counts.agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
    n, n_toxic = col("n"), col("toxic")
    classes = (n_toxic, base_rate), (n - n_toxic, 1 - base_rate)
    log_likelihood_ratio = sum(
        coalesce(observed * log(observed / (n * prior)), lit(0))
        for observed, prior in classes
    )
    significant = counts.filter(
        (n_toxic > 1) & (n_toxic > n * base_rate) & (log_likelihood_ratio > 2)
    )
    top_features = significant.orderBy(log_likelihood_ratio.desc(), "feature").limit(
        limit
    )
    return np.sort(np.asarray(top_features.select("feature").toArrow()["feature"]))


def _vectorize_examples(
    batches: Iterable[pa.RecordBatch], features: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, texts in chunk_texts(batch["data"]):
            presence = _build_presence_matrix(texts, features)
            offsets = lengths_to_offsets(
                np.bincount(presence.rows, minlength=len(texts))
            )
            feature_lists = pa.ListArray.from_arrays(
                np.int32(offsets), presence.columns.astype(np.int32)
            )
            yield batch[start : start + len(texts)].select(
                ["doc_id", "label"]
            ).append_column("has", feature_lists)


def _count_swap_changes(
    batches: Iterable[pa.RecordBatch], features: np.ndarray, settings: ToxicitySettings
) -> Iterator[pa.RecordBatch]:
    """Count the swaps producing each set of ``changes``: ``i + 1`` if feature ``i`` is added, ``-i - 1`` if removed."""
    groups = [group.encode().split() for group in settings.identity_terms]
    substitutes = {
        term: [other for other in group if other != term]
        for group in groups
        if len(group) > 1
        for term in group
    }
    for _, texts in (
        chunk for batch in batches for chunk in chunk_texts(batch["data"])
    ):
        pairs = [
            pair
            for text in texts
            for pair in generate_counterfactuals(
                text, substitutes, settings.swaps_per_sentence
            )
        ]
        presence = _build_presence_matrix(
            [sentence for pair in pairs for sentence in pair], features
        )
        ids_by_sentence = np.split(
            presence.columns + 1,
            np.searchsorted(presence.rows, range(1, presence.n_rows)),
        )
        id_sets = [set(ids.tolist()) for ids in ids_by_sentence]
        changes = (
            sorted([*(new - old), *(-removed for removed in old - new)])
            for old, new in zip(id_sets[::2], id_sets[1::2])
        )
        if counts := Counter(tuple(change) for change in changes if change):
            yield pa.record_batch(
                {
                    "changes": pa.array(list(counts), pa.list_(pa.int32())),
                    "n": list(counts.values()),
                }
            )


def _fit_relaxed_lasso(
    features: np.ndarray,
    examples: _Sparse,
    is_toxic: np.ndarray,
    swap_diffs: _Sparse,
    sparsity: float,
) -> ToxicityModel:
    """Select features with the lasso, then refit them without the L1 penalty, which also shrinks their weights."""
    if not examples.n_rows:
        return ToxicityModel(features, np.zeros(len(features)), -1e-6)
    frequencies = examples.column_sums(np.ones(examples.n_rows), len(features))
    l1_penalty = sparsity * (np.log1p(examples.n_rows / 20) + np.sqrt(frequencies))
    selected = (
        _projected_gradient_descent(examples, is_toxic, swap_diffs, l1_penalty)[0] > 0
    )
    weights, bias = _projected_gradient_descent(
        examples.only(selected),
        is_toxic,
        swap_diffs.only(selected),
        np.zeros(len(features)),
    )
    return ToxicityModel(features[weights > 0], weights[weights > 0], bias)


def _projected_gradient_descent(
    examples: _Sparse,
    is_toxic: np.ndarray,
    swap_diffs: _Sparse,
    l1_penalty: np.ndarray,
    l2_penalty: float = 0.02,
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias by accelerated projected gradient on log loss, pairing, L1 and L2 terms."""
    n_features = len(l1_penalty)
    base_rate = (is_toxic.sum() + 0.5) / (len(is_toxic) + 1)
    prior = np.append(np.zeros(n_features), np.log(base_rate / (1 - base_rate)))
    hessian_bound = examples.curvature_bound(
        n_features
    ) / 2 + 2 * swap_diffs.curvature_bound(n_features)
    step_sizes = 1 / (np.append(hessian_bound, examples.n_rows / 2) + l2_penalty)
    params = lookahead = prior
    for iteration in range(1, 1000):
        residuals = _sigmoid(examples.times(lookahead) + lookahead[-1]) - is_toxic
        gradient = examples.column_sums(
            residuals, n_features
        ) + 2 * swap_diffs.column_sums(swap_diffs.times(lookahead), n_features)
        next_params = lookahead - step_sizes * (
            np.append(gradient + l1_penalty, residuals.sum())
            + l2_penalty * (lookahead - prior)
        )
        next_params[:-1] = np.maximum(next_params[:-1], 0)
        params, lookahead = next_params, next_params + (next_params - params) * (
            iteration - 1
        ) / (iteration + 2)
    return params[:-1], float(params[-1])
