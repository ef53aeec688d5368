"""A bag-of-subwords text classifier (based on Joulin et al. 2016 and Bojanowski et al. 2017).

A word embedding is the sum of its character n-gram embeddings, so a misspelt or out-of-vocabulary
word is embedded close to similar words. A text embedding is the mean of its word embeddings, and a
linear softmax layer maps it to class probabilities. Both layers are trained jointly.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, chain

import numpy as np
import pyarrow as pa

from quotemill.llm.arrays import (
    sizes_to_offsets,
    segment_ids,
    segment_sums,
    concat_ranges,
    mix64,
)
from quotemill.llm.words import ALPHANUMERIC, SPACE, Words

HASH_BITS = 23
SHORTEST_GRAM, LONGEST_GRAM = 3, 6
# Longer n-grams are extracted only as word prefixes, where they approximate the stem.
MAX_STEM_LENGTH = 14
_TEXTS_AT_ONCE = 200
_WORDS_AT_ONCE = 10_000
_VECTORS_AT_ONCE = 4096
# A softmax over two classes depends only on the difference of their logits.
_CLASS_SIGNS = np.array([-1, 1], np.float32)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    Every n-gram in the training set is hashed to one of ``2 ** HASH_BITS`` embedding buckets.
    ``sparsity`` is the L1 penalty that shrinks uninformative features towards zero.
    """

    dimensions: int = 8
    steps: int = 200
    learning_rate: float = 0.3
    sparsity: float = 2e-7
    seed: int = 0


class _Vocabulary:
    """Texts dictionary-encoded as sequences of word ids."""

    def __init__(self, texts: Sequence[bytes | None]):
        word_arrays, counts = [], []
        for batch in batched(texts, _TEXTS_AT_ONCE):
            words = Words(batch, ALPHANUMERIC)
            word_arrays.append(words.spelled())
            counts += words.counts.tolist()
        encoded = (
            pa.chunked_array(word_arrays, pa.binary())
            .dictionary_encode()
            .combine_chunks()
        )
        self.codes = encoded.indices.to_numpy()
        self.offsets = sizes_to_offsets(counts)
        self._words = encoded.dictionary
        self.size = len(encoded.dictionary)

    def subwords(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of word ids and their n-gram hashes as parallel arrays.

        Each word is padded with a leading and a trailing space, which act as boundary markers.
        """
        for start in range(0, self.size, _WORDS_AT_ONCE):
            padded = b" %s " % b"  ".join(
                self._words.slice(start, _WORDS_AT_ONCE).to_numpy(False)
            )
            chars = np.frombuffer(
                padded.decode(errors="replace").encode("utf-32-le"), "<u4"
            )
            positions = np.arange(len(chars))
            bounds = np.append(np.flatnonzero(chars == SPACE)[::2], len(chars))
            word_ids = segment_ids(np.diff(bounds))
            hashes = np.zeros(len(positions), np.uint64)
            for length in range(1, MAX_STEM_LENGTH + 1):
                is_valid = positions + length <= bounds[word_ids + 1]
                if length > LONGEST_GRAM:
                    is_valid &= positions == bounds[word_ids]
                positions = positions[is_valid]
                word_ids = word_ids[is_valid]
                hashes = mix64(hashes[is_valid] + chars[positions + length - 1])
                if length >= SHORTEST_GRAM:
                    yield word_ids + start, (hashes >> np.uint64(64 - HASH_BITS)).view(
                        np.int64
                    )


class _SubwordMatrix:
    """A sparse text-by-subword count matrix, normalised by each text's word count.

    It is stored as two much smaller factors: a text-by-word and a word-by-subword matrix.
    Both are built in batches to keep intermediate arrays small.
    """

    def __init__(self, vocabulary: _Vocabulary, subwords: np.ndarray):
        index_by_hash = np.full(1 << HASH_BITS, -1, np.int32)
        index_by_hash[subwords] = np.arange(len(subwords))
        self._spellings = []
        for word_ids, hashes in vocabulary.subwords():
            indices = index_by_hash[hashes]
            self._spellings.append(
                (word_ids[indices >= 0].astype(np.int32), indices[indices >= 0])
            )

        self._texts = []
        for start in range(0, len(vocabulary.offsets) - 1, _TEXTS_AT_ONCE):
            bounds = vocabulary.offsets[start : start + _TEXTS_AT_ONCE + 1]
            lengths = np.diff(bounds)
            cells = (
                segment_ids(lengths) * vocabulary.size
                + vocabulary.codes[bounds[0] : bounds[-1]]
            )
            cells, counts = np.unique(cells, return_counts=True)
            rows, word_ids = np.divmod(cells, vocabulary.size)
            offsets = np.searchsorted(rows, np.arange(len(bounds)))
            self._texts.append(
                (start, word_ids.astype(np.int32), counts / lengths[rows], offsets)
            )
        self._n_words = vocabulary.size
        self._width = len(subwords)

    def means(self, per_subword: np.ndarray) -> np.ndarray:
        """Sum the subword values of each word, then average over the words of each text."""
        per_word = np.zeros(self._n_words)
        for word_ids, subword_ids in self._spellings:
            np.add.at(per_word, word_ids, per_subword[subword_ids].astype(float))
        sums = [
            segment_sums(per_word[x] * freqs, offsets)
            for _, x, freqs, offsets in self._texts
        ]
        return np.concatenate([[], *sums])

    def spread(self, per_text: np.ndarray) -> np.ndarray:
        """Apply the transpose of `means` to backpropagate gradients from texts to subwords."""
        per_word = np.zeros(self._n_words)
        per_subword = np.zeros(self._width)
        for start, word_ids, freqs, offsets in self._texts:
            batch_values = per_text[start : start + _TEXTS_AT_ONCE]
            np.add.at(
                per_word, word_ids, np.repeat(batch_values, np.diff(offsets)) * freqs
            )
        for word_ids, subword_ids in self._spellings:
            np.add.at(per_subword, subword_ids, per_word[word_ids])
        return per_subword


@dataclass(frozen=True)
class SubwordModel:
    """A binary classifier: sorted subword hashes, their embeddings, and a softmax layer."""

    subwords: np.ndarray
    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def scores(self, texts: Sequence[bytes | None]) -> np.ndarray:
        """Return each text's probability of class 1. Texts with no words use only the bias."""
        return self._probabilities(
            _SubwordMatrix(_Vocabulary(texts), self.subwords), self._leanings()
        )[:, 1]

    def projected(self) -> "SubwordModel":
        """Return an equivalent model with one scalar per subword, which is cheaper to serialise."""
        weights = np.array([[0, 1]], np.float32)
        return SubwordModel(
            self.subwords, self._leanings()[:, None], weights, self.bias
        )

    def _leanings(self) -> np.ndarray:
        # Both layers are linear, so the embeddings can be projected before they are averaged.
        return self.vectors @ (self.weights @ _CLASS_SIGNS)

    def _probabilities(
        self, features: _SubwordMatrix, subword_logits: np.ndarray
    ) -> np.ndarray:
        logits = np.outer(features.means(subword_logits), _CLASS_SIGNS / 2) + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit(
    texts: Sequence[bytes | None],
    labels: np.ndarray,
    training: TrainingConfig = TrainingConfig(),
) -> SubwordModel:
    """Train a model on binary ``labels`` by minimising cross-entropy with full-batch Adam.

    With an empty training set, the model keeps its initial bias and always predicts class 0.
    """
    vocabulary = _Vocabulary(texts)
    pa.default_memory_pool().release_unused()
    subwords, scales = _compute_subword_scales(vocabulary, labels)
    features = _SubwordMatrix(vocabulary, subwords)
    rng = np.random.default_rng(training.seed)
    model = SubwordModel(
        subwords,
        vectors=0.01
        * rng.standard_normal((len(subwords), training.dimensions), np.float32),
        weights=rng.standard_normal((training.dimensions, 2), np.float32),
        bias=np.array([1.0, -1.0]),
    )
    chunks = [
        slice(x, x + _VECTORS_AT_ONCE)
        for x in range(0, len(subwords), _VECTORS_AT_ONCE)
    ]
    parameters = [
        model.weights,
        model.bias,
        *(model.vectors[chunk] for chunk in chunks),
    ]
    means, mean_squares = ([np.zeros_like(x) for x in parameters] for _ in range(2))
    for step in range(1, training.steps + 1):
        subword_logits, direction = model._leanings(), model.weights @ _CLASS_SIGNS
        errors = (
            model._probabilities(features, scales * subword_logits) - np.eye(2)[labels]
        )
        errors /= max(len(labels), 1)
        logit_grads = scales * features.spread(
            errors[:, 1]
        ) + training.sparsity * np.sign(subword_logits)
        logit_grads = logit_grads.astype(np.float32)
        gradients = chain(
            [np.outer(logit_grads @ model.vectors, _CLASS_SIGNS), errors.sum(axis=0)],
            (np.outer(logit_grads[chunk], direction) for chunk in chunks),
        )
        learning_rate = training.learning_rate * (1 - step / (training.steps + 1))
        for parameter, gradient, mean, mean_square in zip(
            parameters, gradients, means, mean_squares
        ):
            mean += 0.1 * (gradient - mean)
            mean_square += 0.01 * (gradient**2 - mean_square)
            denominator = np.sqrt(mean_square / (1 - 0.99**step)) + 1e-9
            parameter -= learning_rate * mean / (1 - 0.9**step) / denominator
    np.multiply(model.vectors, scales[:, None], out=model.vectors)
    return model


def _compute_subword_scales(
    vocabulary: _Vocabulary, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted subword hashes and a scale factor in (0, 1] for each.

    During training, each embedding is scaled by how strongly its subword is associated with either
    class (based on Wang and Manning 2012). Otherwise the model overfits on the many rare subwords.
    """
    doc_freqs = np.zeros((2, vocabulary.size), np.int64)
    for label, doc_word_ids in zip(
        labels, np.split(vocabulary.codes, vocabulary.offsets[1:-1])
    ):
        doc_freqs[label, np.unique(doc_word_ids)] += 1
    counts = np.zeros((2, 1 << HASH_BITS), np.float32)
    for word_ids, hashes in vocabulary.subwords():
        for label in (0, 1):
            np.add.at(
                counts[label], hashes, doc_freqs[label][word_ids].astype(np.float32)
            )
    hashes = np.flatnonzero(counts.any(axis=0))
    prior = (doc_freqs[1].sum() + 1) / (doc_freqs[0].sum() + doc_freqs[1].sum() + 2)
    scales = np.ones(len(hashes))
    for start in range(0, len(hashes), _VECTORS_AT_ONCE):
        chunk = slice(start, start + _VECTORS_AT_ONCE)
        negatives, positives = counts[:, hashes[chunk]].astype(float)
        total = negatives + positives
        z_score = (positives - total * prior) / np.sqrt(total * prior * (1 - prior))
        odds_ratio = (positives + prior) / (negatives + 1 - prior) * (1 - prior) / prior
        scales[chunk] += np.abs(z_score * np.log(odds_ratio))
    return hashes, (scales / scales.max(initial=1)).astype(np.float32)
