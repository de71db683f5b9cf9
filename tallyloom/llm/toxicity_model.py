"""The toxicity classifier: word and character inputs, overlapping windows, and training from document labels.

A word enters the recurrent network as its own embedding, the mean embedding of its character trigrams, and two
log-odds ratios counted from the labels (Wang and Manning, 2012): that of the word, and the highest among its
character n-grams. The ratios let the network learn from few labels, and the characters carry over to new spellings.

A label says that something in a document is toxic, but not where. So a document scores as its worst window, in
training as in use.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyloom.llm.batches import (
    expand_ranges,
    lengths_to_offsets,
    padded,
    split_words_by_pattern,
    utf8_bytes,
)
from tallyloom.llm.recurrent import Adam, ForwardPass, Weights, init_weights, sigmoid

_SEPARATORS = r"[^\p{L}\p{M}\p{N}\p{So}]+"
_NGRAM_LENGTHS = (3, 5, 7)
_HASH_BITS = 20
_EMBEDDING_ROWS = 1 << 15
_WINDOWS_PER_PASS = 256
# 2 ** 64 divided by the golden ratio, the usual odd multiplier for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class NetworkParams:
    """Windows of ``window_words`` start every ``stride_words``, so they overlap and cover the whole text.

    Training takes ``steps`` batches, half of each label, and fewer if they would exceed ``max_epochs``. Texts of
    more than ``usual_words`` are drawn less often in proportion, so that a few long ones do not take all the time.
    ``prior_docs`` documents of the overall label mix are added to each feature's counts, which keeps the log-odds of
    rare features near 0. A share ``word_dropout`` of the words is learned from its characters alone, and
    ``label_noise`` of the labels is assumed wrong, so that the network does not memorise texts that it cannot explain.
    """

    window_words: int = 48
    stride_words: int = 40
    embedding_size: int = 7
    hidden_size: int = 12
    steps: int = 250
    max_epochs: int = 100
    batch_docs: int = 32
    usual_words: int = 4_000
    learning_rate: float = 0.02
    embedding_rate: float = 0.5
    prior_docs: float = 8.0
    word_dropout: float = 0.25
    label_noise: float = 0.02
    weight_decay: float = 0.3
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.stride_words < self.window_words:
            raise ValueError(
                "stride_words must lie between 0 and window_words, so that windows overlap"
            )
        if not 0 < self.label_noise < 0.5:
            raise ValueError("label_noise must lie between 0 and 0.5")


@dataclass(frozen=True)
class HashedWordFeatures:
    """Hash buckets of some words, and of the n-grams of each length that start at each of their characters."""

    words: np.ndarray
    grams: np.ndarray
    n_chars: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, vocabulary: pa.Array) -> HashedWordFeatures:
        marked = padded(vocabulary, " ", "")
        chars = np.frombuffer(
            utf8_bytes(marked)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        n_chars = pc.utf8_length(marked).to_numpy()
        starts = lengths_to_offsets(n_chars)[:-1]
        remaining = np.repeat(starts + n_chars, n_chars) - np.arange(len(chars))
        hashes = np.zeros(len(chars), np.uint64)
        grams = []
        for length in range(1, max(_NGRAM_LENGTHS) + 1):
            hashes = (
                hashes + np.roll(chars, 1 - length) * (remaining >= length) + 1
            ) * _HASH_MULTIPLIER
            if length in _NGRAM_LENGTHS:
                grams.append(_bucket(hashes))
        return cls(
            _bucket(np.add.reduceat(hashes ^ hashes >> 32, starts) * _HASH_MULTIPLIER),
            np.stack(grams),
            n_chars,
            starts,
        )

    def take(self, ids: np.ndarray) -> HashedWordFeatures:
        n_chars = self.n_chars[ids]
        grams = self.grams.take(expand_ranges(self.starts[ids], n_chars), axis=1)
        return HashedWordFeatures(
            self.words[ids], grams, n_chars, lengths_to_offsets(n_chars)[:-1]
        )

    def embedding_rows(self) -> tuple[np.ndarray, np.ndarray]:
        return self.words & (_EMBEDDING_ROWS - 1), self.grams[0] & (_EMBEDDING_ROWS - 1)


@dataclass(frozen=True)
class ToxicityModel:
    params: NetworkParams
    weights: Weights
    word_embeddings: np.ndarray
    trigram_embeddings: np.ndarray
    log_odds: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """The probability that each text is toxic; 0 if it has no word."""
        words = split_words_by_pattern(texts, _SEPARATORS)
        worst = np.full(len(texts), -np.inf)
        windows, owners = build_windows(words.ids, words.counts, self.params)
        np.maximum.at(
            worst,
            owners,
            self.logits(
                self.vectors(HashedWordFeatures.of(words.vocabulary), self.log_odds),
                windows,
            ),
        )
        return sigmoid(worst)

    def vectors(
        self,
        spellings: HashedWordFeatures,
        log_odds: np.ndarray,
        known: np.ndarray | bool = True,
    ) -> np.ndarray:
        """The network's input for each word. One that is not ``known`` is described by its characters alone."""
        word_rows, trigram_rows = spellings.embedding_rows()
        trigrams = np.add.reduceat(
            self.trigram_embeddings.take(trigram_rows, axis=0), spellings.starts
        )
        worst_gram = np.maximum.reduceat(
            log_odds.take(spellings.grams).max(axis=0), spellings.starts
        )
        own = (self.word_embeddings[word_rows].T * known).T
        own_odds = log_odds[spellings.words] * known
        return np.column_stack(
            [own, trigrams / spellings.n_chars[:, None], own_odds, worst_gram]
        ).astype(np.float32)

    def logits(self, vectors: np.ndarray, windows: np.ndarray) -> np.ndarray:
        logits = np.empty(len(windows), np.float32)
        for first in range(0, len(windows), _WINDOWS_PER_PASS):
            ids = windows[first : first + _WINDOWS_PER_PASS].T.copy()
            logits[first : first + _WINDOWS_PER_PASS] = ForwardPass(
                self.weights, vectors.take(ids, axis=0), ids >= 0
            ).logits
        return logits


def build_windows(
    ids: np.ndarray, counts: np.ndarray, params: NetworkParams
) -> tuple[np.ndarray, np.ndarray]:
    """All windows of texts with ``counts`` words as rows of word ids, padded with -1, and the text of each."""
    beyond_first = np.maximum(counts - params.window_words, 0)
    n_windows = (counts > 0) + -(-beyond_first // params.stride_words)
    owners = np.repeat(np.arange(len(counts)), n_windows)
    offsets = lengths_to_offsets(counts)
    starts = offsets[owners] + params.stride_words * expand_ranges(
        np.zeros_like(counts), n_windows
    )
    places = starts[:, None] + np.arange(params.window_words)
    return (
        np.where(places < offsets[owners + 1, None], ids.take(places, mode="clip"), -1),
        owners,
    )


def train_network(
    clean: pa.Array, toxic: pa.Array, toxic_share: float, params: NetworkParams
) -> ToxicityModel:
    """Fit the model to texts of both labels, and calibrate it to a corpus with ``toxic_share`` of toxic texts.

    Unless both labels have a text with words, the model gives that share to every text with words.
    """
    random = np.random.default_rng(params.seed)
    classes = [_ClassExamples(texts) for texts in (clean, toxic)]
    weights = init_weights(2 * params.embedding_size + 2, params.hidden_size, random)
    embeddings = random.normal(
        0, 0.01, (2, _EMBEDDING_ROWS, params.embedding_size)
    ).astype(np.float32)
    model = ToxicityModel(
        params, weights, *embeddings, _log_odds(classes, params.prior_docs)
    )

    if all(len(examples.worded) for examples in classes):
        # A training text must not see its own label in the ratios, or they would seem better than they are.
        unbiased = [
            _log_odds(classes, params.prior_docs, leave_out=examples)
            for examples in classes
        ]
        optimiser = Adam(weights, params.weight_decay)
        steps = min(
            params.steps,
            math.ceil(
                params.max_epochs * (len(clean) + len(toxic)) / params.batch_docs
            ),
        )
        for step in range(steps):
            worst = [
                examples.worst_windows(model, odds, random)
                for examples, odds in zip(classes, unbiased)
            ]
            _train_step(model, optimiser, worst, pace=1 - step / steps)
    else:
        weights["output"][:] = 0
    weights["offset"] += math.log(toxic_share / (1 - toxic_share))
    return model


class _ClassExamples:
    """The training texts of one label, and in how many of them each word or n-gram bucket occurs."""

    def __init__(self, texts: pa.Array):
        self._words = split_words_by_pattern(texts, _SEPARATORS)
        self._spellings, self._offsets = HashedWordFeatures.of(
            self._words.vocabulary
        ), lengths_to_offsets(self._words.counts)
        self.worded = np.flatnonzero(self._words.counts)
        self.frequencies = np.zeros(1 << _HASH_BITS, np.float32)
        for text in self.worded:
            own = self._spellings.take(
                self._words.ids[self._offsets[text] : self._offsets[text + 1]]
            )
            self.frequencies[np.append(own.grams, own.words)] += 1

    def worst_windows(
        self, model: ToxicityModel, log_odds: np.ndarray, random: np.random.Generator
    ) -> tuple[HashedWordFeatures, np.ndarray, np.ndarray]:
        """Draw half a batch of texts. Of each one's highest-scoring window: its words, inputs and filled places."""
        chances = np.minimum(
            1, model.params.usual_words / self._words.counts[self.worded]
        )
        drawn = random.choice(
            self.worded, model.params.batch_docs // 2, p=chances / chances.sum()
        )
        texts, repeats = np.unique(drawn, return_inverse=True)
        counts = self._words.counts[texts]
        distinct, ids = np.unique(
            self._words.ids[expand_ranges(self._offsets[texts], counts)],
            return_inverse=True,
        )
        spellings = self._spellings.take(distinct)
        vectors = model.vectors(
            spellings,
            log_odds,
            known=random.random(len(distinct)) >= model.params.word_dropout,
        )
        windows, owners = build_windows(ids, counts, model.params)
        by_score = np.lexsort([model.logits(vectors, windows), owners])
        worst = windows[by_score[np.cumsum(np.bincount(owners)) - 1]][repeats].T
        return spellings.take(worst[worst >= 0]), vectors[worst], worst >= 0


def _train_step(
    model: ToxicityModel, optimiser: Adam, worst: list[tuple], pace: float
) -> None:
    """One step down the log loss of the clean and the toxic windows."""
    spellings, inputs, present = zip(*worst, strict=True)
    labels = np.repeat(np.float32([0, 1]), present[0].shape[1])
    run = ForwardPass(model.weights, np.hstack(inputs), np.hstack(present), record=True)
    errors = sigmoid(run.logits) - labels
    noise = model.params.label_noise
    if_right = (1 - np.abs(errors)) * (1 - 2 * noise)
    gradients, d_inputs = run.gradients(
        errors * if_right / (if_right + noise) / len(labels)
    )
    optimiser.step(gradients, pace * model.params.learning_rate)

    # Embeddings follow the plain gradient. Adam would move rare words as far as frequent ones, and memorise them.
    size = model.params.embedding_size
    changes = np.hsplit(-pace * model.params.embedding_rate * d_inputs, 2)
    for words, filled, change in zip(spellings, present, changes, strict=True):
        word_rows, trigram_rows = words.embedding_rows()
        per_trigram = change[filled][:, size : 2 * size] / words.n_chars[
            :, None
        ].astype(np.float32)
        np.add.at(model.word_embeddings, word_rows, change[filled][:, :size])
        np.add.at(
            model.trigram_embeddings,
            trigram_rows,
            np.repeat(per_trigram, words.n_chars, axis=0),
        )


def _log_odds(
    classes: list[_ClassExamples],
    prior_docs: float,
    leave_out: _ClassExamples | None = None,
) -> np.ndarray:
    """Per bucket, how much likelier a toxic text is to have it than a clean one; without one text of ``leave_out``."""
    prior = prior_docs / sum(len(examples.worded) + 1 for examples in classes)
    clean, toxic = (
        np.maximum(own.frequencies - (own is leave_out), 0) / (len(own.worded) + 1)
        for own in classes
    )
    return np.log((toxic + prior) / (clean + prior))


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _HASH_BITS)).astype(np.int32)
