"""A text classifier for sparse signals: a recurrent network over overlapping windows of words.

Each word is represented by both its full form and its affixes. Each representation has a learned
embedding and a count-based feature (a "cue") measuring its association with the label in the
training data. Without the cues, the many rare words would obscure the few predictive ones.
A text's score is the maximum over its windows.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from landfall.llm import gru
from landfall.llm.arrays import in_slices, counts_to_offsets, concat_ranges, run_starts
from landfall.llm.words import TokenizedTexts, hash_bytes, letters_and_digits

WINDOW_WORDS, STRIDE_WORDS = 192, 160

_PREFIX_BYTES = (3, 4, 5, 6, 7)
_SUFFIX_BYTES = (4, 6)
_EMBEDDING_ROWS = 4096
_EMBEDDING_SIZE = 2
_HIDDEN = 8
# Scale embeddings down so that they learn slowly and do not overfit a small sample.
_EMBEDDING_SCALE = 0.1

# Assumed ratio of a predictive word's frequency in toxic texts to that in non-toxic texts.
_INDICATIVE_RATIO = 30
# Log-likelihood ratios at the cue sigmoid midpoints: one for weak evidence and one for strong.
_CUE_LEVELS = np.array([4, 9], np.float32)

_TEXTS_PER_STEP, _LEARNING_RATE = 48, 0.07
# Fraction of training texts in which a word is treated as unseen if an affix is more predictive.
_UNSEEN_FRACTION = 0.3
_WINDOWS_PER_PASS = 512


@dataclass(frozen=True)
class Texts:
    """Texts encoded as word IDs. Each ID indexes a row of ``keys``: word hash, then affix hashes."""

    words: np.ndarray
    offsets: np.ndarray
    keys: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Texts":
        """Tokenize texts into lowercase alphanumeric words and encode them as IDs."""
        words, counts, keys = [], [], []
        for batch in in_slices([pa.record_batch({"text": texts})]):
            tokenized = TokenizedTexts(pc.utf8_lower(batch["text"]), letters_and_digits)
            word_ids = pa.array(tokenized.hashes).dictionary_encode().indices.to_numpy()
            vocab_positions = np.empty(word_ids.max(initial=-1) + 1, np.int64)
            vocab_positions[word_ids] = np.arange(len(word_ids))
            words.append(word_ids + sum(map(len, keys)))
            counts.append(np.diff(tokenized.offsets))
            keys.append(_keys(tokenized, vocab_positions))
        return cls(
            np.concatenate(words),
            counts_to_offsets(np.concatenate(counts)),
            np.vstack(keys),
        )

    def words_of(self, text_idx: int) -> np.ndarray:
        """Return the word IDs of one text."""
        return self.words[self.offsets[text_idx] : self.offsets[text_idx + 1]]


def _keys(words: TokenizedTexts, positions: np.ndarray) -> np.ndarray:
    starts = words.starts[positions]
    ends = words.ends[positions]
    keys = [words.hashes[positions]]
    keys += [
        hash_bytes(words.data, starts, np.minimum(starts + n, ends))
        for n in _PREFIX_BYTES
    ]
    keys += [
        hash_bytes(words.data, np.maximum(ends - n, starts), ends)
        for n in _SUFFIX_BYTES
    ]
    return np.stack(keys, axis=1) + np.arange(len(keys), dtype=np.uint64)


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier. Falls back to predicting ``base_rate`` when it has no ``weights``."""

    base_rate: float
    weights: gru.Weights | None = None
    cue_keys: np.ndarray | None = None
    cue_evidence: np.ndarray | None = None

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic. Texts without words score 0."""
        texts = Texts.of(texts)
        has_words = np.diff(texts.offsets) > 0
        if self.weights is None or not has_words.any():
            return self.base_rate * has_words
        cue_idx = (
            pc.index_in(texts.keys.ravel(), pa.array(self.cue_keys))
            .fill_null(-1)
            .to_numpy()
        )
        evidence = np.append(self.cue_evidence, np.float32(0))[cue_idx].reshape(
            texts.keys.shape
        )
        inputs = _build_inputs(self.weights, _embedding_rows(texts.keys), evidence)
        logits, _ = _find_most_toxic_windows(
            self.weights, inputs, texts.words, texts.offsets
        )
        scores = np.zeros(len(has_words))
        scores[has_words] = gru.sigmoid(logits.astype(np.float64))
        return scores


def fit(
    texts: pa.Array, is_toxic: np.ndarray, base_rate: float, steps: int
) -> ToxicityModel:
    """Train on data that may oversample toxic texts; ``base_rate`` is their true prevalence.

    Each step draws a class-balanced batch and trains on the highest-scoring window of each text.
    Cues use leave-one-out counts to avoid target leakage.
    """
    if is_toxic.all() or not is_toxic.any():
        return ToxicityModel(base_rate)
    texts = Texts.of(texts)
    class_indices = [
        _deduplicate_texts(texts, np.flatnonzero(is_toxic == label))
        for label in (False, True)
    ]
    if not all(map(len, class_indices)):
        return ToxicityModel(base_rate)
    ratios = _LikelihoodRatios(texts, class_indices)
    rows = _embedding_rows(texts.keys)

    rng = np.random.default_rng(0)
    weights = gru.init_weights(2 * (_EMBEDDING_SIZE + len(_CUE_LEVELS)), _HIDDEN, rng)
    weights["embedding"] = np.zeros((_EMBEDDING_ROWS, _EMBEDDING_SIZE), np.float32)
    optimizer = gru.Adam(weights)
    labels = np.arange(_TEXTS_PER_STEP) % 2
    for step in range(steps):
        batch = [texts.words_of(rng.choice(class_indices[label])) for label in labels]
        word_ids = np.concatenate(batch)
        counts = np.array(list(map(len, batch)))
        evidence = ratios.held_out(word_ids, np.repeat(labels, counts))
        is_unseen = np.repeat(rng.random(len(labels)) < _UNSEEN_FRACTION, counts)
        evidence[is_unseen & (evidence.argmax(axis=1) > 0), 0] = 0
        inputs = _build_inputs(weights, rows[word_ids], evidence)
        _, positions = _find_most_toxic_windows(
            weights, inputs, np.arange(len(word_ids)), counts_to_offsets(counts)
        )
        outputs = gru.forward(weights, inputs[positions], positions >= 0, learn=True)
        d_logits = (gru.sigmoid(outputs.logits) - labels).astype(np.float32) / len(
            labels
        )
        gradients, d_inputs = gru.backward(weights, outputs, d_logits)
        gradients["embedding"] = _embedding_gradient(
            rows[word_ids[positions]], d_inputs
        )
        optimizer.step(gradients, _LEARNING_RATE * min(1, 2 * (1 - step / steps)))

    weights["offset"] += np.log(base_rate / (1 - base_rate))
    return ToxicityModel(base_rate, weights, *ratios.telling())


def _deduplicate_texts(texts: Texts, text_indices: np.ndarray) -> np.ndarray:
    """Return the indices of texts that have words, excluding near-duplicates.

    Near-duplicates would make all of their words look predictive.
    """
    seen, distinct = set(), []
    for text_idx in text_indices[np.diff(texts.offsets)[text_indices] > 0]:
        min_hashes = np.unique(texts.keys[texts.words_of(text_idx), 0])[:24]
        signatures = {
            min_hashes[start : start + 6].tobytes()
            for start in range(max(len(min_hashes) - 5, 1))
        }
        if seen.isdisjoint(signatures):
            distinct.append(text_idx)
        seen |= signatures
    return np.array(distinct, np.int64)


class _LikelihoodRatios:
    """Per-key log-likelihood ratios of being predictive of toxicity versus neutral."""

    def __init__(self, texts: Texts, class_indices: list[np.ndarray]):
        keys = pa.array(texts.keys.ravel()).dictionary_encode()
        self._keys = keys.dictionary.to_numpy()
        self._numbers = keys.indices.to_numpy().reshape(texts.keys.shape)
        doc_freqs = np.zeros((2, len(self._keys)), np.float32)
        for class_doc_freqs, text_indices in zip(doc_freqs, class_indices):
            for text_idx in text_indices:
                class_doc_freqs[self._numbers[texts.words_of(text_idx)]] += 1
        class_fractions = doc_freqs.sum(axis=1) / doc_freqs.sum()
        ratios = np.array([1, _INDICATIVE_RATIO], np.float32)
        self._per_text = np.log(ratios / (ratios @ class_fractions))
        self._evidence = self._per_text @ doc_freqs

    def held_out(self, word_ids: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return leave-one-out evidence for each word's keys, excluding its own training text."""
        return self._evidence[self._numbers[word_ids]] - self._per_text[labels, None]

    def telling(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the predictive keys and their log-likelihood ratios."""
        is_predictive = self._evidence > 1
        return self._keys[is_predictive], self._evidence[is_predictive]


def _embedding_rows(keys: np.ndarray) -> np.ndarray:
    return (keys % np.uint64(_EMBEDDING_ROWS)).astype(np.int16)


def _build_inputs(
    weights: gru.Weights, rows: np.ndarray, evidence: np.ndarray
) -> np.ndarray:
    """Build each word's input vector from its word-level and affix-level embeddings and cues."""
    embedded = weights["embedding"].take(rows.T, axis=0) * np.float32(_EMBEDDING_SCALE)
    pooled_evidence = np.maximum(
        [evidence[:, 0], np.max(list(evidence.T[1:]), axis=0)], 1
    )
    cues = 3 * gru.sigmoid(pooled_evidence[:, :, None] - _CUE_LEVELS)
    return np.hstack([embedded[0], embedded[1:].mean(axis=0), *cues])


def _embedding_gradient(rows: np.ndarray, d_inputs: np.ndarray) -> np.ndarray:
    gradient = np.zeros((_EMBEDDING_ROWS, _EMBEDDING_SIZE), np.float32)
    num_affixes = rows.shape[2] - 1
    for key, feature in np.ndindex(num_affixes + 1, _EMBEDDING_SIZE):
        d_feature = (
            d_inputs[..., _EMBEDDING_SIZE + feature] / num_affixes
            if key
            else d_inputs[..., feature]
        )
        gradient[:, feature] += np.bincount(
            rows[..., key].ravel(), d_feature.ravel(), _EMBEDDING_ROWS
        )
    return gradient * _EMBEDDING_SCALE


def _find_most_toxic_windows(
    weights: gru.Weights, inputs: np.ndarray, word_ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each non-empty text's highest logit and that window's word positions (-1 = padding)."""
    offsets = np.unique(offsets)
    max_starts = np.maximum(np.diff(offsets) - WINDOW_WORDS, 0)
    counts = -(-max_starts // STRIDE_WORDS) + 1
    text_indices = np.repeat(np.arange(len(counts)), counts)
    starts = offsets[text_indices] + np.minimum(
        concat_ranges(0, counts) * STRIDE_WORDS, max_starts[text_indices]
    )

    def get_word_positions(windows: np.ndarray | slice) -> np.ndarray:
        positions = starts[windows] + np.arange(WINDOW_WORDS)[:, None]
        return np.where(positions < offsets[text_indices[windows] + 1], positions, -1)

    logits = np.empty(len(text_indices), np.float32)
    for batch_start in range(0, len(text_indices), _WINDOWS_PER_PASS):
        positions = get_word_positions(
            batch := slice(batch_start, batch_start + _WINDOWS_PER_PASS)
        )
        logits[batch] = gru.forward(
            weights, inputs.take(word_ids[positions], axis=0), positions >= 0
        ).logits
    top_windows = np.lexsort((-logits, text_indices))[run_starts(text_indices)]
    return logits[top_windows], get_word_positions(top_windows)
