"""Language identification with linear support vector machines on hashed letter n-grams."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa

UNDETERMINED = "und"
FEATURE_BITS = 14
NUM_FEATURES = 2**FEATURE_BITS
COST = 4.0
TOLERANCE = 0.02
MAX_EPOCHS = 200
EXCERPT_WORDS = 4
NGRAM_BATCH_SIZE = 2**16

_LETTERS_ONLY = bytes(
    b if b > 127 or chr(b).isalpha() else ord(" ") for b in range(256)
)
_NGRAM_SHIFTS = np.array([[0], [8], [16], [24]], np.uint32)
# 2 ** 32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

SparseVector = tuple[np.ndarray, np.ndarray]


def has_letter(text: str | None) -> bool:
    """Return whether the text contains a letter in any script."""
    return any(map(str.isalpha, text or ""))


def extract_features(text: str) -> SparseVector:
    """Return a sparse unit vector of square-rooted frequencies of hashed 1- to 4-byte n-grams."""
    normalized = b"   %b " % b" ".join(
        text.lower().encode().translate(_LETTERS_ONLY).split()
    )
    windows = np.ndarray(len(normalized) - 3, "<u4", normalized, strides=1)
    counts = 0
    for start in range(0, len(windows), NGRAM_BATCH_SIZE):
        ngrams = (
            windows[start : start + NGRAM_BATCH_SIZE].copy() >> _NGRAM_SHIFTS
        ).ravel()
        counts += np.bincount(
            (ngrams * _HASH_MULTIPLIER) >> (32 - FEATURE_BITS), minlength=NUM_FEATURES
        )
    indices = np.flatnonzero(counts > 0)
    return indices, np.sqrt(
        counts[indices] / (len(windows) * len(_NGRAM_SHIFTS)), dtype=np.float32
    )


def train_machine(examples: pa.Table) -> pa.Table:
    """Train one SVM (``machine``) on (``text``, ``sign``) examples; its ``weights`` give log odds.

    Each text is augmented with a short excerpt so the model also learns to classify short texts.
    """
    examples = examples.sort_by([("text", "ascending"), ("sign", "ascending")])
    samples = []
    for text in examples["text"]:
        words = text.as_py().split()
        excerpt = words[len(words) // 2 :][:EXCERPT_WORDS]
        samples += [
            extract_features(" ".join(words)),
            extract_features(" ".join(excerpt)),
        ]
    labels = np.repeat(examples["sign"].to_numpy(), 2)
    weights = _fit_linear_svm(samples, labels)
    margins = labels * np.array(
        [values @ weights[indices] for indices, values in samples]
    )
    calibrated_weights = (weights * _fit_platt_slope(margins)).astype(np.float32)
    return pa.table(
        {"machine": examples["machine"][:1], "weights": [calibrated_weights]}
    )


@dataclass(frozen=True)
class LanguageModel:
    """Classifier over language families, with one weight column per SVM in ``machines``."""

    families: tuple[tuple[str, ...], ...]
    weights: np.ndarray

    @staticmethod
    def machines(
        families: Sequence[Sequence[str]],
    ) -> list[tuple[Sequence[str], Sequence[str]]]:
        """List each SVM's two classes: one-vs-rest by family, then one-vs-one within families."""
        languages = [name for family in families for name in family]
        return [
            *(
                (family, [name for name in languages if name not in family])
                for family in families
            ),
            *(([a], [b]) for family in families for a, b in combinations(family, 2)),
        ]

    def __call__(self, texts: pa.Array) -> pa.Array:
        languages, scores = zip(*map(self._predict, texts.to_pylist()))
        columns = [pa.array(languages, pa.string()), pa.array(scores, pa.float64())]
        return pa.StructArray.from_arrays(columns, ["language", "score"])

    def _predict(self, text: str | None) -> tuple[str, float]:
        if not self.families or not has_letter(text):
            return UNDETERMINED, 0.0
        indices, values = extract_features(text)

        def predict_proba(start: int, count: int) -> np.ndarray:
            return _sigmoid(
                values @ self.weights[indices, start : start + count].astype(float)
            )

        family_probs = predict_proba(0, len(self.families))
        family_idx = int(family_probs.argmax())
        family = self.families[family_idx]
        n_pairs = [len(members) * (len(members) - 1) // 2 for members in self.families]
        pairwise_probs = np.ones((len(family), len(family)))
        probs = predict_proba(
            len(self.families) + sum(n_pairs[:family_idx]), n_pairs[family_idx]
        )
        for (a, b), prob in zip(combinations(range(len(family)), 2), probs):
            pairwise_probs[a, b], pairwise_probs[b, a] = prob, 1 - prob
        min_probs = pairwise_probs.min(axis=1)
        best_idx = int(((pairwise_probs > 0.5).sum(axis=1) + min_probs).argmax())
        return (
            family[best_idx],
            family_probs[family_idx] / family_probs.sum() * min_probs[best_idx],
        )


def _fit_linear_svm(samples: Sequence[SparseVector], labels: np.ndarray) -> np.ndarray:
    """Fit a class-balanced, squared-hinge SVM by dual coordinate descent (Hsieh et al., 2008)."""
    class_sizes = np.where(labels > 0, (labels > 0).sum(), (labels < 0).sum())
    ridge_terms = class_sizes / (COST * len(labels))
    weights = np.zeros(NUM_FEATURES)
    duals = np.zeros(len(samples))
    rng = np.random.default_rng(0)
    for _ in range(MAX_EPOCHS):
        max_step = 0.0
        for i in rng.permutation(len(samples)):
            indices, values = samples[i]
            gradient = (
                labels[i] * (values @ weights[indices]) - 1 + ridge_terms[i] * duals[i]
            )
            step = max(-duals[i], -gradient / (1 + ridge_terms[i]))
            if step:
                duals[i] += step
                weights[indices] += step * labels[i] * values
                max_step = max(max_step, abs(step))
        if max_step < TOLERANCE:
            break
    return weights


def _fit_platt_slope(margins: np.ndarray) -> float:
    """Fit Platt scaling without an intercept and return the slope from margins to log odds."""
    target = (len(margins) + 1) / (len(margins) + 2)
    low, high = 0.0, 50.0
    while high - low > 1e-3:
        middle = (low + high) / 2
        is_increasing = margins @ (target - _sigmoid(middle * margins)) > 0
        low, high = (middle, high) if is_increasing else (low, middle)
    return low


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -500, 500)))
