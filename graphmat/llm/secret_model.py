"""A small convolutional network over characters that tells secrets from look-alikes.

The network reads a candidate with the text around it.  Every character is one of
two symbols, inside or outside the candidate; filters over five symbols are
pooled by their maximum and weighed to one score.  It trains in seconds with
numpy.  Its score is calibrated to a probability on findings that it was not
trained on, and the decision threshold is the highest that still finds the
demanded share of their secrets.
"""

from __future__ import annotations

import random
import string
from dataclasses import dataclass

import numpy as np

#: Characters of the candidate and of the text on each side that the network sees at once.
INSIDE, AROUND = 48, 24
_WIDTH, _FILTERS, _SYMBOLS = 5, 32, 97


@dataclass(frozen=True)
class Finding:
    """A candidate with the text before and after it."""

    before: str
    candidate: str
    after: str


def _symbols(findings: list[Finding]) -> np.ndarray:
    """One row of symbol numbers per finding: 1-96 outside, 98-193 inside, 0 for nothing."""
    rows = np.zeros((len(findings), INSIDE + 2 * AROUND), np.int64)
    for row, f in zip(rows, findings):
        parts = (
            (f.before[-AROUND:], AROUND - len(f.before[-AROUND:]), 0),
            (f.candidate[:INSIDE], AROUND, _SYMBOLS),
            (f.after[:AROUND], AROUND + len(f.candidate[:INSIDE]), 0),
        )
        for text, at, shift in parts:
            row[at : at + len(text)] = [shift + (ord(c) - 31 if 32 <= ord(c) < 127 else 96) for c in text]
    return rows


@dataclass
class SecretModel:
    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    scale: float = 1.0
    shift: float = 0.0
    threshold: float = 0.5

    def _pool(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's maximum over a row, and where it was."""
        n = rows.shape[1] - _WIDTH + 1
        hits = sum(self.filters[k][rows[:, k : k + n]] for k in range(_WIDTH)) + self.bias
        return hits.max(axis=1), hits.argmax(axis=1)

    def _scores(self, findings: list[Finding]) -> np.ndarray:
        scores = [np.maximum(self._pool(_symbols(findings[i : i + 512]))[0], 0) @ self.weights for i in range(0, len(findings), 512)]
        return np.concatenate(scores) if scores else np.zeros(0)

    def probabilities(self, findings: list[Finding]) -> np.ndarray:
        """Calibrated odds that each candidate is a secret.

        A candidate longer than the network's window is read in parts, and its
        most suspicious part counts."""
        parts, owner = [], []
        for i, f in enumerate(findings):
            for at in range(0, max(1, len(f.candidate)), INSIDE):
                part = f.candidate[at : at + INSIDE]
                parts.append(Finding((f.before + f.candidate[:at])[-AROUND:], part, (f.candidate[at + INSIDE :] + f.after)[:AROUND]))
                owner.append(i)
        best = np.full(len(findings), -np.inf)
        np.maximum.at(best, owner, self._scores(parts))
        return 1 / (1 + np.exp(-np.clip(self.scale * best + self.shift, -40, 40)))

    def is_secret(self, findings: list[Finding]) -> np.ndarray:
        return self.probabilities(findings) >= self.threshold


def train(findings: list[Finding], labels: list[bool], recall: float = 0.95, epochs: int = 6, seed: int = 0) -> SecretModel:
    """Train on four fifths of the labelled findings; calibrate on the rest.

    ``recall`` is the share of held-out secrets that the threshold must find."""
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(findings))
    cut = len(order) * 4 // 5
    fit, held = order[:cut], order[cut:]
    rows, target = _symbols(findings), np.array(labels, float)
    model = SecretModel(
        rng.normal(0, 0.1, (_WIDTH, 2 * _SYMBOLS, _FILTERS)), np.zeros(_FILTERS), rng.normal(0, 0.3, _FILTERS)
    )
    shift, rate = 0.0, 0.1
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(fit), max(1, len(fit) // 64)):
            pooled, at = model._pool(rows[batch])
            active = np.maximum(pooled, 0)
            error = 1 / (1 + np.exp(-np.clip(active @ model.weights + shift, -40, 40))) - target[batch]
            back = rate * error[:, None] * model.weights * (pooled > 0) / len(batch)
            model.weights -= rate * active.T @ error / len(batch)
            shift -= rate * error.mean()
            model.bias -= back.sum(axis=0)
            for k in range(_WIDTH):
                np.add.at(model.filters[k], (np.take_along_axis(rows[batch], at + k, axis=1), np.arange(_FILTERS)), -back * 8)
    scores, truth = model._scores([findings[i] for i in held]), target[held]
    model.scale, model.shift = _calibrate(scores, truth, shift)
    chances = model.probabilities([findings[i] for i in held])
    model.threshold = float(np.quantile(chances[truth == 1], 1 - recall, method="lower"))
    return model


def _calibrate(scores: np.ndarray, truth: np.ndarray, shift: float) -> tuple[float, float]:
    """Slope and intercept that make the held-out scores fit as log-odds (Platt scaling)."""
    fit = np.array([1.0, shift])
    inputs = np.stack([scores, np.ones_like(scores)], axis=1)
    smooth = np.where(truth == 1, (truth.sum() + 1) / (truth.sum() + 2), 1 / ((1 - truth).sum() + 2))
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(inputs @ fit, -30, 30)))
        curve = inputs.T @ (inputs * (p * (1 - p) + 1e-6)[:, None]) + 1e-3 * np.eye(2)
        fit -= np.linalg.solve(curve, inputs.T @ (p - smooth))
    return float(fit[0]), float(fit[1])


def labelled_findings(n: int = 6000, seed: int = 0) -> tuple[list[Finding], list[bool]]:
    """Invented findings with their labels: random keys, and harmless strings that look similar.

    No string here was ever a real credential."""
    rng = random.Random(seed)
    text = lambda letters, low, high: "".join(rng.choices(letters, k=rng.randint(low, high)))
    word = lambda: "".join(rng.choice(("an", "ber", "cion", "de", "er", "gen", "ing", "la", "on", "re", "st", "the", "um")) for _ in range(rng.randint(1, 4)))
    number = lambda digits: text(string.digits, 1, digits)
    letters, both = string.ascii_letters, string.ascii_letters + string.digits
    secrets = (
        lambda: text(both, 20, 48),
        lambda: text(both + "+/", 24, 64) + "=" * rng.randint(0, 2),
        lambda: text("0123456789ABCDEF", 24, 64),
        lambda: f"{text(string.ascii_lowercase, 2, 4)}_{text(both, 24, 40)}",
        lambda: f"{text(string.ascii_lowercase, 2, 3)}-{text(both + '-_', 24, 48)}",
        lambda: f"eyJ{text(both, 16, 30)}.{text(both, 20, 40)}.{text(both + '-_', 20, 40)}",
    )
    harmless = (
        lambda: f"mail{number(3)}.{word()}.{rng.choice(('com', 'org', 'net'))}",
        lambda: f"{word()}.{word()}{number(4)}.{rng.choice(('com', 'html', 'de', 'txt'))}",
        lambda: f"www.{word()}{word()}.com/{word()}/{number(6)}",
        lambda: f"{word()}_{word()}_{number(4)}.{rng.choice(('pdf', 'docx', 'csv', 'jpg'))}",
        lambda: f"{word()}-{word()}-{word()}-{number(5)}",
        lambda: f"20{rng.randint(10, 39)}-{rng.randint(10, 12)}-{rng.randint(10, 28)}T{rng.randint(10, 23)}.{rng.randint(10, 59)}",
        lambda: f"{word()}{word()}{word()}{word()}{number(3)}",
        lambda: f"{word().upper()}-{number(6)}-{number(6)}-{word()[:2]}",
        lambda: f"version-{number(2)}.{number(2)}.{number(3)}-{word()}",
    )
    leads = ("key ", "bearer ", "credential: ", "use ", "auth=", "pwd ", "", "", "")
    findings, labels = [], []
    for _ in range(n):
        secret = rng.random() < 0.5
        before = " ".join(word() for _ in range(6)) + rng.choice((" ", "\n", ' "', " = ", ": "))
        before += rng.choice(leads) if secret or rng.random() < 0.3 else ""
        findings.append(Finding(before, rng.choice(secrets if secret else harmless)(), rng.choice((" ", '" ', ". ", "\n", ", ")) + " ".join(word() for _ in range(5))))
        labels.append(secret)
    return findings, labels
