"""A small bidirectional LSTM that labels each step of a sequence, in numpy."""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class SequenceLabeller:
    """Chance of label 1 for every step, given the whole sequence before and after it."""

    def __init__(self, inputs: int, hidden: int = 16, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.hidden = hidden
        self.parts = {"out": rng.normal(0, 0.3, 2 * hidden), "out_bias": np.zeros(1)}
        for way in ("ahead", "back"):
            bias = np.zeros(4 * hidden)
            bias[hidden:2 * hidden] = 1  # remember by default
            self.parts |= {f"{way}_in": rng.normal(0, inputs**-0.5, (inputs, 4 * hidden)),
                           f"{way}_state": rng.normal(0, hidden**-0.5, (hidden, 4 * hidden)), f"{way}_bias": bias}

    def _drive(self, way: str, x: np.ndarray) -> np.ndarray:
        """What the inputs alone add to the gates."""
        return x @ self.parts[f"{way}_in"] + self.parts[f"{way}_bias"]

    def _run(self, way: str, driven: np.ndarray) -> tuple[np.ndarray, list]:
        """States of all steps for ``driven`` (step, sequence, gate), and what the gradient needs."""
        n = self.hidden
        h, c = np.zeros((driven.shape[1], n)), np.zeros((driven.shape[1], n))
        states, kept = np.empty((*driven.shape[:2], n)), []
        for t in range(len(driven)):
            z = driven[t] + h @ self.parts[f"{way}_state"]
            gates, new = _sigmoid(z[:, :3 * n]), np.tanh(z[:, 3 * n:])
            before = (h, c)
            c = gates[:, n:2 * n] * c + gates[:, :n] * new
            h = gates[:, 2 * n:] * np.tanh(c)
            states[t] = h
            kept.append((gates, new, c, *before))
        return states, kept

    def _gradient(self, way: str, x: np.ndarray, kept: list, pull: np.ndarray) -> dict[str, np.ndarray]:
        n, state = self.hidden, self.parts[f"{way}_state"]
        dz = np.empty((*x.shape[:2], 4 * n))
        dh, dc, dstate = np.zeros(pull.shape[1:]), np.zeros(pull.shape[1:]), np.zeros_like(state)
        for t in range(len(x) - 1, -1, -1):
            gates, new, c, h_before, c_before = kept[t]
            take, hold, show = gates[:, :n], gates[:, n:2 * n], gates[:, 2 * n:]
            dh = dh + pull[t]
            shown = np.tanh(c)
            dc = dc + dh * show * (1 - shown**2)
            dz[t] = np.hstack([dc * new * take * (1 - take), dc * c_before * hold * (1 - hold),
                               dh * shown * show * (1 - show), dc * take * (1 - new**2)])
            dstate += h_before.T @ dz[t]
            dh, dc = dz[t] @ state.T, dc * hold
        return {f"{way}_in": np.einsum("tbf,tbg->fg", x, dz, optimize=True), f"{way}_state": dstate,
                f"{way}_bias": dz.sum((0, 1))}

    @staticmethod
    def _padded(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Steps by sequence, padded at the end; the same reversed; and the place of each step's mirror image."""
        lengths = np.array([len(s) for s in sequences])
        x = np.zeros((lengths.max(), len(sequences), sequences[0].shape[1]))
        for i, s in enumerate(sequences):
            x[:len(s), i] = s
        mirror = lengths - 1 - np.arange(lengths.max())[:, None]
        mirror = np.where(mirror < 0, np.arange(lengths.max())[:, None], mirror)
        return x, np.take_along_axis(x, mirror[:, :, None], 0), mirror

    def label(self, sequences: list[np.ndarray]) -> list[np.ndarray]:
        """Chances for each step of each sequence; sequences of similar length should come together."""
        cuts, together = np.cumsum([len(s) for s in sequences])[:-1], np.concatenate(sequences)
        x, _, mirror = self._padded(np.split(self._drive("ahead", together), cuts))
        ahead, _ = self._run("ahead", x)
        _, reverse, _ = self._padded(np.split(self._drive("back", together), cuts))
        back, _ = self._run("back", reverse)
        both = np.concatenate([ahead, np.take_along_axis(back, mirror[:, :, None], 0)], 2)
        chance = _sigmoid(both @ self.parts["out"] + self.parts["out_bias"])
        return [chance[:len(s), i] for i, s in enumerate(sequences)]

    def train(self, sequences: list[np.ndarray], labels: list[np.ndarray], rounds: int = 12, batch: int = 32,
              rate: float = 0.01, seed: int = 6) -> None:
        """Fit by back-propagation through time with Adam steps."""
        rng = np.random.default_rng(seed)
        first, second = ({k: np.zeros_like(v) for k, v in self.parts.items()} for _ in range(2))
        step = 0
        for _ in range(rounds):
            order = rng.permutation(len(sequences))
            for at in range(0, len(order), batch):
                chosen = order[at:at + batch]
                x, reverse, mirror = self._padded([sequences[i] for i in chosen])
                real, wanted = np.zeros(x.shape[:2]), np.zeros(x.shape[:2])
                for j, i in enumerate(chosen):
                    real[:len(labels[i]), j], wanted[:len(labels[i]), j] = 1, labels[i]
                ahead, kept_ahead = self._run("ahead", self._drive("ahead", x))
                back, kept_back = self._run("back", self._drive("back", reverse))
                both = np.concatenate([ahead, np.take_along_axis(back, mirror[:, :, None], 0)], 2)
                off = (_sigmoid(both @ self.parts["out"] + self.parts["out_bias"]) - wanted) * real / real.sum()
                pull = off[:, :, None] * self.parts["out"]
                gradient = {"out": np.einsum("tb,tbh->h", off, both), "out_bias": np.array([off.sum()])}
                gradient |= self._gradient("ahead", x, kept_ahead, pull[:, :, :self.hidden])
                gradient |= self._gradient("back", reverse, kept_back, np.take_along_axis(
                    pull[:, :, self.hidden:], mirror[:, :, None], 0))
                step += 1
                for k, g in gradient.items():
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.99 * second[k] + 0.01 * g**2
                    self.parts[k] = self.parts[k] - rate * first[k] / (1 - 0.9**step) / (
                        np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
