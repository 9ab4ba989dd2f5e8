"""A character tagger: bidirectional LSTM with CRF transitions, in numpy.

Characters are numbered, read in both directions by small LSTMs, and
scored per tag; a conditional random field adds the score of going from
one tag to the next.  Training follows the gradient of the sequence's log
probability; decoding finds the best sequence.  All windows of a batch
advance together, one character per step.
"""

from __future__ import annotations

import numpy as np

SYMBOLS = 130
WIDTH = 16
STEPS = 300
WINDOWS_PER_STEP = 64


def number_characters(text: str) -> np.ndarray:
    """ASCII as is, other letters as 128, everything else as 129."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    if (codes < 128).all():
        return codes.astype(np.int16)
    letters = np.fromiter(map(str.isalpha, text), bool, len(text))
    return np.where(codes < 128, codes, np.where(letters, 128, 129)).astype(np.int16)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


class CharTagger:
    """Weights by name: per direction input and recurrent, then tags."""

    def __init__(self, weights: dict[str, np.ndarray]) -> None:
        self.weights = weights

    @classmethod
    def new(cls, tags: int, seed: int = 0) -> CharTagger:
        rng = np.random.default_rng(seed)
        shapes = {"in_right": (SYMBOLS, 4 * WIDTH), "in_left": (SYMBOLS, 4 * WIDTH),
                  "on_right": (WIDTH, 4 * WIDTH), "on_left": (WIDTH, 4 * WIDTH),
                  "tag": (2 * WIDTH, tags), "tag_bias": (tags,), "next": (tags, tags)}
        return cls({k: rng.normal(0, 0.2, s).astype(np.float32) for k, s in shapes.items()})

    def _read(self, chars: np.ndarray, way: str) -> tuple[np.ndarray, list[tuple]]:
        """States (time, batch, width) of one LSTM and what its gradient needs."""
        given, again = self.weights[f"in_{way}"], self.weights[f"on_{way}"]
        steps, batch = chars.shape
        h = c = np.zeros((batch, WIDTH), np.float32)
        states, trace = np.empty((steps, batch, WIDTH), np.float32), []
        for t in range(steps):
            z = given[chars[t]] + h @ again
            gates = _sigmoid(z[:, :3 * WIDTH])
            keep, add, show = gates[:, :WIDTH], gates[:, WIDTH:2 * WIDTH], gates[:, 2 * WIDTH:]
            new = np.tanh(z[:, 3 * WIDTH:])
            before, c = c, keep * c + add * new
            seen = np.tanh(c)
            trace.append((h, before, keep, add, show, new, seen))
            h = show * seen
            states[t] = h
        return states, trace

    def _read_back(self, chars: np.ndarray, way: str, trace: list[tuple], dh_all: np.ndarray) -> dict:
        again = self.weights[f"on_{way}"]
        d_on, steps = np.zeros_like(again), []
        dh = dc = np.zeros(dh_all.shape[1:], np.float32)
        for t in range(len(chars) - 1, -1, -1):
            h, before, keep, add, show, new, seen = trace[t]
            dh = dh + dh_all[t]
            dc = dc + dh * show * (1 - seen ** 2)
            dz = np.hstack([dc * before * keep * (1 - keep), dc * new * add * (1 - add),
                            dh * seen * show * (1 - show), dc * add * (1 - new ** 2)])
            steps.append(dz)
            d_on += h.T @ dz
            dh, dc = dz @ again.T, dc * keep
        seen = np.eye(SYMBOLS, dtype=np.float32)[chars[::-1].ravel()]
        return {f"in_{way}": seen.T @ np.concatenate(steps), f"on_{way}": d_on}

    def _scores(self, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray, list, list]:
        right, trace_right = self._read(chars, "right")
        left, trace_left = self._read(chars[::-1], "left")
        both = np.concatenate([right, left[::-1]], axis=2)
        return both @ self.weights["tag"] + self.weights["tag_bias"], both, trace_right, trace_left

    def gradients(self, chars: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean negative log probability per character; (time, batch) inputs."""
        scores, both, trace_right, trace_left = self._scores(chars)
        steps, batch, count = scores.shape
        go = self.weights["next"]
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, steps):
            ahead[t] = scores[t] + _log_sum(ahead[t - 1][:, :, None] + go, 1)
        for t in range(steps - 2, -1, -1):
            behind[t] = _log_sum(go + (scores[t + 1] + behind[t + 1])[:, None, :], 2)
        total = _log_sum(ahead[-1], 1)
        d = np.exp(ahead + behind - total[:, None])
        hot = np.eye(count, dtype=np.float32)
        d -= hot[tags]
        pairs = np.exp(ahead[:-1, :, :, None] + go + (scores[1:] + behind[1:])[:, :, None, :]
                       - total[:, None, None]).sum((0, 1))
        np.add.at(pairs, (tags[:-1].ravel(), tags[1:].ravel()), -1)
        scale = 1 / (steps * batch)
        d *= scale
        d_both = d @ self.weights["tag"].T
        return {"next": pairs * scale, "tag_bias": d.sum((0, 1)),
                "tag": both.reshape(-1, 2 * WIDTH).T @ d.reshape(-1, count),
                **self._read_back(chars, "right", trace_right, d_both[:, :, :WIDTH]),
                **self._read_back(chars[::-1], "left", trace_left, d_both[::-1, :, WIDTH:])}

    def train(self, chars: np.ndarray, tags: np.ndarray, steps: int = STEPS, seed: int = 0) -> CharTagger:
        """Adam on random windows; ``chars`` and ``tags`` are (window, character)."""
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            some = rng.integers(0, len(chars), WINDOWS_PER_STEP)
            rate = 0.02 * (1 - (step - 1) / steps)
            for name, g in self.gradients(chars[some].T, tags[some].T).items():
                mean[name] += 0.1 * (g - mean[name])
                square[name] += 0.01 * (g * g - square[name])
                self.weights[name] -= (rate * (mean[name] / (1 - 0.9 ** step))
                                       / (np.sqrt(square[name] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
        return self

    def decode(self, chars: np.ndarray) -> np.ndarray:
        """The best tags of each window; (window, character) in and out."""
        scores = self._scores(chars.T)[0]
        go, best, came = self.weights["next"], scores[0], []
        for step in scores[1:]:
            ways = best[:, :, None] + go
            came.append(ways.argmax(1).astype(np.int8))
            best = ways.max(1) + step
        tags = [best.argmax(1)]
        for back in reversed(came):
            tags.append(back[np.arange(len(back)), tags[-1]])
        return np.array(tags[::-1], np.int8).T
