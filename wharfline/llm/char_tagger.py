"""A character-level sequence tagger: a bidirectional LSTM whose outputs a CRF decodes, in numpy.

The LSTMs read fixed windows of characters in both directions; the CRF knows
which tag may follow which.  Training takes windows with a tag for every
character and follows the gradient of the tags' likelihood.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Sizes of the character embeddings and of each direction's state.
EMBEDDING, STATE = 12, 20
EPOCHS, BATCH, RATE = 20, 64, 0.03
Gates = tuple[np.ndarray, ...]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _read(x: np.ndarray, inward: np.ndarray, onward: np.ndarray) -> tuple[np.ndarray, list[Gates]]:
    """States after each step of x (steps, rows, features), with what the gradient needs."""
    h = c = np.zeros((x.shape[1], STATE), x.dtype)
    states, steps = [], []
    for z in x @ inward[:-1] + inward[-1]:
        z = z + h @ onward
        gates, fresh = _sigmoid(z[:, : 3 * STATE]), np.tanh(z[:, 3 * STATE :])
        keep, let_in, out = gates[:, :STATE], gates[:, STATE : 2 * STATE], gates[:, 2 * STATE :]
        before, c = c, keep * c + let_in * fresh
        shown = np.tanh(c)
        steps.append((h, before, keep, let_in, out, fresh, shown))
        h = out * shown
        states.append(h)
    return np.stack(states), steps


def _read_gradient(x: np.ndarray, inward: np.ndarray, onward: np.ndarray, steps: list[Gates], wanted: np.ndarray) -> tuple[np.ndarray, ...]:
    """Gradients of x, inward and onward, given those of the states."""
    dh = dc = np.zeros(wanted.shape[1:], x.dtype)
    dz_all, d_onward = np.empty((*x.shape[:2], 4 * STATE), x.dtype), np.zeros_like(onward)
    for t in range(len(x) - 1, -1, -1):
        h, before, keep, let_in, out, fresh, shown = steps[t]
        dh = dh + wanted[t]
        dc = dc + dh * out * (1 - shown * shown)
        dz = np.concatenate([
            dc * before * keep * (1 - keep), dc * fresh * let_in * (1 - let_in), dh * shown * out * (1 - out), dc * let_in * (1 - fresh * fresh)
        ], 1)
        dz_all[t] = dz
        d_onward += h.T @ dz
        dh, dc = dz @ onward.T, dc * keep
    flat = dz_all.reshape(-1, 4 * STATE)
    return dz_all @ inward[:-1].T, np.vstack([x.reshape(len(flat), -1).T @ flat, flat.sum(0)]), d_onward


@dataclass
class Tagger:
    """weights: embeddings, both directions' matrices, the output layer and the transitions between tags."""

    weights: dict[str, np.ndarray]

    @staticmethod
    def fresh(characters: int, tags: int, seed: int = 11) -> Tagger:
        random = np.random.default_rng(seed)
        shapes = {
            "embed": (characters, EMBEDDING), "ahead_in": (EMBEDDING + 1, 4 * STATE), "ahead_on": (STATE, 4 * STATE),
            "back_in": (EMBEDDING + 1, 4 * STATE), "back_on": (STATE, 4 * STATE), "out": (2 * STATE + 1, tags), "follow": (tags, tags),
        }
        return Tagger({name: random.normal(0, 0.5 if name == "embed" else 1 / np.sqrt(shape[0]), shape).astype(np.float32) for name, shape in shapes.items()})

    def _emissions(self, codes: np.ndarray) -> tuple[np.ndarray, tuple]:
        w = self.weights
        x = w["embed"][codes.T]
        ahead, steps = _read(x, w["ahead_in"], w["ahead_on"])
        back, back_steps = _read(x[::-1], w["back_in"], w["back_on"])
        states = np.concatenate([ahead, back[::-1]], 2)
        return states @ w["out"][:-1] + w["out"][-1], (x, states, steps, back_steps)

    def gradient(self, codes: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Loss of windows (rows, length) with their tags, and its gradient for every weight."""
        w, n = self.weights, codes.size
        scores, (x, states, steps, back_steps) = self._emissions(codes)
        tags = tags.T
        top = scores.max(2, keepdims=True)
        emitted, follow = np.exp(scores - top), np.exp(w["follow"])
        # Chances of the tags up to each step, scaled to add up to one, and of the rest of the window after it.
        forward, rest, scale = np.empty_like(scores), np.ones_like(scores), np.empty_like(top)
        for t in range(len(scores)):
            reached = emitted[t] * (forward[t - 1] @ follow if t else 1)
            scale[t] = reached.sum(1, keepdims=True)
            forward[t] = reached / scale[t]
        for t in range(len(scores) - 2, -1, -1):
            rest[t] = (emitted[t + 1] * rest[t + 1] / scale[t + 1]) @ follow.T
        d_scores = forward * rest
        later = emitted[1:] * rest[1:] / scale[1:]
        kinds = scores.shape[2]
        d_follow = follow * (forward[:-1].reshape(-1, kinds).T @ later.reshape(-1, kinds))
        np.subtract.at(d_follow, (tags[:-1], tags[1:]), 1)
        t, row = np.indices(tags.shape)
        loss = (np.log(scale) + top).sum() - scores[t, row, tags].sum() - w["follow"][tags[:-1], tags[1:]].sum()
        d_scores[t, row, tags] -= 1
        flat = d_scores.reshape(-1, d_scores.shape[2])
        d_out = np.vstack([states.reshape(len(flat), -1).T @ flat, flat.sum(0)])
        d_states = d_scores @ w["out"][:-1].T
        dx, ahead_in, ahead_on = _read_gradient(x, w["ahead_in"], w["ahead_on"], steps, d_states[:, :, :STATE])
        dx_back, back_in, back_on = _read_gradient(x[::-1], w["back_in"], w["back_on"], back_steps, d_states[::-1, :, STATE:])
        d_embed = np.zeros_like(w["embed"])
        np.add.at(d_embed, codes.T, dx + dx_back[::-1])
        found = {"embed": d_embed, "ahead_in": ahead_in, "ahead_on": ahead_on, "back_in": back_in, "back_on": back_on, "out": d_out, "follow": d_follow}
        return float(loss) / n, {name: g / n for name, g in found.items()}

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """The likeliest tags of each window."""
        scores, _ = self._emissions(codes)
        best, came = scores[0], []
        for at in scores[1:]:
            paths = best[:, :, None] + self.weights["follow"]
            came.append(paths.argmax(1))
            best = paths.max(1) + at
        tags = [best.argmax(1)]
        for step in reversed(came):
            tags.append(step[np.arange(len(step)), tags[-1]])
        return np.stack(tags[::-1], 1)


def train(codes: np.ndarray, tags: np.ndarray, characters: int, kinds: int, epochs: int = EPOCHS, seed: int = 11) -> Tagger:
    """A tagger learnt from windows of character codes with a tag each, by Adam with a falling rate."""
    model, random = Tagger.fresh(characters, kinds, seed), np.random.default_rng(seed)
    first = {name: np.zeros_like(w) for name, w in model.weights.items()}
    second = {name: np.zeros_like(w) for name, w in model.weights.items()}
    batches = max(1, len(codes) // BATCH)
    for step in range(epochs * batches):
        if step % batches == 0:
            order = random.permutation(len(codes))
        rows = order[step % batches :: batches]
        _, gradient = model.gradient(codes[rows], tags[rows])
        rate = RATE * (1 - step / (epochs * batches)) * np.sqrt(1 - 0.99 ** (step + 1)) / (1 - 0.9 ** (step + 1))
        for name, g in gradient.items():
            first[name] += 0.1 * (g - first[name])
            second[name] += 0.01 * (g * g - second[name])
            model.weights[name] -= (rate * first[name] / (np.sqrt(second[name]) + 1e-7)).astype(np.float32)
    return model
