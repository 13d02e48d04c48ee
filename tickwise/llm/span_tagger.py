"""A character tagger: bidirectional LSTM with a conditional random field on top.

Written in numpy and small on purpose: it is fitted within a minute from a few
thousand labelled snippets and travels to the tasks as a few kilobytes.  Both
directions run as one batch, whose windows are the last axis of every array,
so that each gate is one stretch of memory.  Gates are kept in the order
input, forget, output, candidate; the first three are ``(1 + tanh(z)) / 2``,
which lets one ``tanh`` serve all four.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

DIGIT, SPACE, LETTER, OTHER = 1, 2, 3, 4  # 0 stands for places outside the text
# ASCII letters (either case) and signs keep their identity, digits and white space do not.
CLASSES = np.full(129, OTHER, np.uint8)
CLASSES[[9, 10, 11, 12, 13, 32]] = SPACE
CLASSES[48:58] = DIGIT
_SIGNS = [c for c in range(33, 127) if not chr(c).isalnum()]
CLASSES[_SIGNS] = 5 + np.arange(len(_SIGNS))
CLASSES[97:123] = CLASSES[65:91] = 5 + len(_SIGNS) + np.arange(26)
CLASSES[128] = LETTER  # every character past ASCII
N_CLASSES = 5 + len(_SIGNS) + 26


def character_classes(text: str) -> np.ndarray:
    """One small number per code point."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    return CLASSES[np.minimum(points, 128)]


def log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(values - top).sum(axis=axis, keepdims=True))).squeeze(axis)


@dataclass
class SpanTagger:
    """``letters`` (2, classes, e), ``gates`` (2, 4n, n + e), ``output`` (2, tags, n), ``bias`` (tags), ``moves`` (tags, tags).

    Tag 0 is "nothing"; tags ``2k + 1`` and ``2k + 2`` begin and continue a span of kind ``k``.
    """

    kinds: tuple[str, ...]
    letters: np.ndarray
    gates: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    moves: np.ndarray

    @classmethod
    def fresh(cls, kinds: tuple[str, ...], units: int, seed: int, width: int = 8) -> SpanTagger:
        draw, tags = np.random.default_rng(seed), 1 + 2 * len(kinds)
        letters = draw.normal(0, 0.5, (2, N_CLASSES, width))
        letters[..., 0] = 1
        gates = draw.normal(0, 0.5 / units ** 0.5, (2, 4 * units, units + width))
        gates[:, units:2 * units, units] = 0.5  # remember by default
        moves = np.zeros((tags, tags))
        for tag in range(2, tags, 2):  # a span continues only after its own begin or middle
            moves[[t for t in range(tags) if t not in (tag - 1, tag)], tag] = -8
        arrays = [letters, gates, draw.normal(0, 0.3, (2, tags, units)), np.zeros(tags), moves]
        return cls(kinds, *(a.astype(np.float32) for a in arrays))

    def parameters(self) -> list[np.ndarray]:
        return [self.letters, self.gates, self.output, self.bias, self.moves]

    def _inputs(self, both: np.ndarray) -> np.ndarray:
        """(time, 2, n + e, batch) for classes (2, time, batch): room for the last state, then the letter."""
        n = self.output.shape[2]
        found = np.zeros((both.shape[1], 2, self.gates.shape[2], both.shape[2]), np.float32)
        for d in range(2):
            found[:, d, n:] = self.letters[d][both[d]].transpose(0, 2, 1)
        return found

    # -- learning ---------------------------------------------------------

    def gradients(self, codes: np.ndarray, tags: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean negative log-likelihood of ``tags`` (time, batch) for ``codes`` (time, batch), and its gradients."""
        steps, batch = codes.shape
        n = self.output.shape[2]
        both = np.stack([codes, codes[::-1]])  # the second direction reads backwards
        x = self._inputs(both)
        gates = np.empty((steps, 2, 4 * n, batch), np.float32)
        c = np.zeros((steps + 1, 2, n, batch), np.float32)
        bent, hidden = np.empty_like(c[1:]), np.empty_like(c[1:])
        for t in range(steps):
            if t:
                x[t, :, :n] = hidden[t - 1]
            g = np.matmul(self.gates, x[t], out=gates[t])
            np.tanh(g, out=g)
            g[:, :3 * n] += 1
            g[:, :3 * n] *= 0.5
            c[t + 1] = g[:, n:2 * n] * c[t] + g[:, :n] * g[:, 3 * n:]
            np.tanh(c[t + 1], out=bent[t])
            np.multiply(g[:, 2 * n:3 * n], bent[t], out=hidden[t])
        seen = np.stack([hidden[:, 0], hidden[::-1, 1]])  # (2, time, n, batch), both by place in the text
        scores = np.matmul(self.output[:, None], seen).sum(0).transpose(0, 2, 1) + self.bias
        loss, d_scores, d_moves = self._field(scores, tags)

        by_tag = np.ascontiguousarray(d_scores.transpose(0, 2, 1), np.float32)
        d_output = np.matmul(by_tag, seen.transpose(0, 1, 3, 2)).sum(1)
        d_seen = np.matmul(self.output.transpose(0, 2, 1)[:, None], by_tag)
        d_hidden = np.stack([d_seen[0], d_seen[1, ::-1]], axis=1)
        d_gates, dx = np.zeros_like(self.gates), np.zeros_like(x)
        dc, dz = np.zeros((2, n, batch), np.float32), np.empty((2, 4 * n, batch), np.float32)
        back = np.ascontiguousarray(self.gates.transpose(0, 2, 1))
        for t in range(steps - 1, -1, -1):
            i, f, o, a = (gates[t][:, k * n:(k + 1) * n] for k in range(4))
            dh = d_hidden[t] + dx[t + 1][:, :n] if t + 1 < steps else d_hidden[t]
            dc += dh * o * (1 - bent[t] * bent[t])
            # The slope of (1 + tanh(z)) / 2 is 2 s (1 - s).
            dz[:, :n] = dc * a * 2 * i * (1 - i)
            dz[:, n:2 * n] = dc * c[t] * 2 * f * (1 - f)
            dz[:, 2 * n:3 * n] = dh * bent[t] * 2 * o * (1 - o)
            dz[:, 3 * n:] = dc * i * (1 - a * a)
            dc *= f
            np.matmul(back, dz, out=dx[t])
            d_gates += np.matmul(dz, x[t].transpose(0, 2, 1))
        d_letters = np.zeros_like(self.letters)
        for d in range(2):
            marks = (both[d].ravel() == np.arange(N_CLASSES)[:, None]).astype(np.float32)
            d_letters[d] = marks @ dx[:, d, n:].transpose(0, 2, 1).reshape(marks.shape[1], -1)
        return loss, [d_letters, d_gates, d_output, d_scores.sum((0, 1)), d_moves]

    def _field(self, scores: np.ndarray, tags: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Loss of the random field and its gradients by the forward-backward sums."""
        steps, batch, _ = scores.shape
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, steps):
            ahead[t] = scores[t] + log_sum(ahead[t - 1][:, :, None] + self.moves, 1)
        for t in range(steps - 2, -1, -1):
            behind[t] = log_sum(self.moves + (scores[t + 1] + behind[t + 1])[:, None, :], 2)
        total = log_sum(ahead[-1], 1)
        d_scores = np.exp(ahead + behind - total[:, None])
        pairs = np.exp(ahead[:-1, :, :, None] + self.moves + (scores[1:] + behind[1:])[:, :, None, :]
                       - total[:, None, None])
        d_moves = pairs.sum((0, 1))
        at = np.ogrid[:steps, :batch]
        path = scores[at[0], at[1], tags].sum() + self.moves[tags[:-1], tags[1:]].sum()
        d_scores[at[0], at[1], tags] -= 1
        np.subtract.at(d_moves, (tags[:-1], tags[1:]), 1)
        return float(total.sum() - path) / batch, d_scores / batch, d_moves / batch

    def fit(self, codes: np.ndarray, tags: np.ndarray, rounds: int, batch: int = 96, rate: float = 0.03,
            seed: int = 1) -> SpanTagger:
        """Adam over random batches of the labelled snippets (rows of ``codes`` and ``tags``)."""
        draw = np.random.default_rng(seed)
        mean = [np.zeros_like(p) for p in self.parameters()]
        spread = [np.zeros_like(p) for p in self.parameters()]
        for step in range(1, rounds + 1):
            rows = draw.integers(0, len(codes), batch)
            _, slopes = self.gradients(codes[rows].T, tags[rows].T)
            size = sum(float((s * s).sum()) for s in slopes) ** 0.5
            now = rate * min(1.0, 2 * (1 - step / (rounds + 1)))  # falls to zero over the second half
            for p, s, m, v in zip(self.parameters(), slopes, mean, spread):
                s = s * min(1.0, 5 / (size + 1e-9))
                m += 0.1 * (s - m)
                v += 0.01 * (s * s - v)
                p -= now * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-6)
        return self

    # -- reading ----------------------------------------------------------

    def scores(self, codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Tag scores (time, tags, batch) of windows ``codes`` (time, batch), each filled up to its length."""
        steps, batch = codes.shape
        n, tags = self.output.shape[2], len(self.bias)
        full = lengths.min() == steps
        columns = np.arange(batch)
        place = lengths - 1 - np.arange(steps)[:, None]  # where each backward step stands in its window
        back = codes[::-1] if full else np.where(place >= 0, codes[np.maximum(place, 0), columns], 0)
        # Units come before directions here, so that each gate of both directions is one stretch of memory.
        x = np.zeros((steps + 1, self.gates.shape[2], 2, batch), np.float32)
        for d, seen in enumerate((codes, back)):
            for e, values in enumerate(self.letters[d].T):
                x[:-1, n + e, d] = values[seen]
        c, bent, z = (np.zeros((k * n, 2, batch), np.float32) for k in (1, 1, 4))
        i, f, o, a = (z[k * n:(k + 1) * n] for k in range(4))
        opened, by_direction = z[:3 * n], z.transpose(1, 0, 2)
        # The state is kept doubled, and the weights that read it are halved.
        gates, output = self.gates.copy(), self.output * np.float32(0.5)
        gates[:, :, :n] *= 0.5
        found = np.empty((steps, 2, tags, batch), np.float32)
        for t in range(steps):
            np.matmul(gates, x[t].transpose(1, 0, 2), out=by_direction)
            np.tanh(z, out=z)
            np.add(opened, 1, out=opened)
            np.multiply(c, f, out=c)
            np.multiply(i, a, out=i)
            np.add(c, i, out=c)
            np.multiply(c, 0.5, out=c)
            np.tanh(c, out=bent)
            state = x[t + 1, :n]
            np.multiply(o, bent, out=state)
            np.matmul(output, state.transpose(1, 0, 2), out=found[t])
        total = found[:, 0] + self.bias[:, None]
        if full:
            total += found[::-1, 1]
        else:
            total += found[np.maximum(place, 0), 1, :, columns].transpose(0, 2, 1)
            outside = np.arange(steps)[:, None] >= lengths
            total.transpose(0, 2, 1)[outside] = [0] + [-1e4] * (tags - 1)
        return total

    def _may_hold_spans(self, scores: np.ndarray) -> np.ndarray:
        """False for windows whose best path is surely "nothing" everywhere.

        An upper bound: the best path over three tags, where "begin" and "continue" have the best score and the best
        moves of any kind.  Scores are taken relative to those of "nothing".
        """
        groups = [slice(0, 1), slice(1, None, 2), slice(2, None, 2)]
        moves = np.array([[self.moves[a, b].max() for b in groups] for a in groups])[:, :, None] - self.moves[0, 0]
        moves[0, 1:] += 0.01  # room for rounding
        seen = np.stack([scores[:, g].max(axis=1) for g in groups], axis=1) - scores[:, :1]
        best = seen[0] + 0.01 * (np.arange(3) > 0)[:, None].astype(np.float32)
        for now in seen[1:]:
            best = (best[:, None] + moves).max(axis=0)
            best += now
        return (best > 0).any(axis=0)

    def spans(self, codes: np.ndarray, lengths: np.ndarray) -> list[tuple[int, int, int, int]]:
        """(window, start, stop, kind) of the spans on each window's best path."""
        scores = self.scores(codes, lengths)
        busy = np.flatnonzero(self._may_hold_spans(scores))
        if not len(busy):
            return []
        best = np.ascontiguousarray(scores[:, :, busy])
        for t in range(1, len(best)):
            best[t] += (best[t - 1][:, None] + self.moves[:, :, None]).max(axis=0)
        path = np.empty((len(best), len(busy)), np.int8)
        path[-1] = best[-1].argmax(axis=0)
        for t in range(len(best) - 1, 0, -1):
            path[t - 1] = (best[t - 1] + self.moves[:, path[t]]).argmax(axis=0)
        path = path.T
        kind = (path + 1) // 2  # 0: nothing
        before = np.pad(kind, ((0, 0), (1, 0)))[:, :-1]
        after = np.pad(path, ((0, 0), (0, 1)))[:, 1:]
        first = (kind > 0) & ((path % 2 == 1) | (before != kind))
        last = (kind > 0) & ((after % 2 == 1) | ((after + 1) // 2 != kind))
        row, start = np.nonzero(first)
        stop = np.nonzero(last)[1] + 1
        return list(zip(busy[row].tolist(), start.tolist(), stop.tolist(), (kind[row, start] - 1).tolist()))
