"""A small causal self-attention model over token numbers, in numpy.

Tokens are numbered from the most frequent one down. The first are predicted directly; the others lie in ranges that
are longer where tokens are rarer, and the model predicts first the range, then the token in it. The chances of all
tokens add up to 1.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WINDOW, OVERLAP, WIDTH = 32, 8, 24
# Tokens that are predicted directly. A range of others has this many, divided by the root of its first one's share, so
# that both the choice of the range and that of the token in it take little work.
DIRECT, SPREAD = 64, 4


class Attention:
    """One layer, one head: predicts each next token from those before it in a window.

    All weights are matrices of WIDTH columns. Without training, the chances are close to the tokens' shares of ``counts``.
    """

    def __init__(self, tokens: int, counts: np.ndarray | None = None, seed: int = 5) -> None:
        share = np.full(tokens, 1 / tokens) if counts is None else counts / counts.sum()
        edges = [min(DIRECT, tokens)]
        while edges[-1] < tokens:
            edges.append(min(tokens, edges[-1] + int(SPREAD * share[edges[-1]] ** -0.5)))
        self.edges = np.array(edges)
        # The range of each token, 0 for the first ones, and its choice among those and the ranges.
        self.part = np.searchsorted(self.edges, np.arange(tokens), side="right").astype(np.uint16)
        self.choice = np.where(self.part == 0, np.arange(tokens), edges[0] + self.part.astype(np.int64) - 1)
        ranges = np.add.reduceat(share, self.edges[:-1]) if len(edges) > 1 else np.zeros(0)
        self.top_bias = np.log(np.concatenate([share[: edges[0]], ranges])).astype(np.float32)
        self.bias = np.log(share).astype(np.float32)
        draw = np.random.default_rng(seed)
        shapes = {"token": tokens, "place": WINDOW, "query": WIDTH, "key": WIDTH, "value": WIDTH, "top": len(self.top_bias), "out": tokens}
        self.weights = {
            n: draw.normal(0, 0.01 if n in ("top", "out") else 0.2, (s, WIDTH)).astype(np.float32) for n, s in shapes.items()
        }
        # By the place that is read, then the place that reads it.
        self.masked = np.tril(np.full((WINDOW, WINDOW), -1e9, np.float32), -1)

    def _read(self, ids: np.ndarray) -> tuple[np.ndarray, ...]:
        w = self.weights
        x = w["token"][ids]
        x += w["place"]
        q, k, v = ((x.reshape(-1, WIDTH) @ w[n]).reshape(x.shape) for n in ("query", "key", "value"))
        q *= np.float32(WIDTH**-0.5)
        a = k @ q.transpose(0, 2, 1)
        a += self.masked
        a -= a.max(1, keepdims=True)
        np.exp(a, out=a)
        a /= a.sum(1, keepdims=True)
        h = a.transpose(0, 2, 1) @ v
        h += x
        return x, q, k, v, a, h

    def _choices(self, targets: np.ndarray) -> Iterator[tuple[np.ndarray | slice, str, slice, np.ndarray, np.ndarray]]:
        """The choices that lead to ``targets``: where made, by which rows of which weights, their bias, what is chosen."""
        yield slice(None), "top", slice(None), self.top_bias, self.choice[targets]
        part, edges = self.part[targets], self.edges.tolist()
        order = np.argsort(part, kind="stable")
        ends = np.cumsum(np.bincount(part, minlength=len(edges))).tolist()
        for i in range(1, len(edges)):
            if ends[i - 1] < ends[i]:
                at, rows = order[ends[i - 1] : ends[i]], slice(edges[i - 1], edges[i])
                yield at, "out", rows, self.bias[rows], targets[at] - edges[i - 1]

    def log_chances(self, ids: np.ndarray, targets: np.ndarray, scored: np.ndarray) -> np.ndarray:
        """Natural logarithm of the chance of each target where ``scored``, in order.

        ``ids`` are windows, and ``targets`` what follows each place in them. Places that are only context
        are read but predict nothing.
        """
        h, total = self._read(ids)[-1][scored], np.zeros(int(scored.sum()))
        for at, name, rows, bias, chosen in self._choices(targets[scored]):
            y = self.weights[name][rows] @ h[at].T
            y += bias[:, None]
            y -= y.max(0)
            total[at] += y[chosen, np.arange(len(chosen))]
            total[at] -= np.log(np.exp(y, out=y).sum(0))
        return total

    def _slopes(
        self, ids: np.ndarray, targets: np.ndarray, counted: np.ndarray, slopes: dict[str, np.ndarray] | None = None
    ) -> dict[str, np.ndarray]:
        """The slopes of the mean loss; in ``slopes``, only rows that take part are written."""
        w, (x, q, k, v, a, h) = self.weights, self._read(ids)
        slopes = slopes or {n: np.zeros_like(m) for n, m in w.items()}
        flat, used = h.reshape(-1, WIDTH), np.flatnonzero(counted)
        dh, own = np.zeros_like(flat), flat[used]
        own_slope, share = np.zeros_like(own), own.dtype.type(1 / max(len(used), 1))
        for at, name, rows, bias, chosen in self._choices(targets.ravel()[used]):
            read, weight = own[at], w[name][rows]
            dy = weight @ read.T
            dy += bias[:, None]
            dy -= dy.max(0)
            np.exp(dy, out=dy)
            dy *= share / dy.sum(0)
            dy[chosen, np.arange(len(chosen))] -= share
            own_slope[at] += dy.T @ weight
            slopes[name][rows] = dy @ read
        dh[used] = own_slope
        dh = dh.reshape(h.shape)
        ds, dv = v @ dh.transpose(0, 2, 1), a @ dh
        ds *= a
        ds -= a * ds.sum(1, keepdims=True)
        dq, dk = ds.transpose(0, 2, 1) @ k, ds @ q
        dq *= np.float32(WIDTH**-0.5)
        dx, read = dh.reshape(-1, WIDTH), x.reshape(-1, WIDTH)
        for name, slope in (("query", dq), ("key", dk), ("value", dv)):
            slope = slope.reshape(-1, WIDTH)
            dx += slope @ w[name].T
            slopes[name][:] = read.T @ slope
        slopes["place"][:] = dx.reshape(x.shape).sum(0)
        order = np.argsort(ids.ravel(), kind="stable")
        tokens = ids.ravel()[order]
        first = np.flatnonzero(np.diff(tokens, prepend=-1))
        slopes["token"][tokens[first]] = np.add.reduceat(dx[order], first)
        return slopes

    def train(self, ids: np.ndarray, targets: np.ndarray, counted: np.ndarray, squares: dict[str, np.ndarray], rate: float, batch: int = 64) -> None:
        """One pass over all windows in random order; only places that are ``counted`` are predicted.

        Steps shrink with the slopes that each row of weights has seen, whose mean ``squares`` are summed from call to call.
        """
        order = np.random.default_rng(len(ids)).permutation(len(ids))
        slopes = {n: np.zeros_like(m) for n, m in self.weights.items()}
        for start in range(0, len(ids), batch):
            rows = order[start : start + batch]
            self._slopes(ids[rows], targets[rows], counted[rows], slopes)
            parts = np.flatnonzero(np.bincount(self.part[targets[rows][counted[rows]]])).tolist()
            changed = [(n, slice(None)) for n in slopes if n not in ("token", "out")] + [("token", np.unique(ids[rows]))]
            changed += [("out", slice(self.edges[i - 1], self.edges[i])) for i in parts if i]
            for name, at in changed:
                slope = slopes[name][at]
                squares[name][at] += np.einsum("ij,ij->i", slope, slope)[:, None] / np.float32(WIDTH)
                self.weights[name][at] -= slope * (np.float32(rate) / (np.sqrt(squares[name][at]) + np.float32(1e-6)))

    def uses(self, ids: np.ndarray, targets: np.ndarray, counted: np.ndarray) -> dict[str, np.ndarray]:
        """How often each row of the weights takes part in reading or predicting."""
        found = {n: np.full(len(m), counted.sum()) for n, m in self.weights.items()}
        parts = np.bincount(self.part[targets[counted]], minlength=len(self.edges))
        parts[0] = 0
        return found | {"token": np.bincount(ids.ravel(), minlength=len(self.part)), "out": parts[self.part]}


def windows(starts: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows over sequences that lie one after another, in which every place is scored once.

    Returns the places in each window, whether the place exists, and whether it is scored there. A window begins
    OVERLAP places before the last one ended; those are only context.
    """
    step = WINDOW - OVERLAP
    count = np.maximum(-(-(length - OVERLAP) // step), 1) * (length > 0)
    owner = np.repeat(np.arange(len(length)), count)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    inside = number[:, None] * step + np.arange(WINDOW)
    there = inside < length[owner][:, None]
    scored = there & ((number == 0)[:, None] | (np.arange(WINDOW) >= OVERLAP))
    return np.where(there, starts[owner][:, None] + inside, starts[owner][:, None]), there, scored
