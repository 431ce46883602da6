"""A small convolutional text classifier in NumPy.

Rows of an embedding table pass through filters of several widths; each
filter keeps its largest response over a text (max pooling) and a linear
layer turns the pooled responses into class scores.

Because a filter of width k is a sum of k dot products with single
embeddings, each (embedding, filter position) product is computed once per
table row and looked up per token, so scoring a token costs a few gathers
whatever the embedding size.
"""

from __future__ import annotations

import numpy as np

#: Rows of the embedding table that are multiplied at once.
ROWS_AT_ONCE = 1024


class TextCnn:
    """Embedding table of ``rows`` x ``dim``, ``filters`` per width, ``classes`` outputs."""

    def __init__(self, rows: int, dim: int, widths: tuple[int, ...], filters: int, classes: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.widths = widths
        self.filters = filters
        self.embedding = rng.normal(0, 0.3, (rows, dim)).astype(np.float32)
        self.kernels = [rng.normal(0, 1 / np.sqrt(k * dim), (k, dim, filters)).astype(np.float32) for k in widths]
        self.biases = [np.zeros(filters, np.float32) for _ in widths]
        self.output = rng.normal(0, 0.1, (filters * len(widths), classes)).astype(np.float32)
        self.offset = np.zeros(classes, np.float32)

    def parameters(self) -> list[np.ndarray]:
        return [self.embedding, *self.kernels, *self.biases, self.output, self.offset]

    def tables(self) -> list[np.ndarray]:
        """Per width, the responses of every table row at every filter position: (k, rows, filters)."""
        # Large products would start threads on every core, in each of the tasks that run side by side.
        parts = [self.embedding[i : i + ROWS_AT_ONCE] for i in range(0, len(self.embedding), ROWS_AT_ONCE)]
        found = [[np.einsum("rd,kdf->krf", part, kernel, optimize=True) for part in parts] for kernel in self.kernels]
        # Lookups in a table whose rows aren't contiguous would copy all of it each time.
        return [np.ascontiguousarray(np.concatenate(f, axis=1)) for f in found]

    def responses(self, tables: list[np.ndarray], ids: np.ndarray) -> list[np.ndarray]:
        """Filter responses at every position of ``ids``, whose last axis holds the tokens."""
        out = []
        for table, bias, k in zip(tables, self.biases, self.widths, strict=True):
            n = ids.shape[-1] - k + 1
            total = np.take(table[0], ids[..., :n], axis=0, mode="clip")
            for j in range(1, k):
                total += np.take(table[j], ids[..., j : j + n], axis=0, mode="clip")
            total += bias
            out.append(total)
        return out

    def classify(self, pooled: np.ndarray) -> np.ndarray:
        """Class scores from pooled responses, before any softmax."""
        return np.maximum(pooled, 0) @ self.output + self.offset

    def pooled(self, tables: list[np.ndarray], ids: np.ndarray) -> np.ndarray:
        """Largest response of each filter per row of a (texts, tokens) array."""
        return np.concatenate([largest(r) for r in self.responses(tables, ids)], axis=-1)

    def strongest(self, ids: np.ndarray, block: int = 1 << 15) -> tuple[np.ndarray, np.ndarray]:
        """Like :func:`pooled`, with the place of each largest response; long texts are read in blocks of tokens."""
        tables, overlap = self.tables(), max(self.widths) - 1
        best, place = None, None
        for start in range(0, max(1, ids.shape[1] - overlap), block):
            responses = self.responses(tables, ids[:, start : start + block + overlap])
            places = [r.argmax(axis=1) for r in responses]
            found = np.concatenate([np.take_along_axis(r, p[:, None], 1)[:, 0] for r, p in zip(responses, places, strict=True)], axis=1)
            at = np.concatenate(places, axis=1) + start
            best, place = (found, at) if best is None else (np.maximum(best, found), np.where(found > best, at, place))
        return best, place

    def gradients(self, ids: np.ndarray, target: np.ndarray, importance: np.ndarray | None = None) -> tuple[float, list[np.ndarray]]:
        """Mean cross-entropy of a (texts, tokens) batch and its gradient for every parameter.

        ``importance`` gives the weight of a text of each class, 1 by default.
        """
        pooled, places = self.strongest(ids)
        active = np.maximum(pooled, 0)
        chance = softmax(active @ self.output + self.offset)
        n = len(ids)
        loss = float(-np.log(chance[np.arange(n), target] + 1e-9).mean())
        chance[np.arange(n), target] -= 1
        chance /= n
        if importance is not None:
            chance *= importance[target][:, None]
        d_pooled = (chance @ self.output.T) * (pooled > 0)
        d_embedding = np.zeros_like(self.embedding)
        d_kernels, d_biases = [], []
        text = np.arange(n)[:, None]
        for i, kernel in enumerate(self.kernels):
            own = slice(i * self.filters, (i + 1) * self.filters)
            d, place = d_pooled[:, own], places[:, own]
            d_kernel = np.zeros_like(kernel)
            for j in range(len(kernel)):
                token = ids[text, place + j]
                d_kernel[j] = np.einsum("nfd,nf->df", self.embedding[token], d)
                np.add.at(d_embedding, token.ravel(), (kernel[j].T[None] * d[..., None]).reshape(-1, kernel.shape[1]))
            d_kernels.append(d_kernel)
            d_biases.append(d.sum(axis=0))
        return loss, [d_embedding, *d_kernels, *d_biases, active.T @ chance, chance.sum(axis=0)]

    def fit(self, batches, rate: float, one_sided: bool = False, importance: np.ndarray | None = None) -> None:
        """Adam steps over an iterable of (ids, target) batches.

        With ``one_sided`` filters can only speak for the last class: one
        passage decides, however much text without it surrounds it.
        """
        parameters = self.parameters()
        first = [np.zeros_like(p) for p in parameters]
        second = [np.zeros_like(p) for p in parameters]
        for step, (ids, target) in enumerate(batches, 1):
            _, gradients = self.gradients(ids, target, importance)
            for p, m, v, g in zip(parameters, first, second, gradients, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
            if one_sided:
                self.output[:, :-1] = 0
                np.maximum(self.output[:, -1], 0, out=self.output[:, -1])


def largest(x: np.ndarray) -> np.ndarray:
    """Maximum over the last axis but one, by folding halves onto each other: long contiguous operations."""
    while (n := x.shape[-2]) > 1:
        half = (n + 1) // 2
        x = np.maximum(x[..., :half, :], x[..., n - half :, :])
    return x[..., 0, :]


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)
