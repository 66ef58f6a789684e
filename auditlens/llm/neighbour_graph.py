"""A hierarchical navigable small-world graph over unit vectors, in flat arrays.

Insertions and searches run for whole blocks of vectors in step: each step
expands the best open nodes of every query at once, so the work is array
arithmetic rather than a walk per vector.  Vectors inserted in one block also
see each other, by direct comparison.
"""

from __future__ import annotations

import numpy as np

from auditlens.llm.hashing import mix

DEGREE = 16  # links per node on upper layers; twice as many on the ground layer
BUILD_BEAM = 64
BLOCK = 512
_EXPAND = 4


def node_levels(n: int) -> np.ndarray:
    """The top layer of each node: one in ``DEGREE`` nodes reaches the next layer."""
    draw = (mix(np.arange(1, n + 1, dtype=np.uint64)) >> np.uint64(11)).astype(float) / 2.0 ** 53
    return np.minimum(8, (-np.log(draw + 1e-300) / np.log(DEGREE)).astype(np.int64))


def search_layer(x: np.ndarray, links: np.ndarray, queries: np.ndarray, entry: np.ndarray,
                 beam: int) -> tuple[np.ndarray, np.ndarray]:
    """ids and similarities (descending, -1 and -inf where fewer) of the ``beam`` best nodes found."""
    b, rows = len(queries), np.arange(len(queries))[:, None]
    stamp = np.full((b, len(x)), -1, np.int32)
    ids = np.full((b, beam), -1, np.int64)
    near = np.full((b, beam), -np.inf, np.float32)
    opened = np.ones((b, beam), bool)
    fresh, clock = entry, 0
    while True:
        width = fresh.shape[1]
        known = (fresh < 0) | (stamp[rows, fresh] >= 0)
        mark = np.broadcast_to(clock + np.arange(width, dtype=np.int32), fresh.shape)
        stamp[np.broadcast_to(rows, fresh.shape)[~known], fresh[~known]] = mark[~known]
        known |= stamp[rows, fresh] != mark  # the same node reached twice in this step
        clock += width
        sims = np.matmul(x[fresh], queries[:, :, None])[:, :, 0]
        sims[known] = -np.inf
        all_near = np.concatenate([near, sims], axis=1)
        best = np.argsort(-all_near, axis=1, kind="stable")[:, :beam]
        near = np.take_along_axis(all_near, best, 1)
        ids = np.take_along_axis(np.concatenate([ids, fresh], axis=1), best, 1)
        opened = np.take_along_axis(np.concatenate([opened, known], axis=1), best, 1) | np.isneginf(near)
        if opened.all():
            return np.where(np.isneginf(near), -1, ids), near
        pick = np.argsort(opened, axis=1, kind="stable")[:, :_EXPAND]
        done = np.take_along_axis(opened, pick, 1)
        np.put_along_axis(opened, pick, True, 1)
        fresh = links[np.take_along_axis(ids, pick, 1)]
        fresh[done] = -1
        fresh = fresh.reshape(b, -1)


def choose_links(x: np.ndarray, near: np.ndarray, ids: np.ndarray, degree: int) -> np.ndarray:
    """Up to ``degree`` of each row's candidates (best first), sparing those close to one already taken.

    Places left over go to the best of the spared ones.
    """
    vectors = x[ids]
    between = np.matmul(vectors, vectors.transpose(0, 2, 1))
    taken = np.zeros(ids.shape, bool)
    for c in range(ids.shape[1]):
        shadowed = (taken[:, :c] & (between[:, c, :c] > near[:, c, None])).any(axis=1)
        taken[:, c] = (ids[:, c] >= 0) & ~shadowed & (taken.sum(axis=1) < degree)
    order = np.argsort(np.where(ids < 0, 2, np.where(taken, 0, 1)), axis=1, kind="stable")[:, :degree]
    return np.take_along_axis(ids, order, 1)


def _link(x: np.ndarray, links: np.ndarray, nodes: np.ndarray, near: np.ndarray, ids: np.ndarray) -> None:
    """Links new nodes to chosen candidates, and those back to the nodes."""
    degree = links.shape[1]
    chosen = choose_links(x, near, ids, degree)
    links[nodes, :chosen.shape[1]] = chosen
    source, target = np.repeat(nodes, chosen.shape[1]), chosen.ravel()
    source, target = source[target >= 0], target[target >= 0]
    if not len(target):
        return
    order = np.lexsort((-(x[source] * x[target]).sum(axis=1), target))
    source, target = source[order], target[order]
    opens = np.flatnonzero(np.concatenate(([True], target[1:] != target[:-1])))
    place = np.arange(len(target)) - np.repeat(opens, np.diff(np.append(opens, len(target))))
    hubs = target[opens]
    added = np.full((len(hubs), degree), -1, np.int64)
    fits = place < degree
    added[np.searchsorted(hubs, target[fits]), place[fits]] = source[fits]
    for at in range(0, len(hubs), BLOCK):
        hub = hubs[at:at + BLOCK]
        both = np.concatenate([links[hub], added[at:at + BLOCK]], axis=1)
        sims = np.matmul(x[both], x[hub][:, :, None])[:, :, 0]
        sims[both < 0] = -np.inf
        best = np.argsort(-sims, axis=1, kind="stable")
        both, sims = np.take_along_axis(both, best, 1), np.take_along_axis(sims, best, 1)
        width = int((both >= 0).sum(axis=1).max())
        links[hub] = -1
        if width <= degree:
            links[hub, :width] = both[:, :width]
        else:
            links[hub] = choose_links(x, sims[:, :width], both[:, :width], degree)


class Graph:
    """``layers[l]`` holds the neighbour ids of every node, -1 where there is none."""

    def __init__(self, x: np.ndarray, layers: list[np.ndarray] | None = None):
        self.x, self.level = x, node_levels(len(x))
        self.layers = layers if layers is not None else self._build()

    def _entries(self, layer: int, upto: int) -> np.ndarray:
        """The nodes on a layer, among the first ``upto``."""
        return np.flatnonzero(self.level[:upto] >= layer)

    def _descend(self, layers, queries: np.ndarray, upto: int, stop: int = 0):
        """Per layer from the top: a few good entry nodes for each query."""
        top = int(self.level[:upto].max())
        start = np.broadcast_to(self._entries(top, upto)[:8], (len(queries), min(8, len(self._entries(top, upto)))))
        for layer in range(top, stop - 1, -1):
            yield layer, start
            if layer > stop:
                found, _ = search_layer(self.x, layers[layer], queries, start, 8)
                start = found[:, :4]

    def _build(self) -> list[np.ndarray]:
        n = len(self.x)
        layers = [np.full((n, DEGREE * (2 if layer == 0 else 1)), -1, np.int64)
                  for layer in range(int(self.level.max(initial=0)) + 1)]
        done = 0
        while done < n:
            block = np.arange(done, min(n, done + max(64, min(BLOCK, done))))
            vectors = self.x[block]
            among = vectors @ vectors.T
            np.fill_diagonal(among, -np.inf)
            entries = dict(self._descend(layers, vectors, done)) if done else {}
            for layer, links in enumerate(layers):
                mine = self.level[block] >= layer
                if not mine.any():
                    break
                near = among[np.ix_(mine, mine)]
                ids = np.broadcast_to(block[mine], near.shape)
                if layer in entries:
                    found, sims = search_layer(self.x, links, vectors[mine], entries[layer][mine], BUILD_BEAM)
                    ids, near = np.concatenate([found, ids], axis=1), np.concatenate([sims, near], axis=1)
                best = np.argsort(-near, axis=1, kind="stable")[:, :BUILD_BEAM]
                near = np.take_along_axis(near, best, 1)
                ids = np.where(np.isneginf(near), -1, np.take_along_axis(ids, best, 1))
                _link(self.x, links, block[mine], near, ids)
            done = int(block[-1]) + 1
        return layers

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """ids of the nodes found for each query, best first, -1 where fewer."""
        found = [np.zeros((0, beam), np.int64)]
        for at in range(0, len(queries), BLOCK):
            part = queries[at:at + BLOCK]
            *_, (_, start) = self._descend(self.layers, part, len(self.x))
            found.append(search_layer(self.x, self.layers[0], part, start, beam)[0])
        return np.concatenate(found)
