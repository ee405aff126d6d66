"""Hierarchical navigable small-world graph over the vectors of one shard, searched for many queries at once."""

from __future__ import annotations

import io

import numpy as np

LINKS = 16  # links chosen per node; as many more may lead back to it
LAYER = 16  # each layer has one node in so many of the layer below
CHUNK = 512
CELLS = 1 << 22  # cosines held at once, so that the memory of a task doesn't grow with its shard


def at_once(columns: int, most: int = CHUNK) -> int:
    """How many rows to compare with ``columns`` vectors in one step."""
    return max(1, min(most, CELLS // max(1, columns)))


def units(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length one, in double precision."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True, initial=1e-300)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _top(values: np.ndarray, count: int) -> np.ndarray:
    """Columns of the ``count`` greatest values of each row, in no order."""
    if values.shape[1] <= count:
        return np.broadcast_to(np.arange(values.shape[1]), values.shape)
    return np.argpartition(-values, count - 1, axis=1)[:, :count]


def _connect(vectors: np.ndarray) -> np.ndarray:
    """Links of one layer, as if its nodes had been added one by one; -1 where a node has fewer.

    Each node is linked to near earlier ones, none of which is nearer to another of them than to the node. Links lead
    back, too; where too many do, those to nodes that have no nearer way in come first.
    """
    edges, step = [], at_once(len(vectors))
    for start in range(0, len(vectors), step):
        new = vectors[start:start + step]
        near = new @ vectors[:start + len(new)].T
        near[np.arange(near.shape[1]) >= start + np.arange(len(new))[:, None]] = -2
        found = _top(near, 3 * LINKS)
        order = np.argsort(-np.take_along_axis(near, found, 1), axis=1)
        found = np.take_along_axis(found, order, 1)
        near = np.take_along_axis(near, found, 1)
        among = np.einsum("icd,ied->ice", vectors[found], vectors[found])
        chosen = np.zeros(found.shape, bool)
        for k in range(found.shape[1]):
            apart = (np.where(chosen, among[:, k], -2) < near[:, k:k + 1]).all(axis=1)
            chosen[:, k] = apart & (near[:, k] > -2) & (chosen.sum(axis=1) < LINKS)
        row, column = np.nonzero(chosen)
        edges.append(np.stack([start + row, found[row, column], column, near[row, column]]))
    node, other, rank, near = np.concatenate(edges, axis=1)
    ends = np.concatenate([[node, other], [other, node]], axis=1).astype("i4")
    order = np.lexsort([-np.tile(near, 2), np.minimum(np.tile(rank, 2), 1), ends[0]])
    here, there = ends[:, order]
    place = np.arange(len(here)) - np.searchsorted(here, here)
    links = np.full((len(vectors), 2 * LINKS), -1, "i4")
    kept = place < 2 * LINKS
    links[here[kept], place[kept]] = there[kept]
    return links


class SmallWorld:
    """``vectors`` are unit vectors in random order. The nodes of an upper layer are the first ones of the layer below."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray] | None = None, beam: int = 0):
        self.vectors, self.layers, self.beam = vectors.astype("f4"), layers or [], beam
        if layers is None:
            size = len(vectors)
            while size > LAYER or not self.layers:
                self.layers.append(_connect(self.vectors[:size]))
                size //= LAYER
            self.beam = self._audited_beam()

    def _audited_beam(self, least: int = 32, sample: int = 2000) -> int:
        """The beam with which nodes (``sample`` at most) are found from their own vectors; doubled until all but one in 500 are."""
        asked = np.arange(len(self.vectors))[::max(1, len(self.vectors) // sample)]
        beam = least
        while beam * 8 < len(self.vectors):
            if (self.search(self.vectors[asked], beam)[0] == asked[:, None]).any(axis=1).mean() >= 0.998:
                break
            beam *= 2
        return beam

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """(nodes, cosines) near each query, ``beam`` at most; -1 and -2 where there are fewer.

        A beam of an eighth of the nodes or more compares the query with all of them instead.
        """
        nodes, near = [], []
        step = at_once(len(self.vectors))
        for start in range(0, len(queries), step):
            part = queries[start:start + step].astype("f4")
            if beam * 8 >= len(self.vectors):
                found = part @ self.vectors.T
                at = _top(found, beam)
                value = np.take_along_axis(found, at, 1)
            else:
                top = part @ self.vectors[:len(self.layers[-1])].T
                at = _top(top, 4)
                for k in range(len(self.layers) - 1, -1, -1):
                    at, value = self._walk(self.layers[k], part, at, beam if k == 0 else 8)
            fill = ((0, 0), (0, beam - at.shape[1]))
            nodes.append(np.pad(at, fill, constant_values=-1))
            near.append(np.pad(value, fill, constant_values=-2))
        return np.concatenate(nodes), np.concatenate(near)

    def _walk(self, links: np.ndarray, queries: np.ndarray, starts: np.ndarray, beam: int, step: int = 4) -> tuple:
        """Follow links from the nearest nodes known, ``step`` nodes of each query at a time, until the beam holds no new one."""
        count = len(queries)
        seen = np.zeros((count, len(links)), "i4")
        nodes, near, open_ = np.full((count, beam), -1, "i4"), np.full((count, beam), -2, "f4"), np.zeros((count, beam), bool)
        active, reached = np.arange(count), starts.astype("i4")
        while len(active):
            row, column = np.nonzero(reached >= 0)
            node = reached[row, column]
            new = seen[active[row], node] == 0
            row, column, node = row[new], column[new], node[new]
            stamp = np.arange(1, len(row) + 1, dtype="i4")
            seen[active[row], node] = stamp
            once = seen[active[row], node] == stamp
            row, column, node = row[once], column[once], node[once]
            value = np.full(reached.shape, -2, "f4")
            value[row, column] = np.einsum("ij,ij->i", queries[active[row]], self.vectors[node])
            every = np.concatenate([near[active], value], axis=1)
            best = _top(every, beam)
            near[active] = np.take_along_axis(every, best, 1)
            nodes[active] = np.take_along_axis(np.concatenate([nodes[active], reached], axis=1), best, 1)
            open_[active] = np.take_along_axis(np.concatenate([open_[active], value > -2], axis=1), best, 1)
            ahead = np.where(open_[active], near[active], -2)
            pick = _top(ahead, step)
            live = np.take_along_axis(ahead, pick, 1) > -2
            open_[active[:, None], pick] = False
            reached = np.where(live[:, :, None], links[nodes[active[:, None], pick]], -1).reshape(len(active), -1)
            going = live.any(axis=1)
            active, reached = active[going], reached[going]
        return np.where(near > -2, nodes, -1), near

    def within(self, queries: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(query, node) of all nodes found with at least the query's own cosine; beams that are full of them are widened."""
        rows, found = [], []
        todo, beam = np.arange(len(queries)), self.beam
        while len(todo):
            wider, step = [], at_once(min(beam, len(self.vectors)), 4 * CHUNK)
            for start in range(0, len(todo), step):
                part = todo[start:start + step]
                nodes, near = self.search(queries[part], beam)
                full = (near >= least[part, None]).all(axis=1) & (beam < len(self.vectors))
                row, column = np.nonzero((near >= least[part, None]) & ~full[:, None] & (nodes >= 0))
                rows.append(part[row])
                found.append(nodes[row, column])
                wider.append(part[full])
            todo, beam = np.concatenate(wider), beam * 4
        return np.concatenate([*rows, np.zeros(0, "i8")]), np.concatenate([*found, np.zeros(0, "i8")])

    def dump(self) -> bytes:
        with io.BytesIO() as out:
            np.savez(out, self.vectors, np.array(self.beam), *self.layers)
            return out.getvalue()

    @classmethod
    def load(cls, data: bytes) -> SmallWorld:
        with np.load(io.BytesIO(data)) as stored:
            vectors, beam, *layers = [stored[k] for k in stored.files]
        return cls(vectors, layers, int(beam))
