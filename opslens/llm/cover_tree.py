"""Cover trees over unit vectors, and the traversal of two trees that finds all close pairs.

A node covers a set of vectors from its centre.  Its children split the set into nets whose radius
halves from level to level; each child's centre is one of the vectors.  Two nodes are compared by the distance of their
centres and both radii: if no vectors can be close they are dropped, if all must be close they are linked
as a whole, and otherwise their children are compared.
"""

from __future__ import annotations

import numpy as np

#: Room for rounding in distances; what lies closer to a bound is decided vector by vector.
SLACK = 1e-6
#: The same for cosines in single precision, which only choose the pairs to look at.
ROUGH = 1e-3
#: Radius of the first net under the root. Wider nodes can hardly be told apart from the vectors around them.
TOP_RADIUS = 0.5
_ROWS = 512


def distances(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0.0, 2.0 - 2.0 * cosines))


def _net(points: np.ndarray, radius: float) -> np.ndarray:
    """For each point the place of a centre within ``radius``; centres are their own, the first point is one."""
    centre = np.full(len(points), -1)
    least = 1 - radius * radius / 2
    while len(open_ := np.flatnonzero(centre < 0)):
        some = open_[:256]
        near = points[some] @ points[some].T >= least
        np.fill_diagonal(near, True)
        free, chosen = np.ones(len(some), bool), []
        for i in range(len(some)):
            if free[i]:
                chosen.append(i)
                free &= ~near[i]
        chosen = some[chosen]
        centre[chosen] = chosen
        rest = np.flatnonzero(centre < 0)
        for i in range(0, len(rest), 4 * _ROWS):
            part = rest[i:i + 4 * _ROWS]
            cosines = points[part] @ points[chosen].T
            best = cosines.argmax(1)
            covered = cosines[np.arange(len(part)), best] >= least
            centre[part[covered]] = chosen[best[covered]]
    return centre


class CoverTree:
    """Vectors in tree order. Node ``i`` covers ``first[i]`` to ``last[i]``; its centre is the vector at ``first[i]``."""

    def __init__(self, ids: np.ndarray, weights: np.ndarray, vectors: np.ndarray):
        points = vectors / np.abs(vectors).max(1, keepdims=True)  # keeps the squares of very large or small numbers in range
        points /= np.linalg.norm(points, axis=1, keepdims=True)
        order = np.arange(len(points))
        nodes = [(0, len(points))]
        radii, children = [self._radius(points)], [(0, 0)]
        queue = [(0, TOP_RADIUS)]
        while queue:
            node, radius = queue.pop()
            a, b = nodes[node]
            if b - a < 2:
                continue
            # a net that would hold the whole node again adds nothing
            while radius >= radii[node] and radius > 1e-8:
                radius /= 2
            members = order[a:b]
            centre = np.arange(b - a) if b - a <= 8 or radius < 1e-7 else _net(points[members], radius)
            sort = np.lexsort((np.arange(b - a) != centre, centre))
            order[a:b] = members[sort]
            cuts = np.flatnonzero(np.diff(centre[sort], prepend=-1, append=b - a + 1))
            start = len(nodes)
            children[node] = (start, start + len(cuts) - 1)
            for x, y in zip((cuts[:-1] + a).tolist(), (cuts[1:] + a).tolist()):
                nodes.append((x, y))
                radii.append(self._radius(points[order[x:y]]) if y - x > 1 else 0.0)
                children.append((0, 0))
                if y - x > 1:
                    queue.append((len(nodes) - 1, radius / 2))
        self.ids, self.weights, self.points = ids[order], weights[order], points[order]
        self.rough = self.points.astype(np.float32)
        self.first, self.last = (np.array(c) for c in zip(*nodes))
        self.radius, self.children = np.array(radii), children
        self.before = np.concatenate([[0], np.cumsum(self.weights)])

    @staticmethod
    def _radius(points: np.ndarray) -> float:
        return float(distances(points @ points[0]).max())

    def weight(self, nodes) -> np.ndarray:
        return self.before[self.last[nodes]] - self.before[self.first[nodes]]

    def below(self, node: int) -> np.ndarray:
        start, end = self.children[node]
        return np.arange(start, end) if end else np.array([node])


class _Links:
    """What close pairs add up to: a count for each vector, and pairs that connect all that are linked."""

    def __init__(self, a: CoverTree, b: CoverTree):
        self.a, self.b, self.same = a, b, a is b
        self.counts = [np.zeros(len(t.ids) + 1, np.int64) for t in ((a,) if self.same else (a, b))]
        self.own = np.zeros(len(a.ids), np.int64)
        self.pairs: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, x: np.ndarray, y: np.ndarray) -> None:
        """Links all vectors of the nodes ``x`` with all of the nodes ``y``, pair by pair."""
        a, b = self.a, self.b
        for counts, tree, own, other in ((self.counts[0], a, x, b.weight(y)), (self.counts[-1], b, y, a.weight(x))):
            np.add.at(counts, tree.first[own], other)
            np.subtract.at(counts, tree.last[own], other)
        shift = 0 if self.same else len(a.ids)
        self.pairs.append((a.first[x], b.first[y] + shift))
        for i in np.flatnonzero((a.last[x] - a.first[x] > 1) | (b.last[y] - b.first[y] > 1)).tolist():
            left, right = np.arange(a.first[x[i]], a.last[x[i]]), np.arange(b.first[y[i]], b.last[y[i]]) + shift
            self.pairs += [(left, np.full(len(left), right[0])), (np.full(len(right), left[0]), right)]

    def add_within(self, node: int) -> None:
        """Links all vectors of a node with each other."""
        first, last = int(self.a.first[node]), int(self.a.last[node])
        counts = self.counts[0]
        counts[first] += self.a.before[last] - self.a.before[first]
        counts[last] -= self.a.before[last] - self.a.before[first]
        self.own[first:last] += self.a.weights[first:last]
        members = np.arange(first, last)
        self.pairs.append((np.full(len(members), first), members))

    def totals(self) -> tuple[np.ndarray, np.ndarray]:
        """Ids and how many vectors each is linked with here, itself left out."""
        counts = [np.cumsum(c)[:-1] for c in self.counts]
        counts[0] = counts[0] - self.own
        ids = np.concatenate([t.ids for t in ((self.a,) if self.same else (self.a, self.b))])
        counts = np.concatenate(counts)
        return ids[counts > 0], counts[counts > 0]

    def connections(self) -> tuple[np.ndarray, np.ndarray]:
        """For each linked vector the smallest id that links lead to here."""
        ids = np.concatenate([self.a.ids] if self.same else [self.a.ids, self.b.ids])
        if not self.pairs:
            return ids[:0], ids[:0]
        x, y = (np.concatenate(c) for c in zip(*self.pairs))
        root = ids.copy()
        while True:
            low = np.minimum(root[x], root[y])
            new = root.copy()
            np.minimum.at(new, x, low)
            np.minimum.at(new, y, low)
            if (new == root).all():
                break
            root = new
        moved = root != ids
        return ids[moved], root[moved]


def _groups(keys: np.ndarray, values: np.ndarray):
    """Each distinct key with its values."""
    order = np.argsort(keys, kind="stable")
    keys, values = keys[order], values[order]
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    yield from zip(keys[starts].tolist(), np.split(values, starts[1:]))


def close_pairs(a: CoverTree, b: CoverTree, cosine: float) -> _Links:
    """Finds all pairs of vectors from two trees, or from one given twice, with at least this cosine."""
    limit = float(distances(np.float64(cosine)))
    links = _Links(a, b)
    stack = []  # nodes of both trees to compare each with each; with later ones only if the third entry is true

    def compare(x: np.ndarray, y: np.ndarray, ordered: bool) -> None:
        single = not (a.radius[x].any() or b.radius[y].any())
        centres = b.rough[b.first[y]].T
        if not single:  # least cosine of centres whose nodes can hold a close pair
            widest = limit + SLACK + b.radius[y]
        for i in range(0, len(x), _ROWS):
            part = x[i:i + _ROWS]
            found = a.rough[a.first[part]] @ centres
            least = cosine if single else 1 - np.minimum(a.radius[part][:, None] + widest, 2.0) ** 2 / 2
            i_, j_ = np.nonzero(found >= least - ROUGH)
            p, q = part[i_], y[j_]
            if ordered:
                later = p < q
                p, q = p[later], q[later]
            cosines, reach = np.einsum("ij,ij->i", a.points[a.first[p]], b.points[b.first[q]]), a.radius[p] + b.radius[q]
            whole = np.where(reach == 0, cosines >= cosine, distances(cosines) + reach <= limit - SLACK)
            if whole.any():
                links.add(p[whole], q[whole])
            # of each pair that is left, the wider node is split; all that one node meets stay together
            left = ~whole & (reach > 0)
            first = left & (a.radius[p] > b.radius[q])
            stack.extend((a.below(node), others, False) for node, others in _groups(p[first], q[first]))
            second = left & ~first
            stack.extend((others, b.below(node), False) for node, others in _groups(q[second], p[second]))

    if a is b:
        nodes = [0]
        while nodes:
            node = nodes.pop()
            if a.last[node] - a.first[node] < 2:
                continue
            if 2 * a.radius[node] <= limit - SLACK:
                links.add_within(node)
                continue
            children = a.below(node)
            nodes.extend(children.tolist())
            stack.append((children, children, True))
    else:
        stack.append((np.array([0]), np.array([0]), False))
    while stack:
        x, y, ordered = stack.pop()
        single_x, single_y = a.radius[x] == 0, b.radius[y] == 0
        for u in (x[single_x], x[~single_x]):
            for v in (y[single_y], y[~single_y]):
                if len(u) and len(v):
                    compare(u, v, ordered)
    return links
