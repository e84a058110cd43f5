"""Find the vectors of a large group that may have a close partner, without comparing all pairs.

Vectors are turned by a fixed random rotation and cut into parts. Two vectors within reach of each
other differ in at least one part by no more than that part's share of the squared reach. For each part,
vectors are sorted into cells: one cut through the median for each number. Of two close vectors in
different cells, one lies so near the cuts between them that it also visits the other's cell. Few cells
are visited, none that matters is left out. The first cuts are made when vectors are dealt to
tasks, the others within a task.
"""

from __future__ import annotations

import functools

import numpy as np

#: Numbers of a turned vector that are kept, and numbers of a part.
NUMBERS, PART = 64, 16
#: Vectors of a cell, on average.
CELL = 96
#: Vectors that are compared with all others of a task, to find crowds in which most pairs are close.
_PROBES = 64
#: Distances computed at once.
_PRODUCTS = 1 << 20
#: Numbers are stored as multiples of this.
_UNIT = np.float32(1 / 32767)
#: Room for rounding in distances.
_SLACK = 5e-4


@functools.cache
def _rotation(width: int) -> np.ndarray:
    """Orthonormal columns in random directions, the same in every process."""
    return np.linalg.qr(np.random.default_rng(width).normal(size=(width, min(width, NUMBERS))))[0]


def turned(units: np.ndarray) -> np.ndarray:
    """Unit vectors after the rotation; none come to lie farther apart than they were."""
    return np.rint((units @ _rotation(units.shape[1])) / _UNIT).astype("<i2")


def parts_of(width: int) -> list[slice]:
    """The parts of turned vectors that have ``width`` numbers before."""
    width = min(width, NUMBERS)
    n = max(1, width // PART)
    return [slice(width * k // n, width * (k + 1) // n) for k in range(n)]


def part_reach(reach: float, width: int) -> float:
    """Squared distance within which close vectors are in at least one part."""
    return (reach + _SLACK) ** 2 / len(parts_of(width))


def visits(numbers: np.ndarray, cuts: np.ndarray, levels: int, squared: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, cell and distance left for each vector in its own cell (-1 left) and in those it visits."""
    rows, cells, left = np.arange(len(numbers)), np.zeros(len(numbers), np.int64), np.full(len(numbers), -1, np.float32)
    for level in range(levels):
        gap = (numbers[:, level] * _UNIT - cuts[level])[rows]
        rest = np.where(left < 0, np.float32(squared / 2), left) - gap * gap
        across, up = rest >= 0, (gap >= 0).astype(np.int64)
        rows, left = np.append(rows, rows[across]), np.append(left, rest[across])
        cells = np.append(2 * cells + up, 2 * cells[across] + 1 - up[across])
    return rows, cells, left


class Groups:
    """Groups of linked rows; the smaller ones are relabelled when groups meet."""

    def __init__(self, n: int):
        self.label = np.arange(n)
        self.rows: dict[int, list[int]] = {}

    def link(self, members: np.ndarray) -> None:
        labels = self.label[members]
        if (labels == labels[0]).all():
            return
        first, *others = sorted(set(labels.tolist()), key=lambda k: -len(self.rows.get(k, (k,))))
        joined = self.rows.setdefault(first, [first])
        for k in others:
            rows = self.rows.pop(k, [k])
            self.label[rows] = first
            joined += rows


class CellSearch:
    """Groups the vectors of one task that are close in one part."""

    def __init__(self, numbers: np.ndarray, left: np.ndarray, cuts: np.ndarray, levels: int, squared: float):
        self.numbers, self.cuts, self.squared = numbers, cuts, squared
        self.columns = np.ascontiguousarray(numbers.T)
        self.groups, self.crowd = Groups(len(numbers)), None
        own = np.flatnonzero(left < 0).astype(np.int32)
        guests = np.flatnonzero(left >= 0).astype(np.int32)
        self.depth = min(numbers.shape[1], levels + max(0, int(np.log2(max(len(own), 1) / CELL))))
        if len(numbers) > 100 * _PROBES:
            self._find_crowds()
        self._visit(own, guests, left[guests], levels)

    def _find_crowds(self) -> None:
        """Link all that is close to some probes; pairs within such a crowd need no look any more."""
        n = len(self.numbers)
        crowd = np.zeros(n, bool)
        probes = np.linspace(0, n - 1, _PROBES).astype(int)
        near = np.concatenate([self._close(probes, np.arange(at, min(at + 10_000, n))) for at in range(0, n, 10_000)], axis=1)
        for members in map(np.flatnonzero, near):
            if len(members) > n // 1000:
                self.groups.link(members)
                crowd[members] = True
        if crowd.any():
            self.crowd = np.where(crowd, self.groups.label, -1)

    def _visit(self, own: np.ndarray, guests: np.ndarray, left: np.ndarray, level: int) -> None:
        """Cut a cell in two; ``left`` is the squared distance that each guest may still go across cuts."""
        if not len(own):
            return
        if level == self.depth:
            self._compare(own, np.concatenate((own, guests)))
            return
        column, cut = self.columns[level], self.cuts[level]
        gap, guest_gap = column[own] * _UNIT - cut, column[guests] * _UNIT - cut
        rest, guest_rest = np.float32(self.squared / 2) - gap * gap, left - guest_gap * guest_gap
        up, guest_up = gap >= 0, guest_gap >= 0
        near, guest_near = rest >= 0, guest_rest >= 0
        for side in (False, True):
            across = np.flatnonzero(near & (up != side))
            stay, come = np.flatnonzero(guest_up == side), np.flatnonzero(guest_near & (guest_up != side))
            there = np.concatenate((guests[stay], guests[come], own[across]))
            self._visit(own[up == side], there, np.concatenate((left[stay], guest_rest[come], rest[across])), level + 1)

    def _compare(self, own: np.ndarray, others: np.ndarray) -> None:
        if self.crowd is not None:
            crowds = self.crowd[own]
            if (crowds >= 0).any():
                most = np.bincount(crowds[crowds >= 0]).argmax()
                self._link_close(own[crowds == most], others[self.crowd[others] != most])
                own = own[crowds != most]
        self._link_close(own, others)

    def _link_close(self, some: np.ndarray, others: np.ndarray) -> None:
        if not len(some) or not len(others):
            return
        for rows in np.array_split(some, len(some) * len(others) // _PRODUCTS + 1):
            close = self._close(rows, others)
            at = np.flatnonzero(close)
            a, b = rows[at // len(others)], others[at % len(others)]
            new = self.groups.label[a] != self.groups.label[b]
            if new.any():
                a, b = a[new], b[new]
                first = np.flatnonzero(np.append(True, a[1:] != a[:-1]))
                for i, near in zip(a[first], np.split(b, first[1:])):
                    self.groups.link(np.append(near, i))

    def _close(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        x, y = self.numbers[a] * _UNIT, self.numbers[b] * _UNIT
        one = np.ones((1, 1), np.float32)
        # With two more numbers each, a product is half the squared distance, negated.
        x = np.hstack((x, np.einsum("ij,ij->i", x, x)[:, None] / -2, np.repeat(one, len(a), 0)))
        y = np.hstack((y, np.repeat(one, len(b), 0), np.einsum("ij,ij->i", y, y)[:, None] / -2))
        return x @ y.T >= np.float32(-self.squared / 2 - 1e-6)
