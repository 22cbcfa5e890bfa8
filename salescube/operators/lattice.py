"""The grouping sets of a list of dimensions, each identified by a grouping id (``gid``)."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field

GID = "gid"

_MAX_DIMENSIONS = 16


@dataclass(frozen=True)
class Lattice:
    """All grouping sets of the given dimension columns.

    A ``gid`` equals Spark's ``grouping_id()``: the first dimension is the most significant bit, and a
    set bit means that the dimension is rolled up.

    Two optional hints make a cube much cheaper to compute. ``large`` lists every dimension whose
    cardinality grows with the data. ``determined_by`` maps a dimension to the one it functionally
    depends on, such as store to employee.
    """

    dimensions: tuple[str, ...]
    large: tuple[str, ...] = ()
    determined_by: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        if not 0 < len(self.dimensions) <= _MAX_DIMENSIONS:
            raise ValueError(f"a cube takes 1 to {_MAX_DIMENSIONS} dimensions")
        self.bits([*self.large, *self.determined_by, *self.determined_by.values()])

    @property
    def total(self) -> int:
        """The gid of the grand total."""
        return (1 << len(self.dimensions)) - 1

    def bits(self, dimensions: Iterable[str]) -> int:
        """Return the bitmask of the given dimensions."""
        selected = set(dimensions)
        unknown = selected.difference(self.dimensions)
        if unknown:
            raise ValueError(
                f"unknown dimensions {sorted(unknown)}; choose from {list(self.dimensions)}"
            )
        return sum(
            1 << shift
            for shift, name in enumerate(reversed(self.dimensions))
            if name in selected
        )

    def gid(self, grouping_set: Iterable[str]) -> int:
        return self.total - self.bits(grouping_set)

    def gids(self, grouping_sets: Iterable[Iterable[str]] | None = None) -> list[int]:
        """Return the distinct gids of the given grouping sets, or all gids by default."""
        if grouping_sets is None:
            return list(range(self.total + 1))
        return sorted({self.gid(grouping_set) for grouping_set in grouping_sets})

    def grouped(self, gid: int) -> list[str]:
        return [name for name in self.dimensions if not gid & self.bits([name])]

    def with_implied(self, gid: int) -> int:
        """Return the gid of the equivalent grouping set that includes all functionally dependent dimensions."""
        grouping_set = self.grouped(gid)
        expanded_gid = gid & ~self.bits(
            name
            for name, determinant in self.determined_by.items()
            if determinant in grouping_set
        )
        return gid if expanded_gid == gid else self.with_implied(expanded_gid)

    def copies(self, gids: Iterable[int]) -> dict[int, list[int]]:
        """Group gids that produce the same cells, keyed by the equivalent gid with the most dimensions."""
        return _group_gids(gids, self.with_implied)

    def families(self, gids: Iterable[int]) -> list[list[int]]:
        """Group gids by the high-cardinality dimensions they include or functionally determine."""
        return list(
            _group_gids(
                gids, lambda gid: self.with_implied(gid) & self.bits(self.large)
            ).values()
        )


def _group_gids(gids: Iterable[int], key: Callable[[int], int]) -> dict[int, list[int]]:
    groups = defaultdict(list)
    for gid in gids:
        groups[key(gid)].append(gid)
    return dict(groups)
