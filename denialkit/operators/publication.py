"""Tables of counts with totals in which no small cell can be worked out."""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from denialkit.operators.disclosure import MIN_CELL_PROVIDERS

Edge = tuple[tuple, tuple]


def _bridges(edges: Iterable[Edge]) -> set[Edge]:
    """Edges that lie on no cycle: the masked cells that follow from the shown ones."""
    near: dict[tuple, list[tuple[tuple, Edge]]] = {}
    for edge in edges:
        a, b = edge
        near.setdefault(a, []).append((b, edge))
        near.setdefault(b, []).append((a, edge))
    order: dict[tuple, int] = {}
    low: dict[tuple, int] = {}
    found = set()
    for root in near:
        if root in order:
            continue
        order[root] = low[root] = len(order)
        path = [(root, None, iter(near[root]))]
        while path:
            at, came, rest = path[-1]
            for to, edge in rest:
                if edge == came:
                    continue
                if to in order:
                    low[at] = min(low[at], order[to])
                else:
                    order[to] = low[to] = len(order)
                    path.append((to, edge, iter(near[to])))
                    break
            else:
                path.pop()
                if path:
                    above = path[-1][0]
                    low[above] = min(low[above], low[at])
                    if low[at] > order[above]:
                        found.add(came)
    return found


def cells_to_mask(small: set[Edge], others: list[Edge]) -> set[Edge]:
    """The ``small`` cells and as few of the ``others`` as keep them from being worked out.

    A cell is an edge between its row and its column, totals being a row and a column of
    their own.  Every row and column adds up, so a masked cell follows from the shown ones
    exactly if it is on no cycle of masked cells.  ``others`` stands in the order in which cells
    may be masked; none of those chosen could be shown again.
    """
    # A spanning forest of the others crosses every cut that they cross, so it suffices.
    root: dict[tuple, tuple] = {}

    def top(node: tuple) -> tuple:
        while root.get(node, node) != node:
            node = root[node]
        return node

    extra = []
    for a, b in others:
        if top(a) != top(b):
            root[top(a)] = top(b)
            extra.append((a, b))
    exposed = _bridges([*small, *extra]) & small
    for edge in reversed(extra.copy()):
        fewer = [e for e in extra if e != edge]
        if _bridges([*small, *fewer]) & small <= exposed:
            extra = fewer
    return small | set(extra)


def publish_with_totals(cells: DataFrame, table: str, row: str, column: str, providers: str, values: list[str],
                        least: int = MIN_CELL_PROVIDERS) -> DataFrame:
    """``cells`` and their totals, masked so that no cell under ``least`` providers is disclosed.

    ``cells`` has one row per ``table``, ``row`` and ``column`` (neither null) with counts that add
    up.  Totals have a null ``row``, ``column`` or both.  Masked cells have null ``values``, the
    count of ``providers`` included.  Each table is judged by one task, which gets its cells only:
    as many as there are pairs of a row and a column.
    """
    counts = [providers, *values]
    every = (cells.groupingSets([[table, row, column], [table, row], [table, column], [table]], table, row, column)
             .agg(*[F.sum(c).alias(c) for c in counts]))

    def judge(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values([providers, row, column], ignore_index=True)
        edges = [(("row", None if pd.isna(r) else r), ("column", None if pd.isna(c) else c))
                 for r, c in zip(part[row], part[column])]
        few = part[providers] < least
        small = {e for e, s in zip(edges, few) if s}
        masked = cells_to_mask(small, [e for e, s in zip(edges, few) if not s]) if small else set()
        return part[[table, row, column]].assign(masked=[e in masked for e in edges])

    kind = {f.name: f.dataType.simpleString() for f in every.schema}
    verdicts = every.select(table, row, column, providers).groupBy(table).applyInPandas(
        judge, f"{table} {kind[table]}, {row} {kind[row]}, {column} {kind[column]}, masked boolean")
    a, b = every.alias("a"), verdicts.alias("b")
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in (table, row, column)]
    return a.join(b, same).select(*[f"a.{c}" for c in (table, row, column)], "masked",
                                  *[F.when(~F.col("masked"), F.col(f"a.{c}")).alias(c) for c in counts])
