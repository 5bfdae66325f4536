"""Pure Python reference implementation of the basket logic, for inputs small enough to enumerate every pair."""

from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import combinations


def group_by_key(rows: Iterable[tuple]) -> dict:
    """Group ``(key, item)`` rows by key, preserving input order and dropping null items."""
    baskets = defaultdict(list)
    for key, item in rows:
        if item is not None:
            baskets[key].append(item)
    return dict(baskets)


def apply_cap(items: list, max_rows: int, policy: str) -> list:
    size = len(items)
    retained_by_policy = {
        "wrap": size % (max_rows + 1),
        "omit": size if size <= max_rows else 0,
        "omit_plus_one": size if size <= max_rows + 1 else 0,
        "none": size,
    }
    return items[size - retained_by_policy[policy] :]


def pair_counts(baskets: Iterable[Iterable], key=None) -> Counter:
    return Counter(
        pair for items in baskets for pair in combinations(sorted(items, key=key), 2)
    )


def as_text(value) -> bytes:
    return str(value).encode("utf-16-be")


def components(edges: Iterable[tuple]) -> dict:
    """Map each node in ``edges`` to the smallest node in its connected component."""
    component_by_node: dict = {}
    for src, dst in edges:
        merged = component_by_node.get(src, {src}) | component_by_node.get(dst, {dst})
        component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}
