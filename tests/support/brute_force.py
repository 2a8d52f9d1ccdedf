"""Brute-force reference implementations of the library's algorithms."""

from functools import cache


@cache
def edit_distance(a: str, b: str) -> int:
    previous_row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        row = [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(
                    previous_row[j] + 1,
                    row[-1] + 1,
                    previous_row[j - 1] + (char_a != char_b),
                )
            )
        previous_row = row
    return previous_row[-1]


def distance(a: str | None, b: str | None) -> float:
    return edit_distance(a, b) / max(len(a), len(b)) if a and b else 1.0


def is_near_duplicate(a: str | None, b: str | None, threshold: float = 0.5) -> bool:
    return bool(a and b) and distance(a, b) < threshold


def greedy_page(
    hits: list[tuple[str, float, str | None]], k: int, threshold: float = 0.5
) -> list[str]:
    """Return the ids of the top ``k`` ``(docid, score, title)`` hits, skipping near-duplicate titles."""
    selected = []
    for docid, _, title in sorted(hits, key=lambda hit: (-round(hit[1], 9), hit[0])):
        if len(selected) < k and not any(
            is_near_duplicate(title, selected_title, threshold)
            for _, selected_title in selected
        ):
            selected.append((docid, title))
    return [docid for docid, _ in selected]


def components(nodes, edges) -> dict:
    """Map each node to its connected component, as a frozenset."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            smaller, larger = sorted(
                [component_by_node[a], component_by_node[b]], key=len
            )
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    frozen_by_id = {
        id(group): frozenset(group)
        for group in {id(group): group for group in component_by_node.values()}.values()
    }
    return {node: frozen_by_id[id(group)] for node, group in component_by_node.items()}
