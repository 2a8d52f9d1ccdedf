import random

import numpy as np
import pytest

from broadsheet.operators.graphs import connected_components, link_authority
from tests.support.brute_force import components
from tests.support.rows import article, articles, collect_sorted_rows, table


@pytest.mark.parametrize("slice_rows", [5, 100_000])
def test_connected_components_span_multiple_batches(spark, configure, slice_rows):
    configure("spark.broadsheet.sliceRows", slice_rows)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    rng = random.Random(6)
    path = [(n, n + 1) for n in range(700)]
    star = [(1000, n) for n in range(1001, 1300)]
    edges = (
        path
        + star
        + [(rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(150)]
        + [(5000, 5000)]
    )
    nodes_by_component = {}
    edges_df = table(spark, "a int, b int", rng.sample(edges, len(edges)))
    for node, component in connected_components(edges_df).table.collect():
        nodes_by_component.setdefault(component, []).append(node)
    expected = set(
        components({node for edge in edges for node in edge}, edges).values()
    )
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )


@pytest.mark.parametrize(("iterations", "large"), [(20, False), (3, True)])
def test_link_authority_matches_reference_pagerank(spark, request, iterations, large):
    if large:
        request.getfixturevalue("as_if_large")
    rng, n_docs = random.Random(7), 45
    urls = [
        rng.choice(["shared", "shared", None, f"pair{n // 4}", f"own{n}", f"own{n}"])
        for n in range(n_docs)
    ]
    links = [
        rng.choices([*filter(None, urls), "nowhere", urls[n] or ""], k=rng.randrange(4))
        for n in range(n_docs)
    ]
    bodies = [
        " ".join(f'<a href="{target}#top">link</a>' for target in targets)
        for targets in links
    ]
    archive = articles(
        spark,
        *(
            article(f"{n:02}", "", bodies[n], article_url=urls[n])
            for n in range(n_docs)
        ),
    )

    adjacency = np.array(
        [
            [src != dst and urls[dst] in links[src] for dst in range(n_docs)]
            for src in range(n_docs)
        ]
    )
    out_degree = adjacency.sum(axis=1)
    authority = np.full(n_docs, 1 / n_docs)
    for _ in range(iterations):
        contributions = (authority / out_degree.clip(1)) @ adjacency
        authority = 0.15 / n_docs + 0.85 * (
            contributions + authority[out_degree == 0].sum() / n_docs
        )

    _, actual_in_degree, actual_out_degree, actual_authority = zip(
        *collect_sorted_rows(link_authority(archive, iterations))
    )
    assert (list(actual_in_degree), list(actual_out_degree)) == (
        adjacency.sum(axis=0).tolist(),
        out_degree.tolist(),
    )
    assert actual_authority == pytest.approx(authority, abs=1e-14)
