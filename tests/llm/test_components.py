"""Connected groups against a plain union of sets."""

import random

import pytest

from ledgerloom.llm import components


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_groups_of_paths_stars_and_loops(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(components, "MAX_BROADCAST_ROWS", broadcast_rows)
    path = random.Random(5).sample(range(100, 140), 40)
    links = [*zip(path, path[1:]), *((7, k) for k in range(20, 30)), (3, 3), (50, 51), (51, 50), (51, 50)]
    group = {k: k for link in links for k in link if link[0] != link[1]}
    for a, b in links:
        if a != b:
            low, high = sorted((group[a], group[b]))
            group = {k: low if g == high else g for k, g in group.items()}
    found = components.connected_components(spark.createDataFrame(links, "a long, b long"))
    assert sorted(map(tuple, found.collect())) == sorted(group.items())
