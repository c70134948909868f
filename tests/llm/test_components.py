import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tallymill.llm.components import UnionFind, connected_components
from tests.compare import assert_rows
from tests.llm.conftest import brute_force_components


@given(
    st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), min_size=2, max_size=30)
)
def test_union_find_root_is_smallest_node_in_component(edges):
    union_find = UnionFind(20)
    for batch in np.array_split(np.array(edges), 2):
        union_find.link(*batch.T)
    assert union_find.roots.tolist() == brute_force_components(
        20, lambda a, b: (a, b) in edges or (b, a) in edges
    )


def test_connected_components_handles_long_chains_and_star_graphs(table):
    shuffled = random.Random(1).sample(range(100, 160), 60)
    edges = [
        *zip(range(64), range(1, 65)),
        *zip(shuffled, shuffled[1:]),
        *[(999, leaf) for leaf in range(200, 500)],
        *[(1000, 1000), (None, 3), (1, 0)],
    ]
    components = {0: range(1, 65), 100: range(101, 160), 200: [*range(201, 500), 999]}
    assert_rows(
        connected_components(table("a bigint, b bigint", edges)),
        [(node, root) for root, nodes in components.items() for node in nodes],
    )
