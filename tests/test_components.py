import random

from tallyhouse.operators.components import find_connected_components
from tests.support import assert_rows, create_df

EDGES_SCHEMA = "one bigint, other bigint"


def test_finds_components_of_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *((900, leaf) for leaf in range(500, 901))]
    expected = [*((n, 0) for n in range(1, 200)), *((n, 500) for n in range(501, 901))]
    assert_rows(
        find_connected_components(create_df(spark, EDGES_SCHEMA, edges)), expected
    )


def test_empty_graph_has_no_components(spark):
    assert_rows(find_connected_components(create_df(spark, EDGES_SCHEMA, [])), [])
