import random

import pytest

from tallyhouse.operators import lookups
from tallyhouse.operators.lookups import KeyLookup
from tests.support import assert_rows, create_df

IDS = [-(2**63), *range(-500, 500), 2**63 - 2, 2**63 - 1]


@pytest.mark.parametrize("count", [0, 1, 200, 900, len(IDS)])
def test_key_lookup_returns_only_matching_rows_for_any_batch_size(
    spark, monkeypatch, count
):
    monkeypatch.setattr(lookups, "_MAX_IDS", 900)
    lookup_ids = [
        *IDS[:1],
        *IDS[-1:],
        *random.Random(count).sample(IDS[1:-1], len(IDS) - 2),
    ][:count]
    batch_df = create_df(spark, "id bigint", zip([*lookup_ids, *lookup_ids, None]))
    assert_rows(
        KeyLookup(batch_df, "id")(create_df(spark, "id bigint", zip([*IDS, None]))),
        zip(lookup_ids),
    )
