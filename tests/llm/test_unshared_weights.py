import random
from collections import Counter

import numpy as np
import pytest

from dialtide.llm.shared_keys import make_records, sum_unshared_weights
from tests.support import collect_sorted_rows


@pytest.mark.parametrize(("owners", "keys"), [(0, 10), (40, 10), (200, 3000)])
def test_sums_weights_only_for_keys_with_single_owner(spark, owners, keys):
    rng = random.Random(1)
    rows = [
        (key, owner, rng.randint(1, 5), "")
        for owner in range(-5, owners - 5)
        for key in {-1, *rng.sample(range(keys), 8)}
    ]
    owners_per_key = Counter(key for key, *_ in rows)
    expected = Counter()
    for key, owner, weight, _ in rows:
        if owners_per_key[key] == 1:
            expected[owner] += weight

    def extract_records(batch):
        key, owner, weight = (
            batch[name].to_numpy() for name in ("key", "owner", "weight")
        )
        return make_records(key.view(np.uint64), owner, weight)

    records_df = spark.createDataFrame(
        rows, "key long, owner long, weight int, text string"
    )
    actual_df = sum_unshared_weights(
        records_df.repartition(3), extract_records, len(rows)
    )
    assert dict(collect_sorted_rows(actual_df)) == expected
