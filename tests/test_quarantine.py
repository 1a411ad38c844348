from __future__ import annotations

from collections import Counter

from tallyward.quality.checks import standard_checks
from tallyward.quality.quarantine import with_failed_checks
from tallyward.session import create_local_dataframe
from tallyward.sources.inputs import DEFAULT_TODAY
from tests.support import count_shuffled_rows


def test_uniqueness_check_shuffles_only_rows_with_duplicate_ids(spark, large_routes):
    ids = [None, None, "H7", *[f"H{key}" for key in range(2_000)]]
    fact = create_local_dataframe(spark, [(key,) for key in ids], "holding_id string")
    flagged = with_failed_checks(
        fact, standard_checks("holding_id_unique"), DEFAULT_TODAY
    )
    expected = [
        (key, "holding_id_unique" if key in (None, "H7") else "") for key in ids
    ]
    assert Counter(map(tuple, flagged.collect())) == Counter(expected)
    assert count_shuffled_rows(flagged) < 100
