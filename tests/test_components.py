"""Connected components against brute-force union-find."""

import os
import random

import components_bruteforce as ref
import oracle
from starmart import jobs


def test_namesake_groups_match_brute_force(spark):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    _, pairs = oracle.duckdb_rows(data_dir, ref.LINKED_PAIRS_SQL)
    expected = ref.groups_from_pairs(pairs)
    got = jobs.namesake_customer_groups(spark, data_dir).collect()
    assert expected, "the sf0.1 tables hold linked namesakes"
    assert not oracle.diff(got, expected)
