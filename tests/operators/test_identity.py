"""Test that linked keys are grouped into connected components regardless of path length."""

from tests.support import collect_sorted_rows
from tidemark.operators.identity import find_linked_groups
from tidemark.runtime import create_local_df


def test_long_chain_and_high_frequency_name_each_form_one_component(spark):
    chain_rows = [
        (key * 37 % 101, f"name {key + offset}")
        for key in range(101)
        for offset in (0, 1)
    ]
    shared_name_rows = [(key, "common") for key in range(200, 260)]
    unlinked_rows = [(300, None), (301, None), (302, "own"), (302, "own")]
    groups_df = find_linked_groups(
        create_local_df(
            spark,
            chain_rows + shared_name_rows + unlinked_rows,
            "id BIGINT, name STRING",
        ),
        "id",
        "name",
    )
    assert collect_sorted_rows(groups_df) == [(key, 0, 101) for key in range(101)] + [
        (key, 200, 60) for key in range(200, 260)
    ]
