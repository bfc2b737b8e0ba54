import re
from itertools import combinations

import pytest

from tallyloom.plans.contacts.duplicates import customer_duplicate_clusters
from tallyloom.plans.quality.purge import orphan_cascade_purge
from tests.brute_force import reference_connected_components
from tests.helpers import collect_sorted_rows, read_stored_rows


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir", "empty_dir"])
def test_duplicate_clusters_match_pairwise_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    match_keys = {}
    for customer_id, name, street, phone in read_stored_rows(
        spark, data_dir, "customers", "customer_id", "customer_name", "street", "phone"
    ):
        digits = re.sub("[^0-9]", "", phone or "")
        name_and_street = tuple((text or "").strip().upper() for text in (name, street))
        match_keys[customer_id] = {
            customer_id,
            digits if len(digits) >= 7 else customer_id,
        }
        match_keys[customer_id].add(
            name_and_street if all(name_and_street) else customer_id
        )
    edges = [
        (a, b) for a, b in combinations(match_keys, 2) if match_keys[a] & match_keys[b]
    ]
    clusters = {
        customer_id: customer_id for customer_id in match_keys
    } | reference_connected_components(edges)
    roots = list(clusters.values())
    expected = [
        (customer_id, root, roots.count(root)) for customer_id, root in clusters.items()
    ]
    assert collect_sorted_rows(customer_duplicate_clusters(spark, data_dir)) == expected


def test_purge_accounts_for_every_row_and_leaves_no_orphans(
    spark, awkward_dir, output_dir
):
    assert not orphan_cascade_purge(spark, awkward_dir, output_dir=output_dir).isEmpty()
    for table in ("order_headers", "line_items"):
        retained_rows = read_stored_rows(spark, output_dir, table)
        removed_rows = [
            row[:-1] for row in read_stored_rows(spark, output_dir, f"removed_{table}")
        ]
        original_rows = set(read_stored_rows(spark, awkward_dir, table))
        assert {*retained_rows, *removed_rows} == original_rows
        assert len(retained_rows) + len(removed_rows) == len(original_rows)
    assert orphan_cascade_purge(spark, output_dir).isEmpty()
