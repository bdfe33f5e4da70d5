import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from sensorium.llm import exact, simhash
from sensorium.llm.components import connected_components


def components(n, links):
    """Least member of each node's component, by repeated relabelling."""
    label = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_exact_groups_match_a_dictionary(spark, odd_docs):
    for digest in (exact.sha256, lambda text: F.unhex(F.lit("00"))):  # the second one makes all texts collide
        found = {r.doc_id: r for r in exact.copy_groups(odd_docs, digest, salts=3).collect()}
        groups = {}
        for r in odd_docs.collect():
            groups.setdefault(r.text or "", []).append(r.doc_id)
        assert len(found) == odd_docs.count()
        for ids in groups.values():
            for i in ids:
                assert (found[i].keep_id, found[i].group_size, found[i].kept) == (max(ids), len(ids), i == max(ids))


def test_exact_dedup_keeps_columns_and_takes_an_empty_table(odd_docs):
    kept = exact.drop_copies(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 5, 6, 8, 9, 10]
    assert exact.copy_groups(odd_docs.limit(0)).count() == 0


def test_fingerprint_is_the_majority_of_shingle_hashes():
    for text in ("A b\tc  d", "one two", "é x y z w v", "a b c " * 50):
        words = text.encode().lower().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text) == expected
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


def test_sliced_comparison_counts_bits():
    random.seed(1)
    values = [random.getrandbits(64) for _ in range(70)]
    values += [v ^ sum(1 << b for b in random.sample(range(64), k)) for v in values for k in range(1, 6)]
    array = np.array(values, np.uint64)
    for radius in (0, 1, 2, 3, 4):
        expected = [[(a ^ b).bit_count() <= radius for b in values] for a in values]
        for own in (None, np.arange(len(array))):
            assert (simhash.near(array, simhash.bit_planes(array), len(array), radius, own) == expected).all()


def test_comparison_ends_when_all_others_are_too_far():
    values = np.array([0, 0xFF], np.uint64)
    first_planes = simhash.bit_planes(values)[:8]  # reading any further plane would fail
    assert simhash.near(values, first_planes, 2, 2, np.arange(2)).tolist() == [[True, False], [False, True]]


def test_links_connect_what_brute_force_connects(spark):
    random.seed(2)
    values = {random.getrandbits(63) for _ in range(60)}
    for v in list(values):
        for _ in range(4):
            v ^= 1 << random.randrange(63) | 1 << random.randrange(63)
            values.add(v)
    values = sorted(values)
    close = [(i, j) for i in range(len(values)) for j in range(i) if (values[i] ^ values[j]).bit_count() <= 2]
    expected = components(len(values), close)
    prints = spark.createDataFrame(list(enumerate(values)), "id long, fp long")
    for tile in (4096, 3):
        found = {r.node: r.component for r in connected_components(simhash.fingerprint_links(prints, 2, tile)).collect()}
        assert [found.get(i, i) for i in range(len(values))] == expected


def test_near_duplicates_of_odd_rows(odd_docs):
    groups = {r.doc_id: r for r in simhash.near_duplicates(odd_docs).collect()}
    assert len(groups) == odd_docs.count()
    assert groups[0].fingerprint == "0" * 16
    assert {groups[i].component_id for i in (0, 1, 2, 10)} == {0}
    assert (groups[5].component_id, groups[8].component_id) == (4, 7)
    assert simhash.drop_near_duplicates(odd_docs).columns == odd_docs.columns
    assert simhash.near_duplicates(odd_docs.limit(0)).count() == 0
