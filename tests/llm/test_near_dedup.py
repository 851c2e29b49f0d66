from itertools import combinations

import numpy as np
import pytest

from plantlake.llm.arrays import mix64
from plantlake.llm.bagminhash import compute_signatures
from plantlake.llm.near_dedup import (
    NearDedupSettings,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.corpus import (
    TextGenerator,
    make_shingles,
    weighted_jaccard,
    table,
    add_conflicting_columns,
    split_words,
)


def signature_of(*bags, slots=4000):
    entries = [
        (bag_id, *entry) for bag_id, bag in enumerate(bags) for entry in bag.items()
    ]
    bag_ids, elements, weights = np.array(entries).T
    return compute_signatures(
        bag_ids, mix64(elements.astype(np.uint64)), weights, len(bags), slots
    )


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ({1: 3}, {1: 4}),
        ({1: 5, 2: 1}, {1: 7, 3: 2}),
        ({1: 1000, 2: 11}, {1: 700, 2: 300}),
        (dict.fromkeys(range(900), 1), dict.fromkeys(range(100, 1000), 1)),
        ({1: 2}, {2: 2}),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(one, other):
    left_signature, right_signature = signature_of(one, other)
    assert (left_signature == right_signature).mean() == pytest.approx(
        weighted_jaccard(one, other), abs=0.025
    )


def test_signature_is_independent_of_other_bags_in_batch():
    bag = {1: 3, 2: 1, 3: 77}
    batch_signatures = signature_of(
        dict.fromkeys(range(5000), 2), bag, {9: 1}, slots=160
    )
    assert (batch_signatures[1] == signature_of(bag, slots=160)[0]).all()


def cluster_brute_force(rows):
    clusters = {doc_id: doc_id for doc_id, _ in rows}
    features = [
        (doc_id, split_words((text or "").lower()), make_shingles(text))
        for doc_id, text in rows
    ]
    for left, right in combinations(features, 2):
        if left[1] == right[1] or weighted_jaccard(left[2], right[2]) >= 0.8:
            min_label, max_label = sorted((clusters[left[0]], clusters[right[0]]))
            clusters = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in clusters.items()
            }
    return clusters


def get_cluster_assignments(docs_df, settings=NearDedupSettings()):
    rows = cluster_near_duplicates(docs_df, settings).collect()
    assert all(row.is_duplicate == (row.doc_id != row.class_id) for row in rows)
    assert len(rows) == len({row.doc_id for row in rows})
    return {row.doc_id: row.class_id for row in rows}


@pytest.mark.parametrize("tile_bytes", [NearDedupSettings.tile_bytes, 12_000])
def test_clusters_match_brute_force(spark, tile_bytes):
    generator = TextGenerator(1)
    base_text, passage, revision = (
        generator.words(120),
        generator.words(90),
        generator.words(100),
    )
    texts = [generator.edited(base_text, i % 6) for i in range(70)]
    texts += [f"{passage} {generator.words(size)}" for size in range(5, 35)]
    texts += [revision := generator.edited(revision, 1) for _ in range(15)]
    texts += [generator.words(80) for _ in range(15)]
    generator.random.shuffle(texts)
    rows = list(enumerate(texts, -20))
    actual = get_cluster_assignments(
        table(spark, rows), NearDedupSettings(tile_bytes=tile_bytes)
    )
    assert actual == cluster_brute_force(rows)
    assert 30 < len(set(actual.values())) < 90


def test_clustering_handles_edge_cases_and_threshold_boundary(spark):
    generator = TextGenerator(2)
    phrase = generator.words(10) + " "
    boundary_words = generator.words(104).split()
    long_text = generator.words(150_000)
    text_a = generator.words(30)
    text_b = generator.words(30)
    rows = [
        *[
            (1, None),
            (2, ""),
            (3, " \n"),
            (4, "too short"),
            (5, "TOO\tshort"),
            (6, "also short"),
        ],
        # Same shingles with different frequencies.
        *[(10, phrase * 3), (11, phrase * 30), (12, phrase * 28)],
        # 80 and 79 of the 100 shingles are shared: at and just below the similarity threshold.
        *[
            (20, " ".join(boundary_words)),
            (21, " ".join(boundary_words[:84])),
            (22, " ".join(boundary_words[21:])),
        ],
        *[
            (30, long_text),
            (31, generator.edited(long_text, 100)),
            (31, long_text),
            (31, long_text),
        ],
        *[(40, text_a), (41, text_b), (42, text_a), (42, text_b), (None, text_a)],
    ]
    docs_df = add_conflicting_columns(
        table(spark, rows), "class_id", "fingerprint", "circle", "row"
    )
    assert get_cluster_assignments(docs_df) == {
        **{1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 6, 10: 10, 11: 11, 12: 11},
        **{20: 20, 21: 20, 22: 22, 30: 30, 31: 30, 40: 40, 41: 40, 42: 40},
    }


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = TextGenerator(3).words(60)
    base_df = table(
        spark, [(5, text), (3, text), (3, text), (None, text), (8, None), (9, None)]
    )
    docs_df = add_conflicting_columns(base_df, "class_id", "is_duplicate", "row")
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted((row.doc_id, row.text) for row in deduped_df.collect()) == [
        (3, text),
        (8, None),
    ]


def test_empty_input_returns_no_clusters(spark):
    assert get_cluster_assignments(table(spark, [])) == {}
