import itertools
import random
from collections import Counter

import pytest

from ordermill.llm import joins, queries
from ordermill.llm.jaccard import candidates
from ordermill.llm.jaccard.join import JaccardJoin
from tests.llm.support import documents, generate_random_words
from tests.support import rows


def shingles(text, width=5):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force_groups_and_links(docs, width=5, percent=75):
    """Return each document's group and the links between each shingle set's lowest doc ID."""
    sets = {doc_id: shingles(text, width) for doc_id, text in docs}
    component, links = {doc_id: doc_id for doc_id in sets}, []
    min_id_by_set = {
        members: doc_id for doc_id, members in sorted(sets.items(), reverse=True)
    }
    for left_id, right_id in itertools.combinations(sorted(sets), 2):
        min_size, max_size = sorted([len(sets[left_id]), len(sets[right_id])])
        overlap = (
            len(sets[left_id] & sets[right_id])
            if 100 * min_size >= percent * max_size
            else 0
        )
        if overlap and 100 * overlap >= percent * (min_size + max_size - overlap):
            low, high = sorted([component[left_id], component[right_id]])
            component = {n: low if c == high else c for n, c in component.items()}
            if (min_id_by_set[sets[left_id]], min_id_by_set[sets[right_id]]) == (
                left_id,
                right_id,
            ):
                links.append((left_id, right_id, overlap))
    return sorted((n, len(sets[n]), component[n]) for n in sets), links


def generate_near_duplicates(seed):
    """Generate borderline near-duplicates, edit chains and short texts with few distinct words."""
    rng, texts = random.Random(seed), []
    boilerplate = generate_random_words(25, seed=99)
    for cluster, (length, count) in enumerate(
        [(90, 70), (45, 25), (200, 10), (12, 10)]
    ):
        base = generate_random_words(length, cluster) + boilerplate
        for _ in range(count):
            words = list(base)
            for _ in range(rng.randrange(6)):
                position = rng.randrange(len(words))
                inserted = rng.choices("xyz", k=rng.randrange(2))
                words[position : position + rng.randrange(3)] = inserted
            texts.append(" ".join(words))
            base = words if cluster == 1 else base
    texts += [" ".join(rng.choices("ab", k=rng.randrange(30))) for _ in range(60)]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(
    "width, percent, fragments, broadcast", [(5, 75, 4, 1 << 20), (2, 90, 1, -1)]
)
def test_links_and_groups_match_brute_force(
    spark, monkeypatch, width, percent, fragments, broadcast
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast)
    docs = generate_near_duplicates(seed=width)
    join = JaccardJoin(
        documents(spark, docs), width, percent / 100, fragments, block_size=8
    )
    groups, links = brute_force_groups_and_links(docs, width, percent)
    assert len(links) > 100
    assert rows(join.links(), "left_id", "right_id", "overlap") == links
    assert rows(join.groups()) == groups
    degrees = Counter(doc_id for *endpoints, _ in links for doc_id in endpoints)
    expected_counts = [
        (*member, degrees[member[-1]]) for member in rows(join.membership())
    ]
    assert rows(join.link_counts()) == expected_counts


def test_groups_and_deduplicates_edge_case_rows(spark):
    long_text = " ".join(generate_random_words(300_000, seed=1))
    docs = [(1, None), (2, ""), (3, " \t"), (4, "Two  Words"), (5, "two\vwords")]
    docs += [(6, "two words x"), (7, "É a"), (8, "é a"), (9, "é\xa0a")]
    docs += [(10, long_text), (2**62, f"{long_text} end")]
    duplicates = [
        docs[0],
        docs[3],
        (None, "two words"),
        (20, "one id"),
        (20, "two texts"),
    ]
    join = JaccardJoin(documents(spark, docs + duplicates))
    assert rows(join.groups()) == sorted(
        [*brute_force_groups_and_links(docs)[0], (20, 1, 20)]
    )
    deduplicated_df = join.drop_duplicates()
    assert deduplicated_df.columns == documents(spark, []).columns
    assert [n for (n,) in rows(deduplicated_df, "doc_id")] == [
        None,
        1,
        2,
        3,
        4,
        6,
        7,
        8,
        9,
        10,
        20,
    ]


def test_dense_near_duplicate_cluster_generates_no_block_pairs(spark, monkeypatch):
    tiles, tiles_of = [], candidates.tiles_of
    monkeypatch.setattr(
        candidates, "tiles_of", lambda p: tiles.append(tiles_of(p)) or tiles[-1]
    )
    base = " ".join(generate_random_words(80, seed=2))
    join = JaccardJoin(
        documents(spark, [(n, f"{base} {n}") for n in range(2000)]), block_size=16
    )
    assert {component for _, _, component in rows(join.groups())} == {0}
    assert [tiles_df.count() for tiles_df in tiles] == [0]


def test_near_duplicate_groups_query_matches_brute_force(spark, data_dir):
    docs = rows(queries.read_table(spark, data_dir, "documents"), "doc_id", "text")
    assert (
        rows(queries.near_duplicate_groups(spark, data_dir))
        == brute_force_groups_and_links(docs)[0]
    )
