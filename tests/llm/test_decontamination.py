import random

import pytest

from ordermill.llm.decontamination import (
    OverlapRule,
    contamination_report,
    drop_contaminated,
    find_overlaps,
    find_leaked_items,
)
from tests.llm.support import documents, generate_random_words
from tests.support import create_df, rows


def benchmark(spark, items):
    return create_df(
        spark, "item_id long, text string, doc_id string, seed string", items
    )


def has_ngram_overlap(text, item, rule):
    def ngrams(words):
        return [words[i : i + rule.window] for i in range(len(words) - rule.window + 1)]

    return any(
        sum(a != b for a, b in zip(text_ngram, item_ngram)) <= rule.substitutions
        for text_ngram in ngrams(text.split())
        for item_ngram in ngrams(item.split())
    )


@pytest.mark.parametrize("rule", [OverlapRule(), OverlapRule(11, 1, ("110110110",))])
def test_find_overlaps_matches_brute_force(spark, rule):
    rng = random.Random(0)

    def generate_texts(count, min_words):
        words = (rng.choices("ab", k=rng.randint(min_words, 19)) for _ in range(count))
        return list(enumerate(map(" ".join, words)))

    docs = generate_texts(120, 3)
    items = generate_texts(12, rule.window)
    expected = {
        (n, m)
        for n, text in docs
        for m, item in items
        if has_ngram_overlap(text, item, rule)
    }
    overlaps_df = find_overlaps(documents(spark, docs), benchmark(spark, items), rule)
    assert (
        set(rows(overlaps_df, "doc_id", "item_id")) == expected
        and 30 < len(expected) < 600
    )


def test_reports_every_leaked_item(spark):
    shared, unique, unseen = (
        " ".join(generate_random_words(30, seed)) for seed in (4, 5, 6)
    )
    items = [*((n, shared) for n in range(300)), (0, shared)]
    items += [(300, unique), (301, unseen), (302, None)]
    docs = [(n, f"see {shared}") for n in range(10, 400)]
    docs += [(7, unique), (7, unique), (1, None), (2, "")]
    leaked_df = find_leaked_items(documents(spark, docs), benchmark(spark, items))
    assert rows(leaked_df) == [*((n, 10) for n in range(300)), (300, 7)]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="No mask survives"):
        OverlapRule(masks=("11111",))


def test_locates_contaminated_passages_in_edge_case_rows(spark):
    item = generate_random_words(30, seed=1)
    short_item = generate_random_words(9, seed=2)
    items = [(7, " ".join(item)), (8, " ".join(item)), (9, " ".join(short_item))]
    items += [(10, "too short to tell"), (11, None), (None, "")]
    perturbed = ",  ".join(
        "other" if n % 6 == 3 else word.upper() for n, word in enumerate(item)
    )
    filler = "é😀 plain " * 300_000
    docs = [
        (1, f"{filler}{perturbed}. The end"),
        (2, " ".join(short_item)),
        (2, " ".join(short_item)),
        (2, "same id, but clean"),
        (3, " ".join([*short_item[:8], "changed"])),
        (4, " ".join(item[:12])),
        (5, "too short to tell"),
        (6, None),
        (7, ""),
        (None, " ".join(item[5:18])),
    ]
    docs_df = documents(spark, docs)
    benchmark_df = benchmark(spark, items)
    report = rows(contamination_report(docs_df, benchmark_df))
    assert len(report) == len(docs)
    assert [
        (n, [tuple(p) for p in passages]) for n, flagged, passages in report if flagged
    ] == [
        (None, [(0, 103, 7)]),
        (1, [(len(filler), len(filler + perturbed), 7)]),
        (2, [(0, 71, 9)]),
        (2, [(0, 71, 9)]),
    ]
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert (
        clean_df.columns == docs_df.columns
        and rows(clean_df, "doc_id", "text") == docs[3:-1]
    )


def test_empty_tables(spark):
    text = " ".join(generate_random_words(20, seed=3))
    report = contamination_report(documents(spark, [(1, text)]), benchmark(spark, []))
    assert rows(report) == [(1, False, [])]
    assert rows(find_leaked_items(documents(spark, []), benchmark(spark, []))) == []
    assert (
        rows(contamination_report(documents(spark, []), benchmark(spark, [(1, text)])))
        == []
    )
