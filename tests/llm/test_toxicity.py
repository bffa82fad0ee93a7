import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from ordermill.llm import queries
from ordermill.llm.toxicity.crf import forward_backward
from ordermill.llm.toxicity.model import (
    SPANS_TYPE,
    drop_toxic,
    score_documents,
    train_model,
)
from ordermill.llm.toxicity.word_labels import is_original
from ordermill.llm.words import split_alphanumeric
from tests.llm.support import documents, generate_random_words
from tests.support import create_df, rows

VOCABULARY = generate_random_words(200, seed=1)
# Synthetic insults used only in these tests.
INSULTS = ["blörg", "snarfle"]


def sample_words(rng, length=40):
    return rng.choices(VOCABULARY, k=length)


def train_on_examples(spark, examples):
    schema = (
        f"doc_id long, text string, toxic int, toxic_spans {SPANS_TYPE}, lot string"
    )
    train_df = create_df(
        spark, schema, [(n, *example) for n, example in enumerate(examples)]
    )
    return train_model(train_df, train_df)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(2)
    examples = [(None, 0), ("", 0), ("blörg", None)]
    for i in range(300):
        words, is_toxic = sample_words(rng), i % 4 == 0
        for _ in range(2 * is_toxic):
            words.insert(rng.randrange(40), rng.choice(INSULTS))
        examples.append((" ".join(words), int(is_toxic)))
    return train_on_examples(spark, examples)


def test_crf_marginals_match_brute_force():
    lengths = [3, 0, 1, 9, 2, 10, 0]
    words = split_alphanumeric(pa.array(["w " * length for length in lengths]))
    emissions = np.random.default_rng(0).normal(0, 3, sum(lengths))
    marginals = forward_backward(words, emissions, transition=1.3)
    for doc_index, (start, end) in enumerate(itertools.pairwise(words.offsets)):
        tags = np.array(list(itertools.product([0, 1], repeat=end - start)))
        pairs = tags[:, 1:] * tags[:, :-1]
        weights = np.exp(tags @ emissions[start:end] + 1.3 * pairs.sum(axis=1))
        assert marginals.toxic[start:end] == pytest.approx(
            weights @ tags / weights.sum()
        )
        assert marginals.toxic_pair[start + 1 : end] == pytest.approx(
            weights @ pairs / weights.sum()
        )


def test_spans_are_code_point_ranges_of_toxic_words(spark, model):
    text = f"😀 é {VOCABULARY[0]}, BLÖRG!! {VOCABULARY[1]} snarfle blörg"
    [(_, score, spans)] = rows(score_documents(documents(spark, [(1, text)]), model))
    assert score > 0.9
    assert [text[start:end] for start, end in spans] == ["BLÖRG", "snarfle blörg"]


def test_scores_edge_case_rows_and_drops_only_toxic_ones(spark, model):
    long_text = " ".join(sample_words(random.Random(3), 300_000))
    toxic_text = "snarfle and blörg"
    docs_df = documents(
        spark,
        [
            (1, None),
            (2, ""),
            (3, toxic_text),
            (3, toxic_text),
            (None, toxic_text),
            (4, "..."),
            (4, "..."),
        ]
        + [(5, long_text), (6, f"{long_text} {toxic_text * 3000}")],
    )
    scored = rows(score_documents(docs_df, model))
    assert [doc_id for doc_id, score, _ in scored if score >= 0.5] == [None, 3, 3, 6]
    assert all(0 <= score <= 1 for _, score, _ in scored) and len(scored) == 9
    assert scored[-1][2][0].start == len(long_text) + 1
    clean_df = drop_toxic(docs_df, model)
    assert clean_df.columns == docs_df.columns
    assert rows(clean_df, "doc_id") == [(1,), (2,), (4,), (4,), (5,)]
    assert rows(score_documents(documents(spark, []), model)) == []


def test_learns_toxic_phrases_from_annotated_spans(spark):
    rng, examples = random.Random(4), []
    for _ in range(80):
        head, tail = (" ".join(sample_words(rng, 8)) for _ in range(2))
        span = {"start": len(head) + 1, "end": len(head) + 9}
        examples += [
            (f"{head} wet sock {tail}", 1, [span]),
            (f"{tail} wet {head} sock x", 0, []),
        ]
    model = train_on_examples(spark, examples)
    scores, spans = model.assess(
        pa.array(["you wet sock you", "one sock is wet today"])
    )
    assert spans.to_pylist() == [[{"start": 4, "end": 12}], []]
    assert scores[0] > 0.5 > scores[1]


def test_model_trained_on_empty_data_flags_nothing(spark):
    model = train_on_examples(spark, [])
    scores, spans = model.assess(pa.array(["blörg", ""]))
    assert scores.max() < 0.1 and spans.to_pylist() == [[], []]


def test_near_duplicates_do_not_count_as_distinct_examples():
    text, other = (" ".join(generate_random_words(60, seed)) for seed in (5, 6))
    words = split_alphanumeric(pa.array([text, f"{text} more", other, ""]))
    assert is_original(words).tolist() == [True, False, True, True]


def test_classifies_held_out_documents_accurately(spark, data_dir):
    labels_df = queries.read_table(spark, data_dir, "labels")
    scored_df = (
        queries.toxicity_scores(spark, data_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    outcomes = rows(scored_df, "toxic", "predicted")
    assert outcomes.count((0, 1)) <= 1
    assert outcomes.count((1, 1)) >= 5 * outcomes.count((1, 0)) and (1, 1) in outcomes
