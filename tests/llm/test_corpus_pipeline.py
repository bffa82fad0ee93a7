import random

import pyarrow.parquet as pq
from pyspark.sql.types import StructType

import corpus_pipeline
from ordermill.llm.queries import read_table
from ordermill.storage.scratch import materialize
from tests.llm.support import generate_random_words
from tests.llm.test_byte_bpe import expected_ids
from tests.support import create_arrow_table, rows

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long, score string",
    "labels": "doc_id long, toxic int",
    "benchmark": "item_id long, text string",
}


def write_tables(path, **tables):
    for name, schema in SCHEMAS.items():
        table = create_arrow_table(StructType.fromDDL(schema), tables.get(name, []))
        pq.write_table(table, path / f"{name}.parquet")
    return str(path)


def test_each_stage_filters_or_rewrites_expected_documents(spark, tmp_path):
    rng = random.Random(0)
    vocabulary = generate_random_words(300, seed=0)
    texts = {doc_id: " ".join(rng.choices(vocabulary, k=60)) for doc_id in range(140)}
    # The toxic term, benchmark item and PII value are all synthetic.
    toxic_ids = set(range(100, 140))
    benchmark_item = " ".join(generate_random_words(20, 1))
    pii_value = "Mr. Abcdefghijklm"
    texts |= {doc_id: f"snarfle {texts[doc_id]} snarfle" for doc_id in toxic_ids}
    texts |= {
        200: texts[1],
        201: f"{texts[2]} more",
        3: f"{texts[3]} {benchmark_item}",
        202: None,
        203: "",
    }
    texts[4] += f" {pii_value}"
    input_rows = [
        (doc_id, text, None, None, len(text or ""), "x")
        for doc_id, text in texts.items()
    ]
    input_dir = write_tables(
        tmp_path,
        documents=[*input_rows, input_rows[5]],
        labels=[(doc_id, int(doc_id in toxic_ids)) for doc_id in range(10, 135)],
        benchmark=[(0, benchmark_item)],
    )

    docs, removed_by_stage = read_table(spark, input_dir, "documents"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs, input_dir))
        assert output_df.dtypes == docs.dtypes
        removed_by_stage[name] = {
            doc_id
            for (doc_id,) in rows(
                docs.select("doc_id").exceptAll(output_df.select("doc_id"))
            )
        }
        docs = output_df
    assert removed_by_stage == {
        "toxicity": toxic_ids,
        "near_duplicates": {5, 200, 201},
        "decontamination": {3},
        "pii": set(),
    }
    output_rows = rows(docs, "doc_id", "text", "n_chars")
    assert [doc_id for doc_id, text, _ in output_rows if text != texts[doc_id]] == [4]
    assert all(
        length == len(text) for _, text, length in output_rows if text is not None
    )
    assert rows(corpus_pipeline.encode(spark, docs, input_dir)) == [
        (doc_id, len(expected_ids(text)), expected_ids(text))
        for doc_id, text, _ in output_rows
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert rows(corpus_pipeline.run(spark, write_tables(tmp_path))) == []
