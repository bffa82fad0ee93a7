"""Convert raw documents to token ids: filter, deduplicate, decontaminate, pseudonymise and encode.

Each stage takes a Spark session, the previous stage's output and the data directory, which also
contains ``labels`` and ``benchmark``. All stages except the last preserve the input columns.
Null and empty texts are kept, long texts are never truncated, and empty input yields empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from ordermill.llm import queries
from ordermill.llm.decontamination import drop_contaminated
from ordermill.llm.jaccard.join import JaccardJoin
from ordermill.llm.pii.replacement import replace_personal_data
from ordermill.llm.tokens.byte_bpe import ByteBpe
from ordermill.llm.toxicity.model import drop_toxic
from ordermill.session import build_session
from ordermill.storage.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table."""
    return drop_toxic(docs, queries.fit_toxicity_model(spark, data_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop exact duplicates, near duplicates and repeated rows, keeping the lowest id per group."""
    return JaccardJoin(docs).drop_duplicates()


def remove_contaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table."""
    return drop_contaminated(docs, queries.read_table(spark, data_dir, "benchmark"))


def pseudonymise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace PII with surrogate values and recompute ``n_chars`` if present."""
    replaced = replace_personal_data(docs, queries.get_surrogate_key(spark))
    if "n_chars" not in docs.columns:
        return replaced
    return replaced.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``token_ids``, verified by round-trip decoding."""
    return ByteBpe(
        spark, queries.get_tokenizer_path(queries.RANK_FILE)
    ).encode_verified(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("pii", pseudonymise),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet."""
    docs = queries.read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs


def main() -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="the folder with documents, labels and benchmark")
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
