"""Pseudonymise PII across a corpus with a consistent one-to-one entity-to-surrogate mapping."""

from __future__ import annotations

import hashlib
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_if,
    explode,
    lit,
    sha2,
    size,
    struct,
    when,
    xxhash64,
)

from ordermill.llm.batches import map_slices, make_text_udf, text_or_empty
from ordermill.llm.joins import broadcast_if_small, unique_column_name
from ordermill.llm.pii.detection import find_mentions
from ordermill.llm.pii.names import FEMALE, MALE
from ordermill.llm.pii.surrogates import surrogate, match_original_format
from ordermill.operators.frames import union_all
from ordermill.storage.scratch import ScratchSpace, materialize

_ENTITY_KEY = ["kind", "value"]
_ATTEMPTS_PER_PASS = 8
_REWRITE_SCHEMA = (
    "struct<text:string,spans:array<struct<start:int,end:int,kind:string>>>"
)
_SPANS_TYPE = pa.list_(
    pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())])
)


def replace_personal_data(
    documents: DataFrame, key: bytes | None = None, spans_column: str | None = None
) -> DataFrame:
    """Replace names, contact details, identifying numbers and secrets in ``text`` with surrogates.

    Each entity maps to one surrogate across the corpus, which never collides with another
    surrogate or an original entity. Passing a ``key`` keeps surrogates stable across corpora,
    except on collisions. Otherwise the key is derived from all detected entities, which is only
    suitable for corpora with many entities. A given name keeps the gender indicated by the
    majority of its titles in the corpus. On a tie, or with no titles, gender is inferred from
    the name itself.

    ``spans_column`` adds or replaces a column with the ``start``, ``end`` and ``kind`` of each
    surrogate, using code point offsets into the new text. Texts without mentions, including null
    and empty texts, are unchanged. Texts are scanned in full regardless of length. All rows and
    columns are preserved, including duplicate rows.
    """
    with ScratchSpace(documents.sparkSession) as scratch:
        mentions = scratch.keep(_extract_entities(documents))
        entities = scratch.keep(
            mentions.groupBy(*_ENTITY_KEY).agg(_gender_by_majority())
        )
        key = key or _derive_key(entities)
        resolved = _resolve_collisions(entities, key, scratch)
        overrides = materialize(
            mentions.drop("gender")
            .join(resolved.where("attempt > 0 OR gender IS NOT NULL"), _ENTITY_KEY)
            .groupBy("text_hash")
            .agg(
                collect_set(struct(_entity_digest(), "attempt", "gender")).alias(
                    "rulings"
                )
            )
        )

    # Only texts with a colliding or titled entity need overrides, so the lookup table stays small.
    hash_col, overrides_col, result_col = (
        unique_column_name(documents, name) for name in ("hash", "told", "result")
    )
    lookup = broadcast_if_small(
        overrides.toDF(hash_col, overrides_col), size(overrides_col) * 96
    )
    joined = documents.join(lookup, xxhash64(text_or_empty()) == col(hash_col), "left")
    rewrite_udf = make_text_udf(
        documents.sparkSession, partial(_rewrite_texts, key), _REWRITE_SCHEMA
    )
    columns = {"text": coalesce(f"{result_col}.text", "text")}
    if spans_column:
        columns[spans_column] = col(f"{result_col}.spans")
    rewritten = joined.withColumn(
        result_col, rewrite_udf(text_or_empty(), overrides_col)
    )
    return rewritten.withColumns(columns).drop(hash_col, overrides_col, result_col)


def _extract_entities(documents: DataFrame) -> DataFrame:
    def extract_batch(batch: pa.RecordBatch) -> list:
        hashes = batch["text_hash"].to_pylist()
        distinct_mentions = {
            (hashes[row], mention.kind, mention.value, mention.gender)
            for row, _, mentions in find_mentions(batch["text"])
            for mention in mentions
        }
        return list(zip(*distinct_mentions)) or [[], [], [], []]

    texts = documents.select(text_or_empty().alias("text"))
    hashed = texts.withColumn("text_hash", xxhash64("text"))
    return map_slices(
        hashed,
        extract_batch,
        "text_hash long, kind string, value string, gender string",
    )


def _gender_by_majority() -> Column:
    female_count, male_count = (
        count_if(col("gender") == gender) for gender in (FEMALE, MALE)
    )
    return (
        when(female_count > male_count, FEMALE)
        .when(male_count > female_count, MALE)
        .alias("gender")
    )


def _derive_key(entities: DataFrame) -> bytes:
    checksums = entities.agg(
        *(bit_xor(xxhash64(lit(seed), *_ENTITY_KEY)) for seed in range(4))
    )
    return hashlib.sha256(repr(tuple(checksums.first())).encode()).digest()


def _resolve_collisions(
    entities: DataFrame, key: bytes, scratch: ScratchSpace
) -> DataFrame:
    """Return the ``attempt`` number that gives each entity a collision-free surrogate.

    In each pass, every unresolved entity selects its first available candidate. If several select
    the same one, the entity with the smallest value gets it and the others retry.
    """
    resolved = []
    unresolved = entities
    attempts = range(1)
    reserved = entities.select(*_ENTITY_KEY).toDF("kind", "surrogate")
    while not resolved or not unresolved.isEmpty():
        available = _generate_candidates(unresolved, key, attempts).join(
            reserved, ["kind", "surrogate"], "left_anti"
        )
        first_available = F.min(struct("attempt", "surrogate")).alias("claim")
        claims = available.groupBy(*_ENTITY_KEY, "gender").agg(first_available)
        winner = F.min(struct("value", "gender", "claim.attempt")).alias("winner")
        assignments = claims.groupBy("kind", "claim.surrogate").agg(winner)
        resolved.append(
            scratch.keep(assignments.select("kind", "surrogate", "winner.*"))
        )
        reserved = reserved.union(resolved[-1].select("kind", "surrogate"))
        unresolved = scratch.keep(
            unresolved.join(resolved[-1], _ENTITY_KEY, "left_anti")
        )
        attempts = range(attempts.stop, attempts.stop + _ATTEMPTS_PER_PASS)
    return union_all(resolved).drop("surrogate")


def _generate_candidates(entities: DataFrame, key: bytes, attempts: range) -> DataFrame:
    def add_surrogates(batch: pa.RecordBatch) -> list:
        rows = zip(*(column.to_pylist() for column in batch.columns))
        return [*batch.columns, [surrogate(key, *row) for row in rows]]

    entity_attempts = entities.select(
        *_ENTITY_KEY, explode(lit(list(attempts))).alias("attempt"), "gender"
    )
    schema = "kind string, value string, attempt int, gender string, surrogate string"
    return map_slices(entity_attempts, add_surrogates, schema)


def _entity_digest() -> Column:
    """Hash the entity key to keep plaintext PII out of data that outlives the scratch folder."""
    return sha2(concat_ws(":", *_ENTITY_KEY), 256).alias("digest")


def _rewrite_texts(key: bytes, texts: pa.Array, rulings: pa.Array) -> pa.StructArray:
    rewritten = [None] * len(texts)
    spans = [[] for _ in range(len(texts))]
    for row, text, mentions in find_mentions(texts):
        overrides = {
            r["digest"]: (r["attempt"], r["gender"]) for r in rulings[row].as_py() or ()
        }
        parts, cursor, shift = [], 0, 0
        for start, end, kind, value, _ in mentions:
            digest = hashlib.sha256(f"{kind}:{value}".encode()).hexdigest()
            attempt, gender = overrides.get(digest, (0, None))
            replacement = match_original_format(
                text[start:end], kind, surrogate(key, kind, value, attempt, gender)
            )
            parts += [text[cursor:start], replacement]
            spans[row].append((start + shift, start + shift + len(replacement), kind))
            cursor = end
            shift = shift + len(replacement) - (end - start)
        rewritten[row] = "".join(parts) + text[cursor:]
    columns = [pa.array(rewritten, pa.string()), pa.array(spans, _SPANS_TYPE)]
    return pa.StructArray.from_arrays(columns, ["text", "spans"])
