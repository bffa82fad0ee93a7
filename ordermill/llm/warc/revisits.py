"""Join revisit records, which have no payload, to their original responses."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct

from ordermill.llm.joins import unique_column_name
from ordermill.llm.warc.records import RESPONSE, REVISIT
from ordermill.storage.scratch import materialize

# Join keys as (revisit columns, response columns), most reliable first.
_REFERENCE_JOIN_KEYS = (
    (["refers_to_record"], ["record_id"]),
    (["payload_digest"], ["payload_digest"]),
    (["refers_to_url", "refers_to_time"], ["url", "fetched_at"]),
)
_PAYLOAD_COLUMNS = ("payload_digest", "payload_bytes", "payload")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return all ``records``, filling in each revisit's payload columns from its original.

    The original response is matched by record id, then by digest, then by URL and timestamp. Ties
    are broken by lowest ``page_id``, then earliest timestamp. ``refers_to`` is added or replaced
    with the original's ``page_id``. Unmatched revisits keep their nulls. Duplicate rows and other
    columns pass through.
    """
    records = materialize(records.drop("refers_to"))
    original_id_col, original_col = (
        unique_column_name(records, name) for name in ("original_id", "original")
    )
    is_revisit = col("record_type").eqNullSafe(REVISIT)
    responses = records.where(col("record_type") == RESPONSE)
    revisits = _resolve_original_ids(
        records.where(is_revisit), responses, original_id_col
    )

    payload_cols = [name for name in _PAYLOAD_COLUMNS if name in records.columns]
    originals = materialize(
        responses.withColumnRenamed("record_id", original_id_col)
        .join(revisits.select(original_id_col).distinct(), original_id_col, "left_semi")
        .groupBy(original_id_col)
        .agg(F.min(struct("page_id", *payload_cols)).alias(original_col))
    )
    resolved = (
        revisits.join(originals, original_id_col, "left")
        .withColumns(
            {name: coalesce(f"{original_col}.{name}", name) for name in payload_cols}
        )
        .select(*records.columns, col(f"{original_col}.page_id").alias("refers_to"))
    )
    return records.where(~is_revisit).unionByName(resolved, allowMissingColumns=True)


def _resolve_original_ids(
    revisits: DataFrame, responses: DataFrame, output_col: str
) -> DataFrame:
    """Try each join key in turn on the unresolved revisits. Only header columns are joined."""
    sort_key = struct(col("page_id").isNull(), "page_id", "fetched_at", "record_id")
    revisits = revisits.withColumn(output_col, lit(None).cast("string"))
    for revisit_keys, response_keys in _REFERENCE_JOIN_KEYS:
        needs_lookup = reduce(and_, map(isnotnull, revisit_keys), isnull(output_col))
        pending_df = revisits.where(needs_lookup).drop(output_col)
        if pending_df.isEmpty():
            continue
        lookup_df = (
            responses.groupBy(response_keys)
            .agg(F.min(sort_key)["record_id"])
            .toDF(*revisit_keys, output_col)
        )
        joined_df = pending_df.join(materialize(lookup_df), revisit_keys, "left")
        revisits = materialize(joined_df.unionByName(revisits.where(~needs_lookup)))
    return revisits
