"""Helpers for object keys of the form ``<zone>/<dataset>/<any/sub/folders>/<name>.csv``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    regexp_replace,
    replace,
    split_part,
    substr,
    substring_index,
    url_decode,
)

from ordermill.datasets import DATASETS

# Data lake zones, named after their top-level folders.
STAGING = "staging"
RAW = "raw"
REJECTED = "rejected"
ARCHIVE = "archive"


def is_staged_csv(path: Column) -> Column:
    """Check whether a path is a ``.csv`` file anywhere under a dataset's staging folder."""
    in_dataset_folder = lit(False)
    for dataset in DATASETS:
        in_dataset_folder |= path.startswith(f"{STAGING}/{dataset.name}/")
    return in_dataset_folder & path.endswith(".csv")


def extract_dataset(path: Column) -> Column:
    return split_part(path, lit("/"), lit(2))


def file_name(path: Column) -> Column:
    return substring_index(path, "/", -1)


def change_zone(path: Column, source_zone: str, target_zone: str) -> Column:
    """Replace only the zone prefix, so that files with the same name never collide."""
    return regexp_replace(path, rf"\A{source_zone}/", f"{target_zone}/")


def relative_path(uri: Column, root: str) -> Column:
    """Decode a file URI reported by Spark and make it relative to the absolute path ``root``."""
    path = regexp_replace(uri, r"\A[\w+.-]+:(?://[^/]*)?", "")
    decoded = url_decode(replace(path, lit("+"), lit("%2B")))
    return substr(decoded, lit(len(root.rstrip("/")) + 2))
