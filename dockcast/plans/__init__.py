"""Batch jobs. Each reads its input paths, composes operators, writes tables and returns its main output, read back.

Rerunning a job with the same ``run_id`` skips the writes that it has already completed.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lit, md5

from dockcast.schemas import STATION_GROUP_KEYS, POOLED_GROUP_KEYS


def get_group_keys(pooled: bool) -> tuple[str, ...]:
    return POOLED_GROUP_KEYS if pooled else STATION_GROUP_KEYS


def get_scope_name(pooled: bool) -> str:
    return "pooled" if pooled else "station"


def run_id_for(label: str, name_column: str) -> Column:
    """Return a deterministic run ID derived from the write's ``label`` and the model name in ``name_column``."""
    return md5(concat_ws("/", lit(label), name_column))
