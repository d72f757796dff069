"""Track the latest version of each key in a stream as a changelog of inserts and retractions.

Functions that run on executors are pickled by value, so they must not depend on the rest of the package.
"""

import sys
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_VERSION_COLUMNS = ["arrival", "row_id", "value"]


def _deduplicate_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    return (
        batch.sort_values(_VERSION_COLUMNS).drop_duplicates("key", keep="last")
        for batch in batches
    )


def _upsert_versions(
    _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Upsert incoming versions into one bucket's state, vectorized across keys, and yield the changes."""
    existing = (
        [pa.ipc.deserialize_pandas(bytes(state.get[0])).assign(held=1)]
        if state.exists
        else []
    )
    incoming = (batch.drop(columns="bucket").assign(held=0) for batch in batches)
    versions = pd.concat([*existing, *incoming], ignore_index=True).sort_values(
        [*_VERSION_COLUMNS, "held"]
    )
    is_latest = ~versions.duplicated("key", keep="last")
    deltas = versions.assign(step=is_latest.astype("int64") - versions["held"])
    changes = deltas.loc[deltas["step"] != 0, ["value", "step"]]
    if len(changes):
        latest = versions[is_latest].drop(columns="held")
        state.update(
            (bytearray(pa.ipc.serialize_pandas(latest, preserve_index=False)),)
        )
        yield changes


def build_latest_changelog(versions_df: DataFrame, num_buckets: int) -> DataFrame:
    """Return a ``(value, step)`` changelog: 1 when a value becomes its key's latest, -1 when it is superseded.

    ``versions_df`` has ``row_id`` and the string columns ``key``, ``arrival`` and ``value``. Versions are ordered by
    ``arrival``, then ``row_id``. State holds one version per key across ``num_buckets`` hash buckets; this count must
    never change for a query. A micro-batch loads only the buckets its keys hash to, with one Python call per bucket.
    Rows are first deduplicated map-side, so hot keys send few versions through the shuffle.
    """
    deduplicated_df = versions_df.mapInPandas(_deduplicate_batches, versions_df.schema)
    bucketed_df = deduplicated_df.withColumn(
        "bucket", pmod(xxhash64("key"), lit(num_buckets))
    )
    return bucketed_df.groupBy("bucket").applyInPandasWithState(
        _upsert_versions,
        "value string, step long",
        "versions binary",
        "append",
        GroupStateTimeout.NoTimeout,
    )
