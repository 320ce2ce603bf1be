"""Merge-on-read tables: each batch upserts by appending row versions, so writes scale with the batch size.

Readers select the latest version per key. Superseded versions are dropped when `Draft.append` compacts their parts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wardline.operators.picks import get_last_per_key
from wardline.sources.snapshots import Draft, Snapshot

# Optional internal metadata columns, hidden from readers.
WRITTEN_IN_COLUMN = "_written_in"
TOMBSTONE_COLUMN = "_withdrawn"


def append_versions(
    draft: Draft, table: str, df: DataFrame, keys: Sequence[str], order_by: str
) -> None:
    """Append row versions. The row with the highest `order_by` per key is current; ties must be exact duplicates."""
    draft.properties[f"latest:{table}"] = [list(keys), order_by]
    draft.append(
        table, df, compact=lambda stored_df: get_last_per_key(stored_df, keys, order_by)
    )


def read_current_rows(snapshot: Snapshot, table: str) -> DataFrame:
    """Read the current state of any stored table, excluding superseded versions and tombstones."""
    df = snapshot.read(table)
    if dedup_spec := snapshot.properties.get(f"latest:{table}"):
        df = get_last_per_key(df, *dedup_spec)
    return (
        df.filter(f"NOT {TOMBSTONE_COLUMN}") if TOMBSTONE_COLUMN in df.columns else df
    ).drop(WRITTEN_IN_COLUMN, TOMBSTONE_COLUMN)
