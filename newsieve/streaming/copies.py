"""Stream deduplication."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_by_id(stream_df: DataFrame, id_column: str) -> DataFrame:
    """Keep the first row for each non-null ID, however late its duplicates arrive.

    Spark's stateful deduplication shuffles all rows for an ID to one task without a map-side
    combine. Each Arrow batch is therefore deduplicated first, so that a hot key doesn't cause skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[id_column], return_index=True)[1])

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [id_column]
    )
