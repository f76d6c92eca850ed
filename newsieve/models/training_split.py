"""Train/dev/test split metadata, saved with a model so that evaluation uses the same split."""

from __future__ import annotations

import json
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsieve.constants import ARTICLE_KEY, SPLITS
from newsieve.operators.splits import SplitSizes
from newsieve.sources import files
from newsieve.sources.store import get_latest_version_path

FILE_NAME = "training_split.json"

ROW_HASH = "row_hash"


def with_row_hash(articles: DataFrame) -> DataFrame:
    """Add a row hash if absent, so the fingerprint can be computed without the text column."""
    if ROW_HASH in articles.columns:
        return articles
    return articles.withColumn(ROW_HASH, F.xxhash64(*ARTICLE_KEY, "split", "combined"))


class TrainingSplit(NamedTuple):
    """The sizes needed to reproduce a split, and a hash of its keys, texts and assignments."""

    sizes: SplitSizes
    fingerprint: str

    @classmethod
    def of(cls, articles: DataFrame, sizes: SplitSizes | None = None) -> TrainingSplit:
        """Compute the metadata for articles split by `sizes`, or proportionally if it is None."""
        hash_sum_expr = F.sum(F.col(ROW_HASH).cast("decimal(20)"))
        count_exprs = (F.count_if(F.col("split") == split) for split in SPLITS)
        hash_sum, *split_counts = (
            with_row_hash(articles).agg(hash_sum_expr, *count_exprs).first()
        )
        sizes = sizes or SplitSizes(*(count // 2 for count in split_counts))
        return cls(sizes, f"{int(hash_sum or 0) % 2**64:016x}")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> TrainingSplit | None:
        """Load the split saved in `folder`, or None if absent, as for externally trained models."""
        path = f"{get_latest_version_path(spark, folder)}/{FILE_NAME}"
        if not files.exists(spark, path):
            return None
        payload = json.loads(files.read_bytes(spark, path))
        return cls(SplitSizes(**payload["sizes"]), payload["fingerprint"])

    def write(self, spark: SparkSession, path: str) -> None:
        """Write the split metadata to the in-progress model version at `path`."""
        payload = {"sizes": self.sizes._asdict(), "fingerprint": self.fingerprint}
        files.write_bytes(spark, f"{path}/{FILE_NAME}", json.dumps(payload).encode())
