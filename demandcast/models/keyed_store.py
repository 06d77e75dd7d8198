"""A store for large numbers of small models, saved and loaded in bulk by key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.models.store import LONGEST_KEY
from demandcast.operators.skew import salted_join
from demandcast.sources.table import Table

_VALID_KEY_SQL = f"coalesce(length(model_key) <= {LONGEST_KEY}, false)"
_STORED = "stored"


def _insert_new_rows(table: Table, df: DataFrame, key_col: str) -> None:
    if table.exists():
        df = df.join(table.read(), key_col, "left_anti")
        if df.isEmpty():
            return
    table.append(df)


class KeyedModelStore:
    """An insert-only table with one model per ``model_key``, plus a table of rejected save requests.

    Keys are matched exactly. Model payloads are stored as is, without validation.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.models = Table(spark, folder, "models_by_key")
        self.refused = Table(spark, folder, "refused_models")

    def save(self, requests_df: DataFrame) -> None:
        """Insert the earliest request for each new key, by ``saved_at`` then ``model_id``. Replays are idempotent."""
        payload = F.struct(
            *[name for name in requests_df.columns if name != "model_key"]
        )
        earliest_df = (
            requests_df.filter(_VALID_KEY_SQL)
            .groupBy("model_key")
            .agg(F.min_by(payload, F.struct("saved_at", "model_id")).alias("request"))
            .select("model_key", "request.*")
        )
        _insert_new_rows(self.models, earliest_df, "model_key")
        rejected_df = (
            self.outcomes(requests_df).filter(F.col("status") != _STORED).drop("loaded")
        )
        _insert_new_rows(self.refused, rejected_df, "model_id")

    def load(self, keys_df: DataFrame, unique: str) -> DataFrame:
        """Add a ``loaded`` column with the stored model for each row's ``model_key``, or null if there is none.

        ``unique`` names a column that uniquely identifies the input rows.
        """
        models_df = self.models.read().selectExpr(
            "model_key", "struct(* EXCEPT (model_key)) AS loaded"
        )
        return salted_join(keys_df, models_df, ["model_key"], unique)

    def outcomes(self, requests_df: DataFrame) -> DataFrame:
        """Join saved requests to the model stored for their key and add ``status``: stored, duplicate_key or bad_key."""
        status_sql = f"""CASE WHEN NOT {_VALID_KEY_SQL} THEN 'bad_key'
                          WHEN loaded.model_id = model_id THEN '{_STORED}'
                          ELSE 'duplicate_key' END"""
        return self.load(requests_df, unique="model_id").withColumn(
            "status", F.expr(status_sql)
        )
