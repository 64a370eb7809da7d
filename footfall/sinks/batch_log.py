"""An append-only sink for ``foreachBatch``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.files import HadoopFileSystem
from footfall.session import create_empty_df


class BatchLog:
    """A Parquet table with one directory per micro-batch, so replaying a batch is idempotent."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str | StructType
    ) -> None:
        self.path = path
        self._spark = spark
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._files = HadoopFileSystem(spark)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` as the batch's output, overwriting any previous attempt."""
        columns = [F.col(field.name).cast(field.dataType) for field in self._schema]
        df.select(*columns).write.mode("overwrite").parquet(self._folder(batch_id))

    def write_nothing(self, batch_id: int) -> None:
        """Record an empty batch. This is a no-op unless a previous attempt wrote output."""
        if self._files.exists(self._folder(batch_id)):
            self.write(create_empty_df(self._spark, self._schema), batch_id)

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Read the given batch, or all batches by default."""
        path = self.path if batch_id is None else self._folder(batch_id)
        if not self._files.exists(path):
            return create_empty_df(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(
            path, recursiveFileLookup=True
        )

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={batch_id}"
