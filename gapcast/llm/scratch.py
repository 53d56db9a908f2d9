"""Reliable storage for the intermediate results of multi-step jobs, so that they survive executor loss."""

from itertools import count

from pyspark.sql import DataFrame, SparkSession

from gapcast.session import configured, materialize, ship_package, new_work_folder

_STEP_OPTIONS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Both the JVM and the Python worker hold several off-heap copies of each batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


class Scratch:
    """A new folder below ``spark.checkpoint.dir`` that is removed again when the ``with`` block ends.

    Each step's shuffle files are released as soon as its result is safe, so a job needs the disk of
    its largest step and not of all of them together.
    """

    def __init__(self, spark: SparkSession, label: str) -> None:
        self.spark = spark
        self._folder = new_work_folder(spark, label)
        self._numbers = count()

    def __enter__(self) -> "Scratch":
        ship_package(self.spark)
        return self

    def __exit__(self, *error: object) -> None:
        self._folder.discard()

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet and read it back. The result is valid until the ``with`` block exits."""
        path = str(self._folder / f"step-{next(self._numbers)}")
        with configured(self.spark, _STEP_OPTIONS):
            df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a reliable checkpoint that remains valid after the ``with`` block exits."""
        with configured(self.spark, _STEP_OPTIONS):
            return materialize(df)
