"""Intermediate tables of one job in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import run_dir


class Scratch:
    """Writes the intermediate tables of a job below the shared checkpoint folder.

    A written table cuts the lineage: a lost executor costs its own tasks, not
    the job's history.  ``drop`` removes a table that this object wrote and that
    nothing reads any more.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.base, self._paths = spark, run_dir(spark, job), {}

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.base}/{len(self._paths):03d}-{name}"
        df.write.parquet(path)
        self._paths[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self._paths[name])
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
