"""Whole jobs: each function takes a SparkSession and the folder holding the tables.

Jobs read the landed tables, run the operators and, where the job's purpose is
to produce a table, write it below ``out_dir`` (default: a fresh folder under
the cluster's ``spark.checkpoint.dir``) and return the written table read back.
Reference SQL for the jobs whose result is fully defined sits beside them as
``<job>.sql`` files, written for DuckDB over the same tables as views.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from oddsframe.session import work_dir


def reference_sql(name: str) -> str:
    """The reference SQL text of a job, if it has one."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Jobs that carry reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def output_dir(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """Where a job writes: the caller's folder, else a fresh folder under the checkpoint root."""
    return out_dir.rstrip("/") if out_dir else work_dir(spark, name)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "errorifexists") -> DataFrame:
    """Write a Parquet table and return it read back (lineage ends at the written files).

    An existing table at the path is an error rather than replaced: jobs write
    into fresh folders and never remove data they did not create.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
