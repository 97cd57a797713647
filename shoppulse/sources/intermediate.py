"""Intermediate results kept as tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shoppulse.session import fresh_job_dir

# Folders that this process has written, the only ones it may delete.
_written: set[str] = set()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back, which cuts its lineage."""
    path = fresh_job_dir(df.sparkSession, name)
    df.write.parquet(path)
    _written.add(path.rsplit("/", 1)[1])
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(table: DataFrame) -> None:
    """Delete the files of a table that ``stored`` returned, once nothing reads it any more."""
    jvm = table.sparkSession._jvm
    for folder in {file.rsplit("/", 1)[0] for file in table.inputFiles()}:
        if folder.rsplit("/", 1)[1] in _written:
            path = jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(table.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
