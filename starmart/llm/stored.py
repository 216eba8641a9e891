"""Results that several later steps read, written once to the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmart.session import fresh_workspace


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write `df` as Parquet under the session's checkpoint folder and read it back.

    Lineage ends at the files, so a lost executor never repeats the work before them.
    """
    path = fresh_workspace(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
