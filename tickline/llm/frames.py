"""Small helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickline.session import checkpointed


def extended(df: DataFrame, added: dict[str, str]) -> T.StructType:
    """Schema of ``df`` with ``added`` columns (name: type); every column may hold nulls."""
    fields = [T.StructField(f.name, f.dataType) for f in df.schema]
    return T.StructType(fields + [T.StructField(name, T.DataType.fromDDL(kind)) for name, kind in added.items()])


def without(df: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """``df`` less the columns that an operator is about to add, whatever their case."""
    return df.select(*[f"`{c}`" for c in df.columns if c.lower() not in names])


def identity(key: str, text: str) -> tuple[Column, Column]:
    """Columns ``name content`` that tell texts apart and are never null; only rows with one key and text share both."""
    return F.coalesce(F.col(key).cast("long"), F.lit(-1)).alias("name"), F.xxhash64(key, text).alias("content")


def packed(docs: DataFrame, *beside: Column) -> DataFrame:
    """``docs`` with each row whole in one column ``row``, so that columns ``beside`` it cannot clash with its own."""
    return docs.select(F.struct("*").alias("row"), *beside)


def meeting_parts(rows: DataFrame, group: list[str], member: str, most: int, crowded: DataFrame | None = None) -> DataFrame:
    """Spread large groups so that every two members still meet: adds ``own low high``.

    A group of up to ``most`` rows stays as it is, with ``low = high = 0``. A larger one is cut into
    parts by a hash of ``member``; each part gets a bucket (``low``, ``high``) with every part, so a bucket
    holds two parts at most. ``own`` is the part of a row. ``crowded``, if given, has all rows of the groups
    that may be large, which saves counting the others.
    """
    alone = {name: F.lit(0) for name in ("own", "low", "high")}
    large = checkpointed((rows if crowded is None else crowded).groupBy(*group).agg(F.count("*").alias("_rows")).where(F.col("_rows") > most))
    if large.isEmpty():
        return rows.withColumns(alone)
    parts = F.ceil(F.col("_rows") / most).cast("int")
    meets = F.transform(F.sequence(F.lit(0), parts - 1), lambda other: F.struct(
        F.least("own", other).alias("low"), F.greatest("own", other).alias("high")))
    spread = (rows.join(large, group).withColumn("own", F.pmod(F.xxhash64(member), parts).cast("int"))
              .withColumn("_meet", F.explode(meets)).withColumns({"low": F.col("_meet.low"), "high": F.col("_meet.high")}))
    return rows.join(large, group, "left_anti").withColumns(alone).unionByName(spread.drop("_rows", "_meet"))
