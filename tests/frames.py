"""Small frames in, plain Python values out."""


def baskets_frame(spark, rows):
    """Baskets from item lists (items kept as given, then made distinct)."""
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(list(r),) for r in rows], "items array<string>")
    return df.select(F.array_sort(F.array_distinct("items")).alias("items"))


def as_dict(df, key="items", value="support"):
    return {tuple(r[key]) if isinstance(r[key], list) else r[key]: r[value] for r in df.collect()}
