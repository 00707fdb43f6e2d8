"""Lines with and without quotes are split alike."""

from pyspark.sql import functions as F

from rulegrove.sources.records import split_record_line


def test_plain_lines_are_split_without_the_pattern(spark):
    lines = ["a,b", "", ",", "a,,b,", " a\n,b ", None, '"a,b",c', 'a"b,c', '"",x']
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string")
    assert [r[0] for r in df.orderBy("i").select(split_record_line("line")).collect()] == [
        ["a", "b"], [None], [None, None], ["a", None, "b", None], [" a\n", "b "], None, ["a,b", "c"], ['a"b', "c"], [None, "x"]]
    plain = df.where(~F.col("line").contains('"')).select(split_record_line("line").alias("fields"))
    assert "split(line" in plain._jdf.queryExecution().optimizedPlan().toString()
