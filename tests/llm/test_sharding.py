"""Shards of rows that are odd: clashing column names, repeated rows, NULLs."""
from rulegrove.llm import sharding


def test_columns_of_the_input_may_have_the_names_of_the_result(spark):
    rows = spark.createDataFrame([(i // 2, None if i % 5 == 0 else i % 3, f"p{i % 4}", -1, {"a b": i}) for i in range(22)],
                                 "doc_id long, shard long, place string, slot long, `more: of it` map<string, int>")
    found = sharding.shard_rows(rows, ["shard", "place"], "doc_id", shards=4)
    assert sorted(found.columns) == sorted(rows.columns)
    found = found.collect()
    slots = [sorted(r.slot for r in found if r.shard == s) for s in range(4)]
    assert sorted(map(len, slots)) == [5, 5, 6, 6] and all(s == list(range(len(s))) for s in slots)
    assert sorted(r["more: of it"]["a b"] for r in found) == list(range(22))
    assert {r.place for r in found} == {"p0", "p1", "p2", "p3"}
