"""Export lines are split once, whatever is then tested."""

from rulegrove.functions.spec import ColumnSpec
from rulegrove.plans.records import prepared_record_lines, rejected_lines
from rulegrove.plans.tables import SURVEY_FIELDS


def test_a_line_is_split_once(spark):
    spec = ColumnSpec.from_lines("made_up", [(i, "Alphanumeric,a,b") for i in range(1, 12)], SURVEY_FIELDS)
    rows = [(1, 1, "f", 1, ",".join("ab" * 5 + "a")), (2, 1, "f", 2, "a,b"), (3, 1, "f", 3, ",".join("c" * 11)), (4, 1, "f", 4, None)]
    lines = spark.createDataFrame(rows, "line_id bigint, batch_no int, file_name string, line_no int, line string")
    prepared, rejected = prepared_record_lines(lines, spec), rejected_lines(lines, spec)
    assert [r.row_values for r in prepared.collect()] == [list("ab" * 5 + "a")]
    assert {r.line_id: r.reason for r in rejected.collect()} == {2: "width", 3: "invalid", 4: "empty"}
    for frame in (prepared, rejected):
        assert frame._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all") == 1
