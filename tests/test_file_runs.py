"""The program from text files to text files, each run continuing from the last one's output."""

import random

import pytest

from bruteforce import SURVEY_FIELDS, frequent, parse_spec, prepare_record, rules
from rulegrove.plans.files import run_files, written_lines
from rulegrove.session import new_output_dir

SPEC = ["Delete", "Integer,young:<-30,old:>-29", "Alphanumeric,m,f", *["Delete"] * 7, "Alphanumeric,inc_low,inc_high"]


def delivery(seed, n):
    """Made-up record lines, some of them broken on purpose."""
    rng = random.Random(seed)
    lines = []
    for _ in range(n):
        fields = [f"r{rng.randrange(9)}", str(rng.randrange(15, 60)), rng.choice(["m", "f", "?"]), *["x"] * 7, rng.choice(["inc_low", "inc_high"])]
        lines.append(",".join(fields if rng.random() < 0.9 else fields[:4]))
    return lines


def write_lines(spark, lines, name):
    path = new_output_dir(spark, name)
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(path)
    return path


def test_runs_continue_from_their_own_files(spark):
    spec = write_lines(spark, SPEC, "spec")
    earlier = write_lines(spark, ["young,m\t7", "m,young\t2", "gone\t1", "no support", ""], "earlier")
    state = {("m", "young"): 9, ("gone",): 1}
    parsed = parse_spec(list(enumerate(SPEC, 1)))
    for seed, size in enumerate([60, 0, 40]):
        lines = delivery(seed, size)
        out = new_output_dir(spark, "run")
        run_files(spark, spec, write_lines(spark, lines, "records"), earlier, out,
                  min_support=2, merged_min_support=3, min_confidence=0.5)
        prepared = set()
        for line in lines:
            fields = line.split(",")
            if len(fields) == len(SURVEY_FIELDS):
                values, _ = prepare_record(parsed, dict(zip(SURVEY_FIELDS, fields)))
                prepared |= {tuple(values)} if values else set()
        if prepared:
            mined = frequent(prepared, 2)
            sums = {x: state.get(x, 0) + mined.get(x, 0) for x in {*state, *mined}}
            state = {x: n for x, n in sums.items() if n >= 3}
        written = {"itemset": [], "rule": []}
        for r in written_lines(spark, out).collect():
            written[r.kind].append(r.value)
        assert sorted(written["itemset"]) == sorted(f"{','.join(x)}\t{n}" for x, n in state.items())
        found = {r.split("\t")[0]: float(r.split("\t")[1]) for r in written["rule"]}
        assert found == {f"{{{','.join(a)}}}--->{{{','.join(c)}}}": v for (a, c), v in rules(state, 0.5).items()}
        bad = spark.read.parquet(f"{out}/quarantine/records").count()
        assert bad == sum(prepare_record(parsed, dict(zip(SURVEY_FIELDS, x.split(","))))[0] is None if x.count(",") == 10 else True for x in lines)
        assert spark.read.parquet(f"{out}/quarantine/itemsets").count() == (2 if seed == 0 else 0)
        earlier = f"{out}/itemsets"
    with pytest.raises(Exception, match="(?i)exists"):
        run_files(spark, spec, write_lines(spark, [], "none"), earlier, out, min_support="0.02", merged_min_support=3, min_confidence=0.5)
