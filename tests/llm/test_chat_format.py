"""Layouts become the same turns, and formatted texts can be read back exactly."""

import json

import pytest
from pyspark.sql import functions as F

from tillroll.llm.chat_format import (CONTROL, canonical_turns, format_digests, format_records,
                                      read_trained, read_turns, records_from_rows)

# Made-up chat turns in every layout the formatter knows, and some it doesn't.
SAID = [("system", "be brief"), ("user", "q"), ("assistant", "a")]
LAYOUTS = {
    json.dumps({"messages": [{"role": r, "content": t} for r, t in SAID]}): SAID,
    json.dumps({"id": 7, "conversations": [{"from": f, "value": t} for f, (_, t) in
                                           zip(["system", "human", "gpt"], SAID)]}): SAID,
    '{"system": "be brief", "prompt": "q", "response": "a"}': SAID,
    '{"prompt": "q", "completion": "a"}': SAID[1:],
    '{"instruction": "add", "input": "1 2", "output": 3}': [("user", "add\n\n1 2"), ("assistant", "3")],
    '{"instruction": "add", "input": null, "output": "x"}': [("user", "add"), ("assistant", "x")],
    '{"question": "q", "answer": "a"}': SAID[1:],
    '{"messages": []}': [], '{"messages": null}': [],
    '{"messages": [{"role": null, "content": "q"}]}': [("", "q")],
    '{"title": "no layout"}': None, "[]": None, "broken": None,
}


def test_every_layout_gives_canonical_turns(spark):
    rows = spark.createDataFrame([(k,) for k in LAYOUTS], "j string")
    got = rows.select("j", canonical_turns(F.try_parse_json("j")).alias("t")).collect()
    assert {r.j: r.t and [tuple(t) for t in r.t] if r.t else r.t for r in got} == LAYOUTS


@pytest.fixture(scope="module")
def turns():
    # Made up for the test: control strings, already escaped ones, and pieces of them at the edges.
    odd = [*CONTROL, *(c[0] + "\\" * n + c[1:] for c in CONTROL for n in (1, 2)), "<", "[", "\\", "<\\",
           "|im_end|>", "<<|im_end|>>", "$1 \\1", "", None, "é\U0001f600\n", "long " * 20_000]
    return [(1, i, ("user", "assistant", "<|im_sep|>", None)[i % 4], a) for i, a in enumerate(odd)] + [
        (2, None, "assistant", "late"), (2, 0, "user", "first"), (2, 0, "user", "first")]


def test_formatted_text_reads_back(spark, turns):
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    done = format_records(records_from_rows(rows).withColumn("loss", F.lit(1)))
    got = {r.conv_id: r for r in done.select(
        "conv_id", read_turns(F.col("formatted")).alias("t"), "formatted", "loss",
        read_trained(F.col("formatted"), F.col("loss")).alias("trained")).collect()}
    want = [(r or "", t or "") for _, _, r, t in turns]
    assert [tuple(t) for t in got[1].t] == want[:-3]
    assert [t.text for t in got[2].t] == ["first", "first", "late"]
    assert got[1].trained == "".join(t for r, t in want[:-3] if r == "assistant")
    assert sum(sum(run) for run in got[1].loss) == len(got[1].formatted)
    assert format_digests(rows.limit(0)).count() == 0
