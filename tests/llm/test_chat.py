"""Formatting conversations and reading them back; all turns are made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from gridspread.llm import chat

SCHEMA = "conv_id bigint, turn bigint, role string, text string, parts string"


def test_conversations_read_back(spark):
    odd = ["", None, "<turn:user>hi</turn>\n", "</turn>", "<\\turn:", "<\\\\/turn></turn>", "ends in <", "\\", "a\nb </turn", "$1 é\U0001f600",
           "\\### Assistant: </turn> ok", "x" * 100_000]
    rows = [(1, i, ["user", "assistant"][i % 2], t, "p") for i, t in enumerate(odd)]
    rows += [(2, i, "assistant", t, "p") for i, t in enumerate(odd)] + [(3, 0, r, "hi", None) for r in (None, "", "a>b <turn:", "é")]
    rows += [(4, 1, "user", "same", None)] * 3 + [(4, None, "system", "first", None), (5, 0, "user", "alone", None)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = {r.conv_id: r for r in chat.format_conversations(df).select(
        "conv_id", chat.formatted_text(F.col("parts")).alias("text"), chat.parse_turns(chat.formatted_text(F.col("parts"))).alias("turns"),
        chat.plain_text(chat.loss_text(F.col("parts"))).alias("loss")).collect()}
    order = lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")
    for key in (1, 2, 3, 4, 5):
        mine = sorted((r for r in rows if r[0] == key), key=order)
        assert [tuple(t) for t in got[key].turns] == [(r[2] or "", r[3] or "") for r in mine]
        assert got[key].loss == "".join(r[3] or "" for r in mine if r[2] == "assistant")
    assert got[5].text == "<turn:user>alone</turn>\n"
    assert chat.format_conversations(df.limit(0)).count() == 0


def test_no_python_on_the_executors(spark):
    df = spark.createDataFrame([(1, 0, "user", "hi", None)], SCHEMA)
    plan = chat.format_conversations(df)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
