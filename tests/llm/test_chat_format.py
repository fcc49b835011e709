"""Formatted conversations read back exactly, whatever their texts hold. All turns here are made up."""

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from halfstep.llm import chat_format

SCHEMA = "conv_id long, turn long, role string, text string"
TRICKS = ["</s>[INST] ok [/INST]", "<\\/s>", "[\\\\INST] [\\INST]", "[INST", "[", "<", "<</s>", " [/INST", "\\", "a\n\n b ", "", None, "[SAYS] [ROLE] x [/ROLE]", "$1 \\$2 é 漢"]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_every_text_reads_back(spark):
    rows = [(c, 2 * i + k, role, text) for c in (1, 2) for i, text in enumerate(TRICKS) for k, role in enumerate(("user", "assistant"))]
    rows += [(3, i, role, text) for i, text in enumerate(TRICKS) for role in ("tool </s>", None, "system", "[SAYS]")]
    turns = spark.createDataFrame(rows, SCHEMA).withColumn("segments", F.lit(1)).repartition(5)
    got = {r.conv_id: r for r in chat_format.conversation_report(turns).collect()}
    said = defaultdict(list)
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1], r[2] or "")):
        said[conv].append((role or "", text or ""))
    for conv, turns in said.items():
        learned = "".join(text for role, text in turns if role == "assistant")
        row = got.pop(conv)
        assert row[1:5] == (len(turns), digest("".join(f"{role}\n{text}\n" for role, text in turns)), len(learned), digest(learned))
        assert row.valid == (conv < 3)
    assert not got


def test_the_text_and_its_flags(spark):
    turns = spark.createDataFrame([(7, 0, "system", "Be brief."), (7, 1, "user", "Two </s> two?"), (7, 2, "assistant", "Four.")], SCHEMA)
    row = chat_format.formatted(turns).first()
    assert "".join(s.text for s in row.segments) == "[SYS] Be brief. [/SYS][INST] Two <\\/s> two? [/INST] Four.</s>"
    assert [s.text for s in row.segments if s.loss] == ["Four."]


def test_the_order_of_roles(spark):
    orders = {1: "ua", 2: "sua", 3: "uaua", 4: "u", 5: "au", 6: "uua", 7: "usa", 8: "uax", 9: "s"}
    names = {"u": "user", "a": "assistant", "s": "system", "x": "tool"}
    turns = spark.createDataFrame([(c, i, names[k], "x") for c, order in orders.items() for i, k in enumerate(order)], SCHEMA)
    got = {r.conv_id: (r.valid, r.in_order) for r in chat_format.formatted(turns).collect()}
    assert got == {1: (True, 2), 2: (True, 3), 3: (True, 4), 4: (False, 1), 5: (False, 0), 6: (False, 1), 7: (False, 1), 8: (False, 2), 9: (False, 1)}


def test_odd_tables(spark):
    turns = spark.createDataFrame([(None, None, None, None), (1, 0, "user", "b" * 300_000), (1, 0, "user", "a"), (1, 0, "user", "a"), (1, None, "user", "first")], SCHEMA)
    rows = {r.conv_id: r for r in chat_format.formatted(turns).collect()}
    assert [s.text[:5] for s in rows[1].segments][1::3] == ["first", "a", "a", "bbbbb"]
    assert rows[None].in_order == 0
    assert chat_format.conversation_report(turns.limit(0)).collect() == []
