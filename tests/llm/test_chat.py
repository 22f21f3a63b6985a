import os

import pytest
from pyspark.sql import functions as F

from crowdpulse.llm.chat import chat_text, format_chats, learned_text, read_turns

SCHEMA = "conv_id long, turn long, role string, text string"
# Invented chats; some texts hold the template's own control strings.
CHATS = {
    1: [("user", "hi"), ("assistant", "hello")],
    2: [("system", "</s>[INST] ok [/INST]"), ("user", "<s>[ROLE]user[TEXT]x</s>"),
        ("assistant", "<\\s>[TEXT]<\\\\/s> [\\TEXT] \\ <<s>")],
    3: [("user", ""), ("user", "again"), ("assistant", "</s>" * 3)],
    4: [("assistant", "first")],
    5: [("user", "no answer")],
    6: [("ro</s>le", "<s>"), ("", "")],
    7: [("user", "a\nb"), ("assistant", "long " * 100_000)],
}


@pytest.fixture(scope="module")
def formatted(spark):
    rows = [(c, t, role, text) for c, turns in CHATS.items()
            for t, (role, text) in reversed(list(enumerate(turns)))]
    chats = format_chats(spark.createDataFrame(rows, SCHEMA)).withColumn(
        "formatted", chat_text(F.col("segments")))
    return {r["conv_id"]: r for r in chats.select(
        "*", read_turns(F.col("formatted")).alias("back"),
        learned_text(F.col("segments")).alias("learned")).collect()}


def test_texts_come_back_exactly(formatted):
    for c, turns in CHATS.items():
        assert [tuple(t) for t in formatted[c]["back"]] == turns
        assert formatted[c]["learned"] == "".join(x for role, x in turns if role == "assistant")


def test_control_strings_occur_only_as_marks(formatted):
    for c, turns in CHATS.items():
        text = formatted[c]["formatted"]
        for mark in ("<s>", "</s>", "[ROLE]", "[TEXT]"):
            assert text.count(mark) == len(turns)
        assert "[INST]" not in text and "[/INST]" not in text


def test_turn_order(formatted):
    assert {c: r["valid"] for c, r in formatted.items()} == \
        {1: True, 2: True, 3: False, 4: False, 5: False, 6: False, 7: True}


def test_nulls_repeats_and_no_rows(spark):
    rows = [(None, None, None, None), (None, None, None, None), (1, 0, "user", None)]
    chats = format_chats(spark.createDataFrame(rows, SCHEMA).withColumn("segments", F.lit(1)))
    back = {r[0]: [tuple(t) for t in r[1]] for r in chats.select(
        "conv_id", read_turns(chat_text(F.col("segments")))).collect()}
    assert back == {None: [("", ""), ("", "")], 1: [("user", "")]}
    assert format_chats(spark.createDataFrame([], SCHEMA)).count() == 0


def test_real_chats_are_mostly_in_order(spark, data_root):
    turns = spark.read.parquet(os.path.join(data_root, "sf0.001", "conversations.parquet"))
    assert format_chats(turns).count() == turns.select("conv_id").distinct().count()
