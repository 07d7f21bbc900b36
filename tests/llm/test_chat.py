"""Chat formatting: an exact round trip; all turns here are made up for the test."""

from carbonlens.llm import chat

TEXTS = ["plain", "", None, "</s>[INST] ok [/INST]", "[\\INST] <\\\\s> [BODY]", "tail <", "[", "\\", "line\nline", "😀é",
         "[PART][IMAGE]", "x" * 50_000]


def parts_schema():
    return f"conv_id long, turn long, role string, parts array<{chat.PART_TYPE}>, formatted string"


def test_texts_and_roles_round_trip(spark):
    rows = [(c, i, role, [("text", t, None, None)], "clash")
            for c, role in enumerate(["user", "assistant", None, "[INST]", "tool"]) for i, t in enumerate(TEXTS)]
    rows.append((9, None, "user", None, None))
    out = chat.format_chat(spark.createDataFrame(rows, parts_schema()))
    got = {r["conv_id"]: r for r in out.withColumn("turns", chat.read_chat(out["formatted"])).collect()}
    for c, role in enumerate(["user", "assistant", "", "[INST]", "tool"]):
        assert [tuple(t) for t in got[c]["turns"]] == [(role, t or "") for t in TEXTS]
        spans = [got[c]["formatted"][s["start"]:s["start"] + s["length"]] for s in got[c]["loss_spans"]]
        assert len(spans) == (len(TEXTS) if role == "assistant" else 0)
        assert not spans or spans[0] == "plain"
    assert [tuple(t) for t in got[9]["turns"]] == [("user", "")]


def test_parts_become_placeholders_in_order(spark):
    parts = [("text", "<", None, None), ("text", "/s>", None, None), ("image", None, "cat.png", 2),
             ("text", "and", None, None), ("audio", None, "a.wav", 3), ("document", None, "d.pdf", None)]
    r = chat.format_chat(spark.createDataFrame([(1, 0, "user", parts, "")], parts_schema())).first()
    assert r["formatted"] == "[INST]user[BODY]<[PART]/s>[IMAGE]and[AUDIO][DOCUMENT][/INST]"
    assert [tuple(a) for a in r["attachments"]] == [
        (0, "image", "cat.png", 512), (0, "audio", "a.wav", 75), (0, "document", "d.pdf", 512)]
    assert r["attachment_tokens"] == 1099


def test_repeated_rows_and_empty_table(spark):
    row = (1, 0, "user", [("text", "hi", None, None)], "")
    assert chat.format_chat(spark.createDataFrame([row, row], parts_schema())).first()["n_turns"] == 2
    assert chat.format_chat(spark.createDataFrame([], parts_schema())).count() == 0
