from tributary.llm.dialogues import rotate_perspectives

# Chat turns made up for the test.
TURNS = [(1, 0, "system", "Be kind.", 5), (1, 1, "ann", "Hi", 5), (1, 2, "bob", "Hello ann", 5),
         (1, 3, None, "?", 5), (1, 3, "ann", None, 5), (1, 3, "ann", None, 5), (2, 0, "system", "alone", 5)]
SCHEMA = "conv_id long, turn long, role string, text string, part long"


def render(turns, speaker):
    text, spans = "", []
    for _, _, role, said, _ in sorted(turns, key=lambda t: (t[1], t[2] or "", t[3] or "")):
        who = ("assistant" if role == speaker else "system" if role == "system" else f"user name={role or 'unknown'}")
        text += f"<|im_start|>{who}\n"
        body = (said or "") + "<|im_end|>"
        if role == speaker:
            spans.append((len(text), len(text) + len(body)))
        text += body + "\n"
    return text, spans


def test_each_speaker_is_the_assistant_once(spark):
    found = rotate_perspectives(spark.createDataFrame(TURNS, SCHEMA)).collect()
    assert {r.speaker: (r.text, [tuple(s) for s in r.train_spans]) for r in found} == {
        who: render([t for t in TURNS if t[0] == 1], who) for who in ("ann", "bob")}


def test_long_conversations_come_in_parts(spark):
    turns = [(7, i, "ab"[i % 2], f"turn {i}", 0) for i in range(100)]
    found = rotate_perspectives(spark.createDataFrame(turns, SCHEMA), part_turns=30).orderBy("part").collect()
    for who in "ab":
        assert "".join(r.text for r in found if r.speaker == who) == render(turns, who)[0]
    assert sorted({r.part for r in found}) == [0, 1, 2, 3]


def test_no_python_in_the_plan(spark):
    plan = rotate_perspectives(spark.createDataFrame(TURNS, SCHEMA))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_empty_table(spark):
    assert rotate_perspectives(spark.createDataFrame([], SCHEMA)).count() == 0
