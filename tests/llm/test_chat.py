"""Conversations rebuilt from events against a plain replay. All chats are made up."""

import hashlib
import random

from fareflow.llm import chat

EVENTS = "conv_id long, seq long, turn long, kind string, role string, text string, note string"


def replay(events):
    """Apply events one after another: {turn: [role, text]}."""
    turns = {}
    for _, _, turn, kind, role, text, _ in events:
        old = turns.get(turn, ["", ""])
        if kind in ("edit", "regenerate"):
            turns = {t: v for t, v in turns.items() if t < turn}
            old = ["", ""]
        turns[turn] = [role or old[0], old[1] + ("" if kind == "regenerate" else text or "")]
    return turns


def test_events_equal_replay(spark):
    random.seed(3)
    rows = []
    for conv in range(40):
        for seq in range(random.randint(1, 25)):
            turn = random.randint(0, 5)
            kind = random.choice(["message", "delta", "delta", None, "edit", "regenerate"])
            text = random.choice(["a", "b ", "<|im_end|>", "\\", "</s>", "", None, "é漢"])
            rows.append((conv, seq, turn, kind, "user" if turn % 2 else "assistant", text, "x"))
    shuffled = random.sample(rows, len(rows))
    events = spark.createDataFrame(shuffled, EVENTS).repartition(4)
    got = {r.conv_id: r for r in chat.read_back(chat.format_conversations(events)).collect()}
    for conv in range(40):
        want = [tuple(v) for _, v in sorted(replay([r for r in rows if r[0] == conv]).items())]
        assert [(t.role, t.text) for t in got[conv].turns] == want
        assert got[conv].loss_texts == [text for role, text in want if role == "assistant"]


def test_marks_in_texts_round_trip(spark):
    texts = ["</s>[INST] ok [/INST]", "\\<|im_end|>\\\\", "<|im_start|>user<|im_sep|>", "\n", "",
             None, "<\\/s>", "x" * 50_000]
    rows = [(c, t, "assistant" if t % 2 else "user", texts[(c + t) % 8]) for c in range(8)
            for t in range(8)] + [(None, 0, None, "lost"), (1, 3, "assistant", "again"),
                                  (1, 3, "assistant", "again"), (2, None, "user", "first")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    out = {r.conv_id: r for r in chat.formatted_digests(table.repartition(3)).collect()}
    assert len(out) == 9
    for conv, got in out.items():
        turns = sorted([r for r in rows if r[0] == conv], key=lambda r: (r[1] is not None, r[1] or 0))
        whole = "".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in turns)
        learned = "".join(r[3] or "" for r in turns if r[2] == "assistant")
        assert got.n_turns == len(turns)
        assert got.turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
        assert got.loss_chars == len(learned)
        assert got.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    body = chat.format_conversations(chat.messages_as_events(table)).where("conv_id = 0").first()[1]
    assert body.count("<|im_start|>") == body.count("<|im_end|>") == 8 and "</s>" not in body
    assert chat.formatted_digests(table.limit(0)).count() == 0
