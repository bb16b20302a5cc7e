"""Formatted conversations read back exactly; all chat turns are made up."""

import os
from hashlib import sha256

from giftrank.llm import bpe, chat

MARKS = ["[INST]", "[/INST]", "</s>", "<s>", "[/ROLE]", "[\\INST]", "<\\\\/s>", "\\[INST]", "[INST] </s>[/INST", "plain", ""]


def test_escapes_are_reversible():
    for mark in [a + b for a in MARKS for b in MARKS]:
        assert chat.unescape(chat.escape(mark)) == mark
        assert not chat.PLAIN.search(chat.escape(mark)) or "\\" in chat.escape(mark)
        for role in ("user", "assistant", mark):
            text, start, length = chat.format_turn(role, mark)
            assert chat.parse_turn(text) == (role, mark)
            assert chat.unescape(text[start : start + length]) == (mark if role == "assistant" else "")


def test_round_trip_and_shared_turns(spark):
    talks = {i: [("system", "be kind"), ("user", "hello"), ("assistant", f"hi {i % 3}"), ("user", MARKS[i % len(MARKS)])] for i in range(40)}
    talks |= {50: [("", "")], 51: [("assistant", "</s>"), ("assistant", "é")]}
    rows = [(k, n, role or None, text or None, 0) for k, talk in talks.items() for n, (role, text) in enumerate(talk)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, id int")
    packed = chat.format_conversations(turns, sequence_chars=400)
    found = {r.conv_id: r for r in chat.read_conversations(packed).collect()}
    assert found.keys() == talks.keys()
    for k, talk in talks.items():
        spoken = "".join(text for role, text in talk if role == "assistant")
        assert found[k].n_turns == len(talk) and found[k].loss_chars == len(spoken)
        assert found[k].turns_sha256 == sha256("".join(f"{role}\n{text}\n" for role, text in talk).encode()).hexdigest()
        assert found[k].loss_sha256 == sha256(spoken.encode()).hexdigest()
    assert chat.format_conversations(turns.limit(0)).count() == 0


def test_a_tree_states_shared_turns_once():
    tree = chat.Sequence()
    tree.add(1, [("user", "a"), ("assistant", "b")])
    tree.add(2, [("user", "a"), ("assistant", "c")])
    assert [t["parent"] for t in tree.turns] == [-1, 0, 0]
    first, second, third = tree.turns
    assert third["position"] == second["position"] == first["length"]
    assert third["attends"] == [{"start": 0, "end": first["length"]}, {"start": third["start"], "end": third["start"] + third["length"]}]
    assert second["attends"] == [{"start": 0, "end": second["start"] + second["length"]}]


def test_tokens_of_each_conversation_lie_on_its_path(spark):
    talks = {i: [("user", f"hello {i % 2}"), ("assistant", f"hi there {i % 3} </s>"), ("user", "é 世界" * (i % 4)), ("assistant", "")] for i in range(24)}
    rows = [(k, n, role, text) for k, talk in talks.items() for n, (role, text) in enumerate(talk)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(ranks, "rb") as f:
        names = {i: t for t, i in bpe.read_ranks(f.read()).items()}
    spelled = lambda ids: b"".join(names[i] for i in ids).decode()
    seen, total = set(), 0
    for r in chat.tokenise(chat.format_conversations(turns, sequence_chars=600), ranks).collect():
        assert len(r.ids) == len(r.positions) == len(r.loss) == sum(t.length for t in r.turns)
        total += len(r.ids)
        for conversation in r.conversations:
            # What the last turn may see is the conversation, whole and in order.
            at = [i for a in r.turns[conversation.leaf].attends for i in range(a.start, a.end)]
            assert [r.positions[i] for i in at] == [*range(len(at))]
            talk = talks[conversation.id]
            assert spelled(r.ids[i] for i in at) == "".join(chat.format_turn(*turn)[0] for turn in talk)
            learned = spelled(r.ids[i] for i in at if r.loss[i])
            assert learned == "".join(chat.escape(text) for role, text in talk if role == "assistant")
            seen.add(conversation.id)
    assert seen == talks.keys()
    alone = chat.tokenise(chat.format_conversations(turns, sequence_chars=1), ranks).collect()
    assert total < sum(len(r.ids) for r in alone)
    assert chat.tokenise(chat.format_conversations(turns.limit(0)), ranks).count() == 0
