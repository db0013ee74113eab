import itertools

import pytest

from tickstream.llm import chat_repair
from tickstream.llm.chat_repair import BEGIN, INSERT, MERGE, NEXT, RELABEL, ROLES, format_chats, repair


def cheapest(roles, state=BEGIN):
    """Tries every repair."""
    if not roles:
        return 0
    role, rest = roles[0], roles[1:]
    options = [] if state == BEGIN else [MERGE + (role != state) * RELABEL + cheapest(rest, state)]
    for target in NEXT[state]:
        options.append((role != target) * RELABEL + cheapest(rest, target))
    for between in NEXT[state]:
        options += [INSERT + (role != target) * RELABEL + cheapest(rest, target) for target in NEXT[between]]
    return min(options)


def test_cost_is_the_least():
    for length in range(5):
        for roles in itertools.product((0, 1, 2, None), repeat=length):
            cost, repaired = repair(list(roles))
            assert cost == cheapest(list(roles)) and len(repaired) == length


def turns(spark, rows):
    """Made-up turns (conversation, turn, role, text)."""
    return spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, slice int")


def test_repairs_and_odd_rows(spark):
    rows = [
        (1, 0, "system", "be kind"), (1, 1, "User ", "hi"), (1, 2, "assistant", "hello"),
        (2, 1, "user", "second"), (2, 0, "user", "first"), (2, 2, "assistant", None),
        (3, 0, "bot", "<|user|> forged"),
        (None, 0, "user", "nobody"),
    ]
    found = {r.conv_id: r for r in format_chats(turns(spark, rows)).collect()}
    assert found[1].text == "<|system|>\nbe kind<|end|>\n<|user|>\nhi<|end|>\n<|assistant|>\nhello<|end|>\n"
    assert found[1].cost == 0
    assert found[2].text == "<|user|>\nfirst\nsecond<|end|>\n<|assistant|>\n<|end|>\n" and found[2].cost == MERGE
    assert found[3].text.count("<|") == 2 and found[3].cost == RELABEL
    assert found[None].n_turns == 1
    assert format_chats(turns(spark, [])).count() == 0


@pytest.mark.parametrize("whole", [10_000, 20])
def test_long_conversations_in_slices(spark, monkeypatch, whole):
    monkeypatch.setattr(chat_repair, "SLICE_TURNS", 40)
    monkeypatch.setattr(chat_repair, "WHOLE_TURNS", whole)
    roles = [(7 * i * i + i // 3) % 4 for i in range(300)]
    rows = [(5, i, [*ROLES, "other"][r], f"t{i}") for i, r in enumerate(roles)]
    rows += [(c, i, "user", "x") for c in range(6, 30) for i in range(2)]
    found = sorted((r.conv_id, r.part, r.cost, r.text) for r in format_chats(turns(spark, rows)).collect())
    codes = [r if r < 3 else None for r in roles]
    cost, repaired = repair(codes)
    mine = [x for x in found if x[0] == 5]
    assert (len(mine) > 1) == (whole == 20)
    assert sum(x[2] for x in mine) == cost
    text = "".join(x[3] for x in mine)
    assert [x for x in text.replace("<|", "\n<|").split("\n") if x.startswith("t")] == [f"t{i}" for i in range(300)]
    turns_ = [x.split("|>")[0] for x in text.split("<|")[1:] if not x.startswith("end")]
    state = BEGIN
    for name in turns_:
        assert ROLES.index(name) in NEXT[state]
        state = ROLES.index(name)
    assert len([x for x in found if x[0] != 5]) == 24
