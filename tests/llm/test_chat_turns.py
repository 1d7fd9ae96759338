"""Recovered speakers against all role sequences of short conversations, and with hidden markers."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from kerbside.llm import chat_turns

SCHEMA = "conv_id long, turn long, role string, text string"


def test_roles_have_the_best_score_of_all_sequences():
    rng = np.random.default_rng(1)
    moves = rng.normal(size=(4, 3))
    for length in (1, 2, 5, 7):
        emit = rng.normal(size=(length, 3))
        score = lambda path: sum(moves[a, b] for a, b in zip((3, *path), path)) + sum(emit[t, s] for t, s in enumerate(path))
        best = max(itertools.product(range(3), repeat=length), key=score)
        assert tuple(chat_turns.best_roles(emit, moves[:-1], moves[-1])) == best


@pytest.mark.parametrize("block", [2, 5, 1000])
def test_parts_of_a_conversation_join_to_its_best_path(spark, monkeypatch, block):
    """Made-up turns that look alike, so that only far markers and the order tell who speaks."""
    monkeypatch.setattr(chat_turns, "BLOCK", block)
    speakers = ["user", "assistant"]
    turns = [(c, t, speakers[t % 2] if c < 50 or t == 0 else None, f"line {t:02}") for c in range(60) for t in range(6 if c < 50 else 17)]
    rows = chat_turns.format_turns(spark.createDataFrame(turns, SCHEMA)).collect()
    assert len(rows) == len(turns) and all(r.role == speakers[r.turn % 2] for r in rows)


def test_hidden_speakers_are_recovered(spark):
    """Made-up chats that start with an instruction now and then; odd roles count as they are written."""
    turns = [(c, t, "system" if t == 0 else ("user", "assistant")[t % 2 - 1], f"text {t}") for c in range(0, 90, 3) for t in range(7)]
    turns += [(c, t, ("user", "assistant")[t % 2], f"text {t}") for c in range(1, 90, 3) for t in range(8)]
    odd = [(500, 0, "User ", "odd"), (500, 1, None, None), (None, None, "user", ""), (1, 0, "user", "text 0")]
    table = spark.createDataFrame(turns + odd, SCHEMA)
    found = {r.role: r for r in chat_turns.hidden_turn_accuracy(table).collect()}
    judged = [role for _, _, role, _ in turns + odd if role]
    assert {role: r.turns for role, r in found.items()} == {role: judged.count(role) for role in set(judged)}
    assert sum(r.recovered for r in found.values()) > 0.9 * len(judged) and found["User "].share == 0
    assert chat_turns.hidden_turn_accuracy(table.limit(0)).collect() == []
