"""Roles and turns recovered from plain transcripts, rendered as chat turns.

Transcripts name speakers in many ways ("User:", "Q:", "Bot>", ...) and leave
some turns unmarked.  A hidden Markov model reads a transcript line by line: a
state is a role, and whether the line opens a turn or continues one.  What a
state shows are the line's speaker marker, whether it asks something, whether
it follows an empty line, and its length.  Transition and emission
probabilities are counted on transcripts with known turns; Viterbi decoding
then finds the likeliest roles for the whole transcript at once, so an
unmarked turn is read from the turns around it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.lineage import stored

ROLES = ("system", "user", "assistant")
#: (role, opens a turn) by state number.
STATES = tuple((role, opens) for role in ROLES for opens in (True, False))
MARKER = re.compile(r"\s*(?:\*\*|\[|<\|?)?([^\W\d_][\w .-]{0,23}?)(?:\*\*|\]|\|?>)?\s?[:>](?:\*\*)?(?:\s+|$)")
TURNS = "array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class RoleModel:
    """Log probabilities: first state, state after state, and feature value by state."""

    start: np.ndarray
    move: np.ndarray
    shown: dict[tuple[str, str], np.ndarray]
    unseen: dict[str, np.ndarray]
    #: Markers that name a speaker; others, such as "Summary:", are part of what is said.
    speakers: frozenset[str]


def line_features(lines: list[str]) -> Iterator[tuple[tuple[str, str], ...]]:
    """Named features of each line."""
    empty = True
    for line in lines:
        marker = MARKER.match(line)
        yield (("marker", marker[1].lower() if marker else ""),
               ("asks", "?" if line.rstrip().endswith(("?", "？", "؟")) else ""),
               ("after", "gap" if empty else ""),
               ("length", str(min(10, len(line)).bit_length() + (len(line) // 64).bit_length())))
        empty = not line.strip()


def fit_roles(known: DataFrame, rare: float = 0.001, common: float = 0.01) -> RoleModel:
    """Count a model on ``known`` transcripts: ``turns``, an array of (role, text as it stands there).

    All of them count.  Tasks send sums, and the driver gets those of markers that stand on at least
    a share ``rare`` of some state's lines, so never more than ``6 / rare``; others count as unseen.
    A marker names a speaker if it opens at least a share ``common`` of a role's turns.
    Null turns and roles outside ``ROLES`` are skipped.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: Counter = Counter()
            for turns in batch["turns"]:
                lines, states = [], []
                for turn in turns if turns is not None else ():
                    if turn and turn["role"] in ROLES:
                        own = (turn["text"] or "").split("\n")
                        lines += own
                        states += [2 * ROLES.index(turn["role"]) + (i > 0) for i in range(len(own))]
                last = -1
                for state, features in zip(states, line_features(lines), strict=True):
                    seen["move", str(last), state] += 1
                    seen.update((name, value, state) for name, value in features)
                    last = state
            yield pd.DataFrame([(*k, n) for k, n in seen.items()], columns=["name", "value", "state", "n"])

    by_state = [F.sum(F.when(F.col("state") == s, F.col("n")).otherwise(0)).alias(f"s{s}") for s in range(len(STATES))]
    sums = stored(known.select("turns").mapInPandas(count, "name string, value string, state int, n long")
                  .groupBy("name", "value").agg(*by_state))

    def rows(chosen: DataFrame) -> dict[tuple[str, str], np.ndarray]:
        return {(r["name"], r["value"]): np.array([r[f"s{s}"] for s in range(len(STATES))], float) for r in chosen.collect()}

    table = rows(sums.where("name <> 'marker'"))
    lines = sum((v for k, v in table.items() if k[0] == "asks"), np.zeros(len(STATES)))
    often = " or ".join(f"s{s} >= {max(1.0, rare * n)}" for s, n in enumerate(lines))
    table |= rows(sums.where("name = 'marker'").where(often))
    move = np.array([table.get(("move", str(s)), np.zeros(len(STATES))) for s in range(-1, len(STATES))]) + 0.1
    move = np.log(move / move.sum(axis=1, keepdims=True))
    shown, unseen = {}, {}
    for name in ("marker", "asks", "after", "length"):
        own = {k: v for k, v in table.items() if k[0] == name}
        total = lines + 0.1 * (len(own) + 1)
        shown |= {k: np.log((v + 0.1) / total) for k, v in own.items()}
        unseen[name] = np.log(0.1 / total)
    opening = np.array([opens for _, opens in STATES])
    speakers = frozenset(value for (name, value), v in table.items() if name == "marker" and value
                         and (v >= np.maximum(1, common * lines))[opening].any() and v[opening].sum() > v[~opening].sum())
    return RoleModel(move[0], move[1:], shown, unseen, speakers)


def likeliest_states(model: RoleModel, lines: list[str]) -> list[int]:
    """Viterbi path through the lines."""
    score, back = None, []
    for features in line_features(lines):
        shown = sum(model.shown.get(f, model.unseen[f[0]]) for f in features)
        if score is None:
            score = model.start + shown
            continue
        paths = score[:, None] + model.move
        back.append(paths.argmax(axis=0))
        score = paths.max(axis=0) + shown
    if score is None:
        return []
    path = [int(score.argmax())]
    for before in reversed(back):
        path.append(int(before[path[-1]]))
    return path[::-1]


def parse_turns(model: RoleModel, text: str | None) -> list[dict[str, str]]:
    """Turns with role and text, speaker markers taken off.  White space alone gives no turns."""
    if not text or text.isspace():
        return []
    lines = text.split("\n")
    turns: list[tuple[str, list[str]]] = []
    for line, state in zip(lines, likeliest_states(model, lines), strict=True):
        role, opens = STATES[state]
        if opens or not turns or turns[-1][0] != role:
            marker = MARKER.match(line)
            spoken = marker and marker[1].lower() in model.speakers
            turns.append((role, [line[marker.end():] if spoken else line]))
        else:
            turns[-1][1].append(line)
    return [{"role": role, "text": "\n".join(own).strip()} for role, own in turns]


def render_turns(turns: list[dict[str, str]]) -> str:
    """Canonical form: ``<|role|>``, the text, and ``<|end|>`` for each turn; such marks in a text lose their bars."""
    plain = re.compile(r"<\|(\w+)\|>")
    return "".join(f"<|{t['role']}|>\n{plain.sub(r'<\1>', t['text'])}\n<|end|>\n" for t in turns)


def format_chats(transcripts: DataFrame, model: RoleModel) -> DataFrame:
    """All columns of ``transcripts`` but ``text``, with ``chat_turns`` and their rendering ``chat``.

    A transcript is one row with its whole ``text``.  Null and blank ones have
    no turns and an empty rendering.  Columns already called ``chat_turns`` or
    ``chat`` are replaced.
    """
    shared = transcripts.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(f"turns {TURNS}, chat string")
    def parse(texts: pd.Series) -> pd.DataFrame:
        turns = [parse_turns(shared.value, t) for t in texts]
        return pd.DataFrame({"turns": turns, "chat": [render_turns(t) for t in turns]})

    return (transcripts.withColumn("_parsed", parse("text")).withColumn("chat_turns", F.col("_parsed.turns"))
            .withColumn("chat", F.col("_parsed.chat")).drop("_parsed", "text"))
