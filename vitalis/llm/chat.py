"""Formatting conversations for fine-tuning, with a loss mask on what the assistant says.

A conversation is rendered as a whole, each turn as

    <|im_start|>role<|im_sep|>text<|im_end|>

and encoded once, with the offsets of each token. The three marks are tokens of their own, so the text
of a turn always starts and ends at a token, and a binary search for its span among the token
offsets gives the tokens that count for the loss. Mark-like strings inside a text are escaped, and
`read_back` undoes that.
"""

from __future__ import annotations

import re
from functools import cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

from vitalis.llm.text import map_rows

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
_TURN = re.compile(rf"{re.escape(START)}(.*?){re.escape(SEPARATOR)}(.*?){re.escape(END)}", re.S)


def escape(text: str) -> str:
    """Put a backslash into each `<|`, so that no mark can begin in a text; one more if there are some."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


@cache
def chat_tokenizer(tokenizer_file: str) -> Tokenizer:
    """The tokenizer with the three marks as added tokens, after its own ids."""
    made = Tokenizer.from_file(tokenizer_file)
    made.add_special_tokens([AddedToken(m, special=True, normalized=False) for m in (START, SEPARATOR, END)])
    return made


def format_conversations(turns: DataFrame, tokenizer_file: str, learn_from: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row per `conv_id`: `formatted` text, `input_ids`, and `loss_runs`, the token ranges to learn from.

    `turns` has conv_id, turn, role and text. Turns are taken in order of `turn`, then role and text, so ties
    and reruns agree; repeated rows stay, and null roles and texts are empty. Rows without an id form one
    conversation. Texts are whole: a conversation is one training example and stays in one task.
    """
    talks = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    talks = talks.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    schema = f"conv_id {dict(turns.dtypes)['conv_id']}, formatted string, input_ids array<int>, loss_runs array<struct<first: int, last: int>>"

    def run(cols: dict[str, list]) -> dict:
        tokenizer = chat_tokenizer(tokenizer_file)
        out = {"conv_id": cols["conv_id"], "formatted": [], "input_ids": [], "loss_runs": []}
        for talk in cols["turns"]:
            parts, spans, at = [], [], 0
            for turn in talk:
                head, text = f"{START}{escape(turn['role'])}{SEPARATOR}", escape(turn["text"])
                if turn["role"] in learn_from and text:
                    spans.append((at + len(head), at + len(head) + len(text)))
                parts += head, text, END
                at += len(head) + len(text) + len(END)
            formatted = "".join(parts)
            coded = tokenizer.encode(formatted, add_special_tokens=False)
            starts = np.fromiter((s for s, _ in coded.offsets), np.int64, len(coded.ids))
            runs = np.searchsorted(starts, np.array(spans, np.int64).reshape(-1, 2))
            out["formatted"].append(formatted)
            out["input_ids"].append(coded.ids)
            out["loss_runs"].append([{"first": int(a), "last": int(b) - 1} for a, b in runs])
        return out

    return map_rows(talks, run, schema)


def read_back(formatted: DataFrame, tokenizer_file: str) -> DataFrame:
    """What formatted conversations say: `turns` from the text, and `loss_text` from the tokens to learn from."""
    schema = f"conv_id {dict(formatted.dtypes)['conv_id']}, formatted string, turns array<struct<role: string, text: string>>, loss_text string"

    def run(cols: dict[str, list]) -> dict:
        tokenizer = chat_tokenizer(tokenizer_file)
        turns = [[{"role": unescape(r), "text": unescape(t)} for r, t in _TURN.findall(x)] for x in cols["formatted"]]
        loss = [
            "".join(unescape(tokenizer.decode(ids[r["first"] : r["last"] + 1], skip_special_tokens=False)) for r in runs)
            for ids, runs in zip(cols["input_ids"], cols["loss_runs"])
        ]
        return {"conv_id": cols["conv_id"], "formatted": cols["formatted"], "turns": turns, "loss_text": loss}

    return map_rows(formatted.select("conv_id", "formatted", "input_ids", "loss_runs"), run, schema)
