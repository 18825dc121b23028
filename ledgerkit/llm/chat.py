"""Conversations as training text: marked turns, placeholders for attachments, a mask for the loss.

A turn reads ``### Role: content</turn>`` and a line feed. A backslash before a
character takes away its meaning, so marks that stand inside texts are written
in a form that cannot be taken for marks and can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Tokens that an attachment takes up in a model's input; documents by page.
TOKENS = {"image": 576, "audio": 750, "document": 1024}
#: A character gets a backslash where a mark could begin or go on: ##, </, <|, and each backslash; in roles also colons.
_MARKS = re.compile(r"\\|(?<=#)#|(?<=<)[/|]")
_ROLE_MARKS = re.compile(r"\\|(?<=#)#|(?<=<)[/|]|:")
_ESCAPED = re.compile(r"(?s)\\(.)")
_TURN = re.compile(r"(?s)### ((?:[^\\:]|\\.)*): (.*)</turn>\n")

FORMATTED = ("formatted string, loss_start int, loss_end int, "
             "attachments array<struct<place:int,type:string,reference:string,tokens:int>>, attachment_tokens long")


def escape(text: str, marks: re.Pattern = _MARKS) -> str:
    return marks.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


class Flattener:
    """Visits the parts of one turn in order and writes them as text; one method for each type."""

    def __init__(self):
        self.out: list[str] = []
        self.attachments: list[dict] = []

    def visit(self, part: dict) -> None:
        getattr(self, f"visit_{part['type']}", self.visit_unknown)(part)

    def visit_text(self, part: dict) -> None:
        self.out.append(part.get("text") or "")

    def visit_image(self, part: dict) -> None:
        self._attach(part, 1)

    visit_audio = visit_image

    def visit_document(self, part: dict) -> None:
        self._attach(part, max(part.get("pages") or 1, 1))

    def visit_unknown(self, part: dict) -> None:
        raise ValueError(f"a content part has the unknown type {part['type']!r}")

    def _attach(self, part: dict, units: int) -> None:
        place = len(self.attachments) + 1
        self.attachments.append({"place": place, "type": part["type"], "reference": part.get("reference"),
                                 "tokens": units * TOKENS[part["type"]]})
        self.out.append(None)

    def content(self) -> str:
        """Texts that follow each other are escaped as one; placeholders are numbered in order."""
        pieces, run, place = [], [], 0
        for piece in [*self.out, None]:
            if piece is not None:
                run.append(piece)
                continue
            pieces.append(escape("".join(run)))
            run = []
            if place < len(self.attachments):
                pieces.append(f"<|{self.attachments[place]['type']} {place + 1}|>")
                place += 1
        return "".join(pieces)


def format_turn(role: str | None, parts: list[dict]) -> dict:
    """One turn as text, with the range of characters that the loss covers: an assistant's content, else nothing."""
    visitor = Flattener()
    for part in parts:
        visitor.visit(part)
    head, content = f"### {escape(role or '', _ROLE_MARKS)}: ", visitor.content()
    end = len(head) + len(content)
    return {"formatted": f"{head}{content}</turn>\n", "loss_start": len(head) if role == "assistant" else end, "loss_end": end,
            "attachments": visitor.attachments, "attachment_tokens": sum(a["tokens"] for a in visitor.attachments)}


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and content of a formatted turn, as they were; placeholders stay."""
    role, content = _TURN.fullmatch(formatted).groups()
    return unescape(role), unescape(content)


def text_part(text: Column) -> Column:
    """A plain text as the only content part of a turn."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), F.lit(None).cast("string").alias("reference"),
                            F.lit(None).cast("int").alias("pages")))


def format_turns(turns: DataFrame) -> DataFrame:
    """Each turn as training text, one row for each row of ``turns``.

    Reads conv_id, turn, role and parts, an array of (type, text, reference,
    pages). Null roles, parts and texts count as empty. Attachments are listed
    with their place in the turn and the tokens they take up.
    """
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [{"conv_id": r["conv_id"], "turn": r["turn"]} | format_turn(r["role"], r["parts"] or []) for r in batch.to_pylist()]
            yield pa.RecordBatch.from_pylist(rows, schema)

    attachment = pa.struct([("place", pa.int32()), ("type", pa.string()), ("reference", pa.string()), ("tokens", pa.int32())])
    schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("formatted", pa.string()), ("loss_start", pa.int32()),
                        ("loss_end", pa.int32()), ("attachments", pa.list_(attachment)), ("attachment_tokens", pa.int64())])
    return turns.select("conv_id", "turn", "role", "parts").mapInArrow(each, f"conv_id long, turn long, {FORMATTED}")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Per conversation: number of turns and digests of what its formatted turns hold when read back.

    Turns follow by number, null last, equal ones by their text. A digest needs a
    conversation's turns in order, so one task reads them all, but one
    after the other: it keeps only the running digests, however long the conversation is.
    """
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = None
        for batch in batches:
            done = []
            for r in batch.to_pylist():
                if state is None or state["conv_id"] != r["conv_id"]:
                    done += [state] if state else []
                    state = {"conv_id": r["conv_id"], "n_turns": 0, "turns": hashlib.sha256(), "loss_chars": 0,
                             "loss": hashlib.sha256(), "formatted_chars": 0}
                role, content = read_turn(r["formatted"])
                masked = unescape(r["formatted"][r["loss_start"]:r["loss_end"]])
                state["turns"].update(f"{role}\n{content}\n".encode())
                state["loss"].update(masked.encode())
                state["n_turns"] += 1
                state["loss_chars"] += len(masked)
                state["formatted_chars"] += len(r["formatted"])
            if done:
                yield rows(done)
        if state:
            yield rows([state])

    def rows(states: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([
            {"conv_id": s["conv_id"], "n_turns": s["n_turns"], "turns_sha256": s["turns"].hexdigest(), "loss_chars": s["loss_chars"],
             "loss_sha256": s["loss"].hexdigest(), "formatted_chars": s["formatted_chars"]} for s in states], schema)

    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                        ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    ordered = (formatted.select("conv_id", "turn", "formatted", "loss_start", "loss_end").repartition("conv_id")
               .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_last(), "formatted"))
    return ordered.mapInArrow(each, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
