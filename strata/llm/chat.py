"""Format conversations for training, from messages made of typed parts.

Every turn becomes ``<|im_start|>role``, a line feed, its content,
``<|im_end|>`` and a line feed. Inside roles and texts, a ``<`` followed by bars
gets one bar more, so no text can hold a control string, and taking the bar away
gives the text back.

A visitor turns the parts of a message into its content, in order. Texts stay;
images, audio and documents become numbered placeholders, and what they refer to
and how many tokens they will take is recorded beside.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: Stands for a line feed in a role; cannot arise from a text.
ROLE_BREAK = "<|br|>"
PART_TYPE = "struct<type:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>"
LEARNED_ROLES = ("assistant",)


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\|+)", r"<|$1")


def unescape(text: str) -> str:
    return re.sub(r"<\|(\|+)", r"<\1", text)


def image_tokens(part: Column) -> Column:
    """One token for each tile of 28 by 28 pixels, at least one."""
    tiles = F.ceil(F.coalesce(part["width"], F.lit(0)) / 28) * F.ceil(F.coalesce(part["height"], F.lit(0)) / 28)
    return F.greatest(F.lit(1), tiles)


def audio_tokens(part: Column) -> Column:
    """25 tokens a second, at least one."""
    return F.greatest(F.lit(1), F.ceil(F.coalesce(part["seconds"], F.lit(0.0)) * 25))


def document_tokens(part: Column) -> Column:
    """1,024 tokens a page, at least one page."""
    return F.greatest(F.lit(1), F.coalesce(part["pages"], F.lit(0))) * 1024


#: What the visitor does with each type that isn't a text: the tokens that its placeholder expands to.
VISITORS: dict[str, Callable[[Column], Column]] = {
    "image": image_tokens,
    "audio": audio_tokens,
    "document": document_tokens,
}


def visit(parts: Column) -> tuple[Column, Column]:
    """Content of a message, and its attachments as (type, uri, tokens) in the order of their placeholders.

    Parts of other types, and null parts, are texts; a null text is empty. Null parts give an empty message.
    Neighbouring texts are escaped as one, so that they can't spell a control string together.
    """
    parts = F.coalesce(parts, F.array().cast(f"array<{PART_TYPE}>"))
    attached = F.filter(parts, lambda p: F.coalesce(p["type"].isin(*VISITORS), F.lit(False)))

    def tokens(part: Column) -> Column:
        out = F.lit(0).cast("long")
        for kind, count in VISITORS.items():
            out = F.when(part["type"] == kind, count(part).cast("long")).otherwise(out)
        return out

    def flatten(done: Column, part: Column) -> Column:
        other = F.coalesce(part["type"].isin(*VISITORS), F.lit(False))
        number = done["n"] + 1
        placeholder = F.concat(F.lit("<|"), part["type"], F.lit("_"), number.cast("string"), F.lit("|>"))
        return F.struct(
            F.when(other, F.concat(done["content"], escape(done["text"]), placeholder)).otherwise(done["content"]).alias("content"),
            F.when(other, F.lit("")).otherwise(F.concat(done["text"], F.coalesce(part["text"], F.lit("")))).alias("text"),
            F.when(other, number).otherwise(done["n"]).alias("n"),
        )

    start = F.struct(F.lit("").alias("content"), F.lit("").alias("text"), F.lit(0).alias("n"))
    content = F.aggregate(parts, start, flatten, lambda done: F.concat(done["content"], escape(done["text"])))
    refs = F.transform(attached, lambda p: F.struct(p["type"].alias("type"), p["uri"].alias("uri"), tokens(p).alias("tokens")))
    return content, refs


def text_part(text: Column) -> Column:
    """A message of one text as an array of parts."""
    none = {"uri": "string", "width": "int", "height": "int", "seconds": "double", "pages": "int"}
    rest = [F.lit(None).cast(t).alias(c) for c, t in none.items()]
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), *rest))


def format_turns(messages: DataFrame, learned: tuple[str, ...] = LEARNED_ROLES) -> DataFrame:
    """One formatted piece per message; the pieces of a conversation by turn are its formatted text.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``parts`` (see PART_TYPE).
    Returns ``conv_id``, ``turn``, ``piece``, ``loss_start`` and ``loss_length``
    (code points of the piece that training learns from: the content of roles in
    ``learned``), ``attachments`` and ``attachment_tokens``. A null role is
    empty. One row per input row, repeats included, so a conversation of any
    length stays spread over rows.
    """
    content, attachments = visit(F.col("parts"))
    role = F.coalesce("role", F.lit(""))
    head = F.concat(F.lit(START), F.replace(escape(role), F.lit("\n"), F.lit(ROLE_BREAK)), F.lit("\n"))
    made = messages.select(
        "conv_id",
        "turn",
        head.alias("head"),
        content.alias("content"),
        attachments.alias("attachments"),
        role.isin(*learned).alias("learned"),
    )
    return made.select(
        "conv_id",
        "turn",
        F.concat("head", "content", F.lit(END + "\n")).alias("piece"),
        F.length("head").alias("loss_start"),
        F.when(F.col("learned"), F.length("content")).otherwise(0).alias("loss_length"),
        "attachments",
        F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["tokens"]).alias("attachment_tokens"),
    )


_TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END) + "\n", re.DOTALL)


def read_turns(text: str) -> tuple[list[tuple[str, str]], str]:
    """Role and text of every whole turn at the beginning of a formatted text, found by its marks, and what is left."""
    turns, at = [], 0
    while turn := _TURN.match(text, at):
        role, content = turn.groups()
        turns.append((unescape(role.replace(ROLE_BREAK, "\n")), unescape(content)))
        at = turn.end()
    return turns, text[at:]


DIGEST_TYPE = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def digest_conversations(pieces: DataFrame) -> DataFrame:
    """Read formatted conversations back and sum each up in a row, to compare it with its source.

    Turns are found by the marks in a conversation's joined text; text outside of turns fails the job.
    ``turns_sha256`` covers role, line feed, text and line feed of every turn,
    ``loss_sha256`` all text to learn from; ``loss_chars`` and
    ``formatted_chars`` count code points. Rows stream through in order of
    turn (null first; role and text settle ties), so a very long conversation
    takes time but no memory.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in DIGEST_TYPE.split(", ")]
        types = [pa.string() if "sha256" in c else pa.int64() for c in names]
        done: list[tuple] = []
        now, state = None, None

        def close() -> None:
            if state and state[5]:
                raise ValueError(f"conversation {now} has text outside of its turns")
            if state:
                done.append((now, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]))

        def flush() -> pa.RecordBatch:
            rows = [list(c) for c in zip(*done, strict=True)] or [[]] * len(names)
            done.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(rows, types, strict=True)], names)

        for batch in batches:
            for row in batch.to_pylist():
                if state is None or row["conv_id"] != now:
                    close()
                    now, state = row["conv_id"], [0, hashlib.sha256(), 0, hashlib.sha256(), 0, ""]
                turns, state[5] = read_turns(state[5] + row["piece"])
                learned = unescape(row["piece"][row["loss_start"] :][: row["loss_length"]])
                state[0] += len(turns)
                for role, text in turns:
                    state[1].update(f"{role}\n{text}\n".encode())
                state[2] += len(learned)
                state[3].update(learned.encode())
                state[4] += len(row["piece"])
            yield flush()
        close()
        yield flush()

    rows = pieces.select("conv_id", "turn", "piece", "loss_start", "loss_length")
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "piece").mapInArrow(digest, DIGEST_TYPE)
