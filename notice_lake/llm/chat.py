"""Conversations as training text, with the characters that a model learns to write.

The template opens a turn with its role, then the text, then an end mark. Control strings start
with ``<|``; inside roles and texts a backslash is put between the two characters, one more than
were there, so texts never forge a mark and are restored exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from notice_lake.llm.templates import Output, compile_template
from notice_lake.session import ship_package

TURNS = ("{% for message in messages %}<|turn|>{{ message.role | escape }}<|text|>"
         "{% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}"
         "{% else %}{{ message.text | escape }}{% endif %}<|end|>{% endfor %}")

#: Rows handed on at a time.
ROWS_AT_ONCE = 500


def escape(text: str | None) -> str:
    """The text without ``<|``, restored by ``unescape``."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text or "")


def unescape(text: str) -> str:
    """What ``escape`` was given."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def read_back(text: str) -> list[tuple[str, str]]:
    """(role, text) of every turn of a conversation written by ``TURNS``."""
    turns = [turn.split("<|text|>") for turn in text.split("<|turn|>")[1:]]
    return [(unescape(role), unescape(body.removesuffix("<|end|>"))) for role, body in turns]


def format_conversations(turns: DataFrame, template: str = TURNS, key: str = "conv_id") -> DataFrame:
    """One row per conversation: ``key``, ``formatted`` text and ``learnt`` (start, stop) character spans.

    ``turns`` has ``key``, ``turn``, ``role`` and ``text``. Turns follow their number, ties their role and
    text; repeated rows are repeated turns; a null role or text is empty. Rows without a key form
    one conversation without one. Other columns are ignored. Rows stream through a task in order,
    so it holds one conversation at a time.
    """
    ship_package(turns.sparkSession)
    compile_template(template, {"escape": escape})
    kind = turns.schema[key].dataType
    schema = T.StructType([T.StructField(key, kind), T.StructField("formatted", T.StringType()),
                           T.StructField("learnt", T.ArrayType(T.StructType().add("start", T.IntegerType()).add("stop", T.IntegerType())))])
    spans = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template, {"escape": escape})
        done: list[tuple[object, Output]] = []
        kinds = pa.null()

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([conversation for conversation, _ in done], kinds), pa.array(["".join(out.pieces) for _, out in done], pa.string()),
                 pa.array([[{"start": a, "stop": b} for a, b in out.spans] for _, out in done], spans)], schema.names)

        current, messages = None, []
        for rows in batches:
            kinds = rows.schema.field(0).type
            for conversation, role, text in zip(*(column.to_pylist() for column in rows.columns), strict=True):
                if messages and conversation != current:
                    done.append((current, render({"messages": messages})))
                    messages = []
                    if len(done) == ROWS_AT_ONCE:
                        yield batch()
                        done = []
                current = conversation
                messages.append({"role": role or "", "text": text or ""})
        if messages:
            done.append((current, render({"messages": messages})))
        if done:
            yield batch()

    ordered = turns.repartition(F.col(f"`{key}`")).sortWithinPartitions(key, "turn", "role", "text")
    return ordered.select(F.col(f"`{key}`"), F.col("role").cast("string"), F.col("text").cast("string")).mapInArrow(run, schema)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, digests of the turns and of the learnt text, both read back from the formatted text."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            out = []
            for text, learnt in zip(rows["formatted"].to_pylist(), rows["learnt"].to_pylist(), strict=True):
                back = read_back(text)
                loss = "".join(unescape(text[span["start"] : span["stop"]]) for span in learnt)
                whole = "".join(f"{role}\n{body}\n" for role, body in back)
                out.append((len(back), hashlib.sha256(whole.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest(), len(text)))
            names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            yield pa.RecordBatch.from_arrays([rows.column(0), *map(pa.array, zip(*out, strict=True))], ["conv_id", *names])

    return format_conversations(turns).mapInArrow(
        digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
