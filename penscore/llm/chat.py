"""Format conversations as token sequences for training a chat model.

Every text is encoded on its own, so that no token spans two turns. The turns are then
joined by control tokens with ids of their own above the tokenizer's vocabulary:

    <s> [INST] a user's text [/INST] an assistant's text </s>
    [ROLE] another role [/ROLE] its text [/TURN]

A text may contain the same strings. They are escaped by a backslash behind their first
character, and what looks like an escaped one gets one more, so texts come back whole
when they are read. The tokenizer's own special tokens are escaped too.

The loss mask covers the tokens of assistants' texts. It is the running sum of +1 where
such a text begins and -1 where it ends.

Conversations reach one task in the order of their turns and are written as they go by.
One with very many turns becomes several rows, so none is held as a whole.

Nulls and odd input: a null text is empty, a null role is the empty role. Rows without a
conversation id form one conversation. Equal turn numbers are ordered by role and
tokens, null ones come first; repeated rows are all kept. An empty table gives no rows.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from penscore.llm.blocks import bound_batches
from penscore.llm.packing import character_bytes, encoder, read_text_file

BEGIN, END = "<s>", "</s>"
USER, USER_END = "[INST]", "[/INST]"
ROLE, ROLE_END, TURN_END = "[ROLE]", "[/ROLE]", "[/TURN]"
CONTROLS = (BEGIN, END, USER, USER_END, ROLE, ROLE_END, TURN_END)
# A conversation's row ends with the turn that brings it to so many tokens.
ROW_TOKENS = 1 << 20

ENCODED = "conv_id long, turn long, role string, tokens binary"
FORMATTED = "conv_id long, start long, token_ids binary, loss_mask binary"
READ_BACK = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
)


class Template:
    """Control tokens, escapes and the tokenizer behind them."""

    def __init__(self, vocabulary: str):
        stored = json.loads(vocabulary)
        added = [token["content"] for token in stored.get("added_tokens", [])]
        known = [*stored["model"]["vocab"].values(), *(token["id"] for token in stored.get("added_tokens", []))]
        self.first = max(known) + 1
        self.ids = {text: self.first + k for k, text in enumerate(CONTROLS)}
        rest = "|".join(f"(?<={re.escape(text[0])})(?=\\\\*{re.escape(text[1:])})" for text in (*CONTROLS, *added))
        self._escape = re.compile(rest)
        self._unescape = re.compile("|".join(
            f"(?<={re.escape(text[0])})\\\\(?=\\\\*{re.escape(text[1:])})" for text in (*CONTROLS, *added)
        ))
        self.encode = encoder(vocabulary)
        self.width = "<u2" if self.first + len(CONTROLS) <= 1 << 16 else "<u4"
        codes = character_bytes()
        self._bytes = {id_: bytes(codes[c] for c in token) for token, id_ in stored["model"]["vocab"].items() if token not in added}

    def escape(self, text: str) -> str:
        return self._escape.sub(r"\\", text)

    def unescape(self, text: str) -> str:
        return self._unescape.sub("", text)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids that hold no control token, still escaped."""
        return b"".join(map(self._bytes.__getitem__, ids.tolist())).decode()


@lru_cache(maxsize=1)
def template_of(vocabulary: str) -> Template:
    """Workers run many tasks, and building a template takes longer than most of them."""
    return Template(vocabulary)


def _encoded(vocabulary) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        template = template_of(vocabulary.value)
        for batch in batches:
            tokens = [template.encode(template.escape(text or "")).astype(template.width).tobytes() for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], batch["turn"], batch["role"], pa.array(tokens, pa.binary())],
                ["conv_id", "turn", "role", "tokens"],
            )

    return encode


def _joined(vocabulary, row_tokens: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Join the turns of each conversation; they follow each other in order."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        template = template_of(vocabulary.value)
        ids = {text: np.array([id_], np.uint32) for text, id_ in template.ids.items()}
        none = object()
        current, start, parts, size, edges = none, 0, [], 0, []

        def row() -> pa.RecordBatch:
            steps = np.zeros(size + 1, np.int8)
            np.add.at(steps, [place for place, _ in edges], [by for _, by in edges])
            mask = np.cumsum(steps[:-1], dtype=np.int8)
            values = [current], [start], [np.concatenate(parts).astype("<u4").tobytes()], [mask.tobytes()]
            types = pa.int64(), pa.int64(), pa.binary(), pa.binary()
            return pa.RecordBatch.from_arrays(
                [pa.array(v, t) for v, t in zip(values, types)], ["conv_id", "start", "token_ids", "loss_mask"]
            )

        for batch in batches:
            for conv, role, tokens in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "tokens"))):
                if current is none or conv != current:
                    if parts:
                        yield row()
                    current, start, parts, size, edges = conv, 0, [ids[BEGIN]], 1, []
                text = np.frombuffer(tokens, template.width).astype(np.uint32)
                if role == "assistant":
                    edges += [(size, 1), (size + len(text), -1)]
                    turn = [text, ids[END]]
                elif role == "user":
                    turn = [ids[USER], text, ids[USER_END]]
                else:
                    name = template.encode(template.escape(role or "")).astype(np.uint32)
                    turn = [ids[ROLE], name, ids[ROLE_END], text, ids[TURN_END]]
                parts += turn
                size += sum(map(len, turn))
                if size >= row_tokens:
                    yield row()
                    start, parts, size, edges = start + size, [], 0, []
        if parts:
            yield row()

    return join


def format_conversations(turns: DataFrame, tokenizer: str, row_tokens: int = ROW_TOKENS) -> DataFrame:
    """Token ids and loss masks of all conversations in ``turns`` (conv_id, turn, role, text).

    ``tokenizer`` is the path of a byte-level BPE tokenizer's JSON file. A row ends with
    the turn that brings it to ``row_tokens``. Returns rows of conv_id, start (tokens of the conversation in earlier rows), token_ids
    (little-endian unsigned 32-bit integers) and loss_mask (a byte for each token).
    A conversation's rows follow each other in one partition.
    """
    spark = turns.sparkSession
    bound_batches(spark)
    vocabulary = spark.sparkContext.broadcast(read_text_file(spark, tokenizer))
    own = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
    encoded = own.mapInArrow(_encoded(vocabulary), ENCODED)
    ordered = encoded.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "tokens")
    return ordered.mapInArrow(_joined(vocabulary, row_tokens), FORMATTED)


def turns_of(template: Template, ids: np.ndarray) -> Iterator[tuple[str, str, int, int]]:
    """Role and text of every turn in a row's token ids, still escaped, and where the text lies."""
    names = {id_: text for text, id_ in template.ids.items()}
    begin, role = 0, "assistant"
    for place in np.flatnonzero(ids >= template.first).tolist():
        control = names[int(ids[place])]
        if control == USER:
            role = "user"
        elif control == ROLE_END:
            role = template.decode(ids[begin:place])
        elif control in (END, USER_END, TURN_END):
            yield role, template.decode(ids[begin:place]), begin, place
            role = "assistant"
        begin = place + 1


def read_back(formatted: DataFrame, tokenizer: str) -> DataFrame:
    """What formatted conversations hold, to compare with their source.

    Takes the rows of ``format_conversations`` in their order. Returns for each
    conversation its number of turns, the SHA-256 of every turn's role and text (each
    followed by a line feed), the length and SHA-256 of the text under the loss mask,
    and the length of the whole as text, control strings and escapes included.
    """
    spark = formatted.sparkSession
    vocabulary = spark.sparkContext.broadcast(read_text_file(spark, tokenizer))
    columns = [field.split()[0] for field in READ_BACK.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        template = template_of(vocabulary.value)
        lengths = {id_: len(text) for text, id_ in template.ids.items()}
        found = None

        def finished() -> dict:
            return {**found, "turns_sha256": found["turns_sha256"].hexdigest(), "loss_sha256": found["loss_sha256"].hexdigest()}

        for batch in batches:
            done = []
            for conv, start, tokens, mask in zip(*(batch[c].to_pylist() for c in ("conv_id", "start", "token_ids", "loss_mask"))):
                if not start:
                    if found:
                        done.append(finished())
                    found = dict(zip(columns, (conv, 0, sha256(), 0, sha256(), 0)))
                ids = np.frombuffer(tokens, "<u4")
                texts = {}
                for role, text, begin, end in turns_of(template, ids):
                    texts[begin, end] = text
                    found["n_turns"] += 1
                    found["turns_sha256"].update(f"{template.unescape(role)}\n{template.unescape(text)}\n".encode())
                    found["formatted_chars"] += len(text) + (len(role) if role not in ("user", "assistant") else 0)
                edges = np.flatnonzero(np.diff(np.frombuffer(mask, np.int8), prepend=0, append=0))
                for begin, end in edges.reshape(-1, 2).tolist():
                    text = template.unescape(texts.get((begin, end)) or template.decode(ids[begin:end]))
                    found["loss_chars"] += len(text)
                    found["loss_sha256"].update(text.encode())
                found["formatted_chars"] += sum(lengths[k] for k in ids[ids >= template.first].tolist())
            yield pa.RecordBatch.from_pylist(done, READ_SCHEMA)
        if found:
            yield pa.RecordBatch.from_pylist([finished()], READ_SCHEMA)

    return formatted.mapInArrow(read, READ_BACK)


READ_SCHEMA = pa.schema([
    (name, pa.string() if kind == "string" else pa.int64()) for name, kind in (field.split() for field in READ_BACK.split(", "))
])
