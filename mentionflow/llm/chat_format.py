"""Conversations of typed parts as one training text each, and reading them back.

A message is a list of parts: text, images, audio and documents. The parts are
visited in order. Text is written with its control strings escaped; any other
part becomes a placeholder, and its reference and the number of tokens it will
expand to are listed beside the text. The loss mask lists the places of what
the assistant wrote. All steps are Spark functions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What a part may carry; fields that do not apply to its kind are null.
PARTS = "array<struct<kind:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings of the written text, and what attachments expand to.

    The first character of a control string stands in none of them elsewhere,
    so a text can never form one together with the string beside it.
    """

    open: str = "<|im_start|>"
    body: str = "<|im_sep|>"
    close: str = "<|im_end|>"
    image: str = "<|image|>"
    audio: str = "<|audio|>"
    document: str = "<|document|>"
    #: Control strings of common tokenizers, which texts must not hold either.
    foreign: tuple[str, ...] = field(default=("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>"))
    escape: str = "~"
    learned_role: str = "assistant"
    image_patch: int = 28
    audio_tokens_a_second: int = 25
    document_tokens_a_page: int = 256

    def __post_init__(self):
        strings = self.control_strings()
        firsts = {s[0] for s in strings}
        if any(c in s[1:] for s in strings for c in firsts) or any(self.escape in s for s in strings):
            raise ValueError("control strings may hold their first characters only at the start, and no escape")

    def control_strings(self) -> list[str]:
        return [self.open, self.body, self.close, self.image, self.audio, self.document, *self.foreign]

    def _after_first(self, pattern: str) -> str:
        """``pattern`` between the first character and the rest of a control string, escaped or not."""
        rests: dict[str, list[str]] = {}
        for s in self.control_strings():
            rests.setdefault(s[0], []).append(re.escape(s[1:]))
        more = f"{re.escape(self.escape)}*"
        return "|".join(f"(?<={re.escape(first)}){pattern}(?={more}(?:{'|'.join(rest)}))" for first, rest in rests.items())

    def escaped(self, text: Column) -> Column:
        """The text with one more escape character inside each control string."""
        return F.regexp_replace(text, self._after_first(""), self.escape)

    def unescaped(self, text: Column) -> Column:
        return F.regexp_replace(text, self._after_first(re.escape(self.escape)), "")

    def placeholder(self, kind: Column) -> Column:
        """The placeholder of an attachment; kinds other than images and audio are documents."""
        return F.when(kind == "image", self.image).when(kind == "audio", self.audio).otherwise(self.document)

    def expanded_tokens(self, part: Column) -> Column:
        """Tokens that an attachment takes in a model's input; an unknown size counts as the smallest."""
        def at_least_one(value: Column) -> Column:
            return F.greatest(F.coalesce(value, F.lit(1)), F.lit(1)).cast("long")

        def tiles(side: str) -> Column:
            return F.ceil(at_least_one(part[side]) / self.image_patch)

        return (F.when(part["kind"] == "image", tiles("width") * tiles("height"))
                .when(part["kind"] == "audio", at_least_one(F.ceil(part["seconds"] * self.audio_tokens_a_second)))
                .otherwise(at_least_one(part["pages"]) * self.document_tokens_a_page))


def is_text(part: Column) -> Column:
    """Parts without a kind are text."""
    return F.coalesce(part["kind"], F.lit("text")) == "text"


def text_part(text: Column) -> Column:
    """The parts of a message that is text alone."""
    none = F.lit(None)
    return F.array(F.named_struct(F.lit("kind"), F.lit("text"), F.lit("text"), text, F.lit("ref"), none,
                                  F.lit("width"), none, F.lit("height"), none, F.lit("seconds"), none,
                                  F.lit("pages"), none)).cast(PARTS)


def format_conversations(messages: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """(conv_id, formatted, attachments, loss): one row per conversation.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``parts`` (see
    ``PARTS``); further columns are ignored. Turns follow their number, those
    without one last; equal numbers go by role and then by what was written.
    Repeated rows are turns of their own. A null role, text or list of parts is
    empty. Attachments and places in the loss mask name their turn, from 0;
    places count code points from the start of the written turn.

    A conversation becomes one value, so it must fit into a task's memory.
    """
    role = template.escaped(F.coalesce("role", F.lit("")))
    turns = messages.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.concat(F.lit(template.open), role, F.lit(template.body)).alias("head"),
        F.coalesce("parts", F.array().cast(PARTS)).alias("parts"))
    turns = turns.withColumn("visited", F.transform("parts", lambda p: F.when(
        is_text(p), template.escaped(F.coalesce(p["text"], F.lit("")))).otherwise(template.placeholder(p["kind"]))))
    # Where each part begins: the lengths before it, added up along the turn.
    begins = F.aggregate(
        "visited", F.array(F.char_length("head")),
        lambda found, text: F.concat(found, F.array(F.element_at(found, -1) + F.char_length(text))))
    spans = F.transform("parts", lambda p, k: F.struct(
        is_text(p).alias("learned"), begins[k].alias("start"), F.char_length(F.col("visited")[k]).alias("length")))
    attachments = F.transform(F.filter("parts", lambda p: ~is_text(p)), lambda p: F.struct(
        p["kind"].alias("kind"), p["ref"].alias("ref"), template.expanded_tokens(p).alias("tokens")))
    turns = turns.select(
        "conv_id",
        F.struct(F.col("turn").isNull().alias("unnumbered"), "turn", "role",
                 F.concat("head", F.array_join("visited", ""), F.lit(template.close)).alias("written"),
                 F.when(F.col("role") == template.learned_role, F.filter(spans, lambda s: s["learned"]))
                 .otherwise(F.filter(spans, lambda s: F.lit(False))).alias("loss"),
                 attachments.alias("attachments")).alias("turn"))
    return (turns.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
            .select("conv_id", F.array_join("turns.written", "").alias("formatted"),
                    F.flatten(F.transform("turns", lambda t, n: F.transform(t["attachments"], lambda a: F.struct(
                        n.alias("turn"), a["kind"].alias("kind"), a["ref"].alias("ref"), a["tokens"].alias("tokens")))))
                    .alias("attachments"),
                    F.flatten(F.transform("turns", lambda t, n: F.transform(t["loss"], lambda s: F.struct(
                        n.alias("turn"), s["start"].alias("start"), s["length"].alias("length"))))).alias("loss")))


def read_conversations(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Add ``turns`` and ``learned``, read from the written text and its loss mask alone.

    A turn has its ``role`` and its ``parts`` in order: an attachment as its
    placeholder in ``mark``, anything else as ``text``. Texts that stood next to
    each other come back as one. ``learned`` has the text of each masked place.
    """
    marks = "|".join(re.escape(m) for m in (template.image, template.audio, template.document))

    def part(piece: Column) -> Column:
        mark = F.when(piece.isin(template.image, template.audio, template.document), piece)
        return F.struct(mark.alias("mark"), F.when(mark.isNull(), template.unescaped(piece)).alias("text"))

    def turn(written: Column) -> Column:
        body = F.split_part(F.split_part(written, F.lit(template.body), F.lit(2)), F.lit(template.close), F.lit(1))
        pieces = F.filter(F.split(body, f"(?={marks})|(?<={marks})"), lambda p: p != "")
        return F.struct(template.unescaped(F.split_part(written, F.lit(template.body), F.lit(1))).alias("role"),
                        F.transform(pieces, part).alias("parts"))

    # Nothing stands before the first opening string, so the first piece is empty.
    written = F.split("formatted", re.escape(template.open))
    opened = len(template.open)
    return (formatted.withColumn("written", F.slice(written, 2, F.greatest(F.size(written) - 1, F.lit(0))))
            .withColumn("turns", F.transform("written", turn))
            .withColumn("learned", F.transform("loss", lambda s: template.unescaped(
                F.substring(F.col("written")[s["turn"]], s["start"] - opened + 1, s["length"]))))
            .drop("written"))


def conversation_digests(messages: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Format conversations of plain text, read them back, and sum up what came back.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``. The hashes are
    SHA-256 of the turns (role and text, each with a line end) and of the text
    under the loss mask; ``loss_chars`` and ``formatted_chars`` count code points.
    """
    parts = messages.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts"))
    read = read_conversations(format_conversations(parts, template), template)
    said = F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), F.array_join(F.transform(t["parts"], lambda p: F.coalesce(p["text"], F.lit(""))), ""),
        F.lit("\n")))
    learned = F.array_join("learned", "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.char_length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
        F.size("attachments").cast("long").alias("n_attachments"),
        F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["tokens"]).alias("attachment_tokens"))
