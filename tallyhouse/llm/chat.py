"""Formatting conversations of typed content parts for training, from built-in functions only.

A turn is a list of text, image, audio and document parts. A visitor flattens each into text: an attachment becomes a
placeholder, and its reference and the tokens it will expand to are recorded beside the text.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.text import ColumnOrName, as_column
from tallyhouse.llm.conversations import (
    SEGMENT,
    SEGMENT_TURNS,
    assign_segments,
    aggregate_by_conversation,
)
from tallyhouse.llm.corpus import sanitized_text

PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}

_PART_SEPARATOR = "\n"


def content_part(kind: str, **fields: ColumnOrName) -> Column:
    """A part of the type ``text``, ``image``, ``audio`` or ``document``. Fields that are not given are null."""
    given = {"type": F.lit(kind)} | {
        name: as_column(value) for name, value in fields.items()
    }
    return F.struct(
        *(
            given.get(name, F.lit(None)).cast(PART_FIELDS[name]).alias(name)
            for name in PART_FIELDS
        )
    )


def with_text_part(turns: DataFrame) -> DataFrame:
    """Rows that have a plain ``text``, with that as the only one of their ``parts``."""
    return turns.withColumn("parts", F.array(content_part("text", text="text")))


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings of a chat format.

    Inside a text, a control string gets a backslash after its first character. So does one that already has
    backslashes there, which makes the escaping reversible and leaves all other text alone.
    """

    begin: str = "<s>"
    turn_begin: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    end: str = "</s>"
    image: str = "<|image|>"
    audio: str = "<|audio|>"
    document: str = "<|document|>"
    # Control strings of other formats, which a tokenizer may know too.
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self):
        special = {control[:1] for control in self.controls} | {"\\", _PART_SEPARATOR}
        for control in self.controls:
            if (
                len(control) < 2
                or control[0] in ("\\", _PART_SEPARATOR)
                or special & set(control[1:])
            ):
                raise ValueError(
                    f"{control!r} could overlap with another control string or with an escape"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        """Every string that must not appear in a text."""
        turns = self.begin, self.turn_begin, self.role_end, self.turn_end, self.end
        return *turns, self.image, self.audio, self.document, *self.reserved

    def escape(self, text: Column) -> Column:
        """The text, empty if null, without control strings."""
        return F.regexp_replace(
            sanitized_text(text), self._opening_character(), r"$0\\"
        )

    def unescape(self, text: Column) -> Column:
        """The text as it was before ``escape``."""
        return F.regexp_replace(text, rf"({self._opening_character()})\\", "$1")

    def _opening_character(self) -> str:
        """A pattern for the first character of a control string, with any backslashes before the rest of it."""
        by_first = groupby(sorted(self.controls), key=lambda control: control[0])
        rests = {
            first: "|".join(rf"\Q{control[1:]}\E" for control in controls)
            for first, controls in by_first
        }
        return "|".join(
            rf"\Q{first}\E(?=\\*+(?:{rest}))" for first, rest in rests.items()
        )


@dataclass(frozen=True)
class TokenCosts:
    """What a placeholder expands to. A missing or impossible size counts as the smallest: a tile, second or page."""

    tile_pixels: int = 512
    per_tile: int = 170
    per_image: int = 85
    per_second: int = 25
    per_page: int = 258


class PartVisitor(ABC):
    """An expression over a content part, stated once for each type. Null parts and unknown types count as text."""

    def visit(self, part: Column) -> Column:
        """The expression that fits the part's type."""
        return (
            F.when(part["type"] == "image", self.image(part))
            .when(part["type"] == "audio", self.audio(part))
            .when(part["type"] == "document", self.document(part))
            .otherwise(self.text(part))
        )

    @abstractmethod
    def text(self, part: Column) -> Column: ...

    @abstractmethod
    def image(self, part: Column) -> Column: ...

    @abstractmethod
    def audio(self, part: Column) -> Column: ...

    @abstractmethod
    def document(self, part: Column) -> Column: ...


@dataclass(frozen=True)
class PartFlattener(PartVisitor):
    """Gives a part's ``text`` in the formatted conversation, and an attachment's ``type``, ``uri`` and ``tokens``."""

    template: ChatTemplate
    costs: TokenCosts

    def text(self, part: Column) -> Column:
        return self._flat(
            self.template.escape(part["text"]), F.lit(None), F.lit(None), F.lit(None)
        )

    def image(self, part: Column) -> Column:
        across, down = (
            _ceil_units(part[side] / self.costs.tile_pixels)
            for side in ("width", "height")
        )
        tokens = self.costs.per_image + across * down * self.costs.per_tile
        return self._flat(F.lit(self.template.image), part["type"], part["uri"], tokens)

    def audio(self, part: Column) -> Column:
        tokens = _ceil_units(part["seconds"]) * self.costs.per_second
        return self._flat(F.lit(self.template.audio), part["type"], part["uri"], tokens)

    def document(self, part: Column) -> Column:
        tokens = _ceil_units(part["pages"]) * self.costs.per_page
        return self._flat(
            F.lit(self.template.document), part["type"], part["uri"], tokens
        )

    @staticmethod
    def _flat(text: Column, kind: Column, uri: Column, tokens: Column) -> Column:
        return F.struct(text, kind, uri, tokens).cast(
            "struct<text: string, type: string, uri: string, tokens: bigint>"
        )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    costs: TokenCosts = TokenCosts(),
    *,
    trained_role: str = "assistant",
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``parts`` (see ``content_part``).

    Each conversation becomes one text. So that an endless one overloads no task, that text is stored in ``segments``
    of ``segment_turns`` turns: joined by ``segment``, they are the same whatever their size and whatever the turns'
    numbers. A row has ``n_turns``, its piece of the ``text``, the ``loss_spans`` (``start``, ``stop``) of the trained
    role's text parts, the ``attachments`` (``start``, ``turn``, ``type``, ``uri``, ``tokens``) in the order of their
    placeholders, and their sum ``attachment_tokens``. Positions count the code points of the piece from 0.

    A turn's parts are joined by line feeds, and none is cut, however long. Null roles, texts and part lists are
    empty. Rows without a turn number come last. Rows that tie, repeated ones included, all stay, in the order of role
    and content. Rows without a ``conv_id`` form one conversation, and no rows give no rows.
    """
    flattened = turns.select(
        "conv_id",
        "turn",
        sanitized_text("role").alias("role"),
        F.coalesce(
            F.transform("parts", PartFlattener(template, costs).visit), F.array()
        ).alias("parts"),
    )
    order = [F.asc_nulls_last("turn"), "role", "parts"]
    begin = F.when(F.col("segment") == 0, template.begin).otherwise("")
    end = F.when(F.col("segment") == F.col("segments") - 1, template.end).otherwise("")
    opening = F.concat(
        F.lit(template.turn_begin),
        template.escape(F.col("role")),
        F.lit(template.role_end),
    )
    content = F.array_join("parts.text", _PART_SEPARATOR)
    length = F.length(opening) + F.length(content) + len(template.turn_end)
    so_far = (
        Window.partitionBy(*SEGMENT)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    start = F.length(begin) + F.sum(length).over(so_far) - length
    placed = assign_segments(flattened, order, segment_turns).withColumn("start", start)

    def located(part: Column, index: Column) -> Column:
        start = F.aggregate(
            F.slice("parts.text", 1, index),
            F.col("start") + F.length(opening),
            lambda position, text: position + F.length(text) + len(_PART_SEPARATOR),
        )
        return part.withField("start", start)

    def loss_span(part: Column) -> Column:
        return F.struct(
            part["start"].alias("start"),
            (part["start"] + F.length(part["text"])).alias("stop"),
        )

    def attachment(part: Column) -> Column:
        return F.struct(
            part["start"].alias("start"),
            "turn",
            *(part[f].alias(f) for f in ("type", "uri", "tokens")),
        )

    trained = F.filter(
        "parts", lambda part: part["type"].isNull() & (F.col("role") == trained_role)
    )
    turn = F.struct(
        "start",
        F.concat(opening, content, F.lit(template.turn_end)).alias("text"),
        F.transform(trained, loss_span).alias("loss_spans"),
        F.transform(
            F.filter("parts", lambda part: part["type"].isNotNull()), attachment
        ).alias("attachments"),
    )
    segments = (
        placed.withColumn("parts", F.transform("parts", located))
        .groupBy(*SEGMENT)
        .agg(
            F.count("*").alias("n_turns"),
            F.sort_array(F.collect_list(turn)).alias("turns"),
        )
    )
    formatted = segments.select(
        *SEGMENT,
        "n_turns",
        F.concat(begin, F.array_join("turns.text", ""), end).alias("text"),
        F.flatten("turns.loss_spans").alias("loss_spans"),
        F.flatten("turns.attachments").alias("attachments"),
    )
    return formatted.withColumn(
        "attachment_tokens",
        F.expr("aggregate(attachments.tokens, 0L, (sum, n) -> sum + n)"),
    )


def summarize_formatted(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """What the formatted texts and their loss spans alone say of each conversation, for checking them against a source.

    ``turns_sha256`` is the digest of role, line feed, content and line feed of its ``n_turns`` turns. ``loss_chars``
    and ``loss_sha256`` are of all that lies under the loss mask, unescaped, and ``formatted_chars`` of the whole text.
    """
    turns = parse_turns("text", template)
    transcript = F.transform(
        turns,
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["content"], F.lit("\n")),
    )
    segments = formatted.select(
        *SEGMENT,
        F.size(turns).cast("bigint").alias("n_turns"),
        F.array_join(transcript, "").alias("turns"),
        F.array_join(extract_loss_span_texts("text", "loss_spans", template), "").alias(
            "loss"
        ),
        F.length("text").cast("bigint").alias("formatted_chars"),
    ).withColumn("loss_chars", F.length("loss").cast("bigint"))
    totals = aggregate_by_conversation(
        segments,
        sums=["n_turns", "loss_chars", "formatted_chars"],
        digests=["turns", "loss"],
    )
    return totals.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
    )


def parse_turns(text: ColumnOrName, template: ChatTemplate = ChatTemplate()) -> Column:
    """The ``role`` and ``content`` of each turn of a formatted text, unescaped. Placeholders stay in the content."""

    def parsed(turn: Column) -> Column:
        role = F.substring_index(turn, template.role_end, 1)
        content = F.substring_index(
            F.substring_index(turn, template.turn_end, 1), template.role_end, -1
        )
        return F.struct(
            template.unescape(role).alias("role"),
            template.unescape(content).alias("content"),
        )

    turns = F.filter(
        F.split(text, rf"\Q{template.turn_begin}\E"), lambda _, index: index > 0
    )
    return F.transform(turns, parsed)


def extract_loss_span_texts(
    text: ColumnOrName,
    loss_spans: ColumnOrName,
    template: ChatTemplate = ChatTemplate(),
) -> Column:
    """What lies under each span of the loss mask, unescaped."""

    def under(span: Column) -> Column:
        start = span["start"].cast("int")
        stop = span["stop"].cast("int")
        return template.unescape(F.substring(text, start + 1, stop - start))

    return F.transform(loss_spans, under)


def _ceil_units(units: Column) -> Column:
    """The number of started units, and 1 where that is missing, not positive or not a plausible number."""
    return F.when((units > 0) & (units < 1 << 31), F.ceil(units)).otherwise(1)
