"""Format conversations as training text, with attachment placeholders and a loss mask.

A turn is a list of typed parts, each rendered by a visitor: text is escaped, and an image, audio clip
or document becomes a numbered placeholder, whose URI and expanded token count are recorded.
Everything is a column expression, with a single shuffle by conversation.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    array_size,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    floor,
    format_string,
    greatest,
    isnotnull,
    lit,
    octet_length,
    posexplode_outer,
    regexp_replace,
    replace,
    row_number,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
    zeroifnull,
)

PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}
_CHAR_REFERENCE_PREFIX = "&#"


@dataclass(frozen=True)
class Template:
    """A chat template defining the turn markers and the control strings that must be escaped in text.

    A control string is escaped by replacing its first character with a numeric character reference, such
    as ``&#60;``. The same applies to ``&#`` itself, and to a partial match of either at the end of a text,
    which the next part might complete. All other text is unchanged.

    Attributes:
        reserved: The control strings, or their common prefixes. They must cover the three markers.
    """

    turn_open: str = "<|turn|>"
    role_close: str = "<|says|>"
    turn_close: str = "<|end|>"
    placeholder: str = "<|%s_%d|>"
    reserved: tuple[str, ...] = ("<|", "<s>", "</s>", "[INST]", "[/INST]")
    loss_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        for marker in (
            self.turn_open,
            self.role_close,
            self.turn_close,
            self.placeholder,
        ):
            if not marker.startswith(self.reserved):
                raise ValueError(f"{marker} is not reserved, so a text could forge it")

    def escape(self, text: Column) -> Column:
        for first_char, suffixes in self._controls().items():
            partials = [
                re.escape(suffix[:length]) + r"\z"
                for suffix in suffixes
                for length in range(len(suffix))
            ]
            pattern = f"{re.escape(first_char)}(?={'|'.join(dict.fromkeys([*map(re.escape, suffixes), *partials]))})"
            text = regexp_replace(
                text, pattern, f"{_CHAR_REFERENCE_PREFIX}{ord(first_char)};"
            )
        return text

    def unescape(self, text: Column) -> Column:
        for first_char in reversed(self._controls()):
            text = replace(
                text,
                lit(f"{_CHAR_REFERENCE_PREFIX}{ord(first_char)};"),
                lit(first_char),
            )
        return text

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation into each turn's ``role`` and ``text``; placeholders stay in the text."""

        def parse_turn(raw_turn: Column) -> Column:
            role, text = (
                self.unescape(substring_index(raw_turn, self.role_close, side))
                for side in (1, -1)
            )
            return struct(
                substr(role, lit(len(self.turn_open) + 1)).alias("role"),
                text.alias("text"),
            )

        return transform(
            array_remove(split(formatted, re.escape(self.turn_close)), ""), parse_turn
        )

    def read_loss_text(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the concatenated, unescaped text covered by ``loss_spans``."""

        def concat_spans(encoded: Column) -> Column:
            def extract_span(span: Column) -> Column:
                return substr(
                    encoded, span.byte_start + 1, span.byte_stop - span.byte_start
                ).cast("string")

            return array_join(transform(loss_spans, extract_span), "")

        # Bind the bytes once so that each span can be sliced without rescanning the text from the start.
        return self.unescape(
            transform(array(formatted.cast("binary")), concat_spans)[0]
        )

    def _controls(self) -> dict[str, list[str]]:
        """Group control string suffixes by first character, with the escape prefix first."""
        controls = [_CHAR_REFERENCE_PREFIX, *self.reserved]
        return {
            control[0]: [other[1:] for other in controls if other[0] == control[0]]
            for control in controls
        }


@dataclass(frozen=True)
class PartVisitor:
    """Renders content parts by type. Override a ``visit_`` method for a model that counts tokens differently.

    An attachment of unknown or zero size counts as one tile, one second or one page.
    """

    tile_pixels: int = 512
    tokens_per_tile: int = 256
    tokens_per_second: int = 25
    tokens_per_page: int = 1024

    def visit(self, part: Column) -> Column:
        """Return a part's ``text``, or an attachment's ``kind`` and ``tokens``. Unknown types are treated as text."""
        handlers = {
            "image": self.visit_image,
            "audio": self.visit_audio,
            "document": self.visit_document,
        }
        cases = (
            when(part["type"] == kind, _rendered_part(kind, tokens=handler(part)))
            for kind, handler in handlers.items()
        )
        return coalesce(*cases, _rendered_part(None, text=self.visit_text(part)))

    def visit_text(self, part: Column) -> Column:
        return coalesce(part["text"], lit(""))

    def visit_image(self, part: Column) -> Column:
        tiles_x, tiles_y = (
            _ceil_units(part[dim] / self.tile_pixels) for dim in ("width", "height")
        )
        return tiles_x * tiles_y * self.tokens_per_tile

    def visit_audio(self, part: Column) -> Column:
        return _ceil_units(part["seconds"]) * self.tokens_per_second

    def visit_document(self, part: Column) -> Column:
        return _ceil_units(part["pages"]) * self.tokens_per_page


def content_part(kind: str, **fields: Column) -> Column:
    """Build a content part struct of the given type. Any ``PART_FIELDS`` not provided are null."""
    values = {"type": lit(kind), **fields}
    return struct(
        *(
            values.get(name, lit(None)).cast(type_).alias(name)
            for name, type_ in PART_FIELDS.items()
        )
    )


def with_text_parts(turns: DataFrame) -> DataFrame:
    """Add a ``parts`` column that wraps each turn's ``text`` in a single text part."""
    return turns.withColumn("parts", array(content_part("text", text=col("text"))))


def format_conversations(
    turns: DataFrame,
    template: Template = Template(),
    visitor: PartVisitor = PartVisitor(),
    turns_per_segment: int | None = None,
) -> DataFrame:
    """Return one row per conversation, with its formatted text and training metadata.

    Turns are ordered by number, nulls last, with ties broken by role and content. Duplicate rows are kept as
    separate turns. A null role, text, part or list of parts is treated as empty, and null ids form one conversation.

    Args:
        turns: Rows with ``conv_id``, ``turn``, ``role`` and ``parts``, a list of ``content_part`` values.
        template: The chat template that defines the markers.
        visitor: Computes the token counts of attachments.
        turns_per_segment: Return a row per ``segment`` of this many turn numbers instead. Each row is built by
            one task, so set this if a conversation may be too large for a single row.

    Returns:
        ``conv_id``, ``n_turns`` and ``formatted``; ``loss_spans``, the code point and byte offsets of the loss
        roles' text; ``attachments``, each with its placeholder's ``number`` and ``start``, its
        ``kind``, ``uri`` and ``tokens``; and their total token count, ``attachment_tokens``.
    """
    segment_cols = (
        [floor(col("turn") / turns_per_segment).alias("segment")]
        if turns_per_segment
        else []
    )
    normalized = turns.select(
        "conv_id",
        *segment_cols,
        "turn",
        coalesce("role", lit("")).alias("role"),
        "parts",
    )
    keys = normalized.columns[: 1 + len(segment_cols)]
    turn_no = row_number().over(
        Window.partitionBy(*keys).orderBy(asc_nulls_last("turn"), "role", "parts")
    )
    numbered = normalized.withColumns(
        {"turn_no": turn_no, "n_parts": array_size("parts")}
    )
    parts = numbered.select(
        *keys,
        "turn_no",
        "role",
        "n_parts",
        posexplode_outer("parts").alias("part_no", "part"),
    )
    rendered = parts.withColumn("visited", visitor.visit(col("part"))).select(
        "*", "visited.*", "part.uri"
    )

    running_window = (
        Window.partitionBy(*keys)
        .orderBy("turn_no", "part_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    header = concat(
        lit(template.turn_open), template.escape(col("role")), lit(template.role_close)
    )
    fragments = rendered.withColumn(
        "number", count("kind").over(running_window)
    ).withColumns(
        {
            "head": when(col("part_no") > 0, "").otherwise(header),
            "body": coalesce(
                template.escape(col("text")),
                format_string(template.placeholder, "kind", "number"),
            ),
            "tail": when(col("part_no") < col("n_parts") - 1, "").otherwise(
                template.turn_close
            ),
        }
    )
    offsets = {}
    for prefix, length in (("", F.length), ("byte_", octet_length)):
        stop = F.sum(length("head") + length("body") + length("tail")).over(
            running_window
        ) - length("tail")
        offsets |= {f"{prefix}start": stop - length("body"), f"{prefix}stop": stop}

    def collect_sorted(condition: Column, *fields: Column | str) -> Column:
        return sort_array(collect_list(when(condition, struct(*fields))))

    text = collect_sorted(
        lit(True), "turn_no", "part_no", concat("head", "body", "tail").alias("piece")
    )["piece"]
    return (
        fragments.withColumns(offsets)
        .groupBy(*keys)
        .agg(
            F.max("turn_no").cast("long").alias("n_turns"),
            array_join(text, "").alias("formatted"),
            collect_sorted(
                col("role").isin(*template.loss_roles) & (col("text") != ""), *offsets
            ).alias("loss_spans"),
            collect_sorted(
                isnotnull("kind"), "number", "start", "kind", "uri", "tokens"
            ).alias("attachments"),
            zeroifnull(F.sum("tokens")).alias("attachment_tokens"),
        )
    )


def _rendered_part(
    kind: str | None, text: Column | None = None, tokens: Column | None = None
) -> Column:
    return struct(*map(lit, (kind, text, tokens))).cast(
        "struct<kind: string, text: string, tokens: long>"
    )


def _ceil_units(size: Column) -> Column:
    return greatest(ceil(size).try_cast("int"), lit(1)).cast("long")
