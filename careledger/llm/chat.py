"""Format conversations of typed content parts as training text with a loss mask.

Each turn is rendered as `<|im_start|>role<|im_sep|>content<|im_end|>` followed by a newline. Images, audio
and documents appear in the content as placeholders such as `<|image|>`, and are listed in a separate column
with their URI and the number of tokens that the placeholder expands to.
"""

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    from_json,
    get,
    greatest,
    isnull,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    substring,
    substring_index,
    transform,
    when,
    zip_with,
)

from careledger.llm.columns import let, null_to_empty, prefix_scan
from careledger.operators.ordered import ScanSpec, scan_in_order

TURN_START = "<|im_start|>"
ROLE_END = "<|im_sep|>"
TURN_END = "<|im_end|>\n"

PART_TYPE = "struct<type:string, text:string, uri:string, width:int, height:int, seconds:double, pages:int>"
SEGMENT_CHARS = 1 << 17

_ATTACHMENT_TYPE = "struct<kind:string, uri:string, tokens:bigint>"
_PLACEHOLDER_CHARS = 10


@dataclass(frozen=True)
class PartVisitor:
    """Converts content parts to text or attachments. Subclasses can override a method or add one to `methods`."""

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256

    def methods(self) -> Mapping[str, Callable[[Column], Column]]:
        """Map each attachment type to the method that counts its tokens."""
        return {
            "image": self.visit_image,
            "audio": self.visit_audio,
            "document": self.visit_document,
        }

    def visit_image(self, part: Column) -> Column:
        """Count one token per square image patch, including partial patches."""
        return ceil(part["width"] / self.patch_pixels) * ceil(
            part["height"] / self.patch_pixels
        )

    def visit_audio(self, part: Column) -> Column:
        """Count audio tokens at a fixed rate per second."""
        return ceil(part["seconds"] * self.tokens_per_second)

    def visit_document(self, part: Column) -> Column:
        """Count a fixed number of tokens per page."""
        return part["pages"].cast("bigint") * self.tokens_per_page

    def visit_text(self, part: Column) -> Column:
        """Return the part's text, or an empty string if it is null."""
        return null_to_empty(part["text"])

    def visit(self, part: Column) -> Column:
        """Convert a part to a struct with either `text` or `attachment` set.

        A null type is treated as text, and an unrecognised type as an attachment of kind 'unknown'.
        An attachment with a missing or out-of-range size counts as one token, for its placeholder.
        """

        def build_attachment(kind: str, tokens: Column) -> Column:
            return struct(
                lit(kind), part["uri"], greatest(tokens.try_cast("int"), lit(1))
            ).cast(_ATTACHMENT_TYPE)

        cases = [
            when(part["type"] == kind, build_attachment(kind, count(part)))
            for kind, count in self.methods().items()
        ]
        is_text = coalesce(part["type"], lit("text")) == "text"
        return struct(
            when(is_text, self.visit_text(part)).alias("text"),
            when(~is_text, coalesce(*cases, build_attachment("unknown", lit(1)))).alias(
                "attachment"
            ),
        )


def text_parts(text: Column | str) -> Column:
    """Build the `parts` array for a plain-text turn."""
    return array(
        from_json(lit('{"type": "text"}'), PART_TYPE).withField(
            "text", null_to_empty(text)
        )
    )


def escape_control_tokens(text: Column) -> Column:
    """Escape `<|` by adding a backslash between any `<` and `|` separated by zero or more backslashes."""
    return regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def unescaped(text: Column) -> Column:
    """Reverse `escape_control_tokens`."""
    return regexp_replace(text, r"<\\(\\*+\|)", "<$1")


def format_conversations(
    turns_df: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_roles: Sequence[str] = ("assistant",),
    train_turn_ends: bool = False,
    segment_chars: int = SEGMENT_CHARS,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `parts` (an array of `PART_TYPE`). Other columns are ignored.

    Returns `conv_id`, `segment`, `text`, `loss_spans`, `attachments` and `attachment_tokens`. Spans and
    attachments have a `start` and an exclusive `end`, as code point offsets into `text`. The loss mask covers
    content from `trained_roles`, excluding placeholders, plus their end markers if `train_turn_ends` is set.

    Segment n holds the turns that start within the nth `segment_chars` characters of a conversation, before
    escaping. A typical conversation is therefore one row, while a very long one is split across tasks. Turns
    are ordered by `turn` (nulls last), then role and content. Duplicate rows are retained, null ids form one
    conversation, and a null role or content is treated as empty.
    """
    parts = transform(coalesce("parts", array()), lambda part: visitor.visit(part))
    parts_df = turns_df.select(
        "conv_id",
        isnull("turn").alias("unnumbered"),
        "turn",
        null_to_empty("role").alias("role"),
        parts.alias("parts"),
    )
    part_chars = transform(
        "parts.text", lambda text: coalesce(length(text), lit(_PLACEHOLDER_CHARS))
    )
    sized_df = parts_df.withColumn(
        "chars",
        _array_sum(part_chars) + length("role") + len(TURN_START + ROLE_END + TURN_END),
    )
    scan_spec = ScanSpec(
        ["unnumbered", "turn", "role", "parts"], sums={"through": col("chars")}
    )
    offsets_df = scan_in_order(sized_df, ["conv_id"], scan_spec, key_rows=turns_df)

    fragments = _build_turn_fragments(
        col("role"), col("parts"), col("role").isin(*trained_roles), train_turn_ends
    )
    sorted_turns = sort_array(
        collect_list(struct("through", fragments.alias("fragments")))
    )
    segment = expr(f"(through - chars) DIV {segment_chars}").alias("segment")
    segments_df = offsets_df.groupBy("conv_id", segment).agg(
        flatten(sorted_turns["fragments"]).alias("fragments")
    )
    return _render_segments(segments_df)


def parse_turns(text: Column | str) -> Column:
    """Parse formatted text into each turn's `role` and unescaped `text`, leaving placeholders unchanged."""

    def parse_turn(turn: Column) -> Column:
        role = substring_index(turn, ROLE_END, 1)
        content = substring_index(turn, ROLE_END, -1)
        return struct(unescaped(role).alias("role"), unescaped(content).alias("text"))

    pattern = f"(?s){re.escape(TURN_START)}(.*?){re.escape(TURN_END)}"
    return transform(regexp_extract_all(text, lit(pattern), 1), parse_turn)


def extract_loss_text(text: Column | str, loss_spans: Column | str) -> Column:
    """Extract, unescape and concatenate the spans of formatted text covered by the loss mask."""
    span_texts = transform(
        loss_spans,
        lambda span: substring(text, span["start"] + 1, span["end"] - span["start"]),
    )
    return array_join(transform(span_texts, unescaped), "")


def _build_turn_fragments(
    role: Column, parts: Column, is_trained: Column, train_turn_end: bool
) -> Column:
    """Build a turn's output fragments, each with its text, a loss flag and an optional attachment."""
    header = _build_fragment(
        concat(lit(TURN_START), escape_control_tokens(role), lit(ROLE_END))
    )
    footer = _build_fragment(lit(TURN_END), is_trained & lit(train_turn_end))
    return concat(
        array(header), _build_content_fragments(parts, is_trained), array(footer)
    )


def _build_content_fragments(parts: Column, is_trained: Column) -> Column:
    """Build the text and placeholder fragments in order.

    Adjacent text parts are concatenated before escaping, or together they could form a control token.
    """
    attachment_indices = transform(
        parts, lambda part, i: when(part["attachment"].isNotNull(), i)
    )

    def build_pair(stop: Column, prev_stop: Column) -> Column:
        start = coalesce(prev_stop + 1, lit(0))
        text = escape_control_tokens(
            array_join(F.slice(parts, start + 1, stop - start)["text"], "")
        )
        attachment = get(parts, stop)["attachment"]
        placeholder = concat(lit("<|"), attachment["kind"], lit("|>"))
        return array(
            _build_fragment(text, is_trained),
            _build_fragment(placeholder, attachment=attachment),
        )

    stops = array_append(array_compact(attachment_indices), size(parts))
    pairs = let(
        stops,
        lambda stops: transform(
            stops, lambda stop, i: build_pair(stop, get(stops, i - 1))
        ),
    )
    return F.filter(flatten(pairs), lambda fragment: fragment["text"] != "")


def _build_fragment(
    text: Column, is_trained: Column | bool = False, attachment: Column | None = None
) -> Column:
    attachment = lit(attachment).cast(_ATTACHMENT_TYPE)
    return struct(
        text.alias("text"),
        lit(is_trained).alias("trained"),
        attachment.alias("attachment"),
    )


def _render_segments(segments_df: DataFrame) -> DataFrame:
    def to_span(fragment: Column, end: Column) -> Column:
        return (
            fragment.withField("start", end - length(fragment["text"]))
            .withField("end", end)
            .dropFields("text")
        )

    end_offsets = prefix_scan(transform("fragments.text", lambda text: length(text)))
    spans_df = segments_df.withColumn(
        "spans", zip_with("fragments", end_offsets, to_span)
    )
    rendered_df = spans_df.selectExpr(
        "conv_id",
        "segment",
        "array_join(fragments.text, '') AS text",
        "transform(filter(spans, s -> s.trained), s -> named_struct('start', s.start, 'end', s.end)) AS loss_spans",
        """transform(
            filter(spans, s -> s.attachment IS NOT NULL),
            s -> named_struct(
                'kind', s.attachment.kind, 'uri', s.attachment.uri, 'tokens', s.attachment.tokens,
                'start', s.start, 'end', s.end
            )
        ) AS attachments""",
    )
    return rendered_df.withColumn(
        "attachment_tokens", _array_sum(col("attachments.tokens"))
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("bigint"), lambda acc, x: acc + x)
