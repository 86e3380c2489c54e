"""Conversations in any known layout, rendered as one training text each."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_START, _END = "<|im_start|>", "<|im_end|>"
_TURNS = "array<struct<role string, text string>>"


@dataclass(frozen=True)
class Layout:
    """How records of one shape become turns.

    ``turns`` gives, in order, either (role, path of a text) pairs, or one
    (path of a list, role field, text field) triple for a list of messages.
    """

    turns: tuple[tuple[str, ...], ...]

    def paths(self) -> list[str]:
        """The nested field paths that a record needs for this layout, lists marked ``[]``."""
        if len(self.turns[0]) == 3:
            items, role, content = self.turns[0]
            return [f"{items}[].{role}", f"{items}[].{content}"]
        return [path for _, path in self.turns]


#: Shapes of published instruction and dialogue sets. Lists of messages come before single texts.
LAYOUTS = (
    Layout((("messages", "role", "content"),)),
    Layout((("conversations", "from", "value"),)),
    Layout((("conversation", "role", "content"),)),
    Layout((("turns", "role", "text"),)),
    Layout((("system", "instruction"), ("user", "input"), ("assistant", "output"))),
    Layout((("system", "system"), ("user", "question"), ("assistant", "answer"))),
    Layout((("user", "question"), ("assistant", "answer"))),
    Layout((("user", "instruction"), ("assistant", "output"))),
    Layout((("user", "prompt"), ("assistant", "response"))),
    Layout((("user", "prompt"), ("assistant", "completion"))),
)

#: Other names of the canonical roles.
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


#: What a variant's schema text is made of, apart from the types of single values.
_SCHEMA_PARTS = r"(?:`(?:[^`]|``)*`|\w+): |OBJECT<|ARRAY<|>"


def field_paths(record: Column) -> Column:
    """Nested field paths of a variant at every depth, lists marked ``[]``, without value types.

    The schema text is read part by part: ``open`` holds what stands before the
    fields of each object or list that has not ended yet.
    """

    def read(state: Column, part: Column) -> Column:
        path, open_, paths = state["path"], state["open"], state["paths"]
        name = F.concat(F.element_at(open_, -1), F.regexp_replace(part, ": $", ""))
        inside = F.when(path == "", "").otherwise(F.concat(path, F.lit(".")))

        def state_of(path: Column, open_: Column, paths: Column) -> Column:
            return F.struct(path.alias("path"), open_.alias("open"), paths.alias("paths"))

        return (
            F.when(part == "OBJECT<", state_of(path, F.array_append(open_, inside), paths))
            .when(part == "ARRAY<", state_of(F.concat(path, F.lit("[]")), F.array_append(open_, F.lit("")), paths))
            .when(part == ">", state_of(path, F.slice(open_, 1, F.size(open_) - 1), paths))
            .otherwise(state_of(name, open_, F.array_append(paths, name)))
        )

    nothing = F.array().cast("array<string>")
    start = F.struct(F.lit("").alias("path"), nothing.alias("open"), nothing.alias("paths"))
    parts = F.regexp_extract_all(F.schema_of_variant(record), F.lit(_SCHEMA_PARTS), F.lit(0))
    return F.aggregate(parts, start, read, lambda state: F.array_sort(state["paths"]))


def _text(value: Column) -> Column:
    """A text that is held as a string, as an object with a field ``text``, or as a list of these."""

    def single(part: Column) -> Column:
        plain = F.when(~F.schema_of_variant(part).startswith("OBJECT<"), F.try_variant_get(part, "$", "string"))
        return F.coalesce(plain, F.try_variant_get(part, "$.text", "string"))

    parts = F.transform(F.try_variant_get(value, "$", "array<variant>"), single)
    return F.when(F.schema_of_variant(value).startswith("ARRAY<"), F.array_join(parts, "")).otherwise(single(value))


def _turns(record: Column, layout: Layout) -> Column:
    """The turns of a record of this layout."""
    if len(layout.turns[0]) == 3:
        items, role, content = layout.turns[0]
        listed = F.try_variant_get(record, f"$.{items}", f"array<struct<`{role}` string, `{content}` variant>>")
        return F.transform(listed, lambda t: F.struct(t[role].alias("role"), _text(t[content]).alias("text")))
    texts = [(role, _text(F.try_variant_get(record, f"$.{path}", "variant"))) for role, path in layout.turns]
    return F.array(*[F.struct(F.lit(role).alias("role"), text.alias("text")) for role, text in texts])


def canonical_turns(records: DataFrame, record_col: str, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Add ``fingerprint`` and ``turns`` to records held as variants.

    The fingerprint is the hash of a record's nested field paths. A layout fits when
    the hashes of all paths that it needs are among the record's, so further fields
    do not matter; the first of ``layouts`` that fits gives the turns. A NULL text is
    empty and a NULL role too; other names of a role become the canonical one. A
    record of an unknown shape, also NULL or without any message, has NULL turns,
    so that its fingerprint can be counted and a layout added.
    """

    def marks(paths: Column) -> Column:
        hashes = F.transform(paths, lambda path: F.xxhash64(path))
        fits = [F.size(F.array_except(F.array(*[F.xxhash64(F.lit(p)) for p in x.paths()]), hashes)) == 0 for x in layouts]
        first = F.coalesce(*[F.when(fit, F.lit(i)) for i, fit in enumerate(fits)])
        return F.struct(F.xxhash64(F.array_join(paths, ",")).alias("hash"), first.alias("layout"))

    # The list of one entry makes the paths a value that is computed once.
    marked = records.withColumn("fingerprint", F.transform(F.array(field_paths(F.col(record_col))), marks)[0])
    chosen = reduce(
        lambda rest, i: F.when(F.col("fingerprint.layout") == i, _turns(F.col(record_col), layouts[i])).otherwise(rest),
        reversed(range(len(layouts))),
        F.lit(None).cast(_TURNS),
    )
    names = F.create_map(*[F.lit(x) for pair in ROLE_NAMES.items() for x in pair])
    return (
        marked.withColumn("turns", chosen)
        .withColumn("fingerprint", F.col("fingerprint.hash"))
        .withColumn(
            "turns",
            F.transform(
                "turns",
                lambda t: F.struct(
                    F.coalesce(names[t["role"]], t["role"], F.lit("")).alias("role"),
                    F.coalesce(t["text"], F.lit("")).alias("text"),
                ),
            ),
        )
    )


def conversation_records(rows: DataFrame) -> DataFrame:
    """One record per conversation from a table with one row per turn.

    Takes ``conv_id, turn, role, text`` and returns ``conv_id, record``. Turns
    are ordered by number, then role and text; NULL numbers come first, repeated
    rows stay, and rows without a conversation id make one conversation.
    """
    turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    messages = F.transform(turns, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return rows.groupBy("conv_id").agg(F.to_variant_object(F.struct(messages.alias("turns"))).alias("record"))


def _escape(text: Column) -> Column:
    """Put one more backslash into every "<|" or "<\\...\\|", so that no control string is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def render(turns: Column, trained_role: str = "assistant") -> Column:
    """Segments ``text, loss`` that joined make the training text of the turns.

    Each turn is ``<|im_start|>role``, a line feed, the text, ``<|im_end|>`` and
    a line feed. The loss covers the texts of ``trained_role`` and nothing else.
    Control strings inside texts and roles are escaped, line feeds in roles too.
    """

    def segments(turn: Column) -> Column:
        role = F.replace(F.replace(turn["role"], F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))
        plain = F.lit(False).alias("loss")
        return F.array(
            F.struct(F.concat(F.lit(_START), _escape(role), F.lit("\n")).alias("text"), plain),
            F.struct(_escape(turn["text"]).alias("text"), (turn["role"] == trained_role).alias("loss")),
            F.struct(F.lit(f"{_END}\n").alias("text"), plain),
        )

    return F.flatten(F.transform(turns, segments))


def read_turns(formatted: Column) -> Column:
    """The turns of a rendered text, as they were before."""

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        length = F.char_length(piece) - F.char_length(role) - 2 - len(_END)
        text = F.substring(piece, F.char_length(role) + 2, length)
        role = F.replace(F.replace(_unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))
        return F.struct(role.alias("role"), _unescape(text).alias("text"))

    pieces = F.split(formatted, r"<\|im_start\|>")
    return F.transform(F.slice(pieces, 2, F.size(pieces)), turn)


def format_conversations(rows: DataFrame) -> DataFrame:
    """Training text of every conversation in a table with one row per turn.

    Returns ``conv_id``, ``fingerprint``, ``formatted`` and ``segments`` (the same
    text in parts, each with its loss mask).
    """
    turns = canonical_turns(conversation_records(rows), "record")
    return turns.select("conv_id", "fingerprint", render(F.col("turns")).alias("segments")).withColumn(
        "formatted", F.array_join("segments.text", "")
    )


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Digests of the turns and the trained text, read back from the rendered conversations."""
    formatted = format_conversations(rows).select(
        "conv_id",
        read_turns(F.col("formatted")).alias("turns"),
        F.array_join(
            F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: _unescape(s["text"])), ""
        ).alias("trained"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return formatted.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )
