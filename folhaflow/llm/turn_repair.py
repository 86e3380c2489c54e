"""Finding faults in conversations and repairing their order of roles."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folhaflow.llm.turn_edits import cheapest_edits
from folhaflow.runtime import stored

#: Rows whose symbols are gathered at once: 2 to this power.
_CHUNK_BITS = 12

_ROLES = {"u": "user", "a": "assistant"}

_SPACE = r"\x20\x09-\x0D"


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits of each turn from the symbols of whole conversations."""
    for batch in batches:
        for chunks in batch.column(0):
            chunks = chunks.as_py()
            way = cheapest_edits("".join(c["symbols"] for c in chunks))
            at = 0
            for chunk in chunks:
                steps = way[at : at + len(chunk["symbols"])]
                at += len(steps)
                # What is inserted at the end belongs to the last turn.
                end = way[-1] if at == len(way) - 1 else None
                last = [""] * (len(steps) - 1)
                yield pa.RecordBatch.from_pydict(
                    {
                        "position": range(chunk["first"], chunk["first"] + len(steps)),
                        "edits": [s.edits + e for s, e in zip(steps, [*last, end.edits if end else ""], strict=True)],
                        "inserted_before": [s.inserted for s in steps],
                        "new_role": [s.role for s in steps],
                        "inserted_after": [*last, end.inserted if end else ""],
                        "cost": [s.cost + e for s, e in zip(steps, [*[0] * len(last), end.cost if end else 0], strict=True)],
                    }
                )


def repair_turns(turns: DataFrame) -> DataFrame:
    """Find the faults of every turn and the cheapest edits that repair each conversation.

    ``turns`` has the columns ``conv_id``, ``turn``, ``role`` and ``text``; others are
    ignored. Turns are taken by number (NULL first), then role, then text. A turn's
    first fault counts: ``blank`` text, ``duplicate`` (an earlier turn has the same
    role and text) or ``truncated`` (the text does not end in ``.``, ``!`` or ``?``).
    A repaired conversation is empty or has at most one system turn and then user
    and assistant in turns.

    Returns one row per turn with its ``position`` (ascending in a conversation),
    ``fault``, the initials of its ``edits`` (Delete, Insert, Keep, Rerole), their
    ``cost``, the initials of turns ``inserted_before`` and ``inserted_after`` it, and
    its ``new_role`` (an initial, "" if it was deleted).

    A NULL text is blank; a NULL or unknown role fits nowhere. A NULL conversation id
    is one conversation, and an empty table gives no rows. Rows are spread by range,
    so the turns of one long conversation are shared by many tasks; only one letter
    per turn comes together in one.
    """
    order = ["conv_id", "turn", "role", "text"]
    placed = turns.select(*order).repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stored(placed.withColumn("position", F.monotonically_increasing_id()), "placed-turns")

    # A row is a duplicate when it is not the first with its role and text; positions
    # are unique, so neither side of this join has a hot key.
    first = placed.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("position").alias("position"))
    text = F.coalesce("text", F.lit(""))
    blank, ended = ~text.rlike(f"[^{_SPACE}]"), text.rlike(rf"[.!?][{_SPACE}]*+\z")
    faults = placed.select(
        "conv_id",
        "position",
        F.substring("role", 1, 1).alias("initial"),
        F.when(blank, "blank").when(~ended, "truncated").alias("text_fault"),
    ).join(first.select("position", F.lit(True).alias("first")), "position", "left")
    fault = F.when(F.col("first").isNull() & ~F.col("text_fault").eqNullSafe("blank"), "duplicate").otherwise(F.col("text_fault"))
    role = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("x")
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), "d").when(F.col("fault") == "truncated", F.upper(role)).otherwise(role)
    faults = stored(faults.withColumn("fault", fault).select("conv_id", "position", "fault", symbol.alias("symbol")), "turn-faults")

    gathered = F.array_sort(F.collect_list(F.struct("position", "symbol")))
    chunks = faults.groupBy("conv_id", F.shiftright("position", _CHUNK_BITS)).agg(
        F.min("position").alias("first"), F.array_join(F.transform(gathered, lambda r: r["symbol"]), "").alias("symbols")
    )
    conversations = chunks.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("first", "symbols"))).alias("chunks"))
    edits = conversations.select("chunks").mapInArrow(
        _solve, "position long, edits string, inserted_before string, new_role string, inserted_after string, cost long"
    )
    return placed.join(faults.select("position", "fault"), "position").join(edits, "position")


class _Audit:
    """Running figures of one conversation."""

    def __init__(self, conv_id):
        self.conv_id = conv_id
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.first = self.last = self.role = None
        self.turns = self.illegal = self.cost = 0
        self.edits: list[str] = []
        self.digest, self.written = hashlib.sha256(), False

    def write(self, role: str, text: str) -> None:
        self.digest.update(("\n" * self.written + role + ":" + text).encode())
        self.written = True

    def add(self, row: dict) -> None:
        if row["turn"] is not None and row["turn"] != self.last:
            self.first = row["turn"] if self.first is None else self.first
            self.last = row["turn"]
            self.turns += 1
        if row["fault"]:
            self.faults[row["fault"]] += 1
        initial = (row["role"] or " ")[0]
        self.illegal += self.role is not None and self.role + initial not in ("su", "ua", "au")
        self.role = initial
        self.cost += row["cost"]
        self.edits.append(row["edits"])
        for role in row["inserted_before"]:
            self.write(_ROLES[role], "")
        if row["new_role"]:
            kept = row["role"] and row["role"][0] == row["new_role"]
            self.write(row["role"] if kept else _ROLES[row["new_role"]], row["text"])
        for role in row["inserted_after"]:
            self.write(_ROLES[role], "")

    def result(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.edits), self.digest.hexdigest())


_FIGURES = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def conversation_audits(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the edits that repair it and a digest of the result.

    ``turns`` is as for ``repair_turns``. ``conversations`` names in ``conv_id`` all
    conversations to report; one without turns has zeros and empty text. ``gaps`` are
    missing turn numbers, ``illegal`` counts neighbours whose roles do not follow each
    other, ``audit`` has the initials of all edits, and ``repaired_sha256`` is of the
    repaired ``role:text`` lines. A SHA-256 reads its text in order, so the rows of
    one conversation pass through one task, a batch at a time.
    """

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", *_FIGURES, "audit", "repaired_sha256"]
        current, done, schema = None, [], None

        def finished() -> pa.RecordBatch:
            columns = zip(*done, strict=True)
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

        for batch in batches:
            schema = pa.schema(
                [("conv_id", batch.schema.field("conv_id").type)]
                + [(name, pa.int64()) for name in _FIGURES]
                + [(name, pa.string()) for name in names[-2:]]
            )
            for row in batch.to_pylist():
                if current is None or row["conv_id"] != current.conv_id:
                    if current is not None:
                        done.append(current.result())
                    current = _Audit(row["conv_id"])
                current.add(row)
            if done:
                yield finished()
                done = []
        if current is not None:
            done.append(current.result())
            yield finished()

    repaired = repair_turns(turns)
    id_type = turns.schema["conv_id"].dataType.simpleString()
    audits = (
        repaired.repartition("conv_id")
        .sortWithinPartitions("conv_id", "position")
        .mapInArrow(audit, f"conv_id {id_type}, {', '.join(f'{n} long' for n in _FIGURES)}, audit string, repaired_sha256 string")
    )
    asked = conversations.select(F.col("conv_id").alias("asked")).distinct()
    return asked.join(audits, F.col("asked").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("asked").alias("conv_id"),
        *[F.coalesce(name, F.lit(0)).alias(name) for name in _FIGURES],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
