"""Large CSV extracts parsed by many tasks, each with a chunk of a file's bytes.

Whether a line feed ends a record depends on the quotes before it, which lie in
other chunks. So each chunk first tells in which state it ends for every state
it may begin in. Chained over a file, these answers give each chunk's true
beginning, and all chunks are then cut into records at once. Only the records
that cross a boundary are put together afterwards.

The states: ``R`` at the start of a record, ``S`` at the start of a later field,
``U`` in a field outside quotes, ``Q`` inside quotes, ``E`` after a quote inside
quotes, which either ends them or is the first of a doubled one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folhaflow.runtime import broadcast_if_small, stored
from folhaflow.schema import SOURCE_COLUMNS
from folhaflow.sources.extracts import field_count, header_contract, parsed_records

CHUNK_BYTES = 8 << 20

#: For each state, a short text after which a parser is in that state.
_BEFORE = {"R": "", "S": "", "U": "x", "Q": '"', "E": '""'}
_STATES = "".join(_BEFORE)

_INSIDE = r'"(?:[^"]++|"")*+'
_FIELD = rf'(?:{_INSIDE}"[^;\n]*+|(?!")[^;\n]*+)'
_ENDED_FIELDS = rf"^(?:{_FIELD}[;\n])*+"
# Each match begins where the one before ended, so nothing inside an open quote is taken for a record.
_ENDED_RECORD = rf"\G(?:{_FIELD};)*+{_FIELD}\n"


def split_files(files: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The bytes of ``file_id, content`` rows as numbered chunks, spread over the tasks."""
    last = F.floor((F.length("content") - 1) / chunk_bytes).cast("int")
    numbers = F.when(F.length("content") > 0, F.sequence(F.lit(0), last))
    chunks = files.select("file_id", "content", F.explode(numbers).alias("chunk"))
    part = F.substring("content", F.col("chunk") * chunk_bytes + 1, F.lit(chunk_bytes))
    return chunks.select("file_id", "chunk", part.alias("content")).repartition("file_id", "chunk")


def _end_state(text: Column) -> Column:
    """The state of a parser after a text that begins with a record or field."""
    rest = F.regexp_replace(text, _ENDED_FIELDS, "")
    return (
        F.when((rest == "") & text.endswith("\n"), "R")
        .when(rest == "", "S")
        .when(rest.rlike(rf"^{_INSIDE}\z"), "Q")
        .when(rest.rlike(rf'^{_INSIDE}"\z'), "E")
        .otherwise("U")
    )


def _start_states(chunks: DataFrame) -> DataFrame:
    """For each file, the states in which its chunks begin, as one text with a letter a chunk."""

    def follow(so_far: Column, chunk: Column) -> Column:
        after = F.call_function("translate", so_far["state"], F.lit(_STATES), chunk["ends"])
        return F.struct(after.alias("state"), F.concat(so_far["starts"], so_far["state"]).alias("starts"))

    begin = F.struct(F.lit("R").alias("state"), F.lit("").alias("starts"))
    ends = F.array_sort(F.collect_list(F.struct("chunk", "ends")))
    return chunks.groupBy("file_id").agg(F.aggregate(ends, begin, follow, lambda end: end["starts"]).alias("starts"))


def chunk_records(chunks: DataFrame) -> DataFrame:
    """The CSV records of chunked files: ``file_id``, ``is_header`` and ``record``.

    Takes ``file_id, chunk, content`` with chunks numbered from 0. A chunk may end
    anywhere, also inside quotes or a character. Empty lines are left out. A quote
    that never closes holds the rest of its file.
    """
    # One character for each byte: the characters that matter are ASCII.
    text = F.decode("content", "ISO-8859-1")
    text = F.when(F.col("chunk") == 0, F.regexp_replace(text, "^ï»¿", "")).otherwise(text)
    read = chunks.select("file_id", "chunk", text.alias("text"))
    ends = F.concat(*[_end_state(F.concat(F.lit(before), F.col("text"))) for before in _BEFORE.values()])
    # A chunk with nothing but the byte order mark changes no state.
    marked = stored(read.withColumn("ends", F.when(F.col("text") == "", _STATES).otherwise(ends)), "csv-chunks")
    starts = stored(_start_states(marked.select("file_id", "chunk", "ends")), "csv-states")

    placed = marked.join(broadcast_if_small(starts), "file_id").withColumn("start", F.expr("substring(starts, chunk + 1, 1)"))
    before = F.call_function("element_at", F.create_map(*[F.lit(x) for pair in _BEFORE.items() for x in pair]), F.col("start"))
    whole = placed.select("file_id", "chunk", "start", before.alias("before"), F.concat(before, "text").alias("text"))
    ended = whole.withColumn("ended", F.regexp_extract_all("text", F.lit(_ENDED_RECORD), F.lit(0)))
    rest = F.expr("substring(text, char_length(array_join(ended, '')) + 1)")
    pieces = ended.select(
        "file_id", "chunk", "start", "before", F.size("ended").alias("last"), F.posexplode(F.array_append("ended", rest)).alias("place", "piece")
    )
    own = F.when(F.col("place") == 0, F.expr("substring(piece, char_length(before) + 1)")).otherwise(F.col("piece"))
    begins = (F.col("place") > 0) | (F.col("start") == "R")
    pieces = stored(pieces.select("file_id", "chunk", "place", own.alias("piece"), begins.alias("begins"), (F.col("place") == F.col("last")).alias("open")), "csv-pieces")

    inner = pieces.where("begins AND NOT open")
    # At most two pieces a chunk are left: the end of an earlier record and the start of the next.
    order = Window.partitionBy("file_id").orderBy("chunk", "place")
    owner = F.last(F.when(F.col("begins"), F.col("chunk")), ignorenulls=True).over(order)
    crossing = pieces.where("open OR NOT begins").withColumn("owner", owner).groupBy("file_id", "owner").agg(
        F.array_sort(F.collect_list(F.struct("chunk", "place", "piece"))).alias("parts")
    )
    crossing = crossing.select("file_id", F.col("parts")[0]["chunk"].alias("chunk"), F.col("parts")[0]["place"].alias("place"), F.array_join("parts.piece", "").alias("piece"))
    record = F.encode(F.regexp_replace("piece", r"\r?\n\z|\r\z", ""), "ISO-8859-1").cast("string")
    both = inner.select(*crossing.columns).unionByName(crossing)
    header = (F.col("chunk") == 0) & (F.col("place") == 0)
    return both.select("file_id", header.alias("is_header"), record.alias("record")).where("record <> '' OR is_header")


def chunked_string_scan(chunks: DataFrame) -> DataFrame:
    """All-string rows of the 11 source columns from chunked files that pass validation.

    Files with a bad header or a record of another length give no rows, and
    values are kept exactly, as when a file is read whole.
    """
    records = stored(chunk_records(chunks), "csv-records")
    headers = records.where("is_header").select("file_id", F.lit("").alias("file_name"), F.col("record").cast("binary").alias("content"))
    good = header_contract(headers).where("header_ok").select("file_id")
    data = records.where("NOT is_header")
    ragged = data.where(field_count(F.col("record")) != len(SOURCE_COLUMNS)).select("file_id").distinct()
    accepted = stored(good.join(ragged, "file_id", "left_anti"), "accepted-files")
    return parsed_records(data.join(broadcast_if_small(accepted), "file_id", "left_semi"))
