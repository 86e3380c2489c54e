"""Token counts of document sections, from one encoding of each whole document."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folhaflow.llm.tokenizer import rank_file, token_byte_lengths, token_ids
from folhaflow.runtime import read_table

#: What joins the fields of a document; it belongs to the field before it.
_JOINER = "\n"


def _holders(starts: np.ndarray, ends: np.ndarray, sections: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Section of each token, and which tokens reach over a boundary.

    ``sections`` has the first byte of each section. A token goes to the section
    that holds most of its bytes, and to the earlier one when they are equal.
    """
    first = np.searchsorted(sections, starts, side="right") - 1
    last = np.searchsorted(sections, ends - 1, side="right") - 1
    crossing = first != last
    for i in np.flatnonzero(crossing):
        cuts = np.clip(sections[first[i] : last[i] + 2], starts[i], ends[i])
        if len(cuts) == last[i] - first[i] + 1:
            cuts = np.append(cuts, ends[i])
        first[i] += int(np.argmax(np.diff(cuts)))
    return first, crossing


def section_tokens(
    docs: DataFrame, ranks: str, id_col: str = "doc_id", fields: tuple[str, ...] = ("text",)
) -> DataFrame:
    """Count the tokens of every line of every field.

    The fields of a row are joined by line feeds and encoded once, as a model
    reads them, with the byte-level vocabulary of the file ``ranks``. Each token's
    span is then joined to the lines it covers. A token over a boundary counts for
    the line with most of its bytes, or the earlier of equals, so that the counts
    of a document add up to its length in tokens.

    Returns one row per line: the id, ``field``, ``section`` (number of the line
    in the field), ``start`` and ``end`` (code points in the joined text, with the
    line feed), ``n_tokens`` and ``n_crossing`` (those of its tokens that reach over
    a boundary). A NULL or empty field has one empty line. Repeated and NULL ids
    stay as they are; other columns are ignored, and a text of any length is encoded whole. Nothing is shuffled.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = token_byte_lengths(ranks)
        for batch in batches:
            rows, parts = [], []
            for i, values in enumerate(zip(*(c.to_pylist() for c in batch.columns[1:]), strict=True)):
                values = [value or "" for value in values]
                text = _JOINER.join(values)
                data = np.frombuffer(text.encode(), dtype=np.uint8)
                sections = np.r_[0, np.flatnonzero(data == 0x0A) + 1]
                ends = np.cumsum(sizes[token_ids(text, ranks)])
                holder, crossing = _holders(np.r_[0, ends[:-1]] if len(ends) else ends, ends, sections)
                chars = np.r_[0, np.cumsum((data & 0xC0) != 0x80)]
                lines = [value.count("\n") + 1 for value in values]
                bounds = chars[np.r_[sections, len(data)]]
                parts.append(
                    (
                        np.repeat(np.arange(len(fields)), lines),
                        np.concatenate([np.arange(n) for n in lines]),
                        bounds[:-1],
                        bounds[1:],
                        np.bincount(holder, minlength=len(sections)),
                        np.bincount(holder[crossing], minlength=len(sections)),
                    )
                )
                rows.append(np.full(len(sections), i))
            if not rows:
                continue
            field, *numbers = (np.concatenate(column) for column in zip(*parts, strict=True))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(np.concatenate(rows))), pa.array(fields).take(pa.array(field))]
                + [pa.array(n.astype(np.int64)) for n in numbers],
                names=[id_col, "field", "section", "start", "end", "n_tokens", "n_crossing"],
            )

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, *[F.col(f).cast("string") for f in fields]).mapInArrow(
        count,
        f"`{id_col}` {id_type}, field string, section long, start long, end long, n_tokens long, n_crossing long",
    )


def document_section_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every line of every document."""
    return section_tokens(read_table(spark, data_dir, "documents"), rank_file(tokenizer_dir))
