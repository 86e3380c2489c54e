"""Credentials in texts: fixed patterns, and formats learned from labelled examples."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Callable
from math import log

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folhaflow.llm.format_grammar import Automaton, infer_automaton
from folhaflow.llm.spans import Span, as_text, count_kind, find_spans, of_kinds, without_overlap
from folhaflow.runtime import read_table

#: Kinds found by fixed patterns, in the order in which equal starts are listed.
BASE_KINDS = ("assign", "access", "hex")
#: Kind of the spans found by learned formats.
LEARNED = "format"

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: A credential starts after a character that is no letter or digit, or after an escaped one (\\n, %3D).
_START = r"(?:(?<![A-Za-z0-9])|(?<=\\[nrt])|(?<=%[0-9A-Fa-f]{2}))"
_SYMBOLS = len(string.ascii_letters + string.digits + "+/_.=-")

_WORDY = string.ascii_letters + string.digits
_ENDLESS = frozenset(_WORDY)
#: Published credential formats: literal parts, and (alphabet, length) of random parts.
CREDENTIAL_FORMATS = {
    "cloud access key id": ("AKIA", (string.ascii_uppercase + string.digits, 16)),
    "code host personal token": ("ghp_", (_WORDY, 36)),
    "code host project token": ("glpat-", (_WORDY + "_-", 20)),
    "chat bot token": ("xoxb-", (string.digits, 12), "-", (string.digits, 12), "-", (_WORDY, 24)),
    "payment live key": ("sk_live_", (_WORDY, 24)),
    "map service key": ("AIza", (_WORDY + "_-", 35)),
    "package registry token": ("npm_", (_WORDY, 36)),
    "mail service key": ("SG.", (_WORDY + "_-", 22), ".", (_WORDY + "_-", 43)),
}


def example_credentials(per_format: int = 300, seed: int = 1) -> list[tuple[str, str]]:
    """Made-up credentials of every published format, each with its format's name."""
    rng = random.Random(seed)
    return [
        (name, "".join(p if isinstance(p, str) else "".join(rng.choices(p[0], k=p[1])) for p in parts))
        for name, parts in CREDENTIAL_FORMATS.items()
        for _ in range(per_format)
    ]


def learn_formats(labelled: list[tuple[str, str]]) -> list[Automaton]:
    """One automaton for each format name among the labelled credentials."""
    examples: dict[str, list[str]] = {}
    for name, credential in labelled:
        examples.setdefault(name, []).append(credential)
    return [infer_automaton(found) for found in examples.values()]


def format_score(text: str, formats: list[Automaton]) -> float:
    """How much likelier the best format makes a string than random symbols do, as a log ratio."""
    likely = (x for x in (f.log_likelihood(text) for f in formats) if x is not None)
    return max(likely, default=float("-inf")) + len(text) * log(_SYMBOLS)


def format_finder(formats: list[Automaton], least_score: float) -> Callable[[str], list[Span]]:
    """A search for the strings of any format, also inside longer runs such as ``NAME=value`` or a URL.

    Every start at which a format can begin is scored, up to each end that no letter
    or digit follows. Of overlapping strings the one with the best score is taken.
    """
    if not formats:
        return lambda text: []
    by_first: dict[str, list[Automaton]] = {}
    for automaton in formats:
        for symbol in automaton.step[0]:
            by_first.setdefault(symbol, []).append(automaton)
    symbols = {symbol for automaton in formats for step in automaton.step for symbol in step}
    first, any_of = (f"[{''.join(map(re.escape, sorted(x)))}]" for x in (by_first, symbols))
    shortest = min(automaton.lengths[0] for automaton in formats)
    candidate = re.compile(f"{_START}(?={first}{any_of}{{{shortest - 1}}})")

    def search(text: str) -> list[Span]:
        found: list[tuple[float, int, int]] = []
        for m in candidate.finditer(text):
            start = m.start()
            scores = [
                (likely + (end - start) * log(_SYMBOLS), start, end)
                for automaton in by_first[text[start]]
                for end, likely in automaton.prefixes(text, start)
                if text[end : end + 1] not in _ENDLESS
            ]
            best = max(scores, default=None)
            if best is None or best[0] < least_score:
                continue
            if not found or found[-1][2] <= start:
                found.append(best)
            elif best[0] > found[-1][0]:
                found[-1] = best
        return [(LEARNED, start, end) for _, start, end in found]

    return search


def base_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns by start, then kind."""
    found = []
    if "=" in text or ":" in text:
        # Short values are dropped after matching, so that they still use up their text.
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], BASE_KINDS.index(s[0])))


def find_secrets(
    docs: DataFrame,
    labelled: list[tuple[str, str]],
    id_col: str = "doc_id",
    text_col: str = "text",
    least_score: float = 8.0,
) -> DataFrame:
    """Spans of credentials in each text: the id and ``spans`` (kind, start, end in code points).

    Fixed patterns give the kinds of :data:`BASE_KINDS`. From ``labelled`` (format
    name, credential) an automaton per format is inferred by merging compatible
    prefix-tree states. Every string that one of them can produce, also inside a longer
    run, becomes a ``format`` span when it is ``least_score`` (natural log) likelier
    than random symbols and no fixed pattern covers it.

    A NULL or empty text has no spans; NULL and repeated ids stay as they are;
    other columns are ignored. Each row is searched alone, and nothing is shuffled.
    """
    find_formats = format_finder(learn_formats(labelled), least_score)

    def search(text: str) -> list[Span]:
        base = base_spans(text)
        return sorted(base + without_overlap(find_formats(text), base), key=lambda s: s[1])

    return find_spans(docs, id_col, text_col, lambda texts: [search(text) for text in texts])


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials found in every document, with counts and a digest of the fixed patterns' spans."""
    spans = F.col("spans")
    return find_secrets(read_table(spark, data_dir, "documents"), example_credentials()).select(
        "doc_id",
        *[count_kind(spans, kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(as_text(of_kinds(spans, BASE_KINDS)), 256).alias("base_sha256"),
        as_text(spans).alias("spans"),
    )
