"""Personal data in texts: fixed patterns, and a sequence tagger for what has no fixed form."""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folhaflow.llm.sequence_tagger import Tagger, train_tagger
from folhaflow.llm.spans import Span, as_text, count_kind, find_spans, of_kinds, without_overlap
from folhaflow.runtime import read_table

#: Kinds found by fixed patterns, in the order in which they are listed.
BASE_KINDS = ("email", "ip", "card", "phone")
#: Label of words that are no personal data.
OTHER = "-"

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NO_DIGIT = re.compile(r"[^0-9]+")
_DIGIT = re.compile(r"[0-9]")
_WORD = re.compile(r"\S+")
#: Characters whose words are tagged at once.
_BLOCK_CHARS = 1 << 22


def _emails(text: str) -> Iterator[Span]:
    """Addresses around each "@": the text is read once, however long its words are."""
    after, at = 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at + 1)
        before = text[after:at]
        start = after + len(before.rstrip(_LOCAL))
        if domain and start < at:
            yield "email", start, domain.end()
            after = domain.end()
        else:
            after = at + 1
        at = text.find("@", after)


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def base_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns by kind, then start."""
    found = list(_emails(text))
    if _DIGIT.search(text) is None:
        return found
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m.groups()):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = _NO_DIGIT.sub("", m[0])
        if 16 <= len(digits) <= 19 and _passes_luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 8 <= len(_NO_DIGIT.sub("", m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


#: Made-up sentences for training. A word in braces stands for a value of that kind.
_SENTENCES = (
    "please call {local_phone} after noon",
    "phone {local_phone} or write to us",
    "tel. {local_phone} fax {local_phone}",
    "Telefon {local_phone} im Büro",
    "téléphone {local_phone} le matin",
    "teléfono {local_phone} por la tarde",
    "her social security number is {national_id} and",
    "SSN {national_id} was on the form",
    "ssn: {national_id}",
    "born {birth_date} in a small town",
    "date of birth {birth_date} as stated",
    "geboren am {birth_date} in der Stadt",
    "née le {birth_date} à la ville",
    "nacido el {birth_date} en la ciudad",
    "transfer it to {account} today",
    "IBAN {account} of the club",
    "the meeting on {date} was short",
    "published {date} and revised {date}",
    "in {year} there were {number} people",
    "it costs {price} or {price} each",
    "version {version} of the {number} files",
    "the {number} of {number} words and {code} here",
    "and the {code} is on the list",
    "{code}",
    'token = "{code}" in the text',
    "LOUD!! WORDS!! {code}!! OF!! NOISE!! HERE!!",
    "odd### marks&&& {code}%%% on*** words$$$",
    "a | table | {code} | of | {number} | cells",
    "{number} {number} {number} {number}",
    "from {time} to {time} every day",
    "between pages {number} and {number} of it",
    "no numbers are in this sentence at all",
    "my name is {person} and I live here",
    "Mr. {surname} said so",
    "{word} {word} Mr. {surname} {word} {word}",
    "{word} {word} {person} {word} {word}. {title} {word}",
    "Mrs. {person} and Dr. {person} were there",
    "a letter from {person} to the editor",
    "Dear {person} thank you",
    "signed by {person} on {date}",
    "Herr {surname} und Frau {surname} kamen",
    "ich heiße {person} und wohne hier",
    "je m'appelle {person} et",
    "Madame {surname} est venue",
    "me llamo {person} y vivo aquí",
    "el señor {person} dijo",
    "{person} was here",
    "she lives at {address} in town",
    "address: {address}",
    "send it to {address} today",
    "er wohnt in der {address} im Haus",
    "il habite {address} à la ville",
    "vive en {address} con ella",
    "{title} {word} {word} the {title} {word} of {word}",
    "{word} {word} {word}. {title} {word} {word}, {word} {word}",
    "{title} {title} {title} {word}",
    "{title} {word} de {word} la {word}. {title} {title}",
    "{number} {title} {word} {title} {number} {word}",
    "the {title} {title} is in {title} and {title}",
    "der {title} und die {title} in {title}",
    "{title}. {title}. {title}, {word} {title}.",
    "{title} | {word} | {title} | {word}",
    "{title}%%% {word}&&& {word}### {title}, {word}*** {word}$$$ {title}.$$$ {word},%%%",
    "{repeated} {word} {title}",
    "{text} {text}",
    "{text} {number} {text}",
    "{text}",
    "{text} {text} {text}",
    "{title}. {title}. {text}",
    "{title} {text}",
    "{text} {code} {text}",
)

_GIVEN = "Anna Maria John Peter Laura Paul Julia Thomas Sofia David Emma Lukas Marie Pierre Carlos Lucia James Sarah Hans Claire".split()
_FAMILY = "Smith Miller Schmidt Weber Martin Dubois Garcia Lopez Brown Wilson Fischer Moreau Torres Clark Wagner Laurent".split()
_STREETS = "Mill Oak Church Station Garden River Park King Bridge Hill".split()


def example_sentences(per_sentence: int = 24, seed: int = 1) -> list[tuple[list[str], list[str]]]:
    """A small labelled table of made-up sentences: words, and a label for each word."""
    rng = random.Random(seed)

    def digits(n: int) -> str:
        return "".join(rng.choices("0123456789", k=n))

    def word() -> str:
        return "".join(rng.choices("eeeaaiioutnnrrsshldcmßéñ", k=rng.randint(2, 11)))

    def text() -> str:
        """Words that name nobody: plain, repeated or full of symbols."""
        if rng.random() < 0.1:
            return " ".join([rng.choice([word(), word().capitalize()])] * 8)
        names = [name.lower() for name in (*_STREETS, "street", "road", "avenue", "lane", "rue", "calle", "plaza")]
        symbols = rng.choice([[""], [""], ["###", "%%%", "&&&", "$$$", "***"]])
        words = [rng.choice(names) if rng.random() < 0.2 else word() for _ in range(12)]
        return " ".join(
            (x.capitalize() if rng.random() < 0.2 else x) + rng.choice(["", "", "", ",", "."]) + rng.choice(symbols) for x in words
        )

    def family() -> str:
        return rng.choice(_FAMILY) if rng.random() < 0.5 else word().capitalize()

    def address() -> str:
        name = rng.choice(_STREETS) if rng.random() < 0.5 else word().capitalize()
        number = rng.randint(1, 400)
        return rng.choice(
            [
                f"{number} {name} {rng.choice(['Street', 'Road', 'Avenue', 'Lane'])}",
                f"{name}{rng.choice(['straße', 'weg'])} {number}",
                f"{name} {rng.choice(['Straße', 'Allee', 'Platz'])} {number}",
                f"{number} {rng.choice(['rue', 'avenue', 'boulevard'])} {name}",
                f"{rng.choice(['Calle', 'Avenida', 'Plaza'])} {name} {number}",
            ]
        )

    def date() -> str:
        day, month, year = rng.randint(1, 28), rng.randint(1, 12), rng.randint(1930, 2020)
        return rng.choice([f"{day:02}/{month:02}/{year}", f"{day}.{month}.{year}", f"{year}-{month:02}-{day:02}"])

    values = {
        "local_phone": lambda: rng.choice(
            [f"({digits(3)}) {digits(3)}-{digits(4)}", f"{digits(3)}-{digits(3)}-{digits(4)}", f"0{digits(2)} {digits(3)} {digits(4)}"]
        ),
        "national_id": lambda: f"{digits(3)}-{digits(2)}-{digits(4)}",
        "birth_date": date,
        "account": lambda: " ".join([rng.choice(["DE", "FR", "ES"]) + digits(2), *[digits(4) for _ in range(4)], digits(2)]),
        "person": lambda: f"{rng.choice(_GIVEN)} {family()}",
        "surname": family,
        "repeated": lambda: " ".join([word().capitalize()] * 6),
        "text": text,
        "address": address,
        "word": word,
        "title": lambda: word().capitalize(),
        "date": date,
        "year": lambda: str(rng.randint(1800, 2030)),
        "number": lambda: digits(rng.randint(1, 6)),
        "price": lambda: rng.choice("$€") + f"{digits(2)}.{digits(2)}",
        "version": lambda: f"{digits(1)}.{digits(2)}",
        "code": lambda: digits(rng.randint(7, 20)) if rng.random() < 0.5 else f"{rng.getrandbits(160):040x}",
        "time": lambda: f"{rng.randint(0, 23)}:{rng.randint(10, 59)}",
    }
    private = {kind: kind for kind in ("local_phone", "national_id", "birth_date", "account", "person", "address")}
    private["surname"] = "person"
    table = []
    for sentence in _SENTENCES:
        for _ in range(per_sentence):
            words, labels = [], []
            for part in sentence.split():
                before, brace, rest = part.partition("{")
                kind, _, after = rest.partition("}")
                value = f"{before}{values[kind]()}{after}".split() if brace else [part]
                if kind and not after and rng.random() < 0.2:
                    value[-1] += rng.choice(".,;")
                words += value
                labels += [private.get(kind, OTHER)] * len(value)
            table.append((words, labels))
    return table


def _tagged_spans(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """Spans of the labelled words of each text."""
    found: list[list[Span]] = []
    waiting, size = [], 0
    for i, text in enumerate(texts, 1):
        waiting.append(text)
        size += len(text)
        if size >= _BLOCK_CHARS or i == len(texts):
            paths = tagger.tag([text.split() for text in waiting])
            found += [_joined(text, path, tagger.labels) for text, path in zip(waiting, paths, strict=True)]
            waiting, size = [], 0
    return found


def _joined(text: str, path: np.ndarray, labels: tuple[str, ...]) -> list[Span]:
    """One span for each run of words with the same label."""
    found: list[Span] = []
    if OTHER in labels and (path == labels.index(OTHER)).all():
        return found
    previous = OTHER
    for m, label in zip(_WORD.finditer(text), (labels[x] for x in path), strict=True):
        end = m.start() + len(m[0].rstrip(".,;:"))
        if label != OTHER and label == previous:
            found[-1] = (label, found[-1][1], max(end, found[-1][2]))
        elif label != OTHER and end > m.start():
            found.append((label, m.start(), end))
        else:
            label = OTHER
        previous = label
    return found


def _find(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    out = []
    for text, learned in zip(texts, _tagged_spans(texts, tagger), strict=True):
        base = base_spans(text)
        out.append(base + without_overlap(learned, base))
    return out


def find_personal_data(
    docs: DataFrame, labelled: list[tuple[list[str], list[str]]], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Spans of personal data in each text: the id and ``spans`` (kind, start, end in code points).

    Fixed patterns give the kinds of :data:`BASE_KINDS`. A conditional random field
    trained on ``labelled`` (words, labels) adds spans of its own labels where the
    patterns found nothing: it decodes all words of a text.

    A NULL or empty text has no spans; NULL and repeated ids stay as they are;
    other columns are ignored. Each row is searched alone, and nothing is shuffled.
    """
    tagger = train_tagger(labelled)
    return find_spans(docs, id_col, text_col, lambda texts: _find(texts, tagger))


def mask(text: str, spans: list[Span]) -> str:
    """The text with ``<kind>`` in place of each span; of overlapping spans the first stands for all."""
    parts, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            parts += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def mask_personal_data(
    docs: DataFrame,
    labelled: list[tuple[list[str], list[str]]],
    text_col: str = "text",
    leave: tuple[str, ...] = (),
) -> DataFrame:
    """Replace the personal data in ``text_col``, but for kinds in ``leave``.

    All columns and rows stay, and a NULL text stays NULL.
    """
    tagger = train_tagger(labelled)
    place = docs.columns.index(text_col)

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(place).to_pylist()
            found = _find([text or "" for text in texts], tagger)
            found = [[span for span in spans if span[0] not in leave] for spans in found]
            masked = [text and mask(text, spans) for text, spans in zip(texts, found, strict=True)]
            yield batch.set_column(place, batch.schema.field(place), pa.array(masked, batch.column(place).type))

    return docs.mapInArrow(replace, docs.schema)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in every document, with counts and a digest of the fixed patterns' spans."""
    spans = F.col("spans")
    return find_personal_data(read_table(spark, data_dir, "documents"), example_sentences()).select(
        "doc_id",
        *[count_kind(spans, kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(as_text(of_kinds(spans, BASE_KINDS)), 256).alias("base_sha256"),
        as_text(spans).alias("spans"),
    )
