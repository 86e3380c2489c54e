"""Line cleaning and benchmark passages against brute force over small made-up texts."""

import random
import re
from collections import Counter

from folhaflow.llm.decontamination import mark_contaminated
from folhaflow.llm.line_cleaning import clean_documents

_CAPITALS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_CAPITALS))


def test_document_measures_match_brute_force(spark):
    rng = random.Random(3)
    parts = ["word", "É", "a#b", "\n", "\t", " ", "\n\n", "|", "same line here\n", "one two three four five six seven eight "]
    texts = [" ".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(80)] + [None, "", "\v\f\r", "x " * 5000]
    docs = spark.createDataFrame([(i, t, "?") for i, t in enumerate(texts)], "doc_id long, text string, words string")
    for row in clean_documents(docs).collect():
        text = texts[row["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
        lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
        assert row["n_words"] == len(words)
        assert row["word_chars"] == sum(map(len, words))
        assert row["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["n_repeat_words"] == len(repeated)
        assert row["base_failed"] == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (row["base_failed"] and row["kept"])


def test_bad_lines_are_removed_before_the_verdict(spark):
    good = "This sentence has a number of plain words that say something, and it ends well."
    more = "Another line tells of rivers, bridges and old stones; nobody has removed it so far."
    bad = ["Home | News | Sport | Weather | Contact", "buy$$$ now### cheap*** stuff&&&", "Read our cookie policy."]
    rows = [("mostly good", "\n".join([good, more, *bad])), ("mostly bad", "\n".join([good, *bad * 4]))]
    found = {r["doc_id"]: r for r in clean_documents(spark.createDataFrame(rows, "doc_id string, text string")).collect()}
    assert found["mostly good"]["kept"] and not found["mostly bad"]["kept"]
    assert found["mostly bad"]["clean_text"] == good


def test_passages_match_brute_force(spark):
    rng = random.Random(4)
    vocabulary = ["the", "of", "École", "école", "x1", "Stone", "stone", "river", "über"] + [f"w{i}" for i in range(60)]
    items = [" ".join(rng.choices(vocabulary, k=k)) for k in (3, 9, 10, 11, 25, 40, 40)] + ["", None, "...", "the the the"]
    items.append(items[4])
    texts = []
    for _ in range(60):
        words = rng.choices(vocabulary, k=rng.randint(0, 80))
        if rng.random() < 0.6:
            source = (items[rng.randrange(7)] or "").split()
            start = rng.randrange(len(source))
            at = rng.randint(0, len(words))
            words[at:at] = source[start : start + rng.randint(5, 40)]
        texts.append(rng.choice([" ", ", ", "\n"]).join(words))
    texts += [texts[0], "", None, "the the the the", items[4].upper()]
    docs = spark.createDataFrame([(i, t, 0, "?") for i, t in enumerate(texts)], "doc_id long, text string, n_hit int, items string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")

    windows = {}
    for item_id, item in enumerate(items):
        words = _words(item)
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[i : i + size]), set()).add(str(item_id))
    for row in mark_contaminated(docs, benchmark).collect():
        words, hit, found = _words(texts[row["doc_id"]]), set(), set()
        for window, ids in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i : i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    found |= ids
        assert (row["n_words"], row["n_hit"], row["items"]) == (len(words), len(hit), sorted(found))
        assert row["contaminated"] == bool(hit) and found <= set(row["near_items"])


def test_passages_with_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r["contaminated"] for r in mark_contaminated(docs, none).collect()] == [False]
    assert mark_contaminated(docs.limit(0), none).count() == 0
