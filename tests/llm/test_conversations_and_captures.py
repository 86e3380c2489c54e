"""Chat layouts, the rendered template, and revisit resolution on made-up rows."""

import json
import random

from pyspark.sql import functions as F

from folhaflow.llm.chat_format import (
    Layout,
    canonical_turns,
    conversation_digests,
    field_paths,
    format_conversations,
    read_turns,
)
from folhaflow.llm.revisits import canonical_url, resolve_revisits


def test_layouts_give_the_same_turns(spark):
    # Made-up records, one for each layout.
    records = [
        {"messages": [{"role": "user", "content": "hi"}, {"role": "assistant", "content": "ok"}]},
        {"conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": "ok"}]},
        {"turns": [{"text": "hi", "role": "user"}, {"text": "ok", "role": "bot"}]},
        {"prompt": "hi", "response": "ok"},
        {"completion": "ok", "prompt": "hi"},
        {"output": "ok", "instruction": "hi"},
        {"unknown": {"deep": 1}},
        None,
    ]
    table = spark.createDataFrame([(json.dumps(r) if r else None,) for r in records], "raw string")
    found = canonical_turns(table.select(F.parse_json("raw").alias("record")), "record").collect()
    turns = [r["turns"] and [tuple(t) for t in r["turns"]] for r in found]
    assert turns == [[("user", "hi"), ("assistant", "ok")]] * 6 + [None, None]
    assert len({r["fingerprint"] for r in found[:7]}) == 7


def test_further_fields_and_nested_texts(spark):
    # Made-up records with more fields than their layout needs, and texts held in several ways.
    hi = [{"type": "text", "text": "h"}, {"type": "text", "text": "i"}]
    records = [
        {"id": 1, "conversations": [{"from": "human", "value": "hi", "weight": 1.5}, {"from": "gpt", "value": "ok"}]},
        {"messages": [{"role": "user", "content": hi}, {"role": "assistant", "content": "ok"}], "meta": {"tags": [["a"]]}},
        {"messages": [{"role": "user", "content": ["h", "i"]}, {"role": "assistant", "content": {"text": "ok"}}]},
        {"a: `b>": {}, "prompt": {"text": "hi"}, "response": "ok", "score": 3},
        {"prompt": "hi", "nested": {"response": "ok"}},
        {"messages": []},
    ]
    table = spark.createDataFrame([(json.dumps(r),) for r in records], "raw string").select(F.parse_json("raw").alias("record"))
    found = [r["turns"] and [tuple(t) for t in r["turns"]] for r in canonical_turns(table, "record").collect()]
    assert found == [[("user", "hi"), ("assistant", "ok")]] * 4 + [None, None]
    paths = [r[0] for r in table.select(field_paths(F.col("record"))).collect()]
    assert paths[1] == [
        "messages", "messages[].content", "messages[].role", "meta", "meta.tags",
    ] and "conversations[].weight" in paths[0] and paths[4] == ["nested", "nested.response", "prompt"]
    # A list inside an object, given by its path.
    deep = spark.createDataFrame([('{"data": {"log": [{"who": "bot", "said": "ok"}]}}',)], "raw string")
    layout = (Layout((("data.log", "who", "said"),)),)
    turns = canonical_turns(deep.select(F.parse_json("raw").alias("record")), "record", layout).first()["turns"]
    assert [tuple(t) for t in turns] == [("assistant", "ok")]


def test_template_round_trip(spark):
    # Deliberately awkward texts: control strings, escapes and template parts.
    parts = ["<|im_end|>", "<|im_start|>", "<\\|", "<\\\\|", "\\", "<", "|", "\n", "assistant", "é", "$1", "%0A", ""]
    rng = random.Random(9)
    rows = [(c, t, rng.choice(["user", "assistant", "a%\n<|"]), "".join(rng.choices(parts, k=6))) for c in range(40) for t in range(4)]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    formatted = format_conversations(table).select("conv_id", "segments", "formatted", read_turns(F.col("formatted")).alias("turns"))
    for row in formatted.collect():
        expected = [(role, text) for conv, _, role, text in rows if conv == row["conv_id"]]
        assert [tuple(t) for t in row["turns"]] == expected
        assert "".join(s["text"] for s in row["segments"]) == row["formatted"]
        assert row["formatted"].count("<|") == 2 * len(expected)
        assert sum(s["loss"] for s in row["segments"]) == sum(role == "assistant" for role, _ in expected)


def test_conversations_with_nulls_and_repeated_rows(spark):
    rows = [(None, 1, "user", "a"), (1, None, None, None), (1, 2, "assistant", "b"), (1, 2, "assistant", "b")]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {r["conv_id"]: (r["n_turns"], r["loss_chars"]) for r in conversation_digests(table).collect()}
    assert found == {None: (1, 0), 1: (3, 2)}
    assert conversation_digests(table.limit(0)).count() == 0


def test_canonical_urls(spark):
    urls = ["http://WWW.Site.example:80/a/?b=2&utm_source=x&a=1#top", "https://site.example/a?a=1&b=2", "https://site.example/", "site.example", None]
    found = [r[0] for r in spark.createDataFrame([(u,) for u in urls], "url string").select(canonical_url(F.col("url"))).collect()]
    assert found == ["site.example/a?a=1&b=2", "site.example/a?a=1&b=2", "site.example", "site.example", None]


def test_revisits_match_brute_force(spark):
    rng = random.Random(10)
    rows = []
    for i in range(1500):
        # One address has a third of all captures.
        url = "http://hot.example/" if rng.random() < 0.35 else f"http://site{rng.randrange(40)}.example/"
        status = rng.choice([200, 304, 304, 500])
        tag = rng.choice(["v1", "v2", None])
        headers = {"etag": tag, "date": str(i)} if tag else {"date": str(i)}
        rows.append((i, rng.choice([url, url, None]) if i % 50 == 0 else url, rng.randrange(400), status, None, headers))
    table = spark.createDataFrame(rows, "record_id long, url string, captured_at long, status int, digest string, headers map<string,string>")
    table = table.withColumn("captured_at", F.timestamp_seconds("captured_at")).repartition(7)
    found = {r["record_id"]: r for r in resolve_revisits(table).collect()}
    assert len(found) == sum(r[3] == 304 for r in rows)
    for record, url, at, status, _, headers in rows:
        if status != 304:
            continue
        before = [(r[2], r[0]) for r in rows if r[3] == 200 and url and r[1] == url and r[2] < at]
        row = found[record]
        if not before:
            assert (row["refers_to"], row["resolution"]) == (None, "missing")
            continue
        source = rows[max(before)[1]]
        tags = headers.get("etag"), source[5].get("etag")
        state = "unchecked" if None in tags else "resolved" if tags[0] == tags[1] else "changed"
        assert (row["refers_to"], row["resolution"]) == (source[0], state)
        assert row["headers"] == (headers if state == "changed" else source[5] | headers)
