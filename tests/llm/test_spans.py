"""Credentials and personal data in texts made up for the tests."""

import random
import re

from folhaflow.llm import personal_data, secrets
from folhaflow.llm.sequence_tagger import features, train_tagger


def _luhn(digits):
    total = 0
    for place, digit in enumerate(map(int, reversed(digits))):
        total += digit if place % 2 == 0 else (2 * digit - 9 if digit > 4 else 2 * digit)
    return total % 10 == 0


def test_fixed_secret_patterns_match_plain_search():
    rng = random.Random(6)
    # Made-up fragments, none of them a real credential.
    parts = ["token", "Secret", "ſecret", "api_key", "apikey", '"', "'", " ", " = ", ":", "=", "abc", "abcdef12", "AKIA", "A1B2C3D4E5F6G7H8", "0123456789abcdef", "é", "\n"]
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 14)))
        expected = [("assign", *m.span()) for m in re.finditer(assign, text, re.I | re.A) if len(m[2]) >= 6]
        expected += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        expected += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        expected.sort(key=lambda s: (s[1], secrets.BASE_KINDS.index(s[0])))
        assert secrets.base_spans(text) == expected


def test_learned_formats_find_unseen_credentials_and_leave_words():
    formats = secrets.learn_formats(secrets.example_credentials())
    unseen = [credential for _, credential in secrets.example_credentials(20, seed=2)]
    scores = [secrets.format_score(credential, formats) for credential in unseen]
    assert sum(score >= 8 for score in scores) >= 0.95 * len(scores)
    for word in ("internationalisation2024", "section-4.2.1-overview-of-things", "abcdefghijklmnopqrst1", "2024-01-02/report_final.v2"):
        assert secrets.format_score(word, formats) < 8


def test_credentials_inside_longer_runs():
    formats = secrets.learn_formats(secrets.example_credentials())
    find = secrets.format_finder(formats, 8.0)
    # Made-up credentials, none of them real.
    unseen = [c for _, c in secrets.example_credentials(25, seed=4) if secrets.format_score(c, formats) >= 8]
    assert len(unseen) >= 190 and any(not re.search("[0-9]", c) for c in [*unseen, "glpat-" + "aBcDeFgHiJ" * 2])
    for before, after in (("GH_PAT=", ""), ("https://host.example/a/b?key=", "&x=1"), ("/v1/", "/items"), (r"one\n", r"\n"), ("k%3D", "%26"), ("see ", ".")):
        for credential in unseen:
            start = len(before)
            assert find(before + credential + after) == [("format", start, start + len(credential))], (before, credential)
    assert find("glpat-" + "aBcDeFgHiJ" * 2) == [("format", 0, 26)]
    assert find("x" + unseen[0]) == find(unseen[0] + "x") == []


def test_secret_rows(spark):
    made_up = secrets.example_credentials(1, seed=3)[1][1]
    rows = [(1, f"é {made_up} end", 0), (None, None, 0), (2, "", 0), (2, "plain text", 0)]
    found = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string, spans int"), secrets.example_credentials())
    spans = [(r["doc_id"], [tuple(s) for s in r["spans"]]) for r in found.collect()]
    assert spans == [(1, [("format", 2, 2 + len(made_up))]), (None, []), (2, []), (2, [])]


def test_fixed_personal_patterns_match_plain_search():
    rng = random.Random(7)
    parts = ["a.b", "@", "mail-1", ".org", ".", "1", "255", "0256", "192.168.1.1", " ", "-", "+", "(", ")", "4111 1111 1111 1111", "4111111111111112", "+1 (555) 555-0100", "é", "x", "%"]
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 14)))
        expected = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        ips = re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
        expected += [("ip", *m.span()) for m in ips if all(int(x) <= 255 for x in m[0].split("."))]
        for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
            digits = re.sub("[^0-9]", "", m[0])
            expected += [("card", *m.span())] if 16 <= len(digits) <= 19 and _luhn(digits) else []
        phones = re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
        expected += [("phone", *m.span()) for m in phones if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
        assert personal_data.base_spans(text) == expected


def test_long_runs_take_one_pass():
    assert personal_data.base_spans("a" * 300_000 + "@") == []
    assert personal_data.base_spans("1" * 300_000) == []


def test_tagger_on_unseen_sentences():
    tagger = train_tagger(personal_data.example_sentences())
    unseen = personal_data.example_sentences(5, seed=8)
    paths = tagger.decode([features(words) for words, _ in unseen])
    pairs = [(label, tagger.labels[x]) for (_, labels), path in zip(unseen, paths, strict=True) for label, x in zip(labels, path, strict=True)]
    assert sum(a == b for a, b in pairs) >= 0.98 * len(pairs)


def test_names_and_addresses_without_digits_nearby():
    tagger = train_tagger(personal_data.example_sentences())
    # Made-up people and places, in words that the labelled table does not have.
    text = "We met Mr. Zorvik today. Later Anna Quelbert came, and she lives at 12 Quimby Street in town."
    found = [(kind, text[start:end]) for kind, start, end in personal_data._tagged_spans([text], tagger)[0]]
    assert found == [("person", "Zorvik"), ("person", "Anna Quelbert"), ("address", "12 Quimby Street")]
    # A caller's own label needs no digit either.
    own = train_tagger([(["the", "ship", name, "sailed"], ["-", "-", "ship", "-"]) for name in ("Aurora", "Borealis", "Castor")])
    assert personal_data._tagged_spans(["the ship Pollux sailed"], own) == [[("ship", 9, 15)]]


def test_few_false_finds_in_unseen_text():
    tagger = train_tagger(personal_data.example_sentences())
    rng = random.Random(9)
    words = "river stone walks over the old bridge and sees water light garden market seldom before winter".split()
    texts = [" ".join(" ".join(rng.choices(words, k=8)).capitalize() + "." for _ in range(30)) for _ in range(50)]
    found = personal_data._tagged_spans(texts, tagger)
    assert sum(map(len, found)) <= 12  # of 12,000 words


def test_pieces_of_a_long_text_join_to_the_whole():
    tagger = train_tagger(personal_data.example_sentences())
    words = [word for sentence, _ in personal_data.example_sentences(2, seed=10) for word in sentence]
    whole = tagger.decode([features(words)])[0]
    assert (tagger.tag([[], words, ["one"], []])[1] == whole).all() and tagger.tag([]) == [] and len(tagger.tag([[]])) == 1


def test_masking_keeps_rows_and_columns(spark):
    # Made-up addresses and numbers.
    rows = [(1, "write to x.y@mail.example or call (555) 555-0100 today", "a"), (None, None, "b"), (2, "", None), (3, "nothing here", "c")]
    masked = personal_data.mask_personal_data(
        spark.createDataFrame(rows, "doc_id long, text string, spans string"), personal_data.example_sentences()
    )
    assert [tuple(r) for r in masked.collect()] == [(1, "write to <email> or call <local_phone> today", "a"), *rows[1:]]
    some = personal_data.mask_personal_data(
        spark.createDataFrame(rows[:1], "doc_id long, text string, spans string"), personal_data.example_sentences(), leave=("local_phone",)
    )
    assert some.first()["text"] == "write to <email> or call (555) 555-0100 today"
