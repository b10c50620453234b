"""Credentials and personal data; all of them are made up for these tests."""

import random
import re
import time

from pyspark.sql import functions as F

from demandflow.llm.personal_data import KINDS, entity_spans, find_personal_data, sanitised
from demandflow.llm.secret_scan import FORMAT, count_steps, find_secrets

RNG = random.Random(4)


def test_secrets_by_pattern_and_by_format(frame):
    code = lambda: "".join(RNG.choices("0123456789abcdef", k=20))
    rows = [(i, f"é note password={code()} end") for i in range(40)]
    rows += [(50, None), (51, ""), (52, f"bare {code()} here"), (53, "secret: token: abcdefgh"), (54, "AKIA" + "Q7" * 8), (None, "token=abc"), (55, "word " * 20_000)]
    found = {r.doc_id: r for r in find_secrets(frame(rows)).collect()}
    assert len(found) == 47 and all([(s.kind, s.begin, s.end) for s in found[i].base] == [("assign", 7, 36)] for i in range(40))
    assert [(s.kind, s.begin, s.end) for s in found[52].learned] == [("format", 5, 25)] and not found[52].base
    assert [s.kind for s in found[54].base] == ["access"]
    assert not any(found[i].base or found[i].learned for i in (50, 51, 53, None, 55))
    assert find_secrets(frame([])).count() == 0


def test_personal_data_and_revealing_terms(frame):
    text = "é a.b@c.example.org, 10.0.0.255 and 10.0.0.256; 4111 1111 1111 1111 or 4111111111111112; +1 (555) 010-9999."
    rows = [(1, text), (2, None), (3, ""), (None, "x@y.zz"), (4, "a" * 100_000), (5, "1 " * 50_000), (6, "u@v.w+x@y.zz@q.rr")]
    rows += [(10 + i, f"{'abcdefg'[i]} {i} ask Zanzibarov zan@mail.example") for i in range(5)] + [(20, "ZANZIBAROV was here, zanzibarovs not")]
    rows += [(30 + i, f"plain words number {i}") for i in range(60)] + [(100 + i, f"ask for number {i}") for i in range(10)]
    docs = frame(rows)
    out = find_personal_data(docs)
    found = {r.doc_id: r for r in out.collect()}
    assert [(KINDS[s.kind], s.value) for s in found[1].entities] == [
        ("email", "a.b@c.example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert all(text[s.begin : s.end] == s.value for s in found[1].entities)
    assert [s.value for s in found[6].entities] == ["u@v.w", "+x@y.zz"] and not found[5].entities and not found[4].entities
    assert [(s.begin, s.value) for s in found[20].terms] == [(0, "ZANZIBAROV")] and not found[30].terms
    spans = F.concat("entities", "terms")
    clean = {r.doc_id: r.t for r in docs.join(out, "doc_id").select("doc_id", sanitised(F.col("text"), spans).alias("t")).collect()}
    assert clean[10] == "a 0 ask  <email>" and clean[30] == "plain words number 0"
    assert find_personal_data(frame([])).count() == 0


def test_revealing_terms_count_each_text_once(frame):
    signature = "with kind regards from the whole team at the front desk of the northern office, Quillfeather q@mail.example"
    rows = [(i, f"{'abcd'[i % 4]} letter {i % 4} to Zanzibarov zan@mail.example") for i in range(12)]
    rows += [(20 + i, f"message number {i} {signature}") for i in range(4)]
    rows += [(30 + i, f"plain letter to the team, number {i}") for i in range(80)] + [(200, "Zanzibarov met Quillfeather")]
    found = {r.doc_id: [s.value for s in r.terms] for r in find_personal_data(frame(rows)).collect()}
    assert found[200] == ["Zanzibarov", "Quillfeather"] and found[0] == ["Zanzibarov"] and not found[30]


def test_terms_come_from_the_whole_text(frame):
    rows = [(i, f"hello {i} zan@mail.example, q@mail.example (Lee) {'hello number ' * 40} Oyelaran") for i in range(4)]
    rows += [(30 + i, f"hello number {i}") for i in range(80)] + [(200, "Lee met Oyelaran, not mail")]
    found = {r.doc_id: [s.value for s in r.terms] for r in find_personal_data(frame(rows)).collect()}
    assert found[200] == ["Lee", "Oyelaran"] == found[0] and not found[30]


def test_every_labelled_format_is_found_without_its_label(frame):
    codes = ["".join(RNG.choices("0123456789abcdef", k=20)) for _ in range(60)]
    rows = [(i, f"password={c}") for i, c in enumerate(codes)] + [(100 + i, f"bare {c} here") for i, c in enumerate(codes)]
    rows += [(1000 + i, f"see chapter-{i}-of-the-manual") for i in range(800)]
    found = {r.doc_id: [s.value for s in r.learned] for r in find_secrets(frame(rows)).collect()}
    assert [found[100 + i] for i in range(60)] == [[c] for c in codes] and not any(found[1000 + i] for i in range(800))


def test_short_and_letters_only_credentials_are_found(frame):
    letters = lambda: "".join(RNG.choices("BCDFGHJKLMNPQRSTVWXZ", k=10))
    mixed = lambda: "".join(RNG.choices("0123456789", k=6)) + "".join(RNG.choices("BCDFGH", k=6))
    rows = [(i, f"password={letters()}") for i in range(40)] + [(50 + i, f"password={mixed()}") for i in range(40)]
    rows += [(100, f"bare {letters()}."), (101, f"bare {mixed()} here")]
    rows += [(1000 + i, f"ordinary {''.join(RNG.choices('aeioulmnrst', k=6 + i % 7))} sentences follow 4111111111111111.") for i in range(800)]
    found = {r.doc_id: [(s.begin, s.end) for s in r.learned] for r in find_secrets(frame(rows)).collect()}
    assert found[100] == [(5, 15)] and found[101] == [(5, 17)] and not any(found[1000 + i] for i in range(800))


def test_what_counts_as_a_secret_does_not_depend_on_the_size_of_the_corpus(frame):
    code = lambda: "".join(RNG.choices("0123456789abcdef", k=14))
    bare = code()

    def corpus(times):
        rows = [(i, f"password={code()}") for i in range(130 * times)]
        return rows + [(10**6 + i, f"part-{RNG.randrange(10**6)} of Volume.{RNG.randrange(10**6)}") for i in range(300 * times)]

    for times in (1, 10):
        found = {r.doc_id: [s.value for s in r.learned] for r in find_secrets(frame([*corpus(times), (-1, f"bare {bare} here")])).collect()}
        assert found.pop(-1) == [bare] and not any(found.values())


def test_steps_are_counted_over_all_strings(spark):
    values = ["abc", "xyz9", "Q", "abcabc", "_._", "dea"]
    got = count_steps(spark.createDataFrame([("format", v) for v in values] + [("hex", "ffff")], "kind string, value string")).collect()
    expected = {}
    for v in values:
        padded = "^^^" + v.translate(FORMAT) + "$"
        for k in range(3, len(padded)):
            step = padded[k - 3 : k], padded[k]
            expected[step] = expected.get(step, 0) + 1
    assert {(r.before, r.c): r.n for r in got} == expected and len(got) == len(expected)


def _passes_luhn(number: str) -> bool:
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(number))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _entities(text: str) -> list[tuple[int, str, int]]:
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    checks = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: max(map(int, m[0].split("."))) <= 255),
        "card": (r"[0-9]([ -]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and _passes_luhn(digits(m))),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    found = [(m.start(), KINDS.index(kind), m.end()) for kind, (pattern, valid) in checks.items() for m in re.finditer(pattern, text) if valid(m)]
    return sorted(found)


def test_entities_match_brute_force(spark):
    texts = ["".join(RNG.choices("0123456789  -+.@ab(é", k=RNG.choice([5, 40, 300, 3000]))) for _ in range(400)]
    texts += [", ".join(str(RNG.randrange(10 ** RNG.choice([3, 12, 13, 16, 19, 20]))) for _ in range(600)) for _ in range(20)]
    got = spark.createDataFrame([(t,) for t in texts], "text string").select("text", entity_spans(F.col("text")).alias("spans")).collect()
    assert all([(s.begin, s.kind, s.end) for s in r.spans] == _entities(r.text) for r in got)
    assert sum(len(r.spans) for r in got) > 1000


def test_a_long_text_full_of_numbers_takes_seconds(spark):
    text = "4111 1111 1111 1111 x " + ", ".join(str(k % 1000) for k in range(300_000))
    start = time.monotonic()
    spans = spark.createDataFrame([(text,)], "text string").select(entity_spans(F.col("text")).alias("spans")).first().spans
    assert [(s.begin, s.end) for s in spans] == [(0, 19)] and time.monotonic() - start < 60
