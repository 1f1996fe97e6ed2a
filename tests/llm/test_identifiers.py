"""Personal data against plain patterns, and learned contexts. All addresses and numbers are made up for the tests."""

import hashlib
import random
import re



from wanping.llm import identifiers as I

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    out = []
    for kind, pattern in enumerate(PLAIN.values()):
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in m[0] if c in "0123456789"]
            luhn = sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))) % 10 == 0
            if (kind == 0 or kind == 1 and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == 2 and 13 <= len(digits) <= 19 and luhn or kind == 3 and 9 <= len(digits) <= 15):
                out.append((kind, m.start(), m.end()))
    return out


def test_fixed_patterns_equal_plain_ones():
    rng = random.Random(6)
    pieces = ["a", "b.c", "@", ".", "x-y", "12", "0255", "256", "7", " ", "-", "+1", "(", ")", "4111111111111111", "é", "_", "%", "\n"]
    for _ in range(4000):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 25)))
        assert I.fixed_spans(text) == plain_spans(text), text


def test_long_runs_are_read_once():
    for text in ("a" * 1_000_000 + "@", "1" * 1_000_000, "1.300." * 100_000, "+1" + "(" * 500_000, "1 " * 300_000):
        assert I.fixed_spans(text) == []
        I.strings_in_context(text, [])


def test_contexts_find_unseen_numbers(spark):
    cards = [f"4111 1111 1111 {n}" for n in range(1000, 1200) if plain_spans(f"4111 1111 1111 {n}")][:12]
    seeds = [f"Please bill my card {n} today" for n in cards]
    texts = seeds + ["Please bill my card 4000-1234-5678-0000 today", "ORDER my card 99 12345678 now", "part number 12345678 is here",
                     "part number 4111111111111111 is here", "part number 7654321 is here", "é" * 50_000, "", None, seeds[0], seeds[0]]
    texts += [f"write to {x}@mail.example.com soon" for x in "abcdefghijkl"] + ["write to someone@localhost soon", "write to 12345678 soon"]
    df = spark.createDataFrame([(i if i % 4 else None, t, 1, 2) for i, t in enumerate(texts)],
                               "doc_id long, text string, base int, row int").repartition(3)
    rows = I.find_identifiers(df).collect()
    assert len(rows) == len(texts)
    found = sorted(tuple(s) for r in rows for s in r["learned"])
    card, number, address = (texts[i] for i in (12, 13, -2))
    assert found == sorted([(0, address.index("some"), address.index(" soon")), (2, card.index("4000"), card.index(" today")),
                            (2, number.index("99"), number.index(" now"))])
    assert I.find_identifiers(df.limit(0)).count() == 0


def test_report_covers_every_document(spark, small):
    docs = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    rows = I.report_identifiers(spark, small).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(docs)
    for r in rows:
        spans = plain_spans(docs[r["doc_id"]] or "")
        listed = [f"{I.KINDS[k]}:{a}:{b}" for k, a, b in spans]
        assert [r[f"n_{name}"] for name in I.KINDS] == [sum(s[0] == k for s in spans) for k in range(4)]
        assert set(listed) <= set(r["spans"].split(","))
        assert r["base_sha256"] == hashlib.sha256(",".join(listed).encode()).hexdigest()
