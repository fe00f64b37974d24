"""Pattern spans against Python's own matches; added spans by held-out accuracy."""

from __future__ import annotations

import random
import re

from tessera.llm.personal_data import estimate_votes, find_personal_data


def _luhn(digits: str) -> bool:
    doubled = [int(d) if n % 2 == 0 else int(d) * 2 for n, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _expected(text: str | None) -> list[tuple[str, int, int]]:
    text, found = text or "", []
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        found.append(("email", *m.span()))
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if max(map(int, m[0].split("."))) <= 255:
            found.append(("ip", *m.span()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[ -]", "", m[0])
        if 16 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


# Addresses and numbers made up for this test.
ODD = [
    None,
    "",
    "x@y.zz_foo@bar.com a@b@c.de @a.b x@ @@ a@b..c",
    "1.2.3.4.5.6.7.8 256.1.1.1 000255.1.1.1 1..2.3.4.5",
    "4111 1111 1111 1111 and 4111-1111-1111-1111-1 and 4111 1111 1111 1111 4111",
    "+1 (310) 555-4510 +49 30 12 +1+1+12345678 +1",
    "𝔘𝔫é a.b@c.de 𝔘 a@b.co",
    "a@b.c " * 2000,
    "1.2.3.4 " * 1000,
    "a" * 100_000,
    "1 " * 50_000,
]


def test_patterns_match_python(spark):
    rows = spark.createDataFrame([(n, t, "s") for n, t in enumerate(ODD)], "n long, text string, spans string")
    got = {r["n"]: [tuple(s) for s in r["found"]] for r in find_personal_data(rows).collect()}
    assert got == {n: _expected(t) for n, t in enumerate(ODD)}


def test_added_spans_are_mostly_right(spark):
    pick = random.Random(3)
    rows = []
    for n in range(400):
        number = f"{pick.randint(2, 9)}{pick.randint(10, 99)} 555 {pick.randint(1000, 9999)}"
        if n % 2:
            rows.append((n, f"you can call me on {number} tomorrow", True))
        else:
            rows.append((n, f"the invoice total is {number.replace('555', '055')} units", False))
    found = find_personal_data(spark.createDataFrame(rows, "n long, text string, wanted boolean"))
    got = found.selectExpr("wanted", "size(spans) > 0 as hit").collect()
    assert sum(r["wanted"] == r["hit"] for r in got) >= 380


def test_secrets_are_told_from_other_long_runs(spark):
    # Keys, digests and names of files, all made up for this test.
    pick = random.Random(8)
    run = lambda letters, n: "".join(pick.choices(letters, k=n))
    rows = []
    for n in range(400):
        digits, mixed = run("0123456789abcdef", 40), run("abcdefghijkABCDEFGHIJK0123456789", 36)
        value, text = pick.choice(
            [
                (digits, 'then token = "{}" here'),
                (f"ghp_{mixed}", "my secret: {} ok"),
                (digits[:32], "api_key={} and more"),
                (digits, "see commit {} of that day"),
                (digits[:32], "the md5 checksum {} matches"),
                (f"report_of_the_year_{n}_and_more", "open the file {} now"),
            ]
        )
        secret = any(cue in text for cue in ("token", "secret", "api_key"))
        rows.append((n, text.format(value), value, secret))
    docs = spark.createDataFrame(rows, "n long, body string, value string, secret boolean")
    docs = docs.selectExpr("n", "body as text", "locate(value, body) - 1 as at", "length(value) as size", "secret")
    found = find_personal_data(docs.union(docs)).collect()
    hits = [r for r in found if any(tuple(s) == ("secret", r["at"], r["at"] + r["size"]) for s in r["spans"])]
    right = sum(r["secret"] for r in hits)
    assert len(found) == 800 and right >= 0.95 * len(hits) and right >= 0.95 * sum(r["secret"] for r in found)
    assert not any(r["found"] for r in found)


def test_all_columns_but_the_text_stay_and_empty_tables_work(docs, no_docs):
    columns = [c for c in docs.columns if c not in ("text", "spans")]
    assert find_personal_data(docs).columns == [*columns, "found", "spans"]
    assert find_personal_data(no_docs).count() == 0


def test_reliable_labellers_outvote_a_random_one():
    counts = [("k", (1, 1, v), 50.0) for v in (1, -1)] + [("k", (-1, -1, v), 50.0) for v in (1, -1)]
    chance = estimate_votes(counts)
    assert chance["k", (1, 1, -1)] > 0.9 and chance["k", (-1, -1, 1)] < 0.1
