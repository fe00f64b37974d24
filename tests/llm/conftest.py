"""Documents made up for these tests: copies, near copies, shared lines, odd rows."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, quality string, spans int, shard string, digest long, `key` string, _drops int, `a.b` int"


def made_up_texts() -> list[tuple[int | None, str | None]]:
    pick = random.Random(7)
    words = [f"wo{n}rd" for n in range(400)] + ["É", "ß", "𝔘", "The"]

    def text(n: int) -> str:
        parts = pick.choices(words, k=n)
        return "".join(w + pick.choice("    \n\t") for w in parts)

    rows: list[tuple[int | None, str | None]] = [(n, text(pick.randint(1, 90))) for n in range(60)]
    shared = "A line that many\tdocuments hold, Ä and all  "
    rows += [(100 + n, f"{text(20)}\n{shared.upper() if n % 2 else shared}\nshort\n") for n in range(12)]
    for n in range(40):
        _, original = rows[n % 8]
        changed = original.split(" ")
        changed[pick.randrange(len(changed))] = "changed" if n % 3 else ""
        rows.append((200 + n, " ".join(changed)))
    rows += [(300, None), (301, ""), (302, " \n\t"), (303, "\n\n"), (304, "one"), (305, "One")]
    rows.append((306, text(30_000)))
    rows.append((307, "x" * 200_000))
    return rows


@pytest.fixture(scope="session")
def texts() -> list[tuple[int | None, str | None]]:
    return made_up_texts()


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts, with columns named like some that the operators add."""
    rows = [(i, t, "q", 1, "s", 5, "k", 2, 3) for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("false")
