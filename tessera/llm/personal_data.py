"""Personal data in texts: pattern matches, and further spans found by voting.

Mail addresses, IPv4 addresses, payment cards and international phone numbers
follow from patterns and checks alone. Names, phone numbers without a country
code, identity numbers, and secrets such as keys and tokens look like much else, so
three labellers vote on them: a pattern for their form, a gazetteer of names or, where
none can list the values, their layout, and the words around. Expectation-maximisation estimates from all votes how reliable each
labeller is. The resulting probabilities then train a logistic classifier, and
what it takes for personal data joins the spans.

Texts are read once, in Spark SQL functions alone. Only counts of votes and
features leave the executors, in a table whose size doesn't depend on the data.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tessera.operators.tables import new_run_dir

#: Kinds in the order in which spans are listed; the first four are pattern kinds.
KINDS = ("email", "ip", "card", "phone", "id", "name", "secret")

# The looks behind and the possessive repeats (++) change no match: they keep the
# search from trying every place inside a long run of letters or digits.
EMAIL = (
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
)
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
#: Only runs of 16 to 19 digits; longer and shorter runs are no cards.
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"

#: Every number in an address is at most 255.
IP_PARTS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$"

NUMBER = (
    r"(?=[0-9]{3}[ -])(?<![0-9A-Za-z(.@_%-])(?<!\+[0-9][ ().0-9-]{0,40})(?<![0-9] )"
    r"(?:[0-9]{3}([ -])[0-9]{3}\1[0-9]{4}|[0-9]{3}-[0-9]{2}-[0-9]{4})(?![ .-]?[0-9]|[A-Za-z@_%+-])"
)
NAME = (
    r"(?<![\p{L}\p{N}._%+@-])\p{Lu}\p{Ll}++(?: \p{Lu}\p{Ll}++){1,2}+(?![\p{L}\p{N}_%+@-]|\.[\p{L}\p{N}])"
)

#: A run of at least 20 letters and digits, both of them, as keys and tokens are written.
SECRET = (
    r"(?<![A-Za-z0-9_+/.@-])(?=[A-Za-z_+/-]{0,99}[0-9])(?=[0-9_+/-]{0,99}[A-Za-z])[A-Za-z0-9_+/-]{20,}+={0,2}+"
    r"(?![A-Za-z0-9_@]|\.[A-Za-z0-9])"
)
#: Beginnings and lengths of well-known keys. Hexadecimal ones look like any digest.
KEY_FORM = (
    r"^(?:(?:AKIA|ASIA)[0-9A-Z]{16}|gh[opsu]_[A-Za-z0-9]{36}"
    r"|[sr]k_(?:live|test)_[A-Za-z0-9]{20,}|xox[abp]-[A-Za-z0-9-]{20,})$"
)

#: Common given names in the languages of the corpus.
GIVEN_NAMES = (
    "James John Robert Michael William David Richard Joseph Thomas Charles Daniel Matthew Anthony Mark"
    " Paul Steven Andrew George Edward Brian Kevin Peter Mary Patricia Jennifer Linda Elizabeth Barbara"
    " Susan Jessica Sarah Karen Nancy Lisa Margaret Sandra Emily Laura Anna Julia Emma Sophie Hans Klaus"
    " Wolfgang Jürgen Stefan Andreas Ursula Sabine Petra Monika Jean Pierre Michel Philippe Alain Jacques"
    " Marie Nathalie Isabelle Catherine Françoise Camille José Juan Antonio Carlos Luis Miguel Javier"
    " Francisco Carmen Ana Isabel Pilar Lucía Elena"
).split()

#: Capitalised words of places, offices and calendars rather than people.
OTHER_NAMES = (
    "Street Avenue Road University College Institute Company Bank Park River Lake Mountain Island City"
    " County State States Kingdom Republic North South East West New United National International"
    " Monday Tuesday Wednesday Thursday Friday Saturday Sunday January February March April June July"
    " August September October November December The This That These Those There When What Where With"
).split()

#: Words before or after a span that speak for its kind, and for something else.
CUES = {
    "phone": r"phone|call|tel\b|tel\.|mobile|cell|fax|whatsapp|telefon|téléphone|teléfono|reach me",
    "id": r"ssn|social security|identity|passport|taxpayer|\bid\b|ausweis|identité|identidad|\bdni\b",
    "secret": r"secret|token|password|passwd|api.?key|access.?key|private.?key|credential|\bkey\b|\bauth|bearer",
    "name": r"\bmr\b|\bmrs\b|\bms\b|\bdr\b|\bprof\b|name|regards|sincerely|signed|dear|contact|herr|frau"
    r"|monsieur|madame|señora?|author|patient|customer",
}
#: What long runs of letters and digits mostly are elsewhere.
DIGESTS = r"commit|sha-?[0-9]|md5|checksum|digest|hash|revision|uuid|https?|href|src=|file|path|version"
CONTRARY = r"order|invoice|version|total|isbn|serial|model|part|price|page|amount|code|street|university|city of|[=#$€£]"

#: Distinct shapes that the classifier tells apart; others share their numbers.
SHAPES = 64


def _running_sums(steps: Column) -> Column:
    """The sum of all earlier elements, for each element of an array of int."""

    def sums(part: Column, base: Column) -> Column:
        return F.aggregate(
            part, F.array(base), lambda done, x: F.concat(done, F.array(F.element_at(done, -1) + x))
        )

    # In blocks, as a long array grows slowly one by one.
    size = 256
    blocks = F.transform(
        F.sequence(F.lit(0), F.size(steps) - 1, F.lit(size)), lambda i: F.slice(steps, i + 1, size)
    )
    totals = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), lambda x, y: x + y))
    return F.flatten(
        F.transform(
            F.arrays_zip(blocks.alias("b"), F.slice(sums(totals, F.lit(0)), 1, F.size(blocks)).alias("at")),
            lambda x: F.slice(sums(x["b"], x["at"]), 1, F.size(x["b"])),
        )
    )


def _found(text: str, pattern: str, at: str) -> tuple[Column, Column]:
    """All matches and what lies between them; both are null in a text without ``at``."""
    has = F.col(text).rlike(at)
    return (
        F.when(has, F.regexp_extract_all(text, F.lit(pattern), F.lit(0))),
        F.when(has, F.split(text, pattern, -1)),
    )


def _located(matches: Column, between: Column) -> Column:
    """``text, start, end, before, after`` per match; places count code points."""
    steps = F.transform(
        matches, lambda m, i: F.char_length(m) + F.char_length(F.get(between, i))
    )

    def place(m: Column, i: Column) -> Column:
        start = m["at"] + F.char_length(F.get(between, i))
        return F.struct(
            m["m"].alias("text"),
            start.alias("start"),
            (start + F.char_length(m["m"])).alias("end"),
            F.lower(F.right(F.get(between, i), F.lit(24))).alias("before"),
            F.lower(F.left(F.get(between, i + 1), F.lit(12))).alias("after"),
        )

    return F.when(
        F.size(matches) > 0,
        F.transform(F.arrays_zip(matches.alias("m"), _running_sums(steps).alias("at")), place),
    ).otherwise(
        F.array().cast("array<struct<text:string,start:int,end:int,before:string,after:string>>")
    )


def _digits(text: Column) -> Column:
    return F.translate(text, "+ ().-", "")


def _passes(kind: str, text: Column) -> Column:
    if kind == "ip":
        return text.rlike(IP_PARTS)
    if kind == "card":
        return F.call_function("luhn_check", _digits(text))
    if kind == "phone":
        return F.char_length(_digits(text)).between(8, 15)
    return F.lit(True)


def _vote(for_it: Column, against: Column) -> Column:
    return F.when(against, -1).when(for_it, 1).otherwise(0)


def _judged(span: Column) -> Column:
    """A doubtful span with its kind, the three votes and the classifier's features."""
    text, around = span["text"], F.concat_ws(" ", span["before"], span["after"])
    secret = text.rlike("^[A-Za-z0-9_+/=-]{20,}$")
    number = text.rlike("^[0-9]") & ~secret
    kind = F.when(secret, "secret").when(~number, "name").when(text.rlike("^[0-9]{3}-[0-9]{2}-"), "id").otherwise("phone")
    words = F.split(text, " ")
    pattern = F.when(secret, _vote(text.rlike(KEY_FORM), text.rlike("[/_-].*[/_-].*[/_-]"))).when(
        number,
        F.when(kind == "id", _vote(~text.rlike("^(000|666|9)|-00-|-0000$"), text.rlike("^(000|666|9)|-00-|-0000$")))
        .otherwise(_vote(text.rlike("^[2-9][0-9]{2}.[2-9]"), ~text.rlike("^[2-9][0-9]{2}.[2-9]"))),
    ).otherwise(F.when(F.exists(words, lambda w: F.char_length(w) > 14), -1).otherwise(0))
    gazetteer = (
        # Random letters of both cases and digits make a secret, long words in it don't. A lone
        # number follows a colon or bracket, one in a table stands among others.
        F.when(secret, _vote(text.rlike("(?=.*[a-z])(?=.*[A-Z].*[A-Z]).*[0-9].*[0-9]"), text.rlike("[a-z]{7}|[A-Z]{7}")))
        .when(number, _vote(span["before"].rlike(r"[:(]\s*$"), around.rlike("[0-9]{3}.*[0-9]{3}")))
    ).otherwise(
        _vote(
            F.arrays_overlap(words, F.array(*map(F.lit, GIVEN_NAMES))),
            F.arrays_overlap(words, F.array(*map(F.lit, OTHER_NAMES))),
        )
    )
    cue = (
        F.when(secret, around.rlike(CUES["secret"]))
        .when(kind == "name", around.rlike(CUES["name"]))
        .when(kind == "id", around.rlike(CUES["id"]))
        .otherwise(around.rlike(CUES["phone"]))
    )
    against = F.when(secret, around.rlike(DIGESTS)).otherwise(around.rlike(CONTRARY))
    context = F.when(cue, 1).when(against, -1).otherwise(0)
    shape = F.when(secret, F.char_length(text).cast("string")).otherwise(
        F.regexp_replace(F.regexp_replace(text, "[0-9]", "9"), r"\p{Ll}+", "a")
    )
    return F.struct(
        kind.alias("kind"),
        span["start"].alias("start"),
        span["end"].alias("end"),
        F.array(pattern, gazetteer, context).alias("votes"),
        F.array(
            kind,
            F.concat(kind, F.lit(" shape "), F.pmod(F.xxhash64(shape), F.lit(SHAPES)).cast("string")),
            F.concat(kind, F.lit(" listed "), gazetteer.cast("string")),
            F.concat(kind, F.lit(" formed "), pattern.cast("string")),
            F.concat(kind, F.lit(" after "), F.regexp_extract(span["before"], r"([:.,(=#]?)\s*$", 1)),
            F.concat(kind, F.lit(" near "), context.cast("string")),
        ).alias("features"),
    )


def estimate_votes(
    counts: Sequence[tuple[str, Sequence[int], float]], rounds: int = 50
) -> dict[tuple[str, tuple[int, ...]], float]:
    """The probability that a span is personal data, per kind and votes.

    ``counts`` holds (kind, votes, spans); a vote is 1, -1 or 0 for none. Labellers
    err independently given the truth, which expectation-maximisation alternates
    with; each starts as right in 8 of 10 votes, and that counts as ten votes more.
    """
    seen: dict[tuple[str, tuple[int, ...]], float] = defaultdict(float)
    for kind, votes, n in counts:
        seen[kind, tuple(votes)] += n
    width = len(next(iter(seen))[1]) if seen else 0
    right = [(0.8, 0.8)] * width  # votes for what is personal data, against what isn't
    share = dict.fromkeys((kind for kind, _ in seen), 0.5)
    chance: dict[tuple[str, tuple[int, ...]], float] = {}
    for _ in range(rounds):
        for kind, votes in seen:
            odds = math.log(share[kind] / (1 - share[kind]))
            for vote, (yes, no) in zip(votes, right, strict=True):
                odds += {1: math.log(yes / (1 - no)), -1: math.log((1 - yes) / no), 0: 0.0}[vote]
            chance[kind, votes] = 1 / (1 + math.exp(-odds))
        for j in range(width):
            of = [[0.0, 0.0], [0.0, 0.0]]  # by truth and vote
            for (kind, votes), n in seen.items():
                if votes[j]:
                    of[1][votes[j] > 0] += n * chance[kind, votes]
                    of[0][votes[j] > 0] += n * (1 - chance[kind, votes])
            right[j] = (8 + of[1][1]) / (10 + sum(of[1])), (8 + of[0][0]) / (10 + sum(of[0]))
        for kind in share:
            own = [(n, chance[k, v]) for (k, v), n in seen.items() if k == kind]
            share[kind] = (1 + sum(n * p for n, p in own)) / (2 + sum(n for n, _ in own))
    return chance


def fit_classifier(
    rows: Sequence[tuple[Sequence[str], float, float]], rounds: int = 200
) -> dict[str, float]:
    """Weights of a logistic classifier from (features, probability, spans)."""
    total = sum(n for _, _, n in rows) or 1.0
    weights: dict[str, float] = defaultdict(float)
    pace: dict[str, float] = defaultdict(lambda: 1e-6)
    for _ in range(rounds):
        slope: dict[str, float] = defaultdict(float)
        for features, wanted, n in rows:
            odds = max(-30.0, min(30.0, sum(weights[f] for f in features)))
            miss = (wanted - 1 / (1 + math.exp(-odds))) * n / total
            for f in features:
                slope[f] += miss
        for f, s in slope.items():
            pace[f] += s * s
            weights[f] += 0.5 * s / math.sqrt(pace[f])
    return dict(weights)


def _learned(counts: Sequence[Row]) -> dict[str, float]:
    chance = estimate_votes([(r["features"][0], r["votes"], r["n"]) for r in counts])
    return fit_classifier(
        [(r["features"], chance[r["features"][0], tuple(r["votes"])], r["n"]) for r in counts]
    )


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the personal data in its ``text`` column.

    Adds or replaces ``found`` (spans by the patterns alone) and ``spans`` (these
    and the ones that the classifier adds), both arrays of ``kind, start, end`` by
    kind as in ``KINDS`` and then by start; places count code points, the end
    excluded. All other columns stay, but ``text`` goes. A null text is empty. Each
    of several equal rows gets the same spans.
    """
    spark = docs.sparkSession
    others = [c for c in docs.columns if c not in (text, "found", "spans")]
    record = F.struct(*(F.col(f"`{c}`") for c in others)) if others else F.lit(0)
    read = docs.select(record.alias("record"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    patterns = {
        "email": (EMAIL, "@"),
        "ip": (IP, r"[0-9]\.[0-9]"),
        "card": (CARD, "[0-9][0-9 -]{14}"),
        "phone": (PHONE, r"\+[0-9]"),
        "number": (NUMBER, "[0-9]{3}[ -][0-9]{2}"),
        "name": (NAME, r"\p{Ll} \p{Lu}\p{Ll}"),
        "secret": (SECRET, "[A-Za-z0-9_+/-]{20}"),
    }
    columns = {}
    for kind, (pattern, at) in patterns.items():
        columns[f"{kind}_m"], columns[f"{kind}_b"] = _found("text", pattern, at)
    parts = read.select("record", *(c.alias(name) for name, c in columns.items()))
    parts = parts.select(
        "record", *(_located(F.col(f"{kind}_m"), F.col(f"{kind}_b")).alias(kind) for kind in patterns)
    )

    def certain(kind: str) -> Column:
        return F.transform(
            F.filter(kind, lambda s: _passes(kind, s["text"])),
            lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")),
        )

    # Capitalised words are everywhere: only those that a labeller speaks for count.
    doubtful = F.filter(
        F.transform(F.concat("number", "name", "secret"), _judged),
        lambda s: (s["kind"] != "name") | F.exists(s["votes"], lambda v: v > 0),
    )
    path = f"{new_run_dir(spark, 'personal-data')}/spans"
    parts.select(
        "record", F.concat(*map(certain, KINDS[:4])).alias("found"), doubtful.alias("doubtful")
    ).write.parquet(path)
    stored = spark.read.parquet(path)

    counts = (
        stored.select(F.explode("doubtful").alias("s"))
        .groupBy("s.votes", "s.features")
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()  # at most one row for each combination of the fixed votes and features
    )
    weights = _learned(counts)
    if weights:
        known = F.create_map(*(F.lit(x) for pair in weights.items() for x in pair))
        added = F.filter(
            "doubtful",
            lambda s: F.aggregate(
                s["features"], F.lit(0.0), lambda total, f: total + F.coalesce(known[f], F.lit(0.0))
            )
            > 0,
        )
    else:
        added = F.slice("doubtful", 1, 0)
    plain = F.transform(added, lambda s: F.struct(*(s[c].alias(c) for c in ("kind", "start", "end"))))
    order = F.array(*map(F.lit, KINDS))

    def sorted_spans(spans: Column) -> Column:
        keyed = F.transform(
            spans, lambda s: F.struct(F.array_position(order, s["kind"]), s["start"], s["end"], s["kind"].alias("kind"))
        )
        return F.transform(
            F.array_sort(keyed),
            lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")),
        )

    return stored.select(
        *(F.col(f"record.`{c}`").alias(c) for c in others),
        "found",
        F.when(F.size(plain) > 0, sorted_spans(F.concat("found", plain))).otherwise(F.col("found")).alias("spans"),
    )


def _written(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in the ``documents`` table: counts per kind, and all spans."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return find_personal_data(docs).select(
        "doc_id",
        *(_count("found", kind).alias(f"n_{kind}") for kind in KINDS[:4]),
        F.sha2(_written("found"), 256).alias("base_sha256"),
        _written("spans").alias("spans"),
    )
