"""Find personal data by aggregating weak labelers.

Four strict patterns give the *base* spans, which always count. Looser patterns
give further candidates. For each candidate three labelers vote: the shape of
the match, a gazetteer of known prefixes and endings, and the words before it.
Expectation-maximisation estimates how reliable every labeler is per kind from
how often the votes agree, and its posteriors train a naive Bayes classifier
over span features, which decides about the candidates.

All work on rows is DataFrame functions. Only vote patterns and feature totals,
a few hundred rows at any corpus size, reach the Python program.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.tables import stored

KINDS = ("email", "ip", "card", "phone")

# Possessive quantifiers and the "\G|(?<!...)" guards find the same matches as
# the plain patterns, in linear time on long runs of letters or digits.
BASE_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE_PATTERNS = {
    "email": r"(?i)(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?(?:@|\(at\)|\[at\]) ?[A-Za-z0-9-]++(?: ?(?:\.|\(dot\)|\[dot\]) ?[A-Za-z0-9-]++)++",
    "card": r"(?<![0-9A-Za-z])(?:[0-9]{4}[ -]?){3}[0-9]{1,7}(?![0-9A-Za-z])",
    "phone": r"(?<![0-9A-Za-z.])\(?[0-9]{2,4}[).\x20-]{1,2}[0-9]{3,4}[.\x20-][0-9]{3,4}(?![0-9A-Za-z])",
}
# Texts without these characters cannot hold a match.
NEEDS = {"email": r"@|(?i)[(\[]at[)\]]", "ip": r"[0-9]\.[0-9]", "card": "[0-9]", "phone": r"\+[0-9]"}

# Common top-level domains, and number prefixes of payment-card issuers.
KNOWN_DOMAINS = r"(?i)[.\])\x20](com|org|net|edu|gov|info|io|de|fr|es|it|uk|eu|us|ca|ch|at|nl|be)$"
CARD_ISSUERS = "^(4|5[1-5]|2[2-7]|3[47]|6011|65)"
# Words that announce personal data of each kind, and words that announce other numbers.
CUES = {
    "email": r"(?i)(mail|contact|write to|kontakt|correo|courriel)",
    "ip": r"(?i)(\bip\b|address|host|server|client)",
    "card": r"(?i)(card|visa|mastercard|amex|karte|carte|tarjeta)",
    "phone": r"(?i)(phone|\btel\b|call|mobile|fax|telefon|llame|appel)",
}
OTHER_NUMBERS = r"(?i)(isbn|token|order|version|invoice|[#=\"/])\W*$"
CONTEXT = 32
SPANS = "array<struct<start:int, end:int, match:string>>"


def _by_kind(values: dict[str, F.Column], kind: F.Column) -> F.Column:
    return F.coalesce(*[F.when(kind == k, v) for k, v in values.items()])


def _digits(match: F.Column) -> F.Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _passes_luhn(digits: F.Column) -> F.Column:
    def weighed(char: F.Column, i: F.Column) -> F.Column:
        digit = char.cast("int")
        doubled = F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
        return F.when(i % 2 == 1, doubled).otherwise(digit)

    values = F.transform(F.split(F.reverse(digits), ""), weighed)
    return F.aggregate(values, F.lit(0), lambda total, v: total + F.coalesce(v, F.lit(0))) % 10 == 0


def _is_valid(kind: str, match: F.Column) -> F.Column:
    """Whether a match of a base pattern counts."""
    n = F.length(_digits(match))
    if kind == "ip":
        parts = F.transform(F.split(match, r"\."), lambda p: F.regexp_replace(p, "^0+(?=.)", ""))
        return F.forall(parts, lambda p: (F.length(p) <= 3) & (F.substring(p, 1, 3).cast("int") <= 255))
    if kind == "card":
        return n.between(13, 19) & F.when(n.between(13, 19), _passes_luhn(_digits(match))).otherwise(False)
    if kind == "phone":
        return n.between(9, 15)
    return F.lit(True)


def _valid_match(kind: str) -> Callable[[F.Column], F.Column]:
    return lambda span: _is_valid(kind, span["match"])


def _of_kind(kind: str) -> Callable[[F.Column], F.Column]:
    return lambda span: span["kind"] == kind


def _matches(text: str, pattern: str, needs: str) -> F.Column:
    """Non-overlapping matches of a pattern as ``start``, ``end`` (exclusive, in characters) and ``match``.

    The pieces between the matches give their positions.
    """
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.zip_with(hits, F.split(text, pattern, -1), lambda hit, gap: F.struct(hit.alias("hit"), gap.alias("gap")))
    nothing = F.lit(None).cast(SPANS)

    def place(done: F.Column, pair: F.Column) -> F.Column:
        start = done["at"] + F.length(pair["gap"])
        end = start + F.length(pair["hit"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["hit"].alias("match"))
        moved = F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))
        return F.when(pair["hit"].isNull(), done).otherwise(moved)

    empty = F.coalesce(nothing, F.array().cast(SPANS))
    placed = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), empty.alias("spans")), place, lambda done: done["spans"])
    return F.when(F.col(text).rlike(needs), placed).otherwise(empty)


def _named(kind: str, spans: F.Column | str) -> F.Column:
    return F.transform(spans, lambda s: s.withField("kind", F.lit(kind)))


def _place(span: F.Column) -> F.Column:
    return F.struct(span["kind"].alias("kind"), span["start"].alias("start"), span["end"].alias("end"))


def _judged(span: F.Column, text: F.Column) -> F.Column:
    """A candidate with its labelers' votes (1 for, 0 against, -1 undecided) and its features."""
    kind, match, digits = span["kind"], span["match"], _digits(span["match"])
    start = F.greatest(span["start"] - CONTEXT, F.lit(0))
    before = F.substring(text, start + 1, span["start"] - start)
    shape = _by_kind(
        {
            "email": match.rlike(r"^[^ ]+@[^ ]+$"),
            "ip": match.rlike(r"^([0-9]{1,3}\.){3}[0-9]{1,3}$"),
            "card": F.when(F.length(digits) >= 13, _passes_luhn(digits)).otherwise(False),
            "phone": match.rlike(r"[0-9)][ .-][0-9]") & F.length(digits).between(9, 15),
        },
        kind,
    )
    known = _by_kind(
        {
            "email": match.rlike(KNOWN_DOMAINS),
            "ip": ~match.rlike(r"^(0|22[4-9]|2[3-9][0-9]|[3-9][0-9][0-9])\."),
            "card": digits.rlike(CARD_ISSUERS),
            "phone": F.when(match.rlike(r"^\(?(0|1|[2-9][0-9]{2}\D)"), True),
        },
        kind,
    )
    cued = F.when(_by_kind({k: before.rlike(v) for k, v in CUES.items()}, kind), True).when(before.rlike(OTHER_NUMBERS), False)
    votes = [F.coalesce(v.cast("int"), F.lit(-1)) for v in (shape, known, cued)]
    separators = F.regexp_replace(match, "[A-Za-z0-9]+", "")
    features = F.array(
        F.concat_ws(":", kind, F.lit("digits"), F.least(F.length(digits), F.lit(20))),
        F.concat_ws(":", kind, F.lit("separators"), F.least(F.length(separators), F.lit(6))),
        F.concat_ws(":", kind, F.lit("first separator"), F.when(F.substring(separators, 1, 1).isin(*" .-@(["), F.substring(separators, 1, 1)).otherwise("none")),
        F.concat_ws(":", kind, F.lit("shape"), votes[0]),
        F.concat_ws(":", kind, F.lit("gazetteer"), votes[1]),
        F.concat_ws(":", kind, F.lit("context"), votes[2]),
    )
    return F.struct(kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end"), F.array(*votes).alias("votes"), features.alias("features"))


def mark(docs: DataFrame) -> DataFrame:
    """Per row: ``doc_id``, the ``base`` spans in order and the judged ``candidates`` that overlap none of them."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = texts.select(
        "doc_id",
        F.when(F.col("text").rlike(r"[0-9]|@|(?i)[(\[]at[)\]]"), F.col("text")).alias("text"),
        *[_matches("text", BASE_PATTERNS[k], NEEDS[k]).alias(k) for k in KINDS],
        *[_matches("text", p, NEEDS[k] if k == "email" else "[0-9]").alias(f"loose_{k}") for k, p in LOOSE_PATTERNS.items()],
    )
    strict = [_named(k, F.filter(k, _valid_match(k))) for k in KINDS]
    spans = found.select("doc_id", "text", F.concat(*strict).alias("base"), F.concat(*[_named(k, f"loose_{k}") for k in LOOSE_PATTERNS]).alias("loose"))
    # The base spans are judged too: on them the labelers mostly agree.
    new = F.filter("loose", lambda c: ~F.exists("base", lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"])))
    return spans.select(
        "doc_id",
        F.transform("base", _place).alias("base"),
        F.transform(F.concat("base", new), lambda s: _judged(s, F.col("text"))).alias("candidates"),
    )


def labeler_posteriors(patterns: dict[tuple, int], rounds: int = 30) -> dict[tuple, float]:
    """Probability that a span is personal data, for each vote pattern of one kind.

    ``patterns`` maps tuples of votes to how often they occur. A two-class
    model with independent labelers is fitted by expectation-maximisation,
    started from the share of votes in favour.
    """
    posterior = {}
    for votes in patterns:
        cast = [v for v in votes if v >= 0]
        posterior[votes] = (sum(cast) + 0.5) / (len(cast) + 1)
    for _ in range(rounds):
        weight = [1.0, 1.0]
        seen: dict[tuple, float] = {}
        for votes, n in patterns.items():
            for truth, p in ((1, posterior[votes]), (0, 1 - posterior[votes])):
                weight[truth] += n * p
                for labeler, vote in enumerate(votes):
                    seen[labeler, vote, truth] = seen.get((labeler, vote, truth), 0) + n * p
        for votes in patterns:
            log = [math.log(weight[t]) + sum(math.log((seen[i, v, t] + 1) / (weight[t] + 3)) for i, v in enumerate(votes)) for t in (0, 1)]
            posterior[votes] = 1 / (1 + math.exp(min(500, log[0] - log[1])))
    return posterior


def _lookup(values: dict[str, float]) -> F.Column:
    pairs = chain.from_iterable((F.lit(k), F.lit(float(v))) for k, v in values.items())
    return F.create_map(*pairs) if values else F.expr("map('', 0D)")


def train_classifier(marked: DataFrame) -> dict[str, float]:
    """Feature weights (log-likelihood ratios) of the span classifier, learned from the labelers' posteriors."""
    spans = marked.select(F.explode("candidates").alias("c")).select("c.*")
    counts: dict[str, dict[tuple, int]] = {}
    for kind, votes, n in spans.groupBy("kind", "votes").count().collect():
        counts.setdefault(kind, {})[tuple(votes)] = n
    posterior = {f"{kind}:{','.join(map(str, votes))}": p for kind, c in counts.items() for votes, p in labeler_posteriors(c).items()}
    weighed = spans.withColumn("p", _lookup(posterior)[F.concat(F.col("kind"), F.lit(":"), F.array_join(F.col("votes").cast("array<string>"), ","))])
    totals = weighed.select(F.explode(F.concat("features", F.array("kind"))).alias("feature"), "p").groupBy("feature").agg(F.sum("p"), F.sum(1 - F.col("p"))).collect()
    mass = {feature: (yes, no) for feature, yes, no in totals}
    weights = {}
    for feature, (yes, no) in mass.items():
        of_kind = mass[feature.split(":")[0]]
        if feature in KINDS:
            weights[feature] = math.log((yes + 1) / (no + 1))
        else:
            weights[feature] = math.log((yes + 1) / (of_kind[0] + 8)) - math.log((no + 1) / (of_kind[1] + 8))
    return weights


def _joined(spans: F.Column) -> F.Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Locate e-mail addresses, IP addresses, payment cards and phone numbers in whole texts.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row
    per input row: ``doc_id``, ``base`` (spans of the strict patterns) and
    ``spans`` (those and what the classifier adds), both arrays of ``kind``,
    ``start`` and exclusive ``end`` in characters, ordered by kind and start.
    Null and empty texts have no spans; repeated rows are judged alike.
    """
    marked = stored(mark(docs), "personal-data")
    weights = _lookup(train_classifier(marked))

    def accepted(c: F.Column) -> F.Column:
        score = F.aggregate(c["features"], F.coalesce(weights[c["kind"]], F.lit(0.0)), lambda total, f: total + F.coalesce(weights[f], F.lit(0.0)))
        return score > 0

    chosen = F.array_distinct(F.concat("base", F.transform(F.filter("candidates", accepted), _place)))
    by_kind = [F.array_sort(F.filter("chosen", _of_kind(k))) for k in KINDS]
    return marked.select("doc_id", "base", chosen.alias("chosen")).select("doc_id", "base", F.concat(*by_kind).alias("spans"))


def personal_data_digest(found: DataFrame) -> DataFrame:
    """Counts per kind, a digest of the base spans and all spans as text, per document."""
    counts = [F.size(F.filter("base", _of_kind(k))).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(_joined(F.col("base")), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))
