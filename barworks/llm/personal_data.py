"""Finding personal data in texts with column expressions only.

Regular expressions propose spans, checksums and value ranges confirm them, and
words that stand shortly before a span raise its score.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LOCAL = "[A-Za-z0-9._%+-]"
#: Characters before a span in which its context words are looked for.
CONTEXT = 40
_BLOCK = 256


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), body)[0]


def _add(total: Column, value: Column) -> Column:
    return total + value


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits ends with its Luhn check digit."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda digit: F.coalesce(digit.try_cast("int"), F.lit(0)))
    doubled = F.transform(values, lambda value, place: F.when(place % 2 == 0, value).otherwise(value * 2 - F.when(value > 4, 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), _add) % 10 == 0


def passes_mod97(account: Column) -> Column:
    """Whether an international bank account number has the right check digits."""
    turned = F.concat(F.substring(account, 5, 64), F.substring(account, 1, 4))

    def carry(rest: Column, character: Column) -> Column:
        value = F.when(character == "", 0).when(character < "A", F.ascii(character) - 48).otherwise(F.ascii(character) - 55)
        return (rest * F.when(value > 9, 100).otherwise(F.when(character == "", 1).otherwise(10)) + value) % 97

    return F.aggregate(F.split(turned, ""), F.lit(0), carry) == 1


@dataclass(frozen=True)
class PersonalKind:
    """What to look for: possessive expressions, so that no text makes them backtrack."""

    kind: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    words: str


def _count_between(text: Column, least: int, most: int) -> Column:
    return F.length(_digits(text)).between(least, most)


_PART = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"
BASE_KINDS = (
    PersonalKind(
        "email",
        rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda _: F.lit(True), 0.9, "mail|contact|write",
    ),
    PersonalKind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", lambda text: text.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$"), 0.5, "address|server|host|ip"),
    PersonalKind(
        "card", r"[0-9](?:[\x20-]?[0-9])++",
        lambda text: F.when(_count_between(text, 12, 19), passes_luhn(_digits(text))).otherwise(False), 0.7, "card|visa|credit|pay",
    ),
    PersonalKind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda text: _count_between(text, 9, 15), 0.6, "phone|call|mobile|tel|fax"),
)
ACCOUNT_KINDS = (
    PersonalKind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}+(?![A-Za-z0-9])", passes_mod97, 0.8, "iban|account|bank"),
)


def _starts(gaps: Column, hits: Column) -> Column:
    """The start of each hit, from the text pieces between them; sums are taken by blocks, so that many hits stay cheap."""
    lengths = F.zip_with(F.slice(gaps, F.lit(1), F.size(hits)), hits, lambda gap, hit: F.length(gap) + F.length(hit))

    def by_block(sizes: Column) -> Column:
        blocks = F.transform(
            F.sequence(F.lit(0), F.floor((F.size(sizes) - 1) / _BLOCK).cast("int")),
            lambda block: F.aggregate(F.slice(sizes, block * _BLOCK + 1, F.lit(_BLOCK)), F.lit(0), _add),
        )
        return _let(
            _let(blocks, lambda sums: F.transform(sums, lambda _, at: F.aggregate(F.slice(sums, F.lit(1), at), F.lit(0), _add))),
            lambda heads: F.transform(
                sizes,
                lambda size, at: heads[F.floor(at / _BLOCK).cast("int")]
                + F.aggregate(F.slice(sizes, F.floor(at / _BLOCK).cast("int") * _BLOCK + 1, at % _BLOCK), F.lit(0), _add),
            ),
        )

    return _let(lengths, by_block)


_SPAN = "array<struct<start: int, place: int, kind: string, end: int, score: double>>"


def _spans(text: Column, kind: PersonalKind, place: int) -> Column:
    """The valid spans of one kind."""

    def locate(parts: Column) -> Column:
        def describe(part: Column, at: Column) -> Column:
            gap, hit = parts["gaps"][at], parts["hits"][at]
            start = part + F.length(gap)
            near = F.right(gap, F.lit(CONTEXT)).rlike(f"(?i)\\b(?:{kind.words})")
            score = F.lit(kind.score) + F.when(near, (1 - kind.score) / 2).otherwise(0.0)
            return F.struct(
                start.cast("int").alias("start"), F.lit(place).alias("place"), F.lit(kind.kind).alias("kind"),
                (start + F.length(hit)).cast("int").alias("end"), score.cast("double").alias("score"), hit.alias("hit"),
            )

        found = F.transform(_starts(parts["gaps"], parts["hits"]), describe)
        found = F.filter(found, lambda span: kind.valid(span["hit"]))
        return F.transform(found, lambda span: F.struct(*(span[name].alias(name) for name in ("start", "place", "kind", "end", "score"))))

    parts = F.struct(
        F.split(text, kind.pattern, -1).alias("gaps"), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("hits")
    )
    return F.when(text.rlike(kind.pattern), _let(parts, locate)).otherwise(F.array().cast(_SPAN))


def find_personal_data(docs: DataFrame, kinds: Sequence[PersonalKind] = BASE_KINDS + ACCOUNT_KINDS) -> DataFrame:
    """Find the spans of personal data in every text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, and NULL
    counts as empty text.  Returns ``doc_id`` and ``spans``, an array of
    ``kind``, ``start``, ``end`` (in characters, the end is exclusive) and
    ``score`` (0 to 1), by start and then by the order of ``kinds``.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = F.array_sort(F.concat(*(_spans(text, kind, place) for place, kind in enumerate(kinds))))
    named = F.transform(found, lambda span: F.struct(*(span[name].alias(name) for name in ("kind", "start", "end", "score"))))
    return docs.select(F.col("doc_id").cast("long"), named.alias("spans"))
