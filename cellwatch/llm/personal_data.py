"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust the score."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.llm.text import read

CONTEXT_CHARS = 40
BLOCK_SPANS = 128
SPAN = "struct<start:int,order:int,end:int,kind:string,score:double>"
LEAST_SCORE = 0.5
OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# Characters of an IBAN after its first four, by country.
IBAN_REST = {
    11: "NO", 12: "BE", 14: "DK|FI|FK|FO|GL|NL|SD", 15: "MK|SI", 16: "AT|BA|EE|KZ|LT|LU|MN|XK", 17: "CH|HR|LI|LV",
    18: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 19: "AE|GI|IL|IQ|OM|SO|TL", 20: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 21: "LY|PT|ST", 22: "IS|TR",
    23: "BI|DJ|FR|GR|IT|MC|MR|SM", 24: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV", 25: "BR|EG|PS|QA|UA", 26: "JO|KW|MU|YE", 27: "MT|SC", 28: "LC", 29: "RU",
}
IBAN = "|".join(f"(?:{countries})[0-9]{{2}}(?: ?[A-Z0-9]){{{rest}}}" for rest, countries in IBAN_REST.items())


@dataclass(frozen=True)
class Kind:
    """``score`` is the belief in a confirmed match; a ``context`` word close before it adds ``bonus``."""

    name: str
    pattern: str
    context: str
    score: float
    bonus: float = 0.2


# Possessive repeats find the same matches and keep the regex engine from recursing over long runs.
# Matches of the first four kinds always count. The others need a checksum or a context word.
KINDS = (
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "mail|contact|write", 0.8),
    Kind("ip", r"[0-9]++(?:\.[0-9]++){3}", r"\bip\b|address|host|server", 0.6),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", "card|visa|mastercard|credit|payment", 0.7),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", "phone|tel|call|fax|mobile", 0.7),
    Kind("iban", rf"(?<![A-Za-z0-9])(?:{IBAN})(?![A-Za-z0-9])", r"iban|account|bank", 0.8),
    Kind("local_phone", r"(?<![0-9+.-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9.-])", "phone|tel|call|fax|mobile", 0.4),
)
BASE = 4


def _iban_valid(text: Column) -> Column:
    """ISO 7064 mod 97-10: the first four characters go to the end, letters count from 10, and the remainder is 1."""
    plain = F.replace(text, F.lit(" "), F.lit(""))
    moved = F.split(F.concat(F.substring(plain, 5, 99), F.substring(plain, 1, 4)), "")
    value = F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    rest = F.aggregate(moved, F.lit(0), lambda rest, c: F.when(c == "", rest).otherwise(
        ((F.when(c >= "A", rest * 100).otherwise(rest * 10)) + F.position(c, value) - 1) % 97))
    return rest == 1


def _confirmed(kind: Kind, text: Column) -> Column:
    digits = F.length(F.regexp_replace(text, "[^0-9]", ""))
    if kind.name == "ip":
        return text.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$")
    if kind.name == "card":
        return digits.between(14, 19) & F.call_function("luhn_check", F.regexp_replace(text, "[ -]", ""))
    if kind.name == "phone":
        return digits.between(10, 15)
    return _iban_valid(text) if kind.name == "iban" else F.lit(True)


def _spans(kind: Kind, order: int) -> Column:
    """Confirmed and scored matches of one kind: the text between the matches tells where each of them stands.

    Spans are gathered in blocks, and only the characters close before a match are
    carried along, so the work grows with the text and not with the square of its findings.
    """
    hits, gaps = F.col(f"hits_{kind.name}"), F.split("text", kind.pattern, -1)
    none, near = F.array().cast(f"array<{SPAN}>"), F.lit(CONTEXT_CHARS)
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("tail"), none.alias("spans"), F.array().cast(f"array<array<{SPAN}>>").alias("blocks"))

    def step(state, pair):
        begin = state["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["hit"])
        before = F.right(F.concat(state["tail"], F.right(pair["gap"], near)), near)
        score = F.lit(kind.score) + F.when(F.lower(before).rlike(kind.context), kind.bonus).otherwise(0.0)
        span = F.struct(begin.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(kind.name).alias("kind"), score.alias("score"))
        found, full = F.when(_confirmed(kind, pair["hit"]), F.array(span)).otherwise(none), F.size(state["spans"]) >= BLOCK_SPANS
        return F.struct(end.alias("at"), F.right(F.concat(before, pair["hit"]), near).alias("tail"),
                        F.when(full, found).otherwise(F.concat(state["spans"], found)).alias("spans"),
                        F.when(full, F.concat(state["blocks"], F.array(state["spans"]))).otherwise(state["blocks"]).alias("blocks"))

    pairs = F.zip_with(hits, F.slice(gaps, 1, F.size(hits)), lambda hit, gap: F.struct(hit.alias("hit"), gap.alias("gap")))
    placed = F.aggregate(pairs, start, step, lambda state: F.flatten(F.concat(state["blocks"], F.array(state["spans"]))))
    return F.when(F.size(hits) > 0, placed).otherwise(none)


def personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with ``base_spans`` and ``spans``: start, order of the kind, end, kind and score of each finding.

    Offsets count code points from 0, the end is exclusive. Matches of a kind do
    not overlap; a match that fails its check is dropped and not tried again from
    within. ``base_spans`` are those of the first four kinds; ``spans`` adds
    findings of the other kinds that score ``LEAST_SCORE`` and do not overlap
    them. Null texts count as empty. Both columns replace existing ones.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.drop("base_spans", "spans").withColumn("text", text)
    # The caller's columns travel in a struct, so none of their names can clash.
    found = rows.select(F.struct("*").alias("row"), "text").select("*", *[F.regexp_extract_all("text", F.lit(k.pattern), F.lit(0)).alias(f"hits_{k.name}") for k in KINDS])
    found = found.select("*", *[_spans(k, n).alias(f"spans_{k.name}") for n, k in enumerate(KINDS)])
    base = F.sort_array(F.concat(*[f"spans_{k.name}" for k in KINDS[:BASE]]))
    more = reduce(F.concat, [F.col(f"spans_{k.name}") for k in KINDS[BASE:]])
    placed = found.select("row", base.alias("base_spans"), more.alias("more"))
    fresh = F.filter("more", lambda span: (span["score"] >= LEAST_SCORE) & ~F.exists(
        "base_spans", lambda known: (known["start"] < span["end"]) & (span["start"] < known["end"])))
    return placed.select("row.*", "base_spans", F.sort_array(F.concat("base_spans", fresh)).alias("spans"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, places and a digest of the personal data in every stored document."""
    found = personal_data(read(spark, data_dir, "documents", "doc_id", "text"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def counted(kind):
        return F.size(F.filter("base_spans", lambda s: s["kind"] == kind.name)).cast("long").alias(f"n_{kind.name}")

    counts = [counted(kind) for kind in KINDS[:BASE]]
    return found.select("doc_id", *counts, F.sha2(listed("base_spans"), 256).alias("base_sha256"), listed("spans").alias("spans"))
