"""Find and mask personal data with DataFrame expressions only.

Regular expressions propose spans; checks confirm them (Luhn for payment cards,
mod-97 for bank accounts, number ranges for IP addresses, digit counts for
phones); words close before a span raise or lower its score. A span counts
from MIN_SCORE on. E-mail addresses, IP addresses, cards and phones that pass
their checks always reach it; bank accounts (IBAN) need the mod-97 check, and
secrets (tokens, keys, passwords) need a word that announces them.

A span holds its kind, first position, end (exclusive, both in code points)
and score. Defined results: null and empty texts have no spans; equal and
repeated rows get equal results; other columns pass through unchanged, and the
result column replaces one of the same name.

All patterns match in one pass: a part that can start inside a longer run of
the same characters is tied to the run's first character or to the end of the
match before it, so long runs of digits or letters cost no more than others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from classpulse.sources.tables import read_table

#: Kinds in the order in which spans of the same start are listed.
KINDS = ("email", "ip", "card", "phone", "iban", "secret")
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9]++(?:[ -][0-9]++)*+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    # parts joined by dots are one token
    "secret": (r"(?<![A-Za-z0-9_+/=-])[A-Za-z0-9_+/-]{20,}+={0,2}(?![A-Za-z0-9_+/=-])"
               r"(?:\.[A-Za-z0-9_+/-]++={0,2}(?![A-Za-z0-9_+/=-]))*+"),
}
#: A text without these characters or strings has no match of the kind.
NEEDS = {"email": "%@%", "phone": "%+%"}
BASE_SCORE = {"email": 0.9, "ip": 0.7, "card": 0.8, "phone": 0.7, "iban": 0.9, "secret": 0.2}
#: Words shortly before a span that speak for its kind, and by how much.
CONTEXT = {
    "email": r"e-?mail|contact|write to",
    "ip": r"\bip\b|address|host|server",
    "card": r"card|visa|mastercard|credit|payment",
    "phone": r"phone|call|tel\b|mobile|fax",
    "iban": r"iban|account|bank|transfer",
    "secret": r"token|secret|password|passwd|api[_ -]?key|access[_ -]?key",
}
CONTEXT_SCORE, CONTEXT_CHARS, MIN_SCORE = 0.4, 30, 0.5
#: Words that speak against personal data: made-up or sample values.
AGAINST, AGAINST_SCORE = r"example|sample|dummy|placeholder", -0.1
_RANKED = "array<struct<start:int,rank:int,end:int,kind:string,score:double>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def mod97(value: Column) -> Column:
    """The remainder that is 1 for a valid IBAN."""
    plain = F.replace(value, F.lit(" "))
    turned = F.concat(F.substr(plain, F.lit(5)), F.left(plain, F.lit(4)))

    def step(rest: Column, sign: Column) -> Column:
        code = F.ascii(sign)
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97)

    return F.aggregate(F.filter(F.split(turned, ""), lambda sign: sign != ""), F.lit(0), step)


def confirmed(kind: str, value: Column) -> Column:
    """Whether a proposed value passes its kind's check."""
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.rlike("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"))
    if kind == "card":
        return F.length(_digits(value)).between(14, 19) & F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    if kind == "iban":
        return mod97(value) == 1
    if kind == "secret":
        return value.rlike("[0-9]") & value.rlike("[A-Za-z]")
    return F.lit(True)


def span_score(kind: str, text: Column, start: Column) -> Column:
    """Base score of the kind, moved by the words just before the span."""
    first = F.greatest(start - CONTEXT_CHARS, F.lit(0))
    before = F.lower(F.substr(text, first + 1, start - first))
    return (F.lit(BASE_SCORE[kind]) + F.when(before.rlike(CONTEXT[kind]), CONTEXT_SCORE).otherwise(0.0)
            + F.when(before.rlike(AGAINST), AGAINST_SCORE).otherwise(0.0))


def _spans(kind: str, text: Column, found: Column) -> Column:
    """Confirmed spans among the matches found. The pieces between matches,
    which split() gives, tell where each match lies."""
    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        score = span_score(kind, text, start)
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"),
                        F.lit(kind).alias("kind"), F.least(score, F.lit(1.0)).alias("score"))
        keep = confirmed(kind, pair["value"]) & (score >= MIN_SCORE)
        return F.struct(end.alias("at"), F.when(keep, F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    none = F.array().cast(_RANKED)
    pairs = F.arrays_zip(found.alias("value"), F.slice(F.split(text, PATTERNS[kind], -1), F.lit(1), F.size(found)).alias("gap"))
    all_of = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda state: state["spans"])
    return F.when(F.exists(found, lambda value: confirmed(kind, value)), all_of).otherwise(none)


def find_personal_data(docs: DataFrame, text_column: str = "text", spans_column: str = "spans") -> DataFrame:
    """Add the spans of personal data in each text, by start and then kind."""
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    held = {kind: f"__{kind}" for kind in KINDS}
    proposed = docs.withColumns({
        held[kind]: F.when(text.like(NEEDS[kind]), matches).otherwise(F.array().cast("array<string>")) if kind in NEEDS else matches
        for kind in KINDS for matches in [F.regexp_extract_all(text, F.lit(PATTERNS[kind]), F.lit(0))]})
    spans = F.array_sort(F.concat(*(_spans(kind, text, F.col(held[kind])) for kind in KINDS)))
    return proposed.withColumn(spans_column, F.transform(
        spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"),
                                  s["score"].alias("score")))).drop(*held.values())


def mask(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind, as ``[EMAIL]``; where
    spans overlap, the first names the whole stretch. A null text stays null."""
    def step(state: Column, span: Column) -> Column:
        parts = F.concat(state["parts"], F.array(F.substr(text, state["at"] + 1, span["start"] - state["at"]),
                                                 F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(span["start"] >= state["at"], parts).otherwise(state["parts"]).alias("parts"))

    masked = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts")), step,
                         lambda state: F.concat(F.array_join(state["parts"], ""), F.substr(text, state["at"] + 1)))
    return F.when(F.size(spans) > 0, masked).otherwise(text)


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts, checksum and list of the personal data in every document."""
    docs = find_personal_data(read_table(spark, root, "documents").select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    base = KINDS[:4]
    kinds = F.col("spans.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in base]
    return docs.select("doc_id", *counts, F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(*base))), 256)
                       .alias("base_sha256"), listed(F.col("spans")).alias("spans"))
