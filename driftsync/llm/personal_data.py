"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust the score.

Everything is a column expression.  Splitting a text at a pattern and listing
the pattern's matches gives alternate gaps and hits, whose lengths add up to
each hit's place.  Look-behinds let a match start only where a run of its first
characters starts, which changes no match and keeps long runs linear.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Kind(NamedTuple):
    pattern: str  # Java regular expression
    valid: str  # SQL condition on the match ``h``
    context: str  # words before a match that make it likelier
    score: float  # without such words


_DIGITS = "regexp_replace(h, '[^0-9]', '')"
_LUHN = f"""aggregate(sequence(1, length({_DIGITS})), 0, (s, i) -> s + CASE
    WHEN i % 2 = 1 THEN int(substr(reverse({_DIGITS}), i, 1))
    ELSE int(substr('0246813579', int(substr(reverse({_DIGITS}), i, 1)) + 1, 1)) END) % 10 = 0"""
_MOD_97 = """aggregate(split(substr(replace(h, ' ', ''), 5) || substr(replace(h, ' ', ''), 1, 4), ''), 0, (s, c) -> CASE
    WHEN c = '' THEN s WHEN c <= '9' THEN (s * 10 + int(c)) % 97 ELSE (s * 100 + ascii(c) - 55) % 97 END) = 1"""

#: Characters of an IBAN, and the countries whose IBANs have so many.
_IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 25: "AO|CV|GW|LY|MZ|PT|ST",
    26: "DZ|IR|IS|TR", 27: "BI|CF|CG|CM|DJ|FR|GA|GQ|GR|IT|KM|MC|MG|MR|SM|TD", 28: "AL|AZ|BF|BJ|BY|CI|CY|DO|GT|HN|HU|LB|MA|ML|NE|NI|PL|SN|SV|TG",
    29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU",
}
_IBAN = "|".join(f"(?:{countries})[0-9]{{2}}(?: ?[A-Z0-9]){{{n - 4}}}" for n, countries in _IBAN_LENGTHS.items())

KINDS = {
    "email": Kind(
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "true", r"mail|contact|write to|reach", 0.9
    ),
    "ip": Kind(
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        "forall(split(h, '[.]'), p -> length(ltrim('0', p)) <= 3 AND int('0' || right(p, 3)) <= 255)",
        r"\bip\b|address|host|server|login",
        0.6,
    ),
    "card": Kind(r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])", _LUHN, r"card|visa|credit|payment|carte|karte|tarjeta", 0.7),
    "phone": Kind(r"\+[0-9][ ().0-9-]+[0-9]", f"length({_DIGITS}) BETWEEN 8 AND 15", r"phone|call|\btel|mobile|fax", 0.7),
    "iban": Kind(rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_IBAN})(?![A-Za-z0-9])", _MOD_97, r"iban|account|bank|konto|compte|cuenta", 0.8),
}
#: Matches whose offsets are added up together.
BLOCK = 256
BASE = ("email", "ip", "card", "phone")


def _quoted(pattern: str) -> str:
    return "r'" + pattern + "'"


def _with(name: str, value: str, body: str) -> str:
    """SQL: ``body``, in which ``name`` stands for ``value``, worked out once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _hits(text: str, kind: str) -> str:
    """SQL: array of (kind, start, stop, score) of the kind's valid matches in ``text``.

    Offsets are added up within blocks of matches, then over the blocks: adding
    to one array match by match would copy it each time.
    """
    k = KINDS[kind]
    one = f"struct('{kind}' AS kind, s.at + z.gap AS start, s.at + z.gap + char_length(z.h) AS stop, z.score AS score)"
    score = f"double(if(lower(right(g, 40)) RLIKE {_quoted(k.context)}, {min(1.0, k.score + 0.25)}, {k.score}))"
    gaps = f"""zip_with(split({text}, {_quoted(k.pattern)}, -1), regexp_extract_all({text}, {_quoted(k.pattern)}, 0),
        (g, h) -> struct(char_length(g) AS gap, h AS h, h IS NOT NULL AND ({k.valid}) AS valid, {score} AS score))"""
    none = "CAST(array() AS array<struct<kind:string,start:int,stop:int,score:double>>)"
    block = f"""aggregate(slice(gaps, b * {BLOCK} + 1, {BLOCK}), struct(0 AS at, {none} AS spans), (s, z) -> struct(
        s.at + z.gap + coalesce(char_length(z.h), 0) AS at, if(z.valid, concat(s.spans, array({one})), s.spans) AS spans))"""
    blocks = f"transform(sequence(0, (size(gaps) - 1) DIV {BLOCK}), b -> {block})"
    starts = "aggregate(blocks, array(0), (s, b) -> concat(s, array(element_at(s, -1) + b.at)))"
    moved = "struct(z.kind AS kind, z.start + starts[i] AS start, z.stop + starts[i] AS stop, z.score AS score)"
    spans = _with("starts", starts, f"flatten(transform(blocks, (b, i) -> transform(b.spans, z -> {moved})))")
    return f"CASE WHEN {text} RLIKE {_quoted(k.pattern)} THEN {_with('gaps', gaps, _with('blocks', blocks, spans))} ELSE {none} END"


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, email, ip, card, phone, iban) per row of ``docs``: for each kind, its spans as an array.

    A span is (kind, start, stop, score): code-point offsets, stop exclusive,
    and a score from 0 to 1 that is higher when a fitting word stands within the
    40 characters before it.  Cards pass the Luhn check, IBANs the mod-97 check.

    Null and empty texts have no spans.  Repeated rows are searched once each.
    """
    named = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    return named.select("id", *(F.expr(_hits("_text", kind)).alias(kind) for kind in KINDS))


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every confirmed span in ``text_col`` replaced by its kind, such as ``<email>``.

    All columns and rows stay; null texts stay null.
    """
    for kind, k in KINDS.items():
        text, pattern = f"`{text_col}`", _quoted(k.pattern)
        masked = f"""array_join(zip_with(split({text}, {pattern}, -1), regexp_extract_all({text}, {pattern}, 0),
            (g, h) -> g || CASE WHEN h IS NULL THEN '' WHEN {k.valid} THEN '<{kind}>' ELSE h END), '')"""
        docs = docs.withColumn(text_col, F.expr(f"CASE WHEN {text} RLIKE {pattern} THEN {masked} ELSE {text} END"))
    return docs


def span_list(spans: str) -> str:
    """SQL: an array of spans as text, ``kind:start:stop`` joined by commas."""
    return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.stop)), ',')"
