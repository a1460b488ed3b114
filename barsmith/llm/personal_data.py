"""Finds personal data and secrets in texts, by fixed patterns and a learned span classifier.

Emails, IP addresses, card and phone numbers that follow the fixed patterns always
count. Looser candidates are judged too: secrets such as access tokens, national ids,
phone numbers without a country code, spelled-out emails and names. Three labelers
vote on each: its exact form, a gazetteer, and the words before it.
Expectation-maximisation over all candidates estimates how reliable the labelers are.
Its probabilities train a logistic classifier on the span's looks, which decides.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.label_model import good_probabilities
from barsmith.llm.storage import staged

BASE_KINDS = ("email", "ip", "card", "phone")
#: Looser kinds, each with a pattern for candidates and a stricter one for its exact form.
LOOSE_KINDS = {
    "secret": (re.compile(r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{20,}+"), re.compile(r"[0-9a-f]{32,}|[A-Z0-9]{20}|(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z]).*")),
    "national_id": (re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"), re.compile(r"(?!000|666|9)...-(?!00)..-(?!0000)....")),
    "local_phone": (re.compile(r"(?<![0-9+.-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9.-])"), re.compile(r"\(?[2-9].*")),
    "spelled_email": (re.compile(r"(?<![A-Za-z0-9._-])[A-Za-z0-9_-]{1,40} (?:at|\(at\)|\[at\]) [A-Za-z0-9-]{1,40} (?:dot|\(dot\)|\[dot\]) [a-z]{2,6}\b"), re.compile(r".* (?:com|org|net|edu|de|fr|es|uk)")),
    "name": (re.compile(r"\b(?:Mr|Mrs|Ms|Dr|Herr|Frau|Mme|Sr|Sra)\.? [A-Z][a-z]{1,30}(?: [A-Z][a-z]{1,30})?"), re.compile(r".* .* .*")),
}
#: Words that make a candidate likelier to be what it looks like, found in it or just before it.
GAZETTEER = re.compile(r"AKIA|ghp_|gho_|sk-|xox[abp]-|gmail|mail|outlook|yahoo|Maria|Anna|John|James|Peter|Michael|Thomas|Laura|Jean|Pierre|Carlos|Ana\b")
CONTEXT = re.compile(r"(?i)token|secret|passw|api.?key|auth|bearer|\bssn|social|phone|call|tel|mobile|fax|contact|e-?mail|write to|name|signed")
CONTEXT_CHARS = 30
LOOKS = ["digits", "capitals", "small_letters", "spaces", "long", "after_equals", "varied"]

LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def emails(text: str) -> list[tuple[int, int]]:
    """Addresses, found from their @ signs: the rest of the text is never tried."""
    found, free = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and LOCAL_PART.match(text, start - 1):
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((start, domain.end()))
            free = domain.end()
        at = text.find("@", max(at + 1, free))
    return found


def passes_luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """All spans of the fixed kinds, by kind and then by place. Matches that fail a check are dropped."""
    spans = [("email", *span) for span in emails(text)]
    for m in IP.finditer(text):
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in m[0].split("."))):
            spans.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := m[0].replace(" ", "").replace("-", "")) <= 19 and passes_luhn(digits):
            spans.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            spans.append(("phone", *m.span()))
    return spans


def candidates(text: str, taken: list[tuple[str, int, int]]) -> list[tuple[str, int, int, str]]:
    """Loose spans outside the taken ones, each with its votes and looks as a short code."""
    found = []
    in_order = sorted((start, end) for _, start, end in taken)
    starts, reach = [start for start, _ in in_order], list(accumulate((end for _, end in in_order), max))
    for kind, (loose, exact) in LOOSE_KINDS.items():
        for m in loose.finditer(text):
            start, end = m.span()
            before_end = bisect_left(starts, end)
            if before_end and reach[before_end - 1] > start:
                continue
            span, before = m[0], text[max(0, start - CONTEXT_CHARS) : start]
            has_digit = any(c.isdigit() for c in span)
            votes = (
                1 if exact.fullmatch(span) else -1,
                1 if GAZETTEER.search(span) else 0,
                1 if CONTEXT.search(before) else -1 if kind == "secret" and not has_digit else 0,
            )
            looks = (has_digit, any("A" <= c <= "Z" for c in span), any("a" <= c <= "z" for c in span), " " in span, len(span) >= 32, before.rstrip("\"' ").endswith(("=", ":")), len(set(span)) > 10)
            found.append((kind, start, end, "".join("-0+"[v + 1] for v in votes) + "".join("01"[x] for x in looks)))
    return found


SPAN = "struct<kind:string,start:int,end:int>"
SCHEMA = f"doc_id long, base array<{SPAN}>, loose array<struct<kind:string,start:int,end:int,code:string>>"


def scan(docs: DataFrame) -> DataFrame:
    """Every document's fixed spans and loose candidates, from one pass over the texts."""
    span = [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]

    def scanned(batches):
        for batch in batches:
            base, loose = [], []
            for text in batch.column(1):
                text = text.as_py() or ""
                base.append(base_spans(text))
                loose.append(candidates(text, base[-1]))
            as_rows = lambda lists, names: [[dict(zip(names, s, strict=True)) for s in spans] for spans in lists]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(as_rows(base, ["kind", "start", "end"]), pa.list_(pa.struct(span))),
                    pa.array(as_rows(loose, ["kind", "start", "end", "code"]), pa.list_(pa.struct([*span, ("code", pa.string())]))),
                ],
                ["doc_id", "base", "loose"],
            )

    return docs.select("doc_id", "text").mapInArrow(scanned, SCHEMA)


def accepted_codes(scanned: DataFrame) -> list[str]:
    """The kinds and codes, joined by a colon, that the span classifier accepts.

    A code has three votes and seven yes-or-no looks, so the groups that reach the driver
    are few however many spans there are, and every span counts in the training.
    """
    groups = scanned.select(F.explode("loose").alias("s")).groupBy("s.kind", "s.code").count().orderBy("kind", "code").collect()
    if not groups:
        return []
    counts = np.array([g["count"] for g in groups], float)
    votes = np.array([["-0+".index(c) - 1 for c in g.code[:3]] for g in groups], float)
    target = good_probabilities(votes, counts)
    kinds = list(LOOSE_KINDS)
    looks = np.array([[1.0, *(g.kind == k for k in kinds), *(c == "1" for c in g.code[3:])] for g in groups], float)
    weights = np.zeros(looks.shape[1])
    for _ in range(30):  # Newton steps of weighted logistic regression
        chance = 1 / (1 + np.exp(-looks @ weights))
        slope = looks.T @ (counts * (target - chance)) - weights
        curve = (looks * (counts * chance * (1 - chance))[:, None]).T @ looks + np.eye(len(weights))
        weights += np.linalg.solve(curve, slope)
    return [f"{g.kind}:{g.code}" for g, score in zip(groups, looks @ weights, strict=True) if score > 0]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, base, added``: arrays of ``kind, start, end`` in characters, end exclusive.

    ``base`` holds the fixed kinds and ``added`` what the classifier accepts of the loose
    ones. A null or empty text has none.
    """
    scanned = staged(scan(docs), "personal-data")
    accepted = F.array(*[F.lit(c) for c in accepted_codes(scanned)]).cast("array<string>")
    kept = F.filter("loose", lambda s: F.array_contains(accepted, F.concat(s["kind"], F.lit(":"), s["code"])))
    return scanned.select("doc_id", "base", F.transform(kept, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("added"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with every found span replaced by its kind in brackets; all rows and columns stay.

    A first pass over the texts tells which looks the classifier accepts, and a second one masks, so no
    row has to meet its spans again. Spans that overlap are replaced as one. A column ``n_chars`` is left as it was.
    """
    accepted = frozenset(accepted_codes(staged(scan(docs).select("loose"), "personal-data")))
    names = docs.columns
    at = names.index("text")

    def hidden(text: str | None) -> str | None:
        spans = base_spans(text or "")
        spans += [(kind, start, end) for kind, start, end, code in candidates(text or "", spans) if f"{kind}:{code}" in accepted]
        return replace_spans(text, spans) if spans else text

    def masked(batches):
        for batch in batches:
            columns = list(batch.columns)
            columns[at] = pa.array([hidden(t.as_py()) for t in columns[at]], pa.string())
            yield pa.RecordBatch.from_arrays(columns, names)

    return docs.mapInArrow(masked, docs.schema)


def replace_spans(text: str, spans: list[tuple[str, int, int]]) -> str:
    out, end = [], 0
    for kind, start, stop in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= end:
            out += [text[end:start], f"[{kind}]"]
        end = max(end, stop)
    return "".join([*out, text[end:]])


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many spans of each fixed kind, a digest of those, and all spans."""
    found = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size("base") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(F.col("base")), 256).alias("base_sha256"), joined(F.concat("base", "added")).alias("spans"))
