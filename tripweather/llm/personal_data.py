"""Finding and masking personal data in texts.

Regular expressions propose spans, checksums (Luhn for cards, mod 97 for
IBANs) confirm them, and words nearby raise the score of a proposal.  Every
step is a built-in expression, evaluated row by row without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweather.llm.arrays import bound, running
from tripweather.sources.tables import read_table

#: Proposals at or above this score are personal data.
ACCEPTED = 0.5
#: Characters on either side of a span in which its context words count.
CONTEXT_CHARS = 40
KINDS = ("email", "ip", "card", "phone", "iban", "national_id", "secret")

#: Characters of a segment of text.
SEGMENT = 1000

_SPAN = "struct<start:int,end:int,found:string>"
_FOUND = "struct<start:int,rank:int,end:int,kind:string>"


@dataclass(frozen=True)
class Proposal:
    """A pattern, the text that must be there for it to apply, and its weights."""

    kind: str
    pattern: str
    needs: str
    score: float
    checksum: str = ""
    context: str = ""


# The patterns start only where a run of their characters starts or where the last match ended; this finds
# the same leftmost matches as the plain pattern, in time proportional to the text.
#: Plain patterns that always count when their check passes.
CERTAIN = (
    Proposal("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", 1),
    Proposal("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]++\.[0-9]", 0, "ip"),
    Proposal("card", r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,18}+(?![\x20-]?[0-9])",
             r"[0-9](?:[\x20-]?[0-9]){13}", 0, "luhn"),
    Proposal("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", 0, "phone"),
)
#: Narrower patterns for what the plain ones miss, for example two numbers side by side.
SCORED = (
    Proposal("card", r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}([\x20-])[0-9]{4}\1[0-9]{4}\1[0-9]{4})(?![0-9])",
             r"[0-9]{4}[\x20-]?[0-9]{4}[\x20-]?[0-9]{4}", 0.1, "luhn", "card|credit|visa|karte|tarjeta|carte"),
    Proposal("phone", r"(?<![0-9+])(?:\+[0-9]{1,3}[\x20.-]?)(?:\([0-9]{2,4}\)|[0-9]{2,4})[\x20.-]?[0-9]{3}[\x20.-]?[0-9]{4}(?![0-9])",
             r"\+[0-9]", 0.5, "", "phone|tel|call|mobile"),
    Proposal("phone", r"(?<![0-9+)-])(?:\([0-9]{3}\)|[0-9]{3})[\x20.-][0-9]{3}[.-][0-9]{4}(?![0-9-])",
             r"[0-9]{3}[.-][0-9]{4}", 0.3, "", "phone|tel|call|mobile"),
    Proposal("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
             r"[A-Z]{2}[0-9]{2}\x20?[A-Z0-9]{4}", 0.1, "mod97", "iban|account|konto|cuenta|compte"),
    Proposal("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
             0.2, "", "ssn|social security|national id"),
    Proposal("secret", r"(?<![A-Z0-9])AKIA[A-Z0-9]{16}(?![A-Z0-9])", "AKIA", 0.6),
    Proposal("secret", r"(?<![A-Za-z0-9])[A-Fa-f0-9]{16,}(?![A-Za-z0-9])", r"[A-Fa-f0-9]{16}", 0.2, "",
             "password|token|secret|api.?key"),
)


def pattern_spans(text: Column, pattern: str) -> Column:
    """Leftmost matches that do not overlap, with their places in characters.

    Places follow from the lengths of the texts between the matches.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    matches = bound(found, lambda own: F.arrays_zip(F.slice(F.split(text, pattern, -1), 1, F.size(own)).alias("gap"), own.alias("found")))
    start = lambda at, m: at + F.length(m["gap"])
    return running(matches, F.lit(0), _SPAN, lambda at, m: start(at, m) + F.length(m["found"]), lambda at, m: F.struct(
        start(at, m).alias("start"), (start(at, m) + F.length(m["found"])).alias("end"), m["found"].alias("found")))


def _segments(text: Column) -> Column:
    """The text in segments of ``SEGMENT`` characters, so that a place in it is found at once."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{SEGMENT}}}"), F.lit(0))


def _part(segments: Column, start: Column, end: Column) -> Column:
    """Characters ``start`` to ``end`` (excluded) of a text in segments."""
    first, last = F.floor(start / SEGMENT).cast("int"), F.floor(end / SEGMENT).cast("int")
    return F.substr(F.array_join(F.slice(segments, first + 1, last - first + 1), ""), start - first * SEGMENT + 1, end - start)


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def mod97(found: Column) -> Column:
    """Whether an IBAN's check digits are right: letters count from 10, the first four signs last."""
    plain = F.regexp_replace(found, "[^A-Z0-9]", "")
    turned = F.split(F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4))), "")
    return F.aggregate(F.array_remove(turned, ""), F.lit(0), lambda r, c: F.when(
        c >= "A", (r * 100 + F.ascii(c) - 55) % 97).otherwise((r * 10 + F.ascii(c) - 48) % 97)) == 1


def _confirmed(found: Column, checksum: str) -> Column:
    if checksum == "luhn":
        return F.call_function("luhn_check", _digits(found))
    if checksum == "mod97":
        return mod97(found)
    if checksum == "phone":
        return F.length(_digits(found)).between(10, 15)
    if checksum == "ip":
        return F.forall(F.split(found, r"\."), lambda p: F.lpad(
            F.regexp_replace(p, "^0+", ""), 3, "0").between("000", "255") & (F.length(F.regexp_replace(p, "^0+", "")) <= 3))
    return F.lit(True)


def _score(segments: Column, span: Column, p: Proposal) -> Column:
    score = F.lit(float(p.score))
    if p.checksum:
        score += F.when(_confirmed(span["found"], p.checksum), 0.5).otherwise(-1.0)
    if p.context:
        before = _part(segments, F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0)), span["start"])
        after = _part(segments, span["end"], span["end"] + CONTEXT_CHARS)
        score += F.when(F.lower(F.concat(before, F.lit("\n"), after)).rlike(p.context), 0.4).otherwise(0.0)
    return score


def _proposed(text: Column, proposals: tuple[Proposal, ...]) -> Column:
    """Accepted spans of some proposals, by place and kind."""

    def accepted(p: Proposal) -> Column:
        score = lambda segments: F.filter(pattern_spans(text, p.pattern), lambda s: _score(segments, s, p) >= ACCEPTED)
        spans = bound(_segments(text), score) if p.context else score(None)
        named = F.transform(spans, lambda s: F.struct(
            s["start"], F.lit(KINDS.index(p.kind)).alias("rank"), s["end"], F.lit(p.kind).alias("kind")))
        return F.when(text.rlike(p.needs), named).otherwise(F.lit(None))

    spans = F.sort_array(F.flatten(F.array_compact(F.array(*map(accepted, proposals)))))
    return bound(spans, lambda own: F.filter(own, lambda s, i: (i == 0) | (s != F.get(own, F.greatest(i - 1, F.lit(0))))))


def _apart(scored: Column, certain: Column) -> Column:
    """The scored spans that overlap no certain one, found in one pass from each side."""
    mark = lambda spans, more: F.transform(spans, lambda s: F.struct(s["start"], F.lit(more).alias("more"), s.alias("span"), F.lit(False).alias("hit")))
    kind = f"struct<start:int,more:int,span:{_FOUND},hit:boolean>"
    emit = lambda x, hit: F.struct(x["start"], x["more"], x["span"], (x["hit"] | hit).alias("hit"))
    ends = lambda far, x: F.when(x["more"] == 0, F.greatest(far, x["span"]["end"])).otherwise(far)
    starts = lambda near, x: F.when(x["more"] == 0, x["start"]).otherwise(near)
    both = running(F.sort_array(F.concat(mark(certain, 0), mark(scored, 1))), F.lit(0), kind, ends, lambda far, x: emit(x, x["start"] < far))
    both = running(F.reverse(both), F.lit(2**31 - 1), kind, starts, lambda near, x: emit(x, near < x["span"]["end"]))
    alone = F.transform(F.filter(both, lambda x: (x["more"] == 1) & ~x["hit"]), lambda x: x["span"])
    return F.when((F.size(scored) > 0) & (F.size(certain) > 0), alone).otherwise(scored)


def with_personal_data(docs: DataFrame, *, text: str = "text", column: str = "personal_data") -> DataFrame:
    """Add a struct column with the spans ``certain`` and ``all``, each by place, then kind.

    A span has ``start``, ``end`` (behind its last character) and ``kind``.
    Scored spans that overlap a certain one are left out.  Null and empty
    texts have no spans; other columns and repeated rows stay as they are, and
    an empty table stays empty.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    proposed = docs.withColumns({"__certain": _proposed(whole, CERTAIN), "__scored": _proposed(whole, SCORED)})
    return proposed.withColumn(column, F.struct(
        F.col("__certain").alias("certain"),
        F.sort_array(F.concat("__certain", _apart(F.col("__scored"), F.col("__certain")))).alias("all"))).drop("__certain", "__scored")


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind, such as ``[EMAIL]``; overlapping spans become one."""
    def parts(segments: Column) -> Column:
        return running(spans, F.lit(0), "string", lambda at, x: F.greatest(at, x["end"]), lambda at, x: F.when(x["start"] < at, "").otherwise(
            F.concat(_part(segments, at, x["start"]), F.lit("["), F.upper(x["kind"]), F.lit("]"))))

    last = F.array_max(F.transform(spans, lambda x: x["end"]))
    return F.when(F.size(spans) > 0, F.concat(F.array_join(bound(_segments(text), parts), ""), F.substr(text, last + 1))).otherwise(text)


def without_personal_data(docs: DataFrame, *, text: str = "text") -> DataFrame:
    """The documents with all personal data masked."""
    found = with_personal_data(docs, text=text, column="__personal")
    return found.withColumn(text, masked(F.col(text), F.col("__personal")["all"])).drop("__personal")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document has personal data, with counts by kind."""
    docs = with_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    certain = F.col("personal_data")["certain"]
    count = lambda kind: F.size(F.filter(certain, lambda s: s["kind"] == kind)).cast("long")
    return docs.select(
        "doc_id", *(count(k).alias(f"n_{k}") for k in KINDS[:4]),
        F.sha2(spans_text(certain), 256).alias("base_sha256"), spans_text(F.col("personal_data")["all"]).alias("spans"))
