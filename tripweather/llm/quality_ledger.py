"""Rule ledger: every quality rule is evaluated once, policies are applied later.

The ledger of a document holds what was measured and one failure bit for each
rule.  A policy is a named set of rules, so a new version of it, or the
question what one rule costs, needs only bit operations on the stored ledger
and no second look at the texts.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweather.sources.tables import read_table

#: Rules in the order of their bits: a rule keeps its bit for good, new ones are added at the end.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 15 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "shouting": "100 * n_capitals > 30 * word_chars",
    "exclamations": "10 * n_exclamations > n_words",
}
#: The rules of each version of the policy.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "1": ("few_words", "repeated_words", "symbols", "short_words", "long_words", "repeated_lines"),
    "2": tuple(RULES),
}


def rule_mask(rules: Iterable[str]) -> int:
    """The bits of some rules."""
    names = list(RULES)
    return sum(1 << names.index(r) for r in set(rules))


def with_ledger(docs: DataFrame, *, text: str = "text", column: str = "ledger") -> DataFrame:
    """Add the struct ``column``: the measurements of each text and ``failed``, its failure bits.

    Words are runs of anything but ASCII white space.  Repeated words lie in
    a window of three words that the text has twice or more; windows are told
    apart by 64-bit hashes.  Null and empty texts measure zero throughout.
    Other columns stay as they are.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    hashes, windows, words = "__hashes", "__windows", "__words"
    lines = F.filter(F.split(whole, "\n"), lambda x: F.length(F.translate(x, " \t\x0b\f\r", "")) > 0)
    first = docs.withColumns({words: F.array_remove(F.split(whole, r"[\x20\x09-\x0D]+"), ""), "__lines": lines})
    hashed = first.withColumn(hashes, F.when(F.size(words) > 2, F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.xxhash64(F.col(words)[i], F.col(words)[i + 1], F.col(words)[i + 2]))))
    # places of the windows found more than once: neighbours in the order of their hashes
    ordered = hashed.withColumn(windows, F.when(
        F.size(F.array_distinct(hashes)) < F.size(hashes),
        F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    w = F.col(windows)
    same = lambda x, i: ((i > 0) & (F.get(w, i - 1)["h"] == x["h"])) | F.coalesce(F.get(w, i + 1)["h"] == x["h"], F.lit(False))
    places = ordered.withColumn(windows, F.sort_array(F.transform(F.filter(w, same), lambda x: x["i"])))
    covered = F.aggregate(
        w, F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")),
        lambda s, i: F.struct(i.alias("last"), (s["n"] + F.least(F.lit(3), i - s["last"])).alias("n")),
        lambda s: s["n"])
    count = lambda pattern: F.regexp_count(whole, F.lit(pattern))
    measures = {
        "n_words": F.size(words), "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": count(r"[#*$%&|<>]"), "n_lines": F.size("__lines"),
        "n_dup_lines": F.size("__lines") - F.size(F.array_distinct("__lines")),
        "n_repeat_words": F.coalesce(covered, F.lit(0)),
        "n_capitals": count(r"\p{Lu}"), "n_exclamations": count("!"),
    }
    ledger = "__ledger"
    measured = places.withColumn(ledger, F.struct(*(m.cast("long").alias(k) for k, m in measures.items())))
    failed = F.lit(0).cast("long")
    for k, rule in enumerate(RULES.values()):
        failed = failed.bitwiseOR(F.when(_on_struct(rule, ledger), F.lit(1 << k)).otherwise(F.lit(0)).cast("long"))
    return measured.withColumn(column, F.struct(f"{ledger}.*", failed.alias("failed"))).drop(
        hashes, windows, words, "__lines", *([ledger] if ledger != column else []))


def _on_struct(rule: str, struct: str) -> Column:
    """A rule over the fields of a struct column."""
    return F.expr(" ".join(f"{struct}.{x}" if x.isidentifier() else x for x in rule.split()))


def passes(failed: Column, version: str = "2") -> Column:
    """Whether a document with these failure bits passes a version of the policy."""
    return failed.bitwiseAND(F.lit(rule_mask(POLICIES[version])).cast("long")) == 0


def ablations(ledger: DataFrame, *, failed: str = "ledger.failed") -> DataFrame:
    """For each policy version and rule: documents that fail it, and that only this rule drops.

    Documents are first counted by their failure bits, of which there are few
    combinations; ``any_failed`` has the bits that any document fails.
    """
    bits = ledger.groupBy(F.col(failed).alias("bits")).agg(F.count("*").alias("n"))
    policies = ledger.sparkSession.createDataFrame(
        [(v, rule_mask(rules), r, rule_mask([r])) for v, rules in POLICIES.items() for r in rules],
        "version string, policy long, rule string, bit long")
    hit = F.col("bits").bitwiseAND(F.col("policy"))
    return bits.join(F.broadcast(policies)).groupBy("version", "rule").agg(  # a few dozen policy rows
        F.sum("n").alias("documents"),
        F.sum(F.when(hit == 0, F.col("n")).otherwise(0)).alias("kept"),
        F.sum(F.when(hit.bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("failing"),
        F.sum(F.when(hit == F.col("bit"), F.col("n")).otherwise(0)).alias("only_by_this_rule"),
        F.bit_or("bits").alias("any_failed"))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failure bits and the current policy's verdict for every document."""
    docs = with_ledger(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    ledger = F.col("ledger")
    base_failed = ~passes(ledger["failed"], "base")
    return docs.select(
        "doc_id", *(ledger[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        base_failed.alias("base_failed"), (~base_failed & passes(ledger["failed"])).alias("kept"),
        ledger["failed"].alias("failed_rules"))
