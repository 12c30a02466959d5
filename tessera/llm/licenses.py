"""Licence notices in texts, by ordered signature rules.

Texts are normalised to lower-case words with single spaces.  Only texts with a
keyword are looked at, and only with the rules of the keywords they hold.
Overlapping matches are resolved by priority: a match inside another one of the
same or an earlier tier is dropped.  All of it runs as SQL expressions within
the row of a text, so nothing is shuffled.

Edge cases: a null text is empty; a text without words has no notices and score
0.  Repeated rows are answered one by one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.license_rules import Rule, rules
from tessera.llm.spans import literal, matches, running
from tessera.sources import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# How sure a match of each tier is: always-reported notices, licence texts, names, short mentions.
CONFIDENCE = (1.0, 1.0, 0.9, 0.6)
FOUND = "start:int,after:int,tier:int,label:string,first_word:int,last_word:int"


def normalised(docs: DataFrame) -> DataFrame:
    """Add ``words``: the words of the text in lower case, each with a space before it, and a space at the end."""
    text = F.coalesce("text", F.lit(""))
    lower = F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return docs.withColumn("words", F.concat(F.lit(" "), F.ltrim(F.regexp_replace(F.concat(lower, F.lit(" ")), SEPARATORS, " "))))


def find_licenses(docs: DataFrame, signatures: list[Rule] | None = None) -> DataFrame:
    """Add ``n_words`` and ``notices``, an array of ``(first_word, last_word, label, tier)`` in text order.

    Columns of those names are replaced.
    """
    signatures = signatures or rules()
    table = ", ".join(f"named_struct('label', {literal(r.label)}, 'keyword', {literal(r.keyword)}, "
                      f"'pattern', {literal(f'(?<= )(?:{r.pattern})(?= )')}, 'tier', {r.tier})" for r in signatures)
    keywords = {r.keyword for r in signatures}
    shortest = sorted(k for k in keywords if not any(other in k for other in keywords - {k}))
    has_keyword = reduce(lambda a, b: a | b, (F.contains("words", F.lit(k)) for k in shortest))
    found = f"""array_sort(flatten(transform(
        filter(array({table}), rule -> contains(words, rule.keyword)),
        rule -> transform({matches('words', 'rule.pattern', 0, spaces=True)}, m -> named_struct(
            'start', m.start, 'after', -m.end, 'tier', rule.tier, 'label', rule.label,
            'first_word', m.first_space - 1, 'last_word', m.last_space - 1)))))"""
    # One pass in text order; the state says how far the matches of tiers up to each one have reached.
    kept = running(
        "found", "array_repeat(0, 4)",
        lambda ends, m: f"transform({ends}, (e, t) -> if(t >= {m}.tier, greatest(e, -{m}.after), e))",
        lambda ends, m: f"if({ends}[{m}.tier] >= -{m}.after, cast(array() as array<struct<{FOUND}>>), array({m}))", f"struct<{FOUND}>")
    spaces = "char_length({0}) - char_length(replace({0}, ' ', ''))"
    notices = f"""transform({kept}, m -> named_struct(
        'first_word', cast(m.first_word as long), 'last_word', cast(m.last_word as long), 'label', m.label, 'tier', m.tier))"""
    empty = f"cast(array() as array<struct<{FOUND}>>)"
    return (normalised(docs.drop("words", "found", "n_words", "notices"))
            .withColumn("found", F.when(has_keyword, F.expr(found)).otherwise(F.expr(empty)))
            .withColumn("n_words", F.expr(f"cast({spaces.format('words')} - 1 as long)"))
            .withColumn("notices", F.expr(notices)).drop("words", "found"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of every document."""
    found = find_licenses(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    labels = "array_join(array_sort(array_distinct(transform({0}, m -> m.label))), ',')"
    base = "filter(notices, m -> m.tier = 0)"
    return found.select(
        "doc_id", "n_words",
        F.expr(f"cast(size({base}) as long)").alias("n_base"),
        F.expr(f"array_min(transform({base}, m -> m.first_word))").alias("first_word"),
        F.expr(f"array_max(transform({base}, m -> m.first_word))").alias("last_word"),
        F.expr(labels.format(base)).alias("base_labels"),
        F.expr(labels.format("notices")).alias("labels"),
        F.expr(f"coalesce(array_max(transform(notices, m -> element_at(array{CONFIDENCE}, m.tier + 1))), 0)")
        .cast("double").alias("score"))
