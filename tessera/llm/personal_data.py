"""Personal data in texts, by weak supervision.

1. Patterns propose spans of several kinds (e-mail, network address, card and
   phone numbers, secrets, access keys, bank accounts, national numbers).
2. Labelers vote on each span or abstain: the format of the value, a gazetteer of
   prefixes, cue words before it, the mix of characters, and how it stands in
   the text.
3. Expectation-maximisation over the counts of vote patterns estimates how
   reliable each labeler is, and with that the probability of each span.
4. These probabilities train the final classifier, a log-odds weight for each
   feature of a span.  It decides on the spans outside the four plain kinds;
   valid spans of the plain kinds are always reported.

All steps are SQL expressions and aggregates.  What comes to the driver are the
sums per labeler and per feature, whose number is fixed by this module.

Edge cases: null and empty texts have no spans.  Without any span nothing is
trained.  Repeated rows count, and are answered, one by one.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.spans import literal, matches, running
from tessera.session import work_path
from tessera.sources import read_table

ROUNDS = 12
ACCEPT = 0.5


@dataclass(frozen=True)
class Kind:
    """How one kind of span is found (``pattern``, in texts with ``hint``) and judged.

    ``valid`` is the condition every reported span meets.  ``strict`` and
    ``known`` are patterns for the format and gazetteer labelers, ``cues`` are
    words that announce the kind.
    """

    name: str
    hint: str
    pattern: str
    valid: str
    strict: str
    known: str
    cues: str
    plain: bool = False


DIGITS = "regexp_replace(m.value, '[^0-9]', '')"
OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
KINDS = (
    Kind("email", "@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "true",
         r"^[A-Za-z0-9][^@]{0,63}@[A-Za-z0-9].*\.[A-Za-z]{2,}$", r"\.(?:com|org|net|edu|gov|io|info|de|fr|es|it|uk|eu|ch|at)$",
         "mail|contact|kontakt|correo|courriel|write", plain=True),
    Kind("ip", ".", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", f"m.value rlike r'^{OCTET}(?:[.]{OCTET}){{3}}$'",
         r"^(?:[1-9][0-9]{0,2})(?:\.(?:0|[1-9][0-9]{0,2})){3}$", r"^(?!0|10\.|127\.|255\.|22[4-9]|2[34][0-9])",
         "address|server|host|client|adresse|from", plain=True),
    Kind("card", "", r"[0-9](?:[ -]?[0-9])++", f"char_length({DIGITS}) between 12 and 19 and luhn_check({DIGITS})",
         r"^(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})$", r"^(?:3[0-9]|4|5[0-9]|6[0-9]|2[2-7])",
         "card|visa|credit|karte|carte|tarjeta|pay", plain=True),
    Kind("phone", "+", r"\+[0-9][ ().0-9-]+[0-9]", f"char_length({DIGITS}) between 9 and 15",
         r"^\+[1-9][0-9]{0,2}[ .-]?\(?[0-9]+\)?(?:[ .-]?[0-9]+)+$", r"^\+(?:1|7|2[0-9]|3[0-9]|4[0-9]|5[0-9]|6[0-6]|8[1-6]|9[0-58])",
         "phone|tel|call|mobile|fax|anruf|appel", plain=True),
    Kind("secret", "", r"(?i)(?<![a-z])(?:password|passwd|pwd|passphrase|token|secret|api[_-]?key)[ ]{0,3}[=:][ ]{0,3}[\x22]?[A-Za-z0-9+/_.=-]{8,}+[\x22]?",
         "true", r"[A-Za-z0-9+/_.-]{12,}[\x22]?$", r"^(?i)(?:password|token|secret|api)", "login|user|auth|export|config"),
    Kind("key", "", r"(?<![A-Za-z0-9])(?:[A-Z]{4}[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36}|sk-[A-Za-z0-9]{32,})(?![A-Za-z0-9])",
         "true", r"^(?=.*[0-9].*[0-9]).*$", r"^(?:AKIA|ASIA|AROA|AIDA|gh[pousr]_|sk-)", "key|access|credential|secret"),
    Kind("iban", "", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
         "true", r"^[A-Z]{2}[0-9]{2}(?: ?[A-Z]{4})?(?: ?[0-9]{1,4}){3,8}$", r"^(?:AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|LU|NL|NO|PL|PT|SE)",
         "iban|bank|konto|compte|cuenta|account"),
    Kind("national_id", "-", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "true",
         r"^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}$", r"^[0-8]", "ssn|social|security|national"),
)
LABELERS = 5
CANDIDATE = "array<struct<start:int,order:int,kind:string,end:int,plain:boolean,votes:array<int>,features:array<string>>>"


def candidates_of(kind: Kind, order: int) -> str:
    """SQL for the spans of one kind in ``text``, each with its votes and features."""
    strict = f"if(m.value rlike {literal(kind.strict)}, 1, -1)"
    known = f"if(m.value rlike {literal(kind.known)}, 1, -1)"
    cue = f"if(lower(m.before) rlike '{kind.cues}', 1, 0)"
    mixed = f"if(char_length({DIGITS}) * 4 >= char_length(m.value), 1, if({DIGITS} = '', -1, 0))"
    apart = r"if(m.before = '' or m.before rlike r'[\s(\[<\x22,;:]$', 1, -1)"
    span = f"""named_struct('start', m.start, 'order', {order}, 'kind', '{kind.name}', 'end', m.end,
        'plain', {str(kind.plain).lower()}, 'votes', array({strict}, {known}, {cue}, {mixed}, {apart}),
        'features', array('kind={kind.name}', concat('strict {kind.name}=', {strict}), concat('known {kind.name}=', {known}),
            concat('cue=', {cue}), concat('mixed=', {mixed}), concat('apart=', {apart}),
            concat('length=', least(char_length(m.value) div 8, 6))))"""
    hint = f"contains(text, '{kind.hint}') and " if kind.hint else ""
    return f"""if({hint}text rlike {literal(kind.pattern)},
        transform(filter({matches('text', literal(kind.pattern))}, m -> {kind.valid}), m -> {span}),
        cast(array() as {CANDIDATE}))"""


def find_candidates(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and ``spans``: all proposed spans of each text, by start and then by kind."""
    found = ", ".join(candidates_of(kind, order) for order, kind in enumerate(KINDS))
    texts = docs.withColumn("text", F.coalesce("text", F.lit("")))
    return texts.select(*(F.col(f"`{name}`") for name in keep), F.expr(f"array_sort(concat({found}))").alias("spans"))


def log_odds(share: float) -> float:
    share = min(max(share, 1e-6), 1 - 1e-6)
    return math.log(share / (1 - share))


def probability(prior: float, yes: list[tuple[float, float]]) -> Column:
    """Probability of a span from its ``votes``; ``yes`` has each labeler's share of yes for true and false spans."""
    odds = F.lit(log_odds(prior))
    for number, (true, false) in enumerate(yes):
        vote = F.col("votes")[number]
        odds = odds + F.when(vote > 0, math.log(true / false)).when(vote < 0, math.log((1 - true) / (1 - false))).otherwise(0.0)
    return 1 / (1 + F.exp(-odds))


def reliabilities(patterns: DataFrame, rounds: int = ROUNDS) -> tuple[float, list[tuple[float, float]]]:
    """Share of true spans, and how often each labeler says yes to true and to false ones, by expectation-maximisation.

    ``patterns`` has the number ``n`` of spans for each combination of ``votes``.
    """
    prior, yes = 0.7, [(0.8, 0.4)] * LABELERS
    truth, vote = F.col("truth"), [F.col("votes")[i] for i in range(LABELERS)]
    for _ in range(rounds):
        sums = [F.sum(F.col("n") * truth), F.sum("n")]
        for v in vote:
            sums += [F.sum(F.when(v > 0, F.col("n") * truth).otherwise(0)), F.sum(F.when(v != 0, F.col("n") * truth).otherwise(0)),
                     F.sum(F.when(v > 0, F.col("n") * (1 - truth)).otherwise(0)),
                     F.sum(F.when(v != 0, F.col("n") * (1 - truth)).otherwise(0))]
        true, total, *parts = patterns.withColumn("truth", probability(prior, yes)).agg(
            *(x.alias(f"s{i}") for i, x in enumerate(sums))).first()
        prior = (true + 1) / (total + 2)
        yes = [((parts[i] + 2) / (parts[i + 1] + 3), (parts[i + 2] + 1) / (parts[i + 3] + 3)) for i in range(0, len(parts), 4)]
    return prior, yes


def feature_weights(spans: DataFrame) -> dict[str, float]:
    """Log-odds weight of each feature, learned from ``n`` spans a row with the probability ``truth``."""
    sums = (spans.select("truth", "n", F.explode("features").alias("feature")).groupBy("feature")
            .agg(F.sum(F.col("truth") * F.col("n")).alias("true"), F.sum("n").alias("n"))).collect()
    total = spans.agg(F.sum(F.col("truth") * F.col("n")), F.sum("n")).first()
    share = (total[0] + 1) / (total[1] + 2)
    # Rare features lean towards the overall share.
    weights = {row.feature: log_odds((row.true + 2 * share) / (row.n + 2)) - log_odds(share) for row in sums}
    return weights | {"": log_odds(share)}


def find_personal_data(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and ``spans``, the accepted spans in order, each with ``kind``, ``start``, ``end`` and ``plain``.

    A column of ``docs`` called ``spans`` can't be kept.
    """
    path = work_path(docs.sparkSession, "personal-data-spans")
    find_candidates(docs, keep).write.option("compression", "zstd").parquet(path)
    return with_accepted_spans(docs.sparkSession.read.parquet(path))


def with_accepted_spans(found: DataFrame) -> DataFrame:
    """``found`` with those of its candidate spans that are accepted, given the votes in all rows; they are read twice."""
    spark = found.sparkSession
    # Not a plain explode: Spark would look for the spans once more, to drop rows without any.
    spans = found.select(F.explode_outer("spans").alias("span")).filter("span is not null").select("span.votes", "span.features")
    counted = work_path(spark, "personal-data-votes")
    spans.groupBy("votes", "features").agg(F.count("*").alias("n")).write.parquet(counted)
    patterns = spark.read.parquet(counted)
    if patterns.isEmpty():
        return found
    prior, yes = reliabilities(patterns)
    weights = feature_weights(patterns.withColumn("truth", probability(prior, yes)))
    table = ", ".join(f"{literal(name)}, {weight!r}D" for name, weight in weights.items())
    accepted = f"""filter(spans, s -> s.plain or
        1 / (1 + exp(-aggregate(s.features, {weights['']!r}D, (odds, f) -> odds + coalesce(map({table})[f], 0D)))) >= {ACCEPT})"""
    return found.withColumn("spans", F.expr(accepted))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with each accepted span replaced by its kind in angle brackets; null texts become empty."""
    other = docs.withColumnRenamed("spans", "spans of docs") if "spans" in docs.columns else docs
    pieces = running(
        "spans", "0", lambda at, s: f"greatest({at}, {s}.end)",
        lambda at, s: f"""if({s}.start < {at}, cast(array() as array<string>),
            array(substr(text, {at} + 1, {s}.start - {at}), concat('<', {s}.kind, '>')))""", "string")
    masked = f"""if(size(spans) = 0, text,
        concat(array_join({pieces}, ''), substr(text, array_max(transform(spans, s -> s.end)) + 1)))"""
    # Candidates are looked for twice rather than stored, as all texts would be stored with them.
    found = with_accepted_spans(find_candidates(other, other.columns)).withColumn("text", F.expr(masked)).drop("spans")
    return found.toDF(*docs.columns)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts of the plain kinds and the places of all spans."""
    found = find_personal_data(read_table(spark, data_dir, "documents"), ["doc_id"])
    joined = "array_join(transform({0}, s -> concat(s.kind, ':', s.start, ':', s.end)), ',')"
    counts = [F.expr(f"cast(size(filter(spans, s -> s.kind = '{kind.name}')) as long)").alias(f"n_{kind.name}")
              for kind in KINDS if kind.plain]
    return found.select("doc_id", *counts,
                        F.sha2(F.expr(joined.format("filter(spans, s -> s.plain)")), 256).alias("base_sha256"),
                        F.expr(joined.format("spans")).alias("spans"))
