"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Strict formats are always reported. For everything that merely looks like personal data, three
labelers vote: the format (a regular expression and checksum), a gazetteer (known endings, issuers
and codes) and the words before it. Expectation maximisation over the counted vote patterns
estimates how reliable each labeler is, without labelled data; its verdicts then train a span
classifier on shape as well as votes, which decides about the loose candidates.

Texts are searched with SQL functions alone. Only counts by vote and shape, a few hundred rows
whatever the corpus, reach the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyho.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
#: A loose candidate is reported from this probability on.
LEAST_PROBABILITY = 0.9
ROUNDS = 50
#: Characters before a candidate in which a cue counts.
CONTEXT = 30

#: What is looked at, by kind. Possessive repeats keep long runs linear.
_PATTERNS = (
    (0, r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    (1, r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    (2, r"[0-9](?:[\x20-]?[0-9])++"),
    (3, r"\+[0-9][\x20().0-9-]+[0-9]"),
    # National numbers, without a country code: 555-010-0199, (555) 010-0199.
    (3, r"(?<![0-9+.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[.-][0-9]{4}(?![0-9-])"),
    # Addresses written to escape notice: jo (at) example.org, jo at example dot org, 10[.]0[.]0[.]1.
    (0, r"(?i)(?<![A-Z0-9._%+-])[A-Z0-9._%+-]++(?:\x20?[\[(]at[\])]\x20?[A-Z0-9-]++(?:(?:\.|\x20?[\[(]dot[\])]\x20?|\x20dot\x20)[A-Z0-9-]++)++|\x20at\x20[A-Z0-9-]++(?:\x20dot\x20[A-Z0-9-]++)++)"),
    (1, r"(?<![0-9.])(?=[0-9.]{1,11}[\[(]\.)[0-9]{1,3}(?:[\[(]?\.[\])]?[0-9]{1,3}){3}(?![0-9])"),
)
#: Patterns from this one on find loose candidates only.
_FIRST_LOOSE = 4
_BYTE = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
#: Common address endings, networks that hosts have at home, card issuers, and calling or area codes.
_GAZETTEER = (
    r"(?i)(?:\.|dot[\])]?\x20?)(?:com|org|net|edu|gov|info|io|de|fr|es|uk|eu)$",
    r"^(?:10|127|172|192)[\[(]?\.",
    r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)",
    r"^\+(?:1|3[0-469]|4[013-9]|7|8[126]|9[0-58])|^\(?[2-9][0-8][0-9]",
)
_CUES = (r"(?i)mail|contact|write|@", r"(?i)\bip\b|host|server|address|login", r"(?i)card|visa|master|credit|payment", r"(?i)phone|\btel|mobile|\bcall|\bfax|contact")


def _of_kind(values: list[Column]) -> Column:
    return F.element_at(F.array(*values), F.col("kind") + 1)


def candidates(docs: DataFrame) -> DataFrame:
    """``doc_id, kind, start, end, base`` with the votes and the shape of every candidate."""
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    needs = ("@", ".", "", "+", "", "", ".")
    looks = []
    for k, ((kind, pattern), sign) in enumerate(zip(_PATTERNS, needs)):
        found, between = F.regexp_extract_all("text", F.lit(pattern), F.lit(0)), F.split("text", pattern, -1)
        pairs = F.when(F.contains("text", F.lit(sign)) & F.col("text").rlike(pattern), F.arrays_zip(between.alias("gap"), found.alias("value")))
        looks.append(F.struct(F.lit(k).alias("look"), F.lit(kind).alias("kind"), pairs.alias("pairs")))
    found = rows.select("doc_id", F.explode(F.array(*looks)).alias("l")).where("l.pairs is not null")
    found = found.select("doc_id", "l.look", "l.kind", F.posexplode("l.pairs").alias("nth", "pair"))
    # Places follow from the lengths of all gaps and matches before; only those are carried on.
    slim = found.select("doc_id", "look", "kind", "nth", F.length("pair.gap").alias("gap"), F.right("pair.gap", F.lit(CONTEXT)).alias("before"), F.col("pair.value").alias("value"))
    order = Window.partitionBy("doc_id", "look").orderBy("nth")
    end = F.sum(F.col("gap") + F.coalesce(F.length("value"), F.lit(0))).over(order)
    placed = slim.withColumn("end", end).where("value is not null").withColumn("start", F.col("end") - F.length("value"))
    digits = F.regexp_replace("value", "[^0-9]", "")
    n = F.length(digits)
    strict = (F.col("look") < _FIRST_LOOSE) & _of_kind([
        F.lit(True),
        F.col("value").rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
        n.between(16, 19) & F.call_function("luhn_check", digits),
        n.between(8, 15) & F.col("value").startswith("+"),
    ])
    # What the format labeler accepts: also forms that are too common among other text to be strict.
    formed = strict | _of_kind([
        F.col("value").rlike("[A-Za-z]{2}$"),
        F.col("value").rlike(rf"^{_BYTE}(?:[\[(]?\.[\])]?{_BYTE}){{3}}$"),
        n.between(13, 15) & F.call_function("luhn_check", digits),
        n == 10,
    ])
    loose = _of_kind([F.lit(True), F.lit(True), n.between(13, 19), n.between(8, 15)])
    known = _of_kind([F.col("value").rlike(p) for p in _GAZETTEER])
    cue = _of_kind([F.col("before").rlike(p) for p in _CUES])
    shape = F.concat_ws("/", F.least(n, F.lit(20)).cast("string"), F.col("value").rlike(r"[\x20.()-]").cast("string"))
    return placed.where(loose).select("doc_id", "kind", "start", "end", strict.alias("base"), F.array(formed.cast("int"), known.cast("int"), cue.cast("int")).alias("votes"), shape.alias("shape"))


def labeler_verdicts(patterns: dict[tuple[int, ...], int]) -> dict[tuple[int, ...], float]:
    """Probability that candidates with a vote pattern are real, by expectation maximisation.

    ``patterns`` counts candidates by vote. Starts from the share of votes in favour.
    """
    belief = {votes: (sum(votes) + 0.5) / (len(votes) + 1) for votes in patterns}
    for _ in range(ROUNDS):
        real = sum(belief[v] * n for v, n in patterns.items())
        total = sum(patterns.values())
        share = (real + 1) / (total + 2)
        # How often each labeler votes in favour of real and of other candidates.
        hits = [(sum(belief[v] * n * v[k] for v, n in patterns.items()) + 1) / (real + 2) for k in range(3)]
        slips = [(sum((1 - belief[v]) * n * v[k] for v, n in patterns.items()) + 1) / (total - real + 2) for k in range(3)]
        for v in patterns:
            yes = share * math.prod(h if x else 1 - h for h, x in zip(hits, v))
            no = (1 - share) * math.prod(s if x else 1 - s for s, x in zip(slips, v))
            belief[v] = yes / (yes + no)
    return belief


def train_classifier(counts: list[tuple[int, tuple[int, ...], str, int]]) -> dict[tuple[int, tuple[int, ...], str], float]:
    """Probability of every (kind, votes, shape) from a naive Bayes model of the labelers' verdicts."""
    scores = {}
    for kind in {c[0] for c in counts}:
        own = [(votes, shape, n) for k, votes, shape, n in counts if k == kind]
        patterns: dict = {}
        for votes, _, n in own:
            patterns[votes] = patterns.get(votes, 0) + n
        belief = labeler_verdicts(patterns)
        real, other, weight = 1.0, 1.0, {}
        for votes, shape, n in own:
            yes, no = belief[votes] * n, (1 - belief[votes]) * n
            real, other = real + yes, other + no
            for feature in (("shape", shape), *enumerate(votes)):
                a, b = weight.get(feature, (1.0, 1.0))
                weight[feature] = (a + yes, b + no)
        for votes, shape, _ in own:
            odds = math.log(real / other)
            for feature in (("shape", shape), *enumerate(votes)):
                a, b = weight[feature]
                odds += math.log(a / real) - math.log(b / other)
            scores[kind, votes, shape] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return scores


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, plain, found``: sorted spans ``(kind, start, end)`` of strict formats, and of all.

    ``docs`` needs ``doc_id`` (unique) and ``text``; other columns are ignored. Places count
    characters and exclude the end. A null or empty text has no spans. Loose candidates that
    overlap a strict one are part of it and not reported.
    """
    spans = candidates(docs)
    counted = spans.groupBy("kind", "votes", "shape").agg(F.count(F.lit(1)).alias("n")).collect()
    scores = train_classifier([(r.kind, tuple(r.votes), r.shape, r.n) for r in counted])
    accepted = [f"{k}|{''.join(map(str, v))}|{s}" for (k, v, s), p in sorted(scores.items()) if p >= LEAST_PROBABILITY]
    key = F.concat_ws("|", F.col("kind").cast("string"), F.array_join(F.col("votes").cast("array<string>"), ""), "shape")
    spans = spans.where(F.col("base") | key.isin(accepted))
    span = F.struct("kind", "start", "end")
    grouped = spans.groupBy("doc_id").agg(
        F.array_sort(F.collect_set(F.when(F.col("base"), span))).alias("plain"),
        F.collect_set(F.when(~F.col("base"), span)).alias("loose"),
    )
    apart = F.filter("loose", lambda x: ~F.exists("plain", lambda p: (x["start"] < p["end"]) & (p["start"] < x["end"])))
    grouped = grouped.select("doc_id", "plain", F.array_sort(F.concat("plain", apart)).alias("found"))
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id")).join(grouped, "doc_id", "left")


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: strict formats by kind and their digest, and the places of all finds."""
    found = find_personal_data(read_table(spark, sf_dir, "documents"))
    names = F.array(*map(F.lit, KINDS))

    def listed(column: str) -> Column:
        place = F.transform(column, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string")))
        return F.coalesce(F.array_join(place, ","), F.lit(""))

    def count(kind: int) -> Column:
        return F.coalesce(F.size(F.filter("plain", lambda s: s["kind"] == kind)), F.lit(0)).cast("bigint")

    counts = [count(k).alias(f"n_{name}") for k, name in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed("plain"), 256).alias("base_sha256"), listed("found").alias("spans"))
