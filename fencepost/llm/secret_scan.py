"""Secrets in texts: known forms by pattern, and further random-looking strings by character models.

Two Markov models of characters, one of secrets and one of ordinary words, give each long string the
logarithm of how much likelier it is as a secret. Both are trained on labelled samples. Names and paths
joined to a secret don't count against it: stretches between separators are judged for themselves.
Everything runs as DataFrame expressions; positions are code points.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kinds of spans in their order, and the patterns of the known forms. Runs of hexadecimal digits count as wholes.
KINDS = ("assign", "access", "hex", "random")
PATTERNS = {"assign": ASSIGN, "access": "AKIA[A-Z0-9]{16,}", "hex": "(?<![0-9a-f])[0-9a-f]{24,}"}
LEAST_VALUE = 6
#: Strings that the models judge, and their parts, each with the separators before it; the last has those after it too.
CANDIDATE = "[A-Za-z0-9+/_=-]{16,}"
PART = "[+/_=-]*[A-Za-z0-9]+(?:[+/_=-]+$)?|.+"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
WIDTH = len(ALPHABET) + 1
#: Weight of single characters against pairs, as a number of pairs.
PRIOR = 20
SPAN = "array<struct<start: int, kind: int, end: int, value: string>>"


def _text() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def _spans(text: Column, kind: str, pattern: str) -> Column:
    """Where the pattern matches, from the lengths of the matches and of what lies between them."""
    regex = F.lit(pattern)
    whole = F.regexp_extract_all(text, regex, F.lit(0))
    value = F.regexp_extract_all(text, regex, F.lit(2)) if kind == "assign" else whole
    steps = F.zip_with(F.zip_with(F.split(text, pattern, -1), whole, lambda gap, m: F.struct(gap.alias("gap"), m.alias("m"))), value, lambda s, v: F.struct(s.gap.alias("gap"), s.m.alias("m"), v.alias("v")))
    start = F.struct(F.lit(0).alias("at"), F.lit(None).cast(SPAN).alias("found"))
    start = start.withField("found", F.from_json(F.lit("[]"), SPAN))

    def step(done: Column, s: Column) -> Column:
        begin = done.at + F.length(s.gap)
        end = begin + F.length(s.m)
        span = F.struct(begin.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"), s.v.alias("value"))
        return F.struct(end.alias("at"), F.concat(done.found, F.array(span)).alias("found"))

    # the last piece has no match after it
    found = F.aggregate(F.filter(steps, lambda s: s.m.isNotNull()), start, step, lambda done: done.found)
    return F.when(F.size(whole) > 0, found).otherwise(F.from_json(F.lit("[]"), SPAN))


def known_secrets(text: Column) -> Column:
    """Spans (start, kind, end, value) of the known forms; assigned values have at least LEAST_VALUE characters."""
    found = {kind: _spans(text, kind, pattern) for kind, pattern in PATTERNS.items()}
    found["assign"] = F.filter(found["assign"], lambda s: F.length(s.value) >= LEAST_VALUE)
    return F.concat(*found.values())


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios of neighbouring characters from `samples` (value, secret), one per pair of ALPHABET.

    What follows a character is smoothed by how often each character occurs at all, itself with a prior
    count of one half, so without samples every string is neutral.
    Null values and labels are left out. The result has (len(ALPHABET) + 1) ** 2 numbers whatever the input.
    """
    codes = F.transform(F.split("value", ""), lambda c: F.instr(F.lit(ALPHABET), c))
    rows = samples.where("length(value) > 1 and secret is not null").select("secret", codes.alias("codes"))
    rest = F.size("codes") - 1
    pairs = F.zip_with(F.slice("codes", F.lit(1), rest), F.slice("codes", F.lit(2), rest), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    counted = rows.select("secret", F.explode(pairs).alias("pair")).groupBy("secret", "pair.a", "pair.b").count().collect()
    logs = []
    for secret in (True, False):
        counts = [[0] * WIDTH for _ in range(WIDTH)]
        for row in counted:
            if bool(row.secret) == secret:
                counts[row.a][row.b] += row["count"]
        single = [sum(column) + 0.5 for column in zip(*counts, strict=True)]
        share = [n / sum(single) for n in single]
        logs.append([math.log((n + PRIOR * p) / (sum(row) + PRIOR)) for row in counts for n, p in zip(row, share, strict=True)])
    return [a - b for a, b in zip(*logs, strict=True)]


def samples(documents: DataFrame, ordinary: int = 2000) -> DataFrame:
    """Labelled samples of `documents`: values of known secrets, and the long words of `ordinary` documents.

    Those documents are chosen by a hash of doc_id; their list is short and goes to all tasks.
    """
    rows = documents.select(F.col("doc_id").cast("long"), _text().alias("text"))
    secrets = rows.select(F.explode(known_secrets(F.col("text"))).alias("s")).select(F.col("s.value").alias("value"), F.lit(True).alias("secret"))
    few = rows.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(ordinary)
    words = rows.join(F.broadcast(few), "doc_id", "left_semi").select(F.explode(F.regexp_extract_all("text", F.lit("[A-Za-z_-]{8,}"), F.lit(0))).alias("value"), F.lit(False).alias("secret"))
    return secrets.union(words)


def find_secrets(documents: DataFrame, ratios: list[float], least: float = 8.0) -> DataFrame:
    """Find secrets in every whole text of `documents` (doc_id, text).

    Returns doc_id and spans: start, kind (its place in KINDS), end (excluded) and value, in order. Besides
    the known forms these are stretches of strings of 16 or more characters that overlap no known form. A
    stretch is one or more parts between separators whose log-likelihood ratio by `ratios` (from `train`) is
    `least` or more; it ends before parts that would take as much from it. Null texts count as empty; repeated
    rows each have a row; other columns are ignored.
    """
    table = F.array(*map(F.lit, ratios))

    def ratio(value: Column) -> Column:
        codes = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(ALPHABET), c))
        pairs = F.zip_with(F.slice(codes, F.lit(1), F.size(codes) - 1), F.slice(codes, F.lit(2), F.size(codes) - 1), lambda a, b: a * WIDTH + b)
        return F.aggregate(pairs, F.lit(0.0), lambda total, pair: total + F.get(F.col("ratios"), pair))

    def judged(string: Column) -> Column:
        """Per part of the string its length, that of the separators before it, and the ratios of its own pairs and of those that join it."""
        parts = F.regexp_extract_all(string.value, F.lit(PART), F.lit(0))

        def part(text: Column, i: Column) -> Column:
            lead = F.regexp_extract(text, "^[+/_=-]*", 0)
            own = F.substring(text, F.length(lead) + 1, F.length(text))
            joint = F.concat(F.coalesce(F.right(F.get(parts, i - 1), F.lit(1)), F.lit("")), lead, F.left(own, F.lit(1)))
            return F.struct(F.length(text).alias("length"), F.length(lead).alias("lead"), ratio(own).alias("own"), ratio(joint).alias("joint"))

        return F.transform(parts, part)

    def stretches(string: Column) -> Column:
        """The stretches of a string that are likely secrets, as spans."""
        none = F.from_json(F.lit("[]"), SPAN)
        start = F.struct(*(F.lit(0).alias(name) for name in ("at", "begin", "end")), F.lit(0.0).alias("total"), F.lit(0.0).alias("best"), none.alias("found"))

        def closed(done: Column) -> Column:
            value = F.substring(string.value, done.begin + 1, done.end - done.begin)
            span = F.struct((string.start + done.begin).alias("start"), string.kind.alias("kind"), (string.start + done.end).alias("end"), value.alias("value"))
            return F.when(done.best >= least, F.concat(done.found, F.array(span))).otherwise(done.found)

        def step(done: Column, part: Column) -> Column:
            before, end = done.total + part.joint, done.at + part.length
            fresh = (before < 0) | (done.best - before >= least)
            total = F.when(fresh, part.own).otherwise(before + part.own)
            higher = fresh | (total > done.best)
            return F.struct(
                end.alias("at"),
                F.when(fresh, done.at + part.lead).otherwise(done.begin).alias("begin"),
                F.when(higher, end).otherwise(done.end).alias("end"),
                total.alias("total"),
                F.when(higher, total).otherwise(done.best).alias("best"),
                F.when(fresh, closed(done)).otherwise(done.found).alias("found"),
            )

        return F.aggregate(judged(string), start, step, closed)

    rows = documents.select(F.col("doc_id").cast("long"), _text().alias("text"))
    found = rows.select("doc_id", known_secrets(F.col("text")).alias("known"), _spans(F.col("text"), "random", CANDIDATE).alias("strings"))
    found = found.withColumn("ratios", F.when(F.size("strings") > 0, table))
    free = lambda s: ~F.exists("known", lambda k: (k.start < s.end) & (s.start < k.end))
    more = F.flatten(F.transform(F.filter("strings", free), stretches))
    return found.select("doc_id", F.array_sort(F.concat("known", more)).alias("spans"))
