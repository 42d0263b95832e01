"""Scan texts for secrets: known patterns first, then strings that look random.

Passwords assigned in text, access key ids and long hexadecimal strings are found by pattern.  Other
secrets have no fixed form but look random.  Two character Markov models, one of random strings and
one of ordinary identifiers, tell them apart: a token is reported when its characters follow each
other much more as in random strings.  Both models are learnt from labelled samples.

Positions count code points, and ends are exclusive.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.session import run_folder

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Patterns in the order in which spans that start together are listed.  Runs of too few characters are no secrets.
PATTERNS = {
    "assign": ASSIGNMENT,
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"(?<![0-9a-f])[0-9a-f]{24,}",
    "random": r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}",
}
KINDS = list(PATTERNS)
MIN_ASSIGNED = 6
#: Words of which an assignment has one, to spare most texts the slow pattern.
ASSIGNMENT_WORDS = ["password", "passwd", "secret", "token", "apikey", "api_key"]
SHORTEST = 16
#: A word is ordinary if it is found so often.  In long tokens, it must be in different texts that are no copies.
COMMON = 3
SHORTEST_WORD = 5
SEPARATORS = "=/_-"
ASCII = 128
#: Characters that tell random strings from names; separators between words and in rules tell nothing.
ALPHABET = string.ascii_lowercase + string.digits


def _matches(text: Column, kind: str) -> Column:
    """The kind's matches in order: (kind, n, gap, hit), where gap is the length of the text since the last match."""
    pattern = F.lit(PATTERNS[kind])
    hits = F.regexp_extract_all(text, pattern, F.lit(0))
    found = F.zip_with(
        hits, F.slice(F.split(text, PATTERNS[kind], -1), F.lit(1), F.size(hits)),
        lambda hit, gap: F.struct(F.lit(KINDS.index(kind)).alias("kind"), F.length(gap).alias("gap"), hit.alias("hit")),
    )
    return F.transform(found, lambda m, n: F.struct(m["kind"].alias("kind"), n.alias("n"), m["gap"].alias("gap"), m["hit"].alias("hit")))


def candidate_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every pattern match of every text, and every token long enough to be a secret.

    Returns (row, id, kind, gap, start, end, hit, known): ``kind`` is a position in ``KINDS``; ``gap`` is the length
    of the text since the last match of that kind; ``known`` tells that a token overlaps a pattern's match.  A text without candidates has one row of nulls.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lowered = F.lower(text)
    may_assign = F.lit(False)
    for word in ASSIGNMENT_WORDS:
        may_assign = may_assign | lowered.contains(word)
    assigned = F.when(may_assign, _matches(text, "assign"))
    every = F.concat(F.coalesce(assigned, F.filter(_matches(F.lit(""), "assign"), lambda m: F.lit(False))),
                     *[_matches(text, kind) for kind in KINDS[1:]])
    folder = run_folder(docs.sparkSession, "secret-scan")
    per_text = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), every.alias("every"))
    per_text.select("row", "id", F.explode_outer("every").alias("m")).select("row", "id", "m.*").write.parquet(f"{folder}/matches")
    matches = docs.sparkSession.read.parquet(f"{folder}/matches")

    so_far = Window.partitionBy("row", "kind").orderBy("n")
    end = F.sum(F.col("gap") + F.length("hit")).over(so_far)
    spans = matches.withColumn("end", end).withColumn("start", F.col("end") - F.length("hit"))
    long_enough = F.length(F.regexp_extract("hit", ASSIGNMENT, 2)) >= MIN_ASSIGNED
    spans = spans.where(F.col("kind").isNull() | (F.col("kind") != 0) | long_enough | (F.col("n") == 0)).withColumn(
        "kind", F.when((F.col("kind") != 0) | long_enough, F.col("kind"))
    )
    patterned = F.col("kind") < KINDS.index("random")
    by_start = Window.partitionBy("row").orderBy("start")
    end_before = F.max(F.when(patterned, F.col("end"))).over(by_start.rangeBetween(Window.unboundedPreceding, 0))
    start_after = F.min(F.when(patterned, F.col("start"))).over(by_start.rangeBetween(0, Window.unboundedFollowing))
    known = F.coalesce(end_before > F.col("start"), F.lit(False)) | F.coalesce(start_after < F.col("end"), F.lit(False))
    spans.withColumn("known", known).select("row", "id", "kind", "gap", "start", "end", "hit", "known").write.parquet(f"{folder}/spans")
    return docs.sparkSession.read.parquet(f"{folder}/spans")


def ordinary_words(texts: DataFrame, tokens: DataFrame) -> DataFrame:
    """Words (``token``) known to be ordinary: common ones of the texts and of (row, gap, hit) tokens, and plain numbers.

    Random strings don't recur from text to text, so however many there are, they are no samples.  Words of
    the texts are shorter than any secret, so copies of a text can't make its secrets common.
    """
    spoken = texts.select(F.explode(F.split(F.lower("text"), r"[^\p{L}0-9]+")).alias("token"))
    spoken = spoken.where(F.col("token").rlike(f"^[a-z]{{{SHORTEST_WORD},{SHORTEST - 1}}}$")).groupBy("token").count().where(F.col("count") >= COMMON)
    words = tokens.select("row", F.xxhash64("hit", "gap").alias("context"), F.explode(F.split(F.lower("hit"), "[^a-z0-9]+")).alias("token"))
    words = words.where(F.length("token") >= SHORTEST_WORD)
    contexts = words.groupBy("token", "row").agg(F.min("context").alias("context")).select("token", "context").distinct()
    common = contexts.groupBy("token").count().where((F.col("count") >= COMMON) | F.col("token").rlike("^[0-9]+$"))
    return common.union(spoken).select("token")


def train(samples: DataFrame, smoothing: float = 5.0) -> list[float]:
    """Learn both models from (token, secret) rows of printable ASCII tokens.

    Returns log P(next | character, random) - log P(next | character, ordinary) at 128 * character +
    next.  Each distinct token counts once, so copies of a document don't weigh more.  A side without
    samples is taken to be uniform.  Rare transitions lean on how common the next character is by itself,
    with the weight of ``smoothing`` observations.  Half of the random model is even over ``ALPHABET``,
    as secrets of other kinds than the samples may use all of it.  Case is ignored: a name in capitals is as
    ordinary as in small letters.
    """
    pairs = F.zip_with(F.split("token", ""), F.split(F.substr("token", F.lit(2)), ""), lambda a, b: F.ascii(a) * ASCII + F.ascii(b))
    counts = (
        samples.select(F.lower("token").alias("token"), F.col("secret").cast("int").alias("secret")).distinct()
        .select("secret", F.explode(F.slice(pairs, F.lit(1), F.length("token") - 1)).alias("pair"))
        .groupBy("secret", "pair").count()
    )
    seen = [[0.0] * (ASCII * ASCII), [0.0] * (ASCII * ASCII)]
    for row in counts.collect():  # at most 128 * 128 pairs a side
        seen[row["secret"]][row["pair"]] = row["count"]
    models = []
    for side in seen:
        common = [sum(side[b::ASCII]) + 0.5 for b in range(ASCII)]
        share = [n / sum(common) for n in common]
        after = [sum(side[a * ASCII:(a + 1) * ASCII]) for a in range(ASCII)]
        models.append([(side[a * ASCII + b] + smoothing * share[b]) / (after[a] + smoothing) for a in range(ASCII) for b in range(ASCII)])
    telling = [chr(a) in ALPHABET and chr(b) in ALPHABET for a in range(ASCII) for b in range(ASCII)]
    return [math.log((random + 1 / len(ALPHABET)) / 2) - math.log(ordinary) if tells else 0.0
            for ordinary, random, tells in zip(*models, telling)]


def mean_log_ratio(token: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio of a token's character transitions; above 0, it looks more random than ordinary."""
    token = F.lower(token)
    table = F.from_json(F.lit("[" + ",".join(f"{r:.5f}" for r in ratios) + "]"), "array<double>")
    steps = F.zip_with(F.split(token, ""), F.split(F.substr(token, F.lit(2)), ""), lambda a, b: F.get(table, F.ascii(a) * ASCII + F.ascii(b)))
    total = F.aggregate(steps, F.lit(0.0), lambda s, x: s + F.coalesce(x, F.lit(0.0)))
    return total / (F.length(token) - 1)


def random_stretch(token: Column, ratios: list[float], min_ratio: float) -> Column:
    """(from, to) of the part of a token that looks random, or null.

    That is what follows an equals sign, else the whole token, else the run of parts between separators
    that exceeds ``min_ratio`` by most in sum.  So a name before a secret doesn't hide it.
    """
    table = F.from_json(F.lit("[" + ",".join(f"{r:.5f}" for r in ratios) + "]"), "array<double>")
    lowered = F.lower(token)
    steps = F.zip_with(F.split(lowered, ""), F.split(F.substr(lowered, F.lit(2)), ""), lambda a, b: F.struct(a.alias("a"), F.coalesce(b, F.lit("")).alias("b")))

    def state(at: Column, begin: Column, total: Column, best: Column, start: Column, end: Column) -> Column:
        return F.struct(at.cast("int").alias("at"), begin.cast("int").alias("begin"), total.cast("double").alias("total"),
                        best.cast("double").alias("best"), start.cast("int").alias("from"), end.cast("int").alias("to"))

    def follow(s: Column, step: Column) -> Column:
        ends = (step["b"] == "") | step["b"].isin(*SEPARATORS)
        better = ends & (s["at"] + 1 - s["begin"] >= SHORTEST) & (s["total"] >= 0) & (s["total"] > s["best"])
        total = s["total"] + F.coalesce(F.get(table, F.ascii(step["a"]) * ASCII + F.ascii(step["b"])), F.lit(0.0)) - min_ratio
        anew = step["a"].isin(*SEPARATORS) & (total <= 0)
        return state(s["at"] + 1, F.when(anew, s["at"] + 1).otherwise(s["begin"]), F.when(anew, 0.0).otherwise(total),
                     F.when(better, s["total"]).otherwise(s["best"]), F.when(better, s["begin"]).otherwise(s["from"]),
                     F.when(better, s["at"] + 1).otherwise(s["to"]))

    def span(start: Column, end: Column) -> Column:
        return F.struct(start.cast("int").alias("from"), end.cast("int").alias("to"))

    value = F.regexp_extract(token, "^[^=]*=([^=].*)$", 1)
    run = F.aggregate(steps, state(*map(F.lit, (0, 0, 0.0, -1.0, 0, 0))), follow, lambda s: F.when(s["best"] >= 0, span(s["from"], s["to"])))
    return F.coalesce(
        F.when((F.length(value) >= SHORTEST) & (mean_log_ratio(value, ratios) >= min_ratio), span(F.length(token) - F.length(value), F.length(token))),
        F.when(mean_log_ratio(token, ratios) >= min_ratio, span(F.lit(0), F.length(token))),
        F.when(token.rlike(f"[{SEPARATORS}]"), run))


def scan(docs: DataFrame, min_ratio: float = 1.0, ratios: list[float] | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the secrets of each text.

    Returns one row for each input row: the id and ``found``, an array of (start, kind, end, secret) in
    order, where ``kind`` is a position in ``KINDS``.  A null or empty text has none.  Without ``ratios``
    the models are trained on the texts themselves: tokens inside pattern matches are samples of random
    strings, words common in the texts of ordinary identifiers.
    """
    spans = candidate_spans(docs, id_col, text_col)
    tokens = F.col("kind") == KINDS.index("random")
    if ratios is None:
        secrets = spans.where(tokens & F.col("known")).select(F.col("hit").alias("token"), F.lit(True).alias("secret"))
        ordinary = ordinary_words(docs.select(F.col(text_col).alias("text")), spans.where(tokens & ~F.col("known")))
        ratios = train(secrets.union(ordinary.select("token", F.lit(False))))
    spans = spans.withColumn("part", F.when(tokens & ~F.col("known"), random_stretch(F.col("hit"), ratios, min_ratio)))
    span = F.when(F.col("kind") < KINDS.index("random"), F.struct("start", "kind", "end", F.col("hit").alias("secret"))).when(
        F.col("part").isNotNull(), F.struct(
            (F.col("start") + F.col("part.from")).alias("start"), "kind", (F.col("start") + F.col("part.to")).alias("end"),
            F.substr("hit", F.col("part.from") + 1, F.col("part.to") - F.col("part.from")).alias("secret")))
    return spans.groupBy("row", F.col("id").alias(id_col)).agg(F.sort_array(F.collect_list(span)).alias("found")).drop("row")
