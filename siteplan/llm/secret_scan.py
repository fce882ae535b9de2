"""Secrets in texts: three fixed patterns, and character models for what they miss.

Two first-order Markov models over characters are learned from labelled samples,
one of random strings and one of ordinary identifiers, paths, dates and rules.  A long
run of key-like characters is a secret if the first explains it much better than the
second; how much is learned from samples that neither model has seen.
Everything is a column expression, so texts never leave the JVM.
"""

from __future__ import annotations

from math import inf, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kind, pattern, the group that must be long enough, and how long.
PATTERNS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
#: Runs that the models judge.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
#: Shares of unseen samples: ordinary strings that must stay below the limit, and random ones that may.
ORDINARY_BELOW, RANDOM_BELOW = 0.999, 0.01
#: One sample in so many sets the limit instead of teaching the models.
_HELD_OUT = 5
#: Observations that a character's chance anywhere counts for.
_PRIOR = 20
#: Documents that labelled samples are drawn from.
SAMPLE_DOCUMENTS = 20_000

_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-."
_SPANS = "array<struct<start:int,rank:int,kind:string,end:int>>"


def _found(text: str, pattern: str) -> Column:
    """Leftmost non-overlapping matches: (start, end, whole match) in code points."""
    between, whole = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.zip_with(between, whole, lambda gap, match: F.struct(F.length(gap).alias("gap"), match.alias("match")))
    empty = F.array().cast("array<struct<start:int,end:int,match:string>>")

    def add(out: Column, pair: Column) -> Column:
        start = F.coalesce(F.try_element_at(out, F.lit(-1))["end"], F.lit(0)) + pair["gap"]
        return F.concat(out, F.array(F.struct(start.alias("start"), (start + F.length(pair["match"])).alias("end"), pair["match"].alias("match"))))

    found = F.aggregate(F.filter(pairs, lambda p: p["match"].isNotNull()), empty, add)
    return F.when(F.col(text).rlike(pattern), found).otherwise(empty)


def _spans(text: str, kind: str, rank: int) -> Column:
    pattern, group, least = PATTERNS[kind]
    long = F.filter(_found(text, pattern), lambda m: F.length(F.regexp_extract(m["match"], pattern, group)) >= least)
    return F.transform(long, lambda m: F.struct(m["start"], F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), m["end"]))


def labelled_samples(documents: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Strings with a label, from about ``sample_documents`` documents at most.

    Values that the patterns find are random, and so is a digest of each doc_id in
    Base64.  Words of letters, with ``_`` or ``-`` between them, are ordinary, and so is
    what people make of them and of numbers: names in capitals, paths, dates, phone
    numbers and rules of one repeated character.
    """
    every = max(1, documents.count() // sample_documents)
    texts = documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0).select("doc_id", "text")
    values = F.concat(*(F.regexp_extract_all("text", F.lit(p), F.lit(g)) for p, g, _ in PATTERNS.values()))
    names = F.regexp_extract_all("text", F.lit(r"(?<![A-Za-z0-9+/_=-])[A-Za-z]+(?:[_-][A-Za-z]+)*(?![A-Za-z0-9+/_=-])"), F.lit(0))
    random = texts.select(F.explode(values).alias("sample"), F.lit(True).alias("random")).where(F.length("sample") >= 12)
    digests = texts.select(F.base64(F.unhex(F.sha2(F.col("doc_id").cast("string"), 256))).alias("sample"), F.lit(True))
    random = random.union(digests.where("sample is not null"))
    ordinary = texts.select("doc_id", names.alias("names")).select(F.explode(F.concat("names", _written(F.col("names")), _numbers(F.col("doc_id")))))
    return random.union(ordinary.select("col", F.lit(False)).where(F.length("col") >= 4))


def _written(names: Column) -> Column:
    """Every four names in a row as people join them, in turn in capitals, by capitals, as a path and as a title in a link."""
    starts = F.filter(F.sequence(F.lit(1), F.greatest(F.size(names), F.lit(1)), F.lit(4)), lambda i: i <= F.size(names))
    capital = lambda part: F.transform(part, lambda n: F.concat(F.upper(F.substring(n, 1, 1)), F.substring(n, 2, 1000)))
    styles = lambda part: F.array(
        F.upper(F.array_join(part, "_")), F.upper(F.array_join(part, "-")), F.array_join(capital(part), ""), F.array_join(part, "/"), F.lower(F.array_join(part, "-"))
    )
    return F.transform(starts, lambda i: F.element_at(styles(F.slice(names, i, 4)), (F.floor(i / 4) % 5 + 1).cast("int")))


def _numbers(doc_id: Column) -> Column:
    """Dates, phone numbers and rules, other ones for each document."""
    some = lambda seed, below: F.pmod(F.xxhash64(doc_id, F.lit(seed)), F.lit(below)).cast("int")
    day = lambda seed, style: F.date_format(F.date_add(F.lit("1990-01-01").cast("date"), some(seed, 20_000)), style)
    digits = lambda seed, n: F.lpad(some(seed, 10**n).cast("string"), n, "0")
    rules = [F.repeat(F.lit(mark), some(i, 30) + 10) for i, mark in enumerate("-=_/+.")]
    return F.array(
        F.concat_ws("/", day(1, "yyyy-MM-dd"), day(2, "yyyy-MM-dd")), F.concat_ws("-", day(3, "yyyy/MM/dd"), day(4, "yyyy/MM/dd")),
        F.concat_ws("_", day(5, "yyyyMMdd"), day(6, "yyyyMMdd")), F.concat_ws("-", F.lit("+1"), digits(7, 3), digits(8, 3), digits(9, 4)),
        F.concat_ws("-", digits(10, 4), digits(11, 4), digits(12, 4), digits(13, 4)), *rules,
    )


def learn_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of each pair of characters of the alphabet, random against identifier.

    A character's chance after another is smoothed by its chance anywhere, so that
    one which identifiers hardly use counts as random in any place.  Without
    samples every ratio is 0; the result has one number a pair.
    """
    pair = F.explode(F.expr("transform(sequence(1, length(sample) - 1), i -> substring(sample, i, 2))")).alias("pair")
    counts = samples.where("length(sample) > 1").select("random", pair).groupBy("random", "pair").count().collect()

    def chances(random: bool) -> list[float]:
        seen = {r["pair"]: r["count"] for r in counts if r["random"] == random}
        anywhere = [0.5 + sum(seen.get(a + b, 0) for a in _ALPHABET) for b in _ALPHABET]
        out = []
        for a in _ALPHABET:
            after = [seen.get(a + b, 0) for b in _ALPHABET]
            out += [(n + _PRIOR * c / sum(anywhere)) / (sum(after) + _PRIOR) for n, c in zip(after, anywhere)]
        return out

    return [log(p / q) for p, q in zip(chances(True), chances(False))]


def _mean_ratio(text: str, ratios: list[float]) -> str:
    """SQL for the mean ratio of a string's pairs of characters."""
    table = f"cast(split('{','.join(f'{r:.4f}' for r in ratios)}', ',') as array<double>)"
    n = len(_ALPHABET)
    return (
        f"aggregate(sequence(1, length({text}) - 1), 0D, (total, i) -> total + element_at({table}, "
        f"(instr('{_ALPHABET}', substring({text}, i, 1)) - 1) * {n} + instr('{_ALPHABET}', substring({text}, i + 1, 1)))) / (length({text}) - 1)"
    )


def learn_limit(samples: DataFrame, ratios: list[float]) -> float:
    """The mean ratio from which a run counts as random, from samples that ``ratios`` weren't learned from.

    It lies midway between nearly all ordinary samples and nearly all random ones, and
    never below the ordinary ones.  Without such samples nothing counts as random.
    """
    scored = samples.where(F.col("sample").rlike(f"^{CANDIDATE}$")).select("random", F.expr(_mean_ratio("sample", ratios)).alias("ratio"))
    ordinary, random = scored.agg(
        F.percentile_approx(F.when(~F.col("random"), F.col("ratio")), ORDINARY_BELOW),
        F.percentile_approx(F.when(F.col("random"), F.col("ratio")), RANDOM_BELOW),
    ).first()
    if ordinary is None or random is None:
        return inf
    return max(ordinary, (ordinary + random) / 2)


def learn_models(samples: DataFrame) -> tuple[list[float], float]:
    """``learn_ratios`` from most samples and ``learn_limit`` from the others."""
    held_out = F.pmod(F.xxhash64("sample"), F.lit(_HELD_OUT)) == 0
    ratios = learn_ratios(samples.where(~held_out))
    return ratios, learn_limit(samples.where(held_out), ratios)


def find_secrets(documents: DataFrame, ratios: list[float], limit: float) -> DataFrame:
    """Each document's doc_id and ``secrets``: (start, rank, kind, end) in code points, by start, then kind.

    Kinds are those of the patterns, and ``random`` for runs that only the models
    find and that no pattern's span overlaps.  Null texts are empty.  Repeated rows
    each give a row.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    base = F.concat(*(_spans("text", kind, rank) for rank, kind in enumerate(PATTERNS)))
    found = texts.select("doc_id", base.alias("base"), _found("text", CANDIDATE).alias("runs"))
    more = F.expr(
        f"transform(filter(runs, m -> not exists(base, b -> b.start < m.end and m.start < b.end) and {_mean_ratio('m.match', ratios)} >= double('{limit}')), "
        f"m -> struct(m.start as start, {len(PATTERNS)} as rank, 'random' as kind, m.end as end))"
    )
    return found.select("doc_id", F.sort_array(F.concat(F.col("base").cast(_SPANS), more.cast(_SPANS))).alias("secrets"))


def secret_report(spark, folder: str) -> DataFrame:
    """Secrets in every document of a folder's ``documents`` table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = find_secrets(docs, *learn_models(labelled_samples(docs)))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(of(kind).alias(f"n_{kind}") for kind in PATTERNS),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )
