"""Document rates that mix a corpus to target shares of its domains.

Documents belong to domains softly. A word classifier learned from a table of labelled
documents gives each document a probability for every domain. Every document then gets
a rate, the expected number of times it is used, such that the expected tokens of each
domain match their targets. The rates solve a least-squares problem over all
documents by projected gradient steps. Each step sums one number per domain over the
corpus, so only those sums reach the driver.

Everything here is DataFrame expressions, without Python in the tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.folds import held_out
from barsmith.llm.sampling import sample_of_each
from barsmith.llm.storage import staged

WORD_BUCKETS = 4096
SAMPLE_PER_DOMAIN = 1000
#: A document's evidence counts as that of so many words at most, which keeps memberships soft.
EVIDENCE_WORDS = 20
FLATTENING = 0.7
#: How the tokens of a mixed corpus are to be shared among languages.
LANGUAGE_WEIGHTS = {"en": 5.0, "de": 2.0, "fr": 2.0, "es": 1.0}
STEPS = 25
TOLERANCE = 1e-4


def word_buckets(docs: DataFrame) -> DataFrame:
    """``doc_id, bucket``: one row per word of every whole text."""
    words = F.explode(F.split(F.lower("text"), r"[\x20\t-\r]+"))
    return docs.select("doc_id", words.alias("word")).where("word <> ''").select("doc_id", F.pmod(F.xxhash64("word"), F.lit(WORD_BUCKETS)).alias("bucket"))


def domain_sample(docs: DataFrame, domain: Column, size: int = SAMPLE_PER_DOMAIN) -> DataFrame:
    """``doc_id, text, domain`` of at most ``size`` documents a domain, chosen by hash."""
    chosen = sample_of_each(docs.select("doc_id", domain.alias("domain")).where("domain is not null"), "domain", size)
    return docs.select("doc_id", "text").join(F.broadcast(chosen.dropDuplicates(["doc_id"])), "doc_id")


def domain_weights(labelled: DataFrame) -> tuple[list[str], DataFrame]:
    """The domains in order, and for every word bucket its log probability in each (``bucket, w0, w1, ...``)."""
    counts = word_buckets(labelled).join(F.broadcast(labelled.select("doc_id", "domain").distinct()), "doc_id").groupBy("domain", "bucket").count()
    counts = staged(counts, "domain-words")
    domains = [r.domain for r in counts.select("domain").distinct().orderBy("domain").collect()]
    totals = {r.domain: r.n for r in counts.groupBy("domain").agg(F.sum("count").alias("n")).collect()}
    per_domain = [
        F.log((F.coalesce(F.sum(F.when(F.col("domain") == d, F.col("count"))), F.lit(0)) + 1.0) / (totals[d] + float(WORD_BUCKETS))).alias(f"w{i}")
        for i, d in enumerate(domains)
    ]
    buckets = all_buckets(labelled.sparkSession)
    return domains, buckets.join(counts, "bucket", "left").groupBy("bucket").agg(*per_domain)


def all_buckets(spark: SparkSession) -> DataFrame:
    """Every word bucket, so that words no labelled document has still weigh the same for all domains."""
    return spark.range(WORD_BUCKETS).select(F.col("id").alias("bucket"))


def memberships(docs: DataFrame, labelled: DataFrame) -> tuple[list[str], DataFrame]:
    """The domains, and ``doc_id, copies, n_tokens, p0, p1, ...``: each document's probability for every domain.

    Rows that share a ``doc_id`` are one document with several ``copies``, whose tokens are added up.

    A text without words, null ones included, has no tokens and belongs to all domains alike.
    """
    domains, weights = domain_weights(labelled)
    names = [f"w{i}" for i in range(len(domains))]
    sums = word_buckets(docs).join(F.broadcast(weights), "bucket").groupBy("doc_id").agg(F.count("*").alias("n_tokens"), *[F.sum(w).alias(w) for w in names])
    rows = docs.groupBy("doc_id").agg(F.count("*").alias("copies")).join(sums, "doc_id", "left").na.fill(0, ["n_tokens", *names])
    share = F.lit(float(EVIDENCE_WORDS)) / F.greatest("n_tokens", F.lit(EVIDENCE_WORDS))
    best = F.greatest(*names) if len(names) > 1 else F.col(names[0])
    odds = rows.select("doc_id", "copies", "n_tokens", *[F.exp((F.col(w) - best) * share).alias(w) for w in names])
    total = sum((F.col(w) for w in names[1:]), F.col(names[0]))
    return domains, odds.select("doc_id", "copies", "n_tokens", *[(F.col(w) / total).alias(f"p{i}") for i, w in enumerate(names)])


def target_shares(present: list[float], weights: list[float | None] | None) -> list[float]:
    """Each domain's target share of all tokens.

    Domains without a weight keep their present share, and the others divide the rest by their weights.
    Without any weights, the present shares are flattened by the power ``FLATTENING``.
    """
    if weights is None:
        weights = [share**FLATTENING for share in present]
    total = sum(w or 0.0 for w in weights)
    if not total:
        return present
    rest = sum(share for share, w in zip(present, weights, strict=True) if w is not None)
    return [share if w is None else rest * w / total for share, w in zip(present, weights, strict=True)]


def fit_rates(members: DataFrame, weights: list[float | None] | None = None) -> DataFrame:
    """Adds ``rate`` to the memberships: how often to use each document, zero or more.

    ``weights`` are the domains' target weights in the order of the memberships (see
    ``target_shares``). Rates start at one, so they stay near it where the targets allow.
    ``gap`` is how far the expected share of any domain stays from its target at most.
    """
    chances = [F.col(c) for c in members.columns if c[0] == "p" and c[1:].isdigit()]

    def tokens_by_domain(rate: Column) -> list[float]:
        row = members.agg(*[F.sum(F.col("n_tokens") * rate * p) for p in chances]).first()
        return [float(x or 0) for x in row]

    rate = F.lit(1.0)
    now = start = tokens_by_domain(rate)
    total = sum(start)
    if not total:
        return members.withColumn("rate", rate).withColumn("gap", F.lit(0.0))
    shares = target_shares([x / total for x in start], weights)

    def gap() -> float:
        return max(abs(x / total - share) for x, share in zip(now, shares, strict=True))

    for _ in range(STEPS):
        # The squared error of each domain is weighted by its size, so a full step never overshoots.
        slope = [(x - share * total) / max(size, total * 1e-9) for x, share, size in zip(now, shares, start, strict=True)]
        if gap() <= TOLERANCE:
            break
        rate = F.greatest(F.lit(0.0), rate - sum((p * s for p, s in zip(chances[1:], slope[1:], strict=True)), chances[0] * slope[0]))
        now = tokens_by_domain(rate)
    return members.withColumn("rate", rate).withColumn("gap", F.lit(gap()))


def mixing_rates(docs: DataFrame, labelled: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """``doc_id, n_tokens, domain, membership, rate, gap`` of every document; rows that share a ``doc_id`` are one document.

    ``labelled`` has ``doc_id, text, domain``. ``membership`` maps each domain to its
    probability and ``domain`` is the likeliest one. ``weights`` say how the domains are to share
    the tokens, and ``gap`` how far the worst domain's expected share stays from that. Without
    labelled documents every rate is one, and ``domain`` and ``gap`` are null.
    """
    if labelled.isEmpty():
        words = F.size(F.filter(F.split(F.coalesce("text", F.lit("")), r"[\x20\t-\r]+"), lambda word: word != ""))
        counted = docs.groupBy("doc_id").agg(F.max(words).cast("long").alias("n_tokens"))
        unknown = {"domain": F.lit(None).cast("string"), "membership": F.lit(None).cast("map<string,double>"), "rate": F.lit(1.0), "gap": F.lit(None).cast("double")}
        return counted.select("doc_id", "n_tokens", *[value.alias(name) for name, value in unknown.items()])
    domains, members = memberships(docs, labelled)
    members = staged(members, "memberships")
    rated = fit_rates(members, None if weights is None else [weights.get(d) for d in domains])
    chances = [F.col(f"p{i}") for i in range(len(domains))]
    likeliest = F.array_max(F.array(*[F.struct(p.alias("chance"), F.lit(-i).alias("order"), F.lit(d).alias("domain")) for i, (p, d) in enumerate(zip(chances, domains, strict=True))]))["domain"]
    pairs = [x for p, d in zip(chances, domains, strict=True) for x in (F.lit(d), p)]
    n_tokens = F.floor(F.col("n_tokens") / F.col("copies")).alias("n_tokens")
    return rated.select("doc_id", n_tokens, likeliest.alias("domain"), F.create_map(*pairs).alias("membership"), "rate", "gap")


def draw_mixture(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """The mixed corpus: every document as often as its rate says, with ``rate`` and ``copy`` (from one).

    The fraction of a rate is drawn by a hash of ``doc_id``, so a repeated task draws the same. ``rates`` has one
    row a ``doc_id``; rows that share one are each drawn as often. Rows without a ``doc_id`` go.
    """
    chance = F.pmod(F.xxhash64("doc_id", F.lit("mixture")), F.lit(1 << 30)) / float(1 << 30)
    copies = (F.floor("rate") + (chance < F.col("rate") - F.floor("rate")).cast("int")).cast("int")
    drawn = rates.where(copies > 0).select("doc_id", "rate", F.explode(F.sequence(F.lit(1), copies)).alias("copy"))
    return docs.drop("rate", "copy").join(drawn, "doc_id")


def language_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Rates that bring the corpus's languages to their target shares of tokens, for every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return mixing_rates(docs, domain_sample(docs.where(~held_out()), F.col("lang")), LANGUAGE_WEIGHTS)
