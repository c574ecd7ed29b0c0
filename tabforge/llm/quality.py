"""Document quality by hierarchical empirical Bayes over sites and their sections.

A classifier of the text's form gives the evidence of a document. Its site (host) and the
site's section (path) give the prior: their mean quality over all documents, in which a
site with few documents counts little and leans on the global mean, and a section leans
on its site the same way. How strongly groups lean is estimated from how much the groups'
means really differ. Prior and evidence add up as log odds.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforge.operators.joins import join_bounded
from tabforge.session import cut_lineage

EDGE = 1e-6  # probabilities stay this far from 0 and 1


def text_features(text: Column) -> dict[str, Column]:
    """Shares that tell running prose from shouting, symbols, tables and repetition."""
    text = F.coalesce(text, F.lit(""))
    chars = F.greatest(F.length(text), F.lit(1))
    words = F.split(text, "[ \n]")
    count = lambda pattern: F.regexp_count(text, F.lit(pattern)) / chars
    return {
        "upper": count("[A-ZÀ-Þ]"),
        "symbols": count("[^\\p{L}\\p{N}\\s.,]"),
        "digits": count("[0-9]"),
        "distinct": F.size(F.array_distinct(words)) / F.sqrt(F.size(words)),
        "repeated": F.size(F.array_distinct(words)) / F.size(words),
        "length": F.log1p(F.length(text)),
    }


def _logit(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(EDGE)), F.lit(1 - EDGE))
    return F.log(p / (1 - p))


def fit_evidence(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> Column:
    """Probability of good quality, as an expression over ``text``.

    Fitted on the at most ``sample_rows`` labelled documents with the smallest hashed ids.
    Null labels don't count. With no or only one class of label there is no evidence: null.
    """
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("y"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    features = text_features(F.col("text"))
    rows = cut_lineage(docs.join(F.broadcast(sample), "doc_id").select(
        F.col("y").cast("double").alias("y"), *[f.alias(n) for n, f in features.items()]))
    if rows.select("y").distinct().count() < 2:
        return F.lit(None).cast("double")
    vectors = VectorAssembler(inputCols=list(features), outputCol="x").transform(rows)
    model = LogisticRegression(featuresCol="x", labelCol="y", regParam=1e-4).fit(vectors)
    score = F.lit(float(model.intercept))
    for weight, feature in zip(model.coefficients.toArray(), features.values()):
        score = score + F.lit(float(weight)) * feature
    return 1 / (1 + F.exp(-score))


def prior_strength(groups: DataFrame) -> float:
    """How many documents the level above is worth to a group of (n, good, prior).

    The less the groups' means differ beyond what chance explains, the more.
    """
    p = F.col("good") / F.col("n")
    within = F.sum(F.col("n") * p * (1 - p)) / F.sum("n")
    between = F.sum(F.col("n") * (p - F.col("prior")) ** 2) / F.sum("n")
    chance = within * F.count(F.lit(1)) / F.sum("n")
    row = groups.agg(within.alias("within"), (between - chance).alias("excess")).first()
    return min(1e6, max(1.0, (row["within"] or 0.0) / max(row["excess"] or 0.0, 1e-9)))


def score_quality(docs: DataFrame, labels: DataFrame, site: str = "source",
                  section: str = "lang", sample_rows: int = 20_000) -> DataFrame:
    """Every row of ``docs`` (as the struct ``row``) with its doc_id and three probabilities:
    ``evidence``, ``prior`` and ``quality``.

    ``site`` and ``section`` name the columns with a document's host and the path below it;
    null counts as an empty name. A document's prior leaves the document itself out. A null
    text is an empty text. Repeated rows get equal scores. Without usable labels all three
    are null.
    """
    evidence = fit_evidence(docs, labels, sample_rows)
    scored = docs.select(F.struct("*").alias("row"), "doc_id", evidence.alias("evidence"),
                         *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(k)
                           for c, k in ((site, "site"), (section, "section"))])
    sections = cut_lineage(scored.groupBy("site", "section")
                           .agg(F.count(F.lit(1)).alias("n"), F.sum("evidence").alias("good")))
    sites = sections.groupBy("site").agg(F.sum("n").alias("site_n"),
                                         F.sum("good").alias("site_good"))
    total = sections.agg(F.sum("good") / F.sum("n")).first()[0]
    if total is None:
        return scored.select("row", "doc_id", *[F.lit(None).cast("double").alias(c)
                                                for c in ("evidence", "prior", "quality")])
    site_strength = prior_strength(sites.select(
        F.col("site_n").alias("n"), F.col("site_good").alias("good"), F.lit(total).alias("prior")))
    groups = sections.join(sites, "site")
    site_mean = ((F.col("site_good") + site_strength * total)
                 / (F.col("site_n") + site_strength))
    section_strength = prior_strength(groups.withColumn("prior", site_mean))

    def shrunk(good: str, n: str, strength: float, above: Column) -> Column:
        return (F.col(good) - F.col("evidence") + strength * above) / (F.col(n) - 1 + strength)

    prior = shrunk("good", "n", section_strength,
                   shrunk("site_good", "site_n", site_strength, F.lit(total)))
    odds = _logit(F.col("evidence")) + _logit(F.col("prior")) - _logit(F.lit(total))
    return (join_bounded(scored, groups, ["site", "section"]).withColumn("prior", prior)
            .select("row", "doc_id", "evidence", "prior", (1 / (1 + F.exp(-odds))).alias("quality")))


def is_kept(min_quality: float = 0.5) -> Column:
    """A scored document stays unless its quality is known to be lower."""
    return F.coalesce(F.col("quality") >= min_quality, F.lit(True))


def quality_decisions(docs: DataFrame, labels: DataFrame, min_quality: float = 0.5) -> DataFrame:
    """Per document its doc_id, evidence, prior, quality and whether it is kept."""
    return score_quality(docs, labels).select(
        "doc_id", "evidence", "prior", "quality", is_kept(min_quality).alias("kept"))


def drop_low_quality(docs: DataFrame, labels: DataFrame, min_quality: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that are kept, columns unchanged."""
    return score_quality(docs, labels).where(is_kept(min_quality)).select(
        [F.col("row")[c].alias(c) for c in docs.columns])
