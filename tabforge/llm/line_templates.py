"""Dropping lines that recur across documents, by a fixed-depth tree of line templates.

Lines go down a tree by their number of tokens, then by their leading tokens. Tokens with
a digit are variable fields from the start. In a leaf, a position where one token covers
at least half of the documents is constant and any other position is a variable field;
the lines that agree with enough of the constants follow the leaf's template. A line that
doesn't is a template of its own. All of it is joins and grouped sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforge.operators.joins import join_bounded
from tabforge.session import fresh_folder

LEADING_TOKENS = 3
FIELD = "<*>"


def _stored(df: DataFrame, kind: str) -> DataFrame:
    """Write a table that later steps read more than once."""
    folder = fresh_folder(df.sparkSession, kind)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _tokens_in(text: Column) -> Column:
    """Spaces and line feeds part tokens, so a text has one token more than it has of them."""
    rest = F.replace(F.replace(text, F.lit(" ")), F.lit("\n"))
    return F.octet_length(text) - F.octet_length(rest) + 1


def _lines(docs: DataFrame) -> DataFrame:
    """Every line that isn't blank, with its variable fields marked, its leaf and its hash."""
    split = docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                        F.posexplode(F.split("text", "\n")).alias("position", "line"))
    marked = F.when(F.col("line").rlike("[0-9]"), F.regexp_replace(
        "line", "[^ 0-9]*+[0-9][^ ]*+", FIELD)).otherwise(F.col("line"))
    return (split.where(F.col("line").rlike(r"\S"))
            .withColumn("line", marked).withColumn("n", _tokens_in(F.col("line")))
            .withColumn("leaf", F.xxhash64("n", F.substring_index("line", " ", LEADING_TOKENS)))
            .withColumn("line_hash", F.xxhash64("line")))


def recurring_lines(docs: DataFrame, min_docs: int = 3, similarity: float = 0.7) -> DataFrame:
    """Lines whose template occurs in at least ``min_docs`` documents, but for those in the
    first of these: (doc_id, text_hash, position)."""
    spots = _stored(_lines(docs).drop("line"), "lines")
    leaves = (spots.groupBy("leaf").agg(F.count_distinct("doc_id").alias("leaf_docs"))
              .where(F.col("leaf_docs") >= min_docs))
    # Each different line of a leaf once, with the number of documents that have it.
    lines = _stored(
        join_bounded(_lines(docs), _stored(leaves, "leaves"), ["leaf"])
        .groupBy("leaf", "line_hash", "leaf_docs", "n")
        .agg(F.count_distinct("doc_id").alias("docs"), F.first("line").alias("line")), "leaf-lines")
    tokens = lines.select("leaf", "line_hash", "leaf_docs", "docs",
                          F.posexplode(F.split("line", " ")).alias("place", "token"))
    constants = (tokens.where(F.col("token") != FIELD).groupBy("leaf", "place", "token")
                 .agg(F.sum("docs").alias("docs"), F.max("leaf_docs").alias("leaf_docs"))
                 .where("2 * docs >= leaf_docs").select("leaf", "place", "token"))
    # A field marked beforehand may hold anything, so it agrees with every template.
    agreeing = (tokens.where(F.col("token") != FIELD).join(constants, ["leaf", "place", "token"])
                .select("leaf", "line_hash")
                .unionAll(tokens.where(F.col("token") == FIELD).select("leaf", "line_hash"))
                .groupBy("leaf", "line_hash").agg(F.count(F.lit(1)).alias("agree")))
    follows = F.coalesce("agree", F.lit(0)) >= similarity * F.col("n")
    templates = lines.join(agreeing, ["leaf", "line_hash"], "left").select(
        "leaf", "line_hash", F.when(follows, F.col("leaf")).otherwise(F.col("line_hash"))
        .alias("template"))
    found = _stored(join_bounded(spots, _stored(templates, "templates"), ["leaf", "line_hash"]),
                    "template-lines")
    recurring = (found.groupBy("template")
                 .agg(F.count_distinct("doc_id").alias("docs"), F.min("doc_id").alias("first"))
                 .where(F.col("docs") >= min_docs).select("template", "first"))
    return (join_bounded(found, recurring, ["template"]).where("doc_id != first")
            .select("doc_id", "text_hash", "position"))


def with_own_lines(docs: DataFrame, name: str, min_docs: int = 3,
                   similarity: float = 0.7) -> DataFrame:
    """``docs`` and a column ``name``: the text without the lines that recur across documents.

    A template that occurs in at least ``min_docs`` documents is dropped from all but the
    one with the smallest doc_id, however short the line and however much of a text goes.
    Blank lines are layout and stay. A null or empty text stays as it is, rows with a null
    doc_id stay whole and repeated rows are treated alike.
    """
    gone = (recurring_lines(docs, min_docs, similarity)
            .groupBy("doc_id", "text_hash").agg(F.collect_set("position").alias("gone")))
    # The join lies between splitting and choosing, so a text is split once, not per line.
    whole = docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("row"), "doc_id",
                        F.xxhash64("text").alias("text_hash"), F.split("text", "\n").alias("lines"))
    joined = whole.join(gone, ["doc_id", "text_hash"], "left")
    places = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    own = F.transform(places, lambda i: F.get("lines", i))
    old = F.array_join("lines", "\n")
    return joined.select(
        *[old.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns],
        F.when(F.col("gone").isNull(), old).otherwise(F.array_join(own, "\n")).alias(name))


def replace_text(docs: DataFrame, text: Column, *others: str) -> DataFrame:
    """``docs`` with another text, its length in ``n_chars`` if there, and without ``others``."""
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return docs.select(*[new.get(c, F.col(f"`{c}`")).alias(c) for c in docs.columns
                         if c not in others])


def drop_recurring_lines(docs: DataFrame, min_docs: int = 3, similarity: float = 0.7) -> DataFrame:
    """``docs`` without the lines that recur across documents, as ``with_own_lines`` tells.

    Every document stays, also one that has no other lines. Other columns pass through, but
    ``n_chars``, if there, is the new text's length.
    """
    marked = with_own_lines(docs, "_own", min_docs, similarity)
    return replace_text(marked, F.col("_own"), "_own")
