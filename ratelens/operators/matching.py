"""Fuzzy matching of catalog currency names to directory names spelled differently.

The exact name join silently drops pairs whose spellings differ in case,
spacing, one letter, or an added word. Candidates are found without comparing
every name with every other: each name is expanded into *blocking keys* and
names only meet when they share one.

* ``normalized``: lower case, ё as е, runs of white space as one space, trimmed.
* ``one_edit``: the normalized name with one character deleted (and the name
  itself). Two names within one insertion, deletion or substitution share such
  a key (the symmetric-deletion trick), so equal keys give every candidate
  within edit distance 1 and nothing further apart survives the check.
* ``extra_word``: the normalized name with one whole word removed, met against
  the other side's full normalized name. Only names of three or more words
  drop a word, so what remains still has a qualifier and a unit: a bare
  unit name ("lei") never matches every qualified one ("X lei").

Candidates are confirmed with ``levenshtein`` on the normalized names. Each
directory name keeps its best catalog match (normalized before one_edit before
extra_word, then smaller distance, then catalog name).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

MATCH_ORDER = {"normalized": 1, "one_edit": 2, "extra_word": 3}


def normalize_name(c: Column) -> Column:
    lowered = F.replace(F.lower(c), F.lit("ё"), F.lit("е"))
    return F.trim(F.regexp_replace(lowered, r"[\p{IsWhite_Space}]+", " "))


def _deletion_keys(norm: Column) -> Column:
    n = F.length(norm)
    dels = F.transform(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
        lambda i: F.concat(F.substr(norm, F.lit(1), i - 1), F.substr(norm, i + 1)),
    )
    return F.array_distinct(F.concat(F.array(norm), dels))


def _word_drop_keys(norm: Column) -> Column:
    words = F.split(norm, " ")
    k = F.size(words)
    return F.when(
        k >= 3,
        F.transform(
            F.sequence(F.lit(0), k - 1),
            lambda i: F.array_join(F.filter(words, lambda _, j: j != i), " "),
        ),
    ).otherwise(F.array().cast("array<string>"))


def fuzzy_currency_matches(catalog: DataFrame, directory_rows: DataFrame) -> DataFrame:
    """Directory currency names with no exact catalog match, paired with their best catalog spelling.

    Returns directory_currency, currency_id, catalog_currency, match, distance,
    countries (distinct directory countries using the directory name).
    """
    d = directory_rows.where(F.col("currency").isNotNull()).groupBy(F.col("currency").alias("directory_currency")).agg(
        F.countDistinct("country").alias("countries")
    )
    d = d.join(catalog.select(F.col("currency").alias("directory_currency")), "directory_currency", "left_anti")
    c = catalog.select("currency_id", F.col("currency").alias("catalog_currency"))
    d = d.withColumn("_dn", normalize_name(F.col("directory_currency")))
    c = c.withColumn("_cn", normalize_name(F.col("catalog_currency")))

    exact = d.join(c, d["_dn"] == c["_cn"], "inner").withColumn("match", F.lit("normalized"))

    dk = d.select("*", F.explode(_deletion_keys(F.col("_dn"))).alias("_k"))
    ck = c.select("*", F.explode(_deletion_keys(F.col("_cn"))).alias("_k"))
    one = (
        dk.join(ck, "_k", "inner")
        .drop("_k")
        .dropDuplicates(["directory_currency", "currency_id"])
        .where(F.levenshtein(F.col("_dn"), F.col("_cn"), 1) == 1)
        .withColumn("match", F.lit("one_edit"))
    )

    dw = d.select("*", F.explode(_word_drop_keys(F.col("_dn"))).alias("_k"))
    cw = c.select("*", F.explode(_word_drop_keys(F.col("_cn"))).alias("_k"))
    extra = (
        dw.join(c, dw["_k"] == c["_cn"], "inner").drop("_k")
        .unionByName(d.join(cw, d["_dn"] == cw["_k"], "inner").drop("_k"))
        .withColumn("match", F.lit("extra_word"))
    )

    cand = exact.unionByName(one).unionByName(extra).withColumn("distance", F.levenshtein(F.col("_dn"), F.col("_cn")))
    order = F.create_map(*[x for k, v in MATCH_ORDER.items() for x in (F.lit(k), F.lit(v))])[F.col("match")]
    w = Window.partitionBy("directory_currency").orderBy(order, F.col("distance"), F.col("catalog_currency"))
    best = cand.withColumn("_r", F.row_number().over(w)).where("_r = 1")
    return best.select(
        "directory_currency", "currency_id", "catalog_currency", "match", "distance", F.col("countries").cast("long")
    )
