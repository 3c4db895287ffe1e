"""A training corpus from raw documents: graded, deduplicated, decontaminated, mixed and tokenised.

Each stage is a function of (spark, docs, folder): it takes the documents its
predecessor kept and returns those that it keeps, with the columns of the
``documents`` table. The last one returns what the token files hold. ``folder``
has the tables the stages consult: ``labels`` and ``benchmark``.

A document without a doc_id gets one made from its text, greater than any other, so
that no stage loses it. Rows with the same doc_id are the same document: one stays
when near-duplicates go.

Stages pick documents by id. The ids are sent to where the documents are as long as
there are at most ``MOST_IDS`` of them, so texts are not shuffled; more ids are joined by a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.llm import decontamination, grading, mixing, simhash, token_files
from ratelens.llm.components import new_folder, stored
from ratelens.llm.texts import read_documents
from ratelens.operators.joins import small_dimension

# so many ids take some 100 MB on each executor
MOST_IDS = 2_000_000


def named(docs: DataFrame) -> DataFrame:
    """Documents with an id each; a missing one is made from the text and is 2**62 or more."""
    made = F.xxhash64("text").bitwiseAND(F.lit((1 << 62) - 1)) + F.lit(1 << 62)
    return docs.withColumn("doc_id", F.coalesce("doc_id", made))


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that most likely have the best grade; toxic and poor ones go."""
    docs = named(docs)
    model = grading.fit_grades(docs, grading.read_ratings(spark, folder))
    return grading.grade_documents(docs, model, with_row=True).where("kept").select("row.*")


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest doc_id of every group of near-duplicates, once."""
    docs = named(docs)
    rows = F.count_if(F.col("doc_id") == F.col("component_id")).alias("rows")
    # most documents are the first of their group and landed once: only the others are listed
    others = simhash.near_duplicates(docs).groupBy("doc_id").agg(rows).where("rows != 1")
    others = stored(others, f"{new_folder(spark, 'distinct')}/others")
    kept = docs.join(small_dimension(others.where("rows = 0"), MOST_IDS), "doc_id", "left_anti")
    repeated = others.where("rows > 1")
    if repeated.isEmpty():
        return kept
    # only rows that share a doc_id have to meet
    repeated = small_dimension(repeated, MOST_IDS)
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").union(once)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which benchmark passages make up less than a twentieth."""
    docs = named(docs)
    found = decontamination.judged(decontamination.contamination(docs, decontamination.read_benchmark(spark, folder)))
    dropped = stored(found.where("contaminated").select("doc_id"), f"{new_folder(spark, 'contaminated')}/dropped")
    return docs.join(small_dimension(dropped, MOST_IDS), "doc_id", "left_anti")


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: some not at all, some several times."""
    docs = named(docs)
    copies = mixing.mix_sources(docs).where("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("copies"))
    copies = small_dimension(stored(copies, f"{new_folder(spark, 'copies')}/copies"), MOST_IDS)
    # a struct keeps the documents' columns apart from the count
    rows = docs.select("doc_id", F.struct("*").alias("row")).join(copies, "doc_id")
    return rows.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' place, length and checksum in the token files written for them."""
    return token_files.tokenize_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_distinct),
    ("decontamination", keep_uncontaminated),
    ("mix", mix),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result is stored before the next one starts."""
    root = new_folder(spark, "corpus")
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"{root}/{name}")
    return docs
