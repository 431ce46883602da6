"""From raw documents to packed training sequences.

Five stages, each a function of (spark, documents, data_dir) that returns a
table.  Every stage works on all documents that the one before it kept, read
back from Parquet, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitkit.llm.language_id import UNDETERMINED, predicted_language, train_language_model
from orbitkit.llm.line_quality import clean_documents
from orbitkit.llm.sequence_packing import pack_documents
from orbitkit.llm.shared import read_documents
from orbitkit.llm.shingle_join import similar_classes
from orbitkit.llm.source_mix import mix_sources
from orbitkit.llm.token_counts import read_vocabulary, tokenizer_path
from orbitkit.session import ship_package, store_table

#: Mean probability below which a text is in none of the learned languages.
LEAST_LANGUAGE_SCORE = 0.35
#: Similar texts share at least this many of every 100 of their shingles of so many words.
LEAST_SHARED_PERCENT = 80
SHINGLE_WORDS = 5


def identify_languages(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without letters or in no learned language; a missing ``lang`` becomes the predicted one.

    If no document has a ``lang`` to learn from, only null texts and texts
    without letters are dropped, and the others get the language ``und``.
    """
    ship_package(spark)
    model = train_language_model(documents)
    found = documents.select(F.struct("*").alias("document"), predicted_language(F.col("text"), model).alias("found"))
    if model.languages:
        kept = found.where((F.col("found.lang") != UNDETERMINED) & (F.col("found.score") >= LEAST_LANGUAGE_SCORE))
    else:
        kept = found.where(F.col("document.text").rlike(r"\p{L}"))
    columns = [F.coalesce("document.lang", "found.lang").alias(c) if c == "lang" else F.col(f"document.`{c}`") for c in documents.columns]
    return kept.select(*columns)


def apply_line_rules(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of low quality, and failing lines from those that stay."""
    new = {"text": F.col("report.clean_text"), "n_chars": F.length("report.clean_text").cast("long")}
    return clean_documents(documents).select(*[new.get(c, F.col(f"document.`{c}`")).alias(c) for c in documents.columns])


def drop_similar(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of similar ones.  Rows without an id stay.

    Of rows that share an id, all different texts stay.
    """
    ship_package(spark)
    classes = similar_classes(documents, SHINGLE_WORDS, LEAST_SHARED_PERCENT)
    first = classes.where(F.col("component_id") == F.col("doc_id")).select("doc_id").distinct()
    one_each = documents.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return one_each.unionByName(documents.where(F.col("doc_id").isNull()))


def mix_to_weights(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents so that sources meet their target weights.  Rows without an id are taken once."""
    mixed = mix_sources(documents).where(F.col("doc_id").isNotNull())
    copies = F.coalesce(F.col("taken") / F.when(F.col("size") > 0, F.col("size")), F.lit(0))
    copies = mixed.groupBy(F.col("doc_id").alias("mixed_id")).agg(F.max(copies).cast("int").alias("copies"))
    taken = documents.select("doc_id", F.struct("*").alias("document")).join(copies, F.col("doc_id") == F.col("mixed_id"), "left")
    repeated = taken.select("document", F.explode(F.array_repeat(F.lit(1), F.coalesce("copies", F.lit(1)))))
    return repeated.select("document.*")


def pack_sequences(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences: one row for each piece of a document."""
    ship_package(spark)
    return pack_documents(documents, read_vocabulary(tokenizer_path()))


STAGES = [
    ("language ID", identify_languages),
    ("quality rules", apply_line_rules),
    ("n-gram Jaccard join", drop_similar),
    ("mixing sources to target weights", mix_to_weights),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    documents = read_documents(spark, data_dir)
    for _, stage in STAGES:
        documents = store_table(stage(spark, documents, data_dir), "corpus")
    return documents
