"""Small helpers that the text operators share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A word is a run of anything but ASCII white space.
WORD_GAP = r"[\x20\x09-\x0D]+"
WHITE_SPACE = " \t\n\x0b\x0c\r"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def id_remainder(doc_id: Column, modulus: int) -> Column:
    """crc32 of the id written as text, modulo ``modulus``: a fixed split of documents into folds."""
    return F.crc32(doc_id.cast("string").cast("binary")) % modulus


def in_fold(doc_id: Column, modulus: int, remainder: int) -> Column:
    """True for documents of one fold; a document without an id is in none."""
    return F.coalesce(id_remainder(doc_id, modulus) == remainder, F.lit(False))


def words_of(text: Column) -> Column:
    """The words of a text as an array; null and blank texts have none."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, WORD_GAP))


def word_hashes(text: bytes) -> np.ndarray:
    """64-bit hashes of the words of a UTF-8 text, letters A-Z lower-cased.

    ``bytes.lower`` and ``bytes.split`` treat exactly the ASCII letters and
    the six ASCII white-space characters.
    """
    return np.array(list(map(xxhash.xxh3_64_intdigest, text.lower().split())), dtype=np.uint64)


def text_bytes(texts: pa.Array) -> list[bytes]:
    """UTF-8 bytes of every text; null gives an empty text."""
    return [b"" if t is None else t for t in texts.cast(pa.large_binary()).to_pylist()]


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
