"""Token counts of whole texts, without keeping the tokens.

Texts are encoded in batches of about equal bytes.  A very long text is
first cut where no token can cross, so a batch stays small whatever the
length of its texts, and the counts of its parts are added.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitkit.llm.shared import read_documents
from orbitkit.session import ship_package

#: Characters sent to the tokenizer in one call, about; also the length from which a text is cut.
BATCH_CHARS = 1 << 18
TOKENIZER = "byte_bpe_50k.json"
#: Tokens above which a document does not fit a training sequence.
SEQUENCE_TOKENS = 1024


def tokenizer_path(name: str = TOKENIZER) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(path: str) -> bytes:
    """A vocabulary file as bytes, which travel to the executors with the function that uses them."""
    with open(path, "rb") as f:
        return f.read()


#: The split pattern of the byte-level vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in byte-level vocabularies: printable bytes are themselves, others follow from 256."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    other = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(other)}


#: A function from texts to the token ids of each.
Encoder = Callable[[list[str]], list[list[int]]]


def reference_encoder(vocabulary: bytes) -> Encoder:
    """Token ids as the ``tokenizers`` library gives them, without added tokens."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def batch_encoder(vocabulary: bytes) -> tuple[Encoder, bool]:
    """An encoder for a ``tokenizers`` vocabulary, and whether long texts may be cut before a space.

    A plain byte-level vocabulary whose ids follow the order of its merges
    runs on ``tiktoken``, which finds the same ids several times faster.
    Its splitter gives up on very long runs of white space; a batch with
    one goes to ``tokenizers``.
    """
    described = json.loads(vocabulary)
    model, splitter = described["model"], described.get("pre_tokenizer") or {}
    byte_level = splitter.get("type") == "ByteLevel"
    added = {x["content"]: x["id"] for x in described["added_tokens"]}
    merges = [m.split(" ") if isinstance(m, str) else m for m in model.get("merges", [])]
    made = [model["vocab"].get(a + b, -1) for a, b in merges]
    plain = byte_level and splitter.get("use_regex") and not splitter.get("add_prefix_space") and described.get("normalizer") is None
    if not plain or made != sorted(made):
        return reference_encoder(vocabulary), byte_level
    import tiktoken

    letters = byte_letters()
    ranks = {bytes(letters[c] for c in word): i for word, i in model["vocab"].items() if word not in added}
    encoding = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)

    def encode(texts: list[str]) -> list[list[int]]:
        try:
            return [encoding.encode(text, allowed_special="all") for text in texts]
        except ValueError:
            return reference_encoder(vocabulary)(texts)

    return encode, byte_level


def batch_counter(vocabulary: bytes, library: str) -> tuple[Callable[[list[str]], list[int]], bool]:
    """A function from texts to token counts, and whether long texts may be cut before a space."""
    if library == "sentencepiece":
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
        return lambda texts: [len(ids) for ids in pieces.encode(texts, num_threads=1)], False
    encode, cut = batch_encoder(vocabulary)
    return lambda texts: list(map(len, encode(texts))), cut


#: A space between two characters that are no white space: the next word's tokens begin at it.
SAFE_CUT = re.compile(r"(?<=[^\s\x1c-\x1f]) (?=[^\s\x1c-\x1f])")


def parts(text: str, longest: int = BATCH_CHARS) -> Iterator[str]:
    """The text in pieces of about ``longest`` characters, each later one beginning with the space before a word."""
    at = 0
    while len(text) - at > longest:
        cut = SAFE_CUT.search(text, at + longest)
        if cut is None:
            break
        yield text[at : cut.start()]
        at = cut.start()
    yield text[at:]


def count_batch(count: Callable[[list[str]], list[int]], cut: bool, texts: list[str]) -> np.ndarray:
    """Token counts of ``texts``, encoded in calls of about ``BATCH_CHARS`` characters."""
    totals = np.zeros(len(texts), np.int64)
    waiting, owners, size = [], [], 0
    for i, text in enumerate(texts):
        for part in parts(text) if cut else [text]:
            waiting.append(part)
            owners.append(i)
            size += len(part)
            if size >= BATCH_CHARS:
                np.add.at(totals, owners, count(waiting))
                waiting, owners, size = [], [], 0
    if waiting:
        np.add.at(totals, owners, count(waiting))
    return totals


def token_count(text: Column, vocabulary_path: str) -> Column:
    """Tokens of each text by a ``.json`` (tokenizers) or ``.model`` (sentencepiece) vocabulary.

    No begin, end or other special tokens are added; special strings in a
    text are handled as the library does by default.  A null text has none.
    """
    vocabulary = read_vocabulary(vocabulary_path)
    library = "sentencepiece" if vocabulary_path.endswith(".model") else "tokenizers"

    def lengths(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count, cut = batch_counter(vocabulary, library)
        for texts in batches:
            yield pa.array(count_batch(count, cut, texts.fill_null("").to_pylist()))

    return F.arrow_udf(lengths, "long").asNondeterministic()(text)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is too long for one training sequence."""
    ship_package(spark)
    counted = read_documents(spark, data_dir).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), tokenizer_path()).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)
