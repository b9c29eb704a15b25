"""Token counts and token ids of whole texts with a public tokenizer file.

Texts are cut at safe boundaries, which are single spaces between two characters that are
not white space: no token reaches across them.  Each distinct piece is encoded once per
batch, in one library call, and remembered, so repeated words cost a dictionary look-up.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.llm.shipping import ship_code

WORD_TOKENIZER = "word_bpe_49k.json"
BATCH_CHARS = 2_000_000
MEMO_BYTES = 120_000_000
SAFE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file; the folder defaults to the environment's ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def _piece_encoder(content: bytes, as_bytes: bool) -> PieceEncoder:
    return PieceEncoder(content, as_bytes)


class PieceEncoder:
    """Encodes texts piece by piece, remembering pieces up to a bound on memory.

    A text's result is its number of tokens or, with ``as_bytes``, its ids as little-endian
    unsigned 32-bit numbers.  Special strings inside a text are read as the library does by default.
    """

    def __init__(self, content: bytes, as_bytes: bool = False) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(content.decode())
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.as_bytes = as_bytes
        self.memo: dict[str, int | bytes] = {}
        self.held = 0

    def _encode(self, pieces: list[str]) -> list[int | bytes]:
        found = self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in found] if self.as_bytes else [len(e) for e in found]

    def forget(self) -> None:
        """Free the remembered pieces, as a reused worker would keep them through other stages."""
        self.memo, self.held = {}, 0

    def encode(self, texts: list[str]) -> list[int | bytes]:
        """One result per text, in order."""
        split = [t.split(" ") for t in texts]
        if self.held > MEMO_BYTES:
            self.forget()
        memo = self.memo
        new = {p for p in set().union(*split) if p not in memo}
        unsafe = {p for p in new if not p or p[0].isspace() or p[-1].isspace()}
        if unsafe:  # these texts hold runs of white space, which stay within a piece
            split = [s if unsafe.isdisjoint(s) else SAFE_SPACE.split(t) for s, t in zip(split, texts, strict=True)]
            new = {p for p in set().union(*split) if p not in memo}
        new = list(new)
        # Pieces after a text's first stand in the memo for themselves with a space before.
        for piece, value in zip(new, self._encode([" " + p for p in new]), strict=True):
            memo[piece] = value
            self.held += 150 + len(piece) + (len(value) if self.as_bytes else 0)
        firsts = self._encode([s[0] for s in split])
        add = b"".join if self.as_bytes else sum
        return [first + add(map(memo.__getitem__, s[1:])) for first, s in zip(firsts, split, strict=True)]


class SentencePieceCounter:
    """Counts the tokens of whole texts with a sentencepiece model."""

    def __init__(self, content: bytes) -> None:
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=content)

    def encode(self, texts: list[str]) -> list[int]:
        return [len(ids) for ids in self.model.encode(texts, num_threads=1)]


def by_size(texts: list[str], most: int = BATCH_CHARS) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of rows holding about ``most`` characters each; a longer text stands alone."""
    start = held = 0
    for i, text in enumerate(texts):
        if held and held + len(text) > most:
            yield start, i
            start, held = i, 0
        held += len(text)
    if start < len(texts):
        yield start, len(texts)


def _counter(content: bytes, is_json: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _piece_encoder(content, False) if is_json else SentencePieceCounter(content)
        for batch in batches:
            texts = batch.column(2).to_pylist()
            lengths = [n for a, b in by_size(texts) for n in encoder.encode(texts[a:b])]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(lengths, pa.int64())],
                                             names=["id", "n_bytes", "n_tokens"])
        if is_json:
            encoder.forget()
    return count


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int = 2048,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token count of every whole text: (id, n_bytes, n_tokens, over_limit).

    ``tokenizer_file`` is a ``.json`` file of the tokenizers library or a ``.model`` file of
    sentencepiece; its content travels with the job, so executors need no copy.  No begin,
    end or padding tokens are counted and nothing is truncated.  A null text counts as
    empty and has no tokens.  Every row gives one row, repeated ids included.  Other
    columns are not read.
    """
    ship_code(docs.sparkSession)
    with open(tokenizer_file, "rb") as file:
        content = file.read()
    id_type = docs.schema[id_col].dataType
    schema = T.StructType([T.StructField("id", id_type), T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    return (rows.mapInArrow(_counter(content, tokenizer_file.endswith(".json")), schema)
            .select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))


def document_token_counts(spark, base: str) -> DataFrame:
    """Token counts of every document, with those over 2,048 tokens marked."""
    return token_counts(spark.read.parquet(f"{base}/documents.parquet"), tokenizer_path(WORD_TOKENIZER))
