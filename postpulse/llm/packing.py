"""Sum-of-squares packing of tokenised documents into fixed-length training sequences."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.llm.shipping import ship_code
from postpulse.llm.tokens import _piece_encoder, by_size, tokenizer_path
from postpulse.operators.materialize import cut

BYTE_TOKENIZER = "byte_bpe_50k.json"
SHARD_ROWS = 2_500
#: Sequences less full than this are opened and packed again with those of other shards.
FULL_ENOUGH = 0.98
MOST_ROUNDS = 16
END_OF_TEXT = (0).to_bytes(4, "little")


def _cutter(content: bytes, size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _piece_encoder(content, True)
        for batch in batches:
            texts, rows, made = batch.column(1).to_pylist(), [], []
            for a, b in by_size(texts):
                for row, ids in enumerate(encoder.encode(texts[a:b]), a):
                    ids += END_OF_TEXT
                    n = len(ids) // 4
                    edges = [0, *range(n % size or size, n + 1, size)] if n > size else [0, n]
                    for piece, (start, end) in enumerate(zip(edges, edges[1:], strict=False)):
                        rows.append(row)
                        made.append((piece, start, end - start, zlib.crc32(ids[4 * start:4 * end])))
            columns = [pa.array(c, t) for c, t in zip(zip(*made, strict=True) if made else [[]] * 4,
                                                      (pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), *columns],
                                             names=["id", "piece", "start", "length", "ids_crc32"])
        encoder.forget()
    return pieces


def token_pieces(docs: DataFrame, tokenizer_file: str, size: int = 2048,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's ids and an end mark (id 0), cut into pieces of at most ``size`` tokens.

    Only longer documents are cut; their first piece takes what is left over, so all the
    others are full.  A null text is empty: one piece that holds the end mark.
    Returns (id, piece, start, length, ids_crc32).
    """
    ship_code(docs.sparkSession)
    with open(tokenizer_file, "rb") as file:
        content = file.read()
    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("piece", T.IntegerType()),
                           *(T.StructField(c, T.LongType()) for c in ("start", "length", "ids_crc32"))])
    return docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).mapInArrow(_cutter(content, size), schema)


def sum_of_squares(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Place lengths one by one; returns each one's bin number and offset in it.

    With N(g) open bins of gap g, an item goes where the sum of N(g)^2 becomes smallest:
    into an open bin or a new one.  Ties go to the tightest gap.
    """
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    count, open_bins, made = np.zeros(size + 1, np.int64), [[] for _ in range(size + 1)], 0
    for i, n in enumerate(lengths):
        # Taking a bin of gap g lowers the sum by 2 N(g) - 1; leaving gap g - n raises it by 2 N(g - n) + 1.
        change = 2 * (count[:size + 1 - n] - count[n:]) + 2
        change[0] = 1 - 2 * count[n]
        change[count[n:] == 0] = np.iinfo(np.int64).max
        change[size - n] = 2 * count[size - n] + 1 if n < size else 0
        gap = int(np.argmin(change)) + n
        if gap == size:
            bin_, made = made, made + 1
        else:
            bin_ = open_bins[gap].pop()
            count[gap] -= 1
        bins[i], offsets[i] = bin_, size - gap
        if gap > n:
            open_bins[gap - n].append(bin_)
            count[gap - n] += 1
    return bins, offsets


def pack(pieces: DataFrame, size: int = 2048, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Assign pieces (with a ``length`` from 1 to ``size``) to sequences of at most ``size`` tokens.

    Full pieces fill a sequence each.  The others are dealt by hash into shards of about
    ``shard_rows`` rows, which are packed side by side from the longest piece to the shortest.
    Sequences that a shard leaves part-filled are opened and packed again, together with those of
    other shards, until one shard holds them all: the loss does not grow with the input.
    Adds ``sequence_id`` and ``offset``; each sequence is filled without gaps from 0.
    Rows that are equal are packed as separate pieces.
    """
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType()), T.StructField("_open", T.BooleanType())])

    def placed(rows: DataFrame, shards: int, turn: int) -> DataFrame:
        def place(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values("length", ascending=False, kind="stable").drop(columns="_shard")
            lengths = rows["length"].to_numpy()
            bins, offsets = sum_of_squares(lengths, size)
            part_filled = np.bincount(bins, lengths)[bins] < FULL_ENOUGH * size
            return rows.assign(sequence_id=(bins * shards + int(key[0])) * MOST_ROUNDS + turn, offset=offsets, _open=part_filled)
        return rows.withColumn("_shard", F.pmod(F.xxhash64("id", "piece", F.lit(turn)), F.lit(shards))).groupBy("_shard").applyInPandas(place, schema)

    full = pieces.filter(F.col("length") == size)
    done = full.withColumn("sequence_id", -1 - F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long"))
    rest = pieces.filter(F.col("length") < size)
    count = rest.count()
    for turn in range(MOST_ROUNDS):
        shards = max(1, -(-count // shard_rows))
        if shards == 1:
            return done.unionByName(placed(rest, 1, turn).drop("_open"))
        packed = cut(placed(rest, shards, turn))
        left = packed.filter("_open").count()
        if 2 * left > count or turn == MOST_ROUNDS - 1:  # too few short pieces to fill the gaps: packing again gains little
            return done.unionByName(packed.drop("_open"))
        done = done.unionByName(packed.filter(~F.col("_open")).drop("_open"))
        rest, count = packed.filter("_open").select(pieces.columns), left


def pack_texts(docs: DataFrame, tokenizer_file: str, size: int = 2048) -> DataFrame:
    """Tokenise, cut and pack documents (doc_id, text); one row per piece.

    The pieces are written once to the shared folder, so no text is tokenised twice.
    Returns (doc_id, piece, start, length, ids_crc32, sequence_id, offset).
    """
    return pack(cut(token_pieces(docs, tokenizer_file, size)), size).withColumnRenamed("id", "doc_id")


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return pack_texts(spark.read.parquet(f"{base}/documents.parquet"), tokenizer_path(BYTE_TOKENIZER))
