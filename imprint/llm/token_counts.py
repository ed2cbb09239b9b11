"""Token counts of whole texts, equal to those of the tokenizer's own encoder.

A huge document is encoded in overlapping chunks. Tokens near a chunk's edge may
differ from those of the whole text, so two chunks are joined at a boundary that
both have and that is stable by proof: a space after another character, which no
piece of the vocabulary crosses, so no merge on one side can depend on the other.
If the overlap holds no such boundary it is doubled, at last up to the end of the text.

The same proof makes shorter documents cheap: they fall apart into stretches between
stable boundaries, and each distinct stretch of a batch is encoded once.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from imprint.llm import words
from imprint.llm.pieces import RAW, ship

HUGE = 1 << 16  # bytes
CHUNK = 1 << 14  # characters
OVERLAP = 256


class Encoder(NamedTuple):
    model: sentencepiece.SentencePieceProcessor
    widths: np.ndarray  # characters that each piece stands for


@lru_cache(maxsize=4)
def encoder(model_file: str) -> Encoder:
    """Load a SentencePiece model and prove that spaces after other characters are stable."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    widths = np.zeros(model.get_piece_size(), np.int64)
    for i in range(len(widths)):
        piece = model.id_to_piece(i)
        if "▁" in piece.lstrip("▁"):
            raise ValueError(f"piece {piece!r} crosses a word boundary; such vocabularies aren't supported")
        widths[i] = not 0x80 <= int(piece[3:5], 16) < 0xC0 if model.is_byte(i) else len(piece)
    return Encoder(model, widths)


def chunk_boundaries(enc: Encoder, text: str, start: int, end: int) -> np.ndarray:
    """Where the tokens of text[start:end] begin, and where the last one ends."""
    ids = enc.model.encode(text[start:end])
    return start - 1 + np.concatenate(([0], np.cumsum(enc.widths[ids])))


def stable(text: str, at: int) -> bool:
    return text[at] == " " and text[at - 1] not in " ▁"


def count_in_chunks(enc: Encoder, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """The number of tokens of a whole text, from overlapping chunks."""
    total, start, joined = 0, 0, -1  # tokens before ``joined`` are counted
    while True:
        stop, width = start + chunk, overlap
        while True:
            end = min(stop + width, len(text))
            here = chunk_boundaries(enc, text, start, end)
            here = here[:-1][here[:-1] >= joined]
            if end == len(text):
                return total + len(here)
            after = chunk_boundaries(enc, text, stop, min(stop + chunk + overlap, len(text)))
            common = np.intersect1d(here, after)
            common = [p for p in common if stop < p < end and stable(text, p)]
            if common:
                break
            width *= 2
        total += int((here < common[0]).sum())
        start, joined = stop, common[0]


def stretch_counts(enc: Encoder, column: pa.Array) -> np.ndarray:
    """Tokens per text, with each distinct stretch between stable boundaries encoded once."""
    data, offsets = words.text_bytes(column)
    if not len(data):
        return np.zeros(len(column), np.int64)
    begin = np.zeros(len(data) + 1, bool)
    begin[1:-1] = (data[1:] == 32) & (data[:-1] != 32)
    mark = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x96) & (data[2:] == 0x81)) + 3
    begin[mark] = False
    begin[offsets] = True
    bounds = np.flatnonzero(begin)
    starts, ends = bounds[:-1], bounds[1:]
    sums = words.prefix_sums(RAW[data])
    first = np.isin(starts, offsets)
    from_space = starts + (~first)  # the encoder puts the first space back
    hashes = (sums[ends] - sums[from_space]) * words.powers(words.INVERSE, len(sums))[from_space]
    _, example, kind = np.unique(hashes, return_index=True, return_inverse=True)
    raw = data.tobytes()
    texts = [raw[a:b].decode() for a, b in zip(from_space[example].tolist(), ends[example].tolist(), strict=True)]
    counts = np.array([len(ids) or 1 for ids in enc.model.encode(texts, num_threads=1)])  # a lone space is one token
    text = np.searchsorted(offsets, starts, side="right") - 1
    return np.bincount(text, counts[kind], minlength=len(column)).astype(np.int64)


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row its id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens).

    Whole texts are counted, without begin, end or other added tokens. Null and empty
    texts have none. Rows are judged one by one, so repeated ids stay; other columns
    are ignored.
    """
    name = ship(docs.sparkSession, model_file)

    def rows(batches):
        enc = encoder(SparkFiles.get(name))
        for batch in words.text_blocks(batches):
            texts = batch.column("text")
            n_bytes = np.diff(words.text_bytes(texts)[1])
            huge = n_bytes > HUGE
            counts = stretch_counts(enc, pa.array([None if h else t for h, t in zip(huge, texts.to_pylist(), strict=True)], pa.string()) if huge.any() else texts)
            for i in np.flatnonzero(huge):
                counts[i] = count_in_chunks(enc, texts[int(i)].as_py())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n_bytes), pa.array(counts), pa.array(counts > limit)],
                                             ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(rows, "doc_id long, n_bytes long, n_tokens long, over_limit boolean").withColumnRenamed("doc_id", id_col)
