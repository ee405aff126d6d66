"""Byte-level BPE encoding and decoding of a whole corpus.

Documents are dealt to blocks and cut into words at spaces, where no token can reach across. Each block names
its distinct words once, each distinct word of the corpus is encoded once, and the ids return to the blocks that use
it, where every document's ids are put together by word position. Only distinct words are shuffled, not every
occurrence, and texts, words and ids travel in compressed packs. Decoding looks ids up in the token table, whose size is fixed by the vocabulary.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import packed, table

# How texts are split before BPE.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_BYTES = 12 * 1024 * 1024  # text per block
LEAST_BUCKETS = 64  # groups of words that are encoded together
DECODE_ROWS = 500  # texts decoded at a time
KNOWN_WORDS = 500_000  # encoded words that a task remembers at most


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: a base64 token and its id per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def rank_file(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def split_words(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """The words of all texts in order, and the position of each text's first word (and the end).

    A word begins at the start of a text, or at a space after a character that is no white space. The split
    pattern never matches across such a place, so words can be encoded apart. A space after one of the rarer
    three-byte characters that might be white space is left inside its word, which is as right.
    """
    offsets = np.frombuffer(texts.buffers()[1], "<i4")[texts.offset:texts.offset + len(texts) + 1]
    body = np.frombuffer(texts.buffers()[2] or b"", "u1")[offsets[0]:offsets[-1]]
    starts = offsets - offsets[0]
    at = np.flatnonzero(body == 0x20)
    # Bytes before the space, read only as far as they belong to one character of the same text.
    before, second, third = body[at - 1], body[at - 2], body[at - 3]
    narrow_space = (second == 0xC2) & ((before == 0x85) | (before == 0xA0))
    maybe_wide_space = (second >= 0x80) & (second < 0xC0) & (third >= 0xE1) & (third <= 0xE3)
    at = at[(before > 0x20) & ((before < 0x80) | ~(narrow_space | maybe_wide_space))]
    begins = np.zeros(len(body) + 1, bool)
    begins[at] = begins[starts] = True
    cuts = np.flatnonzero(begins[:-1])
    bounds = np.append(cuts, len(body)).astype("<i4")
    words = pa.StringArray.from_buffers(len(cuts), pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(body)))
    return words, np.searchsorted(cuts, starts)


def _pack(table: pa.Table | pa.RecordBatch) -> bytes:
    """A table as one compressed value, which is what gets shuffled."""
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write(table)
    return out.getvalue().to_pybytes()


def _unpack(packs: pa.ChunkedArray) -> pa.Table:
    return pa.concat_tables(pa.ipc.open_stream(pack.as_buffer()).read_all() for pack in packs)


def _whole(column: pa.ChunkedArray) -> pa.Array:
    joined = column.combine_chunks()
    return joined.chunk(0) if isinstance(joined, pa.ChunkedArray) else joined


def vocabulary(words: pa.StringArray, buckets: int) -> tuple[pa.StringArray, np.ndarray]:
    """The distinct words by bucket and then by bytes, and the number of words in each bucket.

    The order depends on the words alone, so ids can return without the words that they belong to.
    """
    distinct = pc.unique(words)
    distinct = distinct.take(pc.sort_indices(distinct))
    bucket = np.array([crc32(w) % buckets for w in distinct.cast(pa.binary()).to_pylist()], "i8")
    return distinct.take(pa.array(np.argsort(bucket, kind="stable"))), np.bincount(bucket, minlength=buckets)


def encode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``row`` (the input row) and ``ids``: each text's token ids as little-endian unsigned 32-bit integers.

    NULL and empty texts have no ids. Special tokens are ordinary text. Repeated rows are encoded each time.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # fixed by the vocabulary file
    text = F.coalesce("text", F.lit(""))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    buckets = max(LEAST_BUCKETS, blocks // 8)
    keep = docs.drop("text")

    def pack_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each block's rows of a batch as one pack."""
        for batch in batches:
            order = np.argsort(batch["block"].to_numpy(), kind="stable")
            found, starts = np.unique(batch["block"].to_numpy()[order], return_index=True)
            rows = batch.select(["row", "text"]).take(pa.array(order))
            for block, start, end in zip(found, starts, [*starts[1:], len(order)], strict=True):
                yield pa.record_batch({"block": pa.array([block], pa.int64()),
                                       "texts": pa.array([_pack(rows.slice(start, end - start))], pa.binary())})

    def distinct_words(block: pa.Table) -> pa.Table:
        """A block's distinct words, one pack for each bucket that has any."""
        words, counts = vocabulary(split_words(_whole(_unpack(block["texts"])["text"]))[0], buckets)
        ends = np.cumsum(counts)
        used = np.flatnonzero(counts)
        packs = [_pack(pa.table({"word": words.slice(ends[b] - counts[b], counts[b])})) for b in used]
        return pa.table({"block": pa.array([block["block"][0].as_py()] * len(used), pa.int64()),
                         "bucket": pa.array(used, pa.int64()), "words": pa.array(packs, pa.binary())})

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Encode each distinct word once for all blocks that use it: the words' id counts, then their ids."""
        import tiktoken

        bpe = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=shared.value, special_tokens={})
        known, last = {}, None
        for batch in batches:
            for block, bucket, pack in zip(*batch.columns, strict=True):
                # Buckets share no words. Within a very large one, a word may be encoded again.
                if bucket != last or len(known) > KNOWN_WORDS:
                    known.clear()
                last = bucket
                found = []
                for word in pa.ipc.open_stream(pack.as_buffer()).read_all()["word"].to_pylist():
                    ids = known.get(word)
                    if ids is None:
                        ids = known[word] = tuple(bpe.encode_ordinary(word))
                    found.append(ids)
                coded = np.fromiter(chain(map(len, found), chain.from_iterable(found)), "u4")
                yield pa.record_batch({"block": pa.array([block.as_py()], pa.int64()),
                                       "bucket": pa.array([bucket.as_py()], pa.int64()),
                                       "ids": pa.array([_pack(pa.table({"id": coded}))], pa.binary())})

    def assemble(block: pa.Table, coded: pa.Table) -> pa.Table:
        """Put each document's ids together by word position."""
        texts = _unpack(block["texts"])
        words, first = split_words(_whole(texts["text"]))
        distinct, counts = vocabulary(words, buckets)
        coded = coded.sort_by("bucket")
        parts = [(_unpack([pack])["id"].to_numpy(), counts[b]) for b, pack in zip(coded["bucket"].to_numpy(), coded["ids"])]
        lengths = np.concatenate([np.empty(0, "u4"), *[p[:n] for p, n in parts]]).astype("i4")
        ids = np.concatenate([np.empty(0, "u4"), *[p[n:] for p, n in parts]])
        starts = np.cumsum(lengths, dtype="i4") - lengths
        used = pc.index_in(words, value_set=distinct).to_numpy(zero_copy_only=False)
        del words, distinct, parts
        ends = np.concatenate([np.zeros(1, "i4"), np.cumsum(lengths[used], dtype="i4")])
        # The i-th id of a word lies i places after the word's first id in the vocabulary.
        place = np.repeat(starts[used] - ends[:-1], lengths[used])
        place += np.arange(len(place), dtype="i4")
        joined = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(texts), [
            None, pa.py_buffer(ends[first].astype("<i8") * 4), pa.py_buffer(ids[place])])
        return pa.table({"row": texts["row"], "ids": joined.cast(pa.binary())})

    dealt = (docs.select(packed(keep), text.alias("text"),
                         F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns]), F.lit(blocks)).alias("block"))
             .mapInArrow(pack_texts, "block long, texts binary").repartition("block"))
    used = dealt.groupBy("block").applyInArrow(distinct_words, "block long, bucket long, words binary")
    coded = used.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(encode_words, "block long, bucket long, ids binary")
    row = docs.select(packed(keep)).schema["row"].dataType.simpleString()
    return dealt.groupBy("block").cogroup(coded.groupBy("block")).applyInArrow(assemble, f"row {row}, ids binary")


def decode(coded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``decoded``: the bytes that each row's ``ids`` stand for."""
    shared = coded.sparkSession.sparkContext.broadcast(ranks)
    out = coded.schema.simpleString()[len("struct<"):-1]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = [b""] * (max(shared.value.values()) + 1)
        for token, rank in shared.value.items():
            tokens[rank] = token
        tokens = pa.array(tokens, pa.large_binary())
        for batch in (whole.slice(at, DECODE_ROWS) for whole in batches for at in range(0, whole.num_rows, DECODE_ROWS)):
            ids = batch["ids"]
            bounds = np.frombuffer(ids.buffers()[1], "<i4")[ids.offset:ids.offset + len(ids) + 1] // 4
            used = np.frombuffer(ids.buffers()[2] or b"", "<u4")[bounds[0]:bounds[-1]]
            found = tokens.take(pa.array(used))
            ends = np.frombuffer(found.buffers()[1], "<i8")[found.offset:][bounds - bounds[0]]
            decoded = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids), [
                None, pa.py_buffer(np.ascontiguousarray(ends)), found.buffers()[2] or pa.py_buffer(b"")])
            yield pa.RecordBatch.from_arrays([*batch.columns, decoded.cast(pa.binary())], [*batch.schema.names, "decoded"])

    return coded.mapInArrow(look_up, f"{out},decoded:binary")


def encode_documents(spark, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them."""
    ranks = read_ranks(rank_file(tokenizer_dir))
    coded = decode(encode(table(spark, folder, "documents").select("doc_id", "text"), ranks), ranks)
    return coded.select("row.doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
