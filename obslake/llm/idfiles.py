"""Files of token ids under one canonical, length-limited Huffman code.

Counts of all ids over the whole corpus give the code lengths; lengths alone fix the code, so each file carries them
and can be read without any other. Documents stand in ascending order of their id, each on a byte boundary, with the
bit offset of every 256th id. Stretches between these checkpoints decode independently, so a reader decodes all of a
file's stretches side by side with one table look-up per id.

Defined results for odd input: a null or empty document holds its end id alone; documents with equal ids stand next to
each other; an empty table gives no file.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obslake.llm.staging import new_folder, read_file, staged, write_file
from obslake.llm.tokens import END_ID, encoder, tokenizer_path

#: Longest code in bits; decoding uses a table of 2 to this power.
MOST_BITS = 20
STRETCH = 256
#: Files are closed once they hold this many bytes of ids before coding.
FILE_BYTES = 8_000_000
MAGIC = b"IDHUFF01"


def code_lengths(counts: np.ndarray, most_bits: int = MOST_BITS) -> np.ndarray:
    """Code length of every id (0 for ids that never occur), optimal among codes of at most `most_bits` bits.

    Package-merge: pairs of the cheapest packages of one level join the ids as packages of the next; an id's length is
    the number of chosen packages that hold it.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), dtype=np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 2**most_bits:
        raise ValueError(f"{len(used)} ids do not fit codes of {most_bits} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.float64)
    levels, packages = [], np.zeros(0)
    for _ in range(most_bits):
        merged = np.concatenate([weights, packages])
        by_weight = np.argsort(merged, kind="stable")
        levels.append(by_weight < len(weights))  # which places hold a single id
        merged = merged[by_weight]
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
    chosen = 2 * len(weights) - 2
    for single in reversed(levels):
        ids = int(single[:chosen].sum())
        lengths[order[:ids]] += 1
        chosen = 2 * (chosen - ids)
    return lengths


def canonical(lengths: np.ndarray) -> np.ndarray:
    """Code of every id: codes count upward by length, then by id."""
    codes = np.zeros(len(lengths), dtype=np.uint64)
    order = np.flatnonzero(lengths)
    order = order[np.argsort(lengths[order], kind="stable")]
    if len(order):
        width = int(lengths.max())
        room = np.uint64(1) << (width - lengths[order]).astype(np.uint64)
        first = np.cumsum(room) - room
        codes[order] = first >> (width - lengths[order]).astype(np.uint64)
    return codes


def pack(ids: np.ndarray, n_tokens: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Code bits of documents in a row, each on a byte boundary; `n_tokens` has the ids of each, at least one.

    Also returns the first byte of each document and the bit offset of every `STRETCH`th id of each.
    """
    size = lengths[ids].astype(np.int64)
    first = np.cumsum(n_tokens) - n_tokens
    n_bytes = (np.add.reduceat(size, first) + 7) >> 3
    byte = np.cumsum(n_bytes) - n_bytes
    starts = np.cumsum(size) - size
    starts += np.repeat(8 * byte - starts[first], n_tokens)
    word, shift = starts >> 5, (64 - (starts & 31) - size).astype(np.uint64)
    value = codes[ids] << shift  # an id's bits lie in at most two words of 32
    out = np.zeros(int(n_bytes.sum() >> 2) + 2, dtype=np.uint64)
    begins = np.flatnonzero(np.diff(word, prepend=-1))
    out[word[begins]] += np.add.reduceat(value >> np.uint64(32), begins)
    out[word[begins] + 1] += np.add.reduceat(value & np.uint64(0xFFFFFFFF), begins)
    checkpoint = (np.arange(len(ids)) - np.repeat(first, n_tokens)) % STRETCH == 0
    return out.astype(">u4").tobytes()[: int(n_bytes.sum())], byte, starts[checkpoint]


def decoding_table(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Id and code length for every value of the next `width` bits."""
    width = max(int(lengths.max(initial=0)), 1)
    order = np.flatnonzero(lengths)
    order = order[np.argsort(lengths[order], kind="stable")]
    room = 1 << (width - lengths[order].astype(np.int64))
    ids = np.zeros(1 << width, dtype=np.uint32)
    ids[: room.sum()] = np.repeat(order, room)
    return ids, lengths[ids].astype(np.int64), width


def unpack(data: bytes, starts: np.ndarray, sizes: np.ndarray, table: tuple[np.ndarray, np.ndarray, int]) -> np.ndarray:
    """Ids of all stretches in a row; stretch i begins at bit `starts[i]` and has `sizes[i]` ids."""
    ids, length, width = table
    raw = np.frombuffer(data + bytes(8), dtype=np.uint8)
    window = (raw[:-3].astype(np.uint32) << 24) | (raw[1:-2].astype(np.uint32) << 16) | (raw[2:-1].astype(np.uint32) << 8) | raw[3:]
    place = np.cumsum(sizes) - sizes
    out = np.zeros(int(sizes.sum()), dtype=np.uint32)
    order = np.argsort(-sizes, kind="stable")
    at, place = starts[order].astype(np.int64), place[order]
    active = np.searchsorted(-sizes[order], -np.arange(int(sizes.max(initial=0))), side="left")
    for step, n in enumerate(active):
        bits = (window[at[:n] >> 3] << (at[:n] & 7).astype(np.uint32)) >> np.uint32(32 - width)
        out[place[:n] + step] = ids[bits]
        at[:n] += length[bits]
    return out


def tokenized(documents: DataFrame, tokenizer: str | None = None, id_type: str = "<u4") -> DataFrame:
    """`doc_id` and `ids`: the ids of the whole text and the end id, as integers of `id_type` in a row."""
    path = tokenizer or tokenizer_path()

    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series([np.append(ids, END_ID).astype(id_type).tobytes() for ids in encoder(path).encode(texts)], dtype=object)

    return documents.select("doc_id", F.pandas_udf(encode, "binary")("text").alias("ids"))


def id_counts(rows: DataFrame, id_type: str = "<u4") -> np.ndarray:
    """How often each id occurs in all documents; as long as the largest id asks for."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            for at in range(0, len(batch), 500):
                found = np.bincount(np.frombuffer(b"".join(batch["ids"].iloc[at : at + 500]), dtype=id_type))
                if len(found) > len(total):
                    total = np.pad(total, (0, len(found) - len(total)))
                total[: len(found)] += found
        used = np.flatnonzero(total)
        yield pd.DataFrame({"id": used, "n": total[used]})

    counts = rows.select("ids").mapInPandas(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(int(counts["id"].max()) + 1 if len(counts) else 0, dtype=np.int64)
    total[counts["id"]] = counts["n"]
    return total


def _layout(n_docs: int, n_stretches: int) -> np.dtype:
    return np.dtype([("doc_id", "<i8", n_docs), ("n_tokens", "<u8", n_docs), ("byte", "<u8", n_docs), ("bit", "<u8", n_stretches)])


def write_files(rows: DataFrame, folder: str, counts: np.ndarray, id_type: str = "<u4") -> DataFrame:
    """Write `doc_id` and `ids` as id files under `folder` in ascending order of `doc_id`; one row per file.

    The rows returned (`file`, `part`, `turn`, `n_tokens`) are computed once the result is used.
    """
    lengths = code_lengths(counts)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        codes, part = canonical(lengths), TaskContext.get().partitionId()
        doc_ids: list[int] = []
        held: list[bytes] = []
        size = turn = 0

        def close() -> pd.DataFrame:
            path = f"{folder}/part-{part:06d}-{turn:04d}.ids"
            n_tokens = np.array([len(x) for x in held]) // np.dtype(id_type).itemsize
            data, byte, bits = pack(np.frombuffer(b"".join(held), dtype=id_type), n_tokens, lengths, codes)
            head = np.zeros(1, dtype=_layout(len(held), len(bits)))
            head["doc_id"], head["n_tokens"], head["byte"], head["bit"] = doc_ids, n_tokens, byte, bits
            sizes = np.array([len(lengths), len(held), len(bits)], dtype="<u8")
            write_file(path, [MAGIC, sizes.tobytes(), lengths.tobytes(), head.tobytes(), data])
            return pd.DataFrame({"file": [path], "part": [part], "turn": [turn], "n_tokens": [n_tokens.sum()]})

        for batch in batches:
            for doc_id, raw in batch.itertuples(index=False):
                doc_ids.append(doc_id)
                held.append(raw)
                size += len(raw)
                if size >= FILE_BYTES:
                    yield close()
                    doc_ids, held, size, turn = [], [], 0, turn + 1
        if held:
            yield close()

    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(partitions, "doc_id").sortWithinPartitions("doc_id").select("doc_id", "ids")
    return ordered.mapInPandas(write, "file string, part long, turn long, n_tokens long")


def read_ids(raw: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """Documents of an id file in order, each with its ids."""
    if raw[:8] != MAGIC:
        raise ValueError("not an id file")
    n_ids, n_docs, n_stretches = (int(n) for n in np.frombuffer(raw, "<u8", 3, 8))
    lengths = np.frombuffer(raw, np.uint8, n_ids, 32)
    head = np.frombuffer(raw, _layout(n_docs, n_stretches), 1, 32 + n_ids)[0]
    data = raw[32 + n_ids + head.dtype.itemsize :]
    n_tokens = np.atleast_1d(head["n_tokens"]).astype(np.int64)
    per_doc = -(-n_tokens // STRETCH)
    last = np.cumsum(per_doc) - 1
    sizes = np.full(n_stretches, STRETCH, dtype=np.int64)
    sizes[last] = n_tokens - (per_doc - 1) * STRETCH
    table, bits = decoding_table(lengths), np.atleast_1d(head["bit"])
    first, ends = last - per_doc + 1, np.cumsum(n_tokens)
    # some thousand stretches at a time bound the memory and keep the look-ups in cache
    group = np.unique(np.r_[0, np.searchsorted(last, np.arange(1, n_stretches // 8192 + 1) * 8192), n_docs])
    for a, b in zip(group[:-1], group[1:], strict=True):
        span = slice(first[a], last[b - 1] + 1)
        ids = unpack(data, bits[span], sizes[span], table)
        base = ends[a] - n_tokens[a]
        for n in range(a, b):
            yield int(np.atleast_1d(head["doc_id"])[n]), ids[ends[n] - n_tokens[n] - base : ends[n] - base]


def read_documents(files: DataFrame) -> DataFrame:
    """One row per document of the files: `doc_id`, `start` (ids of all documents before it), `n_tokens`, `ids_crc32`."""
    before = F.sum("n_tokens").over(Window.orderBy("part", "turn").rowsBetween(Window.unboundedPreceding, -1))
    numbered = files.select("file", F.coalesce(before, F.lit(0)).alias("start"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, start in batch.itertuples(index=False):
                rows = []
                for doc_id, ids in read_ids(read_file(file)):
                    rows.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                    start += len(ids)
                yield pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids_crc32"])

    tasks = files.sparkSession.sparkContext.defaultParallelism * 4
    return numbered.repartition(tasks, "file").mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def stored(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Encode all documents, write them as id files in a new shared folder and read them back."""
    path = tokenizer or tokenizer_path()
    id_type = "<u2" if len(encoder(path).ends_word) <= 2**16 else "<u4"
    rows = staged(tokenized(documents, path, id_type), "token-ids")
    folder = new_folder(documents.sparkSession, "id-files")
    return read_documents(staged(write_files(rows, folder, id_counts(rows, id_type), id_type), "id-files-written"))
