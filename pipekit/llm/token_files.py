"""Token ids of a corpus in compressed binary segments.

Documents are tokenized in ascending id order and their ids written as segments of a few million ids.
A segment holds one static frequency table and independent blocks that all use it. Within a block, ids
are dealt in turn to many range asymmetric numeral system coders which advance together, so both
directions run as vector operations. A block starts with the coders' states and the checksum of its ids:
a reader can start at any block and decode blocks in parallel.

Segments are rows of a Parquet table (column ``payload``), which gives them an atomic commit, any file
system Spark can reach, and a safe repeat of lost tasks. Layout of a payload, little-endian:

    u32 blocks, u32 symbols, then for every symbol: u32 id, u32 frequency (sum 2**20)
    for every block: u32 ids, u32 coders, u32 words, u32 crc32 of the ids as u32   <- the checkpoints
    for every block: u64 state of each coder, u32 words of the shared stream
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pipekit.llm.words import text_slices
from pipekit.operators.joins import broadcast_if_small
from pipekit.session import read_table, work_dir

END_ID = 2
SCALE_BITS = 20
LEAST_STATE = np.uint64(1 << 31)
CODERS = 2048
BLOCK_IDS = 1 << 19
SEGMENT_IDS = 1 << 22
SLICE_BYTES = 1 << 23
PORTION_CHARACTERS = 1 << 18
CACHE_BYTES = 48 << 20

_WORD_BITS, _SCALE = np.uint64(32), np.uint64(SCALE_BITS)
_UNIT = re.compile(r"(?: ?[^ ]+| +(?!\S))(?: +(?!\S)[^ ]*)*")
_INNER_SPACES = re.compile(r" \s")


def frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale symbol counts (all above 0) to sum to 2**20 with every symbol at 1 or more."""
    room = 1 << SCALE_BITS
    if len(counts) > room // 2:
        raise ValueError(f"{len(counts)} different ids are too many for one segment")
    scaled = np.maximum(1, counts * (room / counts.sum())).astype(np.int64)
    excess = int(scaled.sum()) - room
    order = np.argsort(-scaled, kind="stable")
    if excess < 0:
        scaled[order[0]] -= excess
    for k in order if excess > 0 else ():
        taken = min(excess, int(scaled[k]) // 2)
        scaled[k] -= taken
        excess -= taken
        if not excess:
            break
    return scaled.astype(np.uint64)


def _encode_block(symbols: np.ndarray, freq: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Final states and shared word stream of one block of symbol numbers."""
    coders = min(CODERS, max(1, len(symbols) // 64))
    states, words = np.full(coders, LEAST_STATE), []
    for start in range((len(symbols) - 1) // coders * coders, -1, -coders):
        own = symbols[start:start + coders]
        f, x = freq[own], states[:len(own)]
        full = x >= (f << np.uint64(63 - SCALE_BITS))
        words.append((x[full] & np.uint64(0xFFFFFFFF)).astype("<u4"))
        x = np.where(full, x >> _WORD_BITS, x)
        high = x // f
        states[:len(own)] = (high << _SCALE) + (x - high * f) + first[own]
    return states, np.concatenate(words[::-1])


def _decode_block(states: np.ndarray, words: np.ndarray, n: int, freq: np.ndarray, first: np.ndarray,
                  symbol_at: np.ndarray) -> np.ndarray:
    states, words, at = states.copy(), words.astype(np.uint64), 0
    out = np.empty(n, dtype=np.int64)
    for start in range(0, n, len(states)):
        x = states[:min(len(states), n - start)]
        slot = x & np.uint64((1 << SCALE_BITS) - 1)
        own = symbol_at[slot]
        out[start:start + len(x)] = own
        x = freq[own] * (x >> _SCALE) + slot - first[own]
        low = np.flatnonzero(x < LEAST_STATE)
        x[low] = (x[low] << _WORD_BITS) | words[at:at + len(low)]
        at += len(low)
        states[:len(x)] = x
    return out


def encode_segment(ids: np.ndarray) -> bytes:
    """Payload of a segment of non-negative ids below 2**32."""
    used, counts = np.unique(ids, return_counts=True)
    freq = frequencies(counts) if len(used) else np.zeros(0, np.uint64)
    first = np.cumsum(freq, dtype=np.uint64) - freq
    heads, bodies = [], []
    for start in range(0, len(ids), BLOCK_IDS):
        own = ids[start:start + BLOCK_IDS]
        states, words = _encode_block(np.searchsorted(used, own), freq, first)
        heads.append((len(own), len(states), len(words), zlib.crc32(own.astype("<u4"))))
        bodies += [states.astype("<u8").tobytes(), words.tobytes()]
    return b"".join([np.array([len(heads), len(used)], "<u4").tobytes(),
                     np.stack([used, freq], axis=1).astype("<u4").tobytes(), np.array(heads, "<u4").tobytes(), *bodies])


def decode_segment(payload: bytes) -> np.ndarray:
    """The ids of a payload; raises ValueError when a block fails its checksum."""
    blocks, symbols = np.frombuffer(payload, "<u4", 2).tolist()
    used, freq = np.frombuffer(payload, "<u4", 2 * symbols, 8).reshape(-1, 2).T
    freq = freq.astype(np.uint64)
    first = np.cumsum(freq, dtype=np.uint64) - freq
    symbol_at = np.repeat(np.arange(symbols, dtype=np.int32), freq.astype(np.int64))
    at = 8 + 8 * symbols
    heads = np.frombuffer(payload, "<u4", 4 * blocks, at).reshape(-1, 4).tolist()
    at += 16 * blocks
    out = [np.zeros(0, "<u4")]
    for k, (n, coders, words, crc) in enumerate(heads):
        states = np.frombuffer(payload, "<u8", coders, at)
        stream = np.frombuffer(payload, "<u4", words, at + 8 * coders)
        at += 8 * coders + 4 * words
        ids = used[_decode_block(states, stream, n, freq, first, symbol_at)].astype("<u4")
        if zlib.crc32(ids) != crc:
            raise ValueError(f"block {k} of the segment is damaged")
        out.append(ids)
    return np.concatenate(out)


class _IdTable:
    """Token ids of distinct strings, each encoded when it is first met.

    Strings and ids are held as two Arrow columns. Once they take ``capacity`` bytes the table starts afresh,
    which bounds its memory and changes no result.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], capacity: int = CACHE_BYTES):
        self._encode, self._capacity = encode, capacity
        self._clear()

    def _clear(self) -> None:
        self._strings, self._ids = pa.array([], pa.large_string()), pa.array([], pa.large_list(pa.uint32()))

    def __call__(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``strings`` end to end, and where those of each begin and the last end."""
        if self._strings.nbytes + self._ids.nbytes > self._capacity:
            self._clear()
        coded = strings.dictionary_encode()
        at = pc.index_in(coded.dictionary, value_set=self._strings)
        if at.null_count:
            new = at.is_null()
            places = len(self._strings) - 1 + np.cumsum(new.to_numpy(zero_copy_only=False))
            self._add(coded.dictionary.filter(new))
            at = pc.if_else(new, pa.array(places, pa.int32()), at)
        found = self._ids.take(at.take(coded.indices))
        offsets = found.offsets.to_numpy()
        return found.values.to_numpy(), offsets

    def _add(self, new: pa.Array) -> None:
        """Encode ``new`` in portions, since the tokenizer keeps some hundred bytes for each token of a call."""
        ids, sizes = [], []
        portions = np.cumsum(pc.utf8_length(new).to_numpy()) // PORTION_CHARACTERS
        cuts = [0, *(np.flatnonzero(np.diff(portions)) + 1).tolist(), len(new)]
        for first, last in zip(cuts[:-1], cuts[1:]):
            own, own_sizes = self._encode(new[first:last].to_pylist())
            ids.append(own)
            sizes.append(own_sizes)
        offsets = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
        added = pa.LargeListArray.from_arrays(pa.array(offsets, pa.int64()), pa.array(np.concatenate(ids)))
        self._strings = pa.concat_arrays([self._strings, new])
        self._ids = pa.concat_arrays([self._ids, added])


class TextEncoder:
    """Ids of whole texts under a byte-level BPE tokenizer file, equal to encoding each text at once.

    The tokenizer never joins a word to the space after it, so a text is encoded as its words, each with
    the space before it. Where white space follows a space, the run stays with the word before it.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer = tokenizer
        self._specials = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self._starts, self._words = _IdTable(self._encode_each), _IdTable(self._encode_words)
        vocabulary = tokenizer.get_vocab()
        self._opens_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self._opens_word[[i for token, i in vocabulary.items() if token.startswith("\u0120")]] = True  # a space

    def _whole(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [np.array(own.ids, np.uint32) for own in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.concatenate(found), np.array([len(ids) for ids in found], np.int64)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words with the space before each: all are encoded as one text, which is cut at its spaces."""
        ids = self._whole(" " + " ".join(words))
        return ids, np.diff(np.flatnonzero(self._opens_word[ids]), append=len(ids))

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text."""
        heads, tails, whole = [], [], {}
        for k, text in enumerate(texts):
            if any(s in text for s in self._specials):
                whole[k], text = self._whole(text), ""
            elif _INNER_SPACES.search(text):
                whole[k], text = self._units(_UNIT.findall(text)), ""
            head, space, tail = text.partition(" ")
            heads.append(head)
            tails.append(tail if space else None)
        words = pc.split_pattern(pa.array(tails, pa.large_string()), " ")
        first, first_at = self._starts(pa.array(heads, pa.large_string()))
        del heads, tails
        rest, rest_at = self._words(words.flatten())
        rest_at = rest_at[np.concatenate([[0], np.cumsum(pc.list_value_length(words).fill_null(0).to_numpy())])]
        return [whole[k] if k in whole else
                np.concatenate([first[first_at[k]:first_at[k + 1]], rest[rest_at[k]:rest_at[k + 1]]])
                for k in range(len(texts))]

    def _units(self, units: list[str]) -> np.ndarray:
        return self._starts(pa.array(units, pa.large_string()))[0]


@lru_cache(maxsize=1)
def text_encoder(tokenizer_file: str) -> TextEncoder:
    """The encoder of this process, which keeps the words it has met, within bounds, from one task to the next."""
    return TextEncoder(tokenizer_file)


def _release_freed_memory() -> None:
    """Return freed memory to the system. Workers live on between tasks and would keep the most they ever used."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _segment_batches(tokenizer_file: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, number = text_encoder(tokenizer_file), TaskContext.get().partitionId(), 0
        docs, sizes, ids, held = [], [], [], 0

        def close() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([number], pa.int32()), pa.array([held], pa.int64()),
                 pa.array([docs], pa.list_(pa.int64())), pa.array([sizes], pa.list_(pa.int64())),
                 pa.array([encode_segment(np.concatenate(ids))], pa.binary())],
                ["part", "segment", "n_ids", "doc_ids", "sizes", "payload"])

        for rows in (rows for batch in batches for rows in text_slices(batch, "text", SLICE_BYTES)):
            _release_freed_memory()
            texts = [text or "" for text in rows.column("text").to_pylist()]
            for doc, own in zip(rows.column("id").to_pylist(), encode(texts)):
                own = np.append(own, np.uint32(END_ID))
                docs.append(doc)
                sizes.append(len(own))
                ids.append(own)
                held += len(own)
                if held >= SEGMENT_IDS:
                    yield close()
                    docs, sizes, ids, held, number = [], [], [], 0, number + 1
            del texts
        if docs:
            yield close()
        docs, sizes, ids = [], [], []
        _release_freed_memory()
    return segment


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str, id_col: str = "doc_id") -> None:
    """Write the token ids of ``docs`` (``id_col``, text) to segments below ``path``, in ascending id order.

    Every text ends with the id 2; a null text has that id alone. Null ids come first, and rows that repeat
    an id follow one another.
    """
    (docs.select(F.col(id_col).cast("long").alias("id"), "text")
     .repartitionByRange("id").sortWithinPartitions("id", "text")
     .mapInArrow(_segment_batches(tokenizer_file), "part int, segment int, n_ids long, doc_ids array<bigint>, "
                                                   "sizes array<bigint>, payload binary").write.parquet(path))


def _document_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            own = batch.slice(row, 1)
            ids = decode_segment(own.column("payload")[0].as_py())
            docs = own.column("doc_ids").flatten()
            sizes = np.array(own.column("sizes").flatten(), dtype=np.int64)
            ends = np.cumsum(sizes)
            crcs = [zlib.crc32(ids[end - size:end]) for size, end in zip(sizes, ends)]
            yield pa.RecordBatch.from_arrays(
                [docs, pa.array(ends - sizes + own.column("before")[0].as_py()), pa.array(sizes),
                 pa.array(crcs, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_documents(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the segments below ``path``: doc_id, start (ids before it), n_tokens, ids_crc32."""
    segments = spark.read.parquet(path)
    sizes = segments.select("part", "segment", "n_ids")
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("part_ids"))
    before_part = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (sizes.join(parts.select("part", F.coalesce(F.sum("part_ids").over(before_part), F.lit(0)).alias("base")),
                          "part")
               .select("part", "segment",
                       (F.col("base") + F.coalesce(F.sum("n_ids").over(before), F.lit(0))).alias("before")))
    return (segments.join(broadcast_if_small(offsets), ["part", "segment"])
            .select("doc_ids", "sizes", "payload", "before")
            .mapInArrow(_document_batches, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def token_files_job(spark: SparkSession, tables: str) -> DataFrame:
    """Write the documents' token ids and describe every document from the files."""
    return encode_documents(read_table(spark, tables, "documents"))


def encode_documents(docs: DataFrame) -> DataFrame:
    """Token files of ``docs`` in the checkpoint folder, read back; the tokenizer is in TOKENIZER_DIR."""
    path = work_dir(docs.sparkSession, "token-files")
    write_token_files(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), path)
    return read_token_documents(docs.sparkSession, path)
