"""Byte-level BPE: encoding texts into token ids and decoding them back."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from hashlib import sha256
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgauge.llm.words import text_slices
from cellgauge.sources.tables import read_table

VOCABULARY_FILE = "byte_bpe_50k.json"
# How byte-level tokenizers split a text before merging.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Letters and digits that Unicode added lately; the tokenizers library still splits them as symbols.
RECENT_LETTERS = regex.compile(
    "["
    "\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2"
    "\ua7f1\uab6c-\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7"
    "\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f"
    "\U00012475-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3"
    "\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda\U00018d09-\U00018d20"
    "\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128\U0001b168"
    "\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    "\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed"
    "\U0001e6f0-\U0001e6f4\U0001e6fe-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead"
    "\U000323b0-\U00033479\U0003d000-\U0003fc3f"
    "]")
KEPT_PIECES = 150_000


def _byte_symbols() -> dict[str, int]:
    """The character that stands for each byte in a vocabulary file.

    Printable Latin-1 characters stand for themselves, the other bytes for the characters from 256 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (byte for byte in range(256) if byte not in printable)
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}


class BytePairTokenizer:
    """Encodes and decodes with the vocabulary and merges of a byte-level tokenizer file.

    ``content`` is the text of such a JSON file.  Token ids equal those of the tokenizers library
    with add_special_tokens=False; the strings of special tokens in a text become these tokens.
    """

    def __init__(self, content: str):
        file = json.loads(content)
        ids, symbols = file["model"]["vocab"], _byte_symbols()
        special = {token["content"]: token["id"] for token in file["added_tokens"]}
        self.special = special
        self.split_special = regex.compile(f"({'|'.join(map(regex.escape, special))})") if special else None
        self.token_bytes = {i: bytes(symbols[c] for c in token) for token, i in ids.items()}
        self.token_bytes |= {i: token.encode() for token, i in special.items()}
        self.byte_ids = [0] * 256
        for symbol, byte in symbols.items():
            self.byte_ids[byte] = ids[symbol]
        merges = [merge.split(" ") if isinstance(merge, str) else merge for merge in file["model"]["merges"]]
        self.pairs = [(ids[left], ids[right]) for left, right in merges]
        self.merged = [ids[left + right] for left, right in merges]
        self.ranks = {pair: rank for rank, pair in enumerate(self.pairs)}
        self.known: dict[str, bytes] = {}

    def merge(self, symbols: list[int]) -> list[int]:
        """Merge neighbours by rank, the leftmost of equal ranks first, until none can be merged.

        The symbols form a doubly linked list.  The queue holds rank and position of each pair seen;
        an entry whose pair has changed since is stale and skipped.
        """
        ranks, pairs, size = self.ranks, self.pairs, len(symbols)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        queue = [rank << 32 | i for i in range(size - 1)
                 if (rank := ranks.get((symbols[i], symbols[i + 1]))) is not None]
        heapify(queue)
        while queue:
            entry = heappop(queue)
            rank, i = entry >> 32, entry & 0xFFFFFFFF
            j = after[i]
            if j >= size or (symbols[i], symbols[j]) != pairs[rank]:
                continue
            symbols[i], symbols[j] = self.merged[rank], -1
            after[i] = k = after[j]
            if k < size:
                before[k] = i
                if (rank := ranks.get((symbols[i], symbols[k]))) is not None:
                    heappush(queue, rank << 32 | i)
            h = before[i]
            if h >= 0 and (rank := ranks.get((symbols[h], symbols[i]))) is not None:
                heappush(queue, rank << 32 | h)
        return [symbol for symbol in symbols if symbol >= 0]

    def _piece(self, piece: str) -> bytes:
        """Ids of one piece as little-endian 32-bit integers; remembered for short pieces."""
        symbols = self.merge([self.byte_ids[byte] for byte in piece.encode("utf-8", "surrogatepass")])
        ids = np.array(symbols, dtype="<u4").tobytes()
        if len(piece) <= 64:
            if len(self.known) >= KEPT_PIECES:
                self.known.clear()
            self.known[piece] = ids
        return ids

    def _ordinary(self, text: str) -> bytes:
        if not text.isascii() and RECENT_LETTERS.search(text):
            shadow = RECENT_LETTERS.sub("\N{SNOWMAN}", text)
            pieces = [text[match.start():match.end()] for match in PIECES.finditer(shadow)]
        else:
            pieces = PIECES.findall(text)
        known, new = self.known.get, self._piece
        return b"".join([known(piece) or new(piece) for piece in pieces])

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a text; none for null and empty texts."""
        text = text or ""
        if self.split_special is None or not any(token in text for token in self.special):
            return np.frombuffer(self._ordinary(text), dtype="<u4")
        return np.frombuffer(b"".join(
            np.array([self.special[part]], dtype="<u4").tobytes() if part in self.special else self._ordinary(part)
            for part in self.split_special.split(text)), dtype="<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that aren't UTF-8 become replacement characters."""
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


_loaded: dict[int, BytePairTokenizer] = {}


def _tokenizer(content: Broadcast) -> BytePairTokenizer:
    """The tokenizer of this process, built on first use."""
    key = hash(content.value)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = BytePairTokenizer(content.value)
    return _loaded[key]


def _share(spark: SparkSession, tokenizer_file: str | None) -> Broadcast:
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def _map_texts(texts: DataFrame, schema: str,
               columns: Callable[[Iterator[str | None]], list[pa.Array]]) -> DataFrame:
    """Replace the column ``text`` by new last columns computed from slices of the texts."""
    kept = [name for name in texts.columns if name != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, _, _ in text_slices(batch):
                yield pa.RecordBatch.from_arrays(
                    [*map(rows.column, kept), *columns(rows.column("text").to_pylist())],
                    [*kept, *[field.split(" ")[0] for field in schema.split(", ")]])

    types = {field.name: field.dataType.simpleString() for field in texts.schema}
    return texts.select(*kept, "text").mapInArrow(
        run, ", ".join([*[f"`{name}` {types[name]}" for name in kept], schema]))


def encode_documents(documents: DataFrame, tokenizer_file: str | None = None,
                     text_column: str = "text", ids_column: str = "token_ids") -> DataFrame:
    """Add the token ids of each text as an array; null and empty texts get an empty one.

    ``tokenizer_file`` is a byte-level BPE file of the tokenizers library on the Spark driver's disk
    and defaults to ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.  All columns and
    rows stay; a column that already has the name ``ids_column`` is replaced.
    """
    content = _share(documents.sparkSession, tokenizer_file)

    def ids(texts: list[str | None]) -> list[pa.Array]:
        encode = _tokenizer(content).encode
        return [pa.array([encode(text).astype(np.int32) for text in texts], pa.list_(pa.int32()))]

    kept = documents.drop(ids_column)
    # The text goes along twice, since the copy that is encoded is dropped.
    whole = kept.select(F.struct(*kept.columns).alias("row"), F.col(text_column).alias("text"))
    return _map_texts(whole, "token_ids array<int>", ids).select("row.*", F.col("token_ids").alias(ids_column))


def decode_documents(tokens: DataFrame, tokenizer_file: str | None = None,
                     ids_column: str = "token_ids", text_column: str = "text") -> DataFrame:
    """Turn arrays of token ids back into texts, as a new last column; a null array gives null."""
    content = _share(tokens.sparkSession, tokenizer_file)

    @F.pandas_udf("string")
    def texts(ids):
        decode = _tokenizer(content).decode
        return ids.map(lambda x: None if x is None else decode(np.asarray(x)))

    return tokens.withColumn(text_column, texts(F.col(ids_column)))


def token_digests(documents: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Encode and decode each text (doc_id, text) and return digests that prove both exact.

    Returns doc_id, n_tokens, ids_sha256 (of the ids as little-endian unsigned 32-bit integers) and
    decoded_sha256 (of the decoded text in UTF-8), for every input row; null texts count as empty.
    """
    content = _share(documents.sparkSession, tokenizer_file)

    def digests(texts: list[str | None]) -> list[pa.Array]:
        tokenizer = _tokenizer(content)
        rows = []
        for text in texts:
            ids = tokenizer.encode(text)
            rows.append((len(ids), sha256(ids.tobytes()).hexdigest(),
                         sha256(tokenizer.decode(ids).encode()).hexdigest()))
        counts, of_ids, of_texts = zip(*rows)
        return [pa.array(counts, pa.int64()), pa.array(of_ids), pa.array(of_texts)]

    return _map_texts(documents.select("doc_id", "text"),
                      "n_tokens long, ids_sha256 string, decoded_sha256 string", digests)


def document_token_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts of all documents, with digests of their token ids and of the decoded texts."""
    return token_digests(read_table(spark, tables, "documents"))
