"""Byte-level BPE encoding and decoding of whole texts.

Ordinary text splits into short pieces that are encoded one by one. A long
piece without any split, such as an encoded image or a script without spaces,
is cut into leaves that are encoded in parallel and joined pairwise up a tree:
around each join a window of tokens is encoded anew and grows until its outer
tokens agree with both sides. A token sequence whose neighbours all agree in
this way is the one that encoding the whole piece gives.
"""

from __future__ import annotations

import json
import os
import re
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shapemeter.llm.batches import text_slices
from shapemeter.llm.columns import text_of

# How a text is split before merging: contractions, then runs of letters,
# digits or other characters with one leading space, then white space.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
         r"|\s+(?!\S)|\s+")
LEAF_BYTES = 4096


def _byte_characters() -> dict[str, int]:
    """Byte-level vocabularies write bytes as characters: the printable Latin-1 ones stand for
    themselves, the others follow from U+0100 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairCodec:
    """Encoder and decoder for a byte-level BPE vocabulary in the ``tokenizers`` JSON format."""

    def __init__(self, definition: str, leaf_bytes: int = LEAF_BYTES):
        import tiktoken
        from tokenizers import Tokenizer

        parsed = json.loads(definition)
        if parsed["model"]["type"] != "BPE" or parsed["normalizer"]:
            raise ValueError("expected a byte-level BPE vocabulary without normalizer")
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        longest_first = sorted(self.special, key=len, reverse=True)
        self._specials = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        to_byte = _byte_characters()
        ranks = {bytes(to_byte[c] for c in token): i for token, i in parsed["model"]["vocab"].items()
                 if token not in self.special}
        self._bpe = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks,
                                      special_tokens=self.special)
        self._splitter = Tokenizer.from_str(definition).pre_tokenizer
        self._token = {i: b for b, i in ranks.items()}
        self.leaf_bytes = leaf_bytes

    def encode(self, text: str) -> list[int]:
        if not self._has_long_piece(text):
            return self._bpe.encode(text, allowed_special="all")
        ids: list[int] = []
        for part, special in self._parts(text):
            if special is not None:
                ids.append(special)
                continue
            for _, (start, end) in self._splitter.pre_tokenize_str(part):
                ids += self.encode_piece(part[start:end].encode())
        return ids

    def _has_long_piece(self, text: str) -> bool:
        """Whether a run without white space, or one of white space alone, may need more than one leaf."""
        if len(text) <= self.leaf_bytes:
            return False
        # A run of white space that fills a leaf also fills one of these slices.
        half = self.leaf_bytes // 2
        return (max(map(len, text.split()), default=0) > self.leaf_bytes
                or any(text[i:i + half].isspace() for i in range(0, len(text), half)))

    def _parts(self, text: str):
        """The text between special tokens, and the special tokens."""
        start = 0
        for found in self._specials.finditer(text):
            if found.start() > start:
                yield text[start:found.start()], None
            yield found[0], self.special[found[0]]
            start = found.end()
        if start < len(text):
            yield text[start:], None

    def encode_piece(self, piece: bytes) -> list[int]:
        """Encode one unsplit piece, by halves if it is long."""
        if len(piece) <= self.leaf_bytes:
            return self._bpe._encode_single_piece(piece)
        leaves = [piece[i:i + self.leaf_bytes] for i in range(0, len(piece), self.leaf_bytes)]
        with ThreadPoolExecutor() as pool:
            level = list(pool.map(self._bpe._encode_single_piece, leaves))
            while len(level) > 1:
                pairs = [level[i:i + 2] for i in range(0, len(level), 2)]
                level = list(pool.map(lambda p: self.join(*p) if len(p) == 2 else p[0], pairs))
        return level[0]

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """Tokens of the two texts' concatenation, within one unsplit piece."""
        reach = 4
        while True:
            tail, head = left[-reach:], right[:reach]
            window = self._bpe._encode_single_piece(b"".join(self._token[t] for t in tail + head))
            if ((len(left) <= reach or window[0] == tail[0])
                    and (len(right) <= reach or window[-1] == head[-1])):
                return left[:-reach] + window + right[reach:]
            reach *= 2

    def decode(self, ids) -> str:
        return self._bpe.decode(ids, errors="replace")


@lru_cache(maxsize=2)
def _codec(definition: str) -> BytePairCodec:
    return BytePairCodec(definition)


def read_vocabulary(path: str | None = None) -> str:
    """The vocabulary file's text; ``path`` defaults to byte_bpe_50k.json in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
              encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, vocabulary: str, id_column: str = "doc_id",
                     text_column: str = "text", decode: bool = False,
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """Token ids of every whole text: (doc_id, ids array<int>), and with ``decode`` also the
    text read back from them (decoded). The columns in ``keep`` pass through.

    Special tokens written in a text are encoded as such and none are added.
    Null text counts as empty, which has no tokens. Repeated rows and null ids
    pass through, an empty table gives no rows; other columns are dropped. ``vocabulary`` is the text of the
    vocabulary file, so executors need no access to the file.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches):
        codec = _codec(shared.value)
        for batch in text_slices(batches):
            # A list of Python numbers takes ten times the memory, so only one text has one at a time.
            ids = [np.asarray(codec.encode(t), dtype=np.int32) for t in batch.column("text").to_pylist()]
            offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            flat = np.concatenate(ids)
            columns = {"doc_id": batch.column("doc_id"),
                       "ids": pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))}
            if decode:
                columns["decoded"] = pa.array((codec.decode(i.tolist()) for i in ids), pa.string())
            yield pa.RecordBatch.from_pydict(columns | {c: batch.column(c) for c in keep})

    texts = docs.select(docs[id_column].cast("long").alias("doc_id"),
                        text_of(docs, text_column).alias("text"), *keep)
    schema = T.StructType.fromDDL("doc_id long, ids array<int>" + ", decoded string" * decode)
    return texts.mapInArrow(encode, T.StructType(schema.fields + [texts.schema[c] for c in keep]))


def token_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Per document the number of tokens and digests of its ids and of the text they decode to."""
    coded = encode_documents(docs, vocabulary, decode=True)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
