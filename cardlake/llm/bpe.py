"""Byte-pair encoding and decoding with a given vocabulary, split at forced boundaries.

Two neighbouring bytes that stand side by side in no token of the vocabulary can never be merged, so the text may be
cut between them with certainty. The fragments between such cuts are encoded independently and their ids joined, so a
text of any length is encoded in small pieces and still gets the ids of the whole.

The vocabulary is a byte-level BPE file of the ``tokenizers`` library. A text gets the ids that library gives
for the whole text without added start or end tokens; the string of a special token inside a text becomes that token.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

#: How a byte-level vocabulary splits text into words before it merges bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A fragment ends at the first certain cut after each multiple of so many bytes.
FRAGMENT = 512
#: Rows are handled together up to about so many bytes of text or ids of tokens, so that memory doesn't grow with a batch.
AT_ONCE = 1 << 21
WHITE = b" \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f"
#: White space so long that the pattern for words can't take it in.
LONG_WHITE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")


def vocabulary_path(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The vocabulary file in ``folder``, by default the one named by the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> dict[str, int]:
    """The letter by which byte-level vocabularies write each byte: printable ones as themselves, the rest from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def in_pieces(work: Callable[[pa.Array], pa.Array], rows: pa.Array, lengths: pa.Array) -> pa.Array:
    """``work`` applied to consecutive ``rows`` whose lengths add up to about AT_ONCE; a longer row stands alone."""
    ends = np.cumsum(pc.fill_null(lengths, 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    cuts = np.flatnonzero(np.diff(ends // AT_ONCE, prepend=0)) + 1
    bounds = np.unique(np.r_[0, cuts, len(rows)]).tolist()
    return pa.concat_arrays([work(rows[i:j]) for i, j in zip(bounds, bounds[1:])]) if len(rows) else work(rows)


class ForcedBoundaryCodec:
    """Encodes and decodes UTF-8 text with one vocabulary file, given as its JSON text."""

    def __init__(self, definition: str, fragment: int = FRAGMENT):
        spec = json.loads(definition)
        if spec["model"]["type"] != "BPE" or spec["pre_tokenizer"].get("add_prefix_space"):
            raise ValueError("a byte-level BPE vocabulary without a prefix space is needed")
        vocabulary = spec["model"]["vocab"]
        merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in spec["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("the ids of merged tokens must follow the order of the merges")
        letters = byte_letters()
        ids = {bytes(letters[c] for c in token): i for token, i in vocabulary.items() if set(token) <= set(letters)}
        self.special = {t["content"].encode(): t["id"] for t in spec["added_tokens"]}
        self.special_pattern = re.compile(b"(" + b"|".join(map(re.escape, self.special)) + b")") if self.special else None
        for token in self.special:
            ids.pop(token, None)
        self.fragment = fragment
        self.cuts = self.certain_cuts(ids)
        self.ids = ids
        tokens = {i: token for token, i in (ids | self.special).items()}
        self.tokens = pa.array([tokens.get(i, b"") for i in range(1 + max(tokens))], pa.binary())

    @cached_property
    def merges(self) -> tiktoken.Encoding:
        """The merge tables, which take much memory and which decoding doesn't need."""
        return tiktoken.Encoding("vocabulary", pat_str=WORDS, mergeable_ranks=self.ids, special_tokens={})

    @staticmethod
    def certain_cuts(tokens: Iterable[bytes]) -> np.ndarray:
        """For each pair of bytes, whether text is always cut between them.

        A pair qualifies if no token holds it. Pairs are left out where a cut could change how the text is first split
        into words: after white space or any byte above 127, inside a character, and around apostrophes and the
        endings 're, 've and 'll.
        """
        cut = np.ones((256, 256), bool)
        for token in tokens:
            b = np.frombuffer(token, np.uint8)
            cut[b[:-1], b[1:]] = False
        cut[128:] = False
        cut[:, 128:192] = False
        cut[list(WHITE)] = False
        cut[ord("'")] = False
        cut[:, ord("'")] = False
        for pair in (b"re", b"ve", b"ll"):
            cut[pair[0], pair[1]] = False
        return cut

    def encode(self, text: bytes) -> bytes:
        """The ids of ``text`` as consecutive 32-bit integers."""
        if self.special_pattern is None:
            return self._encode_plain(text)
        parts = self.special_pattern.split(text)
        if len(parts) == 1:
            return self._encode_plain(text)
        ids = [
            np.int32(self.special[part]).tobytes() if i % 2 else self._encode_plain(part) for i, part in enumerate(parts)
        ]
        return b"".join(ids)

    def _encode_plain(self, text: bytes) -> bytes:
        if not text:
            return b""
        b = np.frombuffer(text, np.uint8)
        ends = np.flatnonzero(self.cuts[b[:-1], b[1:]]) + 1
        ends = ends[np.diff(ends // self.fragment, prepend=0) > 0].tolist()
        fragments = (text[i:j].decode("utf-8", "replace") for i, j in zip([0, *ends], [*ends, len(text)]))
        return b"".join(array("i", ids).tobytes() for f in fragments for ids in self._encode_fragment(f))

    def _encode_fragment(self, text: str) -> Iterator[list[int]]:
        """Long white space is merged as the one word that it is; its last character belongs to what follows."""
        at = 0
        for run in LONG_WHITE.finditer(text):
            end = run.end() - (run.end() < len(text))
            yield self.merges.encode_ordinary(text[at : run.start()])
            yield self.merges._encode_single_piece(text[run.start() : end])
            at = end
        yield self.merges.encode_ordinary(text[at:])

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids; all bytes are gathered at once and then cut into texts."""
        taken = self.tokens.take(ids.flatten())
        bounds = np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_numpy()])
        ends = np.r_[0, np.cumsum(pc.binary_length(taken).to_numpy())][bounds].astype(np.int32)
        data = taken.buffers()[2] if len(taken) else None
        texts = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(ends), data or pa.py_buffer(b"")])
        texts = pc.if_else(ids.is_valid(), texts, pa.scalar(None, pa.binary()))
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:  # some list of ids is no whole text
            return pa.array([t.decode("utf-8", "replace") if t is not None else None for t in texts.to_pylist()], pa.string())


class BpeColumns:
    """Column functions for one vocabulary file. The file (a few MB) is read once and sent to the executors."""

    def __init__(self, spark, path: str):
        with open(path, encoding="utf-8") as file:
            codec = spark.sparkContext.broadcast(ForcedBoundaryCodec(file.read()))

        def encode(texts: pa.Array) -> pa.Array:
            ids = [codec.value.encode(t.as_buffer().to_pybytes()) if t.is_valid else b"" for t in texts.cast(pa.binary())]
            offsets = np.cumsum([0, *map(len, ids)]) // 4
            return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))

        def encode_checked(texts: pa.Array) -> pa.Array:
            ids = encode(texts)
            same = pc.equal(codec.value.decode(ids), pc.fill_null(texts.cast(pa.string()), ""))
            return pa.StructArray.from_arrays([ids, same], ["ids", "round_trip"])

        def by_text(work: Callable[[pa.Array], pa.Array]) -> Callable[[pa.Array], pa.Array]:
            def run(texts: pa.Array) -> pa.Array:
                return in_pieces(work, texts, pc.binary_length(texts))

            return run

        def decode(ids: pa.Array) -> pa.Array:
            return in_pieces(codec.value.decode, ids, pc.list_value_length(ids))

        # Declared non-deterministic so that Spark never repeats it when the ids are used in several places.
        self._encode = F.arrow_udf(by_text(encode), "array<int>").asNondeterministic()
        self._encode_checked = F.arrow_udf(
            by_text(encode_checked), "struct<ids: array<int>, round_trip: boolean>"
        ).asNondeterministic()
        self._decode = F.arrow_udf(decode, "string")

    def encode(self, text: Column) -> Column:
        """Token ids of a whole text; none for a null or empty one."""
        return self._encode(text)

    def encode_checked(self, text: Column) -> Column:
        """Token ids of a whole text (ids) and whether decoding them gives the text back (round_trip), in one step.

        One worker a task does both, and decoded texts stay there. A null text counts as an empty one.
        """
        return self._encode_checked(text)

    def decode(self, ids: Column) -> Column:
        """The text of a list of ids; null for null. Bytes that form no character become U+FFFD."""
        return self._decode(ids)
