"""Byte-level BPE codec for Arrow arrays, loaded from a vocabulary in the ``tokenizers`` JSON format."""

import json
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from clearloom.llm.batches import WordCache, to_list_array
from clearloom.llm.bpe.merging import TOMBSTONE, Merges, merge_words

_CHUNK_CACHE_SIZE = 600_000
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")

# Normalizer for vocabularies that use an end-of-word suffix and discard case and whitespace.
_WORD_NORMALIZER = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# Matches all but printable Latin characters, whose case, category and composition are the same in every
# Unicode version in use.
_NON_LATIN = r"[^!-~\x{a1}-\x{24f}]"
_BEFORE_SPACE = re.compile(r"(?<=\S)(?= )")


def _build_byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if printable and not a space, else the next unused one from U+0100."""
    substitutes = iter(range(256, 512))
    return [
        chr(byte if chr(byte).isprintable() and byte != 32 else next(substitutes))
        for byte in range(256)
    ]


class Codec:
    """BPE encoder and decoder that matches ``tokenizers``, without adding special tokens, truncating or padding.

    Texts are split on spaces into chunks. Tokens never span chunks, so each distinct chunk is encoded once.
    """

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        tokenizer = Tokenizer.from_str(tokenizer_json)
        model = config["model"]
        added_tokens = config["added_tokens"]
        steps = (config["pre_tokenizer"] or {}).get(
            "pretokenizers", [config["pre_tokenizer"] or {}]
        )
        step_types = [step.get("type") for step in steps]
        normalizers = (config["normalizer"] or {}).get("normalizers")
        is_word_based = (
            step_types == ["Split", "ByteLevel"] and normalizers == _WORD_NORMALIZER
        )
        if (
            model["type"] != "BPE"
            or not (
                is_word_based
                or (step_types == ["ByteLevel"] and not config["normalizer"])
            )
            or steps[-1]["add_prefix_space"]
            or any(model.get(option) for option in _UNSUPPORTED_OPTIONS)
            or any(
                token[option]
                for token in added_tokens
                for option in _UNSUPPORTED_TOKEN_OPTIONS
            )
        ):
            raise ValueError(
                "only plain byte-level BPE vocabularies, with or without word ends, are supported"
            )

        vocab = model["vocab"]
        alphabet = _build_byte_alphabet()
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._word_or_space = (
            regex.compile(" |" + steps[0]["pattern"]["Regex"])
            if is_word_based
            else None
        )
        self._byte_of = {ord(symbol): byte for byte, symbol in enumerate(alphabet)}
        self._inner_ids = np.array([vocab[symbol] for symbol in alphabet])
        self._final_ids = np.array(
            [vocab[symbol + (model["end_of_word_suffix"] or "")] for symbol in alphabet]
        )
        pairs = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        )
        self._merges = Merges(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
        )
        self._special_ids = {token["content"]: token["id"] for token in added_tokens}
        self._special = (
            "|".join(map(re.escape, sorted(self._special_ids, key=len, reverse=True)))
            or r"[^\s\S]"
        )
        self._chunk_ids = WordCache(pa.list_(pa.int32()), _CHUNK_CACHE_SIZE)

        self._decodes_bytes = config["decoder"] is not None
        id_to_token = {
            token_id: token for token, token_id in (vocab | self._special_ids).items()
        }
        to_bytes = self._bytes if self._decodes_bytes else str.encode
        self._tokens = pa.array(
            [to_bytes(id_to_token.get(i, "")) for i in range(max(id_to_token) + 1)],
            pa.binary(),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._word_or_space:
            chunks = pc.ascii_split_whitespace(texts)
        else:
            chunks = pa.array(
                map(_BEFORE_SPACE.split, texts.to_pylist()), pa.list_(pa.string())
            )
        return _concat_ids(
            self._chunk_ids(self._encode_chunks, chunks.flatten()), chunks
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode token IDs, skipping unknown ones. If no decoder is configured, tokens are joined with spaces."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        in_vocab = (flat_ids >= 0) & (flat_ids < len(self._tokens))
        rows = np.repeat(
            np.arange(len(ids)), pc.list_value_length(ids).fill_null(0).to_numpy()
        )
        tokens = to_list_array(
            self._tokens.take(flat_ids[in_vocab]),
            np.bincount(rows[in_vocab], minlength=len(ids)),
        )
        joined = pc.binary_join(tokens, b"" if self._decodes_bytes else b" ")
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        """Encode chunks, pre-tokenizing Latin ones locally and the rest with ``tokenizers`` and its Unicode tables."""
        use_fallback = pc.match_substring_regex(
            chunks, f"{_NON_LATIN}|{self._special}" if self._word_or_space else ""
        )
        words = pa.array(
            map(self._split_exactly, chunks.filter(use_fallback).to_pylist()),
            pa.list_(pa.binary()),
        )
        if use_fallback.false_count:
            words = pa.concat_arrays(
                [self._split_latin(chunks.filter(pc.invert(use_fallback))), words]
            )
        original_order = pc.rank(use_fallback, tiebreaker="first").to_numpy() - 1
        return _concat_ids(self._encode_words(words.flatten()), words).take(
            original_order
        )

    def _split_latin(self, chunks: pa.Array) -> pa.ListArray:
        """Split all chunks into words in a single regex pass, using a trailing space to delimit each chunk."""
        joined = " ".join(chunks.to_numpy(zero_copy_only=False)).lower() + " "
        matches = pa.array(self._word_or_space.findall(joined), pa.binary())
        is_space = pc.equal(matches, b" ")
        return to_list_array(
            matches.filter(pc.invert(is_space)),
            np.diff(np.flatnonzero(is_space), prepend=-1) - 1,
        )

    def _split_exactly(self, chunk: str) -> list[bytes]:
        def pre_tokenize(part: str) -> list[bytes]:
            if part in self._special_ids:
                return [part.encode()]
            normalized = (
                self._normalizer.normalize_str(part) if self._normalizer else part
            )
            return [
                self._bytes(word)
                for word, _ in self._pre_tokenizer.pre_tokenize_str(normalized)
            ]

        return list(
            chain.from_iterable(
                map(pre_tokenize, re.split(f"({self._special})", chunk))
            )
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        lengths = pc.binary_length(words).to_numpy().astype(np.int64)
        ends = np.cumsum(lengths)
        word_bytes = np.frombuffer(
            pc.binary_join(to_list_array(words, [len(words)]), b"")[0].as_py(), np.uint8
        )
        symbols = self._inner_ids[word_bytes]
        symbols[ends - 1] = self._final_ids[word_bytes[ends - 1]]
        for token, token_id in self._special_ids.items():
            for word_index in np.flatnonzero(pc.equal(words, token.encode())):
                symbols[ends[word_index] - lengths[word_index] : ends[word_index]] = (
                    TOMBSTONE
                )
                symbols[ends[word_index] - 1] = token_id
        merged = merge_words(symbols, lengths, self._merges)
        token_ends = np.append(0, np.cumsum(merged != TOMBSTONE))[ends]
        return to_list_array(
            merged[merged != TOMBSTONE].astype(np.int32), np.diff(token_ends, prepend=0)
        )

    def _bytes(self, symbols: str) -> bytes:
        return symbols.translate(self._byte_of).encode("latin-1")


def _concat_ids(ids: pa.ListArray, parts: pa.ListArray) -> pa.ListArray:
    """Concatenate per-part token IDs into one list for each row of ``parts``."""
    return pa.ListArray.from_arrays(ids.offsets.take(parts.offsets), ids.values)
