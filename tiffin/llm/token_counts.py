"""Count byte-pair encoding (BPE) tokens without materialising them.

The symbols of each pre-tokenized piece form a linked list, and a min-heap orders adjacent pairs by merge rank. The
lowest-ranked pair is merged until none remain. The token count is the initial symbol count minus the merge count.
"""

import json
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from heapq import heapify, heappop, heappush
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm.byte_bpe import SPLIT_PATTERN
from tiffin.llm.frames import prepare, text_or_empty

_PIECE_CACHE_SIZE = 1 << 18


class TokenCounter:
    """Token counter for a byte-level BPE tokenizer, built from a config in the `tokenizer.json` format."""

    def __init__(self, description: dict):
        model = description["model"]
        added_tokens = description.get("added_tokens") or []
        _require_supported(model["type"] == "BPE", "models other than BPE")
        for option in ("dropout", "continuing_subword_prefix", "ignore_merges"):
            _require_supported(not model.get(option), option)
        for option in ("single_word", "lstrip", "rstrip"):
            _require_supported(
                not any(token[option] for token in added_tokens),
                f"added tokens with {option}",
            )
        self._normalisers = [
            _build_normaliser(step)
            for step in _get_steps(description.get("normalizer"), "normalizers")
        ]
        _require_supported(
            not (
                self._normalisers and any(token["normalized"] for token in added_tokens)
            ),
            "normalised added tokens",
        )
        self._pieces = regex.compile(
            _get_split_pattern(
                _get_steps(description.get("pre_tokenizer"), "pretokenizers")
            )
        )
        longest_first = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._special = (
            regex.compile("|".join(map(regex.escape, longest_first)))
            if added_tokens
            else None
        )

        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        byte_chars = _bytes_to_unicode()
        _require_supported(
            all(
                char + ending in vocab for char in byte_chars for ending in ("", suffix)
            ),
            "bytes without a token",
        )
        self._inner = [vocab[char] for char in byte_chars]
        self._final = [vocab[char + suffix] for char in byte_chars]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._ranks = {
            (vocab[left], vocab[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self._results = [vocab[left + right] for left, right in merges]

    @classmethod
    def load(cls, path: str | Path) -> "TokenCounter":
        """Load a `tokenizer.json` file. Unsupported features raise `ValueError` to avoid incorrect counts."""
        return cls(json.loads(Path(path).read_text(encoding="utf-8")))

    def counting(self) -> Callable[[str], int]:
        """Return a function that counts the tokens in a text, using an LRU cache of per-piece counts."""
        count_piece = lru_cache(_PIECE_CACHE_SIZE)(self._count_piece)

        def count(text: str) -> int:
            segments = self._special.split(text) if self._special else [text]
            token_count = len(segments) - 1
            for segment in segments:
                for normalise in self._normalisers:
                    segment = normalise(segment)
                token_count += sum(map(count_piece, self._pieces.findall(segment)))
            return token_count

        return count

    def _count_piece(self, piece: str) -> int:
        data, get_rank = piece.encode(), self._ranks.get
        # The trailing None is a sentinel for both ends of the list. Symbols removed by a merge are also set to None.
        symbols = [
            *map(self._inner.__getitem__, data[:-1]),
            self._final[data[-1]],
            None,
        ]
        next_pos = list(range(1, len(data) + 2))
        prev_pos = list(range(-1, len(data)))
        heap = [
            (rank, pos)
            for pos, rank in enumerate(map(get_rank, zip(symbols, symbols[1:])))
            if rank is not None
        ]
        heapify(heap)
        merge_count = 0
        while heap:
            rank, pos = heappop(heap)
            second_pos = next_pos[pos]
            if get_rank((symbols[pos], symbols[second_pos])) != rank:
                continue
            merge_count += 1
            symbol = symbols[pos] = self._results[rank]
            symbols[second_pos] = None
            left, right = prev_pos[pos], next_pos[second_pos]
            next_pos[pos], prev_pos[right] = right, pos
            if (rank := get_rank((symbols[left], symbol))) is not None:
                heappush(heap, (rank, left))
            if (rank := get_rank((symbol, symbols[right]))) is not None:
                heappush(heap, (rank, pos))
        return len(data) - merge_count


def count_tokens(
    docs: DataFrame, counter: TokenCounter, text: str = "text"
) -> DataFrame:
    """Add or replace the `n_tokens` column with the token count of each full text.

    No BOS or EOS token is added; a special token inside a text counts as one token. Null and empty texts count as 0.
    All rows are kept and there is no shuffle. A piece of n bytes takes O(n log n) time, even if it is very long.
    """
    prepare(docs.sparkSession)

    @F.arrow_udf("long")
    def n_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count = counter.counting()
        for texts in batches:
            yield pa.array(map(count, texts.to_pylist()), pa.int64())

    return docs.withColumn("n_tokens", n_tokens(text_or_empty(text)))


def _require_supported(is_supported: bool, feature: str) -> None:
    if not is_supported:
        raise ValueError(f"Token counting does not support {feature}.")


def _get_steps(stage: dict | None, steps_key: str) -> list[dict]:
    if stage is None:
        return []
    return stage[steps_key] if stage["type"] == "Sequence" else [stage]


def _build_normaliser(step: dict) -> Callable[[str], str]:
    if step["type"] == "Replace":
        pattern = step["pattern"].get("Regex") or regex.escape(
            step["pattern"]["String"]
        )
        return partial(regex.sub, pattern, step["content"].replace("\\", r"\\"))
    if step["type"] == "Lowercase":
        return _lowercase_per_char
    _require_supported(
        step["type"] in ("NFC", "NFD", "NFKC", "NFKD"), f"the normaliser {step['type']}"
    )
    return partial(unicodedata.normalize, step["type"])


def _lowercase_per_char(text: str) -> str:
    """Lowercase per character, as the `tokenizer.json` format does, so capital sigma never becomes final sigma."""
    return text.replace("Σ", "σ").lower()


def _get_split_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return SPLIT_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError("Token counting does not support this pre-tokenizer.")


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, else the next unused code point from U+0100."""
    substitutes = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    ]
