"""Token counting that skips BPE merging for most pre-tokens.

When a vocabulary is loaded, each entry is encoded once in isolation. Entries that encode to a single token are
cached, so a matching pre-token is counted as 1 with a lookup. Vocabulary membership alone is not enough,
because the merge order can make a token unreachable. Only the remaining pre-tokens are merged.
"""

import json
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, octet_length

from nimbostar.functions import ColumnOrName
from nimbostar.llm.batches import map_texts
from nimbostar.llm.byte_bpe import SPLIT_PATTERN, pretokenize, sum_by_text
from nimbostar.llm.pair_merging import PairMerger


def _unicode_to_bytes() -> dict[str, int]:
    """Map tokenizer file characters to bytes: visible Latin-1 is unchanged, and other bytes are coded from U+0100."""
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {
        chr(256 + offset): byte for offset, byte in enumerate(remapped)
    }


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token.get(name)
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported_options
    ):
        raise ValueError(
            "only a plain byte-level BPE tokenizer, without a normalizer, can be counted"
        )


class TokenCounter:
    """Token counter matching the ``tokenizers`` library's defaults: a special token in a text counts as one token."""

    def __init__(
        self,
        vocabulary: Sequence[bytes],
        merger: PairMerger,
        special_tokens: Sequence[str] = (),
    ):
        tokens = pa.array(vocabulary, pa.binary())
        self.whole_tokens = tokens.filter(
            pc.equal(merger.merge(tokens).value_lengths(), 1)
        )
        self._merger = merger
        self._special = "|".join(
            rf"\Q{token}\E" for token in sorted(special_tokens, key=len, reverse=True)
        )

    @classmethod
    def from_file(cls, path: str) -> "TokenCounter":
        """Load a counter from a ``tokenizer.json`` file."""
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        _require_plain_byte_level(config)
        vocab = config["model"]["vocab"]
        char_to_byte = _unicode_to_bytes()
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        ]
        merger = PairMerger(
            [
                vocab[character]
                for character in sorted(char_to_byte, key=char_to_byte.get)
            ],
            {
                (vocab[left], vocab[right]): rank
                for rank, (left, right) in enumerate(merges)
            },
            [vocab[left + right] for left, right in merges],
        )
        special = [token["content"] for token in config["added_tokens"]]
        return cls(
            [
                bytes(map(char_to_byte.get, token))
                for token in vocab
                if token not in special
            ],
            merger,
            special,
        )

    def count(self, text: ColumnOrName) -> Column:
        """Return a text's token count without truncation, or 0 if it is null or empty."""
        return map_texts(self._count, text, "bigint")

    def _count(self, texts: pa.Array) -> pa.Array:
        if not self._special:
            return pa.array(self._count_ordinary(texts))
        segments = pc.split_pattern_regex(texts, self._special)
        counts_with_separator = self._count_ordinary(segments.values) + 1
        return pa.array(
            np.add.reduceat(counts_with_separator, segments.offsets.to_numpy()[:-1]) - 1
        )

    def _count_ordinary(self, texts: pa.Array) -> np.ndarray:
        pretokens, indices = pretokenize(texts, SPLIT_PATTERN)
        needs_merge = ~pc.is_in(pretokens, self.whole_tokens).to_numpy(
            zero_copy_only=False
        )
        token_counts = np.ones(len(pretokens), np.int64)
        token_counts[needs_merge] = self._merger.merge(
            pretokens.filter(needs_merge)
        ).value_lengths()
        return sum_by_text(token_counts, indices)


def count_tokens(
    documents: DataFrame,
    counter: TokenCounter,
    limit: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, UTF-8 size ``n_bytes``, ``n_tokens``, and ``over_limit`` (``n_tokens > limit``)."""
    text = documents[text_column]
    n_bytes = coalesce(octet_length(text), lit(0)).cast("bigint")
    counts = documents.select(
        id_column, n_bytes.alias("n_bytes"), counter.count(text).alias("n_tokens")
    )
    return counts.withColumn("over_limit", col("n_tokens") > limit)
