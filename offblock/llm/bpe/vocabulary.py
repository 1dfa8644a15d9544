"""A byte-level BPE vocabulary, read from the JSON format of the `tokenizers` library."""

import json
import math

# Bytes that the file format stores as the character with the same code point. The remaining bytes
# map, in order, to code points starting at U+0100.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

NOT_MERGED = -1


class Vocabulary:
    """Holds the id-to-bytes mapping, special tokens and BPE merge rules."""

    def __init__(self, definition: bytes):
        settings = json.loads(definition)
        _validate_settings(settings)
        token_to_id = settings["model"]["vocab"]
        added_tokens = settings["added_tokens"]
        self.special = {
            token["content"].encode(): token["id"] for token in added_tokens
        }

        unprintable = sorted(set(range(256)) - set(PRINTABLE_BYTES))
        unicode_to_byte = {0x100 + i: byte for i, byte in enumerate(unprintable)}
        id_to_bytes = {token_id: text for text, token_id in self.special.items()}
        for text, token_id in token_to_id.items():
            if token_id not in id_to_bytes:
                id_to_bytes[token_id] = text.translate(unicode_to_byte).encode(
                    "latin-1"
                )
        self.tokens = [
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
        ]

        self._merge_ranks: dict[tuple[int, int], int] = {}
        self._formed_at = [NOT_MERGED] * len(self.tokens)
        self._halves: dict[int, tuple[int, int]] = {}
        # Tokens that encode to themselves. Only these can appear in a BPE encoding.
        self.usable = {
            token_id for token_id, text in enumerate(self.tokens) if len(text) == 1
        }
        if len(self.usable) != 256:
            raise ValueError("the vocabulary must have one token for each byte")
        for merge in settings["model"]["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self._add_merge(
                token_to_id[left], token_to_id[right], token_to_id[left + right]
            )

    def compatible(self, left: int, right: int) -> bool:
        """Return whether the concatenated bytes of two tokens encode back to the same pair.

        Undoes the merges that formed them in reverse order. The pair is incompatible if, at any
        step, a merge across the token boundary would take priority over the merge just undone.
        Ties in rank go to the leftmost merge.
        """
        rank_limit = math.inf
        while self._merge_ranks.get((left, right), math.inf) >= rank_limit:
            if self._formed_at[left] > self._formed_at[right]:
                rank_limit = self._formed_at[left]
                left = self._halves[left][1]
            elif self._formed_at[right] != NOT_MERGED:
                rank_limit = self._formed_at[right] + 1
                right = self._halves[right][0]
            else:
                return True
        return False

    def _add_merge(self, left: int, right: int, merged: int) -> None:
        parts_defined = (
            len(self.tokens[part]) == 1 or part in self._halves
            for part in (left, right)
        )
        if merged in self._halves or not all(parts_defined):
            raise ValueError(
                "each token must be formed by one merge, of tokens formed before it"
            )
        if {left, right} <= self.usable and self.compatible(left, right):
            self.usable.add(merged)
        pair = self._halves[merged] = (left, right)
        self._merge_ranks[pair] = self._formed_at[merged] = len(self._merge_ranks)


def _validate_settings(settings: dict) -> None:
    """Reject unsupported settings rather than produce ids that differ from `tokenizers`."""
    model = settings["model"]
    pre_tokenizer = settings["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or settings["normalizer"]
        or any(model.get(option) for option in model_options)
        or any(
            token[option]
            for token in settings["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
