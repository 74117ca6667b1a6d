"""Token ids of whole texts, with the ids of repeated words kept between texts."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np

#: A space before one of these characters always starts a new piece of the byte-level split.
WORD_START = re.compile(r" (?=[\w!-~])")


def default_tokenizer(name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


#: Signs that may follow a word: a run of them is a piece of its own.
SIGNS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if it prints, else one from 256 on."""
    prints = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in prints]
    return {b: chr(b) for b in prints} | {b: chr(256 + k) for k, b in enumerate(others)}


class _Words(dict):
    """Numbers words in order of appearance; 0 stands for one that a space does not start."""

    def __init__(self, new: list[str], prefix: str):
        super().__init__()
        self.new, self.prefix = new, prefix

    def __missing__(self, word: str) -> int:
        if self.prefix and (not word or word[0].isspace()):
            self[word] = 0
            return 0
        self.new.append(self.prefix + word)
        self[word] = number = self.new.count_before + len(self.new)
        return number


class _New(list):
    """Words not yet encoded, and how many were encoded before them."""

    count_before = 0


class TextEncoder:
    """Encodes whole texts as the tokenizer does, ``end_id`` appended to each.

    A byte-level tokenizer splits a text before it merges bytes, and always
    splits at a space that precedes a word. So each word is encoded once and
    its ids are reused; any other tokenizer encodes every text whole.
    ``most_words`` bounds the kept words.
    """

    def __init__(self, path: str, end_id: int = 0, most_words: int = 1_500_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.end_id, self.most_words = end_id, most_words
        with open(path, encoding="utf-8") as file:
            kind = json.load(file)
        split = kind.get("pre_tokenizer") or {}
        self.by_word = (
            split.get("type") == "ByteLevel"
            and split.get("use_regex", True)
            and not split.get("add_prefix_space")
            and not kind.get("normalizer")
            and not kind.get("post_processor")
        )
        self.merge, self.letters = self.tokenizer.model.tokenize, byte_letters()
        self._forget()

    def _forget(self) -> None:
        self.signs: dict[str, list[int]] = {}
        self.new = _New()
        self.first, self.later = _Words(self.new, ""), _Words(self.new, " ")
        self.ids = np.array([self.end_id], np.uint32)  # of word 0, which stands for the end as well
        self.ends = np.array([0, 1], np.int64)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the number of ids of each; None counts as empty."""
        if not self.by_word:
            found = [
                np.append(np.array(e.ids, np.uint32), np.uint32(self.end_id))
                for e in self.tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)
            ]
            return np.concatenate([np.zeros(0, np.uint32), *found]), np.fromiter(map(len, found), np.int64, len(found))
        if len(self.later) > self.most_words:
            self._forget()
        numbers = [self._numbers(text or "") for text in texts]
        self._learn()
        of_text = np.fromiter(map(len, numbers), np.int64, len(numbers))
        words = np.concatenate([np.zeros(0, np.int64), *numbers])
        lengths = self.ends[words + 1] - self.ends[words]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        ids = self.ids[np.arange(total) + np.repeat(self.ends[words] - (ends - lengths), lengths)]
        return ids, np.diff(ends[np.cumsum(of_text) - 1], prepend=0) if len(texts) else of_text

    def _numbers(self, text: str) -> np.ndarray:
        """The numbers of a text's words, then 0 for its end."""
        head, *rest = text.split(" ")
        numbers = np.fromiter(chain((self.first[head],), map(self.later.__getitem__, rest), (0,)), np.int64, len(rest) + 2)
        if not numbers[:-1].all():  # several spaces in a row belong together
            head, *rest = WORD_START.split(text)
            numbers = np.fromiter(chain((self.first[head],), map(self.later.__getitem__, rest), (0,)), np.int64, len(rest) + 2)
        return numbers

    def _learn(self) -> None:
        if self.new:
            found = list(map(self._word_ids, self.new))
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32, int(lengths.sum()))])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(lengths)])
            self.new.count_before += len(self.new)
            self.new.clear()

    def _word_ids(self, word: str) -> list[int]:
        """Ids of a word: letters, and signs after them, go to the model straight."""
        letters = word.rstrip(SIGNS)
        if not letters[letters[:1] == " " :].isalpha():
            return self.tokenizer.encode(word, add_special_tokens=False).ids
        ids = [t.id for t in self.merge(letters.encode().decode("latin-1").translate(self.letters))]
        if len(letters) < len(word):
            signs = word[len(letters) :]
            if signs not in self.signs:
                self.signs[signs] = self.tokenizer.encode(signs, add_special_tokens=False).ids
            ids += self.signs[signs]
        return ids


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The process's encoder of a tokenizer file; its words last from task to task."""
    return TextEncoder(path)
