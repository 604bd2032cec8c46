"""Token ids of texts, encoded on Spark's executors with the tokenizers library.

Texts repeat their words, so each worker encodes a word once and keeps its
ids in a bounded cache. Words are cut only where the vocabulary's own rules
always cut, which leaves the ids of the whole text unchanged.

A vocabulary file is read once on the machine that plans the job and sent to
the tasks, so executors need no copy of it.
"""

from __future__ import annotations

import base64
import json
import re

import numpy as np

#: Characters with Unicode's White_Space property.
WHITE_SPACE = "\t-\r \x85\xa0  -     　"
#: The split pattern of byte-level vocabularies.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The split pattern of vocabularies whose tokens mark the ends of words.
WORD_END_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"""

_LETTERS, _DIGITS = "a-z\xaa\xb5\xba\xdf-\xf6\xf8-\xff", "0-9\xb2\xb3\xb9\xbc-\xbe"
#: The same for lower-cased plain text, with the commonest pieces first.
PLAIN_WORD_END_PATTERN = rf"[{_LETTERS}]+|'(?:[stmd]|re|ve|ll)|[{_DIGITS}]|[^\t-\r {_LETTERS}{_DIGITS}]+"

_encoders: dict[int, WordEncoder] = {}


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level
    vocabularies: printable bytes stand for themselves, the others take the
    characters from 256 upwards in order."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a .tiktoken rank file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _merge_of(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes]:
    """The two parts that byte-pair encoding joins last into ``token``."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        known = [(ranks.get(a + b, len(ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
        _, i = min((rank, i) for rank, i in known if rank < ranks[token])
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts[0], parts[1]


def vocabulary_from_ranks(path: str) -> str:
    """A tokenizers definition (JSON) of the vocabulary in a rank file."""
    from tokenizers import Regex, Tokenizer, models, pre_tokenizers

    ranks, character = read_ranks(path), byte_characters()
    text = lambda token: "".join(map(character.__getitem__, token))
    merges = [tuple(map(text, _merge_of(token, ranks))) for token in sorted(ranks, key=ranks.get) if len(token) > 1]
    tokenizer = Tokenizer(models.BPE(vocab={text(token): rank for token, rank in ranks.items()}, merges=merges))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(BYTE_LEVEL_PATTERN), "isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ]
    )
    return tokenizer.to_str()


def token_bytes(vocabulary: str) -> list[bytes]:
    """The bytes of each id of a byte-level vocabulary."""
    byte = {character: b for b, character in byte_characters().items()}
    ids = json.loads(vocabulary)["model"]["vocab"]
    table = [b""] * (max(ids.values()) + 1)
    for token, i in ids.items():
        table[i] = bytes(map(byte.__getitem__, token))
    return table


class PieceIds(dict):
    """The ids of pieces of text that byte-pair encoding takes whole, each
    encoded when first asked for. ``held`` is about the memory of the entries."""

    def __init__(self, model):
        self.model, self.held = model, 0
        self.characters = str.maketrans({chr(b): c for b, c in byte_characters().items()})
        self.id_bytes = [i.to_bytes(4, "little") for i in range(1 << 16)]

    def __missing__(self, piece: str) -> bytes:
        tokens = self.model.tokenize(piece.encode().decode("latin-1").translate(self.characters))
        try:
            ids = b"".join([self.id_bytes[token.id] for token in tokens])
        except IndexError:  # a larger vocabulary
            ids = b"".join([token.id.to_bytes(4, "little") for token in tokens])
        self[piece] = ids
        self.held += entry_size(piece, ids)
        return ids


def entry_size(word: str, ids: bytes) -> int:
    """About the memory of a cache entry."""
    return 190 + len(word) + len(ids)


def without_long_words(cache: dict[str, bytes], limit: int) -> tuple[dict[str, bytes], int]:
    """The short entries, as long words seldom come again, and their size; none
    if they take more than ``limit`` bytes."""
    short = {word: ids for word, ids in cache.items() if len(word) < 9}
    held = sum(map(entry_size, short, short.values()))
    return (short, held) if held <= limit else ({}, 0)


class WordEncoder:
    """Encodes texts word by word with a cache of about ``cache_bytes``, counted
    after each batch of texts.

    A new word in plain Latin letters, digits and signs is split by the
    vocabulary's pattern here and goes straight to the library's byte-pair
    model, which spares the library's slower text normalisation; any other
    word takes the library's full path. Where the vocabulary drops white space,
    a text of plain characters alone is split into such pieces at once.
    """

    def __init__(self, vocabulary: str, cache_bytes: int = 200_000_000):
        import regex
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True  # a text that spells a special token is text
        self.model = self.tokenizer.model
        #: Vocabularies with word ends lower-case texts and drop white space.
        self.drops_spaces = json.loads(vocabulary)["model"].get("end_of_word_suffix") is not None
        if self.drops_spaces:
            words, pieces = r"[^ ]+", WORD_END_PATTERN
        else:
            words, pieces = rf"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+", BYTE_LEVEL_PATTERN
        self.find_words = re.compile(words).findall
        self.find_pieces = regex.compile(pieces).findall
        self.is_plain = re.compile("[\t-\r -~\xa1-\xff]+").fullmatch
        self.find_plain_pieces = re.compile(PLAIN_WORD_END_PATTERN).findall
        self.pieces = PieceIds(self.model)
        self.cache: dict[str, bytes] = {}
        self.cache_bytes, self.held = cache_bytes, 0

    @staticmethod
    def shared(vocabulary: str) -> WordEncoder:
        """One encoder per worker process, kept from task to task."""
        key = hash(vocabulary)
        if key not in _encoders:
            _encoders[key] = WordEncoder(vocabulary)
        return _encoders[key]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if self.held + self.pieces.held > self.cache_bytes:
            self.cache, self.held = without_long_words(self.cache, self.cache_bytes // 4)
            short, held = without_long_words(self.pieces, self.cache_bytes // 4)
            self.pieces.clear()
            self.pieces.update(short)
            self.pieces.held = held
        if not self.drops_spaces:
            return self._encode_words(texts)
        plain = [self._is_plain_text(text) for text in texts]
        others = iter(self._encode_words([text for text, simple in zip(texts, plain) if not simple]))
        ids = self.pieces.__getitem__
        return [
            b"".join(map(ids, self.find_plain_pieces(text.lower()))) if simple else next(others)
            for text, simple in zip(texts, plain)
        ]

    def _is_plain_text(self, text: str) -> bool:
        return self.is_plain(text) is not None and "<|" not in text

    def _encode_words(self, texts: list[str]) -> list[bytes]:
        rows = [self.find_words(text) for text in texts]
        rest = []
        new = set().union(*rows).difference(self.cache)
        for word in new:
            if self._is_plain_text(word):
                self.cache[word] = b"".join(map(self.pieces.__getitem__, self._pieces(word.lower() if self.drops_spaces else word)))
            else:
                rest.append(word)
        for start in range(0, len(rest), 2000):
            self._learn(rest[start : start + 2000])
        ids = self.cache.__getitem__
        self.held += sum(entry_size(word, ids(word)) for word in new)
        return [b"".join(map(ids, row)) for row in rows]

    def _pieces(self, word: str) -> list[str]:
        """The parts of a plain word that the vocabulary encodes apart. Most
        words are letters alone or letters and one sign, which need no pattern."""
        letters = word[1:] if word[0] == " " and len(word) > 1 else word
        if letters.isalpha():
            return [word]
        if letters[-1] in ",." and letters[:-1].isalpha():
            return [word[:-1], word[-1]]
        return self.find_pieces(word)

    def _learn(self, new: list[str]) -> None:
        encoding = self.tokenizer.encode(new, is_pretokenized=True, add_special_tokens=False)
        ids = np.array(encoding.ids, "<u4").tobytes()
        owners = np.array(encoding.word_ids, np.int64)
        cuts = (4 * np.searchsorted(owners, np.arange(len(new) + 1))).tolist()
        for i, word in enumerate(new):
            self.cache[word] = ids[cuts[i] : cuts[i + 1]]
