"""Match criteria for repeats. Texts are sorted as fixed-width symbols: bytes or hashed words."""

from collections.abc import Callable
from dataclasses import dataclass

from xxhash import xxh3_64_digest


@dataclass(frozen=True)
class MatchConfig:
    """Defines a repeat as ``length`` symbols, each encoded as ``width`` bytes by ``encode``.

    If ``within_texts`` is false, only an occurrence in another text counts as a repeat.
    """

    length: int
    width: int = 1
    encode: Callable[[bytes], bytes] = bytes
    within_texts: bool = True

    @property
    def size(self) -> int:
        """The size of one encoded repeat, in bytes."""
        return self.length * self.width

    def part(self, encoded: bytes, start: int, num_suffixes: int = 1) -> bytes:
        """Return the bytes covering ``num_suffixes`` consecutive suffixes from symbol ``start``."""
        return encoded[
            start * self.width : (start + num_suffixes + self.length - 1) * self.width
        ]


def shared_words_config(length: int) -> MatchConfig:
    """Return a config matching ``length`` consecutive words across texts, ignoring whitespace."""
    return MatchConfig(length, width=8, encode=_hash_words, within_texts=False)


def _hash_words(text: bytes) -> bytes:
    return b"".join(map(xxh3_64_digest, text.split()))
