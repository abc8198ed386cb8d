"""The ``.warc.zst`` container: a dictionary in a skippable frame, then one frame per record.

Individual records are too short to compress well. A shared dictionary captures their common
content while still allowing each record to be fetched and decompressed independently.
"""

import io
import struct
from collections.abc import Iterator, Sequence
from typing import BinaryIO

import zstandard

# Magic numbers for the skippable dictionary frame and for a standard frame.
DICTIONARY_FRAME_MAGIC = struct.pack("<I", 0x184D2A5D)
_FRAME_MAGIC = zstandard.FRAME_HEADER

# Training fails with too few samples, so records are repeated to reach this minimum.
_MIN_SAMPLES = 32
_MIN_DICTIONARY_BYTES = 1024
# Fixed segment and match lengths let the trainer skip its parameter search.
_SEGMENT_BYTES, _MATCH_BYTES = 512, 8


def train_dictionary(records: Sequence[bytes], size: int, level: int) -> bytes:
    """Train a compression dictionary on one or more records.

    The size limit is the smaller of ``size`` bytes and a tenth of the records' total size, but
    never less than ``_MIN_DICTIONARY_BYTES``.
    """
    size = max(min(size, sum(map(len, records)) // 10), _MIN_DICTIONARY_BYTES)
    samples = list(records) * -(-_MIN_SAMPLES // len(records))
    dictionary = zstandard.train_dictionary(
        size, samples, k=_SEGMENT_BYTES, d=_MATCH_BYTES, split_point=1.0, level=level
    )
    return dictionary.as_bytes()


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build the skippable frame that stores the compressed dictionary at an archive's start."""
    content = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)
    return DICTIONARY_FRAME_MAGIC + struct.pack("<I", len(content)) + content


def compress_records(
    records: Iterator[bytes], dictionary: bytes, level: int
) -> Iterator[bytes]:
    """Compress each record into its own frame, with its size, checksum and dictionary id."""
    compression_dict = zstandard.ZstdCompressionDict(dictionary)
    compressor = zstandard.ZstdCompressor(
        level, dict_data=compression_dict, write_checksum=True
    )
    return map(compressor.compress, records)


def read_dictionary(archive: BinaryIO) -> zstandard.ZstdCompressionDict | None:
    """Read the archive's dictionary, if any, leaving the file positioned at the first record."""
    if archive.read(len(DICTIONARY_FRAME_MAGIC)) != DICTIONARY_FRAME_MAGIC:
        archive.seek(0)
        return None
    content = archive.read(*struct.unpack("<I", archive.read(4)))
    if content.startswith(_FRAME_MAGIC):
        content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
    return zstandard.ZstdCompressionDict(content)


def open_decompressed(archive: BinaryIO) -> BinaryIO:
    """Return all of an archive's records as a single stream that decompresses on read."""
    decompressor = zstandard.ZstdDecompressor(dict_data=read_dictionary(archive))
    return io.BufferedReader(
        decompressor.stream_reader(archive, read_across_frames=True), 1 << 18
    )
