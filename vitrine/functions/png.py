"""Decode PNG pictures to arrays of red, green and blue.

Covers all colour types, bit depths and interlacing of the format. Anything but a whole, undamaged picture raises
``ValueError``. Transparency is ignored, and 16-bit samples keep their high byte.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"
#: Samples per pixel by colour type: grey, RGB, palette, grey with alpha, RGB with alpha.
CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
#: First column and row of the seven interlaced passes, and the steps between their columns and rows.
PASSES = [(0, 0, 8, 8), (4, 0, 8, 8), (0, 4, 4, 8), (2, 0, 4, 4), (0, 2, 2, 4), (1, 0, 2, 2), (0, 1, 1, 2)]


def _chunks(data: bytes) -> list[tuple[bytes, bytes]]:
    """Type and content of each chunk up to the end mark, checksums verified."""
    if data[:8] != SIGNATURE:
        raise ValueError("not a PNG picture")
    found, at = [], 8
    while not found or found[-1][0] != b"IEND":
        if at + 12 > len(data):
            raise ValueError("picture is cut off")
        (size,) = struct.unpack_from(">I", data, at)
        kind, body = data[at + 4 : at + 8], data[at + 8 : at + 8 + size]
        if at + 12 + size > len(data) or zlib.crc32(kind + body) != struct.unpack_from(">I", data, at + 8 + size)[0]:
            raise ValueError("damaged chunk")
        found.append((kind, body))
        at += 12 + size
    return found


def _predicted(kind: int, line: bytearray, above: bytearray, step: int) -> None:
    """Undo the average (3) or Paeth (4) filter, where each byte depends on the one before."""
    for i in range(len(line)):
        left = line[i - step] if i >= step else 0
        up = above[i]
        if kind == 3:
            line[i] = (line[i] + (left + up) // 2) & 255
            continue
        corner = above[i - step] if i >= step else 0
        to_left, to_up, to_corner = abs(up - corner), abs(left - corner), abs(left + up - 2 * corner)
        nearest = left if to_left <= to_up and to_left <= to_corner else up if to_up <= to_corner else corner
        line[i] = (line[i] + nearest) & 255


def _lines(data: bytes, width: int, height: int, bits: int) -> tuple[np.ndarray, bytes]:
    """Unfiltered lines of one pass, and what follows it. ``bits`` counts those of a pixel."""
    size, step = (width * bits + 7) // 8, max(bits // 8, 1)
    if len(data) < (size + 1) * height:
        raise ValueError("too few pixels")
    rows, above = np.zeros((height, size), np.uint8), bytearray(size)
    for y in range(height):
        start = y * (size + 1)
        kind, line = data[start], np.frombuffer(data, np.uint8, size, start + 1)
        if kind == 1:
            padded = np.zeros(-(-size // step) * step, np.uint8)
            padded[:size] = line
            line = np.add.accumulate(padded.reshape(-1, step), axis=0, dtype=np.uint8).ravel()[:size]
        elif kind == 2:
            line = line + np.frombuffer(above, np.uint8)
        elif kind in (3, 4):
            line = bytearray(line)
            _predicted(kind, line, above, step)
            line = np.frombuffer(line, np.uint8)
        elif kind:
            raise ValueError("unknown filter")
        rows[y] = line
        above = bytearray(line)
    return rows, data[(size + 1) * height :]


def _samples(rows: np.ndarray, width: int, depth: int, channels: int) -> np.ndarray:
    """Samples of unfiltered lines, as stored: height x width x channels."""
    if depth == 16:
        rows = rows[:, ::2]
    elif depth < 8:
        bits = np.unpackbits(rows, axis=1).reshape(len(rows), -1, depth)
        rows = (bits << np.arange(depth - 1, -1, -1, dtype=np.uint8)).sum(axis=2, dtype=np.uint8)
    return rows[:, : width * channels].reshape(len(rows), width, channels)


def decode(data: bytes) -> np.ndarray:
    """The picture's pixels as a height x width x 3 array of bytes."""
    chunks = _chunks(data)
    if chunks[0][0] != b"IHDR" or len(chunks[0][1]) != 13:
        raise ValueError("no header")
    width, height, depth, colour, packing, filtering, interlaced = struct.unpack(">IIBBBBB", chunks[0][1])
    depths = {0: (1, 2, 4, 8, 16), 3: (1, 2, 4, 8)}.get(colour, (8, 16))
    if not width or not height or colour not in CHANNELS or depth not in depths or packing or filtering or interlaced > 1:
        raise ValueError("bad header")
    channels = CHANNELS[colour]
    # A line takes at least its filter byte, so a small file can't claim a picture that fills the memory.
    stream = zlib.decompressobj()
    limit = height * ((width * channels * depth + 7) // 8 + 1) * 2 + 64
    try:
        pixels = stream.decompress(b"".join(body for kind, body in chunks if kind == b"IDAT"), limit)
    except zlib.error as error:
        raise ValueError("damaged pixels") from error
    if not stream.eof:
        raise ValueError("pixels are cut off")
    if len(pixels) < height:
        raise ValueError("too few pixels")
    if interlaced:
        samples = np.zeros((height, width, channels), np.uint8)
        for left, top, across, down in PASSES:
            wide, high = -(-(width - left) // across), -(-(height - top) // down)
            if wide > 0 and high > 0:
                rows, pixels = _lines(pixels, wide, high, channels * depth)
                samples[top::down, left::across] = _samples(rows, wide, depth, channels)
    else:
        samples = _samples(_lines(pixels, width, height, channels * depth)[0], width, depth, channels)
    if colour == 3:
        palette = np.frombuffer(b"".join(body for kind, body in chunks if kind == b"PLTE"), np.uint8)
        if len(palette) % 3 or samples.max() >= len(palette) // 3:
            raise ValueError("colour outside the palette")
        return palette.reshape(-1, 3)[samples[:, :, 0]]
    if colour in (0, 4):
        grey = samples[:, :, :1]
        return np.repeat(grey * np.uint8(255 // (2**depth - 1)) if depth < 8 else grey, 3, axis=2)
    return samples[:, :, :3]
