"""PNG decoding and image vectors. The pictures are drawn at random for the tests."""

import struct
import zlib

import numpy as np
import pytest

from vitrine.functions import png
from vitrine.operators import embeddings


def _chunk(kind, body):
    return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))


def _filtered(lines, step, kinds):
    """Lines (rows of bytes) as a PNG stream, each filtered by the kind that its turn names."""
    out, above = b"", np.zeros(lines.shape[1], int)
    for y, line in enumerate(lines.astype(int)):
        left = np.concatenate([np.zeros(step, int), line])[: len(line)]
        corner = np.concatenate([np.zeros(step, int), above])[: len(line)]
        guess = left + above - corner
        order = np.abs(np.stack([guess - left, guess - above, guess - corner])).argmin(axis=0)
        paeth = np.choose(order, [left, above, corner])
        kind = kinds[y % len(kinds)]
        out += bytes([kind]) + bytes(((line - [0 * line, left, above, (left + above) // 2, paeth][kind]) % 256).astype(np.uint8))
        above = line
    return out


def _encode(samples, depth, colour, interlaced=False, kinds=(0, 1, 2, 3, 4), palette=b"", note=b""):
    height, width, channels = samples.shape

    def lines(part):
        rows = part.reshape(len(part), -1)
        if depth == 16:
            return np.repeat(rows, 2, axis=1)  # both bytes alike
        if depth == 8:
            return rows
        bits = np.unpackbits(rows.astype(np.uint8)[:, :, None], axis=2)[:, :, 8 - depth :]
        return np.packbits(bits.reshape(len(rows), -1), axis=1)

    parts = [samples]
    if interlaced:
        parts = [samples[top::down, left::across] for left, top, across, down in png.PASSES]
    step = max(depth * channels // 8, 1)
    data = b"".join(_filtered(lines(part), step, kinds) for part in parts if part.size)
    packed = zlib.compress(data)
    return b"".join([
        png.SIGNATURE,
        _chunk(b"IHDR", struct.pack(">IIBBBBB", width, height, depth, colour, 0, 0, interlaced)),
        _chunk(b"tEXt", note),
        _chunk(b"PLTE", palette) if palette else b"",
        _chunk(b"IDAT", packed[: len(packed) // 2]),
        _chunk(b"IDAT", packed[len(packed) // 2 :]),
        _chunk(b"IEND", b""),
    ])


@pytest.mark.parametrize("interlaced", [False, True])
@pytest.mark.parametrize("colour, depth", [(0, 1), (0, 2), (0, 4), (0, 8), (0, 16), (2, 8), (2, 16), (3, 2), (3, 8), (4, 8), (6, 8), (6, 16)])
def test_pictures_round_trip(colour, depth, interlaced):
    draw = np.random.default_rng(depth * 10 + colour)
    for height, width in ((1, 1), (3, 2), (13, 11)):
        most = 2 ** min(depth, 8)
        samples = draw.integers(0, most, (height, width, png.CHANNELS[colour]))
        palette = draw.integers(0, 256, (most, 3)).astype(np.uint8)
        found = png.decode(_encode(samples, depth, colour, interlaced, palette=palette.tobytes() if colour == 3 else b""))
        if colour == 3:
            expected = palette[samples[:, :, 0]]
        elif colour in (0, 4):
            expected = np.repeat(samples[:, :, :1] * 255 // (most - 1), 3, axis=2)
        else:
            expected = samples[:, :, :3]
        assert np.array_equal(found, expected)


def test_damaged_pictures_are_refused():
    whole = _encode(np.full((5, 4, 3), 7), 8, 2)
    for end in range(len(whole)):
        with pytest.raises(ValueError):
            png.decode(whole[:end])
    for at in range(len(whole)):
        with pytest.raises(ValueError):
            png.decode(whole[:at] + bytes([whole[at] ^ 1]) + whole[at + 1 :])


def test_every_product_gets_a_vector_and_a_status(spark):
    draw = np.random.default_rng(3)
    picture = draw.integers(0, 256, (24, 16, 3))
    good, noted = _encode(picture, 8, 2), _encode(picture, 8, 2, kinds=(4,), note=b"another comment")
    files = [("a.jpg", good), ("b.jpg", noted), ("c.jpg", good[:-5]), ("d.jpg", b""), ("e.jpg", None), ("f.jpg", _encode(np.zeros((2, 3, 1), int), 8, 0))]
    images = spark.createDataFrame(files, "path string, content binary")
    products = spark.createDataFrame([(n, f"{n}.jpg") for n in "abcdefg"] + [("none", None)], "product_id string, image_path string")
    factory = embeddings.colour_grid_encoder_factory()
    rows = {r.product_id: r for r in embeddings.embed_images(products, images, factory, 48).collect()}
    assert {k: r.status for k, r in rows.items()} == {
        "a": "encoded", "b": "encoded", "c": "unreadable", "d": "unreadable", "e": "unreadable", "f": "encoded",
        "g": "missing", "none": "no_image",
    }
    cells = picture.reshape(4, 6, 4, 4, 3).mean(axis=(1, 3)).ravel()
    assert np.allclose(rows["a"].embedding, cells / np.linalg.norm(cells), atol=1e-6)
    assert rows["a"].embedding == rows["b"].embedding
    assert all(not any(rows[k].embedding) and len(rows[k].embedding) == 48 for k in ("c", "d", "e", "f", "g", "none"))
