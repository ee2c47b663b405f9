"""PNG pictures as pixel arrays, and the regions of one colour in them."""

from __future__ import annotations

import struct
import zlib
from dataclasses import dataclass

import numpy as np

_SIGNATURE = b"\x89PNG\r\n\x1a\n"
_CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}  # grey, RGB, palette, grey and alpha, RGB and alpha


def decode_png(data: bytes, max_pixels: int = 100_000_000) -> np.ndarray:
    """Pixels of a PNG picture as (height, width, 3) bytes. Transparency is ignored.

    Takes 8 bits a channel without interlacing. Raises ValueError for anything else, for
    pictures of over ``max_pixels`` and for data that is cut off.
    """
    if not data.startswith(_SIGNATURE):
        raise ValueError("not a PNG picture" if data else "no data")
    at, header, palette, packed = len(_SIGNATURE), None, None, []
    while at + 8 <= len(data):
        length, kind = struct.unpack_from(">I4s", data, at)
        body = data[at + 8:at + 8 + length]
        if kind == b"IHDR" and len(body) == 13:
            header = struct.unpack(">IIBBBBB", body)
        elif kind == b"PLTE":
            palette = np.frombuffer(body[:len(body) // 3 * 3], np.uint8).reshape(-1, 3)
        elif kind == b"IDAT":
            packed.append(body)
        elif kind == b"IEND":
            break
        at += 12 + length
    if header is None:
        raise ValueError("the picture has no header")
    width, height, depth, colours, _, _, interlaced = header
    if depth != 8 or interlaced or colours not in _CHANNELS:
        raise ValueError("only 8 bits a channel without interlacing can be read")
    if not 0 < width * height <= max_pixels:
        raise ValueError(f"a picture of {width} x {height} pixels can't be read")
    n = _CHANNELS[colours]
    size = height * (1 + width * n)
    try:
        raw = zlib.decompressobj().decompress(b"".join(packed), size)
    except zlib.error as exc:
        raise ValueError("the picture's data is damaged") from exc
    if len(raw) < size:
        raise ValueError("the picture is cut off")
    lines = np.frombuffer(raw, np.uint8).reshape(height, 1 + width * n)
    pixels = _unfiltered(lines[:, 0], lines[:, 1:].reshape(height, width, n))
    if colours == 3:
        if palette is None or pixels.max() >= len(palette):
            raise ValueError("the picture's palette lacks a colour")
        return palette[pixels[:, :, 0]]
    return pixels[:, :, :3] if n >= 3 else np.repeat(pixels[:, :, :1], 3, axis=2)


def _unfiltered(filters: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """Undo the prediction of each line from its left and upper neighbours."""
    if not filters.any():
        return lines
    out = np.zeros_like(lines)
    above = np.zeros_like(lines[0])
    for y, (kind, line) in enumerate(zip(filters.tolist(), lines, strict=True)):
        if kind == 0:
            out[y] = line
        elif kind == 1:
            out[y] = np.cumsum(line, axis=0, dtype=np.uint8)
        elif kind == 2:
            out[y] = line + above
        elif kind in (3, 4):
            left = corner = np.zeros(lines.shape[2], np.int64)
            for x in range(lines.shape[1]):
                up = above[x].astype(np.int64)
                if kind == 3:
                    guess = (left + up) // 2
                else:
                    off = [np.abs(up - corner), np.abs(left - corner), np.abs(left + up - 2 * corner)]
                    guess = np.where((off[0] <= off[1]) & (off[0] <= off[2]), left, np.where(off[1] <= off[2], up, corner))
                left, corner = (line[x] + guess) % 256, up
                out[y, x] = left
        else:
            raise ValueError("the picture's data is damaged")
        above = out[y]
    return out


@dataclass
class Regions:
    """Connected areas of one colour: number of each pixel's region, and the regions' places and sizes."""

    label: np.ndarray
    colour: np.ndarray
    area: np.ndarray
    top: np.ndarray
    bottom: np.ndarray
    left: np.ndarray
    right: np.ndarray


def regions(pixels: np.ndarray) -> Regions:
    """Regions of pixels that have one colour and touch side by side. ``bottom`` and ``right`` are inclusive."""
    height, width, _ = pixels.shape
    code = pixels.astype(np.int64) @ np.array([65536, 256, 1])
    # Runs within a line, joined with equal runs of the next line until nothing changes.
    begins = np.ones((height, width), bool)
    begins[:, 1:] = code[:, 1:] != code[:, :-1]
    run = np.cumsum(begins).reshape(height, width) - 1
    touch = code[1:] == code[:-1]
    upper, lower = run[:-1][touch], run[1:][touch]
    root = np.arange(run[-1, -1] + 1)
    while True:
        least = np.minimum(root[upper], root[lower])
        joined = root.copy()
        np.minimum.at(joined, root[upper], least)
        np.minimum.at(joined, root[lower], least)
        joined = joined[joined]
        if (joined == root).all():
            break
        root = joined
    _, number = np.unique(root, return_inverse=True)
    y, x = np.nonzero(begins)
    ends = np.append(np.flatnonzero(begins.ravel())[1:], height * width) - 1
    n = int(number.max()) + 1
    area = np.bincount(number, ends % width - x + 1, n).astype(np.int64)
    top, left = np.full(n, height), np.full(n, width)
    bottom, right = np.zeros(n, np.int64), np.zeros(n, np.int64)
    np.minimum.at(top, number, y)
    np.maximum.at(bottom, number, y)
    np.minimum.at(left, number, x)
    np.maximum.at(right, number, ends % width)
    colour = np.zeros((n, 3), np.uint8)
    colour[number] = pixels[y, x]
    return Regions(number[run], colour, area, top, bottom, left, right)
