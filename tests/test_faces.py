"""Face detection on pictures that the tests draw themselves."""

import struct
import zlib

import numpy as np
import pytest

from agora.functions.pictures import decode_png, regions
from agora.operators.faces import DrawnFaces, detect_faces

# Made-up people: colours of head, eyes and mouth, half width and height, distance and size of the eyes, width of the mouth.
ANN = ((200, 150, 120), (20, 30, 60), (60, 20, 20), 11, 15, 10, 3, 7)
BEN = ((230, 170, 110), (10, 50, 10), (20, 20, 40), 9, 13, 6, 1, 9)
CLEO = ((170, 120, 140), (40, 10, 50), (10, 40, 40), 12, 16, 8, 3, 5)


def draw(people, width=120, without=()):
    """Side by side on a plain background with a floor; ``without`` names what the last one lacks."""
    pixels = np.full((50, width, 3), (90, 160, 230), np.uint8)
    pixels[42:] = (90, 140, 90)
    y, x = np.indices(pixels.shape[:2])
    for i, (head, eyes, mouth, a, b, apart, size, smile) in enumerate(people):
        lacks = without if i == len(people) - 1 else ()
        cx, cy = 18 + 36 * i, 22 + i
        pixels[((x - cx) / a) ** 2 + ((y - cy) / b) ** 2 <= 1] = head
        for side, name in ((-1, "left eye"), (1, "right eye")):
            if name not in lacks:
                ex = cx + side * apart // 2
                pixels[cy - 5:cy - 5 + size, ex - size // 2:ex + size // 2 + 1] = eyes
        if "mouth" not in lacks:
            pixels[cy + 5:cy + 7, cx - smile // 2:cx + smile // 2 + 1] = mouth
    return pixels


def png(pixels, kinds=(0,), colours=2, palette=None):
    """A PNG file whose lines use the given filters in turn."""
    height, width, n = pixels.shape
    grid = np.zeros((height + 1, width + 1, n), np.int64)
    grid[1:, 1:] = pixels
    raw = b""
    for y in range(1, height + 1):
        kind = kinds[y % len(kinds)]
        left, up, corner = grid[y, :-1], grid[y - 1, 1:], grid[y - 1, :-1]
        off = np.abs(np.stack([up - corner, left - corner, left + up - 2 * corner]))
        paeth = np.choose(np.argmin(off, axis=0), [left, up, corner])
        guess = [0, left, up, (left + up) // 2, paeth][kind]
        raw += bytes([kind]) + ((grid[y, 1:] - guess) % 256).astype(np.uint8).tobytes()

    def chunk(kind, body):
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))

    return (b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", struct.pack(">IIBBBBB", width, height, 8, colours, 0, 0, 0))
            + (chunk(b"PLTE", palette.tobytes()) if palette is not None else b"")
            + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b""))


@pytest.mark.parametrize("kinds", [(0,), (1,), (2,), (3,), (4,), (4, 1, 3, 0, 2)])
def test_pictures_are_read_whatever_their_filters(kinds):
    r = np.random.default_rng(1)
    for pixels in (draw([ANN, BEN]), r.integers(0, 256, (7, 9, 3)).astype(np.uint8)):
        assert (decode_png(png(pixels, kinds)) == pixels).all()
    clear = r.integers(0, 256, (5, 6, 4)).astype(np.uint8)
    assert (decode_png(png(clear, kinds, 6)) == clear[:, :, :3]).all()
    grey = clear[:, :, :1]
    assert (decode_png(png(grey, kinds, 0)) == grey).all()
    palette = r.integers(0, 256, (256, 3)).astype(np.uint8)
    assert (decode_png(png(grey, kinds, 3, palette)) == palette[grey[:, :, 0]]).all()


def test_regions_equal_a_flood_fill():
    r = np.random.default_rng(2)
    pixels = np.repeat(r.integers(0, 2, (20, 30, 1)), 3, axis=2).astype(np.uint8)
    found = regions(pixels)
    seen = np.full((20, 30), -1)
    for start in np.ndindex(20, 30):
        if seen[start] >= 0:
            continue
        number, todo, area = found.label[start], [start], []
        seen[start] = number
        while todo:
            y, x = todo.pop()
            area.append((y, x))
            for near in ((y + 1, x), (y - 1, x), (y, x + 1), (y, x - 1)):
                if 0 <= near[0] < 20 and 0 <= near[1] < 30 and seen[near] < 0 and (pixels[near] == pixels[start]).all():
                    seen[near] = number
                    todo.append(near)
        ys, xs = zip(*area, strict=True)
        assert (found.area[number], found.top[number], found.bottom[number], found.left[number], found.right[number]) == (
            len(area), min(ys), max(ys), min(xs), max(xs))
    assert (seen == found.label).all()


def test_only_whole_faces_count():
    detect = DrawnFaces()
    assert [len(detect(png(draw(people)))) for people in ([], [ANN], [ANN, BEN], [CLEO, BEN, ANN])] == [0, 1, 2, 3]
    for missing in (["left eye"], ["right eye"], ["mouth"], ["left eye", "right eye"], ["left eye", "right eye", "mouth"]):
        assert len(detect(png(draw([ANN, BEN], without=missing)))) == 1
    assert all(0.5 <= confidence <= 1 for confidence, _ in detect(png(draw([CLEO, BEN, ANN]))))


def test_faces_of_one_person_are_nearest_to_each_other(spark):
    pictures = {"raw/a.jpg": [ANN], "b.jpg": [BEN], "c.jpg": [CLEO], "all.jpg": [CLEO, ANN, BEN]}
    photos = [(k.removeprefix("raw/"), bytearray(png(draw(p)))) for k, p in pictures.items()]
    photos += [("cut.jpg", photos[0][1][:90]), ("page.jpg", bytearray(b"<html>")), ("empty.jpg", bytearray()),
               ("plain.jpg", bytearray(png(draw([])))), ("not named.jpg", photos[0][1])]
    actors = spark.createDataFrame([(f"n{i}", k) for i, k in enumerate([*list(pictures)[:3], "gone.jpg", None, ""])],
                                   "nconst string, path string").selectExpr(
        "nconst", "'A' primary_name", "'1950' birth_year", "'' death_year", "path")
    users = spark.createDataFrame([(k,) for k in ("all.jpg", "all.jpg", "cut.jpg", "page.jpg", "empty.jpg", "plain.jpg",
                                                  "", None)], "selfie_photo string")
    rows = detect_faces(actors, users, spark.createDataFrame(photos, "object_key string, content binary")).collect()
    errors = {r.image_path: r.error for r in rows if r.error}
    assert set(errors) == {"cut.jpg", "page.jpg", "empty.jpg", "gone.jpg"} and "cut off" in errors["cut.jpg"]
    faces = [r for r in rows if not r.error]
    assert sorted(r.face_id for r in faces) == ["a.jpg-1", "all.jpg-1", "all.jpg-2", "all.jpg-3", "b.jpg-1", "c.jpg-1"]
    vectors = {r.face_id: np.array(r.embedding) for r in faces}
    matched = set()
    for single in ("a.jpg-1", "b.jpg-1", "c.jpg-1"):
        matched.add(min((k for k in vectors if k != single), key=lambda k: np.linalg.norm(vectors[k] - vectors[single])))
    assert matched == {"all.jpg-1", "all.jpg-2", "all.jpg-3"}
