"""Faces in drawn pictures.

``DrawnFaces`` finds faces drawn in plain colours: an oval with two equal dark eyes side by
side above a dark mouth. It is a detector for ``inference.embed_faces``; for photographs
pass a detector of your own there.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.pictures import Regions, decode_png, regions
from agora.operators.content import clean_actor_catalog
from agora.operators.inference import embed_faces

MIN_HEAD = 8  # pixels a head is wide and high at least
SCALE = 64.0  # pixels that count as much as a colour's full range


class DrawnFaces:
    """Called on a picture's bytes, returns (confidence, vector) of every face, the most confident first.

    The vector holds the colours of head, eyes and mouth and their sizes and distances, so
    one person's faces lie close together wherever they stand in a picture.
    """

    def __call__(self, data: bytes) -> list[tuple[float, list[float]]]:
        found = regions(decode_png(bytes(data)))
        around = self._surrounding(found)
        width, height = found.right - found.left + 1, found.bottom - found.top + 1
        faces = []
        for head in np.flatnonzero((width >= MIN_HEAD) & (height >= MIN_HEAD)).tolist():
            face = self._face(found, head, np.flatnonzero(around == head))
            if face:
                faces.append((-face[0], int(found.left[head]), face))
        return [face for _, _, face in sorted(faces)]

    @staticmethod
    def _surrounding(found: Regions) -> np.ndarray:
        """For each region the one on its left, if its top, bottom and right border on that as well, else -1."""
        label = np.pad(found.label, 1, constant_values=-1)
        n = len(found.area)
        lines, columns = np.indices(found.label.shape)
        # One pixel of every region on each of its four sides.
        sides = []
        for coordinate, value, step in ((columns, found.left, (0, -1)), (columns, found.right, (0, 1)),
                                        (lines, found.top, (-1, 0)), (lines, found.bottom, (1, 0))):
            y, x = np.nonzero(coordinate == value[found.label])
            beside = np.full(n, -1)
            beside[found.label[y, x]] = label[y + 1 + step[0], x + 1 + step[1]]
            sides.append(beside)
        same = (sides[0] == sides[1]) & (sides[0] == sides[2]) & (sides[0] == sides[3])
        return np.where(same, sides[0], -1)

    @staticmethod
    def _face(found: Regions, head: int, inside: np.ndarray) -> tuple[float, list[float]] | None:
        width, height = found.right[head] - found.left[head] + 1, found.bottom[head] - found.top[head] + 1
        dark = found.colour.sum(axis=1, dtype=np.int64)
        inside = inside[dark[inside] < dark[head]]
        if len(inside) != 3:
            return None
        left, right, mouth = inside[np.lexsort([found.left[inside], found.top[inside]])].tolist()
        alike = (found.area[left] == found.area[right] and (found.colour[left] == found.colour[right]).all()
                 and found.top[left] == found.top[right] and found.bottom[left] == found.bottom[right])
        below = found.top[mouth] > found.bottom[left]
        wide = found.right[mouth] - found.left[mouth] >= found.bottom[mouth] - found.top[mouth]
        if not (alike and below and wide):
            return None

        def middle(region: int) -> float:
            return (found.left[region] + found.right[region]) / 2

        # An ellipse fills pi / 4 of its frame; eyes and mouth are centred in it.
        filled = (found.area[head] + found.area[inside].sum()) / (width * height)
        centre = middle(head)
        off_eyes, off_mouth = (abs(x - centre) / width for x in ((middle(left) + middle(right)) / 2, middle(mouth)))
        confidence = max(0.0, 1 - 3 * abs(filled - math.pi / 4)) * max(0.0, 1 - 2 * off_eyes - 2 * off_mouth)
        sizes = [width, height, middle(right) - middle(left), found.right[left] - found.left[left] + 1,
                 found.top[left] - found.top[head], found.right[mouth] - found.left[mouth] + 1,
                 found.top[mouth] - found.top[head]]
        colours = found.colour[[head, left, mouth]].ravel() / 255.0
        return float(confidence), [*colours.tolist(), *(float(s) / SCALE for s in sizes)]


def detect_faces(actors: DataFrame, users: DataFrame, photos: DataFrame, detector_factory=DrawnFaces,
                 min_confidence: float = 0.5) -> DataFrame:
    """Faces in all pictures that actors and selfies name, in the layout of ``embed_faces``.

    ``photos`` has ``object_key`` and ``content``. A picture that can't be read and one that
    was never stored give a row with the error. Pictures are searched where they are read
    and only the faces are joined to the names, so picture bytes are never shuffled.
    """
    named = (clean_actor_catalog(actors).select("path").union(users.select("selfie_photo"))
             .where("path IS NOT NULL AND path <> ''").distinct().withColumnRenamed("path", "image_path"))
    faces = embed_faces(photos, detector_factory, "object_key", "content", min_confidence)
    stored = photos.select(F.col("object_key").alias("image_path"))
    absent = named.join(stored, "image_path", "left_anti").withColumn("error", F.lit("FileNotFoundError: not stored"))
    return faces.join(named, "image_path", "left_semi").unionByName(absent, allowMissingColumns=True)
