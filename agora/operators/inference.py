"""Batch model inference over DataFrames, and text retrieval built on it.

``run_model`` applies a caller-supplied model to one text column. The model is
built once per task from ``model_factory`` and called on up to ``MODEL_ROWS`` rows; when a
call fails, its rows are retried one by one so that a single bad input
yields an error on its own row and never stops the rest.

``HashingEmbedder`` is a small self-contained text model (signed feature
hashing of word tokens, L2-normalised) used when no other model is supplied;
``ExtractiveAnswerer`` plays the same part for answering filled prompts.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.operators.iterate import cut_lineage
from agora.operators.pairs import small_side
from agora.operators.vectors import knn

# Rows that a model gets at a time, so that a task's memory doesn't grow with its rows.
MODEL_ROWS = 256

_TOKEN = re.compile(r"\w+", re.UNICODE)


class HashingEmbedder:
    """Text to a fixed-width unit vector by signed hashing of lower-cased words."""

    def __init__(self, dim: int = 256):
        self.dim = dim

    def __call__(self, texts: list[str]) -> list[list[float]]:
        out = []
        for text in texts:
            if not isinstance(text, str):
                raise ValueError("text is missing")
            vec = np.zeros(self.dim, dtype=np.float64)
            for tok in _TOKEN.findall(text.lower()):
                h = zlib.crc32(tok.encode("utf-8"))
                vec[h % self.dim] += 1.0 if (h >> 31) & 1 else -1.0
            norm = np.linalg.norm(vec)
            out.append((vec / norm if norm > 0 else vec).astype(np.float32).tolist())
        return out


def run_model(df: DataFrame, input_col: str, model_factory: Callable[[], Callable],
              output_col: str, output_type: str, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``output_col`` (the model's result) and ``error``."""
    schema = ", ".join([f"`{c}` {t}" for c, t in
                        [(c, df.schema[c].dataType.simpleString()) for c in keep]]
                       + [f"`{output_col}` {output_type}", "error string"])

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = model_factory()
        for b in (whole.iloc[at:at + MODEL_ROWS] for whole in batches for at in range(0, len(whole), MODEL_ROWS)):
            texts = b[input_col].tolist()
            results: list = [None] * len(texts)
            errors: list = [None] * len(texts)
            try:
                results = list(model(texts))
                if len(results) != len(texts):
                    raise ValueError("model returned a different number of results")
            except Exception:
                results = [None] * len(texts)
                for i, text in enumerate(texts):
                    try:
                        results[i] = model([text])[0]
                    except Exception as exc:
                        errors[i] = f"{type(exc).__name__}: {exc}"
            out = b[keep].copy()
            out[output_col] = results
            out["error"] = errors
            yield out

    return df.select(*keep, input_col).mapInPandas(apply, schema)


def embed_texts(df: DataFrame, id_col: str, text_col: str,
                model_factory: Callable[[], Callable] = HashingEmbedder) -> DataFrame:
    """``(id_col, embedding, error)`` for every row."""
    return run_model(df, text_col, model_factory, "embedding", "array<float>", [id_col])


# Separator between retrieved documents, and the prompt that frames them.
CONTEXT_SEPARATOR = "\n\n"
PROMPT_TEMPLATE = ("Use the context below to answer the question.\n\n"
                   "Context:\n{context}\n\nQuestion: {question}\nAnswer:")


def retrieval_context(questions: DataFrame, documents: DataFrame, k: int = 4,
                      model_factory: Callable[[], Callable] = HashingEmbedder,
                      template: str = PROMPT_TEMPLATE) -> DataFrame:
    """For each question, the ``k`` nearest documents and the filled prompt.

    questions: (question_id, question); documents: (doc_id, text). Both are
    embedded with the same model; neighbours come from the exact search in
    ``agora.operators.vectors.knn``; the context joins the documents in rank
    order.
    """
    q_vec = embed_texts(questions, "question_id", "question", model_factory)
    d_vec = embed_texts(documents, "doc_id", "text", model_factory).persist()
    hits = cut_lineage(knn(q_vec.where(F.col("embedding").isNotNull())
                    .select(F.col("question_id").alias("query_id"), "embedding"),
               d_vec.where(F.col("embedding").isNotNull())
                    .select(F.col("doc_id").alias("id"), "embedding"), k))
    d_vec.unpersist()
    # Texts stay where they are until one is found; only found ones travel to their questions.
    docs = (documents.select(F.col("doc_id").alias("id"), "text").join(small_side(hits), "id")
                .groupBy(F.col("query_id").alias("question_id"))
                .agg(F.sort_array(F.collect_list(F.struct("rank", "id", "text"))).alias("docs")))
    ctx = docs.select("question_id",
                      F.transform("docs", lambda d: d["id"]).alias("doc_ids"),
                      F.array_join(F.transform("docs", lambda d: d["text"]), CONTEXT_SEPARATOR)
                      .alias("context"))
    head, rest = template.split("{context}", 1)
    mid, tail = rest.split("{question}", 1)
    return (questions.join(ctx, "question_id", "left")
                     .select("question_id", "question", "doc_ids",
                             F.coalesce("context", F.lit("")).alias("context"),
                             F.concat(F.lit(head), F.coalesce("context", F.lit("")), F.lit(mid),
                                      F.coalesce("question", F.lit("")), F.lit(tail))
                             .alias("prompt")))


_SENTENCE = re.compile(r"[^.!?\n]+[.!?]*")


class ExtractiveAnswerer:
    """Answers a filled prompt with the context sentence that fits the question best.

    A small self-contained answering model for when no generative model is
    supplied. It reads the context and the question back out of prompts made
    from ``template``. Each word of the question that a sentence shares counts
    log(1 + sentences / sentences with that word), so a name outweighs several
    words that stand everywhere; ties go to the earlier sentence, and a question
    sharing no word with the context gets an empty answer. A prompt that is
    missing or does not follow the template is an error for that row.
    """

    def __init__(self, template: str = PROMPT_TEMPLATE):
        self.head, rest = template.split("{context}", 1)
        self.mid, self.tail = rest.split("{question}", 1)

    def _parts(self, prompt: str) -> tuple[str, str]:
        if not (prompt.startswith(self.head) and prompt.endswith(self.tail)):
            raise ValueError("prompt does not follow the template")
        body = prompt[len(self.head):len(prompt) - len(self.tail)]
        cut = body.rfind(self.mid)
        if cut < 0:
            raise ValueError("prompt has no question")
        return body[:cut], body[cut + len(self.mid):]

    def __call__(self, prompts: list[str]) -> list[str]:
        out = []
        for prompt in prompts:
            if not isinstance(prompt, str):
                raise ValueError("prompt is missing")
            context, question = self._parts(prompt)
            asked = set(_TOKEN.findall(question.lower()))
            sentences = _SENTENCE.findall(context)
            shared = [asked & set(_TOKEN.findall(s.lower())) for s in sentences]
            found = Counter(word for words in shared for word in words)
            fits = [math.fsum(math.log1p(len(sentences) / found[w]) for w in words) for words in shared]
            best = max(fits, default=0)
            out.append(sentences[fits.index(best)].strip() if best else "")
        return out


def answer_questions(prompts: DataFrame, model_factory: Callable[[], Callable] = ExtractiveAnswerer,
                     id_col: str = "question_id", prompt_col: str = "prompt",
                     keep: list[str] | None = None) -> DataFrame:
    """``(id_col, *keep, answer, error)``: each prompt sent to the text model.

    The model is built once per task and called on Arrow batches through
    ``run_model``, so one failing prompt leaves an error on its own row only.
    """
    return run_model(prompts, prompt_col, model_factory, "answer", "string",
                     [id_col, *(keep or [])])


FACE_SCHEMA = ("image_path string, face_id string, face_no int, confidence double, "
               "embedding array<float>, error string")


def embed_faces(images: DataFrame, detector_factory: Callable[[], Callable],
                path_col: str = "path", content_col: str = "content",
                min_confidence: float = 0.5, max_faces: int | None = None) -> DataFrame:
    """One row per detected face: ``(image_path, face_id, face_no, confidence, embedding, error)``.

    images: one row per image with its bytes (``content.read_blobs`` gives
    this layout). The detector is built once per task; called on one image's
    bytes it returns ``(confidence, embedding)`` pairs in its own order. Faces
    below ``min_confidence`` are dropped, the others (at most ``max_faces``, if
    given) numbered from 1 (``face_id`` is ``<image_path>-<n>``); an image without a
    face gives no row. An image the detector fails on gives one row with the
    error and no face, and the other images go on.
    """
    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        detect = detector_factory()
        for b in batches:
            rows = []
            for path, data in zip(b[path_col], b[content_col]):
                try:
                    faces = [(float(c), e) for c, e in detect(data) if float(c) >= min_confidence]
                except Exception as exc:
                    rows.append((path, None, None, None, None, f"{type(exc).__name__}: {exc}"))
                    continue
                for n, (conf, emb) in enumerate(faces[:max_faces], start=1):
                    rows.append((path, f"{path}-{n}", n, conf,
                                 [float(v) for v in emb], None))
            yield pd.DataFrame(rows, columns=["image_path", "face_id", "face_no", "confidence",
                                              "embedding", "error"])

    return images.select(path_col, content_col).mapInPandas(apply, FACE_SCHEMA)
