"""Identify the language of texts by naive Bayes over character n-grams.

Every run of one to ``LONGEST`` characters is hashed into a fixed number of
buckets. Training counts the buckets by language; a text's score is the sum of
its n-grams' log-probabilities. A batch of texts is a sparse matrix of bucket counts,
multiplied with the model at once. The matrix of log-probabilities has buckets x languages entries, whatever the size
of the corpus, so it travels to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora.llm.words import by_bytes, mix

BUCKETS = 1 << 16
LONGEST = 3
UNKNOWN = "und"
#: Characters of a text whose n-grams are held at once.
SLICE = 1 << 18
#: Text bytes that are scored together.
SCORED_BYTES = 1 << 17


@dataclass(frozen=True)
class LanguageModel:
    """Languages in order and the log-probability of each bucket in each of them."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def _counted(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of a text's character n-grams and how often each occurs; case and edges of white space don't matter."""
    characters = np.frombuffer(f" {' '.join(text.lower().split())} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for start in range(0, len(characters), SLICE):
        part = characters[start : start + SLICE + LONGEST - 1]
        grams = part.astype(np.uint64)
        found = [grams[:SLICE]]
        for n in range(1, LONGEST):
            grams = grams[:-1] * np.uint64(0x110003) + part[n:]
            found.append(grams[:SLICE])
        counts += np.bincount((mix(np.concatenate(found)) & np.uint64(BUCKETS - 1)).astype(np.int64), minlength=BUCKETS)
    used = np.flatnonzero(counts)
    return used, counts[used]


def _bucket_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for text, language in zip(batch["text"], batch["lang"].to_pylist()):
            buckets, times = _counted(text.as_py())
            counts.setdefault(language, np.zeros(BUCKETS, dtype=np.int64))[buckets] += times
    for language, known in counts.items():
        used = np.flatnonzero(known)
        yield pa.RecordBatch.from_pydict(
            {"lang": pa.array([language] * len(used), pa.string()), "bucket": used, "n": known[used]}
        )


def learn(docs: DataFrame, text: str = "text", lang: str = "lang", smoothing: float = 0.5) -> LanguageModel:
    """Fit the model on texts with a known language.

    All of them count, so that a rare language is learned too. Rows without a text
    or language are left out. If none is left, the model knows no language.
    """
    known = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    rows = (
        known.mapInArrow(_bucket_counts, "lang string, bucket bigint, n bigint")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()  # at most BUCKETS rows for each language
    )
    languages = sorted(pc.unique(rows["lang"]).to_pylist())
    counts = np.full((BUCKETS, len(languages)), smoothing)
    place = pc.index_in(rows["lang"], pa.array(languages, pa.string())).to_numpy()
    counts[rows["bucket"].to_numpy(), place] += rows["n"].to_numpy()
    return LanguageModel(tuple(languages), np.log(counts / counts.sum(axis=0)).astype(np.float32))


def _identified(texts: pa.Array, model: LanguageModel) -> pa.StructArray:
    texts = pc.fill_null(texts, "")
    rows = [_counted(text.as_py()) for text in texts]
    buckets, times = (np.concatenate(part) for part in zip(*rows))
    starts = np.cumsum([0, *(len(used) for used, _ in rows[:-1])])
    sums = np.add.reduceat(model.log_probabilities[buckets] * times[:, None].astype(np.float64), starts)
    best = sums.argmax(axis=1)
    scores = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
    lettered = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
    names = np.where(lettered, np.array(model.languages, dtype=object)[best], UNKNOWN)
    return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.where(lettered, scores, 0.0))], ["lang", "score"])


def identify_column(text: Column | str, model: LanguageModel) -> Column:
    """Language and score of each whole text, as a struct ``(lang, score)``.

    The score is the model's probability of that language. A text that is null
    or has no letter gets ``und`` with score 0. Ties go to the language that
    comes first in the alphabet. A model without languages finds ``und``.
    """
    if not model.languages:
        return F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))

    @F.arrow_udf("lang string, score double")
    def identified(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for whole in batches:
            found = [_identified(b["text"], model) for b in by_bytes(pa.RecordBatch.from_arrays([whole], ["text"]), "text", SCORED_BYTES)]
            yield pa.concat_arrays(found) if found else pa.array([], pa.struct([("lang", pa.string()), ("score", pa.float64())]))

    return identified(text)
