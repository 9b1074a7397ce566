"""A convolutional text classifier for toxic documents.

Words are hashed into an embedding table, as a whole and by their first bytes, so inflected
and compounded forms share what is learned. Filters of several widths run over the whole
text; each keeps its strongest response, and a logistic layer turns these into a score.
Training takes a bounded sample of labelled documents and runs in numpy; scoring runs on
every document in Spark, and all labelled documents decide from which score on one is toxic.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagepulse.llm.word_hashes import Words, text_blocks

STEM_BYTES = 5
#: Thresholds are chosen among so many steps of the score.
SCORE_STEPS = 10_000


@dataclass
class TextFilters:
    """Weights of the classifier. ``words`` embeds hashed words, ``filters[w]`` spans w words."""

    words: np.ndarray
    filters: dict[int, np.ndarray]
    biases: dict[int, np.ndarray]
    output: np.ndarray
    offset: float


def table_rows(texts: pa.Array, size: int):
    """For each block of texts: rows of the whole words and of their starts, and each text's first word."""
    for data, offsets in text_blocks(texts, 400_000):
        words = Words(data, offsets, STEM_BYTES)
        whole = (words.hashes >> np.uint64(40)) % np.uint64(size // 2)
        start = (words.stems >> np.uint64(40)) % np.uint64(size // 2) + np.uint64(size // 2)
        yield whole.astype(np.int32), start.astype(np.int32), np.searchsorted(words.texts, np.arange(len(offsets)))


def responses(model: TextFilters, vectors: np.ndarray, firsts: np.ndarray, places: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
    """The strongest response of every filter in every text, and with ``places`` the word where it starts.

    ``vectors`` holds the embedded words of all texts, ``firsts`` each text's first. Over the
    end of a text a filter sees nothing. Texts without words respond with 0 everywhere.
    """
    filled = np.flatnonzero(np.diff(firsts))
    last = np.repeat(firsts[1:], np.diff(firsts))
    best, where = [], []
    for width, filters in model.filters.items():
        sums = vectors @ filters[0]
        for place in range(1, width):
            inside = np.arange(len(vectors) - place) + place < last[:len(vectors) - place]
            sums[:-place] += (vectors[place:] @ filters[place]) * inside[:, None]
        top = np.zeros((len(firsts) - 1, sums.shape[1]), np.float32)
        if len(filled):
            top[filled] = np.maximum(np.maximum.reduceat(sums, firsts[filled]) + model.biases[width], 0)
        best.append(top)
        if places:
            at = np.zeros(top.shape, np.int64)
            for text in filled:
                at[text] = firsts[text] + sums[firsts[text]:firsts[text + 1]].argmax(axis=0)
            where.append(at)
    return np.concatenate(best, axis=1), np.concatenate(where, axis=1) if places else None


def train(texts: list[str], toxic: np.ndarray, size: int = 1 << 16, width: int = 8, count: int = 8, spans: tuple[int, ...] = (1, 2, 3),
          rounds: int = 12, rate: float = 0.05, batch: int = 32, seed: int = 1) -> TextFilters:
    """Fit the classifier with Adagrad on log loss; both classes weigh the same in each batch."""
    random = np.random.default_rng(seed)
    words = random.normal(0, 0.1, (size, width)).astype(np.float32)
    filters = {w: random.normal(0, 0.5, (w, width, count)).astype(np.float32) for w in spans}
    biases = {w: np.zeros(count, np.float32) for w in spans}
    output = random.normal(0.3, 0.1, count * len(spans)).astype(np.float32) * np.where(np.arange(count * len(spans)) % 4 == 3, -1, 1)
    model = TextFilters(words, filters, biases, output.astype(np.float32), 0.0)
    rows = [(whole[a:b], start[a:b]) for whole, start, firsts in table_rows(pa.array(texts, pa.string()), size)
            for a, b in zip(firsts[:-1], firsts[1:], strict=True)]
    classes = [np.flatnonzero(toxic == c) for c in (0, 1)]
    if not all(map(len, classes)):
        model.output[:] = 0
        model.offset = -4.0 if len(classes[0]) or not len(texts) else 4.0
        return model
    seen = {"words": np.full(words.shape, 1e-4, np.float32), "output": np.full(output.shape, 1e-4), "offset": 1e-4}
    seen |= {w: np.full(filters[w].shape, 1e-4, np.float32) for w in spans} | {f"b{w}": np.full(count, 1e-4, np.float32) for w in spans}

    def step(key, value, gradient):
        seen[key] += gradient**2
        value -= rate * gradient / np.sqrt(seen[key])

    for _ in range(rounds * -(-max(map(len, classes)) // (batch // 2))):
        chosen = np.concatenate([random.choice(c, batch // 2) for c in classes])
        whole, start = (np.concatenate([rows[i][k] for i in chosen]) for k in (0, 1))
        firsts = np.cumsum([0, *(len(rows[i][0]) for i in chosen)])
        vectors = words[whole] + words[start]
        best, where = responses(model, vectors, firsts, places=True)
        chance = 1 / (1 + np.exp(-np.clip(best @ model.output + model.offset, -30, 30)))
        error = ((chance - toxic[chosen]) / batch).astype(np.float32)
        back = error[:, None] * model.output * (best > 0)
        step("output", model.output, best.T @ error + 1e-4 * model.output)
        seen["offset"] += error.sum()**2
        model.offset -= rate * float(error.sum()) / seen["offset"]**0.5
        touched, gradients, column = [], [], 0
        for w in spans:
            g, at = back[:, column:column + count], where[:, column:column + count]
            column += count
            step(f"b{w}", biases[w], g.sum(axis=0))
            change = np.zeros_like(filters[w])
            ends = np.repeat(firsts[1:, None], count, axis=1)
            for place in range(w):
                valid = (at + place < ends) & (g != 0)
                text, k = np.nonzero(valid)
                spot = at[text, k] + place
                np.add.at(change[place].T, k, g[text, k][:, None] * vectors[spot])
                touched.append(spot)
                gradients.append(g[text, k][:, None] * filters[w][place].T[k])
            step(w, filters[w], change)
        spot, gradient = np.concatenate(touched), np.concatenate(gradients)
        for table in (whole, start):
            used, place = np.unique(table[spot], return_inverse=True)
            sums = np.zeros((len(used), width), np.float32)
            np.add.at(sums, place, gradient)
            seen["words"][used] += sums**2
            words[used] -= rate * sums / np.sqrt(seen["words"][used])
    return model


def predict(model: TextFilters, texts: pa.Array) -> np.ndarray:
    """Scores from 0 to 1 of whole texts; null is scored as the empty text."""
    scores = [score(model, model.words[whole] + model.words[start], firsts)
              for whole, start, firsts in table_rows(texts, len(model.words))]
    return np.concatenate([np.zeros(0), *scores]).astype(np.float64)


def score(model: TextFilters, vectors: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(responses(model, vectors, firsts)[0] @ model.output + model.offset, -30, 30)))


def known_labels(labels: DataFrame, learn: Column) -> DataFrame:
    """``doc_id, toxic`` of the labels for which ``learn`` holds, one for each document."""
    return labels.select("doc_id", "toxic").where("toxic in (0, 1)").where(learn).dropDuplicates(["doc_id"])


def labelled_sample(docs: DataFrame, known: DataFrame, most: int = 1000) -> DataFrame:
    """At most ``most`` labelled documents of each class, the same in each run."""
    chosen = None
    for kind in (0, 1):
        part = known.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        chosen = part if chosen is None else chosen.unionByName(part)
    return chosen.join(docs.select("doc_id", "text", "lang"), "doc_id")


@dataclass
class ToxicityModel:
    """The classifier with the score from which a document counts as toxic, by language."""

    weights: TextFilters
    thresholds: dict[str | None, float]


def fit(docs: DataFrame, labels: DataFrame, learn: Column, most: int = 1000) -> ToxicityModel:
    """Train on three quarters of a bounded sample and set thresholds by all labelled documents.

    A language's threshold lies where its labelled documents are told apart with fewest
    mistakes, and so does the threshold under None, used for languages without examples of
    both classes. No document is scored for this by a model that learned from it: each
    quarter of the sample is scored by a model trained on the other three, and all documents
    outside the sample by the model that is returned. Labels that are null or belong to no
    document are ignored; without examples of both classes the score is constant.
    """
    known = known_labels(labels, learn)
    rows = labelled_sample(docs, known, most).orderBy("doc_id").toArrow().to_pydict()
    toxic, texts = np.array(rows["toxic"], np.int64), np.array([t or "" for t in rows["text"]], object)
    quarter, scores = np.arange(len(toxic)) % 4, np.zeros(len(toxic))
    for held in range(4):
        # The last of the four models is the one that is kept.
        weights = train(list(texts[quarter != held]), toxic[quarter != held])
        scores[quarter == held] = predict(weights, pa.array(texts[quarter == held], pa.string()))
    counts = defaultdict(lambda: np.zeros((2, SCORE_STEPS + 1), np.int64))
    for language, kind, step in zip(rows["lang"], toxic, (scores * SCORE_STEPS).astype(np.int64), strict=True):
        counts[language][kind, step] += 1
    # Scores are joined with labels, so that no text is moved between executors.
    scored = with_scores(docs.select("doc_id", "lang", "text"), weights).select("doc_id", "lang", F.floor(F.col("toxicity") * SCORE_STEPS).alias("step"))
    others = known.where(~F.col("doc_id").isin(rows["doc_id"]))
    for row in scored.join(others, "doc_id").groupBy("lang", "toxic", "step").count().collect():
        counts[row["lang"]][row["toxic"], row["step"]] += row["count"]
    thresholds = {None: best_threshold(*sum(counts.values(), np.zeros((2, SCORE_STEPS + 1), np.int64)))}
    for language, (clean, bad) in counts.items():
        if language is not None and clean.any() and bad.any():
            thresholds[language] = best_threshold(clean, bad)
    return ToxicityModel(weights, thresholds)


def best_threshold(clean: np.ndarray, toxic: np.ndarray, usual: float = 0.5) -> float:
    """The score that separates the classes with fewest mistakes; of equals the one nearest ``usual``.

    ``clean`` and ``toxic`` hold the number of documents in each step of the score.
    """
    if not clean.any() or not toxic.any():
        return usual
    found, middle = np.flatnonzero(clean + toxic), round(usual * SCORE_STEPS)
    options = np.append((found[1:] + found[:-1] + 1) // 2, middle)
    mistakes = clean.sum() + np.append(0, np.cumsum(toxic - clean))[options]
    return float(min(zip(mistakes, np.abs(options - middle), options, strict=True))[2]) / SCORE_STEPS


def with_scores(docs: DataFrame, weights: TextFilters, text: str = "text") -> DataFrame:
    """Add ``toxicity``, the score of the whole text alone."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        return pa.array(predict(shared.value, texts))

    return docs.withColumn("toxicity", scores(F.col(text)))


def with_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", lang: str = "lang") -> DataFrame:
    """Add ``toxicity``, the score of the whole text alone, and ``is_toxic``, by its language's threshold.

    Null and empty texts are scored like a text in which no filter finds anything. Columns
    of these names are replaced, others are kept.
    """
    threshold = F.lit(model.thresholds[None])
    for language, value in model.thresholds.items():
        if language is not None:
            threshold = F.when(F.col(lang) == language, F.lit(value)).otherwise(threshold)
    return with_scores(docs, model.weights, text).withColumn("is_toxic", F.col("toxicity") >= threshold)
