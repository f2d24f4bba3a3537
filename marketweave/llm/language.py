"""Language identification from averaged subword embeddings.

Character groups are hashed to embeddings; a text is the average of its own, and
a linear softmax turns that into language probabilities.  The model is trained by
stochastic gradient descent on a bounded sample of labelled texts.  A part of the
sample calibrates the probabilities, so that uncertain texts can be rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketweave.llm.tables import as_text
from marketweave.llm.text_codes import letters, windows
from marketweave.operators.shipping import ship_by_value

BUCKET_BITS = 16
UNKNOWN = "und"


def subwords(texts: list[str]):
    """Per window: bucket arrays of the groups of two to four characters, and where they count.

    All but letters is a space; groups begin at letters.
    """
    for window in windows([t.lower() for t in texts], behind="   "):
        letter = letters()[window.codes]
        codes = np.where(letter, window.codes, 32).astype(np.uint32)
        begins, hashed, groups = letter & window.counted(), codes, []
        for ahead in (1, 2, 3):
            hashed = hashed * np.uint32(0x01000193) ^ np.r_[codes[ahead:], codes[:ahead]]
            groups.append(hashed * np.uint32(0x9E3779B1) >> np.uint32(32 - BUCKET_BITS))
        yield window, begins, groups


@dataclass
class LanguageModel:
    """Languages, the score of each subword bucket for each of them, their offsets and the calibration."""

    languages: list[str]
    table: np.ndarray
    offset: np.ndarray
    sharpness: float

    def probabilities(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Calibrated probabilities of each text, and its number of subwords."""
        total = np.zeros((len(texts), len(self.languages) + 1))
        table = np.c_[self.table, np.ones(len(self.table), dtype=np.float32)]
        for window, begins, groups in subwords(texts):
            values = table[groups[0]]
            for buckets in groups[1:]:
                values += table[buckets]
            values[~begins] = 0
            window.add_up(values, total)
        count = total[:, -1]
        return _softmax(self.sharpness * (total[:, :-1] / np.maximum(count, 1)[:, None] + self.offset)), count


def _softmax(scores: np.ndarray) -> np.ndarray:
    out = np.exp(scores - scores.max(-1, keepdims=True))
    return out / out.sum(-1, keepdims=True)


def _features(batches):
    """Distinct buckets of whole texts with their shares."""
    for batch in batches:
        for text, label in zip(batch["text"], batch["label"]):
            count = np.zeros(1 << BUCKET_BITS, dtype=np.int64)
            for _, begins, groups in subwords([as_text(text)]):
                for buckets in groups:
                    count += np.bincount(buckets[begins], minlength=len(count))
            bucket = np.flatnonzero(count)
            if len(bucket):
                share = (count[bucket] / count.sum()).astype(np.float32)
                yield pd.DataFrame({"label": [label], "bucket": [bucket.astype(np.int32)], "share": [share]})


def fit_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", key_col: str = "doc_id",
                       sample_rows: int = 1200, dims: int = 16, epochs: int = 5, rate: float = 2.0,
                       seed: int = 7) -> LanguageModel | None:
    """Train on about ``sample_rows`` labelled rows, picked by a hash of their key.

    Rows without a label or without a letter are left out; None if no row is left.
    """
    ship_by_value(__name__)
    rows = labelled.select(labelled[key_col].alias("key"), labelled[text_col].alias("text"),
                           labelled[lang_col].cast("string").alias("label")).dropna(subset=["label"])
    total = rows.count()
    picked = rows.where(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < 1_000_000 * sample_rows / max(total, 1))
    sample = (picked.select("text", "label")
              .mapInPandas(_features, "label string, bucket array<int>, share array<float>").toPandas())
    if sample.empty:
        return None
    languages = sorted(sample["label"].unique())
    target = np.searchsorted(languages, sample["label"].to_numpy(dtype=str))
    random = np.random.default_rng(seed)
    order = random.permutation(len(sample))
    held, train = order[:len(order) // 5], order[len(order) // 5:]
    embedding = random.normal(0, 0.1, (1 << BUCKET_BITS, dims)).astype(np.float32)
    output, offset = np.zeros((dims, len(languages)), dtype=np.float32), np.zeros(len(languages), dtype=np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for row in random.permutation(train):
            bucket, share = sample["bucket"].iat[row], sample["share"].iat[row]
            hidden = share @ embedding[bucket]
            error = _softmax(hidden @ output + offset)
            error[target[row]] -= 1
            back = output @ error
            output -= step * np.outer(hidden, error)
            offset -= 0.1 * step * error
            embedding[bucket] -= step * len(bucket) ** 0.5 * np.outer(share, back)
    model = LanguageModel(languages, embedding @ output, offset, 1.0)
    if len(held):
        scores = np.array([sample["share"].iat[r] @ model.table[sample["bucket"].iat[r]] for r in held]) + offset
        # The sharpness under which the held-out labels are likeliest.
        steps = np.geomspace(0.2, 20, 40)
        loss = [-np.log(_softmax(s * scores)[np.arange(len(held)), target[held]] + 1e-9).mean() for s in steps]
        model.sharpness = float(steps[int(np.argmin(loss))])
    return model


def identify_languages(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text",
                       least_score: float = 0.5) -> DataFrame:
    """The likeliest language of every whole text.

    Returns the id, ``lang_pred``, ``score`` (its calibrated probability) and
    ``accepted`` (the score reaches ``least_score``).  Null texts and texts
    without a letter are ``und`` with score 0 and not accepted, and so is every
    text without a model.  Repeated rows are scored each; other columns are left out.
    """
    ship_by_value(__name__)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches):
        own = shared.value
        for batch in batches:
            texts = [as_text(t) for t in batch["text"]]
            names, score = np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
            if own:
                chance, count = own.probabilities(texts)
                best, known = chance.argmax(1), count > 0
                names[known] = np.array(own.languages, dtype=object)[best[known]]
                score[known] = chance.max(1)[known]
            yield pd.DataFrame({"id": batch["id"], "lang_pred": names, "score": score,
                                "accepted": score >= least_score})

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    return (rows.mapInPandas(identify, f"id {kind}, lang_pred string, score double, accepted boolean")
            .withColumnRenamed("id", id_col))
