"""Toxicity scores from weak supervision.

Word beginnings are counted by label over all labelled texts, and those that toxic
texts hold more often than chance allows are telling, however rare.  Many voters
then judge a bounded sample: word lists, lists of telling beginnings, and writing
patterns.  A generative model
estimates how accurate each voter is and which ones repeat each other, and gives
every sampled text a probability of being toxic.  A linear classifier learned
from those probabilities then scores whole texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketweave.llm.tables import as_text, text_slices
from marketweave.llm.text_codes import letters, windows
from marketweave.operators.shipping import ship_by_value
from marketweave.session import materialize

# General insults, by what they attack.
INSULTS = {
    "wits": ["idiot", "idiots", "moron", "morons", "imbecile", "stupid", "dumb", "clown", "fool"],
    "worth": ["loser", "losers", "scum", "trash", "garbage", "worthless", "pathetic", "vermin", "filth"],
    "disgust": ["disgusting", "revolting", "repulsive", "vile"],
}
BUCKET_BITS = 20
SHORTEST, LONGEST = 3, 8
PATTERNS = ("shouting", "exclaiming", "masked")


def beginnings(texts: list[str]):
    """Per window: the owner of each word and the buckets of its first three to eight letters.

    A shorter word counts as followed by spaces, so it only matches itself.
    """
    for window in windows([t.lower() for t in texts], before=" ", behind=" " * LONGEST):
        letter = letters()[window.codes]
        first = np.flatnonzero(~letter[:-1] & letter[1:] & window.counted()[:-1]) + 1
        first = first[first + LONGEST <= len(letter)]
        inside, hashed, buckets = np.ones(len(first), dtype=bool), np.zeros(len(first), dtype=np.uint32), []
        for place in range(LONGEST):
            inside &= letter[first + place]
            code = np.where(inside, window.codes[first + place], 32).astype(np.uint32)
            hashed = (hashed ^ code) * np.uint32(0x01000193)
            if place >= SHORTEST - 1:
                spread = (hashed + np.uint32(place)) * np.uint32(0x9E3779B1)
                buckets.append((spread >> np.uint32(32 - BUCKET_BITS)).astype(np.int32))
        yield window.owner[np.searchsorted(window.start, first, side="right") - 1], buckets


def word_buckets(words: list[str]) -> np.ndarray:
    """The bucket of each word's longest beginning."""
    return np.concatenate([buckets[-1] for _, buckets in beginnings(words)])


def patterns(text: str) -> list[bool]:
    """Mostly capitals; repeated exclamation marks; letters masked by asterisks."""
    capitals = sum(map(str.isupper, text))
    return [capitals > 0.5 * max(len(text), 1), text.count("!!") > 2, "**" in text]


def _examples(batches):
    for batch in batches:
        for text, label in zip(batch["text"], batch["label"]):
            text = as_text(text)
            found = [np.unique(np.concatenate(b)) for _, b in beginnings([text])]
            yield pd.DataFrame({"label": [label], "buckets": [np.unique(np.concatenate([*found, np.array([], dtype=np.int32)]))],
                                "patterns": [patterns(text)]})


def _count_beginnings(batches):
    """Number of texts, and of toxic ones, that hold each bucket."""
    every, toxic = np.zeros((2, 1 << BUCKET_BITS), dtype=np.int64)
    for batch in batches:
        texts, labels = [as_text(t) for t in batch["text"]], batch["label"].to_numpy() == 1
        for first, last in text_slices(texts, 2_000_000):
            pairs = [np.unique(owner.astype(np.int64) << BUCKET_BITS | bucket)
                     for owner, buckets in beginnings(texts[first:last]) for bucket in buckets]
            pairs = np.unique(np.concatenate([*pairs, np.array([], dtype=np.int64)]))
            bucket = pairs & (1 << BUCKET_BITS) - 1
            every += np.bincount(bucket, minlength=len(every))
            toxic += np.bincount(bucket[labels[first:last][pairs >> BUCKET_BITS]], minlength=len(every))
    held = np.flatnonzero(every)
    yield pd.DataFrame({"bucket": held, "toxic": toxic[held], "n": every[held]})


def telling_beginnings(examples: DataFrame, toxic_share: float, false_share: float = 0.05) -> np.ndarray:
    """Buckets that mostly toxic ``examples`` hold, the surest first.

    About ``false_share`` of them at most are there by accident: each is held to a
    bound on its binomial tail that allows for the number of buckets tried.
    """
    counts = materialize(examples.sparkSession, examples.mapInPandas(
        _count_beginnings, "bucket long, toxic long, n long").groupBy("bucket").agg(
            F.sum("toxic").alias("toxic"), F.sum("n").alias("n")), "beginning-counts")
    other = F.col("n") - F.col("toxic")
    evidence = (F.col("toxic") * F.log(F.col("toxic") / F.col("n") / toxic_share)
                + F.when(other > 0, other * F.log(other / F.col("n") / (1 - toxic_share))).otherwise(0))
    found = counts.where("2 * toxic > n").select("bucket", evidence.alias("evidence"))
    # Without at least this much evidence none passes, so few rows leave the cluster.
    found = found.where(F.col("evidence") >= float(-np.log(false_share))).toPandas()
    found = found.sort_values(["evidence", "bucket"], ascending=[False, True])
    rank = np.arange(1, len(found) + 1)
    passed = np.flatnonzero(found["evidence"] >= np.log(max(counts.count(), 1) / (false_share * rank)))
    return found["bucket"].to_numpy(dtype=np.int64)[:passed[-1] + 1 if len(passed) else 0]


def telling_lists(present: np.ndarray, toxic: np.ndarray, lists: int) -> np.ndarray:
    """Short lists of beginnings that toxic examples hold and others lack.

    ``present`` has a row per example and a column per beginning.  Each list takes
    the beginning that adds most toxic examples, less five for every other one,
    until none adds a fiftieth of them.  Returns the list of each column, or -1.
    """
    chosen = np.full(present.shape[1], -1)
    cost = 5 * present[~toxic].sum(0)
    for number in range(lists):
        left = toxic.copy()
        while True:
            gain = np.where(chosen < 0, present[left].sum(0) - cost, 0)
            best = int(np.argmax(gain))
            if gain[best] < max(3, toxic.sum() / 50):
                break
            chosen[best] = number
            left &= ~present[:, best]
    return chosen


def estimate_labels(votes: np.ndarray, start: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each example is toxic, from votes of 1, -1 and 0 (none).

    Expectation maximisation over the unknown label from a first guess; voters whose votes agree
    beyond what the label explains share their weight.  Returns the probabilities
    and the estimated accuracy of each voter.
    """
    cast = votes != 0
    chance, prior = start, start.mean()
    for _ in range(rounds):
        likely = [(chance[:, None] * (votes == 1)).sum(0), ((1 - chance)[:, None] * (votes == 1)).sum(0)]
        of = [(chance[:, None] * cast).sum(0), ((1 - chance)[:, None] * cast).sum(0)]
        hit, false = ((a + 1e-2) / (b + 2e-2) for a, b in zip(likely, of))
        expected = chance[:, None] * hit + (1 - chance)[:, None] * false
        left = np.where(cast, (votes > 0) - expected, 0)
        scale = np.sqrt((left ** 2).sum(0)) + 1e-9
        weight = 1 / np.clip((left.T @ left) / np.outer(scale, scale), 0, 1).sum(0).clip(1)
        odds = np.where(votes == 1, np.log(hit / false), np.where(cast, np.log((1 - hit) / (1 - false)), 0))
        chance = 1 / (1 + np.exp(-np.clip(odds @ weight + np.log(prior / (1 - prior)), -30, 30)))
    return chance, (hit * prior + (1 - false) * (1 - prior))


@dataclass
class ToxicityModel:
    """Weight of each bucket of word beginnings, and the offset of a text without any."""

    weight: np.ndarray
    offset: float

    def scores(self, texts: list[str]) -> np.ndarray:
        total = np.full(len(texts), self.offset)
        pairs = [np.array([], dtype=np.int64)]
        for owner, buckets in beginnings(texts):
            for bucket in buckets:
                told = self.weight[bucket] != 0
                pairs.append(np.unique(owner[told].astype(np.int64) << BUCKET_BITS | bucket[told]))
        pairs = np.unique(np.concatenate(pairs))
        np.add.at(total, pairs >> BUCKET_BITS, self.weight[pairs & (1 << BUCKET_BITS) - 1])
        return 1 / (1 + np.exp(-total))


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       label_col: str = "toxic", sample_rows: int = 4000, lists: int = 4,
                       own_weights: int = 2048) -> ToxicityModel | None:
    """Learn the telling beginnings from all labelled texts, and their weights from a sample.

    The sample has about ``sample_rows`` texts, picked by a hash of their id.  The
    surest ``own_weights`` beginnings get a weight each, all others a common one.
    None if there is no toxic example or no other one.
    """
    ship_by_value(__name__)
    known = labels.select(labels[id_col].alias("id"), labels[label_col].alias("label")).dropna()
    picked = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < 1_000_000 * sample_rows / max(known.count(), 1))
    # The sample's bound allows to send its ids to all tasks.
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).join(F.broadcast(picked), "id")
    sample = texts.select("text", F.col("label").cast("int").alias("label")).mapInPandas(
        _examples, "label int, buckets array<int>, patterns array<boolean>").toPandas()
    toxic = sample["label"].to_numpy() == 1
    if not 0 < toxic.sum() < len(toxic):
        return None
    # One kind of join at every size; the labelled ids grow with the corpus.
    labelled = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).hint("merge").join(known, "id")
    share = known.agg(F.avg((F.col("label") == 1).cast("int"))).first()[0]
    telling = telling_beginnings(labelled.select("text", F.col("label").cast("int").alias("label")), share)
    insults = np.unique(np.concatenate([word_buckets(words) for words in INSULTS.values()]))
    admitted, column = np.union1d(telling, insults), np.union1d(telling[:own_weights], insults)
    present = np.array([np.isin(column, b, assume_unique=True) for b in sample["buckets"]])
    held = np.array([np.isin(b, admitted, assume_unique=True).sum() for b in sample["buckets"]])
    # Any telling beginning is a vote, so languages with few toxic examples have a voter besides their labels.
    votes = [np.where(held > 0, 1, -1)]
    for words in INSULTS.values():
        votes.append(np.where(present[:, np.isin(column, word_buckets(words))].any(1), 1, -1))
    # Each half of the examples is judged by lists that the other half gave.
    half = np.arange(len(toxic)) % 2 == 0
    judged = np.zeros((len(toxic), lists), dtype=int)
    for own in (half, ~half):
        chosen = telling_lists(present[~own], toxic[~own], lists)
        for number in range(lists):
            judged[own, number] = np.where(present[own][:, chosen == number].any(1), 1, -1)
    # The given labels vote too; their errors are estimated like those of the others.
    given = np.where(toxic, 1, -1)
    votes = np.column_stack([given, *votes, judged, np.where(np.array(sample["patterns"].tolist()), 1, 0)])
    chance, _ = estimate_labels(votes, start=np.where(toxic, 0.9, 0.05))
    weight, common, offset = _fit_linear(present.astype(np.float32), held, chance)
    table = np.zeros(1 << BUCKET_BITS)
    table[admitted] = common
    table[column] += weight
    return ToxicityModel(table, offset)


def _fit_linear(present: np.ndarray, number: np.ndarray, chance: np.ndarray, rounds: int = 400,
                penalty: float = 1e-4) -> tuple[np.ndarray, float, float]:
    """Logistic regression on probabilities, by gradient steps with momentum.

    The ``number`` of telling beginnings is a column too, so those that are rare in
    the sample, or not in it, share what is learned from all.  Returns the own
    weights, the common one and the offset.
    """
    present = np.column_stack([present, number.astype(np.float32)])
    weight, offset = np.zeros(present.shape[1]), float(np.log(chance.mean() / (1 - chance.mean())))
    speed, drift = np.zeros_like(weight), 0.0
    step = 1 / max(1.0, float((present ** 2).sum(1).mean()) / 4)  # longer ones would overshoot
    for _ in range(rounds):
        error = 1 / (1 + np.exp(-(present @ weight + offset))) - chance
        speed = 0.9 * speed - step * (error @ present / len(chance) + penalty * weight)
        drift = 0.9 * drift - error.mean()
        weight, offset = weight + speed, offset + drift
    return weight[:-1], float(weight[-1]), offset


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, id_col: str = "doc_id", text_col: str = "text",
                   least_score: float = 0.7) -> DataFrame:
    """Score every whole text from 0 to 1; ``predicted`` is 1 from ``least_score`` on.

    Null and empty texts get the score of a text without telling words; without
    a model all scores are 0.  Repeated rows are scored each; other columns are
    left out.
    """
    ship_by_value(__name__)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        own = shared.value
        for batch in batches:
            texts = [as_text(t) for t in batch["text"]]
            found = own.scores(texts) if own else np.zeros(len(texts))
            yield pd.DataFrame({"id": batch["id"], "score": found, "predicted": (found >= least_score).astype(np.int32)})

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    return rows.mapInPandas(score, f"id {kind}, score double, predicted int").withColumnRenamed("id", id_col)
