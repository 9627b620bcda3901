"""Toxicity scores from weak supervision.

Many simple voters each look for one sign of abuse: a word of a lexicon, a word
or a word's beginning that labelled abuse shares. A generative label model
estimates how often each voter speaks up in toxic and in clean texts and how far
voters repeat each other, and turns their votes into the probability that a text
is toxic. These posterior labels, not the raw ones, train a linear classifier
over words and beginnings of words, which then scores every text.

Only the label sample, bounded by :data:`SAMPLE` rows of each kind, is
used to learn. It reaches the driver as hashed features, not as text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revmine.llm.linear import fit_logistic
from revmine.llm.textbatch import filled, read_documents, steps, utf8
from revmine.llm.wordcodec import LOWER, Spans

#: Most labelled documents of each kind, toxic and clean, that are learnt from.
SAMPLE = 4_000
VOTERS, FEATURES = 64, 4_000
STARTS = (4, 5, 6)
LABEL_RIGHT = 0.95
#: Insults that count as one lexicon, so that one of them speaks for the others.
INSULTS = """idiot idiots stupid moron morons loser losers scum trash worthless pathetic disgusting clown dumb
imbecile filthy vermin garbage bastard bitch asshole retard freak ugly coward
idioten dumm arschloch abschaum widerlich erbärmlich wertlos missgeburt versager
idiote stupide connard salaud ordure minable dégoûtant crétin imbécile
idiota estúpido imbécil basura asqueroso patético inútil escoria""".split()
LEXICON = np.uint64(2)

WORD = np.zeros(256, bool)
WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of letters and digits begin and end; none reaches across texts."""
    inside = np.concatenate(([False], WORD[data], [False]))
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    before, after = inside[:-1], inside[1:]
    return np.flatnonzero(after & (~before | border)), np.flatnonzero(before & (~after | border))


def insult_keys() -> np.ndarray:
    data, offsets = utf8(pa.array(INSULTS))
    return np.sort(Spans(data)(offsets[:-1], offsets[1:]))


def features(data: np.ndarray, offsets: np.ndarray, keep: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Row and key of every distinct word, beginning of a word and lexicon that a text holds; of those in ``keep``, if given."""
    data, offsets = LOWER[data[offsets[0] : offsets[-1]]], offsets - offsets[0]
    first, last = word_spans(data, offsets)
    row, spans, insults = np.searchsorted(offsets, first, side="right") - 1, Spans(data), insult_keys()
    words = spans(first, last)
    rows, keys = [row], [words]
    for n in STARTS:
        longer = last - first > n
        rows.append(row[longer])
        keys.append(spans(first[longer], first[longer] + n) ^ np.uint64(2 * n))
    insult = among(words, insults)
    rows, keys = np.concatenate([*rows, row[insult]]), np.concatenate([*keys, np.full(insult.sum(), LEXICON)])
    if keep is not None:
        wanted = among(keys, keep)
        rows, keys = rows[wanted], keys[wanted]
    order = np.lexsort((keys, rows))
    rows, keys = rows[order], keys[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (keys[1:] != keys[:-1])
    return rows[new], keys[new]


def among(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which keys are in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(keys), bool)
    near = np.zeros(1 << 16, bool)
    near[(known >> np.uint64(4)) & np.uint64(0xFFFF)] = True
    maybe = np.flatnonzero(near[(keys >> np.uint64(4)) & np.uint64(0xFFFF)])
    at = np.minimum(np.searchsorted(known, keys[maybe]), len(known) - 1)
    out = np.zeros(len(keys), bool)
    out[maybe[known[at] == keys[maybe]]] = True
    return out


def label_model(votes: np.ndarray, labels: np.ndarray, rounds: int = 20) -> np.ndarray:
    """The probability that each row is toxic, given which voters spoke up (rows x voters, 0 or 1).

    Each voter has a rate at which it speaks up in toxic and in clean texts. The
    rates start from the noisy ``labels`` and are then fitted to the votes by
    expectation maximisation. A voter that is silent abstains; that all are
    silent is a vote of its own. Voters that still agree within toxic or within
    clean texts are correlated: each belongs to the group of an earlier voter
    that it repeats, and of a group only the strongest vote counts. The given
    label is one more vote, right with the probability :data:`LABEL_RIGHT`.
    """
    votes = np.column_stack([votes, votes.sum(axis=1) == 0])
    toxic, prior = labels.astype(float), 10.0
    known = [(labels @ votes + 0.5) / (labels.sum() + 1), ((1 - labels) @ votes + 0.05) / ((1 - labels).sum() + 1)]
    for _ in range(rounds):
        rates = [(w @ votes + prior * k) / (w.sum() + prior) for w, k in zip((toxic, 1 - toxic), known, strict=True)]
        rest = votes - np.outer(toxic, rates[0]) - np.outer(1 - toxic, rates[1])
        spread = np.sqrt((rest**2).mean(axis=0)) + 1e-9
        together = rest.T @ rest / len(votes) / np.outer(spread, spread) > 0.4
        np.fill_diagonal(together, True)
        groups = together[:, :-1].argmax(axis=1)  # the first voter that each repeats
        groups[-1] = len(groups) - 1
        share = (toxic.sum() + 1) / (len(toxic) + 2)
        odds = np.log(share / (1 - share)) + np.where(labels > 0, 1, -1) * np.log(LABEL_RIGHT / (1 - LABEL_RIGHT))
        strength = votes * np.log(rates[0] / rates[1])
        for group in np.unique(groups):
            own = strength[:, groups == group]
            odds += own[np.arange(len(own)), np.abs(own).argmax(axis=1)]
        toxic = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return toxic


def choose_voters(row: np.ndarray, column: np.ndarray, labels: np.ndarray, value: np.ndarray) -> np.ndarray:
    """The votes (rows x voters) of the features that best tell toxic rows, each chosen for rows that few voters speak up for yet."""
    useful = value[column] > 0
    row, column = row[useful], column[useful]
    open_rows, votes = labels.astype(float), []
    while len(votes) < VOTERS:
        gain = np.bincount(column, open_rows[row], minlength=len(value)) * value
        if gain.max(initial=0) < 1:
            break
        vote = np.zeros(len(labels))
        vote[row[column == gain.argmax()]] = 1
        votes.append(vote)
        value = np.where(np.arange(len(value)) == gain.argmax(), 0, value)
        open_rows = np.where(vote > 0, open_rows / 2, open_rows)
    return np.stack(votes, axis=1) if votes else np.zeros((len(labels), 0))


def train(row: np.ndarray, key: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted feature keys and their weights, the constant last, from the features and labels of a sample.

    Without toxic or without clean examples, the lexicon alone decides.
    """
    if not 0 < labels.sum() < len(labels):
        return np.array([LEXICON]), np.array([4.0, -2.0])
    keys, column = np.unique(key, return_inverse=True)
    toxic, clean = np.bincount(column, labels[row], minlength=len(keys)), np.bincount(column, 1 - labels[row], minlength=len(keys))
    high, low = (toxic + 0.5) / (labels.sum() + 1), (clean + 0.5) / ((1 - labels).sum() + 1)
    telling = np.where((toxic + clean >= 3) & (np.maximum(high, low) > 3 * np.minimum(high, low)), np.abs(np.log(high / low)) * np.abs(high - low), 0)
    votes = choose_voters(row, column, labels, np.where((high > 5 * low) & (toxic >= 3), np.log(high / low), 0))
    target = label_model(votes, labels) if votes.any() else labels
    chosen = np.sort(np.argsort(-telling, kind="stable")[: min(FEATURES, int((telling > 0).sum()))])
    place = np.full(len(keys), -1)
    place[chosen] = np.arange(len(chosen))
    used = place[column] >= 0
    # larger values let signs that many texts share learn faster than those of a few texts
    size = np.sqrt((toxic + clean)[chosen] / (toxic + clean)[chosen].max(initial=1))
    weights = fit_logistic(row[used], place[column][used], size[place[column][used]], target, len(chosen), rounds=1_000)
    return keys[chosen], weights * np.append(size, 1)


def sampled_features(docs: DataFrame, labels: DataFrame, id: str, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and labels of at most :data:`SAMPLE` documents of each kind, those with the smallest hashes."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            for a, b in steps(offsets):
                row, key = features(data, offsets[a : b + 1])
                at = np.searchsorted(row, np.arange(b - a + 1))
                sets = pa.array([key[i:j].tobytes() for i, j in zip(at[:-1], at[1:], strict=True)], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0)[a:b], sets], names=["toxic", "keys"])

    known = labels.filter("toxic in (0, 1)").select(F.col("doc_id").alias("_id"), F.col("toxic").cast("double").alias("_toxic"))
    kinds = [known.filter(F.col("_toxic") == kind).orderBy(F.xxhash64("_id"), "_id").limit(SAMPLE) for kind in (1, 0)]
    chosen = F.broadcast(kinds[0].unionByName(kinds[1]))  # at most 2 * SAMPLE rows
    rows = docs.select(F.col(id).alias("_id"), filled(text).alias("_text")).join(chosen, "_id").select("_toxic", "_text")
    found = rows.mapInArrow(extract, "toxic double, keys binary").toArrow()
    sets = [np.frombuffer(x, np.uint64) for x in found.column("keys").to_pylist()]
    row = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    return row, np.concatenate(sets) if sets else np.zeros(0, np.uint64), found.column("toxic").to_numpy()


def text_scores(column: pa.Array, keys: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The probability that each text is toxic, by the weights of its features."""
    data, offsets = utf8(column)
    margins = np.full(len(column), weights[-1])
    for a, b in steps(offsets):
        row, key = features(data, offsets[a : b + 1], keys)
        margins[a:b] += np.bincount(row, weights[np.searchsorted(keys, key)], minlength=b - a)
    return 1 / (1 + np.exp(-np.clip(margins, -30, 30)))


def toxicity(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every row of ``docs``: ``id``, score (0 to 1), predicted (1 from 0.5 on).

    ``labels`` has doc_id and toxic (1, 0 or null) for some documents; those are
    learnt from. A score depends on the text alone. Null and empty texts get the
    score of a text without any sign. Repeated rows are scored alike, and an
    empty table gives an empty result.
    """
    keys, weights = train(*sampled_features(docs, labels, id, text))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = text_scores(batch.column(1), keys, weights)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores), pa.array(scores >= 0.5).cast(pa.int32())], names=["id", "score", "predicted"])

    rows = docs.select(F.col(id).alias("id"), filled(text).alias("text"))
    return rows.mapInArrow(score, f"id {docs.schema[id].dataType.simpleString()}, score double, predicted int").withColumnRenamed("id", id)


def without_toxic(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that aren't predicted toxic, with all their columns as they were."""
    keys, weights = train(*sampled_features(docs, labels, id, text))
    at = docs.columns.index(text)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(text_scores(batch.column(at), keys, weights) < 0.5))

    return docs.mapInArrow(keep, docs.schema)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents of a folder; a fifth of the labels is held out to measure the scores."""
    docs, labels = read_documents(spark, folder), read_documents(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    return toxicity(docs, labels.filter(~held_out)).select("doc_id", held_out.alias("held_out"), "score", "predicted")
