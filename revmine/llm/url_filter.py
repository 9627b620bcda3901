"""Allow or block pages by their URL.

Rules decide first. A URL that no rule fits goes to a logistic regression on
hashed character n-grams of its host and path. The regression is trained on the
driver from a small table of labelled URLs; the model is one array of fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revmine.llm.exact_dedup import lower_ascii
from revmine.llm.linear import fit_logistic
from revmine.llm.textbatch import filled, mixed, steps, utf8

GRAMS = (3, 4, 5)
SLOTS = 1 << 16
#: Most labelled URLs used for training, those with the smallest hashes.
TRAINED_ON = 5_000


def host_of(url: str) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; empty if there is none."""
    return lower_ascii(F.regexp_extract(filled(url), "://([^/?#]*)", 1))


def path_of(url: str) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(filled(url), "://[^/?#]*([^?#]*)", 1)


def matching_rule(rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits the columns host and path, and its verdict; null if none fits.

    A rule is a verdict and ``host/path``. It fits its host and all subdomains
    where the path starts with the rule's path.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for outcome, text in sorted(rules, key=lambda r: len(r[1])):
        host, _, path = text.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(f"/{path}")
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(outcome)).otherwise(verdict)
    return rule, verdict


def grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and hashed slot of every n-gram that lies within one text."""
    data, offsets = data[offsets[0] : offsets[-1]].astype(np.uint64), offsets - offsets[0]
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    rows, slots = [], []
    for n in GRAMS:
        if len(data) >= n:
            key = sum(data[k : len(data) - n + 1 + k] << np.uint64(8 * k) for k in range(n)) + np.uint64(n << 56)
            inside = owner[: len(key)] == owner[n - 1 :]
            rows.append(owner[: len(key)][inside])
            slots.append((mixed(key[inside]) % np.uint64(SLOTS)).astype(np.int64))
    return (np.concatenate(rows), np.concatenate(slots)) if rows else (np.zeros(0, np.int64), np.zeros(0, np.int64))


def train_url_model(labelled: DataFrame, url: str = "url", blocked: str = "blocked") -> np.ndarray:
    """Fit the regression to URLs labelled 1 (block) or 0 (allow), at most :data:`TRAINED_ON` of them.

    Rows without a label are left out. Without any row, every URL scores 0.5.
    """
    rows = (
        labelled.filter(F.col(blocked).isNotNull())
        .select(F.concat(host_of(url), F.lit(" "), path_of(url)).alias("text"), F.col(blocked).cast("double").alias("blocked"))
        .orderBy(F.xxhash64("text"), "text")
        .limit(TRAINED_ON)
        .toArrow()
        .combine_chunks()
    )
    if not rows.num_rows:
        return np.zeros(SLOTS + 1)
    row, slot = grams(*utf8(rows.column(0).combine_chunks()))
    target = rows.column(1).to_numpy()
    return fit_logistic(row, slot, 1 / np.bincount(row, minlength=len(target))[row], target, SLOTS)


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], labelled: DataFrame, id: str = "page_id", url: str = "url") -> DataFrame:
    """A verdict for every row of ``pages``: ``id``, host, path, rule, verdict (allow or block), score.

    The score is the regression's probability that the URL should be blocked; it
    decides only where no rule fits. Null URLs and URLs without ``://`` have an
    empty host and path and are scored as such. Repeated rows are judged alike,
    and columns other than ``id`` and ``url`` are ignored.
    """
    model = train_url_model(labelled).astype(np.float32)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(batch.num_columns - 1))
            scores = np.zeros(batch.num_rows)
            for a, b in steps(offsets):
                row, slot = grams(data, offsets[a : b + 1])
                total, n = np.bincount(row, model[slot], minlength=b - a), np.bincount(row, minlength=b - a)
                scores[a:b] = 1 / (1 + np.exp(-(total / np.maximum(n, 1) + model[-1])))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores)], names=[*batch.schema.names[:-1], "score"])

    parts = pages.select(F.col(id).alias("id"), host_of(url).alias("host"), path_of(url).alias("path"))
    rule, verdict = matching_rule(rules)
    judged = parts.select("id", "host", "path", rule.alias("rule"), verdict.alias("verdict"), F.concat("host", F.lit(" "), "path").alias("text"))
    scored = judged.mapInArrow(score, f"id {pages.schema[id].dataType.simpleString()}, host string, path string, rule string, verdict string, score double")
    by_score = F.when(F.col("score") >= 0.5, "block").otherwise("allow")
    return scored.select(F.col("id").alias(id), "host", "path", "rule", F.coalesce("verdict", by_score).alias("verdict"), "score")
