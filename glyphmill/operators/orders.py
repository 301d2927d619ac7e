"""Orders read from viewers' comments by a model that learned from people's readings.

Three things are learned: which named items a comment orders (a question or a cancellation names
an item too), which number in the text is an item's quantity, and which words are numbers.

Comments are dealt into folds by their id, and each fold is read by a model that learned from
the reviews of the other folds. So no reviewed comment is read by a model that knows its review.

Learning takes a bounded sample of reviewed comments to the driver. Reading runs in Arrow batches
over all comments that hold a code at all; that test is made in SQL.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glyphmill.functions import orders as text

FOLDS = 5
#: Most reviewed comments to learn from, those with the smallest hash of the id.
MOST_REVIEWS = 50_000
#: Longer comments are read like all others, but not learned from.
LONGEST_LEARNED = 1_000
HAS_CODE = "[A-Za-z][- ]?[0-9]"


@dataclass(frozen=True)
class Reader:
    """Weights for "is ordered" and "is its quantity", and the number words."""

    ordered: np.ndarray
    quantity: np.ndarray
    words: dict[str, int]

    def read(self, message: str) -> dict[str, int]:
        """The items that ``message`` orders, each with its quantity."""
        found = text.mentions(message)
        lowered = lower(message)
        features = text.order_features(lowered, found)
        taken = [m for m, f in zip(found, features) if self.ordered[f].sum() > 0]
        values = text.numbers(lowered, self.words, taken) if taken else []
        orders = {}
        for m in taken:
            if m.code not in orders:
                scores = [(self.quantity[text.quantity_features(lowered, m, a, b)].sum(), value) for value, a, b in near(values, m, taken)]
                score, value = max(scores, default=(0.0, 1))
                orders[m.code] = value if score > 0 else 1
        return orders


def lower(message: str) -> str:
    """``message`` in lower case where that keeps each character in its place."""
    lowered = message.lower()
    return lowered if len(lowered) == len(message) else "".join(c.lower() if len(c.lower()) == 1 else c for c in message)


def near(values: list[tuple[int, int, int]], mention: text.Mention, taken: list[text.Mention]) -> list[tuple[int, int, int]]:
    """The positive numbers within a few characters of a mention, with no other ordered item in between."""
    before = max((m.end for m in taken if m.end <= mention.start), default=0)
    after = min((m.start for m in taken if m.start >= mention.end), default=1 << 60)
    return [v for v in values if v[0] > 0 and v[1] >= max(before, mention.start - 12) and v[2] <= min(after, mention.end + 12)]


def fitted(rows: list[np.ndarray], labels: list[bool], ridge: float = 1e-4, steps: int = 200) -> np.ndarray:
    """Logistic-regression weights for rows of feature places."""
    weights = np.zeros(text.PLACES)
    if not rows:
        return weights
    columns, owners = np.concatenate(rows), np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    wanted, seen = np.array(labels, float), np.full(text.PLACES, 1e-8)
    for _ in range(steps):
        margin = np.bincount(owners, weights=weights[columns], minlength=len(rows))
        miss = wanted - 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        gradient = np.bincount(columns, weights=miss[owners], minlength=text.PLACES) / len(rows) - ridge * weights
        seen += gradient**2
        weights += 0.5 * gradient / np.sqrt(seen)
    return weights


def number_words(reviewed: list[tuple[str, dict[str, int]]], least: int = 3, share: float = 0.8) -> dict[str, int]:
    """Words that stand for one quantity in nearly all comments with one order and no other number."""
    seen = defaultdict(Counter)
    for message, orders in reviewed:
        bare = text.CODE.sub(" ", message)
        if len(orders) == 1 and not text.NUMBER.search(bare):
            for word in set(text.WORD.findall(lower(bare))):
                seen[word].update(orders.values())
    best = {word: counts.most_common(1)[0] + (sum(counts.values()),) for word, counts in seen.items()}
    return {word: value for word, (value, n, total) in best.items() if value > 1 and n >= least and n >= share * total}


def learned(reviewed: list[tuple[str, dict[str, int]]]) -> Reader:
    """A reader from messages and the orders that people read in them."""
    words = number_words(reviewed)
    order_rows, ordered, quantity_rows, right = [], [], [], []
    for message, orders in reviewed:
        found, lowered = text.mentions(message), lower(message)
        order_rows += text.order_features(lowered, found)
        ordered += [m.code in orders for m in found]
        taken = [m for m in found if m.code in orders]
        values = text.numbers(lowered, words, taken)
        for m in taken:
            for value, a, b in near(values, m, taken):
                quantity_rows.append(text.quantity_features(lowered, m, a, b))
                right.append(value == orders[m.code])
    return Reader(fitted(order_rows, ordered), fitted(quantity_rows, right), words)


def fold(comment_id: Column) -> Column:
    return F.pmod(F.xxhash64(comment_id), F.lit(FOLDS)).cast("int")


def readers(reviewed: DataFrame) -> list[Reader]:
    """A reader for each fold, from reviews of the other folds."""
    sample = reviewed.orderBy(F.xxhash64("comment_id"), "comment_id").limit(MOST_REVIEWS)
    rows = sample.select(fold(F.col("comment_id")).alias("fold"), "message", "orders").collect()
    read = [(row.fold, row.message, {o.item_code: o.quantity or 1 for o in row.orders}) for row in rows]
    return [learned([(message, orders) for own, message, orders in read if own != k]) for k in range(FOLDS)]


def read_orders(comments: DataFrame, reviews: DataFrame, learn_from: DataFrame | None = None) -> DataFrame:
    """comment_id, item_code and quantity (1 or more) of each item that a comment orders.

    ``comments`` has comment_id and message, ``reviews`` comment_id, item_code and quantity;
    reviews may also be of comments in ``learn_from``. Repeated comments and reviews count once. Comments without text, or without a code in it, give no rows.
    """
    with_code, known_texts = (
        rows.where(F.col("message").rlike(HAS_CODE)).select("comment_id", "message") for rows in (comments, comments if learn_from is None else learn_from)
    )
    order = F.when(F.col("item_code").isNotNull(), F.struct("item_code", "quantity"))
    read = reviews.groupBy("comment_id").agg(F.collect_set(order).alias("orders"))
    short = known_texts.where(F.length("message") <= LONGEST_LEARNED).dropDuplicates(["comment_id"])
    reviewed = short.join(read, "comment_id")
    known = comments.sparkSession.sparkContext.broadcast(readers(reviewed))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = [
                (comment_id, code, quantity)
                for comment_id, own, message in zip(rows["comment_id"], rows["fold"], rows["message"])
                for code, quantity in known.value[own].read(message).items()
            ]
            yield pd.DataFrame(found, columns=["comment_id", "item_code", "quantity"])

    orders = with_code.withColumn("fold", fold(F.col("comment_id"))).mapInPandas(run, "comment_id long, item_code string, quantity int")
    return orders.dropDuplicates(["comment_id", "item_code"])
