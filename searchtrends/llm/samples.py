"""Bounded samples of labelled documents, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_documents(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """(doc_id, text, label) of at most ``per_class`` documents of each class.

    The rows with the smallest hashed ``doc_id`` are taken, so the choice is
    the same on every run.  At most ``2 * per_class`` ids are broadcast to the
    scan of ``docs``, and no text is shuffled.  Labels other than 0 and 1 and
    rows without ``doc_id`` take no part; an id that is labelled twice counts
    once per class.
    """
    known = (labels.select("doc_id", F.col(label).cast("int").alias("label"))
             .where("doc_id IS NOT NULL"))

    def smallest(value: int) -> DataFrame:
        return (known.where(F.col("label") == value)
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class))

    ids = smallest(0).unionByName(smallest(1)).distinct()
    return docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id")
