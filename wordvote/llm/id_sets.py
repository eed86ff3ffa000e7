"""Filter and annotate wide rows by id while shuffling as few of them as possible.

A plain list of ids quickly exceeds the broadcast budget, and joining it then shuffles every text.
In a bitmap, consecutive ids pack 64 to a word, so the same budget fits 48 times as many. Sparse ids
take one word each. A set that is still too large falls back to a shuffle join that no hot word can
skew. The results are the same in every case.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordvote.operators.lookup import Lookup

_BIT_INDEX_BITS = 6


@dataclass(frozen=True)
class IdSet:
    """A bitmap of the integer ids in column ``key``, with named boolean ``flags`` for each id."""

    words: Lookup
    key: str
    flags: tuple[str, ...]

    @classmethod
    def of(cls, df: DataFrame, key: str = "doc_id", **flags: Column) -> IdSet:
        """Build a set of the non-null ids in ``df``. Flags are ORed across each id's rows."""
        bitmask = F.call_function("shiftleft", F.lit(1).cast("long"), _bit_index(key))
        flag_aggs = (
            F.bit_or(F.when(flag, bitmask)).alias(name) for name, flag in flags.items()
        )
        words = df.groupBy(_word_index(key)).agg(
            F.bit_or(bitmask).alias("members"), *flag_aggs
        )
        return cls(Lookup.of(words, "word"), key, tuple(flags))

    @property
    def fits(self) -> bool:
        """Whether the bitmap can be broadcast, so that rows are filtered without a shuffle."""
        return self.words.fits

    def inside(self, df: DataFrame) -> DataFrame:
        """Return the rows whose id is in the set, adding a 0/1 column for each flag."""
        flag_cols = (self._bit(name).alias(name) for name in self.flags)
        return (
            self._beside_words(df)
            .where(self._bit("members") == 1)
            .select("row.*", *flag_cols)
        )

    def outside(self, df: DataFrame) -> DataFrame:
        """Return the rows whose id is null or not in the set."""
        return self._beside_words(df).where(self._bit("members") == 0).select("row.*")

    def _beside_words(self, df: DataFrame) -> DataFrame:
        nested_df = df.select(
            _word_index(self.key), _bit_index(self.key), F.struct("*").alias("row")
        )
        return self.words.join_unskewed(nested_df, "left")

    @staticmethod
    def _bit(name: str) -> Column:
        return F.zeroifnull(F.getbit(name, "place").cast("int"))


def join_annotations(
    docs: DataFrame, annotations: Lookup, how: str = "inner"
) -> DataFrame:
    """Join documents to ``annotations`` on ``doc_id``, using an ``inner`` or ``left`` join.

    If the annotations are too large to broadcast, only the annotated documents are shuffled.
    """
    if annotations.fits or not (annotated_ids := IdSet.of(annotations.frame)).fits:
        return annotations.join_unskewed(docs, how)
    joined_df = annotations.join_unskewed(annotated_ids.inside(docs))
    if how == "inner":
        return joined_df
    return joined_df.unionByName(annotated_ids.outside(docs), allowMissingColumns=True)


def _word_index(key: str) -> Column:
    return F.shiftright(F.col(key).cast("long"), _BIT_INDEX_BITS).alias("word")


def _bit_index(key: str) -> Column:
    return (
        F.col(key)
        .cast("long")
        .bitwiseAND(2**_BIT_INDEX_BITS - 1)
        .cast("int")
        .alias("place")
    )
