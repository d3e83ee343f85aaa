"""Column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` (a file or a folder) of ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` and its lambdas use it."""
    return F.transform(F.array(value), body)[0]


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case; every other character as it is."""
    return F.translate(text, UPPER, UPPER.lower())


def match_spans(text: Column, pattern: str, keep: Callable[[Column], Column] | None = None) -> Column:
    """Leftmost non-overlapping matches as array<struct<start, end, word>>, in code points, end exclusive.

    The pieces between matches and the matches themselves add up to the text,
    so running lengths give each position. ``keep`` drops matches afterwards,
    which leaves the search for the others unchanged.
    """
    words = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    zero = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,word:string>>").alias("found"))

    def step(acc: Column, piece: Column) -> Column:
        start = acc["at"] + F.length(piece["gap"])
        end = start + F.length(piece["word"])
        span = F.struct(start.alias("start"), end.alias("end"), piece["word"].alias("word"))
        return F.struct(end.alias("at"), F.concat(acc["found"], F.array(span)).alias("found"))

    def locate(found: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
        pieces = F.zip_with(gaps, found, lambda g, w: F.struct(g.alias("gap"), w.alias("word")))
        return F.aggregate(pieces, zero, step)["found"]

    spans = F.when(F.size(words) > 0, let(words, locate)).otherwise(zero["found"])
    return F.filter(spans, lambda s: keep(s["word"])) if keep else spans
