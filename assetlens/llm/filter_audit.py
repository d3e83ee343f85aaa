"""How text filters interact: what each of them removes in every order they could run in.

Each document is reduced to a mask of the filters it fails, and the documents
of a part of the corpus to one count for each mask. Trying all orders then
costs nothing: a recursive query grows prefixes of orders filter by filter over
the few masks, whatever the size of the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assetlens.functions.work import materialize
from assetlens.llm.columns import let, read_table

SPACE = "[\\x20\\x09-\\x0D]+"


def quality_filters(text: Column) -> dict[str, Column]:
    """Filter letter -> whether a text fails it: A short, B repetitive, C capitals, D markup symbols."""
    def judge(words: Column) -> Column:
        count = F.size(words)
        return F.struct((count < 100).alias("A"), (100 * F.size(F.array_distinct(words)) < 80 * count).alias("B"))

    by_words = let(F.array_remove(F.split(text, SPACE), ""), judge)
    return {
        "A": by_words["A"],
        "B": by_words["B"],
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


#: The letter of the filter for texts that an earlier document has too; it looks at the whole table.
COPY = "E"


def failed_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, mask, quality, toxic) of every row of ``docs`` (doc_id, text, lang, anything else).

    ``mask`` has bit 0 for filter A, bit 1 for B, and so on. A missing text is
    empty and a missing language is the part ''. A copy is a text that a
    smaller document id has too; missing ids count as larger than all others.
    ``labels`` (doc_id, quality, toxic) may lack documents or label them twice.
    """
    text = F.coalesce("text", F.lit(""))
    found = let(text, lambda t: F.struct(*(failed.alias(letter) for letter, failed in quality_filters(t).items()), F.unhex(F.sha2(t, 256)).alias("digest")))
    read = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), found.alias("found")).select("doc_id", "part", "found.*")
    read = materialize(read, "filter-flags")
    # joined by id and text, so a text that a third of all documents share is no hot key
    first = read.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    same = read["doc_id"].eqNullSafe(first["doc_id"]) & (read["digest"] == first["digest"])
    marked = read.join(first, same, "left").select(read["*"], F.col("first").isNull().alias(COPY))
    once = labels.filter("doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    bits = [F.when(F.col(letter), 1 << i).otherwise(0) for i, letter in enumerate("ABCD" + COPY)]
    return marked.join(once, "doc_id", "left").select("part", sum(bits[1:], bits[0]).alias("mask"), "quality", "toxic")


def mask_cells(failed: DataFrame) -> DataFrame:
    """(mask, parts): for each mask that occurs, the documents of every part that have it, by label."""
    counted = failed.groupBy("part", "mask").agg(
        F.count(F.lit(1)).alias("docs"), F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("toxic") == 1).alias("toxic")
    )
    return counted.groupBy("mask").agg(F.collect_list(F.struct("part", "docs", "good", "toxic")).alias("parts"))


#: Level k holds every order of k different filters with each mask, and what its last filter does to it.
ORDERS = """
WITH RECURSIVE run (step, prefix, letter, applied, mask, parts, kept, removed, redundant, unique_fail) AS (
  SELECT 0, '', '', 0, mask, parts, true, false, false, false FROM {cells}
  UNION ALL
  SELECT step + 1, prefix || letter, letter, applied | bit, mask, parts,
         mask & (applied | bit) = 0,
         mask & bit > 0 AND mask & applied = 0,
         mask & bit > 0 AND mask & applied > 0,
         mask = bit
  FROM (
    SELECT run.step, run.prefix, run.applied, next.letter, 1 << next.at AS bit, cells.mask, cells.parts
    FROM run JOIN {cells} AS cells ON run.mask = cells.mask
    LATERAL VIEW posexplode(split('ABCDE', '')) next AS at, letter
    WHERE run.applied & (1 << next.at) = 0
  )
),
metrics AS (
  SELECT part.part, prefix, step, letter,
         sum(if(kept, part.docs, 0)) AS kept, sum(if(removed, part.docs, 0)) AS removed,
         sum(if(redundant, part.docs, 0)) AS redundant, sum(if(unique_fail, part.docs, 0)) AS unique_fails,
         sum(if(removed, part.good, 0)) AS good_lost, sum(if(removed, part.toxic, 0)) AS toxic_lost
  FROM run LATERAL VIEW explode(parts) AS part
  WHERE step > 0
  GROUP BY part.part, prefix, step, letter
),
orders AS (
  SELECT DISTINCT prefix AS filter_order, left(prefix, k) AS prefix FROM run LATERAL VIEW explode(sequence(1, 5)) AS k WHERE step = 5
)
SELECT part, filter_order, step, letter, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       sum(removed) OVER (PARTITION BY part, letter) AS shapley
FROM metrics JOIN orders USING (prefix)
"""


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row for each part, order of all filters and step; all counts are documents of the part.

    ``kept`` are left after the step and ``removed`` go in it; ``redundant``
    fail its filter but went before; ``unique_fails`` fail no other filter.
    ``shapley`` adds up what the step's filter removes over all orders.
    """
    cells = materialize(mask_cells(failed_filters(docs, labels)), "mask-cells")
    return docs.sparkSession.sql(ORDERS, cells=cells)


def audit_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The audit over all documents, by language."""
    found = audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return found.withColumn("step", F.col("step").cast("int"))
