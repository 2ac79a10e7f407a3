"""Catalog codes that mistyped stock codes most likely stand for.

Two codes at most two edits apart become equal when up to two characters are
deleted from each. So both sides list these shortened forms and meet on equal
ones, and only pairs that meet have their distance worked out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import materialize

#: Edits between a code and the catalog code it may stand for.
EDITS = 2
_SMALL, _CAPITAL = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _plain_code(code: str) -> Column:
    return F.translate(F.trim(code), _SMALL, _CAPITAL)


def _plain_text(text: str) -> Column:
    return F.lower(F.trim(text))


def _one_less(text: Column) -> Column:
    """``text`` without each one of its characters in turn."""
    without = F.transform(F.sequence(F.lit(1), F.length(text)), lambda k: F.concat(F.substring(text, 1, k - 1), F.substring(text, k + 1, F.length(text))))
    return F.when(F.length(text) > 0, without).otherwise(F.array().cast("array<string>"))


def _shortened(codes: DataFrame, code: str) -> DataFrame:
    """A row for each form of ``code`` with up to ``EDITS`` characters deleted."""
    forms = codes.withColumn("_forms", F.array(code))
    for _ in range(EDITS):
        forms = forms.withColumn("_forms", F.array_distinct(F.concat("_forms", F.flatten(F.transform("_forms", _one_less)))))
    return forms.withColumn("_form", F.explode("_forms")).drop("_forms")


def stock_code_repair(tx: DataFrame, catalog: DataFrame) -> DataFrame:
    """For each stock code missing from ``catalog``, the catalog codes nearest to it, at most two edits away.

    Outer spaces and the case of a-z do not count as edits. All catalog codes
    at the smallest distance are listed; a code without any has one row with
    nulls. ``lines`` counts the code's lines, and ``same_description`` those
    that carry the catalog row's description, whatever its case and outer
    spaces. Lines are reduced to codes and descriptions before anything else.
    """
    used = tx.groupBy("stock_code", _plain_text("description").alias("_said")).agg(F.count("*").alias("n"))
    used = materialize(used.join(catalog.select("stock_code"), "stock_code", "left_anti"))
    unlisted = used.groupBy("stock_code").agg(F.sum("n").alias("lines")).withColumn("_a", _plain_code("stock_code"))
    listed = catalog.select(F.col("stock_code").alias("catalog_code"), _plain_code("stock_code").alias("_b"), _plain_text("description").alias("_said"))

    # a longer code than these is too far from all of them
    longest = listed.agg(F.max(F.length("_b")) + EDITS).scalar()
    met = _shortened(unlisted.where(F.length("_a") <= longest).select("stock_code", "_a"), "_a").join(_shortened(listed.select("catalog_code", "_b"), "_b"), "_form")
    near = met.select("stock_code", "catalog_code", "_a", "_b").distinct().withColumn("distance", F.levenshtein("_a", "_b")).where(F.col("distance") <= EDITS)
    least = F.min("distance").over(Window.partitionBy("stock_code"))
    near = near.withColumn("_least", least).where("distance = _least").select("stock_code", "catalog_code", "distance")
    said = near.join(listed.select("catalog_code", "_said"), "catalog_code").join(used, ["stock_code", "_said"]).select("stock_code", "catalog_code", F.col("n").alias("same"))
    return unlisted.select("stock_code", "lines").join(near, "stock_code", "left").join(said, ["stock_code", "catalog_code"], "left").select(
        "stock_code", "catalog_code", "distance", "lines", F.coalesce("same", F.lit(0)).cast("long").alias("same_description"))


STOCK_CODE_REPAIR_SQL = """
WITH u AS (
  SELECT stock_code, count(*) AS lines FROM invoice_lines WHERE stock_code NOT IN (SELECT stock_code FROM stock_catalog) GROUP BY stock_code
), d AS (
  SELECT u.stock_code, c.stock_code AS catalog_code, levenshtein(upper(trim(u.stock_code)), upper(trim(c.stock_code))) AS distance, c.description
  FROM u, stock_catalog c
), n AS (SELECT * FROM d WHERE distance <= 2 QUALIFY distance = min(distance) OVER (PARTITION BY stock_code))
SELECT u.stock_code, n.catalog_code, CAST(n.distance AS INTEGER) AS distance, u.lines,
       (SELECT count(*) FROM invoice_lines l WHERE l.stock_code = u.stock_code AND lower(trim(l.description)) = lower(trim(n.description))) AS same_description
FROM u LEFT JOIN n USING (stock_code)
"""
