"""One spelling for each city name of customers and sellers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tidy(text: str | Column) -> Column:
    """Text without white space at its ends and with one space for each inner run; any Unicode white space counts."""
    return F.trim(F.regexp_replace(text, r"(?U)\s+", " "))


def city_spellings(customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """The standard spelling of every city text, and how many rows of each table have exactly that text.

    Texts name one city if they are equal when tidied and in lower case.  Its
    standard is the most frequent tidied form over both tables, ties to the
    first in code-point order; a text of white space alone has none.
    """
    one, none = F.lit(1), F.lit(0)
    texts = customers.select(F.col("customer_city").alias("city"), one.alias("c"), none.alias("s")).unionByName(
        sellers.select(F.col("seller_city").alias("city"), none.alias("c"), one.alias("s")))
    given = texts.where(F.col("city").isNotNull()).groupBy("city").agg(
        F.sum("c").alias("customer_rows"), F.sum("s").alias("seller_rows")).withColumn("tidied", tidy("city"))
    forms = given.where("tidied != ''").groupBy("tidied").agg(F.sum(F.col("customer_rows") + F.col("seller_rows")).alias("n"))
    standards = forms.groupBy(F.lower("tidied").alias("name")).agg(
        F.min(F.struct((-F.col("n")).alias("minus"), F.col("tidied").alias("text"))).alias("first"))
    return given.withColumn("name", F.lower("tidied")).join(standards, "name", "left").select(
        "city", F.col("first.text").alias("standard_city"), "customer_rows", "seller_rows")


def with_standard_city(table: DataFrame, column: str, spellings: DataFrame) -> DataFrame:
    """``table`` with the standard spelling in place of every city text; null stays null."""
    known = spellings.select(F.col("city").alias(column), F.col("standard_city").alias("_standard"))
    return table.join(known, column, "left").withColumn(column, F.col("_standard")).select(*table.columns)


#: The same report for DuckDB.  Its patterns have no class for all Unicode white space, so it is listed.
CLEAN_CITY_NAMES_SQL = r"""
WITH texts AS (
    SELECT customer_city AS city, 1 AS c, 0 AS s FROM customers WHERE customer_city IS NOT NULL
    UNION ALL SELECT seller_city, 0, 1 FROM sellers WHERE seller_city IS NOT NULL
), given AS (
    SELECT city, CAST(sum(c) AS BIGINT) AS customer_rows, CAST(sum(s) AS BIGINT) AS seller_rows,
           trim(regexp_replace(city, '[\x{9}-\x{d} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+',
                               ' ', 'g'), ' ') AS tidied
    FROM texts GROUP BY city
), standards AS (
    SELECT lower(tidied) AS name, tidied AS standard_city FROM given WHERE tidied <> '' GROUP BY tidied
    QUALIFY row_number() OVER (PARTITION BY lower(tidied) ORDER BY sum(customer_rows + seller_rows) DESC, tidied) = 1
)
SELECT city, standard_city, customer_rows, seller_rows FROM given LEFT JOIN standards ON name = lower(tidied)
"""
