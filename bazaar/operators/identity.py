"""Person identity: merging customer_unique_ids that share an account.

Two ``customer_unique_id`` values are the same person when some
``customer_id`` occurs with both; links are followed transitively.  This is
connected components on the bipartite account/person graph, computed with
min-label propagation plus pointer jumping:

Only accounts that occur with two persons or more link anything, so the
rounds run over these alone; every other person is its own component.

1. every linked person id starts labelled with itself;
2. each account takes the smallest label among its persons, and each person
   the smallest label among its accounts (two grouped minimums);
3. each label is replaced by its own label (pointer jumping), which halves
   chain lengths, so rounds grow with the logarithm of a component's
   diameter;
4. repeat until no label changes.

Every round is a few joins and grouped minimums over the link table, and
the labels are checkpointed to the session's checkpoint folder so lineage
stays short and a lost executor recomputes one round, not all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.session import checkpoint_dir


def identity_components(customers: DataFrame) -> DataFrame:
    """One row per distinct customer_unique_id: its component id (smallest id) and size."""
    spark = customers.sparkSession
    checkpoint_dir(spark)
    links = customers.select("customer_id", "customer_unique_id") \
        .where(F.col("customer_id").isNotNull() & F.col("customer_unique_id").isNotNull()) \
        .distinct()
    linking = links.groupBy("customer_id").count().where("count > 1").select("customer_id")
    links = links.join(linking, "customer_id", "left_semi").checkpoint()
    persons = customers.select("customer_unique_id") \
        .where(F.col("customer_unique_id").isNotNull()).distinct()
    labels = links.select("customer_unique_id").distinct() \
        .withColumn("label", F.col("customer_unique_id")).checkpoint()
    while True:
        account_min = links.join(labels, "customer_unique_id") \
            .groupBy("customer_id").agg(F.min("label").alias("m"))
        person_min = links.join(account_min, "customer_id") \
            .groupBy("customer_unique_id").agg(F.min("m").alias("m"))
        step = labels.join(person_min, "customer_unique_id", "left").select(
            "customer_unique_id",
            F.least(F.col("label"), F.coalesce(F.col("m"), F.col("label"))).alias("label"))
        hop = step.select(F.col("customer_unique_id").alias("label"),
                          F.col("label").alias("hop_label"))
        jumped = step.join(hop, "label", "left").select(
            "customer_unique_id",
            F.least(F.col("label"), F.coalesce(F.col("hop_label"), F.col("label")))
            .alias("label")).checkpoint()
        changed = jumped.alias("n").join(labels.alias("o"), "customer_unique_id") \
            .where(F.col("n.label") != F.col("o.label")).count()
        labels = jumped
        if changed == 0:
            break
    labels = persons.join(labels, "customer_unique_id", "left") \
        .withColumn("label", F.coalesce("label", "customer_unique_id"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        "customer_unique_id", F.col("label").alias("component_id"), "component_size")


PERSON_IDENTITY_COMPONENTS_SQL = """
WITH RECURSIVE e AS (
    SELECT DISTINCT customer_id, customer_unique_id FROM customers
    WHERE customer_id IS NOT NULL AND customer_unique_id IS NOT NULL
),
pairs AS (
    SELECT DISTINCT a.customer_unique_id AS u, b.customer_unique_id AS v
    FROM e a JOIN e b ON a.customer_id = b.customer_id
),
reach(u, v) AS (
    SELECT u, v FROM pairs
    UNION
    SELECT r.u, p.v FROM reach r JOIN pairs p ON p.u = r.v
),
ids AS (SELECT DISTINCT customer_unique_id AS u FROM customers WHERE customer_unique_id IS NOT NULL)
SELECT ids.u AS customer_unique_id, coalesce(min(reach.v), ids.u) AS component_id,
       CAST(greatest(count(DISTINCT reach.v), 1) AS BIGINT) AS component_size
FROM ids LEFT JOIN reach ON reach.u = ids.u
GROUP BY ids.u
"""
