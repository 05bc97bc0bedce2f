"""How close everyone in a network of payers and payees is to known fraud."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Share of a node's exposure that it passes on to those it is linked with.
PASSED_ON = 0.85
#: Largest error of an exposure, as a share of it.
MAX_ERROR = 0.005
#: Also settled: no exposure still changes by more than this share of itself.
SETTLED = 1e-10


def _weighted(links: DataFrame) -> DataFrame:
    """``links`` with the total weight of either end, and whether the user is a seed."""
    users = links.groupBy("user").agg(F.sum("n").alias("user_weight"), F.bool_or("fraud").alias("seed"))
    merchants = links.groupBy("merchant").agg(F.sum("n").alias("merchant_weight"))
    return links.drop("fraud").join(users, "user").join(merchants, "merchant")


def _merchants(known: DataFrame) -> DataFrame:
    """What each merchant gets from its users."""
    return known.groupBy("merchant").agg(
        F.first("merchant_weight").alias("weight"), F.bool_or("reached").alias("reached"),
        (PASSED_ON * F.sum(F.col("exposure") * F.col("n") / F.col("user_weight"))).alias("exposure"))


def fraud_exposure(links: DataFrame) -> DataFrame:
    """(kind, name, seed, weight, exposure, lift) of every user and merchant in ``links`` (user, merchant, n, fraud).

    ``links`` has one row for each pair, with ``n`` payments.  Users with a
    ``fraud`` link are seeds and share an exposure of 1 - ``PASSED_ON`` equally;
    everyone passes the rest on in proportion to ``n``.  ``lift`` is the exposure
    over what the node's weight alone would give it.

    A step passes exposure from users to merchants and back.  That alone would leave
    ``PASSED_ON`` squared of the error each time; stepping further, with a share of
    the step before (second-order Richardson iteration), leaves about 0.31 of it.  How much one
    more pass would change per weight bounds the error of every node, and steps
    end when that is small enough.  Only four totals a step reach the Spark driver.
    """
    links = _weighted(links).checkpoint()
    users = links.groupBy("user").agg(F.first("user_weight").alias("weight"), F.first("seed").alias("seed")).checkpoint()
    total, seeds = users.agg(F.sum("weight"), F.count_if("seed")).first()
    left = PASSED_ON ** 2
    stride = 1 / (1 - left / 2)
    momentum = 2 / (1 + math.sqrt(1 - (stride * left / 2) ** 2))
    guess = F.lit(1 / (1 + PASSED_ON)) * F.col("weight") / F.lit(total or 1) if seeds else F.lit(0.0)
    state = users.withColumns({"reached": F.col("seed"), "exposure": guess, "next": guess})
    settled, first = not seeds, True
    while not settled:
        known = links.join(state.select("user", "reached", F.col("exposure").alias("earlier"), F.col("next").alias("exposure")), "user")
        paid = _merchants(known).select("merchant", F.col("reached").alias("near"), F.col("exposure").alias("held"))
        back = known.join(paid, "merchant").groupBy("user").agg(
            *(F.first(name).alias(new) for name, new in (("user_weight", "weight"), ("seed", "seed"), ("reached", "was_reached"), ("earlier", "earlier"), ("exposure", "before"))),
            F.bool_or("near").alias("reached"), (PASSED_ON * F.sum(F.col("held") * F.col("n") / F.col("merchant_weight"))).alias("got"))
        passed = back.withColumn("passed", F.col("got") + F.when(F.col("seed"), (1 - PASSED_ON) / seeds).otherwise(0.0))
        change = F.col("passed") - F.col("before")
        ahead = F.col("before") + stride * change
        state = passed.select("user", "weight", "seed", "was_reached", "reached", "passed", F.abs(change).alias("change"), F.col("before").alias("exposure"),
                              (ahead if first else momentum * ahead + (1 - momentum) * F.col("earlier")).alias("next")).checkpoint()
        new, moving, moved, least = state.where("reached").agg(
            F.count_if(~F.col("was_reached")), F.count_if(F.col("change") > SETTLED * F.col("passed")),
            F.max(F.col("change") / F.col("weight")), F.min(F.col("passed") / F.col("weight"))).first()
        settled, first = not new and (not moving or moved * left / (1 - left) <= MAX_ERROR * least), False
    if seeds:
        state = state.withColumn("exposure", F.col("passed"))
    merchants = _merchants(links.join(state.select("user", "reached", "exposure"), "user"))
    columns = ("seed", "weight", F.when(F.col("reached"), F.col("exposure")).otherwise(0.0).alias("exposure"))
    nodes = state.select(F.lit("user").alias("kind"), F.col("user").alias("name"), *columns).unionAll(
        merchants.withColumn("seed", F.lit(False)).select(F.lit("merchant").alias("kind"), F.col("merchant").alias("name"), *columns))
    return nodes.withColumn("lift", F.col("exposure") * F.lit(2.0 * (total or 0)) / F.col("weight"))
