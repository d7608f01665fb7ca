"""Following money from account to account."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow.session import work_path
from caseflow.sinks.files import materialize

MONEY_IN, MONEY_OUT = "进", "出"
# Texts that stand for a missing account.
NO_ACCOUNT = ("", "NULL", "N/A")
_DAY = 86_400_000_000  # microseconds

_TRACED = "txn_no bigint, payee string, at bigint, trade_time timestamp_ntz, amount double, hops int"


def payments(transfers: DataFrame) -> DataFrame:
    """Transfers as payments: txn_no, payer, payee, trade_time, amount.

    Rows equal in txn_no are one transfer.  Left out are other directions, missing
    times, amounts that are missing or not above 0, missing accounts and payments to oneself.
    """
    out = F.col("direction") == MONEY_OUT
    own, other = F.col("account_no"), F.col("counterparty_no")
    sides = [F.when(out, own).otherwise(other), F.when(out, other).otherwise(own)]
    sides = [F.when(~side.isin(*NO_ACCOUNT), side) for side in sides]
    amount = F.col("amount")
    usable = F.col("direction").isin(MONEY_IN, MONEY_OUT) & F.col("trade_time").isNotNull() & (amount > 0) & ~F.isnan(amount)
    return (transfers.filter(usable).dropDuplicates(["txn_no"])
            .select("txn_no", sides[0].alias("payer"), sides[1].alias("payee"), "trade_time", "amount")
            .filter("payer <> payee"))


def _passed_on(paid: DataFrame, received: DataFrame, days: int) -> DataFrame:
    """Those of ``paid`` whose payer had ``received`` money earlier, at most ``days`` before.

    Only the latest receipt before a payment matters, so both are put in order of time
    and no payment meets every receipt.  Time is cut into stretches of ``days``: a receipt
    counts in its own and the next, which keeps busy accounts in many small groups.
    """
    reach = days * _DAY
    stretch = F.floor(F.col("at") / reach)
    receipts = received.select(F.col("payee").alias("payer"), "at", F.explode(F.array(stretch, stretch + 1)).alias("stretch"),
                               F.col("at").alias("receipt"))
    events = paid.withColumn("stretch", stretch).unionByName(receipts, allowMissingColumns=True)
    earlier = Window.partitionBy("payer", "stretch").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    latest = events.withColumn("latest", F.max("receipt").over(earlier))
    return latest.filter(F.col("txn_no").isNotNull() & (F.col("at") - F.col("latest") <= reach)).select(*paid.columns)


def trace_money(transfers: DataFrame, start: str, days: int = 90) -> DataFrame:
    """Accounts that money paid out by ``start`` can have reached.

    Traced are all payments by ``start``, and every payment whose payer had received a traced
    one earlier, at most ``days`` before.  Chains are followed to their end, one
    payment further in each round; a round looks only at accounts that the one before
    reached anew.  Per account: ``hops``, the fewest payments that lead to it, and the earliest time,
    number and sum of the traced payments it received.
    """
    if days < 1:
        raise ValueError("money must be followed over at least one day")
    spark = transfers.sparkSession
    at = F.unix_micros(F.col("trade_time").cast("timestamp"))
    every = materialize(payments(transfers).withColumn("at", at), "payments")
    path, hops = work_path(spark, "traced-payments"), 1
    found = every.filter(F.col("payer") == start)
    while True:
        found.select("txn_no", "payee", "at", "trade_time", "amount", F.lit(hops).alias("hops")).write.parquet(f"{path}/round={hops}")
        traced = spark.read.schema(_TRACED).parquet(path)
        reached = spark.read.schema(_TRACED).parquet(f"{path}/round={hops}")
        if reached.isEmpty():
            break
        paid = (every.join(reached.select(F.col("payee").alias("payer")).distinct(), "payer", "left_semi")
                .join(traced.select("txn_no"), "txn_no", "left_anti"))
        found, hops = _passed_on(paid, reached, days), hops + 1
    return traced.filter(F.col("payee") != start).groupBy(F.col("payee").alias("account_no")).agg(
        F.min("hops").alias("hops"), F.min("trade_time").alias("first_time"), F.count(F.lit(1)).alias("payments"),
        F.sum("amount").alias("total_amount"))
