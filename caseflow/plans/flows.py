"""Fund-flow views of imported bank-transfer tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow.operators.census import tables_by_case

# Direction codes of the transfer tables: money in and money out.
DIRECTION_IN = "进"
DIRECTION_OUT = "出"


def account_flows(transfers: DataFrame, copy_key: str = "txn_no") -> DataFrame:
    """Per account: inflow and outflow counts and totals, and the number of
    distinct counterparties.

    Rows that share ``copy_key`` are copies of one transfer and count once.
    Totals skip null and NaN amounts; rows whose direction is neither code
    count in neither flow but their counterparties still count.  A hot
    account is pre-aggregated on every input partition, and the distinct
    counterparty count is planned as a two-level aggregation, so no account
    is gathered into one task.
    """
    # Copies are equal in every column, so deduplicating the columns used
    # here equals deduplicating by the copy key; grouping on all of them
    # keeps the deduplication a hash aggregation (keeping the first row per
    # key would need a sort-based one for text columns).
    once = transfers.select(copy_key, "account_no", "direction", "amount",
                            "counterparty_no").dropDuplicates()
    amount = F.col("amount")
    usable = amount.isNotNull() & ~F.isnan(amount)
    inflow = F.col("direction") == DIRECTION_IN
    outflow = F.col("direction") == DIRECTION_OUT
    return once.groupBy("account_no").agg(
        F.count(F.when(inflow, F.lit(1))).alias("in_count"),
        F.sum(F.when(inflow & usable, amount)).alias("in_total"),
        F.count(F.when(outflow, F.lit(1))).alias("out_count"),
        F.sum(F.when(outflow & usable, amount)).alias("out_total"),
        F.count_distinct("counterparty_no").alias("counterparties"),
    )


def accounts_across_cases(transfers: DataFrame, cases: DataFrame, copy_key: str = "txn_no") -> DataFrame:
    """Accounts that occur, on either side, in the transfers of two or more cases.

    Null, empty and sentinel account texts are no accounts, and transfers of
    no registered case are left out.  A hot account is reduced to one row
    per case before its cases are put together.
    """
    once = transfers.select(copy_key, "table_name", "account_no", "counterparty_no",
                            "trade_time").dropDuplicates()
    sides = F.filter(F.array_distinct(F.array("account_no", "counterparty_no")),
                     lambda a: a.isNotNull() & ~a.isin("", "NULL", "N/A"))
    per_case = (tables_by_case(once, cases)
                .select("case_id", "trade_time", F.explode(sides).alias("account_no"))
                .groupBy("account_no", "case_id")
                .agg(F.count(F.lit(1)).alias("n"), F.min("trade_time").alias("first_time"),
                     F.max("trade_time").alias("last_time")))
    return (per_case.groupBy("account_no")
            .agg(F.count(F.lit(1)).alias("cases"), F.sort_array(F.collect_list("case_id")).alias("case_ids"),
                 F.sum("n").alias("transfers"), F.min("first_time").alias("first_time"),
                 F.max("last_time").alias("last_time"))
            .filter(F.col("cases") >= 2))


def pass_through(transfers: DataFrame, hours: int = 24, copy_key: str = "txn_no") -> DataFrame:
    """Incoming transfers whose amount left the account again within ``hours``.

    ``payments`` and ``paid_out`` (two decimals) describe the account's outgoing
    transfers later than the incoming one and at most ``hours`` later.  Time
    is cut into stretches of that length and every outgoing transfer is also
    placed in the stretch before its own, so a window never spans more than two
    stretches of one account, however busy the account is.
    """
    amount = F.col("amount")
    once = (transfers.select(copy_key, "account_no", "direction", "amount", "trade_time").dropDuplicates()
            .filter(F.col("direction").isin(DIRECTION_IN, DIRECTION_OUT) & F.col("account_no").isNotNull()
                    & F.col("trade_time").isNotNull() & (amount > 0) & ~F.isnan(amount)))
    length = hours * 3_600_000_000
    moment = F.unix_micros(F.col("trade_time").cast("timestamp"))
    own = F.floor(F.col("moment") / length)
    outgoing = F.col("direction") == DIRECTION_OUT
    placed = once.withColumn("moment", moment).withColumn(
        "stretch", F.explode(F.when(outgoing, F.array(own - 1, own)).otherwise(F.array(own))))
    order = Window.partitionBy("account_no", "stretch").orderBy("moment")
    until_now = order.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    until_end = order.rangeBetween(Window.unboundedPreceding, length)
    paid = F.when(outgoing, amount).otherwise(0.0)
    sent = F.when(outgoing, F.lit(1))
    return (placed
            .withColumn("payments", F.count(sent).over(until_end) - F.count(sent).over(until_now))
            .withColumn("paid_out", F.round(F.sum(paid).over(until_end) - F.sum(paid).over(until_now), 2))
            .filter(~outgoing & (F.col("paid_out") >= amount))
            .select(copy_key, "account_no", "trade_time", "amount", "payments", "paid_out"))
