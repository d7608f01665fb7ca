"""Risk overview of imported user-information tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.functions.text import nullify_tokens, trim_text
from caseflow.operators.filters import SENTINEL_TOKENS

# Suffix some tables append to province names ("广东省" for "广东").
PROVINCE_SUFFIX = "省"


def fold_province(c: str | Column) -> Column:
    """Province with ASCII spaces trimmed and a trailing 省 removed;
    sentinel texts and empty names become null."""
    text = trim_text(nullify_tokens(c, SENTINEL_TOKENS))
    folded = F.regexp_replace(text, PROVINCE_SUFFIX + "$", "")
    return F.when(folded == "", F.lit(None)).otherwise(folded)


def users_by_province_and_risk(profiles: DataFrame) -> DataFrame:
    """Per folded province and risk level: rows, exact copies counted once,
    and distinct users.

    Copies are removed by a hash aggregation over whole rows; both counts
    are partially aggregated, so a large province costs one row per input
    partition before the shuffle.
    """
    once = profiles.dropDuplicates()
    return (once.select("user_id",
                        fold_province("province").alias("province"),
                        nullify_tokens("risk_level", SENTINEL_TOKENS).alias("risk_level"))
            .groupBy("province", "risk_level")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("user_id").alias("users")))
