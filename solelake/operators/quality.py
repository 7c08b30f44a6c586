"""Ordered quality rules over feed rows.

A feed row is rejected for the first rule it fails, in a fixed order, so a row
carries at most one reason and valid plus rejected rows equal the input:

1. ``duplicate order_id``: an earlier row in file order has the same order id
   (exact text; all NULL ids count as one value),
2. ``missing order_id``, 3. ``missing brand``, 4. ``missing units_sold``,
5. ``non-numeric value in units_sold``, 6. ``non-numeric value in base_price_usd``,
7. ``invalid discount_percent (outside 0-100)``.

All rules become one CASE expression over one pass of the data. The only
shuffle is the keep-first deduplication, built to stay balanced when one id
(a placeholder, or NULL) holds a large share of all rows: the first row per
id is found with a map-side-combined ``min`` aggregate, and rows are matched
back to it on their unique row identity rather than on the id.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from solelake.functions.numbers import (
    NONZERO_PATTERN, PAST_POWER_OF_TEN_PATTERN, is_finite_number, is_negative_number,
)
from solelake.schemas import FILE_ORDER

DUPLICATE = "duplicate order_id"
MISSING_ORDER_ID = "missing order_id"
MISSING_BRAND = "missing brand"
MISSING_UNITS = "missing units_sold"
NON_NUMERIC_UNITS = "non-numeric value in units_sold"
NON_NUMERIC_PRICE = "non-numeric value in base_price_usd"
INVALID_DISCOUNT = "invalid discount_percent (outside 0-100)"

# The seven rejection reasons, in the order the rules apply.
REASONS = [
    DUPLICATE, MISSING_ORDER_ID, MISSING_BRAND, MISSING_UNITS,
    NON_NUMERIC_UNITS, NON_NUMERIC_PRICE, INVALID_DISCOUNT,
]

# Columns that identify one physical row of a file-backed DataFrame.
ROW_ID = ["_rid_file", "_rid_index"]
# Rows of one file are dealt out in blocks of two to this power.
BLOCK_BITS = 12


@dataclass(frozen=True)
class Rule:
    """A quality rule: the reason it gives, the columns it needs and its failing predicate."""

    reason: str
    columns: tuple[str, ...]
    fails: Callable[[], Column]


def _discount_out_of_range() -> Column:
    d = F.col("discount_percent")
    # The cast rounds to 30 decimals, and gives NULL for what is too large for it or a zero with
    # a large exponent. Values that round to 100, and the sign, are told apart by their digits.
    wide = d.try_cast(T.DecimalType(38, 30))
    above = F.when(wide.isNull(), d.rlike(NONZERO_PATTERN)).otherwise(
        (wide > F.lit(100)) | ((wide == F.lit(100)) & d.rlike(PAST_POWER_OF_TEN_PATTERN)))
    return is_finite_number(d) & F.coalesce(is_negative_number(d) | above, F.lit(False))


# Rules after deduplication, in order. Missing means NULL after token mapping.
FEED_RULES = [
    Rule(MISSING_ORDER_ID, ("order_id",), lambda: F.col("order_id").isNull()),
    Rule(MISSING_BRAND, ("brand",), lambda: F.col("brand").isNull()),
    Rule(MISSING_UNITS, ("units_sold",), lambda: F.col("units_sold").isNull()),
    Rule(NON_NUMERIC_UNITS, ("units_sold",), lambda: ~is_finite_number("units_sold")),
    Rule(NON_NUMERIC_PRICE, ("base_price_usd",), lambda: ~is_finite_number("base_price_usd")),
    Rule(INVALID_DISCOUNT, ("discount_percent",), _discount_out_of_range),
]


def with_row_identity(df: DataFrame) -> DataFrame:
    """Make sure every row carries a unique identity in ``ROW_ID``.

    File readers of this package attach the file path and row index of the
    scan, which are the same however often a task is recomputed. Other
    DataFrames get an id from ``monotonically_increasing_id`` and are then
    checkpointed to the session's checkpoint folder, because the id of a
    recomputed, reshuffled input could differ between the two uses of it.
    """
    if all(c in df.columns for c in ROW_ID):
        return df
    from solelake.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(df.sparkSession)
    with_id = df.withColumn("_rid_file", F.lit("")).withColumn("_rid_index", F.monotonically_increasing_id())
    return with_id.checkpoint(eager=True)


def first_row_flags(df: DataFrame, key: str = "order_id", order: list[str] | None = None) -> DataFrame:
    """One row per key value: the identity of its first row in ``order``, flagged ``_first``.

    ``min`` over a struct is combined map-side, so a hot key costs one row per
    map task in the shuffle, not all its rows. For that each task sorts its rows
    by key, so they are first dealt out in blocks: a file may hold all its rows
    in one piece, which a single task reads. Join the result with the hint
    ``merge``: it has as many rows as there are keys, but so few columns that
    Spark may take it for small and send it whole to every executor.
    """
    order = order or FILE_ORDER
    position = F.struct(*[F.col(c) for c in order + ROW_ID])
    # Neighbouring rows stay together, as they have much in common and so take few bytes in the shuffle.
    block = F.shiftright("_rid_index", BLOCK_BITS)
    return (
        df.repartition("_rid_file", block).groupBy(key)
        .agg(F.min(position).alias("_w"))
        .select(*[F.col(f"_w.{c}").alias(c) for c in ROW_ID], F.lit(True).alias("_first"))
    )


def mark_duplicates(df: DataFrame, key: str = "order_id", order: list[str] | None = None) -> DataFrame:
    """Add ``is_duplicate``: False for the first row of each key value in file order.

    Exactly one row per distinct key value (NULL included) is not a duplicate;
    of identical repeated rows, one is first and the others are duplicates.
    """
    df = with_row_identity(df)
    firsts = first_row_flags(df, key, order)
    return (
        df.join(firsts.hint("merge"), ROW_ID, "left")
        .withColumn("is_duplicate", F.col("_first").isNull())
        .drop("_first")
    )


def dedup_keep_first(feed: DataFrame) -> DataFrame:
    """Every feed row with ``is_duplicate``, without the internal row identity."""
    cols = [c for c in feed.columns if c not in ROW_ID]
    return mark_duplicates(feed).select(*cols, "is_duplicate")


def reason_column(columns: list[str], rules: list[Rule] | None = None,
                  duplicate: Column | None = None) -> Column:
    """The first failing rule's reason as one CASE expression, or NULL.

    Rules whose columns are absent from ``columns`` are skipped.
    """
    rules = FEED_RULES if rules is None else rules
    expr = None
    if duplicate is not None:
        expr = F.when(duplicate, F.lit(DUPLICATE))
    for rule in rules:
        if not all(c in columns for c in rule.columns):
            continue
        expr = F.when(rule.fails(), F.lit(rule.reason)) if expr is None else expr.when(rule.fails(), F.lit(rule.reason))
    return expr if expr is not None else F.lit(None).cast("string")


def tag_rejections(feed: DataFrame, rules: list[Rule] | None = None, dedup_key: str = "order_id",
                   keep_row_identity: bool = False) -> DataFrame:
    """Every feed row with ``rejection_reason``: its first failing rule, or NULL when valid.

    Deduplication runs first when ``dedup_key`` is a column, so a bad first
    copy makes later good copies duplicates as well.
    """
    cols = [c for c in feed.columns if c not in ROW_ID]
    if dedup_key in feed.columns:
        marked = mark_duplicates(feed, dedup_key)
        reason = reason_column(feed.columns, rules, duplicate=F.col("is_duplicate"))
    else:
        marked = with_row_identity(feed)
        reason = reason_column(feed.columns, rules)
    out = marked.withColumn("rejection_reason", reason)
    keep = cols + (ROW_ID if keep_row_identity else [])
    return out.select(*keep, "rejection_reason")


def split_rejected(tagged: DataFrame, run_ts=None) -> tuple[DataFrame, DataFrame]:
    """(valid, rejected) from tagged rows: the rows without a reason, and the rows with one.

    The split tests the reason column for NULL, so no row falls between the
    two sides even where a rule's predicate is NULL. With ``run_ts`` the
    rejected side carries it as ``rejected_at``.
    """
    r = F.col("rejection_reason")
    valid = tagged.where(r.isNull()).drop("rejection_reason")
    rejected = tagged.where(r.isNotNull())
    if run_ts is not None:
        ts = run_ts if isinstance(run_ts, Column) else F.lit(run_ts).cast("timestamp")
        rejected = rejected.withColumn("rejected_at", ts)
    return valid, rejected


def union_rejected(frames: list[DataFrame]) -> DataFrame:
    """UNION ALL of rejected rows produced by rules run separately, aligned by column name."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def validate_feed(feed: DataFrame) -> DataFrame:
    """Feed rows tagged with their first failing rule (``rejection_reason``), or NULL."""
    return tag_rejections(feed)


def rule_verdicts(feed: DataFrame, reasons: list[str]) -> Column:
    """Reason column for a subset of the rules, applied alone with no deduplication."""
    rules = [r for r in FEED_RULES if r.reason in reasons]
    return reason_column(feed.columns, rules)


def first_rows(feed: DataFrame, key: str = "order_id", order: list[str] | None = None) -> DataFrame:
    """The first row of each key value in file order, whole.

    The narrow first-row aggregate (combined map-side) names each winner by
    its row identity; a semi-join on that unique identity then keeps the
    winners' full rows, so no task sorts whole rows by key and a hot key
    never gathers its rows in one place.
    """
    feed = with_row_identity(feed)
    winners = first_row_flags(feed, key, order).drop("_first")
    return feed.join(winners.hint("merge"), ROW_ID, "left_semi")


def accepted_rows(feed: DataFrame, rules: list[Rule] | None = None, dedup_key: str = "order_id") -> DataFrame:
    """Feed rows that pass every rule, without tagging the rejected ones.

    A row is accepted exactly when it is the first of its key value and passes
    the other rules, so only the first rows are kept (a semi-join) and no row
    is tagged.
    """
    cols = [c for c in feed.columns if c not in ROW_ID]
    base = first_rows(feed, dedup_key) if dedup_key in feed.columns else feed
    reason = reason_column(feed.columns, rules)
    return base.where(reason.isNull()).select(*cols)


def rejection_counts(tagged: DataFrame) -> DataFrame:
    """Nine rows: each reason's count (0 if none), then ``valid`` and ``rejected``.

    One aggregation pass with conditional counts; no shuffle of rows.
    """
    r = F.col("rejection_reason")
    aggs = [F.count(F.when(r == reason, 1)).alias(f"c{i}") for i, reason in enumerate(REASONS)]
    aggs += [F.count(F.when(r.isNull(), 1)).alias("valid"), F.count(r).alias("rejected")]
    wide = tagged.agg(*aggs)
    pairs = [(reason, f"c{i}") for i, reason in enumerate(REASONS)] + [("valid", "valid"), ("rejected", "rejected")]
    stacked = ", ".join(f"'{label}', {col}" for label, col in pairs)
    return wide.selectExpr(f"stack({len(pairs)}, {stacked}) as (outcome, rows)").select(
        F.col("outcome"), F.col("rows").cast("bigint")
    )
