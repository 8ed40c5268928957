"""Data-quality checks over raw quotes and lookups."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mandiflow import schemas
from mandiflow.functions.text import normal_form, run_day
from mandiflow.operators.joins import bounded_broadcast

log = logging.getLogger(__name__)

# Names of the row rules of ``validate_raw_quotes``, in sorted order.
RULES = ["bad_date", "min_above_max", "missing_quantity", "modal_outside_range", "zero_arrival"]


def quote_rule_checks(df: DataFrame) -> dict[str, object]:
    """Column predicates that flag a raw quote, by rule name."""
    lo, hi, modal = F.col("Min_Price_Rs_Qtl"), F.col("Max_Price_Rs_Qtl"), F.col("Modal_Price_Rs_Qtl")
    any_null = None
    for c in schemas.QUANTITY_COLUMNS:
        any_null = F.col(c).isNull() if any_null is None else any_null | F.col(c).isNull()
    real_date = F.try_to_date(F.col("Date"), "yyyy-MM-dd")
    return {
        "bad_date": real_date.isNull()
        | (F.date_format(real_date, "yyyy-MM-dd") != F.col("Date")),
        "min_above_max": F.coalesce(lo > hi, F.lit(False)),
        "missing_quantity": any_null,
        "modal_outside_range": F.coalesce((modal < lo) | (modal > hi), F.lit(False))
        & lo.isNotNull() & hi.isNotNull() & modal.isNotNull(),
        "zero_arrival": F.coalesce(F.col("Arrival_Quantity_Qtl") == 0, F.lit(False)),
    }


def validate_raw_quotes(df: DataFrame) -> DataFrame:
    """Add ``valid`` and ``reasons`` (sorted rule names that hold); rows are not repaired."""
    checks = quote_rule_checks(df)
    # Short arrays put together are compiled; a filter with a lambda would run each rule interpreted.
    none = F.array().cast("array<string>")
    reasons = F.concat(*[F.when(checks[r], F.array(F.lit(r))).otherwise(none) for r in RULES])
    return df.withColumn("reasons", reasons).select(
        *df.columns, (F.size("reasons") == 0).alias("valid"), "reasons"
    )


def check_lookup_keys(soil: DataFrame, crop: DataFrame, fail: bool = False) -> DataFrame:
    """Lookup keys held by more than one row, with the number of distinct whole rows.

    With ``fail=True`` the check raises when any key is repeated; otherwise it
    logs a warning when asked to evaluate via ``warn_on_repeated_keys``.
    """
    def per_key(df: DataFrame, key: str, name: str) -> DataFrame:
        # Whole rows first (grouping treats nulls as equal), then per key.
        whole = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
        return (
            whole.groupBy(F.col(key).alias("key"))
            .agg(F.sum("__n").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_variants"))
            .where(F.col("n_rows") >= 2)
            .select(F.lit(name).alias("lookup"), "key", "n_rows", "n_variants")
        )

    out = per_key(soil, "District", "soil").unionByName(per_key(crop, "Commodity", "crop"))
    if fail:
        found = out.limit(1).count()
        if found:
            raise ValueError("lookup keys held by more than one row; joins would multiply quotes")
    return out


def warn_on_repeated_keys(report: DataFrame) -> int:
    """Log a warning per repeated lookup key (the report is small); return their number."""
    rows = report.collect()
    for r in rows:
        log.warning("lookup %s key %r held by %d rows (%d variants)", r.lookup, r.key, r.n_rows, r.n_variants)
    return len(rows)


def unmatched_lookup_keys(df: DataFrame, soil: DataFrame, crop: DataFrame) -> DataFrame:
    """Quote districts with no soil row and commodities with no crop row, with row counts."""
    def unmatched(col: str, lookup: DataFrame, name: str) -> DataFrame:
        counts = df.groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("n_rows"))
        keys = lookup.select(F.col(col).alias("value")).distinct()
        return counts.join(bounded_broadcast(keys), "value", "left_anti").select(
            F.lit(name).alias("lookup"), "value", "n_rows"
        )

    return unmatched("District", soil, "soil").unionByName(unmatched("Commodity", crop, "crop"))


def label_variant_report(df: DataFrame, soil: DataFrame, crop: DataFrame) -> DataFrame:
    """Quote spellings that equal a lookup label only after normalization.

    Normalization (NFC, trimmed, inner white space collapsed, case folded)
    runs on distinct values only: quote values are counted first, so the
    Python helper sees hundreds of labels, never the fact rows.
    """
    def variants(col: str, lookup: DataFrame, kind: str) -> DataFrame:
        counts = df.groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("n_rows"))
        labels = lookup.select(F.col(col).alias("label")).where(F.col("label").isNotNull()).distinct()
        unmatched = counts.join(labels.withColumnRenamed("label", "value"), "value", "left_anti")
        normed_labels = labels.select("label", normal_form(F.col("label")).alias("__nf")).groupBy("__nf").agg(
            F.min("label").alias("canonical")
        )
        return (
            unmatched.withColumn("__nf", normal_form(F.col("value")))
            .join(normed_labels, "__nf", "inner")
            .select(F.lit(kind).alias("kind"), "value", "canonical", "n_rows")
        )

    return variants("District", soil, "district").unionByName(variants("Commodity", crop, "commodity"))


def late_rows_report(df: DataFrame) -> DataFrame:
    """Per batch: rows, rows after their market day, the greatest lag, rows dated after the run."""
    lag = F.datediff(run_day("batch_id"), F.try_to_date(F.col("Date"), "yyyy-MM-dd"))
    return (
        df.withColumn("__lag", lag)
        .groupBy("batch_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("__lag") > 0, 1)).alias("late_rows"),
            F.coalesce(F.max(F.when(F.col("__lag") > 0, F.col("__lag"))), F.lit(0)).cast("int").alias("max_lag_days"),
            F.count(F.when(F.col("__lag") < 0, 1)).alias("future_rows"),
        )
    )


# Reference SQL (DuckDB dialect), for the tests.
VALIDATED_QUOTES_SQL = """
SELECT q.*, len(r) = 0 AS valid, r AS reasons FROM (
  SELECT *, list_filter([
      CASE WHEN try_strptime(Date, '%Y-%m-%d') IS NULL
             OR strftime(try_strptime(Date, '%Y-%m-%d'), '%Y-%m-%d') <> Date THEN 'bad_date' END,
      CASE WHEN Min_Price_Rs_Qtl > Max_Price_Rs_Qtl THEN 'min_above_max' END,
      CASE WHEN Arrival_Quantity_Qtl IS NULL OR Min_Price_Rs_Qtl IS NULL OR Max_Price_Rs_Qtl IS NULL
             OR Modal_Price_Rs_Qtl IS NULL THEN 'missing_quantity' END,
      CASE WHEN (Modal_Price_Rs_Qtl < Min_Price_Rs_Qtl OR Modal_Price_Rs_Qtl > Max_Price_Rs_Qtl)
                AND Modal_Price_Rs_Qtl IS NOT NULL AND Min_Price_Rs_Qtl IS NOT NULL
                AND Max_Price_Rs_Qtl IS NOT NULL THEN 'modal_outside_range' END,
      CASE WHEN Arrival_Quantity_Qtl = 0 THEN 'zero_arrival' END], lambda x: x IS NOT NULL) AS r
  FROM quotes_raw) q
"""

REPEATED_LOOKUP_KEYS_SQL = """
SELECT 'soil' AS lookup, District AS key, sum(copies) AS n_rows, count(*) AS n_variants
FROM (SELECT *, count(*) AS copies FROM soil_lookup GROUP BY ALL) GROUP BY District HAVING sum(copies) >= 2
UNION ALL
SELECT 'crop', Commodity, sum(copies), count(*)
FROM (SELECT *, count(*) AS copies FROM crop_metadata GROUP BY ALL) GROUP BY Commodity HAVING sum(copies) >= 2
"""

UNMATCHED_LOOKUP_KEYS_SQL = """
SELECT 'soil' AS lookup, District AS value, count(*) AS n_rows FROM quotes_raw q
WHERE NOT EXISTS (SELECT 1 FROM soil_lookup s WHERE s.District = q.District) GROUP BY District
UNION ALL
SELECT 'crop', Commodity, count(*) FROM quotes_raw q
WHERE NOT EXISTS (SELECT 1 FROM crop_metadata c WHERE c.Commodity = q.Commodity) GROUP BY Commodity
"""

LATE_ROWS_SQL = """
SELECT batch_id, count(*) AS rows, count(*) FILTER (WHERE lag > 0) AS late_rows,
       coalesce(max(lag) FILTER (WHERE lag > 0), 0)::INTEGER AS max_lag_days,
       count(*) FILTER (WHERE lag < 0) AS future_rows
FROM (SELECT batch_id,
             date_diff('day', try_strptime(Date, '%Y-%m-%d')::DATE, strptime(substr(batch_id, 1, 8), '%Y%m%d')::DATE) AS lag
      FROM quotes_raw) t
GROUP BY batch_id
"""


def write_validated(validated: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Valid rows (raw columns only) to the clean table, the rest with their reasons to quarantine.

    The validated rows are checkpointed once so the split reads the input once.
    """
    from mandiflow.session import shared_dir

    shared_dir(validated.sparkSession)
    rows = validated.checkpoint(eager=True)
    raw_cols = [c for c in rows.columns if c not in ("valid", "reasons")]
    rows.where(F.col("valid")).select(*raw_cols).write.mode("overwrite").parquet(clean_path)
    rows.where(~F.col("valid")).write.mode("overwrite").parquet(quarantine_path)
