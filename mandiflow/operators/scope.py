"""Work scope: which district and commodity pairs are due, and which are new."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mandiflow.functions.text import run_date_text
from mandiflow.operators.joins import bounded_broadcast

KEY3 = ["Date", "District", "Commodity"]


def active_pairs(scope: DataFrame) -> DataFrame:
    """Distinct (District, Commodity) pairs marked active."""
    return scope.where(F.col("active")).select("District", "Commodity").distinct()


def filter_scope(df: DataFrame, scope: DataFrame) -> DataFrame:
    """Rows whose exact (District, Commodity) is an active scope pair.

    A semi join: never multiplies rows; the scope is size-checked and broadcast.
    """
    return df.join(bounded_broadcast(active_pairs(scope)), ["District", "Commodity"], "left_semi")


def label_search_scope(
    scope: DataFrame, state_term: str = "desh", district_term: str = "pur", commodity_term: str = "Onion"
) -> DataFrame:
    """Resolve each term to the smallest label containing it, then keep matching scope rows.

    The three labels are found in one aggregation (one row), which is then
    joined back to the scope; a term that matches nothing gives no rows.
    """
    terms = {"State": state_term, "District": district_term, "Commodity": commodity_term}
    chosen = scope.agg(
        *[F.min(F.when(F.col(c).contains(F.lit(t)), F.col(c))).alias(f"__{c}") for c, t in terms.items()]
    )
    cond = None
    for c in terms:
        term = F.col(c) == F.col(f"__{c}")
        cond = term if cond is None else cond & term
    return scope.join(F.broadcast(chosen), cond, "inner").select(*scope.columns)


def run_dates(raw: DataFrame) -> DataFrame:
    """Distinct run days of the landed batches, as 'yyyy-MM-dd' text."""
    return raw.select(run_date_text("batch_id").alias("Date")).distinct()


def work_grid(dates: DataFrame, scope: DataFrame) -> DataFrame:
    """Every active scope pair on every run date: (Date, State, District, Commodity).

    The grid is by definition the product of the run dates and the active
    targets.  The configured targets are size-checked and broadcast, so the
    dates are worked out once and the product is formed without a shuffle.
    """
    targets = scope.where(F.col("active")).select("State", "District", "Commodity")
    return dates.select("Date").crossJoin(bounded_broadcast(targets))


def ledger_keys3(ledger: DataFrame) -> DataFrame:
    """The ledger's (date, district, commodity) keys under the quote column names."""
    return ledger.select(
        F.col("date_scraped").alias("Date"),
        F.col("district").alias("District"),
        F.col("commodity").alias("Commodity"),
    )


def anti_join_ledger(df: DataFrame, ledger: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Drop rows whose (Date, District, Commodity) is logged; the market is not compared."""
    return df.join(ledger_keys3(ledger), keys or KEY3, "left_anti")


def grid_new_pairs(grid: DataFrame, ledger: DataFrame) -> DataFrame:
    """Grid rows the ledger does not yet hold."""
    return anti_join_ledger(grid, ledger)


# Reference SQL (DuckDB dialect) of the scope queries, for the tests.
ACTIVE_SCOPE_QUOTES_SQL = """
SELECT q.* FROM quotes_raw q
WHERE EXISTS (SELECT 1 FROM scope_targets s
              WHERE s.active AND s.District = q.District AND s.Commodity = q.Commodity)
"""

LABEL_SEARCH_SCOPE_SQL = """
SELECT s.* FROM scope_targets s
WHERE s.State = (SELECT min(State) FROM scope_targets WHERE contains(State, 'desh'))
  AND s.District = (SELECT min(District) FROM scope_targets WHERE contains(District, 'pur'))
  AND s.Commodity = (SELECT min(Commodity) FROM scope_targets WHERE contains(Commodity, 'Onion'))
"""

WORK_GRID_SQL = """
SELECT d.Date, s.State, s.District, s.Commodity
FROM (SELECT DISTINCT substr(batch_id, 1, 4) || '-' || substr(batch_id, 5, 2) || '-' || substr(batch_id, 7, 2) AS Date
      FROM quotes_raw) d,
     scope_targets s
WHERE s.active
"""

GRID_NEW_PAIRS_SQL = f"""
SELECT g.* FROM ({WORK_GRID_SQL}) g
WHERE NOT EXISTS (SELECT 1 FROM ingest_log l
                  WHERE l.date_scraped = g.Date AND l.district = g.District AND l.commodity = g.Commodity)
"""

UNLOGGED_QUOTES_SQL = """
SELECT q.* FROM quotes_raw q
WHERE NOT EXISTS (SELECT 1 FROM ingest_log l
                  WHERE l.date_scraped = q.Date AND l.district = q.District AND l.commodity = q.Commodity)
"""
