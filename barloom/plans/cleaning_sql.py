"""The cleaning queries in DuckDB SQL."""

from barloom.plans.inputs_sql import (
    ALL_BARS,
    CAPS,
    CLIPPED_RETURNS,
    clean_bars_sql,
    featured,
    finite_or_null_sql,
    supervised,
    usable,
)


def _row_count_join_sql(query: str, alias: str) -> str:
    return f"LEFT JOIN (SELECT ticker, count(*) AS {alias} FROM ({query}) GROUP BY 1) USING (ticker)"


DEDUPE_FIRST_BARS = f"""
    SELECT ticker, bar_date, bar_id, {finite_or_null_sql("close_price")} AS close_price,
        count(*) OVER copies - 1 AS dropped_rows
    FROM price_bars WINDOW copies AS (PARTITION BY ticker, bar_date)
    QUALIFY bar_id = min(bar_id) OVER copies"""

CLEAN_RETURNS = clean_bars_sql(ALL_BARS)

CLEAN_STATS = f"""
    SELECT ticker, raw_rows, raw_rows - days AS deduped_rows,
        days - coalesce(cleaned, 0) AS dropna_rows, coalesce(cleaned, 0) AS clean_rows,
        coalesce(featured, 0) AS feature_rows, coalesce(supervised, 0) AS supervised_rows
    FROM (SELECT ticker, count(*) AS raw_rows, count(DISTINCT bar_date) AS days
          FROM price_bars GROUP BY ticker)
    {_row_count_join_sql(CLEAN_RETURNS, "cleaned")}
    {_row_count_join_sql(featured(CLEAN_RETURNS), "featured")}
    {_row_count_join_sql(supervised(CLEAN_RETURNS), "supervised")}"""

TICKERS_WITHOUT_ROWS = f"""
    SELECT ticker, coalesce(found, 0) AS usable_bars, greatest(55 - usable_bars, 0) AS bars_needed,
        if(usable_bars < 55, 'too_short', 'undefined_values') AS reason, last_date
    FROM (SELECT ticker, max(bar_date) AS last_date FROM price_bars GROUP BY ticker)
    {_row_count_join_sql(usable(ALL_BARS), "found")}
    ANTI JOIN ({supervised(CLEAN_RETURNS)}) USING (ticker)"""

LATEST_CLOSES = f"""
    SELECT ticker, bar_date AS last_date, close_price AS last_close,
        (DATE '2025-06-30' - bar_date)::INT AS age_days
    FROM ({usable(ALL_BARS)}) QUALIFY bar_date = max(bar_date) OVER (PARTITION BY ticker)"""

CLEAN_CUSTOM_COLUMNS = f"""
    SELECT *, price / nullif(lag(price) OVER (PARTITION BY user_id ORDER BY ts), 0) - 1
        AS step_return
    FROM (
        SELECT user_id, ts, {finite_or_null_sql("value")} AS price FROM events
        WHERE user_id IS NOT NULL AND ts IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY user_id, ts ORDER BY event_id, price NULLS LAST) = 1
            AND price IS NOT NULL)
    QUALIFY step_return IS NOT NULL"""

WINSOR_BOUNDS = CAPS

WINSORIZED_RETURNS = CLIPPED_RETURNS
