"""The serving queries in DuckDB SQL."""

from barloom.plans.inputs_sql import (
    ALL_BARS,
    clean_bars_sql,
    finite_or_null_sql,
    forecast,
    usable,
)

_VALIDATED_REQUESTS = r"""
    WITH routed AS (
        SELECT DISTINCT ON (request_no) request_no, received_at, series,
            coalesce(ticker, 'NA') AS ticker, coalesce(past_horizon, 1) AS past_horizon,
            coalesce(model_id, 'default') AS model_id,
            CASE signature_name WHEN 'from_symbol' THEN 'symbol'
                WHEN 'from_data' THEN if(series IS NULL, 'symbol', 'data') END AS route
        FROM forecast_requests),
    judged AS (
        SELECT *, CASE WHEN route IS NULL THEN 'bad_signature'
            WHEN route = 'data' AND (series.dates IS NULL OR series.closes IS NULL)
                THEN 'not_arrays'
            WHEN route = 'data' AND len(series.dates) <> len(series.closes) THEN 'length_mismatch'
            WHEN route = 'data' AND len(series.dates) < 50 + past_horizon::BIGINT THEN 'too_short'
            WHEN model_id NOT IN (SELECT model_id FROM model_bundles) THEN 'unknown_model'
            WHEN route = 'data' AND len(series.dates) > len([d FOR d IN series.dates
                IF regexp_full_match(d, '\d{4}-\d\d-\d\d') AND try_cast(d AS DATE) IS NOT NULL])
                THEN 'bad_date'
            ELSE 'ok' END AS outcome
        FROM routed)
    SELECT *, CASE outcome WHEN 'ok' THEN 200 WHEN 'too_short' THEN 422
        WHEN 'unknown_model' THEN 500 ELSE 400 END AS status
    FROM judged"""

VALIDATE_REQUESTS = f"""
    SELECT request_no, ticker, past_horizon, model_id, route, status, outcome FROM ({_VALIDATED_REQUESTS})"""

_PAYLOAD_BARS = f"""
    SELECT request_no, model_id, ticker, generate_subscripts(series.dates, 1) AS bar_id,
        try_cast(unnest(series.dates) AS DATE) AS bar_date, unnest(series.closes) AS close_price
    FROM ({_VALIDATED_REQUESTS}) WHERE route = 'data' AND outcome = 'ok'"""

EXPLODE_REQUEST_SERIES = f"""
    SELECT request_no, bar_id::INT AS element_no, ticker, bar_date,
        {finite_or_null_sql("close_price")} AS close_price,
        row_number() OVER (PARTITION BY request_no ORDER BY bar_date, bar_id)::INT AS sorted_no
    FROM ({_PAYLOAD_BARS})"""

_REQUEST_BARS = f"""
    {_PAYLOAD_BARS}
    UNION ALL
    SELECT request_no, model_id, ticker, bar_id, bar_date, close_price
    FROM ({_VALIDATED_REQUESTS}) JOIN price_bars USING (ticker)
    WHERE route = 'symbol' AND outcome = 'ok' AND received_at::DATE - bar_date BETWEEN 1 AND 98"""

REQUEST_PAST_PRICES = f"""
    SELECT request_no, bar_date, close_price,
        row_number() OVER (PARTITION BY request_no ORDER BY bar_date DESC)::INT - 1 AS bars_back
    FROM ({usable(_REQUEST_BARS, "request_no")}) JOIN ({VALIDATE_REQUESTS}) USING (request_no)
    QUALIFY if(past_horizon > 0, bars_back < past_horizon,
        row_number() OVER (PARTITION BY request_no ORDER BY bar_date) + past_horizon > 0)"""

FORECAST_REQUEST_BATCH = f"""
    SELECT request_no, coalesce(step, 0) AS step, ticker, model_id,
        if(outcome = 'ok' AND step IS NULL, 400, status) AS status,
        if(outcome = 'ok' AND step IS NULL, 'no_data', outcome) AS outcome,
        forecast_date, predicted_return, predicted_close
    FROM ({VALIDATE_REQUESTS})
    LEFT JOIN ({forecast(_REQUEST_BARS, "request_no, model_id", "model_id")})
        USING (request_no, model_id)"""


def _json_string_sql(json_expr: str) -> str:
    return f"if(json_type({json_expr}) = 'VARCHAR', ({json_expr}) ->> '$', NULL)"


def _json_number_sql(json_expr: str) -> str:
    is_number = f"json_type({json_expr}) IN ('DOUBLE', 'BIGINT', 'UBIGINT')"
    return f"if({is_number}, try_cast({json_expr} AS DOUBLE), NULL)"


NORMALIZE_RESPONSES = f"""
    WITH documents AS (
        SELECT DISTINCT response_no, if(json_valid(body), body, 'null')::JSON AS doc
        FROM response_bodies),
    sections AS (
        SELECT *, if(json_type(doc -> 'data') = 'OBJECT', 'envelope', 'flat') AS shape,
            unnest(['past', 'forecast']) AS section
        FROM documents),
    lists AS (
        SELECT *, json_extract(if(shape = 'flat', doc, doc -> 'data'), section) -> '$[*]' AS records
        FROM sections),
    elements AS (
        SELECT *, generate_subscripts(records, 1)::INT AS record_no, unnest(records) AS record
        FROM lists)
    SELECT response_no, section, record_no, shape,
        {_json_string_sql("doc -> '$.meta.ticker'")} AS ticker,
        {_json_string_sql("doc -> '$.meta.model_run_id'")} AS model_run_id,
        try_strptime((record ->> 'index')[4:], ', %d %b %Y %H:%M:%S GMT')::DATE AS record_date,
        {_json_number_sql("record -> 'Close'")} AS close_price,
        {_json_number_sql("record -> 'Returns'")} AS predicted_return
    FROM elements"""

_DATED_RECORDS = f"FROM ({NORMALIZE_RESPONSES}) WHERE record_date IS NOT NULL"

FORECAST_REPORT_ROWS = f"""
    SELECT response_no, section, record_no, ticker, record_date::VARCHAR AS day_text,
        round_even(close_price * 100, 0) / 100 AS rounded_close,
        regexp_replace(
            (round_even(predicted_return * 100 * 100, 0)::BIGINT * 0.01)::VARCHAR, '0$', '') || '%'
            AS return_text
    {_DATED_RECORDS}"""

FORECAST_CHART_SERIES = f"""
    WITH records AS MATERIALIZED ({_DATED_RECORDS}),
    days AS (
        SELECT response_no, unnest(generate_series(
            min(record_date) FILTER (section = 'past'),
            max(record_date) FILTER (section = 'forecast'), INTERVAL 1 DAY))::DATE AS day
        FROM records GROUP BY response_no)
    SELECT response_no, section AS line_name, record_no AS point_no, record_date AS point_date,
        close_price, NULL::VARCHAR AS tick_label
    FROM records
    UNION ALL
    SELECT response_no, 'forecast', 0, record_date, close_price, NULL FROM records
    WHERE section = 'past' QUALIFY record_no = max(record_no) OVER (PARTITION BY response_no)
    UNION ALL
    SELECT response_no, 'tick', row_number() OVER (PARTITION BY response_no ORDER BY day)::INT,
        day, NULL, strftime(day, '%b %d')
    FROM days WHERE isodow(day) = 1"""

REALIZED_FORECAST_ERROR = f"""
    SELECT coalesce(model_run_id, 'NA') AS model_run_id, record_no AS step, count(*) AS forecasts,
        count(actual.ticker) AS matched,
        sqrt(avg((predicted_return - daily_return) ** 2)) AS return_rmse,
        avg(abs(sent.close_price - actual.close_price) / actual.close_price) AS close_mape
    FROM ({NORMALIZE_RESPONSES}) AS sent
    LEFT JOIN ({clean_bars_sql(ALL_BARS)}) AS actual
        ON actual.ticker = sent.ticker AND bar_date = record_date AND actual.close_price > 0
        AND sent.close_price IS NOT NULL AND predicted_return IS NOT NULL
    WHERE section = 'forecast' GROUP BY 1, 2"""
