"""DDL schemas for all inputs."""

PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")

RAW_BARS = """
    bar_id bigint, ticker string, bar_date date, open_price double, high_price double,
    low_price double, close_price double, volume bigint"""

PRICE_BARS = f"{RAW_BARS}, fetched_at timestamp_ntz"

DUMP_LINES = (
    "line_id bigint, file_name string, modified_at timestamp_ntz, line_text string"
)

TICKER_UNIVERSE = "ticker string, added_on date"

FORECAST_REQUESTS = """
    request_no bigint, request_id string, received_at timestamp_ntz, signature_name string,
    ticker string, series struct<dates: array<string>, closes: array<double>>,
    past_horizon int, model_id string"""

# Schema of JSON request files. Malformed lines are kept as text in the corrupt record column.
CORRUPT_RECORD_COLUMN = "unreadable_line"
REQUEST_FILES = f"{FORECAST_REQUESTS}, {CORRUPT_RECORD_COLUMN} string"

REQUEST_BODIES = """
    call_no bigint, request_id string, received_at timestamp_ntz, endpoint string,
    content_encoding string, body binary"""

RESPONSE_BODIES = "response_no bigint, logged_at timestamp_ntz, body string"

TREE_NODES = """
    step int, tree int, node int, feature string, threshold double,
    yes_node int, no_node int, missing_node int, leaf double"""

MODEL_BUNDLES = f"""
    model_id string, feature_names array<string>, metadata string,
    nodes array<struct<{TREE_NODES}>>"""

EXPERIMENT_CONFIGS = "config_name string, body string"

EXPERIMENT_RUNS = """
    run_id string, registry_name string, config_name string, run_date date,
    started_at timestamp_ntz, run_status string, lifecycle string,
    params map<string, string>, metrics map<string, double>"""

MODEL_VERSIONS = """
    registry_name string, model_version bigint, run_id string, created_at timestamp_ntz,
    aliases array<string>"""

STATUS_FILES = "registry_name string, kept_in string, body string"

EVENTS = (
    "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double"
)

INPUT_TABLES = {
    "price_bars": PRICE_BARS,
    "dump_lines": DUMP_LINES,
    "ticker_universe": TICKER_UNIVERSE,
    "forecast_requests": FORECAST_REQUESTS,
    "request_bodies": REQUEST_BODIES,
    "response_bodies": RESPONSE_BODIES,
    "model_bundles": MODEL_BUNDLES,
    "experiment_configs": EXPERIMENT_CONFIGS,
    "experiment_runs": EXPERIMENT_RUNS,
    "model_versions": MODEL_VERSIONS,
    "status_files": STATUS_FILES,
    "events": EVENTS,
}
