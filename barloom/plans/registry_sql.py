"""The registry queries in DuckDB SQL."""

from barloom.plans.experiments_sql import QUALIFYING_RUNS, RUN_ORDER_BY

_SCORED_VERSIONS = """
    SELECT model_versions.*, metrics, metrics['overall_test_rmse'] AS score
    FROM model_versions LEFT JOIN experiment_runs USING (run_id)"""


def _resolve_alias_sql(alias: str) -> str:
    return f"""
        first({{'version': model_version, 'run_id': run_id, 'score': score, 'metrics': metrics}}
            ORDER BY model_version DESC) FILTER (list_contains(aliases, '{alias}'))"""


_ALIASED_VERSIONS = f"""
    SELECT registry_name, {_resolve_alias_sql("Candidate")} AS candidate,
        {_resolve_alias_sql("Challenger")} AS challenger, {_resolve_alias_sql("Champion")} AS champion
    FROM ({_SCORED_VERSIONS}) GROUP BY registry_name"""


def _promotion_gate_sql(proposed_score: str, incumbent_score: str) -> str:
    return f"""
        WHEN {proposed_score} IS NULL OR {incumbent_score} IS NULL THEN 'missing_metric'
        WHEN {proposed_score} < {incumbent_score} AND NOT isnan({incumbent_score}) THEN 'better' ELSE 'not_better'"""


def _promotion_decision_sql(proposed: str, incumbent: str) -> str:
    return f"""
        CASE WHEN {proposed} IS NULL THEN 'no_source' WHEN {incumbent} IS NULL THEN 'first'
            WHEN {proposed}.version = {incumbent}.version THEN 'same'
            {_promotion_gate_sql(f"{proposed}.score", f"{incumbent}.score")} END"""


REGISTER_BEST_RUN = f"""
    WITH winners AS (
        SELECT registry_name, run_id FROM ({QUALIFYING_RUNS}) WHERE run_date = '2025-06-28'
        QUALIFY row_number() OVER (PARTITION BY registry_name {RUN_ORDER_BY}) = 1)
    SELECT registry_name, model_version, old.run_id,
        coalesce(array_to_string(list_sort(list_distinct(
            [a FOR a IN aliases IF a <> 'Candidate' OR winners.run_id IS NULL])), '-'), '')
            AS alias_text,
        NULL::VARCHAR AS validation_status
    FROM model_versions AS old LEFT JOIN winners USING (registry_name)
    UNION ALL
    SELECT registry_name, coalesce(max(model_version), 0) + 1, winners.run_id, 'Candidate',
        'approved'
    FROM winners LEFT JOIN model_versions USING (registry_name) GROUP BY ALL"""

PROMOTE_MODELS = f"""
    WITH stage_1 AS (
        SELECT *, {_promotion_decision_sql("candidate", "challenger")} AS decision_1,
            if(decision_1 IN ('first', 'better'), candidate, challenger) AS holder_1
        FROM ({_ALIASED_VERSIONS})),
    stage_2 AS (
        SELECT *, if(decision_1 IN ('no_source', 'missing_metric'), 'skipped',
                {_promotion_decision_sql("holder_1", "champion")}) AS decision_2,
            if(decision_2 IN ('first', 'better'), holder_1, champion) AS holder_2
        FROM stage_1)
    SELECT registry_name, 1 AS stage, decision_1 AS decision,
        decision_1 IN ('first', 'better') AS promoted, candidate.version AS offered_version,
        challenger.version AS incumbent_version, holder_1.version AS holder_version
    FROM stage_1
    UNION ALL
    SELECT registry_name, 2, decision_2, decision_2 IN ('first', 'better'), holder_1.version,
        champion.version, holder_2.version
    FROM stage_2"""

PROMOTION_GATE = f"""
    WITH pairs AS (
        SELECT registry_name, unnest(['Challenger', 'Champion']) AS target_alias,
            unnest([candidate, challenger]) AS offered, unnest([challenger, champion]) AS incumbent
        FROM ({_ALIASED_VERSIONS})),
    scores AS (
        SELECT *, offered.metrics[metric_key] AS a, incumbent.metrics[metric_key] AS b
        FROM (
            SELECT *, unnest(list_distinct(list_concat(
                map_keys(offered.metrics), map_keys(incumbent.metrics)))) AS metric_key
            FROM pairs WHERE offered IS NOT NULL AND incumbent IS NOT NULL))
    SELECT registry_name, target_alias, metric_key, higher_is_better, promote_on_equal,
        nullif(a, 'NaN') AS offered_score, nullif(b, 'NaN') AS incumbent_score,
        CASE WHEN a IS NULL OR b IS NULL THEN 'missing_metric'
            WHEN isnan(a) OR isnan(b) THEN 'fail'
            WHEN if(a = b, promote_on_equal, if(higher_is_better, a > b, a < b)) THEN 'pass'
            ELSE 'fail' END AS verdict
    FROM scores, (VALUES (true, true), (true, false), (false, true), (false, false))
        AS rules(higher_is_better, promote_on_equal)"""

PROMOTION_REPLAY = f"""
    WITH RECURSIVE offers AS MATERIALIZED (
        SELECT registry_name, model_version, score,
            row_number() OVER (PARTITION BY registry_name ORDER BY model_version) AS turn
        FROM ({_SCORED_VERSIONS})),
    replay AS (
        SELECT registry_name, model_version, turn, 'first' AS decision,
            model_version AS holder_version, score AS holder_score, 0::BIGINT AS displaced
        FROM offers WHERE turn = 1
        UNION ALL
        SELECT registry_name, model_version, turn, outcome,
            if(outcome = 'better', model_version, holder_version),
            if(outcome = 'better', score, holder_score), displaced + (outcome = 'better')::INT
        FROM (
            SELECT offers.*, holder_version, holder_score, displaced,
                CASE {_promotion_gate_sql("score", "holder_score")} END AS outcome
            FROM replay JOIN offers
                ON offers.registry_name = replay.registry_name AND offers.turn = replay.turn + 1))
    SELECT * EXCLUDE (turn) REPLACE (nullif(holder_score, 'NaN') AS holder_score) FROM replay"""

_ROLES = """
    WITH usable AS (
        SELECT registry_name, kept_in, if(json_valid(body), body, 'null')::JSON AS doc
        FROM status_files
        WHERE kept_in IN ('cloud', 'local') AND len(json_keys(doc)) > 0
        QUALIFY kept_in = min(kept_in) OVER (PARTITION BY registry_name))
    SELECT registry_name, role_name, coalesce(kept_in, 'new') AS loaded_from,
        if(json_type(doc, role_name) = 'OBJECT', json_extract(doc, role_name), NULL) AS pointer,
        coalesce(json_extract(doc -> 'archived', role_name) -> '$[*]', []) AS archive
    FROM (
        SELECT registry_name, unnest(['challenger', 'champion']) AS role_name
        FROM (SELECT registry_name FROM status_files UNION SELECT registry_name FROM model_versions)
    ) LEFT JOIN usable USING (registry_name)"""

READ_PROMOTION_STATUS = f"""
    SELECT registry_name, role_name, loaded_from, pointer ->> 'run_id' AS run_id,
        pointer ->> 'model_version' AS model_version, pointer ->> 'bundle_uri' AS bundle_uri,
        pointer ->> 'last_updated' AS last_updated, len(archive)::INT AS archived_count
    FROM ({_ROLES})"""

RESOLVE_ENV_MODEL = f"""
    SELECT registry_name, env, served AS role_name,
        CASE WHEN loaded_from = 'new' THEN 'no_status' WHEN served IS NULL THEN 'bad_env'
            WHEN pointer IS NULL THEN 'no_pointer'
            WHEN coalesce(pointer ->> 'bundle_uri', '') = '' THEN 'no_uri' ELSE 'ok' END AS outcome,
        if(outcome = 'ok', pointer ->> 'run_id', NULL) AS run_id,
        if(outcome = 'ok', pointer ->> 'bundle_uri', NULL) AS bundle_uri
    FROM ({_ROLES})
    JOIN (VALUES ('dev', 'challenger'), (' Development ', 'challenger'), ('PROD', 'champion'),
        ('production', 'champion'), ('test', NULL)) AS environments(env, served)
        ON role_name = coalesce(served, 'champion')"""

FORCE_PROMOTION_STATUS = f"""
    WITH forced AS (
        SELECT *, 'champion' AS role_name, '2025-06-30T06:00:00+00:00' AS now FROM ({_ALIASED_VERSIONS})
        WHERE challenger IS NOT NULL AND challenger.version IS DISTINCT FROM champion.version),
    updated AS (
        SELECT registry_name, role_name, list_concat(
            [if(now IS NULL, pointer, json_object('run_id', challenger.run_id,
                'model_version', challenger.version, 'last_updated', now))],
            archive,
            if(champion IS NULL, [], [json_object('run_id', champion.run_id,
                'model_version', champion.version, 'when', now)])) AS entries
        FROM ({_ROLES}) LEFT JOIN forced USING (registry_name, role_name))
    SELECT registry_name, role_name, entry_no, entry ->> 'run_id' AS run_id,
        entry ->> 'model_version' AS model_version,
        entry ->> if(entry_no = 0, 'last_updated', 'when') AS time_text
    FROM (
        SELECT *, generate_subscripts(entries, 1)::INT - 1 AS entry_no, unnest(entries) AS entry
        FROM updated)
    WHERE entry_no > 0 OR entry IS NOT NULL"""
