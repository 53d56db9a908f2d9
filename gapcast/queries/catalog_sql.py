"""DuckDB reference SQL for the catalog queries."""

from gapcast.queries.defaults import LAYOUT
from gapcast.queries.shared_sql import clean_name

_IS_DATA_FILE = "(ends_with(f, '.csv') OR ends_with(f, '.parquet'))"
_LINEAGE_CTE = "recorded AS (FROM dataset_folders WHERE list_contains(file_list, 'provenance.yml'))"

VERSION_COMPARISON_SQL = """
SELECT base_key, count(r.dataset_path) AS n_registered, count(f.dataset_path) AS n_stored,
    coalesce(list(version_id ORDER BY version_id) FILTER (f.dataset_path IS NULL), []) AS missing_folders,
    coalesce(list(version_id ORDER BY version_id) FILTER (r.dataset_path IS NULL), []) AS unregistered,
    len(missing_folders) + len(unregistered) = 0 AS is_consistent
FROM dataset_registry r FULL JOIN dataset_folders f USING (base_key, version_id)
GROUP BY base_key
"""

LATEST_VERSIONS_SQL = f"""
WITH newest AS (
    SELECT base_key, count(*) OVER (PARTITION BY base_key) AS n_versions, version_id, dataset_path
    FROM dataset_registry
    QUALIFY row_number() OVER (PARTITION BY base_key ORDER BY created_at DESC, version_id DESC) = 1
), folders AS (
    SELECT dataset_path, list_distinct([f FOR f IN file_list IF NOT contains(f, '/') AND {_IS_DATA_FILE}]) AS files
    FROM dataset_folders
)
SELECT newest.*, CASE WHEN files IS NULL THEN 'missing_folder' WHEN len(files) = 0 THEN 'no_data_file'
        WHEN len(files) > 1 THEN 'ambiguous' ELSE 'ok' END AS status,
    CASE WHEN status = 'ok' THEN dataset_path || '/' || files[1] END AS data_file
FROM newest LEFT JOIN folders USING (dataset_path)
"""

MERGED_REGISTRY_SQL = f"""
SELECT dataset_path, base_key, version_id, description, created_at, false AS added FROM dataset_registry
UNION ALL
SELECT dataset_path, base_key, version_id, NULL, written_at, true
FROM dataset_folders d
WHERE list_has_all(file_list, ['config.yml', 'feature_schema.yml']) AND len([f FOR f IN file_list IF {_IS_DATA_FILE}]) > 0
    AND dataset_path NOT IN (SELECT dataset_path FROM dataset_registry)
    AND NOT EXISTS (FROM dataset_registry r WHERE r.base_key = d.base_key AND r.version_id = d.version_id)
"""

RUN_DATASET_STATUS_SQL = """
WITH listed AS (
    SELECT *, list_sort(list_distinct([split_part(f, '/', 1) FOR f IN file_list IF f GLOB 'fold_*/*'])) AS folds
    FROM dataset_folders
), needed AS (
    SELECT *, unnest(['final_test/test_X', 'final_test/test_y'] || flatten([
        [fold || '/' || n FOR n IN ['train_X', 'train_y', 'val_X', 'val_y', 'test_X', 'test_y']] FOR fold IN folds
    ])) AS stem
    FROM listed
), contents AS (
    SELECT dataset_path, folds,
        (count(*) FILTER (NOT list_has_any(file_list, [stem || '.parquet', stem || '.csv'])))::INT AS n_missing_files,
        (count(*) FILTER (NOT list_contains(file_list, stem || '.parquet')))::INT - n_missing_files AS n_csv_files
    FROM needed GROUP BY dataset_path, folds
)
SELECT run_id, CASE WHEN folds IS NULL THEN 'not_stored'
        WHEN dataset_path NOT IN (SELECT dataset_path FROM dataset_registry) THEN 'not_registered'
        WHEN len(folds) = 0 THEN 'no_folds' WHEN n_missing_files > 0 THEN 'missing_files' ELSE 'ok' END AS status,
    folds, n_missing_files, n_csv_files
FROM training_runs LEFT JOIN contents USING (dataset_path)
"""

MODEL_INPUT_REPORT_SQL = f"""
WITH wanted AS (
    SELECT run_id, [m.input_columns FOR m IN models] AS inputs,
        [{clean_name("n")} FOR n IN exclude_features] AS dropped,
        [{clean_name("n")} FOR n IN include_features] || {list(LAYOUT.other_sensors)} || flatten(flatten([
            [[s || '_' || k || '_' || w FOR k IN rolling_statistics] FOR w IN rolling_windows]
            FOR s IN {list(LAYOUT.sensors)}
        ])) AS names
    FROM training_runs
), runs AS (
    SELECT *, [n FOR n, i IN names IF list_position(names, n) = i AND NOT list_contains(dropped, n)] AS expected
    FROM wanted
)
SELECT run_id, len(inputs)::INT AS n_models, len([c FOR c IN inputs IF len(c) = 0])::INT AS n_empty,
    len(list_distinct(inputs))::INT AS n_variants, len([c FOR c IN inputs IF c <> expected])::INT AS n_unexpected,
    n_models > 0 AND n_empty = 0 AND n_unexpected = 0 AS is_consistent
FROM runs
"""

DUPLICATE_CONFIGS_SQL = """
SELECT dataset_path, sha1(config_json)[:8] AS config_hash, count(*) OVER twins AS n_twins,
    first_value(dataset_path) OVER (twins ORDER BY written_at, dataset_path) AS original_path
FROM dataset_folders
WINDOW twins AS (PARTITION BY stage, input_path, config_json, CASE WHEN config_json IS NULL THEN dataset_path END)
"""

LINEAGE_CHAINS_SQL = f"""
WITH RECURSIVE {_LINEAGE_CTE}, chains AS (
    SELECT dataset_path, 0 AS hop, dataset_path AS artifact, stage, false AS is_raw, true AS goes_on,
        [dataset_path] AS visited
    FROM recorded
    UNION ALL
    SELECT c.dataset_path, hop + 1, here.input_path,
        CASE WHEN here.input_kind = 'raw' THEN 'raw_input' ELSE coalesce(there.stage, 'unknown_input_dataset') END,
        here.input_kind = 'raw', here.input_kind <> 'raw', visited || [here.input_path]
    FROM chains c JOIN recorded here ON c.goes_on AND here.dataset_path = c.artifact
    LEFT JOIN recorded there ON there.dataset_path = here.input_path
    WHERE here.input_kind = 'raw' OR NOT list_contains(visited, here.input_path)
)
SELECT dataset_path, hop, artifact, stage, CASE WHEN is_raw THEN sha256(file_text) END AS content_hash
FROM chains LEFT JOIN insitu_files ON file_name = artifact
"""

CORRECTION_IMPACT_SQL = f"""
WITH RECURSIVE {_LINEAGE_CTE}, descendants AS (
    SELECT input_path AS raw_input, dataset_path, stage, 1 AS depth FROM recorded WHERE input_kind = 'raw'
    UNION ALL
    SELECT raw_input, r.dataset_path, r.stage, depth + 1
    FROM descendants d JOIN recorded r ON r.input_kind <> 'raw' AND r.input_path = d.dataset_path
)
SELECT raw_input, count(DISTINCT dataset_path) AS n_datasets,
    count(DISTINCT dataset_path) FILTER (stage = 'feature_engineering') AS n_feature_datasets,
    max(depth) AS max_depth, count(run_id) AS n_runs
FROM descendants LEFT JOIN training_runs USING (dataset_path) GROUP BY raw_input
"""

PACKAGING_STATUS_SQL = """
WITH judged AS (
    SELECT r.*, version_id, list_contains(d.file_list, 'provenance.yml') AS has_lineage,
        CASE WHEN NOT list_has_all(
                r.file_list, ['run_summary.json', 'config.yml', 'model_io_schema.yml', 'model_selection.yml']
            ) THEN 'missing_artifact'
            WHEN schema_version IS DISTINCT FROM 1 THEN 'wrong_schema'
            WHEN list_has_all(d.file_list, ['config.yml', 'metadata.yml']) IS NOT TRUE THEN 'missing_dataset'
            WHEN len([m FOR m IN models IF regexp_matches(m.model_path, '^$|^/|(^|/)[.][.](/|$)')]) > 0
                THEN 'unsafe_path'
            WHEN len(models) = 0 OR NOT list_has_all(r.file_list, [m.model_path FOR m IN models])
                THEN 'missing_model'
            ELSE 'packaged' END AS status
    FROM training_runs r LEFT JOIN dataset_folders d USING (dataset_path)
)
SELECT run_id, status, list_unique([m.fold FOR m IN models])::INT AS n_folds,
    list_sort(list_distinct(['models/' || m.fold || '/' || string_split(m.model_path, '/')[-1] FOR m IN models]))
        AS bundle_files,
    (SELECT count(*) FROM validation_scores s WHERE s.run_id = judged.run_id AND stage = 'fit') AS n_scores,
    version_id AS dataset_version, has_lineage AS provenance_available
FROM judged WHERE status = 'packaged'
UNION ALL BY NAME
SELECT run_id, status FROM judged WHERE status <> 'packaged'
"""
