-- Every distinct reply with its four fields.
WITH unfenced AS (
    SELECT DISTINCT * REPLACE (replace(replace(body, '```json', ''), '```', '') AS body)
    FROM analysis_replies
),
documents AS (
    SELECT *, CASE WHEN regexp_matches(body, '^\s*\{') THEN try_cast(body AS JSON) END AS document
    FROM unfenced
),
extracted AS (
    SELECT *, list_transform(
        [
            ['summary', 'explanation', ''],
            ['risk_level', 'severity', 'medio'],
            ['attack_pattern', 'likely_attack', ''],
            ['response_action', 'recommended_action', '']
        ],
        lambda k: CASE
            WHEN json_type(document, k[1]) = 'VARCHAR' AND (document ->> k[1]) <> ''
                THEN document ->> k[1]
            WHEN json_type(document, k[2]) = 'VARCHAR' THEN document ->> k[2]
            WHEN NOT json_exists(document, k[2]) THEN k[3]
        END
    ) AS found
    FROM documents
)
SELECT
    anomaly_id, reply_id, received_at,
    document IS NOT NULL AS usable,
    found[1] AS summary,
    found[2] AS risk_level,
    found[3] AS attack_pattern,
    found[4] AS response_action
FROM extracted
