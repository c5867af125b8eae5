WITH sightings AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY account_id ORDER BY parsed_at, session_id, input_pos
        ) AS place,
        row_number() OVER (
            PARTITION BY account_id, nickname, country ORDER BY parsed_at, session_id, input_pos
        ) AS place_among_equals
    FROM (SELECT DISTINCT * FROM staged_observations)
    WHERE success AND account_id IS NOT NULL AND country IS DISTINCT FROM 'Unknown'
), stretches AS (
    SELECT
        account_id, nickname, country,
        min(place) AS first_place, min(parsed_at) AS valid_from, count(*) AS observations
    FROM sightings
    GROUP BY account_id, nickname, country, place - place_among_equals
)
SELECT
    account_id, row_number() OVER history AS version_no, nickname, country,
    valid_from, lead(valid_from) OVER history AS valid_to, observations
FROM stretches
WINDOW history AS (PARTITION BY account_id ORDER BY first_place)
