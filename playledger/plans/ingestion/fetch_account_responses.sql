WITH replayed AS {{replayed_answers}}, api_responses AS (FROM replayed)
FROM {{read_landed_responses}}
