WITH checks AS (
    SELECT 'parse_sessions' AS table_name, MAP {
        'missing_id': id IS NULL,
        'parse_time_display_length': length(parse_time_display) > 50,
        'timestamp_str_length': length(timestamp_str) > 20,
        'bad_status': status NOT IN ('success', 'failed', 'pending'),
        'unique_id': count(id) OVER (PARTITION BY id) > 1
    } AS rules
    FROM parse_sessions
    UNION ALL
    SELECT 'profiles', MAP {
        'missing_id': id IS NULL,
        'missing_account_id': account_id IS NULL,
        'account_id_length': length(account_id) > 50,
        'nickname_length': length(nickname) > 255,
        'country_length': length(country) > 10,
        'unique_id': count(id) OVER (PARTITION BY id) > 1,
        'unique_account_id': count(account_id) OVER (PARTITION BY account_id) > 1
    }
    FROM profiles
    UNION ALL
    SELECT 'profile_snapshots', MAP {
        'missing_id': id IS NULL,
        'library_range': abs(library_value) >= 100000000,
        'inventory_range': abs(inventory_value) >= 100000000,
        'total_range': abs(library_value + inventory_value) >= 100000000,
        'bad_status': status NOT IN ('success', 'failed', 'pending'),
        'unique_id': count(id) OVER (PARTITION BY id) > 1,
        'unique_session_id_profile_id':
            count(session_id & profile_id) OVER (PARTITION BY session_id, profile_id) > 1,
        'known_session_id': session_id NOT IN (SELECT id FROM parse_sessions),
        'known_profile_id': profile_id NOT IN (SELECT id FROM profiles)
    }
    FROM profile_snapshots
    UNION ALL
    SELECT 'games', MAP {
        'missing_id': id IS NULL,
        'missing_app_id': app_id IS NULL,
        'missing_game_name': game_name IS NULL,
        'game_name_length': length(game_name) > 500,
        'unique_id': count(id) OVER (PARTITION BY id) > 1,
        'unique_app_id': count(app_id) OVER (PARTITION BY app_id) > 1
    }
    FROM games
    UNION ALL
    SELECT 'profile_games', MAP {
        'missing_profile_id': profile_id IS NULL,
        'missing_game_id': game_id IS NULL,
        'unique_profile_id_game_id':
            count(profile_id & game_id) OVER (PARTITION BY profile_id, game_id) > 1,
        'known_profile_id': profile_id NOT IN (SELECT id FROM profiles),
        'known_game_id': game_id NOT IN (SELECT id FROM games)
    }
    FROM profile_games
), verdicts AS (
    SELECT table_name, unnest(map_keys(rules)) AS rule, unnest(map_values(rules)) AS broken
    FROM checks
)
SELECT table_name, rule, count(*) AS broken_rows FROM verdicts WHERE broken GROUP BY ALL
