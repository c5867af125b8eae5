SELECT * REPLACE (
    total_profiles::INTEGER AS total_profiles,
    successful_profiles::INTEGER AS successful_profiles,
    failed_profiles::INTEGER AS failed_profiles
)
FROM {{summary_view}}
