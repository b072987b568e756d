WITH core_trips AS $staging_full_build
FROM $weekly_growth
