WITH versions AS $deliveries_without_history
FROM $latest_versions
