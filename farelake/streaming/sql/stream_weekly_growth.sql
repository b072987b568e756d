FROM $mart_full_refresh
