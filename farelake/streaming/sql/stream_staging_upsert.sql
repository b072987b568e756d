FROM $staging_full_build
