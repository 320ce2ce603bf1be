SELECT * EXCLUDE (dual_eligible_share) FROM facilities
