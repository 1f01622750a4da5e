"""Patient-level registries, study cohorts, control selection and cohort profiling."""
