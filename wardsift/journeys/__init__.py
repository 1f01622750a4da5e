"""Patient journey analysis: timelines, episodes, transfers, follow-up and readmission."""
