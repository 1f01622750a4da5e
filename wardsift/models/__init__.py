"""Statistical models of stays and patients, trained and applied on the full dataset."""
