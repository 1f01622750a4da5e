"""Extract definitions and their pipelines: studies, request batches and monthly archives."""
