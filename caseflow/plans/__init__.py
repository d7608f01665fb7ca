"""The service's jobs: ticket and generic cleaning, analyses, profiles,
file reports, routed ingestion and database loads."""
