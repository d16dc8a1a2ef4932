"""Structured Streaming versions of the trip jobs: prepare, validate,
de-duplicate, summarise and count pickups as trip files arrive."""
