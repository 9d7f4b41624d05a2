"""Streaming jobs that update tables as files arrive, with the same results as the batch loads."""
