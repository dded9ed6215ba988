"""Structured Streaming jobs. None uses a watermark, because late-arriving plays must never be dropped."""
