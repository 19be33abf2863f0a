"""Structured Streaming versions of the refresh jobs (run-once triggers)."""
