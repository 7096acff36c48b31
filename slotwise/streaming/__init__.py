"""Structured Streaming jobs: tracking status, request queue, quota and login-code monitors."""
